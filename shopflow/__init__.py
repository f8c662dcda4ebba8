"""shopflow: Spark-native analytics for an online shop's event and change streams.

The package turns two message topics (a JSON page log and a database change log),
the positions consumers saved, a search-index write log and a relational source
table into daily activity records, current dimension tables, routed fact streams,
operational reports and text search results. Every operator is a
``DataFrame -> DataFrame`` function, so batch backfills and Structured Streaming
jobs share the same logic.
"""

__version__ = "0.1.0"
