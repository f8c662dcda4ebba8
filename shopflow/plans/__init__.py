"""Named jobs over a folder of input tables.

Each job is a function ``(spark, tables_dir, **options) -> DataFrame`` that reads
the tables it needs from ``tables_dir`` and returns its result lazily; callers
decide whether to write, count or collect it.
"""
