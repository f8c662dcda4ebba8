"""Search-index jobs over the index write log, and SQL over the source table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.operators import search as se
from shopflow.session import new_run_dir
from shopflow.sinks.documents import DocumentIndex
from shopflow.sources.jdbc import read_jdbc_query, rows_as_json, sql_as_json
from shopflow.sources.tables import load

DEFAULT_QUERY = "operation red sea"
DEFAULT_SQL = "select * from base_province"
#: Writes from this time on are the batch that ``upsert_documents`` loads.
DEFAULT_CUTOFF = "2025-06-15 00:00:00 UTC"


def _current(spark: SparkSession, tables_dir: str) -> DataFrame:
    return se.current_documents(load(spark, tables_dir, "movie_docs"))


def read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current documents, one per id, as a reader of the index sees them."""
    return _current(spark, tables_dir)


def match_text(spark: SparkSession, tables_dir: str, q: str = DEFAULT_QUERY) -> DataFrame:
    """Current documents whose name shares a token with ``q``."""
    return se.match_text(_current(spark, tables_dir), q)


def search_documents(spark: SparkSession, tables_dir: str, q: str = DEFAULT_QUERY,
                     start: int = 0, size: int = 2) -> DataFrame:
    """One page of matching documents by rating, names highlighted."""
    return se.search_documents(_current(spark, tables_dir), q, start, size)


def highlight_hits(spark: SparkSession, tables_dir: str, q: str = DEFAULT_QUERY) -> DataFrame:
    """All matching documents with their matched words tagged."""
    return se.highlight_hits(_current(spark, tables_dir), q)


def page_hits(spark: SparkSession, tables_dir: str, start: int = 0, size: int = 2
              ) -> DataFrame:
    """One page of all current documents by rating."""
    page = se.page_of(_current(spark, tables_dir), start, size)
    return page.select("doc_id", "name", "douban_score", "rank")


def append_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every write-log row as a new document with a fresh id."""
    return se.append_documents(load(spark, tables_dir, "movie_docs"))


def document_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rewrites per document, with first and last write and name changes."""
    return se.document_history(load(spark, tables_dir, "movie_docs"))


def upsert_documents(spark: SparkSession, tables_dir: str, cutoff: str = DEFAULT_CUTOFF,
                     root: str | None = None) -> DataFrame:
    """Store the writes before ``cutoff`` as an index under ``root`` (a new folder by default), load
    the later ones into it by id, and return the index with what happened to each document."""
    writes = load(spark, tables_dir, "movie_docs")
    index = DocumentIndex(spark, root or new_run_dir(spark, "documents"))
    late = F.col("written_at") >= F.lit(cutoff).cast("timestamp")
    index.upsert(writes.where(~late))
    return index.upsert(writes.where(late))


def read_sql_as_json(spark: SparkSession, tables_dir: str, sql: str = DEFAULT_SQL,
                     jdbc_url: str | None = None,
                     jdbc_properties: dict[str, str] | None = None) -> DataFrame:
    """Rows of ``sql`` as JSON objects keyed by column name.

    With ``jdbc_url`` the statement runs in the source database over JDBC;
    otherwise it runs in Spark SQL over the source table as loaded from
    ``tables_dir``.
    """
    if jdbc_url:
        return rows_as_json(read_jdbc_query(spark, jdbc_url, sql, jdbc_properties))
    return sql_as_json(spark, sql, {"base_province": load(spark, tables_dir, "base_province")})
