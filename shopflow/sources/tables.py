"""Load the input tables of a data folder by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from shopflow.schemas import (DOCUMENT_SCHEMA, OFFSET_SAVES_SCHEMA, RECORD_SCHEMA)

#: Declared schemas of the tables this library reads.
TABLE_SCHEMAS: dict[str, T.StructType] = {
    "page_log": RECORD_SCHEMA,
    "db_changes": RECORD_SCHEMA,
    "offset_saves": OFFSET_SAVES_SCHEMA,
    "movie_docs": DOCUMENT_SCHEMA,
}

#: Topic name of each archived topic table.
TOPIC_TABLES = {"ODS_BASE_LOG": "page_log", "ODS_BASE_DB_C": "db_changes"}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` of ``tables_dir`` with its declared schema, if it has one.

    A declared schema skips footer inference, and the Parquet reader then prunes
    columns and pushes filters into the scan.
    """
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(tables_dir, name))
