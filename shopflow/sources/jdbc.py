"""Relational sources over JDBC, and rows as JSON objects."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_jdbc_query(spark: SparkSession, url: str, sql: str,
                    properties: dict[str, str] | None = None,
                    partition_column: str | None = None, lower_bound: int | None = None,
                    upper_bound: int | None = None, num_partitions: int | None = None
                    ) -> DataFrame:
    """Run ``sql`` on a database over JDBC and return its rows.

    Given a numeric ``partition_column`` and bounds, Spark reads the result in
    ``num_partitions`` parallel range queries instead of one connection. Filters
    and column selections applied afterwards are pushed into the database query.
    """
    reader = spark.read.format("jdbc").option("url", url)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column:
        reader = (reader.option("dbtable", f"({sql}) q")
                  .option("partitionColumn", partition_column)
                  .option("lowerBound", str(lower_bound)).option("upperBound", str(upper_bound))
                  .option("numPartitions", str(num_partitions or 8)))
    else:
        reader = reader.option("query", sql)
    return reader.load()


def rows_as_json(rows: DataFrame, id_column: str | None = "id") -> DataFrame:
    """Each row as one JSON object keyed by column name, SQL nulls kept as JSON null.

    Returns ``json`` alone, or (``id_column``, ``json``) when that column exists.
    """
    doc = F.to_json(F.struct(*[F.col(c) for c in rows.columns]),
                    {"ignoreNullFields": "false"}).alias("json")
    if id_column and id_column in rows.columns:
        return rows.select(F.col(id_column), doc)
    return rows.select(doc)


def sql_as_json(spark: SparkSession, sql: str, tables: dict[str, DataFrame],
                id_column: str | None = "id") -> DataFrame:
    """Run ``sql`` with Spark SQL over ``tables`` (registered as temporary views
    under their names) and return its rows as JSON objects: the same statement a
    database would run over JDBC, for sources already loaded as DataFrames."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return rows_as_json(spark.sql(sql), id_column)
