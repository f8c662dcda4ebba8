"""Archived message topics, read as batches or as streams with one record schema.

An archive may hold a record more than once (a stretch archived twice); copies
share topic, partition and offset and are identical. ``distinct_records`` keeps
one. A producer retry is a different record (same value, next offset) and stays.
"""

from __future__ import annotations

import json
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.schemas import RECORD_SCHEMA
from shopflow.sources.tables import TOPIC_TABLES, load, table_path

RECORD_KEY = ["topic", "partition", "offset"]


def distinct_records(records: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset).

    Apply it after projecting the columns a job needs: the shuffle then carries
    only those, and partial aggregation drops map-side copies before it.
    """
    return records.dropDuplicates(RECORD_KEY)


def read_topic_batch(spark: SparkSession, tables_dir: str, topic: str) -> DataFrame:
    """All archived records of ``topic`` (copies included) as a batch DataFrame."""
    return load(spark, tables_dir, TOPIC_TABLES[topic])


def read_topic(spark: SparkSession, tables_dir: str, topic: str = "ODS_BASE_LOG") -> DataFrame:
    """Each archived record of a topic once, with the number of copies the archive holds."""
    records = read_topic_batch(spark, tables_dir, topic)
    return (records.groupBy("partition", "offset")
            .agg(F.first("key").alias("key"), F.first("value").alias("value"),
                 F.first("topic").alias("topic"), F.first("timestamp").alias("timestamp"),
                 F.count(F.lit(1)).cast("int").alias("copies"))
            .select("key", "value", "topic", "partition", "offset", "timestamp", "copies"))


def read_topic_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None
                      ) -> DataFrame:
    """Stream of archived records from a folder (or file) of Parquet topic archives.

    This stands in for ``spark.readStream.format("kafka")`` with the same columns;
    ``kafka_stream_options`` builds the options of the live source.
    """
    reader = spark.readStream.schema(RECORD_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def from_positions(records: DataFrame, positions: dict[int, int]) -> DataFrame:
    """Records of one topic, batch or stream, from each partition's position on (the next offset to
    read). Partitions without a position are read from their first record. The condition
    reaches the Parquet scan, which skips row groups that lie before the positions."""
    partition, offset = F.col("partition"), F.col("offset")
    parts = [(partition == p) & (offset >= start) for p, start in sorted(positions.items())]
    return records.where(reduce(Column.__or__, parts, ~partition.isin(list(positions)))) if positions else records


def kafka_stream_options(bootstrap_servers: str, topic: str, partitions: int,
                         positions: dict[int, int] | None = None) -> dict[str, str]:
    """Options for the live Kafka source: start at saved positions, else at ``latest``.

    Saved positions are the next offsets to read, so they are used as they are. Spark wants
    one for each of the topic's ``partitions``: those that were never saved start at the
    earliest record. ``startingOffsets`` only applies to a new checkpoint; afterwards the
    checkpoint holds the positions. A record that is gone before it was read fails the query.
    """
    start = "latest"
    if positions:
        earliest = -2
        start = json.dumps({topic: {str(p): int(positions.get(p, earliest)) for p in range(partitions)}})
    return {"kafka.bootstrap.servers": bootstrap_servers, "subscribe": topic, "startingOffsets": start}


__all__ = ["RECORD_KEY", "distinct_records", "read_topic", "read_topic_batch",
           "read_topic_stream", "from_positions", "kafka_stream_options", "table_path"]
