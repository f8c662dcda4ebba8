"""Consumer progress over archived topics: offset ledgers, saved positions,
resuming from them, lag, producer retries and arrival delay.

Positions are one row per (topic, group, partition): their number is bounded by
the topics' partition counts, never by the data. Joins against them carry no
hint: Spark broadcasts them by their measured size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.functions.time import day_of_millis


def offset_ledger(records: DataFrame, topic: str, group_id: str) -> DataFrame:
    """Per partition, the next offset to read after processing ``records``: the
    largest offset plus one, over every record (rejected and filtered ones too)."""
    return (records.groupBy("partition").agg((F.max("offset") + 1).alias("until_offset"))
            .select(F.lit(topic).alias("topic"), F.lit(group_id).alias("group_id"),
                    "partition", "until_offset"))


def positions_in_force(saves: DataFrame) -> DataFrame:
    """The position in force per (topic, group_id, partition): the latest save by
    ``saved_at``, the larger ``until_offset`` among saves at the same time. A later
    save that moves a position back (a manual reset) wins."""
    latest = F.max(F.struct("saved_at", "until_offset")).alias("latest")
    return (saves.groupBy("topic", "group_id", "partition").agg(latest)
            .select("topic", "group_id", "partition",
                    F.col("latest.until_offset").alias("until_offset"),
                    F.col("latest.saved_at").alias("saved_at")))


def group_positions(saves: DataFrame, group_id: str) -> DataFrame:
    """Positions in force of one consumer group: (topic, partition, until_offset)."""
    return (positions_in_force(saves.where(F.col("group_id") == group_id))
            .select("topic", "partition", "until_offset"))


def split_at_positions(records: DataFrame, positions: DataFrame) -> DataFrame:
    """Add ``unread``: true for records at or after their partition's position,
    and for every record of a partition without one."""
    pos = positions.select("topic", "partition", "until_offset")
    return (records.join(pos, ["topic", "partition"], "left")
            .withColumn("unread", F.col("offset") >= F.coalesce("until_offset", F.lit(0)))
            .drop("until_offset"))


def end_offsets(records: DataFrame) -> DataFrame:
    """Per (topic, partition): the offset after the last record."""
    return records.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("end_offset"))


def consumer_lag(saves: DataFrame, ends: DataFrame) -> DataFrame:
    """Per consumer group and partition of the topics it saved: the position in
    force (0 when never saved), how far it trails the end, and its save time.

    Groups are paired with the partitions of their topics by exploding each
    topic's (bounded) partition list, not by a cross join.
    """
    parts = ends.groupBy("topic").agg(
        F.collect_list(F.struct("partition", "end_offset")).alias("parts"))
    groups = saves.select("topic", "group_id").distinct()
    grid = (groups.join(parts, "topic")
            .select("topic", "group_id", F.explode("parts").alias("p"))
            .select("topic", "group_id", "p.partition", "p.end_offset"))
    pos = positions_in_force(saves)
    return (grid.join(pos, ["topic", "group_id", "partition"], "left")
            .select("topic", "group_id", "partition", "end_offset",
                    F.coalesce("until_offset", F.lit(0)).alias("position"),
                    (F.col("end_offset") - F.coalesce("until_offset", F.lit(0))).alias("lag"),
                    F.col("saved_at").alias("last_saved_at")))


def message_retries(records: DataFrame) -> DataFrame:
    """Records whose non-empty value equals, byte for byte, the value of the record
    just before them in the same partition.

    An equi-join of each record with its predecessor on (topic, partition,
    offset, value): keys are near-unique, so the join has no hot key, unlike a
    ``lag`` window that would hold a whole topic partition in one task.
    """
    recs = (records.where(F.col("value").isNotNull() & (F.col("value") != ""))
            .select("topic", "partition", "offset", "value")
            .dropDuplicates(["topic", "partition", "offset"]))
    prev = recs.select("topic", "partition", (F.col("offset") + 1).alias("offset"), "value")
    return (recs.join(prev, ["topic", "partition", "offset", "value"])
            .select("topic", "partition", "offset", (F.col("offset") - 1).alias("prev_offset")))


def lateness_band(ms) -> F.Column:
    return (F.when(ms < 0, "early").when(ms < 60_000, "<1m").when(ms < 3_600_000, "<1h")
            .when(ms < 86_400_000, "<1d").otherwise(">=1d"))


def late_events(events: DataFrame, tz: str = "UTC") -> DataFrame:
    """Events per event day and lateness band (append time minus event time)."""
    late = F.unix_millis(F.col("timestamp")) - F.col("ts")
    return (events.select(day_of_millis(F.col("ts"), tz).alias("dt"), late.alias("lateness"))
            .groupBy("dt", lateness_band(F.col("lateness")).alias("band"))
            .agg(F.count(F.lit(1)).alias("events"), F.max("lateness").alias("max_lateness_ms")))
