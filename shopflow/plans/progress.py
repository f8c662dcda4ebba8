"""Consumer-progress jobs: reading topics once, offset ledgers, positions in
force, resuming from them, lag, producer retries and arrival delay."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.operators import activity as act
from shopflow.operators import page_log as pl
from shopflow.operators import progress as pg
from shopflow.session import work_root
from shopflow.sinks.files import path_exists, write_daily_activity
from shopflow.sources import topics
from shopflow.sources.tables import TOPIC_TABLES, load

DEFAULT_GROUP = "dau_app_group"


def read_topic(spark: SparkSession, tables_dir: str, topic: str = "ODS_BASE_LOG") -> DataFrame:
    """Each archived record of a topic once, with its number of copies."""
    return topics.read_topic(spark, tables_dir, topic)


def offset_ledger(spark: SparkSession, tables_dir: str, topic: str = "ODS_BASE_LOG",
                  group_id: str = DEFAULT_GROUP) -> DataFrame:
    """Next offset to read per partition after processing the whole topic."""
    return pg.offset_ledger(load(spark, tables_dir, TOPIC_TABLES[topic]), topic, group_id)


def read_offsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Positions in force per consumer group and partition."""
    return pg.positions_in_force(load(spark, tables_dir, "offset_saves"))


def resume_page_log(spark: SparkSession, tables_dir: str,
                    group_id: str = DEFAULT_GROUP) -> DataFrame:
    """Page-log records the group has not processed yet, each once."""
    records = load(spark, tables_dir, "page_log")
    positions = pg.group_positions(load(spark, tables_dir, "offset_saves"), group_id)
    fresh = pg.split_at_positions(records, positions).where(F.col("unread"))
    return (topics.distinct_records(fresh.drop("unread"))
            .select("key", "value", "topic", "partition", "offset", "timestamp"))


def resume_daily_active_devices(spark: SparkSession, tables_dir: str,
                                group_id: str = DEFAULT_GROUP) -> DataFrame:
    """First visits among unprocessed records for (day, device) pairs that no
    processed record has."""
    records = load(spark, tables_dir, "page_log")
    positions = pg.group_positions(load(spark, tables_dir, "offset_saves"), group_id)
    split = pg.split_at_positions(records, positions)
    entries = pl.entries_with_copies(split.where(F.col("unread")).drop("unread"))
    seen = pl.entries_with_copies(split.where(~F.col("unread")).drop("unread"))
    return act.unseen_devices(seen, entries)


def consumer_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each group's saved position trails the end of each partition."""
    ends = None
    for topic, table in TOPIC_TABLES.items():
        e = pg.end_offsets(load(spark, tables_dir, table)).withColumn("topic", F.lit(topic))
        ends = e if ends is None else ends.unionByName(e)
    return pg.consumer_lag(load(spark, tables_dir, "offset_saves"), ends)


def message_retries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Producer retries in both topics."""
    both = load(spark, tables_dir, "page_log").unionByName(load(spark, tables_dir, "db_changes"))
    return pg.message_retries(both)


def late_page_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Page-log events per event day and lateness band."""
    return pg.late_events(pl.distinct_events(load(spark, tables_dir, "page_log")))


def resume_and_save(spark: SparkSession, tables_dir: str, out_root: str,
                    group_id: str = DEFAULT_GROUP) -> DataFrame:
    """Continue the daily-activity job after a stop, then save the group's positions.

    The end of every partition is settled first: records up to there are processed, and
    just those ends are saved, so records that arrive meanwhile are left for the next run.
    Activity is merged into the day folders under ``out_root/activity``, which keeps what
    they hold and changes nothing when repeated. Positions are appended to
    ``out_root/offset_saves`` last: a failure in between repeats the work and loses none. The next
    run goes on from there. Returns the saved positions.
    """
    work_root(spark)
    records, root = load(spark, tables_dir, "page_log"), out_root.rstrip("/")
    ends = pg.offset_ledger(records, "ODS_BASE_LOG", group_id).checkpoint()
    saves = load(spark, tables_dir, "offset_saves")
    if path_exists(spark, f"{root}/offset_saves"):
        saves = saves.unionByName(spark.read.schema(saves.schema).parquet(f"{root}/offset_saves"))
    positions = pg.group_positions(saves, group_id).checkpoint()
    due = pg.split_at_positions(records, ends).where(~F.col("unread")).drop("unread")
    split = pg.split_at_positions(due, positions)
    entries, seen = (pl.entries_with_copies(split.where(part).drop("unread"))
                     for part in (F.col("unread"), ~F.col("unread")))
    fresh = entries.join(seen.select("dt", "mid").distinct(), ["dt", "mid"], "left_anti")
    write_daily_activity(spark, fresh, f"{root}/activity")
    ends.withColumn("saved_at", F.current_timestamp()).write.mode("append").parquet(f"{root}/offset_saves")
    return ends
