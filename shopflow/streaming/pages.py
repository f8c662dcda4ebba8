"""Hourly page views from the page-log stream, exact however late events arrive.

Each micro-batch drops archived copies already seen (the record ledger),
reduces its page events to partial counts per (hour window, page, device) and
writes them as its own batch folder. The current counts are a grouped sum and a
distinct device count over the partials: a late event simply adds a partial row
to its (old) window, and no state has to be kept open for late data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from shopflow.functions.time import hour_start
from shopflow.operators import page_log as pl
from shopflow.sinks.files import read_batches, write_batch
from shopflow.streaming.runner import BATCH_INTERVAL, first_copies, start

PARTIAL_SCHEMA = T.StructType([
    T.StructField("window_start", T.TimestampType()), T.StructField("page_id", T.StringType()),
    T.StructField("mid", T.StringType()), T.StructField("views", T.LongType())])


def hourly_partials(events: DataFrame) -> DataFrame:
    """Page events reduced to (window_start, page_id, mid, views)."""
    pages = events.where(F.col("has_page"))
    return (pages.groupBy(hour_start(F.col("event_time")).alias("window_start"),
                          "page_id", "mid")
            .agg(F.count(F.lit(1)).alias("views")))


def hourly_views(partials: DataFrame) -> DataFrame:
    """Views and distinct non-null devices per (window_start, page_id)."""
    return (partials.groupBy("window_start", "page_id")
            .agg(F.sum("views").alias("views"), F.count_distinct("mid").alias("devices")))


class PageViewsJob:
    """``foreachBatch`` function writing ``partials/batch_id=N`` under ``root``."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        fresh = first_copies(batch, f"{self.root}/ledger", batch_id)
        write_batch(hourly_partials(pl.decode_events(fresh)), f"{self.root}/partials", batch_id)


def start_page_views(records: DataFrame, root: str, trigger: str = BATCH_INTERVAL
                     ) -> StreamingQuery:
    """Run the hourly page-view job on a stream of page-log records."""
    job = PageViewsJob(root)
    return start(records.writeStream.foreachBatch(job), f"{root.rstrip('/')}/_checkpoint",
                 trigger)


def read_page_views(spark: SparkSession, root: str) -> DataFrame:
    """Current hourly page views from the partials written so far."""
    partials = read_batches(spark, f"{root.rstrip('/')}/partials", PARTIAL_SCHEMA)
    return hourly_views(partials.drop("batch_id"))
