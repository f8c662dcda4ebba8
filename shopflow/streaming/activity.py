"""Daily activity on the page-log stream.

``DailyActivityJob`` is the default: it accepts events of any lateness and never
emits a (dt, mid) twice. Each micro-batch picks its first visits per (dt, mid),
removes pairs already emitted by earlier batches (only ``batch_id < N``, so a
replayed batch finds the same answer), and writes the rest as its own batch
folder, split by event day. Bad records go to a rejects folder with a reason.
The checkpoint commits a batch only after its folders are written, and a replay
overwrites them, so a stop or failure neither loses nor repeats rows.

``watermarked_activity`` is the cheaper, bounded-state form: Spark's state store
keeps each day's devices until the event-time watermark passes the day, and
events behind the watermark are dropped. Entries from clocks far ahead go to its rejects.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from shopflow.operators import page_log as pl
from shopflow.operators.activity import activity_records
from shopflow.schemas import ACTIVITY_COLUMNS, ACTIVITY_SCHEMA
from shopflow.sinks.files import MergedBatches, read_batches, write_batch
from shopflow.streaming.runner import BATCH_INTERVAL, first_copies, start

REJECT_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()), T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()), T.StructField("value", T.StringType()),
    T.StructField("reason", T.StringType())])

#: Activity batch folders hold the row without ``dt``, which is the folder split.
_BATCH_ACTIVITY_SCHEMA = T.StructType(
    [f for f in ACTIVITY_SCHEMA.fields if f.name != "dt"] + [T.StructField("dt", T.StringType())])


class DailyActivityJob:
    """``foreachBatch`` function of the daily-activity stream writing under ``root``:
    ``activity/batch_id=N/dt=D`` and ``rejects/batch_id=N``."""

    def __init__(self, root: str, tz: str = "UTC", merge_every: int = 16):
        self.root = root.rstrip("/")
        self.tz = tz
        self.emitted = MergedBatches(self.activity_root, "mid string, dt string", partition_by=["dt"], every=merge_every)

    @property
    def activity_root(self) -> str:
        return f"{self.root}/activity"

    @property
    def counts_root(self) -> str:
        return f"{self.root}/entry_counts"

    @property
    def rejects_root(self) -> str:
        return f"{self.root}/rejects"

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # A record that an earlier batch had is neither rejected nor counted again.
        # Each message is parsed once per batch; rejects and entries share it.
        records = pl.parse_page_log(first_copies(batch, f"{self.root}/ledger", batch_id)).persist()
        try:
            write_batch(pl.rejects_of(records), self.rejects_root, batch_id)
            entries = pl.entries_with_copies(records, self.tz, parsed=True)
            # Entries per event day before devices are de-duplicated, a small table per batch.
            counts = entries.groupBy("dt").agg(F.count(F.lit(1)).alias("entries"))
            write_batch(counts, self.counts_root, batch_id)
            firsts = activity_records(entries).persist()
            # Event days of one batch are few (its lateness spread): listing them
            # lets the read of earlier batches prune to those day folders.
            days = [r["dt"] for r in firsts.select("dt").distinct().collect()]
            fresh = firsts
            if days:
                emitted = self.emitted.before(spark, batch_id).where(F.col("dt").isin(days))
                fresh = firsts.join(emitted, ["dt", "mid"], "left_anti")
            self.emitted.write(fresh, batch_id)
            firsts.unpersist()
        finally:
            records.unpersist()


def start_daily_activity(records: DataFrame, root: str, trigger: str = BATCH_INTERVAL,
                         tz: str = "UTC") -> StreamingQuery:
    """Run the daily-activity job on a stream of topic records; its checkpoint is
    ``root/_checkpoint``."""
    job = DailyActivityJob(root, tz)
    writer = records.writeStream.foreachBatch(job)
    return start(writer, f"{root.rstrip('/')}/_checkpoint", trigger, None)


def read_stream_activity(spark: SparkSession, root: str) -> DataFrame:
    """All activity rows written so far by the daily-activity stream."""
    return (read_batches(spark, f"{root.rstrip('/')}/activity", _BATCH_ACTIVITY_SCHEMA)
            .select(*ACTIVITY_COLUMNS))


def read_stream_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Records the daily-activity stream quarantined, with their reason."""
    return read_batches(spark, f"{root.rstrip('/')}/rejects", REJECT_SCHEMA)


ENTRY_COUNT_SCHEMA = T.StructType([T.StructField("dt", T.StringType()),
                                   T.StructField("entries", T.LongType())])


def write_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per micro-batch and event day: session entries the batch read (before
    de-duplication) and activity rows it wrote.

    Batch and day of the activity rows are folder names, so that count reads no
    data columns; it can run while the stream is running.
    """
    base = root.rstrip("/")
    written = (read_batches(spark, f"{base}/activity", _BATCH_ACTIVITY_SCHEMA)
               .groupBy("batch_id", "dt").agg(F.count(F.lit(1)).alias("records")))
    read = read_batches(spark, f"{base}/entry_counts", ENTRY_COUNT_SCHEMA)
    return (read.join(written, ["batch_id", "dt"], "full")
            .select("batch_id", "dt", F.coalesce("records", F.lit(0)).alias("records"),
                    F.coalesce("entries", F.lit(0)).alias("entries")))


#: First-seen rows: the activity columns of a device's first entry ever.
FIRST_SEEN_SCHEMA = ACTIVITY_SCHEMA


class FirstSeenJob:
    """``foreachBatch`` function emitting each device once, from the first
    micro-batch that carries a session entry of it: ``devices/batch_id=N``.

    Within a batch the device's entry with the smallest (ts, partition, offset)
    is kept, chosen by a grouped ``min`` that combines map-side, so a hot device
    collapses before the shuffle. Devices emitted by earlier batches are removed
    by an anti join on ``mid`` with what those wrote, older batches merged.
    """

    def __init__(self, root: str, tz: str = "UTC", merge_every: int = 16):
        self.tz = tz
        self.devices = MergedBatches(f"{root.rstrip('/')}/devices", "mid string", every=merge_every)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        entries = pl.entries_with_copies(batch, self.tz)
        fields = ["ts", "partition", "offset", "uid", "ar", "ch", "vc", "dt", "hr"]
        best = F.min(F.struct(*[F.col(c) for c in fields])).alias("first")
        firsts = (entries.groupBy("mid").agg(best)
                  .select("mid", *[F.col("first")[c].alias(c) for c in fields])
                  .select(*ACTIVITY_COLUMNS))
        self.devices.write(firsts.join(self.devices.before(batch.sparkSession, batch_id), "mid", "left_anti"), batch_id)


def start_first_seen(records: DataFrame, root: str, trigger: str = BATCH_INTERVAL,
                     tz: str = "UTC", merge_every: int = 16) -> StreamingQuery:
    """Run the first-seen device job on a stream of topic records; its checkpoint
    is ``root/_checkpoint``."""
    writer = records.writeStream.foreachBatch(FirstSeenJob(root, tz, merge_every))
    return start(writer, f"{root.rstrip('/')}/_checkpoint", trigger, None)


def read_first_seen(spark: SparkSession, root: str) -> DataFrame:
    """Devices the first-seen stream emitted so far, with the batch that saw them."""
    return read_batches(spark, f"{root.rstrip('/')}/devices", FIRST_SEEN_SCHEMA)


#: Events more than this far ahead of their arrival are treated as bad clocks:
#: one of them would otherwise push the watermark past every real day.
MAX_CLOCK_AHEAD = "1 day"


def _clock_is_sane() -> Column:
    latest = F.col("timestamp") + F.expr(f"INTERVAL {MAX_CLOCK_AHEAD}")
    return F.coalesce(F.col("event_time") <= latest, F.lit(False))


def clock_ahead_entries(records: DataFrame, tz: str = "UTC") -> DataFrame:
    """Session entries that ``watermarked_activity`` leaves out for their clock, as rejects."""
    return (pl.decode_events(records, tz)
            .where(F.col("is_entry") & F.col("mid").isNotNull() & ~_clock_is_sane())
            .select("topic", "partition", "offset", "value", F.lit("clock_ahead").alias("reason")))


def watermarked_activity(records: DataFrame, delay: str = "26 hours", tz: str = "UTC"
                         ) -> DataFrame:
    """Session entries deduplicated per (dt, mid) within an event-time watermark.

    State holds a (dt, mid) only until the watermark passes its event time plus
    ``delay``; 26 hours exceeds the longest local day, so a day's devices are
    kept for the whole day. Entries later than the watermark are dropped, and a
    device seen again after its state expired would be emitted again.
    """
    events = pl.decode_events(records, tz)
    entries = (events.where(F.col("is_entry") & F.col("mid").isNotNull() & _clock_is_sane())
               .select(*ACTIVITY_COLUMNS, "event_time"))
    return (entries.withWatermark("event_time", delay)
            .dropDuplicatesWithinWatermark(["dt", "mid"]))


def start_watermarked_activity(records: DataFrame, root: str, trigger: str = BATCH_INTERVAL,
                               delay: str = "26 hours", tz: str = "UTC") -> StreamingQuery:
    """Write watermarked activity rows to ``root/activity/batch_id=N/dt=D`` and entries whose
    clock is too far ahead to ``root/rejects/batch_id=N``."""
    base = root.rstrip("/")
    rows = watermarked_activity(records, delay, tz).select(F.struct(*ACTIVITY_COLUMNS).alias("entry"))
    ahead = clock_ahead_entries(records, tz).select(F.struct(*REJECT_SCHEMA.names).alias("reject"))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()  # the state is read and updated once
        try:
            write_batch(batch.where("entry is not null").select("entry.*"), f"{base}/activity", batch_id, ["dt"])
            write_batch(batch.where("reject is not null").select("reject.*")
                        .dropDuplicates(["topic", "partition", "offset"]), f"{base}/rejects", batch_id)
        finally:
            batch.unpersist()

    writer = rows.unionByName(ahead, allowMissingColumns=True).writeStream.foreachBatch(write)
    return start(writer, f"{base}/_checkpoint", trigger)


def read_watermarked_activity(spark: SparkSession, root: str) -> DataFrame:
    """All activity rows written so far by the watermarked stream; ``read_stream_rejects``
    reads its rejects."""
    return read_stream_activity(spark, root)
