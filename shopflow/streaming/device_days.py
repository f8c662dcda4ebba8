"""Seen devices of each day in keyed state that expires.

The devices of a day are dealt into groups. Each group has its own state, made by its first session entry,
and a timer. The clock is the time at which the newest entry read was appended to the topic. When it passes
the end of the day plus ``keep``, the timer fires: the days of the group's devices are reported as complete
and its state is gone. An entry that arrives later still finds no state to change and is reported as late.
So state holds a few days of devices, however long the stream runs, and every entry is accounted for.

Every call that reads or changes state is a round trip of the Python worker. A group takes a few of them in a
micro-batch, however many devices it has.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import Any

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery

from shopflow.functions.time import DAY_MILLIS
from shopflow.operators import page_log as pl
from shopflow.sinks.files import read_batches, write_batch
from shopflow.streaming.runner import BATCH_INTERVAL, start

#: How long after its end a day stays open, in ms: 26 hours.
KEEP_MS = 26 * 3_600_000
#: How far partitions may run behind each other in arrival time.
SKEW = "10 minutes"
#: Groups that the devices of a day are dealt into.
GROUPS = 512
PROVIDER = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
#: ``kind`` is expired (with the device's first entry of the day) or late (with the late entry).
RESULT = "kind string, dt string, mid string, ts long, topic string, partition int, offset long"
Result = Row("kind", "dt", "mid", "ts", "topic", "partition", "offset")


def keep_first(first: dict[str, tuple], mid: str, entry: tuple) -> None:
    """Make ``entry`` the first one of the device unless an earlier one is known."""
    first[mid] = min(first.get(mid, entry), entry)


class DeviceDays(StatefulProcessor):
    """State of one day and group of devices: for each micro-batch, the earliest entry of every device in it."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.first = handle.getListState("first", "mid string, ts long, topic string, partition int, offset long")

    def handleInputRows(self, key: Any, rows: Iterator[Row], timerValues: Any) -> Iterator[Row]:
        first, closes = {}, None
        for row in rows:
            entry = (row["ts"], row["topic"], row["partition"], row["offset"])
            if row["arrived"] > row["closes"]:
                yield Result("late", key[0], row["mid"], *entry)
            else:
                keep_first(first, row["mid"], entry)
                closes = row["closes"]
        if first:
            if not self.first.exists():
                self.handle.registerTimer(closes)
            self.first.appendList([(mid, *entry) for mid, entry in first.items()])

    def handleExpiredTimer(self, key: Any, timerValues: Any, expiredTimerInfo: Any) -> Iterator[Row]:
        first = {}
        for mid, *entry in self.first.get():
            keep_first(first, mid, tuple(entry))
        for mid, entry in first.items():
            yield Result("expired", key[0], mid, *entry)
        self.first.clear()

    def close(self) -> None:
        pass


def device_days(records: DataFrame, keep_ms: int = KEEP_MS, skew: str = SKEW) -> DataFrame:
    """Expired device-days and late entries of a stream of page-log records (see ``RESULT``)."""
    day_end = (F.floor(F.col("ts") / DAY_MILLIS) + 1) * DAY_MILLIS
    entries = (pl.entries_with_copies(records, keep=["timestamp"])
               .select("dt", "mid", "ts", "topic", "partition", "offset", "timestamp", F.unix_millis("timestamp").alias("arrived"),
                       (day_end + keep_ms).cast("long").alias("closes"), F.pmod(F.xxhash64("mid"), F.lit(GROUPS)).alias("group")))
    return (entries.withWatermark("timestamp", skew).groupBy("dt", "group")
            .transformWithState(DeviceDays(), RESULT, "append", "eventTime"))


def start_device_days(records: DataFrame, root: str, trigger: str = BATCH_INTERVAL, keep_ms: int = KEEP_MS,
                      skew: str = SKEW) -> StreamingQuery:
    """Write expired device-days and late entries to ``root/days/batch_id=N``. Timers need the RocksDB
    state store, which this query uses whatever the session's setting is."""
    base, conf = root.rstrip("/"), records.sparkSession.conf
    before = conf.get(PROVIDER, None)
    conf.set(PROVIDER, ROCKSDB)
    try:
        writer = device_days(records, keep_ms, skew).writeStream.outputMode("append").foreachBatch(
            lambda batch, batch_id: write_batch(batch, f"{base}/days", batch_id))
        return start(writer, f"{base}/_checkpoint", trigger)
    finally:
        conf.set(PROVIDER, before) if before else conf.unset(PROVIDER)


def read_device_days(spark: SparkSession, root: str) -> DataFrame:
    """What the stream reported so far; a late entry that was archived twice counts once."""
    return (read_batches(spark, f"{root.rstrip('/')}/days", spark.createDataFrame([], RESULT).schema)
            .drop("batch_id").dropDuplicates(["kind", "dt", "mid", "topic", "partition", "offset"]))
