"""Alerts on orders that stay neither paid nor cancelled, while the change log streams in.

Spark's state keeps three times for each order: its first change, its first settling change and
its last change. Orders whose times changed are looked at in the batch that changed them; the others only
once, when the log's clock (the latest commit time read) passes the end of their wait. Those that
still wait are kept in one small table for each batch. An alert that a late change disproves is withdrawn,
so the alerts in force don't depend on how the log was cut into batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shopflow.operators import changes as ch
from shopflow.sinks.files import MergedBatches, read_batch, write_batch
from shopflow.streaming.runner import BATCH_INTERVAL, start

#: How long an order may stay unsettled, in ms.
WAIT_MS = 30 * 60_000
#: State of an order that is created and nothing more.
CREATED = "1001"
ORDER = "order_id string, created_es long, due_es long, settled_es long"


def order_times(records: DataFrame) -> DataFrame:
    """Per order id: created_es (first change), settled_es (first change that pays, cancels, moves
    on or deletes the order, else null) and last_es. Copies of a record change nothing."""
    parsed = ch.parse_changes(records).where(
        F.col("is_object") & (F.col("table") == "order_info") & F.col("type").isin(*ch.CHANGE_TYPES) & F.col("es").isNotNull())
    status = F.col("row")["order_status"]
    settles = (F.col("type") == "DELETE") | (status.isNotNull() & (status != CREATED))
    return (ch.change_rows(parsed).select(F.col("row")["id"].alias("order_id"), "es", settles.alias("settles"))
            .where(F.col("order_id").isNotNull()).groupBy("order_id")
            .agg(F.min("es").alias("created_es"), F.min(F.when(F.col("settles"), F.col("es"))).alias("settled_es"),
                 F.max("es").alias("last_es")))


def latest_status(alerts: DataFrame) -> DataFrame:
    """The newest status of each order in a log of alerts."""
    fields = ["created_es", "due_es", "settled_es", "unpaid", "batch"]
    return (alerts.groupBy("order_id").agg(F.max_by(F.struct(*fields), "batch").alias("s")).select("order_id", "s.*"))


def alert_log(root: str) -> MergedBatches:
    return MergedBatches(f"{root.rstrip('/')}/alerts", f"{ORDER}, unpaid boolean, batch long", latest_status)


class UnpaidOrdersJob:
    """``foreachBatch`` function over the orders whose times a batch changed. Writes alerts and withdrawals to
    ``alerts/batch_id=N``, and what the next batch needs to ``waiting`` and ``clock``."""

    def __init__(self, root: str, wait_ms: int = WAIT_MS):
        self.root, self.wait_ms, self.alerts = root.rstrip("/"), wait_ms, alert_log(root)

    def __call__(self, changed: DataFrame, batch_id: int) -> None:
        spark = changed.sparkSession
        changed = changed.withColumn("due_es", F.col("created_es") + self.wait_ms).persist()
        try:
            clock = read_batch(spark, f"{self.root}/clock", batch_id - 1, "es long").unionByName(
                changed.select(F.col("last_es").alias("es"))).agg(F.max("es").alias("es"))
            write_batch(clock, f"{self.root}/clock", batch_id)
            now = read_batch(spark, f"{self.root}/clock", batch_id, "es long").head()["es"]
            waiting = read_batch(spark, f"{self.root}/waiting", batch_id - 1, ORDER).join(changed, "order_id", "left_anti")
            orders = changed.select(*waiting.columns).unionByName(waiting).withColumn(
                "unpaid", F.coalesce(F.col("settled_es") > F.col("due_es"), F.lit(True)))
            due = F.coalesce(F.col("due_es") < F.lit(now), F.lit(False))
            raised = self.alerts.before(spark, batch_id).select("order_id").distinct()
            withdrawn = orders.where(due & ~F.col("unpaid")).join(raised, "order_id", "left_semi")
            self.alerts.write(orders.where(due & F.col("unpaid")).unionByName(withdrawn)
                              .withColumn("batch", F.lit(batch_id).cast("long")), batch_id)
            write_batch(orders.where(~due & F.col("unpaid")).drop("unpaid"), f"{self.root}/waiting", batch_id)
        finally:
            changed.unpersist()


def start_unpaid_orders(records: DataFrame, root: str, trigger: str = BATCH_INTERVAL, wait_ms: int = WAIT_MS) -> StreamingQuery:
    """Watch the change log for unpaid orders; the checkpoint is ``root/_checkpoint``."""
    writer = order_times(records).writeStream.outputMode("update").foreachBatch(UnpaidOrdersJob(root, wait_ms))
    return start(writer, f"{root.rstrip('/')}/_checkpoint", trigger)


def read_unpaid_orders(spark: SparkSession, root: str) -> DataFrame:
    """Alerts in force: order_id, created_es, due_es and, for orders settled too late, settled_es."""
    return latest_status(alert_log(root).all(spark)).where("unpaid").drop("unpaid", "batch")
