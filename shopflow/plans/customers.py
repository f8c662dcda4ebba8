"""Reports on buyers and products, from the change log and the page log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.operators import changes as ch
from shopflow.operators import customers as cu
from shopflow.operators import page_log as pl
from shopflow.session import work_root
from shopflow.sources.tables import load


def order_attribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The channel and device through which each order's user was last active before it."""
    orders = cu.placed_orders(load(spark, tables_dir, "db_changes"))
    return cu.attribute_orders(orders, pl.decode_events(load(spark, tables_dir, "page_log")))


def customer_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How recently, how often and for how much each buyer bought, scored from 1 to 5."""
    work_root(spark)
    return cu.segment_buyers(ch.current_orders(load(spark, tables_dir, "db_changes")))


def similar_products(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The products whose viewers are most like those of each product."""
    events = pl.decode_events(load(spark, tables_dir, "page_log"))
    return cu.similar_items(events.where(F.col("item_type") == "sku_id").select("item", "uid"), k)


def payment_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Paid orders and payments side by side, with what doesn't fit."""
    records = load(spark, tables_dir, "db_changes")
    row = F.col("row")
    payments = ch.current_rows(records, "payment_info").select(
        row["order_id"].alias("order_id"), ch.decimal_of(row["total_amount"], 16, 2).alias("total_amount"))
    return cu.reconcile_payments(ch.current_orders(records), payments)
