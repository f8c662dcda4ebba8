"""Change-data jobs over the database change log: rejects, dimension merges,
fact routing and the current state of orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.functions.keys import row_key
from shopflow.operators import changes as ch
from shopflow.sources.tables import load

#: Default cut of ``dimension_as_of``: 2025-06-15 00:00:00 UTC in epoch ms.
DEFAULT_AS_OF_MS = 1749945600000


def _changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, "db_changes")


def change_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change messages that cannot be applied or routed, with the first reason."""
    return ch.change_rejects(_changes(spark, tables_dir))


def decode_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One typed row per changed table row, classified dim, fact or other."""
    return ch.decode_changes(_changes(spark, tables_dir))


def dimension_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cell-level change log dimension tables are merged from."""
    rows = ch.applicable_dimension_rows(ch.parse_changes(_changes(spark, tables_dir)))
    return (ch.dimension_cells(rows)
            .select("dim_table", "rowkey", "column", "value", "partition", "offset", "row_pos")
            .dropDuplicates(["partition", "offset", "row_pos", "column"]))


def dimension_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The compacted cell log: per (dim_table, rowkey, column) the last written
    value and the change position (partition, offset, row_pos) that wrote it.

    This is the form dimension streams publish as snapshots: merging it with the
    cells written after it gives the same table as merging the whole log. One
    grouped ``max_by`` per cell, combined map-side, so a row changed very often
    never lands whole in one task.
    """
    rows = ch.applicable_dimension_rows(ch.parse_changes(_changes(spark, tables_dir)))
    snap = ch.latest_cells(ch.dimension_cells(rows))
    return snap.select("dim_table", "rowkey", "column", "value",
                       F.col("seq.partition").alias("partition"),
                       F.col("seq.offset").alias("offset"),
                       F.col("seq.row_pos").alias("row_pos"))


def sync_dimensions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current dimension rows, merged cell by cell."""
    return ch.sync_dimensions(_changes(spark, tables_dir))


def sync_dimensions_with_deletes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dimension merge in which a DELETE removes the row's earlier cells."""
    return ch.sync_dimensions_with_deletes(_changes(spark, tables_dir))


def dimension_as_of(spark: SparkSession, tables_dir: str,
                    as_of_ms: int = DEFAULT_AS_OF_MS) -> DataFrame:
    """Dimension tables as they stood at ``as_of_ms``."""
    return ch.dimension_as_of(_changes(spark, tables_dir), as_of_ms)


def dimension_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of every dimension row with its validity interval."""
    return ch.dimension_history(_changes(spark, tables_dir))


def route_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact rows as JSON messages addressed to one topic per table and operation."""
    return ch.route_facts(_changes(spark, tables_dir))


def route_facts_keyed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Routed fact rows keyed by primary key, numbered in change order per key."""
    return ch.route_facts_keyed(_changes(spark, tables_dir))


def compacted_fact_topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The last routed row per fact topic and primary key, as a compacted topic keeps."""
    return ch.compacted_topics(_changes(spark, tables_dir))


def fact_topic_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Routed rows and records per fact topic and commit day."""
    return ch.fact_topic_counts(_changes(spark, tables_dir))


def schema_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Schema-change statements of the change log."""
    return ch.schema_changes(_changes(spark, tables_dir))


def cdc_latency_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Commit-to-topic latency quantiles per source table."""
    return ch.latency_quantiles(_changes(spark, tables_dir))


def current_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current state of every order, deletes applied."""
    return ch.current_orders(_changes(spark, tables_dir))


def current_order_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current state of every order line, deletes applied."""
    return ch.current_order_lines(_changes(spark, tables_dir))


def order_status_durations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per order: creation, payment, completion and cancellation times."""
    return ch.order_status_durations(_changes(spark, tables_dir))


def _dimension(dims: DataFrame, name: str) -> DataFrame:
    return dims.where(F.col("dim_table") == name).select("rowkey", "cells")


def order_wide(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current orders with user level, gender and province name from the dimensions.

    Both joins are on the dimension row key. Adaptive execution broadcasts a
    dimension only when its measured size is under the broadcast threshold and
    otherwise keeps a sort-merge join, so the plan holds as dimensions grow.
    """
    records = _changes(spark, tables_dir)
    orders = ch.current_orders(records)
    dims = ch.sync_dimensions(records)
    users = _dimension(dims, "DIM_USER_INFO").select(
        F.col("rowkey").alias("user_rowkey"),
        F.col("cells")["user_level"].alias("user_level"),
        F.col("cells")["gender"].alias("gender"))
    provinces = _dimension(dims, "DIM_BASE_PROVINCE").select(
        F.col("rowkey").alias("province_rowkey"),
        F.col("cells")["name"].alias("province_name"))
    return (orders
            .withColumn("user_rowkey", row_key(F.col("user_id")))
            .withColumn("province_rowkey", row_key(F.col("province_id")))
            .join(users, "user_rowkey", "left").join(provinces, "province_rowkey", "left")
            .select("order_id", "user_id", "user_level", "gender", "province_id",
                    "province_name", "order_status", "total_amount"))


def order_lines_wide(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current order lines with their current order's status, buyer and province.

    Lines whose order is deleted or never seen keep null order fields. The
    line-to-order join is a sort-merge join on ``order_id`` (an order has a
    bounded number of lines, so no key is hot).
    """
    lines = ch.current_order_lines(_changes(spark, tables_dir))
    orders = order_wide(spark, tables_dir).drop("total_amount")
    return (lines.join(orders, "order_id", "left")
            .select("line_id", "order_id", "sku_id", "sku_name", "sku_num", "order_price",
                    "split_total_amount", "order_status", "user_id", "user_level", "gender",
                    "province_id", "province_name"))


def orphan_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current orders whose user is null or absent from the user dimension."""
    records = _changes(spark, tables_dir)
    orders = ch.current_orders(records).withColumn("user_rowkey", row_key(F.col("user_id")))
    users = _dimension(ch.sync_dimensions(records), "DIM_USER_INFO").select(
        F.col("rowkey").alias("user_rowkey"))
    return orders.join(users, "user_rowkey", "left_anti").select("order_id", "user_id")


def gmv_by_province_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Paid orders and their amount per creation day and province."""
    orders = ch.current_orders(_changes(spark, tables_dir))
    paid = orders.where(F.col("order_status").isin("1002", "1004"))
    return (paid.groupBy(F.substring("create_time", 1, 10).alias("dt"), "province_id")
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.coalesce(F.sum("total_amount"), F.lit(0)).cast("decimal(20,2)").alias("gmv")))


def province_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare the province source table with the merged province dimension.

    ``same`` and ``differs`` (with the sorted differing column names) for ids in
    both, ``missing`` for source rows without a dimension row, ``extra`` for
    dimension rows without a source row.
    """
    source = load(spark, tables_dir, "base_province")
    cols = ["id", "name", "region_id", "area_code", "iso_code", "iso_3166_2"]
    src = source.select(
        row_key(F.col("id").cast("string")).alias("rowkey"),
        F.col("id"), F.create_map(*[x for c in cols
                                    for x in (F.lit(c), F.col(c).cast("string"))]).alias("src"))
    dims = _dimension(ch.sync_dimensions(_changes(spark, tables_dir)), "DIM_BASE_PROVINCE")
    joined = src.join(dims, "rowkey", "full")
    diff = F.filter(F.array(*[F.lit(c) for c in cols]),
                    lambda c: ~F.coalesce(F.col("src")[c] == F.col("cells")[c], F.lit(False)))
    status = (F.when(F.col("src").isNull(), "extra").when(F.col("cells").isNull(), "missing")
              .when(F.size(diff) == 0, "same").otherwise("differs"))
    return joined.select(
        "id", "rowkey", status.alias("status"),
        F.when(F.col("src").isNotNull() & F.col("cells").isNotNull(),
               F.array_sort(diff)).alias("columns"))
