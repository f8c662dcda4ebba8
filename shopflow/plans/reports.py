"""Page-log reports and reports that combine the page log with the change log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.functions.keys import row_key
from shopflow.functions.time import day_of_millis
from shopflow.operators import activity as act
from shopflow.operators import changes as ch
from shopflow.operators import page_log as pl
from shopflow.operators import page_reports as pr
from shopflow.sources.tables import load


def _events(spark: SparkSession, tables_dir: str, keep: Column | None = None) -> DataFrame:
    return pl.distinct_events(load(spark, tables_dir, "page_log"), keep=keep)


def devices_per_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Devices and events per logged-in user."""
    return pr.devices_per_user(_events(spark, tables_dir, F.col("uid").isNotNull()))


def top_devices(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The devices with most events."""
    return pr.top_devices(_events(spark, tables_dir, F.col("mid").isNotNull()), k)


def device_user_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Households: connected components of devices and users."""
    from shopflow.session import work_root
    work_root(spark)
    return pr.device_user_components(_events(spark, tables_dir))


def page_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions of each device's page views."""
    from shopflow.session import work_root
    work_root(spark)
    return pr.page_sessions(pl.decode_events(load(spark, tables_dir, "page_log")))


def page_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Devices per day through home, detail, cart, checkout and payment."""
    from shopflow.session import work_root
    work_root(spark)
    return pr.page_funnel(_events(spark, tables_dir))


def page_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Moves between pages per day."""
    return pr.page_transitions(_events(spark, tables_dir))


def top_pages_daily(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Most viewed pages of each day."""
    return pr.top_pages_daily(_events(spark, tables_dir), k)


def page_dwell_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Time-on-page quantiles per page."""
    return pr.page_dwell_quantiles(_events(spark, tables_dir))


def error_rate_by_version(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of events with an error per day and app version."""
    return pr.error_rate_by_version(_events(spark, tables_dir))


def approx_top_items(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """Most displayed items over the whole log."""
    return pr.top_items(_events(spark, tables_dir), k)


def start_loading_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """App starts and loading times per operating system and version."""
    return pr.start_loading_stats(_events(spark, tables_dir, F.col("has_start")))


def search_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Search keywords per day."""
    return pr.search_keywords(_events(spark, tables_dir, F.col("item_type") == "keyword"))


def cart_adds_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Add-to-cart actions per day and item."""
    return pr.cart_adds_daily(_events(spark, tables_dir, F.col("actions").isNotNull()))


def page_log_field_census(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Field presence and nulls per day, to detect schema drift."""
    return pr.field_census(_events(spark, tables_dir))


def dau_by_province(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily active devices per province, named from the province dimension.

    Activity is counted per (day, province) before the join, so the join sees
    one row per day and province whatever the number of devices.
    """
    records = load(spark, tables_dir, "page_log")
    activity = act.activity_records(pl.entries_with_copies(records))
    per_province = activity.groupBy("dt", "ar").agg(F.count(F.lit(1)).alias("devices"))
    dims = ch.sync_dimensions(load(spark, tables_dir, "db_changes"))
    names = (dims.where(F.col("dim_table") == "DIM_BASE_PROVINCE")
             .select(F.col("rowkey"), F.col("cells")["name"].alias("province_name")))
    return (per_province.withColumn("rowkey", row_key(F.col("ar")))
            .join(names, "rowkey", "left")
            .select("dt", "ar", "province_name", "devices"))


def active_buyers_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day: active users, paying users, and payers who were also active.

    Both sides become (dt, user, flag) rows; one grouped pass per (dt, user)
    and one per day replace a join of the two user sets.
    """
    events = _events(spark, tables_dir, F.col("uid").isNotNull())
    active = (events
              .select("dt", F.col("uid").alias("user"), F.lit(True).alias("active"),
                      F.lit(False).alias("paying")))
    parsed = ch.distinct_messages(ch.parse_changes(load(spark, tables_dir, "db_changes")))
    pays = (ch.change_rows(parsed.where((F.col("table") == "order_info")
                                        & (F.col("type") == "UPDATE")))
            .where((F.col("row")["order_status"] == "1002")
                   & F.col("row")["user_id"].isNotNull())
            .select(day_of_millis(F.col("es")).alias("dt"),
                    F.col("row")["user_id"].alias("user"),
                    F.lit(False).alias("active"), F.lit(True).alias("paying"))
            .where(F.col("dt").isNotNull()))
    per_user = (active.unionByName(pays).groupBy("dt", "user")
                .agg(F.max("active").alias("active"), F.max("paying").alias("paying")))
    return (per_user.groupBy("dt")
            .agg(F.count(F.when(F.col("active"), 1)).alias("active_users"),
                 F.count(F.when(F.col("paying"), 1)).alias("paying_users"),
                 F.count(F.when(F.col("active") & F.col("paying"), 1)).alias("paying_active")))
