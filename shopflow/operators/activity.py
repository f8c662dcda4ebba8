"""Daily activity: one record per device and event day, and what is built on it.

The first visit of a (dt, mid) is chosen with a grouped ``min`` over a struct
ordered (ts, partition, offset), not a window: the aggregate combines map-side,
so a hot device id (one id may carry a large share of all events) collapses to
one row per task before the shuffle instead of landing whole in one window
partition. Archived copies of a record cannot change a minimum, so they need no
separate de-duplication pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.functions.time import day_of_millis
from shopflow.schemas import ACTIVITY_COLUMNS

_ORDER = ["ts", "partition", "offset"]


def first_daily_visit(entries: DataFrame, order_by: list[str] | None = None,
                      keep: list[str] | None = None) -> DataFrame:
    """Keep, per (dt, mid), the whole entry that sorts first by ``order_by``.

    ``order_by`` defaults to event time, then partition and offset; pass
    ``["partition", "offset"]`` to pick arrival order instead.
    """
    order = order_by or _ORDER
    keep = keep or [c for c in ("uid", "ar", "ch", "vc", "hr", "ts", "is_new")
                    if c in entries.columns]
    fields = list(dict.fromkeys(order + keep))
    best = F.min(F.struct(*[F.col(c) for c in fields])).alias("first")
    return (entries.groupBy("dt", "mid").agg(best)
            .select("dt", "mid", *[F.col("first")[c].alias(c) for c in fields]))


def activity_records(entries: DataFrame) -> DataFrame:
    """Daily activity rows in the published column order."""
    return first_daily_visit(entries).select(*ACTIVITY_COLUMNS)


def unseen_devices(earlier_entries: DataFrame, later_entries: DataFrame) -> DataFrame:
    """First visits among ``later_entries`` for (dt, mid) pairs absent from ``earlier_entries``.

    The anti join shuffles both sides on (dt, mid); earlier entries are first
    reduced to their distinct keys (map-side) so the shuffle carries only keys.
    """
    seen = earlier_entries.select("dt", "mid").distinct()
    fresh = later_entries.join(seen, ["dt", "mid"], "left_anti")
    return activity_records(fresh)


def daily_totals(entries: DataFrame) -> DataFrame:
    """Per event day: distinct devices (``dau``, the day's activity records) and
    entry records (``entries``), in one grouped pass.

    ``entries`` must already hold each record once. The distinct count is
    planned as a two-level aggregation (first per (dt, mid), then per day), so a
    hot device collapses map-side before any shuffle.
    """
    return (entries.groupBy("dt")
            .agg(F.count_distinct("mid").alias("dau"), F.count(F.lit(1)).alias("entries"))
            .select("dt", "dau", "entries"))


def hourly_new_devices(activity: DataFrame) -> DataFrame:
    """Per (dt, hr): devices whose first visit of the day fell in that hour, and the
    running total through the day. The window runs over at most 24 rows per day."""
    per_hour = activity.groupBy("dt", "hr").agg(F.count(F.lit(1)).alias("new_devices"))
    from pyspark.sql import Window
    running = Window.partitionBy("dt").orderBy("hr").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return per_hour.withColumn("cumulative", F.sum("new_devices").over(running))


def first_days(activity: DataFrame) -> DataFrame:
    """Each device's first active day (its cohort day)."""
    return activity.groupBy("mid").agg(F.min("dt").alias("first_dt"))


def new_devices_daily(activity: DataFrame) -> DataFrame:
    """Per day: devices seen for the first time ever, devices the client flags as new
    (``is_new`` exactly ``"1"``), and flagged devices that were in fact seen before."""
    firsts = first_days(activity)
    rows = activity.join(firsts, "mid")
    claimed = F.col("is_new") == "1"
    return (rows.groupBy("dt").agg(
        F.count(F.when(F.col("dt") == F.col("first_dt"), 1)).alias("new_devices"),
        F.count(F.when(claimed, 1)).alias("claimed_new"),
        F.count(F.when(claimed & (F.col("first_dt") < F.col("dt")), 1)).alias("false_new")))


def device_retention(activity: DataFrame, days: tuple[int, ...] = (1, 7)) -> DataFrame:
    """Cohort size and devices active again ``n`` days after their first day.

    Every cohort day gets a row for each ``n``, with zero retained allowed. The
    join on (mid, dt) is an equi-join: no pairs within a device are formed.
    """
    firsts = first_days(activity)
    offsets = F.array(*[F.lit(n) for n in days])
    targets = (firsts.select("mid", "first_dt", F.explode(offsets).alias("day_n"))
               .withColumn("target_dt", F.date_format(
                   F.date_add(F.to_date("first_dt"), F.col("day_n")), "yyyy-MM-dd")))
    active = activity.select("mid", F.col("dt").alias("target_dt"), F.lit(1).alias("hit"))
    joined = targets.join(active, ["mid", "target_dt"], "left")
    return (joined.groupBy(F.col("first_dt").alias("cohort_dt"), "day_n")
            .agg(F.count(F.lit(1)).alias("cohort_size"), F.count("hit").alias("retained"))
            .withColumn("day_n", F.col("day_n").cast("int"))
            .withColumn("rate", F.col("retained") / F.col("cohort_size")))


def device_activity_profile(activity: DataFrame) -> DataFrame:
    """Per device: active days, first and last active day, days with a logged-in user."""
    return activity.groupBy("mid").agg(
        F.count(F.lit(1)).alias("active_days"), F.min("dt").alias("first_dt"),
        F.max("dt").alias("last_dt"), F.count("uid").alias("logged_in_days"))


def by_processing_day(entries: DataFrame, tz: str = "UTC") -> DataFrame:
    """The original write layout: activity filed under the processing day and keyed
    by device id alone.

    ``entries`` carry their record's arrival ``timestamp``. Records are taken in
    arrival order (timestamp, partition, offset): the first-arriving entry of
    each (event day, device) is emitted, filed under the day it arrived
    (``index_day``, ``yyyyMMdd``) and stored under the device id only, so a later
    emitted row of the same device on the same processing day replaces it.
    Both steps are grouped ``min``/``max`` over structs, combined map-side.
    """
    arrival = ["timestamp", "partition", "offset"]
    emitted = first_daily_visit(entries, arrival, ["uid", "ar", "ch", "vc", "hr", "ts"])
    day = F.replace(day_of_millis(F.unix_millis("timestamp"), tz), F.lit("-"), F.lit(""))
    fields = arrival + ["uid", "ar", "ch", "vc", "dt", "hr", "ts"]
    last = F.max(F.struct(*[F.col(c) for c in fields])).alias("w")
    return (emitted.groupBy(day.alias("index_day"), "mid").agg(last)
            .select("index_day", "mid", *[F.col("w")[c].alias(c)
                                          for c in ("uid", "ar", "ch", "vc", "dt", "hr", "ts")]))
