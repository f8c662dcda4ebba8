"""Reports over decoded page-log events: users and devices, pages, sessions,
funnels, errors, start-up, searches, cart adds and field census.

Inputs are ``distinct_events`` rows (see ``page_log``). Hot device ids (one id
may carry a large share of all events) are handled by aggregating before any
shuffle that is keyed by device, or by cutting a device's timeline into time
slices so that no task ever holds a whole device.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopflow.functions.json import whole_number
from shopflow.functions.time import day_of_millis


def _top_k_ranked(df: DataFrame, order: list[Column], k: int) -> DataFrame:
    """The first ``k`` rows in ``order`` with a 1-based ``rank``.

    ``orderBy(...).limit(k)`` plans as a per-partition top-k and a merge of at
    most k rows per partition; ranks are then assigned over those k rows only.
    """
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def devices_per_user(events: DataFrame) -> DataFrame:
    """Per logged-in user: distinct devices, events, first and last event time."""
    return (events.where(F.col("uid").isNotNull()).groupBy("uid")
            .agg(F.count_distinct("mid").alias("devices"), F.count(F.lit(1)).alias("events"),
                 F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")))


def top_devices(events: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` devices with most events (ties by id), with their distinct users."""
    per_device = (events.where(F.col("mid").isNotNull()).groupBy("mid")
                  .agg(F.count(F.lit(1)).alias("events"),
                       F.count_distinct("uid").alias("users")))
    return (_top_k_ranked(per_device, [F.desc("events"), F.asc("mid")], k)
            .select("rank", "mid", "events", "users"))


def device_user_components(events: DataFrame) -> DataFrame:
    """Connected households of devices and users, labelled by their smallest device id.

    Label propagation over the distinct (mid, uid) edges: each round a user takes
    the smallest label of its devices and a device the smallest label of its
    users; then each device jumps to its label's own label (labels are device
    ids), which halves long chains, so the number of rounds grows with the
    logarithm of a household's diameter rather than with the diameter. Rounds
    repeat until no device label changes, which must come, as labels only get
    smaller. Every round is joins and grouped ``min``s, computed once and cut from
    its lineage with a reliable checkpoint in the session's checkpoint folder, so a
    lost executor recomputes one round, not all.
    """
    mids = events.where(F.col("mid").isNotNull()).select("mid").distinct()
    edges = (events.where(F.col("mid").isNotNull() & F.col("uid").isNotNull())
             .select("mid", "uid").distinct().checkpoint())
    labels = mids.select("mid", F.col("mid").alias("label")).checkpoint()
    changed = 1
    while changed:
        user_labels = (edges.join(labels, "mid").groupBy("uid")
                       .agg(F.min("label").alias("label")))
        via_users = (edges.join(user_labels, "uid").groupBy("mid")
                     .agg(F.min("label").alias("ulabel")))
        hooked = (labels.join(via_users, "mid", "left")
                  .select("mid", F.least("label", F.coalesce("ulabel", "label")).alias("label")))
        parent = hooked.select(F.col("mid").alias("label"), F.col("label").alias("grand"))
        new = (hooked.join(parent, "label", "left")
               .select("mid", F.least("label", F.coalesce("grand", "label")).alias("label"))
               .checkpoint())
        changed = (new.join(labels.withColumnRenamed("label", "old"), "mid")
                   .where(F.col("label") != F.col("old")).limit(1).count())
        labels = new
    user_labels = edges.join(labels, "mid").groupBy("uid").agg(F.min("label").alias("label"))
    devices = labels.groupBy("label").agg(F.count(F.lit(1)).alias("devices"))
    users = user_labels.groupBy("label").agg(F.count(F.lit(1)).alias("users"))
    return (labels.join(devices, "label").join(users, "label", "left")
            .select("mid", F.col("label").alias("component"), "devices",
                    F.coalesce("users", F.lit(0)).alias("users")))


def page_sessions(events: DataFrame, slice_ms: int = 60_000) -> DataFrame:
    """Sessions of each device's page views, cut at session-entry pages.

    Views are ordered by (ts, value). A session starts at each entry and at the
    device's first view; later views join the latest start. To keep a hot device
    spread over many tasks, its timeline is cut into ``slice_ms`` slices: the
    latest start before each slice comes from a running max over the small table
    of per-slice starts, and views are ordered only within their slice.
    """
    # Identical values share mid and ts, hence their slice: de-duplicating on
    # (mid, slice, value) after one exchange on (mid, slice) needs no shuffle of
    # its own, and it also removes archived copies of a record, so the input
    # may hold them. The views feed both the per-slice starts and the session
    # assignment: they are checkpointed (reliably, in the session's checkpoint
    # folder) so the log is parsed and shuffled once.
    views = (events.where(F.col("has_page") & F.col("mid").isNotNull())
             .select("mid", "ts", "value", "page_id", "during_time",
                     F.col("is_entry").alias("is_start"))
             .withColumn("slice", F.floor(F.col("ts") / F.lit(slice_ms)))
             .repartition("mid", "slice")
             .dropDuplicates(["mid", "slice", "value"])
             .withColumn("k", F.struct("ts", "value"))
             .checkpoint())
    starts = views.groupBy("mid", "slice").agg(
        F.max(F.when(F.col("is_start"), F.col("k"))).alias("last_start"))
    earlier = Window.partitionBy("mid").orderBy("slice").rowsBetween(
        Window.unboundedPreceding, -1)
    carried = starts.select("mid", "slice",
                            F.max("last_start").over(earlier).alias("carry_in"))
    within = Window.partitionBy("mid", "slice").orderBy("k").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    keyed = (views.join(carried, ["mid", "slice"])
             .withColumn("session", F.coalesce(
                 F.max(F.when(F.col("is_start"), F.col("k"))).over(within), F.col("carry_in"))))
    return (keyed.groupBy("mid", "session")
            .agg(F.min("ts").alias("start_ts"), F.max("ts").alias("end_ts"),
                 F.count(F.lit(1)).alias("pages"),
                 F.min_by("page_id", "k").alias("entry_page"),
                 F.sum(F.coalesce("during_time", F.lit(0))).alias("dwell_ms"))
            .select("mid", "start_ts", "end_ts", "pages", "entry_page", "dwell_ms"))


#: Funnel steps: page ids in the order a buyer passes them.
FUNNEL_PAGES = ("home", "good_detail", "cart", "trade", "payment")


def page_funnel(events: DataFrame, pages: tuple[str, ...] = FUNNEL_PAGES) -> DataFrame:
    """Devices per day reaching each funnel step in order.

    Step 1 is a device's earliest view of the first page that day; step k its
    earliest view of page k at or after step k-1. Each step is a join of that
    page's (pre-aggregated, distinct) view times with the previous step's one
    row per device and a grouped ``min``; adaptive skew handling splits a hot
    device's views across tasks.
    """
    # The step chain reads the views six times: they are computed once and cut
    # from their lineage with a reliable checkpoint (in the session's checkpoint
    # folder), so the page log is parsed once and a lost executor recomputes
    # from the checkpoint, not from the log.
    # Page events outside the funnel shrink to one (dt, null...) row per day,
    # which keeps every day with a page event in the result.
    step_view = F.col("mid").isNotNull() & F.col("page_id").isin(*pages)
    paged = (events.where(F.col("has_page"))
             .select("dt", *[F.when(step_view, F.col(c)).alias(c)
                             for c in ("mid", "page_id", "ts")])
             .distinct().checkpoint())
    views = paged.where(F.col("page_id").isNotNull())
    reached = (views.where(F.col("page_id") == pages[0]).groupBy("dt", "mid")
               .agg(F.min("ts").alias("t")))
    counts = [reached.groupBy("dt").agg(F.count(F.lit(1)).alias("devices"))
              .withColumn("step", F.lit(1))]
    for step, page in enumerate(pages[1:], start=2):
        reached = (views.where(F.col("page_id") == page)
                   .join(reached.withColumnRenamed("t", "prev"), ["dt", "mid"])
                   .where(F.col("ts") >= F.col("prev"))
                   .groupBy("dt", "mid").agg(F.min("ts").alias("t")))
        counts.append(reached.groupBy("dt").agg(F.count(F.lit(1)).alias("devices"))
                      .withColumn("step", F.lit(step)))
    all_counts = counts[0]
    for c in counts[1:]:
        all_counts = all_counts.unionByName(c)
    steps = F.array(*[F.struct(F.lit(i + 1).alias("step"), F.lit(p).alias("page_id"))
                      for i, p in enumerate(pages)])
    days = (paged.select("dt").distinct()
            .select("dt", F.explode(steps).alias("s")).select("dt", "s.step", "s.page_id"))
    return (days.join(all_counts, ["dt", "step"], "left")
            .select("dt", F.col("step").cast("int").alias("step"), "page_id",
                    F.coalesce("devices", F.lit(0)).alias("devices")))


def page_transitions(events: DataFrame) -> DataFrame:
    """Client-reported moves from ``last_page_id`` to ``page_id`` per day."""
    moves = events.where(F.col("has_page") & F.col("last_page_id").isNotNull()
                         & (F.col("last_page_id") != ""))
    return (moves.groupBy("dt", F.col("last_page_id").alias("from_page"),
                          F.col("page_id").alias("to_page"))
            .agg(F.count(F.lit(1)).alias("moves"), F.count_distinct("mid").alias("devices")))


def top_pages_daily(events: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` most viewed pages of each day (ties by page id).

    The ranking window runs over one row per (day, page), and Spark limits each
    day's group to ``k`` rows before the shuffle.
    """
    views = (events.where(F.col("has_page") & F.col("page_id").isNotNull())
             .groupBy("dt", "page_id").agg(F.count(F.lit(1)).alias("views")))
    rank = F.row_number().over(Window.partitionBy("dt").orderBy(F.desc("views"), "page_id"))
    return (views.withColumn("rank", rank.cast("int")).where(F.col("rank") <= k)
            .select("dt", "rank", "page_id", "views"))


def page_dwell_quantiles(events: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Per page: exact view count and p50/p90/p99 of time on page, with a rank
    error of at most 1/``accuracy`` of the page's views."""
    vals = events.where(F.col("has_page") & F.col("page_id").isNotNull()
                        & F.col("during_time").isNotNull())
    q = F.percentile_approx("during_time", [0.5, 0.9, 0.99], accuracy).alias("q")
    return (vals.groupBy("page_id").agg(F.count(F.lit(1)).alias("views"), q)
            .select("page_id", "views", F.col("q")[0].alias("p50"),
                    F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")))


def error_rate_by_version(events: DataFrame) -> DataFrame:
    """Per day and app version: events, error events, their share and the most
    frequent error code (smallest on ties)."""
    code = F.when(F.col("has_err"), F.col("error_code"))
    return (events.groupBy("dt", "vc")
            .agg(F.count(F.lit(1)).alias("events"),
                 F.count(F.when(F.col("has_err"), 1)).alias("errors"),
                 F.mode(code, True).alias("top_code"))
            .select("dt", "vc", "events", "errors",
                    (F.col("errors") / F.col("events")).alias("error_rate"), "top_code"))


def top_items(events: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most displayed items over the whole log.

    Counts are exact: a grouped count combines map-side, so the shuffle carries
    one row per item and task whatever the number of displays. That is within
    any counting-error bound, at the memory cost of the distinct item count.
    """
    shown = (events.select(F.explode("displays").alias("d"))
             .where(F.col("d.item").isNotNull())
             .groupBy(F.col("d.item").alias("item")).agg(F.count(F.lit(1)).alias("displays")))
    return shown.orderBy(F.desc("displays"), "item").limit(k)


def start_loading_stats(events: DataFrame) -> DataFrame:
    """App starts per operating system and version, with loading times and ad starts."""
    starts = events.where(F.col("has_start"))
    ad = whole_number(F.col("open_ad_id"))
    return (starts.groupBy("os", "vc")
            .agg(F.count(F.lit(1)).alias("starts"),
                 F.avg("loading_time").alias("avg_loading_ms"),
                 F.max("loading_time").alias("max_loading_ms"),
                 F.count(F.when(ad != 0, 1)).alias("ad_starts")))


def normalized_keyword(item: Column) -> Column:
    """Search text with outer white space removed, lower-cased."""
    return F.lower(F.regexp_replace(item, r"^\s+|\s+$", ""))


def search_keywords(events: DataFrame) -> DataFrame:
    """Searches and searching devices per day and normalized keyword."""
    s = (events.where(F.col("has_page") & (F.col("item_type") == "keyword")
                      & F.col("item").isNotNull())
         .withColumn("keyword", normalized_keyword(F.col("item")))
         .where(F.col("keyword") != ""))
    return (s.groupBy("dt", "keyword")
            .agg(F.count(F.lit(1)).alias("searches"), F.count_distinct("mid").alias("devices")))


def cart_adds_daily(events: DataFrame, tz: str = "UTC") -> DataFrame:
    """Add-to-cart actions per day (of the action's own time when it has one) and item."""
    acts = (events.select("mid", "ts", F.explode("actions").alias("a"))
            .where((F.col("a.action_id") == "cart_add") & F.col("a.item").isNotNull()))
    at = F.coalesce(whole_number(F.col("a.ts")), F.col("ts"))
    return (acts.groupBy(day_of_millis(at, tz).alias("dt"), F.col("a.item").alias("item"))
            .agg(F.count(F.lit(1)).alias("adds"), F.count_distinct("mid").alias("devices")))


_OPEN_OBJECT = T.MapType(T.StringType(), T.StringType())


def field_census(events: DataFrame) -> DataFrame:
    """Per day and field (top-level keys and ``common.`` keys): events having the
    field, and those whose value is JSON null. Fields are read from the raw
    message as open maps, so fields unknown to the declared schema count too."""
    top = F.from_json(F.col("value"), _OPEN_OBJECT)
    fields = events.select("dt", top.alias("top"))
    common = F.from_json(F.col("top")["common"], _OPEN_OBJECT)
    top_fields = fields.select("dt", F.explode("top").alias("field", "v"))
    common_fields = (fields.select("dt", F.explode(common).alias("field", "v"))
                     .select("dt", F.concat(F.lit("common."), "field").alias("field"), "v"))
    return (top_fields.unionByName(common_fields).groupBy("dt", "field")
            .agg(F.count(F.lit(1)).alias("events"),
                 F.count(F.when(F.col("v").isNull(), 1)).alias("nulls")))
