"""Ordered operations that stay balanced when one group is huge: numbering rows, matching each
row with the last earlier event, and exact ranks over a whole table.

A plain ``row_number().over(Window.partitionBy(key))`` sends a whole group to
one task. Here each group is first cut into ordered slices (for topic records,
partition and a range of offsets), slice sizes are counted with a grouped count,
and a running sum over the small table of slice sizes gives each slice its first
number. Rows are then numbered inside their slice only, so no task holds more
than one slice of any group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Offsets per slice; a slice is the unit one task numbers.
DEFAULT_SLICE_OFFSETS = 1 << 20


def slice_of(offset: Column, slice_offsets: int = DEFAULT_SLICE_OFFSETS) -> Column:
    return F.floor(offset / F.lit(slice_offsets))


def numbered(df: DataFrame, keys: list[str], slice_cols: list[Column],
             order_cols: list[str], name: str = "seq") -> DataFrame:
    """Add ``name``: 1-based position of each row within ``keys`` in ``order_cols`` order.

    ``slice_cols`` must be monotone in ``order_cols`` (rows of an earlier slice
    sort before rows of a later one). Null keys form one group, as in ``GROUP BY``.
    """
    slice_names = [f"_slice{i}" for i in range(len(slice_cols))]
    sliced = df.select("*", *[c.alias(n) for c, n in zip(slice_cols, slice_names)])
    group = keys + slice_names
    sizes = sliced.groupBy(*group).agg(F.count(F.lit(1)).alias("_n"))
    before = (Window.partitionBy(*keys).orderBy(*slice_names)
              .rowsBetween(Window.unboundedPreceding, -1))
    starts = sizes.select(*[F.col(c).alias(f"_b{c}") for c in group],
                          F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_base"))
    cond = [F.col(c).eqNullSafe(F.col(f"_b{c}")) for c in group]
    inner = Window.partitionBy(*group).orderBy(*order_cols)
    return (sliced.join(starts, cond)
            .select(*df.columns, (F.col("_base") + F.row_number().over(inner)).alias(name)))


def last_event_before(rows: DataFrame, events: DataFrame, key: str, at: str, tie: list[str],
                      slice_size: int) -> DataFrame:
    """``rows`` with ``event``, the last row of ``events`` with the same ``key`` whose ``at`` is
    no larger (among equal ones, the last by ``tie``), as a struct; null without one.

    Both sides meet in one sort, without forming pairs. A key's time is cut into slices of
    ``slice_size``, which different tasks sort. Each slice's last event is carried into the later
    ones by a window over one row a slice, so a key with very many events is never in one task.
    """
    order = [at, *tie]
    own = F.struct(*order, *[c for c in events.columns if c not in [*order, key]]).alias("event")
    slot = F.floor(F.col(at) / F.lit(slice_size)).alias("slot")
    both = (rows.select(F.col(key).alias("key"), slot, F.col(at).alias("at"), F.struct("*").alias("row"))
            .unionByName(events.where(F.col(key).isNotNull()).select(F.col(key).alias("key"), slot, F.col(at).alias("at"), own),
                         allowMissingColumns=True))
    earlier = Window.partitionBy("key").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    carried = (both.groupBy("key", "slot").agg(F.max("event").alias("event"))
               .select("key", "slot", F.last("event", ignorenulls=True).over(earlier).alias("carried")))
    # Events come before the rows of their time, as a null row sorts first.
    within = (Window.partitionBy("key", "slot").orderBy("at", F.col("row").isNotNull(), "event")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    found = both.withColumn("event", F.last("event", ignorenulls=True).over(within)).where("row is not null")
    return (found.join(carried.where("carried is not null"), ["key", "slot"], "left")
            .select("row.*", F.coalesce("event", "carried").alias("event")))


def score_by_rank(rows: DataFrame, column: str, scores: int = 5) -> Column:
    """An expression that scores ``column`` from 1 to ``scores`` by its rank among all ``rows``:
    1 + scores * (rows with a smaller value) / rows, rounded down. Null is smaller than any value.

    Distinct values are dealt out by range and counted; a running sum over the ranges gives each
    its first rank, so no task sorts the whole table. What comes back is the smallest value of
    each score.
    """
    counts = (rows.groupBy(column).agg(F.count(F.lit(1)).alias("n")).repartitionByRange(column)
              .select(F.col(column).alias("value"), "n", F.spark_partition_id().alias("part")).checkpoint())
    before = lambda window: F.coalesce(F.sum("n").over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = counts.groupBy("part").agg(F.sum("n").alias("n"))
    starts = parts.select("part", before(Window.orderBy("part")).alias("start"))
    smaller = F.col("start") + before(Window.partitionBy("part").orderBy("value"))
    total = F.lit(parts.agg(F.coalesce(F.sum("n"), F.lit(1))).head()[0])
    score = (1 + F.floor(scores * smaller / total)).cast("int").alias("score")
    least = counts.join(starts, "part").select("value", score).groupBy("score").agg(F.min("value").alias("value")).collect()
    reached = [F.when(F.col(column) >= F.lit(r["value"]), r["score"]) for r in least if r["value"] is not None]
    return F.greatest(F.lit(1), F.lit(1), *reached)
