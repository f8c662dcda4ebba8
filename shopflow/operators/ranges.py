"""Which records of a topic were processed, as merged ranges of offsets.

A range (topic, partition, low, high) stands for the offsets from low up to, but not including,
high. Their number follows the gaps in what was processed, not the records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopflow.operators.ordering import slice_of

RANGES = "topic string, partition int, low long, high long"


def merge_ranges(ranges: DataFrame) -> DataFrame:
    """Ranges that overlap or touch each other as one."""
    order = Window.partitionBy("topic", "partition").orderBy("low", "high")
    reach = F.max("high").over(order.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.when(F.col("low") <= reach, 0).otherwise(1)
    return (ranges.withColumn("starts", starts)
            .withColumn("run", F.sum("starts").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
            .groupBy("topic", "partition", "run").agg(F.min("low").alias("low"), F.max("high").alias("high")).drop("run"))


def ranges_of(records: DataFrame) -> DataFrame:
    """Ranges of the offsets in ``records``. Offsets are sorted in slices, by many tasks."""
    slice_ = ["topic", "partition", "slice"]
    offsets = records.select("topic", "partition", slice_of(F.col("offset")).alias("slice"), "offset").distinct()
    # In a run without gaps, the offset and the row's number grow alike.
    run = F.col("offset") - F.row_number().over(Window.partitionBy(*slice_).orderBy("offset"))
    return merge_ranges(offsets.withColumn("run", run).groupBy(*slice_, "run").agg(
        F.min("offset").alias("low"), (F.max("offset") + 1).alias("high")).drop("slice", "run"))


def outside_ranges(records: DataFrame, ranges: DataFrame) -> DataFrame:
    """``records`` whose offset lies in none of ``ranges``."""
    done = ranges.groupBy("topic", "partition").agg(F.collect_list(F.struct("low", "high")).alias("done"))
    inside = F.exists("done", lambda r: (F.col("offset") >= r["low"]) & (F.col("offset") < r["high"]))
    return records.join(done, ["topic", "partition"], "left").where(~F.coalesce(inside, F.lit(False))).select(*records.columns)
