"""Change-log streams: dimension sync, and the fan-out of one read to dimension
cells, fact topics, rejects and ignored messages, with enriched order facts.

Every output is a folder per micro-batch (``<root>/<output>/batch_id=N``),
replaced whole when a batch is replayed; consumer positions are written last,
after all other outputs of the batch. Dimension readers resolve the cell log,
in which older batches are compacted, cell by cell in change order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from shopflow.functions.keys import row_key
from shopflow.operators import changes as ch
from shopflow.operators.progress import group_positions
from shopflow.operators.ranges import RANGES
from shopflow.schemas import OFFSET_SAVES_SCHEMA
from shopflow.sinks.files import (MergedBatches, last_batch, path_exists, read_batch, read_batches,
                                  write_batch)
from shopflow.sources.topics import from_positions
from shopflow.streaming.runner import BATCH_INTERVAL, first_copies
from shopflow.streaming.runner import start as run

SEQ_TYPE = T.StructType([T.StructField("partition", T.IntegerType()),
                         T.StructField("offset", T.LongType()),
                         T.StructField("row_pos", T.IntegerType())])

CELL_SCHEMA = T.StructType([
    T.StructField("dim_table", T.StringType()), T.StructField("rowkey", T.StringType()),
    T.StructField("column", T.StringType()), T.StructField("value", T.StringType()),
    T.StructField("seq", SEQ_TYPE)])

FACT_SCHEMA = T.StructType([
    T.StructField("value", T.StringType()), T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()), T.StructField("row_pos", T.IntegerType()),
    T.StructField("key", T.StringType()), T.StructField("es", T.LongType()),
    T.StructField("topic", T.StringType())])

REJECT_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()), T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()), T.StructField("value", T.StringType()),
    T.StructField("reason", T.StringType())])

IGNORED_SCHEMA = T.StructType([
    T.StructField("partition", T.IntegerType()), T.StructField("offset", T.LongType()),
    T.StructField("table", T.StringType())])

ORDER_WIDE_SCHEMA = T.StructType([
    T.StructField("order_id", T.StringType()), T.StructField("type", T.StringType()),
    T.StructField("es", T.LongType()), T.StructField("user_id", T.StringType()),
    T.StructField("user_level", T.StringType()), T.StructField("gender", T.StringType()),
    T.StructField("province_id", T.StringType()), T.StructField("province_name", T.StringType()),
    T.StructField("order_status", T.StringType()), T.StructField("total_amount", T.StringType()),
    T.StructField("partition", T.IntegerType()), T.StructField("offset", T.LongType()),
    T.StructField("row_pos", T.IntegerType())])


def _path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}"


def cell_batches(root: str, merge_every: int = 16) -> MergedBatches:
    """The cell log of a stream, of which older batches are kept compacted."""
    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in CELL_SCHEMA.fields)
    return MergedBatches(_path(root, "cells"), columns, ch.latest_cells, every=merge_every)


def read_dimensions(spark: SparkSession, root: str, merge_every: int = 16) -> DataFrame:
    """Current dimension rows (dim_table, rowkey, cells) from a stream's outputs."""
    return ch.merge_cells(cell_batches(root, merge_every).all(spark))


def _cells(parsed: DataFrame, dims: tuple[str, ...], facts: tuple[str, ...]) -> DataFrame:
    rows = ch.applicable_dimension_rows(parsed, dims, facts)
    return ch.dimension_cells(rows).select("dim_table", "rowkey", "column", "value", "seq")


class ChangeFanOutJob:
    """``foreachBatch`` function of the change-log stream.

    With ``fan_out`` False it keeps dimension tables only (cells and rejects). With ``fan_out`` True one read also feeds fact topics, ignored
    tables, enriched order facts, and finally the consumer positions.
    """

    def __init__(self, root: str, fan_out: bool = True, merge_every: int = 16,
                 group_id: str = "base_db_canal_group", topic: str = "ODS_BASE_DB_C",
                 dims: tuple[str, ...] = ch.DIMENSION_TABLES,
                 facts: tuple[str, ...] = ch.FACT_TABLES):
        self.root = root.rstrip("/")
        self.fan_out = fan_out
        self.cells = cell_batches(root, merge_every)
        self.group_id = group_id
        self.topic = topic
        self.dims = dims
        self.facts = facts

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # Messages are kept once parsed, when copies are gone and they are spread over many tasks.
        parsed = ch.parse_changes(first_copies(batch, _path(self.root, "ledger"), batch_id)).persist()
        try:
            rejects = (parsed.select("topic", "partition", "offset", "value",
                                     ch.reject_reason(self.dims, self.facts).alias("reason"))
                       .where(F.col("reason").isNotNull()))
            write_batch(rejects, _path(self.root, "rejects"), batch_id)
            self.cells.write(_cells(parsed, self.dims, self.facts), batch_id)
            if self.fan_out:
                self._facts_and_more(spark, parsed, batch_id)
        finally:
            parsed.unpersist()
        if self.fan_out:
            write_batch(self._positions(spark, batch_id), _path(self.root, "positions"), batch_id)

    def _positions(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """The next offset of every partition after this batch, as a save of the group. A source
        gives a partition's records in order, so copies of old ones move nothing back."""
        done = read_batch(spark, _path(self.root, "ledger"), batch_id, RANGES)
        return (done.groupBy("topic", "partition").agg(F.max("high").alias("until_offset"))
                .select("topic", F.lit(self.group_id).alias("group_id"), "partition", "until_offset",
                        F.current_timestamp().alias("saved_at")))

    def _facts_and_more(self, spark: SparkSession, parsed: DataFrame, batch_id: int) -> None:
        ok = parsed.where(F.col("is_object"))
        facts = ch.fact_rows(ok, self.facts).select(
            F.col("payload").alias("value"), "partition", "offset", "row_pos", "key", "es",
            F.col("topic_out").alias("topic"))
        write_batch(facts, _path(self.root, "facts"), batch_id, ["topic"])
        listed = list(self.dims) + list(self.facts)
        ignored = (ok.where(~F.col("table").isin(*listed) | F.col("table").isNull())
                   .select("partition", "offset", "table"))
        write_batch(ignored, _path(self.root, "ignored"), batch_id)
        write_batch(self._enriched_orders(spark, ok, batch_id), _path(self.root, "orders_wide"),
                    batch_id)

    def _enriched_orders(self, spark: SparkSession, ok: DataFrame, batch_id: int) -> DataFrame:
        """Order facts of this batch joined with the user and province rows current
        after this batch's dimension changes. Only the keys the batch's orders
        reference are resolved, so the dimension read stays proportional to the
        batch, not to the dimension tables."""
        orders = ch.change_rows(ok.where((F.col("table") == "order_info")
                                         & F.col("type").isNotNull()))
        o = orders.select(
            F.col("row")["id"].alias("order_id"), "type", "es",
            F.col("row")["user_id"].alias("user_id"),
            F.col("row")["province_id"].alias("province_id"),
            F.col("row")["order_status"].alias("order_status"),
            F.col("row")["total_amount"].alias("total_amount"),
            "partition", "offset", F.col("row_pos").cast("int").alias("row_pos"),
            row_key(F.col("row")["user_id"]).alias("user_key"),
            row_key(F.col("row")["province_id"]).alias("province_key"))
        keys = (o.select(F.lit("DIM_USER_INFO").alias("dim_table"),
                         F.col("user_key").alias("rowkey"))
                .unionByName(o.select(F.lit("DIM_BASE_PROVINCE").alias("dim_table"),
                                      F.col("province_key").alias("rowkey"))))
        cells = self.cells.before(spark, batch_id + 1)
        dims = ch.merge_cells(cells.join(keys.distinct(), ["dim_table", "rowkey"], "left_semi"))
        users = dims.where(F.col("dim_table") == "DIM_USER_INFO").select(
            F.col("rowkey").alias("user_key"), F.col("cells")["user_level"].alias("user_level"),
            F.col("cells")["gender"].alias("gender"))
        provinces = dims.where(F.col("dim_table") == "DIM_BASE_PROVINCE").select(
            F.col("rowkey").alias("province_key"),
            F.col("cells")["name"].alias("province_name"))
        return (o.join(users, "user_key", "left").join(provinces, "province_key", "left")
                .select(*[f.name for f in ORDER_WIDE_SCHEMA.fields]))


def start_change_stream(records: DataFrame, root: str, fan_out: bool = True,
                        trigger: str = BATCH_INTERVAL, merge_every: int = 16
                        ) -> StreamingQuery:
    """Run the change-log job on a stream of topic records; checkpoint in
    ``root/_checkpoint``."""
    job = ChangeFanOutJob(root, fan_out, merge_every)
    return run(records.writeStream.foreachBatch(job), _path(root, "_checkpoint"), trigger)


def destination_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows per destination of a fan-out stream: dimension keys per table, rows per
    fact topic, records per reject reason and per ignored table."""
    dims = (read_dimensions(spark, root).groupBy(F.col("dim_table").alias("name"))
            .agg(F.count(F.lit(1)).alias("rows")).withColumn("kind", F.lit("dimension")))
    facts = (read_batches(spark, _path(root, "facts"), FACT_SCHEMA)
             .groupBy(F.col("topic").alias("name")).agg(F.count(F.lit(1)).alias("rows"))
             .withColumn("kind", F.lit("fact")))
    rejects = (read_batches(spark, _path(root, "rejects"), REJECT_SCHEMA)
               .groupBy(F.col("reason").alias("name")).agg(F.count(F.lit(1)).alias("rows"))
               .withColumn("kind", F.lit("reject")))
    ignored = (read_batches(spark, _path(root, "ignored"), IGNORED_SCHEMA)
               .groupBy(F.col("table").alias("name")).agg(F.count(F.lit(1)).alias("rows"))
               .withColumn("kind", F.lit("ignored")))
    return (dims.unionByName(facts).unionByName(rejects).unionByName(ignored)
            .select("kind", "name", "rows"))


def read_enriched_orders(spark: SparkSession, root: str) -> DataFrame:
    """Order facts as enriched by the stream, with the batch that wrote them."""
    return read_batches(spark, _path(root, "orders_wide"), ORDER_WIDE_SCHEMA)


def read_fact_rows(spark: SparkSession, root: str) -> DataFrame:
    """Published fact rows: topic, partition, offset, row_pos and ``row``, the fields as text."""
    facts = read_batches(spark, _path(root, "facts"), FACT_SCHEMA)
    return facts.select("topic", "partition", "offset", "row_pos", F.from_json("value", "map<string,string>").alias("row"))


def read_positions(spark: SparkSession, root: str) -> DataFrame:
    """Positions saved by the stream's newest batch, as rows of the table of saved positions."""
    path = _path(root, "positions")
    return read_batch(spark, path, last_batch(spark, path), OFFSET_SAVES_SCHEMA)


def resume_change_stream(records: DataFrame, saves: DataFrame, root: str, group_id: str = "base_db_canal_group",
                         topic: str = "ODS_BASE_DB_C", trigger: str = BATCH_INTERVAL) -> StreamingQuery:
    """Run the fan-out of the change log on the ``records`` that a consumer group hasn't processed.

    ``saves`` are the positions saved so far. ``root`` belongs to this run: on its first start, what
    lies before the group's positions is noted as processed; started again, it goes on from its
    checkpoint. Positions are saved under ``root`` after all other outputs of a batch
    (``read_positions``), and a later run that is given them reads nothing twice.
    """
    spark, ledger = records.sparkSession, _path(root, "ledger")
    positions = group_positions(saves, group_id).where(F.col("topic") == topic)
    if not path_exists(spark, ledger):
        write_batch(positions.select("topic", "partition", F.lit(0).cast("long").alias("low"),
                                     F.col("until_offset").alias("high")), ledger, -1)
    # One row for each partition of the topic.
    start = {r["partition"]: r["high"] for r in read_batch(spark, ledger, -1, RANGES).collect()}
    job = ChangeFanOutJob(root, group_id=group_id, topic=topic)
    return run(from_positions(records, start).writeStream.foreachBatch(job), _path(root, "_checkpoint"), trigger)
