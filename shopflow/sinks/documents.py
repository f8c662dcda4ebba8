"""The document index as a stored table: one row per id, in buckets by a hash of the id.

A load reads and rewrites only the buckets that hold ids of its batch; the files of all others
stay as they are. The number of buckets is fixed when an index is created.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopflow.operators.search import DOC_FIELDS
from shopflow.schemas import DOCUMENT_SCHEMA
from shopflow.session import work_root
from shopflow.sinks.files import path_exists

COLUMNS = ["doc_id", *DOC_FIELDS, "written_at"]


class DocumentIndex:
    """An index of documents under ``root``."""

    def __init__(self, spark: SparkSession, root: str, buckets: int = 256):
        self.spark, self.buckets, self.root = spark, buckets, f"{root.rstrip('/')}/of={buckets}"
        if path_exists(spark, root) and not path_exists(spark, self.root):
            raise ValueError(f"{root} holds an index with another number of buckets")

    def _stored(self) -> DataFrame:
        schema = T.StructType([*DOCUMENT_SCHEMA.fields, T.StructField("bucket", T.IntegerType())])
        if not path_exists(self.spark, self.root):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(self.root)

    def read(self) -> DataFrame:
        """Every document."""
        return self._stored().select(*COLUMNS)

    def upsert(self, writes: DataFrame) -> DataFrame:
        """Load ``writes`` by id and return the whole index with what happened to each document.

        The latest write of an id wins, stored or new, and replaces the whole document. ``result``
        is ``created`` for ids that the index didn't hold, ``updated`` for others that have a write in the batch, and
        ``kept`` for the rest. Loading a batch again changes no document. The new buckets are settled
        in the checkpoint folder before they replace the old ones.
        """
        work_root(self.spark)
        new = writes.select(*COLUMNS, F.pmod(F.xxhash64("doc_id"), F.lit(self.buckets)).cast("int").alias("bucket"))
        # At most one number per bucket comes to the driver.
        touched = [r["bucket"] for r in new.select("bucket").distinct().collect()]
        stored = self._stored()
        both = (stored.where(F.col("bucket").isin(touched)).withColumn("old", F.lit(1)).withColumn("new", F.lit(0))
                .unionByName(new.withColumn("old", F.lit(0)).withColumn("new", F.lit(1))))
        marks = both.groupBy("doc_id").agg(F.first("bucket").alias("bucket"), F.max("old").alias("old"), F.max("new").alias("new"),
                                           F.max_by(F.struct(*DOC_FIELDS, "written_at"), "written_at").alias("d"))
        result = F.when(F.col("new") == 0, "kept").when(F.col("old") == 0, "created").otherwise("updated")
        merged = marks.select("doc_id", "d.*", "bucket", result.alias("result")).checkpoint()
        (merged.drop("result").repartition("bucket").sortWithinPartitions("bucket", "doc_id").write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("bucket").parquet(self.root))
        others = self._stored().where(~F.col("bucket").isin(touched)).withColumn("result", F.lit("kept"))
        return merged.unionByName(others).select(*COLUMNS, "result")
