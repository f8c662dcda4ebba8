"""File outputs that stay correct when a write is repeated.

Streaming outputs are written as one folder per micro-batch
(``<root>/batch_id=N``), replaced as a whole when the batch is replayed, so a
replay after a failure leaves the outputs as if the batch had run once.
Readers of such a root see the union of all batches and resolve it themselves.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopflow.operators.activity import first_daily_visit
from shopflow.schemas import ACTIVITY_COLUMNS, ACTIVITY_SCHEMA
from shopflow.session import work_root


def batch_path(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/batch_id={batch_id}"


def write_batch(df: DataFrame, root: str, batch_id: int,
                partition_by: list[str] | None = None) -> None:
    """Write ``df`` as batch ``batch_id`` of ``root``, replacing that batch's folder."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(batch_path(root, batch_id))


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS or object store)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def last_batch(spark: SparkSession, root: str) -> int:
    """Number of the newest batch of ``root``, -1 when there is none."""
    if not path_exists(spark, root):
        return -1
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(root)
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(path)
    names = [entry.getPath().getName() for entry in found]
    return max((int(name.split("=")[1]) for name in names if name.startswith("batch_id=")), default=-1)


def read_batch(spark: SparkSession, root: str, batch_id: int, schema: str | T.StructType) -> DataFrame:
    """One batch of ``root``, which lists no other folder; empty when it wasn't written."""
    path = batch_path(root, batch_id)
    return spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)


def read_batches(spark: SparkSession, root: str, schema: T.StructType,
                 before: int | None = None) -> DataFrame:
    """All batches of ``root`` (or those with ``batch_id < before``) with a
    ``batch_id`` column; an empty frame when nothing was written yet.

    ``schema`` lists the data and partition columns other than ``batch_id``;
    declaring it keeps partition values as written (a ``dt`` stays a string).
    """
    full = T.StructType(list(schema.fields) + [T.StructField("batch_id", T.LongType())])
    if not path_exists(spark, root):
        return spark.createDataFrame([], full)
    df = spark.read.schema(full).option("basePath", root).parquet(root)
    return df if before is None else df.where(F.col("batch_id") < before)


class MergedBatches:
    """The batches of ``root``, read at a cost that hardly grows with their number.

    After every ``every`` batches, and again after every ``every`` of such blocks, ``merge`` is
    applied to what they hold and the result is kept beside ``root``. So everything before a batch
    is found in a few folders whose names follow from the batch's number: nothing is listed,
    replaced or removed, and a replayed batch reads what it read the first time. All who use a
    ``root`` must give the same ``every``.
    """

    def __init__(self, root: str, schema: str, merge: Callable[[DataFrame], DataFrame] = DataFrame.distinct,
                 partition_by: list[str] | None = None, every: int = 16):
        self.root, self.schema, self.merge = root.rstrip("/"), schema, merge
        self.partition_by, self.every = partition_by or [], every

    def _root(self, size: int) -> str:
        return self.root if size == 1 else f"{self.root}-merged-{size}"

    def _read(self, spark: SparkSession, size: int, first: list[int]) -> DataFrame:
        root = self._root(size)
        rows = spark.read.schema(self.schema).option("basePath", root).parquet(*[batch_path(root, n) for n in first])
        return rows.drop("batch_id")

    def blocks(self, batch_id: int) -> dict[int, list[int]]:
        """What holds the batches before ``batch_id``: for each size, the first batches of its blocks."""
        found, first = {}, 0
        while first < batch_id:
            size = 1
            while first % (size * self.every) == 0 and first + size * self.every <= batch_id:
                size *= self.every
            found.setdefault(size, []).append(first)
            first += size
        return found

    def before(self, spark: SparkSession, batch_id: int) -> DataFrame:
        parts = [self._read(spark, size, first) for size, first in self.blocks(batch_id).items()]
        return reduce(DataFrame.unionByName, parts) if parts else spark.createDataFrame([], self.schema)

    def all(self, spark: SparkSession) -> DataFrame:
        """Everything up to the newest batch."""
        return self.before(spark, last_batch(spark, self.root) + 1)

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write a batch (see ``write_batch``) and merge the blocks that it completes."""
        write_batch(df, self.root, batch_id, self.partition_by)
        size = self.every
        while (batch_id + 1) % size == 0:
            first, part = batch_id + 1 - size, size // self.every
            merged = self.merge(self._read(df.sparkSession, part, list(range(first, batch_id + 1, part))))
            write_batch(merged, self._root(size), first, self.partition_by)
            size *= self.every


#: Columns kept in day folders beside the activity row, to choose among rewrites.
_ORDER_COLUMNS = [T.StructField("partition", T.IntegerType()),
                  T.StructField("offset", T.LongType())]
DAY_TABLE_SCHEMA = T.StructType(
    [f for f in ACTIVITY_SCHEMA.fields if f.name != "dt"] + _ORDER_COLUMNS
    + [T.StructField("dt", T.StringType())])


def read_daily_activity(spark: SparkSession, root: str) -> DataFrame:
    """Activity rows of a day-partitioned table written by ``write_daily_activity``."""
    if not path_exists(spark, root):
        return spark.createDataFrame([], ACTIVITY_SCHEMA)
    return spark.read.schema(DAY_TABLE_SCHEMA).parquet(root).select(*ACTIVITY_COLUMNS)


def write_daily_activity(spark: SparkSession, entries: DataFrame, root: str) -> None:
    """Upsert first daily visits into ``root``, one folder ``dt=...`` per event day.

    ``entries`` are session entries (mid, uid, ar, ch, vc, dt, hr, ts, partition,
    offset). Only the days present in ``entries`` are rewritten: their stored
    rows and the new entries are reduced to one row per (dt, mid), the entry
    with the smallest (ts, partition, offset), and the day folders are replaced
    whole. Writing the same or overlapping input again therefore gives the same
    rows, and a day without rows never gets a folder.

    The merged days are checkpointed (reliably, in the session's checkpoint
    folder) before the overwrite, so the write never reads the files it replaces.
    """
    new = entries.select("mid", "uid", "ar", "ch", "vc", "hr", "ts", "partition", "offset",
                         "dt")
    if path_exists(spark, root):
        old = spark.read.schema(DAY_TABLE_SCHEMA).parquet(root)
        days = new.select("dt").distinct()
        old = old.join(days, "dt", "left_semi")
        new = new.unionByName(old)
    merged = first_daily_visit(new, ["ts", "partition", "offset"],
                               ["uid", "ar", "ch", "vc", "hr"])
    work_root(spark)
    merged = merged.select(*[f.name for f in DAY_TABLE_SCHEMA.fields]).checkpoint()
    # Rows stay spread by (dt, mid) as the merge left them: a large day is written
    # by many tasks, each sorting by day so it keeps one file open at a time.
    (merged.sortWithinPartitions("dt").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("dt").parquet(root))
