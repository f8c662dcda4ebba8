"""Small helpers that the training-data operators share."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from shopflow.session import work_root

#: Separator of words: ASCII white space.
WORD_GAP = r"[\x20\x09-\x0D]+"


def read_table(spark, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


#: Spark's setting for removing the shuffle files of a query as soon as the query ends.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def settled(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and go on from those files, so that
    it is computed once and a lost executor costs no recomputation. Nothing reads the
    shuffle files of the steps before any more, so they go at once."""
    spark = df.sparkSession
    work_root(spark)
    before = spark.conf.get(SHUFFLE_CLEANUP, "false")
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        return df.select("*").checkpoint()
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once for each row however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def set_aside(docs: DataFrame, used: tuple[str, ...] = ("doc_id", "text")) -> tuple[DataFrame, list[Column]]:
    """``docs`` with all columns but the ``used`` ones renamed, so that none clashes with a column
    that an operator adds, and the expressions that give the columns of ``docs`` back."""
    names = {c: c if c in used else f"column {i}" for i, c in enumerate(docs.columns)}
    return docs.toDF(*names.values()), [F.col(f"`{new}`").alias(c) for c, new in names.items()]


def slices(batch: pa.RecordBatch, sizes: np.ndarray, most: int) -> Iterator[pa.RecordBatch]:
    """``batch`` cut where the ``sizes`` of its rows add up to ``most``. A larger row is alone
    or ends its slice."""
    cuts = np.flatnonzero(np.diff(sizes.cumsum() // most, prepend=0)).tolist()
    for start, end in zip([0, *cuts], [*cuts, batch.num_rows]):
        if end > start:
            yield batch.slice(start, end - start)


#: Characters of text that a task holds as Python strings at a time, unless a single text has more.
TEXT_SLICE = 2_000_000


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """``batches`` cut so that none has much more text than ``TEXT_SLICE`` characters."""
    for batch in batches:
        yield from slices(batch, pc.fill_null(pc.utf8_length(batch.column(column)), 0).to_numpy(), TEXT_SLICE)


ARROW_TYPES = {"long": pa.int64(), "int": pa.int32(), "double": pa.float64(),
               "string": pa.string(), "array<int>": pa.list_(pa.int32()), "array<double>": pa.list_(pa.float64()),
               "array<long>": pa.list_(pa.int64())}


def from_texts(docs: DataFrame, compute: Callable[[list[str | None]], list[tuple]],
               made: dict[str, str], keep: list[str]) -> DataFrame:
    """Columns ``keep`` of ``docs`` untouched, then the columns ``made`` (name to type),
    which ``compute`` returns as one tuple for each text of a batch."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            rows = compute(batch.column("text").to_pylist())
            columns = list(zip(*rows)) or [()] * len(made)
            yield pa.RecordBatch.from_arrays(
                [batch.column(name) for name in keep]
                + [pa.array(c, ARROW_TYPES[kind]) for c, kind in zip(columns, made.values())],
                names=[*keep, *made])

    types = {f.name: f.dataType.simpleString() for f in docs.schema}
    schema = ", ".join([*(f"`{c}` {types[c]}" for c in keep),
                        *(f"`{c}` {kind}" for c, kind in made.items())])
    return docs.select(*dict.fromkeys([*keep, "text"])).mapInArrow(run, schema)


def rewrite_texts(docs: DataFrame, rewrite: Callable[[str | None], str | None]) -> DataFrame:
    """``docs`` with every ``text`` rewritten; the other columns stay."""
    rest = [c for c in docs.columns if c != "text"]
    return from_texts(docs, lambda texts: [(rewrite(t),) for t in texts],
                      {"text": "string"}, rest).select(*docs.columns)


def in_fold(key: Column, folds: int) -> Column:
    """Whether a row belongs to the held-out fold: one of ``folds`` parts by the CRC-32
    of its key as text. A null key is held out, so nothing is learned from it."""
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % folds == 0, F.lit(True))


def words_of(text: str | None) -> list[bytes]:
    """Words of a text as UTF-8, with A-Z lower-cased; null has none."""
    return text.encode("utf-8", "replace").lower().split() if text else []


#: Lower-cases A-Z and turns every other ASCII character that isn't a digit or letter into a space.
TERM_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def terms_of(text: str | None) -> list[bytes]:
    """Runs of digits, letters and characters beyond ASCII as UTF-8, with A-Z lower-cased."""
    return text.encode("utf-8", "replace").translate(TERM_BYTES).split() if text else []


def item_blocks(items: DataFrame, most: int) -> Iterator[dict[str, list[str]]]:
    """Texts of ``items`` (item_id, text) by id as text, in blocks of about ``most`` characters
    each, so that what is sent to tasks at once has a bound. Rows that share an id belong to one
    item. Rows without an id or text are left out."""
    block: dict[str, list[str]] = {}
    size = 0
    rows = items.select(F.col("item_id").cast("string").alias("item_id"), "text").where("item_id is not null and text is not null")
    for row in rows.distinct().orderBy("item_id", "text").toLocalIterator():
        if size >= most and row["item_id"] not in block:
            yield block
            block, size = {}, 0
        block.setdefault(row["item_id"], []).append(row["text"])
        size += len(row["text"])
    if block:
        yield block


def hashes(items: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, items), np.uint64, len(items))


def mixed(values: np.ndarray) -> np.ndarray:
    """A well-spread 64-bit value for each of ``values`` (the splitmix64 finaliser)."""
    z = values + np.uint64(0x9E3779B97F4A7C15)
    z = (z ^ (z >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    z = (z ^ (z >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return z ^ (z >> np.uint64(31))
