"""Connected components of a graph given as edges, by alternating stars."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopflow.llm.common import settled

#: Edges that a task joins at a time.
EDGES = 1 << 20


def hung_on_least(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Edges that hang every node of the edges ``a`` to ``b`` on the smallest one it is joined with."""
    nodes, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = at[:len(a)], at[len(a):]
    roots = np.arange(len(nodes))
    while True:
        ends, others = roots[a], roots[b]
        apart = ends != others
        if not apart.any():
            hung = np.flatnonzero(roots != np.arange(len(nodes)))
            return nodes[hung], nodes[roots[hung]]
        np.minimum.at(roots, np.maximum(ends, others)[apart], np.minimum(ends, others)[apart])
        while (roots[roots] != roots).any():
            roots = roots[roots]


def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Edges (a, b) with the same components as those of ``batches``, and never more of them."""
    def hung(waiting: list[pa.RecordBatch]) -> pa.RecordBatch:
        ends = [np.concatenate([batch.column(c).to_numpy() for batch in waiting]) for c in ("a", "b")]
        return pa.RecordBatch.from_arrays(list(map(pa.array, hung_on_least(*ends))), names=["a", "b"])

    waiting = []
    for batch in batches:
        waiting.append(batch)
        if sum(b.num_rows for b in waiting) >= EDGES:
            yield hung(waiting)
            waiting = []
    if waiting:
        yield hung(waiting)


def connected_components(edges: DataFrame) -> DataFrame:
    """node and root, the smallest node of its component, for every node of ``edges`` (a, b)
    but the roots themselves.

    Every round hangs the neighbours of each node on its smallest neighbour, first the larger
    ones and then the smaller ones, so long chains shrink by a constant factor. Each task joins
    the edges it has before they are dealt again, so that smaller neighbours alone are often
    enough, and that comes first. A node with very many neighbours is an ordinary skewed key.
    Rounds end when every node hangs on a root.
    """
    def star(pairs: DataFrame, larger: bool) -> DataFrame:
        """Hang the neighbours b of each a (larger ones, or smaller ones and a) on the least."""
        hung = pairs.withColumn("least", F.least("a", F.min("b").over(Window.partitionBy("a"))))
        ends = hung.where("b > a") if larger else hung.withColumn("b", F.when(F.col("b") == F.col("least"), F.col("a")).otherwise(F.col("b")))
        return ends.select(F.col("b").alias("a"), F.col("least").alias("b"))

    def unfinished(pairs: DataFrame) -> bool:
        """Whether some node hangs on two others, or on one that hangs on another itself."""
        ends = pairs.select(F.col("a").alias("node"), F.col("b").alias("up")).unionByName(
            pairs.select(F.col("b").alias("node"), F.lit(None).cast("long").alias("up")))
        return not ends.groupBy("node").agg(F.min("up").alias("least"), F.max("up").alias("most"), F.max(F.col("up").isNull()).alias("down")) \
            .where("least <> most or (down and least is not null)").isEmpty()

    def join(pairs: DataFrame) -> DataFrame:
        return pairs.mapInArrow(joined, "a long, b long")

    pairs = settled(join(star(join(edges.select("a", "b").where("a <> b")), False)))
    while unfinished(pairs):
        both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        pairs = settled(join(star(star(both, True), False)))
    return pairs.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("root"))
