"""Exact k-means over vectors that are dictionary-encoded by subvectors.

Vectors are kept in chunks. The dimensions of a chunk are cut into blocks, and each block
holds its distinct subvectors once, with a code for every vector: nothing is lost, and the
dictionary of a chunk can't outgrow the chunk. A round computes the distance of every distinct
subvector to every centroid once and sums these partial distances by code. Sums for the next
centroids come from the same dictionaries, by counting how often a cluster uses each code.

All arithmetic is on whole numbers, so a result doesn't depend on the order of the rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopflow.llm.common import settled

#: Vectors of a chunk, at most. Codes of its dictionaries fit 16 bits.
CHUNK = 10_000
#: Scaled components stay below this, so that squared distances of up to 64 of them fit 64 bits.
MOST = 1 << 27
LONGEST = (1 << 63) - 1

CHUNKS = "vec_id array<long>, width int, sizes array<int>, entries binary, codes binary"


def encode(values: np.ndarray) -> tuple[int, list[np.ndarray], list[np.ndarray]]:
    """Width of the blocks, and for each block its distinct subvectors and the vectors' codes.

    Neighbouring blocks are joined for as long as that makes a round cheaper: entries cost
    their width, codes cost one addition a vector.
    """
    columns = [np.unique(column, return_inverse=True) for column in values.T]
    width, entries, codes = 1, [c[0][:, None] for c in columns], [c[1] for c in columns]
    cost = lambda found: sum(map(np.size, found)) + len(values) * len(found)
    while len(entries) % 2 == 0:
        wider, joined = [], []
        for at in range(0, len(entries), 2):
            pair, code = np.unique(codes[at] * len(entries[at + 1]) + codes[at + 1], return_inverse=True)
            left, right = np.divmod(pair, len(entries[at + 1]))
            wider.append(np.hstack([entries[at][left], entries[at + 1][right]]))
            joined.append(code)
        if cost(wider) >= cost(entries):
            break
        width, entries, codes = 2 * width, wider, joined
    return width, entries, codes


def encode_chunks(vectors: DataFrame, dimensions: int, scale: float) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, CHUNK):
                part = batch.slice(at, CHUNK)
                values = part.column("vector").flatten().to_numpy().reshape(-1, dimensions)
                width, entries, codes = encode(np.floor(scale * values).astype(np.int64))
                yield pa.RecordBatch.from_pydict({
                    "vec_id": pa.array([part.column("vec_id").to_pylist()], pa.list_(pa.int64())),
                    "width": pa.array([width], pa.int32()),
                    "sizes": pa.array([list(map(len, entries))], pa.list_(pa.int32())),
                    "entries": [b"".join(e.astype(np.int32).tobytes() for e in entries)],
                    "codes": [b"".join(c.astype(np.uint16).tobytes() for c in codes)]})

    return vectors.mapInArrow(run, CHUNKS)


class Chunk:
    """One chunk's dictionaries and codes."""

    def __init__(self, row: dict):
        self.vec_ids, sizes, width = row["vec_id"], row["sizes"], row["width"]
        flat = np.frombuffer(row["entries"], np.int32).astype(np.int64).reshape(-1, width)
        self.entries = np.split(flat, np.cumsum(sizes)[:-1])
        self.codes = np.frombuffer(row["codes"], np.uint16).reshape(len(sizes), -1)

    def assign(self, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest centroid of every vector (of equal ones the first) and its squared distance."""
        width = self.entries[0].shape[1]
        total = np.zeros((self.codes.shape[1], len(centroids)), np.int64)
        for at, (entries, codes) in enumerate(zip(self.entries, self.codes)):
            block = centroids[:, at * width:(at + 1) * width]
            partial = ((entries[:, None] - block) ** 2).sum(2)
            total += partial[codes]
        nearest = total.argmin(1)
        return nearest, total[np.arange(len(total)), nearest]

    def sums(self, cluster: np.ndarray, count: int) -> np.ndarray:
        """Componentwise sums of the vectors of each cluster."""
        found = []
        for entries, codes in zip(self.entries, self.codes):
            uses = np.bincount(cluster * len(entries) + codes, minlength=count * len(entries))
            found.append(uses.reshape(count, -1) @ entries)
        return np.hstack(found)


def chunks_of(batches: Iterator[pa.RecordBatch]) -> Iterator[Chunk]:
    for batch in batches:
        for at in range(batch.num_rows):
            yield Chunk(batch.slice(at, 1).to_pylist()[0])


def summarise(chunks: DataFrame, centroids: np.ndarray) -> tuple[np.ndarray, list[list[int]], list[int]]:
    """Size, componentwise sums and summed distances of every cluster. Each task adds up its
    own chunks, so a few rows a task are shuffled."""
    count, dimensions = centroids.shape

    def run(batches):
        # One row for each cluster: its size, summed distances and componentwise sums.
        total = np.zeros((count, 2 + dimensions), object)
        for chunk in chunks_of(batches):
            cluster, distance = chunk.assign(centroids)
            high, low = (np.bincount(cluster, half, count) for half in np.divmod(distance, 1 << 32))
            total[:, 0] += np.bincount(cluster, minlength=count)
            total[:, 1] += high.astype(np.int64).astype(object) * (1 << 32) + low.astype(np.int64)
            total[:, 2:] += chunk.sums(cluster, count)
        places = [(c, at) for c, at in np.ndindex(total.shape) if total[c, at]]
        yield pa.RecordBatch.from_pydict({
            "cluster": pa.array([c for c, _ in places], pa.int32()),
            "place": pa.array([at for _, at in places], pa.int32()),
            "value": pa.array([str(total[p]) for p in places], pa.string())})

    rows = (chunks.mapInArrow(run, "cluster int, place int, value string").groupBy("cluster", "place")
            .agg(F.sum(F.col("value").cast("decimal(38,0)")).alias("value")).collect())
    found = [[0] * (2 + dimensions) for _ in range(count)]
    for row in rows:
        found[row["cluster"]][row["place"]] = int(row["value"])
    return np.array([f[0] for f in found]), [f[2:] for f in found], [f[1] for f in found]


def usable(vector: Column, dimensions: int, scale: float) -> Column:
    """Whether a vector takes part: all its components are there and finite, and a squared
    distance of such vectors fits a long."""
    fits = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double") * scale) < MOST, F.lit(False)))
    return F.coalesce((F.size(vector) == dimensions) & fits, F.lit(False))


def cluster_vectors(vectors: DataFrame, count: int = 8, rounds: int = 10, dimensions: int = 64,
                    scale: float = 1024.0, seed: int = 3) -> DataFrame:
    """vec_id, cluster, distance (squared), cluster_inertia, inertia and centroid_sha256 for each
    row of ``vectors`` (vec_id, embedding) that takes part.

    Components are scaled and rounded down to whole numbers. The first centroids are the
    ``count`` vectors whose ids, hashed with ``seed``, come first; all of them, if fewer take
    part. Each round moves every centroid to its vectors' mean, rounded down; one without
    vectors stays. Of equally near centroids the first is taken. Vectors that are null, of
    another length, or hold a component that is null, not finite or 2^27 and more when scaled
    take no part. A row without an id is assigned but never starts a cluster before others.
    Repeated rows are rows of their own. ``centroid_sha256`` is the hash of the final
    centroid's components in decimal, joined by commas. A sum too large for a long is given as
    the largest one.
    """
    if dimensions > 64:
        raise ValueError("squared distances of more than 64 components may not fit 64 bits")
    kept = vectors.where(usable(F.col("embedding"), dimensions, scale)).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("vector"))
    key = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = kept.orderBy(key.asc_nulls_last(), "vector").limit(count).collect()
    chunks = settled(encode_chunks(kept, dimensions, scale))
    centroids = np.floor(scale * np.array([r["vector"] for r in first], float).reshape(-1, dimensions)).astype(np.int64)
    inertias = [0] * len(first)
    for _ in range(rounds if first else 0):
        sizes, sums, _ = summarise(chunks, centroids)
        for at in np.flatnonzero(sizes):
            centroids[at] = [total // int(sizes[at]) for total in sums[at]]
    if first:
        inertias = summarise(chunks, centroids)[2]
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]

    def run(batches):
        for chunk in chunks_of(batches):
            cluster, distance = chunk.assign(centroids)
            yield pa.RecordBatch.from_pydict({
                "vec_id": pa.array(chunk.vec_ids, pa.int64()), "cluster": pa.array(cluster.astype(np.int32)),
                "distance": pa.array(distance),
                "cluster_inertia": pa.array([min(inertias[c], LONGEST) for c in cluster], pa.int64()),
                "inertia": pa.array([min(sum(inertias), LONGEST)] * len(cluster), pa.int64()),
                "centroid_sha256": pa.array([digests[c] for c in cluster], pa.string())})

    return chunks.mapInArrow(run, "vec_id long, cluster int, distance long, cluster_inertia long, "
                                  "inertia long, centroid_sha256 string")
