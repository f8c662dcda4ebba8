"""Ranked search for the terms of many queries, by Block-Max MaxScore over shards.

Documents are indexed in shards. Within a shard they are numbered by length and cut into blocks
of 256. The postings of a term in a block are kept as packed bytes, beside the largest count of
the term in the block; with the shortest document of the block, that bounds what the term can add
to a score there.

A query keeps its best documents so far, and the worst of these sets the score to beat. Lists
whose bounds over the shard can't add up to that are non-essential: only documents of the
other, essential lists are candidates. For these, the bounds of the non-essential lists in
the candidate's block are tried before its postings are unpacked, strongest list first. Blocks
are visited by falling bound, so a shard ends at the first block that can't matter. Each task
carries a query's best documents from one shard to the next, and Spark merges those of all tasks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopflow.llm.common import item_blocks, settled, terms_of

#: Documents of a block; places within it fit a byte.
BLOCK = 256
#: Documents of a shard, and characters of text that are counted together.
SHARD, PART = 1 << 16, 2_000_000
#: Characters of query text that are searched for in one pass over the documents.
QUERIES = 2_000_000

SHARDS = ("n_docs long, n_terms long, doc_id binary, length binary, used binary, uses binary, "
          "term binary, block binary, most binary, at binary, packed binary")


def term_counts(texts: list[str | None], numbers: dict[bytes, int]) -> tuple[np.ndarray, ...]:
    """Length of every text in terms; and text, term and count of each term that is in ``numbers``."""
    found = list(map(terms_of, texts))
    lengths = np.array(list(map(len, found)), np.int64)
    known = np.concatenate([np.fromiter(map(numbers.get, words, repeat(-1)), np.int64, len(words)) for words in found])
    keys = (np.repeat(np.arange(len(texts)), lengths) * len(numbers) + known)[known >= 0]
    keys, counts = np.unique(keys, return_counts=True)
    return lengths, *np.divmod(keys, max(1, len(numbers))), counts


def width_of(most: int) -> type:
    """The narrowest type for counts of up to ``most``."""
    return np.uint8 if most < 1 << 8 else np.uint16 if most < 1 << 16 else np.uint32


def pack_shard(doc_ids: np.ndarray, lengths: np.ndarray, docs: np.ndarray, terms: np.ndarray,
               counts: np.ndarray) -> dict[str, list]:
    """One shard as a row of SHARDS: the postings of each term in each block, packed."""
    order = np.lexsort((doc_ids, lengths))
    number = np.empty_like(order)
    number[order] = np.arange(len(order))
    docs = number[docs]
    sort = np.lexsort((docs, terms))
    docs, terms, counts = docs[sort], terms[sort], counts[sort]
    block = docs // BLOCK
    starts = np.flatnonzero(np.r_[True, (terms[1:] != terms[:-1]) | (block[1:] != block[:-1])][:len(docs)])
    most = np.maximum.reduceat(counts, starts) if len(starts) else counts
    packed, at = [], [0]
    for first, end, high in zip(starts.tolist(), [*starts[1:].tolist(), len(docs)], most.tolist()):
        packed += [(docs[first:end] % BLOCK).astype(np.uint8).tobytes(), counts[first:end].astype(width_of(high)).tobytes()]
        at.append(at[-1] + len(packed[-2]) + len(packed[-1]))
    used, uses = np.unique(terms, return_counts=True)
    arrays = {"doc_id": doc_ids[order], "length": lengths[order], "used": used, "uses": uses,
              "term": terms[starts], "block": block[starts], "most": most, "at": np.array(at)}
    return {"n_docs": [int(np.count_nonzero(lengths))], "n_terms": [int(lengths.sum())],
            **{name: [a.astype(np.int64).tobytes()] for name, a in arrays.items()}, "packed": [b"".join(packed)]}


def build_shards(docs: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """Shards of ``docs`` (doc_id, text) that index the terms of ``numbers``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0
        for batch in batches:
            ends, first = np.cumsum(batch.column("size").to_numpy()), 0
            while first < batch.num_rows:
                last = max(first + 1, int(np.searchsorted(ends, (ends[first - 1] if first else 0) + PART, side="right")))
                part = batch.slice(first, last - first)
                lengths, doc, term, count = term_counts(part.column("text").to_pylist(), numbers)
                waiting.append((part.column("doc_id").to_numpy(), lengths, doc + size, term, count))
                size, first = size + len(lengths), last
                if size >= SHARD:
                    yield pa.RecordBatch.from_pydict(pack_shard(*map(np.concatenate, zip(*waiting))))
                    waiting, size = [], 0
        if waiting:
            yield pa.RecordBatch.from_pydict(pack_shard(*map(np.concatenate, zip(*waiting))))

    return (docs.where("doc_id is not null").select("doc_id", "text", F.coalesce(F.length("text"), F.lit(0)).alias("size"))
            .mapInArrow(run, SHARDS))


class Shard:
    """A shard with the bounds that the size of the corpus gives."""

    def __init__(self, row: dict, corpus: tuple[int, int]):
        arrays = {name: np.frombuffer(row[name], np.int64) for name in ("doc_id", "length", "term", "block", "most", "at")}
        self.doc_id, self.packed = arrays["doc_id"], row["packed"]
        self.terms, self.block, self.most, self.at = (arrays[name] for name in ("term", "block", "most", "at"))
        n_docs, n_terms = corpus
        # Whole and remaining parts apart, so that products stay small.
        whole, rest = divmod(90 * n_docs, max(1, n_terms))
        length = arrays["length"]
        self.damping = 10 + whole * length + rest * length // max(1, n_terms)
        self.blocks = -(-len(length) // BLOCK)
        self.bound = self.gain(self.most, self.damping[self.block * BLOCK])
        self.unpacked: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    @staticmethod
    def gain(counts: np.ndarray, damping: np.ndarray) -> np.ndarray:
        """What a term adds to a score, for a weight of 1. It grows with its count and falls with
        the length of the document."""
        return 1_000_000_000 * counts // (1000 * counts + 8 * damping)

    def postings(self, entry: int) -> tuple[np.ndarray, np.ndarray]:
        """Places in the block and gains of one term's postings there, unpacked when first needed."""
        found = self.unpacked.get(entry)
        if found is None:
            start, end, width = self.at[entry], self.at[entry + 1], width_of(self.most[entry])
            size = int(end - start) // (1 + np.dtype(width).itemsize)
            places = np.frombuffer(self.packed, np.uint8, size, start)
            counts = np.frombuffer(self.packed[start + size:end], width).astype(np.int64)
            found = places, self.gain(counts, self.damping[self.block[entry] * BLOCK + places])
            self.unpacked[entry] = found
        return found


class Best:
    """The ``k`` best documents of a query so far: highest score first, then smallest id."""

    def __init__(self, k: int):
        self.k, self.scores, self.docs = k, np.zeros(0, np.int64), np.zeros(0, np.int64)

    def least(self) -> int:
        """The lowest score that may still enter."""
        return int(self.scores[-1]) if len(self.scores) == self.k else 1

    def add(self, scores: np.ndarray, docs: np.ndarray) -> None:
        scores, docs = np.r_[self.scores, scores], np.r_[self.docs, docs]
        order = np.lexsort((docs, -scores))[:self.k]
        self.scores, self.docs = scores[order], docs[order]


def search_shard(shard: Shard, terms: list[int], weights: np.ndarray, best: Best) -> None:
    """Bring ``best`` up to date with the documents of a shard."""
    spans = [(np.searchsorted(shard.terms, t), np.searchsorted(shard.terms, t, side="right"), t) for t in terms]
    spans = [s for s in spans if s[0] < s[1] and weights[s[2]]]
    if not spans:
        return
    # Bounds and entries of each list (a row) in each block; lists by falling bound.
    bounds = np.zeros((len(spans), shard.blocks), np.int64)
    entries = np.full((len(spans), shard.blocks), -1)
    for row, (first, end, term) in enumerate(spans):
        bounds[row, shard.block[first:end]] = weights[term] * shard.bound[first:end]
        entries[row, shard.block[first:end]] = np.arange(first, end)
    order = np.argsort(-bounds.max(1), kind="stable")
    bounds, entries, weight = bounds[order], entries[order], weights[[spans[row][2] for row in order]]
    # What this list and all weaker ones can add: over the shard, and in each block.
    rest = np.r_[np.cumsum(bounds.max(1)[::-1])[::-1], 0]
    block_rest = np.vstack([np.cumsum(bounds[::-1], 0)[::-1], np.zeros(shard.blocks, np.int64)])
    for block in np.argsort(-block_rest[0], kind="stable").tolist():
        least = best.least()
        if block_rest[0, block] < least:
            return
        essential = int(np.count_nonzero(rest[:-1] >= least))
        scores = np.zeros(BLOCK, np.int64)
        for row in range(essential):
            if entries[row, block] >= 0:
                places, gains = shard.postings(entries[row, block])
                scores[places] += weight[row] * gains
        alive = scores > 0
        for row in range(essential, len(weight)):
            alive &= scores + block_rest[row, block] >= least
            if not alive.any():
                break
            if entries[row, block] >= 0:
                places, gains = shard.postings(entries[row, block])
                scores[places] += weight[row] * gains
        found = np.flatnonzero(alive & (scores >= least))
        if len(found):
            best.add(scores[found], shard.doc_id[block * BLOCK + found])


def search_block(docs: DataFrame, texts: dict[str, list[str]], k: int) -> DataFrame:
    """item_id (as text), doc_id and score of the ``k`` best documents of every task."""
    queries = {item: sorted({t for text in own for t in terms_of(text)}) for item, own in texts.items()}
    numbers = {term: n for n, term in enumerate(sorted({t for terms in queries.values() for t in terms}))}
    shards = settled(build_shards(docs, numbers))
    total = shards.agg(F.sum("n_docs"), F.sum("n_terms")).head()
    corpus = (int(total[0] or 0), int(total[1] or 0))

    def count(batches):
        uses = np.zeros(len(numbers), np.int64)
        for batch in batches:
            for used, own in zip(batch.column("used").to_pylist(), batch.column("uses").to_pylist()):
                uses[np.frombuffer(used, np.int64)] += np.frombuffer(own, np.int64)
        at = np.flatnonzero(uses)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(uses[at])], names=["term", "n"])

    weights = np.zeros(len(numbers), np.int64)
    for row in shards.select("used", "uses").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).collect():
        weights[row["term"]] = math.floor(1000 * math.log((2 * corpus[0] + 2) / (2 * row["n"] + 1)))
    wanted = [(item, [numbers[t] for t in terms]) for item, terms in queries.items() if terms]

    def run(batches):
        best = {item: Best(k) for item, _ in wanted}
        for batch in batches:
            for at in range(batch.num_rows):
                shard = Shard(batch.slice(at, 1).to_pylist()[0], corpus)
                for item, terms in wanted:
                    search_shard(shard, terms, weights, best[item])
        yield pa.RecordBatch.from_pydict({
            "item_id": pa.array([item for item, b in best.items() for _ in b.docs], pa.string()),
            "doc_id": pa.array(np.concatenate([b.docs for b in best.values()] or [np.zeros(0, np.int64)])),
            "score": pa.array(np.concatenate([b.scores for b in best.values()] or [np.zeros(0, np.int64)]))})

    return shards.mapInArrow(run, "item_id string, doc_id long, score long")


def search_ranked(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """item_id, rank (from 1), doc_id and score of the ``k`` documents that fit each item best.

    ``docs`` has doc_id and text, ``items`` item_id and text. Terms are runs of digits, letters
    and characters beyond ASCII; A-Z match a-z. A term weighs more the fewer documents hold it,
    and adds more the more often it occurs in a document, less in long ones. Documents
    without any of an item's terms aren't ranked; equal scores rank by doc_id. Items without
    terms have no rows, and rows of items that share an id are one item. Null and empty texts
    have no terms, and documents without an id take no part. Repeated documents are ranked each.
    """
    kind = items.schema["item_id"].dataType
    found = None
    for block in item_blocks(items, QUERIES):
        part = search_block(docs, block, k)
        found = part if found is None else found.unionByName(part)
    if found is None:
        found = docs.sparkSession.createDataFrame([], "item_id string, doc_id long, score long")
    # First within parts of an item's documents, so that no task meets those of all tasks.
    order = [F.desc("score"), F.asc("doc_id")]
    for keys in (["item_id", F.pmod(F.xxhash64("doc_id"), F.lit(64))], ["item_id"]):
        found = found.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))).where(F.col("rank") <= k)
    return found.select(F.col("item_id").cast(kind).alias("item_id"), "rank", "doc_id", "score")
