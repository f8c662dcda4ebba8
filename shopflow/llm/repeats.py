"""Removal of long passages that an earlier document holds already, by a run-length index.

A passage of ``length`` bytes always holds an anchor: the 16-byte gram whose hash is the
least of the passage's grams. Equal passages choose equal anchors, so only texts around an
anchor that several documents hold need comparing. Most of those are settled by a hash of
the anchor's surroundings: where an earlier document has the same, everything there repeats.

What is left, anchors with differing surroundings, is indexed in bounded shards by a
run-compressed Burrows-Wheeler transform: texts in the order of what follows, equal
neighbours kept as one run with one sample, the first document. Stepping to the left from
the anchors tells for each place whether its match with an earlier document is long enough.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.llm.common import mixed, settled

GRAM = 16
#: Surroundings that one shard holds on average, and most of one anchor within a shard.
SHARD, CROWD = 20_000, 20_000
#: Value of each byte for hashing; the last one stands for places outside a text.
BYTES = mixed(np.arange(257, dtype=np.uint64))
#: Bytes of text that are hashed together, so that the arrays stay in a processor's cache.
PART = 200_000


def slide(values: np.ndarray, width: int, take) -> np.ndarray:
    """``take`` (minimum or maximum) of every ``width`` neighbours."""
    size = 1
    while 2 * size <= width:
        values = take(values[:-size], values[size:])
        size *= 2
    return take(values[:len(values) - width + size], values[width - size:]) if size < width else values


def joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    both = left * np.uint64(0xD6E8FEB86659FD93) + right
    return both ^ both >> np.uint64(32)


class Anchors:
    """Anchors of several texts: the text that each belongs to, its place there, its hash,
    and the hash of its surroundings, which are all bytes of the passages that may choose it."""

    def __init__(self, texts: list[bytes], length: int):
        self.around = around = length - GRAM
        sizes, gap = np.array(list(map(len, texts)), np.int64), 2 * length
        starts = np.r_[0, (sizes + gap).cumsum()][:-1] + gap
        grams = BYTES[np.frombuffer(b"".join(texts), np.uint8)]
        values = np.full(int(sizes.sum()) + gap * (len(texts) + 1), BYTES[256])
        ends = sizes.cumsum()
        for start, end, size in zip(starts.tolist(), ends.tolist(), sizes.tolist()):
            values[start:start + size] = grams[end - size:end]
        for size in (1, 2, 4, 8):
            values = joined(values[:-size], values[size:])
        order = (values * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
        least = slide(order, around + 1, np.minimum)
        # Only passages that lie within a text choose anchors.
        last = 0
        for start, size in zip(starts.tolist(), sizes.tolist()):
            least[last:start] = 0
            last = start + max(0, size - length + 1)
        least[last:] = 0
        most = slide(np.r_[np.zeros(around, np.uint32), least], around + 1, np.maximum)
        at = np.flatnonzero(most == order[:len(most)])
        self.owner = np.searchsorted(starts, at, side="right") - 1
        self.place = at - starts[self.owner]
        self.hash = mixed(values[at]).view(np.int64)
        whole = values[at + length - GRAM]
        for offset in range(-around, length - GRAM, GRAM):
            whole = mixed(whole ^ values[at + offset])
        self.whole = whole.view(np.int64)


def in_parts(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Slices of a batch with about PART bytes of text, at least one row each."""
    sizes = np.fromiter((len(x) for x in batch.column("bytes").to_pylist()), np.int64, batch.num_rows).cumsum()
    first = 0
    while first < batch.num_rows:
        done = sizes[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(sizes, done + PART, side="right")))
        yield batch.slice(first, last - first)
        first = last


def anchors_of(docs: DataFrame, length: int) -> DataFrame:
    """anchor, whole (hash of its surroundings) and doc_id of all anchors."""
    def run(batches):
        for part in (part for batch in batches for part in in_parts(batch)):
            found = Anchors(part.column("bytes").to_pylist(), length)
            yield pa.RecordBatch.from_arrays(
                [pa.array(found.hash), pa.array(found.whole), part.column("doc_id").take(pa.array(found.owner))],
                names=["anchor", "whole", "doc_id"])

    return docs.where("doc_id is not null").mapInArrow(run, "anchor long, whole long, doc_id long")


def shared_anchors(anchors: DataFrame) -> DataFrame:
    """For each document, ``settled``: surroundings that an earlier document has too, and
    ``open``: anchors that others have as well, but with other surroundings.

    Rows are ordered by anchor, surroundings and document and cut into ranges, so one very
    common anchor spreads over many tasks. Where a group may go on in the next batch, it
    counts as open, which costs a comparison but changes no result.
    """
    def run(batches):
        for batch in batches:
            if not batch.num_rows:
                continue
            anchor, whole, doc = (batch.column(c).to_numpy() for c in ("anchor", "whole", "doc_id"))
            new = np.r_[True, anchor[1:] != anchor[:-1]]
            fresh = new | np.r_[True, whole[1:] != whole[:-1]]
            group, firsts = new.cumsum() - 1, np.flatnonzero(fresh)
            several = np.bincount(group[firsts]) > 1
            several[[0, -1]] = True
            later = doc > doc[firsts][fresh.cumsum() - 1]
            is_open = ~later & several[group]
            kept = later | is_open
            yield pa.RecordBatch.from_arrays(
                [pa.array(doc[kept]), pa.array(np.where(later, whole, anchor)[kept]), pa.array(is_open[kept])],
                names=["doc_id", "hash", "open"])

    order = ["anchor", "whole", "doc_id"]
    found = (anchors.repartitionByRange(*order).sortWithinPartitions(*order)
             .mapInArrow(run, "doc_id long, hash long, open boolean"))
    return found.groupBy("doc_id").agg(
        F.collect_list(F.when(~F.col("open"), F.col("hash"))).alias("settled"),
        F.collect_set(F.when(F.col("open"), F.col("hash"))).alias("open"))


def common_prefixes(rows: np.ndarray):
    """For byte rows of one width, a function that numbers them by their first ``depth`` bytes,
    in the order of those bytes."""
    order = np.ascontiguousarray(rows).view(f"S{rows.shape[1]}").ravel().argsort(kind="stable")
    ranked = rows[order]
    same = ranked[1:] == ranked[:-1]
    common = np.r_[0, np.where(same.all(1), rows.shape[1], same.argmin(1))]

    def numbers(depth: int) -> np.ndarray:
        found = np.empty(len(order), np.int64)
        found[order] = (common < depth).cumsum()
        return found

    return numbers


def repeated_places(pieces: list[bytes], anchors: np.ndarray, docs: np.ndarray, length: int) -> np.ndarray:
    """For each piece, a bit for each place where a passage begins that an earlier document holds.

    ``anchors`` are the places of the anchors. All passages around them are covered by steps
    to the left from the anchor. Each step writes down the transform, which lists what stands
    before the rest of a passage, in the order of that rest. Equal neighbours become one run,
    and the sample of a run is its first document.
    """
    sizes, around = np.array(list(map(len, pieces)), np.int64), length - GRAM
    at = (sizes.cumsum() - sizes + anchors + around)[:, None]
    text = np.r_[np.zeros(around, np.uint8), np.frombuffer(b"".join(pieces), np.uint8), np.zeros(length, np.uint8)]
    rest = common_prefixes(text[at + np.arange(length)])
    before = common_prefixes(text[at - 1 - np.arange(around)])
    bits = np.zeros(len(pieces), np.int64)
    for step in range(around + 1):
        rows = np.flatnonzero((anchors >= step) & (sizes - anchors >= length - step))
        if not len(rows):
            continue
        transform = (rest(length - step) << 32 | before(step))[rows]
        order = transform.argsort(kind="stable")
        transform, rows = transform[order], rows[order]
        runs = np.flatnonzero(np.r_[True, transform[1:] != transform[:-1]])
        samples = np.minimum.reduceat(docs[rows], runs)
        found = rows[docs[rows] > np.repeat(samples, np.diff(np.r_[runs, len(rows)]))]
        bits[found] |= np.int64(1) << (anchors[found] - step)
    return bits


def surroundings(docs: DataFrame, length: int) -> DataFrame:
    """anchor, whole, doc_id, place and piece of the anchors that ``open`` of ``docs`` names:
    the surrounding bytes, and the anchor's place in them."""
    def run(batches):
        for part in (part for batch in batches for part in in_parts(batch)):
            texts = part.column("bytes").to_pylist()
            found = Anchors(texts, length)
            wanted = part.column("open")
            owners = np.repeat(np.arange(len(texts)), wanted.value_lengths().fill_null(0).to_numpy())
            keys = mixed(wanted.flatten().to_numpy().view(np.uint64)) ^ owners.astype(np.uint64)
            at = np.flatnonzero(np.isin(mixed(found.hash.view(np.uint64)) ^ found.owner.astype(np.uint64), keys))
            pieces = [texts[owner][max(0, place - found.around):place + length]
                      for owner, place in zip(found.owner[at].tolist(), found.place[at].tolist())]
            yield pa.RecordBatch.from_arrays(
                [pa.array(found.hash[at]), pa.array(found.whole[at]),
                 part.column("doc_id").take(pa.array(found.owner[at])),
                 pa.array(np.minimum(found.place[at], found.around)), pa.array(pieces, pa.binary())],
                names=["anchor", "whole", "doc_id", "place", "piece"])

    return docs.mapInArrow(run, "anchor long, whole long, doc_id long, place long, piece binary")


def repeated_in_shards(pieces: DataFrame, shards: int, length: int) -> DataFrame:
    """doc_id, whole and bits (places in the piece where a passage of an earlier document
    begins), by one run-length index for each shard of anchors."""
    def run(shard: pa.Table) -> pa.Table:
        docs = shard["doc_id"].to_numpy()
        bits = repeated_places(shard["piece"].to_pylist(), shard["place"].to_numpy(), docs, length)
        at = np.flatnonzero(bits)
        return pa.table({"doc_id": docs[at], "whole": shard["whole"].to_numpy()[at], "bits": bits[at]})

    return (pieces.withColumn("shard", F.pmod(F.xxhash64("anchor"), F.lit(shards)))
            .groupBy("shard").applyInArrow(run, "doc_id long, whole long, bits long"))


def repeated_in_crowds(pieces: DataFrame, length: int) -> DataFrame:
    """The same for anchors that too many documents hold for one shard: here equal passages
    are reduced to their first document before they meet."""
    starts = F.sequence(F.lit(0), F.octet_length("piece") - length)
    passages = (pieces.select("doc_id", "whole", "piece", F.explode(starts).alias("at"))
                .select("doc_id", "whole", "at", F.substring("piece", F.col("at") + 1, F.lit(length)).alias("passage"))
                .select("doc_id", "whole", "at", F.xxhash64("passage").alias("a"), F.xxhash64(F.lit(1), "passage").alias("b")))
    first = passages.groupBy("a", "b").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")).where("n > 1")
    return (passages.join(first, ["a", "b"]).where("doc_id > first").groupBy("doc_id", "whole")
            .agg(F.bit_or(F.expr("shiftleft(1L, at)")).alias("bits")))


REPORT = "n_bytes long, n_removed long, n_spans long, kept_sha256 string"


def cut_repeats(docs: DataFrame, length: int) -> DataFrame:
    """Report on each text after the passages that ``settled``, ``wholes`` and ``bits`` name are cut."""
    def run(batches):
        for part in (part for batch in batches for part in in_parts(batch)):
            texts = part.column("bytes").to_pylist()
            rows = [(len(t), 0, 0, None) for t in texts]
            settled_ones, wholes, bits = (part.column(c).to_pylist() for c in ("settled", "wholes", "bits"))
            marked = [i for i in range(len(texts)) if settled_ones[i] or wholes[i]]
            found = Anchors([texts[i] for i in marked], length)
            ends = np.searchsorted(found.owner, np.arange(len(marked)), side="right").tolist()
            for i, first, last in zip(marked, [0, *ends], ends):
                rows[i] = report(texts[i], found.place[first:last], found.whole[first:last],
                                 settled_ones[i] or [], wholes[i] or [], bits[i] or [], length)
            columns = list(zip(*((*r[:3], r[3] or hashlib.sha256(t).hexdigest()) for r, t in zip(rows, texts))))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), *map(pa.array, columns)],
                                             names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    return docs.mapInArrow(run, f"doc_id long, {REPORT}")


def report(text: bytes, places: np.ndarray, wholes: np.ndarray, settled_ones: list[int],
           partly: list[int], bits: list[int], length: int) -> tuple:
    """Size of a text, bytes and spans removed from it, and the SHA-256 of what is left."""
    around = length - GRAM
    change = np.zeros(len(text) + 1, np.int64)
    at = places[np.isin(wholes, settled_ones)]
    np.add.at(change, np.maximum(at - around, 0), 1)
    np.add.at(change, np.minimum(at + length, len(text)), -1)
    starts_of = dict(zip(partly, bits))
    for place, whole in zip(places.tolist(), wholes.tolist()):
        found = starts_of.get(whole, 0)
        start = max(0, place - around)
        while found:
            low = (found & -found).bit_length() - 1
            change[start + low] += 1
            change[start + low + length] -= 1
            found &= found - 1
    removed = change.cumsum()[:-1] > 0
    spans = int(np.count_nonzero(removed[1:] & ~removed[:-1])) + int(removed[:1].sum())
    kept = np.frombuffer(text, np.uint8)[~removed].tobytes()
    return len(text), int(removed.sum()), spans, hashlib.sha256(kept).hexdigest()


def remove_repeats(docs: DataFrame, length: int = 50) -> DataFrame:
    """For each row of ``docs`` (doc_id, text): doc_id, n_bytes, n_removed, n_spans and the
    SHA-256 of the bytes that are left (kept_sha256).

    Every byte of the UTF-8 text goes that lies in a passage of ``length`` bytes (32 to 78)
    which a document with a smaller doc_id holds too. A null text is empty. Rows that share a
    doc_id don't count as earlier than each other; rows without one stay whole. Passages are
    told apart by 64-bit hashes of their surroundings.
    """
    if not 2 * GRAM <= length <= GRAM + 62:
        raise ValueError(f"length must be from {2 * GRAM} to {GRAM + 62}")
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("bytes"))
    shared = settled(shared_anchors(anchors_of(texts, length)))
    size = shared.agg(F.sum(F.size("open"))).head()[0] or 0
    crowded = (shared.select(F.explode("open").alias("anchor")).groupBy("anchor").count()
               .where(F.col("count") > CROWD).select("anchor"))
    joined_texts = texts.join(shared, "doc_id", "left")
    pieces = surroundings(joined_texts.where(F.size("open") > 0), length)
    if crowded.isEmpty():
        repeated = repeated_in_shards(pieces, 1 + size // SHARD, length)
    else:
        crowded = settled(crowded)
        repeated = repeated_in_shards(pieces.join(crowded, "anchor", "left_anti"), 1 + size // SHARD, length).unionByName(
            repeated_in_crowds(pieces.join(crowded, "anchor", "left_semi"), length))
    partly = repeated.groupBy("doc_id").agg(F.collect_list(F.struct("whole", "bits")).alias("found")).select(
        "doc_id", F.col("found.whole").alias("wholes"), F.col("found.bits").alias("bits"))
    return cut_repeats(joined_texts.join(partly, "doc_id", "left"), length)
