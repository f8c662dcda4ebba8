"""Exact join of documents by the Jaccard similarity of their word n-grams.

Jaccard distance is a metric, so documents can be divided around pivots: each belongs to
the region of its nearest pivot, and also to every region whose pivot is less than twice
the join radius farther away. By the triangle inequality, two documents within the radius
then share a region. Regions are divided again until one task can compare a region's
documents exactly. A region that pivots don't divide is compared in pairs of blocks instead,
without those pairs of which all documents are linked already through the pivots.

Unrelated texts are at distance 1 of any pivot, which divides nothing. So the join first
finds families: the n-grams of a document are dealt into more segments than two linked
documents can differ in, hence these agree on some whole segments. Documents that share a
passage can agree on a segment of nothing else. So a document that has fewer segments in common
with any others than a link takes is left out, and only the rarest segments count: with those of
two linked documents in the same order, rarest first, the first ones of both have one in common.
Families are the components of "agrees on such a segment"; no link leaves a family, and most
have one member.

Very large families are divided by rare n-grams in the same way before pivots are chosen.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopflow.llm.common import from_texts, hashes, mixed, set_aside, settled, slices, text_slices, words_of
from shopflow.llm.components import connected_components

#: Most documents that one task compares with each other, and pivots of a larger region.
REGION, PIVOTS = 1600, 6
#: Families of more than this many times ``REGION`` are divided by rare items first. Smaller ones
#: are compared sooner than their items are counted.
MANY = 4
#: A region whose parts keep more than this share of it isn't divided by pivots.
SHRINK = 0.6
#: Counters of how often n-grams occur in large families. Their number bounds what tasks are sent.
COUNTERS = 1 << 18
#: An item whose counter exceeds this, and four times the average, is common.
COMMON = 1000
#: Items that a task sorts at a time, unless a single set has more.
SLICE = 500_000


def shingles(text: str | None, width: int) -> np.ndarray:
    """Sorted hashes of a text's distinct ``width``-word shingles. A text with fewer words has
    its whole sequence as one; a text without words has none."""
    words = hashes(words_of(text))
    if not len(words):
        return words
    count = max(1, len(words) - width + 1)
    joined = np.full(count, len(words) if len(words) < width else width, np.uint64)
    for i in range(min(width, len(words))):
        joined = mixed(joined ^ words[i:i + count])
    return np.unique(joined)


@lru_cache(None)
def segment_counts(threshold: int, sizes: int = 1 << 34) -> tuple[list[int], list[tuple[int, int]]]:
    """Lower bounds of size classes, and for each class its number of segments and how many of
    those may be empty, which is far more than chance leaves empty. Linked sets lie in the same class or in neighbouring ones. Sets of
    classes with 0 segments are linked with equal sets only."""
    bounds, counts = [1], []
    while bounds[-1] < sizes:
        bounds.append(100 * bounds[-1] // threshold + 1)
        small = bounds[-1] - 1
        differ = (small + 100 * small // threshold) * (100 - threshold) // (100 + threshold)
        spare, needed = 1, 2.0
        while spare < needed and spare <= 2 * differ:
            spare = math.ceil(needed)
            empty = (differ + 1 + spare) * math.exp(-bounds[-2] / (differ + 1 + spare))
            needed = empty + 4 * math.sqrt(empty) + 1
        counts.append((differ + 1 + spare, spare) if differ else (0, 0))
    return bounds, counts


def segment_keys(items: np.ndarray, threshold: int) -> np.ndarray:
    """A key for each segment of a set, equal where two sets of near sizes have the same items.

    Linked sets have more equal segments than may be empty. A set with more empty segments
    than that also gets a key for each empty one, so equal segments always give an equal key.
    """
    found = [keys for _, keys, _ in segments_of(items, threshold)]
    return np.concatenate(found) if found else items[:0]


def segments_of(items: np.ndarray, threshold: int) -> Iterator[tuple[int, np.ndarray, int]]:
    """For both size classes that linked sets may share: the class, the keys of a set's segments,
    and how many of these every linked set of that class has as well."""
    bounds, counts = segment_counts(threshold)
    own = int(np.searchsorted(bounds, len(items), side="right")) - 1
    for size_class in (own - 1, own):
        segments, spare = counts[size_class] if size_class >= 0 else (0, 0)
        if not segments:
            continue
        segment = (items >> np.uint64(32)) * np.uint64(segments) >> np.uint64(32)
        starts = np.flatnonzero(np.r_[True, segment[1:] != segment[:-1]])
        tag = mixed(segment[starts] ^ np.uint64(size_class << 40))
        keys = mixed(np.add.reduceat(mixed(items), starts) ^ tag)
        if segments - len(starts) > spare:
            empty = np.setdiff1d(np.arange(segments, dtype=np.uint64), segment[starts])
            keys = np.concatenate([keys, mixed(mixed(empty ^ np.uint64(size_class << 40)))])
        # Linked sets differ in fewer segments than there are besides the spare ones.
        yield size_class, keys, max(1, len(starts) - (segments - spare - 1))


def set_key(items: np.ndarray) -> int | None:
    """A 64-bit key that equal sets share; None for an empty set."""
    if not len(items):
        return None
    return int(mixed(np.add.reduce(mixed(items), keepdims=True) ^ np.uint64(len(items))).view(np.int64)[0])


def linked_roots(sets: list[np.ndarray], threshold: int) -> np.ndarray:
    """For each set, the first set of its component by links within the list."""
    sizes = np.array(list(map(len, sets)))
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, item, uses = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = uses > 1
    column = (np.cumsum(shared) - 1)[item]
    owner, column = owner[shared[item]], column[shared[item]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((len(sets), len(sets)), np.float32)  # exact up to 16 million shared items
    for first in range(0, int(shared.sum()), 4096):
        a, b = np.searchsorted(column, (first, first + 4096))
        part = np.zeros((len(sets), 4096), np.float32)
        part[owner[a:b], column[a:b] - first] = 1
        common += part @ part.T
    total = sizes[:, None] + sizes - common
    linked = (100 * common.astype(np.float64) >= threshold * total) | np.eye(len(sets), dtype=bool)
    roots = np.arange(len(sets))
    while True:
        least = np.where(linked, roots, len(sets)).min(1)
        least = least[least]
        if (least == roots).all():
            return roots
        roots = least


def combined(keys: np.ndarray, nodes: np.ndarray) -> pa.RecordBatch:
    """Rows (key, node) with one row for each of ``keys``. Nodes that shared one share a key of
    their own with its smallest node instead, so they stay linked and no key has many rows."""
    order = np.argsort(keys)
    keys, nodes = keys[order], nodes[order]
    first = np.diff(keys, prepend=~keys[:1]) != 0
    starts = np.flatnonzero(first)
    least = np.minimum.reduceat(nodes, starts) if len(nodes) else nodes
    other = least[np.cumsum(first) - 1]
    apart = nodes != other
    pair, at = np.unique(mixed(nodes[apart].view(np.uint64) ^ mixed(other[apart].view(np.uint64))), return_index=True)
    return pa.RecordBatch.from_arrays(
        [pa.array(np.concatenate([keys[starts], pair, pair]).view(np.int64)),
         pa.array(np.concatenate([least, nodes[apart][at], other[apart][at]]))], names=["key", "node"])


def families_of(dealt: DataFrame) -> DataFrame:
    """node and root for the components of nodes that share a key, of rows (key, node).
    Nodes that share none are left out."""
    least = F.min("node").over(Window.partitionBy("key"))
    families = settled(connected_components(
        dealt.select(F.col("node").alias("a"), least.alias("b")).where("a <> b")))
    return families.unionByName(families.select(F.col("root").alias("node"), "root").distinct())


def rarest(dealt: DataFrame, uses: Column, *owner: str) -> DataFrame:
    """Rows (key, node) of which linked sets have one in common, from rows (key, node, needed) and
    the columns ``owner`` that tell sets apart. Linked sets have ``needed`` of their keys in common,
    so these are the rarest ones by ``uses``, without as many as may be left over."""
    shared = F.sort_array(F.collect_set(F.struct(uses.alias("uses"), "key")))
    return (dealt.groupBy(*owner, "needed").agg(shared.alias("shared")).where(F.size("shared") >= F.col("needed"))
            .select("node", F.explode(F.slice("shared", F.lit(1), (F.size("shared") - F.col("needed") + 1).cast("int"))).alias("item"))
            .select("item.key", "node"))


def divide_by_rare_items(regions: DataFrame, threshold: int) -> DataFrame:
    """Regions (region, node, items) divided into the components of sets that share one of
    their rarest items. Sets that share none have no link and are left out.

    Items are counted exactly, as most are in one set only and these say at once that a set
    has no link. Very common ones are told by rough counters before, and come last.
    """
    def parts(batches):
        for batch in batches:
            sizes = batch.column("items").value_lengths().to_numpy().astype(np.int64)
            yield from slices(batch, sizes, SLICE)

    def flat(batch: pa.RecordBatch) -> np.ndarray:
        return batch.column("items").flatten().to_numpy().view(np.uint64)

    def count(batches):
        uses = np.zeros(COUNTERS, np.int64)
        for batch in parts(batches):
            uses += np.bincount((flat(batch) % np.uint64(COUNTERS)).astype(np.int64), minlength=COUNTERS)
        at = np.flatnonzero(uses)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(uses[at])], names=["counter", "n"])

    found = regions.mapInArrow(count, "counter long, n long").groupBy("counter").agg(F.sum("n").alias("n")).toArrow()
    uses = np.zeros(COUNTERS, np.int64)
    uses[found["counter"].to_numpy()] = found["n"].to_numpy()
    uses[uses <= max(COMMON, 4 * uses.mean())] = 0
    shared = regions.sparkSession.sparkContext.broadcast(uses)

    def deal(batches):
        for batch in parts(batches):
            items, sizes = flat(batch), batch.column("items").value_lengths().to_numpy().astype(np.int64)
            owner = np.repeat(np.arange(len(sizes)), sizes)
            region, node = (batch.column(c).to_numpy()[owner] for c in ("region", "node"))
            common = shared.value[(items % np.uint64(COUNTERS)).astype(np.int64)]
            # Linked sets have ``threshold`` hundredths of either in common.
            yield pa.RecordBatch.from_arrays(
                [pa.array(mixed(items ^ mixed(region.view(np.uint64))).view(np.int64)), pa.array(node),
                 pa.array((-(-threshold * sizes // 100))[owner]), pa.array(common), pa.array(np.where(common > 0, node, 0))],
                names=["key", "node", "needed", "common", "apart"])

    # A common item isn't counted again: each of its rows is apart.
    counted = F.count("*").over(Window.partitionBy("key", "apart"))
    dealt = (regions.mapInArrow(deal, "key long, node long, needed long, common long, apart long")
             .withColumn("uses", F.greatest("common", counted)).where("uses > 1"))

    def combine(batches):
        for batch in batches:
            yield combined(batch.column("key").to_numpy().view(np.uint64), batch.column("node").to_numpy())

    families = families_of(rarest(dealt, F.col("uses"), "node").mapInArrow(combine, "key long, node long"))
    return (regions.select("node", "items").join(with_sizes(families, "root"), "node")
            .select(F.col("root").alias("region"), "size", "node", "items"))


def with_sizes(groups: DataFrame, name: str) -> DataFrame:
    """``groups`` with ``size``, the number of rows that share a value of column ``name``."""
    return groups.withColumn("size", F.count("*").over(Window.partitionBy(name)))


def numbers(count: Column) -> Column:
    """0, 1, ... for ``count`` numbers."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array().cast("array<int>"))


def divide(regions: DataFrame, threshold: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Regions (region, size, node, items) that one task can compare, the rest, divided around
    pivots, and links (a, b) found on the way.

    In a region of near copies, most sets link to a pivot, and sets that link to several join
    these. Sets of the largest such component, its core, need no comparison with each other; they
    are compared with the others by pairs of blocks. So is a region that pivots don't divide.
    """
    small, large = regions.where(F.col("size") <= REGION).drop("size"), regions.where(F.col("size") > REGION)
    if large.isEmpty():
        return small, large, small.sparkSession.createDataFrame([], "a long, b long")
    rank = F.row_number().over(Window.partitionBy("region").orderBy(F.xxhash64("node", "region"), "node"))
    pivots = (large.withColumn("rank", rank).where(F.col("rank") <= PIVOTS).groupBy("region")
              .agg(F.collect_list("items").alias("pivots")))
    reach = 2 * (1 - threshold / 100) + 1e-9

    def near(batches):
        for batch in batches:
            found, links = [], []
            for items, around in zip(batch.column("items"), batch.column("pivots")):
                own, others = items.values.to_numpy(), [p.values.to_numpy() for p in around]
                common = np.array([len(np.intersect1d(own, p, assume_unique=True)) for p in others])
                total = len(own) + np.array(list(map(len, others))) - common
                far = 1 - common / total
                found.append(np.flatnonzero(far <= far.min() + reach).astype(np.int32))
                links.append(int((100 * common >= threshold * total) @ (1 << np.arange(len(others)))))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("region", "size", "node", "items")),
                 pa.array(found, pa.list_(pa.int32())), pa.array(links, pa.int32())],
                names=["region", "size", "node", "items", "near", "linked"])

    placed = settled(large.join(pivots, "region").select("region", "size", "node", "items", "pivots").mapInArrow(
        near, "region long, size long, node long, items array<long>, near array<int>, linked int"))
    # Pivots are bits: the core grows from the most common bits by all that share one with it.
    grown = lambda core, _: F.aggregate("masks", core, lambda c, m: F.when(c.bitwiseAND(m) != 0, c.bitwiseOR(m)).otherwise(c))
    cores = (placed.where("linked > 0").groupBy("region", "linked").count()
             .groupBy("region").agg(F.max_by("linked", "count").alias("core"), F.collect_list("linked").alias("masks"))
             .select("region", F.aggregate(F.sequence(F.lit(1), F.lit(PIVOTS)), "core", grown).alias("core")))
    central = F.col("linked").bitwiseAND(F.col("core")) != 0
    largest = (placed.select("region", F.explode("near").alias("pivot")).groupBy("region", "pivot").count()
               .groupBy("region").agg(F.max("count").alias("most")))
    sums = placed.select("region", "node", "linked").join(cores, "region").groupBy("region", "core").agg(
        F.count_if(central).alias("n_central"), F.min(F.when(central, F.col("node"))).alias("first"))
    # The sets themselves are joined once, with all that is known of their regions.
    marked = placed.join(settled(largest.join(sums, "region")), "region").withColumn("central", central)
    links = marked.where("central and node <> first").select(F.col("node").alias("a"), F.col("first").alias("b"))
    divides = (F.col("most") <= SHRINK * F.col("size")) & (2 * F.col("n_central") < F.col("size"))
    around = marked.where(divides).select(
        F.explode("near").alias("part"), "region", "node", "items") \
        .select(F.xxhash64("region", "part").alias("region"), "node", "items")
    # Each pair of blocks is a region of its own, unless both are of the core.
    blocks = lambda n: F.ceil(n * 2 / REGION).cast("int")
    inner, outer = blocks(F.col("n_central")), blocks(F.col("size") - F.col("n_central"))
    own = F.pmod(F.xxhash64("node"), F.when(F.col("central"), inner).otherwise(outer)).cast("int")
    pair = lambda kind, a, b: F.xxhash64("region", F.lit(kind), a, b)
    places = F.when(F.col("central"), F.transform(numbers(outer), lambda b: pair("core", b, F.col("own")))).otherwise(F.concat(
        F.transform(numbers(inner), lambda b: pair("core", F.col("own"), b)),
        F.transform(numbers(outer), lambda b: pair("others", F.least("own", b), F.greatest("own", b)))))
    paired = marked.where(~divides).withColumn("own", own).select(F.explode(places).alias("region"), "node", "items")
    return small.unionByName(paired), settled(with_sizes(around, "region")), links


def families_of_texts(docs: DataFrame, width: int, threshold: int) -> DataFrame:
    """node and root for the families of ``docs``: components of sets that agree on one of their
    rarest segments. Sets that agree with others on fewer segments than a link takes have none."""
    def segments(batches):
        for batch in text_slices(batches):
            sets = {set_key(s): s for s in (shingles(t, width) for t in batch.column("text").to_pylist()) if len(s)}
            found = [(node, *made) for node, s in sets.items() for made in segments_of(s, threshold)]
            counts = [len(keys) for _, _, keys, _ in found]
            columns = [np.repeat(np.array([row[i] for row in found], kind), counts) for i, kind in ((0, np.int64), (1, np.int32), (3, np.int32))]
            keys = np.concatenate([keys for _, _, keys, _ in found]) if found else np.array([], np.uint64)
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), *map(pa.array, columns)],
                                             names=["key", "node", "size_class", "needed"])

    same = Window.partitionBy("key")
    dealt = (docs.select("text").mapInArrow(segments, "key long, node long, size_class int, needed int")
             .select("*", F.count("*").over(same).alias("uses"), F.min("node").over(same).alias("least"), F.max("node").over(same).alias("most"))
             .where("least <> most"))
    return families_of(rarest(dealt, F.col("uses"), "node", "size_class"))


def near_duplicate_classes(docs: DataFrame, width: int = 3, threshold: int = 90) -> DataFrame:
    """doc_id, n_shingles and component_id for each row of ``docs`` (doc_id, text).

    Two documents are linked when 100 * common shingles >= ``threshold`` * all their shingles.
    component_id is the smallest doc_id that links lead to, the document's own included. Null
    and empty texts have no shingles and no links; repeated rows share a class. Sets are told
    apart by 64-bit hashes.
    """
    def keys(texts):
        sets = [shingles(t, width) for t in texts]
        return [(len(s), set_key(s)) for s in sets]

    nodes = settled(from_texts(docs, keys, {"n_shingles": "long", "node": "long"}, ["doc_id"]))
    families = families_of_texts(docs, width, threshold)

    def items(texts):
        return [(shingles(t, width).view(np.int64),) for t in texts]

    chosen = (nodes.where("doc_id is not null").groupBy("node").agg(F.min("doc_id").alias("doc_id"))
              .join(with_sizes(families, "root"), "node"))
    members = from_texts(docs.select("doc_id", "text").join(chosen, "doc_id"), items, {"items": "array<long>"}, ["root", "size", "node"])
    regions = settled(members.withColumnRenamed("root", "region").dropDuplicates(["region", "node"]))
    ready, found = [regions.where(F.col("size") <= REGION).drop("size")], []
    waiting = regions.where(F.col("size") > REGION)
    many = F.col("size") > MANY * REGION
    if not waiting.where(many).isEmpty():
        waiting = settled(waiting.where(~many).unionByName(divide_by_rare_items(waiting.where(many), threshold)))
    while not waiting.isEmpty():
        small, waiting, links = divide(waiting, threshold)
        ready.append(small)
        found.append(links)

    def link(region: pa.Table) -> pa.Table:
        names = region["node"].to_numpy()
        roots = linked_roots([x.values.to_numpy().view(np.uint64) for x in region["items"].combine_chunks()], threshold)
        at = np.flatnonzero(roots != np.arange(len(roots)))
        return pa.table({"a": names[at], "b": names[roots[at]]})

    found.append(reduce(DataFrame.unionByName, ready).groupBy("region").applyInArrow(link, "a long, b long"))
    roots = connected_components(reduce(DataFrame.unionByName, found))
    placed = nodes.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    first = placed.where("root is not null").groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return placed.join(first, "root", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def one_of_each_class(docs: DataFrame, width: int = 5, threshold: int = 80) -> DataFrame:
    """``docs`` with one document of each near-duplicate class. Texts without words have no
    duplicates; of rows that repeat both doc_id and text, one stays. Other columns stay."""
    docs, columns = set_aside(docs)
    keyed = docs.withColumn("row", F.xxhash64("doc_id", "text"))
    classes = near_duplicate_classes(keyed.select(F.col("row").alias("doc_id"), "text"), width, threshold)
    first = classes.where("doc_id = component_id").select(F.col("doc_id").alias("row"))
    return keyed.join(first, "row", "left_semi").dropDuplicates(["row"]).select(*columns)
