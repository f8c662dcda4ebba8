"""Near-duplicate classes against a comparison of all pairs."""

import random
import re

import numpy as np
import pytest

from shopflow.llm import jaccard
from shopflow.llm.components import connected_components
from shopflow.llm.jaccard import near_duplicate_classes, segment_keys


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def plain_sets(texts, width):
    sets = {}
    for i, text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
        sets[i] = {tuple(words[j:j + width]) for j in range(max(1, len(words) - width + 1))} if words else set()
    return sets


def all_pairs(texts, width=3, threshold=90):
    """doc_id -> (size of its set, smallest id of its component), by comparing every pair."""
    sets = plain_sets(texts, width)
    root = {i: i for i in sets}
    ids = sorted(sets)

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for at, i in enumerate(ids):
        for j in ids[at + 1:]:
            common = len(sets[i] & sets[j])
            if common and 100 * common >= threshold * (len(sets[i]) + len(sets[j]) - common):
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return {i: (len(sets[i]), find(i)) for i in ids}


def edited(rng, words, edits):
    words = list(words)
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"new{rng.random()}"
    return " ".join(words)


def families(rng):
    """Texts made up for the test: families of edited copies around the threshold, short
    texts, texts that differ by case or spacing, and texts without words."""
    texts = [None, "", " \n", "One two", "one  TWO", "one", "two one", "x" * 50_000]
    for size in (3, 9, 10, 11, 12, 20, 37, 60, 150, 400, 3000):
        base = [f"w{rng.randrange(10 ** 6)}" for _ in range(size)]
        texts += [edited(rng, base, e) for e in (0, 0, 1, 1, 2, size // 40, size // 25, size // 20)]
        texts += [" ".join(base[:-1]), " ".join([*base, "end"]), " ".join(base[: size * 9 // 10])]
    return list(enumerate(texts))


@pytest.mark.parametrize("threshold,width", [(90, 3), (80, 5)])
def test_classes_match_all_pairs(spark, threshold, width):
    texts = families(random.Random(threshold))
    docs = spark.createDataFrame([(*t, 1) for t in texts], "doc_id long, text string, node long")
    rows = near_duplicate_classes(docs, width, threshold).collect()
    assert len(rows) == len(texts)
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in rows} == all_pairs(texts, width, threshold)


def test_a_large_family_is_divided(spark, monkeypatch):
    """Both ways to divide a region: around pivots, and into blocks where pivots don't help."""
    monkeypatch.setattr(jaccard, "REGION", 12)
    rng = random.Random(5)
    base = [f"w{i}" for i in range(200)]
    chain, texts = base, []
    for i in range(60):  # each differs a little from the last, and much from the first
        chain = edited(rng, chain, 2).split()
        texts.append(" ".join(chain))
    texts += [edited(rng, base, 5) for _ in range(60)]
    texts = list(enumerate(texts))
    rows = near_duplicate_classes(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in rows} == all_pairs(texts)


def test_documents_with_a_common_passage_are_divided_by_rare_items(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "REGION", 12)
    rng = random.Random(8)
    passage = [f"w{i}" for i in range(40)]
    texts = [" ".join([*passage, *(f"own{rng.random()}" for _ in range(25))]) for _ in range(80)]
    texts += [edited(rng, text.split(), 1) for text in texts[:20]] + [" ".join(passage)]
    texts = list(enumerate(texts))
    rows = near_duplicate_classes(spark.createDataFrame(texts, "doc_id long, text string"), 5, 80).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in rows} == all_pairs(texts, 5, 80)

    sets = [(1, i, jaccard.shingles(text, 5).view(np.int64).tolist()) for i, text in texts]
    regions = spark.createDataFrame(sets, "region long, node long, items array<long>")
    found = jaccard.divide_by_rare_items(regions, 80).collect()
    together = {}
    for r in found:
        together.setdefault(r["region"], set()).add(r["node"])
    assert sorted(map(sorted, together.values())) == [[i, i + 80] for i in range(20)]


def test_a_very_large_family_is_divided_by_rare_items_first(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "REGION", 8)
    rng = random.Random(9)
    base = [f"w{i}" for i in range(60)]
    texts = list(enumerate(edited(rng, base, rng.randrange(3)) for _ in range(70)))
    rows = near_duplicate_classes(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in rows} == all_pairs(texts)


@pytest.mark.parametrize("counters,common", [(4, 1000), (1 << 18, 10)])
def test_a_common_passage_joins_nothing_however_rough_the_counters(spark, monkeypatch, counters, common):
    """With few counters, all items look equally frequent; with a low bound, the passage is common."""
    monkeypatch.setattr(jaccard, "COUNTERS", counters)
    monkeypatch.setattr(jaccard, "COMMON", common)
    passage = [f"w{i}" for i in range(40)]
    texts = [" ".join([*passage, *(f"own{i}-{j}" for j in range(25))]) for i in range(80)]
    texts += [f"{text} end" for text in texts[:20]]
    sets = [(1, i, jaccard.shingles(text, 5).view(np.int64).tolist()) for i, text in enumerate(texts)]
    found = jaccard.divide_by_rare_items(spark.createDataFrame(sets, "region long, node long, items array<long>"), 80)
    assert sorted((r["region"], r["node"], r["size"]) for r in found.collect()) == sorted(
        (i, node, 2) for i in range(20) for node in (i, i + 80))


def test_a_key_of_many_nodes_keeps_few_rows():
    rows = jaccard.combined(np.array([5, 5, 5, 7, 5, 8], np.uint64), np.array([3, 1, 3, 2, 9, 2])).to_pydict()
    by_key = {}
    for key, node in zip(rows["key"], rows["node"]):
        by_key.setdefault(key, []).append(node)
    assert sorted(map(sorted, by_key.values())) == [[1], [1, 3], [1, 9], [2], [2]] and by_key[5] == [1]
    assert jaccard.combined(np.array([], np.uint64), np.array([], np.int64)).num_rows == 0


def test_linked_sets_share_a_segment_key():
    rng = np.random.default_rng(1)
    for size in [*range(9, 60), 100, 333, 2000]:
        for _ in range(20):
            one = np.unique(rng.integers(0, 2 ** 64, size, np.uint64, endpoint=False))
            gone = rng.integers(0, size // 10 + 1)
            more = max(0, int((size - gone) / 0.9) - size)
            other = np.unique(np.r_[one[rng.permutation(size)[gone:]], rng.integers(0, 2 ** 64, more, np.uint64)])
            if not np.array_equal(one, other):
                assert len(np.intersect1d(segment_keys(one, 90), segment_keys(other, 90)))


def test_documents_with_odd_rows(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/odd/documents.parquet")
    texts = [(r["doc_id"], r["text"]) for r in docs.select("doc_id", "text").collect()]
    rows = near_duplicate_classes(docs).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in rows} == all_pairs(texts)


def test_repeated_rows_null_ids_and_no_rows(spark):
    rows = [(7, "a b c d"), (7, "a b c d"), (None, "a b c d"), (3, "A b  c d"), (9, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = sorted(((r["doc_id"], r["component_id"]) for r in near_duplicate_classes(docs).collect()), key=str)
    assert found == sorted([(7, 3), (7, 3), (None, 3), (3, 3), (9, 9)], key=str)
    assert near_duplicate_classes(docs.limit(0)).count() == 0


def test_a_common_passage_makes_no_family(spark):
    """Texts made up for the test: half of each is a passage that all share, and ten have a near copy."""
    passage = [f"w{i}" for i in range(40)]
    texts = [" ".join([*passage, *(f"own{i}-{j}" for j in range(40))]) for i in range(300)]
    texts = list(enumerate([*texts, *(f"{text} end" for text in texts[:10])]))
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    together = {}
    for r in jaccard.families_of_texts(docs, 5, 80).collect():
        together.setdefault(r["root"], set()).add(r["node"])
    names = [jaccard.set_key(jaccard.shingles(text, 5)) for _, text in texts]
    assert all(any({names[i], names[i + 300]} <= family for family in together.values()) for i in range(10))
    assert max(map(len, together.values())) <= 4 and sum(map(len, together.values())) <= 40
    assert {r["doc_id"]: r["component_id"] for r in near_duplicate_classes(docs, 5, 80).collect()} == {
        i: i % 300 for i in range(310)}


def test_linked_sets_share_as_many_segment_keys_as_needed():
    rng = np.random.default_rng(2)
    for threshold in (80, 90):
        for size in [*range(9, 60), 100, 333, 2000]:
            for _ in range(20):
                one = np.unique(rng.integers(0, 2 ** 64, size, np.uint64, endpoint=False))
                gone = rng.integers(0, size * (100 - threshold) // 100 + 1)
                more = rng.integers(0, max(0, 100 * (size - gone) // threshold - size) + 1)
                other = np.unique(np.r_[one[rng.permutation(size)[gone:]], rng.integers(0, 2 ** 64, more, np.uint64)])
                if np.array_equal(one, other):
                    continue
                ones, others = ({c: (keys, needed) for c, keys, needed in jaccard.segments_of(s, threshold)} for s in (one, other))
                assert any(len(np.intersect1d(ones[c][0], others[c][0])) >= max(ones[c][1], others[c][1])
                           for c in ones.keys() & others.keys())


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(100, 160)] + [(0, i) for i in range(1, 50)] + [(5, 5), (201, 200)]
    rows = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {r["node"]: r["root"] for r in rows} == (
        {i: 100 for i in range(101, 161)} | {i: 0 for i in range(1, 50)} | {201: 200})


def test_one_document_of_each_class_stays(spark):
    words = " ".join(f"w{i}" for i in range(60))
    rows = [(1, words, "a"), (2, words + " end", "b"), (2, words + " end", "b"), (3, "other words", "c"),
            (4, None, "d"), (5, "", "e"), (None, words, "f")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    kept = jaccard.one_of_each_class(docs)
    assert kept.columns == docs.columns
    found = [r["source"] for r in kept.collect()]
    assert len(found) == 4 and {"c", "d", "e"} < set(found)
