"""Clusters, ranked search and benchmark passages against plain versions on built rows."""

import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from shopflow.llm import clustering, decontamination, search
from shopflow.llm.clustering import cluster_vectors
from shopflow.llm.decontamination import find_benchmark
from shopflow.llm.search import search_ranked

TERM = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def plain_clusters(rows, count, rounds):
    """Lloyd's rounds with Python's whole numbers."""
    kept = [(i, [math.floor(1024 * x) for x in v]) for i, v in rows
            if v is not None and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)]
    first = sorted(kept, key=lambda r: hashlib.sha256(f"3:{r[0]}".encode()).hexdigest())[:count]
    centroids = [list(v) for _, v in first]
    near = lambda v: min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centroids))
    for _ in range(rounds):
        own = [[] for _ in centroids]
        for _, v in kept:
            own[near(v)[1]].append(v)
        centroids = [[sum(x) // len(x) for x in zip(*o)] if o else c for o, c in zip(own, centroids)]
    found = [(i, *near(v)) for i, v in kept]
    inertia = Counter()
    for _, distance, cluster in found:
        inertia[cluster] += distance
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return sorted((i, c, d, inertia[c], sum(inertia.values()), digest[c]) for i, d, c in found)


def made_up_vectors():
    """Vectors made up for the test: noise, many equal ones, coarse ones that share subvectors,
    and unusable ones."""
    rng = np.random.default_rng(5)
    rows = [rng.normal(0, 0.1, 64) for _ in range(150)] + [rng.integers(-2, 3, 64) / 8 for _ in range(60)]
    rows += [rows[3]] * 90 + [np.zeros(64)] * 5
    rows = [r.tolist() for r in rows] + [None, [], [0.5] * 63, [0.5] * 63 + [None], [0.5] * 63 + [math.nan], [math.inf] * 64]
    return list(enumerate(rows))


@pytest.mark.parametrize("chunk", [10_000, 7])
def test_clusters_match_plain_rounds(spark, monkeypatch, chunk):
    monkeypatch.setattr(clustering, "CHUNK", chunk)
    rows = made_up_vectors()
    vectors = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<double>, cluster int")
    assert sorted(map(tuple, cluster_vectors(vectors, 8, 4).collect())) == plain_clusters(rows, 8, 4)


def test_few_and_no_vectors(spark):
    rows = [(7, [0.25] * 64), (8, [0.5] * 64)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    assert sorted(map(tuple, cluster_vectors(vectors).collect())) == plain_clusters(rows, 8, 10)
    assert cluster_vectors(vectors.limit(0)).count() == 0


def test_wide_blocks_lose_nothing():
    values = np.repeat(np.random.default_rng(1).integers(-900, 900, (5, 64)), 200, 0)
    width, entries, codes = clustering.encode(values)
    assert width == 64 and len(entries[0]) == 5
    assert (np.hstack([e[c] for e, c in zip(entries, codes)]) == values).all()


def made_up_texts(seed=4):
    """Texts made up for the test from few words, so that scores tie: odd, empty, long and equal ones."""
    rng = random.Random(seed)
    words = [f"w{n}" for n in range(40)] + ["Ünder", "狼", "A-b", "x2", "THE", "the"]
    line = lambda n: " ".join(rng.choice(words[:rng.choice((5, 20, 46))]) for _ in range(n))
    texts = [None, "", " .,\n", "the", line(3000), "the " * 700] + [line(rng.randrange(1, 60)) for _ in range(700)]
    return texts + texts[10:40]


def plain_ranking(docs, items, k):
    counts = {i: Counter(TERM.findall(lower(t))) for i, t in docs}
    number, total = sum(1 for c in counts.values() if c), sum(map(Counter.total, counts.values()))
    uses = Counter(t for c in counts.values() for t in c)
    found = []
    for item, text in items:
        scores = []
        for doc, own in counts.items():
            m = 10 + 90 * own.total() * number // total
            score = sum(math.floor(1000 * math.log((2 * number + 2) / (2 * uses[t] + 1))) * (10**9 * own[t] // (1000 * own[t] + 8 * m))
                        for t in set(TERM.findall(lower(text))))
            if score > 0:
                scores.append((-score, doc))
        found += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:k], 1)]
    return sorted(found)


@pytest.mark.parametrize("shard", [1 << 16, 300])
def test_ranking_matches_scoring_every_document(spark, monkeypatch, shard):
    monkeypatch.setattr(search, "SHARD", shard)
    monkeypatch.setattr(search, "PART", 900)
    texts = made_up_texts()
    docs = list(zip(random.Random(1).sample(range(10_000), len(texts)), texts))
    items = [(1, "the w1 w1 W2"), (2, None), (3, "..."), (4, "狼 Ünder nowhere"), (5, " ".join(f"w{n}" for n in range(40))), (12, "nowhere"), (-3, "b x2")]
    found = search_ranked(spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, rank string"),
                          spark.createDataFrame(items, "item_id long, text string"), k=5)
    assert sorted(map(tuple, found.select("item_id", "rank", "doc_id", "score").collect())) == plain_ranking(docs, items, 5)


def test_search_of_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert search_ranked(docs, items.limit(0)).count() == 0
    assert search_ranked(docs.limit(0), items).count() == 0


def plain_contamination(docs, items, width):
    found = []
    for doc, text in docs:
        words, hit, ids = TERM.findall(lower(text)), set(), set()
        for item, own in items:
            terms = TERM.findall(lower(own))
            for at in range(max(1, len(terms) - width + 1) if terms else 0):
                window = terms[at:at + width]
                for start in range(len(words) - len(window) + 1):
                    if words[start:start + len(window)] == window:
                        hit |= set(range(start, start + len(window)))
                        ids.add(str(item))
        found.append((doc, len(words), len(hit), sorted(ids)))
    return sorted(found, key=str)


@pytest.mark.parametrize("block", [1_000_000, 30])
def test_benchmark_passages_match_a_plain_search(spark, monkeypatch, block):
    monkeypatch.setattr(decontamination, "BLOCK", block)
    texts = made_up_texts(7)[:200]
    items = [(n, texts[20 + n]) for n in range(12)] + [(50, "W3, w4!"), (51, None), (52, "?"), (11, "the w1 the")]
    texts += [f"before ({items[3][1]}) after", f"{items[2][1]}.{items[2][1]}", (items[4][1] or "").upper()]
    docs = [*enumerate(texts), (None, texts[21])]
    found = find_benchmark(spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, items int"),
                           spark.createDataFrame(items, "item_id long, text string"), width=4).collect()
    assert sorted([tuple(r)[:4] for r in found], key=str) == plain_contamination(docs, items, 4)
    for row in found:
        text = texts[21 if row["doc_id"] is None else row["doc_id"]]
        covered = [TERM.findall(lower(text[a:b])) for a, b in zip(row["spans"][::2], row["spans"][1::2])]
        assert sum(map(len, covered)) == row["n_hit"]


def test_no_benchmark(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    items = spark.createDataFrame([(1, "")], "item_id long, text string")
    assert [r["n_hit"] for r in find_benchmark(docs, items).collect()] == [0, 0]
    assert find_benchmark(docs.limit(0), items).count() == 0
