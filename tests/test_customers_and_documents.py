"""Very active users, ranks with ties, and the stored document index, on rows built by the tests."""

from __future__ import annotations

import os
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from shopflow.operators import customers as cu
from shopflow.operators.ordering import score_by_rank
from shopflow.sinks.documents import DocumentIndex
from tests.helpers import spark_rows


def test_orders_find_the_last_event_across_time_slices(spark):
    rng = random.Random(2)
    orders = [(f"o{i}", rng.choice(["busy"] * 5 + ["calm", "new", None]), rng.randrange(5000)) for i in range(300)]
    events = [(rng.choice(["busy"] * 8 + ["calm", None]), rng.choice(["web", "app", None]), f"m{i % 7}", rng.randrange(0, 5000, 10),
               i % 3, i) for i in range(900)]
    got = cu.attribute_orders(spark.createDataFrame(orders, "order_id string, user_id string, ordered_es long"),
                              spark.createDataFrame(events, "uid string, ch string, mid string, ts long, partition int, offset long"),
                              slice_ms=100)
    want = []
    for order, user, at in orders:
        own = [(ts, p, o, ch, mid) for uid, ch, mid, ts, p, o in events if uid == user and uid and ch and ts <= at]
        ts, _, _, ch, mid = max(own, default=[None] * 5)
        want.append((order, user, at, ch, mid, ts))
    assert spark_rows(got) == sorted(want, key=repr)


def test_items_of_a_busy_user_are_paired_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(cu, "BLOCK", 7)
    rng = random.Random(5)
    views = [(f"i{i}", "busy") for i in range(60)] + [(f"i{rng.randrange(80)}", f"u{rng.randrange(40)}") for _ in range(500)]
    views += views[:30] + [(None, "busy"), ("i1", None)]
    users = defaultdict(set)
    for item, uid in views:
        if item and uid:
            users[item].add(uid)
    want = []
    for a in users:
        near = sorted((-len(users[a] & users[b]) / len(users[a] | users[b]), b) for b in users if a != b and users[a] & users[b])
        want += [(a, rank, b, len(users[a] & users[b]), round(-s, 6)) for rank, (s, b) in enumerate(near[:10], 1)]
    got = cu.similar_items(spark.createDataFrame(views, "item string, uid string"))
    assert spark_rows(got) == sorted(want, key=repr)


@pytest.mark.parametrize("values", [[None] * 3 + [1, 2, 2, 2, 9] * 4, list(range(101)), [7], [None, None]])
def test_equal_values_score_alike(spark, values):
    spark.sparkContext.setCheckpointDir(spark.conf.get("spark.checkpoint.dir"))
    rows = spark.createDataFrame([(v,) for v in values], "v long")
    got = rows.select("v", score_by_rank(rows, "v").alias("score")).collect()
    key = lambda v: (v is not None, v or 0)
    assert all(r["score"] == 1 + 5 * sum(key(x) < key(r["v"]) for x in values) // len(values) for r in got)


def files_of(root):
    return {os.path.join(d, f) for d, _, names in os.walk(root) for f in names if f.endswith(".parquet")}


def test_loads_rewrite_only_the_buckets_they_touch(spark, tmp_path):
    """Documents are made up for the test."""
    def docs(rows):
        return (spark.createDataFrame(rows, "doc_id string, name string, at long")
                .select("doc_id", "name", F.lit(1.5).alias("douban_score"), F.array(F.lit("x")).alias("actor_names"),
                        F.timestamp_seconds("at").alias("written_at")))

    root = str(tmp_path / "index")
    index = DocumentIndex(spark, root, buckets=16)
    index.upsert(docs([(f"d{i}", f"name {i}", 10) for i in range(200)]))
    before = files_of(root)
    batch = docs([("d1", None, 20), ("d2", "too old", 5), ("fresh", "a", 1), ("fresh", "b", 2)])
    rows = {r["doc_id"]: r for r in index.upsert(batch).collect()}
    assert len(rows) == 201 and rows["d1"]["name"] is None and rows["d2"]["name"] == "name 2" and rows["fresh"]["name"] == "b"
    assert {i for i, r in rows.items() if r["result"] != "kept"} == {"d1", "d2", "fresh"} and rows["fresh"]["result"] == "created"
    assert len({os.path.dirname(f) for f in before - files_of(root)}) <= 3
    loaded = spark_rows(index.read())
    assert spark_rows(index.upsert(batch).drop("result")) == loaded == spark_rows(DocumentIndex(spark, root, 16).read())
    assert index.upsert(batch.limit(0)).count() == 201
    with pytest.raises(ValueError):
        DocumentIndex(spark, root, buckets=8)
