"""Web archives by round trip and vector search by brute force."""

import base64
import hashlib
import zlib
from pathlib import Path

import numpy as np
import pytest

from shopflow.llm import queries
from shopflow.llm.neighbours import hilbert_keys, nearest_neighbours
from shopflow.llm.warc import read_archives, write_archives


@pytest.fixture(scope="module")
def pages(spark):
    """Pages made up for the test: null parts, equal payloads, line breaks in a URL, a repeated row."""
    rows = [(1, "http://a/", "same"), (2, "http://b/", "same"), (9, "http://c/\r\nX: y", "same"),
            (3, None, None), (4, "http://d/", ""), (5, "http://é/", "狼\r\n\r\nWARC/1.1\r\n"),
            (None, "http://e/", "same"), (7, "http://f/", "x" * 300_000), (5, "http://é/", "狼\r\n\r\nWARC/1.1\r\n")]
    return spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, html string, file string")


def test_archive_round_trip(pages, tmp_path):
    index = write_archives(pages, str(tmp_path / "warc"))
    rows = read_archives(index, str(tmp_path / "warc")).collect()
    assert len(rows) == 9
    html = {r["page_id"]: r["html"] or "" for r in pages.collect()}
    for row in rows:
        payload = html[row["page_id"]].encode()
        assert row["payload_bytes"] == len(payload)
        assert row["payload_digest"] == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert row["payload"] == (html[row["page_id"]] if row["record_type"] == "response" else None)
    assert {r["page_id"]: r["refers_to"] for r in rows} == {
        1: 9, 2: 9, 9: None, 3: 4, 4: None, 5: None, None: 9, 7: None}


def test_selected_records_and_whole_files(pages, tmp_path):
    folder = tmp_path / "warc"
    index = write_archives(pages, str(folder), least_revisit_bytes=5)
    one = read_archives(index.where("page_id = 7"), str(folder)).collect()
    assert [r["payload"] for r in one] == ["x" * 300_000]
    data, records = b"".join(p.read_bytes() for p in sorted(folder.glob("*.gz"))), 0
    while data:
        member = zlib.decompressobj(wbits=31)
        assert member.decompress(data).startswith(b"WARC/1.1\r\n")
        data, records = member.unused_data, records + 1
    assert records == 9
    assert {r["record_type"] for r in index.where("page_id < 5").collect()} == {"response"}


def test_archive_of_no_pages(pages, tmp_path):
    index = write_archives(pages.limit(0), str(tmp_path / "none"))
    assert read_archives(index, str(tmp_path / "none")).count() == 0


def test_hilbert_curve_visits_neighbouring_cells():
    grid = np.stack(np.meshgrid(*[np.arange(8)] * 3), -1).reshape(-1, 3)
    keys = hilbert_keys(grid, 3)
    assert sorted(keys) == list(range(512))
    assert (np.abs(np.diff(grid[np.argsort(keys)], axis=0)).sum(1) == 1).all()


def brute_force(rows, k=20):
    """query_id -> [(vec_id, score)] over usable vectors."""
    good = {i: np.array(v, float) for i, v in rows if v is not None and None not in v
            and np.isfinite(v).all() and np.any(v)}
    ids = np.array(sorted(good))
    matrix = np.array([good[i] for i in ids])
    answers = {}
    for i in ids[ids % 20 == 0]:
        scores = matrix @ good[i]
        order = [j for j in np.lexsort((ids, -scores.round(12))) if ids[j] != i][:k]
        answers[int(i)] = [(int(ids[j]), scores[j]) for j in order]
    return answers


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_recall_against_brute_force(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    rows = spark.read.parquet(f"{path}/embeddings.parquet").select("vec_id", "embedding").collect()
    truth, found = brute_force(rows), {}
    for r in queries.embedding_neighbours(spark, path).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
        assert r["rank"] == len(found[r["query_id"]])
    assert found.keys() == truth.keys()
    hits = sum(len({i for i, _ in found[q]} & {i for i, _ in truth[q]}) for q in truth)
    assert hits / sum(map(len, truth.values())) >= 0.95
    exact = {(q, i): s for q, near in truth.items() for i, s in near}
    for q, near in found.items():
        assert near == sorted(near, key=lambda x: (-x[1], x[0]))
        assert all(abs(exact.get((q, i), s) - s) < 1e-12 for i, s in near)


def test_copies_odd_vectors_and_ties(spark):
    bad = [None, [], [0.0, 0.0], [1.0, None], [float("nan"), 1.0], [float("inf"), 1.0], [1.0, 2.0, 3.0]]
    rows = [(i, [1.0, 0.0]) for i in range(60)] + [(60, [1.0, 0.0])] * 2
    rows += [(100 + i, v) for i, v in enumerate(bad)] + [(None, [1.0, 0.0])]
    vectors = spark.createDataFrame([(*r, 0) for r in rows], "vec_id long, embedding array<float>, rank int")
    found = {}
    for r in nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0")).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append(r["vec_id"])
    assert found == {q: [i for i in range(22) if i != q][:20] for q in (0, 20, 40, 60)}
    assert nearest_neighbours(vectors.limit(0), vectors).count() == 0
