"""Removal of repeated passages against a search for every passage in every earlier text."""

import hashlib
import random

import pytest

from shopflow.llm import repeats
from shopflow.llm.repeats import remove_repeats


def plain_report(rows, length=50):
    """The expected rows, from a table of the first document of every passage."""
    texts = [(i, (t or "").encode()) for i, t in rows]
    first = {}
    for doc, text in texts:
        for at in range(len(text) - length + 1):
            if doc is not None:
                passage = text[at:at + length]
                first[passage] = min(first.get(passage, doc), doc)
    found = []
    for doc, text in texts:
        gone = bytearray(len(text))
        for at in range(len(text) - length + 1):
            if doc is not None and first[text[at:at + length]] < doc:
                gone[at:at + length] = b"\1" * length
        kept = bytes(b for b, g in zip(text, gone) if not g)
        spans = len([x for x in bytes(gone).split(b"\0") if x])
        found.append((doc, len(text), sum(gone), spans, hashlib.sha256(kept).hexdigest()))
    return sorted(found, key=str)


def rows_of(spark, rows, **more):
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, anchor long")
    return sorted(map(tuple, remove_repeats(docs, **more).collect()), key=str)


def made_up_texts():
    """Texts made up for the test: passages of 40 to 400 letters set into noise, copies, edited
    copies, stretches of one letter, and texts that are null, empty or as long as a passage."""
    rng = random.Random(3)
    noise = lambda n: "".join(rng.choice("abcdé \n") for _ in range(n))
    shared = [noise(n) for n in (40, 45, 49, 50, 51, 60, 100, 400)]
    texts = [None, "", "x" * 49, "x" * 50, "x" * 50, "x" * 500, "ab" * 300, "ba" * 200, "\0" * 90, noise(5000)]
    for _ in range(60):
        texts.append("".join(noise(rng.randrange(0, 90)) + rng.choice(shared) for _ in range(rng.randrange(1, 5))))
    for text in texts[10:25]:
        texts += [text, text[:30] + "?" + text[31:], text + "end"]
    ids = rng.sample(range(1000), len(texts))
    return list(zip(ids, texts))


@pytest.mark.parametrize("crowd", [20_000, 3])
def test_matches_a_search_for_every_passage(spark, monkeypatch, crowd):
    monkeypatch.setattr(repeats, "CROWD", crowd)
    monkeypatch.setattr(repeats, "SHARD", 50)
    monkeypatch.setattr(repeats, "PART", 2_000)
    rows = made_up_texts()
    assert rows_of(spark, rows) == plain_report(rows)


def test_other_length(spark):
    rows = made_up_texts()
    assert rows_of(spark, rows, length=32) == plain_report(rows, 32)


def test_repeated_rows_null_ids_and_no_rows(spark):
    text = "One passage, made up for the test, that is longer than fifty bytes in all. "
    rows = [(4, text), (4, text), (None, text), (4, text * 2), (9, "x" + text), (9, text[5:]), (2, "short")]
    assert rows_of(spark, rows) == plain_report(rows)
    assert rows_of(spark, []) == []


def test_documents_with_odd_rows(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/odd/documents.parquet")
    rows = [(r["doc_id"], r["text"]) for r in docs.select("doc_id", "text").collect()]
    assert sorted(map(tuple, remove_repeats(docs).collect()), key=str) == plain_report(rows)
