"""The stages in a row, on odd and on empty tables."""

import random

import pytest

import corpus_pipeline

#: Columns that operators might add themselves, and null, empty, repeated and very long texts.
#: All rows are made up for the test.
COLUMNS = ("doc_id long, text string, lang string, source string, n_chars int, score double, "
           "n_hits long, row long, _row long, n_tokens long, rate double, copy int, node string, n_shingles int")
REST = ("en", "web", 0, 0.25, 7, 1, 2, 3, 0.5, 4, "n", 5)


def documents():
    rng = random.Random(4)
    words = [f"word{i}" for i in range(300)]
    prose = [" ".join(rng.choices(words, k=60)) for _ in range(40)]
    texts = [*prose, prose[0], prose[1] + " more", None, "", " \n ", "one", "x" * 50_000,
             " ".join(rng.choices(words, k=20_000)), "write to ann@example.org today"]
    rows = [(i, text, *REST) for i, text in enumerate(texts)]
    return [*rows, rows[5], (None, "no id at all", *REST), (100, *[None] * 13)]


@pytest.mark.parametrize("rows", [documents(), []], ids=["odd", "empty"])
def test_stages_in_a_row(spark, tmp_path, rows):
    spark.createDataFrame(rows, COLUMNS).write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, int(i % 2 == 0), 0) for i in range(20)] if rows else []
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for number, (name, stage) in enumerate(corpus_pipeline.STAGES):
        made = stage(spark, docs, str(tmp_path))
        if name != "encoding":
            assert sorted(made.columns) == sorted(docs.columns), name
        made.write.parquet(f"{tmp_path}/{number}")
        docs = spark.read.parquet(f"{tmp_path}/{number}")
        if name == "toxicity":  # nothing is known to be toxic
            assert docs.count() == len(rows)
        if name == "near duplicates" and rows:
            kept = {r["doc_id"] for r in docs.collect()}
            assert len({0, 40} & kept) == len({1, 41} & kept) == 1 and docs.where("doc_id = 5").count() == 1
            assert {42, 43, 44, 45, 46, 47, 48, None, 100} <= kept and docs.where("score = 0.25 and copy = 4").count() == docs.where("doc_id is null or doc_id <> 100").count()
        if name == "personal data" and rows:
            assert "ann@" not in docs.where("doc_id = 48").head()["text"]
    assert docs.where("not lossless").isEmpty() and (docs.count() > 0) == bool(rows)
