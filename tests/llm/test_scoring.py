"""Language model, mixing and piece encoding."""

import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from shopflow.llm import queries
from shopflow.llm.language_model import SHORT_RUN, score_texts, sums_of_runs
from shopflow.llm.mixing import DOMAINS, fit_rates, mix_documents
from shopflow.llm.pieces import PieceCodec, default_model, encode_pieces, model_bytes

#: Odd rows, made up for the tests: null and empty texts, a null id, a repeated row, long words.
ODD = [(1, None), (2, ""), (3, " \n "), (4, "one two two"), (4, "one two two"), (None, "one two"),
       (5, "x" * 100_000), (6, "a▁b ▁▁ 狼​ 😀\x00\n\tend  "), (7, "   lead"), (8, "two " * 5000)]


@pytest.fixture(scope="module")
def odd_docs(spark):
    return spark.createDataFrame([(*r, 1, "x") for r in ODD], "doc_id long, text string, n long, pieces string")


def tokens(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", lower), None]


def held_out(doc_id, folds=10):
    return doc_id is None or zlib.crc32(str(doc_id).encode()) % folds == 0


def check_base(rows, docs):
    seen = Counter(t for i, text in docs if not held_out(i) for t in tokens(text))
    total, size = sum(seen.values()), math.log10(sum(seen.values()) + 0.1 * (len(seen) + 1))
    texts = {i: text for i, text in docs}
    assert len(rows) == len(docs)
    for r in rows:
        own = tokens(texts[r["doc_id"]])
        assert r["held_out"] == held_out(r["doc_id"]) and r["train_tokens"] == total
        assert (r["n_tokens"], r["n_known"]) == (len(own), sum(t in seen for t in own))
        assert r["base_score"] == pytest.approx(sum(math.log10(seen[t] + 0.1) - size for t in own), rel=1e-9)
        assert r["score"] < 0


def test_likelihood_of_documents(spark, data_root):
    path = f"{data_root}/sf0.01"
    docs = [tuple(r) for r in spark.read.parquet(f"{path}/documents.parquet").select("doc_id", "text").collect()]
    rows = queries.document_likelihood(spark, path).collect()
    check_base(rows, docs)
    new = [r for r in rows if r["held_out"]]
    assert sum(r["score"] for r in new) > 0.97 * sum(r["base_score"] for r in new)


def test_likelihood_of_odd_rows(odd_docs):
    check_base(score_texts(odd_docs).collect(), ODD)
    assert score_texts(odd_docs.limit(0)).count() == 0


def test_likelihoods_add_up_to_one(spark):
    """Over all texts of one word: with every end scored by hand, nothing is counted twice."""
    words = ["red", "blue", "ant", "bee", "stone"]
    rng = random.Random(3)
    docs = [(i, " ".join(rng.choices(words, k=rng.randrange(3)))) for i in range(3000)]
    rows = score_texts(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    texts = dict(docs)
    likely = {texts[r["doc_id"]]: 10 ** r["score"] for r in rows}
    # Texts of up to two words are all that the training texts have, so they get nearly all.
    assert 0.9 < sum(likely.values()) < 1


def test_sums_of_short_and_long_runs():
    sizes = np.array([1, 3, SHORT_RUN, SHORT_RUN + 1, 2, 500])
    values, rows = np.random.default_rng(0).random((40, 32), np.float32), np.random.default_rng(1).integers(0, 40, sizes.sum())
    firsts = sizes.cumsum() - sizes
    assert (sums_of_runs(values, rows, firsts) == np.add.reduceat(values[rows], firsts, axis=0)).all()


def test_rates_meet_the_targets(spark, data_root):
    rows = queries.document_rates(spark, f"{data_root}/sf0.1").collect()
    total = sum(r["n_tokens"] for r in rows)
    for name in DOMAINS:
        got = sum(r["n_tokens"] * r["rate"] * r[f"p_{name}"] for r in rows) / total
        assert got == pytest.approx(queries.TARGETS[name], abs=2e-3)
        assert sum(r["n_tokens"] * r["copies"] * r[f"p_{name}"] for r in rows) / total == pytest.approx(got, abs=0.02)
    assert min(r["rate"] for r in rows) >= 0


def test_mixed_documents_meet_the_targets(spark, tmp_path):
    """Shares of the tokens that come out of the stage, with every good document used, and no
    column lost. Texts and labels are made up for the test."""
    rng, sizes = random.Random(1), {"good": 800, "poor": 160, "toxic": 40}
    kinds = [name for name, n in sizes.items() for _ in range(n)]
    docs = [(i, " ".join(rng.choices([f"{kind}{k}" for k in range(30)], k=30))) for i, kind in enumerate(kinds)]
    labels = [(i, int(kind == "good"), int(kind == "toxic")) for i, kind in enumerate(kinds)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    given = spark.createDataFrame([(*d, d[0], "x", 0.5) for d in docs], "doc_id long, text string, n_tokens long, copy string, rate double")
    mixed = corpus_pipeline.mix_domains(spark, given, str(tmp_path))
    assert sorted(mixed.columns) == sorted(given.columns) and mixed.where("n_tokens <> doc_id or rate <> 0.5").isEmpty()
    uses = Counter(r["doc_id"] for r in mixed.select("doc_id").collect())
    assert {i for i, kind in enumerate(kinds) if kind == "good"} <= uses.keys()
    tokens_of = Counter()
    for i, n in uses.items():
        tokens_of[kinds[i]] += n
    shares = {name: tokens_of[name] / uses.total() for name in DOMAINS}
    assert shares == pytest.approx(corpus_pipeline.TARGETS, abs=0.01)


def test_rates_never_fall_below_the_least(spark):
    rng = np.random.default_rng(0)
    docs = spark.createDataFrame([(i, int(rng.integers(0, 500)), [float(x) for x in rng.dirichlet([1, .3, .1])])
                                  for i in range(500)], "doc_id long, n_tokens long, posterior array<double>")
    rows = fit_rates(docs, {"good": 0.9, "poor": 0.1}, least_rate=1.0).collect()
    assert min(r["rate"] for r in rows) >= 1.0
    free = fit_rates(docs, {"good": 0.6, "poor": 0.3, "toxic": 0.1}).collect()
    tokens_of = [sum(r["n_tokens"] * r["rate"] * r["posterior"][d] for r in free) for d in range(3)]
    assert np.array(tokens_of) / sum(r["n_tokens"] for r in free) == pytest.approx([0.6, 0.3, 0.1], abs=1e-3)


def test_domains_of_held_out_documents(spark, data_root):
    """Trained on half of the labels, the most likely domain is right on the other half."""
    path = f"{data_root}/sf0.1"
    labels = spark.read.parquet(f"{path}/labels.parquet")
    docs = spark.read.parquet(f"{path}/documents.parquet").join(labels.select("doc_id"), "doc_id")
    mixed = mix_documents(docs, labels.where("doc_id % 2 = 0"), {"good": 1.0})
    best = F.array_position("posterior", F.array_max("posterior")) - 1
    true = F.when(F.col("toxic") == 1, 2).when(F.col("quality") == 1, 0).otherwise(1)
    share = (mixed.join(labels, "doc_id").where("doc_id % 2 = 1")
             .agg(F.avg((best == true).cast("int"))).head()[0])
    assert share > 0.93


def test_mixing_odd_rows(spark, odd_docs):
    labels = spark.createDataFrame([(4, 1, 0), (4, None, 0), (7, 0, None), (8, 1, 1), (None, 1, 1)],
                                   "doc_id long, quality int, toxic int")
    rows = mix_documents(odd_docs, labels, {"good": 1.0}).collect()
    assert len(rows) == len(ODD) and all(r["rate"] >= 0 for r in rows)
    assert all(r["rate"] == 1.0 for r in mix_documents(odd_docs, labels.limit(0), {d: 1 for d in DOMAINS}).collect())
    assert mix_documents(odd_docs.limit(0), labels, {"good": 1.0}).count() == 0


def test_pieces_without_dropout_are_the_models_own(spark, data_root):
    model = model_bytes(default_model())
    own, codec = SentencePieceProcessor(model_proto=model), PieceCodec(model)
    texts = [r["text"] for r in spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").collect()]
    texts += ["", " ", "   x", "a" * 5000, "狼 é\n\n\t"]
    assert codec.encode(texts, [0] * len(texts)).to_pylist() == [own.encode(t) for t in texts]


def test_pieces_decode_to_the_text(odd_docs):
    rows = encode_pieces(odd_docs, dropout=0.3, seed=5).collect()
    assert len(rows) == len(ODD) and all(r["lossless"] for r in rows)
    codec, texts = PieceCodec(model_bytes(default_model())), dict(ODD)
    assert all(codec.decode(r["pieces"]) == (texts[r["doc_id"]] or "") for r in rows)
    assert [r["pieces"] for r in rows] == [r["pieces"] for r in encode_pieces(odd_docs, dropout=0.3, seed=5).collect()]
    assert [r["pieces"] for r in rows] != [r["pieces"] for r in encode_pieces(odd_docs, dropout=0.3, seed=6).collect()]
    assert encode_pieces(odd_docs.limit(0)).count() == 0


def test_many_texts_are_decoded_at_a_time():
    """Every text as written, after a space; an exchanged piece shows."""
    codec, texts = PieceCodec(model_bytes(default_model()), dropout=0.3), [text for _, text in ODD]
    made = codec.encode(texts, list(range(len(texts))))
    assert codec.decode_all(made).to_pylist() == [f" {text}".encode() if text else b"" for text in texts]
    ids = made.to_pylist()
    ids[-1][7] += 1
    changed = codec.decode_all(pa.array(ids, made.type)).to_pylist()
    assert [a == b for a, b in zip(changed, codec.decode_all(made).to_pylist())] == [True] * (len(texts) - 1) + [False]


def test_short_and_long_words_are_split_alike():
    codec, rng = PieceCodec(model_bytes(default_model())), random.Random(9)
    words = ["▁thereafter", "▁understanding", "tion", "▁", "▁éclairé", "▁x狼y", "▁aaaaaaaaaaaaaaaa"] * 20
    skips = [[turn for turn in range(3 * len(w)) if rng.random() < 0.2] for w in words]
    made = codec.split_all(words, np.array([sum(1 << t for t in s) for s in skips], np.uint64))
    got = [(made.of(np.array([i])).tolist(), made.turns[i]) for i in range(len(words))]
    assert got == [codec.split(w, s) for w, s in zip(words, skips)]


def test_every_occurrence_of_a_word_is_split_anew(spark):
    docs = spark.createDataFrame([(i, copy, " understanding" * 200) for i in range(20) for copy in (1, 2)],
                                 "doc_id long, copy int, text string")
    rows = encode_pieces(docs, dropout=0.3, seed=5, key=["doc_id", "copy"]).collect()
    assert all(r["lossless"] for r in rows) and len({tuple(r["pieces"]) for r in rows}) == len(rows)
    codec = PieceCodec(model_bytes(default_model()))
    text = "".join(codec.pieces[i] + "|" for i in rows[0]["pieces"])
    assert len(set(re.findall("▁[^▁]+", text))) > 10


def test_turns_are_passed_over_as_often_as_asked():
    """Against splits whose turns are drawn one by one."""
    codec, rng = PieceCodec(model_bytes(default_model()), dropout=0.2, seed=3), random.Random(3)
    made = codec.encode(["thereafter"] * 20_000, list(range(20_000))).to_pylist()
    drawn = [codec.split("▁thereafter", [t for t in range(40) if rng.random() < 0.2])[0] for _ in range(20_000)]
    got, wanted = Counter(map(tuple, made)), Counter(map(tuple, drawn))
    for ids, n in wanted.most_common(10):
        assert abs(got[ids] - n) < 6 * math.sqrt(2 * n)


def test_slow_targets_are_met(spark):
    """Nearly all text is of one domain, and the others are only told apart a little."""
    docs = spark.createDataFrame([(10, [0.9, 0.06, 0.04])] * 400 + [(10, [0.5, 0.3, 0.2]), (10, [0.4, 0.1, 0.5])],
                                 "n_tokens long, posterior array<double>")
    rows = fit_rates(docs, {"good": 0.55, "poor": 0.2, "toxic": 0.25}).collect()
    got = [sum(r["n_tokens"] * r["rate"] * r["posterior"][d] for r in rows) / 4020 for d in range(3)]
    assert got == pytest.approx([0.55, 0.2, 0.25], abs=5e-3)
