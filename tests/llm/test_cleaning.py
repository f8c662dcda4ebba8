"""Quality rules, personal data and toxicity against plain Python forms and held-out labels."""

import hashlib
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from shopflow.llm import queries
from shopflow.llm.pii import find_plain, find_spans, luhn, masked, written, KINDS
from shopflow.llm.quality import STRETCH, judge_quality, log_binomial_tail, measure_texts, rule_measures
from shopflow.llm.toxicity import Lexicon, learn_lexicon, score_toxicity, strength, without_toxic

WORD = re.compile(r"[^\x20\x09-\x0D]+")
#: Odd texts, made up for the tests: null, empty, blank, repeated, one very long word, many lines.
ODD_TEXTS = [None, "", " \n\t ", "same line\nsame line\n\nsame line", "x" * 200_000,
             "a b c d e f g h " * 40, "naïve 狼 ünïcode # * $", "one\x0btwo\x0cthree\x85four five"]


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Documents with odd texts, a repeated row, a null id and a column named as a measure."""
    rows = [(i, t, None if i % 3 else "en", "src0", 1, "extra") for i, t in enumerate(ODD_TEXTS)]
    rows += [rows[3], (None, "no id", "en", None, None, None)]
    return spark.createDataFrame(
        rows, "doc_id long, text string, lang string, source string, n_words long, spans string")


@pytest.fixture(scope="module")
def no_labels(spark):
    return spark.createDataFrame([], "doc_id long, quality int, toxic int")


def plain_measures(text):
    text = text or ""
    words = WORD.findall(text)
    lines = [x for x in text.split("\n") if WORD.search(x)]
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    seen = Counter(windows)
    covered = {j for i, w in enumerate(windows) if seen[w] > 1 for j in range(i, i + 8)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(covered))


def check_measures(rows, texts):
    for row in rows:
        expected = plain_measures(texts[row["doc_id"]])
        assert (row["n_words"], row["word_chars"], row["n_symbols"], row["n_dup_lines"],
                row["n_repeat_words"]) == expected
        failed = expected[0] < 20 or 100 * expected[4] > 30 * expected[0]
        assert row["base_failed"] == failed and not (failed and row["kept"])


def test_quality_measures_of_odd_texts(odd_docs, no_labels):
    rows = judge_quality(odd_docs, no_labels).collect()
    assert len(rows) == len(ODD_TEXTS) + 2
    check_measures(rows, dict(enumerate(ODD_TEXTS)) | {None: "no id"})


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_quality_measures_of_documents(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    texts = {r["doc_id"]: r["text"] for r in
             spark.read.parquet(f"{path}/documents.parquet").select("doc_id", "text").collect()}
    rows = queries.document_quality(spark, path).collect()
    assert len(rows) == len(texts)
    check_measures(rows, texts)


def test_binomial_tail_is_exact(spark):
    from math import comb, log
    cases = [(0, 100), (3, 1000), (7, 2000), (0, 0), (12, 900)]
    rows = (spark.createDataFrame(cases, "k long, n long")
            .select("k", "n", log_binomial_tail(F.col("k"), F.col("n"), 0.01).alias("ln")).collect())
    for k, n, ln in rows:
        exact = log(sum(comb(n, j) * 0.01 ** j * 0.99 ** (n - j) for j in range(k + 1)))
        assert ln == pytest.approx(exact if k < 0.01 * n else 0.0, abs=1e-9)


def test_quality_cutoffs_reject_shouting_and_keep_good_documents(spark):
    good = [(i, " ".join(f"word{i * 7 + j}" for j in range(40)), "en") for i in range(2000)]
    bad = [(i, " ".join(f"WORD{i * 7 + j}!!" for j in range(40)), "en") for i in range(2000, 2100)]
    few = [(i, " ".join(f"WORD{i * 7 + j}!!" for j in range(40)), "xx") for i in range(3000, 3010)]
    docs = spark.createDataFrame(good + bad + few, "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(d[0], int(d[0] < 2000), 0) for d in good + bad + few],
                                   "doc_id long, quality int, toxic int")
    kept = {r["doc_id"] for r in judge_quality(docs, labels).where("kept").collect()}
    assert kept == {d[0] for d in good + few}  # nothing can be proven on a stratum of ten


def plain_spans(text):
    """The patterns as written, without the care for long runs."""
    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}
    size = lambda s: len(re.sub("[^0-9]", "", s))
    valid = {"email": lambda s: True, "ip": lambda s: max(map(int, s.split("."))) <= 255,
             "card": lambda s: 14 <= size(s) <= 19 and luhn(re.sub("[^0-9]", "", s)),
             "phone": lambda s: 10 <= size(s) <= 15}
    found = [(m.start(), KINDS.index(k), m.end()) for k, p in patterns.items()
             for m in re.finditer(p, text or "") if valid[k](m[0])]
    return sorted(found)


#: Invented addresses and numbers; none belongs to anyone.
PERSONAL = ["mail a.b@c.example.org, c@d..x a@b@c.de", "1.2.3.4 1.2.3.4.5 1.2.3.4.5.6.7.8 300.1.1.1",
            "card 4111 1111 1111 1111 or 4111-1111-1111-1112", "+1 (555) 010-9999 +49 30 1234567 +1((((",
            "@x.de a@.de a@b.c.d.", "+1.2.3.4 5555 555 444 4111111111111111", "٣.٤.٥.٦ ①@x.de"]


@pytest.mark.parametrize("text", PERSONAL + ODD_TEXTS[1:])
def test_plain_spans_match_the_patterns(text):
    assert find_plain(text) == (plain_spans(text) if len(text) < 10_000 else [])


def test_long_runs_take_linear_time():
    for run in ("a" * 300_000, "1" * 300_000, "1." * 100_000, "@" * 100_000, "+1" * 100_000, " at " * 50_000):
        find_spans(run)


@pytest.mark.parametrize("text,expected", [
    ("write to jane [at] mail (dot) example [dot] org now", "jane [at] mail (dot) example [dot] org"),
    ("jane at mail dot example dot org", "jane at mail dot example dot org"),
    ("jаne@exаmple.org", "jаne@exаmple.org"),  # Cyrillic letters
    ("+1 five five five zero one zero nine nine nine nine", None),
    ("call +1 five-five-five-zero-one-zero-nine-nine-nine nine.", "+1 five-five-five-zero-one-zero-nine-nine-nine nine"),
    ("４１１１ 1111 1111 1111", "４１１１ 1111 1111 1111")])
def test_disguises_map_back_to_the_source(text, expected):
    plain, extra = find_spans(text)
    found = [text[s:e] for s, _, e in plain + extra]
    assert (expected or text) in found
    assert (expected or text) not in masked(text)


def test_documents_keep_their_plain_spans(spark, data_root):
    path = f"{data_root}/odd"
    texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{path}/documents.parquet").collect()}
    rows = queries.document_personal_data(spark, path).collect()
    assert len(rows) == len(texts) and sum(r["n_email"] for r in rows) > 0
    for row in rows:
        spans = plain_spans(texts[row["doc_id"]])
        assert row["base_sha256"] == hashlib.sha256(written(spans).encode()).hexdigest()
        assert [row[f"n_{k}"] for k in KINDS] == [sum(s[1] == i for s in spans) for i in range(4)]
        assert {written([s]) for s in spans} <= set(row["spans"].split(","))


def test_disguised_insults_and_exceptions():
    lexicon = Lexicon({"idiot": 4.0, "trash": 3.0}, ["trash can"])
    machine = lexicon.automaton()
    assert strength(machine, "you 1d10t")[1] == 1
    assert strength(machine, "you іdiоt!!")[1] == 1  # Cyrillic letters
    assert strength(machine, "the trash can, trash")[1] == 1
    assert strength(machine, "idiots trashy")[1] == 0
    assert strength(machine, None) == strength(machine, "") == (0.0, 0)


def test_toxicity_of_held_out_documents(spark, data_root):
    path = f"{data_root}/sf0.1"
    labels = spark.read.parquet(f"{path}/labels.parquet")
    scored = queries.document_toxicity(spark, path).join(labels, "doc_id").where("held_out").collect()
    right = [r["predicted"] == r["toxic"] for r in scored]
    caught = [r["predicted"] for r in scored if r["toxic"] == 1]
    # One in twenty toxic documents here is filler text without any telling word.
    assert sum(right) / len(right) > 0.98 and sum(caught) / len(caught) > 0.9
    assert all(0 <= r["score"] <= 1 for r in scored)


def test_every_entry_can_have_exceptions(spark):
    """Words and labels are made up for the test; "zzz" comes last in a lexicon of over 200 entries."""
    words = [f"{a}{b}x" for a in "abcdefghijklmnop" for b in "abcdefghijklmnop"] + ["zzz"]
    toxic = [" ".join(f"before{c} {w}" for w in words) for c in "abcdef"]
    texts = toxic + ["a safe zzz"] * 3 + ["nothing here"] * 400
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = docs.select("doc_id", (F.col("doc_id") < len(toxic)).cast("int").alias("toxic"))
    lexicon = learn_lexicon(docs, labels, folds=1 << 30)
    assert list(lexicon.weights).index("zzz") > 200 and lexicon.exceptions == ["safe zzz"]


def test_toxicity_without_labels_or_documents(spark, odd_docs, no_labels):
    lexicon = learn_lexicon(odd_docs, no_labels)
    rows = score_toxicity(odd_docs, lexicon).collect()
    assert len(rows) == odd_docs.count() and not any(r["predicted"] for r in rows)
    assert score_toxicity(odd_docs.limit(0), lexicon).count() == 0


def test_toxicity_without_telling_words(spark):
    """Both labels have the same words, so no text is toxic. Made up for the test."""
    docs = spark.createDataFrame([(i, f"the same few words {i % 3}") for i in range(60)], "doc_id long, text string")
    labels = docs.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("toxic"))
    lexicon = learn_lexicon(docs, labels)
    assert not lexicon.weights and without_toxic(docs, lexicon).count() == 60


def test_lexicons_have_no_most_entries(spark):
    """Over 2,000 telling words, made up for the test."""
    words = [f"vile{chr(97 + i // 26 % 26)}{chr(97 + i % 26)}{chr(97 + i // 676)}" for i in range(2_100)]
    toxic = [" ".join(f"before{c} {w}" for w in words) for c in "abcdef"]
    docs = spark.createDataFrame(list(enumerate(toxic + ["nothing here"] * 400)), "doc_id long, text string")
    labels = docs.select("doc_id", (F.col("doc_id") < len(toxic)).cast("int").alias("toxic"))
    assert set(words) <= learn_lexicon(docs, labels, folds=1 << 30).weights.keys()


def test_repeated_words_count_in_texts_of_any_length(spark):
    texts = ["a b " * n for n in (0, 10, 1_000, 20_000)] + [" ".join(map(str, range(5_000)))]
    docs = spark.createDataFrame([(i, t, "en") for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    rows = measure_texts(docs).select("doc_id", "n_words", "n_distinct", rule_measures()["same_word_share"].alias("share")).collect()
    shares = {r["doc_id"]: r["share"] for r in rows}
    assert shares[0] == 0 and shares[1] == 0.9 and shares[4] == 0
    assert shares[2] == shares[3] == 1 - 2 / STRETCH
