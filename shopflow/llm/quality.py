"""Quality rules whose cutoffs are chosen on labelled documents under a bound on the
share of good documents that they may reject.

Each rule compares one measure of a text with a cutoff. For every stratum (language)
and rule, the labelled good documents show how many of them each cutoff of a fixed
ladder would reject. Cutoffs are tested from the most lenient on: one is accepted
while the exact binomial test rejects "this cutoff loses more than its share of good
documents". Testing in a fixed order needs no further correction along the ladder;
the error rate is split over all strata and rules. A stratum with too few labelled
documents to prove anything gets no cutoff, so nothing of it is rejected.

Everything runs as DataFrame expressions, and each text is measured once.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from shopflow.llm.common import WORD_GAP, bound, settled

#: Characters that count as symbols.
SYMBOLS = "#*$%&|<>"
#: Words among which repeated single words are counted.
STRETCH = 1000

#: Ladder of cutoffs of each rule, most lenient first. A text fails the rule when its
#: measure is above the cutoff.
LADDERS = {
    "symbol_share": [0.5, 0.4, 0.3, 0.2, 0.15, 0.1, 0.07, 0.05, 0.03, 0.02, 0.01],
    "capital_share": [0.9, 0.8, 0.7, 0.6, 0.5, 0.4, 0.3, 0.25, 0.2, 0.15, 0.1],
    "bangs_per_word": [3.0, 2.0, 1.5, 1.0, 0.8, 0.6, 0.4, 0.3, 0.2, 0.1, 0.05],
    "repeat_share": [0.95, 0.8, 0.7, 0.6, 0.5, 0.4, 0.3, 0.2, 0.15, 0.1, 0.05],
    "same_word_share": [0.95, 0.9, 0.85, 0.8, 0.75, 0.7, 0.65, 0.6, 0.55, 0.5, 0.45],
}


def repeated_window_words(words: Column, width: int = 8) -> Column:
    """Number of words that lie in a window of ``width`` words found twice or more."""
    def marked(windows: Column) -> Column:
        ranked = F.array_sort(F.transform(
            windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        starts = bound(ranked, lambda r: F.transform(
            F.filter(r, lambda x, k: (F.get(r, k - 1)["h"] == x["h"])
                     | (F.get(r, k + 1)["h"] == x["h"])), lambda x: x["i"]))
        return F.aggregate(
            F.array_sort(starts), F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")),
            lambda a, i: F.struct((i + width).alias("end"),
                                  (a["n"] + i + width - F.greatest(a["end"], i)).alias("n")),
            lambda a: a["n"])

    def counted(hashed: Column) -> Column:
        windows = F.transform(F.sequence(F.lit(0), F.size(hashed) - width),
                              lambda i: F.xxhash64(F.slice(hashed, i + 1, width)))
        return bound(windows, lambda w: F.when(
            F.size(F.array_distinct(w)) < F.size(w), marked(w)).otherwise(0))

    return F.when(F.size(words) > width, bound(
        F.transform(words, lambda w: F.xxhash64(w)), counted)).otherwise(0)


def distinct_by_stretch(words: Column) -> Column:
    """Distinct words of every stretch of ``STRETCH`` words, added up. The longer a text, the more
    its words repeat by nature; within a stretch, texts of all lengths compare."""
    stretches = F.sequence(F.lit(0), F.floor(F.size(words) / STRETCH).cast("int"))
    return F.aggregate(stretches, F.lit(0), lambda n, i: n + F.size(
        F.array_distinct(F.slice(words, i * STRETCH + 1, STRETCH))))


def measure_texts(docs: DataFrame) -> DataFrame:
    """doc_id, lang and the measures of every text; a null text counts as empty."""
    text = F.coalesce(F.col("text"), F.lit(""))
    kept = lambda pattern: F.length(F.regexp_replace(text, pattern, "")).cast("long")
    words = F.filter(F.split(text, WORD_GAP), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    counts = docs.select(
        "doc_id", F.col("lang").alias("stratum"),
        bound(words, lambda w: F.struct(
            F.size(w).cast("long").alias("n_words"),
            repeated_window_words(w).cast("long").alias("n_repeat_words"),
            distinct_by_stretch(w).alias("n_distinct"))).alias("w"),
        bound(lines, lambda x: F.size(x) - F.size(F.array_distinct(x)))
        .cast("long").alias("n_dup_lines"),
        kept(WORD_GAP).alias("word_chars"), kept(f"[^{SYMBOLS}]+").alias("n_symbols"),
        kept(r"[^\p{Lu}]+").alias("n_capitals"), kept("[^!]+").alias("n_bangs"))
    return counts.select("doc_id", "stratum", "w.*", "n_dup_lines", "word_chars",
                         "n_symbols", "n_capitals", "n_bangs")


def rule_measures() -> dict[str, Column]:
    share = lambda part, whole: F.coalesce(F.try_divide(F.col(part), F.col(whole)), F.lit(0.0))
    return {
        "symbol_share": share("n_symbols", "word_chars"),
        "capital_share": share("n_capitals", "word_chars"),
        "bangs_per_word": share("n_bangs", "n_words"),
        "repeat_share": share("n_repeat_words", "n_words"),
        "same_word_share": F.when(F.col("n_words") > 0, 1 - share("n_distinct", "n_words")).otherwise(0.0),
    }


def log_binomial_tail(k: Column, n: Column, p: float) -> Column:
    """Natural logarithm of P(X <= k) for X ~ Binomial(n, p), exact; 0 where k >= n * p,
    as such a tail is near or above one half and proves nothing."""
    odds = (1 - p) / p
    start = F.struct(F.lit(0.0).alias("ln"), F.lit(1.0).alias("sum"))
    step = lambda a, j: F.struct(
        (a["ln"] + F.log((n - j + 1) / j)).alias("ln"),
        (a["sum"] * j / (n - j + 1) * odds + 1).alias("sum"))
    sums = F.aggregate(F.when(k > 0, F.sequence(F.lit(1).cast("long"), k))
                       .otherwise(F.array().cast("array<bigint>")), start, step,
                       lambda a: a["ln"] + F.log(a["sum"]))
    return F.when(k < n * p, sums + k * math.log(p) + (n - k) * math.log1p(-p)).otherwise(0.0)


def choose_cutoffs(measures: DataFrame, labels: DataFrame, risk: float = 0.02,
                   error_rate: float = 0.05) -> DataFrame:
    """Strictest proven cutoff by stratum and rule: stratum, rule, cutoff.

    With probability ``1 - error_rate``, all rules together reject at most ``risk`` of
    the good documents of every stratum. ``labels`` has doc_id and quality (1: good);
    a document that is labelled more than once is good if any label says so.
    """
    good = (labels.where("doc_id is not null").groupBy("doc_id")
            .agg(F.max("quality").alias("quality")).where("quality = 1").select("doc_id"))
    share = risk / len(LADDERS)
    levels = [F.struct(F.lit(rule).alias("rule"), F.lit(len(LADDERS[rule])).alias("steps"),
                       F.size(F.filter(F.array(*map(F.lit, LADDERS[rule])), lambda c: value > c))
                       .alias("failed")) for rule, value in
              ((r, v) for r, v in rule_measures().items())]
    counts = (measures.join(good, "doc_id").select("stratum", F.explode(F.array(*levels)).alias("x"))
              .groupBy("stratum", "x.rule", "x.steps", "x.failed").count())
    # A text that fails `failed` cutoffs fails the most strict ones: the last `failed`.
    per_rule = counts.groupBy("stratum", "rule").agg(
        F.sum("count").alias("n"), F.first("steps").alias("steps"),
        F.collect_list(F.struct("failed", "count")).alias("found"))
    lost = F.aggregate(F.filter("found", lambda f: f["failed"] >= F.col("steps") - F.col("step")),
                       F.lit(0).cast("long"), lambda a, f: a + f["count"])
    tested = (per_rule.select("*", F.explode(F.sequence(F.lit(0), F.col("steps") - 1)).alias("step"))
              .select("stratum", "rule", "step", "n", lost.alias("k"))
              .withColumn("tests", F.count(F.when(F.col("step") == 0, 1)).over(Window.partitionBy())))
    ln_tail = log_binomial_tail(F.col("k"), F.col("n"), share)
    in_order = Window.partitionBy("stratum", "rule").orderBy("step")
    proven = (tested.withColumn("ok", ln_tail <= F.log(error_rate / F.col("tests")))
              .withColumn("ok", F.min("ok").over(in_order)).where("ok")
              .groupBy("stratum", "rule").agg(F.max("step").alias("step")))
    ladders = F.create_map(*[x for rule, steps in LADDERS.items()
                             for x in (F.lit(rule), F.array(*map(F.lit, steps)))])
    return proven.select("stratum", "rule", F.get(ladders[F.col("rule")], F.col("step")).alias("cutoff"))


def judge_quality(docs: DataFrame, labels: DataFrame, risk: float = 0.02,
                  error_rate: float = 0.05) -> DataFrame:
    """One row for each document: its measures, ``base_failed``, the rules that it fails
    (``failed_rules``, sorted) and ``kept``.

    ``docs`` has doc_id, text and lang. A null or empty text has no words and fails the
    base rule (fewer than 20 words, or more than 30 % of the words in repeated windows).
    Repeated rows stay, each judged alike. A null language is a stratum of its own.
    Without labels no cutoff is proven and the base rule alone decides.
    """
    measures = settled(measure_texts(docs))
    cutoffs = choose_cutoffs(measures, labels, risk, error_rate).groupBy("stratum").agg(
        F.map_from_entries(F.collect_list(F.struct("rule", "cutoff"))).alias("cutoffs"))
    stratum = cutoffs.withColumnRenamed("stratum", "for_stratum")
    joined = measures.join(stratum, F.col("stratum").eqNullSafe(F.col("for_stratum")), "left")
    failed = F.array_compact(F.array(*[
        F.when(value > F.col("cutoffs")[rule], F.lit(rule))
        for rule, value in sorted(rule_measures().items())]))
    base = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return (joined.withColumn("base_failed", base).withColumn("failed_rules", failed)
            .withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0))
            .drop("for_stratum", "cutoffs"))
