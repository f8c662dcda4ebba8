"""Toxicity of texts from a weighted lexicon.

The lexicon is learned from labelled documents: words that stand in toxic documents far
more often than in others, weighted by the logarithm of that ratio. Texts are folded
first (lower case, look-alike letters of other scripts, digits in the place of letters),
then one Aho-Corasick automaton finds all entries in a single pass. Phrases in which an
entry is harmless cancel it. The sum of weights is divided by the logarithm of the
text's length, and a logistic curve fitted on the labelled documents gives the score.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.llm.common import from_texts, in_fold, set_aside, settled
from shopflow.llm.pii import FULL_WIDTH, LOOKALIKES

#: Digits and signs that are written in the place of a letter.
SUBSTITUTES = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b"}
FOLD = str.maketrans({**{k: v.lower() for k, v in {**LOOKALIKES, **FULL_WIDTH}.items()},
                      **SUBSTITUTES})
SIGNS = re.compile(r"[@$](?=\w)")
WORD = re.compile(r"[^\W_]+")


def fold(text: str | None) -> str:
    """The text as the lexicon sees it: null is empty."""
    folded = (text or "").lower().translate(FOLD)
    if "@" in folded or "$" in folded:
        folded = SIGNS.sub(lambda m: "a" if m[0] == "@" else "s", folded)
    return folded


@dataclass
class Lexicon:
    """Weight of each word, phrases in which a word is harmless, and the logistic curve."""
    weights: dict[str, float]
    exceptions: list[str] = field(default_factory=list)
    slope: float = 1.0
    offset: float = -1.0

    def automaton(self) -> ahocorasick.Automaton:
        machine = ahocorasick.Automaton()
        for word, weight in self.weights.items():
            machine.add_word(word, (len(word), weight))
        for phrase in self.exceptions:
            machine.add_word(phrase, (len(phrase), None))
        machine.make_automaton()
        return machine


def strength(machine: ahocorasick.Automaton, text: str | None) -> tuple[float, int]:
    """Length-normalised weight of the entries found in a text, and their number."""
    folded = fold(text)
    if not len(machine) or not folded:
        return 0.0, 0
    hits, harmless = [], []
    for last, (length, weight) in machine.iter(folded):
        start, end = last + 1 - length, last + 1
        if (start and folded[start - 1].isalnum()) or folded[end:end + 1].isalnum():
            continue
        (harmless if weight is None else hits).append((start, end, weight))
    if harmless and hits:
        covered = np.zeros(len(folded) + 1, bool)
        for start, end, _ in harmless:
            covered[start:end] = True
        hits = [h for h in hits if not covered[h[0]]]
    if not hits:
        return 0.0, 0
    return sum(w for _, _, w in hits) / math.log2(2 + folded.count(" ")), len(hits)


def labelled_sample(docs: DataFrame, labels: DataFrame, per_class: int, folds: int) -> DataFrame:
    """text and toxic (0 or 1) of up to ``per_class`` labelled documents of either kind
    outside the held-out fold, chosen by a hash of their id."""
    agreed = (labels.where("doc_id is not null and toxic is not null")
              .where(~in_fold(F.col("doc_id"), folds)).groupBy("doc_id")
              .agg(F.max("toxic").alias("toxic")))
    chosen = [agreed.where(F.col("toxic") == kind).orderBy(F.xxhash64("doc_id"), "doc_id")
              .limit(per_class) for kind in (0, 1)]
    return (docs.select("doc_id", "text").join(chosen[0].unionByName(chosen[1]), "doc_id")
            .select("text", "toxic"))


def learn_lexicon(docs: DataFrame, labels: DataFrame, per_class: int = 10_000, folds: int = 5,
                  least_contexts: int = 5, least_weight: float = 4.0) -> Lexicon:
    """Learn a lexicon from at most ``per_class`` documents of either label.

    An entry must follow at least ``least_contexts`` different words in toxic documents:
    copies of one document count once in this way. A pair of words that holds an entry and
    stands in as many harmless documents as toxic ones becomes an exception; entries are rare
    in harmless documents, so these pairs are few. The sample bounds the lexicon. Without toxic
    examples, or without a word that tells them apart, it is empty and every score is low.
    """
    sample = settled(labelled_sample(docs, labels, per_class, folds))
    sizes = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    toxic_docs, other_docs = sizes.get(1, 0), sizes.get(0, 0)

    def pairs(texts: list[str | None]) -> list[tuple]:
        found = []
        for text in texts:
            words = WORD.findall(fold(text))
            found.append((" ".join(sorted({f"{a}_{b}" for a, b in zip(["", *words], words)})),))
        return found

    pair = F.explode(F.split("pairs", " "))
    seen = (from_texts(sample, pairs, {"pairs": "string"}, ["toxic"]).select("toxic", pair.alias("pair"))
            .where("pair != ''").groupBy("pair")
            .agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("other"))
            .withColumn("word", F.substring_index("pair", "_", -1)))
    seen = settled(seen)
    ratio = F.log((F.col("toxic") + 0.5) / (toxic_docs + 1) / (F.col("other") + 0.5) * (other_docs + 1))
    entries = (seen.groupBy("word").agg(
        F.sum("toxic").alias("toxic"), F.sum("other").alias("other"),
        F.count(F.when(F.col("toxic") > 0, 1)).alias("contexts"))
        .withColumn("weight", ratio)
        .where((F.col("contexts") >= least_contexts) & (F.col("weight") >= least_weight)))
    weights = {r["word"]: r["weight"] for r in entries.orderBy("word").select("word", "weight").collect()}
    exceptions = []
    if weights:
        harmless = (seen.where("other >= 3 and other >= toxic and not startswith(pair, '_')")
                    .join(entries.select("word"), "word", "left_semi")
                    .orderBy(F.desc("other"), "pair").collect())
        exceptions = [r["pair"].replace("_", " ") for r in harmless]
    lexicon = Lexicon(weights, exceptions)
    fit_curve(lexicon, sample)
    return lexicon


def fit_curve(lexicon: Lexicon, sample: DataFrame) -> None:
    """Set the logistic curve from strengths to labels, by Newton steps with a small penalty."""
    rows = score_strengths(sample, lexicon, ["toxic"]).select("toxic", "strength").toPandas()
    x, y = rows["strength"].to_numpy(float), rows["toxic"].to_numpy(float)
    if not x.any() or y.min() == y.max():
        lexicon.slope, lexicon.offset = 1.0, -3.0
        return
    design, beta = np.stack([x, np.ones_like(x)], 1), np.zeros(2)
    # Both labels weigh alike, so that 0.5 lies between them however rare toxic ones are.
    weight = np.where(y == 1, 0.5 / y.mean(), 0.5 / (1 - y.mean()))
    for _ in range(30):
        p = 1 / (1 + np.exp(-design @ beta))
        slope = design.T @ (weight * (y - p)) - 1e-2 * beta
        curve = (design * (weight * p * (1 - p))[:, None]).T @ design + 1e-2 * np.eye(2)
        beta = beta + np.clip(np.linalg.solve(curve, slope), -5, 5)
    lexicon.slope, lexicon.offset = map(float, beta)


def score_strengths(docs: DataFrame, lexicon: Lexicon, keep: list[str]) -> DataFrame:
    """``keep``, strength and n_hits for each row."""
    def compute(texts: list[str | None], cache: list = []) -> list[tuple]:
        if not cache:
            cache.append(lexicon.automaton())
        return [strength(cache[0], text) for text in texts]

    return from_texts(docs, compute, {"strength": "double", "n_hits": "long"}, keep)


def score_toxicity(docs: DataFrame, lexicon: Lexicon, keep: list[str] | None = None) -> DataFrame:
    """``keep`` (doc_id by default), score from 0 to 1, predicted (1 from 0.5 on) and n_hits
    for each row of ``docs``. A null or empty text has no hits and scores as a harmless one;
    repeated rows stay."""
    score = 1 / (1 + F.exp(-(F.col("strength") * lexicon.slope + lexicon.offset)))
    keep = keep or ["doc_id"]
    return (score_strengths(docs, lexicon, keep).withColumn("score", score)
            .select(*keep, "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "n_hits"))


def without_toxic(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """The rows of ``docs`` whose text isn't predicted to be toxic, with all their columns. Null
    and empty texts stay, and so do repeated rows."""
    docs, columns = set_aside(docs)
    return score_toxicity(docs, lexicon, keep=docs.columns).where("predicted = 0").select(*columns)
