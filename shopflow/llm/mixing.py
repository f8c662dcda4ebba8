"""Mixing documents to target shares of tokens by domain, with soft membership.

A classifier trained on the labelled documents gives every document a probability for each
domain. Then a rate is found for each document, the expected number of times that it is
used, so that the expected tokens of every domain match the targets. The rates solve a
least-squares problem by projected gradient steps: each step sums the domains' tokens over
the corpus and moves every rate against the errors, never below the least rate allowed.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopflow.llm.common import from_texts, hashes, set_aside, settled, words_of

#: Domains that the labels tell apart.
DOMAINS = ("good", "poor", "toxic")
#: Buckets of hashed features, and how many of them the classifier uses.
BUCKETS, USED = 1 << 18, 2_000
CAPITALS = [bytes([c]) for c in range(ord("A"), ord("Z") + 1)]
NOT_LETTERS = bytes(c for c in range(256) if not chr(c).isalpha() or c > 127)


def features(text: str | None) -> np.ndarray:
    """Buckets of a text's distinct words, of their last two characters, and of how much of it
    is capitals, and repeated words, in tenths."""
    words = words_of(text)
    distinct = set(words)
    ends = {b"\0" + w[-2:] for w in distinct}
    letters = (text or "").encode("utf-8", "replace").translate(None, NOT_LETTERS)
    capitals = sum(map(letters.count, CAPITALS)) * 10 // max(1, len(letters))
    repeats = (len(words) - len(distinct)) * 10 // max(1, len(words))
    found = hashes([*distinct, *ends, b"\0capitals%d" % capitals, b"\0repeats%d" % repeats])
    return np.unique((found % np.uint64(BUCKETS)).astype(np.int64))


@dataclass
class DomainModel:
    """Softmax weights of hashed features for each domain."""
    weights: np.ndarray
    offsets: np.ndarray

    def posteriors(self, text: str | None) -> np.ndarray:
        logits = self.offsets + self.weights[features(text)].sum(0)
        odds = np.exp(logits - logits.max())
        return odds / odds.sum()


def train_domains(docs: DataFrame, labels: DataFrame, most: int = 8_000, passes: int = 8) -> DomainModel:
    """Train on at most ``most`` labelled documents, chosen by a hash of their id.

    ``labels`` has doc_id, quality and toxic (1: yes). Where rows for one document differ, it
    is toxic if any says so, and good if any says so. Without labels every domain is equally likely.
    """
    domain = F.when(F.col("toxic") == 1, 2).when(F.col("quality") == 1, 0).otherwise(1)
    chosen = (labels.where("doc_id is not null and quality is not null").groupBy("doc_id")
              .agg(F.max("toxic").alias("toxic"), F.max("quality").alias("quality"))
              .select("doc_id", domain.alias("domain")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most))
    compute = lambda texts: [(features(text).tolist(),) for text in texts]
    rows = from_texts(docs.select("doc_id", "text").join(chosen, "doc_id"), compute,
                      {"buckets": "array<int>"}, ["doc_id", "domain"]).toPandas()
    rows = rows.sort_values("doc_id", kind="stable")  # the same model whatever the partitions
    model = DomainModel(np.zeros((BUCKETS, len(DOMAINS)), np.float32), np.zeros(len(DOMAINS)))
    if not len(rows):
        return model
    wanted = rows["domain"].to_numpy()
    share = (np.bincount(wanted, minlength=len(DOMAINS)) + 1) / (len(wanted) + len(DOMAINS))
    model.offsets = np.log(share)
    # Use the features whose counts by domain are farthest from what chance gives (chi-squared).
    buckets = [np.asarray(b, np.int64) for b in rows["buckets"]]
    seen = np.bincount(np.concatenate(buckets) * len(DOMAINS) + np.repeat(wanted, list(map(len, buckets))),
                       minlength=BUCKETS * len(DOMAINS)).reshape(BUCKETS, -1)
    chance = seen.sum(1, keepdims=True) * share
    told = ((seen - chance) ** 2 / (chance + 1)).max(1)
    used = np.zeros(BUCKETS, bool)
    used[np.argsort(-told, kind="stable")[:USED]] = True
    buckets = [b[used[b]] for b in buckets]
    squares, rng = np.full_like(model.weights, 1.0), np.random.default_rng(0)
    for _ in range(passes):
        for i in rng.permutation(len(rows)):
            at = buckets[i]
            logits = model.offsets + model.weights[at].sum(0)
            odds = np.exp(logits - logits.max())
            slope = odds / odds.sum() - (np.arange(len(DOMAINS)) == wanted[i])
            squares[at] += slope ** 2
            model.weights[at] -= 0.3 * slope / np.sqrt(squares[at])
    return model


def mostly(domain: str) -> Column:
    """1 for documents that belong to ``domain`` rather than not, and 0 for others."""
    return F.when(F.get("posterior", F.lit(DOMAINS.index(domain))) >= 0.5, 1.0).otherwise(0.0)


def rate_of(posterior: Column, steps: list[np.ndarray], least: Column) -> Column:
    """A document's rate after ``steps``: each lowers it by the step's errors, weighted by
    its domains, and then lifts it to ``least`` if it fell below."""
    moves = F.array(*[F.array(*map(F.lit, map(float, step))) for step in steps])
    moved = lambda rate, step: F.greatest(least, rate - sum(
        F.get(posterior, F.lit(d)) * F.get(step, F.lit(d)) for d in range(len(DOMAINS))))
    return F.aggregate(moves, F.lit(1.0), moved) if steps else F.greatest(least, F.lit(1.0))


def fit_rates(docs: DataFrame, targets: dict[str, float], least_rate: float | Column = 0.0,
              budget: float | None = None, tolerance: float = 1e-4) -> DataFrame:
    """``docs`` (n_tokens, posterior) with ``rate``.

    ``targets`` gives each domain's share of the tokens; they are scaled to add up to 1.
    No rate is below ``least_rate``, a number or an expression over the columns of ``docs``.
    ``budget`` is the wanted number of tokens as a multiple of the corpus. By default it is 1,
    or more where the documents used at their least rates rule that out. Steps end when the
    targets are met, or when rates settle because no rates meet them better.
    """
    share = np.array([targets.get(d, 0.0) for d in DOMAINS], float)
    share /= share.sum()
    part = lambda d: F.get("posterior", F.lit(d))
    size = range(len(DOMAINS))
    least = (least_rate if isinstance(least_rate, Column) else F.lit(float(least_rate))).cast("double")
    found = docs.agg(F.sum("n_tokens").alias("n"), *[F.sum(F.col("n_tokens") * part(d)).alias(f"t{d}") for d in size],
                     *[F.sum(F.col("n_tokens") * least * part(d)).alias(f"l{d}") for d in size],
                     *[F.sum(F.col("n_tokens") * part(d) * part(e)).alias(f"m{d}{e}") for d in size for e in size]).head()
    if not found["n"]:
        return docs.withColumn("rate", F.lit(1.0))
    total = float(found["n"])
    now = np.array([found[f"t{d}"] for d in size]) / total
    if budget is None:
        needed = np.array([found[f"l{d}"] for d in size]) / total
        budget = max(1.0, float((needed[share > 0] / share[share > 0]).max()))
    # The inverse of the domains' overlap turns errors into steps that work on all of them alike.
    overlap = np.array([[found[f"m{d}{e}"] for e in size] for d in size]) / total
    scale = np.linalg.inv(overlap + 1e-6 * np.eye(len(DOMAINS)))
    steps: list[np.ndarray] = []
    error = now - share * budget
    while np.abs(error).max() >= tolerance * budget:
        steps.append(scale @ error)
        rated = docs.select("n_tokens", "posterior", rate_of(F.col("posterior"), steps, least).alias("rate"))
        sums = rated.agg(*[F.sum(F.col("n_tokens") * F.col("rate") * part(d)).alias(f"t{d}") for d in size]).head()
        last, error = error, np.array([sums[f"t{d}"] for d in size]) / total - share * budget
        if np.abs(error - last).max() < tolerance * budget:
            break
        if np.linalg.norm(error) >= np.linalg.norm(last):
            scale = scale / 2  # the step went too far
    return docs.withColumn("rate", rate_of(F.col("posterior"), steps, least))


def mix_documents(docs: DataFrame, labels: DataFrame, targets: dict[str, float], least_rate: float | Column = 0.0,
                  seed: int = 0, keep: list[str] | None = None, budget: float | None = None) -> DataFrame:
    """``keep`` (doc_id by default), n_tokens (words), posterior, rate and copies of each row.

    ``copies`` is how often to use the document: its rate rounded up or down at random, by a
    hash of ``seed`` and its id, so that the expected number is the rate. A null or empty text
    has no tokens and weighs nothing. Repeated rows get the same rate.
    """
    model = train_domains(docs, labels)
    keep = keep or ["doc_id"]

    def compute(texts: list[str | None]) -> list[tuple]:
        return [(len(words_of(t)), model.posteriors(t).tolist()) for t in texts]

    made = settled(from_texts(docs, compute, {"n_tokens": "long", "posterior": "array<double>"}, keep))
    rated = fit_rates(made, targets, least_rate, budget)
    chance = (F.xxhash64(F.lit(seed), "doc_id") / float(1 << 64)) + 0.5
    return rated.withColumn("copies", F.floor(F.col("rate") + chance).cast("int"))


def repeat_by_copies(docs: DataFrame, labels: DataFrame, targets: dict[str, float],
                     least_rate: float | Column | None = None, budget: float | None = None, seed: int = 0) -> DataFrame:
    """``docs`` with each row as often as its mixing rate says, all columns as they are, and
    ``copy``, which numbers the uses of a row from 1 (a column of that name is replaced). By
    default every good document is used at least once, and poor and toxic ones as the targets
    allow. Null and empty texts have no say in the rates; repeated rows get the same one."""
    docs, columns = set_aside(docs.drop("copy"))
    least_rate = mostly("good") if least_rate is None else least_rate
    mixed = mix_documents(docs, labels, targets, least_rate, seed, docs.columns, budget)
    return mixed.where("copies > 0").select(*columns, F.explode(F.sequence(F.lit(1), "copies")).alias("copy"))
