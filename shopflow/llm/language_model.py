"""A hashed maximum-entropy language model, to score how likely texts are.

The probability of a word is that of its class given the words before it, times that of
the word within its class. Classes are groups of word endings, so a word's class needs no
table. The class factor is a softmax over weights of hashed features: the last word, the
last two, the one before the last, and the classes of the last three. The word factor has
one feature, the word itself, for which the best weight is known: its smoothed frequency.

Every partition of the training texts improves a copy of the weights by gradient steps;
the copies are averaged, each weight by how often its feature was seen. Word counts cover
all training texts. Only frequent words travel to the tasks as a table, whose size has a
fixed bound; counts of all others are joined.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.llm.common import hashes, in_fold, mixed, settled, words_of

CLASSES, BUCKETS, FEATURES = 32, 1 << 14, 4
#: A word is frequent if it makes up more than one in so many tokens: there can't be more of them.
FREQUENT = 1 << 18
#: Class of the token that ends each text; words have the classes below.
END = CLASSES - 1
SMOOTHING = 0.1
#: Rows of a run that are added together with those of other runs.
SHORT_RUN = 8

_pairs = np.arange(1 << 16, dtype=np.uint64)
CLASS_OF_ENDING = (mixed(_pairs) % np.uint64(END)).astype(np.int64)


class Tokens:
    """Tokens of several texts: word hashes, classes, and the text that each belongs to."""

    def __init__(self, texts: list[str | None]):
        split = [words_of(text) for text in texts]
        sizes = np.array(list(map(len, split)))
        words = [w for text in split for w in text]
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        ends, letters = lengths.cumsum(), np.frombuffer(b"\0" + b"".join(words), np.uint8).astype(np.int64)
        before = np.where(lengths > 1, letters[ends - 1], 0) if len(words) else ends
        places = np.arange(len(words)) + np.repeat(np.arange(len(texts)), sizes)
        last = sizes.cumsum() + np.arange(len(texts))
        self.words = np.zeros(len(words) + len(texts), np.uint64)
        self.classes = np.full(len(self.words), END)
        self.words[places], self.words[last] = hashes(words), hashes([b""])[0]
        self.classes[places] = CLASS_OF_ENDING[before * 256 + letters[ends]] if len(words) else 0
        self.sizes = sizes + 1
        self.owner = np.repeat(np.arange(len(texts)), self.sizes)
        self.place = np.arange(len(self.words)) - np.repeat(self.sizes.cumsum() - self.sizes, self.sizes)

    def features(self) -> np.ndarray:
        """Buckets of the features of each token's context."""
        def back(values: np.ndarray, by: int) -> np.ndarray:
            moved = np.zeros_like(values)
            moved[by:] = values[:-by]
            moved[self.place < by] = 0
            return moved

        classes = self.classes.astype(np.uint64) + np.uint64(1)
        one, two = back(self.words, 1), back(self.words, 2)
        recent = back(classes, 1) | back(classes, 2) << np.uint64(8) | back(classes, 3) << np.uint64(16)
        found = [one + np.uint64(1), mixed(one) ^ two, two + np.uint64(2), recent + np.uint64(3)]
        return np.stack([mixed(f) % np.uint64(BUCKETS) for f in found], 1).astype(np.int64)


def logits_of(weights: np.ndarray, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """For each token and class, the sum of the weights of the token's features."""
    total = weights.take(features[:, 0], 0)
    for i in range(1, FEATURES):
        total += weights.take(features[:, i], 0)
    return total + offsets


def sums_of_runs(values: np.ndarray, rows: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """``np.add.reduceat(values[rows], firsts)``, which is slow for short runs. Most runs are: their rows
    are added one place in the run after the other, for all runs at a time. The first row comes last,
    as it does there, so sums are equal to the last bit."""
    sizes = np.diff(np.r_[firsts, len(rows)])
    total, short = values.take(rows[firsts], 0), sizes <= SHORT_RUN
    several = np.flatnonzero((sizes > 1) & short)
    rest = values.take(rows[firsts[several] + 1], 0)
    for place in range(2, SHORT_RUN):
        more = np.flatnonzero(sizes[several] > place)
        rest[more] += values.take(rows[firsts[several[more]] + place], 0)
    total[several] += rest
    if not short.all():
        long = sizes[~short]
        total[~short] = np.add.reduceat(values.take(rows[np.repeat(~short, sizes)], 0), long.cumsum() - long, axis=0)
    return total


def log_softmax(logits: np.ndarray) -> np.ndarray:
    logits = logits - logits.max(1, keepdims=True)
    return logits - np.log(np.exp(logits).sum(1, keepdims=True))


def in_parts(batches: Iterator[pa.RecordBatch], rows: int = 200) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def count_words(texts: DataFrame) -> DataFrame:
    """word (hash), class and n for each distinct token."""
    def count(batches):
        for batch in batches:
            words, classes = [], []
            for part in in_parts([batch]):
                tokens = Tokens(part.column("text").to_pylist())
                words.append(tokens.words)
                classes.append(tokens.classes)
            if words:
                found, first, n = np.unique(np.concatenate(words), return_index=True, return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found.view(np.int64)), pa.array(np.concatenate(classes)[first]), pa.array(n)],
                    names=["word", "class", "n"])

    return (texts.mapInArrow(count, "word long, class long, n long").groupBy("word")
            .agg(F.first("class").alias("class"), F.sum("n").alias("n")))


def train_weights(texts: DataFrame, offsets: np.ndarray, rounds: int, step: float = 0.15,
                  batch_tokens: int = 4096) -> np.ndarray:
    """Feature weights after ``rounds`` passes of gradient steps over all ``texts``."""
    weights = np.zeros((BUCKETS, CLASSES), np.float32)
    names = [f"w{i}" for i in range(CLASSES)]
    for _ in range(rounds):
        start = texts.sparkSession.sparkContext.broadcast(weights)

        def improve(batches):
            own, seen = start.value.copy(), np.zeros(BUCKETS, np.int64)
            squares = np.full_like(own, 1e-2)
            for part in in_parts(batches):
                tokens = Tokens(part.column("text").to_pylist())
                features = tokens.features()
                for at in range(0, len(features), batch_tokens):
                    used = features[at:at + batch_tokens]
                    missed = -np.exp(log_softmax(logits_of(own, used, offsets)))
                    missed[np.arange(len(used)), tokens.classes[at:at + batch_tokens]] += 1
                    flat = used.ravel()
                    order = flat.astype(np.uint16).argsort(kind="stable")  # there are fewer buckets than that
                    flat = flat[order]
                    firsts = np.flatnonzero(np.r_[True, flat[1:] != flat[:-1]])
                    slope = sums_of_runs(missed, order // FEATURES, firsts)
                    buckets = flat[firsts]
                    square = squares.take(buckets, 0) + slope ** 2
                    squares[buckets] = square
                    own[buckets] += step * slope / np.sqrt(square)
                    seen[buckets] += np.diff(np.r_[firsts, len(flat)])
            at = np.flatnonzero(seen)
            yield pa.RecordBatch.from_arrays(
                [pa.array(at), pa.array(seen[at]), *(pa.array(own[at, i]) for i in range(CLASSES))],
                names=["bucket", "seen", *names])

        copies = texts.mapInArrow(improve, "bucket long, seen long, " + ", ".join(f"{n} float" for n in names))
        mean = copies.groupBy("bucket").agg(*[(F.sum(F.col(n) * F.col("seen")) / F.sum("seen")).alias(n) for n in names])
        found = mean.toPandas()
        weights = np.zeros_like(weights)
        weights[found["bucket"].to_numpy(np.int64)] = found[names].to_numpy(np.float32)
    return weights


def score_texts(docs: DataFrame, folds: int = 10, rounds: int = 1) -> DataFrame:
    """Score every row of ``docs`` (doc_id, text) by a model of the documents outside the
    held-out fold: doc_id, held_out, n_tokens, n_known (tokens that training texts have),
    train_tokens, base_score (log10 probability by word frequency alone) and score (by the model).

    A null text is an empty one, whose only token is the end. Rows with a null id are held out;
    repeated rows are scored alike. Words are told apart by 64-bit hashes.
    """
    docs = docs.select("doc_id", "text", in_fold(F.col("doc_id"), folds).alias("held_out"))
    training = docs.where(~F.col("held_out")).select("text")
    counts = settled(count_words(training))
    groups = counts.groupBy("class").agg(F.sum("n").alias("n"), F.count("*").alias("v")).toPandas()
    n, v = (np.bincount(groups["class"].to_numpy(np.int64), groups[c].to_numpy(float), CLASSES) for c in "nv")
    total = float(n.sum())
    offsets = np.log((n + 1) / (total + CLASSES)).astype(np.float32)
    size = lambda n, v: np.log10(n + SMOOTHING * (v + 1))
    frequent = counts.where(F.col("n") * FREQUENT > total).select("word", "n").toPandas()
    table = frequent.assign(word=frequent["word"].to_numpy(np.int64).view(np.uint64)).sort_values("word")
    shared = docs.sparkSession.sparkContext.broadcast(
        (table["word"].to_numpy(), table["n"].to_numpy(np.int64), train_weights(training, offsets, rounds)))
    class_size = size(n, v)

    def score(batches):
        known, uses, weights = shared.value
        for part in in_parts(batches):
            tokens = Tokens(part.column("text").to_pylist())
            rows, owner = part.num_rows, tokens.owner
            chosen = log_softmax(logits_of(weights, tokens.features(), offsets))[np.arange(len(owner)), tokens.classes]
            of_class = chosen / np.log(10) - class_size[tokens.classes]
            at = np.minimum(np.searchsorted(known, tokens.words), max(0, len(known) - 1))
            found = known[at] == tokens.words if len(known) else np.zeros(len(owner), bool)
            logs = np.log10(uses[at[found]] + SMOOTHING)
            # One row for each text, and one for each rarer word of it, whose count is joined.
            order = np.lexsort((tokens.words[~found], owner[~found]))
            rare, text = tokens.words[~found][order], owner[~found][order]
            firsts = np.flatnonzero(np.r_[True, (rare[1:] != rare[:-1]) | (text[1:] != text[:-1])][:len(rare)])
            text = np.r_[np.arange(rows), text[firsts]]
            more = len(firsts)
            fill = lambda values: np.r_[values, np.zeros(more, values.dtype)]
            yield pa.RecordBatch.from_arrays([
                part.column("row").take(pa.array(text)), part.column("doc_id").take(pa.array(text)),
                part.column("held_out").take(pa.array(text)),
                pa.array(np.r_[np.arange(rows).astype(np.int64), rare[firsts].view(np.int64)]),
                pa.array(np.r_[np.zeros(rows, np.int64), np.diff(np.r_[firsts, len(rare)])]),
                pa.array(fill(tokens.sizes)),
                pa.array(fill(np.bincount(owner[found], minlength=rows))),
                pa.array(fill(np.bincount(owner[found], logs, rows))),
                pa.array(fill(np.bincount(owner, of_class, rows)))],
                names=["row", "doc_id", "held_out", "word", "times", "n_tokens", "n_known", "logs", "of_class"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    scored = (docs.withColumn("row", F.monotonically_increasing_id())
              .mapInArrow(score, f"row long, doc_id {kind}, held_out boolean, word long, times long, "
                                 "n_tokens long, n_known long, logs double, of_class double"))
    uses = F.coalesce("n", F.lit(0))
    sums = (scored.join(counts.select("word", "n"), "word", "left").groupBy("row", "doc_id", "held_out").agg(
        F.sum("n_tokens").alias("n_tokens"),
        F.sum(F.col("n_known") + F.when(F.col("n").isNotNull(), F.col("times")).otherwise(0)).alias("n_known"),
        F.sum(F.col("logs") + F.col("times") * F.log10(uses + SMOOTHING)).alias("logs"),
        F.sum("of_class").alias("of_class")))
    return sums.select(
        "doc_id", "held_out", "n_tokens", "n_known", F.lit(int(total)).cast("long").alias("train_tokens"),
        (F.col("logs") - F.col("n_tokens") * float(size(total, v.sum()))).alias("base_score"),
        (F.col("logs") + F.col("of_class")).alias("score"))
