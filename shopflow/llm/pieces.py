"""SentencePiece BPE encoding with seeded merge dropout, and lossless decoding.

BPE joins neighbouring symbols, best-scored pair first. With dropout, a pair whose turn
has come is passed over with a fixed probability, so a word gets different splits that
all decode to the same text. Each occurrence of a word draws anew. Whether a turn is passed
over follows from a hash keyed with the seed, the document, the word's position in its text
and the turn: the same call always gives the same pieces, on any partitioning and after any
retry. Workers remember what a word becomes when no turn is passed over.
"""

from __future__ import annotations

import heapq
import os
import re
from collections.abc import Sequence
from functools import lru_cache
from itertools import chain, repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from shopflow.llm.common import mixed, text_slices

SPACE = "▁"
#: Stands for a space sign that the text itself holds; no valid text has a lone surrogate.
OWN_SIGN = "\ud800"
#: A word with the spaces before it, or a line break. No piece of a model may hold a line
#: break, or a space after another character, so words can be split one by one.
UNIT = re.compile(rf"{SPACE}*[^{SPACE}\n]+|{SPACE}+|\n")
#: Rank of two pieces that don't join.
NEVER = np.iinfo(np.int32).max
#: Words whose undisturbed split a worker remembers, and the longest words that are merged many
#: at a time: their turns fit 64 bits, as each merge brings up to two new pairs.
REMEMBERED, SHORT = 500_000, 22


class Splits(NamedTuple):
    """Pieces of many words: those of a word are ``sizes`` ids from ``starts`` on. ``turns`` is
    how many pairs had their turn."""
    ids: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    turns: np.ndarray

    def plus(self, more: Splits) -> Splits:
        """These words and then ``more``."""
        return Splits(*map(np.concatenate, zip(self, more._replace(starts=more.starts + len(self.ids)))))

    def of(self, words: np.ndarray) -> np.ndarray:
        """Ids of the given words, one after another."""
        return self.ids[runs(self.starts[words], self.sizes[words])]


def runs(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """start, start + 1, ... for ``sizes`` numbers of every start, one run after another."""
    return np.repeat(starts - (sizes.cumsum() - sizes), sizes) + np.arange(sizes.sum())


def sums(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sums of runs of ``values`` of the given sizes."""
    total = np.concatenate([np.zeros(1, values.dtype), values.cumsum(dtype=values.dtype)])
    ends = sizes.cumsum()
    return total[ends] - total[ends - sizes]


class PieceCodec:
    """Encoder and decoder of one BPE model, for one seed and dropout probability."""

    def __init__(self, model: bytes, dropout: float = 0.0, seed: int = 0):
        processor = SentencePieceProcessor(model_proto=model)
        ids = range(processor.get_piece_size())
        self.pieces = [processor.id_to_piece(i) for i in ids]
        self.byte_ids = [processor.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.id_of = {self.pieces[i]: i for i in ids if not (processor.is_byte(i) or
            processor.is_control(i) or processor.is_unknown(i) or processor.is_unused(i))}
        self.cost = {piece: -processor.get_score(i) for piece, i in self.id_of.items()}
        if any(re.search(rf"[^{SPACE}]{SPACE}|\n", piece) for piece in self.id_of):
            raise ValueError("the model has pieces that span words")
        self.limit, self.seed = np.uint64(int(dropout * (1 << 32))), np.array([seed], np.int64).view(np.uint64)
        # Bytes above 127 are written as Python escapes them, until their neighbours complete them.
        self.written = [piece.replace(SPACE, " ") for piece in self.pieces]
        for byte, i in enumerate(self.byte_ids):
            self.written[i] = bytes([byte]).decode("utf-8", "surrogateescape")
        self.bytes_written = pa.array([text.encode("utf-8", "surrogateescape") for text in self.written], pa.binary())
        self._forget()
        self._tabulate_joins()

    def _forget(self) -> None:
        """Know no word but the empty one, numbered 0, which stands for words that are too long."""
        self.known, self.splits = {"": 0}, listed([([], 0)])

    def _tabulate_joins(self) -> None:
        """The piece of each single character, and for every two pieces that join, the rank
        of the joined one: tables for merging many words at once."""
        order = sorted(self.id_of.values(), key=lambda i: (self.cost[self.pieces[i]], i))
        rank = {i: r for r, i in enumerate(order)}
        self.ranked = np.array(order, np.int32)
        self.chars = np.full(0x110000, -1, np.int32)
        joins = {}
        for piece, i in self.id_of.items():
            if len(piece) == 1:
                self.chars[ord(piece)] = i
            for cut in range(1, len(piece)):
                left, right = self.id_of.get(piece[:cut]), self.id_of.get(piece[cut:])
                if left is not None and right is not None:
                    joins[left << 32 | right] = rank[i]
        self.join_keys = np.array(sorted(joins), np.int64)
        self.join_ranks = np.array([joins[k] for k in sorted(joins)] + [NEVER], np.int32)

    def encode(self, texts: list[str | None], keys: list[int]) -> pa.ListArray:
        """Ids of each text's pieces; null and empty texts have none. With dropout, texts with
        different keys are split independently."""
        found = [UNIT.findall(SPACE + text.replace(SPACE, OWN_SIGN).replace(" ", SPACE)) if text else []
                 for text in texts]
        words, sizes = list(chain.from_iterable(found)), np.array(list(map(len, found)), np.int64)
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        if len(self.known) > REMEMBERED:
            self._forget()
        known = self._numbers(words, -1)
        new = np.flatnonzero((known < 0) & (lengths <= SHORT))
        others = [words[i] for i in new.tolist()]
        fresh = list(dict.fromkeys(others))
        self.known.update(zip(fresh, range(len(self.known), len(self.known) + len(fresh))))
        self.splits = self.splits.plus(self.split_all(fresh))
        known[new] = self._numbers(others, 0)
        places = (np.arange(len(words)) - np.repeat(sizes.cumsum() - sizes, sizes)).astype(np.uint64)
        own = mixed(np.array(keys, np.int64).view(np.uint64) ^ mixed(self.seed))
        at, splits = self._draw(words, lengths, np.maximum(known, 0), mixed(np.repeat(own, sizes) + places))
        ends = np.r_[0, sums(splits.sizes[at], sizes).cumsum()]
        return pa.ListArray.from_arrays(ends.astype(np.int32), splits.of(at))

    def _numbers(self, words: list[str], unknown: int) -> np.ndarray:
        """Places of the words' undisturbed splits."""
        return np.fromiter(map(self.known.get, words, repeat(unknown)), np.int64, len(words))

    def _passed_over(self, draws: np.ndarray, turns: np.ndarray) -> np.ndarray:
        return mixed(draws + turns.astype(np.uint64)) >> np.uint64(32) < self.limit

    def _draw(self, words: list[str], lengths: np.ndarray, at: np.ndarray, draws: np.ndarray) -> tuple[np.ndarray, Splits]:
        """Draw for every turn of each word. Words of which no turn is passed over keep the split
        that is known, at ``at``; the others are split anew, equal ones with equal draws once. Returns
        splits and the place of each word's there."""
        turns = self.splits.turns[at]
        drawn = self._passed_over(np.repeat(draws, turns), runs(np.zeros_like(turns), turns))
        anew = np.flatnonzero(sums(drawn.astype(np.int64), turns))
        most = 3 * lengths[anew] - 3
        turn = runs(np.zeros_like(most), most)
        skips = sums(self._passed_over(np.repeat(draws[anew], most), turn).astype(np.uint64) << turn.astype(np.uint64), most)
        order = np.lexsort((skips, at[anew]))
        anew, skips = anew[order], skips[order]
        first = np.r_[True, (np.diff(at[anew]) != 0) | (skips[1:] != skips[:-1])][:len(anew)]
        made = self.split_all([words[i] for i in anew[first].tolist()], skips[first])
        at[anew] = len(self.splits.sizes) + first.cumsum() - 1
        long = np.flatnonzero(lengths > SHORT)
        at[long] = len(self.splits.sizes) + len(made.sizes) + np.arange(len(long))
        alone = [self.split(words[i], np.flatnonzero(self._passed_over(draws[i], np.arange(3 * len(words[i])))).tolist())
                 for i in long.tolist()]
        return at, self.splits.plus(made).plus(listed(alone))

    def _join_rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left.astype(np.int64) << 32 | right
        at = np.minimum(np.searchsorted(self.join_keys, keys), len(self.join_keys) - 1)
        return self.join_ranks[np.where((self.join_keys[at] == keys) & (left >= 0) & (right >= 0), at, -1)]

    def split_all(self, words: Sequence[str], skips: np.ndarray | None = None) -> Splits:
        """``split`` for many words at a time. The turns to pass over are bits of ``skips``."""
        skips = np.zeros(len(words), np.uint64) if skips is None else skips
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        points = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32)
        # Characters without a piece become bytes, and such words are split one by one.
        alone = (sums((self.chars[points] < 0).astype(np.int64), lengths) > 0) | (lengths > SHORT)
        # So are words after several spaces.
        starts, space = lengths.cumsum() - lengths, points == ord(SPACE)
        several = np.flatnonzero(lengths > 1)
        alone[several] |= space[starts[several]] & space[starts[several] + 1]
        single = np.flatnonzero(alone)
        made = listed([self.split(words[i], [t for t in range(64) if int(skips[i]) >> t & 1]) for i in single.tolist()])
        rows = np.flatnonzero(~alone)
        rows = rows[np.argsort(lengths[rows], kind="stable")]
        order = [single]
        for first in range(0, len(rows), 4_000):
            part = rows[first:first + 4_000]
            symbols = np.full((len(part), lengths[part].max() + 1), -2, np.int32)  # below zero: past the end
            symbols[np.arange(symbols.shape[1]) < lengths[part][:, None]] = self.chars[points[runs(starts[part], lengths[part])]]
            made = made.plus(self._merge(symbols, skips[part]))
            order.append(part)
        place = np.argsort(np.concatenate(order), kind="stable")
        return Splits(made.ids, made.starts[place], made.sizes[place], made.turns[place])

    def _merge(self, symbols: np.ndarray, skips: np.ndarray) -> Splits:
        """Merge the pieces in each row. A step takes the best pair of every row's agenda and
        merges it or passes it over."""
        width, rows = symbols.shape[1], np.arange(len(symbols))
        agenda = np.full(symbols.shape, NEVER, np.int32)
        agenda[:, :-1] = self._join_rank(symbols[:, :-1], symbols[:, 1:])
        done, turns, columns, turn = np.full_like(symbols, -2), np.zeros(len(rows), np.int64), np.arange(width - 1), 0
        while len(rows):
            at, every = agenda.argmin(1), np.arange(len(rows))
            best = agenda[every, at]
            ended = best == NEVER
            if ended.any():
                done[rows[ended]], turns[rows[ended]] = symbols[ended], turn
                left = ~ended
                rows, symbols, agenda, skips, at, best = (x[left] for x in (rows, symbols, agenda, skips, at, best))
                every = np.arange(len(rows))
            agenda[every, at] = NEVER
            merge = every[skips >> np.uint64(turn) & np.uint64(1) == 0]
            at, piece, turn = at[merge], self.ranked[best[merge]], turn + 1
            # Close the gap that the pair's right half leaves.
            for values, moved in ((symbols, columns > at[:, None]), (agenda, columns >= at[:, None])):
                given = values.take(merge, 0)
                values[merge, :-1] = np.where(moved, given[:, 1:], given[:, :-1])
            symbols[merge, at] = piece
            agenda[merge, at] = self._join_rank(piece, symbols[merge, at + 1])
            inner = at > 0
            agenda[merge[inner], at[inner] - 1] = self._join_rank(
                symbols[merge[inner], at[inner] - 1], piece[inner])
        sizes = (done >= 0).sum(1)
        return Splits(done[done >= 0], sizes.cumsum() - sizes, sizes, turns)

    def split(self, unit: str, skips: Sequence[int]) -> tuple[list[int], int]:
        """Ids of one word of any length, by merging from an agenda of candidate pairs, of which
        those whose turns are in ``skips`` are passed over; and the number of turns."""
        cost, skips, turn = self.cost, set(skips), -1
        symbols: list[str | None] = list(unit)
        size = len(symbols)
        before, after = list(range(-1, size - 1)), list(range(1, size + 1))
        agenda = [(cost[pair], at, pair) for at, pair in
                  enumerate(map(str.__add__, unit, unit[1:])) if pair in cost]
        heapq.heapify(agenda)
        while agenda:
            _, at, pair = heapq.heappop(agenda)
            left, other = symbols[at], after[at]
            if left is None or other >= size or len(left) + len(symbols[other]) != len(pair):
                continue  # one of the two was merged meanwhile
            turn += 1
            if turn in skips:
                continue
            symbols[at], symbols[other] = pair, None
            after[at] = following = after[other]
            neighbours = [(before[at], symbols[before[at]] + pair)] if before[at] >= 0 else []
            if following < size:
                before[following] = at
                neighbours.append((at, pair + symbols[following]))
            for place, joined in neighbours:
                if joined in cost:
                    heapq.heappush(agenda, (cost[joined], place, joined))
        ids = []
        for symbol in filter(None, symbols):
            found = self.id_of.get(symbol)
            if found is None:
                ids += [self.byte_ids[b] for b in (SPACE if symbol == OWN_SIGN else symbol).encode()]
            else:
                ids.append(found)
        return ids, turn + 1

    def decode(self, ids: list[int]) -> str:
        """The text that the pieces were made from."""
        return "".join(map(self.written.__getitem__, ids)).encode("utf-8", "surrogateescape").decode("utf-8", "replace")[1:]

    def decode_all(self, made: pa.ListArray) -> pa.BinaryArray:
        """The texts that the pieces of each row were made from, as UTF-8 after a space."""
        written = self.bytes_written.take(made.values)
        ends = np.frombuffer(written.buffers()[1], np.int32)[made.offsets.to_numpy()]
        return pa.Array.from_buffers(pa.binary(), len(made), [None, pa.py_buffer(ends), written.buffers()[2]])


def listed(found: list[tuple[list[int], int]]) -> Splits:
    """Splits given as ids and turns of each word."""
    sizes = np.array([len(ids) for ids, _ in found], np.int64)
    ids = np.fromiter(chain.from_iterable(ids for ids, _ in found), np.int32, int(sizes.sum()))
    return Splits(ids, sizes.cumsum() - sizes, sizes, np.array([turns for _, turns in found], np.int64))


@lru_cache(1)
def worker_codec(model: bytes, dropout: float, seed: int) -> PieceCodec:
    """The codec of this worker process, which its next tasks find with all it remembers."""
    return PieceCodec(model, dropout, seed)


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def model_bytes(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


def encode_pieces(docs: DataFrame, model_path: str | None = None, dropout: float = 0.1, seed: int = 0,
                  keep: list[str] | None = None, key: Sequence[str] = ("doc_id",)) -> DataFrame:
    """``keep`` (doc_id by default), pieces, n_pieces and ``lossless`` for each row of ``docs``.

    ``lossless`` tells that the pieces were decoded again and gave the text. Null and empty
    texts have no pieces. Rows that differ in a column of ``key`` are split independently, and
    repeated rows get equal pieces. The model file (a few hundred kilobytes) is read by the
    caller and travels with the job.
    """
    model, keep = model_bytes(model_path or default_model()), keep or ["doc_id"]
    types = {f.name: f.dataType.simpleString() for f in docs.schema}

    def run(batches):
        codec = worker_codec(model, dropout, seed)
        for part in text_slices(batches):
            texts = part.column("text").to_pylist()
            made = codec.encode(texts, part.column("_key").to_pylist())
            given = pa.array([f" {text}".encode() if text else b"" for text in texts], pa.binary())
            equal = pc.equal(codec.decode_all(made), given)
            yield pa.RecordBatch.from_arrays(
                [*(part.column(c) for c in keep), made, made.value_lengths().cast(pa.int64()), equal],
                names=[*keep, "pieces", "n_pieces", "lossless"])

    schema = ", ".join([*(f"`{c}` {types[c]}" for c in keep),
                        "pieces array<int>, n_pieces long, lossless boolean"])
    return (docs.select(*dict.fromkeys([*keep, "text"]), F.xxhash64(*key).alias("_key"))
            .mapInArrow(run, schema))
