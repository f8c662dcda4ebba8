"""Benchmark questions and answers that occur in documents, found in one scan.

Every run of ``width`` words of a benchmark item is a window. All windows go into one
Aho-Corasick automaton. Texts are normalised to words first, and each word that the benchmark
knows becomes one symbol, so the automaton steps from word to word. Where it finds a window,
the words are mapped back to their place in the original text.
"""

from __future__ import annotations

import re
from itertools import chain, repeat

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.llm.common import item_blocks, terms_of

#: A word of the original text, as ``terms_of`` splits it.
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
#: Characters of benchmark text in one automaton; this also bounds its distinct words.
BLOCK = 1_000_000
#: Symbol of a word that no item holds.
OTHER = "\0"


class Windows:
    """The automaton of all windows of some items."""

    def __init__(self, items: dict[str, list[str]], width: int):
        self.symbols: dict[bytes, str] = {}
        owners: dict[str, set[str]] = {}
        for item, texts in items.items():
            for text in texts:
                words = terms_of(text)
                line = "".join(self.symbols.setdefault(w, chr(len(self.symbols) + 1)) for w in words)
                for at in range(max(1, len(line) - width + 1) if line else 0):
                    owners.setdefault(line[at:at + width], set()).add(item)
        self.automaton = ahocorasick.Automaton()
        for window, found in owners.items():
            self.automaton.add_word(window, (len(window), found))
        self.automaton.make_automaton()

    def find(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """Runs of words, as (first, end), that windows cover, and the items that these are of."""
        runs: list[tuple[int, int]] = []
        items: set[str] = set()
        if len(self.automaton):
            line = "".join(map(self.symbols.get, words, repeat(OTHER)))
            for last, (size, found) in self.automaton.iter(line):
                items |= found
                start = last + 1 - size
                while runs and runs[-1][1] >= start:
                    start = min(start, runs.pop()[0])
                runs.append((start, last + 1))
        return runs, items


def merged(runs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Runs in order, those that touch or overlap joined."""
    found: list[tuple[int, int]] = []
    for start, end in sorted(runs):
        if found and start <= found[-1][1]:
            found[-1] = (found[-1][0], max(end, found[-1][1]))
        else:
            found.append((start, end))
    return found


FOUND = {"n_words": pa.int64(), "n_hit": pa.int64(), "runs": pa.list_(pa.int64()),
         "items": pa.list_(pa.string()), "spans": pa.list_(pa.int64())}


def find_benchmark(docs: DataFrame, items: DataFrame, width: int = 10, keep: list[str] | None = None) -> DataFrame:
    """For each row of ``docs``: ``keep`` (doc_id by default), n_words, n_hit (words inside
    windows), items (ids as text, sorted) and spans (start and end of every covered passage in
    characters of the original text, one after the other).

    ``items`` has item_id and text. An item of fewer than ``width`` words is one window; one
    without words has none. Words are runs of digits, letters and characters beyond ASCII, and
    A-Z match a-z. Null and empty texts have no words. Repeated rows are reported alike.
    A benchmark of more than BLOCK characters is scanned for in several passes.
    """
    keep = keep or ["doc_id"]
    types = {f.name: f.dataType.simpleString() for f in docs.schema}
    kept = {f"_keep{n}": name for n, name in enumerate(keep)}
    made = "n_words long, n_hit long, runs array<long>, items array<string>, spans array<long>"
    schema = ", ".join([*(f"{alias} {types[name]}" for alias, name in kept.items()), "text string", made])

    def scan(found: DataFrame, block: dict[str, list[str]], last: bool) -> DataFrame:
        def run(batches):
            windows = Windows(block, width)
            for batch in batches:
                rows = [look(windows, *row) for row in zip(*(batch.column(c).to_pylist() for c in ("text", "runs", "items")))]
                columns = list(zip(*rows)) or [()] * len(FOUND)
                text = pa.nulls(batch.num_rows, pa.string()) if last else batch.column("text")
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(c) for c in kept), text, *map(pa.array, columns, FOUND.values())],
                    names=[*kept, "text", *FOUND])

        return found.mapInArrow(run, schema)

    found = docs.select(*(F.col(f"`{name}`").alias(alias) for alias, name in kept.items()), "text",
                        F.expr("cast(array() as array<long>)").alias("runs"),
                        F.expr("cast(array() as array<string>)").alias("items"))
    blocks = list(item_blocks(items, BLOCK)) or [{}]
    for number, block in enumerate(blocks, 1):
        found = scan(found, block, number == len(blocks))
    return found.select(*(F.col(alias).alias(name) for alias, name in kept.items()), "n_words", "n_hit", "items", "spans")


def look(windows: Windows, text: str | None, runs: list[int], items: list[str]) -> tuple:
    """What FOUND names, for a text in which ``runs`` and ``items`` were found before."""
    words = terms_of(text)
    own, found = windows.find(words)
    if own:
        own = merged([*zip(runs[::2], runs[1::2]), *own])
        runs, items = list(chain.from_iterable(own)), sorted({*items, *found})
    spans: list[int] = []
    if runs:
        places = [m.span() for m in TERM.finditer(text)]
        spans = [at for start, end in zip(runs[::2], runs[1::2]) for at in (places[start][0], places[end - 1][1])]
    return len(words), sum(runs[1::2]) - sum(runs[::2]), runs, items, spans
