"""Personal data in texts, plain or disguised, with the exact place of each piece.

Plain identifiers are found by strict patterns. Disguised ones are found on a rewritten
copy of the text: look-alike letters and digits become the ASCII character they stand
for, spelled digits become digits, and "(at)" or "[dot]" become "@" or ".". Every
rewriting keeps a record of where its output came from, so a span found on the copy is
reported as the span of source characters that it stands for.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_right

from pyspark.sql import DataFrame

from shopflow.llm.common import from_texts, rewrite_texts

KINDS = ("email", "ip", "card", "phone")
#: Span: first code point, kind as an index of KINDS, end (exclusive).
Span = tuple[int, int, int]

#: Letters of other scripts that look like these ASCII ones.
LOOKALIKES = dict(zip("аеорсхуіјѕԁԛԝАВЕКМНОРСТХУІЈЅαορνιΑΒΕΖΗΙΚΜΝΟΡΤΥΧ",
                      "aeopcxyijsdqwABEKMHOPCTXYIJSaopviABEZHIKMNOPTYX"))
#: Full-width forms of the printable ASCII characters stand for those characters.
FULL_WIDTH = {chr(c + 0xFEE0): chr(c) for c in range(0x21, 0x7F)}
FOLD = str.maketrans(LOOKALIKES | FULL_WIDTH | {"‐": "-", "‑": "-", "−": "-"})

DIGIT_NAMES = {"zero": "0", "one": "1", "two": "2", "three": "3", "four": "4",
               "five": "5", "six": "6", "seven": "7", "eight": "8", "nine": "9"}

#: What a disguise is written as, after look-alikes are folded: a bracketed "at" or "dot"
#: with the spaces around it, a bare one between words of an address, a digit's name.
_NAME = "|".join(DIGIT_NAMES)
DISGUISE = re.compile(
    r"(?P<at>[ ]?[\[({<][ ]?at[ ]?[\])}>][ ]?|(?<=[a-z0-9]) at (?=[a-z0-9-]{1,63} (?:dot )))"
    r"|(?P<dot>[ ]?[\[({<][ ]?dot[ ]?[\])}>][ ]?|(?<=[a-z0-9]) dot (?=[a-z0-9]))"
    rf"|(?P<digits>(?<![a-z])(?:{_NAME})(?:[ -](?:{_NAME}))+(?![a-z]))", re.I)
HINT = re.compile(rf"[\[({{<][ ]?(?:at|dot)[ ]?[\])}}>]| at | dot |(?:{_NAME})[ -](?:{_NAME})", re.I)

DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
NOT_DIGIT = re.compile(r"[^0-9]+")


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    total = 0
    for place, digit in enumerate(map(int, reversed(digits))):
        total += digit if place % 2 == 0 else sum(divmod(2 * digit, 10))
    return total % 10 == 0


def find_plain(text: str) -> list[Span]:
    """Identifiers written out plainly: leftmost, and not overlapping within a kind.
    Each scan takes time in proportion to the text, whatever its runs of digits or letters."""
    found, end, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in LOCAL:
            start -= 1
        domain = DOMAIN.match(text, at) if start < at else None
        if domain:
            end = domain.end()
            found.append((start, 0, end))
        at = text.find("@", max(at + 1, end))
    for m in IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255
               for part in m[0].split(".")):
            found.append((m.start(), 1, m.end()))
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 14:
            digits = NOT_DIGIT.sub("", m[0])
            if 14 <= len(digits) <= 19 and luhn(digits):
                found.append((m.start(), 2, m.end()))
    for m in PHONE.finditer(text):
        if 10 <= len(NOT_DIGIT.sub("", m[0])) <= 15:
            found.append((m.start(), 3, m.end()))
    return sorted(found)


def undisguise(text: str) -> tuple[str, list[int], list[int]] | None:
    """The text with disguises undone, and for each piece of it the place where the piece
    begins there and in the source; None where nothing is disguised.

    Pieces alternate between copied source text, whose characters map one to one, and
    what stands for a disguise, whose source is everything up to the next piece.
    """
    folded = text if text.isascii() else text.translate(FOLD)
    if folded == text and not HINT.search(text):
        return None
    out, starts, sources, size, last = [], [0], [0], 0, 0
    for m in DISGUISE.finditer(folded):
        if m["digits"]:
            new = "".join(DIGIT_NAMES[w.lower()] for w in re.split("[ -]", m[0]))
        else:
            new = "@" if m["at"] else "."
        out += [folded[last:m.start()], new]
        size += m.start() - last
        starts += [size, size + len(new)]
        sources += [m.start(), m.end()]
        size, last = size + len(new), m.end()
    return "".join(out) + folded[last:], starts, sources


def find_spans(text: str | None) -> tuple[list[Span], list[Span]]:
    """Plain identifiers, and disguised ones that overlap no plain one."""
    if not text:
        return [], []
    plain = find_plain(text)
    rewritten = undisguise(text)
    if rewritten is None:
        return plain, []
    clear, starts, sources = rewritten

    def source(at: int, is_end: bool) -> int:
        piece = bisect_right(starts, at - is_end) - 1
        if piece % 2 == 0:  # copied text
            return sources[piece] + at - starts[piece]
        return sources[piece + is_end]

    taken, extra = plain[:], []
    for start, kind, end in find_plain(clear):
        span = (source(start, False), kind, source(end, True))
        place = bisect_right(taken, span)
        near = taken[max(0, place - len(KINDS)):place + len(KINDS)]
        if all(s[2] <= span[0] or s[0] >= span[2] for s in near):
            extra.append(span)
    return plain, extra


def written(spans: list[Span]) -> str:
    """Spans as kind:start:end, in order, separated by commas."""
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in sorted(spans))


def masked(text: str | None) -> str | None:
    """The text with each identifier replaced by its kind in angle brackets. Where spans
    of two kinds overlap, the first one names the joined stretch."""
    plain, extra = find_spans(text)
    if not plain and not extra:
        return text
    out, last = [], 0
    for start, kind, end in sorted(plain + extra):
        if start >= last:
            out += [text[last:start], f"<{KINDS[kind]}>"]
        last = max(last, end)
    return "".join(out) + text[last:]


FOUND = {"n_email": "long", "n_ip": "long", "n_card": "long", "n_phone": "long",
         "base_sha256": "string", "spans": "string", "n_disguised": "long"}


def describe(text: str | None) -> tuple:
    """What FOUND names, for one text."""
    plain, extra = find_spans(text)
    kinds = [kind for _, kind, _ in plain]
    return (*map(kinds.count, range(len(KINDS))),
            hashlib.sha256(written(plain).encode()).hexdigest(),
            written(plain + extra), len(extra))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """For each row of ``docs`` (doc_id, text): the number of plain identifiers by kind, a
    SHA-256 of the plain spans, all spans as text and the number of disguised ones. A null
    text is empty; repeated rows and null ids stay as they are."""
    return from_texts(docs, lambda texts: list(map(describe, texts)), FOUND, ["doc_id"])


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with every identifier in ``text`` masked; all other columns stay."""
    return rewrite_texts(docs, masked)
