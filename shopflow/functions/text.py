"""Tokens and highlighting for the document search.

A token is a maximal run of Unicode letters and digits other than Han
characters, or one Han character alone, taken from lower-cased text. There is no
stemming. All of it runs as JVM regular expressions.
"""

from __future__ import annotations

import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Java pattern of one token: a Han character, or a run of other letters and digits.
TOKEN_PATTERN = r"\p{IsHan}|[\p{L}\p{N}&&[^\p{IsHan}]]+"
_WORD_CLASS = r"[\p{L}\p{N}&&[^\p{IsHan}]]"

# The same tokenizer on the Python side, used only to split the (short) query text.
_HAN = regex.compile(r"\p{Han}")
_PY_TOKEN = regex.compile(r"\p{Han}|[\p{L}\p{N}--\p{Han}]+", regex.V1)


def query_tokens(q: str) -> list[str]:
    """Distinct tokens of a query string, in first-seen order."""
    seen: dict[str, None] = {}
    for tok in _PY_TOKEN.findall(q.lower()):
        seen.setdefault(tok, None)
    return list(seen)


def name_tokens(text: Column) -> Column:
    """Array of the tokens of a text column (null for null text)."""
    return F.regexp_extract_all(F.lower(text), F.lit(TOKEN_PATTERN), 0)


def _java_quote(token: str) -> str:
    return "\\Q" + token.replace("\\E", "\\E\\\\E\\Q") + "\\E"


def highlight(text: Column, tokens: list[str], pre: str = "<span>",
              post: str = "</span>") -> Column:
    """Wrap each maximal token run of ``text`` that equals a query token in tags.

    Matching ignores case; everything else in the text stays as it was, so
    removing the tags gives the text back.
    """
    if not tokens:
        return text
    # A Han character is a token wherever it stands; other tokens end where their run ends.
    alternatives = "|".join(
        _java_quote(t) if _HAN.fullmatch(t) else f"(?<!{_WORD_CLASS}){_java_quote(t)}(?!{_WORD_CLASS})"
        for t in sorted(tokens, key=len, reverse=True))
    pattern = f"(?iu)({alternatives})"
    replacement = (pre.replace("\\", "\\\\").replace("$", "\\$") + "$1"
                   + post.replace("\\", "\\\\").replace("$", "\\$"))
    return F.regexp_replace(text, F.lit(pattern), F.lit(replacement))


__all__ = ["TOKEN_PATTERN", "query_tokens", "name_tokens", "highlight"]
