"""Strict JSON decoding that stays inside the JVM."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def parse_json_object(value: Column, schema: T.StructType) -> Column:
    """Parse ``value`` as exactly one JSON object with ``schema``; null otherwise.

    ``from_json`` alone stops reading after the first complete value, so text
    such as ``{"a":1}}`` or ``{"a":1} junk`` would pass as an object. The text
    wrapped in brackets must therefore be a valid JSON array of length one
    (``json_array_length`` checks that with a streaming parser, building no
    values), and it must start with ``{``. Leaves of an unexpected type become
    null without hiding the rest of the object.
    """
    one_value = F.json_array_length(F.concat(F.lit("["), value, F.lit("]"))) == 1
    is_object = one_value & value.rlike(r"^\s*\{")
    return F.when(is_object, F.from_json(value, schema))


def whole_number(text: Column) -> Column:
    """A JSON number or quoted number that is a whole number, as a long; else null.

    The declared schemas read such fields as strings, so ``17`` and ``"17"`` both
    arrive as the text ``17``; fractions, exponents and words give null.
    """
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(r"^[+-]?[0-9]+$"), trimmed.try_cast("bigint"))
