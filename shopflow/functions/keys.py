"""Keys and names of the change-data job: row keys, dimension names, fact topics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Change types and the one-letter operation code used in fact-topic names.
OPERATION_CODES = {"INSERT": "I", "UPDATE": "U", "DELETE": "D"}


def primary_key(row: Column, pk_names: Column) -> Column:
    """Text of the row's column named by the first entry of ``pkNames``."""
    return F.try_element_at(row, F.get(pk_names, 0))


def row_key(pk: Column, width: int = 10) -> Column:
    """Left-pad with ``0`` to ``width`` characters, then reverse: ``123`` -> ``3210000000``.

    Longer keys are kept whole (never cut), so distinct long ids stay distinct.
    """
    return F.reverse(F.lpad(pk, F.greatest(F.lit(width), F.length(pk)), "0"))


def dimension_name(table: Column) -> Column:
    """``user_info`` -> ``DIM_USER_INFO``."""
    return F.concat(F.lit("DIM_"), F.upper(table))


def operation_code(change_type: Column) -> Column:
    """``I``, ``U`` or ``D`` for an exact ``INSERT``, ``UPDATE`` or ``DELETE``; else null."""
    expr = None
    for name, code in OPERATION_CODES.items():
        expr = (F.when(change_type == name, code) if expr is None
                else expr.when(change_type == name, code))
    return expr


def fact_topic(table: Column, change_type: Column, prefix: str = "DWD") -> Column:
    """Topic of a fact row: ``DWD`` + upper-cased table + ``_`` + operation code.

    There is no underscore after the prefix, and an unknown type gives the text
    ``null``: ``order_info`` inserted as ``insert`` goes to ``DWDORDER_INFO_null``.
    """
    return F.concat(F.lit(prefix), F.upper(table), F.lit("_"),
                    F.coalesce(operation_code(change_type), F.lit("null")))
