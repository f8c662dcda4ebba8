"""The document index: current documents from its write log, text matching,
sorted paging, highlighting, id-less appends and a rewrite audit.

The index is kept as a write log (one row per write). A reader sees, per id, the
latest write; ``current_documents`` computes that with a grouped ``max_by``,
which combines map-side, so an id rewritten very often still reduces to one row
per task before the shuffle.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopflow.functions.text import highlight, name_tokens, query_tokens
from shopflow.operators.ordering import numbered

DOC_FIELDS = ["name", "douban_score", "actor_names"]


def current_documents(writes: DataFrame) -> DataFrame:
    """One row per ``doc_id``: the fields of its latest write (``written_at``).

    A write replaces the whole document, so fields are taken together from one
    write, never merged across writes. Writing the same batch again leaves the
    result unchanged.
    """
    latest = F.max_by(F.struct(*DOC_FIELDS, "written_at"), "written_at").alias("d")
    return (writes.groupBy("doc_id").agg(latest)
            .select("doc_id", *[F.col("d")[c].alias(c) for c in DOC_FIELDS + ["written_at"]]))


def upsert_documents(index_log: DataFrame, writes: DataFrame) -> DataFrame:
    """Apply ``writes`` to an index kept as a write log: a repeated id replaces
    the whole document. Returns the current documents after the writes."""
    cols = ["doc_id", *DOC_FIELDS, "written_at"]
    return current_documents(index_log.select(*cols).unionByName(writes.select(*cols)))


def matched_tokens(name: Column, tokens: list[str]) -> Column:
    """Number of distinct query ``tokens`` among the tokens of ``name`` (0 for null)."""
    if not tokens:
        return F.lit(0)
    found = F.array_intersect(F.array_distinct(name_tokens(name)),
                              F.array(*[F.lit(t) for t in tokens]))
    return F.coalesce(F.size(found), F.lit(0)).cast("int")


def match_text(docs: DataFrame, q: str) -> DataFrame:
    """Current documents whose name shares at least one token with ``q``."""
    tokens = query_tokens(q)
    return (docs.select("doc_id", "name", "douban_score",
                        matched_tokens(F.col("name"), tokens).alias("matched"))
            .where(F.col("matched") > 0))


def rating_order() -> list[Column]:
    """Rating descending (unrated last), then id ascending."""
    return [F.col("douban_score").desc_nulls_last(), F.col("doc_id").asc()]


def page_of(docs: DataFrame, start: int = 0, size: int = 2) -> DataFrame:
    """Rows ``start+1`` .. ``start+size`` of ``docs`` by rating (nulls last), then id,
    with their 1-based ``rank``.

    ``orderBy().limit(start+size)`` is planned as a per-partition top-k followed
    by a merge of at most ``start+size`` rows per partition, so the sort never
    moves the whole index; ranks are numbered over those few rows only.
    """
    if start < 0 or size < 0:
        raise ValueError("start and size must not be negative")
    order = rating_order()
    top = docs.orderBy(*order).limit(start + size)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order))
                            .cast("int"))
    return ranked.where(F.col("rank") > start)


def highlight_hits(docs: DataFrame, q: str, pre: str = "<span>", post: str = "</span>"
                   ) -> DataFrame:
    """Every matching current document with its name's matched words wrapped in tags."""
    tokens = query_tokens(q)
    return (match_text(docs, q)
            .select("doc_id", highlight(F.col("name"), tokens, pre, post).alias("highlight")))


def search_documents(docs: DataFrame, q: str, start: int = 0, size: int = 2,
                     pre: str = "<span>", post: str = "</span>") -> DataFrame:
    """One page of matching documents sorted by rating, with highlighted names.

    Highlighting runs after paging, on the page's rows only.
    """
    tokens = query_tokens(q)
    page = page_of(match_text(docs, q), start, size)
    return page.select("rank", "doc_id", "name", "douban_score",
                       highlight(F.col("name"), tokens, pre, post).alias("highlight"))


def append_documents(rows: DataFrame, run_id: str | None = None) -> DataFrame:
    """Each row as a new document with a fresh id (``new_id``), even when content repeats.

    Ids are the run's random prefix and the row's position
    (``monotonically_increasing_id``): unique across runs, and stable when a
    lost task is recomputed from the same input split, so a retried write does
    not invent new ids.
    """
    run = run_id or uuid.uuid4().hex
    new_id = F.concat(F.lit(run + "-"), F.hex(F.monotonically_increasing_id()))
    return rows.select("doc_id", "name", "douban_score", new_id.alias("new_id"),
                       "actor_names")


def document_history(writes: DataFrame, slice_seconds: int = 86_400) -> DataFrame:
    """Per id: writes, first and last write time, and writes whose name differs
    from the previous write's (in ``written_at`` order; null differs from text).

    Writes of an id are numbered in time slices (see ``ordering.numbered``) and
    each write is joined with its predecessor on (doc_id, seq), an equi-join on
    near-unique keys, so an id rewritten very often is never held by one task.
    """
    w = writes.select("doc_id", "name", "written_at")
    slice_col = F.floor(F.unix_seconds(F.col("written_at")) / F.lit(slice_seconds))
    seq = numbered(w, ["doc_id"], [slice_col], ["written_at"], "seq")
    prev = seq.select("doc_id", (F.col("seq") + 1).alias("seq"), F.col("name").alias("prev"),
                      F.lit(True).alias("has_prev"))
    pairs = seq.join(prev, ["doc_id", "seq"], "left")
    changed = F.col("has_prev") & ~F.col("name").eqNullSafe(F.col("prev"))
    return (pairs.groupBy("doc_id")
            .agg(F.count(F.lit(1)).alias("writes"),
                 F.min("written_at").alias("first_written"),
                 F.max("written_at").alias("last_written"),
                 F.count(F.when(changed, 1)).alias("name_changes")))
