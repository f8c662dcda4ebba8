"""Change-data operators: decode change messages, quarantine the ones that cannot be
applied, merge dimension cells and route fact rows.

Apply order is ``seq = (partition, offset, row_pos)``: all changes of one table row
travel in one partition in commit order, so this order is the commit order of a
row. Merges never use windows over a key: "last value per cell" is a grouped
``max_by`` that combines map-side, so a key with very many changes never lands
whole in one task before being reduced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopflow.functions.json import parse_json_object, whole_number
from shopflow.functions.keys import dimension_name, fact_topic, primary_key, row_key
from shopflow.functions.time import day_of_millis
from shopflow.schemas import CHANGE_DATA_VARIANT, CHANGE_SCHEMA

#: Tables merged into keyed dimension tables, and tables routed as fact streams.
DIMENSION_TABLES = ("user_info", "base_province")
FACT_TABLES = ("order_info", "order_detail")

SEQ = ["partition", "offset", "row_pos"]


def seq_col() -> Column:
    """Apply order of a change row as one comparable struct."""
    return F.struct(*[F.col(c) for c in SEQ])


def parse_changes(records: DataFrame) -> DataFrame:
    """Record columns plus the envelope fields of its message.

    ``is_object`` tells whether the value is exactly one JSON object; ``es`` is
    the commit time in epoch ms (null when absent or not a whole number).
    """
    msg = parse_json_object(F.col("value"), CHANGE_SCHEMA)
    m = F.col("msg")
    # Filters on what explode gives can't move below it, so each message is parsed only once.
    return (records.withColumn("msg", F.explode(F.array(msg))).select(
        "topic", "partition", "offset", "timestamp", "value",
        m.isNotNull().alias("is_object"),
        m["table"].alias("table"), m["type"].alias("type"),
        m["pkNames"].alias("pk_names"), m["data"].alias("data"),
        whole_number(m["es"]).alias("es"), m["isDdl"].alias("is_ddl"),
        m["sql"].alias("sql")))


def reject_reason(dims: tuple[str, ...] = DIMENSION_TABLES,
                  facts: tuple[str, ...] = FACT_TABLES) -> Column:
    """First reason a parsed change message cannot be applied or routed, else null.

    ``bad_json``: not one JSON object. For listed tables: ``no_data`` when data
    is null; for dimensions ``no_key`` when pkNames is null or empty or a row has
    no value in the first key column; for facts ``no_type`` when type is null.
    Messages of other tables are never rejected.
    """
    table, data, pk = F.col("table"), F.col("data"), F.get(F.col("pk_names"), 0)
    listed = table.isin(*dims) | table.isin(*facts)
    missing_key = (pk.isNull()
                   | F.exists(data, lambda r: F.try_element_at(r, pk).isNull()))
    return (F.when(~F.col("is_object"), F.lit("bad_json"))
            .when(listed & data.isNull(), F.lit("no_data"))
            .when(table.isin(*dims) & missing_key, F.lit("no_key"))
            .when(table.isin(*facts) & F.col("type").isNull(), F.lit("no_type")))


def change_rejects(records: DataFrame, dims: tuple[str, ...] = DIMENSION_TABLES,
                   facts: tuple[str, ...] = FACT_TABLES) -> DataFrame:
    """Records that cannot be applied or routed, once each, with their reason."""
    return (parse_changes(records)
            .select("topic", "partition", "offset", "value",
                    reject_reason(dims, facts).alias("reason"))
            .where(F.col("reason").isNotNull())
            .dropDuplicates(["topic", "partition", "offset"]))


def classify(table: Column, dims: tuple[str, ...] = DIMENSION_TABLES,
             facts: tuple[str, ...] = FACT_TABLES) -> Column:
    return (F.when(table.isin(*dims), F.lit("dim"))
            .when(table.isin(*facts), F.lit("fact")).otherwise(F.lit("other")))


def change_rows(parsed: DataFrame) -> DataFrame:
    """One row per element of ``data``, with its 0-based position ``row_pos``."""
    return parsed.select("*", F.posexplode("data").alias("row_pos", "row")).drop("data")


def decode_changes(records: DataFrame) -> DataFrame:
    """Typed change rows of every JSON-object message, archived copies once."""
    parsed = (parse_changes(records).where(F.col("is_object"))
              .dropDuplicates(["topic", "partition", "offset"]))
    return (change_rows(parsed)
            .select("partition", "offset", F.col("row_pos").cast("int").alias("row_pos"),
                    "table", "type", "es", F.get(F.col("pk_names"), 0).alias("pk_name"),
                    classify(F.col("table")).alias("kind"), "row"))


# --- dimensions -----------------------------------------------------------------


def applicable_dimension_rows(parsed: DataFrame, dims: tuple[str, ...] = DIMENSION_TABLES,
                              facts: tuple[str, ...] = FACT_TABLES) -> DataFrame:
    """Rows of dimension messages that apply: listed table, not rejected.

    Adds ``dim_table``, ``rowkey`` and ``seq``.
    """
    ok = parsed.where(F.col("table").isin(*dims) & reject_reason(dims, facts).isNull())
    rows = change_rows(ok)
    pk = primary_key(F.col("row"), F.col("pk_names"))
    return rows.select(
        "partition", "offset", F.col("row_pos").cast("int").alias("row_pos"), "type", "es",
        dimension_name(F.col("table")).alias("dim_table"), row_key(pk).alias("rowkey"),
        "row", seq_col().alias("seq"))


def dimension_cells(rows: DataFrame) -> DataFrame:
    """Cell-level change log: one row per written cell (value neither null nor "")."""
    cells = F.map_filter(F.col("row"), lambda k, v: v.isNotNull() & (v != ""))
    return rows.select("dim_table", "rowkey", F.explode(cells).alias("column", "value"),
                       "partition", "offset", "row_pos", "seq", "type", "es")


def latest_cells(cells: DataFrame) -> DataFrame:
    """Compacted cell log: per (dim_table, rowkey, column) the last written value
    and its ``seq``. Compacting a compacted log with newer cells gives the same
    result as compacting the whole log, which is what incremental snapshots use."""
    return (cells.groupBy("dim_table", "rowkey", "column")
            .agg(F.max_by("value", "seq").alias("value"), F.max("seq").alias("seq")))


def merge_cells(cells: DataFrame, deletes: DataFrame | None = None) -> DataFrame:
    """Resolve a cell change log into one row per (dim_table, rowkey) with a
    ``cells`` map of each column's last written value.

    With ``deletes`` (dim_table, rowkey, seq), every cell written at or before a
    key's last delete is dropped, and keys left without cells disappear. Both
    steps are grouped aggregations: first per cell (map-side combined), then per
    key over at most one entry per column.
    """
    latest = latest_cells(cells)
    if deletes is not None:
        marks = (deletes.groupBy("dim_table", "rowkey").agg(F.max("seq").alias("seq"))
                 .select("dim_table", "rowkey", F.lit(None).cast("string").alias("column"),
                         F.lit(None).cast("string").alias("value"), "seq"))
        latest = latest.unionByName(marks)
    entries = F.collect_list(F.struct("column", "value", "seq")).alias("entries")
    per_key = latest.groupBy("dim_table", "rowkey").agg(
        entries, F.max(F.when(F.col("column").isNull(), F.col("seq"))).alias("deleted_at"))
    kept = F.filter("entries", lambda e: e["column"].isNotNull() & (
        F.col("deleted_at").isNull() | (e["seq"] > F.col("deleted_at"))))
    cell_map = F.map_from_entries(F.transform(kept, lambda e: F.struct(e["column"], e["value"])))
    return (per_key.select("dim_table", "rowkey", cell_map.alias("cells"))
            .where(F.size("cells") > 0))


def sync_dimensions(records: DataFrame, dims: tuple[str, ...] = DIMENSION_TABLES) -> DataFrame:
    """Current dimension rows merged cell by cell; a DELETE writes like an update.

    Archived copies of a message write identical cells at an identical ``seq``,
    so they cannot change a ``max_by`` and need no de-duplication shuffle.
    """
    rows = applicable_dimension_rows(parse_changes(records), dims)
    return merge_cells(dimension_cells(rows))


def sync_dimensions_with_deletes(records: DataFrame,
                                 dims: tuple[str, ...] = DIMENSION_TABLES) -> DataFrame:
    """Dimension merge in which a message of type exactly DELETE removes every cell
    of its rows' keys written at or before it, and writes nothing itself."""
    rows = applicable_dimension_rows(parse_changes(records), dims)
    is_delete = F.col("type") == "DELETE"
    writes = dimension_cells(rows.where(~is_delete | F.col("type").isNull()))
    deletes = rows.where(is_delete).select("dim_table", "rowkey", "seq")
    return merge_cells(writes, deletes)


def dimension_as_of(records: DataFrame, as_of_ms: int,
                    dims: tuple[str, ...] = DIMENSION_TABLES) -> DataFrame:
    """Dimension rows as they stood at ``as_of_ms``: only messages with a commit
    time at or before it apply."""
    parsed = parse_changes(records).where(F.col("es") <= F.lit(as_of_ms))
    return merge_cells(dimension_cells(applicable_dimension_rows(parsed, dims)))


def dimension_history(records: DataFrame, dims: tuple[str, ...] = DIMENSION_TABLES
                      ) -> DataFrame:
    """Every version of each dimension row with the commit times that bound it.

    A version is an applied row that writes at least one cell. Its state is a
    forward fill per (key, column) over the key's versions: the grid of versions
    times the key's columns is exactly the output's size, and no pairs of changes
    are formed.
    """
    cells = dimension_cells(applicable_dimension_rows(parse_changes(records), dims))
    key = ["dim_table", "rowkey"]
    from pyspark.sql import Window
    versions = (cells.select(*key, "seq", "es").dropDuplicates(key + ["seq"])
                .withColumn("version", F.row_number().over(
                    Window.partitionBy(*key).orderBy("seq")).cast("int"))
                .withColumn("valid_to", F.lead("es").over(
                    Window.partitionBy(*key).orderBy("seq"))))
    columns = cells.select(*key, "column").distinct()
    grid = versions.select(*key, "seq").join(columns, key)
    written = cells.select(*key, "seq", "column", "value").dropDuplicates(key + ["seq", "column"])
    filled = (grid.join(written, key + ["seq", "column"], "left")
              .withColumn("value", F.last("value", ignorenulls=True).over(
                  Window.partitionBy(*key, "column").orderBy("seq")
                  .rowsBetween(Window.unboundedPreceding, Window.currentRow))))
    states = (filled.where(F.col("value").isNotNull())
              .groupBy(*key, "seq")
              .agg(F.map_from_entries(F.collect_list(F.struct("column", "value"))).alias("cells")))
    return (versions.join(states, key + ["seq"])
            .select(*key, "version", F.col("es").alias("valid_from"), "valid_to", "cells"))


# --- facts ------------------------------------------------------------------------


def fact_rows(parsed: DataFrame, facts: tuple[str, ...] = FACT_TABLES,
              prefix: str = "DWD") -> DataFrame:
    """Rows of routable fact messages (listed table, type and data present) with
    their output ``topic`` and JSON ``value`` (null fields left out). Values keep their JSON
    types: a number that was sent bare stays bare."""
    images = F.from_json("value", CHANGE_DATA_VARIANT)["data"]
    pairs = F.arrays_zip(F.col("data").alias("row"), images.alias("image"))
    rows = (parsed.where(is_routable(facts)).select("*", F.posexplode(pairs).alias("row_pos", "pair"))
            .withColumns({"row": F.col("pair.row"), "image": F.col("pair.image")}))
    payload = F.to_json(F.map_filter("image", lambda k, v: v.isNotNull() & ~F.is_variant_null(v)))
    return rows.select(
        fact_topic(F.col("table"), F.col("type"), prefix).alias("topic_out"),
        payload.alias("payload"), "partition", "offset",
        F.col("row_pos").cast("int").alias("row_pos"), "es",
        primary_key(F.col("row"), F.col("pk_names")).alias("key"))


def distinct_messages(parsed: DataFrame, keep: Column | None = None) -> DataFrame:
    """JSON-object messages that meet ``keep``, archived copies once. The condition comes
    first, so only the messages that are wanted are shuffled."""
    wanted = F.col("is_object") if keep is None else F.col("is_object") & keep
    return parsed.where(wanted).dropDuplicates(["topic", "partition", "offset"])


def is_routable(facts: tuple[str, ...]) -> Column:
    """Whether a message has rows of one of the fact tables to send on."""
    return F.col("table").isin(*facts) & F.col("type").isNotNull() & F.col("data").isNotNull()


def route_facts(records: DataFrame, facts: tuple[str, ...] = FACT_TABLES,
                prefix: str = "DWD") -> DataFrame:
    """One message per fact row, addressed to its table-and-operation topic."""
    rows = fact_rows(distinct_messages(parse_changes(records), is_routable(facts)), facts, prefix)
    return rows.select(F.col("topic_out").alias("topic"), F.col("payload").alias("value"),
                       "partition", "offset", "row_pos")


def fact_topic_counts(records: DataFrame, tz: str = "UTC") -> DataFrame:
    """Fact rows and the distinct records behind them, per topic and commit day."""
    rows = fact_rows(distinct_messages(parse_changes(records), is_routable(FACT_TABLES)))
    return (rows.withColumn("dt", day_of_millis(F.col("es"), tz))
            .groupBy(F.col("topic_out").alias("topic"), "dt")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_distinct("partition", "offset").alias("messages")))


def schema_changes(records: DataFrame) -> DataFrame:
    """Schema-change statements (``isDdl`` true), each distinct record once."""
    parsed = distinct_messages(parse_changes(records), F.lower(F.col("is_ddl")) == "true")
    return (parsed.select("partition", "offset", "table", "type", "sql", "es"))


def latency_quantiles(records: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Commit-to-topic latency per source table: exact count and max, estimated
    p50 and p99 (rank error at most 1/``accuracy`` of the group size)."""
    parsed = distinct_messages(parse_changes(records)).where(F.col("es").isNotNull())
    lat = (F.unix_millis(F.col("timestamp")) - F.col("es")).alias("latency_ms")
    q = F.percentile_approx("latency_ms", [0.5, 0.99], accuracy)
    return (parsed.select("table", lat).groupBy("table")
            .agg(F.count(F.lit(1)).alias("messages"), q.alias("q"),
                 F.max("latency_ms").alias("max_ms"))
            .select("table", "messages", F.col("q")[0].alias("p50"),
                    F.col("q")[1].alias("p99"), "max_ms"))


# --- current state of fact tables --------------------------------------------------

CHANGE_TYPES = ("INSERT", "UPDATE", "DELETE")


def current_rows(records: DataFrame, table: str) -> DataFrame:
    """Current row image per id of a fact table: the last change by ``seq`` wins,
    and a DELETE removes the row. One grouped ``max_by`` per id."""
    parsed = parse_changes(records).where(
        F.col("is_object") & (F.col("table") == table) & F.col("type").isin(*CHANGE_TYPES))
    rows = change_rows(parsed).withColumn("id", F.col("row")["id"])
    last = (rows.where(F.col("id").isNotNull())
            .groupBy("id").agg(F.max_by(F.struct("type", "row"), seq_col()).alias("last")))
    return (last.where(F.col("last.type") != "DELETE")
            .select("id", F.col("last.row").alias("row")))


def decimal_of(text: Column, precision: int, scale: int) -> Column:
    """Decimal value of a text amount; null when empty or not numeric."""
    return F.trim(text).try_cast(f"decimal({precision},{scale})")


def current_orders(records: DataFrame) -> DataFrame:
    r = F.col("row")
    return current_rows(records, "order_info").select(
        F.col("id").alias("order_id"), r["user_id"].alias("user_id"),
        r["province_id"].alias("province_id"), r["order_status"].alias("order_status"),
        decimal_of(r["total_amount"], 16, 2).alias("total_amount"),
        r["create_time"].alias("create_time"), r["operate_time"].alias("operate_time"))


def current_order_lines(records: DataFrame) -> DataFrame:
    r = F.col("row")
    return current_rows(records, "order_detail").select(
        F.col("id").alias("line_id"), r["order_id"].alias("order_id"),
        r["sku_id"].alias("sku_id"), r["sku_name"].alias("sku_name"),
        whole_number(r["sku_num"]).alias("sku_num"),
        decimal_of(r["order_price"], 10, 2).alias("order_price"),
        decimal_of(r["split_total_amount"], 16, 2).alias("split_total_amount"),
        r["create_time"].alias("create_time"))


def order_status_durations(records: DataFrame) -> DataFrame:
    """Per order: first commit time, and first commit time of payment (1002),
    completion (1004) and cancellation (1003)."""
    parsed = parse_changes(records).where(
        F.col("is_object") & (F.col("table") == "order_info")
        & F.col("type").isin("INSERT", "UPDATE"))
    rows = change_rows(parsed).select(F.col("row")["id"].alias("order_id"),
                                      F.col("row")["order_status"].alias("status"), "es")
    def first_at(code: str) -> Column:
        return F.min(F.when(F.col("status") == code, F.col("es")))

    return (rows.where(F.col("order_id").isNotNull()).groupBy("order_id")
            .agg(F.min("es").alias("created_es"), first_at("1002").alias("paid_es"),
                 first_at("1004").alias("finished_es"), first_at("1003").alias("cancelled_es"))
            .withColumn("pay_ms", F.col("paid_es") - F.col("created_es")))


def route_facts_keyed(records: DataFrame, facts: tuple[str, ...] = FACT_TABLES,
                      prefix: str = "DWD") -> DataFrame:
    """Routed fact rows with their primary key as message key and ``seq``, the
    position of the row among its topic's rows of that key in change order.

    Rows of a key keep their change order when written with
    ``repartition("topic", "key").sortWithinPartitions("seq")``. Numbering uses
    slices of (partition, offset range), so a key shared by a third of all rows
    (null keys, say) is numbered by many tasks.
    """
    from shopflow.operators.ordering import numbered, slice_of
    rows = fact_rows(distinct_messages(parse_changes(records)), facts, prefix).select(
        F.col("topic_out").alias("topic"), "key", F.col("payload").alias("value"),
        "partition", "offset", "row_pos")
    seq = numbered(rows, ["topic", "key"], [F.col("partition"), slice_of(F.col("offset"))],
                   SEQ, "seq")
    return publish_layout(seq)


def publish_layout(rows: DataFrame, partitions: int | None = None) -> DataFrame:
    """Lay keyed rows out as a keyed producer would: all rows of one (topic, key) in
    one partition, in ``seq`` order. Rows without a key carry no order promise and
    are spread by their record position, so they never pile into one task."""
    spread = F.when(F.col("key").isNull(), F.concat_ws(":", F.col("partition").cast("string"),
                                                         F.col("offset").cast("string")))
    cols = [F.col("topic"), F.coalesce(spread, F.col("key"))]
    parted = rows.repartition(partitions, *cols) if partitions else rows.repartition(*cols)
    return parted.sortWithinPartitions("topic", "key", "seq")


def compacted_topics(records: DataFrame, facts: tuple[str, ...] = FACT_TABLES,
                     prefix: str = "DWD") -> DataFrame:
    """What a log-compacted fact topic keeps: per (topic, key) the last routed row
    in change order (partition, offset, row_pos). Rows without a key cannot be
    compacted and are left out. One grouped ``max_by`` per key, combined map-side.
    """
    rows = fact_rows(distinct_messages(parse_changes(records), is_routable(facts)), facts, prefix)
    last = F.max_by(F.struct("payload", "partition", "offset", "row_pos"), seq_col())
    return (rows.where(F.col("key").isNotNull())
            .groupBy(F.col("topic_out").alias("topic"), "key").agg(last.alias("last"))
            .select("topic", "key", F.col("last.payload").alias("value"),
                    F.col("last.partition").alias("partition"),
                    F.col("last.offset").alias("offset"), F.col("last.row_pos").alias("row_pos")))
