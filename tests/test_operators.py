"""Operators on rows the tests build, including odd ones, and approximate or
iterative jobs against brute-force answers."""

from __future__ import annotations

import json
from collections import defaultdict

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from shopflow.functions.json import parse_json_object, whole_number
from shopflow.functions.keys import fact_topic, row_key
from shopflow.functions.text import highlight, query_tokens
from shopflow.operators import changes as ch
from shopflow.operators import page_log as pl
from shopflow.operators import search as se
from shopflow.operators.activity import first_daily_visit
from shopflow.operators.changes import publish_layout
from shopflow.plans import changes, reports, search
from shopflow.schemas import PAGE_EVENT_SCHEMA, RECORD_SCHEMA
from shopflow.sources.tables import load
from shopflow.streaming.orders import order_times
from tests.helpers import duck


def test_row_key_pads_reverses_and_keeps_long_keys(spark):
    df = spark.createDataFrame([("7",), ("007",), ("123",), ("123456789012",)], "pk string")
    got = [r[0] for r in df.select(row_key(F.col("pk"))).collect()]
    assert got == ["7000000000", "7000000000", "3210000000", "210987654321"]


def test_fact_topic_has_no_underscore_after_prefix_and_null_for_unknown(spark):
    df = spark.createDataFrame([("order_info", "INSERT"), ("order_detail", "insert"),
                                ("order_info", None)], "t string, ty string")
    got = [r[0] for r in df.select(fact_topic(F.col("t"), F.col("ty"))).collect()]
    assert got == ["DWDORDER_INFO_I", "DWDORDER_DETAIL_null", "DWDORDER_INFO_null"]


def test_parse_json_object_accepts_exactly_one_object(spark):
    # Made-up message texts, some deliberately broken.
    texts = ['{"ts":"17","common":{"mid":"m"}}', '{"ts":17}}', '{"ts":1} junk', "[1]", "",
             None, '{"ts":1.5}', '{"ts": 12}']
    df = spark.createDataFrame([(t,) for t in texts], "v string")
    parsed = df.select(parse_json_object(F.col("v"), PAGE_EVENT_SCHEMA).alias("m"))
    rows = parsed.select(F.col("m").isNotNull().alias("ok"),
                         whole_number(F.col("m.ts")).alias("ts")).collect()
    assert [r["ok"] for r in rows] == [True, False, False, False, False, False, True, True]
    assert [r["ts"] for r in rows] == [17, None, None, None, None, None, None, 12]


def test_highlight_wraps_whole_tokens_and_round_trips(spark):
    names = ["Operation Red Sea", "OPERATION-red sea", "Redsea operations", "红海行动 Sea",
             "Sea's red", None]
    df = spark.createDataFrame([(n,) for n in names], "name string")
    toks = query_tokens("operation red sea 红")
    out = [r[0] for r in df.select(highlight(F.col("name"), toks)).collect()]
    assert out[0] == "<span>Operation</span> <span>Red</span> <span>Sea</span>"
    assert out[1] == "<span>OPERATION</span>-<span>red</span> <span>sea</span>"
    assert out[2] == "Redsea operations"
    assert out[3] == "<span>红</span>海行动 <span>Sea</span>"
    assert out[4] == "<span>Sea</span>'s <span>red</span>"
    assert out[5] is None
    for name, h in zip(names[:5], out[:5]):
        assert h.replace("<span>", "").replace("</span>", "") == name


def test_search_pages_by_rating_with_nulls_last(spark):
    # Made-up index writes: a rewrite, a null name, null ratings and odd spacing.
    ts = "2025-06-0{}T00:00:00"
    rows = [("1", "Operation Red Sea", 7.0, ["a"], ts.format(1)),
            ("1", "Operation Mekong", 8.0, None, ts.format(2)),
            ("2", "  red  ", None, [], ts.format(1)),
            ("3", None, 9.9, None, ts.format(1)),
            ("4", "SEA-sea", 7.0, ["b"], ts.format(1)),
            ("5", "deep sea", 7.0, None, ts.format(1))]
    writes = (spark.createDataFrame(rows, "doc_id string, name string, douban_score double, "
                                          "actor_names array<string>, written_at string")
              .withColumn("written_at", F.to_timestamp("written_at")))
    docs = se.current_documents(writes)
    assert {r["doc_id"]: r["name"] for r in docs.collect()}["1"] == "Operation Mekong"
    matched = {r["doc_id"]: r["matched"] for r in se.match_text(docs, "operation red sea").collect()}
    assert matched == {"1": 1, "2": 1, "4": 1, "5": 1}
    page = se.search_documents(docs, "operation red sea", 1, 2).collect()
    assert [(r["rank"], r["doc_id"]) for r in page] == [(2, "4"), (3, "5")]
    assert page[0]["highlight"] == "<span>SEA</span>-<span>sea</span>"
    tail = se.page_of(docs, 4, 2).collect()
    assert [(r["rank"], r["doc_id"]) for r in tail] == [(5, "2")]


def test_first_daily_visit_on_a_hot_device(spark):
    rows = [Row(dt="d", mid="hot", uid=str(i), ar="1", ch="c", vc="v", hr="00",
                ts=1000 - i % 500, partition=i % 4, offset=i) for i in range(5000)]
    rows.append(Row(dt="d", mid="cold", uid=None, ar=None, ch=None, vc=None, hr="01",
                    ts=5, partition=0, offset=99999))
    got = {r["mid"]: r for r in first_daily_visit(spark.createDataFrame(rows)).collect()}
    assert got["hot"]["ts"] == 501 and got["hot"]["partition"] == 3 and got["hot"]["uid"] == "499"
    assert got["cold"]["uid"] is None


def test_dwell_quantiles_within_rank_error(spark, small_dir):
    con = duck(small_dir)
    from shopflow.plans.reports_sql import EVENTS_CTE
    vals = defaultdict(list)
    for page, d in con.execute("WITH " + EVENTS_CTE + " SELECT page_id, during_time FROM evx "
                               "WHERE has_page AND page_id IS NOT NULL "
                               "AND during_time IS NOT NULL").fetchall():
        vals[page].append(d)
    got = reports.page_dwell_quantiles(spark, small_dir).collect()
    assert {r["page_id"] for r in got} == set(vals)
    for r in got:
        xs = sorted(vals[r["page_id"]])
        assert r["views"] == len(xs)
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            pos = xs.index(r[name])
            assert abs(pos + 1 - q * len(xs)) <= len(xs) / 1000 + 1


def test_top_items_are_exact_counts(spark, small_dir):
    con = duck(small_dir)
    from shopflow.plans.reports_sql import EVENTS_CTE
    counts = dict(con.execute(
        "WITH " + EVENTS_CTE + ", d AS (SELECT unnest(CAST(value->'displays' AS JSON[])) AS d "
        "FROM evx WHERE json_type(value->'displays') = 'ARRAY') "
        "SELECT d->>'item', count(*) FROM d WHERE d->>'item' IS NOT NULL GROUP BY 1").fetchall())
    want = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:20]
    got = [(r["item"], r["displays"]) for r in reports.approx_top_items(spark, small_dir).collect()]
    assert got == want


@pytest.mark.parametrize("which", ["small", "odd"])
def test_household_components_match_union_find(spark, small_dir, odd_dir, which):
    folder = small_dir if which == "small" else odd_dir
    con = duck(folder)
    from shopflow.plans.reports_sql import EVENTS_CTE
    mids = [m for (m,) in con.execute("WITH " + EVENTS_CTE +
                                      " SELECT DISTINCT mid FROM evx WHERE mid IS NOT NULL")
            .fetchall()]
    edges = con.execute("WITH " + EVENTS_CTE + " SELECT DISTINCT mid, uid FROM evx "
                        "WHERE mid IS NOT NULL AND uid IS NOT NULL").fetchall()
    parent = {("m", m): ("m", m) for m in mids}
    for _, u in edges:
        parent.setdefault(("u", u), ("u", u))

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for m, u in edges:
        a, b = find(("m", m)), find(("u", u))
        if a != b:
            parent[a] = b
    groups = defaultdict(list)
    for m in mids:
        groups[find(("m", m))].append(m)
    want = {m: min(ms) for ms in groups.values() for m in ms}
    got = {r["mid"]: r["component"] for r in reports.device_user_components(spark, folder).collect()}
    assert got == want


def test_rows_as_json_keep_types_and_nulls(spark, small_dir):
    got = search.read_sql_as_json(spark, small_dir).collect()
    src = {r["id"]: r.asDict() for r in load(spark, small_dir, "base_province").collect()}
    assert len(got) == len(src) == 34
    for r in got:
        assert json.loads(r["json"]) == src[r["id"]]
    one = search.read_sql_as_json(spark, small_dir,
                                  "select id, cast(null as string) as note from base_province "
                                  "where id = 1").collect()
    assert json.loads(one[0]["json"]) == {"id": 1, "note": None}


def test_appended_documents_get_unique_ids(spark, small_dir):
    a = search.append_documents(spark, small_dir)
    b = search.append_documents(spark, small_dir)
    n = load(spark, small_dir, "movie_docs").count()
    both = a.unionByName(b)
    assert a.count() == n and both.select("new_id").distinct().count() == 2 * n


def test_keyed_facts_are_numbered_per_key_and_laid_out_by_key(spark, small_dir):
    keyed = changes.route_facts_keyed(spark, small_dir)
    rows = keyed.collect()
    by_key = defaultdict(list)
    for r in rows:
        by_key[(r["topic"], r["key"])].append(r)
    for group in by_key.values():
        group.sort(key=lambda r: (r["partition"], r["offset"], r["row_pos"]))
        assert [r["seq"] for r in group] == list(range(1, len(group) + 1))
    plain = changes.route_facts(spark, small_dir)
    assert sorted(map(tuple, keyed.select("partition", "offset", "row_pos").collect())) == \
        sorted(map(tuple, plain.select("partition", "offset", "row_pos").collect()))
    laid = publish_layout(keyed, 4).withColumn("p", F.spark_partition_id()).collect()
    where = defaultdict(set)
    for r in laid:
        if r["key"] is not None:
            where[(r["topic"], r["key"])].add(r["p"])
    assert all(len(ps) == 1 for ps in where.values())


def test_household_chain_and_lone_devices(spark):
    from shopflow.operators.page_reports import device_user_components
    # Made-up links: a chain d10-u0-d11-u1-...-d49, a lone device and a pair.
    rows = [(f"d{10 + i}", f"u{i}") for i in range(39)]
    rows += [(f"d{11 + i}", f"u{i}") for i in range(39)]
    rows += [("d99", None), ("a1", "x"), ("a2", "x"), (None, "x")]
    events = spark.createDataFrame(rows, "mid string, uid string")
    got = {r["mid"]: (r["component"], r["devices"], r["users"])
           for r in device_user_components(events).collect()}
    assert got["d49"] == ("d10", 40, 39)
    assert got["d99"] == ("d99", 1, 0)
    assert got["a2"] == ("a1", 2, 1)


def test_compacted_topics_keep_the_last_row_per_key(spark, odd_dir):
    keyed = changes.route_facts_keyed(spark, odd_dir).collect()
    last = {}
    for r in keyed:
        if r["key"] is None:
            continue
        k = (r["topic"], r["key"])
        if k not in last or (r["partition"], r["offset"], r["row_pos"]) > last[k][1:]:
            last[k] = (r["value"], r["partition"], r["offset"], r["row_pos"])
    got = {(r["topic"], r["key"]): (r["value"], r["partition"], r["offset"], r["row_pos"])
           for r in changes.compacted_fact_topics(spark, odd_dir).collect()}
    assert got == last


def test_resume_writes_rows_then_saves_positions(spark, small_dir, tmp_path):
    from shopflow.plans import progress
    out = str(tmp_path / "resume")
    saved = {(r["partition"], r["until_offset"])
             for r in progress.resume_and_save(spark, small_dir, out).collect()}
    written = spark.read.parquet(f"{out}/activity").count()
    assert written == progress.resume_daily_active_devices(spark, small_dir).count()
    ends = {(r["partition"], r["until_offset"])
            for r in progress.offset_ledger(spark, small_dir).collect()}
    assert saved == ends
    assert spark.read.parquet(f"{out}/offset_saves").count() == len(ends)
    # Another run finds nothing to do, so every stored file stays.
    files = set(spark.read.parquet(f"{out}/activity").inputFiles())
    progress.resume_and_save(spark, small_dir, out)
    assert set(spark.read.parquet(f"{out}/activity").inputFiles()) == files


@pytest.mark.parametrize("which", ["small", "odd"])
def test_keyed_fact_rows_match_sql(spark, small_dir, odd_dir, which):
    from shopflow.plans.changes_sql import ROUTE_FACTS_KEYED_SQL
    path = small_dir if which == "small" else odd_dir

    def row(topic, key, value, partition, offset, row_pos, seq, drop_nulls=False):
        doc = json.loads(value)
        if drop_nulls:
            doc = {k: v for k, v in doc.items() if v is not None}
        return (topic, key, json.dumps(doc, sort_keys=True), partition, offset, row_pos, seq)

    got = sorted(row(*r) for r in changes.route_facts_keyed(spark, path).collect())
    want = sorted(row(*r, drop_nulls=True)
                  for r in duck(path).execute(ROUTE_FACTS_KEYED_SQL).fetchall())
    assert got == want


def _brute_highlight(name: str, q_tokens: set[str]) -> str | None:
    """Python form of the search rule: tag every token run of ``name`` whose lower
    case is a query token; None when no run matches."""
    import regex
    out, last, hit = [], 0, False
    for m in regex.finditer(r"\p{Han}|[\p{L}\p{N}--\p{Han}]+", name, flags=regex.V1):
        if m.group().lower() in q_tokens:
            out += [name[last:m.start()], "<span>", m.group(), "</span>"]
            last, hit = m.end(), True
    return "".join(out + [name[last:]]) if hit else None


@pytest.mark.parametrize("which", ["small", "odd"])
def test_highlight_hits_and_search_page_match_brute_force(spark, small_dir, odd_dir, which):
    path = small_dir if which == "small" else odd_dir
    q = {"operation", "red", "sea"}
    current = search.read_documents(spark, path).select("doc_id", "name", "douban_score").collect()
    want = {}
    for r in current:
        if r["name"] is not None:
            h = _brute_highlight(r["name"], q)
            if h is not None:
                want[r["doc_id"]] = (r["name"], r["douban_score"], h)
    got = {r["doc_id"]: r["highlight"] for r in search.highlight_hits(spark, path).collect()}
    assert got == {d: v[2] for d, v in want.items()}
    ranked = sorted(want.items(), key=lambda kv: (kv[1][1] is None, -(kv[1][1] or 0), kv[0]))
    page = [(i + 1, d, v[0], v[1], v[2]) for i, (d, v) in enumerate(ranked)][0:2]
    got_page = [tuple(r) for r in search.search_documents(spark, path)
                .select("rank", "doc_id", "name", "douban_score", "highlight").orderBy("rank")
                .collect()]
    assert got_page == page


def test_dimension_snapshot_folds_into_the_merged_dimensions(spark, odd_dir):
    snap = changes.dimension_snapshot(spark, odd_dir).collect()
    folded = defaultdict(dict)
    for r in snap:
        folded[(r["dim_table"], r["rowkey"])][r["column"]] = r["value"]
    merged = {(r["dim_table"], r["rowkey"]): dict(r["cells"])
              for r in changes.sync_dimensions(spark, odd_dir).collect()}
    assert dict(folded) == merged


def test_han_characters_are_highlighted_beside_letters(spark):
    from shopflow.functions.text import highlight
    row = spark.createDataFrame([("战狼2 Wolf wolfish",)], "name string").select(
        highlight(F.col("name"), ["狼", "wolf"]).alias("name")).first()
    assert row["name"] == "战<span>狼</span>2 <span>Wolf</span> wolfish"


def test_days_and_hours_ignore_the_session_zone(spark):
    from shopflow.functions.time import day_of_millis, hour_of_millis, hour_start
    times = spark.createDataFrame([(1748822340000,), (-1,), (None,)], "ts long")
    parts = times.select(day_of_millis(F.col("ts")), hour_of_millis(F.col("ts")),
                         day_of_millis(F.col("ts"), "Asia/Shanghai"), hour_of_millis(F.col("ts"), "Asia/Shanghai"),
                         F.unix_millis(hour_start(F.timestamp_millis("ts"))))
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "Asia/Shanghai", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            assert [tuple(r) for r in parts.collect()] == [
                ("2025-06-01", "23", "2025-06-02", "07", 1748818800000),
                ("1969-12-31", "23", "1970-01-01", "07", -3600000), (None,) * 5]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_live_source_starts_unsaved_partitions_at_the_earliest_record():
    import json
    from shopflow.sources.topics import kafka_stream_options
    options = kafka_stream_options("host:9092", "T", partitions=3, positions={0: 5, 2: 9})
    assert json.loads(options["startingOffsets"]) == {"T": {"0": 5, "1": -2, "2": 9}}
    assert "failOnDataLoss" not in options


def test_files_added_to_a_table_are_seen(spark, small_dir, tmp_path):
    from shopflow.sources.tables import load
    records = load(spark, small_dir, "page_log")
    folder = str(tmp_path / "page_log.parquet")
    records.limit(10).write.parquet(folder)
    assert load(spark, str(tmp_path), "page_log").count() == 10
    records.limit(5).write.mode("append").parquet(folder)
    assert load(spark, str(tmp_path), "page_log").count() == 15


def test_messages_are_filtered_before_copies_are_removed(spark, small_dir):
    from shopflow.plans import changes, reports
    for job, condition in ((reports.search_keywords, "keyword"), (changes.schema_changes, "= true")):
        plan = job(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
        scan = plan[plan.rindex("Aggregate [topic"):]
        assert condition in scan


def test_fact_values_keep_their_json_types(spark):
    """A made-up change message with bare numbers, a nested value and nulls."""
    row = {"id": 7, "total_amount": 12.50, "paid": True, "note": None, "user_id": "u7", "tags": ["a", 1]}
    value = json.dumps({"table": "order_info", "type": "INSERT", "pkNames": ["id"], "data": [row]})
    records = spark.createDataFrame([("t", 0, 1, value)], "topic string, partition int, offset long, value string").withColumn(
        "timestamp", F.current_timestamp())
    facts = ch.fact_rows(ch.parse_changes(records)).collect()
    assert [json.loads(r["payload"]) for r in facts] == [{k: v for k, v in row.items() if v is not None}] and facts[0]["key"] == "7"


def _parses(df) -> int:
    return df._jdf.queryExecution().optimizedPlan().toString().count("from_json")


def test_filters_on_page_events_parse_each_message_once(spark):
    records = spark.createDataFrame([], RECORD_SCHEMA)
    assert _parses(pl.entries_with_copies(records)) == 1
    assert _parses(pl.page_log_rejects(records)) == 1


def test_filters_on_changes_parse_each_message_once(spark):
    records = spark.createDataFrame([], RECORD_SCHEMA)
    assert _parses(order_times(records)) == 1
