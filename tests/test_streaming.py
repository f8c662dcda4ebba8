"""Streams equal their batch forms across stops, restarts and replays.

Each test cuts a small topic table into files by arrival time itself, appends
half of them to a source folder, runs the job until caught up, appends the rest
and runs it again from the same checkpoint.
"""

from __future__ import annotations

import glob
import json
import os
import tempfile
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from shopflow.operators import changes as ch
from shopflow.plans import changes, customers_sql, reports_sql
from shopflow.operators.ranges import merge_ranges, outside_ranges, ranges_of
from shopflow.sinks.files import MergedBatches
from shopflow.operators import page_log as pl
from shopflow.sources.tables import load
from shopflow.sources.topics import read_topic_stream
from shopflow.streaming import activity as sa
from shopflow.streaming import changes as sc
from shopflow.streaming import device_days as dd
from shopflow.streaming import orders as so
from shopflow.streaming import pages as sp
from shopflow.streaming.runner import run_available
from tests.helpers import assert_same_rows, duck, spark_rows


def replay(spark, records, start_job, parts=4):
    """Run ``start_job(stream, root)`` over ``records`` in two halves; return root."""
    root = tempfile.mkdtemp(prefix="stream-")
    src = os.path.join(root, "source")
    cuts = records.select(F.percentile_approx(
        F.unix_micros("timestamp"), [i / parts for i in range(1, parts)]).alias("q")).first()["q"]
    bounds = [None, *cuts, None]
    pieces = []
    for lo, hi in zip(bounds, bounds[1:]):
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.unix_micros("timestamp") >= lo)
        if hi is not None:
            cond = cond & (F.unix_micros("timestamp") < hi)
        pieces.append(records.where(cond))
    for half in (pieces[:parts // 2], pieces[parts // 2:]):
        for p in half:
            p.coalesce(1).write.mode("append").parquet(src)
        run_available(start_job(read_topic_stream(spark, src, 1), root))
    return root


@pytest.fixture(scope="module", params=["small", "odd"])
def folder(request, small_dir, odd_dir):
    return small_dir if request.param == "small" else odd_dir


def test_watermarked_stream_accounts_for_every_entry(spark):
    """Made-up entries, one a minute; every fifth device's clock is three days ahead."""
    start = 1_700_000_000
    rows = [("page_log", 0, i, start + 60 * i, json.dumps(
        {"common": {"mid": f"m{i % 20}"}, "page": {"page_id": "home"},
         "ts": 1000 * (start + 60 * i + (3 * 86400 if i % 5 == 0 else 0))})) for i in range(100)]
    records = (spark.createDataFrame(rows, "topic string, partition int, offset long, s long, value string")
               .select(F.lit(None).cast("string").alias("key"), "value", "topic", "partition", "offset",
                       F.timestamp_seconds("s").alias("timestamp")))
    root = replay(spark, records, lambda s, r: sa.start_watermarked_activity(s, r, "available_now"))
    rejects = sa.read_stream_rejects(spark, root).collect()
    assert {(r["offset"], r["reason"]) for r in rejects} == {(i, "clock_ahead") for i in range(0, 100, 5)}
    entries = pl.session_entries(records).where(~F.col("offset").isin([r["offset"] for r in rejects]))
    got = sa.read_watermarked_activity(spark, root).select("dt", "mid")
    assert spark_rows(got) == spark_rows(entries.select("dt", "mid").distinct())


def test_daily_activity_batch_replay_leaves_output_unchanged(spark, small_dir):
    records = load(spark, small_dir, "page_log")
    root = tempfile.mkdtemp(prefix="replay-")
    job = sa.DailyActivityJob(root)
    first, second = records.randomSplit([0.5, 0.5], seed=7)
    job(first, 0)
    job(second, 1)
    before = spark_rows(sa.read_stream_activity(spark, root))
    job(second, 1)
    assert spark_rows(sa.read_stream_activity(spark, root)) == before


def test_dimension_stream_equals_batch_merge(spark, folder):
    records = load(spark, folder, "db_changes")
    root = replay(spark, records,
                  lambda s, r: sc.start_change_stream(s, r, False, "available_now", 2))
    assert spark_rows(sc.read_dimensions(spark, root)) == \
        spark_rows(changes.sync_dimensions(spark, folder))


def test_fan_out_counts_equal_batch_jobs(spark, folder):
    records = load(spark, folder, "db_changes")
    root = replay(spark, records,
                  lambda s, r: sc.start_change_stream(s, r, True, "available_now", 2))
    got = {(r["kind"], r["name"]): r["rows"] for r in sc.destination_counts(spark, root).collect()}
    dims = changes.sync_dimensions(spark, folder).groupBy("dim_table").count().collect()
    facts = changes.route_facts(spark, folder).groupBy("topic").count().collect()
    rejects = changes.change_rejects(spark, folder).groupBy("reason").count().collect()
    want = {("dimension", r[0]): r[1] for r in dims}
    want.update({("fact", r[0]): r[1] for r in facts})
    want.update({("reject", r[0]): r[1] for r in rejects})
    assert {k: v for k, v in got.items() if k[0] != "ignored"} == want
    ignored = {k[1] for k in got if k[0] == "ignored"}
    assert not ignored & set(ch.DIMENSION_TABLES + ch.FACT_TABLES)


def test_page_view_stream_counts_each_event_once(spark, folder):
    records = load(spark, folder, "page_log")
    root = replay(spark, records, lambda s, r: sp.start_page_views(s, r, "available_now"))
    assert_same_rows(sp.read_page_views(spark, root), duck(folder),
                     reports_sql.PAGE_VIEWS_HOURLY_SQL)


def test_first_seen_devices_once_from_their_first_batch(spark, folder):
    records = load(spark, folder, "page_log")
    root = replay(spark, records,
                  lambda s, r: sa.start_first_seen(s, r, "available_now", merge_every=2))
    # One source file per micro-batch, read in the order written.
    files = sorted(glob.glob(os.path.join(root, "source", "*.parquet")), key=os.path.getmtime)
    batch_of = {os.path.basename(f): i for i, f in enumerate(files)}
    placed = (spark.read.parquet(os.path.join(root, "source"))
              .withColumn("file", F.input_file_name())
              .select("topic", "partition", "offset", "file").distinct().collect())
    batches = defaultdict(set)
    for r in placed:
        batches[(r["topic"], r["partition"], r["offset"])].add(
            batch_of[r["file"].rsplit("/", 1)[-1]])
    entries = pl.entries_with_copies(records).dropDuplicates(["topic", "partition", "offset"])
    want = {}
    for e in entries.collect():
        for b in batches[(e["topic"], e["partition"], e["offset"])]:
            cand = (b, e["ts"], e["partition"], e["offset"],
                    (e["uid"], e["ar"], e["ch"], e["vc"], e["dt"], e["hr"]))
            if e["mid"] not in want or cand < want[e["mid"]]:
                want[e["mid"]] = cand
    got = sa.read_first_seen(spark, root).collect()
    assert len(got) == len({r["mid"] for r in got})
    assert {r["mid"]: (r["batch_id"], r["ts"], (r["uid"], r["ar"], r["ch"], r["vc"], r["dt"],
                                                r["hr"])) for r in got} == \
        {m: (c[0], c[1], c[4]) for m, c in want.items()}


def test_offset_ranges_leave_out_what_was_read(spark):
    """Offsets are made up for the test; both partitions have gaps."""
    def records(*spans):
        rows = [("t", p, o) for p, low, high in spans for o in range(low, high)]
        return spark.createDataFrame(rows, "topic string, partition int, offset long")

    first = records((0, 0, 40), (0, 50, 60), (1, 7, 9))
    done = merge_ranges(ranges_of(first).unionByName(ranges_of(records((0, 40, 45), (1, 0, 3)))))
    assert sorted(map(tuple, done.collect())) == [("t", 0, 0, 45), ("t", 0, 50, 60), ("t", 1, 0, 3), ("t", 1, 7, 9)]
    left = outside_ranges(records((0, 42, 52), (1, 2, 8), (2, 0, 2)), done)
    assert sorted((r["partition"], r["offset"]) for r in left.collect()) == [
        *((0, o) for o in range(45, 50)), *((1, o) for o in range(3, 7)), (2, 0), (2, 1)]


def test_merged_batches_read_few_folders(spark, tmp_path):
    log = MergedBatches(str(tmp_path / "log"), "v long", every=3)
    for n in range(11):
        assert sorted(r["v"] for r in log.before(spark, n).collect()) == list(range(n))
        log.write(spark.createDataFrame([(n,)], "v long"), n)
        if n in (4, 8):  # a replay changes nothing
            log.write(spark.createDataFrame([(n,)], "v long"), n)
    assert sorted(r["v"] for r in log.all(spark).collect()) == list(range(11))
    assert max(sum(map(len, MergedBatches("x", "v long").blocks(n).values())) for n in (1_000, 4_095, 100_000)) <= 60


def test_no_batch_reads_all_earlier_folders(spark, small_dir, tmp_path, monkeypatch):
    """After 1,000 earlier batches, the daily job opens few of their folders."""
    job = sa.DailyActivityJob(str(tmp_path))
    opened = []
    monkeypatch.setattr(job.emitted, "_read", lambda spark, size, first: opened.extend(first) or spark.createDataFrame([], job.emitted.schema))
    job(load(spark, small_dir, "page_log").limit(50), 1_000)
    assert len(opened) < 40


def test_changes_resume_from_saved_positions(spark, folder, tmp_path):
    records, saves = load(spark, folder, "db_changes"), load(spark, folder, "offset_saves")
    root = replay(spark, records, lambda s, r: sc.resume_change_stream(s, saves, r, trigger="available_now"))
    assert_same_rows(sc.read_fact_rows(spark, root), duck(folder), reports_sql.RESUME_CHANGES_SQL)
    later = saves.unionByName(sc.read_positions(spark, root))
    again = str(tmp_path / "again")
    run_available(sc.resume_change_stream(read_topic_stream(spark, os.path.join(root, "source")), later, again,
                                          trigger="available_now"))
    assert sc.read_fact_rows(spark, again).isEmpty() and sc.destination_counts(spark, again).isEmpty()


@pytest.mark.parametrize("parts", [2, 5])
def test_unpaid_orders_whatever_the_batches(spark, folder, parts):
    root = replay(spark, load(spark, folder, "db_changes"), lambda s, r: so.start_unpaid_orders(s, r, "available_now"), parts)
    assert_same_rows(so.read_unpaid_orders(spark, root), duck(folder), customers_sql.UNPAID_ORDERS_SQL)


def test_late_changes_withdraw_alerts(spark, tmp_path):
    """Changes are made up for the test; the payment of order 1 is read long after it happened."""
    def log(*changes):
        rows = [("t", 0, i, json.dumps({"table": "order_info", "type": "UPDATE", "es": es, "data": [{"id": o, "order_status": status}]}))
                for i, (o, status, es) in enumerate(changes)]
        return (spark.createDataFrame(rows, "topic string, partition int, offset long, value string")
                .select(F.lit(None).cast("string").alias("key"), "value", "topic", "partition", "offset", F.current_timestamp().alias("timestamp")))

    source, root = str(tmp_path / "source"), str(tmp_path / "out")
    seen = []
    for part in (log(("1", "1001", 0), ("2", "1001", 10)), log(("3", "1001", 5_000_000)), log(("1", "1002", 1_000), ("2", "1003", 4_000_000))):
        part.write.mode("append").parquet(source)
        run_available(so.start_unpaid_orders(read_topic_stream(spark, source, 1), root, "available_now"))
        seen.append({r["order_id"]: r["settled_es"] for r in so.read_unpaid_orders(spark, root).collect()})
    assert seen == [{}, {"1": None, "2": None}, {"2": 4_000_000}]


def test_days_of_devices_expire_and_late_entries_are_reported(spark, folder):
    records, keep = load(spark, folder, "page_log"), 2 * 3_600_000
    root = replay(spark, records, lambda s, r: dd.start_device_days(s, r, "available_now", keep_ms=keep))
    entries = (pl.session_entries(records).join(records.select("partition", "offset", F.unix_millis("timestamp").alias("at"))
                                                .distinct(), ["partition", "offset"]).collect())
    closes = lambda e: (e["ts"] // 86_400_000 + 1) * 86_400_000 + keep
    end = max(e["at"] for e in entries) - 600_000
    late = {("late", e["dt"], e["mid"], e["ts"], e["partition"], e["offset"]) for e in entries if e["at"] > closes(e)}
    first = {}
    for e in entries:
        if e["at"] <= closes(e) < end:
            row = (e["ts"], e["partition"], e["offset"])
            first[e["dt"], e["mid"]] = min(first.get((e["dt"], e["mid"]), row), row)
    want = late | {("expired", *key, *row) for key, row in first.items()}
    got = {(r["kind"], r["dt"], r["mid"], r["ts"], r["partition"], r["offset"]) for r in dd.read_device_days(spark, root).collect()}
    assert got == want and late and first


def test_one_odd_time_stops_nothing(spark, small_dir):
    """A made-up record in nanoseconds among real ones is rejected, and the others come out."""
    records = load(spark, small_dir, "page_log").limit(200)
    odd = records.limit(1).withColumns({"offset": F.lit(10 ** 9), "value": F.lit('{"common":{"mid":"m"},"page":{},"ts":1750000000000000000}')})
    both = records.unionByName(odd)
    assert spark_rows(pl.decode_page_log(both)) == spark_rows(pl.decode_page_log(records))
    root = replay(spark, both, lambda s, r: sa.start_watermarked_activity(s, r, "available_now"), 2)
    assert sa.read_watermarked_activity(spark, root).count() > 0
    assert [r["reason"] for r in pl.page_log_rejects(both).where(f"offset = {10 ** 9}").collect()] == ["no_ts"]


def test_devices_of_a_day_share_their_trips_to_the_state():
    """A thousand devices of one group, in two micro-batches; the state counts how often it is called."""
    class State:
        def __init__(self):
            self.rows, self.calls = [], 0

        def __getattr__(self, name):
            self.calls += 1
            return {"exists": lambda: bool(self.rows), "appendList": self.rows.extend, "get": lambda: iter(self.rows),
                    "clear": lambda: None, "registerTimer": lambda at: None, "getListState": lambda *_: self}[name]

    state, job = State(), dd.DeviceDays()
    job.init(state)
    rows = [{"mid": f"m{i}", "ts": ts, "topic": "t", "partition": 0, "offset": ts, "arrived": 5, "closes": 9} for i in range(1000) for ts in (3, 2)]
    for part in (rows, [r | {"ts": 1} for r in rows[:10]]):
        assert list(job.handleInputRows(("2024-01-01", 0), iter(part), None)) == []
    got = {r["mid"]: r["ts"] for r in job.handleExpiredTimer(("2024-01-01", 0), None, None)}
    assert got == {f"m{i}": 1 if i < 5 else 2 for i in range(1000)} and state.calls < 10
