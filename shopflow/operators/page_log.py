"""Decoding and quarantine of the page log, and its session entries.

``decode_events`` parses each message once with a declared schema and flattens
the fields the reports use; Catalyst prunes the parse to the fields a query
actually reads. Nothing here shuffles.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopflow.functions.json import parse_json_object, whole_number
from shopflow.functions.time import MILLIS_RANGE, day_of_millis, hour_of_millis
from shopflow.schemas import PAGE_EVENT_SCHEMA


def parse_page_log(records: DataFrame) -> DataFrame:
    """Add ``msg`` (the parsed event), ``is_object`` and ``ts`` (whole epoch ms or null).

    A number outside the years 1 to 9999, such as a time in nanoseconds, is no time in ms.
    """
    msg = parse_json_object(F.col("value"), PAGE_EVENT_SCHEMA)
    ts = whole_number(F.col("msg.ts"))
    # Filters on what explode gives can't move below it, so each message is parsed only once.
    return (records.withColumn("msg", F.explode(F.array(msg)))
            .withColumn("is_object", F.col("msg").isNotNull())
            .withColumn("ts", F.when(F.col("is_object") & ts.between(*MILLIS_RANGE), ts)))


def is_entry(page: Column, empty_is_entry: bool = False) -> Column:
    """A session entry: ``page`` is an object whose ``last_page_id`` is absent or null.

    ``""`` and ``"0"`` are not entries; ``empty_is_entry`` also accepts ``""``.
    """
    last = page["last_page_id"]
    cond = last.isNull() | (last == "") if empty_is_entry else last.isNull()
    return page.isNotNull() & cond


def decode_events(records: DataFrame, tz: str = "UTC") -> DataFrame:
    """Typed, flat events: records whose value is a JSON object with a whole-ms ``ts``.

    Text fields stay as sent (case and spacing included); numeric fields are whole
    numbers or null. Copies of a record are not removed here.
    """
    return events_of(parse_page_log(records), tz)


def events_of(parsed: DataFrame, tz: str = "UTC") -> DataFrame:
    """``decode_events`` over records already parsed by ``parse_page_log``."""
    parsed = parsed.where(F.col("ts").isNotNull())
    m = F.col("msg")
    return parsed.select(
        "topic", "partition", "offset", "timestamp", "value",
        m["common"]["mid"].alias("mid"), m["common"]["uid"].alias("uid"),
        m["common"]["ar"].alias("ar"), m["common"]["ch"].alias("ch"),
        m["common"]["vc"].alias("vc"), m["common"]["is_new"].alias("is_new"),
        m["common"]["os"].alias("os"), m["common"]["md"].alias("md"),
        m["common"]["ba"].alias("ba"),
        m["page"]["page_id"].alias("page_id"), m["page"]["last_page_id"].alias("last_page_id"),
        m["page"]["item"].alias("item"), m["page"]["item_type"].alias("item_type"),
        whole_number(m["page"]["during_time"]).alias("during_time"),
        whole_number(m["err"]["error_code"]).alias("error_code"),
        whole_number(m["start"]["loading_time"]).alias("loading_time"),
        m["start"]["open_ad_id"].alias("open_ad_id"),
        m["page"].isNotNull().alias("has_page"),
        m["start"].isNotNull().alias("has_start"),
        m["err"].isNotNull().alias("has_err"),
        is_entry(m["page"]).alias("is_entry"),
        (m["page"]["last_page_id"] == "").alias("empty_last_page"),
        m["displays"].alias("displays"), m["actions"].alias("actions"),
        F.col("ts"),
        F.timestamp_millis(F.col("ts")).alias("event_time"),
        day_of_millis(F.col("ts"), tz).alias("dt"),
        hour_of_millis(F.col("ts"), tz).alias("hr"),
    )


DECODED_COLUMNS = ["partition", "offset", "mid", "uid", "ar", "ch", "vc", "is_new", "page_id",
                   "last_page_id", "item", "item_type", "during_time", "error_code",
                   "loading_time", "has_page", "has_start", "ts", "event_time"]


def decode_page_log(records: DataFrame) -> DataFrame:
    """One flat row per distinct event record (archived copies once)."""
    return decode_events(records).select(*DECODED_COLUMNS).dropDuplicates(["partition", "offset"])


def page_log_rejects(records: DataFrame) -> DataFrame:
    """Records the daily-activity job cannot use, with the first failing reason.

    ``bad_json``: not one JSON object. ``no_ts``: ``ts`` absent or not a whole
    number of ms. ``no_mid``: a session entry without ``common.mid``. Other records,
    including non-entries without a device, are not rejects.
    """
    return rejects_of(parse_page_log(records))


def rejects_of(parsed: DataFrame) -> DataFrame:
    """``page_log_rejects`` over records already parsed by ``parse_page_log``."""
    m = F.col("msg")
    reason = (F.when(~F.col("is_object"), "bad_json")
              .when(F.col("ts").isNull(), "no_ts")
              .when(is_entry(m["page"]) & m["common"]["mid"].isNull(), "no_mid"))
    return (parsed.select("topic", "partition", "offset", "value", reason.alias("reason"))
            .where(F.col("reason").isNotNull())
            .dropDuplicates(["topic", "partition", "offset"]))


def session_entries(records: DataFrame, tz: str = "UTC", empty_is_entry: bool = False
                    ) -> DataFrame:
    """Every session-entry event with a device id, copies of a record removed."""
    events = decode_events(records, tz)
    entry = F.col("is_entry") | (F.col("empty_last_page") if empty_is_entry else F.lit(False))
    return (events.where(entry & F.col("mid").isNotNull())
            .select("partition", "offset", "mid", "uid", "ar", "ch", "vc", "dt", "hr", "ts")
            .dropDuplicates(["partition", "offset"]))


def entries_with_copies(records: DataFrame, tz: str = "UTC", parsed: bool = False,
                        keep: Sequence[str] = ()) -> DataFrame:
    """Session entries with a device id, archived copies kept (cheaper when copies
    cannot change the result, as in first-visit selection). With ``parsed`` the
    input already went through ``parse_page_log``; ``keep`` names further event columns."""
    events = events_of(records, tz) if parsed else decode_events(records, tz)
    return (events.where(F.col("is_entry") & F.col("mid").isNotNull())
            .select("topic", "partition", "offset", "mid", "uid", "ar", "ch", "vc", "is_new",
                    "dt", "hr", "ts", *keep))


def distinct_events(records: DataFrame, tz: str = "UTC", keep: Column | None = None) -> DataFrame:
    """Decoded events, each archived record once (retried messages stay separate).

    Copies of a record are equal, so ``keep``, a condition on events, is applied before
    they are removed: the shuffle then carries only the events that a caller wants.

    Callers select the columns they need afterwards; Catalyst prunes the
    de-duplication to those columns, so the shuffle carries only them.
    """
    events = decode_events(records, tz)
    return (events if keep is None else events.where(keep)).dropDuplicates(["topic", "partition", "offset"])
