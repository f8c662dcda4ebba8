"""Declared schemas of the archived topics and of the messages they carry.

Every leaf inside a message is declared as a string: the JSON reader then copies
numbers and quoted numbers alike as their text, and the operators convert with
``try_cast`` so that one odd value never hides the rest of its record.
"""

from __future__ import annotations

from pyspark.sql import types as T

#: Columns of an archived message-topic record (Kafka's record layout).
RECORD_SCHEMA = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
])

def _strings(*names: str) -> list[T.StructField]:
    return [T.StructField(n, T.StringType()) for n in names]


COMMON_FIELDS = ("ar", "ba", "ch", "is_new", "md", "mid", "os", "uid", "vc")
PAGE_FIELDS = ("page_id", "last_page_id", "during_time", "item", "item_type", "source_type")

#: One page-log event, as the mobile client sends it.
PAGE_EVENT_SCHEMA = T.StructType([
    T.StructField("common", T.StructType(_strings(*COMMON_FIELDS))),
    T.StructField("page", T.StructType(_strings(*PAGE_FIELDS))),
    T.StructField("displays", T.ArrayType(T.StructType(_strings(
        "display_type", "item", "item_type", "order", "pos_id")))),
    T.StructField("actions", T.ArrayType(T.StructType(_strings(
        "action_id", "item", "item_type", "ts")))),
    T.StructField("err", T.StructType(_strings("error_code", "msg"))),
    T.StructField("start", T.StructType(_strings(
        "entry", "loading_time", "open_ad_id", "open_ad_ms", "open_ad_skip_ms"))),
    T.StructField("ts", T.StringType()),
])

#: One change message of the database log (row images stay open maps).
CHANGE_SCHEMA = T.StructType([
    T.StructField("data", T.ArrayType(T.MapType(T.StringType(), T.StringType()))),
    T.StructField("database", T.StringType()),
    T.StructField("es", T.StringType()),
    T.StructField("id", T.StringType()),
    T.StructField("isDdl", T.StringType()),
    T.StructField("pkNames", T.ArrayType(T.StringType())),
    T.StructField("sql", T.StringType()),
    T.StructField("table", T.StringType()),
    T.StructField("ts", T.StringType()),
    T.StructField("type", T.StringType()),
])

#: Row images kept with their JSON types, for re-serialising fact rows.
CHANGE_DATA_VARIANT = T.StructType([
    T.StructField("data", T.ArrayType(T.MapType(T.StringType(), T.VariantType())))])

OFFSET_SAVES_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("group_id", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("until_offset", T.LongType()),
    T.StructField("saved_at", T.TimestampType()),
])

DOCUMENT_SCHEMA = T.StructType([
    T.StructField("doc_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("douban_score", T.DoubleType()),
    T.StructField("actor_names", T.ArrayType(T.StringType())),
    T.StructField("written_at", T.TimestampType()),
])

#: One daily activity record: a device's first session entry of an event day.
ACTIVITY_SCHEMA = T.StructType(
    _strings("mid", "uid", "ar", "ch", "vc", "dt", "hr") + [T.StructField("ts", T.LongType())])

ACTIVITY_COLUMNS = [f.name for f in ACTIVITY_SCHEMA.fields]
