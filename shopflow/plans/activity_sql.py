"""DuckDB SQL stating what the page-log and change-log jobs return.

Tests run these over the same Parquet tables, registered as views under their
table names, and compare them with the Spark jobs. They are specifications, not
an execution path: the jobs never call them.
"""

#: Distinct page-log records that are JSON objects with a whole-number ``ts``.
PAGE_EVENTS_CTE = r"""
rec AS (SELECT DISTINCT "topic", "partition", "offset", "timestamp", value FROM page_log),
obj AS (
  SELECT *, json_extract_string(value, '$.ts') AS ts_text FROM rec
  WHERE value IS NOT NULL AND json_valid(value) AND json_type(value) = 'OBJECT'
),
ev AS (
  SELECT "topic", "partition", "offset", "timestamp", value,
         CAST(trim(ts_text) AS BIGINT) AS ts,
         value->'common'->>'mid' AS mid, value->'common'->>'uid' AS uid,
         value->'common'->>'ar' AS ar, value->'common'->>'ch' AS ch,
         value->'common'->>'vc' AS vc, value->'common'->>'is_new' AS is_new,
         value->'common'->>'os' AS os,
         json_type(value->'page') = 'OBJECT' AS has_page,
         value->'page'->>'page_id' AS page_id,
         value->'page'->>'last_page_id' AS last_page_id,
         value->'page'->>'item' AS item, value->'page'->>'item_type' AS item_type,
         coalesce(json_type(value->'page'->'last_page_id'), 'NULL') = 'NULL' AS no_last_page,
         strftime(make_timestamp(CAST(trim(ts_text) AS BIGINT) * 1000), '%Y-%m-%d') AS dt,
         strftime(make_timestamp(CAST(trim(ts_text) AS BIGINT) * 1000), '%H') AS hr
  FROM obj WHERE regexp_full_match(trim(ts_text), '[+-]?[0-9]+')
),
entries AS (SELECT * FROM ev WHERE has_page AND no_last_page AND mid IS NOT NULL),
activity AS (
  SELECT mid, uid, ar, ch, vc, dt, hr, ts, is_new FROM (
    SELECT *, row_number() OVER (PARTITION BY dt, mid ORDER BY ts, "partition", "offset") AS rn
    FROM entries) WHERE rn = 1
)
"""

DAILY_ACTIVE_DEVICES_SQL = "WITH " + PAGE_EVENTS_CTE + """
SELECT mid, uid, ar, ch, vc, dt, hr, ts FROM activity
"""

def _whole_number(path: str) -> str:
    """A JSON field that is a whole number, bare or quoted, as BIGINT; else NULL."""
    text = f"trim(value->{path})"
    return (f"CASE WHEN regexp_full_match({text}, '[+-]?[0-9]+') "
            f"THEN TRY_CAST({text} AS BIGINT) END")


DECODE_PAGE_LOG_SQL = "WITH " + PAGE_EVENTS_CTE + f"""
SELECT DISTINCT "partition", "offset", mid, uid, ar, ch, vc, is_new, page_id, last_page_id,
       item, item_type,
       {_whole_number("'page'->>'during_time'")} AS during_time,
       {_whole_number("'err'->>'error_code'")} AS error_code,
       {_whole_number("'start'->>'loading_time'")} AS loading_time,
       coalesce(has_page, false) AS has_page,
       coalesce(json_type(value->'start') = 'OBJECT', false) AS has_start,
       ts, make_timestamp(ts * 1000) AS event_time
FROM ev
"""

ENTRY_COUNTS_SQL = "WITH " + PAGE_EVENTS_CTE + """
SELECT dt, hr, count(*) AS entries, count(DISTINCT mid) AS devices FROM entries GROUP BY dt, hr
"""

SESSION_ENTRIES_SQL = "WITH " + PAGE_EVENTS_CTE + """
SELECT "partition", "offset", mid, uid, ar, ch, vc, dt, hr, ts FROM entries
"""

DAU_DAILY_TOTALS_SQL = "WITH " + PAGE_EVENTS_CTE + """
SELECT dt, count(DISTINCT mid) AS dau, count(*) AS entries FROM entries GROUP BY dt
"""

DAU_HOURLY_SQL = "WITH " + PAGE_EVENTS_CTE + """
SELECT dt, hr, new_devices,
       sum(new_devices) OVER (PARTITION BY dt ORDER BY hr) AS cumulative
FROM (SELECT dt, hr, count(*) AS new_devices FROM activity GROUP BY dt, hr)
"""

DAU_BY_CHANNEL_VERSION_SQL = "WITH " + PAGE_EVENTS_CTE + """
SELECT dt, ch, vc, count(*) AS devices FROM activity GROUP BY dt, ch, vc
"""

NEW_DEVICES_DAILY_SQL = "WITH " + PAGE_EVENTS_CTE + """,
firsts AS (SELECT mid, min(dt) AS first_dt FROM activity GROUP BY mid)
SELECT a.dt,
       count(*) FILTER (WHERE a.dt = f.first_dt) AS new_devices,
       count(*) FILTER (WHERE a.is_new = '1') AS claimed_new,
       count(*) FILTER (WHERE a.is_new = '1' AND f.first_dt < a.dt) AS false_new
FROM activity a JOIN firsts f USING (mid) GROUP BY a.dt
"""

DEVICE_RETENTION_SQL = "WITH " + PAGE_EVENTS_CTE + """,
firsts AS (SELECT mid, min(dt) AS first_dt FROM activity GROUP BY mid),
targets AS (SELECT mid, first_dt, n AS day_n,
                   strftime(CAST(first_dt AS DATE) + n, '%Y-%m-%d') AS target_dt
            FROM firsts, (VALUES (1), (7)) t(n))
SELECT first_dt AS cohort_dt, CAST(day_n AS INT) AS day_n, count(*) AS cohort_size,
       count(a.mid) AS retained, count(a.mid) / count(*) AS rate
FROM targets t LEFT JOIN activity a ON a.mid = t.mid AND a.dt = t.target_dt
GROUP BY first_dt, day_n
"""

DEVICE_ACTIVITY_PROFILE_SQL = "WITH " + PAGE_EVENTS_CTE + """
SELECT mid, count(*) AS active_days, min(dt) AS first_dt, max(dt) AS last_dt,
       count(uid) AS logged_in_days
FROM activity GROUP BY mid
"""

PAGE_LOG_REJECTS_SQL = r"""
WITH rec AS (SELECT DISTINCT "topic", "partition", "offset", value FROM page_log),
chk AS (
  SELECT *, CASE WHEN value IS NOT NULL AND json_valid(value)
                 THEN json_type(value) = 'OBJECT' ELSE false END AS ok
  FROM rec
),
parsed AS (
  SELECT *,
    regexp_full_match(trim(json_extract_string(value, '$.ts')), '[+-]?[0-9]+') AS ts_ok,
    json_type(value->'page') = 'OBJECT'
      AND coalesce(json_type(value->'page'->'last_page_id'), 'NULL') = 'NULL' AS entry,
    value->'common'->>'mid' AS mid
  FROM chk WHERE ok
)
SELECT "topic", "partition", "offset", value, 'bad_json' AS reason FROM chk WHERE NOT ok
UNION ALL
SELECT "topic", "partition", "offset", value,
  CASE WHEN ts_ok IS NOT TRUE THEN 'no_ts' ELSE 'no_mid' END AS reason
FROM parsed
WHERE ts_ok IS NOT TRUE OR (entry AND mid IS NULL)
"""

#: Records that arrived before this time are the earlier ones (the job's default cutoff).
UNSEEN_CUTOFF = "2025-06-15 00:00:00"

UNSEEN_DEVICES_SQL = "WITH " + PAGE_EVENTS_CTE + """,
e AS (SELECT dt, mid FROM entries WHERE "timestamp" < TIMESTAMP '""" + UNSEEN_CUTOFF + """'),
l AS (
  SELECT * FROM entries n WHERE "timestamp" >= TIMESTAMP '""" + UNSEEN_CUTOFF + """'
    AND NOT EXISTS (SELECT 1 FROM e WHERE e.dt = n.dt AND e.mid = n.mid)
)
SELECT mid, uid, ar, ch, vc, dt, hr, ts FROM (
  SELECT *, row_number() OVER (PARTITION BY dt, mid ORDER BY ts, "partition", "offset") AS rn
  FROM l) WHERE rn = 1
"""
