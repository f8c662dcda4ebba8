"""DuckDB SQL stating what the page-log reports and consumer-progress jobs return.

Tests run these over the same Parquet tables, registered as views under their
table names, and compare them with the Spark jobs.
"""

from shopflow.plans.activity_sql import PAGE_EVENTS_CTE
from shopflow.plans.changes_sql import CHANGES_CTE, DIMS_CTE

#: Distinct page-log events with the fields the reports read.
EVENTS_CTE = PAGE_EVENTS_CTE + r""",
evx AS (
  SELECT ev.*,
    CASE WHEN regexp_full_match(trim(value->'page'->>'during_time'), '[+-]?[0-9]+')
         THEN CAST(trim(value->'page'->>'during_time') AS BIGINT) END AS during_time,
    json_type(value->'err') = 'OBJECT' AS has_err,
    CASE WHEN regexp_full_match(trim(value->'err'->>'error_code'), '[+-]?[0-9]+')
         THEN CAST(trim(value->'err'->>'error_code') AS BIGINT) END AS error_code,
    json_type(value->'start') = 'OBJECT' AS has_start,
    CASE WHEN regexp_full_match(trim(value->'start'->>'loading_time'), '[+-]?[0-9]+')
         THEN CAST(trim(value->'start'->>'loading_time') AS BIGINT) END AS loading_time,
    value->'start'->>'open_ad_id' AS open_ad_id
  FROM ev
)
"""

DEVICES_PER_USER_SQL = "WITH " + EVENTS_CTE + """
SELECT uid, count(DISTINCT mid) AS devices, count(*) AS events, min(ts) AS first_ts,
       max(ts) AS last_ts
FROM evx WHERE uid IS NOT NULL GROUP BY uid
"""

TOP_DEVICES_SQL = "WITH " + EVENTS_CTE + """
SELECT CAST(row_number() OVER (ORDER BY events DESC, mid) AS INT) AS rank, * FROM (
  SELECT mid, count(*) AS events, count(DISTINCT uid) AS users
  FROM evx WHERE mid IS NOT NULL GROUP BY mid)
ORDER BY events DESC, mid LIMIT 10
"""

PAGE_TRANSITIONS_SQL = "WITH " + EVENTS_CTE + """
SELECT dt, last_page_id AS from_page, page_id AS to_page, count(*) AS moves,
       count(DISTINCT mid) AS devices
FROM evx WHERE has_page AND last_page_id IS NOT NULL AND last_page_id <> '' GROUP BY ALL
"""

TOP_PAGES_DAILY_SQL = "WITH " + EVENTS_CTE + """
SELECT dt, CAST(rank AS INT) AS rank, page_id, views FROM (
  SELECT dt, page_id, count(*) AS views,
         row_number() OVER (PARTITION BY dt ORDER BY count(*) DESC, page_id) AS rank
  FROM evx WHERE has_page AND page_id IS NOT NULL GROUP BY dt, page_id)
WHERE rank <= 5
"""

ERROR_RATE_BY_VERSION_SQL = "WITH " + EVENTS_CTE + """,
codes AS (
  SELECT dt, vc, error_code, count(*) AS n FROM evx
  WHERE has_err AND error_code IS NOT NULL GROUP BY ALL
),
top AS (SELECT dt, vc, arg_max(error_code, (n, -error_code)) AS top_code FROM codes GROUP BY ALL)
SELECT e.dt, e.vc, count(*) AS events, count(*) FILTER (WHERE has_err) AS errors,
       count(*) FILTER (WHERE has_err) / count(*) AS error_rate, any_value(t.top_code) AS top_code
FROM evx e LEFT JOIN top t ON e.dt = t.dt AND e.vc IS NOT DISTINCT FROM t.vc
GROUP BY e.dt, e.vc
"""

START_LOADING_STATS_SQL = "WITH " + EVENTS_CTE + """
SELECT os, vc, count(*) AS starts, avg(loading_time) AS avg_loading_ms,
       max(loading_time) AS max_loading_ms,
       count(*) FILTER (WHERE regexp_full_match(trim(open_ad_id), '[+-]?[0-9]+')
                        AND CAST(trim(open_ad_id) AS BIGINT) <> 0) AS ad_starts
FROM evx WHERE has_start GROUP BY ALL
"""

SEARCH_KEYWORDS_SQL = "WITH " + EVENTS_CTE + """,
s AS (
  SELECT dt, mid, lower(regexp_replace(item, '^\\s+|\\s+$', '', 'g')) AS keyword FROM evx
  WHERE has_page AND item_type = 'keyword' AND item IS NOT NULL
)
SELECT dt, keyword, count(*) AS searches, count(DISTINCT mid) AS devices
FROM s WHERE keyword <> '' GROUP BY ALL
"""

CART_ADDS_DAILY_SQL = "WITH " + EVENTS_CTE + """,
acts AS (
  SELECT mid, ts, unnest(CAST(value->'actions' AS JSON[])) AS a FROM evx
  WHERE json_type(value->'actions') = 'ARRAY'
),
adds AS (
  SELECT mid, a->>'item' AS item,
         coalesce(CASE WHEN regexp_full_match(trim(a->>'ts'), '[+-]?[0-9]+')
                       THEN CAST(trim(a->>'ts') AS BIGINT) END, ts) AS act_ts
  FROM acts WHERE a->>'action_id' = 'cart_add' AND a->>'item' IS NOT NULL
)
SELECT strftime(make_timestamp(act_ts * 1000), '%Y-%m-%d') AS dt, item, count(*) AS adds,
       count(DISTINCT mid) AS devices
FROM adds GROUP BY ALL
"""

LATE_PAGE_EVENTS_SQL = "WITH " + EVENTS_CTE + """,
l AS (SELECT dt, epoch_us("timestamp") // 1000 - ts AS lateness FROM evx)
SELECT dt, CASE WHEN lateness < 0 THEN 'early' WHEN lateness < 60000 THEN '<1m'
                WHEN lateness < 3600000 THEN '<1h' WHEN lateness < 86400000 THEN '<1d'
                ELSE '>=1d' END AS band,
       count(*) AS events, max(lateness) AS max_lateness_ms
FROM l GROUP BY ALL
"""

PAGE_FUNNEL_SQL = "WITH " + EVENTS_CTE + """,
v AS (SELECT dt, mid, page_id, ts FROM evx WHERE has_page AND mid IS NOT NULL),
s1 AS (SELECT dt, mid, min(ts) AS t FROM v WHERE page_id = 'home' GROUP BY ALL),
s2 AS (SELECT v.dt, v.mid, min(v.ts) AS t FROM v JOIN s1 USING (dt, mid)
       WHERE v.page_id = 'good_detail' AND v.ts >= s1.t GROUP BY ALL),
s3 AS (SELECT v.dt, v.mid, min(v.ts) AS t FROM v JOIN s2 USING (dt, mid)
       WHERE v.page_id = 'cart' AND v.ts >= s2.t GROUP BY ALL),
s4 AS (SELECT v.dt, v.mid, min(v.ts) AS t FROM v JOIN s3 USING (dt, mid)
       WHERE v.page_id = 'trade' AND v.ts >= s3.t GROUP BY ALL),
s5 AS (SELECT v.dt, v.mid, min(v.ts) AS t FROM v JOIN s4 USING (dt, mid)
       WHERE v.page_id = 'payment' AND v.ts >= s4.t GROUP BY ALL),
c AS (
  SELECT dt, 1 AS step, count(*) AS n FROM s1 GROUP BY dt UNION ALL
  SELECT dt, 2, count(*) FROM s2 GROUP BY dt UNION ALL
  SELECT dt, 3, count(*) FROM s3 GROUP BY dt UNION ALL
  SELECT dt, 4, count(*) FROM s4 GROUP BY dt UNION ALL
  SELECT dt, 5, count(*) FROM s5 GROUP BY dt
),
days AS (SELECT DISTINCT dt FROM evx WHERE has_page),
steps AS (SELECT * FROM (VALUES (1, 'home'), (2, 'good_detail'), (3, 'cart'), (4, 'trade'),
                                (5, 'payment')) t(step, page_id))
SELECT d.dt, CAST(s.step AS INT) AS step, s.page_id, coalesce(c.n, 0) AS devices
FROM days d, steps s LEFT JOIN c ON c.dt = d.dt AND c.step = s.step
"""

PAGE_SESSIONS_SQL = "WITH " + EVENTS_CTE + """,
v AS (
  SELECT DISTINCT ON (value) mid, ts, value, page_id, during_time, no_last_page AS is_start
  FROM evx WHERE has_page AND mid IS NOT NULL
),
o AS (
  SELECT *, sum(CASE WHEN is_start THEN 1 ELSE 0 END)
              OVER (PARTITION BY mid ORDER BY ts, value ROWS UNBOUNDED PRECEDING) AS sess
  FROM v
)
SELECT mid, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS pages,
       arg_min(page_id, (ts, value)) AS entry_page, sum(coalesce(during_time, 0)) AS dwell_ms
FROM o GROUP BY mid, sess
"""

FIELD_CENSUS_SQL = "WITH " + EVENTS_CTE + """,
f AS (
  SELECT dt, unnest(json_keys(value)) AS field, value FROM evx
),
c AS (
  SELECT dt, unnest(json_keys(value->'common')) AS k, value FROM evx
  WHERE json_type(value->'common') = 'OBJECT'
)
SELECT dt, field, count(*) AS events,
       count(*) FILTER (WHERE json_type(json_extract(value, '$."' || field || '"')) = 'NULL')
         AS nulls
FROM f GROUP BY ALL
UNION ALL
SELECT dt, 'common.' || k AS field, count(*) AS events,
       count(*) FILTER (WHERE json_type(json_extract(value, '$.common."' || k || '"')) = 'NULL')
         AS nulls
FROM c GROUP BY ALL
"""

OFFSET_LEDGER_SQL = """
SELECT 'ODS_BASE_LOG' AS "topic", 'dau_app_group' AS group_id, "partition",
       max("offset") + 1 AS until_offset
FROM page_log GROUP BY "partition"
"""

POSITIONS_CTE = """
pos AS (
  SELECT "topic", group_id, "partition",
         arg_max(until_offset, (saved_at, until_offset)) AS until_offset,
         max(saved_at) AS saved_at
  FROM offset_saves GROUP BY ALL
)
"""

READ_OFFSETS_SQL = "WITH " + POSITIONS_CTE + """
SELECT * FROM pos
"""

RESUME_PAGE_LOG_SQL = "WITH " + POSITIONS_CTE + """
SELECT DISTINCT r."key", r.value, r."topic", r."partition", r."offset", r."timestamp"
FROM page_log r LEFT JOIN pos p ON p.group_id = 'dau_app_group' AND p."topic" = r."topic"
  AND p."partition" = r."partition"
WHERE r."offset" >= coalesce(p.until_offset, 0)
"""

#: Rows of the fact tables in the change records that the default group hasn't processed.
RESUME_CHANGES_SQL = "WITH " + CHANGES_CTE + "," + POSITIONS_CTE + """
SELECT 'DWD' || upper(tbl) || '_' || CASE typ WHEN 'INSERT' THEN 'I' WHEN 'UPDATE' THEN 'U' WHEN 'DELETE' THEN 'D'
       ELSE 'null' END AS topic, el."partition", el."offset", CAST(row_pos AS INT) AS row_pos,
       map_from_entries([(k, elem->>k) FOR k IN json_keys(elem) IF (elem->>k) IS NOT NULL]) AS "row"
FROM el LEFT JOIN pos ON pos.group_id = 'base_db_canal_group' AND pos."topic" = el."topic" AND pos."partition" = el."partition"
WHERE tbl IN ('order_info', 'order_detail') AND typ IS NOT NULL AND el."offset" >= coalesce(until_offset, 0)
"""

CONSUMER_LAG_SQL = "WITH " + POSITIONS_CTE + """,
ends AS (
  SELECT "topic", "partition", max("offset") + 1 AS end_offset FROM (
    SELECT "topic", "partition", "offset" FROM page_log
    UNION ALL SELECT "topic", "partition", "offset" FROM db_changes) GROUP BY ALL
),
groups AS (SELECT DISTINCT "topic", group_id FROM offset_saves)
SELECT g."topic", g.group_id, e."partition", e.end_offset,
       coalesce(p.until_offset, 0) AS position, e.end_offset - coalesce(p.until_offset, 0) AS lag,
       p.saved_at AS last_saved_at
FROM groups g JOIN ends e USING ("topic")
LEFT JOIN pos p ON p."topic" = g."topic" AND p.group_id = g.group_id
  AND p."partition" = e."partition"
"""

MESSAGE_RETRIES_SQL = """
WITH r AS (
  SELECT DISTINCT "topic", "partition", "offset", value FROM (
    SELECT "topic", "partition", "offset", value FROM page_log
    UNION ALL SELECT "topic", "partition", "offset", value FROM db_changes)
)
SELECT a."topic", a."partition", a."offset", a."offset" - 1 AS prev_offset
FROM r a JOIN r b ON a."topic" = b."topic" AND a."partition" = b."partition"
  AND b."offset" = a."offset" - 1 AND a.value = b.value
WHERE a.value IS NOT NULL AND a.value <> ''
"""

PAGE_VIEWS_HOURLY_SQL = "WITH " + EVENTS_CTE + """
SELECT date_trunc('hour', make_timestamp(ts * 1000)) AS window_start, page_id,
       count(*) AS views, count(DISTINCT mid) AS devices
FROM evx WHERE has_page GROUP BY ALL
"""

#: Page-log events and change-log messages in one statement (the page log's
#: record step is renamed so the two do not clash).
PAGE_AND_CHANGES_CTE = (PAGE_EVENTS_CTE.replace("rec AS (", "page_rec AS (")
                        .replace("FROM rec", "FROM page_rec") + "," + CHANGES_CTE)

ACTIVE_BUYERS_DAILY_SQL = "WITH " + PAGE_AND_CHANGES_CTE + """,
act AS (SELECT DISTINCT dt, uid AS u FROM ev WHERE uid IS NOT NULL),
pay AS (
  SELECT DISTINCT strftime(make_timestamp(es * 1000), '%Y-%m-%d') AS dt, elem->>'user_id' AS u
  FROM el WHERE tbl = 'order_info' AND typ = 'UPDATE' AND elem->>'order_status' = '1002'
    AND elem->>'user_id' IS NOT NULL AND es IS NOT NULL
),
both_sides AS (
  SELECT coalesce(a.dt, p.dt) AS dt, a.u IS NOT NULL AS is_act, p.u IS NOT NULL AS is_pay
  FROM act a FULL JOIN pay p ON a.dt = p.dt AND a.u = p.u
)
SELECT dt, count(*) FILTER (WHERE is_act) AS active_users,
       count(*) FILTER (WHERE is_pay) AS paying_users,
       count(*) FILTER (WHERE is_act AND is_pay) AS paying_active
FROM both_sides GROUP BY dt
"""

DAU_BY_PROVINCE_SQL = "WITH " + PAGE_AND_CHANGES_CTE + DIMS_CTE + """
SELECT a.dt, a.ar, d.cells['name'] AS province_name, count(*) AS devices
FROM activity a LEFT JOIN dims d ON d.dim_table = 'DIM_BASE_PROVINCE'
  AND d.rowkey = reverse(lpad(a.ar, CAST(greatest(10, length(a.ar)) AS INT), '0'))
GROUP BY a.dt, a.ar, d.cells['name']
"""

RESUME_DAILY_ACTIVE_DEVICES_SQL = "WITH " + PAGE_EVENTS_CTE + "," + POSITIONS_CTE + """,
g AS (SELECT "topic", "partition", until_offset FROM pos WHERE group_id = 'dau_app_group'),
se AS (
  SELECT n.*, n."offset" >= coalesce(g.until_offset, 0) AS unread
  FROM entries n LEFT JOIN g ON g."topic" = n."topic" AND g."partition" = n."partition"
),
l AS (
  SELECT * FROM se n WHERE unread
    AND NOT EXISTS (SELECT 1 FROM se e WHERE NOT e.unread AND e.dt = n.dt AND e.mid = n.mid)
)
SELECT mid, uid, ar, ch, vc, dt, hr, ts FROM (
  SELECT *, row_number() OVER (PARTITION BY dt, mid ORDER BY ts, "partition", "offset") AS rn
  FROM l) WHERE rn = 1
"""

READ_TOPIC_SQL = """
SELECT any_value("key") AS "key", any_value(value) AS value, any_value("topic") AS "topic",
       "partition", "offset", any_value("timestamp") AS "timestamp",
       CAST(count(*) AS INT) AS copies
FROM page_log GROUP BY "partition", "offset"
"""
