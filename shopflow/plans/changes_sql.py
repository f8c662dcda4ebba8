"""DuckDB SQL stating what the change-data jobs return.

Tests run these over the same Parquet tables, registered as views under their
table names, and compare them with the Spark jobs.
"""

#: Distinct change records, their envelope fields, and their data elements.
CHANGES_CTE = r"""
rec AS (SELECT DISTINCT "topic", "partition", "offset", "timestamp", value FROM db_changes),
msg AS (
  SELECT *, CASE WHEN value IS NOT NULL AND json_valid(value)
                 THEN json_type(value) = 'OBJECT' ELSE false END AS is_object
  FROM rec
),
m AS (
  SELECT "topic", "partition", "offset", "timestamp", value,
         value->>'table' AS tbl, value->>'type' AS typ,
         json_extract_string(value, '$.pkNames[0]') AS pk,
         CASE WHEN json_type(value->'data') = 'ARRAY' THEN value->'data' END AS data,
         CASE WHEN regexp_full_match(trim(value->>'es'), '[+-]?[0-9]+')
              THEN CAST(trim(value->>'es') AS BIGINT) END AS es,
         value->>'isDdl' AS is_ddl, value->>'sql' AS sql_text
  FROM msg WHERE is_object
),
el AS (
  SELECT * EXCLUDE (data), json_extract(data, '$[' || row_pos || ']') AS elem FROM (
    SELECT *, unnest(range(CAST(json_array_length(data) AS BIGINT))) AS row_pos FROM m WHERE data IS NOT NULL)
),
keyless AS (
  SELECT DISTINCT "partition", "offset" FROM el
  WHERE pk IS NULL OR json_extract_string(elem, '$."' || pk || '"') IS NULL
),
reasons AS (
  SELECT "topic", "partition", "offset", value, 'bad_json' AS reason FROM msg WHERE NOT is_object
  UNION ALL
  SELECT "topic", "partition", "offset", value,
    CASE WHEN data IS NULL THEN 'no_data'
         WHEN tbl IN ('user_info', 'base_province')
              AND (pk IS NULL OR ("partition", "offset") IN (SELECT * FROM keyless))
           THEN 'no_key'
         WHEN tbl IN ('order_info', 'order_detail') AND typ IS NULL THEN 'no_type' END
  FROM m WHERE tbl IN ('user_info', 'base_province', 'order_info', 'order_detail')
),
rejected AS (SELECT * FROM reasons WHERE reason IS NOT NULL),
dim_el AS (
  SELECT el.*, 'DIM_' || upper(tbl) AS dim_table,
         reverse(lpad(json_extract_string(elem, '$."' || pk || '"'),
                      CAST(greatest(10, length(json_extract_string(elem, '$."' || pk || '"'))) AS INT), '0'))
           AS rowkey
  FROM el WHERE tbl IN ('user_info', 'base_province')
    AND ("partition", "offset") NOT IN (SELECT "partition", "offset" FROM rejected)
),
cells AS (
  SELECT dim_table, rowkey, "partition", "offset", row_pos, typ, es, col,
         json_extract_string(elem, '$."' || col || '"') AS val
  FROM (SELECT *, unnest(json_keys(elem)) AS col FROM dim_el)
),
written AS (SELECT * FROM cells WHERE val IS NOT NULL AND val <> '')
"""

CHANGE_REJECTS_SQL = "WITH " + CHANGES_CTE + """
SELECT "topic", "partition", "offset", value, reason FROM rejected
"""

DIMENSION_CELLS_SQL = "WITH " + CHANGES_CTE + """
SELECT dim_table, rowkey, col AS "column", val AS value, "partition", "offset",
       CAST(row_pos AS INT) AS row_pos
FROM written
"""

DIMENSION_SNAPSHOT_SQL = "WITH " + CHANGES_CTE + """,
last AS (
  SELECT dim_table, rowkey, col,
         arg_max((val, "partition", "offset", row_pos), ("partition", "offset", row_pos)) AS w
  FROM written GROUP BY dim_table, rowkey, col
)
SELECT dim_table, rowkey, col AS "column", w[1] AS value, w[2] AS "partition",
       w[3] AS "offset", CAST(w[4] AS INT) AS row_pos
FROM last
"""

SYNC_DIMENSIONS_SQL = "WITH " + CHANGES_CTE + """,
last AS (
  SELECT dim_table, rowkey, col, arg_max(val, ("partition", "offset", row_pos)) AS val
  FROM written GROUP BY dim_table, rowkey, col
)
SELECT dim_table, rowkey, map_from_entries(list((col, val))) AS cells
FROM last GROUP BY dim_table, rowkey
"""

SYNC_DIMENSIONS_WITH_DELETES_SQL = "WITH " + CHANGES_CTE + """,
dels AS (
  SELECT dim_table, rowkey, max(("partition", "offset", row_pos)) AS del_seq
  FROM dim_el WHERE typ = 'DELETE' GROUP BY dim_table, rowkey
),
live AS (
  SELECT w.* FROM written w LEFT JOIN dels d USING (dim_table, rowkey)
  WHERE (w.typ IS DISTINCT FROM 'DELETE')
    AND (d.del_seq IS NULL OR (w."partition", w."offset", w.row_pos) > d.del_seq)
),
last AS (
  SELECT dim_table, rowkey, col, arg_max(val, ("partition", "offset", row_pos)) AS val
  FROM live GROUP BY dim_table, rowkey, col
)
SELECT dim_table, rowkey, map_from_entries(list((col, val))) AS cells
FROM last GROUP BY dim_table, rowkey
"""

DIMENSION_AS_OF_SQL = "WITH " + CHANGES_CTE + """,
last AS (
  SELECT dim_table, rowkey, col, arg_max(val, ("partition", "offset", row_pos)) AS val
  FROM written WHERE es <= 1749945600000 GROUP BY dim_table, rowkey, col
)
SELECT dim_table, rowkey, map_from_entries(list((col, val))) AS cells
FROM last GROUP BY dim_table, rowkey
"""

DIMENSION_HISTORY_SQL = "WITH " + CHANGES_CTE + """,
versions AS (
  SELECT dim_table, rowkey, "partition", "offset", row_pos, any_value(es) AS es
  FROM written GROUP BY ALL
),
numbered AS (
  SELECT *, CAST(row_number() OVER w AS INT) AS version, lead(es) OVER w AS valid_to
  FROM versions
  WINDOW w AS (PARTITION BY dim_table, rowkey ORDER BY "partition", "offset", row_pos)
),
state AS (
  SELECT n.dim_table, n.rowkey, n.version, w.col,
         arg_max(w.val, (w."partition", w."offset", w.row_pos)) AS val
  FROM numbered n JOIN written w
    ON w.dim_table = n.dim_table AND w.rowkey = n.rowkey
   AND (w."partition", w."offset", w.row_pos) <= (n."partition", n."offset", n.row_pos)
  GROUP BY ALL
)
SELECT n.dim_table, n.rowkey, n.version, n.es AS valid_from, n.valid_to,
       map_from_entries(list((s.col, s.val))) AS cells
FROM numbered n JOIN state s USING (dim_table, rowkey, version)
GROUP BY n.dim_table, n.rowkey, n.version, n.es, n.valid_to
"""

FACT_ROWS_CTE = CHANGES_CTE + r""",
facts AS (
  SELECT el.*, 'DWD' || upper(tbl) || '_' ||
         coalesce(CASE typ WHEN 'INSERT' THEN 'I' WHEN 'UPDATE' THEN 'U'
                           WHEN 'DELETE' THEN 'D' END, 'null') AS topic_out
  FROM el WHERE tbl IN ('order_info', 'order_detail') AND typ IS NOT NULL
)
"""

FACT_TOPIC_COUNTS_SQL = "WITH " + FACT_ROWS_CTE + """
SELECT topic_out AS topic, strftime(make_timestamp(es * 1000), '%Y-%m-%d') AS dt,
       count(*) AS "rows", count(DISTINCT ("partition", "offset")) AS messages
FROM facts GROUP BY ALL
"""

#: Routed fact rows with their message key and per-key change order. ``value``
#: is the data element as sent, null fields included: a message value is compared
#: as parsed JSON without its null fields, so this is not a byte-exact statement.
ROUTE_FACTS_KEYED_SQL = "WITH " + FACT_ROWS_CTE + """
SELECT topic_out AS topic, json_extract_string(elem, '$."' || pk || '"') AS key,
       CAST(elem AS VARCHAR) AS value, "partition", "offset", CAST(row_pos AS INT) AS row_pos,
       row_number() OVER (PARTITION BY topic_out, json_extract_string(elem, '$."' || pk || '"')
                          ORDER BY "partition", "offset", row_pos) AS seq
FROM facts
"""

SCHEMA_CHANGES_SQL = "WITH " + CHANGES_CTE + """
SELECT "partition", "offset", tbl AS "table", typ AS "type", sql_text AS sql, es
FROM m WHERE lower(is_ddl) = 'true'
"""

ORDER_CHANGES_CTE = CHANGES_CTE + r""",
order_last AS (
  SELECT elem->>'id' AS id, tbl,
         arg_max((typ, elem), ("partition", "offset", row_pos)) AS last
  FROM el WHERE tbl IN ('order_info', 'order_detail') AND typ IN ('INSERT', 'UPDATE', 'DELETE')
    AND elem->>'id' IS NOT NULL
  GROUP BY ALL
),
cur AS (SELECT id, tbl, last[2] AS elem FROM order_last WHERE last[1] <> 'DELETE'),
orders AS (
  SELECT id AS order_id, elem->>'user_id' AS user_id, elem->>'province_id' AS province_id,
         elem->>'order_status' AS order_status,
         TRY_CAST(trim(elem->>'total_amount') AS DECIMAL(16,2)) AS total_amount,
         elem->>'create_time' AS create_time, elem->>'operate_time' AS operate_time
  FROM cur WHERE tbl = 'order_info'
)
"""

CURRENT_ORDERS_SQL = "WITH " + ORDER_CHANGES_CTE + """
SELECT * FROM orders
"""

CURRENT_ORDER_LINES_SQL = "WITH " + ORDER_CHANGES_CTE + """
SELECT id AS line_id, elem->>'order_id' AS order_id, elem->>'sku_id' AS sku_id,
       elem->>'sku_name' AS sku_name,
       CASE WHEN regexp_full_match(trim(elem->>'sku_num'), '[+-]?[0-9]+')
            THEN CAST(trim(elem->>'sku_num') AS BIGINT) END AS sku_num,
       TRY_CAST(trim(elem->>'order_price') AS DECIMAL(10,2)) AS order_price,
       TRY_CAST(trim(elem->>'split_total_amount') AS DECIMAL(16,2)) AS split_total_amount,
       elem->>'create_time' AS create_time
FROM cur WHERE tbl = 'order_detail'
"""

GMV_BY_PROVINCE_DAY_SQL = "WITH " + ORDER_CHANGES_CTE + """
SELECT substring(create_time, 1, 10) AS dt, province_id, count(*) AS orders,
       CAST(coalesce(sum(total_amount), 0) AS DECIMAL(20,2)) AS gmv
FROM orders WHERE order_status IN ('1002', '1004') GROUP BY ALL
"""

ORDER_STATUS_DURATIONS_SQL = "WITH " + CHANGES_CTE + """
SELECT elem->>'id' AS order_id, min(es) AS created_es,
       min(es) FILTER (WHERE elem->>'order_status' = '1002') AS paid_es,
       min(es) FILTER (WHERE elem->>'order_status' = '1004') AS finished_es,
       min(es) FILTER (WHERE elem->>'order_status' = '1003') AS cancelled_es,
       min(es) FILTER (WHERE elem->>'order_status' = '1002') - min(es) AS pay_ms
FROM el WHERE tbl = 'order_info' AND typ IN ('INSERT', 'UPDATE') AND elem->>'id' IS NOT NULL
GROUP BY 1
"""

DIMS_CTE = r""",
dim_last AS (
  SELECT dim_table, rowkey, col, arg_max(val, ("partition", "offset", row_pos)) AS val
  FROM written GROUP BY ALL
),
dims AS (SELECT dim_table, rowkey, map_from_entries(list((col, val))) AS cells
         FROM dim_last GROUP BY ALL)
"""

ORDER_WIDE_SQL = "WITH " + ORDER_CHANGES_CTE + DIMS_CTE + """
SELECT o.order_id, o.user_id, u.cells['user_level'] AS user_level,
       u.cells['gender'] AS gender, o.province_id, p.cells['name'] AS province_name,
       o.order_status, o.total_amount
FROM orders o
LEFT JOIN dims u ON u.dim_table = 'DIM_USER_INFO'
  AND u.rowkey = reverse(lpad(o.user_id, CAST(greatest(10, length(o.user_id)) AS INT), '0'))
LEFT JOIN dims p ON p.dim_table = 'DIM_BASE_PROVINCE'
  AND p.rowkey = reverse(lpad(o.province_id, CAST(greatest(10, length(o.province_id)) AS INT), '0'))
"""

ORPHAN_ORDERS_SQL = "WITH " + ORDER_CHANGES_CTE + DIMS_CTE + """
SELECT o.order_id, o.user_id FROM orders o
WHERE o.user_id IS NULL OR NOT EXISTS (
  SELECT 1 FROM dims u WHERE u.dim_table = 'DIM_USER_INFO'
    AND u.rowkey = reverse(lpad(o.user_id, CAST(greatest(10, length(o.user_id)) AS INT), '0')))
"""

DECODE_CHANGES_SQL = "WITH " + CHANGES_CTE + """
SELECT "partition", "offset", CAST(row_pos AS INT) AS row_pos, tbl AS "table", typ AS "type",
       es, pk AS pk_name,
       CASE WHEN tbl IN ('user_info', 'base_province') THEN 'dim'
            WHEN tbl IN ('order_info', 'order_detail') THEN 'fact' ELSE 'other' END AS kind,
       map_from_entries(list_transform(json_keys(elem),
           lambda k: (k, json_extract_string(elem, '$."' || k || '"')))) AS "row"
FROM el
"""

ORDER_LINES_WIDE_SQL = "WITH " + ORDER_CHANGES_CTE + DIMS_CTE + """,
lines AS (
  SELECT id AS line_id, elem->>'order_id' AS order_id, elem->>'sku_id' AS sku_id,
         elem->>'sku_name' AS sku_name,
         CASE WHEN regexp_full_match(trim(elem->>'sku_num'), '[+-]?[0-9]+')
              THEN CAST(trim(elem->>'sku_num') AS BIGINT) END AS sku_num,
         TRY_CAST(trim(elem->>'order_price') AS DECIMAL(10,2)) AS order_price,
         TRY_CAST(trim(elem->>'split_total_amount') AS DECIMAL(16,2)) AS split_total_amount
  FROM cur WHERE tbl = 'order_detail'
),
wide AS (
  SELECT o.order_id, o.user_id, u.cells['user_level'] AS user_level,
         u.cells['gender'] AS gender, o.province_id, p.cells['name'] AS province_name,
         o.order_status
  FROM orders o
  LEFT JOIN dims u ON u.dim_table = 'DIM_USER_INFO'
    AND u.rowkey = reverse(lpad(o.user_id, CAST(greatest(10, length(o.user_id)) AS INT), '0'))
  LEFT JOIN dims p ON p.dim_table = 'DIM_BASE_PROVINCE'
    AND p.rowkey = reverse(lpad(o.province_id, CAST(greatest(10, length(o.province_id)) AS INT),
                                '0'))
)
SELECT l.*, w.order_status, w.user_id, w.user_level, w.gender, w.province_id, w.province_name
FROM lines l LEFT JOIN wide w ON w.order_id = l.order_id
"""

PROVINCE_RECONCILE_SQL = "WITH " + CHANGES_CTE + DIMS_CTE + """,
src AS (
  SELECT *, CAST(id AS VARCHAR) AS id_text,
         reverse(lpad(CAST(id AS VARCHAR), CAST(greatest(10, length(CAST(id AS VARCHAR))) AS INT),
                      '0')) AS src_key
  FROM base_province
),
dp AS (SELECT rowkey, cells FROM dims WHERE dim_table = 'DIM_BASE_PROVINCE'),
j AS (
  SELECT s.*, coalesce(s.src_key, d.rowkey) AS rk, d.cells
  FROM src s FULL JOIN dp d ON s.src_key = d.rowkey
),
k AS (
  SELECT *, list_sort(list_filter([
    CASE WHEN coalesce(cells['area_code'] = area_code, false) THEN NULL ELSE 'area_code' END,
    CASE WHEN coalesce(cells['id'] = id_text, false) THEN NULL ELSE 'id' END,
    CASE WHEN coalesce(cells['iso_3166_2'] = iso_3166_2, false) THEN NULL ELSE 'iso_3166_2' END,
    CASE WHEN coalesce(cells['iso_code'] = iso_code, false) THEN NULL ELSE 'iso_code' END,
    CASE WHEN coalesce(cells['name'] = name, false) THEN NULL ELSE 'name' END,
    CASE WHEN coalesce(cells['region_id'] = region_id, false) THEN NULL ELSE 'region_id' END
  ], lambda x: x IS NOT NULL)) AS diff
  FROM j
)
SELECT id, rk AS rowkey,
       CASE WHEN id IS NULL THEN 'extra' WHEN cells IS NULL THEN 'missing'
            WHEN len(diff) = 0 THEN 'same' ELSE 'differs' END AS status,
       CASE WHEN id IS NOT NULL AND cells IS NOT NULL THEN diff END AS columns
FROM k
"""
