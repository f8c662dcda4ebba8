"""DuckDB SQL stating what the reports on buyers and products return, for tests."""

from shopflow.plans.activity_sql import PAGE_EVENTS_CTE
from shopflow.plans.changes_sql import CHANGES_CTE, ORDER_CHANGES_CTE

_PAGE_LOG = PAGE_EVENTS_CTE.replace("\nrec AS", "\npage_rec AS").replace("FROM rec\n", "FROM page_rec\n")

ORDER_ATTRIBUTION_SQL = "WITH " + CHANGES_CTE + "," + _PAGE_LOG + """,
placed AS (
  SELECT order_id, first[1] AS user_id, first[2] AS ordered_es FROM (
    SELECT elem->>'id' AS order_id, arg_min((elem->>'user_id', es), (es, "partition", "offset", row_pos)) AS first
    FROM el WHERE tbl = 'order_info' AND typ = 'INSERT' AND es IS NOT NULL AND elem->>'id' IS NOT NULL
    GROUP BY ALL)
),
found AS (
  SELECT order_id, arg_max((ev.ch, ev.mid, ev.ts), (ev.ts, ev."partition", ev."offset")) AS touch
  FROM placed JOIN ev ON ev.uid = placed.user_id AND ev.ts <= placed.ordered_es WHERE ev.ch IS NOT NULL
  GROUP BY order_id
)
SELECT order_id, user_id, ordered_es, touch[1] AS ch, touch[2] AS mid, touch[3] AS touch_ts
FROM placed LEFT JOIN found USING (order_id)
"""

CUSTOMER_SEGMENTS_SQL = "WITH " + ORDER_CHANGES_CTE + """,
buyers AS (
  SELECT user_id, max(create_time) AS last_order, count(*) AS orders, coalesce(sum(total_amount), 0) AS spent
  FROM orders WHERE order_status IN ('1002', '1004') AND user_id IS NOT NULL GROUP BY user_id
)
SELECT *, CAST(1 + 5 * (rank() OVER (ORDER BY last_order NULLS FIRST) - 1) // count(*) OVER () AS INT) AS recency,
       CAST(1 + 5 * (rank() OVER (ORDER BY orders) - 1) // count(*) OVER () AS INT) AS frequency,
       CAST(1 + 5 * (rank() OVER (ORDER BY spent) - 1) // count(*) OVER () AS INT) AS monetary
FROM buyers
"""

SIMILAR_PRODUCTS_SQL = "WITH " + PAGE_EVENTS_CTE + """,
views AS (SELECT DISTINCT item, uid FROM ev WHERE item_type = 'sku_id' AND item IS NOT NULL AND uid IS NOT NULL),
sizes AS (SELECT item, count(*) AS users FROM views GROUP BY item),
pairs AS (
  SELECT a.item, b.item AS similar_item, count(*) AS both_n
  FROM views a JOIN views b ON a.uid = b.uid AND a.item <> b.item GROUP BY ALL
),
scored AS (
  SELECT pairs.item, similar_item, both_n, both_n / (a.users + b.users - both_n) AS similarity
  FROM pairs JOIN sizes a ON a.item = pairs.item JOIN sizes b ON b.item = similar_item
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY item ORDER BY similarity DESC, similar_item) AS rank FROM scored)
SELECT item, CAST(rank AS INT) AS rank, similar_item, both_n AS "both", similarity FROM ranked WHERE rank <= 10
"""

PAYMENT_RECONCILE_SQL = "WITH " + ORDER_CHANGES_CTE + """,
payment_last AS (
  SELECT elem->>'id' AS id, arg_max((typ, elem), ("partition", "offset", row_pos)) AS last
  FROM el WHERE tbl = 'payment_info' AND typ IN ('INSERT', 'UPDATE', 'DELETE') AND elem->>'id' IS NOT NULL GROUP BY ALL
),
sums AS (
  SELECT last[2]->>'order_id' AS order_id, count(*) AS payments,
         sum(TRY_CAST(trim(last[2]->>'total_amount') AS DECIMAL(16,2))) AS paid_amount
  FROM payment_last WHERE last[1] <> 'DELETE' GROUP BY ALL
),
paid AS (SELECT order_id, total_amount AS order_amount, true AS ordered FROM orders WHERE order_status IN ('1002', '1004'))
SELECT order_id, order_amount, coalesce(payments, 0) AS payments, paid_amount,
       CASE WHEN payments IS NULL THEN 'no_payment' WHEN ordered IS NULL THEN 'no_order'
            WHEN order_amount = paid_amount THEN 'same' ELSE 'differs' END AS status
FROM paid FULL JOIN sums USING (order_id)
"""

#: Orders that no change settled within half an hour.
UNPAID_ORDERS_SQL = "WITH " + CHANGES_CTE + """,
changes AS (
  SELECT elem->>'id' AS order_id, es, typ = 'DELETE' OR coalesce(elem->>'order_status' <> '1001', false) AS settles
  FROM el WHERE tbl = 'order_info' AND typ IN ('INSERT', 'UPDATE', 'DELETE') AND es IS NOT NULL AND elem->>'id' IS NOT NULL
),
times AS (
  SELECT order_id, min(es) AS created_es, min(es) + 1800000 AS due_es, min(es) FILTER (settles) AS settled_es
  FROM changes GROUP BY order_id
)
SELECT * FROM times WHERE due_es < (SELECT max(es) FROM changes) AND coalesce(settled_es > due_es, true)
"""
