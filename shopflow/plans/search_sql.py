"""DuckDB SQL stating what the search-index jobs return, for tests.

Tokens are matched with the same rule as the jobs: lower-cased maximal runs of
letters and digits other than Han characters, and single Han characters.
"""

#: Current documents: the latest write of each id.
CURRENT_CTE = """
cur AS (
  SELECT doc_id, name, douban_score, actor_names, written_at FROM (
    SELECT *, row_number() OVER (PARTITION BY doc_id ORDER BY written_at DESC) AS rn
    FROM movie_docs)
  WHERE rn = 1
)
"""

READ_DOCUMENTS_SQL = "WITH " + CURRENT_CTE + "SELECT * FROM cur"

UPSERT_DOCUMENTS_SQL = "WITH " + CURRENT_CTE + """
SELECT cur.*, CASE WHEN first_at >= TIMESTAMPTZ '2025-06-15 00:00:00+00' THEN 'created'
                   WHEN last_at >= TIMESTAMPTZ '2025-06-15 00:00:00+00' THEN 'updated' ELSE 'kept' END AS result
FROM cur JOIN (SELECT doc_id, min(written_at) AS first_at, max(written_at) AS last_at FROM movie_docs GROUP BY doc_id)
USING (doc_id)
"""

#: Query tokens of the default query 'operation red sea'.
MATCH_CTE = CURRENT_CTE + """,
toks AS (
  SELECT doc_id, name, douban_score,
         list_distinct(regexp_extract_all(
           regexp_replace(lower(name), '(\\p{Han})', ' \\1 ', 'g'), '[\\p{L}\\p{N}]+')) AS t
  FROM cur WHERE name IS NOT NULL
),
m AS (
  SELECT doc_id, name, douban_score,
         CAST(len(list_intersect(t, ['operation', 'red', 'sea'])) AS INT) AS matched
  FROM toks
)
"""

MATCH_TEXT_SQL = "WITH " + MATCH_CTE + "SELECT * FROM m WHERE matched > 0"

PAGE_HITS_SQL = "WITH " + CURRENT_CTE + """
SELECT doc_id, name, douban_score, CAST(rank AS INT) AS rank FROM (
  SELECT *, row_number() OVER (ORDER BY douban_score DESC NULLS LAST, doc_id) AS rank FROM cur)
WHERE rank BETWEEN 1 AND 2
"""

DOCUMENT_HISTORY_SQL = """
SELECT doc_id, count(*) AS writes, min(written_at) AS first_written,
       max(written_at) AS last_written,
       count(*) FILTER (WHERE prev_exists AND name IS DISTINCT FROM prev) AS name_changes
FROM (
  SELECT doc_id, name, written_at,
         lag(name) OVER (PARTITION BY doc_id ORDER BY written_at) AS prev,
         row_number() OVER (PARTITION BY doc_id ORDER BY written_at) > 1 AS prev_exists
  FROM movie_docs)
GROUP BY doc_id
"""

READ_SQL_AS_JSON_SQL = """
SELECT id, to_json(b)::VARCHAR AS json FROM base_province b
"""
