"""The rating matrix and its correlations in DuckDB SQL."""

CELLS = """
SELECT user_id, title, avg(rating) AS value
FROM ratings JOIN users USING (user_id) JOIN movies USING (item_id)
WHERE rating IS NOT NULL AND title IS NOT NULL GROUP BY ALL
"""

USER_TITLE_VECTORS = f"""
WITH cells AS (SELECT *, (dense_rank() OVER (ORDER BY title) - 1)::INT AS position FROM ({CELLS}))
SELECT user_id, (SELECT count(DISTINCT title) FROM cells)::INT AS n_titles,
       coalesce(list(position ORDER BY position) FILTER (value <> 0), []) AS positions,
       coalesce(list(value ORDER BY position) FILTER (value <> 0), []) AS cell_values
FROM cells GROUP BY user_id
"""

TITLE_CORRELATION_MATRIX = f"""
WITH cells AS ({CELLS}), titles AS (
    SELECT title, n, sum(value) / n AS mean,
           CASE WHEN min(value) < max(value) OR (count(*) < n AND min(value) <> 0)
                THEN sqrt(sum(value * value) / n - mean * mean) END AS deviation
    FROM (SELECT *, (SELECT count(DISTINCT user_id) FROM cells) AS n FROM cells) GROUP BY title, n
), shared AS (
    SELECT a.title AS title_a, b.title AS title_b, sum(a.value * b.value) AS dot, count(*) AS n_shared
    FROM cells a JOIN cells b ON a.user_id = b.user_id AND a.title < b.title GROUP BY ALL
)
SELECT a.title AS title_a, b.title AS title_b,
       (coalesce(dot, 0) / a.n - a.mean * b.mean) / (a.deviation * b.deviation) AS correlation,
       coalesce(n_shared, 0) AS n_shared
FROM titles a JOIN titles b ON a.title < b.title LEFT JOIN shared ON title_a = a.title AND title_b = b.title
"""
