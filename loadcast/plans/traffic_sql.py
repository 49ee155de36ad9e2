"""DuckDB SQL equivalents of the ``traffic`` jobs."""

from loadcast.plans.terms_sql import build_query

DAILY_OUTCOMES = build_query("""
    SELECT received_at::DATE AS received_date, coalesce(error, 'ok') AS outcome, status,
           count(*) AS request_count, count(DISTINCT caller_id) AS caller_count,
           count(*) / sum(count(*)) OVER (PARTITION BY received_date) AS day_share
    FROM answers GROUP BY received_date, outcome, status
""")

CALLER_REJECTIONS = build_query(
    """
    SELECT caller_id, count(*) AS request_count, count(error) AS rejected_count,
           count(error) / count(*) AS rejected_share, top_error, top_error_count,
           max(received_at) FILTER (error IS NOT NULL) AS last_rejected_at
    FROM validated JOIN top_errors USING (caller_id) GROUP BY ALL
    """,
    """top_errors AS (
        SELECT caller_id, error AS top_error, count(*) AS top_error_count
        FROM validated WHERE error IS NOT NULL GROUP BY caller_id, error
        QUALIFY row_number() OVER (PARTITION BY caller_id ORDER BY count(*) DESC, error) = 1
    )""",
)

LOOKUP_MISSES = build_query("""
    SELECT lookup_key, if(entry_count IS NULL, 'absent', 'null_value') AS reason,
           count(*) AS request_count, count(DISTINCT caller_id) AS caller_count,
           min(received_at) AS first_missed_at
    FROM accepted LEFT JOIN served USING (lookup_key) WHERE served_value IS NULL GROUP BY ALL
""")

DEMAND_AND_SUPPORT = build_query(
    """
    SELECT *, request_count > 0 AND reading_count = 0 AS unsupported,
           rank() OVER (PARTITION BY region ORDER BY request_count DESC)::INT AS demand_rank
    FROM counted
    """,
    """counted AS (
        SELECT hour, day, month, region,
               (SELECT count(*) FROM accepted WHERE lookup_key = grid.lookup_key) AS request_count,
               (SELECT count(*) FROM usable WHERE lookup_key = grid.lookup_key) AS reading_count
        FROM grid
    )""",
)

LOOKUP_DRIFT = build_query(
    """
    SELECT region, count(request_id) AS request_count,
           count(request_id) - count(gap) AS missed_count,
           count(*) FILTER (gap > 0.0001) AS stale_count, avg(gap) AS mean_gap, max(gap) AS max_gap
    FROM load_regions LEFT JOIN gaps USING (region) GROUP BY ALL
    """,
    """gaps AS (
        SELECT request_id, region, abs(served_value - score) AS gap
        FROM accepted JOIN scores USING (lookup_key) LEFT JOIN served USING (lookup_key)
    )""",
)

SHADOW_CHANGES = build_query("""
    SELECT model_id, region, count(*) AS request_count, avg(model_score - score) AS mean_change,
           avg(abs(model_score - score)) AS mean_abs_change,
           max(abs(model_score - score)) AS max_abs_change
    FROM accepted JOIN scores USING (lookup_key) JOIN model_scores USING (lookup_key)
    WHERE model_id NOT IN (SELECT model_id FROM serving) GROUP BY ALL
""")

HOT_KEYS = build_query("""
    SELECT lookup_key, count(*) AS approx_count FROM accepted GROUP BY lookup_key
    HAVING 500 * count(*) >= (SELECT count(*) FROM accepted)
""")
