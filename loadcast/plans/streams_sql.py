"""DuckDB reference queries for the final output of the ``streams`` jobs."""

from loadcast.plans.history_sql import ERROR_METRICS
from loadcast.plans.releases_sql import RELEASE_VALIDATION_CTES
from loadcast.plans.terms_sql import rounded, build_query

STREAMED_LOOKUP_ANSWERS = build_query(
    "SELECT request_id, received_at, status, prediction, error FROM answers"
)

STREAMED_LIVE_ANSWERS = build_query(
    "SELECT request_id, received_at, status, score AS prediction, error FROM live_answers"
)

STREAMED_DOCUMENT_ANSWERS = build_query(
    "SELECT * FROM release_answers",
    """dated AS (
        SELECT checked.*, release_id FROM checked, (
            SELECT release_id FROM audits ORDER BY distinct_keys DESC, release_id DESC LIMIT 1
        )
    )""",
    RELEASE_VALIDATION_CTES,
)

ROLLOUT_ANSWERS = build_query(f"""
    SELECT request_id, 'old' AS lookup_version, status, prediction, error
    FROM answers WHERE received_at < '2024-10-01'
    UNION ALL
    SELECT request_id, 'new', status, {rounded("score")}, error
    FROM live_answers WHERE received_at >= '2024-10-01'
""")

HOURLY_OUTCOMES = build_query("""
    SELECT date_trunc('hour', coalesce(sent_at, received_at)) AS window_start,
           count(*) FILTER (status = 200) AS ok_count,
           count(*) FILTER (status = 400) AS rejected_count,
           count(*) FILTER (status = 500) AS missed_count,
           count(*) FILTER (received_at > sent_at + INTERVAL 1 HOUR) AS late_count
    FROM (SELECT DISTINCT * FROM answers) GROUP BY ALL
""")

WINDOW_ERRORS = build_query(f"""
    SELECT region, ts::DATE - days_back::INT AS window_start, count(*) AS reading_count, {ERROR_METRICS}
    FROM scored, range(7) AS back(days_back) GROUP BY ALL
""")

OBSERVED_LOAD = build_query("""
    SELECT lookup_key, count(*) AS reading_count, avg(energy) AS mean_energy,
           min(energy) AS min_energy, max(energy) AS max_energy, max(ts) AS last_ts
    FROM usable GROUP BY ALL
""")

DEVIATION_ALERTS = build_query(
    """
    SELECT meter_id, min(start) AS first_hour, max(start) AS last_hour, count(*)::INT AS hour_count
    FROM (
        SELECT *, start - to_hours(row_number() OVER (PARTITION BY meter_id ORDER BY start)) AS run
        FROM deviating
    )
    GROUP BY meter_id, run HAVING hour_count >= 3
    """,
    """deviating AS (
        SELECT DISTINCT meter_id, date_trunc('hour', ts) AS start
        FROM usable JOIN served USING (lookup_key)
        WHERE meter_id IS NOT NULL AND abs(energy - served_value) > 0.25 * abs(served_value)
    )""",
)

DEPLOYED_LOOKUP = build_query("""
    SELECT lookup_key, region, prediction, release_id
    FROM expected JOIN entries USING (release_id, published_at, lookup_key)
    JOIN audits USING (release_id)
    WHERE passed
    QUALIFY rank() OVER (PARTITION BY region ORDER BY published_at DESC, release_id DESC) = 1
""")
