"""DuckDB reference queries for the ``history`` jobs."""

from loadcast.plans.terms_sql import build_query

ERROR_METRICS = (
    "avg(residual) AS bias, avg(abs(residual)) AS mae, sqrt(avg(residual ^ 2)) AS rmse"
)

HISTORY_FEATURES = build_query("""
    SELECT reading_id, hour, day, month, region, region_index,
           [hour, day, month, region_index]::DOUBLE[] AS features, energy
    FROM usable
""")

SCORED_HISTORY = build_query("""
    SELECT reading_id, region, score AS prediction, energy - score AS residual
    FROM readings LEFT JOIN scores USING (lookup_key)
""")

LATEST_REVISIONS = build_query("""
    SELECT meter_id, ts, reading_id, region, energy, score AS prediction
    FROM readings LEFT JOIN scores USING (lookup_key)
    WHERE meter_id IS NOT NULL AND ts IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY meter_id, ts ORDER BY received_at DESC, reading_id DESC) = 1
""")

MONTHLY_ACCURACY = build_query(f"""
    SELECT region, date_trunc('month', ts)::DATE AS month_start, count(*) AS reading_count,
           count(residual) AS matched_count, {ERROR_METRICS},
           sum(abs(residual)) / nullif(sum(abs(energy)) FILTER (residual IS NOT NULL), 0) AS wape
    FROM (SELECT *, energy - served_value AS residual
          FROM usable LEFT JOIN served USING (lookup_key))
    GROUP BY ALL
""")

DAILY_PEAKS = build_query("""
    SELECT meter_id, region, ts::DATE AS load_date, count(DISTINCT hour)::INT AS hours_seen,
           max(energy) AS actual_peak, first(hour ORDER BY energy DESC, hour) AS actual_hour,
           max(served_value) AS predicted_peak,
           first(hour ORDER BY served_value DESC, hour) AS predicted_hour,
           predicted_hour - actual_hour AS hours_off
    FROM usable JOIN served USING (lookup_key)
    WHERE meter_id IS NOT NULL AND served_value IS NOT NULL
    GROUP BY meter_id, region, load_date
""")

ERROR_SLICES = build_query(f"""
    SELECT dimension, member, count(*) AS reading_count, {ERROR_METRICS}
    FROM (
        SELECT residual, unnest(['all', 'region', 'hour', 'day', 'month']) AS dimension,
               unnest(['all', region, hour::VARCHAR, day::VARCHAR, month::VARCHAR]) AS member
        FROM scored
    )
    GROUP BY ALL
""")

WORST_READINGS = build_query("""
    SELECT reading_id, region,
           row_number() OVER (PARTITION BY region ORDER BY abs(residual) DESC, reading_id)::INT
               AS error_rank,
           ts, energy, score AS prediction, residual
    FROM (SELECT DISTINCT * FROM scored) QUALIFY error_rank <= 100
""")

PREDICTION_BANDS = build_query(
    """
    SELECT bands.*, count(residual) AS test_count,
           avg((residual BETWEEN low_offset AND high_offset)::INT) AS coverage
    FROM bands LEFT JOIN (SELECT * FROM scored WHERE ts >= '2024-07-01') USING (region)
    GROUP BY ALL
    """,
    """bands AS (
        SELECT region, count(*) AS calibration_count,
               list(residual ORDER BY residual)[(count(*) + 19) // 20] AS low_offset,
               list(residual ORDER BY residual)[(19 * count(*) + 19) // 20] AS high_offset
        FROM scored WHERE ts < '2024-07-01' GROUP BY ALL
    )""",
)
