"""DuckDB reference queries for the ``lookups`` jobs."""

from loadcast.plans.terms_sql import rounded, build_query

PRECOMPUTED_LOOKUP = build_query(f"""
    SELECT lookup_key, hour, day, month, region, region_index, {rounded("score")} AS prediction
    FROM grid JOIN scores USING (lookup_key)
""")

DOCUMENT_MEMBERS = build_query(f"""
    SELECT lookup_key, row_number() OVER (ORDER BY region, month, day, hour) - 1 AS entry_position,
           {rounded("score")} AS prediction, 1 AS schema_version, count(*) OVER () AS stored_count
    FROM grid JOIN scores USING (lookup_key)
""")

SERVED_SUMMARY = build_query("""
    SELECT 1 AS schema_version, 'hour,day,month,region' AS features,
           (SELECT coalesce(string_agg(region, ',' ORDER BY region), '') FROM load_regions)
               AS regions,
           (SELECT count(*) FROM grid) AS expected_keys,
           (SELECT count(*) FROM served) AS predictions_loaded
""")

INVALID_KEYS = build_query("""
    SELECT lookup_key, coalesce(served.entry_count, 0) AS entry_count,
           served.entry_count IS NULL AS is_missing, region IS NULL AS is_stray,
           coalesce(served.entry_count > 1, false) AS is_repeated,
           NOT is_missing AND served_value IS NULL AS is_null
    FROM grid FULL JOIN served USING (lookup_key)
    WHERE is_missing OR is_stray OR is_repeated OR is_null
""")

REPAIRED_LOOKUP = build_query(f"""
    SELECT lookup_key, region, coalesce(served_value, {rounded("score")}) AS prediction,
           CASE WHEN entry_count IS NULL THEN 'inserted'
                WHEN served_value IS NULL THEN 'updated' ELSE 'kept' END AS action
    FROM grid JOIN scores USING (lookup_key) LEFT JOIN served USING (lookup_key)
""")

YEAR_FORECAST = build_query(f"""
    SELECT region, ts, {rounded("score")} AS prediction,
           row_number() OVER (PARTITION BY region, ts::DATE ORDER BY prediction DESC, ts) = 1
               AS is_daily_peak
    FROM range(TIMESTAMP '2025-01-01', TIMESTAMP '2026-01-01', INTERVAL 1 HOUR) AS hours(ts)
    JOIN grid ON hour = hour(ts) AND day = dayofweek(ts) + 1 AND month = month(ts)
    JOIN scores USING (lookup_key)
""")
