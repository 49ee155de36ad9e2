"""DuckDB reference queries for the ``releases`` jobs."""

from loadcast.plans.terms_sql import build_query

ARCHIVED_PREDICTIONS = build_query(
    """
    SELECT release_id, lookup_key, try_cast(part.hour AS INT) AS hour,
           try_cast(part.day AS INT) AS day, try_cast(part.month AS INT) AS month,
           nullif(part.region, '') AS region, prediction
    FROM split_entries
    """,
    """split_entries AS (
        SELECT *, regexp_extract(lookup_key, '(?s)^(1?[0-9]|2[0-3])-([1-7])-([1-9]|1[0-2])-(.+)$',
                                 ['hour', 'day', 'month', 'region']) AS part
        FROM entries
    )""",
)

RELEASE_SUMMARIES = build_query(
    """
    SELECT release_id, distinct_keys IS NOT NULL AS loads,
           if(loads, coalesce(feature_list, 'hour,day,month,region'), NULL) AS features,
           if(loads, coalesce(region_list, ''), NULL) AS regions,
           (expected_keys // 2016)::INT AS indexed_regions, distinct_keys AS predictions_loaded
    FROM lookup_documents LEFT JOIN audits USING (release_id) LEFT JOIN lists USING (release_id)
    """,
    """lists AS (
        SELECT release_id,
               any_value(coalesce(array_to_string(strings, ','), '')) FILTER (name = 'features')
                   AS feature_list,
               any_value(array_to_string(list_sort(strings), ',')) FILTER (name = 'regions')
                   AS region_list
        FROM string_arrays WHERE len(strings) = length GROUP BY ALL
    )""",
)

RELEASE_AUDITS = build_query("SELECT * FROM audits")

MERGED_LOOKUP = build_query("""
    SELECT lookup_key, prediction, release_id, published_at
    FROM entries JOIN grid USING (lookup_key) WHERE prediction IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY lookup_key ORDER BY published_at DESC, release_id DESC) = 1
""")

RELEASE_CHANGES = build_query(
    """
    SELECT step.release_id, region, previous_release_id,
           count(new.prediction) FILTER (old.prediction IS NULL) AS added_keys,
           count(old.prediction) FILTER (new.prediction IS NULL) AS removed_keys,
           count(*) FILTER (new.prediction != old.prediction) AS changed_keys,
           avg(abs(new.prediction - old.prediction)) AS mean_abs_change,
           max(abs(new.prediction - old.prediction)) AS max_abs_change
    FROM steps AS step
    LEFT JOIN entries AS new
        ON new.release_id = step.release_id AND new.lookup_key = step.lookup_key
    LEFT JOIN entries AS old
        ON old.release_id = previous_release_id AND old.lookup_key = step.lookup_key
    GROUP BY ALL
    """,
    """steps AS (
        SELECT *, lag(release_id) OVER (PARTITION BY lookup_key ORDER BY published_at, release_id)
                      AS previous_release_id
        FROM expected
    )""",
)

RELEASE_ERRORS = build_query("""
    SELECT release_id, region, count(*) AS reading_count, count(*) / any_value(total) AS coverage,
           sqrt(avg((energy - prediction) ^ 2)) AS rmse
    FROM entries
    JOIN (SELECT *, count(*) OVER (PARTITION BY region) AS total FROM usable) USING (lookup_key)
    WHERE prediction IS NOT NULL GROUP BY ALL
""")

# Compute each request's response from its release. Requires a ``dated`` CTE assigning release_id.
RELEASE_VALIDATION_CTES = """judged AS (
    SELECT request_id, received_at, release_id, prediction AS found,
           coalesce(format_error, if(known, NULL, concat(
               'region must be one of: ', array_to_string(list_sort(strings), ', ')
           ))) AS rejection
    FROM dated
    LEFT JOIN (SELECT release_id, region, true AS known FROM covered) USING (release_id, region)
    LEFT JOIN (SELECT * FROM string_arrays WHERE name = 'regions') USING (release_id)
    LEFT JOIN entries USING (release_id, lookup_key)
),
release_answers AS (
    SELECT request_id, received_at, release_id,
           CASE WHEN release_id IS NULL THEN NULL WHEN rejection IS NOT NULL THEN 400
                WHEN found IS NULL THEN 500 ELSE 200 END AS status,
           if(status = 200, found, NULL) AS prediction,
           CASE status WHEN 400 THEN rejection
                       WHEN 500 THEN 'No precomputed prediction for that combination.' END AS error
    FROM judged
)"""

REPLAYED_ANSWERS = build_query(
    "SELECT * EXCLUDE received_at FROM release_answers",
    """dated AS (
        SELECT checked.*, release_id FROM checked
        ASOF LEFT JOIN (
            SELECT published_at, max(release_id) AS release_id FROM releases GROUP BY ALL
        ) ON received_at >= published_at
    )""",
    RELEASE_VALIDATION_CTES,
)
