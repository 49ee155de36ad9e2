"""DuckDB reference queries for the ``serving`` jobs."""

from loadcast.plans.terms_sql import rounded, build_query

VALIDATED_REQUESTS = build_query("""
    SELECT request_id, hour, day, month, region, error FROM accepted
    UNION ALL BY NAME
    SELECT request_id, error FROM validated WHERE error IS NOT NULL
""")

FIELD_ERRORS = build_query("""
    SELECT request_id, hour, day, month, region, hour_fault, day_fault, month_fault, region_fault
    FROM predict_requests JOIN request_fields USING (body)
""")

LOOKUP_ANSWERS = build_query(
    "SELECT request_id, lookup_key, status, prediction, error FROM answers"
)

LIVE_ANSWERS = build_query("""
    SELECT request_id, region_index, status, score AS prediction, error
    FROM live_answers LEFT JOIN grid USING (lookup_key)
""")

FALLBACK_ANSWERS = build_query("""
    SELECT request_id, if(answers.status = 400, 400, 200) AS status,
           CASE answers.status WHEN 200 THEN 'lookup' WHEN 500 THEN 'model' END AS answered_by,
           coalesce(prediction, score) AS prediction, if(answers.status = 400, error, NULL) AS error
    FROM answers LEFT JOIN scores USING (lookup_key)
""")

DOCUMENT_ANSWERS = build_query(f"""
    SELECT request_id, lookup_key, status, {rounded("score")} AS prediction, error FROM live_answers
""")

ANSWER_LOG = build_query("""
    SELECT DISTINCT request_id, received_at::DATE AS received_date, status, prediction, error
    FROM answers
""")
