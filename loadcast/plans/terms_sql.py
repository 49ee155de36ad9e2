"""DuckDB SQL expressions and CTEs shared by the jobs' queries."""

from __future__ import annotations


def normalized(expr: str) -> str:
    """Build SQL that trims and uppercases ``expr``.

    DuckDB maps case one character at a time, so ß, the only common character with a
    multi-character uppercase form, is replaced explicitly.
    """
    whitespace = r"[\t-\r\x1c-\x1f\x85\pZ]+"
    return f"upper(replace(regexp_replace({expr}, '^{whitespace}|{whitespace}$', '', 'g'), 'ß', 'SS'))"


def json_object(expr: str) -> str:
    """Build SQL that returns ``expr`` if it is a strict JSON object, and NULL otherwise.

    DuckDB's own validation accepts trailing commas and 'inf', so extra checks are needed.
    """
    token_pattern = r'"(?:[^"\\]|\\.)*"|true|false|null|-?Infinity|NaN'
    return rf"""CASE WHEN json_valid({expr}) AND regexp_matches({expr}, '^\s*\{{')
        AND NOT regexp_matches(regexp_replace({expr}, '{token_pattern}', '#', 'g'),
                               ',\s*[\]}}]|[a-df-zA-DF-Z]|-#') THEN {expr} END"""


def deduplicated_members(table: str, key_cols: str, json_expr: str) -> str:
    """Build SQL that explodes each row's JSON object into one row per distinct member name.

    Each member has its name, first position, occurrence count, and last type and value.
    """
    return f"""
        SELECT {key_cols}, name, min(place) AS place, count(*) AS times,
               json_type(arg_max(written, place)) AS type, arg_max(written, place) AS value
        FROM (
            SELECT {key_cols}, unnest(names) AS name, generate_subscripts(names, 1) AS place,
                   unnest(json_extract(object, '$.*')) AS written
            FROM (SELECT {key_cols}, {json_expr} AS object, json_keys(object) AS names FROM {table})
        )
        GROUP BY ALL"""


def rounded(expr: str) -> str:
    return f"printf('%.4f', {expr})::DOUBLE"


def _integer_fault(field: str, min_value: int, max_value: int) -> str:
    return f"""CASE
        WHEN {field} IS NULL THEN 'missing'
        WHEN json_type({field}) = 'BOOLEAN' THEN 'boolean'
        WHEN json_type({field}) IN ('VARCHAR', 'ARRAY', 'OBJECT') THEN 'not_number'
        WHEN NOT regexp_full_match({field}::VARCHAR, '-?[0-9]+')
             AND NOT (isfinite({field}::VARCHAR::DOUBLE) AND {field}::VARCHAR::DOUBLE % 1 = 0)
             THEN 'not_whole'
        WHEN {field}::VARCHAR::DOUBLE NOT BETWEEN {min_value} AND {max_value} THEN 'out_of_range'
    END AS {field}_fault"""


def _integer_error(field: str, min_value: int, max_value: int) -> str:
    return f"""'{field} must be ' || CASE {field}_fault
        WHEN 'boolean' THEN 'an integer, not a boolean.'
        WHEN 'not_whole' THEN 'a whole number.'
        WHEN 'not_number' THEN 'an integer.'
        WHEN 'out_of_range' THEN 'an integer between {min_value} and {max_value}.' END"""


def tree_outputs(cte_name: str, features_table: str, nodes_table: str) -> str:
    """Build the CTE ``cte_name``, with the weighted leaf value per feature vector and tree."""
    return f"""
{cte_name}_walk AS (
    SELECT hour, day, month, region_index, model_id, tree_no, node_no
    FROM (SELECT DISTINCT hour, day, month, region_index FROM {features_table}), {nodes_table}
    WHERE node_no = 0
    UNION ALL
    SELECT hour, day, month, region_index, model_id, tree_no,
           if([hour, day, month, region_index][feature_no + 1] <= threshold, left_no, right_no)
    FROM {cte_name}_walk JOIN model_nodes USING (model_id, tree_no, node_no)
    WHERE feature_no >= 0
),
{cte_name} AS (
    SELECT hour, day, month, region_index, model_id, tree_no, tree_weight * node_value AS output
    FROM {cte_name}_walk JOIN model_nodes USING (model_id, tree_no, node_no)
    WHERE feature_no < 0
)"""


LOOKUP_KEY_EXPR = "hour || '-' || day || '-' || month || '-' || region"

_SHARED_CTES = f"""
WITH RECURSIVE
slots AS (
    SELECT hour::INT AS hour, day::INT AS day, month::INT AS month
    FROM range(24) AS h(hour), range(1, 8) AS d(day), range(1, 13) AS m(month)
),
grid AS (SELECT {LOOKUP_KEY_EXPR} AS lookup_key, * FROM slots, load_regions),
served AS (
    SELECT lookup_key, count(*) AS entry_count, arg_max_null(prediction, entry_no) AS served_value
    FROM lookup_entries GROUP BY ALL
),

request_objects AS (
    SELECT body FROM (SELECT DISTINCT body FROM predict_requests)
    WHERE {json_object("body")} IS NOT NULL
),
request_values AS (
    SELECT body,
           any_value(value) FILTER (name = 'hour') AS hour,
           any_value(value) FILTER (name = 'day') AS day,
           any_value(value) FILTER (name = 'month') AS month,
           any_value(value) FILTER (name = 'region') AS region
    FROM ({deduplicated_members("request_objects", "body", "body")})
    WHERE type != 'NULL' GROUP BY ALL
),
request_faults AS (
    SELECT *, {_integer_fault("hour", 0, 23)}, {_integer_fault("day", 1, 7)},
           {_integer_fault("month", 1, 12)},
           if(json_type(region) = 'VARCHAR', {normalized("region ->> '$'")}, NULL) AS name
    FROM request_objects LEFT JOIN request_values USING (body)
),
request_fields AS (
    SELECT body,
           if(hour_fault IS NULL, hour::VARCHAR::DOUBLE::INT, NULL) AS hour,
           if(day_fault IS NULL, day::VARCHAR::DOUBLE::INT, NULL) AS day,
           if(month_fault IS NULL, month::VARCHAR::DOUBLE::INT, NULL) AS month,
           name AS region, hour_fault, day_fault, month_fault,
           CASE WHEN request_faults.region IS NULL THEN 'missing'
                WHEN name IS NULL THEN 'not_string'
                WHEN name NOT IN (SELECT region FROM load_regions) THEN 'unknown'
           END AS region_fault
    FROM request_faults
),
checked AS (
    SELECT *, {LOOKUP_KEY_EXPR} AS lookup_key, coalesce(
        if(request_fields.body IS NULL,
           'Expected JSON body with hour, day, month, and region.', NULL),
        'Missing required field(s): ' || nullif(concat_ws(', ',
            if(hour_fault = 'missing', 'hour', NULL), if(day_fault = 'missing', 'day', NULL),
            if(month_fault = 'missing', 'month', NULL),
            if(region_fault = 'missing', 'region', NULL)), ''),
        {_integer_error("hour", 0, 23)}, {_integer_error("day", 1, 7)},
        {_integer_error("month", 1, 12)},
        if(region_fault = 'not_string', 'region must be a string.', NULL)) AS format_error
    FROM predict_requests LEFT JOIN request_fields USING (body)
),
validated AS (
    SELECT *, coalesce(format_error, if(region_fault = 'unknown', concat('region must be one of: ',
        (SELECT string_agg(region, ', ' ORDER BY region) FROM load_regions)), NULL)) AS error
    FROM checked
),
accepted AS (SELECT * FROM validated WHERE error IS NULL),
answers AS (
    SELECT request_id, caller_id, sent_at, received_at,
           if(error IS NULL, lookup_key, NULL) AS lookup_key,
           CASE WHEN error IS NOT NULL THEN 400 WHEN served_value IS NULL THEN 500 ELSE 200 END
               AS status,
           if(error IS NULL, served_value, NULL) AS prediction,
           coalesce(error, if(served_value IS NULL,
                              'No precomputed prediction for that combination.', NULL)) AS error
    FROM validated LEFT JOIN served USING (lookup_key)
),

placed AS (
    SELECT reading_id, meter_id, ts, received_at, if(isfinite(energy), energy, NULL) AS energy,
           hour(ts)::INT AS hour, dayofweek(ts)::INT + 1 AS day, month(ts)::INT AS month,
           known.region, region_index
    FROM load_readings AS raw
    LEFT JOIN load_regions AS known ON known.region = {normalized("raw.region")}
),
readings AS (SELECT *, {LOOKUP_KEY_EXPR} AS lookup_key FROM placed),
usable AS (SELECT * FROM readings WHERE lookup_key IS NOT NULL AND energy IS NOT NULL),

serving AS (
    SELECT model_id FROM saved_models WHERE model_id IN (SELECT model_id FROM model_nodes)
    ORDER BY saved_at DESC, model_id DESC LIMIT 1
),
serving_nodes AS (SELECT * FROM model_nodes JOIN serving USING (model_id)),
{tree_outputs("serving_outputs", "grid", "serving_nodes")},
{tree_outputs("model_outputs", "grid", "model_nodes")},
scores AS (
    SELECT lookup_key, sum(output ORDER BY tree_no) AS score
    FROM grid JOIN serving_outputs USING (hour, day, month, region_index) GROUP BY ALL
),
model_scores AS (
    SELECT model_id, lookup_key, sum(output ORDER BY tree_no) AS model_score
    FROM grid JOIN model_outputs USING (hour, day, month, region_index) GROUP BY ALL
),
scored AS (SELECT *, energy - score AS residual FROM usable JOIN scores USING (lookup_key)),
live_answers AS (
    SELECT request_id, received_at, lookup_key, if(status = 400, 400, 200) AS status, score,
           if(status = 400, error, NULL) AS error
    FROM answers LEFT JOIN scores USING (lookup_key)
),

document_members AS ({deduplicated_members("lookup_documents", "release_id", json_object("json_text"))}),
releases AS (
    SELECT release_id, published_at, value AS predictions
    FROM lookup_documents JOIN document_members USING (release_id)
    WHERE name = 'predictions' AND type = 'OBJECT'
),
entries AS (
    SELECT release_id, published_at, name AS lookup_key, times,
           if(isfinite(try_cast(value::VARCHAR AS DOUBLE)), value::VARCHAR::DOUBLE, NULL)
               AS prediction
    FROM ({deduplicated_members("releases", "release_id, published_at", "predictions")})
),
covered AS (
    SELECT DISTINCT release_id, published_at, unnest(json_keys(value)) AS region
    FROM releases JOIN document_members USING (release_id) WHERE name = 'region_index'
),
expected AS (SELECT release_id, published_at, region, {LOOKUP_KEY_EXPR} AS lookup_key FROM covered, slots),
string_arrays AS (
    SELECT release_id, name, json_array_length(value) AS length,
           [json_extract_string(item, '$') FOR item IN json_extract(value, '$[*]')
            IF json_type(item) = 'VARCHAR'] AS strings
    FROM document_members WHERE type = 'ARRAY'
),
audits AS (
    SELECT release_id, count(region) AS expected_keys, count(times) AS distinct_keys,
           count(region) FILTER (times IS NULL) AS missing_keys,
           count(times) FILTER (region IS NULL) AS stray_keys,
           count(times) FILTER (times > 1) AS repeated_keys,
           count(times) FILTER (prediction IS NULL) AS null_keys,
           expected_keys = distinct_keys AS count_matches,
           expected_keys > 0 AND missing_keys + stray_keys + repeated_keys + null_keys = 0 AS passed
    FROM (SELECT release_id FROM releases)
    LEFT JOIN (
        SELECT release_id, region, times, prediction
        FROM expected FULL JOIN entries USING (release_id, lookup_key)
    ) USING (release_id)
    GROUP BY release_id
)"""


def build_query(select_sql: str, *extra_ctes: str) -> str:
    """Build a complete query by prepending the shared CTEs and ``extra_ctes`` to ``select_sql``."""
    return ",\n".join([_SHARED_CTES, *extra_ctes]) + "\n" + select_sql
