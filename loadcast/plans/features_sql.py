"""DuckDB reference queries for the ``features`` jobs."""

from loadcast.plans.terms_sql import build_query, tree_outputs

_LINES_CTES = r"""
files AS (
    SELECT file_id, string_split_regex(csv_text, '\r?\n') AS lines,
           coalesce(lines[1] = 'hour,day,month,region_index,region', false) AS header_ok
    FROM feature_files
),
file_lines AS (
    SELECT file_id, line,
           regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",][^,]*|),', 1) AS raw,
           [if(field LIKE '"%', replace(field[2:-2], '""', '"'), field) FOR field IN raw] AS fields,
           [if(regexp_full_match(field, '[+-]?[0-9]+'), try_cast(field AS INT), NULL)
            FOR field IN fields[1:4]] AS numbers,
           array_to_string(raw, ',') = line AND len(raw) = 5 AND list_count(numbers) = 4
               AND fields[5] != '' AS good
    FROM (SELECT file_id, unnest(lines[2:]) AS line FROM files WHERE header_ok)
    WHERE line != ''
),
good_lines AS (
    SELECT file_id, numbers[1] AS hour, numbers[2] AS day, numbers[3] AS month,
           numbers[4] AS region_index, fields[5] AS region
    FROM file_lines WHERE good
)"""

FEATURE_GRID = build_query("""
    SELECT hour, day, month, region_index, region,
           row_number() OVER (ORDER BY region, month, day, hour) - 1 AS grid_position
    FROM grid
""")

REQUEST_FEATURE_LINES = build_query("""
    SELECT hour, day, month, region_index, region, count(*) AS line_count
    FROM accepted JOIN load_regions USING (region) GROUP BY ALL
""")

FILE_CHECKS = build_query(
    """
    SELECT file_id, header_ok,
           (SELECT count(*) FROM good_lines WHERE file_id = files.file_id) AS good_lines,
           (SELECT count(*) FROM file_lines WHERE file_id = files.file_id AND NOT good)
               AS bad_lines,
           (SELECT count(*) FROM good_lines ANTI JOIN slots USING (hour, day, month)
            WHERE file_id = files.file_id) AS out_of_range_lines,
           (SELECT count(*) FROM good_lines ANTI JOIN load_regions USING (region, region_index)
            WHERE file_id = files.file_id) AS mismatched_lines
    FROM files
    """,
    _LINES_CTES,
)

SCORED_LINES = build_query(
    """
    SELECT good_lines.*, prediction
    FROM good_lines JOIN (
        SELECT hour, day, month, region_index, sum(output ORDER BY tree_no) AS prediction
        FROM line_outputs GROUP BY ALL
    ) USING (hour, day, month, region_index)
    """,
    _LINES_CTES,
    tree_outputs("line_outputs", "good_lines", "serving_nodes"),
)
