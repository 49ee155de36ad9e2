"""DuckDB reference queries for the ``regions`` jobs."""

from loadcast.plans.terms_sql import (
    json_object,
    deduplicated_members,
    normalized,
    build_query,
)

_MAPPINGS_CTES = f"""
mapping_members AS (
    SELECT mapping_id, {normalized("name")} AS region, place,
           if(type IN ('BIGINT', 'UBIGINT'), try_cast(value AS INT), NULL) AS region_index
    FROM ({deduplicated_members("mapping_files", "mapping_id", json_object("json_text"))})
),
sound_files AS (
    SELECT mapping_id FROM mapping_members GROUP BY ALL HAVING count(region_index) = count(*)
),
mappings AS (
    SELECT mapping_id, region, arg_max(region_index, place) AS region_index, false AS used_fallback
    FROM mapping_members JOIN sound_files USING (mapping_id) GROUP BY ALL
    UNION ALL
    SELECT mapping_id, region, region_index, true FROM mapping_files, load_regions
    WHERE mapping_id NOT IN (SELECT mapping_id FROM sound_files)
)"""

RANKED_REGIONS = """
    SELECT region, region_index, row_number() OVER (ORDER BY region)::INT AS name_rank
    FROM load_regions
"""

LOADED_MAPPINGS = build_query("SELECT * FROM mappings", _MAPPINGS_CTES)

MAPPING_IMPACT = build_query(
    """
    SELECT mapping_id, used_fallback,
           coalesce(sum(n) FILTER (old IS NULL AND new IS NOT NULL), 0)::BIGINT AS newly_accepted,
           coalesce(sum(n) FILTER (old IS NOT NULL AND new IS NULL), 0)::BIGINT AS newly_rejected,
           coalesce(sum(n) FILTER (old != new), 0)::BIGINT AS reindexed,
           coalesce(sum(n) FILTER (old = new), 0)::BIGINT AS unchanged
    FROM (SELECT DISTINCT mapping_id, used_fallback FROM mappings)
    LEFT JOIN (SELECT region, count(*) AS n FROM checked WHERE format_error IS NULL GROUP BY ALL)
        ON true
    LEFT JOIN (SELECT region, region_index AS old FROM load_regions) USING (region)
    LEFT JOIN (SELECT mapping_id, region, region_index AS new FROM mappings)
        USING (mapping_id, region)
    GROUP BY ALL
    """,
    _MAPPINGS_CTES,
)

UNKNOWN_REGIONS = build_query(
    """
    SELECT origin, region, count(*) AS row_count, min(received_at) AS first_seen,
           max(received_at) AS last_seen
    FROM names ANTI JOIN load_regions USING (region) WHERE region IS NOT NULL GROUP BY ALL
    """,
    f"""names AS (
        SELECT 'requests' AS origin, region, received_at FROM checked
        UNION ALL
        SELECT 'readings', {normalized("region")}, received_at FROM load_readings
    )""",
)

EXTENDED_MAPPING = f"""
    WITH counts AS (
        SELECT {normalized("region")} AS name, count(*) AS reading_count FROM load_readings
        WHERE ts IS NOT NULL AND isfinite(energy) AND name != '' GROUP BY ALL
    )
    SELECT region, region_index, false AS is_new, coalesce(reading_count, 0) AS reading_count
    FROM load_regions LEFT JOIN counts ON name = region
    UNION ALL
    SELECT name,
           (SELECT coalesce(max(region_index), -1) FROM load_regions)
               + row_number() OVER (ORDER BY reading_count DESC, name)::INT,
           true, reading_count
    FROM counts WHERE name != 'N/A' AND name NOT IN (SELECT region FROM load_regions)
"""
