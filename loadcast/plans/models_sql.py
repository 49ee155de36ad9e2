"""DuckDB reference queries for the ``models`` jobs."""

from itertools import combinations, permutations

from loadcast.grid import CELL_COLS, FEATURE_COLS
from loadcast.plans.terms_sql import json_object, deduplicated_members, build_query

MODEL_CHECKS = build_query(
    """
    SELECT model_id, declared_trees, count(DISTINCT tree_no)::INT AS tree_count,
           count(node_no) AS node_count, count(*) FILTER (feature_no = -1) AS leaf_count,
           max(depth) AS max_depth,
           coalesce(tree_count > 0 AND tree_count = declared_trees AND declared_features = 4, false)
               AS is_complete,
           model_id IN (SELECT model_id FROM serving) AS is_serving
    FROM saved_models LEFT JOIN declared USING (model_id) LEFT JOIN model_nodes USING (model_id)
    LEFT JOIN depths USING (model_id, tree_no, node_no)
    GROUP BY model_id, declared_trees, declared_features
    """,
    f"""declared AS (
        SELECT model_id,
               any_value(try_cast(value AS INT))
                   FILTER (name = 'numTrees' AND type IN ('BIGINT', 'UBIGINT')) AS declared_trees,
               any_value(try_cast(value::VARCHAR AS DOUBLE))
                   FILTER (name = 'numFeatures') AS declared_features
        FROM ({deduplicated_members("saved_models", "model_id", json_object("metadata_json"))}) GROUP BY ALL
    )""",
    """depths AS (
        SELECT model_id, tree_no, node_no, 0 AS depth FROM model_nodes WHERE node_no = 0
        UNION ALL
        SELECT model_id, tree_no, unnest([left_no, right_no]), depth + 1
        FROM depths JOIN model_nodes USING (model_id, tree_no, node_no) WHERE feature_no >= 0
    )""",
)

FEATURE_IMPORTANCE = """
    SELECT model_id, feature, count(*) FILTER (feature_no = number) AS split_count,
           coalesce(sum(gain * row_count) FILTER (feature_no = number)
                    / nullif(sum(gain * row_count) FILTER (feature_no >= 0), 0), 0) AS importance
    FROM model_nodes,
         (VALUES (0, 'hour'), (1, 'day'), (2, 'month'), (3, 'region_index')) AS f(number, feature)
    GROUP BY ALL
"""

MODEL_RANKING = build_query("""
    SELECT model_id, count(*) AS reading_count, sqrt(avg((energy - model_score) ^ 2)) AS rmse,
           avg(abs(energy - model_score)) AS mae,
           if(min(energy) < max(energy),
              1 - avg((energy - model_score) ^ 2) / var_pop(energy), NULL) AS r2,
           row_number() OVER (
               ORDER BY sum((energy - model_score) ^ 2 ORDER BY reading_id),
                        saved_at DESC, model_id DESC)::INT AS model_rank
    FROM usable JOIN model_scores USING (lookup_key) JOIN saved_models USING (model_id)
    GROUP BY model_id, saved_at
""")

STAGED_ERRORS = build_query(
    """
    SELECT model_id, tree_count, sqrt(avg((energy - score) ^ 2)) AS rmse,
           avg(abs(energy - score)) AS mae
    FROM usable JOIN staged USING (hour, day, month, region_index) GROUP BY ALL
    """,
    """staged AS (
        SELECT *, (count(*) OVER so_far)::INT AS tree_count, sum(output) OVER so_far AS score
        FROM model_outputs
        WINDOW so_far AS (PARTITION BY model_id, hour, day, month, region_index ORDER BY tree_no)
    )""",
)


def _set_name(features: tuple[str, ...]) -> str:
    return "_".join(["v", *(name for name in FEATURE_COLS if name in features)])


def _mean_score_cte(fixed: tuple[str, ...]) -> str:
    """Build a CTE for the mean score over all readings with ``fixed`` features held constant."""
    free_features = [name for name in FEATURE_COLS if name not in fixed]
    return f"""{_set_name(fixed)} AS (
        SELECT {", ".join([*fixed, "one"])}, sum(n * score) / sum(n) AS {_set_name(fixed)}
        FROM (SELECT {", ".join([*free_features, "one"])}, count(*) AS n
              FROM (SELECT *, 1 AS one FROM usable) GROUP BY ALL)
        NATURAL JOIN points GROUP BY ALL
    )"""


def _mean_marginal_contribution(feature: str) -> str:
    """Build SQL for the marginal contribution of ``feature``, averaged over all permutations."""
    contributions = []
    for order in permutations(FEATURE_COLS):
        preceding = order[: order.index(feature)]
        contributions.append(
            f"({_set_name((*preceding, feature))} - {_set_name(preceding)})"
        )
    return f"({' + '.join(contributions)}) / {len(contributions)}"


_FEATURE_SETS = [
    fixed
    for size in range(len(FEATURE_COLS) + 1)
    for fixed in combinations(FEATURE_COLS, size)
]
_MEAN_SCORE_CTES = [
    """points AS (
        SELECT DISTINCT hour, day, month, region_index, score, 1 AS one
        FROM grid NATURAL JOIN scores
    )""",
    *map(_mean_score_cte, _FEATURE_SETS),
]

DEPENDENCE_CURVES = build_query(
    " UNION ALL ".join(
        f"SELECT '{name}' AS feature, {name} AS feature_value, v_{name} AS mean_prediction"
        f" FROM v_{name}"
        for name in FEATURE_COLS
    ),
    *_MEAN_SCORE_CTES,
)

_EFFECTS = [
    f"{_mean_marginal_contribution(feature)} AS {name}_effect"
    for feature, name in zip(FEATURE_COLS, CELL_COLS, strict=True)
]
SHAPLEY_EFFECTS = build_query(
    f"""
    SELECT hour, day, month, region, v AS base_value, {", ".join(_EFFECTS)},
           {_set_name(FEATURE_COLS)} AS prediction
    FROM (SELECT *, 1 AS one FROM grid) NATURAL JOIN {" NATURAL JOIN ".join(map(_set_name, _FEATURE_SETS))}
    """,
    *_MEAN_SCORE_CTES,
)
