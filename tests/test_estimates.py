"""Tests that sketch-based reports stay within their error bounds of the exact results."""

import math

import pytest
from pyspark.sql.functions import expr, lit

from loadcast.operators.accuracy import ERROR_QUANTILES, error_quantiles
from loadcast.operators.traffic import distinct_callers
from loadcast.plans import history, traffic
from loadcast.plans.terms_sql import build_query
from tests.support import run_sql

PARAMETRIZE_DATASETS = pytest.mark.parametrize(
    "tables", ["sample_dir", "awkward_dir", "empty_dir"]
)


@PARAMETRIZE_DATASETS
def test_approx_distinct_callers_are_close_to_exact_counts(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    exact_sql = build_query("""
        SELECT region, period, count(*), count(DISTINCT caller_id)
        FROM (SELECT *, unnest([strftime(received_at, '%Y-%m'), 'all']) AS period FROM accepted)
        GROUP BY ALL""")
    exact = sorted(run_sql(exact_sql, data_dir)[1])
    estimated = sorted(traffic.approx_distinct_callers(spark, data_dir).collect())

    assert [row[:3] for row in estimated] == [row[:3] for row in exact]
    assert [row[3] for row in estimated] == pytest.approx(
        [row[3] for row in exact], rel=0.02
    )


def test_distinct_callers_handles_high_cardinality_and_null_ids(spark):
    accepted_df = spark.range(600_000).selectExpr(
        "if(id < 10, 'QUIET', 'BUSY') AS region",
        "if(id < 10, NULL, id % 200000) AS caller_id",
        "make_timestamp_ntz(2024, 1 + id DIV 300000, 1, 0, 0, 0) AS received_at",
    )
    estimates = {
        row[:2]: row.approx_callers for row in distinct_callers(accepted_df).collect()
    }
    busy = {("BUSY", period): 200_000 for period in ("2024-01", "2024-02", "all")}
    quiet = {("QUIET", period): 0 for period in ("2024-01", "all")}
    assert estimates == pytest.approx(busy | quiet, rel=0.02)


def assert_within_rank_error(row, errors):
    assert row.reading_count == len(errors)
    for name, quantile in ERROR_QUANTILES.items():
        min_rank = max(math.floor((quantile - 0.005) * len(errors)), 1)
        max_rank = min(math.ceil((quantile + 0.005) * len(errors)), len(errors))
        assert errors[min_rank - 1] - 1e-9 <= row[name] <= errors[max_rank - 1] + 1e-9


@PARAMETRIZE_DATASETS
def test_error_quantiles_are_within_rank_tolerance(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    exact_sql = build_query(
        "SELECT region, hour, list_sort(list(abs(residual))) FROM scored GROUP BY ALL"
    )
    errors_by_group = {row[:2]: row[2] for row in run_sql(exact_sql, data_dir)[1]}
    estimated = history.approx_error_quantiles(spark, data_dir).collect()

    assert sorted(row[:2] for row in estimated) == sorted(errors_by_group)
    for row in estimated:
        assert_within_rank_error(row, errors_by_group[row[:2]])


def test_error_quantiles_are_within_rank_tolerance_for_large_group(spark):
    scored_df = spark.range(300_000).select(
        lit("BUSY").alias("region"),
        lit(0).alias("hour"),
        expr("-pow(id, 2) AS residual"),
    )
    (row,) = error_quantiles(scored_df).collect()
    assert_within_rank_error(row, [float(i**2) for i in range(300_000)])
