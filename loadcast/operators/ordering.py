"""Order-based operators that stay parallel when data is skewed towards one key or timestamp."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from datetime import datetime
from fractions import Fraction
from functools import partial

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    floor,
    get,
    inline,
    lag,
    lit,
    log1p,
    max_by,
    signum,
    spark_partition_id,
    struct,
    when,
)

from loadcast.execution import with_join_hint, materialize, with_measured_join_hint
from loadcast.functions.cells import epoch_micros, timestamp_literal
from loadcast.functions.expressions import nested_literal

MAX_SPANS = 10_000
VALUES_PER_SORT = 200_000

_BUCKETS_PER_LOG_UNIT = 64
_BUCKETS_PER_RANGE = 2**15


def latest_by(
    rows: DataFrame, key: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by ``order_cols``, partially aggregating before the shuffle."""
    other_cols = [name for name in rows.columns if name not in (*key, *order_cols)]
    latest_df = rows.groupBy(*key).agg(
        F.max(struct(*order_cols, *other_cols)).alias("_latest")
    )
    return latest_df.select(*key, "_latest.*").select(*rows.columns)


def with_lag(
    rows: DataFrame,
    group_col: str,
    order_cols: Sequence[str],
    value_col: str,
    name: str,
) -> DataFrame:
    """Add column ``name`` with the previous row's ``value_col``, or null for a group's first row.

    This computes ``lag`` without sending a whole group to one task: rows are range-partitioned, and
    the group's first row in each partition takes its last value from the previous partition.
    """
    partitioned_df = rows.repartitionByRange(group_col, *order_cols).withColumn(
        "_range", spark_partition_id()
    )
    partitioned_df = materialize(partitioned_df)
    last_value = max_by(value_col, struct(*order_cols))
    last_values_df = partitioned_df.groupBy(group_col, "_range").agg(
        last_value.alias(value_col)
    )
    boundary_values_df = last_values_df.select(
        group_col,
        "_range",
        lag(value_col)
        .over(Window.partitionBy(group_col).orderBy("_range"))
        .alias("_carried"),
    )
    partition_lag = lag(value_col).over(
        Window.partitionBy(group_col, "_range").orderBy(*order_cols)
    )
    return (
        partitioned_df.join(boundary_values_df, [group_col, "_range"], "left")
        .withColumn(name, coalesce(partition_lag, "_carried"))
        .drop("_range", "_carried")
    )


def as_of_join(
    events_df: DataFrame,
    ts_col: str,
    timeline_df: DataFrame,
    start_col: str,
    size: Column | None = None,
) -> DataFrame:
    """Join each event to the timeline row with the latest ``start_col`` at or before its ``ts_col``.

    The timeline must have one row per timestamp; events before its first row get nulls. Time is
    split into spans at the timeline's quantiles, and each span into equal-width buckets of about
    one timeline row each. Timeline rows are replicated to every bucket their validity interval
    overlaps, which allows a single equi-join: events are shuffled at most once, and Spark splits
    skewed buckets. ``size`` is the size of a timeline row; see ``with_measured_join_hint``.
    """
    timeline_df = materialize(timeline_df)
    row_count = timeline_df.count()
    span_count = max(1, min(row_count, MAX_SPANS))
    timestamps_df = timeline_df.select(_instant(start_col).alias("instant"))
    probabilities = [(span + 0.5) / (span_count + 1) for span in range(span_count + 1)]
    cuts = sorted(
        set(
            timestamps_df.approxQuantile(
                "instant", [0.0, *probabilities, 1.0], 1 / (4 * span_count)
            )
        )
    )
    add_bucket = partial(
        _with_bucket, cuts=cuts or [0.0], per_span=math.ceil(row_count / span_count)
    )

    reversed_df = timeline_df.select(start_col, -epoch_micros(start_col), lit(0)).toDF(
        start_col, "_back", "_all"
    )
    intervals_df = with_lag(reversed_df, "_all", ["_back"], start_col, "_until").select(
        start_col, coalesce("_until", timestamp_literal(datetime.max)).alias("_until")
    )
    bucket_ranges_df = add_bucket(
        add_bucket(intervals_df, start_col, "_first"), "_until", "_last"
    )
    buckets_df = bucket_ranges_df.select(
        start_col, "_until", expr("explode(sequence(_first, _last)) AS _in")
    )
    join_condition = (col("_bucket") == col("_in")) & expr(
        f"{start_col} <= {ts_col} AND {ts_col} < _until"
    )
    return (
        add_bucket(events_df, ts_col, "_bucket")
        .join(
            with_measured_join_hint(timeline_df.join(buckets_df, start_col), size),
            join_condition,
            "left",
        )
        .select(*events_df.columns, *timeline_df.columns)
    )


def _instant(column: str) -> Column:
    """Return epoch microseconds as a double, which is exact for the years 1685 to 2255."""
    return epoch_micros(column).cast("double")


def _with_bucket(
    rows: DataFrame, column: str, name: str, cuts: Sequence[float], per_span: int
) -> DataFrame:
    """Add a bucket ID that is monotonically non-decreasing in the timestamp ``column``."""
    bucketizer = Bucketizer(
        splits=[-math.inf, *cuts, math.inf], inputCol="_instant", outputCol="_span"
    )
    span = col("_span").cast("int")
    edges = nested_literal(cuts, "ARRAY<DOUBLE>")
    start = get(edges, span - 1)
    end = get(edges, span)
    bucket_offset = coalesce(
        floor((col("_instant") - start) / (end - start) * per_span), lit(0)
    )
    return bucketizer.transform(rows.withColumn("_instant", _instant(column))).select(
        *rows.columns, (span.cast("long") * per_span + bucket_offset).alias(name)
    )


def exact_quantiles(
    rows: DataFrame,
    group_col: str,
    value_col: str,
    quantiles: Mapping[str, Fraction],
    group_table_bytes: int,
    rows_per_sort: int = VALUES_PER_SORT,
) -> DataFrame:
    """Return each group's ``row_count`` n and the value at rank ceil(q * n) per named quantile q.

    To avoid sorting whole groups, a histogram locates the bucket containing each target rank. Each
    further pass narrows that bucket by roughly four orders of magnitude, until it is small enough
    to sort. Values must be finite. ``group_table_bytes`` is an upper bound on the size of a table
    with one row per group.
    """
    values_df = rows.select(group_col, value_col)
    value = col(value_col)
    bucket_stats = (
        count("*").alias("inside"),
        F.min(value).alias("low"),
        F.max(value).alias("high"),
    )
    quantile_specs = nested_literal(
        [
            {"name": name, "over": q.numerator, "under": q.denominator}
            for name, q in quantiles.items()
        ],
        "ARRAY<STRUCT<name: STRING, over: BIGINT, under: BIGINT>>",
    )
    log_bucket = signum(value) * floor(log1p(F.abs(value)) * _BUCKETS_PER_LOG_UNIT)
    target_buckets_df = _find_bucket_at_rank(
        values_df.groupBy(group_col, log_bucket.alias("bucket"))
        .agg(*bucket_stats)
        .withColumn("row_count", F.sum("inside").over(Window.partitionBy(group_col)))
        .select("*", inline(quantile_specs))
        .withColumn("place", expr("(row_count * over + under - 1) DIV under")),
        group_col,
    )

    low, high = col("low"), col("high")
    refined_bucket = when(
        (col("inside") <= rows_per_sort) | (low == high), value
    ).otherwise(floor((value - low) / (high - low) * _BUCKETS_PER_RANGE))
    while not target_buckets_df.filter(low < high).isEmpty():
        target_buckets_df = _find_bucket_at_rank(
            values_df.join(
                with_join_hint(target_buckets_df, group_table_bytes * len(quantiles)),
                group_col,
            )
            .filter(value.between(low, high))
            .groupBy(
                group_col, "name", "row_count", "place", refined_bucket.alias("bucket")
            )
            .agg(*bucket_stats),
            group_col,
        )
    quantile_cols = (
        F.max(when(col("name") == name, low)).alias(name) for name in quantiles
    )
    return target_buckets_df.groupBy(group_col, "row_count").agg(*quantile_cols)


def _find_bucket_at_rank(histogram_df: DataFrame, group_col: str) -> DataFrame:
    """Find the bucket containing each target rank (``place``) and make the rank relative to it."""
    cumulative_count = F.sum("inside").over(
        Window.partitionBy(group_col, "name").orderBy("bucket")
    )
    return materialize(
        histogram_df.withColumn(
            "place", col("place") - (cumulative_count - col("inside"))
        )
        .filter("place BETWEEN 1 AND inside")
        .select(group_col, "name", "row_count", "place", "inside", "low", "high")
    )
