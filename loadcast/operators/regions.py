"""Operators for the region dimension: listing regions, encoding them and loading mapping files."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    array_size,
    coalesce,
    col,
    count,
    desc,
    element_at,
    explode,
    forall,
    lit,
    map_from_arrays,
    map_keys,
    map_values,
    reverse,
    row_number,
    struct,
    transform,
    when,
)

from loadcast.execution import with_join_hint, materialize, estimate_row_bytes
from loadcast.functions import strict_json
from loadcast.functions.expressions import nested_literal, let, create_small_df
from loadcast.functions.names import normalize_name
from loadcast.functions.numbers import is_finite
from loadcast.grid import MAX_REGIONS, Grid


def list_regions(regions_df: DataFrame) -> DataFrame:
    """Return each region with its index and ``name_rank``, its 1-based rank in code-point order.

    The mapping is a small dimension table, so an unpartitioned window is acceptable.
    """
    rank = row_number().over(Window.orderBy("region"))
    return regions_df.select("region", "region_index", rank.alias("name_rank"))


def region_table(spark: SparkSession, grid: Grid) -> DataFrame:
    """Return the grid's mapping as (region, region_index) rows."""
    rows = [{"region": name, "region_index": index} for name, index in grid.regions]
    return create_small_df(spark, rows, "region STRING, region_index INT")


def encode_regions(df: DataFrame, grid: Grid) -> DataFrame:
    """Add the mapping's ``region_index`` for each normalised region, or null if it is unknown."""
    regions_df = region_table(df.sparkSession, grid)
    return df.join(
        with_join_hint(regions_df, grid.region_table_bytes), "region", "left"
    )


def load_mappings(files_df: DataFrame, fallback: Grid) -> DataFrame:
    """Parse (mapping_id, json_text) files into (mapping_id, region, region_index, used_fallback).

    A file is valid if it is a non-empty JSON object of 32-bit integers. A duplicate name keeps its
    first position and last value; if names collide after normalisation, the later one is used. An
    invalid file is replaced entirely by ``fallback``, never merged with it. Validation is row-level.
    """
    raw_mapping = col("written")
    members = strict_json.parse_members(col("json_text"))

    def build_index_map(members: Column) -> Column:
        integers = transform(
            members["value"], lambda value: strict_json.as_integer(value)
        )
        return _build_deduplicated_map(members["key"], integers)

    indexes = map_values(raw_mapping)
    is_valid = (array_size(indexes) > 0) & forall(
        indexes, lambda index: index.isNotNull()
    )
    names = transform(map_keys(raw_mapping), lambda name: normalize_name(name))
    fallback_mapping = nested_literal(fallback.mapping, "MAP<STRING, INT>")
    mapping = when(col("used_fallback"), fallback_mapping).otherwise(
        _build_deduplicated_map(names, indexes)
    )
    return (
        files_df.withColumn("written", let(members, build_index_map))
        .withColumn("used_fallback", ~is_valid.eqNullSafe(True))
        .select(
            "mapping_id",
            explode(mapping).alias("region", "region_index"),
            "used_fallback",
        )
    )


def mapping_impact(
    mappings_df: DataFrame, requests_df: DataFrame, grid: Grid
) -> DataFrame:
    """Count the requests each mapping would newly accept, newly reject, reindex or leave unchanged.

    Mappings come from ``load_mappings`` and are compared with ``grid``. Requests are pre-aggregated
    by region, so they are joined to the mappings once rather than once per file.
    """
    counts_df = requests_df.groupBy("region").agg(count("*").alias("requests"))
    baseline_df = materialize(
        encode_regions(counts_df, grid).withColumnRenamed("region_index", "in_use")
    )
    is_known = col("in_use").isNotNull()

    def count_requests_if(condition: Column) -> Column:
        return coalesce(F.sum(when(condition, col("requests"))), lit(0))

    baseline_accepted, baseline_bytes = baseline_df.agg(
        count_requests_if(is_known), F.sum(estimate_row_bytes())
    ).first()
    return (
        mappings_df.join(
            with_join_hint(baseline_df, baseline_bytes or 0, is_stored=True),
            "region",
            "left",
        )
        .groupBy("mapping_id", "used_fallback")
        .agg(
            count_requests_if(~is_known).alias("newly_accepted"),
            (baseline_accepted - count_requests_if(is_known)).alias("newly_rejected"),
            count_requests_if(col("region_index") != col("in_use")).alias("reindexed"),
            count_requests_if(col("region_index") == col("in_use")).alias("unchanged"),
        )
    )


def count_unknown_regions(df: DataFrame, grid: Grid) -> DataFrame:
    """Count rows per normalised ``region`` not in the mapping, with first and last seen times."""
    normalized_df = df.select(
        normalize_name(col("region"), grid.names).alias("region"), "received_at"
    )
    return (
        normalized_df.filter(
            col("region").isNotNull() & ~col("region").isin(grid.names)
        )
        .groupBy("region")
        .agg(
            count("*").alias("row_count"),
            F.min("received_at").alias("first_seen"),
            F.max("received_at").alias("last_seen"),
        )
    )


def count_readings_by_region(
    readings_df: DataFrame, expected_names: Sequence[str] = ()
) -> DataFrame:
    """Count readings with a timestamp and finite energy per normalised, non-empty region name."""
    valid_df = readings_df.filter(col("ts").isNotNull() & is_finite(col("energy")))
    by_region = valid_df.groupBy(
        normalize_name(col("region"), expected_names).alias("region")
    )
    return by_region.agg(count("*").alias("reading_count")).filter("region != ''")


def extend_mapping(
    grid: Grid, counts_df: DataFrame, ignored_names: Collection[str] = ()
) -> Grid:
    """Add new regions from ``count_readings_by_region`` to the grid, skipping ``ignored_names``.

    Existing indexes are unchanged. New indexes continue from the current maximum, ordered by
    descending reading count and then by code point. The mapping is configuration, so this fails
    rather than letting it grow beyond ``MAX_REGIONS``.
    """
    excluded_names = [*grid.names, *(name.strip().upper() for name in ignored_names)]
    sort_order = [desc("reading_count"), col("region")]
    new_regions_df = (
        counts_df.filter(~col("region").isin(excluded_names))
        .orderBy(*sort_order)
        .limit(MAX_REGIONS + 1)
    )
    rank = row_number().over(Window.orderBy(*sort_order)).cast("long")
    indexed_df = new_regions_df.select("region", rank + max(grid.indexes, default=-1))
    extended_grid = Grid.from_table(
        region_table(counts_df.sparkSession, grid).union(indexed_df), grid.bounds
    )
    if max(extended_grid.indexes, default=0) >= 2**31:
        raise OverflowError("The new regions' indexes do not fit 32 bits.")
    return extended_grid


def _build_deduplicated_map(keys: Column, values: Column) -> Column:
    """Build a map in which each duplicate key keeps its first position and last value."""

    def to_map(arrays: Column) -> Column:
        def get_last_value(key: Column) -> Column:
            position_from_end = array_position(arrays["backwards"], key).cast("int")
            return element_at(arrays["values"], -position_from_end)

        distinct_keys = array_distinct(arrays["keys"])
        return map_from_arrays(distinct_keys, transform(distinct_keys, get_last_value))

    arrays = struct(
        keys.alias("keys"), reverse(keys).alias("backwards"), values.alias("values")
    )
    return let(arrays, to_map)
