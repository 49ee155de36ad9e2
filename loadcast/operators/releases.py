"""Transformations over the lookup release archive.

``releases`` is the output of ``parse_loadable_documents``. The archive is unbounded, so DataFrames
derived from it are only broadcast after their size has been measured.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    array_size,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    explode,
    expr,
    flatten,
    get,
    inline,
    inline_outer,
    lit,
    max_by,
    octet_length,
    when,
)

from loadcast.execution import (
    ROW_OVERHEAD_BYTES,
    with_join_hint,
    materialize,
    with_measured_join_hint,
)
from loadcast.functions.cells import epoch_micros, lookup_key, slot_number
from loadcast.functions.metrics import cell_rmse
from loadcast.grid import DEFAULT_BOUNDS, Bounds, Grid
from loadcast.operators.answers import OUTCOME_COLUMNS, with_outcome
from loadcast.operators.cells import feature_grid, parse_lookup_keys
from loadcast.operators.documents import (
    explode_entries,
    listed_regions,
    parse_loadable_documents,
    region_profiles,
)
from loadcast.operators.ordering import as_of_join, latest_by, with_lag
from loadcast.operators.validation import (
    REGION_UNKNOWN_ERROR,
    diagnose_fields,
    format_error,
)

RELEASE_ORDER = ("published_at", "release_id")


def release_entries(releases: DataFrame) -> DataFrame:
    """Explode each release into one row per lookup key with a non-null prediction."""
    return releases.select(*RELEASE_ORDER, explode_entries()).filter(
        "prediction IS NOT NULL"
    )


def newest_per_key(entries: DataFrame) -> DataFrame:
    return latest_by(entries, ["lookup_key"], RELEASE_ORDER)


def get_latest_cell_entries(releases: DataFrame, grid: Grid) -> DataFrame:
    """Return the latest non-null entry for each grid cell, matching on the exact lookup key.

    The release order is packed into a single decimal sort key. Unlike a struct, this lets Spark use
    hash aggregation instead of sorting the thousands of entries in every release.
    """
    grid_keys = feature_grid(releases.sparkSession, grid).select(
        lookup_key().alias("lookup_key")
    )
    published_micros = epoch_micros("published_at").cast("decimal(18)")
    sort_key = published_micros * lit(Decimal(2**64)) + col("release_id")
    latest_aggs = (
        max_by(name, "place").alias(name) for name in (*RELEASE_ORDER, "prediction")
    )
    return (
        releases.withColumn("place", sort_key)
        .select(*RELEASE_ORDER, "place", explode_entries())
        .filter("prediction IS NOT NULL")
        .join(with_join_hint(grid_keys, grid.table_bytes()), "lookup_key", "left_semi")
        .groupBy("lookup_key")
        .agg(*latest_aggs)
    )


def get_latest_region_entries(
    candidates: DataFrame, documents: DataFrame, bounds: Bounds = DEFAULT_BOUNDS
) -> DataFrame:
    """Return each region's entries from the latest candidate release that lists it in ``covered``.

    Releases are selected by their manifests, so only the selected ``documents`` are parsed.
    """
    coverage = candidates.select(*RELEASE_ORDER, explode("covered").alias("region"))
    latest_releases = (
        latest_by(coverage, ["region"], RELEASE_ORDER)
        .groupBy("release_id")
        .agg(collect_list("region").alias("won"))
    )
    parsed = parse_loadable_documents(
        documents.join(with_measured_join_hint(latest_releases), "release_id")
    )
    return (
        parse_lookup_keys(
            parsed.select(*RELEASE_ORDER, "won", explode_entries()), bounds
        )
        .filter("array_contains(won, region)")
        .select("lookup_key", "region", "prediction", *RELEASE_ORDER)
    )


def evaluate_releases(
    releases: DataFrame, cell_stats: DataFrame, grid: Grid
) -> DataFrame:
    """Compute coverage and RMSE per release and region from the output of ``summarize_cells``."""
    observed = cell_stats.withColumns(
        {
            "lookup_key": lookup_key(),
            "region_readings": F.sum("reading_count").over(
                Window.partitionBy("region")
            ),
        }
    )
    return (
        release_entries(releases)
        .join(with_join_hint(observed, 2 * grid.table_bytes()), "lookup_key")
        .groupBy("release_id", "region")
        .agg(
            F.sum("reading_count").alias("reading_count"),
            (F.sum("reading_count") / F.max("region_readings")).alias("coverage"),
            cell_rmse(col("prediction")).alias("rmse"),
        )
    )


def release_changes(releases: DataFrame, bounds: Bounds = DEFAULT_BOUNDS) -> DataFrame:
    """Compare each release's values per covered region with that region's previous release."""
    profiles = materialize(
        releases.select(*RELEASE_ORDER, inline(region_profiles(bounds)))
    )
    release_pairs = with_lag(
        profiles.drop("profile"),
        "region",
        RELEASE_ORDER,
        "release_id",
        "previous_release_id",
    )
    current = profiles.selectExpr("release_id", "region", "profile AS now")
    previous = profiles.selectExpr(
        "release_id AS previous_release_id", "region", "profile AS before"
    )
    profile_pairs = (
        release_pairs.join(current.hint("merge"), ["release_id", "region"])
        .join(previous.hint("merge"), ["previous_release_id", "region"], "left")
        .withColumn("before", coalesce("before", array()))
    )
    group_cols = ["release_id", "region", "previous_release_id"]
    return (
        profile_pairs.select(*group_cols, inline_outer(arrays_zip("now", "before")))
        .groupBy(*group_cols)
        .agg(
            expr("count_if(now IS NOT NULL AND before IS NULL) AS added_keys"),
            expr("count_if(now IS NULL AND before IS NOT NULL) AS removed_keys"),
            expr("count_if(now != before) AS changed_keys"),
            expr("avg(abs(now - before)) AS mean_abs_change"),
            expr("max(abs(now - before)) AS max_abs_change"),
        )
    )


def replay_requests(
    requests: DataFrame, releases: DataFrame, bounds: Bounds = DEFAULT_BOUNDS
) -> DataFrame:
    """Replay each request against the release that was active when it was received.

    The release's region_index defines the known regions, and its regions array supplies the names
    in the error message. Requests received before the first release get a null status.

    Requests are parsed before the single as-of join, so only typed fields can be shuffled, not raw
    bodies. Each release is one row with a profile per region.
    """
    profiles = region_profiles(bounds)["profile"].alias("profiles")
    region_names = array_join(listed_regions(), ", ").alias("listed")
    release_profiles = releases.select(
        *RELEASE_ORDER, "covered", profiles, region_names
    )
    row_bytes = octet_length(concat_ws("", "listed", "covered")) + ROW_OVERHEAD_BYTES
    row_bytes += (
        array_size(flatten("profiles")) * 9 + array_size("covered") * ROW_OVERHEAD_BYTES
    )

    passthrough_cols = requests.drop("body").columns
    diagnosed = diagnose_fields(requests, Grid((), bounds)).drop("body")
    timeline = latest_by(release_profiles, ["published_at"], ["release_id"])
    region_pos = array_position("covered", col("region")).cast("int") - 1
    region_error = when(region_pos < 0, concat(lit(REGION_UNKNOWN_ERROR), "listed"))
    prediction = get(get("profiles", region_pos), slot_number(bounds))
    responses = with_outcome(
        as_of_join(diagnosed, "received_at", timeline, "published_at", row_bytes)
        .withColumn("error", coalesce(format_error(bounds), region_error))
        .withColumn("prediction", when(col("error").isNull(), prediction))
    )
    has_release = col("release_id").isNotNull()
    outcome_cols = (
        when(has_release, col(name)).alias(name) for name in OUTCOME_COLUMNS
    )
    return responses.select(*passthrough_cols, "release_id", *outcome_cols)
