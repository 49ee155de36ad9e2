"""Parse and audit lookup documents, the JSON format in which a lookup is released.

Each document is a single row, so all operations are row-level and need no shuffle.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cache, partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_except,
    array_join,
    array_position,
    array_size,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    explode_outer,
    expr,
    forall,
    format_string,
    get,
    greatest,
    inline,
    lit,
    map_entries,
    map_from_entries,
    map_keys,
    map_values,
    sort_array,
    struct,
    transform,
    transform_values,
    when,
)

from loadcast.functions import strict_json
from loadcast.functions.cells import key_prefixes, extract_key_region
from loadcast.functions.expressions import pushdown_barrier, nested_literal, let
from loadcast.functions.numbers import finite_or_null
from loadcast.grid import CELL_COLS, DEFAULT_BOUNDS, Bounds
from loadcast.operators.cells import parse_lookup_keys

KEY_ERROR_COLUMNS = ("missing_keys", "stray_keys", "repeated_keys", "null_keys")

_MANIFEST_FIELDS_SCHEMA = "schema_version STRING, count STRING, features STRING, regions STRING, region_index STRING"


def parse_documents(documents_df: DataFrame, text_col: str = "json_text") -> DataFrame:
    """Add each document's parsed fields, with an error message in ``fault`` if it fails to load.

    A document loads if it is a JSON object whose ``predictions`` member is an object. In that case:

    * ``predictions`` maps each distinct key to its last value, or to null if that is not a finite
      number. Keys keep their source order unless ``repeated_keys`` is greater than 0.
    * ``covered`` contains the distinct names in region_index, without normalisation.
    * ``features``, ``regions`` and ``region_index`` hold marked values (see ``strict_json``). Like
      ``schema_version`` and ``stored_count``, they are null if missing or of the wrong type.

    Predictions are parsed directly as doubles. A document is reparsed with untyped predictions
    only if that fails.
    """
    return documents_df.select("*", inline(array(_parse_document(text_col))))


def explode_entries() -> Column:
    """Explode a parsed document's predictions into (``lookup_key``, ``prediction``) rows."""
    return explode("predictions").alias("lookup_key", "prediction")


def listed_regions() -> Column:
    """Return the strings in a parsed document's regions array, sorted by code point."""
    names = array_compact(transform("regions", strict_json.as_string))
    return sort_array(coalesce(names, array()))


def parse_loadable_documents(documents_df: DataFrame) -> DataFrame:
    """Parse documents, filter out those that fail to load, and drop the raw text."""
    return (
        parse_documents(documents_df).filter("fault IS NULL").drop("json_text", "fault")
    )


def describe_documents(parsed_df: DataFrame) -> DataFrame:
    """Return a health summary per release, using loaded counts rather than declared ones."""

    def as_string_array(values: Column) -> Column:
        strings = transform(values, strict_json.as_string)
        return when(forall(strings, lambda string: string.isNotNull()), strings)

    features = array_join(as_string_array(col("features")), ",")
    regions = array_join(sort_array(as_string_array(col("regions"))), ",")
    summary = {
        "features": coalesce(features, lit(",".join(CELL_COLS))),
        "regions": coalesce(regions, lit("")),
        "indexed_regions": array_size("covered"),
        "predictions_loaded": _key_count(),
    }
    is_loadable = col("fault").isNull()
    return parsed_df.select(
        "release_id",
        is_loadable.alias("loads"),
        *(when(is_loadable, value).alias(name) for name, value in summary.items()),
    )


def audit_documents(parsed_df: DataFrame, bounds: Bounds = DEFAULT_BOUNDS) -> DataFrame:
    """Add key counts and a ``passed`` flag to each document.

    To pass, a document must have exactly the expected keys, with no duplicates or null values.
    """

    def is_expected(key: Column) -> Column:
        return array_contains("covered", extract_key_region(key, bounds))

    counts = {
        "expected_keys": array_size("covered").cast("long") * bounds.slot_count,
        "distinct_keys": _key_count(),
        "null_keys": _key_count()
        - array_size(array_compact(map_values("predictions"))),
        "_found": array_size(F.filter(map_keys("predictions"), is_expected)),
    }
    return (
        parsed_df.select(
            "*",
            pushdown_barrier(*(count.alias(name) for name, count in counts.items())),
        )
        .selectExpr(
            "* EXCEPT (_found)",
            "expected_keys - _found AS missing_keys",
            "distinct_keys - _found AS stray_keys",
            "distinct_keys = expected_keys AS count_matches",
        )
        .withColumn(
            "passed", expr(f"expected_keys > 0 AND {' + '.join(KEY_ERROR_COLUMNS)} = 0")
        )
    )


def rejection_reason() -> Column:
    """Return the reason an audited document must not be deployed, or null if it passed."""
    key_errors = [
        when(col(name) > 0, format_string(f"%d {name.replace('_', ' ')}", name))
        for name in KEY_ERROR_COLUMNS
    ]
    no_regions = when(col("expected_keys") == 0, "no regions")
    return coalesce(
        "fault", when(~col("passed"), concat_ws(", ", no_regions, *key_errors))
    )


def unpack_documents(
    parsed_df: DataFrame, bounds: Bounds = DEFAULT_BOUNDS
) -> DataFrame:
    """Explode documents into one row per entry, with cell columns for well-formed keys.

    A document that failed to load produces a single row with its ``fault``.
    """
    entries = explode_outer("predictions").alias("lookup_key", "prediction")
    entries_df = parsed_df.select("release_id", "fault", entries)
    cells_df = parse_lookup_keys(
        entries_df.filter("lookup_key IS NOT NULL OR fault IS NOT NULL"), bounds
    )
    return cells_df.withColumns(
        {name: when(col("region") != "", col(name)) for name in CELL_COLS}
    )


def region_profiles(bounds: Bounds = DEFAULT_BOUNDS) -> Column:
    """Return a (``region``, ``profile``) struct for each covered region of a parsed document.

    A profile is an array of nullable predictions in slot order, so joins shuffle and compare one
    array instead of thousands of keyed rows. It is a simple slice if all of the region's keys are
    present in grid order, and empty if the region has no keys.
    """
    keys = map_keys("predictions")
    values = map_values("predictions")
    slot_count = bounds.slot_count
    prefixes = key_prefixes(bounds)
    rank_by_prefix = {prefix: rank for rank, prefix in enumerate(sorted(prefixes))}
    slot_order = nested_literal(
        [rank_by_prefix[prefix] for prefix in prefixes], "ARRAY<INT>"
    )

    def align_to_slots(expected_keys: Column, region_entries: Column) -> Column:
        missing_entries = transform(
            array_except(expected_keys, region_entries["key"]),
            lambda key: struct(
                key.alias("key"), lit(None).cast("double").alias("value")
            ),
        )
        slot_values = let(
            sort_array(concat(region_entries, missing_entries))["value"],
            lambda sorted_values: transform(
                slot_order, lambda rank: sorted_values[rank]
            ),
        )
        return when(array_size(region_entries) > 0, slot_values).otherwise(array())

    def build_profile(region: Column) -> Column:
        def matches_region(entry: Column) -> Column:
            return entry["key"].endswith(region) & (
                extract_key_region(entry["key"], bounds) == region
            )

        def get_values(expected_keys: Column) -> Column:
            start = greatest(array_position(keys, expected_keys[0]), lit(1)).cast("int")
            region_entries = F.filter(map_entries("predictions"), matches_region)
            in_grid_order = F.slice(keys, start, slot_count) == expected_keys
            aligned_values = let(region_entries, partial(align_to_slots, expected_keys))
            return when(in_grid_order, F.slice(values, start, slot_count)).otherwise(
                aligned_values
            )

        region_keys = transform(
            nested_literal(prefixes, "ARRAY<STRING>"),
            lambda prefix: concat(prefix, region),
        )
        return struct(
            region.alias("region"), let(region_keys, get_values).alias("profile")
        )

    return transform("covered", build_profile)


def _key_count() -> Column:
    return array_size(map_keys("predictions")).cast("long")


@cache
def _parse_document(text_col: str) -> Column:
    """Return the columns added by ``parse_documents`` as a single struct."""
    text = col(text_col)

    def extract_fields(document: Column) -> Column:
        error = (
            when(text.isNull(), "no text")
            .when(document.isNull(), "not a JSON object")
            .when(document["predictions"].isNull(), "no predictions object")
        )
        deduplicated = document["predictions"]
        region_index = document["region_index"]
        return struct(
            error.alias("fault"),
            deduplicated["predictions"].alias("predictions"),
            deduplicated["repeated_keys"].cast("long").alias("repeated_keys"),
            coalesce(array_distinct(region_index["key"]), array()).alias("covered"),
            strict_json.as_array(document["features"]).alias("features"),
            strict_json.as_array(document["regions"]).alias("regions"),
            region_index.alias("region_index"),
            strict_json.as_integer(document["schema_version"]).alias("schema_version"),
            strict_json.as_integer(document["count"], "long").alias("stored_count"),
        )

    def with_region_index(document: Column) -> Column:
        return document.withField(
            "region_index", strict_json.as_members(document["region_index"])
        )

    schema_prefix = f"{_MANIFEST_FIELDS_SCHEMA}, predictions"
    typed = strict_json.try_parse_object(text, f"{schema_prefix} MAP<STRING, DOUBLE>")
    untyped = strict_json.parse_object(text, f"{schema_prefix} STRING")
    parsed = coalesce(
        _convert_predictions(typed, _from_doubles),
        _convert_predictions(untyped, _from_marked),
    )
    return let(let(parsed, with_region_index), extract_fields)


def _convert_predictions(parsed: Column, convert: Callable[[Column], Column]) -> Column:
    """Return the parsed struct with its predictions converted, or null if parsing failed."""

    def apply_conversion(fields: Column) -> Column:
        document = fields.withField("predictions", convert(fields["predictions"]))
        return when(strict_json.is_sound(fields), document)

    return let(parsed, apply_conversion)


def _from_doubles(doubles: Column) -> Column:
    def deduplicate(predictions: Column) -> Column:
        return _deduplicate_keys(
            map_keys(predictions), map_entries(predictions), predictions
        )

    return let(
        transform_values(doubles, lambda _, value: finite_or_null(value)), deduplicate
    )


def _from_marked(marked: Column) -> Column:
    def with_finite_value(entry: Column) -> Column:
        return entry.withField("value", strict_json.as_finite(entry["value"]))

    def deduplicate(entries: Column) -> Column:
        return _deduplicate_keys(entries["key"], entries, map_from_entries(entries))

    return let(
        transform(strict_json.as_members(marked), with_finite_value), deduplicate
    )


def _deduplicate_keys(keys: Column, entries: Column, original_map: Column) -> Column:
    """Deduplicate entries by key, keeping the last value.

    Return a struct of ``predictions`` and ``repeated_keys``, or null if ``keys`` is null. Entries
    are sorted only when there are duplicates; otherwise ``original_map`` is used as is.
    """

    def with_position(entry: Column, position: Column) -> Column:
        return struct(
            entry["key"].alias("key"), position.alias("place"), entry.alias("member")
        )

    def drop_duplicates(sorted_entries: Column) -> Column:
        def is_superseded(entry: Column, position: Column) -> Column:
            return entry["key"].eqNullSafe(get(sorted_entries, position + 1)["key"])

        last_entries = F.filter(
            sorted_entries, lambda entry, position: ~is_superseded(entry, position)
        )
        duplicate_keys = array_distinct(F.filter(sorted_entries, is_superseded)["key"])
        return build_result(
            map_from_entries(last_entries["member"]), array_size(duplicate_keys)
        )

    def build_result(predictions: Column, duplicate_count: Column) -> Column:
        return struct(
            predictions.alias("predictions"), duplicate_count.alias("repeated_keys")
        )

    has_duplicates = array_size(array_distinct(keys)) < array_size(keys)
    sorted_entries = sort_array(transform(entries, with_position))
    deduplicated = when(has_duplicates, let(sorted_entries, drop_duplicates))
    return deduplicated.when(keys.isNotNull(), build_result(original_map, lit(0)))
