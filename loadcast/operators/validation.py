"""Parse and validate raw request bodies into typed cell columns or specific error messages.

These transformations never shuffle or fail on a malformed body. Other columns pass through, and
every step supports both streaming and batch DataFrames.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    explode,
    expr,
    isnull,
    lit,
    replace,
    rlike,
    struct,
    substring_index,
    when,
)

from loadcast.execution import with_join_hint
from loadcast.functions import strict_json
from loadcast.functions.expressions import pushdown_barrier, nested_literal, let
from loadcast.functions.names import normalize_name
from loadcast.functions.strict_json import BOOLEAN, NUMBER, STRING
from loadcast.grid import CALENDAR_COLS, CELL_COLS, DEFAULT_BOUNDS, Bounds, Grid
from loadcast.operators.cells import calendar_slots

# Error messages returned to callers, in the order the checks are applied.
NOT_AN_OBJECT_ERROR = "Expected JSON body with hour, day, month, and region."
MISSING_FIELDS_ERROR = "Missing required field(s): "
INTEGER_ERRORS = {
    "boolean": "{name} must be an integer, not a boolean.",
    "not_whole": "{name} must be a whole number.",
    "not_number": "{name} must be an integer.",
    "out_of_range": "{name} must be an integer between {low} and {high}.",
}
REGION_NOT_STRING_ERROR = "region must be a string."
REGION_UNKNOWN_ERROR = "region must be one of: "

# Request body templates for common JSON serializers, with the region name left empty.
_COMMON_LAYOUTS = (
    '{"hour":%1$d,"day":%2$d,"month":%3$d,"region":""}',
    '{"day":%2$d,"hour":%1$d,"month":%3$d,"region":""}',
    '{"hour": %1$d, "day": %2$d, "month": %3$d, "region": ""}',
    '{"hour": %1$d.0, "day": %2$d.0, "month": %3$d.0, "region": ""}',
    '{\n  "hour": %1$d,\n  "day": %2$d,\n  "month": %3$d,\n  "region": ""\n}\n',
)
_LAYOUT_ROW_BYTES = 256


def parse_requests(
    requests: DataFrame, bounds: Bounds = DEFAULT_BOUNDS, body_col: str = "body"
) -> DataFrame:
    """Add ``is_object`` and, for each of the four fields, its value and JSON type ``<name>_kind``.

    The type is null if the field is missing or null. hour, day and month are doubles, meaningful
    only if their JSON type is number; region is null unless it is a string.

    Most bodies match a common layout and take a fast path with a single hash lookup. The rest fall
    back to the JSON parser, which is several times more expensive. Both paths give the same result.
    """
    field_exprs = {"is_object": "coalesce(_parsed.is_object, true)"}
    for name in CELL_COLS:
        json_type = NUMBER if name in CALENDAR_COLS else STRING
        field_exprs[f"{name}_kind"] = (
            f"if(_parsed IS NULL, '{json_type}', _parsed.{name}_kind)"
        )
        field_exprs[name] = f"if(_parsed IS NULL, _{name}, _parsed.{name})"
    return (
        _match_common_layouts(requests, bounds, body_col)
        .withColumn("_parsed", when(isnull("_hour"), _parsed_fields(body_col)))
        .withColumns(_expressions(field_exprs))
        .drop("_parsed", *(f"_{name}" for name in CELL_COLS))
    )


def flag_missing(parsed: DataFrame, fields: Sequence[str] = CELL_COLS) -> DataFrame:
    """Add ``missing``: the names of all absent or null fields in declared order, or ''."""
    missing_sql = ", ".join(
        f"if({name}_kind IS NULL, '{name}', NULL)" for name in fields
    )
    return parsed.withColumn("missing", expr(f"concat_ws(', ', {missing_sql})"))


def coerce_ints(parsed: DataFrame, bounds: Bounds = DEFAULT_BOUNDS) -> DataFrame:
    """Cast hour, day and month to integers, or to null with the reason in ``<name>_fault``."""
    error_exprs = {
        f"{name}_fault": f"""CASE
            WHEN {name}_kind IS NULL THEN 'missing'
            WHEN {name}_kind = '{BOOLEAN}' THEN 'boolean'
            WHEN {name}_kind != '{NUMBER}' THEN 'not_number'
            WHEN isnan({name}) OR {name} != rint({name}) THEN 'not_whole'
            WHEN {name} < {low} OR {name} > {high} THEN 'out_of_range' END"""
        for name, (low, high) in bounds.ranges.items()
    }
    cast_exprs = {
        name: f"if({name}_fault IS NULL, int({name}), NULL)" for name in CALENDAR_COLS
    }
    return parsed.withColumns(_expressions(error_exprs)).withColumns(
        _expressions(cast_exprs)
    )


def normalize_regions(
    parsed: DataFrame, expected_names: Sequence[str] = ()
) -> DataFrame:
    """Normalize region names and flag missing or non-string values in ``region_fault``."""
    error_sql = "CASE WHEN region_kind IS NULL THEN 'missing' WHEN region IS NULL THEN 'not_string' END"
    return parsed.withColumns(
        {
            "region": normalize_name(col("region"), expected_names),
            "region_fault": expr(error_sql),
        }
    )


def check_regions(normalized: DataFrame, grid: Grid) -> DataFrame:
    """Set ``region_fault`` to 'unknown' for names that are not in the region mapping."""
    error_code = when(~col("region").isin(grid.names), "unknown")
    return normalized.withColumn("region_fault", coalesce("region_fault", error_code))


def diagnose_fields(
    requests: DataFrame, grid: Grid, body_col: str = "body"
) -> DataFrame:
    """Validate each field independently, adding is_object, missing, values and error codes."""
    checked = flag_missing(parse_requests(requests, grid.bounds, body_col))
    checked = coerce_ints(checked, grid.bounds)
    checked = check_regions(normalize_regions(checked, grid.names), grid)
    result_cols = [
        "is_object",
        "missing",
        *CELL_COLS,
        *(f"{name}_fault" for name in CELL_COLS),
    ]
    return checked.select(*requests.columns, pushdown_barrier(*result_cols))


@cache
def format_error(bounds: Bounds = DEFAULT_BOUNDS) -> Column:
    """Return the first error for a ``diagnose_fields`` row, skipping the unknown-region check."""
    error = when(~col("is_object"), NOT_AN_OBJECT_ERROR).when(
        col("missing") != "", concat(lit(MISSING_FIELDS_ERROR), "missing")
    )
    for name, (low, high) in bounds.ranges.items():
        error_code = col(f"{name}_fault")
        messages = {
            code: template.format(name=name, low=low, high=high)
            for code, template in INTEGER_ERRORS.items()
        }
        error = error.when(
            error_code.isNotNull(),
            nested_literal(messages, "MAP<STRING, STRING>")[error_code],
        )
    return error.when(col("region_fault") == "not_string", REGION_NOT_STRING_ERROR)


def validate_requests(
    requests: DataFrame,
    grid: Grid,
    body_col: str = "body",
    listed: Sequence[str] | None = None,
) -> DataFrame:
    """Populate either the cell columns or the first ``error`` for each request, never both.

    The unknown-region error lists the grid's regions, unless ``listed`` overrides them.
    """
    region_names = ", ".join(grid.names if listed is None else listed)
    region_error = when(
        expr("region_fault = 'unknown'"), REGION_UNKNOWN_ERROR + region_names
    )
    cell_exprs = [
        expr(f"if(error IS NULL, {name}, NULL) AS {name}") for name in CELL_COLS
    ]
    return (
        diagnose_fields(requests, grid, body_col)
        .withColumn("error", coalesce(format_error(grid.bounds), region_error))
        .select(*requests.columns, *cell_exprs, "error")
    )


def well_formed_requests(
    requests: DataFrame, grid: Grid, body_col: str = "body"
) -> DataFrame:
    """Return requests that pass the format checks, with cell columns. Regions may be unknown."""
    diagnosed = diagnose_fields(requests, grid, body_col).filter("is_object")
    return diagnosed.dropna(subset=list(CELL_COLS)).select(
        *requests.columns, *CELL_COLS
    )


def accepted_requests(
    requests: DataFrame, grid: Grid, body_col: str = "body"
) -> DataFrame:
    """Return requests that pass every check in ``validate_requests``, with cell columns."""
    return well_formed_requests(requests, grid, body_col).filter(
        col("region").isin(grid.names)
    )


@cache
def _parsed_fields(body_col: str) -> Column:
    """Parse an arbitrary body into a struct of the columns added by ``parse_requests``."""

    def build_struct(members: Column) -> Column:
        columns = [strict_json.is_sound(members).alias("is_object")]
        for name in CELL_COLS:
            decode = (
                strict_json.as_number
                if name in CALENDAR_COLS
                else strict_json.as_string
            )
            json_type = strict_json.kind_of(members[name])
            columns += [
                json_type.alias(f"{name}_kind"),
                decode(members[name]).alias(name),
            ]
        return struct(*columns)

    schema = ", ".join(f"{name} STRING" for name in CELL_COLS)
    return let(strict_json.parse_object(col(body_col), schema), build_struct)


def _match_common_layouts(
    requests: DataFrame, bounds: Bounds, body_col: str
) -> DataFrame:
    """Extract the last string as ``_region``; add calendar values if the rest matches a layout."""
    templates = explode(nested_literal(_COMMON_LAYOUTS, "ARRAY<STRING>"))
    layouts = (
        calendar_slots(requests.sparkSession, bounds)
        .withColumn("text", templates)
        .selectExpr(
            "format_string(text, hour, day, month) AS _layout",
            *(f"{name} AS _{name}" for name in CALENDAR_COLS),
        )
    )
    layouts = with_join_hint(
        layouts, bounds.slot_count * len(_COMMON_LAYOUTS) * _LAYOUT_ROW_BYTES
    )
    needs_no_decoding = rlike("_region", lit(r"\A[^\\\x00-\x1f]*\z"))
    body_without_region = replace(
        body_col, expr("""'"' || _region || '"'"""), lit('""')
    )
    last_string = substring_index(substring_index(body_col, '"', -2), '"', 1)
    return (
        requests.withColumn("_region", last_string)
        .join(
            layouts,
            when(needs_no_decoding, body_without_region) == col("_layout"),
            "left",
        )
        .drop("_layout")
    )


def _expressions(sql_exprs: Mapping[str, str]) -> dict[str, Column]:
    return {name: expr(sql) for name, sql in sql_exprs.items()}
