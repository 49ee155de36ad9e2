"""Parse CSV feature files stored as text rows. A malformed line does not affect other lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    expr,
    get,
    length,
    lit,
    posexplode,
    replace,
    split,
    when,
)

from loadcast.functions.expressions import pushdown_barrier
from loadcast.grid import FEATURE_COLS, Grid
from loadcast.operators.regions import encode_regions
from loadcast.sources.feature_csv import FEATURE_COLUMNS

_HEADER_PATTERN = rf"\A{','.join(FEATURE_COLUMNS)}(?:\r?\n|\z)"
_INTEGER_PATTERN = r'(?:[+-]?[0-9]+|"[+-]?[0-9]+")'
_NAME_PATTERN = r'(?:[^",][^,]*|"(?:[^"]|"")++")'
_LINE_PATTERN = rf"\A(?:{_INTEGER_PATTERN},){{{len(FEATURE_COLS)}}}{_NAME_PATTERN}\z"


def parse_feature_files(files_df: DataFrame) -> DataFrame:
    """Parse each ``csv_text`` into one row per non-empty line, with a 1-based ``line_no``.

    Valid lines have all five values. Malformed lines have a ``fault`` and their raw ``text``, as
    does the single row produced for a file with an invalid header. A valid header line has null
    values and no ``fault``.
    """
    metadata_cols = files_df.drop("csv_text").columns
    header_ok = coalesce(col("csv_text").rlike(_HEADER_PATTERN), lit(False))
    lines = when(col("header_ok"), split("csv_text", r"\r?\n")).otherwise(
        array("csv_text")
    )
    text = col("text")
    values = {
        name: expr(f"""try_cast(replace(get(fields, {index}), '"') AS INT)""")
        for index, name in enumerate(FEATURE_COLS)
    }
    name = get("fields", len(FEATURE_COLS))
    unquoted = replace(name.substr(lit(2), length(name) - 2), lit('""'), lit('"'))
    values["region"] = when(name.startswith('"'), unquoted).otherwise(name)

    is_valid = col("header_ok") & expr(
        " AND ".join(f"{name} IS NOT NULL" for name in values)
    )
    error = when(~col("header_ok"), "wrong header").when(
        ~is_valid & (col("pos") > 0), "bad line"
    )
    return (
        files_df.withColumn("header_ok", header_ok)
        .select(*metadata_cols, "header_ok", posexplode(lines).alias("pos", "text"))
        .filter("text != '' OR NOT header_ok")
        .withColumn(
            "fields", when(text.rlike(_LINE_PATTERN), split(text, ",", len(values)))
        )
        .select(
            "*",
            pushdown_barrier(*(value.alias(name) for name, value in values.items())),
        )
        .select(
            *metadata_cols,
            "header_ok",
            (col("pos") + 1).alias("line_no"),
            *(when(is_valid, col(name)).alias(name) for name in values),
            error.alias("fault"),
            when(error.isNotNull(), text).alias("text"),
        )
    )


def check_feature_lines(lines_df: DataFrame, grid: Grid) -> DataFrame:
    """Count valid and malformed lines per file.

    Also count valid lines that are out of range or whose region index differs from the grid's.
    """
    encoded_df = encode_regions(
        lines_df.withColumnRenamed("region_index", "written_index"), grid
    )
    is_valid = col("region").isNotNull()
    in_range = " AND ".join(
        f"{name} BETWEEN {low} AND {high}"
        for name, (low, high) in grid.bounds.ranges.items()
    )
    return encoded_df.groupBy("file_id", "header_ok").agg(
        count_if(is_valid).alias("good_lines"),
        count_if(expr("header_ok AND fault IS NOT NULL")).alias("bad_lines"),
        count_if(~expr(in_range)).alias("out_of_range_lines"),
        count_if(is_valid & ~expr("written_index <=> region_index")).alias(
            "mismatched_lines"
        ),
    )
