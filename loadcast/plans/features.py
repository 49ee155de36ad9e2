"""Jobs that export, validate and score CSV feature files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, isnull, lit, when

from loadcast.execution import new_unique_path
from loadcast.grid import FEATURE_COLS, Grid
from loadcast.operators.cells import feature_grid, grid_position
from loadcast.operators.feature_files import check_feature_lines, parse_feature_files
from loadcast.operators.regions import encode_regions
from loadcast.operators.scoring import score_saved, score_unchecked
from loadcast.plans.inputs import Inputs, output_path
from loadcast.sources.archives import restore_feature_files
from loadcast.sources.feature_csv import (
    FEATURE_COLUMNS,
    read_feature_texts,
    read_features,
    write_features,
)
from loadcast.sources.outputs import store_with_quarantine
from loadcast.sources.tables import FEATURE_FILES


def export_feature_grid(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the full feature grid as CSV with a header for external scoring, and read it back."""
    grid = Inputs(spark, data_dir).grid
    cells = _export_and_reload(
        feature_grid(spark, grid), grid, output_path(spark, out_dir, "feature_grid")
    )
    return cells.withColumn("grid_position", grid_position(grid))


def export_request_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write one CSV line per accepted request, then reload and count lines by feature values."""
    inputs = Inputs(spark, data_dir)
    encoded = encode_regions(inputs.accepted_requests, inputs.grid)
    lines = _export_and_reload(
        encoded, inputs.grid, output_path(spark, out_dir, "request_features")
    )
    return lines.groupBy(*FEATURE_COLUMNS).agg(count("*").alias("line_count"))


def check_feature_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema violations, out-of-range values and region mapping mismatches per file."""
    inputs = Inputs(spark, data_dir)
    return check_feature_lines(
        parse_feature_files(inputs.read(FEATURE_FILES)), inputs.grid
    )


def score_feature_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Score valid feature file lines; quarantine malformed lines and files with invalid headers."""
    inputs = Inputs(spark, data_dir)
    lines = parse_feature_files(inputs.read(FEATURE_FILES)).filter(
        "line_no > 1 OR NOT header_ok"
    )
    scored = score_unchecked(lines.drop("header_ok"), inputs.serving_model)
    stored = store_with_quarantine(
        scored, output_path(spark, out_dir, "feature_scores"), "fault"
    )
    return stored.select("file_id", *FEATURE_COLUMNS, "prediction")


def score_csv_folder(
    spark: SparkSession,
    data_dir: str | None = None,
    out_dir: str | None = None,
    csv_folder: str | None = None,
    model: str | None = None,
) -> DataFrame:
    """Score a folder of CSV feature files with a saved Spark ML model; quarantine invalid records.

    If ``csv_folder`` is omitted, the archived feature files are restored and scored. ``model``
    defaults to the latest valid model folder in the archive.
    """
    inputs = Inputs(spark, data_dir, model)
    model_folder = inputs.model_folder()
    csv_folder = csv_folder or restore_feature_files(
        inputs.read(FEATURE_FILES), new_unique_path(spark, "feature_files")
    )
    lines = parse_feature_files(read_feature_texts(spark, csv_folder))
    lines = lines.filter("line_no > 1 OR NOT header_ok").drop("header_ok")
    # Spark ML rejects nulls, so invalid lines are zero-filled for scoring and then reset to null.
    scored = score_saved(
        lines.fillna(0, list(FEATURE_COLS)), model_folder.path
    ).withColumns(
        {
            name: when(isnull("fault"), col(name))
            for name in (*FEATURE_COLS, "prediction")
        }
    )
    scored = scored.withColumn("folder_id", lit(model_folder.model_id).cast("long"))
    stored = store_with_quarantine(
        scored, output_path(spark, out_dir, "folder_scores"), "fault"
    )
    return stored.select("file_id", "folder_id", *FEATURE_COLUMNS, "prediction")


def _export_and_reload(rows: DataFrame, grid: Grid, path: str) -> DataFrame:
    multi_line = any("\n" in name or "\r" in name for name in grid.names)
    write_features(rows, path)
    return read_features(rows.sparkSession, path, multi_line)
