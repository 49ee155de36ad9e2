"""Read and write CSV feature files with headers, the format used for external scoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import assert_true, col, expr, regexp_extract

from loadcast.grid import FEATURE_COLS
from loadcast.sources.outputs import OutputFolder

FEATURE_COLUMNS = (*FEATURE_COLS, "region")
FEATURE_SCHEMA = "hour INT, day INT, month INT, region_index INT, region STRING"

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_features(df: DataFrame, path: str) -> None:
    """Write features as CSV files to the directory at ``path``, replacing the previous export."""
    with OutputFolder(df.sparkSession, path).replacement() as staging_dir:
        df.select(*FEATURE_COLUMNS).write.options(**_CSV_OPTIONS).csv(staging_dir)


def read_features(
    spark: SparkSession, path: str, multi_line: bool = False
) -> DataFrame:
    """Read CSV features from a directory or a single file.

    The scan fails on a header mismatch or a malformed or empty field. Set ``multi_line`` if region
    names may contain line breaks; this prevents Spark from splitting a file across tasks.
    """
    df = (
        spark.read.schema(FEATURE_SCHEMA)
        .options(
            **_CSV_OPTIONS, mode="FAILFAST", enforceSchema=False, multiLine=multi_line
        )
        .csv(str(path))
    )
    is_complete = expr(
        " AND ".join(f"{col_name} IS NOT NULL" for col_name in FEATURE_COLUMNS)
    )
    return df.filter(
        assert_true(is_complete, f"Empty field in the features at {path}.").isNull()
    )


def read_feature_texts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read each file as a row of file_id (null for non-numeric names), file_name and csv_text.

    This is the input to ``parse_feature_files``, where a malformed line does not affect the others.
    Each file is loaded into a single row, so this suits many files of up to a few megabytes each.
    """
    file_name = col("_metadata.file_name")
    file_id = regexp_extract(file_name, r"\A(-?[0-9]+)(\.|\z)", 1).try_cast("long")
    files_df = spark.read.text(str(input_dir), wholetext=True)
    return files_df.select(file_id, file_name, "value").toDF(
        "file_id", "file_name", "csv_text"
    )
