"""Tests for publishing and reading outputs, and for cleanup after a failed write or audit.

The malformed documents, mappings and CSV files are synthetic test data.
"""

import json
from dataclasses import replace

import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import assert_true, col

from loadcast import Bounds, Grid
from loadcast.models.ensemble import NoModelError
from loadcast.operators.cells import feature_grid
from loadcast.plans import features, history, lookups, releases, serving
from loadcast.sources.feature_csv import FEATURE_COLUMNS, read_features, write_features
from loadcast.sources.mappings import read_regions
from loadcast.sources.outputs import OutputFolder, read_quarantined, read_stored, store
from tests import awkward
from tests.support import assert_same_rows

JOB_FAILURE_EXCEPTIONS = (PySparkException, Py4JJavaError)


def ids(df):
    return sorted(row.id for row in df.collect())


def test_failed_write_preserves_previous_output_and_removes_staging_dir(
    spark, tmp_path
):
    store(spark.range(3), tmp_path / "table")
    with pytest.raises(JOB_FAILURE_EXCEPTIONS):
        store(
            spark.range(9).filter(assert_true(col("id") < 8).isNull()),
            tmp_path / "table",
        )
    assert ids(read_stored(spark, tmp_path / "table")) == [0, 1, 2]
    assert [entry.name for entry in tmp_path.iterdir()] == ["table"]


def test_overwrite_preserves_unmanaged_files_and_archives_previous_output(
    spark, tmp_path
):
    path = tmp_path / "table"
    store(spark.range(2), path)
    (path / "notes.txt").write_text("not ours")
    assert ids(store(spark.range(5, 6), path)) == [5]
    assert (path / "notes.txt").read_text() == "not ours"
    (superseded_path,) = OutputFolder(spark, path).superseded_paths()
    assert ids(spark.read.parquet(superseded_path)) == [0, 1]


def test_rerun_does_not_expose_duplicates_to_external_readers(
    spark, awkward_dir, tmp_path, background
):
    def run_twice(job):
        return [job(spark, awkward_dir, tmp_path) for _ in range(2)]

    publish_jobs = (lookups.precompute_lookup, lookups.publish_lookup_document)
    list(background.map(run_twice, (features.export_feature_grid, *publish_jobs)))

    csv_reader = spark.read.options(header=True, recursiveFileLookup=True)
    document = json.loads((tmp_path / "lookup_document" / "lookup.json").read_text())
    assert {
        csv_reader.csv(str(tmp_path / "feature_grid")).count(),
        spark.read.parquet(str(tmp_path / "lookup")).count(),
        pq.read_table(tmp_path / "lookup").num_rows,
        len(document["predictions"]),
    } == {len(awkward.REGIONS) * len(awkward.TIME_SLOTS)}
    assert len(list((tmp_path / "lookup_document").rglob("lookup.json"))) == 1


# Maps each corruption type to the entries that replace a single cell's entry.
CORRUPTION_CASES = {
    "missing_keys": [],
    "repeated_keys": [("9-3-7-NORTH", 1.0), ("9-3-7-NORTH", 1.0)],
    "stray_keys": [("9-3-7-NORTH", 1.0), ("09-3-7-NORTH", 1.0)],
    "null_keys": [("9-3-7-NORTH", None)],
}


def test_unknown_region_error_lists_regions_from_document(spark, awkward_dir, tmp_path):
    file = tmp_path / "lookup.json"
    file.write_text(
        awkward.make_release_document().replace('["NORTH"]', '["Z", 5, "A"]')
    )
    responses_df = serving.answer_requests_from_document(
        spark, awkward_dir, document=str(file)
    )
    errors = (
        responses_df.filter("error LIKE '%one of%'")
        .select("error")
        .distinct()
        .collect()
    )
    assert errors == [("region must be one of: A, Z",)]
    assert not responses_df.filter("status = 200").isEmpty()


def test_feature_csv_round_trips_special_region_names(spark, tmp_path):
    names = ['A,"B"', "Ö-2", "BACK\\SLASH", "#1", "TWO\nLINES", "NULL"]
    grid_df = feature_grid(
        spark, Grid.of(dict.fromkeys(names, -1), Bounds(day=(1, 1), month=(1, 1)))
    )
    output_dir = tmp_path / "features"
    write_features(grid_df.union(grid_df), output_dir)
    write_features(grid_df, output_dir)

    assert all(
        file.read_text().startswith(awkward.HEADER) for file in output_dir.glob("*.csv")
    )
    actual_df = read_features(spark, output_dir, multi_line=True)
    assert_same_rows(actual_df.collect(), grid_df.select(*FEATURE_COLUMNS).collect())


@pytest.mark.parametrize(
    "text",
    [
        "day,hour,month,region_index,region\n1,1,1,1,A\n",
        *(
            f"{awkward.HEADER}\n{line}\n"
            for line in ("1,x,1,1,A", "1,,1,1,A", "1,1,1,1,")
        ),
        *(f"{awkward.HEADER}\n{line}\n" for line in ("1,1,1,1", "1,1,1,1,A,B")),
    ],
)
def test_read_features_raises_on_malformed_csv(spark, tmp_path, text):
    (tmp_path / "features.csv").write_text(text)
    with pytest.raises(JOB_FAILURE_EXCEPTIONS):
        read_features(spark, str(tmp_path)).count()


@pytest.mark.parametrize(
    ("content", "expected"),
    [
        (
            b'{\n" south ": 3,\n"East": 3\n}\n',
            [("SOUTH", 3, False), ("EAST", 3, False)],
        ),
        (b'{"SOUTH": 3, "EAST": true}', [("NORTH", 0, True)]),
        (b'{"\xff": 3}', [("NORTH", 0, True)]),
        (b"", [("NORTH", 0, True)]),
        (None, [("NORTH", 0, True)]),
    ],
)
def test_read_regions_loads_entire_mapping_or_uses_fallback(
    spark, tmp_path, content, expected
):
    file = tmp_path / "mapping.json"
    if content is not None:
        file.write_bytes(content)
    assert_same_rows(
        read_regions(spark, file, Grid.of({"NORTH": 0})).collect(), expected
    )


def test_rejected_requests_are_quarantined_with_original_body(
    spark, awkward_dir, tmp_path
):
    result_df = serving.validate_requests(spark, awkward_dir, tmp_path)
    rejected = read_quarantined(spark, tmp_path / "requests").collect()
    bodies_by_id = {row[0]: row[-1] for row in awkward.TABLES["predict_requests"]}
    assert len(rejected) == result_df.filter("error IS NOT NULL").count() > 0
    assert all(
        row.error and row.body == bodies_by_id[row.request_id] for row in rejected
    )


def test_labelled_and_quarantined_counts_sum_to_input_count(
    spark, awkward_dir, tmp_path
):
    labelled_df = history.build_history_features(spark, awkward_dir, tmp_path)
    quarantined = read_quarantined(spark, tmp_path / "history_features").collect()
    assert labelled_df.count() + len(quarantined) == len(
        awkward.TABLES["load_readings"]
    )
    assert len({row.reason for row in quarantined}) == 3
    assert "NOWHERE" in {row.raw.region for row in quarantined}


def test_malformed_lines_and_files_with_invalid_headers_are_quarantined(
    spark, awkward_dir, tmp_path
):
    features.score_feature_files(spark, awkward_dir, tmp_path)
    quarantined_df = read_quarantined(spark, tmp_path / "feature_scores")
    expected = [("bad line", line) for line in awkward.MALFORMED_CSV_LINES] + [
        ("wrong header", text)
        for text in awkward.FEATURE_TEXTS
        if not text or text.splitlines()[0] != awkward.HEADER
    ]
    assert_same_rows(quarantined_df.select("fault", "text").collect(), expected)


def test_malformed_releases_are_quarantined(spark, awkward_dir, tmp_path):
    releases.load_lookup_documents(spark, awkward_dir, tmp_path)
    fault_counts_df = (
        read_quarantined(spark, tmp_path / "predictions").groupBy("fault").count()
    )
    expected = {"no text": 1, "not a JSON object": 5, "no predictions object": 3}
    assert dict(fault_counts_df.collect()) == expected


def test_forecast_overwrites_only_target_year(spark, awkward_dir, tmp_path):
    for year in (2024, 2025, 2024):
        lookups.forecast_calendar_year(spark, awkward_dir, tmp_path, year)
    forecast_df = spark.read.parquet(str(tmp_path / "forecast")).filter(
        "region = 'NORTH'"
    )
    assert dict(forecast_df.groupBy(F.year("ts")).count().collect()) == {
        2024: 366 * 24,
        2025: 365 * 24,
    }


@pytest.mark.parametrize(
    "job",
    [
        lookups.precompute_lookup,
        serving.answer_requests_live,
        features.score_feature_files,
        history.score_load_history,
    ],
)
def test_missing_model_raises_without_writing_output(spark, tables_with, tmp_path, job):
    with pytest.raises(NoModelError):
        job(spark, tables_with(model_nodes=[]), tmp_path)
    assert not list(tmp_path.iterdir())


@pytest.mark.parametrize("job", [serving.answer_requests_from_lookup])
def test_missing_lookup_raises_without_writing_output(
    spark, tables_with, tmp_path, job
):
    with pytest.raises(AnalysisException, match="lookup_entries"):
        job(spark, tables_with(lookup_entries=None), tmp_path)
    assert not list(tmp_path.iterdir())
