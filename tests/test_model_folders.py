"""Tests for jobs that read saved Spark ML model folders, using a plain Python reference."""

import io
import json
from collections import defaultdict
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PythonException

from loadcast.grid import FEATURE_COLS
from loadcast.models.ensemble import NoModelError
from loadcast.models.folders import MODEL_REGIONS, REJECTED_FOLDERS
from loadcast.plans import features, features_sql, models
from loadcast.sources.archives import restore_files
from loadcast.sources.outputs import read_quarantined
from tests import awkward
from tests.support import assert_same_rows, create_df, run_sql


def read_table_rows(data_dir, name):
    return [
        tuple(row.values())
        for row in pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
    ]


def read_model_if_valid(parts):
    try:
        (metadata,) = map(json.loads, parts["metadata"])
        tree_rows, node_rows = (
            [
                row
                for part in parts[name]
                for row in pq.read_table(io.BytesIO(part)).to_pylist()
            ]
            for name in ("treesMetadata", "data")
        )
    except (ValueError, pa.ArrowException):
        return None
    weights = {row["_1"]: row["_3"] for row in tree_rows}
    nodes = {
        (row["treeID"], row["nodeData"]["id"]): row["nodeData"] for row in node_rows
    }
    is_valid = (
        metadata["numFeatures"] == 4
        and set(weights)
        == {tree_id for tree_id, _ in nodes}
        == set(range(metadata["numTrees"]))
        != set()
        and all(node["split"]["numCategories"] == -1 for node in nodes.values())
    )
    return (
        SimpleNamespace(uid=metadata["uid"], weights=weights, nodes=nodes)
        if is_valid
        else None
    )


def compute_reference_score(model, feature_values):
    total = 0.0
    for tree_id, weight in model.weights.items():
        node = model.nodes[tree_id, 0]
        while node["leftChild"] >= 0:
            feature, (threshold,), _ = node["split"].values()
            child = (
                "leftChild" if feature_values[feature] <= threshold else "rightChild"
            )
            node = model.nodes[tree_id, node[child]]
        total += weight * node["prediction"]
    return total


@pytest.fixture(scope="module")
def archive(small_dir):
    folders = read_table_rows(small_dir, "model_folders")
    files = read_table_rows(small_dir, "model_files")
    parts = defaultdict(lambda: defaultdict(list))
    for folder_id, path, content in files:
        if "/part-" in path:
            parts[folder_id][path.partition("/")[0]].append(content)
    valid_models = {
        row[:2]: model
        for row in folders
        if (model := read_model_if_valid(parts[row[0]]))
    }
    latest = max(valid_models, key=lambda folder_key: folder_key[::-1])
    assert 1 < len(valid_models) < len(folders)
    return SimpleNamespace(
        folders=folders,
        files=files,
        sound=valid_models,
        id=latest[0],
        model=valid_models[latest],
    )


def test_import_loads_all_valid_model_nodes_and_is_idempotent(
    spark, small_dir, archive, tmp_path
):
    expected = []
    for folder_key, model in archive.sound.items():
        for (tree_id, node_id), node in model.nodes.items():
            feature, thresholds, _ = node["split"].values()
            node_fields = map(
                node.get, ("leftChild", "rightChild", "prediction", "gain", "rawCount")
            )
            split_fields = (
                tree_id,
                node_id,
                model.weights[tree_id],
                feature,
                sum(thresholds, 0.0),
            )
            expected.append((*folder_key, model.uid, *split_fields, *node_fields))

    assert_same_rows(
        models.import_model_folders(spark, small_dir, tmp_path).collect(), expected
    )
    written_paths = set(tmp_path.rglob("*"))
    assert models.import_model_folders(spark, small_dir, tmp_path).count() == len(
        expected
    )
    assert set(tmp_path.rglob("*")) == written_paths

    rejected = REJECTED_FOLDERS.scan(spark, tmp_path / "imported_models").collect()
    assert {row[:2] for row in rejected} == {row[:2] for row in archive.folders} - set(
        archive.sound
    )
    assert len({row.reason for row in rejected}) >= 4
    model_regions = MODEL_REGIONS.scan(spark, tmp_path / "imported_models").collect()
    assert {row.model_id for row in model_regions} == {
        folder_id for folder_id, _ in archive.sound
    }


def test_score_csv_folder_uses_latest_valid_model(
    spark, archive, tables_with, tmp_path
):
    data_dir = tables_with(model_folders=archive.folders, model_files=archive.files)
    scored = features.score_csv_folder(spark, data_dir, tmp_path).collect()

    _, lines = run_sql(features_sql.SCORED_LINES, data_dir)
    expected = [
        (n, archive.id, *line, compute_reference_score(archive.model, line))
        for n, *line, _ in lines
    ]
    assert_same_rows(scored, expected)
    quarantined = read_quarantined(spark, tmp_path / "folder_scores").collect()
    assert {row.text for row in quarantined if row.fault == "bad line"} == set(
        awkward.MALFORMED_CSV_LINES
    )
    assert sum(row.fault == "wrong header" for row in quarantined) == 3
    assert {
        row[name] for row in quarantined for name in (*FEATURE_COLS, "prediction")
    } == {None}


@pytest.mark.parametrize("job", [features.score_csv_folder])
def test_missing_or_invalid_model_raises_without_writing_output(
    spark, awkward_dir, tmp_path, job
):
    (tmp_path / "broken" / "data").mkdir(parents=True)
    for model_path in (None, tmp_path / "absent", tmp_path / "broken"):
        with pytest.raises(NoModelError):
            job(spark, awkward_dir, tmp_path / "out", model=model_path)
    assert not (tmp_path / "out").exists()


def test_restore_files_preserves_content_and_rejects_path_traversal(spark, tmp_path):
    files = [("a/b.gz", b"\xff\r"), ("empty", b""), ("none", None)]
    schema = "a STRING, b BINARY"
    restore_files(create_df(spark, files, schema), str(tmp_path / "ö x"))
    restored = {
        file.name: file.read_bytes() for file in tmp_path.rglob("*") if file.is_file()
    }
    assert restored == {"b.gz": b"\xff\r", "empty": b""}
    with pytest.raises(PythonException, match="leads out"):
        restore_files(
            create_df(spark, [("../out", b"")], schema), str(tmp_path / "other")
        )
