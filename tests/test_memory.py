"""Tests for loading the release archive with a small heap and a user-created SparkSession."""

import json
import subprocess
import sys
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests import awkward

RELEASE_COUNT = 4200
SCRIPT = """
import sys
from pyspark.sql import SparkSession
from loadcast.sources.tables import RELEASES

settings = {"spark.driver.memory": "512m", "spark.ui.enabled": "false"}
spark = SparkSession.builder.master("local[1]").config(map=settings).getOrCreate()
data_dir, size = sys.argv[1], "octet_length(json_text) AS size"
at_rest = RELEASES.scan(spark, data_dir).selectExpr(size)
arriving = RELEASES.watch(spark, RELEASES.path(data_dir)).selectExpr(size)
writer = arriving.writeStream.format("memory").queryName("arrived")
writer.option("checkpointLocation", f"{data_dir}/checkpoint").start().processAllAvailable()
totals = [rows.groupBy().sum().first()[0] for rows in (at_rest, spark.table("arrived"))]
print(*totals, spark.conf.get("spark.sql.parquet.columnarReaderBatchSize"))
"""
UNPACKING_SCRIPT = """
import sys
from pyspark.sql import SparkSession
from loadcast.plans.releases import load_lookup_documents
from loadcast.sources.outputs import read_quarantined

folder = sys.argv[1]
settings = {
    "spark.driver.memory": "512m",
    "spark.ui.enabled": "false",
    "spark.eventLog.enabled": "true",
    "spark.eventLog.dir": f"{folder}/events",
    "spark.eventLog.compress": "false",
    "spark.eventLog.rolling.enabled": "false",
}
spark = SparkSession.builder.master("local[1]").config(map=settings).getOrCreate()
loaded = load_lookup_documents(spark, folder, folder)
writers = loaded.sparkSession.conf.get("spark.sql.maxConcurrentOutputFileWriters")
print(loaded.count(), read_quarantined(spark, f"{folder}/predictions").count(), writers)
spark.stop()
"""


def test_batch_and_streaming_reads_of_large_row_group_fit_in_small_heap(tmp_path):
    text = awkward.make_release_document([f"REGION-{i}" for i in range(5)])
    releases = {
        "release_id": range(RELEASE_COUNT),
        "published_at": [datetime(2024, 1, 1)] * RELEASE_COUNT,
        "json_text": pa.DictionaryArray.from_arrays([0] * RELEASE_COUNT, [text]),
    }
    table_dir = tmp_path / "lookup_documents.parquet"
    table_dir.mkdir()
    pq.write_table(pa.table(releases), table_dir / "all.parquet")

    command = [sys.executable, "-c", SCRIPT, tmp_path]
    repo_root = Path(__file__).parents[1]
    result = subprocess.run(
        command, cwd=repo_root, capture_output=True, text=True, timeout=300
    )

    expected_bytes = str(RELEASE_COUNT * len(text))
    assert result.stdout.split()[-3:] == [
        expected_bytes,
        expected_bytes,
        "4096",
    ], result.stderr[-2000:]


def test_exploded_predictions_are_written_without_buffering_or_spilling(tmp_path):
    documents = [None, *[awkward.make_release_document(["NORTH", "SOUTH"])] * 40]
    releases = {"release_id": range(len(documents)), "json_text": documents}
    pq.write_table(pa.table(releases), tmp_path / "lookup_documents.parquet")
    (tmp_path / "events").mkdir()

    command = [sys.executable, "-c", UNPACKING_SCRIPT, tmp_path]
    repo_root = Path(__file__).parents[1]
    result = subprocess.run(
        command, cwd=repo_root, capture_output=True, text=True, timeout=300
    )

    assert result.stdout.split()[-3:] == [
        str(80 * len(awkward.TIME_SLOTS)),
        "1",
        "0",
    ], result.stderr[-2000:]
    (event_log,) = (tmp_path / "events").glob("local-*")
    events = map(json.loads, event_log.read_text().splitlines())
    task_metrics = [
        event["Task Metrics"] for event in events if "Task Metrics" in event
    ]
    assert max(metrics["Peak Execution Memory"] for metrics in task_metrics) < 2**20
    assert not any(metrics["Disk Bytes Spilled"] for metrics in task_metrics)
