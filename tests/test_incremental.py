"""Tests that merges and streams reach the same state regardless of batching, order or failures."""

import random
from datetime import timedelta
from itertools import count

import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from loadcast.operators.answers import predict_lookup
from loadcast.plans import history_sql, releases_sql, serving_sql
from loadcast.sources.merges import AnswerLog, CurrentLookup, ScoredHistory
from loadcast.sources.outputs import store
from loadcast.sources.tables import LOOKUP_ENTRIES, READINGS, RELEASES, REQUESTS
from tests import awkward
from tests.support import create_arrow_table, assert_same_rows, create_df, run_sql


def split_into_random_batches(table):
    """Return three random batches that split up duplicates, revisions and consecutive hours."""
    rows = list(awkward.TABLES[table.name])
    random.Random(4).shuffle(rows)
    return [rows[start::3] for start in range(3)]


def write_input_batch(input_dir, table, rows):
    input_dir.mkdir(exist_ok=True)
    pq.write_table(create_arrow_table(rows, table.schema), input_dir / "_incoming")
    (input_dir / "_incoming").rename(
        input_dir / f"{len(list(input_dir.iterdir()))}.parquet"
    )


def assert_matches_sql(actual_df, sql, data_dir):
    columns, expected = run_sql(sql, data_dir)
    assert expected
    assert_same_rows(actual_df.select(*columns).collect(), expected)


MERGE_CASES = {
    "answers": (REQUESTS, AnswerLog, "served_lookup", serving_sql.ANSWER_LOG),
    "readings": (
        READINGS,
        lambda spark, path: ScoredHistory(spark, path, "month"),
        "serving_scores",
        history_sql.LATEST_REVISIONS,
    ),
    "releases": (RELEASES, CurrentLookup, "grid", releases_sql.MERGED_LOOKUP),
}


def test_task_retries_do_not_lose_or_duplicate_rows(spark, inputs, tmp_path):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("made-up loss of a task")

    def inject_failure(df):
        return df.mapInArrow(fail_on_first_attempt, df.schema)

    responses_df = store(
        predict_lookup(inject_failure(inputs.requests), inputs.served_lookup),
        tmp_path / "all",
    )
    history = ScoredHistory(spark, tmp_path, "month")
    for _ in range(2):
        history.merge(inject_failure(inputs.readings), inputs.serving_scores)

    assert_matches_sql(responses_df, serving_sql.LOOKUP_ANSWERS, inputs.data_dir)
    assert_matches_sql(history.read(), history_sql.LATEST_REVISIONS, inputs.data_dir)


def read_appended_rows(spark, before_df, after_df):
    """Read the files added between two table snapshots, asserting that none were removed."""
    assert set(before_df.inputFiles()) < set(after_df.inputFiles())
    new_files = set(after_df.inputFiles()) - set(before_df.inputFiles())
    return spark.read.parquet(*new_files, recursiveFileLookup=True)


def test_late_revision_appends_two_rows_without_rewriting_files(
    spark, inputs, tmp_path
):
    history = ScoredHistory(spark, tmp_path)
    arrival_time = awkward.START + timedelta(days=90)
    history.merge(inputs.readings, inputs.serving_scores)
    before_df = history.read()
    (old,) = before_df.filter("meter_id = 7").collect()
    batch = [
        (9000, 7, old.ts, "NORTH", 21.0, arrival_time),
        (9001, 8, old.ts, "NORTH", 1.0, old.ts),
    ]

    history.merge(create_df(spark, batch, READINGS.schema), inputs.serving_scores)

    appended_df = read_appended_rows(spark, before_df, history.read()).select(
        "reading_id", "retired"
    )
    assert_same_rows(appended_df.collect(), [(old.reading_id, True), (9000, False)])
    (updated,) = history.read().subtract(before_df).collect()
    assert (updated.reading_id, updated.energy) == (9000, 21.0)
    current_rows = history.read().collect()
    history.compact()
    assert_same_rows(history.read().collect(), current_rows)
    assert history.table.read().count() == len(current_rows) == before_df.count()
