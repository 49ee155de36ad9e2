"""Physical plan tests for shuffles, broadcasts, JSON parsing and scans."""

import re
from types import SimpleNamespace

import pytest

from loadcast import execution
from loadcast.functions.cells import slot_fields
from loadcast.operators import ordering
from loadcast.operators import releases as release_operators
from loadcast.operators.answers import (
    predict_live,
    predict_lookup,
    predict_with_fallback,
)
from loadcast.operators.documents import audit_documents, parse_loadable_documents
from loadcast.operators.lookup import lookup_predictions
from loadcast.operators.validation import accepted_requests, parse_requests
from loadcast.plans import (
    features,
    history,
    models,
    regions,
    releases,
    serving,
    traffic,
)
from loadcast.sources.merges import AnswerLog
from loadcast.sources.tables import RELEASES, REQUESTS
from tests.support import get_physical_plan

# The JVM interprets methods above this bytecode size instead of JIT-compiling them.
JIT_LIMIT_BYTES = 8000

REPORTS = [
    serving.answer_with_live_fallback,
    traffic.request_outcomes_daily,
    traffic.caller_rejection_report,
    traffic.lookup_miss_report,
    traffic.shadow_score_requests,
    regions.mapping_change_impact,
    regions.unknown_region_report,
    features.check_feature_files,
    releases.evaluate_lookup_releases,
    releases.lookup_release_changes,
    releases.replay_requests_by_release,
    history.worst_predicted_readings,
    history.prediction_bands,
    models.error_by_tree_count,
    models.explain_grid_predictions,
]


def test_prediction_does_not_shuffle_requests(spark, inputs):
    requests_df = REQUESTS.scan(spark, inputs.data_dir)
    lookup = inputs.served_lookup.pinned()
    for responses_df in (
        predict_lookup(requests_df, lookup),
        predict_live(requests_df, inputs.serving_model, inputs.grid),
        predict_with_fallback(requests_df, lookup, inputs.serving_model),
    ):
        assert not re.search(r"\bExchange", get_physical_plan(responses_df))


def test_filters_are_pushed_down_without_duplicate_parsing(spark, inputs):
    accepted_df = accepted_requests(REQUESTS.scan(spark, inputs.data_dir), inputs.grid)
    plan = get_physical_plan(
        accepted_df.where("hour > 3 AND caller_id = 2").select("region")
    )
    baseline_plan = get_physical_plan(
        parse_requests(REQUESTS.scan(spark, inputs.data_dir))
    )
    assert plan.count("regexp_extract(body") == 1
    assert plan.count("from_json(") == baseline_plan.count("from_json(")
    assert "EqualTo(caller_id,2)" in plan
    assert "ReadSchema: struct<caller_id:bigint,body:string>" in plan


def test_release_audit_does_not_shuffle(spark, inputs):
    audit_df = audit_documents(
        parse_loadable_documents(RELEASES.scan(spark, inputs.data_dir))
    )
    assert "Exchange" not in get_physical_plan(audit_df)


def test_list_regions_scans_source_table_and_ranks_by_code_point(spark, tables_with):
    names = ["A-1", "A1", "Z", "Ö", "\uff21", "\U0001d400"]
    df = regions.list_regions(
        spark, tables_with(load_regions=[(n, 7) for n in names[::-1]])
    )
    assert "load_regions.parquet" in "".join(df.inputFiles())
    assert df.collect() == [(name, 7, rank) for rank, name in enumerate(names, start=1)]


def test_history_reports_prune_unused_columns(spark, awkward_dir):
    plan = get_physical_plan(history.model_error_slices(spark, awkward_dir))
    assert "ReadSchema: struct<ts:timestamp_ntz,region:string,energy:double>" in plan


@pytest.mark.parametrize("job", REPORTS)
def test_plans_use_equi_joins_and_compiled_jvm_code(
    spark, awkward_dir, configure, capsys, job
):
    configure("spark.sql.adaptive.enabled", "false")
    result_df = job(spark, awkward_dir)
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", get_physical_plan(result_df)
    )
    result_df.explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert max(map(int, method_sizes)) < JIT_LIMIT_BYTES


def get_shuffle_columns(df):
    """Return the set of input column names for each shuffle in the physical plan."""
    plan = df._sc._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )
    exchange_inputs = re.findall(r"\d\) Exchange\nInput \[\d+\]: \[(.*)\]", plan)
    return [set(re.findall(r"(\w+)#", columns)) for columns in exchange_inputs]


def test_as_of_join_splits_skewed_partitions(spark, configure, monkeypatch):
    monkeypatch.setattr(execution, "BROADCAST_LIMIT_BYTES", -1)
    configure("spark.sql.shuffle.partitions", "16")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "20k")
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "20k")
    ts_expr = "timestampadd(SECOND, {}, TIMESTAMP_NTZ '2024-01-01')".format
    events_df = spark.range(90_000).selectExpr(
        "xxhash64(id)", ts_expr("if(id % 3 = 0, 5, id)") + " AS at"
    )
    timeline_df = spark.range(0, 90_000, 100).selectExpr(ts_expr("id") + " AS since")

    joined_df = ordering.as_of_join(events_df, "at", timeline_df, "since")

    assert len(joined_df.collect()) == 90_000
    assert "SortMergeJoin(skew=true)" in get_physical_plan(joined_df)


def test_answer_log_merge_does_not_shuffle_request_body(
    spark, inputs, tmp_path, monkeypatch
):
    log = AnswerLog(spark, tmp_path)
    requests_df = REQUESTS.scan(spark, inputs.data_dir)
    appended = []
    log.merge(requests_df, inputs.served_lookup)
    monkeypatch.setattr(log.table, "append", appended.append)
    log.merge(requests_df, inputs.served_lookup)
    shuffled_cols = set().union(*get_shuffle_columns(*appended))
    assert "status" in shuffled_cols and "body" not in shuffled_cols


def test_daily_peaks_and_latest_cell_entries_aggregate_without_sorting(spark, inputs):
    peaks_df = history.daily_peak_errors(spark, inputs.data_dir)
    for df in (
        peaks_df,
        release_operators.get_latest_cell_entries(inputs.releases, inputs.grid),
    ):
        assert "Sort" not in get_physical_plan(df)


def test_table_over_size_limit_is_not_broadcast(spark):
    def get_join_plan(size_bytes):
        hinted_df = execution.with_join_hint(spark.range(3), size_bytes)
        return get_physical_plan(spark.range(9).join(hinted_df, "id"))

    assert "BroadcastHashJoin" in get_join_plan(execution.BROADCAST_LIMIT_BYTES)
    assert "Broadcast" not in get_join_plan(execution.BROADCAST_LIMIT_BYTES + 1)


def test_non_broadcast_lookup_join_splits_skewed_partitions(
    spark, inputs, configure, monkeypatch
):
    monkeypatch.setattr(execution, "BROADCAST_LIMIT_BYTES", -1)
    configure("spark.sql.shuffle.partitions", "64")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "20k")
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "20k")
    slots_df = spark.range(90_000).selectExpr(
        "id", "if(id % 3 = 0, 5, id) AS slot", "'NORTH' region"
    )
    skewed_df = slots_df.withColumns(slot_fields("slot", inputs.grid.bounds))

    predictions_df = lookup_predictions(skewed_df, inputs.served_lookup)

    assert len(predictions_df.collect()) == 90_000
    assert "SortMergeJoin(skew=true)" in get_physical_plan(predictions_df)


def test_temp_paths_use_configured_checkpoint_dir(spark):
    shared_dir = spark.conf.get("spark.checkpoint.dir")
    assert execution.new_unique_path(spark, "trial").startswith(shared_dir)
    assert shared_dir in spark.sparkContext.getCheckpointDir()


def test_cluster_without_checkpoint_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        execution.get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))
