import shutil

import pytest

from loadcast.cli import JOBS, SERVICES, main
from loadcast.sources.tables import READINGS, RELEASES, REQUESTS
from tests import awkward


def run_cli(*args):
    main([str(arg) for arg in args])


def test_report_applies_options_and_writes_output_under_job_name(
    spark, awkward_dir, tmp_path
):
    job = "worst_predicted_readings"
    run_cli("run", job, "--input", awkward_dir, "--output", tmp_path, "--count", 2)
    assert spark.read.parquet(str(tmp_path / job)).count() == 2 * len(awkward.REGIONS)


def test_every_job_and_service_prints_help(capsys):
    for command in [
        *(("run", name) for name in JOBS),
        *(("watch", name) for name in SERVICES),
    ]:
        with pytest.raises(SystemExit) as exc_info:
            run_cli(*command, "--help")
        assert exc_info.value.code == 0
        assert "--output PATH" in capsys.readouterr().out
