"""Tests for the command-line interface."""

import pytest

from wardsight import cli
from wardsight.sources.store import StoredTable


def test_cli_options_map_to_job_parameters(spark, awkward, tmp_path):
    common_args = ["--source", awkward, "--result", str(tmp_path)]
    assert cli.main(["cohort_by_horizon", *common_args, "--horizons", "30", "6"]) == 0
    assert sorted(
        row.horizon_hours for row in StoredTable(spark, tmp_path).read().collect()
    ) == [6, 30]
    assert cli.main(["roc_curve", *common_args, "--weights", '{"gender_code": 2}']) == 0
    assert sorted(
        row.threshold for row in StoredTable(spark, tmp_path).read().collect()
    ) == [0, 2]


@pytest.mark.parametrize("job", cli.discover_jobs())
def test_every_job_prints_help(job, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([job, "--help"])
    assert "--source" in capsys.readouterr().out


def test_missing_table_exits_with_error_message(spark, tmp_path, capsys):
    assert cli.main(["first_icu_stays", "--source", str(tmp_path)]) == 1
    assert "no table 'icustays'" in capsys.readouterr().err
