from datetime import date

import pytest

from wardcast import cli
from wardcast.plans.catalog import REPORTS
from wardcast.sources.tables import Tables


def test_every_command_prints_help(capsys):
    parser = cli.build_parser()
    for command in (*cli.JOBS, *REPORTS):
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([command.__name__.replace("_", "-"), "--help"])
        assert "--input" in capsys.readouterr().out


def test_job_accepts_paths_and_run_date(spark, odd_data, tmp_path):
    args = [
        "forecast-arrivals-by-baseline",
        "--input",
        odd_data,
        "--output",
        str(tmp_path),
    ]
    assert cli.main([*args, "--today", "2026-02-01"]) == 0
    forecasts_df = (
        Tables(spark, tmp_path)
        .read("forecast_ledger")
        .filter("modelo_versao = 'v2.0' AND horizonte_dias = 1")
    )
    assert {row.dt_alvo for row in forecasts_df.collect()} == {date(2026, 2, 1)}


def test_report_accepts_cutoffs_and_publishes_output(spark, odd_data, tmp_path):
    cutoff_args = ["--train-end", "2026-03-31", "--validation-end", "2026-04-05"]
    assert (
        cli.main(
            [
                "volume-naive-baseline",
                "--input",
                odd_data,
                "--output",
                str(tmp_path),
                *cutoff_args,
            ]
        )
        == 0
    )
    report_df = Tables(spark, tmp_path).read("volume_naive_baseline")
    assert report_df.filter("site_id = 1 AND split = 'validation'").first().days == 5


@pytest.mark.usefixtures("spark")
def test_missing_model_returns_nonzero_exit_code(odd_data, tmp_path, caplog):
    assert (
        cli.main(["forecast-arrivals", "--input", odd_data, "--output", str(tmp_path)])
        == 1
    )
    assert "has not been trained" in caplog.text


def test_option_without_default_is_required(capsys):
    with pytest.raises(SystemExit, match="2"):
        cli.build_parser().parse_args(
            ["forecast-revenue", "--input", "in", "--output", "out"]
        )
    assert "--version" in capsys.readouterr().err
