"""Tests for the command-line interface."""

import pytest

from borrowdesk import cli
from tests.tables import day, values


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


def test_options_are_passed_to_query(spark, awkward_dir, tmp_path):
    options = [
        "--on-date",
        "2026-01-07",
        "--settings",
        '{"weights": {"utilization": 0, "fee": 1, "htb": 0}}',
    ]
    cli.main(
        [
            "sector_pressure",
            awkward_dir,
            *options,
            "--out-dir",
            str(tmp_path),
            "--save",
            f"{tmp_path}/result",
        ]
    )
    scores = values(
        spark.read.parquet(f"{tmp_path}/result"),
        "date",
        "n_fee",
        "sector_pressure_score",
    )
    assert scores and all(
        date == day(2) and score == 100 * n_fee for date, n_fee, score in scores
    )
    assert (tmp_path / "sector_pressure" / "_SUCCESS").exists()


def test_result_is_printed_by_default(awkward_dir, capsys):
    cli.main(["stock_histories", awkward_dir, "--symbols", "ONEFEE", "HUGE"])
    assert capsys.readouterr().out.count("2026-01-0") == 3


@pytest.mark.parametrize("job", ["daily_batch_run", "apply_new_settings"])
def test_weights_not_summing_to_one_are_rejected_before_any_write(
    awkward_dir, tmp_path, capsys, job
):
    with pytest.raises(SystemExit):
        cli.main(
            [
                job,
                awkward_dir,
                "--out-dir",
                str(tmp_path),
                "--settings",
                '{"weights": {"fee": 0.5}}',
            ]
        )
    assert "sum to 1" in capsys.readouterr().err
    assert list(tmp_path.iterdir()) == []
