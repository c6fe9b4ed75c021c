"""Tests for the CLI, covering argument parsing and an end-to-end daily run."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest

from strongroom.cli import JOBS, build_parser, main
from tests.compare import collect_sorted_rows
from tests.samples import at, write_inbox_file, write_rate_file, make_quote, make_report


def test_every_job_has_help_text(capsys):
    parser = build_parser()
    for name, job in JOBS.items():
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([name, "--help"])
        assert job.__doc__.split()[0].strip("`") in capsys.readouterr().out
    assert all(name in parser.format_help() for name in JOBS)


@pytest.mark.parametrize(
    ("command", "option", "expected"),
    [
        ("top_senders here", "top", 10),
        ("global_metrics here --base 017", "base", "017"),
        ("mart_incremental_refresh here --rebuild", "rebuild", True),
        ("dq_rate_reciprocity here --tolerance 0.05", "tolerance", Decimal("0.05")),
        (
            "volume_forecast here --train-from 2022-11-01",
            "train_from",
            date(2022, 11, 1),
        ),
        ("approx_amount_quantiles here --percents 25 75", "percents", [25, 75]),
        (
            "vault_point_in_time here --snapshots 2022-11-01T06:00",
            "snapshots",
            [at("2022-11-01 06:00")],
        ),
    ],
)
def test_options_are_parsed_to_parameter_types(command, option, expected):
    assert getattr(build_parser().parse_args(command.split()), option) == expected


def test_end_to_end_from_warehouse_creation_to_mart_query(spark, tmp_path, capsys):
    write_rate_file(tmp_path / "inbox", [make_quote("017", "2")])
    inbox = write_inbox_file(tmp_path / "inbox", 1, [make_report(code="017")])
    warehouse_path = str(tmp_path / "warehouse")
    main(["create_warehouse", warehouse_path])
    main(["ingest_currencies", inbox, "--warehouse", warehouse_path, "--show", "0"])
    main(
        [
            "stream_ingest_files",
            inbox,
            "--warehouse",
            warehouse_path,
            "--max-files",
            "1",
            "--show",
            "0",
        ]
    )
    main(["global_metrics", warehouse_path, "--base", "101", "--show", "0"])
    assert "global_metrics" not in capsys.readouterr().out
    main(["list_tables", warehouse_path])
    assert "global_metrics" in capsys.readouterr().out
    main(
        [
            "run_sql",
            warehouse_path,
            "SELECT sum(amount_total) FROM global_metrics",
            "--output",
            str(tmp_path / "total"),
        ]
    )
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path / "total"))) == [(200,)]
