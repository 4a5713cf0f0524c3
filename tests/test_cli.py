"""Tests for the command-line interface."""

from datetime import UTC, datetime, timedelta

from pricewatch import cli
from tests.support import collect_rows


def test_keyword_arguments_become_options():
    parser = cli.build_parser(cli.find_jobs())
    args = parser.parse_args(
        [
            "fx_history_stream",
            "in",
            "--files-per-batch",
            "3",
            "--protected-sources",
            "a",
            "b",
        ]
    )
    assert (args.data_dir, args.files_per_batch, args.protected_sources) == (
        "in",
        3,
        ["a", "b"],
    )
    assert datetime.now(UTC) - args.now < timedelta(minutes=5)
    assert parser.parse_args(["fx_extract_all", "in", "--strict"]).strict
    assert "fx_daily_refresh" in parser.format_help()


def test_runs_a_job_and_saves_its_result(spark, tables, output, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)
    cli.main(
        [
            "transfer_insert_new",
            tables.path,
            "--now",
            "2030-01-02T03:00+01:00",
            "--save",
            output,
        ]
    )
    assert {row["created_at"] for row in collect_rows(spark.read.parquet(output))} == {
        datetime(2030, 1, 2, 2)
    }
