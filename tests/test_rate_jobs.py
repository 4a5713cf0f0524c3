"""Tests comparing rate extraction and history jobs with row-by-row reference implementations."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from pricewatch.operators.conform import RejectedRowsError
from pricewatch.operators.sequences import ROWS_PER_SLICE_SETTING
from pricewatch.plans.rates import extraction, sql
from pricewatch.plans.rates.audit import audit_history, fx_late_observations
from pricewatch.plans.rates.layouts import BUILT_IN_LAYOUTS
from pricewatch.plans.rates.merge import fx_history_extend, fx_history_replay
from pricewatch.plans.rates.observations import open_history_table
from pricewatch.plans.rates.rebuild import fx_history_repair
from pricewatch.plans.rates.refresh import fx_daily_refresh
from pricewatch.plans.rates.saved_responses import ingest_saved_responses
from pricewatch.plans.rates.text_lines import fx_extract_added_layout
from pricewatch.schemas import ARRIVAL_ORDER, FETCH_ORDER, INPUT_TABLES, column_types
from pricewatch.sources.versioned import KeyedTable, SnapshotTable
from pricewatch.sources.workspace import settings
from tests.brute_force import rates
from tests.columns import with_schema_check
from tests.support import (
    Stopped,
    assert_rows_equal,
    get_executed_plan,
    plans_written,
    fail_at_commit,
)


@pytest.mark.parametrize("layout", BUILT_IN_LAYOUTS)
def test_parses_each_built_in_layout(spark, tables, layout):
    expected = [
        row
        for row in rates.extract_rates(tables, [layout], max_bytes=99)
        if row["layout"] == layout
    ]
    assert {row["error"] for row in expected} == {None, "status", "content"}
    assert_rows_equal(
        with_schema_check(getattr(extraction, f"fx_{layout}"))(spark, tables.path),
        expected,
    )


def test_extraction_stores_observations_and_quarantines_invalid_rows(
    spark, tables, output
):
    expected = rates.extract_rates(tables)
    assert {row["error"] for row in expected} == {
        None,
        "status",
        "feed",
        "content",
        "width",
    }
    assert_rows_equal(
        with_schema_check(extraction.fx_extract_all)(spark, tables.path, output),
        expected,
    )
    assert_rows_equal(
        SnapshotTable(spark, f"{output}/observations").read(),
        [row for row in expected if not row["error"]],
    )
    assert_rows_equal(
        SnapshotTable(spark, f"{output}/quarantine").read(),
        [row for row in expected if row["error"]],
    )


def test_strict_mode_raises_without_writing_output(spark, tables, output):
    with pytest.raises(RejectedRowsError):
        extraction.fx_extract_all(spark, tables.path, output, strict=True)
    assert not Path(output).exists()
    with pytest.raises(RejectedRowsError):
        fx_late_observations(spark, tables.path, strict=True)


def test_custom_and_built_in_layouts_run_in_single_pass(spark, tables):
    result_df = with_schema_check(fx_extract_added_layout)(spark, tables.path)
    assert_rows_equal(
        result_df, rates.extract_rates(tables, [*BUILT_IN_LAYOUTS, "text_lines"])
    )
    assert (
        get_executed_plan(result_df).count("ArrowEvalPython") == 1
        and get_executed_plan(result_df).count("find_elements(") == 2
    )


def test_feed_health(spark, tables):
    assert_rows_equal(
        with_schema_check(extraction.fx_feed_health)(spark, tables.path),
        rates.feed_health(tables),
    )


def test_daily_refresh_resumes_after_failure_and_applies_each_run_once(
    spark, tables, output
):
    with fail_at_commit("history", tag="2024-04-03"), pytest.raises(Stopped):
        with_schema_check(fx_daily_refresh)(spark, tables.path, output)
    commits_before = open_history_table(spark, output).commits()
    assert [commit.tag for commit in commits_before] == ["", "2024-04-01", "2024-04-02"]

    expected = rates.merge_run_by_run(
        tables["fx_history"], rates.extracted_observations(tables), FETCH_ORDER
    )
    assert_rows_equal(fx_daily_refresh(spark, tables.path, output), expected)
    commits_after = open_history_table(spark, output).commits()
    assert commits_after[:3] == commits_before and len(commits_after) == 1 + len(
        {row["run_date"] for row in tables["fx_payloads"]}
    )
    failures = [row for row in rates.extract_rates(tables) if row["error"]]
    assert_rows_equal(
        KeyedTable(spark, f"{output}/quarantine", ["run_date"]).read(), failures
    )


def test_replay_matches_run_by_run_merge(spark, tables):
    expected = rates.merge_run_by_run(
        tables["fx_history"], rates.valid_observations(tables), ARRIVAL_ORDER
    )
    assert_rows_equal(
        with_schema_check(fx_history_replay)(spark, tables.path), expected
    )


@pytest.mark.parametrize("rows_per_slice", [3, 100_000])
def test_extend_matches_row_by_row_merge(spark, tables, output, rows_per_slice):
    valid_rows = rates.valid_observations(tables)
    with settings(spark, {ROWS_PER_SLICE_SETTING: str(rows_per_slice)}):
        extended_df = with_schema_check(fx_history_extend)(spark, tables.path, output)
    assert_rows_equal(
        extended_df,
        rates.merge_row_by_row(tables["fx_history"], valid_rows, ARRIVAL_ORDER),
    )
    invalid_ids = {(row["obs_id"],) for row in tables["fx_observations"]} - {
        (row["obs_id"],) for row in valid_rows
    }
    assert_rows_equal(
        SnapshotTable(spark, f"{output}/quarantine").read().select("obs_id"),
        invalid_ids,
    )


def test_repaired_history_matches_stored_schema_and_calendar_rates_and_passes_audit(
    spark, tables
):
    repaired_df = fx_history_repair(spark, tables.path)
    assert repaired_df.dtypes == list(column_types(INPUT_TABLES["fx_history"]).items())
    assert_rows_equal(
        repaired_df.drop("version_id", "updated_at", "deleted_at"),
        tables.sql(sql.REPAIRED_HISTORY_SQL),
    )
    assert_rows_equal(audit_history(repaired_df), [])


def test_saved_responses_are_ingested_verbatim_exactly_once(spark, tmp_path, output):
    bodies = {
        1: " línea\r\n\r\nfin\n",
        2: "\N{ZERO WIDTH NO-BREAK SPACE}[]",
        3: "same",
        4: "same",
        5: "",
    }
    run_dir = tmp_path / "saved responses" / "2024-04-01"
    run_dir.mkdir(parents=True)
    for payload_id, body in bodies.items():
        (run_dir / f"7_{payload_id}.txt").write_bytes(body.encode())
    ingest_saved_responses(spark, str(run_dir.parent), output)
    # Ingested files are not read again, so this same-size modification is not detected.
    (run_dir / "7_3.txt").write_text("SAME")
    (run_dir / "7_6.txt").write_text(bodies.setdefault(6, "new"))
    expected = [
        (payload_id, date(2024, 4, 1), 7, body, len(body.encode()))
        for payload_id, body in bodies.items()
    ]
    assert_rows_equal(
        ingest_saved_responses(spark, str(run_dir.parent), output), expected
    )

    (run_dir / "notes.txt").write_text("no response")
    with pytest.raises(PySparkException, match="Not the name of a saved response"):
        ingest_saved_responses(spark, str(run_dir.parent), output)


def test_replay_does_not_broadcast_per_run_data(spark, tables):
    with plans_written() as plans:
        fx_history_replay(spark, tables.path)
    joins = [
        node
        for plan in plans
        for node in plan.split("\n\n")
        if "Left keys" in node and "(run#" in node
    ]
    assert joins and all("SortMergeJoin" in join for join in joins)
