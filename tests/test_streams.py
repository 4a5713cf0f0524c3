"""Tests that each stream produces the same rows regardless of input order, duplicates, batching and restarts."""

import random
from datetime import datetime
from functools import partial
from pathlib import Path
from unittest import mock

import pytest
from pyspark.errors import StreamingQueryException

from pricewatch.plans.prices.sync import price_table
from pricewatch.plans.rates.observations import series_rules
from pricewatch.schemas import FETCH_ORDER, RATE_ROW_SCHEMA
from pricewatch.sources.snapshot_store import CSV_COLUMNS, SnapshotStore
from pricewatch.sources.tables import read_table, stream_table
from pricewatch.sources.versioned import KeyedTable, AppendOnlyTable
from pricewatch.sources.workspace import settings
from pricewatch.streaming import sql
from pricewatch.streaming.crawl import (
    fetch_health_stream,
    overdue_pages_stream,
    price_snapshot_stream,
)
from pricewatch.streaming.prices import latest_price_stream, price_files_sync_stream
from pricewatch.streaming.rates import (
    StreamingRateHistory,
    fx_history_stream,
    fx_jump_alert_stream,
)
from pricewatch.streaming.runner import TRIGGER_INTERVAL_SETTING, process_arrivals
from tests.brute_force import prices, rates
from tests.brute_force.common import NOW
from tests.columns import with_schema_check
from tests.samples import january_date, page, snapshot_file, tree_page
from tests.support import (
    Stopped,
    assert_rows_equal,
    collect_rows,
    fail_at_commit,
    tables_opened,
    read_csv_snapshots,
)


@pytest.fixture
def rough_ride(spark, tables, inbox, output):
    """Run a stream over three shuffled, overlapping batches of a table and return its final result.

    The first batch fails just after its last commit, so it is replayed in full. The second fails just
    before its last commit, and the third arrives only after that failure.
    """

    def run_with_failures(job, source_table, last_table, static=(), tag="batch-{}"):
        for table_name in static:
            inbox.add(table_name, tables[table_name])
        rows = tables[source_table]
        random.Random(9).shuffle(rows)
        start_stream = partial(
            with_schema_check(job), spark, inbox.path, output, files_per_batch=1
        )
        for batch_id, batch_rows in enumerate([rows[0::3], rows[1::3] + rows[0::9]]):
            inbox.add(source_table, batch_rows)
            injected_failure = fail_at_commit(
                last_table, tag.format(batch_id), after=batch_id == 0
            )
            with injected_failure, pytest.raises(
                StreamingQueryException, match="Stopped"
            ):
                start_stream()
        inbox.add(source_table, rows[2::3] + rows[1::9])
        return start_stream()

    return run_with_failures


def test_rate_history(spark, rough_ride, tables, output):
    history_df = rough_ride(
        fx_history_stream, "fx_payloads", "history", static=["fx_feeds", "fx_history"]
    )
    observations = rates.extracted_observations(tables)
    assert_rows_equal(
        history_df,
        rates.merge_row_by_row(tables["fx_history"], observations, FETCH_ORDER),
    )
    failures = [row for row in rates.extract_rates(tables) if row["error"]]
    assert_rows_equal(
        KeyedTable(spark, f"{output}/quarantine", ["payload_id"]).read(), failures
    )


@pytest.mark.parametrize("in_order", [True, False])
def test_history_reprocessing_handles_ties_duplicates_and_stored_null_values(
    spark, tables, output, in_order
):
    rows = [
        {**row, "fetched_at": row["staged_at"], "payload_id": row["obs_id"]}
        for row in rates.valid_observations(tables)
    ]
    rows.sort(key=lambda row: row["fetched_at"] if in_order else row["payload_id"] % 7)
    schema = f"{RATE_ROW_SCHEMA}, fetched_at timestamp_ntz, payload_id bigint"
    history = StreamingRateHistory(spark, output, series_rules())
    history.seed(read_table(spark, tables.path, "fx_history"))
    for offset in range(0, len(rows), 500):
        history.add(
            spark.createDataFrame(rows[offset : offset + 520], schema),
            NOW,
            f"from-{offset}",
        )
    assert_rows_equal(
        history.read(), rates.merge_row_by_row(tables["fx_history"], rows, FETCH_ORDER)
    )


def test_jump_alerts(rough_ride, tables):
    assert_rows_equal(
        rough_ride(fx_jump_alert_stream, "fx_observations", "alerts"),
        tables.sql(sql.RATE_JUMPS_SQL),
    )


def test_city_snapshots_are_written_once(rough_ride, crawl, output):
    expected = crawl.finished()
    assert {city["state"] for city in expected} == {"written", "failed", "unlisted"}
    assert_rows_equal(
        rough_ride(
            price_snapshot_stream,
            "crawl_log",
            "manifest",
            static=["price_pages"],
            tag="",
        ),
        expected,
    )
    row_counts = [city["n_rows"] for city in expected if city["state"] == "written"]
    assert sorted(map(len, read_csv_snapshots(output))) == sorted(row_counts)


def test_file_sync(spark, rough_ride, tables, output):
    active_df = rough_ride(
        price_files_sync_stream, "price_files", "prices", static=["price_table"]
    )
    assert_rows_equal(active_df, prices.live_prices_after_files(tables))
    errors = {
        row["error"]
        for row in collect_rows(AppendOnlyTable(spark, f"{output}/quarantine").read())
    }
    assert errors >= {"header", "fields", "empty", "city"}


def test_latest_prices(rough_ride, tables):
    assert_rows_equal(
        rough_ride(latest_price_stream, "price_staging", "latest_prices"),
        tables.sql(sql.LATEST_PRICES_SQL),
    )


def test_fetch_counts(rough_ride, tables):
    assert_rows_equal(
        rough_ride(fetch_health_stream, "price_pages", "counts"),
        tables.sql(sql.FETCH_COUNTS_SQL),
    )


def test_overdue_pages(spark, rough_ride, crawl, inbox, output):
    assert_rows_equal(
        rough_ride(overdue_pages_stream, "price_pages", "awaited"), crawl.overdue()
    )
    as_of = datetime(2024, 2, 6, 6, 41)
    expected = [row for row in crawl.overdue() if row["deadline"] < as_of]
    assert 0 < len(expected) < len(crawl.overdue())
    assert_rows_equal(
        overdue_pages_stream(spark, inbox.path, output, as_of=as_of), expected
    )


@pytest.fixture
def deliver(spark, inbox, output):
    """Add input rows and run a stream. Return its result and the prior commits the batch read, as ``table/number``."""

    def run_batch(job, source_table, rows):
        prior_commits = set(Path(output).glob("*/*"))
        read_paths = set()

        def process_and_track_reads(*args):
            with tables_opened() as opened_paths:
                process_arrivals(*args)
            read_paths.update(opened_paths)

        inbox.add(source_table, rows)
        with mock.patch(f"{job.__module__}.process_arrivals", process_and_track_reads):
            result_df = job(spark, inbox.path, output)
        return result_df, {
            f"{path.parent.name}/{int(path.name[:8])}"
            for path in prior_commits
            if str(path) in read_paths
        }

    return run_batch


def test_rate_history_reads_historical_data_only_for_late_rows(deliver, inbox):
    def make_payloads(day, value):
        body = f'[{{"valor":{value},"vigenciadesde":"{january_date(day)}"}}]'
        time_fields = {
            "run_date": january_date(day),
            "fetched_at": datetime(2024, 1, day),
        }
        return [
            {
                "payload_id": day,
                "feed_id": 1,
                "status": 200,
                "body": body,
                **time_fields,
            }
        ]

    series = {
        "country": "MEX",
        "unit": "MXN",
        "reference_currency": "USD",
        "source": "bank",
    }
    inbox.add("fx_feeds", [{"feed_id": 1, "layout": "json_array", **series}])
    inbox.add("fx_history", [])
    deliver(fx_history_stream, "fx_payloads", make_payloads(1, 17))
    _, commits_read = deliver(fx_history_stream, "fx_payloads", make_payloads(3, 17))
    assert not any(
        commit.startswith(("observations/", "history/")) for commit in commits_read
    )
    history_df, commits_read = deliver(
        fx_history_stream, "fx_payloads", make_payloads(2, 18)
    )
    assert "observations/1" in commits_read and "observations/0" not in commits_read
    expected = [
        (17.0, january_date(1), january_date(2)),
        (18.0, january_date(2), january_date(3)),
        (17.0, january_date(3), None),
    ]
    assert_rows_equal(history_df.select("value", "since", "until"), expected)


def test_jump_alerts_read_historical_data_only_for_late_rows(deliver):
    def make_observations(day, value):
        series = {
            "country": "MEX",
            "unit": "MXN",
            "reference_currency": "USD",
            "source": "bank",
        }
        time_fields = {
            "staged_at": datetime(2024, 1, day),
            "source_date": january_date(day),
        }
        return [{**series, **time_fields, "obs_id": day, "value": value}]

    deliver(fx_jump_alert_stream, "fx_observations", make_observations(1, 100.0))
    alerts_df, commits_read = deliver(
        fx_jump_alert_stream,
        "fx_observations",
        make_observations(30, 104.0) + make_observations(31, 52.0),
    )
    assert commits_read == {"last_observations/0"}
    assert_rows_equal(
        alerts_df.select("obs_id", "previous_value", "ratio"),
        [(30, 100.0, 1.04), (31, 104.0, 0.5)],
    )
    alerts_df, _ = deliver(
        fx_jump_alert_stream, "fx_observations", make_observations(20, 102.0)
    )
    assert_rows_equal(alerts_df.select("obs_id"), [(31,)])


def test_overdue_pages_do_not_read_or_rewrite_earlier_days(spark, deliver, output):
    def make_tree_page(day):
        return page(
            f"day {day}", "tree", tree_page(("007", "A")), "01", minute=day * 1440
        )

    deliver(
        overdue_pages_stream,
        "price_pages",
        [make_tree_page(0), page("day 0", "prices", "", "01", "999")],
    )
    overdue_df, commits_read = deliver(
        overdue_pages_stream, "price_pages", [make_tree_page(1)]
    )
    assert commits_read == set() and overdue_df.count() == 2
    assert (
        spark.read.parquet(*map(str, Path(output).glob("awaited/00000001-*"))).count()
        == 1
    )


def test_file_sync_loads_large_city_fully_and_commits_only_delta_for_small_file(
    spark, inbox, tmp_path, output
):
    city_exprs = ["'r1' AS run_id", "'0901' AS city_code", "'Centro' AS city"]
    n_rows = 250_001
    summary_exprs = [
        f"{n_rows}L AS n_rows",
        f"{n_rows}D AS price_sum",
        "string(NULL) AS error",
        "2L AS n_pages",
    ]
    outcome_df = spark.range(1).selectExpr(*city_exprs, *summary_exprs)
    listing_exprs = [
        "string(id) AS name",
        "1D AS price",
        "'007' AS category_code",
        "'A' AS category",
        "id AS line",
    ]
    SnapshotStore(spark, f"{tmp_path}/snapshots").write(
        outcome_df, spark.range(n_rows).selectExpr(*city_exprs, *listing_exprs)
    )
    (csv_path,) = tmp_path.rglob("*.csv")
    inbox.add("price_table", [])
    inbox.add("price_files", [snapshot_file("r1", "Centro", csv_path.read_text())])
    assert price_files_sync_stream(spark, inbox.path, output).count() == n_rows

    for run_id in ("r2", "r0"):
        inbox.add(
            "price_files",
            [
                snapshot_file(
                    run_id, "Sur", f"{','.join(CSV_COLUMNS)}\n01,Sur,{run_id},3,007,A"
                )
            ],
        )
        assert price_files_sync_stream(spark, inbox.path, output).count() == n_rows + 1
    _, _, last_commit = price_table(spark, output).commits()
    assert_rows_equal(
        spark.read.parquet(last_commit.path).select("city_code", "name"), [("01", "r2")]
    )


def test_stream_keeps_running_with_trigger_interval(spark, tables, inbox, output):
    batch_sizes = []

    def add_input_then_stop(batch_df, tag):
        batch_sizes.append(batch_df.count())
        if tag == "batch-1":
            raise Stopped(tag)
        inbox.add("crawl_log", tables["crawl_log"][:3])

    inbox.add("crawl_log", tables["crawl_log"][:2])
    with settings(spark, {TRIGGER_INTERVAL_SETTING: "1 second"}), pytest.raises(
        StreamingQueryException
    ):
        process_arrivals(
            stream_table(spark, inbox.path, "crawl_log"), output, add_input_then_stop
        )
    assert batch_sizes == [2, 3]
