"""Hand-computed examples that check each job's columns, types and rows against a few small input tables.

Tables are written one row per line. ``-`` is null, a date or time is a day of January 2024, and ``now`` is the
default audit timestamp. Constant columns are passed once, as keyword arguments.
"""

import math
import shlex
from datetime import datetime, timedelta

import pytest

from pricewatch.cli import find_jobs
from pricewatch.schemas import INPUT_TABLES, column_types
from pricewatch.sources.versioned import SnapshotTable
from tests.columns import with_schema_check
from tests.support import InputTables, assert_rows_equal

JOBS = find_jobs()


def moment(text):
    return (
        datetime(2024, 4, 8)
        if text == "now"
        else datetime(2023, 12, 31) + timedelta(days=float(text))
    )


PARSERS_BY_TYPE = {
    "string": str,
    "int": int,
    "bigint": int,
    "double": float,
    "boolean": {"yes": True, "no": False}.__getitem__,
    "timestamp_ntz": moment,
    "date": lambda text: moment(text).date(),
}


def table(schema, lines, **constants):
    dtypes = column_types(schema)
    row_columns = [column for column in dtypes if column not in constants]
    rows = (
        constants | dict(zip(row_columns, shlex.split(line), strict=True))
        for line in lines.strip().splitlines()
    )
    return [
        {
            name: None if text == "-" else PARSERS_BY_TYPE[dtypes[name]](text)
            for name, text in row.items()
        }
        for row in rows
    ]


def expected_result(schema, lines, **constants):
    return list(column_types(schema).items()), table(schema, lines, **constants)


MXN_USD_PAIR = {"country": "MEX", "unit": "MXN", "reference_currency": "USD"}
CATEGORY_DEFAULTS = {"country": "MEX", "category_code": "7"}
NULL_TRANSFER_FIELDS = dict.fromkeys(
    [
        "transfer_from_code",
        "transfer_to_code",
        "receipt_date",
        "shortcut_dimension",
        "shipping_advice",
    ],
    "-",
)

INPUTS = {
    # obs_id run_date staged_at source_date value source country
    "fx_observations": table(
        INPUT_TABLES["fx_observations"],
        """
        1  10 10 10 20  official MEX
        1  10 10 10 20  official MEX
        2  11 11 11 20  official MEX
        3  12 12 11 22  official MEX
        4  13 13 9  20  official MEX
        5  13 13 11 18  in-house MEX
        6  13 13 -  19  bank     MEX
        7  12 12 12 -   official mex
        8  13 13 -  1   official -
        """,
        unit="MXN",
        reference_currency="USD",
    ),
    # feed_id source
    "fx_feeds": table(
        INPUT_TABLES["fx_feeds"],
        "1 official\n2 official\n3 BANK\n4 Bank",
        **MXN_USD_PAIR,
        layout="x",
        url="u",
    ),
    # version_id value unit country since until source deleted_at
    "fx_history": table(
        INPUT_TABLES["fx_history"],
        """
        1 10   MXN MEX 1 2 official -
        2 20   MXN MEX 3 - official -
        3 21   MXN MEX 3 - bank     -
        4 21   MXN MEX 3 - bank     -
        5 17   MXN MEX 3 - in-house -
        6 4000 COP COL 2 4 official -
        7 99   MXN MEX 1 - official 2
        8 0    COP COL 3 3 official -
        """,
        reference_currency="USD",
        updated_at="-",
    ),
    # row_id run_date country city_code city name price
    "price_staging": table(
        INPUT_TABLES["price_staging"],
        """
        1  1 MEX a Sur  Sal 10
        2  1 MEX a Sur  Pan 4
        3  2 MEX a Sur  Sal 7
        4  2 MEX a Sur  Sal 2
        5  3 MEX a Alto Sal 10
        6  4 MEX a Alto Sal 10
        7  5 MEX a Alto Sal 10
        8  3 MEX b Este Sal 30
        9  3 COL a Cali Sal 8000
        10 3 COL a Cali SÁL nan
        """,
        category_code="7",
        category="Base",
        loaded_at="9",
    ),
    # price_id country city_code city name price created_at deleted_at
    "price_table": table(
        INPUT_TABLES["price_table"],
        """
        1 MEX a Alto Sal               10 1 -
        2 MEX a Alto Sal               10 2 -
        3 MEX b Este Sal               20 1 -
        4 MEX c Lago 'Agua 6 x 500 ml' 60 6 -
        5 MEX a Alto Sal               5  0 1
        6 COL a Cali -                 0  1 -
        """,
        category_code="7",
        category="Base",
        updated_at="1",
    ),
    # no country shipment_date completely_received status
    "transfer_staging": table(
        INPUT_TABLES["transfer_staging"],
        """
        same  MEX 1 yes ''
        split MEX 1 no  open
        split MEX 2 no  done
        blank COL - no  open
        """,
        **NULL_TRANSFER_FIELDS,
    ),
    # transfer_id no country shipment_date completely_received status
    "transfer_table": table(
        INPUT_TABLES["transfer_table"],
        """
        1 same  MEX 1 -  -
        2 split MEX 1 no open
        3 split MEX 2 no open
        4 gone  MEX 1 no open
        5 -     MEX 1 no open
        6 blank COL - no open
        7 blank COL - no open
        """,
        **NULL_TRANSFER_FIELDS,
        created_at="1",
        updated_at="1",
        deleted_at="-",
    ),
    # payload_id run_id status body fetched_at
    "price_pages": table(
        INPUT_TABLES["price_pages"],
        """
        1 r1 200 é  1
        2 r2 200 é  1.005
        3 r3 200 xy 2
        4 r3 429 -  2
        4 r3 429 -  2
        5 r3 -   -  2.5
        """,
        kind="tree",
        url="u",
        city_code="a",
        category_code="-",
    ),
}

SERIES_SCHEMA = "country string, unit string, reference_currency string, source string"
ITEM_SCHEMA = "country string, city_code string, category_code string, name string"
LISTING_SCHEMA = "country string, city_code string, city string, category_code string, category string, name string, price double"
AUDIT_TIMESTAMPS_SCHEMA = (
    "created_at timestamp_ntz, updated_at timestamp_ntz, deleted_at timestamp_ntz"
)
TRANSFER_SCHEMA = (
    "no string, country string, transfer_from_code string, transfer_to_code string, receipt_date date, "
    "shipment_date date, completely_received boolean, shortcut_dimension string, status string, "
    f"shipping_advice string, {AUDIT_TIMESTAMPS_SCHEMA}"
)

EXPECTED_RESULTS = {
    "fx_stage_by_country": expected_result(
        "obs_id bigint, source_date date, value double, unit string, reference_currency string, source string, "
        "country string",
        "4 9 20 official MEX\n5 11 18 in-house MEX\n6 - 19 bank MEX\n7 12 - official mex",
        unit="MXN",
        reference_currency="USD",
    ),
    # A change in the protected source closes the pair's other sources; only the official one has a row to reopen.
    "fx_history_merge": expected_result(
        "value double, unit string, reference_currency string, country string, since date, until date, source string, "
        "updated_at timestamp_ntz, deleted_at timestamp_ntz",
        """
        10   MXN MEX 1  2  official -   -
        20   MXN MEX 3  11 official now -
        21   MXN MEX 3  11 bank     now -
        21   MXN MEX 3  11 bank     now -
        17   MXN MEX 3  -  in-house -   -
        4000 COP COL 2  4  official -   -
        99   MXN MEX 1  -  official -   2
        0    COP COL 3  3  official -   -
        20   MXN MEX 9  -  official -   -
        -    MXN mex 12 -  official -   -
        """,
        reference_currency="USD",
    ),
    "fx_merge_preview": expected_result(
        f"obs_id bigint, {SERIES_SCHEMA}, value double, old_value double, n_current bigint, verdict string",
        "4 MEX official 20 20 1 unchanged\n5 MEX in-house 18 17 1 changed\n7 mex official - - 0 new",
        unit="MXN",
        reference_currency="USD",
    ),
    "fx_versions_to_close": expected_result(
        "version_id bigint, new_until date, n_changes bigint, own_change boolean, reopens boolean",
        "2 11 1 no yes\n3 11 1 no no\n4 11 1 no no",
    ),
    "fx_current_rates": expected_result(
        f"{SERIES_SCHEMA}, version_id bigint, value double, since date, n_current bigint, protected boolean",
        "official 2 20 3 1 no\nbank 4 21 3 2 no\nin-house 5 17 3 1 yes",
        **MXN_USD_PAIR,
    ),
    "fx_history_backfill": expected_result(
        f"{SERIES_SCHEMA}, version_no int, value double, since date, until date, n_observations bigint",
        "official 1 20 10 11 2\nofficial 2 22 11 9 1\nofficial 3 20 9 - 1\nin-house 1 18 11 - 1",
        **MXN_USD_PAIR,
    ),
    "fx_history_restate": expected_result(
        f"{SERIES_SCHEMA}, since date, until date, value double",
        "official 9 11 20\nofficial 11 - 22\nin-house 11 - 18",
        **MXN_USD_PAIR,
    ),
    "fx_late_observations": expected_result(
        "obs_id bigint, kind string, source_date date, newest_before date, days_behind int, changes_value boolean",
        "3 correction 11 11 0 yes\n4 late 9 11 2 yes",
    ),
    "fx_history_audit": expected_result(
        "version_id bigint, problem string",
        "2 gap\n3 many_current\n4 many_current\n4 overlap\n6 no_current\n8 empty",
    ),
    "fx_history_compact": expected_result(
        f"{SERIES_SCHEMA}, value double, since date, until date, n_versions bigint",
        """
        MEX MXN official 10   1 2 1
        MEX MXN official 20   3 - 1
        MEX MXN bank     21   3 - 2
        MEX MXN in-house 17   3 - 1
        COL COP official 4000 2 4 1
        """,
        reference_currency="USD",
    ),
    "fx_daily_calendar": expected_result(
        f"{SERIES_SCHEMA}, day date, value double, days_carried int",
        """
        MEX MXN official 1 10   0
        MEX MXN official 2 10   1
        MEX MXN official 3 20   0
        MEX MXN bank     3 21   0
        MEX MXN in-house 3 17   0
        COL COP official 2 4000 0
        COL COP official 3 4000 0
        """,
        reference_currency="USD",
    ),
    "fx_monthly_rates": expected_result(
        f"{SERIES_SCHEMA}, month date, n_days int, mean_rate double, open_rate double, close_rate double, low_rate double, "
        "high_rate double",
        """
        MEX MXN official 1 2 15   10   20   10   20
        MEX MXN bank     1 1 21   21   21   21   21
        MEX MXN in-house 1 1 17   17   17   17   17
        COL COP official 1 2 4000 4000 4000 4000 4000
        """,
        reference_currency="USD",
    ),
    "fx_cross_rates": expected_result(
        "day date, unit string, home_unit string, rate double",
        "3 COP MXN 200\n3 MXN COP 0.005",
    ),
    "fx_source_consensus": expected_result(
        "country string, unit string, reference_currency string, source_date date, n_sources bigint, consensus double, "
        "low double, high double, n_far bigint, official double",
        "9 1 20 20 20 0 20\n10 1 20 20 20 0 20\n11 2 20 18 22 2 22",
        **MXN_USD_PAIR,
    ),
    "fx_rolling_volatility": expected_result(
        f"{SERIES_SCHEMA}, source_date date, value double, log_return double, volatility double",
        f"official 9 20 - -\nofficial 10 20 0 -\nofficial 11 22 {math.log(1.1)} -\nin-house 11 18 - -",
        **MXN_USD_PAIR,
    ),
    "fx_series_key_repair": expected_result(
        "obs_id bigint, run_date date, staged_at timestamp_ntz, source_date date, value double, unit string, "
        "reference_currency string, source string, country string, state string",
        """
        1 10 10 10 20 official MEX exact
        2 11 11 11 20 official MEX exact
        3 12 12 11 22 official MEX exact
        4 13 13 9  20 official MEX exact
        5 13 13 11 18 in-house MEX unknown
        6 13 13 -  19 bank     MEX ambiguous
        7 12 12 12 -  official MEX repaired
        8 13 13 -  1  official -   incomplete
        """,
        unit="MXN",
        reference_currency="USD",
    ),
    "fetch_retry_queue": expected_result(
        "run_id string, kind string, city_code string, category_code string, url string, last_status int, "
        "last_fetched_at timestamp_ntz, n_attempts bigint, failures_in_a_row bigint",
        "r3 tree a - u - 2.5 3 2",
    ),
    "page_change_detection": expected_result(
        "run_id string, kind string, city_code string, category_code string, previous_run_id string, change string, "
        "same_since string",
        "r1 tree a - - new r1\nr2 tree a - r1 same r1\nr3 tree a - r2 changed r3",
    ),
    "fetch_health_stream": expected_result(
        "window_start timestamp_ntz, kind string, n_fetches bigint, n_failed bigint, n_throttled bigint, "
        "body_bytes bigint",
        "1 tree 2 0 0 4\n2 tree 2 1 1 2\n2.5 tree 1 1 0 0",
    ),
    "transfer_snapshot_sync": expected_result(
        TRANSFER_SCHEMA,
        """
        same  MEX 1 -  -    1   1   -
        split MEX 1 no open 1   now now
        split MEX 2 no open 1   now now
        gone  MEX 1 no open 1   now now
        -     MEX 1 no open 1   1   -
        blank COL - no open 1   1   -
        blank COL - no open 1   1   -
        split MEX 1 no open now now -
        split MEX 2 no done now now -
        blank COL - no open now now -
        """,
        **NULL_TRANSFER_FIELDS,
    ),
    "transfer_stale_rows": expected_result(
        "transfer_id bigint, no string, reason string",
        "2 split same_order\n3 split changed\n4 gone missing\n5 - no_key",
    ),
    "transfer_insert_new": expected_result(
        TRANSFER_SCHEMA, "blank COL - no open now now -", **NULL_TRANSFER_FIELDS
    ),
    "transfer_repeated_rows": expected_result(
        "transfer_id bigint, no string, country string, original_id bigint, n_copies bigint",
        "7 blank COL 6 2",
    ),
    "price_snapshot_sync": expected_result(
        f"{LISTING_SCHEMA}, {AUDIT_TIMESTAMPS_SCHEMA}",
        """
        MEX a Alto Sal               10   1   1   -
        MEX a Alto Sal               10   2   1   -
        MEX b Este Sal               20   1   now now
        MEX c Lago 'Agua 6 x 500 ml' 60   6   now now
        MEX a Alto Sal               5    0   1   1
        COL a Cali -                 0    1   1   -
        MEX b Este Sal               30   now now -
        COL a Cali Sal               8000 now now -
        COL a Cali SÁL               nan  now now -
        """,
        category_code="7",
        category="Base",
    ),
    "price_sync_preview": expected_result(
        "country string, city_code string, n_live bigint, n_deleted bigint, n_inserted bigint",
        "MEX a 2 0 0\nMEX b 1 1 1\nMEX c 1 1 0\nCOL a 1 0 2",
    ),
    "price_sync_change_log": expected_result(
        f"run_date date, action string, {LISTING_SCHEMA}, created_at timestamp_ntz",
        """
        1 delete MEX a Alto Sal 10   1
        1 delete MEX a Alto Sal 10   2
        1 insert MEX a Sur  Sal 10   1
        1 insert MEX a Sur  Pan 4    1
        2 delete MEX a Sur  Sal 10   1
        2 delete MEX a Sur  Pan 4    1
        2 insert MEX a Sur  Sal 2    2
        3 delete MEX a Sur  Sal 2    2
        3 insert MEX a Alto Sal 10   3
        3 delete MEX b Este Sal 20   1
        3 insert MEX b Este Sal 30   3
        3 insert COL a Cali Sal 8000 3
        3 insert COL a Cali SÁL nan  3
        """,
        category_code="7",
        category="Base",
    ),
    "price_table_audit": expected_result(
        "price_id bigint, problem string", "1 superseded\n6 incomplete\n6 bad_price"
    ),
    "price_warehouse_load": expected_result(
        "run_date date, country string, n_loaded bigint, n_cities bigint, n_too_wide bigint, n_bad_price bigint",
        "1 MEX 2 1 0 0\n2 MEX 2 1 0 0\n3 MEX 2 2 0 0\n4 MEX 1 1 0 0\n5 MEX 1 1 0 0\n3 COL 1 1 0 1",
    ),
    "price_dedup_last_wins": expected_result(
        f"run_date date, {LISTING_SCHEMA}, pos int, n_copies bigint",
        """
        1 MEX a Sur  Sal 10   0 1
        1 MEX a Sur  Pan 4    1 1
        2 MEX a Sur  Sal 2    0 2
        3 MEX a Alto Sal 10   0 1
        4 MEX a Alto Sal 10   0 1
        5 MEX a Alto Sal 10   0 1
        3 MEX b Este Sal 30   0 1
        3 COL a Cali Sal 8000 0 1
        3 COL a Cali SÁL nan  1 1
        """,
        category_code="7",
        category="Base",
    ),
    "daily_clean_prices": expected_result(
        f"run_date date, {ITEM_SCHEMA}, price double, row_id bigint",
        """
        1 MEX a Sal 10   1
        1 MEX a Pan 4    2
        2 MEX a Sal 2    4
        3 MEX a Sal 10   5
        4 MEX a Sal 10   6
        5 MEX a Sal 10   7
        3 MEX b Sal 30   8
        3 COL a Sal 8000 9
        """,
        category_code="7",
    ),
    "price_history_backfill": expected_result(
        f"{ITEM_SCHEMA}, price double, created_on date, deleted_on date, n_runs bigint",
        """
        MEX a Sal 10   1 2 1
        MEX a Pan 4    1 2 1
        MEX a Sal 2    2 3 1
        MEX a Sal 10   3 - 3
        MEX b Sal 30   3 - 1
        COL a Sal 8000 3 - 1
        """,
        category_code="7",
    ),
    "price_snapshot_diff": expected_result(
        f"run_date date, {ITEM_SCHEMA}, previous_run date, change string, old_price double, new_price double",
        "2 a Sal 1 changed 10 2\n2 a Pan 1 removed 4 -\n3 a Sal 2 changed 2 10",
        **CATEGORY_DEFAULTS,
    ),
    "snapshot_volume_guard": expected_result(
        "country string, city_code string, run_date date, n_items bigint, baseline bigint, verdict string",
        """
        MEX a 1 2 - ok
        MEX a 2 1 2 ok
        MEX a 3 1 2 ok
        MEX a 4 1 2 ok
        MEX a 5 1 2 ok
        MEX b 3 1 - ok
        MEX b 4 0 1 missing
        MEX b 5 0 1 missing
        COL a 3 2 - ok
        COL a 4 0 2 missing
        COL a 5 0 2 missing
        """,
    ),
    "price_table_as_of": expected_result(
        f"as_of timestamp_ntz, {ITEM_SCHEMA}, price_id bigint, price double, n_live bigint, still_live boolean",
        "5 a Sal 2 10 2 yes\n5 b Sal 3 20 1 yes",
        **CATEGORY_DEFAULTS,
    ),
    "label_history": expected_result(
        "kind string, country string, code string, since date, until date, label string",
        """
        city     MEX a 1 3 Sur
        city     MEX a 3 - Alto
        city     MEX b 3 - Este
        city     COL a 3 - Cali
        category MEX 7 1 - Base
        category COL 7 3 - Base
        """,
    ),
    "prices_in_usd": expected_result(
        f"run_date date, {ITEM_SCHEMA}, price double, rate double, price_usd double",
        """
        1 MEX a Sal 10   10   1
        1 MEX a Pan 4    10   0.4
        2 MEX a Sal 2    -    -
        3 MEX a Sal 10   20   0.5
        4 MEX a Sal 10   20   0.5
        5 MEX a Sal 10   20   0.5
        3 MEX b Sal 30   20   1.5
        3 COL a Sal 8000 4000 2
        """,
        category_code="7",
    ),
    "purchasing_power_parity": expected_result(
        "run_date date, country string, n_products bigint, parity double, market_rate double, price_level double",
        "3 COL 1 400 200 2",
    ),
    "price_versions_in_usd": expected_result(
        "price_id bigint, n_days int, mean_usd double, min_usd double, max_usd double",
        "1 2 0.75 0.5 1\n2 1 0.5 0.5 0.5\n3 2 1.5 1 2\n4 0 - - -\n5 0 - - -",
    ),
    "product_price_dispersion": expected_result(
        "run_date date, country string, category_code string, name string, n_cities bigint, min_price double, "
        "p25 double, median_price double, p75 double, max_price double, max_to_min double",
        "3 Sal 2 10 15 20 25 30 3",
        **CATEGORY_DEFAULTS,
    ),
    "cheapest_cities": expected_result(
        "country string, category_code string, name string, place int, city_code string, price double, "
        "n_cities bigint, mean_price double",
        "Sal 1 a 10 2 15\nSal 2 b 20 2 15\n'Agua 6 x 500 ml' 1 c 60 1 60",
        **CATEGORY_DEFAULTS,
    ),
    "city_basket_cost": expected_result(
        "run_date date, country string, city_code string, n_local int, n_filled int, basket_cost double",
        """
        1 MEX a 2 0 14
        2 MEX a 1 0 2
        3 MEX a 1 0 10
        4 MEX a 1 0 10
        5 MEX a 1 0 10
        3 MEX b 1 0 30
        3 COL a 1 0 8000
        """,
    ),
    "chained_price_index": expected_result(
        "country string, category_code string, run_date date, n_matched bigint, link double, price_index double",
        "MEX 1 0 1 100\nMEX 2 1 0.2 20\nMEX 3 1 5 100\nMEX 4 1 1 100\nMEX 5 1 1 100\nCOL 3 0 1 100",
        category_code="7",
    ),
    "price_change_frequency": expected_result(
        "country string, category_code string, n_items bigint, n_steps bigint, n_rises bigint, n_cuts bigint, "
        "change_share double, median_rise double, median_cut double",
        "MEX 7 1 4 1 1 0.5 5 0.2",
    ),
    "price_promotions": expected_result(
        f"{ITEM_SCHEMA}, started_on date, ended_on date, regular_price double, offer_price double",
        "MEX a 7 Sal 2 3 10 2",
    ),
    "price_outliers": expected_result(
        "row_id bigint, price double, usual_price double, n_prices bigint, direction string",
        "4 2 10 5 low",
    ),
    "product_name_variants": expected_result(
        "category_code string, name string, n_rows bigint, folded string, n_variants bigint, preferred_name string",
        "7 Sal 8 sal 2 Sal\n7 SÁL 1 sal 2 Sal\n7 Pan 1 pan 1 Pan",
    ),
    "unit_prices": expected_result(
        "price_id bigint, base_unit string, quantity double, unit_price double",
        "1 - - -\n2 - - -\n3 - - -\n4 l 3 20",
    ),
    "frequent_price_points": expected_result(
        "country string, price double, n_estimate bigint, n_total bigint",
        "MEX 10 4 8\nMEX 4 1 8\nMEX 7 1 8\nMEX 2 1 8\nMEX 30 1 8\nCOL 8000 1 1",
    ),
    "latest_price_stream": expected_result(
        f"{ITEM_SCHEMA}, run_date date, price double, previous_run_date date, previous_price double, first_seen date",
        "MEX a Sal 5 10 4 10 1\nMEX a Pan 1 4 - - 1\nMEX b Sal 3 30 - - 3\nCOL a Sal 3 8000 - - 3",
        category_code="7",
    ),
}
# For jobs with large outputs, only the rows matching a filter condition are checked.
EXPECTED_FILTERED_RESULTS = {
    ("category_price_rollup", "day(run_date) = 3 AND country = 'MEX'"): expected_result(
        "run_date date, country string, level string, city_code string, category_code string, n_prices bigint, "
        "n_products bigint, min_price double, max_price double, mean_price double",
        """
        3 MEX city_category a 7 1 1 10 10 10
        3 MEX city_category b 7 1 1 30 30 30
        3 MEX city          a - 1 1 10 10 10
        3 MEX city          b - 1 1 30 30 30
        3 MEX category      - 7 2 1 10 30 20
        3 MEX country       - - 2 1 10 30 20
        """,
    ),
    ("price_gap_fill", "country = 'MEX' AND age_days > 0"): expected_result(
        f"{ITEM_SCHEMA}, day date, price double, age_days int",
        "a Pan 2 4 1\na Pan 3 4 2\na Pan 4 4 3\nb Sal 4 30 1\nb Sal 5 30 2",
        **CATEGORY_DEFAULTS,
    ),
}
CASES = {
    (name, "true"): expected for name, expected in EXPECTED_RESULTS.items()
} | EXPECTED_FILTERED_RESULTS
EXPECTED_QUARANTINED_ROWS = {
    "fx_stage_by_country": [(8, "country")],
    "fx_history_merge": [(6, "date"), (8, "date")],
    "fx_history_backfill": [(6, "date"), (7, "value"), (8, "series")],
    "fx_history_restate": [(6, "date"), (7, "value"), (8, "series")],
    "fx_history_repair": [(3, "overruled"), (7, "deleted"), (8, "value")],
    "fx_series_key_repair": [(5, "unknown"), (6, "ambiguous"), (8, "incomplete")],
}


@pytest.fixture(scope="module")
def tiny(tmp_path_factory):
    tables = InputTables(tmp_path_factory.mktemp("tiny"))
    for name, rows in INPUTS.items():
        tables.add(name, rows)
    return tables.path


@pytest.mark.parametrize(("name", "condition"), CASES)
def test_job_returns_expected_schema_and_rows(spark, tiny, name, condition):
    (expected_dtypes, expected_rows), result_df = CASES[name, condition], JOBS[name](
        spark, tiny
    )
    assert result_df.dtypes == expected_dtypes
    assert_rows_equal(result_df.filter(condition), expected_rows)


@pytest.mark.parametrize("name", EXPECTED_QUARANTINED_ROWS)
def test_quarantine_records_id_and_reason_for_rejected_rows(spark, tiny, output, name):
    JOBS[name](spark, tiny, output)
    quarantine_df = SnapshotTable(spark, f"{output}/quarantine").read()
    id_column = "obs_id" if "obs_id" in quarantine_df.columns else "version_id"
    assert_rows_equal(
        quarantine_df.select(id_column, quarantine_df.columns[-1]),
        EXPECTED_QUARANTINED_ROWS[name],
    )


def test_retry_with_same_run_tag_does_not_duplicate_null_key_rows(
    spark, tiny, inbox, tmp_path
):
    inbox.add("fx_history", [])
    inbox.add("fx_observations", [{**INPUTS["fx_observations"][0], "source": None}])
    for name, input_dir, n_rows in [
        ("transfer_snapshot_sync", tiny, 10),
        ("fx_history_merge", inbox.path, 1),
    ]:
        counts = [
            JOBS[name](spark, input_dir, f"{tmp_path}/{name}", run_tag=tag).count()
            for tag in ("one", "one", "two")
        ]
        assert counts == [n_rows, n_rows, n_rows + 1]


def test_cities_sharing_half_their_products_are_similar(spark, inbox):
    assortments = {
        "a": range(12),
        "b": range(4, 16),
        "c": range(9, 21),
        "too small": range(9),
    }
    listings = [
        {**CATEGORY_DEFAULTS, "city_code": city, "name": str(n)}
        for city, names in assortments.items()
        for n in names
    ]
    inbox.add("price_table", listings)
    similar_df = with_schema_check(JOBS["similar_city_assortments"])(spark, inbox.path)
    assert_rows_equal(similar_df, [("MEX", "a", "b", 8, 0.5)])


def test_repairs_inverted_and_misscaled_quotes(spark, inbox):
    values = [20, 20, 0.05, 20, 20, 2000, 20, 20, 30, 20]
    lines = "\n".join(
        f"{day} {day} {day} {day} {value}" for day, value in enumerate(values, 1)
    )
    inbox.add(
        "fx_observations",
        table(INPUT_TABLES["fx_observations"], lines, **MXN_USD_PAIR, source="bank"),
    )
    suspect_df = JOBS["fx_suspect_quotes"](spark, inbox.path).select(
        "value", "slip", "repaired_value"
    )
    assert_rows_equal(
        suspect_df,
        [
            (0.05, "inverted", 20.0),
            (2000.0, "hundredfold", 20.0),
            (30.0, "unexplained", None),
        ],
    )
