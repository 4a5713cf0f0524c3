"""Reference implementations of CSV loading, table syncs, name clustering and price level estimation."""

import csv
import io
import math
from datetime import datetime
from itertools import combinations

import numpy as np

from tests.brute_force.common import (
    NOW,
    group_by,
    get_key,
    get_latest_by_key,
    number,
    part,
)
from tests.brute_force.crawl import CrawlReference

MAX_COLUMN_LENGTHS = {
    "city_code": 15,
    "city": 50,
    "category_code": 15,
    "category": 100,
    "name": 500,
}
PRICE_COLUMNS = ("country", *MAX_COLUMN_LENGTHS, "price")
ITEM_KEY = ("country", "city_code", "category_code", "name")


def fits(row: dict) -> bool:
    return all(
        len((row[column] or "").encode()) <= max_bytes
        for column, max_bytes in MAX_COLUMN_LENGTHS.items()
    )


def _parse_staging_row(header: list[str], fields: list[str]) -> dict:
    if len(fields) != len(header):
        return {"error": "fields"}
    row = {column: field or None for column, field in zip(header, fields)}
    try:
        price = row["price"] and number(row["price"])
    except ValueError:
        return {"error": "price"}
    return (
        {**row, "country": "MEX", "price": price} if fits(row) else {"error": "width"}
    )


def load_file(file: dict) -> list[dict]:
    text = file["content"].removeprefix("\N{ZERO WIDTH NO-BREAK SPACE}")
    header, *records = list(
        filter(None, csv.reader(io.StringIO(text, newline="")))
    ) or [[]]
    if set(header) >= {*MAX_COLUMN_LENGTHS, "price"}:
        rows = [
            {**_parse_staging_row(header, fields), "record_no": index}
            for index, fields in enumerate(records, 1)
        ]
    else:
        rows = [{"error": "header", "record_no": 0}]
    return [
        {"path": file["path"], **part(row, ["record_no", *PRICE_COLUMNS, "error"])}
        for row in rows
    ]


def live_prices_after_files(tables) -> list[tuple]:
    latest_by_city = {}
    for file in sorted(
        tables["price_files"], key=lambda file: (file["run_id"], file["path"])
    ):
        rows = load_file(file)
        city_codes = {row["city_code"] for row in rows}
        if len(city_codes) == 1 and None not in city_codes:
            latest_by_city["MEX", city_codes.pop()] = get_latest_by_key(
                rows, ITEM_KEY, ["record_no"]
            ).values()
    retained_rows = [
        row
        for row in tables["price_table"]
        if not row["deleted_at"] and get_key(row, ITEM_KEY[:2]) not in latest_by_city
    ]
    active_rows = retained_rows + [
        row for rows in latest_by_city.values() for row in rows
    ]
    return list(
        {
            repr(get_key(row, PRICE_COLUMNS)): get_key(row, PRICE_COLUMNS)
            for row in active_rows
            if None not in get_key(row, ITEM_KEY)
        }.values()
    )


def sync_prices_from_pages(tables) -> list[dict]:
    snapshots = sorted(CrawlReference(tables).snapshots().items())
    latest_by_city = {
        ("MEX", city_code): rows
        for (_, city_code), rows in snapshots
        if all(map(fits, rows))
    }
    staged_rows = [
        {
            "country": "MEX",
            **{column: row[column] or None for column in MAX_COLUMN_LENGTHS},
            "price": row["price"],
        }
        for rows in latest_by_city.values()
        for row in rows
    ]
    snapshot = {
        get_key(row, ITEM_KEY): row
        for row in staged_rows
        if None not in get_key(row, ITEM_KEY)
    }
    table = [dict(row) for row in tables["price_table"]]
    for key, active_rows in group_by(
        (row for row in table if not row["deleted_at"]), ITEM_KEY
    ).items():
        if (
            key[:2] in latest_by_city
            and None not in key
            and any(
                part(row, PRICE_COLUMNS) != snapshot.get(key) for row in active_rows
            )
        ):
            for row in active_rows:
                row.update(deleted_at=NOW, updated_at=NOW)
        else:
            snapshot.pop(key, None)
    return table + [
        {**row, "created_at": NOW, "updated_at": NOW, "deleted_at": None}
        for row in snapshot.values()
    ]


def sync_run_by_run(
    existing_rows: list[dict], staged_rows: list[dict]
) -> tuple[list[dict], list[dict]]:
    """Sync each run's cities in date order and return the table and a change log of soft deletes and inserts."""

    def get_tracked_values(row: dict) -> tuple:
        return (
            row["city"],
            row["category"],
            row["price"] if row["price"] == row["price"] else "NaN",
        )

    table = [dict(row) for row in existing_rows]
    change_log = []
    valid_rows = [row for row in staged_rows if None not in get_key(row, ITEM_KEY)]
    for (run_date,), rows in sorted(group_by(valid_rows, ["run_date"]).items()):
        now, snapshot = datetime(
            run_date.year, run_date.month, run_date.day
        ), get_latest_by_key(rows, ITEM_KEY, ["row_id"])
        city_keys = {key[:2] for key in snapshot}
        active_by_key = group_by(
            (
                row
                for row in table
                if not row["deleted_at"] and None not in get_key(row, ITEM_KEY)
            ),
            ITEM_KEY,
        )
        for key, active_rows in list(active_by_key.items()):
            is_unchanged = key in snapshot and all(
                get_tracked_values(snapshot[key]) == get_tracked_values(row)
                for row in active_rows
            )
            if key[:2] in city_keys and not is_unchanged:
                for row in active_by_key.pop(key):
                    row.update(updated_at=now, deleted_at=now)
                    change_log.append({**row, "run_date": run_date, "action": "delete"})
        for key in snapshot.keys() - active_by_key.keys():
            table.append(
                {
                    **snapshot[key],
                    "created_at": now,
                    "updated_at": now,
                    "deleted_at": None,
                }
            )
            change_log.append({**table[-1], "action": "insert"})
    return table, change_log


def is_within_edit_distance(a: str, b: str, max_edits: int) -> bool:
    while a and b and a[0] == b[0]:
        a, b = a[1:], b[1:]
    if not (a and b and max_edits):
        return max(len(a), len(b)) <= max_edits
    return any(
        is_within_edit_distance(x, y, max_edits - 1)
        for x, y in [(a[1:], b), (a, b[1:]), (a[1:], b[1:])]
    )


def find_connected_components(nodes, edges) -> dict:
    """Map each node to the set of nodes in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return components


def cluster_names(tables) -> list[tuple]:
    def is_fuzzy_match(a: str, b: str) -> bool:
        same_digits = [c for c in a if c in "0123456789"] == [
            c for c in b if c in "0123456789"
        ]
        return same_digits and is_within_edit_distance(a.lower(), b.lower(), 2)

    rows = []
    for (category,), staged_rows in group_by(
        tables["price_staging"], ["category_code"]
    ).items():
        names = {row["name"] for row in staged_rows if category is not None} - {None}
        clusters = find_connected_components(
            names, (pair for pair in combinations(names, 2) if is_fuzzy_match(*pair))
        )
        rows += [
            (category, name, min(cluster), len(cluster))
            for name, cluster in clusters.items()
        ]
    return rows


def fit_price_levels(items: list[dict]) -> list[tuple]:
    """Fit city price levels by dense least squares on log prices, with one indicator per city and per product."""
    rows = []
    for (country,), country_items in group_by(items, ["country"]).items():
        items_by_city = group_by(country_items, ["city_code"])
        edges = [
            (get_key(item, ["city_code"]), get_key(item, ITEM_KEY[2:]))
            for item in country_items
        ]
        column_index = {
            node: index
            for index, node in enumerate({node for edge in edges for node in edge})
        }
        design_matrix = np.zeros((len(edges), len(column_index)))
        for index, (city, product) in enumerate(edges):
            design_matrix[index, [column_index[city], column_index[product]]] = 1
        effects = np.linalg.lstsq(
            design_matrix, np.log([item["price"] for item in country_items])
        )[0]
        base_city = min(
            items_by_city, key=lambda city: (-len(items_by_city[city]), city)
        )
        base_component = find_connected_components(column_index, edges)[base_city]
        for city, city_items in items_by_city.items():
            level = (
                math.exp(effects[column_index[city]] - effects[column_index[base_city]])
                if city in base_component
                else None
            )
            rows.append((country, *city, len(city_items), level))
    return rows
