"""Shared helpers for the reference implementations."""

import math
from collections import defaultdict
from datetime import datetime

NOW = datetime(2024, 4, 8)
PARSE_ERRORS = (ValueError, TypeError, LookupError, AttributeError)


def number(text) -> float:
    value = float(text)
    if isinstance(text, bool) or "_" in str(text) or not math.isfinite(value):
        raise ValueError(text)
    return value


def get_key(row: dict, columns) -> tuple:
    return tuple(row[column] for column in columns)


def part(row: dict, columns) -> dict:
    return {column: row.get(column) for column in columns}


def group_by(rows, columns) -> dict[tuple, list[dict]]:
    groups = defaultdict(list)
    for row in rows:
        groups[get_key(row, columns)].append(row)
    return groups


def get_latest_by_key(
    rows, columns, order_by=("fetched_at", "payload_id")
) -> dict[tuple, dict]:
    return {
        get_key(row, columns): row
        for row in sorted(rows, key=lambda row: get_key(row, order_by))
    }


def deduplicate_payloads(rows) -> list[dict]:
    return list(get_latest_by_key(rows, ["payload_id"]).values())
