"""Row-by-row reference implementations of exchange rate extraction and history maintenance."""

import json
import math
import re
from datetime import date

from tests.brute_force.common import (
    NOW,
    PARSE_ERRORS,
    deduplicate_payloads,
    group_by,
    get_key,
    get_latest_by_key,
    number,
    part,
)
from tests.brute_force.markup import parse_html

PAIR_KEY = ("country", "unit", "reference_currency")
SERIES_KEY = (*PAIR_KEY, "source")
MONTH_NAMES = (
    "jan/ene feb mar apr/abr may jun jul aug/ago sep/sept oct nov dec/dic".split()
)
MONTHS = {
    name: month
    for month, names in enumerate(MONTH_NAMES, 1)
    for name in names.split("/")
}


def parse_iso_date(text: str) -> date:
    return date.fromisoformat(re.fullmatch(r"\d{4}-\d\d-\d\d", text)[0])


def parse_quote(layout: str, body: str) -> tuple[date, float]:
    match layout, json.loads(body) if layout.startswith("json") else body:
        case "json_array", [{"valor": value, "vigenciadesde": day}, *_]:
            return parse_iso_date(day[:10]), number(value)
        case "json_envelope", {
            "conteudo": [{"valorCompra": value, "dataIndicador": day}, *_]
        }:
            return parse_iso_date(day[:10]), number(value)
        case "html_quote", str():
            text_by_class = {
                div.attributes.get("class"): div.text
                for div in reversed(parse_html(body).find("div"))
            }
            value = re.match(
                r"[^=]*=\s*([^\s=]+)", text_by_class["sc-ac62c6d1-0 GwlFu"]
            )[1]
            day, month, year = re.findall(
                r"(\d+) (\w+) (\d{4})", text_by_class["sc-1c293993-2 cYzQtJ"]
            )[0]
            return date(int(year), MONTHS[month.lower()], int(day)), number(
                value.replace(".", "").replace(",", ".")
            )
        case "html_table", str():
            document = parse_html(body)
            value = document.find("td", "renglonPar")[4].find("div")[0].text
            heading = document.find("div", "renglonPar")[0].text.replace("\r\n", "")
            day = re.fullmatch(r"\s*(\d\d?)/(\d\d?)/(\d{4})\s*", heading)
            return date(int(day[3]), int(day[2]), int(day[1])), number(
                re.sub(" |\r\n", "", value)
            )
        case "text_lines", str():
            fields = dict(
                map(str.strip, line.split("=", 1))
                for line in body.split("\n")
                if "=" in line
            )
            return parse_iso_date(fields["date"]), number(fields["rate"])
    raise ValueError(body)


def extract_rates(
    tables,
    layouts=("json_array", "json_envelope", "html_quote", "html_table"),
    max_bytes=5,
) -> list[dict]:
    feeds = {feed["feed_id"]: feed for feed in tables["fx_feeds"]}

    def parse_payload(payload: dict, feed: dict) -> dict:
        if payload["status"] != 200:
            return {"error": "status"}
        if feed["layout"] not in layouts:
            return {"error": "feed"}
        try:
            source_date, value = parse_quote(feed["layout"], payload["body"])
        except PARSE_ERRORS:
            return {"error": "content"}
        if any(len(code.encode()) > max_bytes for code in get_key(feed, PAIR_KEY)):
            return {"error": "width"}
        return {"source_date": source_date, "value": value, "error": None}

    rows = []
    for payload in deduplicate_payloads(tables["fx_payloads"]):
        feed = part(feeds.get(payload["feed_id"], {}), [*SERIES_KEY, "layout"])
        rows.append(
            {
                **payload,
                **feed,
                "source_date": None,
                "value": None,
                **parse_payload(payload, feed),
            }
        )
    return rows


def extracted_observations(tables) -> list[dict]:
    return [row for row in extract_rates(tables) if row["error"] is None]


def feed_health(tables) -> list[dict]:
    rates_by_feed = group_by(extract_rates(tables), ["feed_id"])
    run_dates = {payload["run_date"] for payload in tables["fx_payloads"]}
    summaries = []
    for feed in tables["fx_feeds"]:
        rows = rates_by_feed[(feed["feed_id"],)]
        errors = [row["error"] for row in rows]
        successful_runs = {row["run_date"] for row in rows if row["error"] is None}
        summaries.append(
            {
                "feed_id": feed["feed_id"],
                "n_payloads": len(rows),
                "n_status_errors": errors.count("status"),
                "n_content_errors": errors.count("content"),
                "good_runs": len(successful_runs),
                "last_good_run": max(successful_runs, default=None),
                "newest_source_date": max(
                    filter(None, (row["source_date"] for row in rows)), default=None
                ),
                "runs_since_good": sum(
                    run_date > max(successful_runs, default=date.min)
                    for run_date in run_dates
                ),
            }
        )
    return summaries


def valid_observations(tables) -> list[dict]:
    rows = {row["obs_id"]: row for row in tables["fx_observations"]}.values()
    non_null_rows = [
        row
        for row in rows
        if None not in get_key(row, [*SERIES_KEY, "source_date", "value"])
    ]
    return [row for row in non_null_rows if math.isfinite(row["value"])]


def merge_batches(existing_rows, batches, expiry_key) -> list[dict]:
    history = [dict(version) for version in existing_rows]
    versions_by_pair = group_by(history, PAIR_KEY)

    def get_open_versions(row: dict, columns) -> list[dict]:
        open_versions = [
            v
            for v in versions_by_pair[get_key(row, PAIR_KEY)]
            if not (v["until"] or v["deleted_at"])
        ]
        return [
            v for v in open_versions if get_key(v, columns) == get_key(row, columns)
        ]

    for batch in batches:
        changes = [
            row
            for row in batch
            if {v["value"] for v in get_open_versions(row, SERIES_KEY)}
            - {None, row["value"]}
        ]
        for change in sorted(changes, key=lambda row: row["source_date"]):
            for version in get_open_versions(change, expiry_key):
                if version["source"] not in (None, "in-house"):
                    version.update(until=change["source_date"], updated_at=NOW)
        for row in batch:
            if not get_open_versions(row, SERIES_KEY):
                version = part(
                    row, [*SERIES_KEY, "value", "until", "updated_at", "deleted_at"]
                )
                history.append({**version, "since": row["source_date"]})
                versions_by_pair[get_key(row, PAIR_KEY)].append(history[-1])
    return history


def merge_run_by_run(existing_rows, observations, order_by) -> list[dict]:
    runs = group_by(observations, ["run_date"])
    return merge_batches(
        existing_rows,
        [
            get_latest_by_key(runs[run], SERIES_KEY, order_by).values()
            for run in sorted(runs)
        ],
        PAIR_KEY,
    )


def merge_row_by_row(existing_rows, observations, order_by) -> list[dict]:
    return merge_batches(
        existing_rows,
        [[row] for row in sorted(observations, key=lambda row: get_key(row, order_by))],
        SERIES_KEY,
    )


def find_usd_conversion_paths(tables) -> list[dict]:
    quotes = {
        (version["unit"], version["reference_currency"]): version["value"]
        for version in sorted(tables["fx_history"], key=lambda row: row["version_id"])
        if version["source"] == "official"
        and not (version["until"] or version["deleted_at"])
        and None not in get_key(version, ["unit", "reference_currency", "value"])
        and 0 < version["value"] < math.inf
    }
    paths, frontier, hops = {}, {"USD": {"per_usd": 1.0}}, 0
    while frontier:
        paths.update(frontier)
        hops += 1
        frontier = {
            unit: {
                "hops": hops,
                "via": via,
                "per_usd": value * frontier[via]["per_usd"],
            }
            for (unit, via), value in sorted(quotes.items(), reverse=True)
            if via in frontier and unit not in paths
        }
    units = {unit for unit, _ in quotes} - {"USD"}
    return [
        {"unit": unit, **part(paths.get(unit, {}), ["hops", "via", "per_usd"])}
        for unit in units
    ]
