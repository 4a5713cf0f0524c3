"""Page-by-page reference implementation of page extraction and the crawl from cities to prices."""

import re
from collections import Counter
from datetime import timedelta

from tests.brute_force.common import (
    PARSE_ERRORS,
    deduplicate_payloads,
    group_by,
    get_key,
    get_latest_by_key,
    number,
    part,
)
from tests.brute_force.markup import parse_html

FORM_STATE_FIELDS = {
    "viewstate": "__VIEWSTATE",
    "viewstate_generator": "__VIEWSTATEGENERATOR",
    "event_validation": "__EVENTVALIDATION",
}
CITY_RUN_KEY = ("run_id", "city_code")
CATEGORY_RUN_KEY = (*CITY_RUN_KEY, "category_code")


def _parse_entries(kind: str, document) -> list[tuple]:
    if kind == "home":
        return [
            (option.attributes["value"], option.text)
            for option in document.find("option")[1:]
        ]
    if kind == "tree":
        links = [
            link
            for node in document.find("td", "textos_nodos")
            for link in node.find("a")[:1]
        ]
        return [
            (
                re.findall("codigo=([0-9]+)", link.attributes["href"])[0],
                link.text.strip(" "),
            )
            for link in links
        ]
    if kind == "prices":
        rows = [row.find("td")[-2:] for row in document.find("tr", "textos_tablas")]
        return [
            (name.text.strip(), number(re.sub("[$,]", "", price.text)))
            for name, price in rows
        ]
    return []


def read_page(page: dict) -> dict:
    """Parse a page and return it with its form fields, ``entries`` dict and ``error`` added."""
    defaults = {
        **page,
        **dict.fromkeys(FORM_STATE_FIELDS),
        "entries": {},
        "error": None,
    }
    if page["status"] != 200:
        return {**defaults, "error": "status"}
    try:
        document = parse_html(page["body"])
        input_ids = FORM_STATE_FIELDS if page["kind"] in ("home", "city_form") else {}
        form = {
            name: document.find("input", id=field)[0].attributes["value"]
            for name, field in input_ids.items()
        }
        return {
            **defaults,
            **form,
            "entries": dict(_parse_entries(page["kind"], document)),
        }
    except PARSE_ERRORS:
        return {**defaults, "error": "content"}


def extract_page_entries(pages, key_col: str, value_col: str) -> list[dict]:
    rows = [
        {**page, key_col: None, value_col: None, "pos": None}
        for page in pages
        if page["error"]
    ]
    for page in pages:
        rows += [
            {**page, key_col: k, value_col: v, "pos": pos}
            for pos, (k, v) in enumerate(page["entries"].items())
        ]
    return rows


class CrawlReference:
    """Expected results of the crawl jobs, derived from the fetched pages and the crawl log."""

    def __init__(self, tables):
        self._tables = tables
        self._by_kind = group_by(
            map(read_page, deduplicate_payloads(tables["price_pages"])), ["kind"]
        )
        self._forms = get_latest_by_key(self.pages("city_form"), CITY_RUN_KEY)
        self._trees = get_latest_by_key(self.pages("tree"), CITY_RUN_KEY)
        self._lists = get_latest_by_key(self.pages("prices"), CATEGORY_RUN_KEY)

    def pages(self, *kinds: str) -> list[dict]:
        return [page for kind in kinds for page in self._by_kind[(kind,)]]

    def forms(self) -> list[dict]:
        return [
            read_page({**page, "kind": "city_form"})
            for page in self.pages("home", "city_form")
        ]

    def discovery(self) -> list[dict]:
        return extract_page_entries(
            get_latest_by_key(self.pages("home"), ["run_id"]).values(),
            "city_code",
            "city",
        )

    def cities(self) -> dict[tuple, dict]:
        return {
            get_key(city, CITY_RUN_KEY): city
            for city in self.discovery()
            if not city["error"]
        }

    def snapshots(self) -> dict[tuple, list[dict]]:
        """Return the price rows of each fully crawled city, keyed by run ID and city code."""
        snapshots = {}
        for key, city in self.cities().items():
            categories = self._trees.get(key, {}).get("entries", {})
            price_pages = {code: self._lists.get((*key, code)) for code in categories}
            if all(
                page and not page["error"]
                for page in [self._trees.get(key), *price_pages.values()]
            ):
                city_fields = part(city, [*CITY_RUN_KEY, "city"])
                snapshots[key] = [
                    {
                        **city_fields,
                        "name": name,
                        "price": price,
                        "category_code": code,
                        "category": categories[code],
                    }
                    for code, page in price_pages.items()
                    for name, price in page["entries"].items()
                ]
        return snapshots

    def home_errors(self) -> dict[str, str | None]:
        """Return the error of each run's latest home page, for all runs with at least one fetched page."""
        errors = {
            run: page["error"]
            for (run,), page in get_latest_by_key(
                self.pages("home"), ["run_id"]
            ).items()
        }
        return {
            page["run_id"]: errors.get(page["run_id"], "missing")
            for page in self._tables["price_pages"]
        }

    def failed_runs(self) -> set[tuple]:
        return {(run, None) for run, error in self.home_errors().items() if error}

    def _noted(self, state: str) -> set[tuple]:
        return {
            get_key(entry, CITY_RUN_KEY)
            for entry in self._tables["crawl_log"]
            if entry["state"] == state
        }

    def resumed(self) -> list[dict]:
        cities = self.cities()
        snapshots = self.snapshots()
        written_keys = self._noted("written")
        name_counts = Counter(
            get_key(city, ["run_id", "city"]) for city in cities.values()
        )
        rows = []
        for key, city in cities.items():
            state = (
                "skipped"
                if key in written_keys
                else "written" if key in snapshots else "failed"
            )
            n_rows = len(snapshots[key]) if state == "written" else None
            path = (
                None
                if state == "failed"
                else f"prices/{city['run_id']}/{city['city']}.csv"
            )
            name_shared = name_counts[city["run_id"], city["city"]] > 1
            rows.append(
                {
                    **city,
                    "state": state,
                    "n_rows": n_rows,
                    "path": path,
                    "name_shared": name_shared,
                }
            )
        return rows

    def finished(self) -> list[dict]:
        cities = self.cities()
        snapshots = self.snapshots()
        rows = []
        for key in self._noted("fetched"):
            row = {
                "state": "failed" if key in cities else "unlisted",
                "n_rows": None,
                "price_sum": None,
            }
            if key in snapshots:
                prices = [price_row["price"] for price_row in snapshots[key]]
                row = {
                    "state": "written",
                    "n_rows": len(prices),
                    "price_sum": sum(prices, 0.0),
                }
            rows.append({**dict(zip(CITY_RUN_KEY, key)), **row})
        return rows

    def completeness(self) -> list[dict]:
        pages_by_city = group_by(self.pages("prices"), CITY_RUN_KEY)
        rows = []
        for key, city in self.cities().items():
            tree = self._trees.get(key)
            codes = set(tree["entries"]) if tree else set()
            matched_pages = [
                self._lists[(*key, code)]
                for code in codes
                if (*key, code) in self._lists
            ]
            metrics = {
                "tree_state": (
                    "missing" if not tree else "failed" if tree["error"] else "ok"
                ),
                "n_listed": len(codes),
                "n_missing": len(codes) - len(matched_pages),
                "n_failed": sum(bool(page["error"]) for page in matched_pages),
                "n_empty": sum(
                    not page["error"] and not page["entries"] for page in matched_pages
                ),
                "n_good": sum(bool(page["entries"]) for page in matched_pages),
                "n_unlisted": len(
                    {page["category_code"] for page in pages_by_city[key]}
                    - codes
                    - {None}
                ),
            }
            rows.append({**city, **metrics})
        return rows

    def requests(self) -> list[tuple]:
        base_url = "https://precios.example/"
        button_fields = {"ImageButton1.x": "37", "ImageButton1.y": "14"}
        event_fields = dict.fromkeys(
            ["__EVENTTARGET", "__EVENTARGUMENT", "__LASTFOCUS"], ""
        )

        def build_post_rows(
            key: tuple, step: int, page: dict, extra: dict
        ) -> list[tuple]:
            form = {
                "cmbCiudad": key[1],
                **{field: page[name] for name, field in FORM_STATE_FIELDS.items()},
                **extra,
            }
            return [
                (*key, step, None, "POST", f"{base_url}home", *field)
                for field in form.items()
            ]

        rows = []
        for key, city in self.cities().items():
            rows += build_post_rows(key, 1, city, {})
            if key in self._forms and not self._forms[key]["error"]:
                rows += build_post_rows(
                    key,
                    2,
                    self._forms[key],
                    {"listaMunicipios": key[1] + "0", **button_fields, **event_fields},
                )
                rows.append((*key, 3, None, "GET", f"{base_url}tree", None, None))
                codes = self._trees.get(key, {}).get("entries", {})
                rows += [
                    (*key, 4, code, "GET", f"{base_url}list?codigo={code}", None, None)
                    for code in codes
                ]
        return rows

    def overdue(self) -> list[dict]:
        pages_by_category = group_by(
            (page for page in self.pages("prices") if page["status"] == 200),
            CATEGORY_RUN_KEY,
        )
        rows = []
        for tree in self.pages("tree"):
            deadline = tree["fetched_at"] + timedelta(minutes=30)
            for code in tree["entries"]:
                responses = (
                    []
                    if tree["city_code"] is None
                    else pages_by_category[(*get_key(tree, CITY_RUN_KEY), code)]
                )
                if not any(
                    tree["fetched_at"] <= page["fetched_at"] <= deadline
                    for page in responses
                ):
                    rows.append({**tree, "category_code": code, "deadline": deadline})
        return rows


def selected_elements(tables) -> list[tuple]:
    rows = []
    for page in deduplicate_payloads(tables["price_pages"]):
        document = (
            parse_html(page["body"] or "") if page["status"] == 200 else parse_html("")
        )
        matches = {
            "a": document.find("a"),
            "option": document.find("option"),
            "td.textos_nodos": document.find("td", "textos_nodos"),
            "input#__VIEWSTATE": document.find("input", id="__VIEWSTATE"),
        }
        rows += [
            (
                page["payload_id"],
                selector,
                pos,
                elem.text,
                elem.attributes.get("href"),
                elem.attributes.get("value"),
            )
            for selector, elements in matches.items()
            for pos, elem in enumerate(elements)
        ]
    return rows


def selected_links(tables) -> list[tuple]:
    rows = []
    for page in tables["pages"]:
        hrefs = [
            link.attributes.get("href")
            for link in parse_html(page["html"] or "").find("a")
        ]
        selected_hrefs = [
            hrefs[index] if -len(hrefs) <= index < len(hrefs) else None
            for index in (0, 4, -2, -1)
        ]
        rows.append((page["page_id"], len(hrefs), len(hrefs[1:]), *selected_hrefs))
    return rows
