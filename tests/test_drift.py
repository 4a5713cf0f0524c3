"""Tests for layout drift detection. The redesigned and truncated responses are synthetic."""

from collections import Counter
from datetime import date, datetime

from pricewatch.plans.crawl.drift import detect_layout_drift, detect_portal_redesigns
from tests.brute_force.common import group_by
from tests.samples import page, price_page
from tests.support import assert_rows_equal, collect_rows

BASELINE_PAGE = price_page(("Sal", "3"))
RENAMED_CLASS_PAGE = BASELINE_PAGE.replace("textos_tablas", "fila")
ADDED_CELL_PAGE = BASELINE_PAGE.replace("<td>3", "<td>3<td>12")
BANNER_PAGE = f'<div class="aviso">Nuevo</div>{BASELINE_PAGE}'
MAINTENANCE_PAGE = "<h1>Volvemos pronto</h1>"
QUOTE_JSON = '[{"valor":"1","vigenciadesde":"2024-03-01"}]'


def portal_pages(host, bodies_per_run, first_run=0):
    return [
        {
            **page(f"run {run_no}", "prices", body, str(city_no), "007"),
            "url": f"https://{host}/list",
        }
        for run_no, bodies in enumerate(bodies_per_run, first_run)
        for city_no, body in enumerate(bodies)
    ]


def feed(feed_id, bodies):
    return [
        {
            "payload_id": 100 * feed_id + day,
            "feed_id": feed_id,
            "run_date": date(2024, 4, day),
            "fetched_at": datetime(2024, 4, day),
            "status": 200,
            "body": body,
        }
        for day, body in enumerate(bodies, 1)
    ]


def test_detects_redesigns_regardless_of_affected_page_count(spark, inbox):
    portals = {
        "fifth": [[BASELINE_PAGE] * 8 + [RENAMED_CLASS_PAGE] * 2],
        "half": [[BASELINE_PAGE] * 5 + [RENAMED_CLASS_PAGE] * 5],
        "for-good": [[BASELINE_PAGE] * 10, *[[RENAMED_CLASS_PAGE] * 10] * 5],
        "added-cell": [[BASELINE_PAGE] * 10, [ADDED_CELL_PAGE] * 10],
        "banner": [[BASELINE_PAGE] * 10, [BANNER_PAGE] * 10],
        "own-design": [[BANNER_PAGE] * 10] * 2,
        "outage": [
            [BASELINE_PAGE] * 10,
            [BASELINE_PAGE] * 8 + [MAINTENANCE_PAGE, None],
        ],
        "emptied": [
            [BASELINE_PAGE] * 9 + [price_page()],
            [BASELINE_PAGE] * 8 + [price_page()] * 2,
        ],
    }
    pages = [row for host, runs in portals.items() for row in portal_pages(host, runs)]
    inbox.add(
        "price_pages",
        [*pages, pages[9], page("run 0", "prices", "<h1>Error</h1>", status=500)],
    )
    extra_field_json = QUOTE_JSON.replace("}", ',"nota":""}')
    feeds = [
        [QUOTE_JSON] * 4 + [QUOTE_JSON.replace("valor", "tasa")] * 2,
        [QUOTE_JSON] * 5 + [QUOTE_JSON[:-5]],
    ]
    feeds += [
        [QUOTE_JSON, extra_field_json] * 3,
        [extra_field_json] * 3 + [QUOTE_JSON] * 3,
    ]
    inbox.add(
        "fx_payloads",
        [
            payload
            for feed_id, bodies in enumerate(feeds)
            for payload in feed(feed_id, bodies)
        ],
    )
    inbox.add(
        "fx_feeds",
        [{"feed_id": feed_id, "layout": "json_array"} for feed_id in range(len(feeds))],
    )

    rows = collect_rows(detect_layout_drift(spark, inbox.path))
    assert Counter(
        (row["source"], row["novel"], row["is_harmful"]) for row in rows
    ) == {
        ("fifth", "tr.fila tr.par.fila", True): 2,
        ("half", "tr.fila tr.par.fila", True): 5,
        ("for-good", "tr.fila tr.par.fila", True): 50,
        ("added-cell", "tr/4", True): 10,
        ("banner", "div div.aviso", False): 10,
        ("outage", "</h1> h1", True): 1,
        ("emptied", "", True): 1,
        ("feed 0", '"tasa"', True): 2,
        ("feed 1", "", True): 1,
    }
    groups = group_by(rows, ["group_id"]).values()
    assert (
        all(len(group) == group[0]["group_size"] for group in groups)
        and max(map(len, groups)) == 57
    )


def test_probe_distinguishes_persistent_and_transient_redesigns_from_outages(
    spark, inbox
):
    probes = {
        "lasting": [[BASELINE_PAGE], [RENAMED_CLASS_PAGE], [RENAMED_CLASS_PAGE]],
        "passing": [[BANNER_PAGE], [BANNER_PAGE], [BASELINE_PAGE]],
        "flaky": [[MAINTENANCE_PAGE], [BASELINE_PAGE], [MAINTENANCE_PAGE]],
    }
    inbox.add(
        "price_pages",
        [
            row
            for host in probes
            for row in portal_pages(host, [[BASELINE_PAGE] * 3] * 3)
        ],
    )
    inbox.add(
        "probe_pages",
        [
            row
            for host, runs in probes.items()
            for row in portal_pages(host, runs, first_run=3)
        ],
    )
    expected = [
        ("lasting", "run 4", "run 5", 2, True, True),
        ("passing", "run 3", "run 4", 2, False, False),
    ]
    assert_rows_equal(
        detect_portal_redesigns(spark, inbox.path).drop(
            "family", "group_id", "missing", "novel"
        ),
        expected,
    )
