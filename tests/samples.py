"""Hand-written edge-case rows for every input table.

All data is synthetic, including the form state and the deliberately malformed response bodies.
"""

import itertools
import math
import random
from datetime import date, datetime, timedelta

_ids = itertools.count(1)
NBSP = "\N{NO-BREAK SPACE}"


def january_date(day: int | None) -> date | None:
    return None if day is None else date(2024, 1, 1) + timedelta(days=day - 1)


def converter_page(rate: str, day: str, rate_class: str = "sc-ac62c6d1-0 GwlFu") -> str:
    return f"<DIV Class=\"{rate_class}\"><p>{rate}</div><div class='sc-1c293993-2 cYzQtJ'>Visto {day}, 22:20</div>"


def table_page(rate: str, day: str, n_before: int = 4) -> str:
    cells = "<td class=renglonPar><div>0</div>" * n_before
    return f'<div class="renglonPar">{day}</div><table><tr>{cells}<td class="x renglonPar"><b><div>{rate}</div></table>'


RATE_BODIES = {
    "json_array": [
        '[{"valor":"3931.31","vigenciadesde":"2024-03-01T00:00:00.000"},{"valor":"1","vigenciadesde":"2024-03-02"}]',
        ' [{"valor": -1.5e2, "vigenciadesde": "2024-03-02"}, 5, null] ',
        '[{"valor":" +.5 ","vigenciadesde":"2024-03-03","x":1,"x":2}]',
        '[{"valor":"1","vigenciadesde":"2024-03-01"}] and more',
        '[{"valor":"1","vigenciadesde":"2024-03-01"}]]',
        '[{"valor":"1","vigenciadesde":"2024-03-01"}]}',
        '[{"valor":"1","vigenciadesde":"2024-03-01"}],[]',
        '[{"valor":"1","vigenciadesde":"2024-03-01"},{"val',
        "[{'valor':'1','vigenciadesde':'2024-03-01'}]",
        r'["{\"valor\":1,\"vigenciadesde\":\"2024-03-01\"}"]',
        '[[{"valor":"1","vigenciadesde":"2024-03-01"}]]',
        '{"valor":"1","vigenciadesde":"2024-03-01"}',
        '[{"Valor":"1","vigenciadesde":"2024-03-01"}]',
        '[{"valor":true,"vigenciadesde":"2024-03-01"}]',
        '[{"valor":1e999,"vigenciadesde":"2024-03-01"}]',
        '[{"valor":"7d","vigenciadesde":"2024-03-01"}]',
        '[{"valor":"1","vigenciadesde":"2024-02-30"}]',
        "[]",
        "",
        None,
    ],
    "json_envelope": [
        '{"conteudo":[{"valorCompra":4.95,"valorVenda":4.96,"dataIndicador":"2024-03-01T23:30:00-03:00"}]}',
        '{"conteudo":[{"valorCompra":"5","dataIndicador":"2024-03-02"}]}',
        '{"conteudo":{"valorCompra":4.95,"dataIndicador":"2024-03-01"}}',
        '[{"conteudo":[{"valorCompra":4.95,"dataIndicador":"2024-03-01"}]}]',
        '{"conteudo":[{"valorCompra":4.95,"dataIndicador":"2024-03-01"}]}}',
        '{"conteudo":[{"valorVenda":4.96,"dataIndicador":"2024-03-01"}]}',
        '{"conteudo":[{"valorCompra":"1_0","dataIndicador":"2024-03-01"}]}',
    ],
    "html_quote": [
        converter_page("1 USD = 3,77<span>25</span> PEN", "1 mar 2024"),
        converter_page("1 USD &#61;&nbsp;3.274,5&nbsp;COP = 9", "5 SEPT 2024"),
        converter_page("1 USD 3,77 PEN", "1 mar 2024"),
        converter_page("1 USD = 3,77 PEN", "31 abr 2024"),
        converter_page("1 USD = 3,77 PEN", "1 marzo 2024 o 2 mar 2024"),
        converter_page(
            "1 USD = 3,77 PEN", "1 mar 2024", rate_class="GwlFu sc-ac62c6d1-0"
        ),
    ],
    "html_table": [
        table_page(" 17. 0962&nbsp;", " 01/03/2024 "),
        table_page("18.\r\n5", "\r\n2/3/\r\n2024"),
        table_page("N/E", "01/03/2024"),
        table_page("17.1", "31/02/2024"),
        table_page("17.1", "01/03/24"),
        table_page("17.1", "01/03/2024", n_before=3),
    ],
    "text_lines": [
        "rate=0\r\n date = 2024-03-01\r\nrate\r\nrate = 2.5\r\n",
        "date=2024-03-01T00\nrate=1",
        "Rate=1",
    ],
    "xml": ["<tasa>1</tasa>"],
}


def _rate_responses() -> tuple[list[dict], list[dict]]:
    feeds, payloads = [], []
    for layout, unit in [
        *((layout, "ODD") for layout in RATE_BODIES),
        ("json_envelope", "ÑÑÑ"),
    ]:
        series_key = {
            "country": "ODD",
            "unit": unit,
            "reference_currency": "USD",
            "source": layout,
        }
        feeds.append(
            {"feed_id": next(_ids), "layout": layout, "url": "u", **series_key}
        )
        valid_body = RATE_BODIES[layout][0]
        responses = [
            *((200, body) for body in RATE_BODIES[layout]),
            (204, valid_body),
            (None, valid_body),
        ]
        for i, (status, body) in enumerate(responses):
            fetched_at = datetime(2024, 4, 1 + i % 2, 22)
            payload = {
                "payload_id": next(_ids),
                "run_date": fetched_at.date(),
                "fetched_at": fetched_at,
                "url": "u",
            }
            payloads.append(
                {
                    **payload,
                    "feed_id": feeds[-1]["feed_id"],
                    "status": status,
                    "body": body,
                }
            )
    return feeds, [
        *payloads,
        payloads[0],
        {**payloads[0], "payload_id": next(_ids), "feed_id": -1},
    ]


def _rate_tables(rng: random.Random) -> tuple[list[dict], list[dict]]:
    """Generate low-cardinality FX rows to cover every combination of closed versions, nulls and ties."""

    def make_series_key() -> dict:
        unit = rng.choice([*"ABCDEFGHIJKL", "MXN", "TOO WIDE", None])
        source = rng.choice(["official", "bank", "market", "in-house", None])
        country = rng.choice(["ODD"] * 12 + ["odd", "", "MEX", None])
        return {
            "country": country,
            "unit": unit,
            "reference_currency": "USD",
            "source": source,
        }

    def make_version() -> dict:
        return {
            **make_series_key(),
            "version_id": next(_ids),
            "value": rng.choice([1.0, 1.0, 2.0, None, None, math.nan, 0.0]),
            "since": january_date(rng.choice([*range(1, 20), None])),
            "until": january_date(rng.choice([rng.randrange(1, 40), None])),
            "deleted_at": rng.choice([None] * 6 + [datetime(2024, 1, 20)]),
        }

    def make_observation() -> dict:
        run_date = january_date(rng.randrange(32, 44))
        return {
            **make_series_key(),
            "obs_id": next(_ids),
            "run_date": run_date,
            "staged_at": datetime(2024, 2, run_date.day + rng.choice([0, 0, 0, 3])),
            "source_date": rng.choice(
                [run_date] * 6 + [run_date - timedelta(days=2), None]
            ),
            "value": rng.choice(
                [1.0] * 12 + [2.0] * 4 + [0.0, -1.0, None, math.nan, math.inf]
            ),
        }

    observations = [make_observation() for _ in range(900)]
    return [make_version() for _ in range(200)], observations + observations[:40]


def form(view_state: str = "a") -> str:
    return (
        f'<input id="__VIEWSTATE" value="{view_state}"><input id="__VIEWSTATE" value="ignored">'
        "<INPUT VALUE='' ID=__VIEWSTATEGENERATOR><input id=__EVENTVALIDATION value=c&amp;d />"
    )


def home_page(*cities: tuple[str, str]) -> str:
    options = "".join(f'<option value="{code}">{name}' for code, name in cities)
    return f"{form()}<select><option>Elija{options}</select>"


def tree_page(*categories: tuple[str, str]) -> str:
    links = "".join(
        f'<td class=textos_nodos><a href="l?codigo={code}&amp;x=1">{name}</a>'
        for code, name in categories
    )
    return (
        f'<table><tr><td class="textos_nodos">Heading with no link</td>{links}</table>'
    )


def price_page(*prices: tuple[str, str]) -> str:
    rows = "".join(
        f'<tr class="par textos_tablas"><td>x<td>{name}</td><td>{price}'
        for name, price in prices
    )
    return f'<table><!-- <tr class="textos_tablas"><td>1</td></tr> --><tr><td>Producto<td>Precio{rows}</table>'


def page(
    run_id: str,
    kind: str,
    body: str | None,
    city=None,
    category=None,
    status=200,
    minute=0.0,
) -> dict:
    keys = {
        "payload_id": next(_ids),
        "run_id": run_id,
        "kind": kind,
        "city_code": city,
        "category_code": category,
    }
    fetched_at = datetime(2024, 2, 6, 6, 10) + timedelta(minutes=minute)
    return {
        **keys,
        "url": "u",
        "status": status,
        "body": body,
        "fetched_at": fetched_at,
    }


def _crawl() -> tuple[list[dict], list[dict]]:
    first_run = "2024-02-06T06:20:00+00:00_a*b"
    second_run = "2024-02-07T06:20:00+00:00_a/%b"
    cities = [
        ("01", "Old name"),
        ("02", " Le&oacute;n "),
        ("01", 'Sur, "Centro"'),
        ("03", " León "),
    ]
    cities += [(code, f"City {code}") for code in ("04", "05", "06", "07", "0 8/é")]
    edge_cases = [
        ("&nbsp;Aceite, 1 L ", "$41.50"),
        ('Caja <b>"grande"</b> \\', " $1,234.00 "),
        ("Aceite, 1 L", "$42"),
    ]
    edge_cases += [("two\r\nlines\nand\rmore", "1e7"), ("", "0"), ("#7", "-1")]
    pages = [
        page(
            first_run,
            "home",
            home_page(("09", "Only in an earlier attempt")),
            minute=-1,
        ),
        page(first_run, "home", home_page(*cities)),
        page(first_run, "city_form", form("b"), "01"),
        page(first_run, "city_form", "<input id=__VIEWSTATE>" + form(), "02"),
        page(first_run, "city_form", form(), "04"),
        page(
            first_run,
            "tree",
            tree_page(
                ("007", "Old"), ("012", f"\tPan d'oro{NBSP} "), ("007", " Aceite ")
            ),
            "01",
        ),
        page(first_run, "prices", price_page(*edge_cases), "01", "007", minute=30),
        page(first_run, "prices", None, "01", "012", status=429),
        page(first_run, "prices", price_page(), "01", "012", minute=30.001),
        page(first_run, "prices", price_page(("Unlisted", "1")), "01", "999"),
        page(first_run, "tree", tree_page(), "02"),
        page(first_run, "tree", tree_page(("007", "")), "03", minute=20),
        page(first_run, "prices", price_page(("Sal", "3")), "03", "007", minute=20),
        page(first_run, "tree", tree_page(("", "No code")), "04"),
        page(
            first_run,
            "tree",
            tree_page(("007", "Aceite"), ("012", "Never fetched")),
            "05",
            minute=1,
        ),
        page(first_run, "prices", price_page(("Sal", "3")), "05", "007"),
        page(first_run, "tree", tree_page(("007", "Aceite")), "06"),
        page(first_run, "prices", price_page(("Sal", "3")), "06", "007"),
        page(
            first_run,
            "prices",
            '<table><tr class="textos_tablas"><td>3</table>',
            "06",
            "007",
        ),
        page(first_run, "tree", tree_page(("007", "Aceite")), "0 8/é"),
        page(first_run, "prices", price_page(("Sal", "3")), "0 8/é", "007"),
        page(first_run, "tree", tree_page(("007", "No city"))),
        page(first_run, "prices", price_page(("Sal", "NaN")), None, "007"),
        page(
            second_run,
            "home",
            home_page(("03", "León"), ("", "No code"), ("9" * 300, "Long code")),
        ),
        page(second_run, "tree", tree_page(), ""),
        page(second_run, "tree", tree_page(), "9" * 300),
        page(second_run, "tree", tree_page(("007", "")), "03"),
        page(second_run, "prices", price_page(("ñ" * 251, "3")), "03", "007"),
        page("no answer", "home", home_page(("01", "Centro")), status=None),
        page(
            "no value", "home", f"{form()}<select><option>Elija<option>Centro</select>"
        ),
        page("no cities", "home", home_page()),
    ]
    city_states = [
        (code, "fetched") for code in ("01", "01", "02", "04", "07", "09")
    ] + [("06", "written")]
    log_fields = {"run_id": first_run, "logged_at": datetime(2024, 2, 6)}
    log = [
        {**log_fields, "city_code": code, "state": state} for code, state in city_states
    ]
    return pages + pages[5:8], log


def snapshot_file(run_id: str, name: str, content: str) -> dict:
    return {
        "path": f"prices/{run_id}/{name}.csv",
        "run_id": run_id,
        "written_at": datetime(2024, 2, 3),
        "content": content,
    }


def _snapshot_files() -> list[dict]:
    header = "city_code,city,name,price,category_code,category"
    reordered_header = '\N{ZERO WIDTH NO-BREAK SPACE}"price",name,extra,category,category_code,city,city_code'
    edge_cases = (
        '01, Sur ,"a ""b"",\r\n\r\nc\\",1.5,007,""\r\n\r\n01,,Sal,2,007,\n01,,Sal,,007,'
    )
    invalid_rows = f"01,Sur,Sal,7d,007,A\n01,Sur\n01,Sur,Sal,1,007,A,B\n01,{'é' * 26},Sal,1,007,A\n"
    return [
        snapshot_file("r2", "a", f"{header}\r\n{edge_cases}"),
        snapshot_file("r1", "a", f"{reordered_header}\n3,Older,x,Aceite,007,Sur,01\n"),
        snapshot_file("r3", "a", f"{header}\n{invalid_rows}"),
        snapshot_file("r1", "no names", f"\n{header}\n02,León,,1,007,A\n"),
        snapshot_file(
            "r1",
            "two cities",
            f'{header}\n03,León,5" pan,1,007,A\n05,León,Sal,1,007,A\n',
        ),
        snapshot_file("r1", "header only", header),
        snapshot_file(
            "r1",
            "wrong header",
            "City_code,city,name,price,category_code,category\n06,León,Sal,1,007,A",
        ),
        snapshot_file("r1", "empty", ""),
    ]


def _price_tables(rng: random.Random) -> tuple[list[dict], list[dict]]:
    names = [
        "Sal",
        "sal",
        " Sál ",
        f"Sal{NBSP}fina",
        "Sa\N{COMBINING ACUTE ACCENT}l",
        "Sl",
        "",
        None,
    ]
    names += [
        "Agua 6 x 355 ml",
        "Agua 6 X 355ML",
        "Agua 0 l",
        "Agua1 l",
        "Huevo 2 x 1.5 x 12 pzas",
        "é" * 251,
    ]

    def make_listing() -> dict:
        return {
            "country": rng.choice(["MEX", "MEX", "ODD"]),
            "city_code": rng.choice(["01", "02", "03", "05", None]),
            "city": rng.choice(["Sur", "sur", None]),
            "category_code": rng.choice(["007", "007", "012", None]),
            "category": rng.choice(["Aceite", None]),
            "name": rng.choice(names),
            "price": rng.choice(
                [3.0] * 8 + [2.5, 300.0, 0.0, -0.0, -1.0, None, math.nan, math.inf]
            ),
        }

    def make_target_row() -> dict:
        created_at = datetime(2023, 12, rng.choice([11, 15, 25]))
        deleted_at = rng.choice(
            [
                None,
                None,
                datetime(2023, 12, 15),
                datetime(2023, 12, 25, 12),
                datetime(2024, 3, 1),
            ]
        )
        timestamps = {
            "created_at": created_at,
            "updated_at": deleted_at or created_at,
            "deleted_at": deleted_at,
        }
        return {**make_listing(), "price_id": next(_ids), **timestamps}

    def make_staging_row() -> dict:
        run_date = january_date(rng.choice([10, 11, 12, 13, 14, 19, 20, 30]))
        return {
            **make_listing(),
            "row_id": next(_ids),
            "run_date": run_date,
            "loaded_at": datetime(2024, 2, 1),
        }

    return [make_target_row() for _ in range(300)], [
        make_staging_row() for _ in range(2500)
    ]


def _transfer_tables(rng: random.Random) -> tuple[list[dict], list[dict]]:
    def make_shipment() -> dict:
        return {
            "no": rng.choice([*map(str, range(25)), None]),
            "country": rng.choice(["MEX", "MEX", "MEX", "COL", None]),
            "shipment_date": rng.choice([date(2000, 1, 1), None, january_date(5)]),
            "completely_received": rng.choice([True, True, None, False]),
            "status": rng.choice(["", "", None, " "]),
        }

    timestamps = {
        "created_at": datetime(2024, 1, 1),
        "updated_at": datetime(2024, 1, 2),
    }
    deletion_times = [None, None, None, datetime(2024, 1, 2)]
    target_rows = [
        {
            **make_shipment(),
            "transfer_id": next(_ids),
            **timestamps,
            "deleted_at": rng.choice(deletion_times),
        }
        for _ in range(90)
    ]
    return target_rows, [make_shipment() for _ in range(120)]


def _edge_case_rows() -> dict[str, list[dict]]:
    rng, rows = random.Random(7), {}
    rows["fx_feeds"], rows["fx_payloads"] = _rate_responses()
    rows["fx_history"], rows["fx_observations"] = _rate_tables(rng)
    rows["price_pages"], rows["crawl_log"] = _crawl()
    rows["price_table"], rows["price_staging"] = _price_tables(rng)
    rows["transfer_table"], rows["transfer_staging"] = _transfer_tables(rng)
    rows["price_files"] = _snapshot_files()
    bodies = [
        None,
        "",
        "<p><b><A>x</a>",
        "<style><a href=1></style><a href='?a=1&amp;b=2'>x</a><a href=/x/>y</a><a",
    ]
    rows["pages"] = [{"page_id": -i, "html": body} for i, body in enumerate(bodies, 1)]
    rows["probe_pages"], rows["shop_listings"] = [], []
    return rows


EDGE_CASE_ROWS = _edge_case_rows()
