"""Tests for URL filter rules and path templates. All hosts are fictitious."""

from pyspark.sql.functions import lit

from pricewatch.llm.queries import URL_RULES, url_verdicts
from pricewatch.llm.url_filter import Rule, TreeSettings, filter_urls
from tests.llm.samples import make_dataframe
from tests.support import InputTables, assert_rows_equal, collect_rows

PAGES = {"page_id": "int64", "url": "string"}
EXAMPLES = {"url": "string", "bad": "bool"}


def test_applies_longest_matching_rule_and_handles_edge_case_urls(spark):
    cases = {
        "https://WWW.Example.ORG/es/1?x=/en/1": (
            "www.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        "http://example.org/en/17#top": (
            "example.org",
            "/en/17",
            "example.org/en/1",
            "block",
        ),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
        "http://badexample.org/es/": ("badexample.org", "/es/", "org/", "allow"),
        "http://example.org?to=http://a.com/de/": ("example.org", "", None, "allow"),
        "://com/de/\nx": ("com", "/de/\nx", "com/de/", "block"),
        "http://É.com:80/de/": ("É.com:80", "/de/", None, "allow"),
        "example.org/es/": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
        "http://a.net" + "/x" * 20_000: ("a.net", "/x" * 20_000, None, "allow"),
    }
    rows = [*enumerate(cases), (0, next(iter(cases))), (None, None)]
    pages = make_dataframe(spark, rows, PAGES).withColumns(
        {"host": lit(1), "bad": lit(True)}
    )
    verdicts = filter_urls(
        pages, make_dataframe(spark, [], EXAMPLES), URL_RULES, TreeSettings(depth=2)
    )
    assert_rows_equal(
        verdicts.drop("template", "purity"),
        [(page_id, *cases[url]) for page_id, url in rows],
    )
    assert_rows_equal(
        verdicts.filter("host = 'a.net'").select("template"), [("/*/*/**",)]
    )


def test_templates_generalise_merge_and_block_per_host(spark):
    examples = [(f"http://a.example/tag/word{chr(97 + n)}", n > 0) for n in range(20)]
    examples += [
        (f"http://a.example/{part}/{n}", n == 0)
        for part in ("news", "sport", "arts")
        for n in range(20)
    ]
    examples += [
        (f"http://b.example/p/{n}/{suffix}", suffix == "print")
        for n in range(15)
        for suffix in ("print", "view")
    ]
    examples += [
        ("http://b.example/once", True),
        ("http://b.example/tag/x", None),
        (None, False),
    ]
    examples += [(f"http://spam.example/{n:032x}", True) for n in range(12)]
    cases = {
        "http://a.example/tag/unseen": ("/tag/*", "block"),
        "http://a.example/tag/allowed-by-hand": ("/tag/*", "allow"),
        "http://a.example/news/999": ("/*/*", "allow"),
        "http://a.example/weather/1": ("/*/*", "allow"),
        "http://b.example/tag/unseen": ("/*/*", "allow"),
        "http://b.example/p/777/print": ("/*/*/print", "block"),
        "http://b.example/once": ("/*", "allow"),
        "http://spam.example/anything": ("/*", "block"),
        "http://unknown.example/tag/unseen": ("/*/*", "allow"),
    }
    pages = make_dataframe(spark, enumerate(cases), PAGES)
    rules = [Rule("allow", "a.example", "/tag/allowed")]
    verdicts = filter_urls(pages, make_dataframe(spark, examples, EXAMPLES), rules)
    assert_rows_equal(
        verdicts.select("page_id", "template", "verdict"),
        [(n, *case) for n, case in enumerate(cases.values())],
    )


def test_empty_table(spark):
    assert_rows_equal(
        filter_urls(
            make_dataframe(spark, [], PAGES), make_dataframe(spark, [], EXAMPLES)
        ),
        [],
    )


def test_query_returns_verdict_for_every_page(spark, data_root):
    tables = InputTables(data_root / "sf0.01")
    verdicts = collect_rows(url_verdicts(spark, tables.path))
    assert sorted(row["page_id"] for row in verdicts) == sorted(
        page["page_id"] for page in tables["pages"]
    )
    matched_rules = {(row["rule"], row["verdict"]) for row in verdicts if row["rule"]}
    assert matched_rules == {
        (rule.host + rule.path, rule.verdict) for rule in URL_RULES
    }
