"""Tests for lenient HTML parsing and element selection. The malformed markup is synthetic."""

import time

import pytest
from pyspark.sql.functions import col

from pricewatch.operators.markup import Select, select_html
from pricewatch.operators.markup_scan import Page
from tests.support import collect_rows


@pytest.mark.parametrize(
    ("body", "tag", "texts"),
    [
        ("<TD>a<b>b</b>&amp;&#243;</Td>", "td", ["ab&ó"]),
        ("<tr><td>a<td><b>b<tr><td>c", "td", ["a", "b", "c"]),
        (
            "<table><tr><td>a<table><tr><td>b</table>c<td>d</table>e",
            "td",
            ["abc", "b", "d"],
        ),
        ("<div>a<table><tr><td>b</div>c</table>d</div>e", "div", ["abcd"]),
        ("<select><option>a<optgroup><option>b</select>c", "option", ["a", "b"]),
        ("<ul><li>a<ul><li>b<li>c</ul><li>d</ul>", "li", ["abc", "b", "c", "d"]),
        ("<p>a<p>b<div>c</div>", "p", ["a", "b"]),
        (
            "<p>a<!-- <p>x -->b<script>'<p>y</p>'</SCRIPT >c<style>p{}</style>",
            "p",
            ["abc"],
        ),
        ('<p title="a > <!-- b">1 < 2 <3</p>', "p", ["1 < 2 <3"]),
        ("<input value=a>text</input>", "input", [""]),
        ("<p>a<!-- never closed <p>b", "p", ["a"]),
        ('<p>a<p class="cut off>b', "p", ["a"]),
        ("<p>&amp;lt;&am<b></b>p;", "p", ["&lt;&amp;"]),
    ],
)
def test_extracts_element_text(body, tag, texts):
    page = Page(body)
    assert [page.text(element) for element in page.elements(tag)] == texts


def test_parses_attributes_with_any_quoting_and_case():
    page = Page("""<a HREF=/x/ Title = 'a "b"' id="1&amp;2" id=later hidden>""")
    assert page.attributes(0) == {
        "href": "/x/",
        "title": 'a "b"',
        "id": "1&2",
        "hidden": "",
    }


@pytest.mark.parametrize(
    ("written", "value"),
    [
        (
            "/s?q=1&region=mx&currency=MXN&section=2&copy=3",
            "/s?q=1&region=mx&currency=MXN&section=2&copy=3",
        ),
        ("&amp;&copy;&#38;&#x26;&amp;lt;", "&©&&&lt;"),
        ("&copy &amp&notit;&unknown;&copy", "© &&notit;&unknown;©"),
    ],
)
def test_attribute_entity_decoding_preserves_query_strings(written, value):
    assert Page(f'<a href="{written}">').attributes(0) == {"href": value}


@pytest.mark.parametrize(
    "piece",
    ["<b>", "<a ", "<!--", '<a b="', "</x>", "<script>", "<table><td>", "<b></i>"],
)
def test_parses_pathological_html_in_linear_time(piece):
    start_time = time.process_time()
    Page(piece * 100_000)
    assert time.process_time() - start_time < 20


def test_evaluates_multiple_selectors_in_one_pass(spark):
    body = '<td class="a b"><a href=1>x</a><i><a>y</a></i></td><td class="b a" id=K>z</td><td class=A id=k></td>'
    selections = select_html(
        col("body"),
        by_class=Select("td.a"),
        by_id=Select("TD#K", ("class",)),
        by_whole_class=Select('td[class="a b"]', ("href", "text"), inner="a"),
    )
    pages_df = spark.createDataFrame([(body,), (None,)], "body string")
    expected = {
        "by_class": [{"text": "xy"}, {"text": "z"}],
        "by_id": [{"class": "b a"}],
        "by_whole_class": [[{"href": "1", "text": "x"}, {"href": None, "text": "y"}]],
    }
    assert collect_rows(pages_df.select(selections.alias("found"))) == [
        {"found": expected},
        {"found": None},
    ]


def test_unsupported_selector_fails_before_any_page_is_read(spark):
    with pytest.raises(ValueError, match="Unsupported selector"):
        select_html(col("body"), nested=Select("td > a"))
