"""Check that only misnested tags trigger a search of the open-element stack. The test pages are synthetic."""

from unittest import mock

import pytest

from pricewatch.operators.markup_scan import Page


@pytest.mark.parametrize(
    ("row", "searches"),
    [
        ("<tr><TD>Leche</td><td><b>9</b></td></tr>", 0),
        ("<tr><td>Leche<td><b>9</td></tr>", 2),
    ],
)
def test_only_misnested_tags_trigger_stack_search(row, searches):
    with mock.patch.object(
        Page, "_close", autospec=True, side_effect=Page._close
    ) as close_spy:
        page = Page(f"<table>{row * 3}</table>")
    assert [page.text(cell) for cell in page.elements("td")] == ["Leche", "9"] * 3
    assert close_spy.call_count == 3 * searches
