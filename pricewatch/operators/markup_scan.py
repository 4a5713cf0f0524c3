"""Lenient HTML parser that ``select_html`` runs on each page to find where elements start and end.

It depends only on the standard library, so it is pickled with the task and need not be installed on executors.
"""

import re
from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Iterator
from html import unescape
from html.entities import html5

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?|[^\s>]*+))*+"""
# Splitting on this yields the leading text, then per token: raw-text tag, closing slash, tag, attributes, tail text.
_TOKEN = re.compile(
    rf"<(?:!--.*?(?:-->|\Z)|[!?][^>]*+>?"
    rf"|(script|style)(?=[\s/>]){_ATTRIBUTES}.*?(?:</\1(?=[\s/>])[^>]*+>?|\Z)"
    rf"|(/?)([a-z][^\s/>]*+)({_ATTRIBUTES})>|/?[a-z].*)",
    re.ASCII | re.IGNORECASE | re.DOTALL,
)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""", re.ASCII
)
_REFERENCE = re.compile(r"&(?:#[xX]?[0-9a-fA-F]+;?|([a-zA-Z0-9]+[;=]?))")

# Elements that never have content.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements whose start tag implicitly closes an open paragraph.
_BLOCK_TAGS = (
    "address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p "
    "pre section table ul"
).split()
# For each start tag: the open elements it implicitly closes, and the scope boundaries that stop the search for them.
_IMPLIED_ENDS = {
    **dict.fromkeys(_BLOCK_TAGS, (("p",), ("table",))),
    **dict.fromkeys(("td", "th"), (("td", "th"), ("table",))),
    **dict.fromkeys(
        ("tr", "thead", "tbody", "tfoot"), (("td", "th", "tr"), ("table",))
    ),
    **dict.fromkeys(("option", "optgroup"), (("option",), ("select",))),
    "li": (("p", "li"), ("ul", "ol", "table")),
}


def unescape_attribute(value: str) -> str:
    """Decode character references by HTML's attribute rules, preserving query strings such as ``?a=1&copy=3``.

    A named reference without its semicolon is not decoded if a letter, a digit or ``=`` follows it.
    """
    return _REFERENCE.sub(
        lambda match: html5.get(match[1], match[0]) if match[1] else unescape(match[0]),
        value,
    )


class Page:
    """A parsed HTML page. Each element is identified by the token index of its start tag."""

    def __init__(self, body: str):
        parts = _TOKEN.split(body)
        self._first_text = parts[0]
        self._tags = parts[3::5]
        self._attributes = parts[4::5]
        self._text_after = parts[5::5]
        self._decoded: dict[str, dict[str, str]] = {}
        self._starts: dict[str, list[int]] = defaultdict(list)
        self._ends: dict[int, int] = {}
        self._stack: list[tuple[int, str]] = []
        self._open: dict[str, list[int]] = defaultdict(list)
        self._nest(parts[2::5])
        self._ends.update((start, len(self._text_after)) for start, _ in self._stack)

    def elements(self, tag: str, ancestor: int | None = None) -> list[int]:
        """Return the elements with ``tag`` in document order, optionally limited to descendants of ``ancestor``."""
        starts = self._starts[tag]
        if ancestor is None:
            return starts
        return starts[
            bisect_right(starts, ancestor) : bisect_left(starts, self._ends[ancestor])
        ]

    def walk(self) -> Iterator[tuple[int, str, int | None, str]]:
        """Yield each token's index, tag name, end index (for start tags only) and trailing text, in document order.

        The tag name is empty for comments, scripts and the start of the page.
        """
        yield -1, "", None, unescape(self._first_text)
        for index, (tag, text) in enumerate(zip(self._tags, self._text_after)):
            yield index, tag.lower() if tag else "", self._ends.get(index), unescape(
                text
            )

    def text(self, element: int) -> str:
        return "".join(map(unescape, self._text_after[element : self._ends[element]]))

    def attributes(self, element: int) -> dict[str, str]:
        """Return decoded attributes keyed by lowercase name, keeping the first of any duplicates."""
        raw_attrs = self._attributes[element]
        if raw_attrs not in self._decoded:
            matches = reversed(_ATTRIBUTE.findall(raw_attrs))
            self._decoded[raw_attrs] = {
                name.lower(): unescape_attribute("".join(value))
                for name, *value in matches
            }
        return self._decoded[raw_attrs]

    def _nest(self, closing_slashes: list[str | None]) -> None:
        """Match start and end tags. Nearly every end tag closes the innermost element and needs no search."""
        starts = self._starts
        ends = self._ends
        stack = self._stack
        open_by_tag = self._open
        for index, raw_tag in enumerate(self._tags):
            if not raw_tag:
                continue
            tag = raw_tag.lower()
            if closing_slashes[index]:
                if stack and stack[-1][1] == tag:
                    stack.pop()
                    ends[open_by_tag[tag].pop()] = index
                else:
                    self._close(tag, ("table",), index)
                continue
            if tag in _IMPLIED_ENDS:
                tags_to_close, scope_tags = _IMPLIED_ENDS[tag]
                for tag_to_close in tags_to_close:
                    if open_by_tag[tag_to_close]:
                        self._close(tag_to_close, scope_tags, index)
            starts[tag].append(index)
            if tag in _VOID_TAGS:
                ends[index] = index
            else:
                stack.append((index, tag))
                open_by_tag[tag].append(index)

    def _close(self, tag: str, scope_tags: tuple[str, ...], end_index: int) -> None:
        """Close the innermost open ``tag`` and its descendants, unless one of ``scope_tags`` is open inside it."""
        if not self._open[tag]:
            return
        target = self._open[tag][-1]
        for scope_tag in scope_tags:
            if self._open[scope_tag] and self._open[scope_tag][-1] > target:
                return
        while self._stack and self._stack[-1][0] >= target:
            start, name = self._stack.pop()
            self._open[name].pop()
            self._ends[start] = end_index
