"""Segment an HTML page into text blocks, each annotated with its DOM context."""

import re
from typing import NamedTuple

from pricewatch.operators.markup_scan import Page

_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements whose start or end tag marks a block boundary.
_BLOCK_TAGS = _HEADINGS | frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form header hgroup hr legend li main menu nav ol p pre section summary table tbody td tfoot th thead "
    "tr ul".split()
)
# Elements whose text is not part of the visible page content.
_HIDDEN_TAGS = frozenset(
    "audio button canvas datalist iframe noscript object select svg template textarea title video".split()
)
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Tags, and words in class, id and role attributes, that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies copyright dialog disclaimer footer gdpr header masthead menu "
    "modal nav navbar navigation newsletter notice pager pagination popup promo related replies reply share sharing "
    "sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
_CONTENT_WORDS = frozenset("article content entry main post story".split())
# Names such as "has-sidebar" or "tag-social" describe an element's contents or topic, not its role.
_MODIFIER_WORDS = frozenset("category has no tag with without".split())
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

# How strongly the markup signals main content, from weakest to strongest.
UNMARKED, CONTENT, ARTICLE = range(3)


class DomContext(NamedTuple):
    """DOM context of a text fragment. Its enclosing block ``element`` and that block's ``parent`` are tag ranges."""

    tag: str = "body"
    element: range = range(0)
    parent: range = range(0)
    mark: int = UNMARKED
    furniture: bool = False
    article_header: bool = False
    unseen: bool = False
    link: bool = False


class Block(NamedTuple):
    text: str
    link_density: float
    place: DomContext

    @property
    def is_heading(self) -> bool:
        return self.place.tag in _HEADINGS


def extract_blocks(html: str) -> list[Block]:
    """Return non-empty text blocks in document order. Two consecutive ``<br>`` tags end a block; one is a space."""
    page = Page(html)
    runs: list[list[tuple[str, DomContext]]] = [[]]
    context_stack: list[tuple[float, DomContext]] = [(float("inf"), DomContext())]
    after_break = False
    for position, tag, end, text in page.walk():
        while context_stack[-1][0] <= position:
            context_stack.pop()
        if end is not None and end > position:
            context_stack.append(
                (
                    end,
                    _build_child_context(
                        page, range(position, end), tag, context_stack[-1][1]
                    ),
                )
            )
        if runs[-1] and (tag in _BLOCK_TAGS or (tag == "br" and after_break)):
            runs.append([])
        after_break = (after_break or tag == "br") and not text.strip()
        context = context_stack[-1][1]
        if (text or tag == "br") and not context.unseen:
            runs[-1].append((f" {text}" if tag == "br" else text, context))
    return [block for block in map(_build_block, runs) if block]


def _build_block(run: list[tuple[str, DomContext]]) -> Block | None:
    text = " ".join("".join(fragment for fragment, _ in run).split())
    if not text:
        return None
    link_chars = sum(
        len(" ".join(fragment.split())) for fragment, context in run if context.link
    )
    return Block(
        text,
        link_chars / len(text),
        next(context for fragment, context in run if not fragment.isspace()),
    )


def _build_child_context(
    page: Page, element: range, tag: str, parent: DomContext
) -> DomContext:
    """Derive the context inside an element from its parent context."""
    attributes = page.attributes(element.start)
    if (
        tag in _HIDDEN_TAGS
        or "hidden" in attributes
        or _HIDDEN_STYLE.search(attributes.get("style", ""))
    ):
        return parent._replace(unseen=True)
    if tag not in _BLOCK_TAGS or tag == "body":
        return (
            parent._replace(link=True)
            if tag == "a" and "href" in attributes
            else parent
        )

    words = (
        _extract_attribute_words(attributes, with_id=tag not in _HEADINGS)
        if attributes
        else frozenset()
    )
    is_boilerplate = tag in _BOILERPLATE_TAGS or not words.isdisjoint(
        _BOILERPLATE_WORDS
    )
    if is_boilerplate and _is_page_wrapper(page, element.start, tag):
        is_boilerplate = False
    content_level = (
        ARTICLE
        if tag == "article"
        else CONTENT if tag == "main" or words & _CONTENT_WORDS else UNMARKED
    )
    opens_header = (
        (tag == "header" or "header" in words)
        and parent.mark == ARTICLE
        and not parent.furniture
    )
    is_headline = parent.article_header and tag in _HEADINGS
    return DomContext(
        tag=tag,
        element=element,
        parent=parent.element,
        mark=max(content_level, parent.mark),
        furniture=(parent.furniture or is_boilerplate) and not is_headline,
        article_header=opens_header or (parent.article_header and not is_boilerplate),
        unseen=parent.unseen,
        link=parent.link,
    )


def _extract_attribute_words(
    attributes: dict[str, str], with_id: bool
) -> frozenset[str]:
    """Tokenize an element's class, role and id. The id is optional because a heading's id only repeats its text."""
    attribute_keys = ("class", "role", "id") if with_id else ("class", "role")
    names = (name for key in attribute_keys for name in attributes.get(key, "").split())
    word_sets = ({word.lower() for word in _NAME_WORD.findall(name)} for name in names)
    return frozenset(
        word
        for words in word_sets
        if words.isdisjoint(_MODIFIER_WORDS)
        for word in words
    )


def _is_page_wrapper(page: Page, element: int, tag: str) -> bool:
    """Check if an element wraps the main content, as some sites put it all in a form or a sidebar-named container."""
    if tag == "main" or page.elements("main", element):
        return True
    return bool(
        page.elements("h1", element)
        and (tag in ("form", "article") or page.elements("article", element))
    )
