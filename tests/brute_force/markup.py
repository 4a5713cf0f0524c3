"""An element tree built with the standard library's HTML parser."""

from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

VOID_TAGS = {"br", "hr", "img", "input", "link", "meta"}
SIBLING_PARENTS = {"td": "tr", "tr": "table", "option": "select", "li": "ul"}


@dataclass
class Element:
    tag: str
    attributes: dict[str, str]
    children: list = field(default_factory=list)

    @property
    def text(self) -> str:
        return "".join(
            child if isinstance(child, str) else child.text for child in self.children
        )

    def descendants(self) -> Iterator["Element"]:
        for child in self.children:
            if isinstance(child, Element):
                yield child
                yield from child.descendants()

    def find(
        self, tag: str, css_class: str | None = None, **required_attrs: str
    ) -> list["Element"]:
        return [
            element
            for element in self.descendants()
            if element.tag == tag
            and (
                css_class is None
                or css_class in element.attributes.get("class", "").split()
            )
            and required_attrs.items() <= element.attributes.items()
        ]


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.path = [Element("", {})]

    def handle_starttag(self, tag, attrs):
        if any(element.tag == SIBLING_PARENTS.get(tag) for element in self.path):
            while self.path[-1].tag != SIBLING_PARENTS[tag]:
                self.path.pop()
        element = Element(tag, {name: value or "" for name, value in reversed(attrs)})
        self.path[-1].children.append(element)
        if tag not in VOID_TAGS:
            self.path.append(element)

    def handle_endtag(self, tag):
        if any(element.tag == tag for element in self.path):
            while self.path.pop().tag != tag:
                pass

    def handle_data(self, data):
        if self.path[-1].tag not in ("script", "style"):
            self.path[-1].children.append(data)


def parse_html(body: str) -> Element:
    builder = _TreeBuilder()
    builder.feed(body)
    return builder.path[0]
