"""A lenient HTML parser for selecting elements of a saved web page by tag and CSS class."""

from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

VOID_TAGS = {
    "area",
    "base",
    "br",
    "col",
    "embed",
    "hr",
    "img",
    "input",
    "link",
    "meta",
    "source",
    "track",
    "wbr",
}
HIDDEN_TAGS = {"script", "style"}
LIST_TAGS = {"ul", "ol", "menu"}
# Start tags that implicitly close an open paragraph.
BLOCK_TAGS = {
    "div",
    "p",
    "li",
    "table",
    "section",
    "article",
    "h1",
    "h2",
    "h3",
    "h4",
    "h5",
    "h6",
    *LIST_TAGS,
}
# Tags that don't split a text block.
INLINE_TAGS = set(
    "a abbr b br cite code em font i img mark q s small span strong sub sup time u wbr".split()
)


@dataclass
class Element:
    """An HTML element with its tag, attributes, and child elements and text nodes."""

    tag: str
    attributes: dict[str, str | None]
    children: list["Element | str"] = field(default_factory=list)

    @property
    def text(self) -> str:
        """The text content, with entities decoded and whitespace collapsed."""
        return " ".join(
            "".join(
                node for node in self._descendants() if isinstance(node, str)
            ).split()
        )

    def find_all(
        self, tag: str | None = None, css_class: str | None = None
    ) -> Iterator["Element"]:
        """Yield the descendant elements matching the tag and CSS class, in document order."""
        for node in self._descendants():
            if isinstance(node, Element) and tag in (None, node.tag):
                if (
                    css_class is None
                    or css_class in (node.attributes.get("class") or "").split()
                ):
                    yield node

    def first_text(self, tag: str | None = None, css_class: str | None = None) -> str:
        """Return the text of the first matching element, or an empty string if there is no match."""
        return next((element.text for element in self.find_all(tag, css_class)), "")

    def text_blocks(self) -> Iterator[tuple[str, str]]:
        """Yield (enclosing block tag, text) for each text block, merging text across inline elements."""
        stack = [(self, self.tag)]
        fragments = []
        block_tag = self.tag
        while stack:
            node, tag = stack.pop()
            if isinstance(node, str):
                fragments.append(node)
                block_tag = tag
            elif node and node.tag in INLINE_TAGS | HIDDEN_TAGS:
                stack += [
                    (child, tag)
                    for child in node.children[::-1] + [" "] * (node.tag == "br")
                ]
            else:
                if text := " ".join("".join(fragments).split()):
                    yield block_tag, text
                fragments.clear()
                # None is the end-of-block sentinel.
                stack += (
                    [(child, node.tag) for child in [None, *node.children[::-1]]]
                    if node
                    else []
                )

    def _descendants(self) -> Iterator["Element | str"]:
        stack = self.children[::-1]
        while stack:
            yield (node := stack.pop())
            if isinstance(node, Element):
                stack += node.children[::-1]


def parse_html(html: str) -> Element:
    """Parse a page and return its root element, ignoring comments, script and style content, and unmatched end tags."""
    builder = _TreeBuilder()
    builder.feed(html)
    builder.close()
    return builder.open_elements[0]


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.open_elements = [Element("", {})]

    def handle_starttag(self, tag, attrs):
        if tag in BLOCK_TAGS and self.open_elements[-1].tag == "p":
            self.open_elements.pop()
        if tag == "li":
            self._close("li", within=LIST_TAGS)
        element = Element(tag, dict(reversed(attrs)))
        self.open_elements[-1].children.append(element)
        if tag not in VOID_TAGS:
            self.open_elements.append(element)

    def handle_endtag(self, tag):
        self._close(tag, within=set())

    def handle_data(self, data):
        if self.open_elements[-1].tag not in HIDDEN_TAGS:
            self.open_elements[-1].children.append(data)

    def _close(self, tag: str, within: set[str]) -> None:
        for depth in range(len(self.open_elements) - 1, 0, -1):
            if self.open_elements[depth].tag in within:
                return
            if self.open_elements[depth].tag == tag:
                del self.open_elements[depth:]
                return
