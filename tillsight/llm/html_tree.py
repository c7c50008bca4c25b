"""Parse HTML, including malformed markup, into an element tree and text nodes."""

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from html import unescape

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Element categories from the HTML standard: block elements end a line of text, void elements have
# no end tag, and raw text elements have content that is not parsed as markup.
BLOCK_TAGS = HEADINGS | frozenset(
    """address article aside blockquote body br caption center dd details dialog div dl dt fieldset
    figcaption figure footer form header hgroup hr html legend li main menu nav ol p pre section
    summary table tbody td tfoot th thead tr ul""".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
RAW_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)

# Start tag -> (open tags it implicitly closes, scope boundary tags that stop the search).
_IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dd": ({"dd", "dt"}, {"dl"}),
    "dt": ({"dd", "dt"}, {"dl"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "tr": ({"tr"}, {"table"}),
    "a": ({"a"}, {"table"}),
}
_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z) | <[!?][^>]*>?
    | <(?P<closing>/?)(?P<tag>[a-z][^\s/>]*)
      (?P<attributes>(?:[^>=]+|=\s*(?:"[^"]*"|'[^']*')|=)*)>?""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
# These are not valid code points, and the longest exceed Python's integer conversion limit.
_OVERLONG_CHAR_REFERENCE = re.compile(r"&#[0-9]{100,};?")
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element whose subtree spans preorder indices ``number`` to ``last_inside``."""

    tag: str
    attributes: dict[str, str]
    parent: "Element | None"
    number: int
    last_inside: int = 0


@dataclass(slots=True)
class TextNode:
    """A run of decoded text. Nodes with the same ``line`` form one block."""

    text: str
    element: Element
    line: int


def parse_html(html: str) -> tuple[list[Element], list[TextNode]]:
    """Return the elements in document order, synthetic root first, and all non-raw text nodes.

    Unmatched end tags are ignored, and unclosed elements are closed with their parent.
    """
    tree = _OpenElementStack()
    text_nodes, line = [], 0
    for text, tag, is_end_tag, attributes in _tokenize(
        _OVERLONG_CHAR_REFERENCE.sub("\ufffd", html)
    ):
        if text:
            text_nodes.append(TextNode(unescape(text), tree.stack[-1], line))
        line += tag in BLOCK_TAGS
        if is_end_tag:
            tree.close({tag})
        elif tag and tag not in VOID_TAGS and tag not in RAW_TAGS:
            tree.open(tag, attributes)
    tree.close({""})
    return tree.elements, text_nodes


def _tokenize(html: str) -> Iterator[tuple[str, str, bool, str]]:
    """Yield each tag with its preceding text; the tag name is empty for comments and at EOF."""
    position = 0
    while markup := _MARKUP.search(html, position):
        tag = (markup["tag"] or "").lower()
        yield html[position : markup.start()], tag, bool(markup["closing"]), markup[
            "attributes"
        ]
        position = markup.end()
        if (
            tag in RAW_TAGS
            and not markup["closing"]
            and not markup["attributes"].endswith("/")
        ):
            end_tag = re.compile(rf"</{tag}(?![^\s/>])", re.IGNORECASE).search(
                html, position
            )
            position = end_tag.start() if end_tag else len(html)
    yield html[position:], "", False, ""


class _OpenElementStack:
    """The stack of open elements, from the root to the element being parsed."""

    def __init__(self):
        self.elements = [Element("", {}, None, 0)]
        self.stack = self.elements.copy()
        self.depths = defaultdict(list, {"": [0]})

    def open(self, tag: str, attributes: str) -> None:
        if tag in BLOCK_TAGS:
            self.close({"p"}, {"button", "td", "th"})
        if (tag == "p" or tag in HEADINGS) and self.stack[-1].tag in HEADINGS:
            self.close(HEADINGS)
        if tag in _IMPLIED_END_TAGS:
            self.close(*_IMPLIED_END_TAGS[tag])
        parsed_attributes = {
            name.lower(): "".join(groups)
            for name, *groups in _ATTRIBUTE.findall(attributes)
        }
        self.elements.append(
            Element(tag, parsed_attributes, self.stack[-1], len(self.elements))
        )
        self.depths[tag].append(len(self.stack))
        self.stack.append(self.elements[-1])
        if attributes.endswith(('"/', "'/", " /")) or attributes == "/":
            self.close({tag})

    def close(self, tags: Iterable[str], scope_tags: Iterable[str] = ()) -> None:
        """Close the innermost open element in ``tags``, unless a scope tag is open inside it."""
        depth = self._innermost(tags)
        if depth >= 0 and depth > self._innermost(scope_tags):
            for element in self.stack[depth:]:
                element.last_inside = len(self.elements) - 1
                self.depths[element.tag].pop()
            del self.stack[depth:]

    def _innermost(self, tags: Iterable[str]) -> int:
        return max(
            [self.depths[tag][-1] for tag in tags if self.depths[tag]], default=-1
        )
