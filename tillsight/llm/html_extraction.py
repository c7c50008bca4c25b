"""Extract the main text of web pages by scoring their DOM trees.

Each paragraph is scored by length and comma count, and the score propagates to its ancestors with
decreasing weight. Element scores are then penalized by link density. The highest-scoring element
identifies the article, which is extracted along with its content siblings.
"""

import re
from collections import Counter
from dataclasses import dataclass
from itertools import groupby
from operator import attrgetter

from pyspark.sql import DataFrame

from tillsight.llm.batches import make_batched_udf
from tillsight.llm.frames import encode_utf8
from tillsight.llm.html_tree import BLOCK_TAGS, HEADINGS, Element, TextNode, parse_html

# Tags, ARIA roles and class/id tokens that identify boilerplate.
BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form menu nav object select svg template video".split()
)
BOILERPLATE_ROLES = frozenset(
    """alert alertdialog banner complementary contentinfo dialog menu menubar navigation
    search""".split()
)
BOILERPLATE_NAMES = frozenset(
    """ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment
    commentlist comments consent cookie cookies copyright disclaimer discussion disqus foot footer
    gdpr masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo
    recommended related replies reply respond share sharing side sidebar signup social sponsor
    sponsored subscribe toolbar topbar widget""".split()
)
ARTICLE_NAMES = frozenset("article body content entry main post story text".split())
# Tokens that mark a class or id as a state or topic (e.g. "has-sidebar"), not the element's role.
QUALIFIERS = frozenset("category has no open tag with without".split())
# Paragraphs and other text-flow blocks, as opposed to their containers.
FLOW_TAGS = HEADINGS | frozenset(
    """address blockquote caption dd dl dt figcaption figure hgroup li ol p pre table tbody tfoot th
    thead tr ul""".split()
)

# Fraction of a paragraph's score added to its container and to each successive ancestor.
ANCESTOR_WEIGHTS = (1, 1 / 2, 1 / 3, 1 / 6, 1 / 9)
CHARS_PER_POINT = 100
MIN_PARAGRAPH_CHARS = 25
# Elements marked as an article by tag, class or id get a score bonus and a multiplier.
ARTICLE_SCORE_BONUS = 5
ARTICLE_TAG_FACTOR = 3.0
ARTICLE_NAME_FACTOR = 1.5
SIBLING_SCORE_RATIO = 0.2
MAX_LINK_DENSITY = 0.5

_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


@dataclass(slots=True)
class _Block:
    text: str
    link_chars: int
    element: Element


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Replace ``html`` with ``text``: the article without boilerplate, one line per block.

    Character references are decoded and whitespace within a block is collapsed. Null or empty HTML
    and pages with no article yield an empty string; long pages are not truncated. Rows are
    processed independently, so duplicates are preserved and empty input gives empty output. Other
    columns pass through unchanged, including nulls, but an existing ``text`` is overwritten.
    """
    spark = pages.sparkSession
    extract_udf = make_batched_udf(
        spark, lambda html: extract_page_text(html.decode(errors="replace")), "string"
    )
    return pages.withColumn("text", extract_udf(encode_utf8("html"))).drop("html")


def extract_page_text(html: str) -> str:
    """Extract the main text of a single page."""
    elements, text_nodes = parse_html(html.removeprefix("\ufeff"))
    blocks = _get_visible_blocks(elements, text_nodes)
    link_density = _compute_link_densities(elements, blocks)
    scores = _score_elements(blocks, link_density)
    if not any(scores.values()):
        return ""
    article = _find_article_root(max(scores, key=scores.get), blocks)

    selected = {
        article,
        *(
            el
            for el in link_density
            if _is_content_sibling(article, el, scores, link_density)
        ),
    }
    for element in elements:
        if element.parent in selected and not _is_link_list(element, link_density):
            selected.add(element)
    return "\n".join(block.text for block in blocks if block.element in selected)


def _get_visible_blocks(
    elements: list[Element], text_nodes: list[TextNode]
) -> list[_Block]:
    """Return the non-boilerplate text blocks, each with its enclosing block element."""
    in_link = set()
    enclosing_block = {None: elements[0]}
    for element in elements:
        enclosing_block[element] = (
            element if element.tag in BLOCK_TAGS else enclosing_block[element.parent]
        )
        if element.parent in in_link or (
            element.tag == "a" and "href" in element.attributes
        ):
            in_link.add(element)

    boilerplate = _find_boilerplate(elements, text_nodes)
    blocks = []
    visible = (node for node in text_nodes if node.element not in boilerplate)
    for _, line in groupby(visible, attrgetter("line")):
        nodes = list(line)
        if text := " ".join("".join(node.text for node in nodes).split()):
            link_text = "".join(node.text for node in nodes if node.element in in_link)
            blocks.append(
                _Block(
                    text,
                    len(" ".join(link_text.split())),
                    enclosing_block[nodes[0].element],
                )
            )
    return blocks


def _find_boilerplate(
    elements: list[Element], text_nodes: list[TextNode]
) -> set[Element]:
    """Return boilerplate and hidden elements, including their descendants."""
    layout = _find_layout_elements(elements)
    content_named = _find_content_named_elements(elements, text_nodes)
    boilerplate, in_article = set(), set()
    for element in elements:
        if element.parent in in_article or element.tag in ("article", "main"):
            in_article.add(element)
        if element.parent in boilerplate:
            boilerplate.add(element)
        elif element not in layout:
            tokens = (
                set() if element in content_named else _get_class_id_tokens(element)
            )
            if _is_boilerplate(element, tokens, element in in_article):
                boilerplate.add(element)
    return boilerplate


def _find_content_named_elements(
    elements: list[Element], text_nodes: list[TextNode]
) -> set[Element]:
    """Return elements whose class or id describes their content rather than their role.

    These are syntax-highlighted code spans and headings whose id matches their text.
    """
    code, headings = set(), set()
    for element in elements:
        parent_if_inline = None if element.tag in BLOCK_TAGS else element.parent
        if element.tag in ("pre", "code") or parent_if_inline in code:
            code.add(element)
        if element.tag in HEADINGS or parent_if_inline in headings:
            headings.add(element)
    id_tokens = {
        heading: _split_name(heading.attributes.get("id", "")) for heading in headings
    }
    heading_nodes = (node for node in text_nodes if id_tokens.get(node.element))
    return code | {
        node.element
        for node in heading_nodes
        if id_tokens[node.element] == _split_name(node.text)
    }


def _find_layout_elements(elements: list[Element]) -> set[Element]:
    """Return the page's layout containers, regardless of class or id.

    These contain the body, the main content, or an ``h1`` together with multiple paragraphs.
    """
    containers, h1_ancestors, paragraph_counts = set(), set(), Counter()
    for element in reversed(elements):
        paragraph_counts[element.parent] += paragraph_counts[element] + (
            element.tag == "p"
        )
        if element.tag == "h1" or element in h1_ancestors:
            h1_ancestors.add(element.parent)
        is_main = "main" in (element.tag, element.attributes.get("role"))
        if is_main or element.tag in ("html", "body") or element in containers:
            containers.update((element, element.parent))
    h1_ancestors = (
        el
        for el in h1_ancestors
        if el and el.tag in ("div", "form", "section", "article")
    )
    return containers | {
        element for element in h1_ancestors if paragraph_counts[element] > 1
    }


def _is_boilerplate(element: Element, tokens: set[str], in_article: bool) -> bool:
    attributes = element.attributes
    is_header = element.tag == "header" or (
        "header" in tokens and tokens.isdisjoint(ARTICLE_NAMES)
    )
    return (
        element.tag in BOILERPLATE_TAGS
        or attributes.get("role") in BOILERPLATE_ROLES
        or not tokens.isdisjoint(BOILERPLATE_NAMES)
        or (is_header and not in_article)
        or "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or bool(_INVISIBLE.search(attributes.get("style", "")))
    )


def _get_class_id_tokens(element: Element) -> set[str]:
    """Tokenize an element's classes and id, skipping names that contain a qualifier."""
    tokens = set()
    for (
        name
    ) in f"{element.attributes.get('class', '')} {element.attributes.get('id', '')}".split():
        if (parts := _split_name(name)).isdisjoint(QUALIFIERS):
            tokens |= parts
    return tokens


def _split_name(name: str) -> set[str]:
    return {part.lower() for part in _NAME_PART.findall(name)}


def _compute_link_densities(
    elements: list[Element], blocks: list[_Block]
) -> dict[Element, float]:
    """Compute the fraction of characters inside links for each element that contains text."""
    chars, link_chars = Counter(), Counter()
    for block in blocks:
        chars[block.element] += len(block.text)
        link_chars[block.element] += block.link_chars
    for element in reversed(elements[1:]):
        if element in chars:
            chars[element.parent] += chars[element]
            link_chars[element.parent] += link_chars[element]
    return {element: link_chars[element] / count for element, count in chars.items()}


def _score_elements(
    blocks: list[_Block], link_density: dict[Element, float]
) -> dict[Element, float]:
    child_counts = Counter(block.element for block in blocks) + Counter(
        el.parent for el in link_density
    )
    scores = Counter()
    for block in blocks:
        block_score = len(block.text) / CHARS_PER_POINT
        if len(block.text) >= MIN_PARAGRAPH_CHARS:
            block_score += 1 + sum(map(block.text.count, ",，、،"))
        ancestor = block.element
        # Treat a div that wraps a single block as a paragraph.
        if (
            ancestor.tag == "div"
            and child_counts[ancestor] == 1
            and not _is_named_article(ancestor)
        ):
            ancestor = ancestor.parent
        while ancestor.tag in FLOW_TAGS:
            ancestor = ancestor.parent
        for weight in ANCESTOR_WEIGHTS:
            scores[ancestor] += block_score * weight
            if not (ancestor := ancestor.parent):
                break
    return {
        el: _apply_article_boost(el, score) * (1 - link_density[el])
        for el, score in scores.items()
    }


def _apply_article_boost(element: Element, score: float) -> float:
    if element.tag == "article" or element.attributes.get("itemprop") == "articleBody":
        return (score + ARTICLE_SCORE_BONUS) * ARTICLE_TAG_FACTOR
    return (
        (score + ARTICLE_SCORE_BONUS) * ARTICLE_NAME_FACTOR
        if _is_named_article(element)
        else score
    )


def _is_named_article(element: Element) -> bool:
    return element.tag == "main" or not _get_class_id_tokens(element).isdisjoint(
        ARTICLE_NAMES
    )


def _find_article_root(candidate: Element, blocks: list[_Block]) -> Element:
    """Return the candidate's enclosing ``article``, or its outermost wrapper that adds no text."""
    ancestor = candidate
    while ancestor:
        if ancestor.tag == "article":
            return ancestor
        ancestor = ancestor.parent
    indices = [block.element.number for block in blocks]
    prev_index = max(
        (index for index in indices if index < candidate.number), default=-1
    )
    next_index = min(
        (index for index in indices if index > candidate.last_inside),
        default=float("inf"),
    )
    while (
        (wrapper := candidate.parent)
        and prev_index < wrapper.number
        and wrapper.last_inside < next_index
    ):
        if candidate.tag == "main":
            break
        candidate = wrapper
    return candidate


def _is_content_sibling(
    article: Element,
    other: Element,
    scores: dict[Element, float],
    link_density: dict[Element, float],
) -> bool:
    """Return whether ``other`` is a sibling of the article root that continues its content."""
    if other.parent is not article.parent or link_density[other] > MAX_LINK_DENSITY:
        return False
    meets_threshold = scores.get(other, 0) >= SIBLING_SCORE_RATIO * scores.get(
        article, max(scores.values())
    )
    if article.tag in ("article", "main"):
        return other.tag == article.tag and meets_threshold
    css_class = article.attributes.get("class")
    same_markup = (
        other.tag == article.tag and other.attributes.get("class") == css_class
    )
    return (
        meets_threshold
        or other.tag in FLOW_TAGS
        or (same_markup and bool(css_class or article.tag == "section"))
    )


def _is_link_list(element: Element, link_density: dict[Element, float]) -> bool:
    is_container = element.tag in ("div", "section", "ul", "ol", "table")
    return is_container and link_density.get(element, 0) > MAX_LINK_DENSITY
