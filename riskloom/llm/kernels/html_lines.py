"""Split a web page into lines of text and classify each line from its markup."""

import html
import re
from collections import Counter
from collections.abc import Callable
from typing import NamedTuple

# Tag names, ARIA roles and class keywords from the HTML standard and common templates.
_RAW_TEXT_TAG_PATTERN = "script|style|title|textarea|noscript|iframe|noembed|noframes"
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_PROSE_TAGS = _HEADING_TAGS | frozenset(
    "p li dt dd pre blockquote td th caption figcaption".split()
)
_BLOCK_TAGS = _PROSE_TAGS | frozenset(
    "address article aside body br center details dialog div dl fieldset figure footer form header hgroup "
    "hr legend main menu nav ol section summary table tbody tfoot thead tr ul".split()
)
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer menu nav select svg template video".split()
)
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent "
    "cookie cookies copyright footer masthead menu modal nav navbar navigation newsletter notice pager "
    "pagination popup promo related replies reply share sharing sidebar social sponsor sponsored subscribe "
    "toolbar widget".split()
)
# Class names such as "has-sidebar" describe an element's context rather than the element itself.
_MODIFIER_WORDS = frozenset("category has no tag with without".split())
# Open elements that a start tag implicitly closes, and the scope elements that stop it from doing so.
_IMPLIED_END_TAGS = {
    name: peers
    for peers in ({"li"}, {"dt", "dd"}, {"td", "th"}, {"tr"})
    for name in peers
}
_SCOPE_TAGS = frozenset("dl menu ol table ul".split())

_MARKUP_PATTERN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    rf"|<(?P<raw>{_RAW_TEXT_TAG_PATTERN})(?=[\s/>]).*?(?:</(?P=raw)\s*>|\Z)"
    r"""|<(?P<closing>/?)(?P<name>[a-z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?"""
    r"|<[!?/][^>]*+>?",
    re.ASCII | re.DOTALL | re.IGNORECASE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?"""
)
_NAME_PART_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


class Line(NamedTuple):
    text: str
    # Whether the line is explicitly marked up as article prose, such as a paragraph or heading.
    declared: bool


class _Element(NamedTuple):
    """An open element and its parsing context, including state inherited from its ancestors."""

    name: str = ""
    furniture: bool = False
    # Number of forms or elements with a boilerplate class or id among this element and its ancestors.
    # Either kind may also wrap the whole page.
    suspicion: int = 0
    in_main: bool = False
    in_article: bool = False
    in_header: bool = False
    in_link: bool = False
    block: str = ""


class _Block(NamedTuple):
    """Text between two block boundaries. ``shared_depth`` counts the ancestors shared with the previous block."""

    text: str
    element: _Element
    mostly_links: bool
    shared_depth: int

    @property
    def declared(self) -> bool:
        return self.element.in_article and self.element.block in _PROSE_TAGS

    @property
    def may_be_content(self) -> bool:
        """Whether the block is a content candidate.

        Header blocks qualify only as article or main headings, and link-heavy blocks only as article prose.
        """
        element = self.element
        is_title = (
            element.in_article or element.in_main
        ) and element.block in _HEADING_TAGS
        return (is_title or not element.in_header) and (
            self.declared or not self.mostly_links
        )


def text_lines(page: str) -> list[Line]:
    """Return the page's lines in order, excluding those that the markup identifies as boilerplate.

    If the page declares an article, only lines inside it are returned. Otherwise the main section is used,
    narrowed to the headline's nearest ancestor that contains most of the text.
    """
    blocks = _parse_blocks(page)
    content = [i for i, block in enumerate(blocks) if block.may_be_content]

    def filter_blocks(
        indices: list[int], predicate: Callable[[_Element], bool]
    ) -> list[int]:
        return [i for i in indices if predicate(blocks[i].element)]

    anchors = filter_blocks(
        content, lambda element: element.block == "h1" or element.in_article
    )
    wrapper_depth = min((blocks[i].element.suspicion for i in anchors), default=0)
    candidates = filter_blocks(content, lambda element: not element.suspicion)
    fallback = filter_blocks(
        content, lambda element: element.suspicion <= wrapper_depth
    )
    candidates = (
        candidates
        if 3 * _total_text_length(blocks, candidates)
        > _total_text_length(blocks, fallback)
        else fallback
    )
    candidates = (
        filter_blocks(candidates, lambda element: element.in_main) or candidates
    )
    selected = filter_blocks(candidates, lambda element: element.in_article)
    headlines = filter_blocks(candidates, lambda element: element.block == "h1")
    # Articles that lack the headline and most of the text are teasers or comments.
    if (
        headlines
        and set(headlines).isdisjoint(selected)
        and 3 * _total_text_length(blocks, selected)
        < _total_text_length(blocks, candidates)
    ):
        selected = _select_blocks_near_headline(
            blocks,
            filter_blocks(candidates, lambda element: not element.in_article),
            headlines[0],
        )
    return [Line(blocks[i].text, blocks[i].declared) for i in selected or candidates]


def _total_text_length(blocks: list[_Block], indices: list[int]) -> int:
    return sum(len(blocks[i].text) for i in indices)


def _select_blocks_near_headline(
    blocks: list[_Block], indices: list[int], headline_index: int
) -> list[int]:
    """Filter ``indices`` to the headline's nearest ancestor with at least two thirds of their non-headline text."""
    text_lengths = {i: len(blocks[i].text) for i in indices if i != headline_index}
    start, end, remaining_chars = (
        headline_index,
        headline_index + 1,
        2 * sum(text_lengths.values()) / 3,
    )
    boundary_depths = [-1, *(block.shared_depth for block in blocks[1:]), -1]
    while remaining_chars > 0:
        depth = max(boundary_depths[start], boundary_depths[end])
        while boundary_depths[start] >= depth:
            start -= 1
            remaining_chars -= text_lengths.get(start, 0)
        while boundary_depths[end] >= depth:
            remaining_chars -= text_lengths.get(end, 0)
            end += 1
    return [i for i in indices if start <= i < end]


def _parse_blocks(page: str) -> list[_Block]:
    blocks, fragments, depths = [], [], [0]
    stack, open_tag_counts = [_Element()], Counter()

    def add_text(raw: str) -> None:
        if raw and not stack[-1].furniture:
            fragments.append((_decode_entities(raw), stack[-1]))

    def flush_block() -> None:
        non_blank = [(text, element) for text, element in fragments if text.strip()]
        if non_blank:
            boilerplate_score = min(element.suspicion for _, element in non_blank)
            text = " ".join(
                "".join(
                    text
                    for text, element in fragments
                    if element.suspicion <= boilerplate_score
                ).split()
            )
            link_chars = sum(
                len(text.strip()) for text, element in non_blank if element.in_link
            )
            element = non_blank[0][1]._replace(suspicion=boilerplate_score)
            blocks.append(
                _Block(text, element, 3 * link_chars > 2 * len(text), min(depths))
            )
            depths[:] = [len(stack)]
        fragments.clear()

    def close_element(name: str) -> None:
        while open_tag_counts[name]:
            closed = stack.pop().name
            open_tag_counts[closed] -= 1
            if closed == name:
                depths.append(len(stack))
                return

    position = 0
    for tag in _MARKUP_PATTERN.finditer(page):
        add_text(page[position : tag.start()])
        position = tag.end()
        name = (tag["name"] or "").lower()
        if name in _BLOCK_TAGS and fragments:
            flush_block()
        if tag["closing"]:
            close_element(name)
        elif name and name not in _VOID_TAGS:
            close_element("p" if name in _BLOCK_TAGS else "a" if name == "a" else "")
            if name in _IMPLIED_END_TAGS and any(
                open_tag_counts[sibling] for sibling in _IMPLIED_END_TAGS[name]
            ):
                nearest = next(
                    item.name
                    for item in reversed(stack)
                    if item.name in _IMPLIED_END_TAGS[name] | _SCOPE_TAGS
                )
                close_element("" if nearest in _SCOPE_TAGS else nearest)
            if name != "svg" or not tag["attributes"].endswith("/"):
                stack.append(_create_element(stack[-1], name, tag["attributes"]))
                open_tag_counts[name] += 1
    add_text(page[position:])
    flush_block()
    return blocks


def _create_element(parent: _Element, name: str, attribute_text: str) -> _Element:
    if parent.furniture or name in _BOILERPLATE_TAGS:
        return _Element(name, furniture=True)
    attributes = {
        key.lower(): value.strip("\"'")
        for key, value in _ATTRIBUTE_PATTERN.findall(attribute_text)
    }
    role = attributes.get("role", "").lower()
    hidden = "hidden" in attributes or _HIDDEN_STYLE_PATTERN.search(
        attributes.get("style", "")
    )
    if hidden or role in _BOILERPLATE_ROLES:
        return _Element(name, furniture=True)

    words = set()
    for label in f"{attributes.get('class', '')} {attributes.get('id', '')}".split():
        parts = {part.lower() for part in _NAME_PART_PATTERN.findall(label)}
        if (
            name not in ("html", "body")
            and name not in _HEADING_TAGS
            and not parts & _MODIFIER_WORDS
        ):
            words |= parts
    is_main = name == "main" or role == "main"
    is_article = (
        name == "article"
        or role == "article"
        or attributes.get("itemprop") == "articleBody"
    )
    return _Element(
        name,
        suspicion=(
            0
            if is_main
            else parent.suspicion + (name == "form" or bool(words & _BOILERPLATE_WORDS))
        ),
        in_main=parent.in_main or is_main,
        in_article=parent.in_article or is_article,
        in_header=parent.in_header or name == "header" or "header" in words,
        in_link=parent.in_link or name == "a" and "href" in attributes,
        block=name if name in _BLOCK_TAGS else parent.block,
    )


def _decode_entities(raw: str) -> str:
    """Decode HTML character references, replacing overlong numeric references with U+FFFD."""
    return html.unescape(re.sub(r"&#\d{100,};?", "�", raw)) if "&" in raw else raw
