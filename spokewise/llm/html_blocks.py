"""Parse possibly malformed HTML into a sequence of text blocks with their leading and inline tags."""

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from enum import Enum

MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:-->|\Z))
    | <[!?][^>]*+>?
    | <(?P<raw>script|style|title|textarea|noscript|iframe|template)(?=[\s>]).*?(?:</(?P=raw)\b[^>]*+>?|\Z)
    | <(?P<slash>/?)(?P<name>[a-z][^\s/>]*+)(?P<attributes>(?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+)>?""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")

VOID_TAGS = set(
    "area base br col embed hr img input link meta source track wbr".split()
)
HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
ITEM_TAGS = set("li dt dd td th tr".split())
PARAGRAPH_TAGS = set(
    "p blockquote pre hr ul ol dl table caption figure figcaption summary".split()
)
LAYOUT_TAGS = set(
    "html head body main article section div center details address header footer nav aside form".split()
)
BLOCK_TAGS = HEADING_TAGS | ITEM_TAGS | PARAGRAPH_TAGS | LAYOUT_TAGS

# Tags and class, id or role keywords that identify boilerplate: menus, notices, ads, forms and comments.
BOILERPLATE_TAGS = set("nav aside footer form dialog menu button select svg".split())
BOILERPLATE_WORDS = set(
    """ad ads adsbygoogle advert adverts advertisement advertising sponsor sponsored promo banner
    nav navbar navigation menu breadcrumb breadcrumbs pagination masthead topbar footer contentinfo
    sidebar aside complementary widget related share sharing social newsletter subscribe signup
    cookie cookies consent gdpr notice alert popup modal dialog comment comments disqus reply replies""".split()
)
CONTENT_WORDS = set("article entry post story content".split())

# (name, is_end_tag, attributes) for a tag, or ("", False, decoded_text) for a text node.
Fragment = tuple[str, bool, str]

# FURNITURE is boilerplate. INSERT is boilerplate between paragraphs, such as an ad, that does not separate them.
Role = Enum("Role", ["ORDINARY", "FURNITURE", "INSERT"])


@dataclass
class Element:
    """An HTML element spanning fragment indices ``first`` to ``last``, inclusive."""

    name: str
    first: int
    is_furniture: bool
    parent: "Element | None" = None
    last: int = 0
    n_chars: int = 0
    has_headline: bool = False
    n_paragraphs: int = 0


@dataclass
class Block:
    """The ``text`` between two block-level tags, with its inline ``tags`` and the ``leading`` tags before it.

    Each tag is a pair of its name and whether it is inside the page's main content element. ``is_marked`` is the
    same flag for the block. Boilerplate words are excluded from ``text`` and counted in ``n_furniture_words``.
    """

    leading: list[tuple[str, bool]] = field(default_factory=list)
    tags: list[tuple[str, bool]] = field(default_factory=list)
    text: str = ""
    n_words: int = 0
    n_furniture_words: int = 0
    is_links: bool = False
    follows_links: bool = False
    is_marked: bool = False


def parse_blocks(page: str) -> list[Block]:
    """Parse a page into ordered blocks, skipping scripts, styles and comments. A double ``<br>`` ends a block."""
    fragments = list(_iter_fragments(page))
    roles, content_range = _classify_regions(fragments)
    fragments.append(("html", True, ""))
    roles.append(Role.ORDINARY)
    blocks = []
    block = Block()
    text_parts = []
    char_counts = Counter()
    in_link = in_heading = after_break = False
    for index, (name, is_end_tag, content) in enumerate(fragments):
        if roles[index] == Role.INSERT:
            if name not in BLOCK_TAGS or not char_counts.total():
                continue
            name = "p"
        if not name:
            after_break = after_break and content.isspace()
            block.is_marked = index in content_range
            if roles[index] == Role.FURNITURE:
                block.n_furniture_words += len(content.split())
            else:
                text_parts.append(content)
            char_counts["link" if in_link and not in_heading else "plain"] += len(
                content.strip()
            )
        elif name in BLOCK_TAGS or (name == "br" and after_break):
            words = "".join(text_parts).split()
            if words or block.n_furniture_words:
                block.text, block.n_words = " ".join(words), len(words)
                block.is_links = char_counts["link"] > 0.7 * char_counts.total()
                blocks.append(block)
                block = Block(follows_links=block.is_links)
            block.leading += [*block.tags, (name, index in content_range)]
            block.tags, text_parts = [], []
            char_counts.clear()
            in_heading = name in HEADING_TAGS and not is_end_tag
            in_link = in_link and not is_end_tag
        else:
            block.tags.append((name, index in content_range))
            if name == "a":
                in_link = "href" in content.lower()
            elif name == "br":
                text_parts.append(" ")
                after_break = True
    return blocks


def _iter_fragments(page: str) -> Iterator[Fragment]:
    position = 0
    for match in MARKUP.finditer(page):
        if match.start() > position:
            yield "", False, _decode_entities(page[position : match.start()])
        if match["name"]:
            yield match["name"].lower(), bool(match["slash"]), match["attributes"]
        position = match.end()
    if position < len(page):
        yield "", False, _decode_entities(page[position:])


def _decode_entities(text: str) -> str:
    # Truncate numeric references to avoid Python's int parsing limit. Eight digits already exceed any code point.
    return (
        html.unescape(re.sub(r"&#0*(\d{1,8})\d*", r"&#\1", text))
        if "&" in text
        else text
    )


def _classify_regions(fragments: list[Fragment]) -> tuple[list[Role], range]:
    """Return each fragment's role and the index range inside the content element (``<article>`` or ``<main>``)."""
    root, *elements = _parse_elements(fragments)
    roles = [Role.ORDINARY] * len(fragments)
    candidates = []
    for element in elements:
        if roles[element.first] != Role.ORDINARY:
            continue
        if element.is_furniture and not _wraps_page(element, root):
            role = Role.INSERT if element.parent.n_paragraphs > 1 else Role.FURNITURE
            roles[element.first : element.last + 1] = [role] * (
                element.last + 1 - element.first
            )
        elif element.name in ("article", "main") and (
            element.has_headline or element.n_chars > 0.2 * root.n_chars
        ):
            candidates.append(element)
    main_element = max(
        candidates,
        key=lambda e: (e.has_headline, e.name == "article", e.n_chars),
        default=None,
    )
    if main_element is None:
        return roles, range(0)
    has_end_tag = fragments[main_element.last][:2] == (main_element.name, True)
    return roles, range(main_element.first + 1, main_element.last + 1 - has_end_tag)


def _wraps_page(element: Element, root: Element) -> bool:
    """Check for a whole-page wrapper, such as a form or a ``has-sidebar`` container, which is not boilerplate."""
    contains_main_content = (
        element.has_headline and element.n_chars > 0.5 * root.n_chars
    )
    return contains_main_content and element.name not in (
        "header",
        "nav",
        "aside",
        "footer",
    )


def _parse_elements(fragments: list[Fragment]) -> list[Element]:
    """Return a synthetic root and all elements in document order. An end tag also closes unclosed descendants."""
    elements = [Element("", 0, False)]
    stack, open_counts = elements.copy(), Counter()

    def close_element(name: str, last_index: int, has_end_tag: bool = False) -> None:
        while open_counts[name]:
            element = stack.pop()
            element.last = last_index
            open_counts[element.name] -= 1
            element.parent.n_chars += element.n_chars
            element.parent.has_headline |= element.has_headline
            element.parent.n_paragraphs += element.name == "p"
            if element.name == name:
                element.last += has_end_tag
                return

    for index, (name, is_end_tag, content) in enumerate(fragments):
        if not name:
            stack[-1].n_chars += len(content.strip())
        elif is_end_tag:
            close_element(name, index - 1, has_end_tag=True)
        else:
            if name in BLOCK_TAGS:
                close_element("p", index - 1)
            if name in ITEM_TAGS and stack[-1].name == name:
                close_element(name, index - 1)
            if name not in VOID_TAGS and not content.endswith("/"):
                is_boilerplate = _is_boilerplate(
                    name,
                    content,
                    in_content=open_counts["article"] + open_counts["main"] > 0,
                )
                elements.append(
                    Element(
                        name,
                        index,
                        is_boilerplate,
                        stack[-1],
                        has_headline=name == "h1",
                    )
                )
                stack.append(elements[-1])
                open_counts[name] += 1
    while len(stack) > 1:
        close_element(stack[-1].name, len(fragments) - 1)
    return elements


def _is_boilerplate(name: str, attributes: str, in_content: bool) -> bool:
    values = (
        dict(ATTRIBUTE.findall(attributes.lower()))
        if attributes and name not in ("html", "body", "main")
        else {}
    )
    words = {
        word
        for key in ("class", "id", "role")
        if key in values
        for word in re.findall(r"[a-z0-9]+", values[key])
    }
    is_site_header = (
        (name == "header" or "header" in words)
        and not in_content
        and not words & CONTENT_WORDS
    )
    is_hidden = "hidden" in values or "display:none" in values.get("style", "").replace(
        " ", ""
    )
    return (
        name in BOILERPLATE_TAGS
        or is_site_header
        or is_hidden
        or bool(words & BOILERPLATE_WORDS)
    )
