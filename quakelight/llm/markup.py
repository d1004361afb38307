"""Parse HTML into lines of text, as the first step of :mod:`quakelight.llm.main_text`.

Pages are often served without line breaks, so lines are derived from the structure: each block element is one line, and
container boundaries become blank lines. The parser runs in linear time and tolerates unclosed and unmatched tags.
"""

import html
import re
from collections import Counter
from dataclasses import dataclass
from typing import NamedTuple

# Boilerplate is identified by tag, or by a keyword in an element's class, id or role.
BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header label menu nav select".split()
)
BOILERPLATE_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary"
    " consent contentinfo cookie cookies dialog disqus footer gdpr header masthead menu modal nav navbar navigation"
    " newsletter notice pagination popup promo related replies share sharing sidebar social sponsor sponsored subscribe"
    " widget".split()
)
HIDDEN_TAGS = frozenset(
    "audio canvas iframe noscript object svg template video".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
LANDMARK_TAGS = frozenset("article footer header main nav".split())
CONTAINER_TAGS = frozenset("center div section td".split())
BLOCK_TAGS = (HEADING_TAGS | LANDMARK_TAGS | CONTAINER_TAGS).union(
    "address aside blockquote body caption dd details dialog dl dt fieldset figcaption figure form hr li menu ol p pre"
    " summary table th tr ul".split()
)

# Keywords that describe content, not boilerplate: any in highlighted code, and "header" in a heading or table header.
CODE_TAGS = frozenset("code pre".split())
TABLE_HEAD_TAGS = frozenset("th thead tr".split())
_BOILERPLATE_WORDS_EXCEPT_HEADER = BOILERPLATE_WORDS - {"header"}

_MARKUP = re.compile(
    r"<(?:!--.*?(?:-->|\Z)"
    r"|(script|style|title|textarea)(?=[\s/>])(?:[^<]++|<(?!/\1))*+(?:</[^>]*+>?)?"
    r"""|(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?"""
    r"|[!?][^>]*+>?)",
    re.IGNORECASE | re.DOTALL | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_BOILERPLATE_HEADING = re.compile(
    r"[\d ]*((reader|user)s?'? )?(comments?|replies|responses)[\d ():]*|leave a (comment|reply)|advertisement"
    r"|(related|popular|recent) (articles|posts|stories)",
    re.IGNORECASE,
)
_LONG_CHAR_REFERENCE = re.compile(r"&#([0-9]{9,})")
_INVISIBLE_STYLE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(slots=True)
class _Element:
    tag: str
    parent: "_Element | None" = None
    furniture: bool = False
    unseen: bool = False
    in_link: bool = False
    in_heading: bool = False
    in_code: bool = False
    in_article: bool = False
    has_blocks: bool = False
    has_headline: bool = False
    size: int = 0


@dataclass(slots=True)
class _Line:
    element: _Element
    text: str
    link_size: int


class PageLines(NamedTuple):
    """A page's lines, their non-link lengths, whether it has an explicit article element, and the headline's index."""

    texts: list[str]
    lengths: list[int]
    marked: bool
    headline: int


def extract_page_lines(page: str, gap: int) -> PageLines:
    """Extract a page's lines, dropping boilerplate and, if there is an explicit article element, everything outside it.

    Link text outside headings is excluded from line lengths. Landmark elements are separated by ``gap`` blank lines,
    as are adjacent containers, unless both are sections or contain a single block.
    """
    elements, events = _parse_html(page)
    has_article = _classify_elements(
        elements, [event for event in events if type(event) is _Line]
    )
    texts = []
    lengths = []
    blank_lines = gap
    headline_index = -1
    for event in events:
        if type(event) is _Element:
            if event.tag in LANDMARK_TAGS and not event.parent.in_article:
                blank_lines += gap
            elif event.tag in CONTAINER_TAGS and not (
                event.in_article or event.furniture
            ):
                blank_lines += (
                    gap - 1 if event.has_blocks and event.tag != "section" else 1
                )
        elif not event.element.furniture and (
            event.element.in_article or not has_article
        ):
            texts += [""] * min(blank_lines, gap) + [event.text]
            lengths += [0] * min(blank_lines, gap) + [_non_link_length(event)]
            blank_lines = 0
            headline_index = (
                len(texts) - 1 if event.element.tag == "h1" else headline_index
            )
    return PageLines(texts, lengths, has_article, headline_index)


def _non_link_length(line: _Line) -> int:
    """Return the line's length excluding link text, or 0 if it contains only links and separators."""
    if line.link_size and sum(map(str.isalnum, line.text)) <= line.link_size:
        return 0
    return len(line.text) - line.link_size


def _parse_html(page: str) -> tuple[list[_Element], list[_Element | _Line]]:
    """Return all elements, parents first, and the events in document order: text lines and block opens and closes."""
    current = _Element("")
    elements, events, open_counts = [current], [], Counter()
    fragments, link_size, line_element, after_break = [], 0, current, False

    def flush_line() -> None:
        nonlocal link_size
        if fragments and (text := " ".join("".join(fragments).split())):
            events.append(_Line(line_element, text, link_size))
        fragments.clear()
        link_size = 0

    def close_tag(tag: str) -> None:
        nonlocal current
        while open_counts[tag]:
            closed, current = current, current.parent
            open_counts[closed.tag] -= 1
            if closed.tag in BLOCK_TAGS:
                flush_line()
                events.append(closed)
            if closed.tag == tag:
                return

    parts = _MARKUP.split(page) + [None] * 4
    for text, closing, tag, attributes in zip(
        parts[::5], parts[2::5], parts[3::5], parts[4::5]
    ):
        if text and not current.unseen:
            fragments.append(text := _unescape_html(text))
            if not text.isspace():
                line_element, after_break = current, False
                link_size += (
                    sum(map(str.isalnum, text))
                    if current.in_link and not current.in_heading
                    else 0
                )
        if not tag:
            continue
        tag = tag.lower()
        if tag in BLOCK_TAGS or (tag == "br" and after_break):
            flush_line()
        if tag == "br":
            fragments.append(" ")
            after_break = True
        elif closing:
            close_tag(tag)
        elif tag not in VOID_TAGS and not (attributes.endswith("/") and tag != "a"):
            if tag in BLOCK_TAGS and not current.unseen:
                close_tag("p")
            if tag == current.tag and tag in ("a", "dd", "dt", "li", "td", "th"):
                close_tag(tag)
            current = _create_element(tag, attributes, current)
            elements.append(current)
            open_counts[tag] += 1
            if tag in BLOCK_TAGS:
                events.append(current)
    flush_line()
    return elements, events


def _unescape_html(text: str) -> str:
    """Decode character references, truncating long numeric ones.

    Python refuses to parse integers with thousands of digits, and eight digits already exceed the Unicode range.
    """
    return html.unescape(
        _LONG_CHAR_REFERENCE.sub(lambda match: f"&#0{match[1].lstrip('0')[:8]}", text)
    )


def _create_element(tag: str, attributes: str, parent: _Element) -> _Element:
    is_boilerplate = tag in BOILERPLATE_TAGS
    is_hidden = parent.unseen or tag in HIDDEN_TAGS
    in_link = parent.in_link
    in_heading = parent.in_heading or tag in HEADING_TAGS
    in_code = parent.in_code or tag in CODE_TAGS
    keywords = (
        _BOILERPLATE_WORDS_EXCEPT_HEADER
        if in_heading or tag in TABLE_HEAD_TAGS
        else BOILERPLATE_WORDS
    )
    for name, value in (
        _ATTRIBUTE.findall(attributes) if tag not in ("html", "body", "main") else ()
    ):
        name = name.lower()
        if not in_code and (
            name in ("class", "role") or (name == "id" and not in_heading)
        ):
            is_boilerplate |= not keywords.isdisjoint(
                map(str.lower, _NAME_WORD.findall(value))
            )
        is_hidden |= name == "hidden" or (
            name == "style" and bool(_INVISIBLE_STYLE.search(value))
        )
        in_link |= name == "href" and tag == "a"
    is_hidden |= is_boilerplate and tag not in BLOCK_TAGS
    return _Element(
        tag, parent, is_boilerplate, is_hidden, in_link, in_heading, in_code
    )


def _classify_elements(elements: list[_Element], lines: list[_Line]) -> bool:
    """Flag boilerplate and article elements in place, and return whether the page has an explicit article element."""
    root, descendants = elements[0], elements[1:]
    _accumulate_element_stats(elements, lines)
    for line in lines:
        if line.element.tag in HEADING_TAGS and _BOILERPLATE_HEADING.fullmatch(
            line.text
        ):
            parent = line.element.parent
            container = parent.parent if parent.tag == "header" else parent
            container.furniture |= (
                container.tag in CONTAINER_TAGS and not container.has_headline
            )
    for element in descendants:
        # A form or "with-sidebar" container around the headline and most of the text is a page wrapper, not
        # boilerplate. A header that contains an article's headline, or starts one of its sections, is article content.
        wraps_page = (
            element.has_headline
            and 2 * element.size > root.size
            and element.tag not in ("header", "nav")
        )
        heads_article = element.has_headline and (
            element.tag == "article" or element.parent.in_article
        )
        heads_article |= (
            element.tag == "header"
            and element.parent.tag == "section"
            and element.parent.in_article
        )
        element.furniture = element.parent.furniture or (
            element.furniture and not wraps_page and not heads_article
        )
        element.in_article = element.parent.in_article or element.tag in (
            "article",
            "main",
        )
    _accumulate_element_stats(
        elements, [line for line in lines if not line.element.furniture]
    )

    def is_article(element: _Element, tag: str) -> bool:
        return element.tag == tag and (
            element.has_headline or 3 * element.size > root.size
        )

    tag = next(
        (
            tag
            for tag in ("article", "main")
            if any(is_article(element, tag) for element in descendants)
        ),
        None,
    )
    for element in descendants:
        element.in_article = element.parent.in_article or is_article(element, tag)
    return tag is not None


def _accumulate_element_stats(elements: list[_Element], lines: list[_Line]) -> None:
    """Compute bottom-up each element's text size in ``lines``, and whether it contains a headline or nested blocks."""
    for element in elements:
        element.size, element.has_headline = 0, False
    for line in lines:
        line.element.size += len(line.text)
    for element in reversed(elements[1:]):
        element.has_headline |= element.size > 0 and element.tag in ("h1", "main")
        element.parent.size += element.size
        element.parent.has_headline |= element.has_headline
        element.parent.has_blocks |= element.has_blocks or element.tag in BLOCK_TAGS
