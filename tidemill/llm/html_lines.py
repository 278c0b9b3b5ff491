"""Extract lines of text from HTML, along with the layout distance between consecutive lines.

Each block of the page becomes one line. Non-rendered markup is skipped, as are elements whose tag or attributes mark
them as boilerplate. The scanner makes a single pass and accepts any string, however malformed.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from html import unescape

MARKUP = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | [!?][^>]*+>?
           | (?P<raw>script|style|title|textarea|noscript|iframe)(?=[\s/>])
             (?:[^>]*+(?<=/)> | .*?(?:</(?P=raw)(?=[\s/>])[^>]*+>?|\Z))
           | (?P<closing>/?)(?P<name>[a-z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
         )""",
    re.ASCII | re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
INVISIBLE_STYLE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
LONG_NUMBER_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
# Minimum text length of an article wrapper, chosen to be longer than a site tagline.
MIN_WRAPPED_LENGTH = 300

# Tags grouped by their role in the layout.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
CONTAINER_TAGS = frozenset("center div section td".split())
CONTENT_TAG_RANKS = {"main": 1, "article": 2}
BLOCK_TAGS = frozenset(
    "address article aside blockquote body br caption dd details dialog dl dt fieldset figcaption figure footer form "
    "header hgroup hr legend li main menu nav ol p pre summary table tbody tfoot th thead tr ul".split()
).union(HEADING_TAGS, CONTAINER_TAGS)
BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer label menu nav object select svg template video".split()
)
# Open elements that each start tag implicitly closes, in addition to the paragraph that block tags close.
IMPLIED_END_TAGS = {
    "a": ("a",),
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}
# Keywords in a class, id or role that indicate boilerplate, and modifier prefixes that only describe a state.
BOILERPLATE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies copyright dialog disclaimer discussion foot footer gdpr header "
    "login masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo recommended "
    "related replies reply respond share sharing side sidebar signup social sponsor sponsored subscribe teaser "
    "toolbar topbar widget".split()
)
MODIFIER_WORDS = frozenset("category has no tag with without".split())
# Keywords that indicate the article, and headings that introduce a boilerplate section.
ARTICLE_WORDS = frozenset("article entry post story".split())
BOILERPLATE_HEADING = re.compile(
    r"([0-9]+ |readers?'? |user )?(comments?|replies|responses)( \([0-9]+\))?|leave a (comment|reply)"
    r"|(related|popular|recent|more) (articles|posts|stories)|you (may|might) also like|advertisement",
    re.IGNORECASE,
)


@dataclass(slots=True, eq=False, repr=False)
class Element:
    """An HTML element and its layout context.

    ``container``, ``content`` and ``furniture`` are the nearest layout container, content element and boilerplate
    element, respectively, among this element and its ancestors. ``depth`` is the container nesting depth. ``is_bare``
    means there is no other block between the text and its container. ``acquitted`` overrides a boilerplate
    classification. Boilerplate that is only a header (``is_header``) keeps its headings if it is ``in_story``, that is,
    inside an element whose tag or attributes mark it as the article.
    """

    name: str
    attributes: str = ""
    parent: Element | None = None
    container: Element | None = None
    content: Element | None = None
    furniture: Element | None = None
    depth: int = 0
    prominence: int = 0
    acquitted: bool = False
    skipped: bool = False
    is_bare: bool = False
    is_header: bool = False
    in_story: bool = False
    in_link: bool = False
    in_heading: bool = False
    in_title: bool = False
    holds_title: bool = False


@dataclass(slots=True)
class Line:
    """A block's text, its length excluding links, and the number of containers closed and opened since the last line."""

    text: str
    plain_length: int
    element: Element
    shallowest: int
    distance: int = 0


def _parse_attributes(attributes: str) -> tuple[bool, set[str], str]:
    """Return ``(hidden, words, role)`` for an element, where ``words`` are the keywords in its class, id and role."""
    hidden, words, role = False, set(), ""
    for name, value in ATTRIBUTE.findall(attributes):
        name = name.lower()
        if name in ("class", "id", "role"):
            for token in value.split():
                parts = [part.lower() for part in NAME_PART.findall(token)]
                if MODIFIER_WORDS.isdisjoint(parts):
                    words.update(parts)
            if name == "role":
                role = value.strip("\"'").lower()
        elif name == "hidden" or name == "style" and INVISIBLE_STYLE.search(value):
            hidden = True
    return hidden, words, role


class _Scanner:
    def __init__(self):
        self.element = self.holder = Element("")
        self.open_names: Counter[str] = Counter()
        self.pieces: list[str] = []
        self.link_length = self.shallowest = 0
        self.lines: list[Line] = []

    def text(self, raw: str) -> None:
        if self.element.skipped or not self.pieces and raw.isspace():
            return
        if not self.pieces:
            self.holder = self.element
        # Truncate numeric references: eight digits already exceed Unicode, and int() rejects thousands of digits.
        text = unescape(LONG_NUMBER_REFERENCE.sub(r"&#\1", raw)) if "&" in raw else raw
        self.pieces.append(text)
        if self.element.in_link:
            self.link_length += len(" ".join(text.split()))

    def end_line(self) -> None:
        if self.pieces and (text := " ".join("".join(self.pieces).split())):
            if self._announces_furniture(text):
                self._skip_container()
            else:
                self.lines.append(
                    Line(
                        text, len(text) - self.link_length, self.holder, self.shallowest
                    )
                )
                self.shallowest = self.holder.depth
        self.pieces, self.link_length = [], 0

    def _announces_furniture(self, text: str) -> bool:
        """Return whether a line is a boilerplate heading, such as "12 comments", at the start of its own container."""
        is_subheading = self.holder.in_heading and not self.holder.in_title
        return (
            is_subheading
            and self.shallowest < self.holder.depth
            and bool(BOILERPLATE_HEADING.fullmatch(text))
        )

    def _skip_container(self) -> None:
        element = self.holder
        container_parent = self.holder.container.parent
        while element is not container_parent and not element.skipped:
            element.skipped, element = True, element.parent

    def end(self, name: str) -> None:
        if name in BLOCK_TAGS:
            self.end_line()
        while self.open_names[name]:
            closed = self.element
            if closed.name in BLOCK_TAGS:
                if (
                    name not in BLOCK_TAGS
                    and name not in BOILERPLATE_TAGS
                    and name != "a"
                ):
                    return
                self.end_line()
            self.element = closed.parent
            self.open_names[closed.name] -= 1
            self.shallowest = min(self.shallowest, self.element.depth)
            if closed.name == name:
                return

    def start(self, name: str, attributes: str) -> None:
        if name in BLOCK_TAGS:
            self.end_line()
            if name != "br" and self.open_names["p"]:
                self.end("p")
        while self.element.name in IMPLIED_END_TAGS.get(name, ()):
            self.end(self.element.name)
        if (
            name in VOID_TAGS
            or name in ("html", "head", "body")
            or name != "a"
            and attributes.endswith("/")
        ):
            return
        self.element = self._child(name, attributes)
        self.open_names[name] += 1
        if name == "h1" and self.element.container:
            self.element.container.holds_title = True
        if name in ("main", "h1"):
            self._acquit_wrappers()

    def _child(self, name: str, attributes: str) -> Element:
        parent, (hidden, words, role) = self.element, _parse_attributes(attributes)
        # In code blocks, class names such as "comment" indicate syntax highlighting rather than boilerplate.
        markers = (
            set()
            if self.open_names["pre"] or self.open_names["code"]
            else words & BOILERPLATE_WORDS
        )
        content_rank = CONTENT_TAG_RANKS.get(name) or CONTENT_TAG_RANKS.get(role, 0)
        child = Element(
            name,
            attributes,
            parent,
            parent.container,
            parent.content,
            parent.furniture,
            parent.depth,
        )
        child.skipped = (
            parent.skipped
            or hidden
            or name in BOILERPLATE_TAGS
            or bool(markers)
            and name not in BLOCK_TAGS
        )
        child.is_bare = name in CONTAINER_TAGS if name in BLOCK_TAGS else parent.is_bare
        child.in_link = parent.in_link or name == "a"
        child.in_heading = parent.in_heading or name in HEADING_TAGS
        child.in_title = parent.in_title or name == "h1"
        child.prominence = max(parent.prominence, content_rank)
        child.in_story = (
            parent.in_story or content_rank > 0 or not ARTICLE_WORDS.isdisjoint(words)
        )
        if name in CONTAINER_TAGS:
            child.container, child.depth = child, parent.depth + 1
        if content_rank:
            child.content = child
        is_reply = name == "article" and self.open_names["article"]
        if (
            markers
            and name not in HEADING_TAGS
            or is_reply
            or name in ("form", "header")
        ):
            child.furniture, child.is_header = child, name == "header" or markers == {
                "header"
            }
        if (
            name in HEADING_TAGS
            and parent.in_story
            and parent.furniture
            and parent.furniture.is_header
        ):
            child.furniture = parent.furniture.parent.furniture
        return child

    def _acquit_wrappers(self) -> None:
        """Unmark boilerplate ancestors of the main element or article title, since they are really page wrappers."""
        wrapper = self.element.furniture
        while (
            wrapper
            and not wrapper.acquitted
            and (self.element.prominence or wrapper.name == "form")
        ):
            wrapper.acquitted = True
            wrapper = wrapper.parent.furniture


def _container_distance(previous: Element, current: Element, shared_depth: int) -> int:
    """Count the containers closed and opened between two lines.

    The distance is 0 for sibling blocks, for blocks in matching wrappers, and for an article's title and the next line.
    """
    closed = previous.depth - shared_depth
    opened = current.depth - shared_depth
    if closed <= previous.is_bare and opened <= current.is_bare:
        return 0
    if previous.in_title and previous.in_story and current.in_story:
        return 0
    if closed == opened == 1:
        first = previous.container
        second = current.container
        if (
            first.name == second.name == "section"
            and first.parent.content
            and first.parent is second.parent
        ):
            return 0
        enclosing = first.parent.container
        is_distinctive = (
            first.attributes
            or first.name == "section"
            or enclosing
            and enclosing.holds_title
        )
        if is_distinctive and (first.name, first.attributes) == (
            second.name,
            second.attributes,
        ):
            return 0
    return closed + opened


def _unmark_title_wrapper(lines: Sequence[Line]) -> None:
    """Unmark boilerplate that contains the page's only title and most of its text, since it wraps the article."""
    title_wrappers = {line.element.furniture for line in lines if line.element.in_title}
    if (
        len(title_wrappers) != 1
        or (wrapper := title_wrappers.pop()) is None
        or wrapper.is_header
    ):
        return
    inside_lengths, outside_lengths = (
        [
            line.plain_length
            for line in lines
            if line.element.furniture is ancestor and not line.element.in_heading
        ]
        for ancestor in (wrapper, None)
    )
    wrapper.acquitted |= sum(inside_lengths) >= max(
        MIN_WRAPPED_LENGTH, 3 * sum(outside_lengths)
    )


def extract_lines(html: str) -> list[Line]:
    """Return the visible, non-boilerplate blocks in page order, with entities decoded and whitespace collapsed."""
    scanner, offset = _Scanner(), 0
    for markup in MARKUP.finditer(html):
        if markup.start() > offset:
            scanner.text(html[offset : markup.start()])
        offset = markup.end()
        _, closing, name, attributes = markup.groups()
        if closing:
            scanner.end(name.lower())
        elif name:
            scanner.start(name.lower(), attributes)
    scanner.text(html[offset:])
    scanner.end_line()
    _unmark_title_wrapper(scanner.lines)

    extracted, min_depth = [], 0
    for line in scanner.lines:
        min_depth = min(min_depth, line.shallowest)
        if line.element.furniture is None or line.element.furniture.acquitted:
            line.distance = (
                _container_distance(extracted[-1].element, line.element, min_depth)
                if extracted
                else 0
            )
            min_depth = line.element.depth
            extracted.append(line)
    return extracted
