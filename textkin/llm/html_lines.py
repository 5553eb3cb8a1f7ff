"""Strip HTML markup, producing one line of text per block element.

Scripts, styles and boilerplate are dropped. Boilerplate is any element whose tag, role or class
name marks it as a menu, header, footer, sidebar, notice, advert, form or reader comment.
"""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = set(
    "script style title template noscript iframe object svg canvas video audio "
    "button select textarea".split()
)
_HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
_BOILERPLATE_TAGS = set("nav menu header footer aside form dialog".split())
_CONTAINER_TAGS = {
    *"body main article section div center td".split(),
    *_BOILERPLATE_TAGS,
}
_BLOCK_TAGS = {
    *"p pre blockquote address figure figcaption details summary fieldset hgroup".split(),
    *"ul ol li dl dt dd table caption tr th hr".split(),
    *_HEADING_TAGS,
    *_CONTAINER_TAGS,
}

# Keywords in roles, ids and class names that commonly indicate boilerplate.
_BOILERPLATE_WORDS = set("""
    nav navbar navigation menu menubar breadcrumb breadcrumbs pagination pager toolbar topbar
    header masthead banner footer contentinfo copyright sidebar aside complementary widget related
    cookie cookies consent gdpr notice alert popup modal dialog newsletter subscribe signup login
    ad ads advert adverts advertisement advertising sponsor sponsored promo share sharing social
    comment comments reply replies
    """.split())
_ARTICLE_WORDS = {"article", "post", "entry", "story"}

# Modifier classes such as "has-sidebar" or "tag-social" do not identify an element's own role.
_MODIFIER_PREFIX = re.compile(r"\b(?:has|with|no|tag|category)[-_]")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_LONG_CHAR_REFERENCE = re.compile(r"&#([0-9]{9,})")


class Line(NamedTuple):
    """A block's text and the features of its surrounding markup.

    ``linked`` is the number of characters in links. ``depth`` is 2 in an ``article``, else 1 in
    ``main``. ``set_apart`` is true if a block container opened or closed since the previous line.
    """

    text: str
    linked: int
    depth: int
    set_apart: bool


@dataclass(slots=True)
class _Element:
    tag: str
    dropped_as: str | None = None
    depth: int = 0
    holds_blocks: bool = False


def extract_lines(html: str) -> list[Line]:
    """Return the non-empty lines of a page, tolerating malformed HTML."""
    parser = _LineParser()
    # Python rejects integers with thousands of digits. Truncated to eight, they stay out of range.
    parser.feed(
        _LONG_CHAR_REFERENCE.sub(lambda match: "&#0" + match[1].lstrip("0")[:8], html)
    )
    parser.close()
    parser.end_line()
    return parser.lines


def _attribute_words(attributes: list[tuple[str, str | None]]) -> set[str]:
    """Return the lowercase words in an element's role, id and class names, ignoring modifiers."""
    names = " ".join(
        value or "" for key, value in attributes if key in ("class", "id", "role")
    )
    semantic_names = (
        name for name in names.split() if not _MODIFIER_PREFIX.search(name)
    )
    return {
        word.lower() for name in semantic_names for word in _NAME_WORD.findall(name)
    }


def _is_hidden(attributes: list[tuple[str, str | None]]) -> bool:
    return any(
        name == "hidden" or name == "style" and _HIDDEN_STYLE.search(value or "")
        for name, value in attributes
    )


class _LineParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.lines: list[Line] = []
        self._stack = [_Element("")]
        self._open = Counter()
        self._parts = []
        self._linked = 0
        self._set_apart = False

    def handle_starttag(self, tag, attrs):
        if tag in _BLOCK_TAGS or tag == "br":
            self.end_line()
        if tag in _BLOCK_TAGS:
            self._close("p")
            if tag in ("li", "dt", "dd", "td", "th") and self._stack[-1].tag == tag:
                self._close(tag)
            parent = self._stack[-1]
            self._set_apart |= parent.tag in _CONTAINER_TAGS and not parent.holds_blocks
            parent.holds_blocks = True
        elif tag == "a":
            self._close("a")
        if tag not in _VOID_TAGS:
            depth = max(self._stack[-1].depth, {"main": 1, "article": 2}.get(tag, 0))
            self._stack.append(_Element(tag, self._dropped_as(tag, attrs), depth))
            self._open[tag] += 1

    def _dropped_as(self, tag: str, attributes: list) -> str | None:
        """Return the reason for dropping an element's text, or ``None`` to keep it."""
        parent = self._stack[-1]
        if (
            parent.dropped_as == "unseen"
            or tag in _NON_TEXT_TAGS
            or _is_hidden(attributes)
        ):
            return "unseen"
        if tag in ("html", "body", "main"):
            return None
        if tag in ("article", "h1"):
            self._unwrap(
                {"form", "named"} if tag == "h1" and parent.depth == 2 else {"form"}
            )
        if parent.dropped_as == "title block" and tag in _HEADING_TAGS:
            return None
        if parent.dropped_as not in (None, "form") or tag in _HEADING_TAGS:
            return parent.dropped_as

        words = _attribute_words(attributes) | {tag}
        boilerplate_words = words & _BOILERPLATE_WORDS
        if boilerplate_words == {"header"} and (parent.depth or words & _ARTICLE_WORDS):
            return "title block"
        if tag in _BOILERPLATE_TAGS:
            return tag
        return "named" if boilerplate_words else parent.dropped_as

    def _unwrap(self, reasons: set[str]) -> None:
        """Clear the drop reason on ancestors that turn out to wrap the article, such as a form."""
        for element in reversed(self._stack):
            if element.dropped_as not in reasons:
                break
            element.dropped_as = None

    def handle_endtag(self, tag):
        if tag in _BLOCK_TAGS:
            self.end_line()
        self._close(tag)

    def _close(self, tag: str) -> None:
        """Close the innermost open element with this tag, along with its unclosed descendants."""
        while self._open[tag]:
            element = self._stack.pop()
            self._open[element.tag] -= 1
            self._set_apart |= element.tag in _CONTAINER_TAGS and element.holds_blocks
            if element.tag == tag:
                break

    def handle_data(self, data):
        if self._stack[-1].dropped_as is None:
            self._parts.append(data)
            if self._open["a"]:
                self._linked += len(" ".join(data.split()))

    def parse_marked_section(self, i, report=True):
        """Skip ``<![...]>`` as browsers do; the inherited method fails on unknown keywords."""
        return self.parse_bogus_comment(i, report)

    def end_line(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            self.lines.append(
                Line(text, self._linked, self._stack[-1].depth, self._set_apart)
            )
            self._set_apart = False
        self._parts, self._linked = [], 0
