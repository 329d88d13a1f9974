"""Tokenize HTML, even if malformed, into a flat sequence of tag and text tokens."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from html import unescape
from itertools import groupby
from operator import attrgetter
from typing import NamedTuple

# HTML elements grouped by their role in a page. Any other element is inline.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
TEXT_BLOCKS = HEADINGS | frozenset(
    "address blockquote caption dd dl dt figcaption figure li ol p pre summary ul".split()
)
CONTAINERS = frozenset(
    "article body center details div header hr html main section table tbody td th tr".split()
)
BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form label menu nav object select svg template".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_ROOT_TAGS = ("html", "body")
_BLOCK_TAGS = TEXT_BLOCKS | CONTAINERS | {"aside", "footer", "form", "nav"}
_KNOWN_TAGS = _BLOCK_TAGS | {"a", "b", "br", "em", "i", "img", "span", "strong"}

# Elements with an optional end tag, mapped to the start tags that implicitly close them.
_IMPLICITLY_CLOSED_BY = {
    "p": _BLOCK_TAGS,
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
}

# Words in a class, id or role that indicate boilerplate.
_BOILERPLATE_WORDS = frozenset("""
    ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary
    consent contentinfo cookie cookies footer masthead menu modal nav navbar navigation newsletter
    notice pagination popup promo related replies reply share sidebar social sponsor sponsored
    subscribe
    """.split())
# Identifiers that mark the content container on pages without a main element.
_CONTENT_NAME = re.compile(
    r"(?i)(article|content|entry|main|post|story)([-_]?(body|content))?"
)
# A name such as ``has-sidebar`` describes an element's surroundings or topic, not the element.
_QUALIFIERS = frozenset("category has no tag with without".split())

_MARKUP = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)
    | (?P<raw>script|style|title|textarea|noscript|iframe)(?=[\s/>])
        (?:[^>]*+(?<=/)>|.*?(?:</(?P=raw)\s*>|\Z))
    | [!?][^>]*+>?
    | (?P<end>/?)(?P<name>[a-z][^\s/>]*+)
        (?P<attributes>(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?)""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)

# Used to estimate word counts for writing systems that do not use spaces.
_CHARS_PER_WORD = 12


class Token(NamedTuple):
    """A tag or a run of text.

    ``kind`` is a tag such as ``<p>`` or, for text, names the enclosing element. ``block`` is the
    index of the segment between block-level tags. ``landmark`` is 2 inside an article, 1 elsewhere
    inside the main element or an equivalently named container, and 0 otherwise.
    """

    kind: str
    block: int
    landmark: int
    text: str = ""
    words: int = 0

    @property
    def is_tag(self) -> bool:
        """Whether this is a tag rather than text."""
        return self.kind[0] == "<"


class _Element(NamedTuple):
    name: str = ""
    holder: str = "body"
    landmark: int = 0
    in_link: bool = False
    is_furniture: bool = False


def tokenize(html: str) -> list[Token]:
    """Tokenize a page, skipping scripts, styles and comments.

    A boilerplate element, such as a menu, advert or form, collapses to one ``<furniture>`` tag.
    """
    state, position = _PageState(), 0
    for match in _MARKUP.finditer(html):
        state.add_text(html[position : match.start()])
        position = match.end()
        if match["end"]:
            state.close(match["name"].lower())
        elif match["name"]:
            state.open(match["name"].lower(), match["attributes"])
    state.add_text(html[position:])
    return state.tokens


def iter_text_blocks(tokens: Sequence[Token]) -> Iterator[tuple[int, str]]:
    """Yield the index and whitespace-normalized text of each non-empty block."""
    for block_id, block_tokens in groupby(tokens, attrgetter("block")):
        if text := " ".join("".join([token.text for token in block_tokens]).split()):
            yield block_id, text


def plain_text(tokens: Sequence[Token]) -> str:
    """Join the text blocks in page order, separated by single spaces."""
    return " ".join(text for _, text in iter_text_blocks(tokens))


def find_article_landmark(tokens: Sequence[Token]) -> int:
    """Return the landmark level that marks the page's article, or 0 if there is none.

    A level with at most a quarter of the non-link words is treated as a teaser and ignored.
    """
    word_counts = [0, 0, 0]
    for token in tokens:
        if token.words and not token.kind.startswith("link"):
            word_counts[token.landmark] += token.words
    return next(
        (level for level in (2, 1) if 4 * sum(word_counts[level:]) > sum(word_counts)),
        0,
    )


class _PageState:
    """Tokenizer state: the emitted tokens and the stack of open elements."""

    def __init__(self) -> None:
        self.tokens: list[Token] = []
        self._open = [_Element()]
        self._open_names: Counter[str] = Counter()
        self._block = 0

    def add_text(self, raw_text: str) -> None:
        parent = self._open[-1]
        if raw_text and not parent.is_furniture:
            text = unescape(raw_text)
            words = text.split()
            word_count = max(len(words), len("".join(words)) // _CHARS_PER_WORD)
            kind = f"{'link' if parent.in_link else 'text'} in {parent.holder}"
            self.tokens.append(
                Token(kind, self._block, parent.landmark, text, word_count)
            )

    def open(self, name: str, raw_attributes: str) -> None:
        while name in _IMPLICITLY_CLOSED_BY.get(self._open[-1].holder, ()):
            self.close(self._open[-1].holder)
        parent = self._open[-1]
        attributes = {
            key.lower(): value.strip("\"'")
            for key, value in _ATTRIBUTE.findall(raw_attributes)
        }
        is_main = name == "main" or attributes.get("role") == "main"
        is_content = is_main or any(
            map(_CONTENT_NAME.fullmatch, _element_identifiers(name, attributes))
        )
        element = _Element(
            name,
            name if name in _BLOCK_TAGS else parent.holder,
            2 if name == "article" else max(parent.landmark, int(is_content)),
            parent.in_link or name == "a",
            not is_main
            and (parent.is_furniture or _is_boilerplate(name, attributes, parent)),
        )
        if not parent.is_furniture:
            self._add_tag(
                name, "furniture" if element.is_furniture else _tag_label(name)
            )
        if name not in VOID_TAGS and not (raw_attributes.endswith("/") and name != "a"):
            self._open.append(element)
            self._open_names[name] += 1

    def close(self, name: str) -> None:
        closed = self._open[-1]
        while self._open_names[name]:
            closed = self._open.pop()
            self._open_names[closed.name] -= 1
            if closed.name == name:
                break
        if not closed.is_furniture:
            self._add_tag(name, f"/{_tag_label(name)}")

    def _add_tag(self, name: str, label: str) -> None:
        parent = self._open[-1]
        self._block += name in _BLOCK_TAGS
        kind = f"<{label}>" if name in _BLOCK_TAGS else f"<{label}> in {parent.holder}"
        self.tokens.append(
            Token(kind, self._block, parent.landmark, " " if name == "br" else "")
        )


def _tag_label(name: str) -> str:
    return name if name in _KNOWN_TAGS else "other"


def _element_identifiers(name: str, attributes: dict[str, str]) -> list[str]:
    """Return an element's classes, roles and id. Skip a heading's id, as it repeats the text."""
    if not attributes or name in _ROOT_TAGS:
        return []
    keys = ("class", "role") if name in HEADINGS else ("class", "role", "id")
    return " ".join(attributes.get(key, "") for key in keys).split()


def _is_boilerplate(name: str, attributes: dict[str, str], parent: _Element) -> bool:
    if name in BOILERPLATE_TAGS or (name == "header" and not parent.landmark):
        return True
    if not attributes or name in _ROOT_TAGS:
        return False
    if "hidden" in attributes or _INVISIBLE.search(attributes.get("style", "")):
        return True
    for identifier in _element_identifiers(name, attributes):
        parts = {part.lower() for part in _NAME_PART.findall(identifier)}
        if parts & _BOILERPLATE_WORDS and not parts & _QUALIFIERS:
            return True
    return False
