"""Tokenization of HTML into tags and word runs, each classified by kind for scoring."""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass, field
from enum import IntEnum, auto
from itertools import islice


class TokenKind(IntEnum):
    """The category of a token. Word kinds are ordered before tag kinds."""

    WORD = 0
    LINK_WORD = auto()
    TITLE_WORD = auto()
    # Outside the page's content regions (articles, or containers with a title and text), if it has any.
    OUTLYING_WORD = auto()
    INLINE_TAG = auto()
    LINK_TAG = auto()
    PARAGRAPH_TAG = auto()
    LIST_TAG = auto()
    # Container tags, in order: text-only, with nested blocks, and inside an article.
    TEXT_BOX_TAG = auto()
    LAYOUT_TAG = auto()
    SECTION_TAG = auto()
    ARTICLE_TAG = auto()
    # An entire element marked up as boilerplate, such as a menu or an ad.
    FURNITURE = auto()


def _parse_name_set(text: str) -> frozenset[str]:
    return frozenset(text.split())


# HTML elements grouped by their role in a page.
_PARAGRAPH_TAGS = _parse_name_set(
    "p h1 h2 h3 h4 h5 h6 br blockquote pre address figure figcaption caption"
)
_LIST_TAGS = _parse_name_set("ul ol li dl dt dd tr th thead tbody tfoot hr")
_CONTAINER_TAGS = _parse_name_set(
    "div section table td center details summary hgroup fieldset body html"
)
_ARTICLE_TAGS = _parse_name_set("article main")
_BOILERPLATE_TAGS = _parse_name_set("nav aside header footer form menu dialog")
_CONTROL_TAGS = _parse_name_set(
    "button select svg object canvas audio video template noscript"
)
_VOID_TAGS = _parse_name_set(
    "area base br col embed hr img input link meta param source track wbr"
)
_SIBLING_CLOSED_TAGS = _parse_name_set("a li dt dd td th tr")
_BLOCK_TAGS = (
    _PARAGRAPH_TAGS | _LIST_TAGS | _CONTAINER_TAGS | _ARTICLE_TAGS | _BOILERPLATE_TAGS
)

# Keywords in a class, id or role attribute that indicate boilerplate.
_BOILERPLATE_KEYWORDS = _parse_name_set(
    """ad ads advert adverts advertisement advertising sponsor sponsored promo banner
    nav navbar navigation menu topbar toolbar breadcrumb breadcrumbs pagination pager
    header masthead footer contentinfo copyright disclaimer
    sidebar aside complementary widget related recommended share sharing social
    cookie cookies consent gdpr notice alert newsletter subscribe signup login search
    popup modal dialog overlay comment comments reply replies respond"""
)

_MARKUP_RE = re.compile(
    r"""<(?:
        !--.*?(?:-->|\Z)
      | (?P<raw>script|style|title|textarea|iframe)(?=[\s/>]).*?(?:</(?P=raw)\s*>|\Z)
      | (?P<closing>/?)(?P<name>[a-z][^\s/<>]*+)
        (?P<attributes>(?:[^>=]++|=\s*+"[^"<]*+"|=\s*+'[^'<]*+'|=)*+)(?:>|\Z)
      | [!?/][^>]*+(?:>|\Z)
    )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_RE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME_PART_RE = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_RE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

# The text of a block boundary token. Whitespace in all other tokens is normalized to spaces.
BLOCK_SEPARATOR = "\n"

# The innermost container with a title and at least this many words counts as a content region.
MIN_ARTICLE_WORDS = 40


@dataclass
class TokenizedPage:
    """A page's tokens, stored as parallel lists.

    Token ``i`` scores ``counts[i]`` times the weight of ``kinds[i]`` and outputs ``texts[i]``.
    ``articles`` holds the token ranges of the page's outermost ``article`` elements.
    """

    kinds: list[int] = field(default_factory=list)
    counts: list[int] = field(default_factory=list)
    texts: list[str] = field(default_factory=list)
    articles: list[tuple[int, int]] = field(default_factory=list)

    def text(self, start: int, end: int) -> str:
        """Return the text of a token range, with one trimmed block per line."""
        blocks = "".join(self.texts[start:end]).split(BLOCK_SEPARATOR)
        normalized = (
            " ".join(block.split()) if "  " in block else block.strip()
            for block in blocks
        )
        return BLOCK_SEPARATOR.join(filter(None, normalized))


def tokenize(markup: str, trust_names: bool = True) -> TokenizedPage:
    """Tokenize possibly malformed HTML in linear time, skipping scripts, styles and comments.

    If ``trust_names`` is false, semantic names are ignored and all containers are treated as generic.
    """
    tokenizer = _HtmlTokenizer(trust_names)
    position = 0
    for match in _MARKUP_RE.finditer(markup):
        tokenizer.words(markup[position : match.start()])
        position = match.end()
        if name := match["name"]:
            if match["closing"]:
                tokenizer.close(name.lower())
            else:
                tokenizer.open(name.lower(), match["attributes"])
    tokenizer.words(markup[position:])
    return tokenizer.finish()


@dataclass(slots=True)
class _Element:
    name: str
    token: int
    is_furniture: bool
    words_before: int
    titles_before: int
    mains_before: int


class _HtmlTokenizer:
    """Tracks open elements on a stack. A closing tag also closes any unclosed descendants."""

    def __init__(self, trust_names: bool) -> None:
        self.trust_names = trust_names
        self.tokens: list[tuple[TokenKind, int, str]] = []
        self.stack: list[_Element] = []
        self.depth: Counter[str] = Counter()
        self.opened: Counter[str] = Counter()
        self.word_total = 0
        self.last_block = -1
        # Boilerplate elements: first token index -> (last token index, word count if titled, else 0).
        self.furniture: dict[int, tuple[int, int]] = {}
        self.articles: set[int] = set()
        self.stories: dict[int, int] = {}
        self.last_story = -1

    def words(self, text: str) -> None:
        if not text:
            return
        text = html.unescape(text)
        words = text.split()
        kind = TokenKind.TITLE_WORD if self.depth["h1"] else TokenKind.WORD
        normalized = (
            " " * text[:1].isspace() + " ".join(words) + " " * text[-1:].isspace()
        )
        self.tokens.append(
            (TokenKind.LINK_WORD if self.depth["a"] else kind, len(words), normalized)
        )
        self.word_total += len(words)

    def open(self, name: str, attributes: str) -> None:
        if self.depth["p"] and name in _BLOCK_TAGS and name != "br":
            self.close("p")
        if name in _SIBLING_CLOSED_TAGS and self.stack and self.stack[-1].name == name:
            self.close(name)
        token_idx = len(self.tokens)
        self.tokens.append(
            (self._kind(name), 1, BLOCK_SEPARATOR * (name in _BLOCK_TAGS))
        )
        if name in _VOID_TAGS or attributes.endswith("/") and name in _CONTROL_TAGS:
            return
        if name in _BLOCK_TAGS:
            self.last_block = token_idx
        counts_before = self.word_total, self.opened["h1"], self.opened["main"]
        self.stack.append(
            _Element(
                name, token_idx, self._is_furniture(name, attributes), *counts_before
            )
        )
        self.depth[name] += 1
        self.opened[name] += 1

    def close(self, name: str) -> None:
        if not self.depth[name]:
            self.tokens.append(
                (TokenKind.INLINE_TAG, 1, BLOCK_SEPARATOR * (name in _BLOCK_TAGS))
            )
            return
        while self._pop() != name:
            pass

    def finish(self) -> TokenizedPage:
        """Collapse each boilerplate element to one token, unless it has a title and most of the words."""
        while self.stack:
            self._pop()
        page = TokenizedPage()
        article_end = -1
        content_end = -1
        outlying_indices = []
        token_iter = enumerate(self.tokens)
        for token_idx, (kind, count, text) in token_iter:
            last_idx, titled_word_count = self.furniture.get(token_idx, (None, 0))
            if last_idx is not None and 2 * titled_word_count <= self.word_total:
                next(islice(token_iter, last_idx - token_idx - 1, None))
                kind = TokenKind.FURNITURE if text else TokenKind.INLINE_TAG
                kind = (
                    TokenKind.SECTION_TAG if text and token_idx < article_end else kind
                )
            elif token_idx in self.stories:
                content_end = max(content_end, self.stories[token_idx])
                if token_idx in self.articles and token_idx > article_end:
                    article_start = len(page.kinds)
                    article_end = self.stories[token_idx]
            elif kind == TokenKind.WORD and token_idx > content_end:
                outlying_indices.append(len(page.kinds))
            elif token_idx == article_end:
                page.articles.append((article_start, len(page.kinds)))
            page.kinds.append(kind)
            page.counts.append(count)
            page.texts.append(text)
        for idx in outlying_indices if content_end >= 0 else ():
            page.kinds[idx] = TokenKind.OUTLYING_WORD
        return page

    def _pop(self) -> str:
        element = self.stack.pop()
        token_idx = len(self.tokens)
        self.depth[element.name] -= 1
        if (
            self.tokens[element.token][0] == TokenKind.LAYOUT_TAG
            and self.last_block == element.token
        ):
            self.tokens[element.token] = (TokenKind.TEXT_BOX_TAG, 1, BLOCK_SEPARATOR)
        self.tokens.append(self.tokens[element.token])
        has_title = self.opened["h1"] > element.titles_before and element.name != "h1"
        titled_word_count = self.word_total - element.words_before if has_title else 0
        if element.is_furniture and self.opened["main"] == element.mains_before:
            self.furniture[element.token] = (token_idx, titled_word_count)
        if is_article := self.trust_names and element.name == "article":
            self.articles.add(element.token)
        if (
            is_article
            or titled_word_count >= MIN_ARTICLE_WORDS
            and self.last_story < element.token
        ):
            self.stories[element.token], self.last_story = token_idx, element.token
        return element.name

    def _kind(self, name: str) -> TokenKind:
        if name not in _BLOCK_TAGS:
            return TokenKind.LINK_TAG if name == "a" else TokenKind.INLINE_TAG
        if name in _PARAGRAPH_TAGS:
            return TokenKind.PARAGRAPH_TAG
        if self.trust_names and self.depth["article"]:
            return TokenKind.SECTION_TAG
        if name in _LIST_TAGS:
            return TokenKind.LIST_TAG
        return (
            TokenKind.ARTICLE_TAG
            if self.trust_names and name in _ARTICLE_TAGS
            else TokenKind.LAYOUT_TAG
        )

    def _is_furniture(self, name: str, attributes: str) -> bool:
        if name in _CONTROL_TAGS:
            return True
        if not self.trust_names or name in ("html", "body", "main"):
            return False
        markers = {name} & _BOILERPLATE_TAGS
        for attribute, value in _ATTRIBUTE_RE.findall(attributes):
            attribute = attribute.lower()
            if attribute in ("class", "id", "role"):
                markers |= {
                    part.lower() for part in _NAME_PART_RE.findall(value)
                } & _BOILERPLATE_KEYWORDS
            elif (
                attribute == "hidden"
                or attribute == "style"
                and _HIDDEN_STYLE_RE.search(value)
            ):
                return True
        # A header inside an article contains its title, so it is not boilerplate.
        return bool(markers - {"header"} if self.depth["article"] else markers)
