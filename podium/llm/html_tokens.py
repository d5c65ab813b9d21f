"""Tokenize a web page into tags and text runs, each annotated with its context."""

import html
import re
from collections import Counter
from dataclasses import dataclass
from functools import lru_cache
from typing import NamedTuple

# HTML elements grouped by their role in a page.
PROSE_TAGS = frozenset(
    """p h1 h2 h3 h4 h5 h6 blockquote pre ul ol li dl dt dd figure figcaption hr table caption thead
    tbody tfoot tr th td""".split()
)
LAYOUT_TAGS = frozenset(
    """html head body main article section div center header hgroup footer nav aside menu form
    fieldset legend dialog details summary address""".split()
)
_BLOCK_TAGS = PROSE_TAGS | LAYOUT_TAGS
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IMPLICITLY_CLOSED_TAGS = frozenset("a li dt dd tr th td option".split())
_RAW_TEXT_TAGS = "script|style|title|textarea|noscript|iframe"
_BOILERPLATE_TAGS = frozenset(
    "nav header footer aside menu form dialog button select label svg template object".split()
)
# Keywords in `class`, `id` and `role` that indicate boilerplate, and names that indicate an article.
_BOILERPLATE_KEYWORDS = frozenset(
    """ad ads adsbygoogle advert adverts advertisement advertising alert banner breadcrumb
    breadcrumbs comment comments complementary consent contentinfo cookie cookies copyright dialog
    disqus footer gdpr header masthead menu modal nav navbar navigation newsletter notice pager
    pagination popup promo related replies reply share sharing sidebar signup social sponsor
    sponsored subscribe toolbar topbar widget""".split()
)
_ARTICLE_NAME_PATTERN = re.compile(
    "(main|article|post|entry|story)([-_]*(body|content|text))?|content"
)
_MODIFIER_NAME_PATTERN = re.compile(r"(?:^|[-_])(?:has|with|no|tag|category)[-_]")

# An unterminated comment, script or tag extends to the end of the page, which keeps the scan linear.
_ATTRIBUTE_LIST_PATTERN = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_MARKUP_PATTERN = re.compile(
    rf"""<(?:!(?=--).*?(?:-->|\Z)
      | (?P<raw>{_RAW_TEXT_TAGS})(?=[\s>]).*?(?:</(?P=raw)\s*>|\Z)
      | (?P<closing>/?)(?P<name>[a-z][^\s/>]*+)(?P<attributes>{_ATTRIBUTE_LIST_PATTERN})>?
      | [!?/][^>]*+>?)""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")

# Python rejects integer strings with thousands of digits, and eight already exceed the Unicode range.
_LONG_CHARREF_PATTERN = re.compile("&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
# Thai, Lao, Japanese and Chinese are written without spaces. Two characters count as a word.
_UNSPACED_WORD_PATTERN = re.compile(r"[\u0e00-\u0eff\u3040-\u30ff\u3400-\u9fff]{2}")


class Token(NamedTuple):
    """A tag, or a text run of `words` words. `kind` and `in_article` determine its weight."""

    kind: str
    in_article: bool
    block: int
    words: int = 0
    text: str = ""


class _Context(NamedTuple):
    name: str = ""
    in_article: bool = False
    furniture: str = ""
    in_link: bool = False
    in_headline: bool = False


@dataclass
class _Container:
    """A block element's token range and the word count of its direct child blocks."""

    start: int
    end: int | None = None
    words: int = 0


def _classify_element(name: str, attributes: str) -> str:
    """Return the element's role: `article`, a boilerplate type, or an empty string."""
    if name in ("html", "body"):
        return ""
    attrs = {
        key: value.strip("\"'")
        for key, value in _ATTRIBUTE_PATTERN.findall(attributes.lower())
    }
    if "hidden" in attrs or re.search(r"display\s*:\s*none", attrs.get("style", "")):
        return "hidden"
    if name in _BOILERPLATE_TAGS:
        return name
    identifiers = " ".join(
        attrs.get(key, "") for key in ("class", "id", "role")
    ).split()
    identifiers = [
        ident for ident in identifiers if not _MODIFIER_NAME_PATTERN.search(ident)
    ]
    if keywords := _BOILERPLATE_KEYWORDS.intersection(
        re.findall("[a-z]+", " ".join(identifiers))
    ):
        return min(keywords)
    is_article = name in ("article", "main") or any(
        map(_ARTICLE_NAME_PATTERN.fullmatch, identifiers)
    )
    return "article" if is_article else ""


def _enter(outer: _Context, name: str, attributes: str) -> _Context:
    role = _classify_element(name, attributes)
    boilerplate = outer.furniture
    is_headline = name == "h1"
    # Some sites wrap the whole page in a form, and an article's own header contains its headline.
    if name == "main" or (role, boilerplate) == ("article", "form"):
        boilerplate = ""
    elif is_headline and outer.in_article and boilerplate == "header":
        boilerplate = ""
    elif role != "article":
        boilerplate = role if role and boilerplate in ("", "form") else boilerplate
    in_article = outer.in_article or (role == "article" and not boilerplate)
    in_link = outer.in_link or name == "a"
    in_headline = outer.in_headline or is_headline
    return _Context(name, in_article, boilerplate, in_link, in_headline)


class _HtmlTokenizer:
    """Tracks a page's stack of open elements, tolerating unmatched start and end tags."""

    def __init__(self):
        self.tokens: list[Token] = []
        self._open = [_Context()]
        self._enclosing = [_Container(0)]
        self.fullest = self._enclosing[0]
        self._depth: Counter[str] = Counter()
        self._block = 0
        self._after_break = False
        self._enter = lru_cache(256)(_enter)

    def _close(self, name: str) -> _Context:
        while True:
            context = self._open.pop()
            self._depth[context.name] -= 1
            if context.name in _BLOCK_TAGS:
                self._enclosing.pop().end = len(self.tokens)
            if context.name == name:
                return context

    def _add_tag(self, name: str, context: _Context) -> None:
        is_block_or_link = name in _BLOCK_TAGS or name == "a"
        kind = (
            "furniture tag"
            if context.furniture
            else name if is_block_or_link else "inline tag"
        )
        self.tokens.append(
            Token(kind, context.in_article, self._block, 0, " " * (name == "br"))
        )

    def text(self, raw: str) -> None:
        text, context = (
            html.unescape(_LONG_CHARREF_PATTERN.sub(r"&#\1", raw)),
            self._open[-1],
        )
        n_words = len(text.split()) + (
            0 if text.isascii() else len(_UNSPACED_WORD_PATTERN.findall(text))
        )
        self._after_break &= not n_words
        if context.furniture:
            kind, text = "furniture word", ""
        elif context.in_headline or context.in_link:
            kind = "headline word" if context.in_headline else "link word"
        else:
            kind, container = "word", self._enclosing[-2:][0]
            container.words += n_words
            if container.words > self.fullest.words:
                self.fullest = container
        self.tokens.append(Token(kind, context.in_article, self._block, n_words, text))

    def start_tag(self, name: str, attributes: str) -> None:
        if name in _BLOCK_TAGS:
            self._block += 1
            if self._depth["p"]:
                self._close("p")
        if name == "br":
            # A single line break is whitespace; two in a row end a paragraph.
            self._block += self._after_break
            self._after_break = True
        if name in _IMPLICITLY_CLOSED_TAGS and self._open[-1].name == name:
            self._close(name)
        context = self._enter(self._open[-1], name, attributes)
        self._add_tag(name, context)
        if name not in _VOID_TAGS and attributes[-2:].lstrip("\"' \t\n") != "/":
            self._open.append(context)
            self._depth[name] += 1
            if name in _BLOCK_TAGS:
                self._enclosing.append(_Container(len(self.tokens)))

    def end_tag(self, name: str) -> None:
        self._add_tag(name, self._close(name) if self._depth[name] else self._open[-1])
        self._block += name in _BLOCK_TAGS


def tokenize(page: str) -> list[Token]:
    """Tokenize a page, skipping comments, scripts and styles.

    Boilerplate words (menus, ads, reader comments, etc.) are counted but their text is dropped.
    Plain words outside the element whose child blocks have the most words get the kind `stray word`.
    """
    tokenizer, pos = _HtmlTokenizer(), 0
    for markup in _MARKUP_PATTERN.finditer(page):
        if markup.start() > pos:
            tokenizer.text(page[pos : markup.start()])
        pos = markup.end()
        if markup["closing"]:
            tokenizer.end_tag(markup["name"].lower())
        elif markup["name"]:
            tokenizer.start_tag(markup["name"].lower(), markup["attributes"])
    if pos < len(page):
        tokenizer.text(page[pos:])
    main_range = range(len(tokenizer.tokens))[
        tokenizer.fullest.start : tokenizer.fullest.end
    ]
    return [
        (
            token._replace(kind="stray word")
            if token.kind == "word" and i not in main_range
            else token
        )
        for i, token in enumerate(tokenizer.tokens)
    ]
