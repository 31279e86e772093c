"""Parse an HTML page into text blocks, each with a hash of its enclosing element's subtree."""

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import xxhash

_BLOCK_TAGS = frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol
    p pre section summary table tbody td tfoot th thead tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
# End-tag patterns for raw text elements, whose content is neither markup nor page text.
_RAW_TEXT_ENDS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE)
    for tag in "iframe noembed noframes noscript script style textarea title".split()
}
# Maps a start tag to the open elements it implicitly closes and the tags that limit that scope.
_IMPLIED_END_TAGS = {
    "li": (("li",), ("ul", "ol", "menu")),
    "dd": (("dd", "dt"), ("dl",)),
    "dt": (("dd", "dt"), ("dl",)),
    "td": (("td", "th"), ("table",)),
    "th": (("td", "th"), ("table",)),
    "tr": (("tr",), ("table",)),
}

# Tags, ARIA roles and class/id keywords that mark an element as boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form menu nav select svg template".split()
)
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu navigation search".split()
)
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent
    cookie cookies footer masthead menu nav navbar navigation newsletter notice pagination popup
    promo related share sidebar social sponsored subscribe""".split()
)
# Prefixes of classes that describe an element's state or topic, not its role (e.g. "has-sidebar").
_DESCRIPTIVE_PREFIXES = ("category-", "has-", "no-", "tag-", "with-")

_MARKUP = re.compile(
    r"""<(?: (/?) ([a-zA-Z][^\s/>]*+) ((?: [^>=]++ | =\s*+(?:"[^"]*+"|'[^']*+')?+ )*+) (?:>|\Z)
           | !(?=--) .*? (?:-->|\Z)
           | [!?/] [^>]*+ (?:>|\Z) )""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*+=\s*+("[^"]*"|'[^']*'|\S*))?""")
_LONG_CHAR_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
_NAME_WORD = re.compile(r"[A-Z]?[a-z0-9]+|[A-Z]+(?![a-z])")
_INVISIBLE_STYLE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

# Minimum fraction of the page's text that an article without a headline needs to be selected.
_MIN_ARTICLE_SHARE = 0.2
_MAX_LINK_DENSITY = 0.5


@dataclass(slots=True)
class _Element:
    tag: str
    is_furniture: bool = False
    in_main: bool = False
    # 1-based id of the outermost enclosing article, or 0 if there is none.
    article: int = 0
    # Running hash of the nearest block element: its tag, text and child block hashes, in order.
    subtree: xxhash.xxh64 = field(default_factory=xxhash.xxh64)


@dataclass(slots=True)
class _Block:
    text: str
    link_chars: int
    element: _Element
    is_headline: bool


def extract_content_blocks(page: str) -> tuple[bool, list[tuple[str, int]]]:
    """Return whether the page marks up an article, and each candidate block's (text, subtree hash).

    Elements marked as boilerplate are excluded. Candidates are the article's blocks, falling back
    to the blocks with low link density in ``main``, and then to those in the whole page.
    """
    blocks = _BlockParser().read(page)
    prose = [
        block
        for block in blocks
        if block.link_chars <= _MAX_LINK_DENSITY * len(block.text)
    ]
    char_counts = Counter()
    for block in prose:
        char_counts[block.element.article] += len(block.text)
    min_chars = _MIN_ARTICLE_SHARE * char_counts.total()
    articles = {
        article for article, n_chars in char_counts.items() if n_chars >= min_chars
    }
    articles |= {block.element.article for block in blocks if block.is_headline}
    articles.discard(0)
    candidates = (
        [block for block in blocks if block.element.article in articles]
        or [block for block in prose if block.element.in_main]
        or prose
    )
    return bool(articles), [
        (b.text, b.element.subtree.intdigest() >> 1) for b in candidates
    ]


class _BlockParser:
    """HTML parser that tracks a stack of open elements, tolerating unclosed and unmatched tags."""

    def __init__(self) -> None:
        self._open = [_Element("")]
        self._depths: dict[str, list[int]] = {}
        self._n_articles = 0
        self._texts: list[str] = []
        self._link_chars = 0
        self._blocks: list[_Block] = []

    def read(self, page: str) -> list[_Block]:
        for text, is_end_tag, tag, attributes in _tokens(page):
            if text and not self._open[-1].is_furniture:
                self._texts.append(_unescape_html(text))
                self._link_chars += (
                    len(self._texts[-1].strip()) if self._depth("a") else 0
                )
            if tag == "br":
                self._texts.append(" ")
            elif tag in _BLOCK_TAGS:
                self._end_block()
            if tag and tag not in _VOID_TAGS and tag not in ("html", "body"):
                if is_end_tag:
                    self._close(self._depth(tag), inline_only=tag not in _BLOCK_TAGS)
                else:
                    self._start(tag, attributes)
        self._end_block()
        self._close(1)
        return self._blocks

    def _depth(self, *tags: str) -> int:
        """Return the depth of the innermost open element in ``tags``, or 0 if there is none."""
        return max(
            [self._depths[tag][-1] for tag in tags if self._depths.get(tag)], default=0
        )

    def _start(self, tag: str, attributes: str) -> None:
        is_block = tag in _BLOCK_TAGS
        if is_block:
            self._close(self._depth("p"))
        elif tag == "a":
            self._close(self._depth("a"), inline_only=True)
        elif attributes.endswith("/"):
            return
        if tag in _IMPLIED_END_TAGS:
            tags_to_close, scope_tags = _IMPLIED_END_TAGS[tag]
            if self._depth(*tags_to_close) > self._depth(*scope_tags):
                self._close(self._depth(*tags_to_close))
        self._depths.setdefault(tag, []).append(len(self._open))
        self._open.append(self._element(tag, attributes, is_block))

    def _element(self, tag: str, attributes: str, is_block: bool) -> _Element:
        parent = self._open[-1]
        if parent.is_furniture and tag != "main":
            return _Element(tag, is_furniture=True)
        attrs = {
            name.lower(): value.strip("\"'")
            for name, value in _ATTRIBUTE.findall(attributes)
        }
        is_main = tag == "main" or attrs.get("role") == "main"
        if not is_main and _is_boilerplate(tag, attrs, in_article=parent.article > 0):
            return _Element(tag, is_furniture=True)
        article = parent.article
        if not article and (tag == "article" or attrs.get("itemprop") == "articleBody"):
            article = self._n_articles = self._n_articles + 1
        subtree = xxhash.xxh64(tag.encode()) if is_block else parent.subtree
        return _Element(tag, False, is_main or parent.in_main, article, subtree)

    def _close(self, depth: int, inline_only: bool = False) -> None:
        """Close the element at ``depth``, if any, and its open descendants.

        The end tag of a non-boilerplate inline element, such as a misnested ``</b>``, does not
        close block elements that were opened inside it.
        """
        keep_blocks_open = depth and inline_only and not self._open[depth].is_furniture
        while 0 < depth < len(self._open):
            element = self._open[-1]
            if element.tag in _BLOCK_TAGS:
                if keep_blocks_open:
                    return
                self._end_block()
                if not element.is_furniture:
                    self._open[-2].subtree.update(element.subtree.digest())
            self._depths[self._open.pop().tag].pop()

    def _end_block(self) -> None:
        if not self._texts:
            return
        if text := " ".join("".join(self._texts).split()):
            parent = next(
                element for element in reversed(self._open) if not element.is_furniture
            )
            parent.subtree.update(f"{text}\n".encode())
            self._blocks.append(
                _Block(text, self._link_chars, parent, self._depth("h1") > 0)
            )
        self._texts, self._link_chars = [], 0


def _tokens(page: str) -> Iterator[tuple[str, bool, str, str]]:
    """Yield (preceding text, is end tag, tag, attributes) for each markup token."""
    pos = 0
    while markup := _MARKUP.search(page, pos):
        slash, tag, attributes = markup.groups("")
        tag = tag.lower()
        yield page[pos : markup.start()], bool(slash), tag, attributes
        pos = markup.end()
        if not slash and tag in _RAW_TEXT_ENDS and not attributes.endswith("/"):
            pos = _RAW_TEXT_ENDS[tag].search(page, pos).start()
    yield page[pos:], False, "", ""


def _unescape_html(text: str) -> str:
    """Decode character references, truncating decimal ones to eight significant digits.

    Eight digits already exceed the Unicode range, and Python raises an error when parsing an
    integer with thousands of digits.
    """
    return (
        html.unescape(_LONG_CHAR_REFERENCE.sub(r"&#\1", text)) if "&" in text else text
    )


def _is_boilerplate(tag: str, attrs: dict[str, str], in_article: bool) -> bool:
    """Return whether an element's tag or attributes mark it as boilerplate.

    A header is boilerplate only outside an article, since an article's header holds its headline.
    """
    if tag in _BOILERPLATE_TAGS or (tag == "header" and not in_article):
        return True
    if not attrs:
        return False
    # Ignore heading ids, which are usually just slugs of the heading text.
    is_heading = tag in ("h1", "h2", "h3", "h4", "h5", "h6")
    names = (
        f"{attrs.get('class', '')} {'' if is_heading else attrs.get('id', '')}".split()
    )
    relevant_names = " ".join(
        name for name in names if not name.startswith(_DESCRIPTIVE_PREFIXES)
    )
    words = {word.lower() for word in _NAME_WORD.findall(relevant_names)}
    return (
        not words.isdisjoint(_BOILERPLATE_WORDS)
        or ("header" in words and not in_article)
        or attrs.get("role") in _BOILERPLATE_ROLES
        or "hidden" in attrs
        or bool(_INVISIBLE_STYLE.search(attrs.get("style", "")))
    )
