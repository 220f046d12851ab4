"""Tokenise an HTML page into block-level tags and the text blocks between them.

Each token hashes a tag or text together with its ancestor path, so the same paragraph gets different tokens in the
article and in the sidebar. Missing end tags are inferred and unmatched end tags are ignored.
"""

import re
from collections import Counter
from collections.abc import Callable, Iterable
from dataclasses import dataclass, field
from html import unescape
from itertools import accumulate
from typing import NamedTuple

from xxhash import xxh64_intdigest

_MARKUP = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)
        |(script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</\1\s*>|\Z)
        |[!?][^>]*+>?
        |(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?)""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?""")
_INVISIBLE_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_LAYOUT_MODIFIER = re.compile(
    r"\b(?:(?:has|with|no|tag|category)[-_]\S*|[a-z]++-(?:open|closed|enabled|disabled)\b)"
)
# Python refuses to parse integers with thousands of digits. Truncating a character reference to eight is equivalent.
_OVERLONG_CHAR_REF = re.compile("&#0*([0-9]{8})[0-9]*")
_LETTERS = re.compile("[a-z]+")

# HTML parsing rules: elements that start a new block, have no end tag, or implicitly close the listed open siblings.
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCKS = _HEADINGS | frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form header hgroup html legend li main menu nav ol p pre section summary table tbody td tfoot th thead "
    "tr ul".split()
)
_VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_TERMS, _CELLS = {"dt", "dd"}, {"td", "th"}
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": _TERMS,
    "dd": _TERMS,
    "td": _CELLS,
    "th": _CELLS,
    "tr": _CELLS | {"tr"},
}

# Elements, ARIA roles and class name keywords that indicate boilerplate.
_BOILERPLATE_ELEMENTS = frozenset(
    "aside audio button dialog footer label menu nav object select svg template video".split()
)
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu navigation search".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie "
    "cookies copyright disqus footer gdpr masthead menu modal nav navbar navigation newsletter notice pager pagination "
    "popup promo related replies responses share sharing sidebar social sponsor sponsored subscribe toolbar topbar "
    "widget".split()
)

# Boilerplate keywords that can also appear in a page wrapper's name, and the keywords that identify such a wrapper.
_LAYOUT_PARTS = frozenset("banner footer menu nav navigation sidebar widget".split())
_WRAPPER_WORDS = frozenset("container content layout main page wrap wrapper".split())
# Other words allowed in a boilerplate id. An id containing any further word is assumed to name a topic.
_NEUTRAL_WORDS = _WRAPPER_WORDS | frozenset(
    "area articles bar block bottom box buttons div form header left links list panel post posts primary reader right "
    "secondary section site slot stories thread top unit user".split()
)
_TABLE_ROWS = frozenset("caption tbody tfoot th thead tr".split())
_PARAGRAPH_CHARS = 80

# Bit flags that classify an element's text. _DOUBTFUL marks ambiguous ones: boilerplate unless they wrap the article.
ARTICLE, MAIN, HEADLINE, HEADING = (1 << bit for bit in range(4))
_FURNITURE, _DOUBTFUL, _WRAPPER, _HEADER, _LINK, _CODE = (
    1 << bit for bit in range(4, 10)
)
_ELEMENT_FLAGS = {
    **dict.fromkeys(_BOILERPLATE_ELEMENTS, _FURNITURE),
    **dict.fromkeys(_HEADINGS, HEADING),
    "h1": HEADLINE | HEADING,
    "article": ARTICLE,
    "main": MAIN,
    "form": _DOUBTFUL | _WRAPPER,
    "header": _HEADER,
    "a": _LINK,
    "pre": _CODE,
    "code": _CODE,
}


@dataclass(eq=False, slots=True)
class Element:
    """A block-level element with its start tag ``token`` and own flags (``marks``). Spans ``blocks[first:end]``."""

    name: str
    label: str
    token: int
    marks: int
    parent: "Element | None"
    first: int
    end: int = 0
    children: list["Element"] = field(default_factory=list)


@dataclass(eq=False, slots=True)
class TextBlock:
    """The text at token index ``position``, with its length (``prose``, discounted if link-heavy) and markup flags."""

    position: int
    text: str
    prose: int
    marks: int
    element: Element
    is_furniture: bool = False


class _OpenElement(NamedTuple):
    name: str
    marks: int
    block: Element
    doubtful: Element | None


class Page:
    """The ``tokens``, text ``blocks`` and ``elements`` of an HTML page in document order. ``elements[0]`` is the root.

    Text that is clearly marked as boilerplate is dropped. Tags listed in ``trusted`` do not inherit boilerplate
    status from their ancestors.
    """

    @classmethod
    def of(cls, html: str | None) -> "Page":
        """Parse a page. Articles inside boilerplate are dropped as teasers or comments unless nothing else remains."""
        page = cls(html or "", trusted=("main",))
        return (
            page
            if page.blocks or page._has_article
            else cls(html or "", trusted=("main", "article"))
        )

    def __init__(self, html: str, trusted: tuple[str, ...]):
        self._trusted, self._has_article = trusted, False
        self.tokens: list[int] = []
        self.blocks: list[TextBlock] = []
        self.elements = [Element("", "", 0, 0, None, 0)]
        self._stack = [_OpenElement("", 0, self.elements[0], None)]
        self._open = Counter()
        # Maps text blocks and ambiguous elements to their nearest ambiguous ancestor.
        self._doubts: dict[TextBlock | Element, Element | None] = {}
        self._texts = []
        self._link_chars = 0
        self._marks = 0
        parts = _MARKUP.split(html)
        for text, slash, tag, attributes in zip(
            parts[::5], parts[2::5], parts[3::5], parts[4::5]
        ):
            if text:
                self._read(text)
            if slash:
                self._leave(tag.lower())
            elif tag:
                self._enter(tag.lower(), attributes)
        self._read(parts[-1])
        while len(self._stack) > 1:
            self._leave(self._stack[-1].name)
        self._end_block()
        self.elements[0].end = len(self.blocks)
        if self._doubts:
            self._settle_doubts()

    def _read(self, text: str) -> None:
        flags = self._stack[-1].marks
        if (
            flags & _FURNITURE
            or flags & _HEADER
            and not (flags & (ARTICLE | MAIN) and flags & HEADING)
        ):
            return
        if "&" in text:
            text = unescape(_OVERLONG_CHAR_REF.sub(r"&#\1", text))
        self._texts.append(text)
        self._marks |= flags
        if flags & _LINK:
            self._link_chars += len(" ".join(text.split()))

    def _end_block(self) -> None:
        if not self._texts:
            return
        if text := " ".join("".join(self._texts).split()):
            _, _, element, ambiguous = self._stack[-1]
            prose_chars = (
                len(text)
                if 2 * self._link_chars < len(text)
                else int(self._marks & (ARTICLE | MAIN) > 0)
            )
            self.blocks.append(
                TextBlock(len(self.tokens), text, prose_chars, self._marks, element)
            )
            self.tokens.append(_hash_token(element.token, f" {text}"))
            if ambiguous:
                self._doubts[self.blocks[-1]] = ambiguous
        self._texts, self._link_chars, self._marks = [], 0, 0

    def _enter(self, tag: str, attributes: str) -> None:
        if (
            tag in _VOID_ELEMENTS
            or attributes.endswith("/")
            and tag not in _BLOCKS
            and tag != "a"
        ):
            if tag in ("br", "hr"):
                self._end_block()
            return
        if tag in _BLOCKS:
            self._end_block()
            while (
                open_tag := self._stack[-1].block.name
            ) == "p" or open_tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._leave(open_tag)
        _, inherited, parent, ambiguous = self._stack[-1]
        label, flags = _classify_element(tag, attributes, in_code=inherited & _CODE > 0)
        # By HTML convention, an article nested after the outer article's text has started is a comment on it.
        follows_article_text = (
            self.blocks and self.blocks[-1].marks & (ARTICLE | HEADLINE) == ARTICLE
        )
        if tag == "article" and self._open[tag] and follows_article_text:
            flags |= _FURNITURE
        if tag in self._trusted:
            inherited, ambiguous = 0, None
        if tag not in _BLOCKS:
            self._stack.append(
                _OpenElement(
                    tag,
                    inherited | flags | _FURNITURE * (flags & _DOUBTFUL > 0),
                    parent,
                    ambiguous,
                )
            )
        else:
            element = Element(
                tag,
                label,
                _hash_token(parent.token, label),
                flags,
                parent,
                len(self.blocks),
            )
            parent.children.append(element)
            self.elements.append(element)
            self.tokens.append(element.token)
            if flags & _DOUBTFUL:
                self._doubts[element], ambiguous = ambiguous, element
            self._has_article |= (inherited | flags) & (
                ARTICLE | _FURNITURE
            ) == ARTICLE and not ambiguous
            self._stack.append(_OpenElement(tag, inherited | flags, element, ambiguous))
        self._open[tag] += 1

    def _leave(self, tag: str) -> None:
        depth = self._open[tag]
        while depth and self._open[tag] == depth:
            if (innermost := self._stack[-1]).name in _BLOCKS:
                self._end_block()
                self.tokens.append(~innermost.block.token)
                innermost.block.end = len(self.blocks)
            self._open[self._stack.pop().name] -= 1

    def _settle_doubts(self) -> None:
        """Mark text in ambiguous elements as boilerplate unless the element wraps the article.

        A wrapper has more prose than its surroundings, and contains an article or headline or is named like a wrapper.
        """

        def make_range_sum(values: Iterable[int]) -> Callable[[Element], int]:
            prefix_sums = [0, *accumulate(values)]
            return lambda element: prefix_sums[element.end] - prefix_sums[element.first]

        prose_in = make_range_sum(block.prose for block in self.blocks)
        landmarks_in = make_range_sum(
            block.marks & (ARTICLE | HEADLINE) for block in self.blocks
        )
        paragraphs_in = make_range_sum(
            block.element.name == "p" or block.prose >= _PARAGRAPH_CHARS
            for block in self.blocks
        )
        direct_prose, wrappers = Counter(), {None}
        for block in self.blocks:
            direct_prose[self._doubts.get(block)] += block.prose
        outer_prose = direct_prose[None]
        for element in self.elements:
            if element.marks & _DOUBTFUL and self._doubts[element] in wrappers:
                wrapper_like = (
                    element.marks & _WRAPPER
                    and paragraphs_in(element)
                    and not self._has_article
                )
                if (
                    prose_in(element) > outer_prose
                    if landmarks_in(element)
                    else wrapper_like and prose_in(element) > 4 * outer_prose
                ):
                    wrappers.add(element)
                    outer_prose += direct_prose[element]
        for block in self.blocks:
            if self._doubts.get(block) not in wrappers:
                block.is_furniture, block.prose = True, 0


def _hash_token(path_hash: int, label: str) -> int:
    return xxh64_intdigest(label.encode(), path_hash) >> 1


def _classify_element(tag: str, attributes: str, in_code: bool) -> tuple[str, int]:
    """Return a label that distinguishes the element from its siblings, and the element's flags."""
    flags = _ELEMENT_FLAGS.get(tag, 0)
    if not attributes or tag in ("html", "body", "main"):
        return tag, flags
    attrs = {
        key: "".join(value) for key, *value in _ATTRIBUTE.findall(attributes.lower())
    }
    is_hidden = "hidden" in attrs or attrs.get("aria-hidden") == "true"
    if (
        is_hidden
        or _INVISIBLE_STYLE.search(attrs.get("style", ""))
        or attrs.get("role") in _BOILERPLATE_ROLES
    ):
        flags |= _FURNITURE
    if attrs.get("role") == "article" or attrs.get("itemprop") == "articlebody":
        flags |= ARTICLE
    class_words, id_words = (
        _LETTERS.findall(_LAYOUT_MODIFIER.sub("", attrs.get(key, "")))
        for key in ("class", "id")
    )
    # Ignore classes and ids inside code (set by a syntax highlighter) and on table rows (they describe the table).
    if not (in_code or tag in _TABLE_ROWS):
        # Ids and section classes are often slugs generated from a heading.
        flags |= _infer_flags_from_names(
            tag, class_words, may_be_topic=tag == "section"
        )
        flags |= (
            0
            if tag in _HEADINGS
            else _infer_flags_from_names(tag, id_words, may_be_topic=True)
        )
    return ".".join([tag, *(class_words + id_words)[:1]]), flags | MAIN * (
        attrs.get("role") == "main"
    )


def _infer_flags_from_names(tag: str, words: list[str], may_be_topic: bool) -> int:
    boilerplate_words = _BOILERPLATE_WORDS.intersection(words)
    if may_be_topic and not _NEUTRAL_WORDS.issuperset(set(words) - boilerplate_words):
        return 0
    if boilerplate_words - _LAYOUT_PARTS:
        return _FURNITURE
    flags = (
        _DOUBTFUL | _WRAPPER * (not _WRAPPER_WORDS.isdisjoint(words))
        if boilerplate_words
        else 0
    )
    return flags | _HEADER * ("header" in words and tag != "td")
