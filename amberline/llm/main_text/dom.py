"""Parse HTML pages into trees of block elements whose leaves are runs of inline text."""

import html
import re
from collections import Counter
from collections.abc import Iterable
from functools import reduce
from operator import or_

# Maps each cue (a hint at an element's purpose) to the tags and the class, id or role keywords that indicate it.
CUES = {
    "menu": (
        "nav menu",
        "nav navigation menu breadcrumb breadcrumbs crumbs pager pagination skip tabs toc",
    ),
    "header": ("header", "header head hdr hd masthead top logo brand branding tagline"),
    "footer": (
        "footer address",
        "footer foot ftr ft bottom contentinfo copyright colophon legal imprint",
    ),
    "sidebar": ("aside", "sidebar side aside rail widgets complementary secondary"),
    "widget": ("", "widget"),
    "related": (
        "",
        "related recommended popular trending more teaser teasers links share sharing social tags",
    ),
    "notice": (
        "dialog",
        "notice cookie cookies consent gdpr privacy alert dialog modal popup overlay disclaimer",
    ),
    "advert": (
        "",
        "ad ads adv advert adverts advertisement advertising adsbygoogle sponsor sponsored promo banner",
    ),
    "form": (
        "form fieldset label",
        "form search login signup subscribe subscription newsletter",
    ),
    "comment": (
        "",
        "comment comments cmt cmts reply replies respond responses discussion thread feedback",
    ),
    "byline": ("time", "byline author meta date"),
    "article": ("article", "article post entry story"),
    "main": ("main", "main primary"),
    "content": ("", "content body text prose"),
    "title": ("h1", ""),
    "heading": ("h2 h3 h4 h5 h6", "title headline heading"),
    "paragraph": ("p", ""),
    "item": ("li dt dd", ""),
    "cell": ("td th", ""),
    "inset": ("blockquote pre figure figcaption", ""),
    # Set with every keyword-derived cue. On a page that uses descriptive names, a missing name is itself a signal.
    "named": ("", ""),
}
CUE_BITS = {cue: 1 << i for i, cue in enumerate(CUES)}

_TAG_CUES = {
    tag: CUE_BITS[cue] for cue, (tags, _) in CUES.items() for tag in tags.split()
}
_WORD_CUES = {
    word: CUE_BITS[cue] | CUE_BITS["named"]
    for cue, (_, words) in CUES.items()
    for word in words.split()
}
# Neutral words that carry no cue but often form compounds with cue keywords, e.g. "sitefooter".
_WORD_CUES |= dict.fromkeys(
    "area bar block box left list page right section site slot sub unit user wrap".split(),
    0,
)
_MAX_COMPOUND_LENGTH = 2 * max(map(len, _WORD_CUES))
# Combined with a style word, e.g. "margin-bottom", these describe an element's appearance rather than its purpose.
_PRESENTATION_WORDS = frozenset("top bottom side primary secondary".split())
_STYLE_WORDS = frozenset(
    "align bg border color margin pad padding rounded space spacing text valign".split()
)
# In names containing these, e.g. "has-sidebar" or "search-and-replace", keywords don't describe the element itself.
_PHRASE_WORDS = frozenset("and has how no of to with without".split())

# Tags grouped by their role in HTML layout and parsing rules.
_INLINE_TAGS = frozenset(
    "a abbr acronym audio b bdi bdo big button canvas cite code data del dfn em embed font i img input ins kbd label "
    "link mark math meta nobr object picture q rp rt ruby s samp select small source span strike strong sub sup svg "
    "template time track tt u var video wbr".split()
)
_VOID_TAGS = frozenset(
    "area base col embed hr img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
_CONTROL_TAGS = frozenset(("button", "input", "select"))
_HEADING_TAGS = ("h1", "h2", "h3", "h4", "h5", "h6")
_IMPLICITLY_CLOSES = {
    "body": ("head",),
    "li": ("li",),
    "tr": ("td", "th", "tr"),
    "tbody": ("td", "th", "tr", "thead", "tbody"),
    **dict.fromkeys(("dt", "dd"), ("dt", "dd")),
    **dict.fromkeys(("td", "th"), ("td", "th")),
    **dict.fromkeys(_HEADING_TAGS, _HEADING_TAGS),
}

# Unterminated markup extends to the end of the page, as in a browser, which keeps matching linear-time.
_MARKUP_PATTERN = re.compile(
    r"""<(?:
        !(?=--).*?(?:--!?>|\Z)
      | (script|style|title|textarea|noscript|iframe|noembed|noframes)(?=[\s/>]).*?(?:</\1(?=[\s/>])[^>]*+>?|\Z)
      | (/?)([a-z][^\s/>]*+)((?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>=]++|=)*+)>?
      | [!?/][^>]*+>?
    )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?"""
)
_NAME_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

_LINK_FLAG = 1 << len(CUES)
_HIDDEN_FLAG = _LINK_FLAG << 1


class DomForest:
    """DOM trees for multiple pages, stored as parallel lists with one entry per node in document order.

    Each page has a root node, which is its own parent. A node's descendants directly follow it, up to the exclusive
    index in ``ends``. Leaves have a non-empty entry in ``texts``, with character references decoded and whitespace
    collapsed. Text in scripts, styles, form controls and hidden elements is dropped.
    """

    def __init__(self, pages: Iterable[str]):
        self.parents: list[int] = []
        self.ends: list[int] = []
        self.cues: list[int] = []
        self.texts: list[str] = []
        self.link_chars: list[int] = []
        self.controls: list[int] = []
        for page in pages:
            self._read(page)

    def _read(self, page: str) -> None:
        # Stack of open elements: (tag, index of its own or enclosing block, flags for the text directly inside it).
        self._open = [("", self._add(len(self.parents), 0), 0)]
        self._open_tags: Counter[str] = Counter()
        self._runs: list[tuple[str, int]] = []
        tokens = [
            *_MARKUP_PATTERN.split(page.removeprefix("\ufeff")),
            None,
            None,
            None,
            None,
        ]
        for text, _, closing_slash, tag, attributes in zip(*[iter(tokens)] * 5):
            if text and not self._open[-1][2] & _HIDDEN_FLAG:
                self._runs.append((_unescape_html(text), self._open[-1][2]))
            if not tag:
                continue
            tag = tag.lower()
            if tag == "br":
                self._runs.append((" ", 0))
            elif closing_slash:
                self._end_tag(tag)
            else:
                self._start_tag(tag, attributes)
        while self._open:
            self._close()

    def _start_tag(self, tag: str, attributes: str) -> None:
        element_flags = _TAG_CUES.get(tag, 0) | _HIDDEN_FLAG * (tag in _NON_TEXT_TAGS)
        if attributes:
            element_flags |= _attribute_flags(tag, attributes)
        _, block, flags = self._open[-1]
        if tag in _INLINE_TAGS or (
            flags & _HIDDEN_FLAG and self._open[-1][0] not in ("p", *_IMPLICITLY_CLOSES)
        ):
            self.controls[block] += tag in _CONTROL_TAGS
            flags |= element_flags | (_LINK_FLAG if tag == "a" else 0)
        else:
            self._end_text()
            self._close_implied(tag)
            _, parent, flags = self._open[-1]
            block = self._add(parent, element_flags | flags)
            flags = (flags | element_flags) & (_LINK_FLAG | _HIDDEN_FLAG)
        if tag not in _VOID_TAGS and not (
            attributes.endswith("/") and tag in _NON_TEXT_TAGS
        ):
            self._open.append((tag, block, flags))
            self._open_tags[tag] += 1

    def _close_implied(self, tag: str) -> None:
        """Close open elements that ``tag`` implicitly ends, such as a paragraph, list item or table cell."""
        if self._open_tags["p"]:
            self._end_tag("p")
        while (enclosing_tag := self._enclosing_block_tag()) in _IMPLICITLY_CLOSES.get(
            tag, ()
        ):
            self._end_tag(enclosing_tag)

    def _enclosing_block_tag(self) -> str:
        return next(
            (tag for tag, _, _ in reversed(self._open[-8:]) if tag not in _INLINE_TAGS),
            "",
        )

    def _end_tag(self, tag: str) -> None:
        if self._open_tags[tag]:
            while self._close() != tag:
                pass
        elif tag == "p":
            self._end_text()

    def _close(self) -> str:
        tag, block, _ = self._open[-1]
        if len(self._open) == 1 or self._open[-2][1] != block:
            self._end_text()
            self.ends[block] = len(self.ends)
        self._open.pop()
        self._open_tags[tag] -= 1
        return tag

    def _end_text(self) -> None:
        """Flush the text buffered since the last block boundary into a leaf, with the cues common to all its runs."""
        if not self._runs:
            return
        text = " ".join("".join([run for run, _ in self._runs]).split())
        if text:
            common_cues, link_chars = -1, 0
            for run, flags in self._runs:
                if not run.isspace():
                    common_cues &= flags
                    link_chars += len(run) if flags & _LINK_FLAG else 0
            self._add(self._open[-1][1], common_cues, text, min(link_chars, len(text)))
        self._runs = []

    def _add(self, parent: int, flags: int, text: str = "", link_chars: int = 0) -> int:
        self.parents.append(parent)
        self.ends.append(len(self.parents))
        self.cues.append(flags & (_LINK_FLAG - 1))
        self.texts.append(text)
        self.link_chars.append(link_chars)
        self.controls.append(0)
        return len(self.parents) - 1


def _unescape_html(text: str) -> str:
    try:
        return html.unescape(text)
    except ValueError:
        # Numeric references with thousands of digits exceed Python's int conversion limit; treat them as invalid.
        return html.unescape(re.sub("&#[0-9]{100,};?", "\ufffd", text))


def _attribute_flags(tag: str, attributes: str) -> int:
    flags = 0
    for name, value in _ATTRIBUTE_PATTERN.findall(attributes):
        name = name.lower()
        # Ignore heading ids: they are anchors generated from the heading text and can contain any word.
        if name in ("class", "role", "itemprop", "aria-label") or (
            name == "id" and tag not in _HEADING_TAGS
        ):
            for label in value.split():
                flags |= _label_cues(label)
        elif name == "hidden" or (
            name == "style" and _HIDDEN_STYLE_PATTERN.search(value)
        ):
            flags |= _HIDDEN_FLAG
    return flags


def _label_cues(label: str) -> int:
    words = {word.lower() for word in _NAME_WORD_PATTERN.findall(label)}
    if words & _PHRASE_WORDS:
        return 0
    return reduce(
        or_,
        map(_word_cues, words - _PRESENTATION_WORDS if words & _STYLE_WORDS else words),
        0,
    )


def _word_cues(word: str) -> int:
    if word not in _WORD_CUES and len(word) <= _MAX_COMPOUND_LENGTH:
        for split_idx in range(2, len(word) - 1):
            if word[:split_idx] in _WORD_CUES and word[split_idx:] in _WORD_CUES:
                return _WORD_CUES[word[:split_idx]] | _WORD_CUES[word[split_idx:]]
    return _WORD_CUES.get(word, 0)
