"""Main text of web pages, chosen by the text that their tag paths carry.

Every text block has a path of tags from the root. Blocks of an article share few
paths that carry long, punctuated text, while menus and notices have paths with
short text. Text length and punctuation are averaged per path, smoothed along the
page and multiplied. All blocks above a threshold are content, wherever they are.
Short blocks beside them, between them and next to them are kept: headings, leads,
last sections. Elements named like a menu, notice or comment count for less, unless
they hold most of the page's sentences.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .columns import add_columns

# Share of the page's highest path score that makes a block a content block.
MIN_SCORE = 0.2
# What the path scores of elements with a name of something else are multiplied by.
ASIDE_SHARE = 0.01

_TAG = re.compile(
    r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)(>|\Z)|<[!?/][^>]*(?:>|\Z)|<(?=[a-zA-Z])[^>]*(?:>|\Z)",
    re.S,
)
_ATTRIBUTE = re.compile(r"""([^\s"'>/=]+)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s>]+))?""")

# Elements whose source is not markup.
_RAW = {"script", "style", "title", "textarea", "noscript", "iframe", "noembed", "noframes", "xmp"}
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
_INLINE = {
    "a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd",
    "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr", "img",
}
_HOLDERS = {"article", "main", "section", "div", "td", "body", "html", "center", "blockquote", "table", ""}
_HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
_MARKS = ".,;:!?"
# Elements that hold no article text, unless a page is wrapped in one by mistake.
_APART = {"nav", "footer", "aside", "template", "select", "button", "dialog", "menu", "svg", "object", "audio", "video", "canvas"}
# Starting any of the values closes an open element of the key.
_CLOSES = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"},
}
_FENCES = {"li": {"ul", "ol", "menu"}, "dt": {"dl"}, "dd": {"dl"}, "tr": {"table"}, "td": {"tr", "table"}, "th": {"tr", "table"}, "option": {"select"}}
# Words of a class, id or role that name something other than the article.
_ASIDE_WORDS = {
    "ad", "ads", "advert", "adverts", "advertisement", "advertising", "banner", "sponsor", "sponsored", "promo", "promotion", "promoted",
    "nav", "navbar", "navigation", "menu", "menubar", "breadcrumb", "breadcrumbs", "pagination", "pager", "toc", "tabs", "toolbar",
    "sidebar", "aside", "complementary", "related", "recommended", "widget", "footer", "contentinfo", "masthead", "topbar", "search",
    "comment", "comments", "commentlist", "disqus", "respond", "replies", "reply", "discussion", "reviews", "feedback",
    "cookie", "cookies", "consent", "gdpr", "notice", "notices", "notification", "alert", "popup", "modal", "overlay", "disclaimer",
    "newsletter", "subscribe", "subscription", "signup", "login", "share", "sharing", "social", "copyright", "legal", "skip", "hidden",
}
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Names that say what an element has, lacks or does, not what it is.
_STATE = re.compile(r"(?<![\w-])(?:no|without|with|has|overflow)-[\w-]+", re.I)
# How far an element's own tag and names set it apart.
_PLAIN, _LOWERED, _OUT = range(3)


@dataclass
class _Element:
    tag: str
    parent: "_Element | None"
    path: str
    mark: int
    # Characters in blocks with punctuation, and whether a main heading is inside.
    sentences: int = 0
    titled: bool = False
    # Outermost article, or else the nearest element that groups blocks.
    holder: "_Element" = field(init=False)

    def __post_init__(self):
        above = self.parent and self.parent.holder
        inside = above is not None and above.tag == "article"
        self.holder = self if not inside and self.tag in _HOLDERS else above

    def around(self):
        """This element and those around it, from the inside out."""
        element = self
        while element is not None:
            yield element
            element = element.parent

    def within(self, tags: set[str]) -> "_Element | None":
        """The nearest of the elements around with one of the tags."""
        return next((element for element in self.around() if element.tag in tags), None)


@dataclass
class _Block:
    element: _Element
    text: str
    # Whether most of the text is links.
    linked: bool


def _mark_of(tag: str, attributes: str, parent: _Element) -> int:
    if tag in _APART:
        return _OUT
    mark = _LOWERED if tag in ("form", "head", "header") and not parent.within({"article", "main"}) else _PLAIN
    # Headings are often named after their own words.
    if not attributes or tag in ("html", "body", "article", "main") or tag in _HEADINGS:
        return mark
    for name, value in _ATTRIBUTE.findall(attributes):
        name = name.lower()
        if name == "hidden" or name == "aria-hidden" and "true" in value:
            return _OUT
        if name == "style":
            if re.search(r"display\s*:\s*none|visibility\s*:\s*hidden", value, re.I):
                return _OUT
        elif name in ("class", "id", "role") and any(word.lower() in _ASIDE_WORDS for word in _WORD.findall(_STATE.sub("", value.strip("\"'")))):
            mark = _LOWERED
    return mark


def text_blocks_of(html: str) -> list[_Block]:
    """All text blocks of a page, without hidden words inside them."""
    root = here = _Element("", None, "", _PLAIN)
    elements = [root]
    blocks: list[_Block] = []
    pieces: list[str] = []
    owner, at, links = root, 0, 0

    def end_block():
        nonlocal pieces, links
        if pieces:
            text = " ".join(unescape("".join(pieces)).split())
            if text:
                blocks.append(_Block(owner, text, 2 * links > sum(map(len, pieces))))
            pieces, links = [], 0

    size = len(html)
    while at < size:
        found = _TAG.search(html, at)
        start = found.start() if found else size
        if start > at and not (here.tag in _INLINE and _is_unseen(here)):
            # A block belongs to the innermost element around all of its words.
            if not pieces or not "".join(pieces).strip():
                owner = here
            elif owner is not here and not html[at:start].isspace():
                around = {id(element) for element in here.around()}
                owner = next(element for element in owner.around() if id(element) in around)
            pieces.append(html[at:start])
            if "/a" in here.path and here.within({"a"}):
                links += start - at
        if not found:
            break
        at, name = found.end(), found[2]
        if not name:
            continue
        name = name.lower()
        if name not in _INLINE:
            end_block()
        if found[1]:
            element = here
            while element.parent and element.tag != name:
                element = element.parent
            if element.parent:
                here = element.parent
            continue
        if name in _RAW:
            closing = re.compile(rf"</{re.escape(name)}(?=[\s/>])[^>]*(?:>|\Z)", re.I).search(html, at)
            at = closing.end() if closing else size
            continue
        if name in _VOID:
            continue
        if name not in _INLINE:
            # A new block ends an open paragraph, with the inline elements in it.
            element = here
            while element.parent and (element.tag in _INLINE):
                element = element.parent
            if element.tag == "p":
                here = element.parent
            closes, fence = _CLOSES.get(name), _FENCES.get(name)
            if closes:
                element = here
                while element.parent and element.tag not in closes and element.tag not in fence:
                    element = element.parent
                if element.parent and element.tag in closes:
                    here = element.parent
        here = _Element(name, here, f"{here.path}/{name}", _mark_of(name, found[3], here))
        elements.append(here)
    end_block()
    _clear_wrappers(elements, blocks)
    return blocks


def _is_unseen(element: _Element) -> bool:
    """Whether an inline element or one of those around it in its block is hidden."""
    while element.tag in _INLINE:
        if element.mark == _OUT:
            return True
        element = element.parent
    return False


def _clear_wrappers(elements: list[_Element], blocks: list[_Block]) -> None:
    """Take the marks from elements that hold most of the page's sentences, or the main heading."""
    for block in blocks:
        if any(mark in block.text for mark in _MARKS):
            block.element.sentences += len(block.text)
        heading = block.element.within({"h1"})
        if heading and not block.linked:
            heading.titled = True
    for element in reversed(elements[1:]):
        element.parent.sentences += element.sentences
        element.parent.titled |= element.titled
    for element in elements:
        most = 2 * element.sentences > elements[0].sentences
        if most and (element.titled or element.tag not in _APART) or element.titled and element.tag == "header":
            element.mark = _PLAIN


def path_scores(blocks: list[_Block], marks_of: list[int]) -> np.ndarray:
    """Product of text length and punctuation per tag path and mark, for each block."""
    paths = [(block.element.path, mark) for block, mark in zip(blocks, marks_of)]
    place = {path: k for k, path in enumerate(dict.fromkeys(paths))}
    path = np.array([place[p] for p in paths])
    chars = np.array([len(block.text) for block in blocks], float)
    marks = np.array([sum(map(block.text.count, _MARKS)) for block in blocks], float)
    seen = np.bincount(path)
    scores = (np.bincount(path, chars) / seen * (1 + np.bincount(path, marks) / seen))[path]
    return scores * np.array([1, ASIDE_SHARE, 0])[marks_of]


def smoothed(scores: np.ndarray) -> np.ndarray:
    """Scores lowered where those of the neighbouring blocks are low, by a Gaussian whose ends repeat."""
    padded = np.pad(scores, 1, mode="edge")
    return np.minimum(scores, 0.25 * padded[:-2] + 0.5 * padded[1:-1] + 0.25 * padded[2:])


def _reach(blocks: list[_Block], edge: int, step: int) -> int:
    """The last block from ``edge`` on, in direction ``step``, that belongs to the article.

    Before the content these are headings up to the main one, and sentences; after
    it, sentences. Two blocks of links in a row are a menu and end the search, as
    does the edge of an ``article`` or ``main``, which only a missing heading may precede.
    """
    wall = blocks[edge].element.within({"article", "main"})
    reached, menu, k = edge, 0, edge + step
    while 0 <= k < len(blocks) and menu < 2:
        block = blocks[k]
        heading = block.element.within(_HEADINGS)
        inside = block.element.within({"article", "main"}) is wall
        menu = menu + 1 if block.linked else 0
        if heading and heading.tag == "h1":
            titled = not inside and blocks[reached].element.within(_HEADINGS)
            return k if step < 0 and not block.linked and not titled else reached
        if inside and not block.linked and (heading and step < 0 or any(mark in block.text for mark in _MARKS)):
            reached = k
        k += step
    return reached


def _article_blocks(blocks: list[_Block]) -> tuple[list[_Block], np.ndarray]:
    """Blocks that no mark sets apart, and those whose scores are high in spite of it, with scores."""
    if not blocks:
        return [], np.zeros(0)
    marks = [max(element.mark for element in block.element.around()) for block in blocks]
    scores = path_scores(blocks, marks)
    top = max((score for score, mark in zip(scores, marks) if mark == _PLAIN), default=np.inf)
    for block, mark, score in zip(blocks, marks, scores):
        if mark == _LOWERED and score >= MIN_SCORE * top:
            for element in block.element.around():
                element.mark = _PLAIN
    blocks = [block for block in blocks if all(element.mark == _PLAIN for element in block.element.around())]
    return blocks, path_scores(blocks, [_PLAIN] * len(blocks)) if blocks else scores


def main_text(html: str) -> str:
    """The article of a page as one line of text; empty if the page has none."""
    blocks, scores = _article_blocks(text_blocks_of(html))
    if not blocks:
        return ""
    scores = smoothed(scores)
    content = np.flatnonzero(scores >= MIN_SCORE * scores.max())
    holders = {id(blocks[k].element.holder) for k in content}
    kept = [k for k, block in enumerate(blocks) if any(id(element) in holders for element in block.element.around())]
    first, last = kept[0], kept[-1]
    titles = (block.element.within({"h1"}) for block in blocks[first : last + 1])
    first = first if any(titles) else _reach(blocks, first, -1)
    return " ".join(block.text for block in blocks[first : _reach(blocks, last, 1) + 1])


def extract_main_text(pages: DataFrame, html: str = "html", keep=None) -> DataFrame:
    """``pages`` with the main ``text`` of each page, empty for NULL or empty pages."""

    def extract(column: pa.Array):
        return (pa.array([main_text(page.as_py() or "") for page in column], pa.string()),)

    return add_columns(pages, html, extract, "text string", keep)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text and its length in characters for every page."""
    pages = read_table(spark, tables_dir, "pages")
    texts = extract_main_text(pages, keep=["page_id", "url"])
    return texts.withColumn("n_chars", F.char_length("text").cast("bigint"))
