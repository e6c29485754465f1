"""Main-text extraction from HTML by tag-path ratios.

A page is cut into blocks of text. Blocks under the same root-to-leaf tag path
share a template role, so text length and punctuation are aggregated per path:
articles have paths with long, punctuated blocks; menus and teasers have not.
The figures are smoothed along the page, fused into one score per path, and
compared with a threshold, which is lower inside article and main elements. On
pages without these, the element that holds the text of the chosen paths is the
article. Short blocks among the chosen ones belong to the text too, but not
lists of links or teasers.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<!\[CDATA\[(?P<data>.*?)(?:\]\]>|\Z)|<[!?][^>]*>|</(?![a-zA-Z]|\Z)[^>]*(?:>|\Z)"
    r"|<(?P<close>/?)(?P<tag>[a-zA-Z][^\s/>]*)(?P<attributes>(?:[^>\"']++|\"[^\"]*+\"|'[^']*+'|[\"'])*+)>"
    r"|(?P<text>[^<]+|<(?![a-zA-Z/])|</\Z)", re.S)
ATTRIBUTE = re.compile(r"""([\w:-]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""")

#: Elements whose content is not markup, and is never text of the page.
RAW = set("script style title textarea iframe noembed noframes xmp".split())
VOID = set("area base br col embed hr img input link meta source track wbr".split())
INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small "
             "span strike strong sub sup time tt u var wbr br".split())
#: Elements that an opening tag ends when they are still open, and the elements that shield them.
ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr", "td", "th"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
    "option": ({"option"}, {"select"}),
}

#: Elements that never belong to an article.
ASIDE_TAGS = set("nav footer aside form button select dialog menu noscript template svg head object".split())
ASIDE_ROLES = set("navigation banner contentinfo complementary search dialog alert".split())
#: Words in a class or id that mark menus, notices, adverts, sidebars, forms and reader comments.
ASIDE_WORDS = set(
    "ad ads advert adverts advertisement advertisements sponsor sponsored promo promotion banner nav navbar navigation "
    "menu menus breadcrumb breadcrumbs footer sidebar sidebars aside widget widgets cookie cookies consent gdpr notice "
    "notices notification alert popup modal overlay newsletter subscribe subscription signup login share sharing social "
    "related recommended recommendations comment comments disqus respond reply replies pagination pager toolbar "
    "skip masthead topbar copyright legal".split())
ARTICLES = {"article", "main"}
#: Words that tell an article's own header from the site's.
OWN_HEADER = {"article", "blog", "content", "entry", "main", "post", "story", "title"}
PUNCTUATION = re.compile(r"[.,;:!?…。，！？、]")
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
#: Share of the fused score's mean that a path needs, and that it needs outside the article elements of a page that has them.
THRESHOLD, OUTSIDE = 0.5, 1.0


@dataclass
class Element:
    tag: str
    parent: Element | None
    aside: bool
    article: Element | None = None
    #: Whether its class or id says that it isn't part of an article.
    own_name: bool = False
    #: Whether it holds an article element or the page's heading.
    central: bool = False


@dataclass
class Block:
    path: str
    element: Element
    parts: list[str] = field(default_factory=list)
    linked: int = 0
    text: str = ""


def _names(attributes: str) -> tuple[set[str], set[str], bool]:
    """Words of class and id, roles, and whether the element is hidden."""
    values = {name.lower(): a or b or c for name, a, b, c in ATTRIBUTE.findall(attributes)}
    words = set(re.split(r"[^a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", f"{values.get('class', '')} {values.get('id', '')}").lower()))
    hidden = "hidden" in values or values.get("aria-hidden") == "true" or "display:none" in values.get("style", "").replace(" ", "")
    return words, set(values.get("role", "").lower().split()), hidden


def _opened(tag: str, attributes: str, parent: Element | None) -> Element:
    """A new element; aside if it or anything around it can't be part of an article."""
    article = parent.article if parent else None
    aside = (parent.aside if parent else False) or tag in ASIDE_TAGS or tag == "header" and article is None
    by_name = False
    if not aside and attributes and tag not in ("html", "body"):
        words, roles, hidden = _names(attributes)
        aside = hidden or bool(roles & ASIDE_ROLES)
        by_name = tag not in ARTICLES and bool(words & ASIDE_WORDS) or "header" in words and article is None and not words & OWN_HEADER
    element = Element(tag, parent, aside, article)
    element.own_name = by_name
    if not aside and (tag in ARTICLES or tag == "h1"):
        if tag in ARTICLES:
            element.article = article or element
        outer = parent
        while outer is not None and not outer.central:
            outer.central = True
            outer = outer.parent
    return element


def _without_named(page: list[Block]) -> list[Block]:
    """The blocks outside elements whose names mark them as menus, sidebars and the like.

    A name like ``with-sidebar`` can also stand on the element around
    everything. The name of one that holds an article or the heading, and most of
    the page's text, doesn't count.
    """
    names, held = [], defaultdict(int)
    for block in page:
        around, element = [], block.element
        while element is not None:
            if element.own_name:
                around.append(element)
                held[id(element)] += len(block.text) - block.linked
            element = element.parent
        names.append(around)
    total = sum(len(block.text) - block.linked for block in page)
    return [block for block, around in zip(page, names) if all(e.central and 2 * held[id(e)] > total for e in around)]


def blocks(html: str) -> list[Block]:
    """The page's blocks of text in order, without those that are aside from any article."""
    found: list[Block] = []
    top: Element | None = None
    block: Block | None = None
    at, size = 0, len(html)
    while at < size:
        token = TOKEN.match(html, at)
        if token is None:  # a tag that never ends
            at = size
            continue
        at = token.end()
        text = token["text"] or token["data"]
        if text:
            if top is not None and top.aside:
                continue
            if block is None:
                outer, names = top, []
                while outer is not None:
                    if outer.tag not in INLINE:
                        names.append(outer.tag)
                    outer = outer.parent
                home = top
                while home is not None and home.tag in INLINE:
                    home = home.parent
                block = Block("/".join(reversed(names)), home)
                found.append(block)
            block.parts.append(unescape(text))
            if top is not None and _within(top, "a"):
                block.linked += len(text.strip())
            continue
        tag = (token["tag"] or "").lower()
        if not tag:
            continue
        if tag == "br":
            if block is not None:
                block.parts.append(" ")
            continue
        if tag not in INLINE:
            block = None
        if token["close"]:
            match = top
            while match is not None and match.tag != tag:
                match = match.parent
            if match is not None:
                top = match.parent
            continue
        if tag in RAW:
            end = re.compile(rf"</{tag}[\s/>]", re.I).search(html, at)
            at = html.find(">", end.start()) + 1 or size if end else size
            continue
        if tag in VOID or token["attributes"].endswith("/") and tag not in INLINE and tag != "p":
            continue
        ended, shields = ENDS.get(tag, ({"p"} if tag not in INLINE else set(), {"td", "th", "li", "button", "object"}))
        outer = top
        while outer is not None and ended and outer.tag not in shields:
            if outer.tag in ended:
                top = outer.parent
                break
            outer = outer.parent
        top = _opened(tag, token["attributes"], top)
        if top.aside:
            block = None
    for block in found:
        block.text = " ".join("".join(block.parts).split())
    return _without_named([block for block in found if block.text])


def _within(element: Element | None, tag: str) -> bool:
    while element is not None and element.tag in INLINE:
        if element.tag == tag:
            return True
        element = element.parent
    return False


def path_scores(page: list[Block]) -> dict[str, float]:
    """Length ratio and punctuation ratio of every tag path, smoothed along the page and fused."""
    totals = defaultdict(lambda: [0, 0, 0])
    for block in page:
        total = totals[block.path]
        total[0] += max(0, len(block.text) - 2 * block.linked)
        total[1] += len(PUNCTUATION.findall(block.text)) if 2 * block.linked < len(block.text) else 0
        total[2] += 1
    series = [(totals[b.path][0] / totals[b.path][2], totals[b.path][1] / totals[b.path][2]) for b in page]
    fused = defaultdict(list)
    for i, block in enumerate(page):
        near = series[max(0, i - 1):i + 2]
        length, marks = (sum(values) / len(near) for values in zip(*near))
        own_length, own_marks = series[i]
        fused[block.path].append(math.sqrt((own_length + length) * (1 + own_marks + marks)))
    return {path: sum(values) / len(values) for path, values in fused.items()}


def _article(block: Block) -> Element | None:
    return block.element.article if block.element else None


def _with_short_blocks(page: list[Block], chosen: list[bool]) -> list[Block]:
    """The chosen blocks and the short ones among them in the same article elements, without lists of links or teasers."""
    articles = {id(_article(block)) for block, good in zip(page, chosen) if good and _article(block)}
    kept: list[Block] = []
    run: list[Block] = []
    for block, good in [*zip(page, chosen), (None, True)]:
        if not good:
            if id(_article(block)) in articles:
                run.append(block)
            continue
        linked = [2 * b.linked >= len(b.text) for b in run]
        listed = sum(linked) > 1 and 3 * sum(linked) >= len(run)
        ahead = len(run)  # headings right before a chosen block are its own
        while block and ahead and run[ahead - 1].element.tag in HEADINGS:
            ahead -= 1
        kept += [b for i, b in enumerate(run) if i >= ahead or not listed or b.element.tag == "h1" and not linked[i]]
        if block:
            kept.append(block)
        run = []
    return kept


def main_text(html: str | None) -> str:
    """The article of a page: one line per block, references decoded, white space in a block made one blank."""
    page = blocks(html or "")
    if not page:
        return ""
    scores = path_scores(page)
    mean = sum(scores[b.path] * len(b.text) for b in page) / sum(len(b.text) for b in page)
    needed = THRESHOLD * mean
    if any(_article(b) and scores[b.path] >= needed for b in page):
        good = [scores[b.path] >= (needed if _article(b) else OUTSIDE * mean) for b in page]
        inside = sum(len(b.text) for b, g in zip(page, good) if g and _article(b))
        # Text after an article that holds most of the page is not its continuation.
        closed = 2 * inside > sum(len(b.text) for b, g in zip(page, good) if g)
        chosen = [g and (not closed or _article(b) is not None) for b, g in zip(page, good)]
        return "\n".join(block.text for block in _with_short_blocks(page, chosen))
    held: dict[int, int] = defaultdict(int)
    elements: dict[int, Element] = {}
    total = 0
    for block in page:
        if scores[block.path] < needed:
            continue
        total += len(block.text)
        element = block.element
        while element is not None:
            held[id(element)] += len(block.text)
            elements[id(element)] = element
            element = element.parent
    depth = lambda e: 0 if e is None else 1 + depth_of[id(e.parent)] if e.parent is not None else 1
    depth_of: dict[int, int] = {}
    for block in page:
        chain, element = [], block.element
        while element is not None and id(element) not in depth_of:
            chain.append(element)
            element = element.parent
        for element in reversed(chain):
            depth_of[id(element)] = depth(element)
    whole = [e for e in elements.values() if held[id(e)] >= 0.8 * total and e.tag != "p"]
    chosen = max(whole, key=lambda e: depth_of[id(e)], default=None)
    kept: list[Block] = []
    title: list[Block] = []
    for block in page:
        element = block.element
        while element is not None and element is not chosen:
            element = element.parent
        if element is chosen and (scores[block.path] >= needed or 2 * block.linked < len(block.text)):
            kept.append(block)
        elif not kept:  # a heading right before the article is its title
            title = [*title, block] if block.element and block.element.tag in HEADINGS and not block.linked else []
    return "\n".join(block.text for block in [*title, *kept])


def extract(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` for every row of ``pages``.

    A null or empty page, or one without an article, has an empty text. Null
    ids and urls and repeated rows are kept as they are. Other columns are
    ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html.as_py()) for html in batch.column("html")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                ["page_id", "url", "text", "n_chars"])

    return pages.select("page_id", "url", "html").mapInArrow(run, "page_id long, url string, text string, n_chars long")
