"""Main text of web pages by scoring the element tree.

Paragraphs pass points for length and commas to their ancestors, discounted by
the share of link text. The best container is a part of the article; the whole
is the article or main element around it or, on pages without these, the widest
container that adds more text than boilerplate.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candela.sources.tables import read_table

TAG = re.compile(r"<!--.*?(?:-->|\Z)|<!\[CDATA\[(.*?)(?:\]\]>|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([A-Za-z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)(>|\Z)", re.S)
SPACE = re.compile(r"\s+")
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is code or form input, not text of the page.
RAW = frozenset("script style textarea title noscript template iframe svg select option button object".split())
#: Elements that never belong to the article.
APART = frozenset("nav footer aside form menu dialog head".split())
BLOCK = frozenset(
    "address article aside blockquote body caption center dd details div dl dt fieldset figcaption figure footer form h1 h2 h3 "
    "h4 h5 h6 header hr html li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
#: What an opening tag closes if it is still open, up to the elements named last.
CLOSES = {
    "li": ("li", "ul ol menu"), "dt": ("dt dd", "dl"), "dd": ("dt dd", "dl"), "tr": ("tr td th", "table"),
    "td": ("td th", "tr table"), "th": ("td th", "tr table"), "option": ("option", "select"),
}
#: Words in a class, id or role that mark what is not the article.
BOILERPLATE = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|comment-?list|cookies?|consent|disqus|footer|header|masthead|menu|modal|nav\w*|"
    r"newsletter|notices?|pager|pagination|popup|promo\w*|related|share|sharing|sidebar|social|sponsor\w*|subscribe|toolbar|widget)(?:$|[\s_-])",
    re.I,
)
MARKS = re.compile(r"(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
#: Short blocks with these words are no part of an article's text.
FINE_PRINT = re.compile(r"©|\bcopyright\b|\ball rights reserved\b|\bcookies\b", re.I)
COMMENTS = re.compile(r"comment|disqus|cookie|consent", re.I)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Elements that decide what the text inside them is.
AROUND = frozenset("article main section header".split())
#: An ancestor's share of a block's points at which passing them on ends.
LEAST_SHARE = 1e-6
SIBLING_SHARE = 0.2
Block = tuple["Node", str, int]


@dataclass(slots=True)
class Node:
    tag: str
    parent: Node | None
    parts: list = field(default_factory=list)  # text and nodes, in page order
    apart: bool = False
    score: float = 0.0
    block: Node | None = None  # the nearest block element, itself included
    within: frozenset = frozenset()  # which of AROUND it is or stands in
    suspect: bool = False  # apart only by its class, id or role, or a form: both may wrap a whole page
    size: int = 0  # characters of text inside
    headline: bool = False  # holds a first-level heading
    first: int = 0  # its text blocks are those from first up to end
    end: int = 0


def parse(html: str) -> Node:
    """The element tree; unclosed and stray tags are mended as browsers do in common cases."""
    root = node = Node("root", None)
    root.block = root
    nodes = [root]
    at = 0
    while m := TAG.search(html, at):
        if m.start() > at:
            node.parts.append(html[at : m.start()])
        at = m.end()
        tag = (m[3] or "").lower()
        if m[1]:
            node.parts.append(m[1])
        if not tag or not m[5]:
            continue  # a comment, a declaration or a tag that the page's end cuts off
        if m[2]:
            up = node
            while up and up.tag != tag:
                up = up.parent
            node = up.parent if up and up.parent else node
        elif tag in RAW:
            end = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(html, at)
            at = end.end() if end else len(html)
        else:
            node = _open(node, tag, m[4], nodes)
    node.parts.append(html[at:])
    _spare_wrappers(nodes)
    return root


def _spare_wrappers(nodes: list[Node]) -> None:
    """Take back the mark of elements that hold most of the page's text, or the headline of an article.

    A name like "right-sidebar" or "entry-header" then describes the layout and not the content.
    """
    for node in reversed(nodes):
        node.size += sum(len(part.strip()) for part in node.parts if isinstance(part, str))
        node.headline |= node.tag == "h1"
        if node.parent:
            node.parent.size += node.size
            node.parent.headline |= node.headline
    for node in nodes:
        if node.suspect and (2 * node.size > nodes[0].size or (node.headline and node.within & {"article", "main"})):
            node.apart = False


def _open(node: Node, tag: str, attributes: str, nodes: list[Node]) -> Node:
    """Add an element to the open one and return what is open then."""
    if tag in BLOCK:
        up = node.block
        if up.tag == "p" or (up.tag[0] == "h" and up.tag[1:].isdigit() and tag[0] == "h" and tag[1:].isdigit()):
            node = up.parent
    closed, limit = CLOSES.get(tag, ("", ""))
    up = node
    while closed and up.parent and up.tag not in limit.split():
        if up.tag in closed.split():
            node = up.parent
        up = up.parent
    marks = " ".join(a or b or c for a, b, c in MARKS.findall(attributes)) if "=" in attributes else ""
    child = Node(tag, node)
    child.block = child if tag in BLOCK else node.block
    child.within = node.within | {tag} if tag in AROUND else node.within
    marked = tag not in ("html", "body", "article", "main") and bool(BOILERPLATE.search(marks))
    child.apart = tag in APART or marked
    child.suspect = child.apart and (tag == "form" or tag not in APART) and not COMMENTS.search(marks)
    node.parts.append(child)
    nodes.append(child)
    return node if tag in VOID else child


def _upwards(node: Node | None) -> Iterator[Node]:
    """An element and all around it."""
    while node:
        yield node
        node = node.parent


def _blocks(top: Node) -> list[Block]:
    """Text blocks below an element, apart ones left out: the block's element, its text and the length of its link text."""
    found: list[Block] = []
    texts: list[str] = []
    linked = 0

    def flush(owner: Node) -> None:
        nonlocal linked
        text = SPACE.sub(" ", unescape("".join(texts))).strip()
        if text:
            found.append((owner, text, linked))
        texts.clear()
        linked = 0

    stack = [(top, iter(top.parts), top, False)]
    while stack:
        node, parts, owner, in_link = stack[-1]
        part = next(parts, None)
        if part is None:
            stack.pop()
            if node.tag in BLOCK or node is top:
                flush(node)
            node.end = len(found)
        elif isinstance(part, str):
            texts.append(part)
            linked += len(part) if in_link else 0
        elif part.tag == "br":
            texts.append(" ")
        elif not part.apart:
            if part.tag in BLOCK:
                flush(owner)
            part.first = len(found)
            stack.append((part, iter(part.parts), part if part.tag in BLOCK else owner, in_link or part.tag == "a"))
    return found


def _in_page_header(owner: Node) -> bool:
    """Whether a block stands in a header that belongs to the page, not to a part of the article."""
    return owner.within == {"header"}


def _whole_article(best: Node, blocks: list[Block]) -> Node:
    """The widest container around the best one that still holds one article.

    That is the outermost article element, if there is one. From there the way
    leads up, at most to the main element, while at least half of the blocks
    that a step adds are text and not link lists, page headers or fine print.
    """
    marked = [n for n in _upwards(best) if n.tag in ("article", "main")]
    top = next((n for n in reversed(marked) if n.tag == "article"), marked[-1] if marked else best)
    if marked and top is marked[-1]:
        return top
    poor = [0]  # how many of the blocks so far are boilerplate
    for at, (owner, text, linked) in enumerate(blocks):
        boilerplate = (
            (linked >= 0.5 * len(text) and owner.tag not in HEADINGS)
            or (len(text) < 200 and FINE_PRINT.search(text) is not None)
            or (_in_page_header(owner) and not best.first <= at < best.end)
        )
        poor.append(poor[-1] + boilerplate)
    while top.parent and not (marked and top is marked[-1]):
        up = top.parent
        added = (up.end - up.first) - (top.end - top.first)
        if 2 * (poor[up.end] - poor[up.first] - poor[top.end] + poor[top.first]) > added:
            break
        top = up
    return top


def extract_main_text(html: str | None) -> str:
    """The article of one page, its blocks joined by empty lines; empty if the page has no text.

    A block's points are one, one per comma and one per hundred characters (up
    to three), times the share of text outside links. Its parent gets them in
    full, its grandparent half and further ancestors a falling part. All blocks of
    the article around the best container are kept. Page headers are left out
    unless they stand inside the article, link lists unless an article element
    holds them.
    """
    root = parse(html or "")
    blocks = _blocks(root)
    scored: list[Node] = []
    for owner, text, linked in blocks:
        points = (1 + text.count(",") + min(len(text) / 100, 3)) * max(0.0, 1 - linked / len(text))
        up, share = owner.parent or owner, 1.0
        while up and share > LEAST_SHARE:
            if not up.score:
                scored.append(up)
            up.score += points * share
            up, share = up.parent, share / (2 if share == 1 else 3)
    if not scored:
        return ""
    best = max(scored, key=lambda n: n.score)
    top = _whole_article(best, blocks)
    kept = [top]
    for part in top.parent.parts if top.parent and top.tag not in ("body", "html") else ():
        if isinstance(part, Node) and part is not top and part.tag == top.tag and part.score >= SIBLING_SHARE * top.score and not part.apart:
            kept.append(part)

    def belongs(at: int, owner: Node, text: str, linked: int) -> bool:
        if _in_page_header(owner) and not best.first <= at < best.end:
            return False
        return linked < 0.8 * len(text) or owner.tag == "p" or owner.tag in HEADINGS or "article" in owner.within

    inside = sorted({at for node in kept for at in range(node.first, node.end)})
    return "\n\n".join(blocks[at][1] for at in inside if belongs(at, *blocks[at]))


def main_text_column(html: Column) -> Column:
    """The main text of an html column."""

    @F.pandas_udf("string")
    def extract(pages: pd.Series) -> pd.Series:
        return pd.Series([extract_main_text(p) for p in pages], dtype=object)

    return extract(html)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``page_id, url, text, n_chars`` for every page; repeated rows are extracted each, null html gives an empty text."""
    pages = read_table(spark, tables_dir, "pages")
    return pages.select("page_id", "url", main_text_column(F.col("html")).alias("text")).withColumn(
        "n_chars", F.length("text").cast("long")
    )
