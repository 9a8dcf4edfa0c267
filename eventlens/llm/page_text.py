"""Main text of web pages, chosen by boosted trees over the nodes of each page.

Every block is described by how much text, how many links and how many elements
its subtree has, by words in its tag and attributes, by its siblings, and by its
place relative to the block with the most running text; how deep that block lies
in the page does not matter.  The trees give each block a chance that main text
lies in it.  The choice is made for the whole page at once: a block without main
text has none below it either, and of all choices that keep to this the
likeliest is taken.  Inline elements go with their block.

Elements whose own tag or attributes name them as a menu, footer, sidebar,
notice, advert, form or reader comments are never chosen, and count for nothing
in the description of the others.

The trees learn from up to ``SAMPLE_PAGES`` pages that mark their article with
``article`` or ``main``.  The texts of each are also laid out anew in other
templates (``page_layouts``), so that the trees do not depend on the templates of
the sample.  Without such pages every block that is not ruled out is taken.

Null, empty and text-free pages give an empty text.  Repeated rows are
extracted each.
"""

from __future__ import annotations

import html
import math
import re
import zlib
from functools import lru_cache
from random import Random
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .boosting import BoostedTrees, fit_trees
from .page_layouts import MARK, lay_out
from .staging import documents, map_batches

SAMPLE_PAGES = 1000
#: New layouts made from each page of the sample.
LAYOUTS = 2

#: Words in names (classes, ids, roles) that announce main text.
CONTENT_WORDS = {"article", "main", "content", "post", "entry", "story", "body", "text"}
#: Words in names that rule an element out.
OTHER_WORDS = {"nav", "navbar", "navigation", "menu", "breadcrumb", "breadcrumbs", "footer", "contentinfo", "aside", "sidebar",
               "complementary", "ad", "ads", "advert", "adverts", "advertisement", "promo", "sponsor", "sponsored", "cookie", "cookies",
               "consent", "notice", "form", "search", "comment", "comments", "commentlist", "disqus", "reply", "replies", "respond",
               "share", "sharing", "social", "related", "popup", "modal", "dialog", "newsletter", "subscribe"}
#: Words that turn a name into a remark about the element: ``with-sidebar``, ``tag-cookies``.
REMARKS = {"has", "with", "no", "without", "category", "tag"}
HEADER_WORDS = {"header", "masthead", "banner"}
#: Elements whose text is never shown as part of an article.
NEVER = {"head", "title", "nav", "footer", "aside", "form", "button", "select", "textarea", "noscript", "template", "iframe", "svg",
         "object", "canvas", "dialog"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "label", "mark",
          "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
#: An open element that a new one of the same group closes.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
          "option": {"option"}}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}

_TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<(?P<raw>script|style)\b.*?(?:</(?P=raw)\s*>|\Z)|<[!?][^>]*>"""
                    r"""|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<rest>(?:"[^"]*"|'[^']*'|[^>"'])*)>|(?P<text>[^<]+|<)""", re.S | re.I)
_ATTRIBUTES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


class Kind(NamedTuple):
    """What an element's tag and attributes say about it."""

    other: bool = False
    content: bool = False
    header: bool = False


@lru_cache(100_000)
def kind(tag: str, attributes: str) -> Kind:
    names = [{w.lower() for w in _WORD.findall(name)} for value in _ATTRIBUTES.findall(attributes) for name in value.strip("\"'").split()]
    names = [name for name in names if not name & REMARKS]
    other = tag in NEVER or tag not in ("html", "body", "main") and any(name & OTHER_WORDS for name in names)
    header = tag == "header" or any(name & HEADER_WORDS and not name & CONTENT_WORDS for name in names)
    return Kind(other, tag in ("article", "main") or any(name & CONTENT_WORDS for name in names), header)


class Node:
    __slots__ = ("tag", "kind", "parent", "block", "marked", "named", "linked", "ruled_out")

    def __init__(self, tag: str, kind: Kind, parent: int, block: int, above: Node | None):
        self.tag, self.kind, self.parent, self.block = tag, kind, parent, block
        #: Whether the element is, or lies in, an article, something named like one, a link, or something named as no main text.
        self.marked = tag in ("article", "main") or above is not None and above.marked
        self.named = kind.content and tag != "body" or above is not None and above.named
        self.linked = tag == "a" or above is not None and above.linked
        self.ruled_out = kind.other or above is not None and above.ruled_out


class Text(NamedTuple):
    at: int
    text: str
    linked: bool


class Page(NamedTuple):
    nodes: list[Node]
    #: Each stretch of text with its element, in page order; a line break is a space.
    texts: list[Text]


def parse(source: str | None) -> Page:
    """Elements and texts of a page; end tags may be missing, and node 0 holds everything."""
    nodes, texts, opened = [Node("", Kind(), -1, 0, None)], [], [0]
    for token in _TOKEN.finditer(source or ""):
        text, tag = token["text"], (token["tag"] or "").lower()
        if text or tag == "br":
            texts.append(Text(opened[-1], html.unescape(text) if text else " ", nodes[opened[-1]].linked))
        elif token["end"]:
            at = next((k for k in range(len(opened) - 1, 0, -1) if nodes[opened[k]].tag == tag), 0)
            if at:
                del opened[at:]
        elif tag and tag not in VOID:
            if tag not in INLINE:  # a new block ends an open paragraph
                at = next((k for k in range(len(opened) - 1, 0, -1) if nodes[opened[k]].tag not in INLINE), 0)
                if at and (nodes[opened[at]].tag == "p" or nodes[opened[at]].tag in CLOSES.get(tag, ())):
                    del opened[at:]
            above = nodes[opened[-1]]
            block = above.block if tag in INLINE else len(nodes)
            nodes.append(Node(tag, kind(tag, token["rest"]), opened[-1], block, above))
            opened.append(len(nodes) - 1)
    marks_article = any(node.marked for node in nodes)
    for node in nodes[1:]:  # the header of the site, not that of the article
        above = nodes[node.parent]
        node.ruled_out |= above.ruled_out or marks_article and node.kind.header and not node.marked
    return _with_loose_text(Page(nodes, texts))


def _with_loose_text(page: Page) -> Page:
    """Give text that stands between the blocks of an element a block of its own."""
    nodes, texts = page
    parents = {nodes[node.parent].block for node in nodes[1:] if node.tag not in INLINE}
    out, last = [], None
    for at, text, linked in texts:
        block = nodes[at].block
        if not nodes[at].ruled_out:
            loose = block in parents and (block == last or text.strip())
            if loose and block != last:
                nodes.append(Node("", Kind(), block, len(nodes), nodes[block]))
            if loose:
                at = len(nodes) - 1
            last = block if loose else last if not text.strip() else None
        out.append(Text(at, text, linked))
    return Page(nodes, out)


def describe(page: Page) -> tuple[list[int], list[list[float]]]:
    """The blocks that are not ruled out, and a feature row for each."""
    nodes = page.nodes
    size = len(nodes)
    own, chars, linked, running, elements = [0] * size, [0] * size, [0] * size, [0] * size, [0] * size
    for at, text, link in page.texts:
        if not nodes[at].ruled_out:
            length, block = len(text.strip()), nodes[at].block
            own[block] += length
            linked[block] += length * link
    places, siblings = [0] * size, {}
    numbers = [k for k, node in enumerate(nodes) if node.block == k and not node.ruled_out]
    for number in numbers:
        same = siblings.setdefault((nodes[number].parent, nodes[number].tag), [0])
        places[number] = same[0]
        same[0] += 1
    above = [nodes[max(node.parent, 0)].block for node in nodes]
    for number in reversed(numbers):
        chars[number] += own[number]
        if number:
            parent = above[number]
            running[parent] += max(0, own[number] - linked[number])
            chars[parent] += chars[number]
            linked[parent] += linked[number]
            elements[parent] += elements[number] + 1
    core = max(numbers, key=running.__getitem__)
    up, down = [0] * size, [0] * size
    on_path, step, at = {}, 0, core
    while at not in on_path:
        on_path[at] = step
        step, at = step + 1, above[at]
    rows = []
    for number in numbers:
        node, parent = nodes[number], above[number]
        if number in on_path:
            up[number] = on_path[number]
        else:
            up[number], down[number] = up[parent], down[parent] + 1
        rows.append([
            math.log1p(chars[number]), linked[number] / (chars[number] + 1), chars[number] / (elements[number] + 1),
            math.log1p(elements[number]), places[number], siblings[node.parent, node.tag][0], chars[number] / (chars[parent] + 1),
            linked[parent] / (chars[parent] + 1), running[parent] / (running[core] + 1), up[number], down[number], number in on_path,
            number > core, node.kind.content, node.named, node.marked, node.kind.header, node.tag == "p", node.tag == "li", node.tag in HEADINGS,
            node.tag == ""])
    return numbers, rows


def holding(page: Page, main: list[bool]) -> np.ndarray:
    """Which nodes hold main text, given for each text whether it is."""
    holds = np.zeros(len(page.nodes))
    for (at, text, _), is_main in zip(page.texts, main):
        if is_main and text.strip():
            while at >= 0 and not holds[at]:
                holds[at] = 1
                at = page.nodes[at].parent
    return holds


def choose(nodes: list[Node], margins: np.ndarray) -> list[bool]:
    """The likeliest choice of elements in which no chosen one lies in one that is not."""
    gain = margins.tolist()
    for number in range(len(nodes) - 1, 0, -1):
        if gain[number] > 0:
            gain[nodes[number].parent] += gain[number]
    chosen = [gain[0] > 0]
    for number, node in enumerate(nodes[1:], 1):
        chosen.append(chosen[node.parent] and gain[number] > 0)
    return chosen


def blocks(page: Page, chosen: list[bool]) -> str:
    """The text of chosen elements: one line for each block."""
    lines: list[str] = []
    held, block = [], None
    for at, text, _ in [*page.texts, Text(0, "", False)]:
        own = page.nodes[at].block if text else None
        if own != block:
            line = " ".join("".join(held).split())
            if line:
                lines.append(line)
            held, block = [], own
        if chosen[at]:
            held.append(text)
    return "\n".join(lines)


def examples(source: str | None) -> list[tuple[list[list[float]], list[float]]]:
    """Feature rows and labels of a page that marks its article, and of new layouts of its texts."""
    page = parse(source)
    main = [page.nodes[t.at].marked and not page.nodes[t.at].ruled_out for t in page.texts]
    lines = blocks(page, [node.marked and not node.ruled_out for node in page.nodes]).split("\n")
    if lines == [""]:
        return []
    rest = [" ".join(t.text.split()) for t, is_main in zip(page.texts, main) if not is_main and t.text.strip()]
    numbers, rows = describe(page)
    found = [(rows, holding(page, main)[numbers].tolist())]
    draw = Random(zlib.crc32((source or "").encode()))
    for _ in range(LAYOUTS):
        page = parse(lay_out(lines, rest, draw))
        main = [MARK in t.text for t in page.texts]
        page = Page(page.nodes, [t._replace(text=t.text.replace(MARK, "")) for t in page.texts])
        numbers, rows = describe(page)
        found.append((rows, holding(page, main)[numbers].tolist()))
    return found


def train(pages: DataFrame) -> BoostedTrees:
    """Fit the trees to pages (``page_id, html``) that mark their article."""
    def learn(rows: pa.RecordBatch) -> pa.RecordBatch:
        found = [example for source in rows.column(0).to_pylist() for example in examples(source)]
        values = [[float(v) for v in row] for features, _ in found for row in features]
        labels = [label for _, own in found for label in own]
        return pa.RecordBatch.from_arrays([pa.array(values, pa.list_(pa.float64())), pa.array(labels, pa.float64())], ["features", "label"])

    marks = F.col("html").rlike(r"(?i)<(article|main)[\s/>]")
    chosen = pages.where(F.col("page_id").isNotNull() & marks).select("page_id").orderBy(F.xxhash64("page_id")).limit(SAMPLE_PAGES)
    sample = pages.join(F.broadcast(chosen), "page_id", "left_semi").select("html")
    table = map_batches(sample, learn, "features array<double>, label double").toArrow()
    if not table.num_rows:
        return BoostedTrees()
    width = len(describe(parse(""))[1][0])
    return fit_trees(table.column("features").combine_chunks().flatten().to_numpy().reshape(-1, width), table.column("label").to_numpy())


def extract(sources: list[str | None], model: BoostedTrees) -> list[str]:
    """Main text of each page."""
    pages = [parse(source) for source in sources]
    described = [describe(page) for page in pages]
    rows = [row for _, own in described for row in own]
    scores = model.margin(np.array(rows, float)) if model.trees else np.ones(len(rows))
    out, at = [], 0
    for page, (numbers, own) in zip(pages, described):
        margins = np.full(len(page.nodes), -np.inf)
        margins[numbers] = scores[at : at + len(own)]
        at += len(own)
        inline = [k for k, node in enumerate(page.nodes) if node.block != k and not node.ruled_out]
        margins[inline] = 1e-9  # as its block
        out.append(blocks(page, choose(page.nodes, margins)))
    return out


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """Main text of every page."""
    pages = documents(spark, tables, "pages").select("page_id", "url", "html")
    model = train(pages)

    def run(rows: pa.RecordBatch) -> pa.RecordBatch:
        texts = extract(rows.column("html").to_pylist(), model)
        return pa.RecordBatch.from_arrays([rows.column("page_id"), rows.column("url"), pa.array(texts, pa.string()),
                                           pa.array(map(len, texts), pa.int64())], ["page_id", "url", "text", "n_chars"])
    return map_batches(pages, run, "page_id long, url string, text string, n_chars long")
