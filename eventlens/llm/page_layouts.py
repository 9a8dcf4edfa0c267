"""New page layouts for known texts, from which the page extractor learns what templates have in common.

A layout places the lines of an article among menus, headers, comments,
sidebars and notices that carry no telling names, so that only text and
structure tell them apart.  Every text of the article starts with ``MARK``.
"""

from __future__ import annotations

import html
from random import Random

#: A private-use character that web pages do not hold.
MARK = "\ue000"
_NAMES = ("", "", "", ' class="content"', ' class="post"', ' id="main"', ' class="story-text"', ' class="col-8"', ' class="c12"')


def _tag(name: str, inner: str, attributes: str = "") -> str:
    return f"<{name}{attributes}>{inner}</{name}>"


def _article(lines: list[str], draw: Random) -> str:
    """The lines as headings, paragraphs, lists, quotes, tables and lines that are one link."""
    texts = [MARK + html.escape(line) for line in lines]
    paragraph = draw.choice(("p", "p", "p", "div"))
    parts = [_tag(draw.choice(("h1", "h1", "h2")), texts[0])]
    if draw.random() < 0.3:
        parts = [_tag("header", parts[0])]
    at = 1
    while at < len(texts):
        shape = draw.random()
        some = texts[at : at + draw.randint(2, 5)]
        short = [" ".join(text.split()[: draw.randint(1, 12)]) for text in some]
        if shape < 0.1:
            parts.append(_tag(draw.choice(("ul", "ol")), "".join(_tag("li", t) for t in draw.choice((some, short)))))
        elif shape < 0.14:
            parts.append(_tag("ul", "".join(_tag("li", _tag("a", t, ' href="/x"')) for t in short)) if draw.random() < 0.3
                         else _tag("table", "".join(_tag("tr", _tag("td", t) + _tag("td", t)) for t in short)))
        elif shape < 0.2:
            parts.append(_tag("blockquote", "".join(_tag("p", t) for t in some)))
        else:
            some = some[:1]
            text = some[0] if shape < 0.85 else short[0]
            parts.append(_tag("h2", short[0]) if shape > 0.95 else _tag(paragraph, _tag("a", text, ' href="/x"') if 0.2 < shape < 0.27 else text))
        at += len(some)
    if draw.random() < 0.25:  # sections of a few parts each
        step = draw.randint(2, 4)
        parts = [_tag("section", "".join(parts[k : k + step])) for k in range(0, len(parts), step)]
    return "".join(parts)


def _other(words: list[str], lines: list[str], draw: Random) -> tuple[bool, str]:
    """Something beside the article, and whether it stands before it."""
    def few(most: int) -> str:
        at = draw.randrange(len(words))
        return html.escape(" ".join(words[at : at + draw.randint(1, most)]))

    shape = draw.randrange(6)
    if shape == 0:  # menu
        links = [_tag("a", few(2), ' href="/x"') for _ in range(draw.randint(3, 12))]
        listed = _tag("ul", "".join(_tag("li", link) for link in links))
        return draw.random() < 0.7, _tag("div", draw.choice((listed, " | ".join(links))))
    if shape == 1:  # name of the site
        return True, _tag(draw.choice(("div", "header")), _tag(draw.choice(("h1", "div", "p")), few(4)) + _tag("p", few(8)))
    if shape == 2:  # reader comments
        notes = [_tag("div", _tag("div", _tag("b", few(2)) + " " + few(3)) + _tag("p", html.escape(draw.choice(lines))[:400] if draw.random() < 0.3
                                                                                 else few(30))) for _ in range(draw.randint(1, 8))]
        return False, _tag("div", _tag("h3", few(2)) + "".join(notes))
    if shape == 3:  # last line of the page
        return False, _tag("div", draw.choice(("&copy; ", "")) + few(10))
    if shape == 4:  # teasers
        teasers = [_tag("div", _tag("h4", _tag("a", few(8), ' href="/x"')) + _tag("p", few(12))) for _ in range(draw.randint(2, 6))]
        return draw.random() < 0.3, _tag("div", "".join(teasers))
    return draw.random() < 0.6, _tag("div", _tag("p", few(15)) + _tag("a", few(2), ' href="/x"'))  # notice


def lay_out(lines: list[str], rest: list[str], draw: Random) -> str:
    """A page with ``lines`` as its article and pieces of both lists around it."""
    words = " ".join([*rest, *lines]).split() or ["x"]
    if draw.random() < 0.3:  # a short article
        lines = lines[: draw.randint(2, 4)]
    page = _tag(draw.choice(("article", "main", "section", "div", "div", "div")), _article(lines, draw), draw.choice(_NAMES))
    around = [_other(words, rest or lines, draw) for _ in range(draw.randint(1, 6))]
    while around or draw.random() < 0.5:  # each layer adds some of them beside what is there
        take = draw.randint(0, len(around))
        before, after = ("".join(text for first, text in around[:take] if first == side) for side in (True, False))
        page, around = _tag("div", before + page + after, draw.choice(_NAMES[:3] + _NAMES[-2:])), around[take:]
    if draw.random() < 0.5:
        page = _tag("body", page)
    return page if draw.random() < 0.5 else f"<!DOCTYPE html><html><head><title>{html.escape(lines[0])}</title></head>{page}</html>"
