"""Articles of pages whose templates differ from those that the trees learn from."""

import pytest

from eventlens.llm import page_text
from eventlens.sources.tables import read_table

OPENING = "This is a long paragraph of the article that goes on for a while and says many things about the subject at hand."
TEXTS = [f"{OPENING} Number {i}, which adds some words of its own to the whole, and then ends." for i in range(6)]
SHORT = [f"Part {i} is here with a few words." for i in range(4)]
LONG = "".join(f"<p>{text}</p>" for text in TEXTS)
BODY = f"<h1>Title</h1>{LONG}"

#: Page and lines of its article.
PAGES = {
    "reader comments": (f"<html><body><article>{BODY}</article><div class='comments'><p>{OPENING}</p><div><p>Thanks!</p></div></div></body></html>",
                        ["Title", *TEXTS]),
    "comments without names": (f"<body><div><div>{BODY}</div><div><h3>3 replies</h3><div><b>Ann</b><p>Nice one!</p></div><div><b>Bob</b>"
                               "<p>I do not agree at all.</p></div><div><b>Cy</b><p>Thanks.</p></div></div></div></body>", ["Title", *TEXTS]),
    "articles as comments": (f"<body><div id=page><main id=main><article class='post type-post category-ads'><header class=entry-header><h1>Title</h1>"
                             f"</header><div class=entry-content>{LONG}</div></article><ol class=comment-list><li><article class=comment-body><p>{OPENING}"
                             "</p></article></li></ol></main></div><footer>Site</footer></body>", ["Title", *TEXTS]),
    "sidebar": (f"<html><body><div id=wrap><div class='post'>{BODY}</div><div class='sidebar'><h3>About</h3><p>{OPENING}</p></div></div></body></html>",
                ["Title", *TEXTS]),
    "sidebar longer than the article": (f"<body><div><div class=main-content><h1>Title</h1><p>{TEXTS[0]}</p></div><div class=sidebar>{LONG}{LONG}</div></div>",
                                        ["Title", TEXTS[0]]),
    "site header": (f"<html><body><header class='site-header'><p>The Daily Site</p><p>News for all</p></header><main>{BODY}</main></body></html>",
                    ["Title", *TEXTS]),
    "form label": (f"<html><body><div class=content>{BODY}<form><label>Your name</label><input></form></div></body></html>", ["Title", *TEXTS]),
    "share buttons": (f"<html><body><div class=content><h1>Title</h1><div class='share-buttons'>Share this</div>{LONG}</div></body></html>",
                      ["Title", *TEXTS]),
    "deep article": (f"<body><div><div><div><div class='cookie-notice'>We use cookies.</div><article>{BODY}</article><footer>Site</footer></div></div></div>",
                     ["Title", *TEXTS]),
    "list in the article": (f"<html><body><nav><a href=/>Home</a></nav><article>{BODY}<ul><li>First item</li><li>Second item</li></ul></article></body></html>",
                            ["Title", *TEXTS, "First item", "Second item"]),
    "article of list items": (f"<body><article><h1>Title</h1><ol>{''.join(f'<li>{text}' for text in SHORT)}</ol></article></body>", ["Title", *SHORT]),
    "paragraph that is a link": (f"<html><body><article><h1>Title</h1><p>{TEXTS[0]}</p><p><a href=/x>Read the report here</a></p><p>{TEXTS[1]}</p></article>",
                                 ["Title", TEXTS[0], "Read the report here", TEXTS[1]]),
    "neither html nor head": (f"<div class=menu><a href=/>Home</a></div><article>{BODY}</article>", ["Title", *TEXTS]),
    "no names at all": (f"<div><div><a href=/a>Home</a> <a href=/b>News</a> <a href=/c>Sport</a></div><div><div>{BODY}</div></div><div>Copyright Site</div></div>",
                        ["Title", *TEXTS]),
    "sections": (f"<body class='post has-sidebar'><main><section><h2>One</h2><p>{TEXTS[0]}</p></section><section><h2>Two</h2><p>{TEXTS[1]}</p></section></main>",
                 ["One", TEXTS[0], "Two", TEXTS[1]]),
    "table": (f"<body><div id=header><h2>Site</h2></div><div id=content>{BODY}<table><tr><td>Cell one<td>Cell two<tr><td>3<td>4</table></div></body>",
              ["Title", *TEXTS, "Cell one", "Cell two", "3", "4"]),
    "text outside of paragraphs": (f"<body><div class=entry>{OPENING}<p>{TEXTS[0]}</p><p>{TEXTS[1]}</p></div></body>", [OPENING, TEXTS[0], TEXTS[1]]),
}


@pytest.fixture(scope="module")
def model(spark, data_dir):
    return page_text.train(read_table(spark, f"{data_dir}/sf0.01", "pages"))


@pytest.mark.parametrize("name", PAGES)
def test_article_of_other_templates(model, name):
    source, lines = PAGES[name]
    assert page_text.extract([source], model)[0].split("\n") == lines


def test_pages_without_text(model):
    assert page_text.extract([None, "", "<p>", "<a", "</div>", "<nav>Menu</nav>"], model)[:3] == ["", "", ""]
    assert page_text.extract(["<nav>Menu</nav>", "<script>x"], model) == ["", ""]


def test_very_long_and_deep_pages(model):
    long = "word " * 400_000
    assert page_text.extract([f"<article><h1>Title</h1><p>{long}</p></article>"], model) == [f"Title\n{long.strip()}"]
    deep = page_text.extract(["<div>" * 3000 + BODY + "</div>" * 3000], model)[0]
    assert deep.split("\n") == ["Title", *TEXTS]
