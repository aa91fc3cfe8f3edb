from __future__ import annotations

import time

import numpy as np

from keyflow.llm import html_text
from keyflow.llm.page_samples import practice_page
from keyflow.llm.page_tree import features, parse

# An invented page.
PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t="</p>";</script></head><body>
<nav><ul><li><a href="/a">Home</a></li><li><a href="/b">News</a></li><li><a href="/c">About us</a></li></ul></nav>
<div class="ad">Buy our fine ovens today.</div>
<article><h1>Salt &amp; rivers</h1><p><b>The   river&nbsp;rises
in the hills.<br><p>It brings salt to the sea, year after year, and the sea keeps it.</p>
<div class="ad">Ovens, again, for less.</div><p>Nothing else is known about it, but people go on asking.</p></article>
<section id="comments"><h3>Replies</h3><div class="comment"><p>I have been there, it was a fine place to sit.</p></div></section>
<footer>&copy; River Post</footer></body></html>"""


def test_article_text(spark):
    pages = spark.createDataFrame([(1, "u", PAGE), (2, None, None), (3, "v", ""), (4, "w", "<p>"), (5, "x", "<div" * 2000), (1, "u", PAGE)],
                                  "page_id long, url string, html string")
    rows = html_text.extract_text(pages).collect()
    assert len(rows) == 6
    texts = {r["page_id"]: r["text"] for r in rows}
    assert texts[1].split("\n") == ["Salt & rivers", "The river rises in the hills.",
                                    "It brings salt to the sea, year after year, and the sea keeps it.",
                                    "Nothing else is known about it, but people go on asking."]
    assert texts[2] == texts[3] == texts[4] == ""
    assert all(r["n_chars"] == len(r["text"]) for r in rows)


def test_hidden_elements_hide_no_more_than_themselves():
    shown = lambda page: " ".join("".join(text for n in parse(page) for _, text in n.parts).split())
    for hidden in ('<datalist id=d><option value=a>x<option value="b">y</datalist>', '<svg viewBox="0 0 1 1"/>', "<svg><svg></svg>x</svg>", "<svg><style/></svg>",
                   "<select><option>x<option>y</select>", "<script><!-- x</script>", "<SCRIPT>x</Script >", "<object data=/x/>x</object>",
                   "<div><button></div>", "<div><option>x</div>", "<iframe src='/x'>"):
        assert shown(f"İİİ{hidden}<p>river</p><button>x</button>") == "İİİriver", hidden
    assert shown("<p>river</p><script>x<p>y</p>") == "river"


def test_articles_outside_any_block():
    # Invented texts.
    lines = [f"The river number {k} rises in the hills, and it brings salt to the sea. Nobody knows why it does so, but people go on asking." for k in range(6)]
    article, nav = "<br>".join(lines), '<nav><ul><li><a href="/a">Home</a></li><li><a href="/b">News</a></li></ul></nav>'
    pages = [f"<body>{nav}{article}<div class=footer>River Post</div></body>", f"<body>{nav}<x-article>{article}</x-article></body>",
             f"<body><span>{article}</span><div class=footer>River Post</div>&copy; River Post</body>", article, "A short note"]
    assert html_text.main_texts(pages, html_text.train()) == [" ".join(lines)] * 4 + ["A short note"]


def test_held_out_pages():
    model, wrong, total = html_text.train(), 0, 0
    for seed in range(50_000, 50_150):
        nodes, label = html_text.labelled_nodes(practice_page(seed))
        kept = html_text.decode(nodes, model.log_odds(features([nodes])))
        wrong += int((kept[1:] != (label[1:] > 0)).sum())
        total += len(nodes)
    assert wrong < 0.01 * total


def test_nothing_is_kept_inside_a_rejected_element():
    nodes = parse("<div><div><p>a</p></div><p>b</p></div>")
    assert [n.tag for n in nodes] == ["html", "div", "div", "p", "p"]
    assert html_text.decode(nodes, np.array([0, 2, -5, 3, 1.0])).tolist() == [True, True, False, False, True]
    assert html_text.decode(nodes, np.array([0, 2, -2, 3, 1.0])).tolist() == [True] * 5


def test_articles_inside_page_wide_wrappers():
    """A form around the whole page, or a wrapper named after the sidebar in it, doesn't take the article with it."""
    lines = ["The river rises in the hills, and people say that it always has.",
             "It brings salt to the sea, year after year, and the sea keeps it.", "Nothing else is known about it, but people go on asking."]
    article, links = "".join(f"<p>{x}</p>" for x in lines), '<ul><li><a href="/a">Home</a></li><li><a href="/b">News</a></li></ul>'
    pages = [f'<form method="post" id="aspnetForm"><div class="menu">{links}</div><div class="content">{article}</div></form>',
             f'<nav>{links}</nav><div class="layout with-sidebar">{article}<div class="sidebar">{links}</div></div>']
    assert html_text.main_texts([f"<html><body>{p}</body></html>" for p in pages], html_text.train()) == ["\n".join(lines)] * 2


def test_stray_end_tags_take_linear_time():
    """End tags without a start, below many open elements."""
    seconds = []
    for n in (15_000, 30_000):
        start = time.process_time()
        parse("<div>" * n + "</section>" * n)
        seconds.append(time.process_time() - start)
    assert seconds[1] < 3 * seconds[0]
