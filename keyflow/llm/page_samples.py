"""Labelled practice pages for the page extractor.

Pages are laid out at random from the parts that web pages are made of, with the
markup habits of different sites (semantic tags, class names, or neither).  All
text is invented.  ``ARTICLE`` marks the blocks that belong to the article.
"""

from __future__ import annotations

import random

ARTICLE = "data-article"

_SYLLABLES = "ka ro mi te lu sha ven dor il an est ta pri go ne ur ba so fi le".split()


def _words(r: random.Random, low: int, high: int) -> str:
    words = ["".join(r.choices(_SYLLABLES, k=r.choice((1, 1, 2, 2, 3)))) for _ in range(r.randint(low, high))]
    return " ".join(w + ("," if r.random() < 0.07 else "." if r.random() < 0.07 else "") for w in words).capitalize() + "."


def _links(r: random.Random, n: int, item: str = "li") -> str:
    items = "".join(f'<{item}><a href="/{i}">{_words(r, 1, 3)}</a></{item}>' for i in range(n))
    return f"<ul>{items}</ul>" if item == "li" else items


def _chrome(r: random.Random, kind: str) -> str:
    """A part that is not the article."""
    named = lambda *names: f' {r.choice(("class", "class", "id"))}="{r.choice(names)}"' if r.random() < 0.85 else ""
    if kind == "nav":
        return r.choice((f"<nav>{_links(r, r.randint(3, 9))}</nav>", f'<div{named("menu", "navbar", "breadcrumb")}>{_links(r, r.randint(3, 9))}</div>'))
    if kind == "header":
        return r.choice((f"<header><p>{_words(r, 1, 6)}</p>{_links(r, 3)}</header>",
                         f'<div class="{r.choice(("site-header", "masthead", "topbar"))}"><h2>{_words(r, 1, 5)}</h2></div>'))
    if kind == "footer":
        return r.choice((f"<footer>&copy; {_words(r, 2, 20)}</footer>",
                         f'<div class="{r.choice(("footer", "site-footer", "copyright"))}"><p>{_words(r, 3, 20)}</p></div>'))
    if kind == "side":
        inner = f"<h3>{_words(r, 1, 4)}</h3>" + r.choice((_links(r, r.randint(3, 8)), f"<p>{_words(r, 5, 60)}</p>"))
        return r.choice((f"<aside>{inner}</aside>", f'<div class="{r.choice(("sidebar", "widget", "related", "rail"))}">{inner}</div>'))
    if kind == "ad":
        return f'<{(t := r.choice(("div", "div", "section", "aside", "p")))} class="{r.choice(("ad", "ads", "advert", "ad-slot", "sponsored", "promo", "banner"))}">{_words(r, 3, 40)}</{t}>'
    if kind == "notice":
        return f'<div class="{r.choice(("cookie-notice", "notice", "consent", "alert", "popup"))}"><p>{_words(r, 5, 50)}</p></div>'
    if kind == "form":
        return f'<form{named("search", "newsletter", "signup")}><p>{_words(r, 2, 15)}</p><label>{_words(r, 1, 3)}</label><input name="q"></form>'
    posts = "".join(f'<{(t := r.choice(("div", "li", "p", "article")))}{named("comment", "reply")}><p>{_words(r, 4, 90)}</p></{t}>' for _ in range(r.randint(1, 6)))
    box = r.choice(("section", "div", "div"))
    return f'<{box} {r.choice(("class", "id"))}="{r.choice(("comments", "discussion", "responses", "comment-list"))}"><h3>{_words(r, 1, 3)}</h3>{posts}</{box}>'


def _article(r: random.Random) -> str:
    block = lambda tag, low, high: f"<{tag} {ARTICLE}>{_words(r, low, high)}</{tag}>"
    parts = [block("h1", 2, 12)] if r.random() < 0.85 else []
    for _ in range(r.choice((1, 2, 4, 7, 12, 20))):
        kind = r.random()
        if kind < 0.75:
            parts.append(block("p", *r.choice(((1, 3), (1, 8), (10, 60), (40, 200)))))
        elif kind < 0.8:
            parts.append(f"<p {ARTICLE}><b>{_words(r, 1, 30)}<br>")
        elif kind < 0.86:
            parts.append(block(r.choice(("h2", "h3")), 1, 7))
        elif kind < 0.91:
            parts.append(f"<ul {ARTICLE}>" + "".join(block("li", 1, 25) for _ in range(r.randint(2, 6))) + "</ul>")
        elif kind < 0.94:
            parts.append(f"<blockquote {ARTICLE}>{block('p', 5, 40)}</blockquote>")
        elif kind < 0.96:
            parts.append(f"<table {ARTICLE}><tr {ARTICLE}>{block('td', 1, 4)}{block('td', 1, 4)}</tr></table>")
        else:
            parts.append(_chrome(r, r.choice(("ad", "ad", "side", "form", "notice"))))
    opening, closing = r.choice((
        ("article", "article"), ("article", "article"), ("main", "main"), ('div class="content"', "div"), ('div id="main-content"', "div"),
        ('div class="post entry"', "div"), ('section class="story"', "section"), ('div class="article-body"', "div"), ("div", "div")))
    text = f"<{opening} {ARTICLE}>{''.join(parts)}"
    return text + (_chrome(r, "comments") if r.random() < 0.1 else "") + f"</{closing}>"


def _loose_article(r: random.Random) -> str:
    """An article written straight into the page, its paragraphs parted by line breaks."""
    lines = "<br><br>".join(_words(r, *r.choice(((5, 30), (10, 60), (40, 200)))) for _ in range(r.choice((1, 2, 4, 7, 12))))
    tag = r.choice(("span", "font", "x-article", 'span class="content"', 'x-post class="post"'))
    heading = f"<h1 {ARTICLE}>{_words(r, 2, 12)}</h1>" if r.random() < 0.4 else ""
    middle = _chrome(r, "ad") + f"<{tag} {ARTICLE}>{_words(r, 10, 90)}</{tag.split()[0]}>" if r.random() < 0.2 else ""
    return f"{heading}<{tag} {ARTICLE}>{lines}</{tag.split()[0]}>{middle}"


def _loose_chrome(r: random.Random) -> str:
    """Text straight in the page that is not the article: a row of links, a copyright line, a label."""
    return r.choice((
        " | ".join(f'<a href="/{i}">{_words(r, 1, 3)}</a>' for i in range(r.randint(2, 9))), f"&copy; {_words(r, 2, 20)}", _words(r, 1, 4),
        f'<span class="{r.choice(("footer", "copyright", "ad", "notice", "breadcrumb"))}">{_words(r, 2, 30)}</span>'))


def practice_page(seed: int) -> str:
    """One page; the same seed gives the same page."""
    r = random.Random(seed)
    maybe = lambda kind, share: [_chrome(r, kind)] if r.random() < share else []
    top = maybe("notice", 0.3) + maybe("header", 0.5) + maybe("nav", 0.8) + maybe("form", 0.2) + maybe("ad", 0.5)
    bottom = maybe("side", 0.4) + maybe("comments", 0.4) + maybe("ad", 0.3) + maybe("form", 0.2) + maybe("footer", 0.8) + maybe("notice", 0.15)
    loose = r.random() < 0.25
    middle = _loose_article(r) if loose else _article(r)
    # A block beside it keeps other loose text apart from a loose article.
    if r.random() < 0.2:
        top = [_loose_chrome(r), *(top or [_chrome(r, "nav")])]
    if r.random() < 0.3:
        bottom = [*(bottom or [_chrome(r, "footer")]), _loose_chrome(r)]
    for _ in range(0 if loose else r.choice((0, 0, 1, 2))):
        middle = f'<div class="{r.choice(("wrapper", "container", "row", "page", "layout with-sidebar", "content-sidebar", "has-comments"))}" {ARTICLE}>{middle}{"".join(maybe("side", 0.3))}</div>'
    body = "".join((*top, middle, *bottom))
    if not loose and r.random() < 0.08:  # some sites put the whole page into one form
        body = f'<form method="post" {r.choice(("", 'id="form1" ', 'id="aspnetForm" '))}{ARTICLE}>{body}</form>'
    return f"<html><head><title>{_words(r, 2, 8)}</title></head><body>{body}</body></html>"
