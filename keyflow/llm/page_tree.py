"""Block trees of web pages and the features of their nodes."""

from __future__ import annotations

import html
import re
from collections import Counter

import numpy as np

# Possessive, and outside quotes a tag ends at the next "<", so that broken markup costs no second look.
TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*+(?:>|\Z)"
    r"|<(/?)([a-zA-Z][^\s/<>]*+)((?:[^<>\"']|\"[^\"]*+\"|'[^']*+')*+)>|<(/?)([a-zA-Z][^\s/<>]*+)([^<>]*+)>", re.DOTALL)
ATTRIBUTES = re.compile(r"""(?:class|id|role|itemprop|aria-label)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.IGNORECASE)

# Elements whose content is no markup; each runs to its end tag or else to the page's end.
RAW = {tag: re.compile(rf"</{tag}(?=[\s/>])", re.IGNORECASE) for tag in ("script", "style", "title", "textarea")}
# Other elements whose content is never shown as text.
HIDDEN = {"template", "noscript", "svg", "iframe", "select", "datalist", "option", "button", "object", "canvas"}
# A slash at a tag's end that belongs to an attribute's value, and so doesn't close the element.
VALUE_SLASH = re.compile(r"=\s*+[^\s\"'=]*/\Z")
VOID = {"br", "hr", "img", "input", "meta", "link", "area", "base", "col", "embed", "source", "track", "wbr"}
# A run of text between blocks that lies in none; no tag has this name.
LOOSE = "#text"
# Block elements by what they usually mean; all others are inline and belong to the block around them.
GROUPS = (
    ("html", "body"), ("p", "pre", "blockquote", "address"), ("h1", "h2", "h3", "h4", "h5", "h6"),
    ("ul", "ol", "dl"), ("li", "dt", "dd"), ("article", "main"), ("section",), ("div", "center"), ("header", "hgroup"),
    ("nav", "menu"), ("footer",), ("aside", "dialog"), ("form", "fieldset"), ("table", "thead", "tbody", "tfoot"),
    ("tr", "td", "th", "caption"), ("figure", "figcaption", "details", "summary"), ("head",), (LOOSE,),
)
BLOCKS = {tag: i for i, tags in enumerate(GROUPS) for tag in tags}
# An opening tag ends these open elements, up to the nearest other block.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
# Words in class, id and role attributes, by what they hint at.
HINTS = tuple(re.compile(r"(?:^|[^a-z])(?:" + words + r")(?:$|[^a-z])") for words in (
    "article|content|post|entry|story|main|body|text|articlebody", "nav|navbar|navigation|menu|breadcrumbs?|tabs|toc|pagination|pager",
    "header|masthead|branding|logo|topbar", "footer|colophon|copyright|legal|bottom",
    "side|sidebar|aside|rail|widget|complementary", "ads?|adverts?|advertisement|banner|sponsor(?:ed)?|promo|promoted",
    "cookies?|notice|consent|alert|popup|modal|overlay|gdpr|message", "comments?|replies|reply|discussion|disqus|responses|thread",
    "form|search|login|signup|subscribe|newsletter|register", "related|share|social|recommended|more|tags|author|meta"))


class Node:
    __slots__ = ("tag", "parent", "hints", "parts", "depth", "children", "chars", "links", "commas", "first", "at")

    def __init__(self, tag: str, parent: int, hints: int, depth: int, first: int, at: int):
        self.tag, self.parent, self.hints, self.depth = tag, parent, hints, depth
        self.first, self.at = first, at  # order in the page, and where the tag or the loose text starts
        self.parts: list[tuple[int, str]] = []  # (order in the page, raw text)
        self.children: list[int] = []
        self.chars = self.links = self.commas = 0


def _hints(attributes: str) -> int:
    if "=" not in attributes:
        return 0
    words = " ".join(ATTRIBUTES.findall(attributes)).lower()
    return sum(1 << i for i, h in enumerate(HINTS) if h.search(words)) if words else 0


def _tokens(page: str) -> tuple[list[re.Match], dict[int, int]]:
    """The page's tags and comments, and where the content of each hidden element ends, by where it starts.

    An element that closes itself, or has no end tag before its parent's, hides
    nothing.  Only an option may leave its end tag out: the next option or block ends it.
    """
    tokens: list[re.Match] = []
    ends: dict[int, int] = {}
    stack: list[tuple[str, int]] = []
    opened: Counter[str] = Counter()
    at = 0

    def close(end: int) -> str:
        tag, start = stack.pop()
        opened[tag] -= 1
        if tag == "option":
            ends[start] = end
        return tag

    while m := TOKEN.search(page, at):
        tokens.append(m)
        at = m.end()
        tag = (m[2] or m[5] or "").lower()
        if m[1] or m[4]:
            if opened[tag]:
                start = next(start for name, start in reversed(stack) if name == tag)
                while close(m.start()) != tag:
                    pass
                if tag in HIDDEN:
                    ends[start] = m.start()
        elif tag in RAW or tag in HIDDEN or tag in BLOCKS or tag == "optgroup":
            if stack and stack[-1][0] == "option":
                close(m.start())
            attributes = m[3] or m[6] or ""
            closed = tag not in BLOCKS and attributes.endswith("/") and not VALUE_SLASH.search(attributes)
            if tag in RAW:
                if not (closed and opened["svg"]):
                    end = RAW[tag].search(page, at)
                    ends[m.end()] = at = end.start() if end else len(page)
            elif not closed:
                stack.append((tag, at))
                opened[tag] += 1
    return tokens, ends


def parse(page: str) -> list[Node]:
    """The page's block elements in document order, parents first; node 0 is the page itself.

    Text outside any block makes a node for each run between blocks, with the hints
    of the inline elements that open before it.
    Tags that are missing, crossed or never closed are put right as browsers do in the
    common cases: a block ends an open paragraph, an item the item before it, and an
    end tag without a start is ignored.
    """
    nodes = [Node("html", -1, 0, 0, 0, 0)]
    stack, link, order, at, around = [0], 0, 0, 0, 0
    opened: Counter[str] = Counter()  # block elements on the stack
    tokens, hidden = _tokens(page)
    skip_to = 0

    def add(text: str, link: int, start: int) -> None:
        node = nodes[stack[-1]]
        if len(stack) == 1:
            if nodes[-1].tag != LOOSE or nodes[-1].first != order:
                if text.isspace():
                    return
                nodes[0].children.append(len(nodes))
                nodes.append(Node(LOOSE, 0, around, 1, order, start))
            node = nodes[-1]
        _text(node, text, link, order)

    for m in tokens:
        if m.start() < skip_to:
            continue
        if m.start() > at:
            add(page[at:m.start()], link, at)
        at = m.end()
        tag = (m[2] or m[5] or "").lower()
        if not tag:
            continue
        if m[1] or m[4]:
            if tag == "a":
                link = 0
            elif tag in BLOCKS:
                while opened[tag]:
                    last = nodes[stack.pop()].tag
                    opened[last] -= 1
                    if last == tag:
                        break
                order += 1
                around = 0
        elif at in hidden:
            at = skip_to = hidden[at]
        elif tag == "br":
            add(" ", 0, at)
        elif tag == "a":
            link = 1
        elif tag in BLOCKS and tag not in ("html", "body", "head"):
            if nodes[stack[-1]].tag == "p" or nodes[stack[-1]].tag in ENDS.get(tag, ()):
                opened[nodes[stack.pop()].tag] -= 1
                while tag == "tr" and nodes[stack[-1]].tag in ENDS["tr"]:
                    opened[nodes[stack.pop()].tag] -= 1
            order += 1
            around = 0
            nodes.append(Node(tag, stack[-1], _hints(m[3] or m[6] or ""), len(stack), order, m.start()))
            nodes[stack[-1]].children.append(len(nodes) - 1)
            stack.append(len(nodes) - 1)
            opened[tag] += 1
        elif len(stack) == 1 and tag not in VOID:
            around |= _hints(m[3] or m[6] or "")
    if at < len(page):
        add(page[at:], link, at)
    return nodes


def _text(node: Node, text: str, link: int, order: int) -> None:
    node.parts.append((order, text))
    size = len(text) if not text.isspace() else 0
    node.chars += size
    node.links += size * link
    node.commas += text.count(",") + text.count(".")


def features(trees: list[list[Node]]) -> np.ndarray:
    """One row per node of all trees: kind, hints on it and above it, place, and text figures of its subtree and siblings."""
    flat = np.array([row for nodes in trees for row in _figures(nodes)], dtype=float).reshape(-1, 18)
    figures, coded = flat[:, :14], flat[:, 14:].astype(np.int64)
    kinds, hints = np.arange(len(GROUPS)), np.arange(len(HINTS))
    figures[:, [0, 1, 4]] = np.log1p(figures[:, [0, 1, 4]])
    return np.hstack([figures, coded[:, :1] == kinds, coded[:, 1:2] >> kinds & 1,
                      coded[:, 2:3] >> hints & 1, coded[:, 3:] >> hints & 1])


def _figures(nodes: list[Node]) -> list[tuple]:
    """14 figures of each node, then its kind, the kinds above it, its hints and the hints above it."""
    n = len(nodes)
    chars, links, commas, below = [x.chars for x in nodes], [x.links for x in nodes], [x.commas for x in nodes], [1] * n
    for i in range(n - 1, 0, -1):
        p = nodes[i].parent
        chars[p] += chars[i]
        links[p] += links[i]
        commas[p] += commas[i]
        below[p] += below[i]
    alike = [Counter([nodes[c].tag for c in x.children]) if x.children else {} for x in nodes]
    hints_above, kinds_above, before, rows = [0] * n, [0] * n, 0, []
    total = chars[0] or 1
    for i, x in enumerate(nodes):
        p, own = x.parent, chars[i] or 1
        if p < 0:
            n_siblings, same, around = 1, 1, total
        else:
            above = nodes[p]
            n_siblings, same, around = len(above.children), alike[p][x.tag], chars[p] or 1
            hints_above[i] = hints_above[p] | above.hints
            kinds_above[i] = kinds_above[p] | 1 << BLOCKS[above.tag]
        rows.append((chars[i], x.chars, links[i] / own, 100 * commas[i] / own, chars[i] / below[i], below[i], x.depth,
                     len(x.children), n_siblings, same / n_siblings, chars[i] / around, chars[i] / total, before / total, i / n,
                     BLOCKS[x.tag], kinds_above[i], x.hints, hints_above[i]))
        before += x.chars
    return rows


def text_of(nodes: list[Node], kept: np.ndarray) -> str:
    """Text of the kept nodes in page order: one line per block, references decoded, white space as one blank."""
    parts = sorted((order, i, k, text) for i, x in enumerate(nodes) if kept[i] for k, (order, text) in enumerate(x.parts))
    lines, last = [], None
    for order, i, _, text in parts:
        if (order, i) != last:
            lines.append([])
            last = order, i
        lines[-1].append(text)
    joined = (" ".join(html.unescape("".join(p)).split()) for p in lines)
    return "\n".join(x for x in joined if x)
