"""Main text of web pages by boosted trees over the nodes of the page.

Every block element, and every run of text between blocks, gets the log-odds that it belongs to the article, or holds a
part of it.  Decoding then picks the likeliest choice for the whole tree under one
rule: nothing inside a rejected element is kept.  A confident container can thereby
outvote a doubtful paragraph, and an advert inside the article still goes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from keyflow.llm.boosting import BoostedTrees
from keyflow.llm.common import LONG, STRING, struct_of
from keyflow.llm.page_samples import ARTICLE, practice_page
from keyflow.llm.page_tree import LOOSE, Node, features, parse, text_of

PRACTICE_PAGES = 1350
AT_ONCE = 200  # pages whose nodes are scored together


def labelled_nodes(page: str) -> tuple[list[Node], np.ndarray]:
    """Nodes of a practice page, and which of them are part of the article or hold a part."""
    nodes = parse(page)
    # Loose text has its mark on the tag before it.
    own = [page.endswith(f" {ARTICLE}>", 0, n.at) if n.tag == LOOSE else ARTICLE in page[n.at:page.index(">", n.at)] for n in nodes[1:]]
    return nodes, np.array([True, *own], dtype=float)


@lru_cache(maxsize=2)
def train(pages: int = PRACTICE_PAGES) -> BoostedTrees:
    trees, labels = zip(*[labelled_nodes(practice_page(k)) for k in range(pages)])
    return BoostedTrees().fit(features(list(trees)), np.concatenate(labels))


def decode(nodes: list[Node], log_odds: np.ndarray) -> np.ndarray:
    """The likeliest choice of nodes in which every kept node's parent is kept; the page itself always is."""
    gain = log_odds.copy()  # of keeping the node with its best choice below, against dropping all of it
    for i in range(len(nodes) - 1, 0, -1):
        if gain[i] > 0:
            gain[nodes[i].parent] += gain[i]
    kept = gain > 0
    kept[0] = True
    for i in range(1, len(nodes)):
        kept[i] &= kept[nodes[i].parent]
    return kept


def main_texts(pages: list[str | None], model: BoostedTrees) -> list[str]:
    out: list[str] = []
    for a in range(0, len(pages), AT_ONCE):
        trees = [parse(p or "") for p in pages[a:a + AT_ONCE]]
        odds = model.log_odds(features(trees))
        start = 0
        for t in trees:
            kept = decode(t, odds[start:start + len(t)])
            if len(t) == 2 and t[1].tag == LOOSE:
                kept[1] = True  # a page without any block is all text
            out.append(text_of(t, kept))
            start += len(t)
    return out


def extract_text(pages: DataFrame, id_column: str = "page_id", url_column: str = "url", html_column: str = "html") -> DataFrame:
    """(id, url, text, n_chars), one row per input row; null, empty and textless pages give an empty text."""
    model = pages.sparkSession.sparkContext.broadcast(train())

    @pandas_udf(struct_of(text=STRING, n_chars=LONG))
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = main_texts(list(batch), model.value)
            yield pd.DataFrame({"text": texts, "n_chars": [len(t) for t in texts]})

    return pages.select(id_column, url_column, extract(F.col(html_column)).alias("found")).select(id_column, url_column, "found.*")
