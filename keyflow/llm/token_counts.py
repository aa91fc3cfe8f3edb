"""Token counts under a unigram model, shared over a trie of words.

The best segmentation of a word is a forward pass over its characters, and words
with a common beginning share that part of the pass.  Visiting a batch's distinct
words in order walks their trie depth first: each step keeps the scores of the
prefix shared with the word before and computes only the new nodes.  A word's count
is stored at its end and added up for every text that uses it.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from keyflow.llm.common import LONG, struct_of

WORD_START = "▁"


def piece_scores(model_file: str) -> dict[str, float]:
    """Log-probabilities of a SentencePiece vocabulary's text pieces, from their rank by Zipf's law."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())
              if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
    total = math.log(sum(1 / (r + 10) for r in range(len(pieces))))
    scores: dict[str, float] = {}
    for rank, p in enumerate(pieces):
        scores.setdefault(p, -math.log(rank + 10) - total)
    return scores


class UnigramCounter:
    """Tokens in the most probable segmentation of words; of equally probable ones, the last piece is the longest.

    A character outside the vocabulary costs one token for each of its UTF-8 bytes.
    """

    def __init__(self, scores: dict[str, float]):
        self.scores = scores
        self.longest = max(map(len, scores), default=1)
        self.byte = min(scores.values(), default=0.0) - 10

    def count(self, words: Iterable[str]) -> dict[str, int]:
        counts: dict[str, int] = {}
        best, tokens, before = [0.0], [0], ""
        get, longest = self.scores.get, self.longest
        for word in sorted(set(words)):
            shared = 0
            for a, b in zip(before, word):
                if a != b:
                    break
                shared += 1
            del best[shared + 1:], tokens[shared + 1:]
            for end in range(shared + 1, len(word) + 1):
                size = len(word[end - 1].encode())
                top, n = best[end - 1] + size * self.byte, tokens[end - 1] + size
                for start in range(end - 1, max(-1, end - longest - 1), -1):
                    score = get(word[start:end])
                    if score is not None and best[start] + score >= top:
                        top, n = best[start] + score, tokens[start] + 1
                best.append(top)
                tokens.append(n)
            counts[word] = tokens[-1]
            before = word
        return counts


def count_tokens(docs: DataFrame, scores: dict[str, float], id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, n_words, n_tokens), one row per input row; words are split at white space, null has none."""
    shared = docs.sparkSession.sparkContext.broadcast(scores)

    @pandas_udf(struct_of(n_words=LONG, n_tokens=LONG))
    def count(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        counter = UnigramCounter(shared.value)
        for batch in texts:
            words = [(t or "").split() for t in batch]
            known = counter.count(WORD_START + w for ws in words for w in ws)
            yield pd.DataFrame({"n_words": [len(ws) for ws in words],
                                "n_tokens": [sum(known[WORD_START + w] for w in ws) for ws in words]}, dtype="int64")

    return docs.select(F.col(id_column), count(F.col(text_column)).alias("n")).select(id_column, "n.*")
