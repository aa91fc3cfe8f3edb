"""Rule-based quality filter: a threshold table compiled into one projection.

Every measure is a built-in expression over the row's own text, so the filter is
a map-only scan: no shuffle, no user function, and no dependence on how texts are
spread over the table.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyflow.llm.common import SPACE, let

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the", "of", "and", "to", "in", "is", "that", "for", "it", "with", "as", "was", "on", "are", "be", "this", "by",
    "der", "die", "das", "und", "den", "von", "zu", "mit", "ist", "des", "im", "dem", "nicht", "ein", "eine",
    "le", "la", "les", "et", "du", "un", "une", "que", "est", "pour", "qui", "dans", "par", "au",
    "el", "los", "las", "y", "en", "por", "con", "para", "una", "se", "no",
)

WINDOW = 5  # words of a repeated passage

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20


class Rule(NamedTuple):
    """Keep a text only if ``low <= measure <= high``."""

    measure: str
    low: float
    high: float


RULES = (
    Rule("n_words", 10, float("inf")),
    Rule("mean_word_chars", 2, 12),
    Rule("symbols_per_word", 0, 0.1),
    Rule("stop_words_per_word", 0.02, 1),
    Rule("dup_lines_per_line", 0, 0.5),
)


def _repeated_words(words: Column) -> Column:
    """Words inside the ``WINDOW``-word passages that occur at least twice in the text.

    Passages are compared by a 64-bit hash of their words.  Texts whose hashes are
    all distinct stop there; the others sort (hash, position) once, keep positions
    whose neighbour has the same hash, and measure the union of their windows.
    """
    hashes = F.transform(F.sequence(F.lit(0), F.size(words) - WINDOW),
                         lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(WINDOW)]))

    def covered(hs: Column) -> Column:
        by_hash = F.sort_array(F.transform(hs, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        again = let(by_hash, lambda s: F.filter(
            s, lambda x, j: F.coalesce(F.when(j > 0, F.get(s, j - 1)["h"]) == x["h"], F.lit(False))
            | F.coalesce(F.get(s, j + 1)["h"] == x["h"], F.lit(False))))
        starts = F.sort_array(F.transform(again, lambda x: x["i"]))
        start = F.struct(F.lit(0).alias("total"), F.lit(0).alias("end"))
        return F.aggregate(starts, start, lambda acc, i: F.struct(
            (acc["total"] + i + WINDOW - F.greatest(acc["end"], i)).alias("total"), (i + WINDOW).alias("end")),
            lambda acc: acc["total"])

    return F.when(F.size(words) <= WINDOW, 0).otherwise(
        let(hashes, lambda hs: F.when(F.size(F.array_distinct(hs)) == F.size(hs), 0).otherwise(covered(hs))))


def measures(text: Column) -> Column:
    """One struct of counts (all long) for a text; a null text counts as empty.

    ``n_words`` white-space separated words, ``word_chars`` code points in them,
    ``n_symbols`` characters of ``#*$%&|<>``, ``n_lines`` lines holding a word,
    ``n_dup_lines`` those equal to an earlier line, ``n_repeat_words`` words in
    repeated five-word passages, ``n_stop_words`` function words.
    """
    text = F.coalesce(text, F.lit(""))
    words = F.array_remove(F.split(text, f"[{SPACE}]+"), "")
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(f"[^{SPACE}]"))
    of_words = let(words, lambda ws: F.struct(
        F.size(ws).alias("n_words"), _repeated_words(ws).alias("n_repeat_words"),
        F.size(F.filter(ws, lambda w: w.isin(*STOP_WORDS, *map(str.capitalize, STOP_WORDS)))).alias("n_stop_words")))
    of_lines = let(lines, lambda ls: F.struct(
        F.size(ls).alias("n_lines"), (F.size(ls) - F.size(F.array_distinct(ls))).alias("n_dup_lines")))
    symbols = F.length(text) - F.length(F.regexp_replace(text, r"[#*$%&|<>]+", ""))
    chars = F.length(F.regexp_replace(text, f"[{SPACE}]+", ""))
    return let(F.struct(of_words.alias("w"), of_lines.alias("l")), lambda x: F.struct(*[c.cast("long").alias(n) for n, c in (
        ("n_words", x["w"]["n_words"]), ("word_chars", chars), ("n_symbols", symbols),
        ("n_lines", x["l"]["n_lines"]), ("n_dup_lines", x["l"]["n_dup_lines"]),
        ("n_repeat_words", x["w"]["n_repeat_words"]), ("n_stop_words", x["w"]["n_stop_words"]))]))


def passes(m: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """The rules as one condition over a ``measures`` struct; a share of nothing (0 / 0) passes."""
    share = {
        "n_words": m["n_words"],
        "mean_word_chars": F.try_divide(m["word_chars"], m["n_words"]),
        "symbols_per_word": F.try_divide(m["n_symbols"], m["n_words"]),
        "stop_words_per_word": F.try_divide(m["n_stop_words"], m["n_words"]),
        "dup_lines_per_line": F.try_divide(m["n_dup_lines"], m["n_lines"]),
    }
    kept = F.lit(True)
    for r in rules:
        kept = kept & F.coalesce(share[r.measure].between(F.lit(r.low), F.lit(r.high)), F.lit(True))
    return kept


def quality_verdicts(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                     rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Counts and verdict of every text, one row per input row.

    ``base_failed`` marks texts under ten words or with over a fifth of their
    words in repeated passages; ``kept`` also needs every rule.  Null and empty
    texts have zero counts and fail.  Repeated rows each get their own equal row;
    other columns of the input are ignored.
    """
    m = F.col("m")
    base = (m["n_words"] < MIN_WORDS) | (100 * m["n_repeat_words"] > MAX_REPEATED_PERCENT * m["n_words"])
    return docs.select(F.col(id_column), measures(F.col(text_column)).alias("m")).select(
        id_column, *[m[n].alias(n) for n in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
        base.alias("base_failed"), (~base & passes(m, rules)).alias("kept"), m["n_stop_words"].alias("n_stop_words"))
