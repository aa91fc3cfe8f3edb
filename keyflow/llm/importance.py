"""Importance resampling: draw documents whose n-grams look like those of a target collection.

N-grams of one or two words are hashed into buckets.  A bucket's gain is the log ratio
of its share in the target to its share in the corpus, both smoothed by one, and a
document weighs the mean gain of its n-grams.  Adding Gumbel noise to the weights and
taking the highest sums draws without replacement, in proportion to exp(weight).

Bucket counts are summed in each task before they are shuffled, so only tables of
``buckets`` rows reach the driver, and the ranking is one distributed sort.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyflow.llm.common import LONG, free_name, portions, struct_of, words_of
from keyflow.llm.crc_ngrams import ngram_crcs
from keyflow.session import checkpoint_root

BUCKETS = 10_000
MAX_WORDS = 2
MIN_WORDS = 20  # shorter documents are never drawn
PERCENT = 25
SEED = 7


def bucket_counts(texts: DataFrame, text_column: str = "text", max_words: int = MAX_WORDS, buckets: int = BUCKETS) -> np.ndarray:
    """How many n-grams of all texts fall into each bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            for part in portions(batch[0]):
                for _, crcs in ngram_crcs([words_of(t) for t in part.to_pylist()], max_words):
                    total += np.bincount(crcs % buckets, minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.record_batch({"bucket": used.astype(np.int64), "n": total[used]})

    rows = texts.select(text_column).mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect()
    out = np.zeros(buckets, dtype=np.int64)
    for row in rows:
        out[row["bucket"]] = row["n"]
    return out


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's smoothed share in the target to that in the corpus, rounded down."""
    size, s_all, t_all = len(corpus), int(corpus.sum()), int(target.sum())
    return np.array([math.floor(1000 * math.log((t + 1) * (s_all + size) / ((s + 1) * (t_all + size))))
                     for s, t in zip(corpus.tolist(), target.tolist())], dtype=np.int64)


def text_weight(text: Column, gains: np.ndarray, max_words: int = MAX_WORDS) -> Column:
    """Struct of a text's words, n-grams and weight: their mean gain, rounded down, 0 if there are none."""
    fields = ("n_words", "n_features", "weight")

    @F.arrow_udf(struct_of(**dict.fromkeys(fields, LONG)))
    def weigh(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            done = [np.zeros((3, 0), dtype=np.int64)]
            for part in portions(batch):
                words = [words_of(t) for t in part.to_pylist()]
                n, total = np.zeros(len(part), dtype=np.int64), np.zeros(len(part), dtype=np.int64)
                for of_text, crcs in ngram_crcs(words, max_words):
                    n += np.bincount(of_text, minlength=len(part))
                    total += np.bincount(of_text, gains[crcs % len(gains)], len(part)).astype(np.int64)
                done.append(np.stack([[len(ws) for ws in words], n, total // np.maximum(n, 1)]))
            yield pa.StructArray.from_arrays(list(map(pa.array, np.concatenate(done, axis=1))), fields)

    return weigh(text)


def noise(id_column: Column, seed: int) -> Column:
    """Thousandths of a Gumbel variate, rounded down, from a hash of the seed and the id."""
    digits = F.substring(F.sha2(F.concat_ws(":", F.lit(str(seed)), F.coalesce(id_column.cast("string"), F.lit(""))), 256), 1, 8)
    uniform = (F.conv(digits, 16, 10).cast("long") + 0.5) / float(1 << 32)
    return F.floor(-1000 * F.log(-F.log(uniform)))


def ranked(rows: DataFrame, order: list[Column], out: str) -> DataFrame:
    """Add each row's place from 1 on in the given order, by a distributed sort.

    The sort is written down, so that places within a task and tasks' sizes belong together.
    """
    at, task = free_name(rows, "at"), free_name(rows, "task", ["at"])
    ordered = rows.orderBy(*order).withColumn(at, F.monotonically_increasing_id()).checkpoint()
    ordered = ordered.withColumn(task, F.shiftright(at, 33)).withColumn(at, F.col(at).bitwiseAND((1 << 33) - 1))
    sizes = ordered.groupBy(task).agg(F.count(F.lit(1)).alias("n"))  # one row per task of the sort
    before = sizes.select(task, F.coalesce(F.sum("n").over(Window.orderBy(task).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias(out))
    return ordered.join(F.broadcast(before), task).withColumn(out, F.col(out) + F.col(at) + 1).drop(at, task)


def importance_sample(docs: DataFrame, target: DataFrame, id_column: str = "doc_id", text_column: str = "text", percent: int = PERCENT,
                      seed: int = SEED, min_words: int = MIN_WORDS, max_words: int = MAX_WORDS, buckets: int = BUCKETS) -> DataFrame:
    """(id, n_features, weight, score, rank), one row per input row.

    Of the documents with at least ``min_words`` words, ``percent`` in a hundred are
    drawn: those with the highest scores, of equal ones the smaller id, ids that are
    missing last.  ``rank`` numbers the drawn ones from 1 and is null for all others.
    Null texts have no words, and repeated rows take a place each.
    """
    checkpoint_root(docs.sparkSession)
    gains = bucket_gains(bucket_counts(docs, text_column, max_words, buckets), bucket_counts(target, text_column, max_words, buckets))
    weighed = docs.select(F.col(id_column).alias("id"), text_weight(F.col(text_column), gains, max_words).alias("w")).select("id", "w.*")
    scored = weighed.withColumn("score", F.col("weight") + noise(F.col("id"), seed)).checkpoint()
    long_enough = F.col("n_words") >= min_words
    drawn = scored.where(long_enough).count() * percent // 100
    places = ranked(scored.where(long_enough), [F.col("score").desc(), F.col("id").asc_nulls_last()], "rank")
    rows = places.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank"))).unionByName(
        scored.where(~long_enough).withColumn("rank", F.lit(None).cast("long")))
    return rows.select(F.col("id").alias(id_column), "n_features", "weight", "score", "rank")
