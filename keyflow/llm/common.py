"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyflow.session import table_path

# White space that separates words: blank, tab, line feed, vertical tab, form feed, carriage return.
SPACE = r"\x20\x09-\x0D"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` evaluated once per row, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def free_name(df: DataFrame, stem: str, taken: Iterable[str] = ()) -> str:
    """A column name starting with ``stem`` that the frame does not use (names compare without case)."""
    used = {c.lower() for c in [*df.columns, *taken]}
    name = stem
    while name.lower() in used:
        name += "_"
    return name


def struct_of(**fields: T.DataType) -> T.StructType:
    """A struct type built without a running session, as module-level functions need."""
    return T.StructType([T.StructField(name, kind) for name, kind in fields.items()])


LONG, INT, DOUBLE, STRING = T.LongType(), T.IntegerType(), T.DoubleType(), T.StringType()

# Over UTF-8 bytes: A-Z to lower case, every other ASCII character but letters and digits to a blank.
_WORD_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32
                    for c in range(256))


def words_of(text: str | None) -> list[bytes]:
    """Runs of ASCII letters, digits and any non-ASCII characters, as UTF-8 with A-Z in lower case."""
    return text.encode().translate(_WORD_BYTES).split() if text else []


def portions(texts: pa.Array, size: int = 1 << 22) -> Iterator[pa.Array]:
    """An Arrow array of texts in slices of about ``size`` bytes, so that long texts don't pile up in one step."""
    bounds = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64) // size
    cuts = [0, *(np.flatnonzero(np.diff(bounds)) + 1).tolist(), len(texts)]
    for a, b in zip(cuts, cuts[1:]):
        yield texts.slice(a, b - a)
