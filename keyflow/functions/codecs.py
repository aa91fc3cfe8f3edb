"""Byte codecs for keys and values of output logs.

Keys and text values are UTF-8.  Totals are 8-byte big-endian IEEE 754
doubles.  UTF-8 conversion is a built-in expression; the double codec works on
whole Arrow arrays, without a loop over values.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import arrow_udf


def utf8_bytes(text: Column) -> Column:
    """A string's UTF-8 bytes."""
    return text.cast("binary")


def utf8_text(data: Column) -> Column:
    """Bytes read as UTF-8, each invalid sequence replaced by U+FFFD."""
    return F.make_valid_utf8(data.cast("string"))


@arrow_udf(T.BinaryType())
def _double_to_bytes(values: pa.Array) -> pa.Array:
    data = values.fill_null(0.0).to_numpy(zero_copy_only=False).astype(">f8").tobytes()
    starts = np.arange(0, len(data) + 1, 8, dtype=np.int32).tobytes()
    encoded = pa.Array.from_buffers(pa.binary(), len(values), [None, pa.py_buffer(starts), pa.py_buffer(data)])
    return pc.if_else(values.is_valid(), encoded, pa.scalar(None, pa.binary()))


@arrow_udf(T.DoubleType())
def _bytes_to_double(values: pa.Array) -> pa.Array:
    whole = pc.equal(pc.binary_length(values), 8).fill_null(False)
    if not whole.true_count:
        return pa.nulls(len(values), pa.float64())
    filled = pc.if_else(whole, values, pa.scalar(bytes(8), values.type)).cast(pa.binary(8))
    numbers = np.frombuffer(filled.buffers()[1], ">f8", len(values), 8 * filled.offset).astype(float)
    return pa.array(numbers, mask=~whole.to_numpy(zero_copy_only=False))


def double_be_bytes(value: Column) -> Column:
    """A double as 8 big-endian bytes (null stays null)."""
    return _double_to_bytes(value)


def double_from_be_bytes(data: Column) -> Column:
    """8 big-endian bytes read as a double; null unless exactly 8 bytes."""
    return _bytes_to_double(data)
