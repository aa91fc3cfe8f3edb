"""Order-dependent aggregates of the user's own that many tasks can share.

A fold turns a stretch of consecutive records into a state and joins the states of two
neighbouring stretches.  Records are cut into offset chunks, each folded where it lies,
and a group's states are joined in order.  A group that holds much of the log is thereby
spread over as many tasks as its records have chunks.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from keyflow.operators import scans


@dataclass(frozen=True)
class Fold:
    """``start(records)`` gives the state of a stretch in order, ``merge(before, after)`` that of two stretches together."""

    state: T.StructType
    start: Callable[[pa.Table], dict[str, Any]]
    merge: Callable[[dict[str, Any], dict[str, Any]], dict[str, Any]]


def folded(records: DataFrame, group: list[str], fold: Fold, order: str = "offset", chunking: scans.Chunking | None = None) -> DataFrame:
    """One row per group: its columns and the state of all its records, taken by ``order``."""
    chunking = chunking or scans.chunking_for(records, order)
    keys = T.StructType([records.schema[c] for c in group])
    parts_schema = T.StructType([*keys, T.StructField(scans.CHUNK, T.LongType()), *fold.state])
    result_schema = T.StructType([*keys, *fold.state])
    parts_arrow, result_arrow = to_arrow_schema(parts_schema), to_arrow_schema(result_schema)
    chunk, start, merge = scans.CHUNK, fold.start, fold.merge

    def fold_chunk(table: pa.Table) -> pa.Table:
        place = table.select([*group, chunk]).slice(0, 1).to_pylist()[0]
        return pa.Table.from_pylist([place | start(table.sort_by(order))], schema=parts_arrow)

    def join_chunks(table: pa.Table) -> pa.Table:
        parts = table.sort_by(chunk).to_pylist()
        return pa.Table.from_pylist([{c: parts[0][c] for c in group} | reduce(merge, parts)], schema=result_arrow)

    cut = records.withColumn(chunk, chunking.column(records[order]))
    return cut.groupBy(*group, chunk).applyInArrow(fold_chunk, parts_schema).groupBy(*group).applyInArrow(join_chunks, result_schema)
