"""Custom keyed folds and stateful processors on streams.

A fold keeps one state value per key and applies a step function to the
key's records in log order, emitting zero or more rows per record.  It runs
with ``applyInPandasWithState``: each micro-batch hands a key's new records
to the function together with the state saved by earlier batches, so memory
per call is bounded by the micro-batch, not by the key's history.  Records
of one key may arrive in several chunks within a batch; they are gathered and
sorted by the order columns before the step runs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import Any

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupStateTimeout


def keyed_fold(stream: DataFrame, key: str, order: list[str], state_schema: T.StructType,
               output_schema: T.StructType, init: Callable[[], tuple],
               step: Callable[[tuple, dict[str, Any]], tuple[tuple, Iterable[dict[str, Any]]]]) -> DataFrame:
    """Fold each key's records in order with ``step(state, record) -> (state, output rows)``.

    ``init()`` gives the starting state of a new key; states are tuples
    matching ``state_schema``, records and outputs are dicts of column
    values.  The result is a streaming DataFrame in append mode.
    """
    names = [f.name for f in output_schema.fields]

    def run(group_key, chunks: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        pdf = pd.concat(list(chunks), ignore_index=True).sort_values(order, kind="stable")
        current = tuple(state.get) if state.exists else init()
        out: list[dict[str, Any]] = []
        for record in pdf.to_dict("records"):
            current, emitted = step(current, record)
            out.extend(emitted)
        state.update(current)
        yield pd.DataFrame(out, columns=names)

    return stream.groupBy(key).applyInPandasWithState(
        run, output_schema, state_schema, "append", GroupStateTimeout.NoTimeout)
