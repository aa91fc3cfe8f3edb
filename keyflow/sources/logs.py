"""Reading logs and tables with their declared schemas.

A log export may replay records, so the same ``(partition, offset)`` row can
appear more than once; :func:`once_per_position` keeps one copy.  Producer
retries (equal content at a later offset) are distinct records and are kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from keyflow.session import table_path
from keyflow.sources.schemas import TABLE_SCHEMAS, strip_nullability

POSITION = ("partition", "offset")


class SchemaMismatchError(ValueError):
    """A table's stored schema differs from its declared schema."""


def check_schema(actual: T.StructType, declared: T.StructType, name: str) -> None:
    """Fail when a stored schema lacks a declared column or stores it with another type."""
    stored = {f.name: strip_nullability(f.dataType) for f in actual.fields}
    problems = []
    for f in declared.fields:
        if f.name not in stored:
            problems.append(f"missing column {f.name}")
        elif stored[f.name] != strip_nullability(f.dataType):
            problems.append(f"column {f.name} is {stored[f.name].simpleString()}, "
                            f"declared {f.dataType.simpleString()}")
    if problems:
        raise SchemaMismatchError(f"{name}: " + "; ".join(problems))


def read_table(spark: SparkSession, data_dir: str, name: str, check: bool = True) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, checked against its declared schema.

    Only the declared columns are selected, in declared order, so later
    projections prune the Parquet scan.
    """
    df = spark.read.parquet(table_path(data_dir, name))
    declared = TABLE_SCHEMAS.get(name)
    if declared is None:
        return df
    if check:
        check_schema(df.schema, declared, name)
    return df.select(*declared.fieldNames())


def read_log(spark: SparkSession, data_dir: str, topic: str, check: bool = True) -> DataFrame:
    """Read one log (topic) as enveloped records, one row per stored row."""
    if topic not in ("electronic_order_log", "appliance_order_log", "user_log",
                     "order_text_log", "order_wire_log"):
        raise ValueError(f"unknown log {topic!r}")
    return read_table(spark, data_dir, topic, check=check)


def once_per_position(df: DataFrame, position: tuple[str, ...] = POSITION) -> DataFrame:
    """Keep one row per log position; replayed copies of a position are identical.

    Spark plans this as a partial aggregate before the shuffle, so copies that
    sit in the same input split collapse map-side.  Positions are unique
    records, so the shuffle is evenly spread whatever the key skew.
    """
    return df.dropDuplicates(list(position))


def records(spark: SparkSession, data_dir: str, topic: str) -> DataFrame:
    """A log's distinct records (one row per position)."""
    return once_per_position(read_log(spark, data_dir, topic))


def keyed_values(df: DataFrame) -> DataFrame:
    """Records a keyed aggregation sees: null keys and tombstones are dropped."""
    return df.where(df["key"].isNotNull() & df["value"].isNotNull())
