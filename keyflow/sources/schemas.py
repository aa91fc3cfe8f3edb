"""Declared record schemas of the shop's order logs.

Every log shares one envelope: ``partition int, offset bigint, ts timestamp,
key, value``.  A null ``value`` is a tombstone.  Payload schemas are fixed and
declared here rather than inferred from files.
"""

from __future__ import annotations

from pyspark.sql import types as T

ELECTRONIC_ORDER = T.StructType([
    T.StructField("order_id", T.StringType()),
    T.StructField("electronic_id", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("time", T.LongType()),
])

APPLIANCE_ORDER = T.StructType([
    T.StructField("order_id", T.StringType()),
    T.StructField("appliance_id", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("time", T.LongType()),
])

USER = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("address", T.StringType()),
    T.StructField("user_id", T.StringType()),
])

COMBINED_ORDER = T.StructType([
    T.StructField("electronic_order_id", T.StringType()),
    T.StructField("appliance_order_id", T.StringType()),
    T.StructField("appliance_id", T.StringType()),
    T.StructField("user_name", T.StringType()),
    T.StructField("time", T.LongType()),
])


def envelope(key_type: T.DataType, value_type: T.DataType) -> T.StructType:
    """The common log envelope around a key and a payload type."""
    return T.StructType([
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("key", key_type),
        T.StructField("value", value_type),
    ])


LOG_SCHEMAS: dict[str, T.StructType] = {
    "electronic_order_log": envelope(T.StringType(), ELECTRONIC_ORDER),
    "appliance_order_log": envelope(T.StringType(), APPLIANCE_ORDER),
    "user_log": envelope(T.StringType(), USER),
    "order_text_log": envelope(T.StringType(), T.StringType()),
    "order_wire_log": envelope(T.BinaryType(), T.BinaryType()),
}

SCHEMA_REGISTRY = T.StructType([
    T.StructField("schema_id", T.IntegerType()),
    T.StructField("subject", T.StringType()),
    T.StructField("version", T.IntegerType()),
    T.StructField("schema_type", T.StringType()),
    T.StructField("schema_text", T.StringType()),
    T.StructField("registered_at", T.TimestampType()),
])

COMMITTED_OFFSETS = T.StructType([
    T.StructField("consumer_group", T.StringType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("committed_offset", T.LongType()),
    T.StructField("commit_ts", T.TimestampType()),
    T.StructField("metadata", T.StringType()),
])

TABLE_SCHEMAS: dict[str, T.StructType] = {
    **LOG_SCHEMAS,
    "schema_registry": SCHEMA_REGISTRY,
    "committed_offsets": COMMITTED_OFFSETS,
}


def strip_nullability(dt: T.DataType) -> T.DataType:
    """The same type with every field marked nullable, for shape comparison."""
    if isinstance(dt, T.StructType):
        return T.StructType([T.StructField(f.name, strip_nullability(f.dataType), True) for f in dt.fields])
    if isinstance(dt, T.ArrayType):
        return T.ArrayType(strip_nullability(dt.elementType), True)
    if isinstance(dt, T.MapType):
        return T.MapType(strip_nullability(dt.keyType), strip_nullability(dt.valueType), True)
    return dt
