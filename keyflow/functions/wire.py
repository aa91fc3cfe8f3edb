"""Wire-format order values: decode with registered writer schemas, encode with one schema.

A wire value is a zero byte, a 4-byte big-endian schema id and an Avro record
body written with that schema.  Decoding classifies every value:

* ``tombstone``      - the value is null;
* ``bad_frame``      - shorter than 5 bytes, or the first byte is not 0;
* ``unknown_schema`` - the id is not registered;
* ``corrupt``        - the body is not exactly one record of the writer schema;
* ``ok``             - decoded, then resolved to the reader schema (missing
  fields take the reader's defaults).

The frame checks are built-in column expressions; only the record body goes
through a pandas UDF, one Arrow batch at a time.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from keyflow.functions import avro

TOMBSTONE = "tombstone"
BAD_FRAME = "bad_frame"
UNKNOWN_SCHEMA = "unknown_schema"
CORRUPT = "corrupt"
OK = "ok"

_AVRO_TO_SPARK = {"string": T.StringType(), "bytes": T.BinaryType(), "long": T.LongType(),
                  "int": T.IntegerType(), "double": T.DoubleType(), "float": T.FloatType(),
                  "boolean": T.BooleanType(), "null": T.NullType()}


_PANDAS_DTYPES = {"string": object, "bytes": object, "long": "Int64", "int": "Int32",
                  "double": "Float64", "float": "Float32", "boolean": "boolean", "null": object}

_ZERO = {"string": "", "bytes": b"", "long": 0, "int": 0, "double": 0.0, "float": 0.0,
         "boolean": False}


def reader_struct(reader: list[avro.Field]) -> T.StructType:
    return T.StructType([T.StructField(f.name, _AVRO_TO_SPARK[f.type]) for f in reader])


def frame_schema_id(value: Column) -> Column:
    """The schema id (bytes 1-4, big-endian signed 32-bit) of a well-framed value, else null."""
    unsigned = F.conv(F.hex(F.substring(value, 2, 4)), 16, 10).cast("bigint")
    signed = F.when(unsigned >= F.lit(1 << 31), unsigned - F.lit(1 << 32)).otherwise(unsigned)
    return F.when(well_framed(value), signed.cast("int"))


def well_framed(value: Column) -> Column:
    return (F.length(value) >= avro.FRAME_LENGTH) & (F.substring(value, 1, 1) == F.unhex(F.lit("00")))


def decoder(writers: dict[int, str], reader_text: str):
    """Build a UDF ``(schema_id int, value binary) -> struct<_decoded boolean, fields...>``.

    ``writers`` maps registered schema ids to their schema text; it is a
    handful of entries and travels with the UDF.
    """
    writer_fields = {int(k): avro.parse_record_schema(v) for k, v in writers.items()}
    reader = avro.parse_record_schema(reader_text)
    out_type = T.StructType([T.StructField("_decoded", T.BooleanType()), *reader_struct(reader).fields])

    names = [f.name for f in reader]

    @pandas_udf(out_type)
    def decode(schema_ids: pd.Series, values: pd.Series) -> pd.DataFrame:
        decoded: list = []
        columns: list[list] = [[] for _ in names]
        for sid, val in zip(schema_ids.tolist(), values.tolist()):
            fields = None
            if val is not None and sid is not None and not pd.isna(sid):
                fields = writer_fields.get(int(sid))
            if fields is None:
                decoded.append(None)
                for c in columns:
                    c.append(None)
                continue
            try:
                got, end = avro.decode_record(fields, val, avro.FRAME_LENGTH)
                if end != len(val):
                    raise avro.AvroDecodeError("bytes left over")
                resolved = avro.resolve(got, reader)
            except avro.AvroDecodeError:
                decoded.append(False)
                for c in columns:
                    c.append(None)
                continue
            decoded.append(True)
            for c, n in zip(columns, names):
                c.append(resolved[n])
        cols = {"_decoded": pd.array(decoded, dtype="boolean")}
        for f, c in zip(reader, columns):
            cols[f.name] = pd.array(c, dtype=_PANDAS_DTYPES[f.type])
        return pd.DataFrame(cols)

    return decode, reader


def decode_wire(value: Column, writers: dict[int, str], reader_text: str) -> Column:
    """Struct of ``status``, ``schema_id`` and the reader fields (null unless status is ok)."""
    decode, reader = decoder(writers, reader_text)
    sid = frame_schema_id(value)
    known = sid.isin(list(writers)) if writers else F.lit(False)
    decoded = decode(F.when(known, sid), F.when(known, value))
    status = (F.when(value.isNull(), F.lit(TOMBSTONE))
              .when(~well_framed(value), F.lit(BAD_FRAME))
              .when(~known, F.lit(UNKNOWN_SCHEMA))
              .when(~decoded["_decoded"], F.lit(CORRUPT))
              .otherwise(F.lit(OK)))
    fields = [F.when(status == OK, decoded[f.name]).alias(f.name) for f in reader]
    return F.struct(status.alias("status"), sid.alias("schema_id"), *fields)


def encoder(schema_id: int, writer_text: str):
    """Build a UDF ``struct -> binary`` writing the wire form with one schema (null stays null)."""
    fields = avro.parse_record_schema(writer_text)

    header = avro.frame(schema_id, b"")

    @pandas_udf(T.BinaryType())
    def encode(values: pd.DataFrame) -> pd.Series:
        columns = [values[f.name].tolist() for f in fields]
        out = [header + avro.encode_row(fields, row) for row in zip(*columns)]
        return pd.Series(out, dtype=object)

    return encode, fields


def encode_wire(value: Column, schema_id: int, writer_text: str) -> Column:
    """The wire form of a struct value with the writer schema's fields.

    A tombstone stays null, and so does a value with a null field, which the
    schema cannot carry.  The UDF only ever sees complete values (nulls are
    filled before the call), so integer fields keep their exact type.
    """
    encode, fields = encoder(schema_id, writer_text)
    complete = value.isNotNull()
    for f in fields:
        complete = complete & value[f.name].isNotNull()
    filled = F.struct(*[F.coalesce(value[f.name], F.lit(_ZERO[f.type])).alias(f.name) for f in fields])
    return F.when(complete, encode(filled))
