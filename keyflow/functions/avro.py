"""Binary encoding of flat Avro records, and the wire frame around them.

Only what the order logs use is supported: records whose fields are
``string``, ``bytes``, ``long``, ``int``, ``double``, ``float``, ``boolean``
or ``null``, with optional defaults.  A wire value is a zero byte, the writer
schema's id as a 4-byte big-endian integer, then the record body.

These are small per-value helpers; the jobs run them inside Arrow-batched
pandas UDFs (:mod:`keyflow.functions.wire`) so Spark partitions the work.
"""

from __future__ import annotations

import json
import struct
from dataclasses import dataclass
from typing import Any

MAGIC = 0
FRAME_LENGTH = 5

_NO_DEFAULT = object()


class AvroDecodeError(ValueError):
    """The bytes are not one record of the writer schema."""


@dataclass(frozen=True)
class Field:
    name: str
    type: str
    default: Any = _NO_DEFAULT

    @property
    def has_default(self) -> bool:
        return self.default is not _NO_DEFAULT


def parse_record_schema(text: str) -> list[Field]:
    """Fields of a flat Avro record schema given as JSON text."""
    doc = json.loads(text)
    if doc.get("type") != "record":
        raise ValueError("only record schemas are supported")
    fields = []
    for f in doc["fields"]:
        ftype = f["type"]
        if not isinstance(ftype, str) or ftype not in (
                "string", "bytes", "long", "int", "double", "float", "boolean", "null"):
            raise ValueError(f"unsupported field type {ftype!r}")
        fields.append(Field(f["name"], ftype, f.get("default", _NO_DEFAULT)))
    return fields


def _zigzag_varint(n: int) -> bytes:
    z = (n << 1) ^ (n >> 63)
    z &= (1 << 64) - 1
    out = bytearray()
    while z >= 0x80:
        out.append((z & 0x7F) | 0x80)
        z >>= 7
    out.append(z)
    return bytes(out)


def _read_varint(buf: bytes, pos: int) -> tuple[int, int]:
    shift, acc = 0, 0
    while True:
        if pos >= len(buf):
            raise AvroDecodeError("truncated varint")
        b = buf[pos]
        pos += 1
        acc |= (b & 0x7F) << shift
        if not b & 0x80:
            break
        shift += 7
        if shift > 63:
            raise AvroDecodeError("varint too long")
    if acc >> 64:
        raise AvroDecodeError("number beyond 64 bits")
    return (acc >> 1) ^ -(acc & 1), pos


def encode_record(fields: list[Field], values: dict[str, Any]) -> bytes:
    """Avro binary body of one record."""
    return encode_row(fields, [values[f.name] for f in fields])


def encode_row(fields: list[Field], row) -> bytes:
    """Avro binary body of one record given its field values in schema order."""
    out = bytearray()
    for f, v in zip(fields, row):
        if f.type == "string":
            data = v.encode("utf-8")
            out += _zigzag_varint(len(data)) + data
        elif f.type == "bytes":
            out += _zigzag_varint(len(v)) + bytes(v)
        elif f.type in ("long", "int"):
            out += _zigzag_varint(int(v))
        elif f.type == "double":
            out += struct.pack("<d", float(v))
        elif f.type == "float":
            out += struct.pack("<f", float(v))
        elif f.type == "boolean":
            out.append(1 if v else 0)
    return bytes(out)


def decode_record(fields: list[Field], buf: bytes, pos: int = 0) -> tuple[dict[str, Any], int]:
    """Decode one record body starting at ``pos``; returns the values and the end position."""
    values: dict[str, Any] = {}
    for f in fields:
        if f.type in ("string", "bytes"):
            n, pos = _read_varint(buf, pos)
            if n < 0 or pos + n > len(buf):
                raise AvroDecodeError("truncated string")
            raw = buf[pos:pos + n]
            pos += n
            if f.type == "string":
                try:
                    values[f.name] = raw.decode("utf-8")
                except UnicodeDecodeError as exc:
                    raise AvroDecodeError("invalid UTF-8 string") from exc
            else:
                values[f.name] = bytes(raw)
        elif f.type in ("long", "int"):
            values[f.name], pos = _read_varint(buf, pos)
        elif f.type == "double":
            if pos + 8 > len(buf):
                raise AvroDecodeError("truncated double")
            values[f.name] = struct.unpack_from("<d", buf, pos)[0]
            pos += 8
        elif f.type == "float":
            if pos + 4 > len(buf):
                raise AvroDecodeError("truncated float")
            values[f.name] = struct.unpack_from("<f", buf, pos)[0]
            pos += 4
        elif f.type == "boolean":
            if pos >= len(buf):
                raise AvroDecodeError("truncated boolean")
            values[f.name] = buf[pos] != 0
            pos += 1
        else:
            values[f.name] = None
    return values, pos


def resolve(values: dict[str, Any], reader: list[Field]) -> dict[str, Any]:
    """Project writer values onto a reader schema, filling reader defaults for missing fields."""
    out = {}
    for f in reader:
        if f.name in values:
            out[f.name] = values[f.name]
        elif f.has_default:
            out[f.name] = f.default
        else:
            raise AvroDecodeError(f"field {f.name} missing without default")
    return out


def frame(schema_id: int, body: bytes) -> bytes:
    """Wire form: zero byte, 4-byte big-endian schema id, body."""
    return bytes([MAGIC]) + struct.pack(">i", schema_id) + body
