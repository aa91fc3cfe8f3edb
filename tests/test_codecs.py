"""Byte codecs: totals as 8-byte doubles, wire-format Avro values, UTF-8 keys."""

from __future__ import annotations

import json
import struct

from pyspark.sql import functions as F

from keyflow.functions import avro, codecs, wire
from keyflow.plans import codecs as codec_jobs

ORDER_V1 = json.dumps({"type": "record", "name": "Order", "fields": [
    {"name": "order_id", "type": "string"}, {"name": "electronic_id", "type": "string"},
    {"name": "user_id", "type": "string"}, {"name": "time", "type": "long"}]})
ORDER_V2 = json.dumps({"type": "record", "name": "Order", "fields": [
    {"name": "order_id", "type": "string"}, {"name": "electronic_id", "type": "string"},
    {"name": "user_id", "type": "string"}, {"name": "price", "type": "double", "default": 0.0},
    {"name": "time", "type": "long"}]})


def _zigzag(n):
    z = (n << 1) ^ (n >> 63)
    out = bytearray()
    while z >= 0x80:
        out.append((z & 0x7F) | 0x80)
        z >>= 7
    out.append(z)
    return bytes(out)


def _string(s):
    b = s.encode()
    return _zigzag(len(b)) + b


def test_totals_codec_round_trip(spark, small_dir):
    rows = codec_jobs.totals_log_codec(spark, small_dir).collect()
    assert rows
    for r in rows:
        assert r["key_bytes"] == r["key"].encode("utf-8") and r["decoded_key"] == r["key"]
        assert len(r["value_bytes"]) == 8
        assert struct.unpack(">d", r["value_bytes"])[0] == r["decoded_total"]


def test_double_codec_exact_for_awkward_values(spark):
    values = [0.1 + 0.2, -0.0, 1e308, -5e-324, 11167.189999999999, None]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    out = df.select("x", codecs.double_be_bytes(F.col("x")).alias("b")).select(
        "x", "b", codecs.double_from_be_bytes(F.col("b")).alias("y")).collect()
    for r in out:
        if r["x"] is None:
            assert r["b"] is None and r["y"] is None
        else:
            assert r["b"] == struct.pack(">d", r["x"]) and struct.pack(">d", r["y"]) == r["b"]


def test_wire_statuses(spark):
    body2 = _string("o1") + _string("tv-1") + _string("u1") + struct.pack("<d", 12.5) + _zigzag(1772410203317)
    body1 = _string("o2") + _string("tv-2") + _string("u2") + _zigzag(-3)
    # Made-up wire values for the test, including deliberately broken frames.
    values = {
        "ok2": b"\x00" + struct.pack(">i", 2) + body2,
        "ok1": b"\x00" + struct.pack(">i", 1) + body1,
        "tomb": None,
        "short": b"\x00\x00\x00",
        "magic": b"\x01" + struct.pack(">i", 2) + body2,
        "unknown": b"\x00" + struct.pack(">i", 99) + body2,
        "truncated": b"\x00" + struct.pack(">i", 2) + body2[:-3],
        "extra": b"\x00" + struct.pack(">i", 1) + body1 + b"\x00",
        "empty": b"",
        "high_id": b"\x00\xff\xff\xff\xfe" + body2,
    }
    df = spark.createDataFrame([(k, v) for k, v in values.items()], "name string, value binary")
    out = df.select("name", wire.decode_wire(F.col("value"), {1: ORDER_V1, 2: ORDER_V2}, ORDER_V2).alias("d"))
    got = {r["name"]: r["d"] for r in out.collect()}
    assert {k: v["status"] for k, v in got.items()} == {
        "ok2": "ok", "ok1": "ok", "tomb": "tombstone", "short": "bad_frame", "magic": "bad_frame",
        "unknown": "unknown_schema", "truncated": "corrupt", "extra": "corrupt", "empty": "bad_frame",
        "high_id": "unknown_schema"}
    assert (got["ok2"]["order_id"], got["ok2"]["price"], got["ok2"]["time"]) == ("o1", 12.5, 1772410203317)
    assert (got["ok1"]["price"], got["ok1"]["time"], got["ok1"]["schema_id"]) == (0.0, -3, 1)
    assert got["unknown"]["schema_id"] == 99 and got["short"]["schema_id"] is None
    assert got["high_id"]["schema_id"] == -2
    assert got["truncated"]["order_id"] is None


def test_wire_export_decodes_to_input(spark, small_dir):
    rows = codec_jobs.wire_order_export(spark, small_dir).collect()
    scan = {(r["partition"], r["offset"]): r for r in
            __import__("keyflow.plans.electronic", fromlist=["e"]).electronic_log_scan(spark, small_dir).collect()}
    schema_id, text = codec_jobs.newest_schema(codec_jobs.registry(spark, small_dir), codec_jobs.ELECTRONIC_SUBJECT)
    fields = avro.parse_record_schema(text)
    assert len(rows) == len(scan)
    for r in rows:
        src = scan[(r["partition"], r["offset"])]
        assert r["key_bytes"] == (src["key"].encode() if src["key"] is not None else None)
        if src["is_tombstone"]:
            assert r["value_bytes"] is None
            continue
        v = r["value_bytes"]
        assert v[0] == 0 and struct.unpack(">i", v[1:5])[0] == schema_id
        decoded, end = avro.decode_record(fields, v, 5)
        assert end == len(v)
        assert decoded == {f: src[f] for f in ("order_id", "electronic_id", "user_id", "price", "time")}


def test_wire_ingest_reads_the_feed(spark, small_dir):
    out = codec_jobs.wire_order_ingest(spark, small_dir)
    statuses = {r["status"] for r in out.collect()}
    assert "ok" in statuses and statuses <= {"ok", "tombstone", "bad_frame", "unknown_schema", "corrupt"}
    bad = out.where(F.col("status") != "ok").where(F.col("order_id").isNotNull()).count()
    assert bad == 0


def test_invalid_utf8_keys_are_replaced(spark):
    # Made-up key bytes for the test: UTF-16 with a byte-order mark, and a cut multi-byte sequence.
    df = spark.createDataFrame([(b"\xff\xfea\x00",), ("tv".encode(),), (b"ab\xc3",), (None,)], "k binary")
    got = [r["s"] for r in df.select(codecs.utf8_text(F.col("k")).alias("s")).collect()]
    assert got == [b"\xff\xfea\x00".decode("utf-8", "replace"), "tv", "ab�", None]


def test_wire_round_trip(spark, small_dir):
    """Export the typed log to the wire form, ingest it back, and get the typed records again."""
    import os
    import tempfile

    from keyflow.plans import electronic

    folder = tempfile.mkdtemp(prefix="keyflow-wire-")
    exported = codec_jobs.wire_order_export(spark, small_dir).select(
        "partition", "offset", "ts", F.col("key_bytes").alias("key"), F.col("value_bytes").alias("value"))
    exported.write.parquet(os.path.join(folder, "order_wire_log.parquet"))
    spark.read.parquet(os.path.join(small_dir, "schema_registry.parquet")).write.parquet(
        os.path.join(folder, "schema_registry.parquet"))
    back = {(r["partition"], r["offset"]): r for r in codec_jobs.wire_order_ingest(spark, folder).collect()}
    scan = electronic.electronic_log_scan(spark, small_dir).collect()
    assert len(back) == len(scan)
    fields = ("order_id", "electronic_id", "user_id", "price", "time")
    for s in scan:
        r = back[(s["partition"], s["offset"])]
        assert r["key"] == s["key"] and r["ts"] == s["ts"]
        if s["is_tombstone"]:
            assert r["status"] == "tombstone"
        else:
            assert r["status"] == "ok" and all(r[f] == s[f] for f in fields)
