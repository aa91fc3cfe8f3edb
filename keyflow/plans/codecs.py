"""Output-log round trips and byte encodings: log sink, totals log, wire-format orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.functions import codecs, wire
from keyflow.operators import aggregates
from keyflow.plans.common import Log, distinct_sql
from keyflow.session import new_work_dir
from keyflow.sources import sinks
from keyflow.sources.logs import read_table
from keyflow.sources.schemas import LOG_SCHEMAS

# Registry subjects of the electronic order log and of the wire-format order feed.
ELECTRONIC_SUBJECT = "electronic_order_log-value"
WIRE_SUBJECT = "order_wire_log-value"


def log_sink_roundtrip(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Append the electronic order log (tombstones included) to an output log folder and read it back.

    The append is run twice with the same batch id, as a retry would; the
    second write replaces the first, so nothing is doubled.
    """
    path = path or new_work_dir(spark, "order_log_sink")
    records = Log(spark, data_dir, "electronic_order_log").records
    sinks.append_log(records, path, batch_id=0)
    sinks.append_log(records, path, batch_id=0)
    return sinks.read_output_log(spark, path, LOG_SCHEMAS["electronic_order_log"])


LOG_SINK_ROUNDTRIP_SQL = distinct_sql("electronic_order_log")


def totals_log_codec(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product totals encoded as UTF-8 keys and 8-byte big-endian doubles, and decoded back."""
    rows = Log(spark, data_dir, "electronic_order_log").keyed_rows("key", F.col("value.price").alias("price"))
    totals = aggregates.keyed_total(rows, price=F.col("price"))
    encoded = totals.select("key", codecs.utf8_bytes(F.col("key")).alias("key_bytes"),
                            codecs.double_be_bytes(F.col("total")).alias("value_bytes"))
    return encoded.select("key", "key_bytes", "value_bytes",
                          codecs.utf8_text(F.col("key_bytes")).alias("decoded_key"),
                          codecs.double_from_be_bytes(F.col("value_bytes")).alias("decoded_total"))


def registry(spark: SparkSession, data_dir: str) -> list:
    """The registered schemas (a small configuration table) as driver-side rows."""
    return read_table(spark, data_dir, "schema_registry").select(
        "schema_id", "subject", "version", "schema_text").collect()


def newest_schema(rows: list, subject: str) -> tuple[int, str]:
    best = max((r for r in rows if r["subject"] == subject), key=lambda r: r["version"])
    return int(best["schema_id"]), best["schema_text"]


def wire_order_export(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """The electronic order log in wire form: UTF-8 key bytes and framed Avro values.

    The encoded records are written as a log folder of key, value and timestamp, ``path``,
    and read back from it.
    """
    path = path or new_work_dir(spark, "wire_order_export")
    schema_id, text = newest_schema(registry(spark, data_dir), ELECTRONIC_SUBJECT)
    r = Log(spark, data_dir, "electronic_order_log").records
    sinks.append_log(r.select("partition", "offset", codecs.utf8_bytes(F.col("key")).alias("key"),
                              wire.encode_wire(F.col("value"), schema_id, text).alias("value"), "ts"), path, batch_id=0)
    return sinks.read_output_log(spark, path).select(
        "partition", "offset", "ts", F.col("key").alias("key_bytes"), F.col("value").alias("value_bytes"))


def wire_order_ingest(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """The wire-format order feed decoded with its writer schemas; every record gets a status.

    Decoded records are written to the typed table ``<path>/orders``, all others with
    their raw bytes to ``<path>/quarantine``; the result is read back from both.
    """
    return ingested_records(spark, wire_ingest_job(spark, data_dir, path))


def ingested_records(spark: SparkSession, path: str) -> DataFrame:
    """Every record of an ingested wire feed with its status; fields are null unless it is ``ok``."""
    ok = sinks.read_output_log(spark, f"{path}/orders").withColumn("status", F.lit(wire.OK))
    bad = sinks.read_output_log(spark, f"{path}/quarantine").drop("value").withColumn("key", codecs.utf8_text(F.col("key")))
    return ok.unionByName(bad, allowMissingColumns=True).select(
        "partition", "offset", "ts", "key", "status", "schema_id", "order_id", "electronic_id", "user_id", "price", "time")


def wire_ingest_job(spark: SparkSession, data_dir: str, out_path: str | None = None,
                    batch_id: int = 0) -> str:
    """Decode the wire feed, writing ok records to a typed table and the rest, with their raw
    bytes, to a quarantine folder.  Returns the output folder."""
    path = out_path or new_work_dir(spark, "wire_ingest")
    rows = registry(spark, data_dir)
    writers = {int(r["schema_id"]): r["schema_text"] for r in rows}
    _, reader = newest_schema(rows, WIRE_SUBJECT)
    raw = Log(spark, data_dir, "order_wire_log").records
    decoded = raw.withColumn("_d", wire.decode_wire(F.col("value"), writers, reader)).cache()
    try:
        write_ingest_batch(decoded, path, batch_id)
    finally:
        decoded.unpersist()
    return path


def write_ingest_batch(decoded: DataFrame, path: str, batch_id: int) -> None:
    """Split a decoded batch into the typed table and the quarantine folder (idempotent per batch)."""
    ok = decoded.where(F.col("_d.status") == wire.OK).select(
        "partition", "offset", "ts", codecs.utf8_text(F.col("key")).alias("key"),
        F.col("_d.schema_id").alias("schema_id"),
        *[F.col(f"_d.{f}").alias(f) for f in ("order_id", "electronic_id", "user_id", "price", "time")])
    bad = decoded.where(F.col("_d.status") != wire.OK).select(
        "partition", "offset", "ts", "key", "value", F.col("_d.status").alias("status"),
        F.col("_d.schema_id").alias("schema_id"))
    sinks.append_log(ok, f"{path}/orders", batch_id)
    sinks.append_log(bad, f"{path}/quarantine", batch_id)
