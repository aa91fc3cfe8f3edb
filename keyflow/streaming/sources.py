"""Log streams: ordered segment folders written from a table, and Kafka topics.

To replay a log export as a stream, its records are written as *segments*:
contiguous offset ranges, oldest first, each with as many files as the scan of the
log has tasks.  A run that takes in one segment at a time sees records in the order
in which a topic would deliver them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyflow.sources.schemas import LOG_SCHEMAS

ROWS_PER_SEGMENT = 1 << 26
MIN_SEGMENTS = 3  # so that every replay has a stop and a restart


def segment_count(raw: DataFrame) -> int:
    """Segments of bounded size that a log is replayed in."""
    return max(MIN_SEGMENTS, -(-raw.count() // ROWS_PER_SEGMENT))


def segment_ranges(raw: DataFrame, segments: int) -> list[tuple[int, int]]:
    """Equal ranges (from, to) of the log's offsets, ``to`` excluded."""
    row = raw.agg(F.min("offset").alias("lo"), F.max("offset").alias("hi")).first()
    lo, hi = int(row["lo"] or 0), int(row["hi"] or 0)
    width = (hi - lo) // segments + 1
    return [(lo + s * width, lo + (s + 1) * width) for s in range(segments)]


def write_segment(raw: DataFrame, folder: str, number: int, offsets: tuple[int, int]) -> None:
    """Write the records of an offset range into ``folder`` as the segment with this number."""
    part = raw.where((F.col("offset") >= offsets[0]) & (F.col("offset") < offsets[1]))
    part.write.parquet(f"{folder.rstrip('/')}/segment={number:06d}")


def read_log_stream(spark: SparkSession, folder: str, topic: str,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """A log read as a stream from a segment folder, with its declared schema.

    A micro-batch holds all files that have arrived since the last one, or at most
    ``max_files_per_trigger``.
    """
    schema = LOG_SCHEMAS[topic]
    reader = spark.readStream.schema(T.StructType([*schema.fields, T.StructField("segment", T.IntegerType())]))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder).select(*schema.fieldNames())


def kafka_log_stream(spark: SparkSession, bootstrap_servers: str, topic: str,
                     starting_offsets: str = "earliest") -> DataFrame:
    """A Kafka topic in the log envelope with raw key and value bytes (needs the Kafka connector).

    Decode values with :mod:`keyflow.functions.wire` or ``from_avro``.
    """
    stream = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topic)
              .option("startingOffsets", starting_offsets)
              .load())
    return stream.select(F.col("partition"), F.col("offset"), F.col("timestamp").alias("ts"),
                         F.col("key"), F.col("value"))
