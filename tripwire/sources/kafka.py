"""Kafka records: decoding, deduplication, and reading/writing topics.

Records follow the schema of Spark's Kafka source: ``key BINARY, value
BINARY, topic STRING, partition INT, offset BIGINT, timestamp TIMESTAMP,
timestampType INT``.  The same decoding serves a live topic and files in
that layout, so jobs can be replayed offline from archived records.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (BinaryType, IntegerType, LongType, StringType,
                               StructField, StructType, TimestampType)

KAFKA_SCHEMA = StructType([
    StructField("key", BinaryType()),
    StructField("value", BinaryType()),
    StructField("topic", StringType()),
    StructField("partition", IntegerType()),
    StructField("offset", LongType()),
    StructField("timestamp", TimestampType()),
    StructField("timestampType", IntegerType()),
])

# A message is identified by where it sits in the log.
POSITION = ["topic", "partition", "offset"]


def utf8(col: str | Column) -> Column:
    """Decode bytes as UTF-8 text (null stays null)."""
    c = F.col(col) if isinstance(col, str) else col
    return c.cast("string")


def distinct_messages(records: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset).

    Replayed reads deliver the same record twice at the same position; they
    are exact copies, so keeping any one is correct.  Re-sent messages sit at
    other offsets and stay.  On a stream this needs a watermark on
    ``timestamp`` (copies share it), see ``distinct_messages_stream``.
    """
    return records.dropDuplicates(POSITION)


def distinct_messages_stream(records: DataFrame, lateness: str) -> DataFrame:
    """Streaming form of ``distinct_messages`` with bounded state."""
    return (records.withWatermark("timestamp", lateness)
            .dropDuplicatesWithinWatermark(POSITION))


def decode_records(records: DataFrame) -> DataFrame:
    """Kafka records as text: position, create time, key and value as UTF-8."""
    return records.select(
        "topic", "partition", "offset", "timestamp",
        utf8("key").alias("key_text"), utf8("value").alias("text"))


def kafka_value_decode(records: DataFrame) -> DataFrame:
    """One row per message with key and value decoded, ordering columns kept."""
    return decode_records(distinct_messages(records))


def drop_resent(records: DataFrame) -> DataFrame:
    """Remove messages a producer re-sent.

    A re-send repeats key bytes, value bytes and create time at a later
    offset; of each such group only the first position is kept.  Grouping
    uses null-safe equality.  The group key is the message content, so a hot
    message (one text sent a third of the time) would land in one task;
    ``min(struct(...))`` is a partial aggregate, so each map task sends at most
    one row per group and the hot group costs one row per task.
    """
    msgs = distinct_messages(records)
    first = (msgs.groupBy("key", "value", "timestamp")
             .agg(F.min(F.struct("partition", "offset", "topic")).alias("first")))
    return first.select(
        F.col("first.topic").alias("topic"),
        F.col("first.partition").alias("partition"),
        F.col("first.offset").alias("offset"),
        "timestamp",
        utf8("value").alias("text"))


def read_kafka_files(spark: SparkSession, path: str, stream: bool = False,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Read Parquet files in Kafka layout, as a table or as a file stream."""
    if not stream:
        return spark.read.schema(KAFKA_SCHEMA).parquet(path)
    reader = spark.readStream.schema(KAFKA_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def kafka_reader_options(bootstrap_servers: str, topics: str | list[str],
                         starting_offsets: str = "earliest",
                         extra: dict[str, str] | None = None) -> dict[str, str]:
    """Options for ``readStream.format("kafka")``.

    Offsets live in the query's checkpoint; ``startingOffsets`` only applies
    on the first start.  Endpoints and credentials are always arguments.
    """
    subscribe = topics if isinstance(topics, str) else ",".join(topics)
    opts = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": subscribe,
        "startingOffsets": starting_offsets,
        "failOnDataLoss": "true",
    }
    opts.update(extra or {})
    return opts


def read_kafka(spark: SparkSession, bootstrap_servers: str, topics: str | list[str],
               starting_offsets: str = "earliest", stream: bool = True,
               extra: dict[str, str] | None = None) -> DataFrame:
    """Subscribe to live topics; one Spark task per Kafka partition."""
    opts = kafka_reader_options(bootstrap_servers, topics, starting_offsets, extra)
    reader = spark.readStream if stream else spark.read
    if not stream:
        opts.pop("failOnDataLoss")
    return reader.format("kafka").options(**opts).load()


def kafka_writer_options(bootstrap_servers: str, topic: str,
                         extra: dict[str, str] | None = None) -> dict[str, str]:
    """Producer settings for the Kafka sink, with full acknowledgement."""
    opts = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "topic": topic,
        "kafka.acks": "all",
        "kafka.batch.size": str(16 * 1024),
        "kafka.linger.ms": "1",
        "kafka.buffer.memory": str(32 * 1024 * 1024),
    }
    opts.update(extra or {})
    return opts


def to_kafka_records(df: DataFrame, value: Column, topic: str,
                     key: Column | None = None) -> DataFrame:
    """Shape rows as Kafka records: binary key (null when absent) and value."""
    key_col = key.cast("binary") if key is not None else F.lit(None).cast("binary")
    return df.select(key_col.alias("key"), value.cast("binary").alias("value"),
                     F.lit(topic).alias("topic"))


def write_kafka_files(records: DataFrame, path: str, batch_id: int = 0) -> None:
    """Write records (``key, value, topic``) to files in Kafka's layout, once for each batch id.

    Each record gets a place as a topic would give it: the number of the task that
    wrote it as partition, and offsets that follow the batch id.  A batch that is
    written again replaces its own files.
    """
    place = F.monotonically_increasing_id()
    (records.select(
        "key", "value", "topic", F.shiftright(place, 33).cast("int").alias("partition"),
        (F.lit(batch_id).cast("bigint") * (1 << 33) + place.bitwiseAND(F.lit((1 << 33) - 1))).alias("offset"),
        F.current_timestamp().alias("timestamp"), F.lit(0).alias("timestampType"))
     .write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}"))


def write_kafka(records: DataFrame, bootstrap_servers: str, topic: str,
                extra: dict[str, str] | None = None) -> None:
    """Publish records to a topic (batch)."""
    (records.write.format("kafka")
     .options(**kafka_writer_options(bootstrap_servers, topic, extra)).save())


def is_brokers(to: str) -> bool:
    """Whether a destination is a list of brokers and not a folder."""
    return re.fullmatch(r"[^/]+:\d+(,[^/]+:\d+)*", to) is not None


def publish(records: DataFrame, to: str, topic: str, batch_id: int = 0,
            extra: dict[str, str] | None = None) -> None:
    """Publish records to a live topic, or to files in its layout.

    ``to`` is a list of brokers (``host:port``) or a folder.  Files hold every batch
    id once.  A topic may get a repeated batch's records twice, as Kafka's sink
    promises delivery, not uniqueness.
    """
    if is_brokers(to):
        write_kafka(records, to, topic, extra)
    else:
        write_kafka_files(records, to, batch_id)
