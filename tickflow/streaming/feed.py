"""The trade message feed: reading it as a stream, parsing, quarantine and encoding.

A feed message carries one merged trade as a JSON object, or the JSON string
``"EOS"`` that marks the end of one replay. Markers are dropped (messages after
them are still processed), values that are not a complete JSON object are
quarantined with their offset, and every other message becomes one row, keyed
by its offset, encoded with the same lookups as the batch rows.

The transport is an option: a Kafka topic, or a folder (or single file) of
Parquet holding ``msg_offset, arrival_ts, value``. All sinks are checkpointed
file sinks or idempotent per-batch writes, so stopping and restarting a
consumer never adds a row twice.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickflow.operators import encoding
from tickflow.schemas import FEED_MESSAGE, MERGED_COLUMNS, TRADE_FEED

MARKER = '"EOS"'
# Every field is read as text and converted afterwards, so no odd value can fail a message or stop the stream.
PARSE_SCHEMA = T.ArrayType(T.StructType([T.StructField(f.name, T.StringType()) for f in FEED_MESSAGE.fields]))
PARSE_OPTIONS = {"mode": "PERMISSIVE", "allowNonNumericNumbers": "true"}


def stream_path(path: str) -> str:
    """A path the file stream source accepts: a single local file becomes a glob matching only it."""
    if os.path.isfile(path):
        return f"{path[:-1]}[{path[-1]}]"
    return path


def read_feed_stream(
    spark: SparkSession,
    path: str | None = None,
    kafka_options: dict | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """The feed as a streaming DataFrame of (msg_offset, arrival_ts, value), from its first offset."""
    if kafka_options is not None:
        raw = (
            spark.readStream.format("kafka")
            .option("startingOffsets", "earliest")
            .options(**kafka_options)
            .load()
        )
        return raw.select(
            # Offsets count within a partition; with its number (below 65,536) added they identify a message.
            F.shiftleft("offset", 16).bitwiseOR(F.col("partition").cast("bigint")).alias("msg_offset"),
            F.col("timestamp").alias("arrival_ts"),
            F.col("value").cast("string").alias("value"),
        )
    reader = spark.readStream.schema(TRADE_FEED)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_path(path))


def trimmed(value: Column) -> Column:
    """The value without whitespace of any kind at its ends."""
    return F.btrim(value, F.lit(" \t\n\x0b\f\r"))


def is_marker(value: Column) -> Column:
    return trimmed(value) == F.lit(MARKER)


def converted(text: Column, kind: T.DataType) -> Column:
    """A field's text as ``kind``; null if it isn't one. Whole numbers may be written with a decimal point."""
    if isinstance(kind, T.LongType):
        return text.try_cast("decimal(38,6)").try_cast("bigint")
    if isinstance(kind, T.DoubleType):
        number = text.try_cast("double")
        return F.when(~F.isnan(number), number)
    return text if isinstance(kind, T.StringType) else text.try_cast(kind)


def parse_messages(feed: DataFrame) -> DataFrame:
    """Feed rows (markers removed) with the parsed message in ``msg`` and a ``bad`` flag.

    A value is bad when it is not exactly one complete JSON object. It is parsed as the only member of a list, so
    text after the object makes it bad too; a null value is bad as well. Exploding the parsed list as one member keeps
    the optimizer from parsing again for each column and filter that reads it.
    """
    body = feed.where(~F.coalesce(is_marker(F.col("value")), F.lit(False)))
    text = trimmed(F.col("value"))
    members = F.from_json(F.concat(F.lit("["), text, F.lit("]")), PARSE_SCHEMA, PARSE_OPTIONS)
    parsed = body.select("*", F.explode(F.array(members)).alias("members")).withColumn("msg", F.get("members", F.lit(0)))
    whole = (F.size("members") == 1) & F.col("msg").isNotNull() & text.startswith("{")
    return parsed.withColumn("bad", ~F.coalesce(whole, F.lit(False))).drop("members")


def quarantine(parsed: DataFrame) -> DataFrame:
    """Messages that are neither a marker nor a complete JSON object, copied unchanged."""
    return parsed.where(F.col("bad")).select("msg_offset", "arrival_ts", "value")


def trade_rows(parsed: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per good message: ``keep`` feed columns and the 16 merged columns, read by name."""
    return trade_fields(parsed.where(~F.col("bad")), keep if keep is not None else ["msg_offset"])


def trade_fields(parsed: DataFrame, keep: list[str]) -> DataFrame:
    """``keep`` and the 16 merged columns of every message, all null for a bad one.

    NaN, missing keys and values of another kind become null; timestamp becomes a date.
    """
    fields = []
    for f in FEED_MESSAGE.fields:
        c = converted(F.col(f"msg.{f.name}"), T.DateType() if f.name == "timestamp" else f.dataType)
        fields.append(c.alias(f.name))
    return parsed.select(*[F.col(k) for k in keep], *fields).select(*keep, *MERGED_COLUMNS)


def encode_messages(parsed: DataFrame) -> DataFrame:
    """Good messages encoded exactly as merged rows are, keyed by msg_offset."""
    return encoding.encode(trade_rows(parsed))


def routed_messages(parsed: DataFrame) -> DataFrame:
    """All messages for one table with a folder of ``bad`` ones, which keep their text, and one of encoded trades."""
    routed = parsed.withColumn("value", F.when(F.col("bad"), F.col("value")))
    return encoding.encode(trade_fields(routed, ["bad", "arrival_ts", "value", "msg_offset"]))


def run_to_files(
    df: DataFrame,
    path: str,
    checkpoint: str,
    available_now: bool = True,
    interval: str | None = None,
    partition_by: list[str] = (),
):
    """Append a streaming DataFrame to a checkpointed Parquet file sink.

    With ``available_now`` the query processes what is there and stops;
    otherwise it keeps running on a processing-time trigger and is returned.
    """
    writer = df.writeStream.format("parquet").option("path", path).option("checkpointLocation", checkpoint)
    writer = writer.outputMode("append").partitionBy(*partition_by)
    if available_now:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    return writer.trigger(processingTime=interval or "30 seconds").start()


def replay_messages(rows: DataFrame, seed: int = 42) -> DataFrame:
    """Rows as JSON messages (seq, value), ``seq`` increasing in a reproducible order.

    Each value is a JSON object with every column as a key (null as JSON null,
    dates as yyyy-mm-dd, flags as booleans). Messages are numbered in the order
    of a seeded content hash by a distributed sort.
    """
    columns = rows.columns
    value = F.to_json(F.struct(*[F.col(c) for c in columns]), {"ignoreNullFields": "false"})
    ordered = rows.select(value.alias("value"), F.xxhash64(F.lit(seed), *[F.col(c) for c in columns]).alias("__h"))
    return ordered.orderBy("__h", "value").select(F.monotonically_increasing_id().alias("seq"), "value")


def publish_replay(messages: DataFrame, path: str | None = None, kafka_options: dict | None = None) -> None:
    """Publish the messages, then one end marker, so the marker is the last message sent.

    Messages carry no key. With ``kafka_options`` (bootstrap servers and topic)
    they go to Kafka, whose tasks write side by side, so only the marker's place is certain; otherwise to a Parquet topic
    folder, replaced, where the marker's seq is one more than the largest.
    """
    spark = messages.sparkSession
    if kafka_options is not None:
        messages.select("value").write.format("kafka").options(**kafka_options).save()
        spark.createDataFrame([(MARKER,)], "value string").write.format("kafka").options(**kafka_options).save()
        return
    messages.write.mode("overwrite").parquet(path)
    last = spark.read.parquet(path).agg(F.max("seq")).first()[0]
    marker = spark.createDataFrame([((last if last is not None else -1) + 1, MARKER)], "seq long, value string")
    marker.write.mode("append").parquet(path)
