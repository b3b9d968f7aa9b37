"""Broker topics read from a dump (or a Kafka source) with their declared schemas.

A dump row is (topic, partition, offset, msg_key, value, ingested_at).  Copies of
one message share (topic, partition, offset).  Values are JSON objects; each is
parsed once into a VARIANT and every declared field is coerced to its type, so a
bad field becomes null without losing the message.  Values that are not JSON
objects are kept apart as unreadable.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitwall import schemas
from pitwall.functions.jsonfmt import parse_object, typed_field

IDENTITY = ["topic", "partition", "offset"]

# Topic -> declared value fields.
TOPIC_FIELDS = {
    schemas.FEED_TOPICS["position"]: schemas.POSITION_FIELDS,
    schemas.FEED_TOPICS["laps"]: schemas.LAP_FIELDS,
    schemas.FEED_TOPICS["drivers"]: schemas.DRIVER_FIELDS,
    schemas.FEED_TOPICS["race_control"]: schemas.CONTROL_FIELDS,
    schemas.CONTROL_TOPIC: ["action", "session_key"],
    schemas.CHANGELOG_TOPIC: schemas.POSITION_FIELDS,
}


def topic_messages(log: DataFrame, topic: str | None = None) -> DataFrame:
    """One row per message (copies dropped), optionally of one topic."""
    if topic is not None:
        log = log.where(F.col("topic") == topic)
    return log.dropDuplicates(IDENTITY)


def with_parsed(log: DataFrame) -> DataFrame:
    """Adds ``_v``: the value as a VARIANT when it is a JSON object, else null."""
    return log.withColumn("_v", parse_object(F.col("value")))


def decode_fields(parsed: DataFrame, fields: list[str]) -> list:
    return [typed_field(F.col("_v"), f, schemas.FIELD_TYPES[f]).alias(f) for f in fields]


def decode_topic(log: DataFrame, topic: str, extra: list[str] | None = None) -> DataFrame:
    """Typed rows of one topic: ``seq`` (the offset), ``extra`` columns, then the fields.
    Null and unreadable values give no row."""
    parsed = with_parsed(topic_messages(log, topic)).where(F.col("_v").isNotNull())
    cols = [F.col("offset").alias("seq")] + [F.col(c) for c in (extra or [])]
    return parsed.select(*cols, *decode_fields(parsed, TOPIC_FIELDS[topic]))


def unreadable(log: DataFrame) -> DataFrame:
    """Messages whose non-null value is not a JSON object, exactly as stored."""
    parsed = with_parsed(topic_messages(log))
    return parsed.where(F.col("value").isNotNull() & F.col("_v").isNull()).select(
        "topic", "partition", "offset", "ingested_at", "value")


def changelog_state(log: DataFrame) -> DataFrame:
    """Current state of the keyed position changelog: per key the highest offset decides;
    a null value deletes the key.  Messages with an unreadable key or value are ignored."""
    msgs = topic_messages(log, schemas.CHANGELOG_TOPIC)
    key_v = parse_object(F.col("msg_key"))
    keyed = msgs.select(
        "offset", "value",
        typed_field(key_v, "session_key", T.LongType()).alias("session_key"),
        typed_field(key_v, "driver_number", T.IntegerType()).alias("driver_number"),
        parse_object(F.col("value")).alias("_v"))
    usable = keyed.where(F.col("session_key").isNotNull() & F.col("driver_number").isNotNull()
                         & (F.col("value").isNull() | F.col("_v").isNotNull()))
    latest = usable.groupBy(*schemas.KEY).agg(
        F.max_by(F.struct("value", "_v"), "offset").alias("_m"))
    live = latest.where(F.col("_m.value").isNotNull())
    return live.select(*schemas.KEY,
                       typed_field(F.col("_m._v"), "date", T.TimestampType()).alias("date"),
                       typed_field(F.col("_m._v"), "position", T.IntegerType()).alias("position"))


LOG = T.StructType([
    T.StructField("topic", T.StringType()), T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()), T.StructField("msg_key", T.StringType()),
    T.StructField("value", T.StringType()), T.StructField("ingested_at", T.TimestampType())])


@dataclass(frozen=True)
class TopicSource:
    """Broker messages as the input of streaming jobs, from the earliest offset on.

    ``path`` holds landed messages as Parquet files.  With ``kafka_options`` live topics are read
    instead, which needs Spark's Kafka connector on the classpath.  ``partitions`` is at least the
    number of partitions of any topic: messages are ordered by offset, then by partition."""

    path: str | None = None
    kafka_options: dict | None = None
    partitions: int = 64

    def messages(self, spark: SparkSession, max_files_per_trigger: int | None = None) -> DataFrame:
        if self.kafka_options:
            raw = spark.readStream.format("kafka").options(**self.kafka_options) \
                .option("subscribe", ",".join(TOPIC_FIELDS)).option("startingOffsets", "earliest").load()
            return raw.selectExpr("topic", "partition", "offset", "CAST(key AS STRING) AS msg_key",
                                  "CAST(value AS STRING) AS value", "timestamp AS ingested_at")
        reader = spark.readStream.schema(LOG)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        return reader.parquet(self.path)

    def feed(self, spark: SparkSession, topic: str, max_files_per_trigger: int | None = None) -> DataFrame:
        """The readable messages of one topic as typed rows; copies of a message share their ``seq``."""
        parsed = with_parsed(self.messages(spark, max_files_per_trigger).where(F.col("topic") == topic))
        seq = F.when(F.col("partition") < self.partitions, F.col("offset") * self.partitions + F.col("partition")) \
            .otherwise(F.raise_error(F.lit(f"more than {self.partitions} partitions")))
        return parsed.where(F.col("_v").isNotNull()).select(
            seq.cast("long").alias("seq"), *decode_fields(parsed, TOPIC_FIELDS[topic]))
