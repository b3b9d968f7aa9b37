"""Typed tables landed from broker topics, one folder per topic, continued from saved offsets.

Under ``root``: a table for each topic, ``quarantine`` for unreadable messages, and ``offsets``
with what each run read.  Every table has a folder for each run.  Offsets are saved last, so a run
that failed is repeated into the same folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall import schemas
from pitwall.functions.jsonfmt import parse_object, typed_field
from pitwall.sinks.store import _exists
from pitwall.sources.topics import TOPIC_FIELDS, topic_messages

OFFSETS = "run int, topic string, partition int, last_offset long, messages long, decoded long"


def land_topics(log: DataFrame, root: str) -> DataFrame:
    """Land the messages after the saved offsets; returns counts over all runs per topic.

    Integers must be JSON integers.  A deletion on the changelog topic is a row with ``deleted``
    true and the fields of its key.  ``partition`` and ``seq`` (the offset) identify a message."""
    spark = log.sparkSession
    saved = spark.createDataFrame([], OFFSETS)
    if _exists(spark, f"{root}/offsets"):
        saved = spark.read.schema(OFFSETS).parquet(f"{root}/offsets")
    run = (saved.agg(F.max("run")).first()[0] or 0) + 1
    ends = saved.groupBy("topic", "partition").agg(F.max("last_offset").alias("_end"))
    fresh = topic_messages(log).join(ends, ["topic", "partition"], "left").where(
        F.col("_end").isNull() | (F.col("offset") > F.col("_end")))

    deleted = (F.col("topic") == schemas.CHANGELOG_TOPIC) & F.col("value").isNull()
    fields = list(dict.fromkeys(f for names in TOPIC_FIELDS.values() for f in names))
    parsed = fresh.withColumn("deleted", deleted).withColumn(
        "_v", parse_object(F.when(deleted, F.col("msg_key")).otherwise(F.col("value"))))
    staged = f"{root}/staging/run={run}"
    parsed.select(
        "topic", "partition", F.col("offset").alias("seq"), "ingested_at", "deleted",
        (deleted | F.col("_v").isNotNull()).alias("decoded"), F.when(F.col("_v").isNull(), F.col("value")).alias("value"),
        *[typed_field(F.col("_v"), f, schemas.FIELD_TYPES[f], strict=True).alias(f) for f in fields],
    ).write.mode("overwrite").parquet(staged)
    rows = spark.read.parquet(staged)

    for topic, names in TOPIC_FIELDS.items():
        mark = ["deleted"] if topic == schemas.CHANGELOG_TOPIC else []
        rows.where((F.col("topic") == topic) & F.col("decoded")).select(
            "partition", "seq", "ingested_at", *mark, *names).write.mode("overwrite").parquet(f"{root}/{topic}/run={run}")
    rows.where(~F.col("decoded")).select("topic", "partition", "seq", "ingested_at", "value") \
        .write.mode("overwrite").parquet(f"{root}/quarantine/run={run}")
    rows.groupBy("topic", "partition").agg(
        F.max("seq").alias("last_offset"), F.count(F.lit(1)).alias("messages"), F.count_if("decoded").alias("decoded")) \
        .write.mode("overwrite").parquet(f"{root}/offsets/run={run}")
    return spark.read.schema(OFFSETS).parquet(f"{root}/offsets").groupBy("topic").agg(
        F.sum("messages").alias("messages"), F.sum("decoded").alias("decoded"),
        F.sum(F.col("messages") - F.col("decoded")).alias("unreadable"))
