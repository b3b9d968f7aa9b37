"""Exact duplicates by progressive refinement.

Texts are equal when they are identical after each run of white space became one space.
Documents are grouped by length and a hash of the first characters.  Only members of groups
with two or more documents have their whole text hashed, and only hashes are shuffled.

Which groups survive is passed back to the scan as a table of at most ``filter_buckets``
bucket numbers, small enough to broadcast at any input size.  A bucket shared by chance only
costs one more full hash; the result rests on the full hash alone.

Defined results: a null text equals an empty one; the smallest id of a group stays, and the
rows that repeat this id with it; an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.llm.tables import stored

PREFIX_CHARS = 256
FILTER_BUCKETS = 1 << 18


def normalised(text: Column) -> Column:
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def text_digest(text: Column) -> Column:
    """SHA-256 of the normalised text, in lower-case hex."""
    return F.sha2(normalised(text), 256)


def mark_copies(docs: DataFrame, key: str = "doc_id", text: str = "text",
                prefix_chars: int = PREFIX_CHARS,
                filter_buckets: int = FILTER_BUCKETS, **extra: Column) -> DataFrame:
    """One row per document: ``key``, ``keep_id``, ``group_size``, ``kept``, and the ``extra``
    expressions over ``docs``."""
    body = docs.select(F.col(key).alias("_id"), normalised(F.col(text)).alias("_text"),
                       *[column.alias(name) for name, column in extra.items()])
    sized = body.withColumn("_length", F.length("_text")).withColumn(
        "_head", F.xxhash64(F.substring("_text", 1, prefix_chars)))
    bucket = F.pmod(F.xxhash64("_length", "_head"), F.lit(filter_buckets))
    surviving = sized.groupBy("_length", "_head").count().where("count > 1") \
        .select(bucket.alias("_bucket")).distinct().withColumn("_survives", F.lit(True))
    hashed = sized.withColumn("_bucket", bucket).join(F.broadcast(surviving), "_bucket", "left") \
        .withColumn("_hash", F.when(F.col("_survives"), F.sha2("_text", 256))) \
        .select("_id", "_length", "_hash", *extra)
    # Written first: a join of two plain tables can split the rows of a large group.
    groups = stored(hashed.where(F.col("_hash").isNotNull()).groupBy("_length", "_hash").agg(
        F.min("_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")).where("group_size > 1"), "groups")
    return hashed.join(groups, ["_length", "_hash"], "left").select(
        F.col("_id").alias(key),
        F.coalesce("keep_id", "_id").alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        (F.col("keep_id").isNull() | F.col("keep_id").eqNullSafe(F.col("_id"))).alias("kept"),
        *extra)


def drop_copies(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without the later copies of a text."""
    dropped = mark_copies(docs, key, text).where(~F.col("kept")).select(F.col(key).alias("_dropped"))
    return docs.join(dropped, docs[key] == dropped["_dropped"], "left_anti")
