"""Spread records over shards through a fixed set of virtual slots.

A record's slot is a hash of its key and never changes.  Which shard holds a slot is
written in a small map (one row per slot) that has versions.  Moving load means editing
the map: records are never hashed anew.

``balanced_map`` makes the first version from the bytes in each slot: largest slot first,
each to the shard with the fewest bytes so far.  ``add_shard`` edits a map so that a new
shard takes slots from the others, and no slot moves between old shards.

Defined results: a null text has no bytes and counts with the per-record overhead only; a
null key hashes to a slot like any other value; repeated rows share a slot and get their
own places; an empty table gives an empty map and an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SLOTS = 4096
RECORD_OVERHEAD = 16
MAP = "virtual_slot int, slot_bytes long, slot_rows long, shard int, map_version int"


def record_bytes(text: Column) -> Column:
    """UTF-8 bytes of the text plus the fixed overhead of a record."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + RECORD_OVERHEAD).cast("long")


def virtual_slot(key: Column, slots: int = SLOTS) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(slots)).cast("int")


def slot_totals(records: DataFrame) -> DataFrame:
    """Bytes and rows per virtual slot, of records with ``virtual_slot`` and ``size``."""
    return records.groupBy("virtual_slot").agg(
        F.sum("size").alias("slot_bytes"), F.count(F.lit(1)).alias("slot_rows"))


def balanced_map(totals: DataFrame, shards: int) -> DataFrame:
    """First version of the slot map.  One task walks the slots, of which there are a fixed
    number whatever the size of the data."""
    slots = F.array_sort(F.collect_list(F.struct(
        (-F.col("slot_bytes")).alias("order"), "virtual_slot", "slot_bytes", "slot_rows")))
    start = F.struct(F.array_repeat(F.lit(0).cast("long"), shards).cast("array<bigint>").alias("loads"),
                     F.array().cast("array<int>").alias("placed"))

    def place(state: Column, slot: Column) -> Column:
        target = F.array_position(state["loads"], F.array_min(state["loads"])).cast("int") - 1
        loads = F.transform(state["loads"], lambda load, i: F.when(
            i == target, load + slot["slot_bytes"]).otherwise(load))
        return F.struct(loads.cast("array<bigint>").alias("loads"),
                        F.concat(state["placed"], F.array(target)).cast("array<int>").alias("placed"))

    walked = totals.agg(slots.alias("slots")).select(
        "slots", F.aggregate("slots", start, place, lambda s: s["placed"]).alias("placed"))
    pairs = walked.select(F.explode(F.arrays_zip("slots", "placed")).alias("pair"))
    return pairs.select("pair.slots.virtual_slot", "pair.slots.slot_bytes", "pair.slots.slot_rows",
                        F.col("pair.placed").alias("shard"), F.lit(1).alias("map_version"))


def add_shard(slot_map: DataFrame, shards: int) -> DataFrame:
    """Next version of ``slot_map`` with shard number ``shards`` added: each old shard hands over
    its smallest slots as long as it stays at or above the new mean."""
    by_shard = Window.partitionBy("shard")
    smallest_first = by_shard.orderBy("slot_bytes", "virtual_slot").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    total = slot_map.agg((F.sum("slot_bytes") / (shards + 1)).alias("_mean"))
    spare = F.sum("slot_bytes").over(by_shard) - F.col("_mean")
    moves = F.sum("slot_bytes").over(smallest_first) <= spare
    return slot_map.join(F.broadcast(total)).select(
        "virtual_slot", "slot_bytes", "slot_rows",
        F.when(moves, F.lit(shards)).otherwise(F.col("shard")).cast("int").alias("shard"),
        (F.col("map_version") + 1).alias("map_version"))


def save_map(slot_map: DataFrame, folder: str) -> None:
    """Add a version to the maps stored in ``folder``; earlier versions stay readable."""
    slot_map.write.partitionBy("map_version").mode("append").parquet(folder)


def load_map(spark, folder: str, version: int) -> DataFrame:
    return spark.read.schema(MAP).parquet(folder).where(F.col("map_version") == version)


def place_records(records: DataFrame, slot_map: DataFrame, key: str) -> DataFrame:
    """``records`` with ``shard`` and ``slot``, the record's place in its shard, counted from 0.

    A slot's first place is the running count of rows in the slots before it, so no task sorts
    more than one virtual slot.  The map has a fixed number of rows and is broadcast."""
    before = Window.partitionBy("shard").orderBy("virtual_slot").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = slot_map.select("virtual_slot", "shard", "map_version", F.coalesce(
        F.sum("slot_rows").over(before), F.lit(0)).alias("_first"))
    in_slot = Window.partitionBy("virtual_slot").orderBy(key)
    return records.withColumn("_rank", F.row_number().over(in_slot)) \
        .join(F.broadcast(offsets), "virtual_slot") \
        .withColumn("slot", (F.col("_first") + F.col("_rank") - 1).cast("long")) \
        .drop("_first", "_rank")
