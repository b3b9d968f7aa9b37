"""Position versions, latest position per driver, and the newest-on-arrival rule."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.operators import scan
from pitwall.schemas import KEY


def keyed_positions(positions: DataFrame) -> DataFrame:
    """Position messages that can take part in a lookup: key and date present."""
    return positions.where(F.col("session_key").isNotNull() & F.col("driver_number").isNotNull()
                           & F.col("date").isNotNull())


def position_versions(positions: DataFrame) -> DataFrame:
    """One version per (session, driver, date): the message with the highest seq.

    ``superseded`` counts the other messages at the same key and date.  Copies of one
    message (equal seq) collapse here, so the input need not be de-duplicated first.
    """
    return keyed_positions(positions).groupBy(*KEY, "date").agg(
        F.max_by(F.struct("seq", "position"), F.col("seq")).alias("_v"),
        (F.count_distinct("seq") - 1).alias("superseded"),
    ).select(*KEY, "date", F.col("_v.seq").alias("seq"), F.col("_v.position").alias("position"),
             "superseded")


def block_stats(positions: DataFrame, block_rows: int = scan.DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Per (session, driver) time spread of the raw feed, sizing the as-of scan blocks.
    A partial aggregate straight off the scan; copies do not matter for sizing."""
    return scan.time_stats(keyed_positions(positions), KEY, "date", block_rows)


def latest_position(positions: DataFrame) -> DataFrame:
    """The newest message per (session, driver): latest date, then highest seq.

    Aggregated partially before the shuffle, so a hot driver costs one row per map task.
    """
    row = F.struct("seq", "date", "position")
    return keyed_positions(positions).groupBy(*KEY).agg(
        F.max_by(row, F.struct("date", "seq")).alias("_r")
    ).select(*KEY, "_r.seq", "_r.date", "_r.position")


def position_at_time(positions: DataFrame, session: int | None = None,
                     instant: datetime | None = None) -> DataFrame:
    """The running order of ``session`` (default: each session) at ``instant`` (default: halfway
    between the session's first and last message, to the millisecond).

    Each driver counts with the latest message up to then.  ``place`` follows the position, nulls
    last; equal positions go by later date, then by lower driver number."""
    known = keyed_positions(positions)
    if session is not None:
        known = known.where(F.col("session_key") == session)
    if instant is not None:
        timed = known.withColumn("instant", F.lit(instant))
    else:
        half = F.floor((F.unix_micros(F.min("date")) + F.unix_micros(F.max("date"))) / 2000)
        timed = known.join(known.groupBy("session_key").agg(F.timestamp_millis(half).alias("instant")), "session_key")
    latest = timed.where(F.col("date") <= F.col("instant")).groupBy("session_key", "instant", "driver_number").agg(
        F.max_by(F.struct("seq", "date", "position"), F.struct("date", "seq")).alias("_r"))
    order = Window.partitionBy("session_key").orderBy(
        F.col("_r.position").asc_nulls_last(), F.col("_r.date").desc(), "driver_number")
    return latest.select("session_key", "instant", F.row_number().over(order).alias("place"), "driver_number",
                         "_r.seq", "_r.date", "_r.position")


def newest_on_arrival(positions: DataFrame, block_rows: int = scan.DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Flag messages that were the newest of their key when they arrived.

    Walking a key's messages in seq order, a message is newest when its date is at
    least the greatest date of all earlier messages (so its (date, seq) beats them
    all).  Out-of-order arrivals are not.  Adds ``accepted`` (boolean).
    The running maximum is a blocked scan, so a hot key stays parallel.
    """
    blocked = scan.seq_blocks(keyed_positions(positions), "seq", block_rows)
    # One shuffle by (key, block) serves both the copy removal (copies share key, block and
    # seq) and the window of the scan.
    keyed = blocked.repartition(*KEY, scan.BLOCK).dropDuplicates([*KEY, scan.BLOCK, "seq"])
    walked = scan.prefix_max(keyed, KEY, [F.col("seq")], F.col("date"), "_prev_max")
    return walked.withColumn(
        "accepted", F.col("_prev_max").isNull() | (F.col("date") >= F.col("_prev_max"))
    ).drop("_prev_max", scan.BLOCK)


def accepted_versions(positions: DataFrame, block_rows: int = scan.DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Messages that were newest on arrival: the versions an arrival-order changelog holds.
    At equal dates the as-of lookup keeps the highest seq."""
    return newest_on_arrival(positions, block_rows).where("accepted").drop("accepted")
