"""Lap and position queries over the typed feeds.

Each function takes a session and the folder holding the feed tables and
returns a DataFrame; nothing is collected.  ``block_rows`` bounds the rows one
task holds in the ordered scans (see ``pitwall.operators.scan``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall import config, schemas
from pitwall.operators import laps as lap_ops
from pitwall.operators.asof import asof_join
from pitwall.operators import positions as pos_ops
from pitwall.operators import scan
from pitwall.sources.tables import read_feed

B = scan.DEFAULT_BLOCK_ROWS


def _feeds(spark, tables_dir, dedupe: bool = True):
    """Lap, position and driver feeds.  Position copies never need removing (ties go to the
    highest seq); lap and driver copies only matter where one row per message is returned,
    since the per-lap-key pick collapses identical copies."""
    config.apply_settings(spark)
    return (read_feed(spark, tables_dir, "lap_feed", dedupe=dedupe),
            read_feed(spark, tables_dir, "position_feed", dedupe=False),
            read_feed(spark, tables_dir, "driver_feed", dedupe=dedupe))


def complete_laps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lap messages whose six lap fields are all present (NaN duration and speed 0 kept)."""
    config.apply_settings(spark)
    return lap_ops.complete_laps(read_feed(spark, tables_dir, "lap_feed"))


def latest_position(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest position message per session and driver: latest date, then highest seq."""
    config.apply_settings(spark)
    pos = read_feed(spark, tables_dir, "position_feed", dedupe=False)
    return pos_ops.latest_position(pos).select(*schemas.KEY, "seq", "date", "position")


def position_at_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The running order of every session at its midpoint."""
    config.apply_settings(spark)
    return pos_ops.position_at_time(read_feed(spark, tables_dir, "position_feed", dedupe=False))


def position_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The version history as-of lookups read: one row per driver, session and timestamp."""
    config.apply_settings(spark)
    pos = read_feed(spark, tables_dir, "position_feed", dedupe=False)
    return pos_ops.position_versions(pos)


def _asof_rows(laps: DataFrame, versions: DataFrame, block_rows: int,
               stats: DataFrame) -> DataFrame:
    stamped = lap_ops.asof_positions(laps.select("seq", *schemas.KEY, "date_start"), versions,
                                     block_rows, stats)
    return stamped.select(F.col("seq").alias("lap_seq"), F.col("pos.seq").alias("position_seq"),
                          F.col("pos.time").alias("position_date"),
                          F.col("pos.position").alias("position"))


def asof_position(spark: SparkSession, tables_dir: str, block_rows: int = B) -> DataFrame:
    """For every lap message, the position version in force at the lap's start."""
    laps, pos, _ = _feeds(spark, tables_dir)
    return _asof_rows(laps, pos_ops.keyed_positions(pos), block_rows,
                      pos_ops.block_stats(pos, block_rows))


def asof_position_accepted(spark: SparkSession, tables_dir: str, block_rows: int = B) -> DataFrame:
    """As ``asof_position``, counting only position messages that were newest on arrival."""
    laps, pos, _ = _feeds(spark, tables_dir)
    return _asof_rows(laps, pos_ops.accepted_versions(pos, block_rows), block_rows,
                      pos_ops.block_stats(pos, block_rows))


def driver_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complete laps with every matching driver message (or nulls)."""
    laps, _, drivers = _feeds(spark, tables_dir)
    joined = lap_ops.driver_join(lap_ops.complete_laps(laps), drivers)
    return joined.select(F.col("seq").alias("lap_seq"), "driver_seq", *schemas.LAP_KEY,
                         *lap_ops.DRIVER_TEXTS)


def enriched_laps(spark: SparkSession, tables_dir: str, block_rows: int = B) -> DataFrame:
    """Complete laps with as-of position and driver details, before any filtering."""
    laps, pos, drivers = _feeds(spark, tables_dir)
    return lap_ops.enriched_laps(laps, pos_ops.keyed_positions(pos), drivers, block_rows,
                                 pos_ops.block_stats(pos, block_rows))


def driver_laps(spark: SparkSession, tables_dir: str, block_rows: int = B) -> DataFrame:
    """Position and team of each driver at the start of each lap: one row per lap key."""
    laps, pos, drivers = _feeds(spark, tables_dir, dedupe=False)
    out = lap_ops.driver_laps(laps, pos_ops.keyed_positions(pos), drivers, block_rows,
                              pos_ops.block_stats(pos, block_rows))
    return out.select(*schemas.DRIVER_LAP_COLUMNS)


def rejected_laps(spark: SparkSession, tables_dir: str, block_rows: int = B) -> DataFrame:
    """Enriched laps whose driver texts exceed the store's 255-character columns."""
    laps, pos, drivers = _feeds(spark, tables_dir, dedupe=False)
    out = lap_ops.driver_laps(laps, pos_ops.keyed_positions(pos), drivers, block_rows,
                              pos_ops.block_stats(pos, block_rows))
    return lap_ops.rejected_laps(out)


def lap_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lap keys whose complete content changed after first being sent."""
    config.apply_settings(spark)
    return lap_ops.lap_corrections(read_feed(spark, tables_dir, "lap_feed"))


def classification(spark: SparkSession, tables_dir: str, block_rows: int = B) -> DataFrame:
    """Running order at the end of each session: every driver's position in force at the
    session's first chequered flag (an as-of lookup), or the driver's latest position when
    the session never showed the flag.  ``at`` is the instant used."""
    from pitwall.operators import control as ctl_ops
    config.apply_settings(spark)
    pos = read_feed(spark, tables_dir, "position_feed", dedupe=False)
    control = read_feed(spark, tables_dir, "control_feed", dedupe=False)
    ends = ctl_ops.session_end(control).select("session_key", F.col("first_end").alias("at"))
    drivers = pos_ops.keyed_positions(pos).select(*schemas.KEY).distinct()
    facts = drivers.join(ends, "session_key", "left")
    ended = facts.where(F.col("at").isNotNull())
    found = asof_join(ended, pos_ops.keyed_positions(pos), schemas.KEY, "at", "date",
                              ["seq", "position"], "pos", block_rows,
                              pos_ops.block_stats(pos, block_rows), version_order="seq")
    at_end = found.select(*schemas.KEY, "at", F.col("pos.position").alias("position"),
                          F.col("pos.time").alias("position_date"))
    latest = pos_ops.latest_position(pos).join(
        facts.where(F.col("at").isNull()).select(*schemas.KEY), schemas.KEY, "left_semi")
    open_sessions = latest.select(*schemas.KEY, F.col("date").alias("at"), "position",
                                  F.col("date").alias("position_date"))
    return at_end.unionByName(open_sessions)
