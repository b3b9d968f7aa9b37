"""Pace queries over the stored laps and the stored race control."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitwall import config
from pitwall.operators import pace, scan
from pitwall.sources.tables import read_stored_control, read_stored_laps

B = scan.DEFAULT_BLOCK_ROWS


def _laps(spark, tables_dir):
    config.apply_settings(spark)
    return read_stored_laps(spark, tables_dir)


def best_valid_laps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drivers of each session ranked by their best lap whose time race control did not delete."""
    return pace.best_valid_laps(_laps(spark, tables_dir), read_stored_control(spark, tables_dir))


def clean_lap_pace(spark: SparkSession, tables_dir: str, block_rows: int = B) -> DataFrame:
    """Each driver's mean lap time with and without the laps under a warning or safety car."""
    return pace.clean_lap_pace(_laps(spark, tables_dir), read_stored_control(spark, tables_dir), block_rows)


def overtakes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Who passed whom, and in which lap."""
    return pace.overtakes(_laps(spark, tables_dir))


def season_pace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every driver's pace over all sessions, with slow and fast circuits evened out."""
    return pace.season_pace(_laps(spark, tables_dir))
