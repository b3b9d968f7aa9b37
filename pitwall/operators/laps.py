"""Lap enrichment: complete laps, as-of position, driver details, one row per lap key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall import schemas
from pitwall.operators import scan
from pitwall.operators.asof import asof_join
from pitwall.schemas import KEY, LAP_FIELDS, LAP_KEY

DRIVER_TEXTS = ["name_acronym", "team_name", "team_colour"]


def all_present(columns) -> F.Column:
    """True when every column is non-null (a NaN number counts as present)."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return cond


def complete_laps(laps: DataFrame) -> DataFrame:
    """Lap messages whose six lap fields are all present.  Not ``dropna``: NaN is kept."""
    return laps.where(all_present(LAP_FIELDS))


def asof_positions(laps: DataFrame, versions: DataFrame,
                   block_rows: int = scan.DEFAULT_BLOCK_ROWS,
                   stats: DataFrame | None = None) -> DataFrame:
    """Each lap with ``pos``: the position version in force at ``date_start``
    (struct of time, seq, position), or null.  ``versions`` may be the raw position
    messages: at equal dates the highest seq wins."""
    return asof_join(laps, versions, KEY, "date_start", "date", ["seq", "position"], "pos",
                     block_rows, stats, version_order="seq")


def driver_join(laps: DataFrame, drivers: DataFrame) -> DataFrame:
    """Left join of laps to every driver message of the same session and driver.

    Texts are copied exactly.  Several driver messages multiply the lap; none gives
    null driver columns.  The driver side is a dimension: adaptive execution
    broadcasts it when its measured size is small and falls back to a shuffle join
    (with skew splitting) when it is not.
    """
    d = drivers.where(F.col("session_key").isNotNull() & F.col("driver_number").isNotNull()) \
        .select(*KEY, F.col("seq").alias("driver_seq"), *DRIVER_TEXTS)
    return laps.join(d, KEY, "left")


def enriched_laps(laps: DataFrame, versions: DataFrame, drivers: DataFrame,
                  block_rows: int = scan.DEFAULT_BLOCK_ROWS,
                  stats: DataFrame | None = None) -> DataFrame:
    """Complete laps with their as-of position and every matching driver row, unfiltered."""
    complete = complete_laps(laps)
    stamped = asof_positions(complete, versions, block_rows, stats)
    joined = driver_join(stamped, drivers)
    return joined.select(F.col("seq").alias("lap_seq"), "driver_seq", *LAP_FIELDS,
                         F.col("pos.position").alias("position"), *DRIVER_TEXTS)


def latest_per_lap_key(enriched: DataFrame) -> DataFrame:
    """Drop laps without a position, then keep one row per lap key: the highest lap seq,
    then the highest driver seq (no driver row ranks lowest).  ``first_seq`` is the
    lowest lap seq of the key that had a position."""
    rank = F.struct(F.col("lap_seq"), F.coalesce(F.col("driver_seq"), F.lit(-(2 ** 63))))
    row = F.struct(*[F.col(c) for c in schemas.DRIVER_LAP_COLUMNS + ["lap_seq", "driver_seq"]])
    return enriched.where(F.col("position").isNotNull()).groupBy(*LAP_KEY).agg(
        F.max_by(row, rank).alias("_r"), F.min("lap_seq").alias("first_seq")
    ).select(*[F.col(f"_r.{c}").alias(c) for c in schemas.DRIVER_LAP_COLUMNS],
             F.col("_r.lap_seq").alias("lap_seq"), F.col("_r.driver_seq").alias("driver_seq"),
             "first_seq")


def driver_laps(laps: DataFrame, versions: DataFrame, drivers: DataFrame,
                block_rows: int = scan.DEFAULT_BLOCK_ROWS,
                stats: DataFrame | None = None) -> DataFrame:
    """What position and team each driver had at the start of each lap: one row per lap key."""
    return latest_per_lap_key(enriched_laps(laps, versions, drivers, block_rows, stats))


def text_rejects(df: DataFrame, columns, limit: int, keys) -> DataFrame:
    """One row per (row, over-long text column): reason and the text's length in characters."""
    parts = [
        df.where(F.length(c) > limit).select(
            *keys, F.lit(f"{c} too long").alias("reason"), F.length(c).alias("length"))
        for c in columns
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def rejected_laps(driver_laps_df: DataFrame) -> DataFrame:
    """Lap rows whose driver texts exceed the store's column limit."""
    return text_rejects(driver_laps_df, DRIVER_TEXTS, schemas.DRIVER_TEXT_LIMIT, LAP_KEY)


def fits_store(df: DataFrame) -> F.Column:
    ok = F.lit(True)
    for c in DRIVER_TEXTS:
        ok = ok & (F.col(c).isNull() | (F.length(c) <= schemas.DRIVER_TEXT_LIMIT))
    return ok


def lap_corrections(laps: DataFrame) -> DataFrame:
    """Lap keys whose complete content changed after it was first sent.

    NaN equals NaN: Spark's grouping and distinct treat NaN values as equal.
    """
    complete = complete_laps(laps).where(all_present(LAP_KEY))
    content = F.struct("date_start", "lap_duration", "st_speed")
    return complete.groupBy(*LAP_KEY).agg(
        F.count_distinct(content).alias("versions"),
        F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq"),
        F.min_by("lap_duration", "seq").alias("first_duration"),
        F.max_by("lap_duration", "seq").alias("last_duration"),
    ).where(F.col("versions") > 1)
