"""Serving jobs: pick the current session and mirror its stored rows.

The stored tables are ``stored_laps`` and ``stored_control`` in ``tables_dir``.
Serving tables live in a run folder (a new folder under the shared
``spark.checkpoint.dir`` unless ``serving_dir`` is given).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall import config, schemas
from pitwall.functions.timefmt import format_export
from pitwall.operators import serving as srv_ops
from pitwall.sinks.serving import ServingSync
from pitwall.sources.tables import read_stored_control, read_stored_laps


def _stored(spark, tables_dir):
    config.apply_settings(spark)
    return read_stored_laps(spark, tables_dir), read_stored_control(spark, tables_dir)


def _session(spark, tables_dir, session_key):
    if session_key is not None:
        return session_key
    laps, control = _stored(spark, tables_dir)
    row = srv_ops.current_session(control, laps).first()
    return row["session_key"] if row is not None else None


def newest_control_session(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Session, id and date of the newest stored race-control row (nulls last, ties by id)."""
    _, control = _stored(spark, tables_dir)
    return srv_ops.newest_row(control, "date").select("session_key", "id", "date")


def newest_lap_session(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Session, id and date_start of the newest stored lap."""
    laps, _ = _stored(spark, tables_dir)
    return srv_ops.newest_row(laps, "date_start").select("session_key", "id", "date_start")


def current_session(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The session the serving tables hold: race control first, laps only as a fallback."""
    laps, control = _stored(spark, tables_dir)
    return srv_ops.current_session(control, laps)


def _empty_like(df: DataFrame) -> DataFrame:
    return df.where(F.lit(False))


def incremental_scan_laps(spark: SparkSession, tables_dir: str, session_key: int | None = None,
                          cursor: int = 0) -> DataFrame:
    """Stored laps of one session (default: the current one) with id above the cursor."""
    laps, _ = _stored(spark, tables_dir)
    s = _session(spark, tables_dir, session_key)
    if s is None:
        return _empty_like(laps)
    return srv_ops.rows_after_cursor(laps, s, cursor)


def incremental_scan_control(spark: SparkSession, tables_dir: str,
                             session_key: int | None = None, cursor: int = 0) -> DataFrame:
    """Stored race-control rows of one session (default: the current one) above the cursor."""
    _, control = _stored(spark, tables_dir)
    s = _session(spark, tables_dir, session_key)
    if s is None:
        return _empty_like(control)
    return srv_ops.rows_after_cursor(control, s, cursor)


def sync_cursor(spark: SparkSession, tables_dir: str, session_key: int | None = None,
                cursor_laps: int = 0, cursor_control: int = 0) -> DataFrame:
    """Per serving table: rows a round would fetch and the cursor it would move to."""
    laps, control = _stored(spark, tables_dir)
    s = _session(spark, tables_dir, session_key)
    parts = []
    for name, df, cur in (("driver_laps", laps, cursor_laps), ("race_control", control, cursor_control)):
        rows = srv_ops.rows_after_cursor(df, s, cur) if s is not None else _empty_like(df)
        parts.append(rows.agg(F.count(F.lit(1)).alias("fetched"), F.max("id").alias("_top"))
                     .select(F.lit(name).alias("serving_table"), "fetched",
                             F.coalesce(F.col("_top"), F.lit(cur).cast("long")).alias("cursor")))
    return parts[0].unionByName(parts[1])


def export_rows(spark: SparkSession, tables_dir: str, session_key: int | None = None) -> DataFrame:
    """Current-session stored laps as serving records: text retry id and ISO time text."""
    laps, _ = _stored(spark, tables_dir)
    s = _session(spark, tables_dir, session_key)
    rows = srv_ops.rows_after_cursor(laps, s, -(2 ** 63)) if s is not None else _empty_like(laps)
    return rows.select(F.col("id").cast("string").alias("row_id"),
                       format_export(F.col("date_start")).alias("date_start_text"),
                       *[c for c in schemas.STORED_LAP_COLUMNS if c not in ("id", "date_start")])


def sync_current_session(spark: SparkSession, tables_dir: str,
                         serving_dir: str | None = None) -> DataFrame:
    """Mirror the current session's stored laps and race control into the serving tables;
    returns every served row (table, id, session, event time)."""
    laps, control = _stored(spark, tables_dir)
    sync = ServingSync(spark, serving_dir or config.run_dir(spark, "sync_current_session"))
    sync.sync_round({"driver_laps": laps, "race_control": control})
    return sync.served()


def sync_rounds(spark: SparkSession, tables_dir: str, sessions: list,
                serving_dir: str | None = None) -> DataFrame:
    """Run one sync round per given session (a rollover clears and reloads); returns
    (round, serving_table, id, session_key) for what each round left served."""
    laps, control = _stored(spark, tables_dir)
    root = serving_dir or config.run_dir(spark, "sync_rounds")
    sync = ServingSync(spark, f"{root}/serving")
    for number, session in enumerate(sessions, start=1):
        sync.sync_round({"driver_laps": laps, "race_control": control}, session_key=session)
        sync.served().select(F.lit(number).alias("round"), "serving_table", "id", "session_key") \
            .write.mode("append").parquet(f"{root}/rounds")
    return spark.read.parquet(f"{root}/rounds")
