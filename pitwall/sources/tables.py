"""Typed tables kept as Parquet, one folder or file per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall import schemas


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def messages(df: DataFrame, identity: tuple[str, ...] = ("seq",)) -> DataFrame:
    """One row per message: re-delivered copies share their identity columns."""
    return df.dropDuplicates(list(identity))


def read_feed(spark: SparkSession, tables_dir: str, table: str, dedupe: bool = True) -> DataFrame:
    """A typed feed (position_feed, lap_feed, driver_feed, control_feed) with its declared schema."""
    schema = schemas.FEED_SCHEMAS[table]
    df = read_table(spark, tables_dir, table).select(
        *[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
    return messages(df) if dedupe else df


def read_stored_laps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "stored_laps").select(
        *[F.col(f.name).cast(f.dataType).alias(f.name) for f in schemas.STORED_LAPS.fields])


def read_stored_control(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "stored_control").select(
        *[F.col(f.name).cast(f.dataType).alias(f.name) for f in schemas.STORED_CONTROL.fields])
