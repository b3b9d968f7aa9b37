"""Reading inputs and keeping intermediate tables in the shared folder."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from pitwall.config import run_dir

LIBRARY = str(Path(__file__).resolve().parents[2])


def find_library(spark: SparkSession) -> None:
    """Let Python workers import this library from where the driver did, if that folder exists
    for them.  Clusters without a common folder get the library by ``--py-files``."""
    known = spark.sparkContext.environment.get("PYTHONPATH", "")
    if LIBRARY not in known.split(":"):
        spark.sparkContext.environment["PYTHONPATH"] = f"{LIBRARY}:{known}".rstrip(":")


def read_columns(spark: SparkSession, tables_dir: str, table: str, *columns: str) -> DataFrame:
    """The named columns of ``table``; other columns never enter the job, so none can clash."""
    find_library(spark)
    return spark.read.parquet(f"{tables_dir}/{table}.parquet").select(*columns)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once under the shared folder and read it back: later steps restart from the
    files when an executor is lost, instead of repeating the work."""
    path = f"{run_dir(df.sparkSession, name)}/{name}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
