"""The two stored tables in Spark's catalog, for anyone to query by name.

Columns and types come from the shared schemas.  Texts have the length limits of the stores, which
Spark checks on every write.  Times are wall-clock times in UTC without a zone, so they read the
same whatever the session's time zone.  Rows that a table must refuse go to ``<table>_refused``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitwall import schemas
from pitwall.functions.timefmt import wall_clock
from pitwall.operators.laps import DRIVER_TEXTS

TABLES = {"driver_laps": schemas.STORED_LAPS, "race_control": schemas.STORED_CONTROL}
LIMITS = {**dict.fromkeys(DRIVER_TEXTS, schemas.DRIVER_TEXT_LIMIT),
          **dict.fromkeys(("category", "flag"), schemas.CONTROL_TEXT_LIMIT)}


def _type(field: T.StructField) -> str:
    if isinstance(field.dataType, T.TimestampType):
        return "TIMESTAMP_NTZ"
    return f"VARCHAR({LIMITS[field.name]})" if field.name in LIMITS else field.dataType.simpleString()


def declare(spark: SparkSession, database: str) -> None:
    """Create the database and its tables where they are absent."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    for name, schema in TABLES.items():
        columns = ", ".join(f"{f.name} {_type(f)}" for f in schema.fields)
        plain = ", ".join(f"{f.name} {'STRING' if f.name in LIMITS else _type(f)}" for f in schema.fields)
        spark.sql(f"CREATE TABLE IF NOT EXISTS {database}.{name} ({columns}) USING parquet")
        spark.sql(f"CREATE TABLE IF NOT EXISTS {database}.{name}_refused ({plain}, reason STRING) USING parquet")


def refusal(name: str) -> Column:
    """Why a row cannot enter the table, or null."""
    long_texts = [F.when(F.length(f.name) > LIMITS[f.name], F.lit(f"{f.name} too long"))
                  for f in TABLES[name].fields if f.name in LIMITS]
    return F.coalesce(*long_texts)


def load(rows: DataFrame, database: str, name: str) -> None:
    """Make the declared table hold ``rows``, without those it refuses.  Of laps with one key the
    highest id stays; a key with a null equals no other."""
    fields = [wall_clock(F.col(f.name)).alias(f.name) if isinstance(f.dataType, T.TimestampType) else F.col(f.name)
              for f in TABLES[name].fields]
    judged = rows.select(*fields).withColumn("reason", refusal(name))
    if name == "driver_laps":
        keyed = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in schemas.LAP_KEY]) & F.col("reason").isNull()
        # Rows without a whole key are dealt by their id, so that they never meet in one task.
        same = Window.partitionBy(*[F.when(keyed, F.col(k)) for k in schemas.LAP_KEY], F.when(~keyed, F.col("id"))).orderBy(F.desc("id"))
        judged = judged.withColumn("place", F.row_number().over(same)).withColumn(
            "reason", F.when(keyed & (F.col("place") > 1), "lap key repeated").otherwise(F.col("reason"))).drop("place")
    columns = TABLES[name].fieldNames()
    judged.where("reason IS NULL").select(*columns).write.insertInto(f"{database}.{name}", overwrite=True)
    judged.where("reason IS NOT NULL").select(*columns, "reason").write.insertInto(f"{database}.{name}_refused", overwrite=True)
