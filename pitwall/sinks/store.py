"""Keyed and append-only stores on Parquet.

``LapStore`` keeps one row per lap key, partitioned by session.  An upsert
reads only the touched sessions, merges the new rows (the new values win, a
stored key keeps its id, new keys continue the id sequence), stages the merged
sessions in a new folder and then overwrites just those partitions
(dynamic partition overwrite), so the store is never read and written by the
same job.  Applying a batch twice leaves the store as it was.

A streaming job instead replaces every row of the (session, driver) keys it
touched (``replace_keys``): a lap that no longer qualifies is kept as a dead row
(``live`` false) rather than deleted, so emptied partitions need no file removal
and a key that comes back keeps its id.  ``first_null`` records whether a key was
first stored without driver details.  ``version`` is the number of the write that last changed
the row, so readers can follow corrections and withdrawals.

``ControlStore`` appends race-control messages with ids; a message already
stored (by seq) is skipped, so a replayed batch adds nothing.  Rows are only ever added, so each write
has one folder whose files are ordered by session: their number follows the amount of data, not the
number of sessions.

Each store has a ``Header`` with the highest id and version given out, so a write reads the sessions
that it touches and no others.  Staged copies are deleted once they are applied.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitwall import schemas
from pitwall.operators import ids as id_ops
from pitwall.operators import scan


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def discard(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller has written itself in this run."""
    hpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark._jsc.hadoopConfiguration()).delete(hpath, True)


# Up to this many sessions are named in a filter; beyond, a range and a join prune the store.
NAMED_SESSIONS = 1000


def of_sessions(stored: DataFrame, keys: DataFrame) -> DataFrame:
    """Rows of ``stored`` in the sessions of ``keys``, read from their partitions only."""
    sessions = keys.select("session_key").where("session_key IS NOT NULL").distinct()
    named = [r[0] for r in sessions.limit(NAMED_SESSIONS + 1).collect()]
    if len(named) <= NAMED_SESSIONS:
        return stored.where(F.col("session_key").isin(named))
    low, high = sessions.agg(F.min("session_key"), F.max("session_key")).first()
    return stored.where(F.col("session_key").between(low, high)).join(sessions, "session_key", "left_semi")


def by_session(rows: DataFrame) -> DataFrame:
    """``rows`` gathered by session, so that a table partitioned by session gets one file for each and not
    one from every task.  Only a very large session is split."""
    return rows.hint("rebalance", "session_key")


def in_order(rows: DataFrame, *columns: str) -> DataFrame:
    """``rows`` in files that each hold a range of ``columns``: filters on them skip the rest, without a
    folder for each value."""
    return rows.repartitionByRange(*columns).sortWithinPartitions(*columns)


class Header:
    """The highest id and version that a store has given out, in one small row.

    It is saved before the rows that use them, so a write that fails half-way leaves a gap in the ids,
    as a database sequence does, and never gives an id twice.  Two slots are written in turn, so
    one is always whole."""

    SCHEMA = "write long, id long, version long"

    def __init__(self, spark: SparkSession, store_path: str):
        self.spark, self.path = spark, f"{store_path}-header"

    def read(self, stored: DataFrame) -> tuple[int, int, int]:
        """(number of the last write, highest id, highest version).  Only a store that was filled
        without a header is scanned."""
        if _exists(self.spark, self.path):
            last = self.spark.read.schema(self.SCHEMA).parquet(self.path).orderBy(F.desc("write")).first()
            if last:
                return last["write"], last["id"], last["version"]
        version = F.max("version") if "version" in stored.columns else F.lit(0)
        top = stored.agg(F.max("id"), version).first()
        return 0, top[0] or 0, top[1] or 0

    def save(self, write: int, top_id: int, version: int) -> None:
        self.spark.createDataFrame([(write, top_id, version)], self.SCHEMA).coalesce(1) \
            .write.mode("overwrite").parquet(f"{self.path}/slot={write % 2}")


LAP_STORE = T.StructType(schemas.STORED_LAPS.fields + [
    T.StructField("first_seq", T.LongType()), T.StructField("live", T.BooleanType()),
    T.StructField("first_null", T.BooleanType()), T.StructField("version", T.LongType())])
DRIVER_TEXTS = ["name_acronym", "team_name", "team_colour"]


def _no_driver() -> F.Column:
    return F.col("name_acronym").isNull() & F.col("team_name").isNull() & F.col("team_colour").isNull()
CONTROL_STORE = T.StructType([T.StructField("id", T.LongType()), T.StructField("seq", T.LongType())]
                             + [f for f in schemas.CONTROL.fields if f.name != "seq"])


class LapStore:
    """One row per (session_key, driver_number, lap_number), partitioned by session_key."""

    def __init__(self, spark: SparkSession, path: str, staging: str | None = None,
                 block_rows: int = scan.DEFAULT_BLOCK_ROWS):
        self.spark = spark
        self.path = path.rstrip("/")
        self.staging = (staging or self.path + "-staging").rstrip("/")
        self.block_rows = block_rows
        self.header = Header(spark, self.path)

    def exists(self) -> bool:
        return _exists(self.spark, self.path)

    def read(self) -> DataFrame:
        if not self.exists():
            return self.spark.createDataFrame([], LAP_STORE)
        return self.spark.read.schema(LAP_STORE).parquet(self.path).select(
            *[f.name for f in LAP_STORE.fields])

    def seed(self, stored: DataFrame) -> None:
        """Create the store from an existing stored-laps table (ids kept)."""
        stored.select(*schemas.STORED_LAP_COLUMNS, F.lit(None).cast("long").alias("first_seq"),
                      F.lit(True).alias("live"), _no_driver().alias("first_null"),
                      F.lit(1).cast("long").alias("version")) \
            .transform(by_session).write.mode("overwrite").partitionBy("session_key").parquet(self.path)

    def merge(self, new: DataFrame) -> DataFrame:
        """Merged rows of the sessions ``new`` touches.  ``new`` holds the driver-lap columns and
        ``first_seq``, one row per lap key."""
        return self._merged(new, of_sessions(self.read(), new), F.coalesce(F.col("_o_live"), F.lit(True)))

    def _merged(self, new: DataFrame, old: DataFrame, live_without_new: F.Column) -> DataFrame:
        """``old`` rows with the values of ``new``.  Stored keys keep their id; new keys are numbered
        on from the store's highest id in first-seq order.  Rows that change take a new version."""
        _, top_id, top_version = self.header.read(self.read())
        n = new.select(*schemas.DRIVER_LAP_COLUMNS, "first_seq", F.lit(True).alias("_new"))
        o = old.select(*[F.col(c).alias(f"_o_{c}") for c in LAP_STORE.fieldNames()])
        on = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_o_{k}")) for k in schemas.LAP_KEY])
        is_new = F.col("_new").isNotNull()
        live = F.when(is_new, F.lit(True)).otherwise(live_without_new)
        same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_o_{c}")) for c in schemas.DRIVER_LAP_COLUMNS])
        unchanged = (~is_new | same) & live.eqNullSafe(F.coalesce(F.col("_o_live"), F.lit(True)))
        merged = n.join(o, on, "full_outer").select(
            F.col("_o_id").alias("old_id"),
            *[F.when(is_new, F.col(c)).otherwise(F.col(f"_o_{c}")).alias(c)
              for c in [*schemas.DRIVER_LAP_COLUMNS, "first_seq"]],
            live.alias("live"), F.col("_o_first_null").alias("first_null"),
            F.when(F.col("_o_id").isNotNull() & unchanged, F.col("_o_version"))
            .otherwise(F.lit(top_version + 1)).cast("long").alias("version"))
        fresh = merged.where(F.col("old_id").isNull()).withColumn("first_null", _no_driver())
        keep = merged.where(F.col("old_id").isNotNull()).withColumn("id", F.col("old_id"))
        fresh = id_ops.consecutive_ids(fresh, "first_seq", top_id, "id", self.block_rows)
        return keep.unionByName(fresh).select(*LAP_STORE.fieldNames())

    def replace_keys(self, new: DataFrame, touched: DataFrame) -> None:
        """Make the stored rows of the ``touched`` keys (sessions and drivers, or single laps) equal
        ``new``: their rows missing from ``new`` turn dead, keys in ``new`` are live with their stored
        id (or a new one).  Other keys are untouched."""
        if touched.isEmpty():
            return
        old = of_sessions(self.read(), touched)
        untouched = old.join(touched, touched.columns, "left_anti")
        old_touched = old.join(touched, touched.columns, "left_semi")
        self._replace_sessions(self._merged(new, old_touched, F.lit(False)).unionByName(untouched))

    def changes(self, session_key: int, version: int) -> DataFrame:
        """Rows of one session that changed after ``version``, dead ones included."""
        return self.read().where((F.col("session_key") == session_key) & (F.col("version") > version))

    def _replace_sessions(self, rows: DataFrame) -> None:
        stage = f"{self.staging}/{uuid.uuid4().hex}"
        rows.write.parquet(stage)
        staged = self.spark.read.schema(LAP_STORE).parquet(stage)
        write, top_id, top_version = self.header.read(self.read())
        staged_id, staged_version = staged.agg(F.max("id"), F.max("version")).first()
        self.header.save(write + 1, max(top_id, staged_id or 0), max(top_version, staged_version or 0))
        by_session(staged).write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
            .partitionBy("session_key").parquet(self.path)
        discard(self.spark, stage)

    def upsert(self, new: DataFrame) -> None:
        self._replace_sessions(self.merge(new))

    def table(self) -> DataFrame:
        """The live stored rows with the store's columns."""
        return self.read().where(F.coalesce(F.col("live"), F.lit(True))).select(
            *schemas.STORED_LAP_COLUMNS)


class ControlStore:
    """Append-only race-control rows with ids, one folder for each write."""

    def __init__(self, spark: SparkSession, path: str, block_rows: int = scan.DEFAULT_BLOCK_ROWS):
        self.spark = spark
        self.path = path.rstrip("/")
        self.block_rows = block_rows
        self.header = Header(spark, self.path)

    def exists(self) -> bool:
        return _exists(self.spark, self.path)

    def read(self) -> DataFrame:
        if not self.exists():
            return self.spark.createDataFrame([], CONTROL_STORE)
        return self.spark.read.schema(CONTROL_STORE).parquet(self.path).select(
            *CONTROL_STORE.fieldNames())

    def new_rows(self, batch: DataFrame) -> DataFrame:
        """Rows of ``batch`` (one per seq) not yet stored, with their ids."""
        stored = self.read()
        bounds = batch.agg(F.min("seq"), F.max("seq")).first()
        if bounds[0] is None:
            return self.spark.createDataFrame([], CONTROL_STORE)
        seen = of_sessions(stored, batch).where(F.col("seq").between(bounds[0], bounds[1])).select("seq")
        fresh = batch.join(seen, "seq", "left_anti")
        return id_ops.consecutive_ids(fresh, "seq", self.header.read(stored)[1], "id", self.block_rows).select(
            *CONTROL_STORE.fieldNames())

    def append(self, batch: DataFrame) -> int:
        """Append the batch's unseen messages; returns how many were added.  The new rows are
        staged first, so the store is not read by the job that appends to it."""
        stage = f"{self.path}-staging/{uuid.uuid4().hex}"
        self.new_rows(batch).write.parquet(stage)
        staged = self.spark.read.schema(CONTROL_STORE).parquet(stage)
        added, top_id = staged.agg(F.count(F.lit(1)), F.max("id")).first()
        if added:
            write = self.header.read(self.read())[0] + 1
            self.header.save(write, top_id, 0)
            in_order(staged, "session_key", "seq").write.parquet(f"{self.path}/write={write}")
        discard(self.spark, stage)
        return added


def append_rejects(df: DataFrame, path: str) -> None:
    """Add the rejects that ``path`` does not hold yet, so a repeated run adds none."""
    if _exists(df.sparkSession, path):
        df = df.subtract(df.sparkSession.read.schema(df.schema).parquet(path))
    df.write.mode("append").parquet(path)
