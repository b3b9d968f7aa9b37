"""Driver details with validity ranges: which name, team and colour a number had at any time.

The history is a table of versions, small beside the messages, and every change of it is saved as a
new whole copy (``run=<n>``; the newest counts).  Messages that were added before change nothing, so a
run can be repeated.  New messages must not be older than those added before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitwall.operators import scan
from pitwall.operators.laps import DRIVER_TEXTS
from pitwall.sinks.store import _exists

VERSION = "driver_number int, valid_from timestamp, valid_to timestamp, name_acronym string, team_name string, " \
          "team_colour string, offset long, partition int"


def versions(messages: DataFrame, block_rows: int = scan.DEFAULT_BLOCK_ROWS) -> DataFrame:
    """The versions in ``messages`` (``driver_number``, ``valid_from``, the three texts, ``offset`` and
    ``partition``).  Of messages of a driver at one instant the last counts."""
    last = messages.where(F.col("driver_number").isNotNull()).groupBy("driver_number", "valid_from").agg(
        F.max_by(F.struct(*DRIVER_TEXTS, "offset", "partition"), F.struct("offset", "partition")).alias("m"))
    blocked = scan.time_blocks(last, ["driver_number"], "valid_from",
                               scan.time_stats(last, ["driver_number"], "valid_from", block_rows))
    details = F.struct(*[F.col(f"m.{c}").alias(c) for c in DRIVER_TEXTS])
    walked = scan.prefix_last(blocked, ["driver_number"], [F.col("valid_from")], details, "before", inclusive=False)
    changed = walked.where(F.col("before").isNull() | ~F.col("before").eqNullSafe(details))
    following = Window.partitionBy("driver_number").orderBy("valid_from")
    return changed.select("driver_number", "valid_from", F.lead("valid_from").over(following).alias("valid_to"), "m.*")


class DriverHistory:
    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def _newest(self) -> tuple[int, DataFrame]:
        if not _exists(self.spark, self.path):
            return 0, self.spark.createDataFrame([], VERSION)
        copies = self.spark.read.schema(f"{VERSION}, run int").parquet(self.path)
        run = copies.agg(F.max("run")).first()[0] or 0
        return run, copies.where(F.col("run") == run).drop("run")

    def add(self, messages: DataFrame) -> int:
        """Add the versions that ``messages`` start and close those that they replace; returns how
        many versions are new or closed."""
        run, known = self._newest()
        columns = known.columns
        merged = versions(known.drop("valid_to").unionByName(messages)).select(*columns).persist()
        changes = merged.exceptAll(known).count()
        if changes:
            merged.write.mode("overwrite").parquet(f"{self.path}/run={run + 1}")
        merged.unpersist()
        return changes

    def read(self) -> DataFrame:
        return self._newest()[1].drop("offset", "partition")
