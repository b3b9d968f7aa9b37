"""Pace and passing over stored laps, with what race control said about them."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitwall.config import cut_lineage
from pitwall.operators import scan
from pitwall.operators.analytics import timed
from pitwall.operators.asof import asof_join
from pitwall.schemas import KEY, LAP_KEY

# Race control strikes a lap time: "CAR 4 (DZT) TIME 1:45.641 DELETED - TRACK LIMITS AT TURN 2 LAP 49 22:00:36".
DELETED_LAP = r"(?s)^CAR (\d+) \(.*? DELETED .*? LAP (\d+)"

WARNING_FLAGS = ["YELLOW", "DOUBLE YELLOW", "RED"]
SAFETY_CAR = "SafetyCar"

# Car numbers are few; the normal equations of the season fit have one row for each.
MAX_DRIVERS = 4000


def finite(col: str) -> Column:
    return timed(col) & (F.abs(F.col(col)) < float("inf"))


def deleted_laps(control: DataFrame) -> DataFrame:
    """The lap keys whose times race control deleted, each once."""
    part = [F.regexp_extract("message", DELETED_LAP, i).try_cast("int") for i in (1, 2)]
    return control.where(F.col("message").rlike(DELETED_LAP)).select(
        "session_key", part[0].alias("driver_number"), part[1].alias("lap_number")).distinct()


def best_valid_laps(laps: DataFrame, control: DataFrame) -> DataFrame:
    """Each driver's best lap that was not deleted, and its rank in the session.

    Drivers with deleted laps only keep a row, with nulls for the lap and the rank."""
    struck = deleted_laps(control).withColumn("struck", F.lit(True))
    marked = laps.where(timed() & F.col("driver_number").isNotNull()).join(struck, LAP_KEY, "left")
    valid = F.when(F.col("struck").isNull(), F.struct("lap_duration", "id", "lap_number"))
    best = marked.groupBy(*KEY).agg(F.count("struck").alias("deleted_laps"), F.min(valid).alias("best"))
    by_time = Window.partitionBy("session_key").orderBy(F.col("best.lap_duration").asc_nulls_last())
    return best.select(
        *KEY, "deleted_laps", F.col("best.lap_duration").alias("best_s"), F.col("best.lap_number").alias("lap_number"),
        F.when(F.col("best").isNotNull(), F.rank().over(by_time)).alias("session_rank"))


def clean_lap_pace(laps: DataFrame, control: DataFrame, block_rows: int = scan.DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Each driver's mean lap time, over all laps and over those without a warning.

    A lap is disturbed when the last warning before its end came after its start, so one as-of
    lookup for each lap answers it, however many warnings a session has."""
    warnings = control.where(F.col("flag").isin(WARNING_FLAGS) | (F.col("category") == SAFETY_CAR))
    used = laps.where(finite("lap_duration") & (F.col("lap_duration") > 0)
                      & F.col("driver_number").isNotNull() & F.col("date_start").isNotNull())
    # Durations beyond 3,000 years would leave the range of timestamps.
    micros = F.round(F.least(F.col("lap_duration") * 1e6, F.lit(1e17))).cast("long")
    spans = used.select(*KEY, "date_start", "lap_duration",
                        F.timestamp_micros(F.unix_micros("date_start") + micros - 1).alias("last_instant"))
    cuts = scan.time_stats(spans, ["session_key"], "last_instant", block_rows)
    looked_up = asof_join(spans, warnings.select("session_key", "date"), ["session_key"], "last_instant", "date", [],
                          "warning", block_rows, cuts)
    disturbed = F.coalesce(F.col("warning.time") >= F.col("date_start"), F.lit(False))
    return looked_up.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("laps"), F.count_if(disturbed).alias("disturbed_laps"),
        F.avg("lap_duration").alias("mean_s"), F.avg(F.when(~disturbed, F.col("lap_duration"))).alias("clean_mean_s"))


def overtakes(laps: DataFrame) -> DataFrame:
    """Who passed whom in which lap, from the places at the start of two consecutive laps.

    Drivers are compared within one lap of one session, so a group is as large as the field."""
    placed = laps.where(F.col("driver_number").isNotNull() & F.col("lap_number").isNotNull()
                        & F.col("position").isNotNull())
    places = placed.groupBy(*LAP_KEY).agg(F.max_by("position", "id").alias("position"))
    after = places.select(*KEY, (F.col("lap_number").cast("long") - 1).alias("lap_number"),
                          F.col("position").alias("to_position"))
    moves = places.withColumnRenamed("position", "from_position").join(after, LAP_KEY)
    ahead = moves.select("session_key", "lap_number", F.col("driver_number").alias("passed_driver"),
                         F.col("from_position").alias("_from"), F.col("to_position").alias("_to"))
    passed = moves.join(ahead, ["session_key", "lap_number"]).where(
        (F.col("from_position") > F.col("_from")) & (F.col("to_position") < F.col("_to")))
    return passed.select("session_key", F.col("lap_number").cast("int").alias("lap_number"), "driver_number",
                         "passed_driver", "from_position", "to_position")


def linked_groups(linked: np.ndarray) -> np.ndarray:
    """Group number of each row of a symmetric boolean matrix with a true diagonal."""
    while True:
        further = (linked.astype(np.float32) @ linked.astype(np.float32)) > 0
        if (further == linked).all():
            return linked.argmax(axis=1)
        linked = further


def season_pace(laps: DataFrame) -> DataFrame:
    """Drivers compared over all sessions, with the level of each session taken out.

    A least-squares fit of session levels and driver offsets.  Spark sums the laps and removes the
    levels; what is left is one equation for each driver.  Offsets of drivers who are linked by
    common sessions sum to 0 over their laps."""
    used = laps.where(finite("lap_duration") & F.col("driver_number").isNotNull())
    cells = cut_lineage(used.groupBy(*KEY).agg(F.count(F.lit(1)).alias("n"), F.sum("lap_duration").alias("total")))
    levels = cells.groupBy("session_key").agg(F.sum("n").alias("level_n"), F.sum("total").alias("level_total"))
    excess = F.sum(F.col("total") - F.col("n") * F.col("level_total") / F.col("level_n"))
    drivers = cells.join(levels, "session_key").groupBy("driver_number").agg(
        F.sum("n").alias("laps"), F.count(F.lit(1)).alias("sessions"), F.sum("total").alias("total"),
        excess.alias("excess")).orderBy("driver_number").limit(MAX_DRIVERS + 1).collect()
    if len(drivers) > MAX_DRIVERS:
        raise ValueError(f"more than {MAX_DRIVERS} driver numbers")
    schema = "driver_number int, laps long, sessions long, pace_s double"
    if not drivers:
        return laps.sparkSession.createDataFrame([], schema)
    others = cells.select("session_key", F.col("driver_number").alias("other"), F.col("n").alias("other_n"))
    shared = cells.join(others, "session_key").join(levels, "session_key").groupBy("driver_number", "other").agg(
        F.sum(F.col("n") * F.col("other_n") / F.col("level_n")).alias("weight")).toPandas()

    numbers = np.array([d.driver_number for d in drivers])
    counts = np.array([d.laps for d in drivers], float)
    totals = np.array([d.total for d in drivers])
    weights = np.zeros((len(numbers), len(numbers)))
    weights[np.searchsorted(numbers, shared["driver_number"]), np.searchsorted(numbers, shared["other"])] = shared["weight"]
    groups = linked_groups(weights > 0)
    pace = np.empty(len(numbers))
    for group in np.unique(groups):
        members = np.flatnonzero(groups == group)
        n = counts[members]
        equations = np.diag(n) - weights[np.ix_(members, members)]
        # The added equation fixes the weighted sum, which the others leave open.
        offsets = np.linalg.solve(equations + np.outer(n, n) / n.sum(), [drivers[i].excess for i in members])
        pace[members] = totals[members].sum() / n.sum() + offsets
    return laps.sparkSession.createDataFrame(
        [(d.driver_number, d.laps, d.sessions, float(p)) for d, p in zip(drivers, pace)], schema)
