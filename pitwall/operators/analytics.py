"""Race analytics over stored laps and the feeds.

Aggregations are hash aggregates with map-side partial aggregation.  Ordered
per-driver walks use the blocked scans, and per-session top-k uses
``row_number <= k``, which Spark plans with a partial group limit before the
shuffle, so a large session never reaches one task whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall import schemas
from pitwall.operators import scan
from pitwall.operators.control import is_end
from pitwall.schemas import KEY


def timed(col: str = "lap_duration") -> F.Column:
    """A usable lap time: present and not NaN."""
    return F.col(col).isNotNull() & ~F.isnan(F.col(col))


def fastest_laps(laps: DataFrame) -> DataFrame:
    """Each driver's fastest lap per session (ties to the lowest lap number) and the driver's
    rank in the session (equal bests share a rank)."""
    ok = laps.where(timed() & F.col("session_key").isNotNull() & F.col("driver_number").isNotNull())
    best = ok.groupBy(*KEY).agg(
        F.min_by(F.struct("lap_number", "lap_duration", "id"),
                 F.struct("lap_duration", "lap_number")).alias("_b")
    ).select(*KEY, "_b.lap_number", "_b.lap_duration", "_b.id")
    w = Window.partitionBy("session_key").orderBy("lap_duration")
    return best.withColumn("session_rank", F.rank().over(w))


def lap_time_stats(laps: DataFrame) -> DataFrame:
    ok = laps.where(F.col("session_key").isNotNull() & F.col("driver_number").isNotNull())
    t = F.when(timed(), F.col("lap_duration"))
    return ok.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("laps"), F.count(t).alias("timed_laps"),
        F.avg(t).alias("mean_s"), F.min(t).alias("best_s"), F.max(t).alias("worst_s"),
        F.stddev_samp(t).alias("stddev_s"))


def position_changes(laps: DataFrame, block_rows: int = scan.DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Places gained from the driver's previous stored lap (highest lower lap number)."""
    ok = laps.where(F.col("session_key").isNotNull() & F.col("driver_number").isNotNull()
                    & F.col("lap_number").isNotNull())
    blocked = scan.seq_blocks(ok, "lap_number", block_rows)
    walked = scan.prefix_last(blocked, KEY, [F.col("lap_number")],
                              F.struct(F.col("lap_number").alias("n"), F.col("position").alias("p")),
                              "_prev", inclusive=False)
    return walked.select(*KEY, "lap_number", "position",
                         F.col("_prev.n").alias("prev_lap_number"),
                         F.col("_prev.p").alias("prev_position")).withColumn(
        "gained", F.col("prev_position") - F.col("position"))


def team_pace(laps: DataFrame) -> DataFrame:
    ok = laps.where(F.col("session_key").isNotNull() & F.col("team_name").isNotNull() & timed())
    return ok.groupBy("session_key", "team_name").agg(
        F.count(F.lit(1)).alias("laps"), F.count_distinct("driver_number").alias("drivers"),
        F.avg("lap_duration").alias("mean_s"), F.min("lap_duration").alias("best_s"))


def speed_trap_top(laps: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` highest speed-trap readings per session (ties: faster lap, then lower id)."""
    ok = laps.where(F.col("session_key").isNotNull() & F.col("st_speed").isNotNull())
    dur = F.when(timed(), F.col("lap_duration"))
    w = Window.partitionBy("session_key").orderBy(
        F.col("st_speed").desc(), dur.asc_nulls_last(), F.col("id").asc())
    return ok.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k).select(
        "session_key", "rank", "id", "driver_number", "lap_number", "st_speed")


def session_summary(laps: DataFrame, control: DataFrame) -> DataFrame:
    """One overview row per stored session."""
    lap_side = laps.groupBy("session_key").agg(
        F.count(F.lit(1)).alias("laps"), F.count_distinct("driver_number").alias("drivers"),
        F.min("date_start").alias("_l0"), F.max("date_start").alias("_l1"))
    ctl_side = control.groupBy("session_key").agg(
        F.count(F.lit(1)).alias("control_messages"), F.min("date").alias("_c0"),
        F.max("date").alias("_c1"), F.bool_or(is_end()).alias("has_chequered"))
    both = lap_side.join(ctl_side, "session_key", "full_outer")
    return both.select(
        "session_key", F.coalesce("laps", F.lit(0)).alias("laps"),
        F.coalesce("drivers", F.lit(0)).alias("drivers"),
        F.coalesce("control_messages", F.lit(0)).alias("control_messages"),
        F.least("_l0", "_c0").alias("first_time"), F.greatest("_l1", "_c1").alias("last_time"),
        F.coalesce("has_chequered", F.lit(False)).alias("has_chequered"))


def approx_lap_quantiles(laps: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median and 90th percentile lap time per session from a mergeable quantile sketch
    (relative rank error 1/accuracy); each value occurs in the data."""
    ok = laps.where(F.col("session_key").isNotNull() & timed())
    q = F.percentile_approx("lap_duration", [0.5, 0.9], accuracy)
    return ok.groupBy("session_key").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "session_key", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


def approx_distinct_drivers(positions: DataFrame, lg_k: int = 14) -> DataFrame:
    """Distinct drivers per session, and distinct (session, driver) pairs overall (session null),
    from mergeable HyperLogLog sketches: one sketch per session, united for the total.  The
    relative standard error is 0.8 %; a sketch of few values still lists them, so small counts
    are exact."""
    ok = positions.where(F.col("session_key").isNotNull() & F.col("driver_number").isNotNull())
    pair = F.concat_ws(":", F.col("session_key").cast("string"), F.col("driver_number").cast("string"))
    per = ok.groupBy("session_key").agg(F.count(F.lit(1)).alias("exact_rows"),
                                        F.hll_sketch_agg(pair, lg_k).alias("_sketch"))
    total = per.agg(F.coalesce(F.sum("exact_rows"), F.lit(0)).alias("exact_rows"),
                    F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("_sketch")), F.lit(0)).alias("drivers"))
    return per.select("session_key", "exact_rows", F.hll_sketch_estimate("_sketch").alias("drivers")) \
        .unionByName(total.select(F.lit(None).cast("long").alias("session_key"), "exact_rows", "drivers"))


def position_feed_gaps(positions: DataFrame, block_rows: int = scan.DEFAULT_BLOCK_ROWS,
                       gap_ms: int = 30000) -> DataFrame:
    """Per driver and session: messages, first/last date, largest gap between consecutive
    distinct dates and the number of gaps over ``gap_ms``."""
    ok = positions.where(F.col("session_key").isNotNull() & F.col("driver_number").isNotNull()
                         & F.col("date").isNotNull())
    counts = ok.groupBy(*KEY).agg(F.count_distinct("seq").alias("messages"),
                                  F.min("date").alias("first_date"), F.max("date").alias("last_date"))
    dates = ok.select(*KEY, "date").distinct()
    stats = scan.time_stats(dates, KEY, "date", block_rows)
    blocked = scan.time_blocks(dates, KEY, "date", stats)
    walked = scan.prefix_last(blocked, KEY, [F.col("date")], F.col("date"), "_prev", inclusive=False)
    gap = F.unix_millis("date") - F.unix_millis("_prev")
    gaps = walked.groupBy(*KEY).agg(F.coalesce(F.max(gap), F.lit(0)).alias("max_gap_ms"),
                                    F.count(F.when(gap > gap_ms, True)).alias("gaps_over_30s"))
    return counts.join(gaps, KEY, "inner").select(*KEY, "messages", "first_date", "last_date",
                                                  F.col("max_gap_ms").cast("long"),
                                                  F.col("gaps_over_30s").cast("long"))


def driver_dimension(drivers: DataFrame) -> DataFrame:
    ok = drivers.where(F.col("session_key").isNotNull() & F.col("driver_number").isNotNull())
    row = F.struct("seq", "name_acronym", "team_name", "team_colour")
    return ok.groupBy(*KEY).agg(F.max_by(row, "seq").alias("_r"),
                                F.count_distinct("seq").alias("versions")).select(
        *KEY, "_r.seq", "_r.name_acronym", "_r.team_name", "_r.team_colour", "versions")


def gap_to_leader(laps: DataFrame) -> DataFrame:
    """Per stored lap: when the driver finished it, and the gap to the leader, the driver
    who finished the same lap number first.

    A lap ends at ``date_start + lap_duration``; without a usable duration it ends when
    the driver's next lap starts.  ``cumulative_s`` is the time from the session's first
    lap start to the lap's end; ``gap_s`` is the difference to the leader's lap end.  The
    next-lap lookup is an equi-join on lap_number + 1, so no per-driver window is needed.
    """
    ok = laps.where(F.col("session_key").isNotNull() & F.col("driver_number").isNotNull()
                    & F.col("lap_number").isNotNull())
    nxt = ok.select(*KEY, (F.col("lap_number") - 1).alias("lap_number"),
                    F.col("date_start").alias("_next_start"))
    dur_us = F.when(timed(), (F.col("lap_duration") * 1e6).cast("long"))
    ends = ok.join(nxt, [*KEY, "lap_number"], "left").withColumn(
        "_end_us", F.coalesce(F.unix_micros("date_start") + dur_us, F.unix_micros("_next_start")))
    starts = ok.groupBy("session_key").agg(F.min("date_start").alias("_t0"))
    leaders = ends.where(F.col("_end_us").isNotNull()).groupBy("session_key", "lap_number").agg(
        F.min_by(F.struct(F.col("driver_number").alias("d"), F.col("_end_us").alias("e")),
                 F.struct("_end_us", "driver_number")).alias("_lead"))
    out = ends.join(leaders, ["session_key", "lap_number"], "left").join(starts, "session_key", "left")
    return out.select(
        *KEY, "lap_number", "id", "position",
        F.timestamp_micros("_end_us").alias("lap_end"),
        ((F.col("_end_us") - F.unix_micros("_t0")) / 1e6).alias("cumulative_s"),
        F.col("_lead.d").alias("leader_driver_number"),
        ((F.col("_end_us") - F.col("_lead.e")) / 1e6).alias("gap_s"))


def stint_summary(laps: DataFrame, block_rows: int = scan.DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Stints per driver and session: runs of stored laps in lap order, a new stint starting
    at every lap without a usable time (an out lap, or the first lap).  Per stint: first and
    last lap number, laps, timed laps and their mean and best time.  The stint number is a
    running count over the driver's laps, done as a blocked scan."""
    ok = laps.where(F.col("session_key").isNotNull() & F.col("driver_number").isNotNull()
                    & F.col("lap_number").isNotNull())
    starts = F.when(timed(), F.lit(0)).otherwise(F.lit(1))
    blocked = scan.seq_blocks(ok, "lap_number", block_rows)
    numbered = scan.prefix_sum(blocked, KEY, [F.col("lap_number")], starts, "stint")
    t = F.when(timed(), F.col("lap_duration"))
    return numbered.groupBy(*KEY, "stint").agg(
        F.min("lap_number").alias("first_lap"), F.max("lap_number").alias("last_lap"),
        F.count(F.lit(1)).alias("laps"), F.count(t).alias("timed_laps"),
        F.avg(t).alias("mean_s"), F.min(t).alias("best_s"))


def redelivered(df: DataFrame, identity: list[str], label: F.Column) -> DataFrame:
    """rows, messages, re-deliveries and messages seen more than once, per ``label``."""
    per = df.groupBy(label.alias("feed"), *identity).agg(F.count(F.lit(1)).alias("_n"))
    return per.groupBy("feed").agg(
        F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("messages"),
        (F.sum("_n") - F.count(F.lit(1))).alias("redelivered"),
        F.count(F.when(F.col("_n") > 1, True)).alias("redelivered_keys"))


def late_rows(df: DataFrame, time_col: str, feed: str, block_rows: int = scan.DEFAULT_BLOCK_ROWS,
              delay_ms: int = schemas.WATERMARK_DELAY_MS) -> DataFrame:
    """Messages whose event time is behind the watermark: the greatest event time among
    lower-seq messages of the same feed, minus the delay.  The whole feed is one ordered
    stream, so the running maximum is a blocked scan over seq."""
    msgs = df.select("seq", F.col(time_col).alias("event_time"))
    blocked = scan.seq_blocks(msgs, "seq", block_rows)
    walked = scan.prefix_max(blocked, [], [F.col("seq")], F.col("event_time"), "_max")
    wm = F.timestamp_millis(F.unix_millis("_max") - F.lit(delay_ms))
    return walked.withColumn("watermark", wm).where(
        F.col("event_time").isNotNull() & (F.col("event_time") < F.col("watermark"))).select(
        F.lit(feed).alias("feed"), "seq", "event_time", "watermark",
        (F.unix_millis("watermark") - F.unix_millis("event_time")).alias("lateness_ms"))


def teammate_duel(laps: DataFrame) -> DataFrame:
    """Drivers of one team compared on the laps that both drove, one row per pair and session.

    Rows meet only within one lap of one team, so a group is as large as a team."""
    used = laps.where(F.col("team_name").isNotNull() & F.col("driver_number").isNotNull() & F.col("lap_number").isNotNull()
                      & F.col("session_key").isNotNull() & timed() & (F.abs("lap_duration") < float("inf")))
    single = used.groupBy(*KEY, "lap_number").agg(F.max_by(F.struct("lap_duration", "team_name"), "id").alias("lap"))
    own = single.select("session_key", "lap_number", F.upper(F.trim("lap.team_name")).alias("team"), "driver_number", "lap.lap_duration")
    other = own.select("session_key", "lap_number", "team", F.col("driver_number").alias("teammate"), F.col("lap_duration").alias("other"))
    pairs = own.join(other, ["session_key", "lap_number", "team"]).where("driver_number < teammate")
    return pairs.groupBy("session_key", "team", "driver_number", "teammate").agg(
        F.count(F.lit(1)).alias("laps"), F.count_if(F.col("lap_duration") < F.col("other")).alias("faster"),
        F.count_if(F.col("lap_duration") > F.col("other")).alias("slower"),
        F.avg(F.col("lap_duration") - F.col("other")).alias("mean_gap_s"))
