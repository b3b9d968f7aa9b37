"""The ordered scans keep every task bounded when one key holds most rows."""

from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from pitwall import schemas
from pitwall.operators import ids as id_ops
from pitwall.operators import laps as lap_ops
from pitwall.operators import positions as pos_ops
from pitwall.operators import scan
from pitwall.operators import snapshots as snap_ops

T0 = datetime(2025, 6, 14, 13, 0, tzinfo=timezone.utc)


def hot_positions(spark, hot=2000, cold=20):
    """Made-up feed: driver 7 of session 1 reports every 100 ms, two others rarely."""
    rows = [(i, 1, 7, T0 + timedelta(milliseconds=100 * i), 1 + i % 20) for i in range(hot)]
    rows += [(hot + i, 1, 8 + i % 2, T0 + timedelta(seconds=10 * i), 5) for i in range(cold)]
    return spark.createDataFrame(rows, schemas.POSITION)


def test_hot_key_is_split_into_bounded_blocks(spark):
    pos = hot_positions(spark)
    stats = scan.time_stats(pos, schemas.KEY, "date", block_rows=100)
    blocked = scan.time_blocks(pos, schemas.KEY, "date", stats)
    sizes = blocked.groupBy(*schemas.KEY, scan.BLOCK).count()
    hot = sizes.where(F.col("driver_number") == 7)
    assert hot.count() >= 20
    assert hot.agg(F.max("count")).first()[0] <= 2 * 100


def test_a_stray_date_does_not_fill_a_block(spark):
    stray = spark.createDataFrame([(9_999, 1, 7, T0 + timedelta(days=300), 1)], schemas.POSITION)
    pos = hot_positions(spark).unionByName(stray)
    blocked = scan.time_blocks(pos, schemas.KEY, "date", scan.time_stats(pos, schemas.KEY, "date", 100))
    assert blocked.groupBy(*schemas.KEY, scan.BLOCK).count().agg(F.max("count")).first()[0] <= 2 * 100


def test_blocks_grow_in_number_with_the_key(spark):
    """A key with 1,000 times ``block_rows`` rows, half of them in one minute."""
    times = spark.range(8_000).select(
        F.lit(1).alias("k"), F.timestamp_millis(F.when(F.col("id") < 4000, F.col("id") * 15).otherwise(F.col("id") * 99_991)).alias("t"))
    blocked = scan.time_blocks(times, ["k"], "t", scan.time_stats(times, ["k"], "t", 8))
    sizes = blocked.groupBy(scan.BLOCK).agg(F.count(F.lit(1)).alias("n"), F.min("t").alias("t")).orderBy(scan.BLOCK).collect()
    assert max(r.n for r in sizes) <= 2 * 8 and sum(r.n for r in sizes) == 8_000
    assert [r.t for r in sizes] == sorted(r.t for r in sizes)


def test_no_task_sorts_all_instants_of_a_slot(spark):
    """A window over single instants stays within one second of a key."""
    cuts = scan.time_stats(hot_positions(spark), schemas.KEY, "date", block_rows=100)
    plan = cuts._jdf.queryExecution().optimizedPlan().toString()
    by_instant = [spec.split("specifiedwindowframe")[0] for spec in plan.split("windowspecdefinition(")[1:]
                  if "_t#" in spec.split("specifiedwindowframe")[0]]
    assert by_instant and all("_second#" in spec for spec in by_instant)


def test_cutting_a_busy_slot_moves_none_of_its_rows(spark):
    """The short lists of cuts go to the rows, whatever Spark guesses about their size."""
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        pos = hot_positions(spark)
        blocked = scan.time_blocks(pos, schemas.KEY, "date", scan.time_stats(pos, schemas.KEY, "date", 100))
        plan = blocked._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_windows_deal_a_hot_key_by_block_without_broadcast(spark):
    """Joining the cuts by a shuffle on the key alone must not carry over to the window."""
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        pos = hot_positions(spark)
        blocked = scan.time_blocks(pos, schemas.KEY, "date", scan.time_stats(pos, schemas.KEY, "date", 100))
        walked = scan.prefix_last(blocked, schemas.KEY, [F.col("date"), F.col("seq")], F.col("position"), "last")
        plan = walked._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    above_scan = plan[plan.index("Window ["):]
    exchange = above_scan[above_scan.index("Exchange hashpartitioning("):].split(")", 1)[0]
    assert scan.BLOCK in exchange


def test_asof_over_a_hot_key_matches_a_single_block(spark):
    pos = hot_positions(spark)
    laps = spark.createDataFrame(
        [(10_000 + i, 1, T0 + timedelta(seconds=3 * i + 0.05), 7, 90.0, i + 1, 300) for i in range(60)],
        schemas.LAP)
    small = lap_ops.asof_positions(laps, pos_ops.keyed_positions(pos), block_rows=37)
    whole = lap_ops.asof_positions(laps, pos_ops.keyed_positions(pos), block_rows=1 << 30)
    got = sorted((r.seq, r.pos.seq) for r in small.collect())
    want = sorted((r.seq, r.pos.seq) for r in whole.collect())
    assert got == want
    assert all(p is not None for _, p in got)


def test_id_blocks_never_exceed_their_size(spark):
    df = spark.range(1, 5001).withColumnRenamed("id", "seq")
    out = id_ops.consecutive_ids(df, "seq", 100, "id", block_rows=64)
    rows = out.orderBy("seq").collect()
    assert [r.id for r in rows] == list(range(101, 5101))
    sizes = scan.seq_blocks(df, "seq", 64).groupBy(scan.BLOCK).count()
    assert sizes.agg(F.max("count")).first()[0] <= 64


def test_snapshot_bodies_are_not_broadcast(spark, tmp_path):
    """Made-up fetches whose bodies repeat, so that their file is far smaller than they are."""
    body = '[{"session_key": 1, "driver_number": 7, "lap_number": 1}]'
    spark.range(200).select(F.col("id").alias("fetch_id"), F.col("id").alias("cycle"), F.lit("laps").alias("feed"),
                            F.lit(200).alias("http_status"), F.lit(body).alias("body")).write.parquet(f"{tmp_path}/polls")
    polls = spark.read.parquet(f"{tmp_path}/polls")
    marked = spark.range(200).select(F.col("id").alias("fetch_id"), F.lit(1).alias("epoch"), F.lit(1).alias("size"), F.lit(0).alias("mark"))
    new = snap_ops.new_elements(polls, marked)
    assert "Broadcast" not in new._jdf.queryExecution().executedPlan().toString()
    assert new.count() == 200


def test_rows_that_compress_well_do_not_fill_a_task(spark):
    # These rows take about five bytes each in a shuffle, but a sort needs several times that.
    rows = spark.range(40_000_000).repartition("id")
    tasks = rows.groupBy(F.spark_partition_id()).count()
    assert tasks.agg(F.max("count")).first()[0] < 5_000_000
