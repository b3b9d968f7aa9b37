"""Streaming jobs converge to the batch answers across batches, restarts and late rows.

The feeds here are made up for the tests (see test_edge_cases).
"""

import json
import time
from datetime import datetime, timedelta, timezone
from pathlib import Path

from pyspark.sql import functions as F

from pitwall import config, schemas
from pitwall.operators import laps as lap_ops
from pitwall.operators import positions as pos_ops
from pitwall.sinks.store import LapStore
from pitwall.streaming import jobs
from test_edge_cases import drivers_df, laps_df, positions_df


def land(df, folder):
    df.coalesce(1).write.mode("append").parquet(folder)
    time.sleep(0.05)


def rows(df, cols):
    return sorted(tuple("NaN" if isinstance(v, float) and v != v else v for v in r)
                  for r in df.select(*cols).collect())


def test_latest_position_stream_equals_batch(spark):
    root = config.run_dir(spark, "test-stream-latest")
    pos = positions_df(spark)
    land(pos.where("seq > 4"), f"{root}/in/position_feed")
    jobs.run_latest_position(spark, f"{root}/in", f"{root}/out", 1)
    land(pos.where("seq <= 4"), f"{root}/in/position_feed")     # older rows arrive late
    land(pos.where("seq = 3"), f"{root}/in/position_feed")      # a re-delivery
    got = jobs.run_latest_position(spark, f"{root}/in", f"{root}/out", 1)
    cols = [*schemas.KEY, "seq", "date", "position"]
    assert rows(got, cols) == rows(pos_ops.latest_position(pos), cols)


def test_driver_laps_stream_corrects_late_versions_and_drivers(spark):
    root = config.run_dir(spark, "test-stream-laps")
    laps, pos, drv = laps_df(spark), positions_df(spark), drivers_df(spark)
    spark.createDataFrame([], schemas.DRIVER).write.parquet(f"{root}/in/driver_feed")
    land(laps, f"{root}/in/lap_feed")
    land(pos.where("seq >= 4"), f"{root}/in/position_feed")
    first = jobs.run_driver_laps(spark, f"{root}/in", f"{root}/out", 1, block_rows=2, audit=True)
    assert first.where(F.col("team_name").isNotNull()).count() == 0
    land(pos.where("seq < 4"), f"{root}/in/position_feed")     # versions that arrive after laps
    land(drv, f"{root}/in/driver_feed")                        # driver rows after their laps
    got = jobs.run_driver_laps(spark, f"{root}/in", f"{root}/out", 1, block_rows=2, audit=True)
    want = lap_ops.driver_laps(laps, pos_ops.keyed_positions(pos), drv, block_rows=2)
    assert rows(got, schemas.DRIVER_LAP_COLUMNS) == rows(want, schemas.DRIVER_LAP_COLUMNS)
    history = jobs.id_history(spark, f"{root}/out")
    assert history.where(F.col("ids") != 1).count() == 0


def test_control_append_stream_is_exactly_once(spark, data_root):
    root = config.run_dir(spark, "test-stream-control")
    ctl = spark.read.parquet(str(Path(data_root) / "odd" / "control_feed.parquet"))
    land(ctl.where("seq <= 400"), f"{root}/in/control_feed")
    jobs.run_append_control(spark, f"{root}/in", f"{root}/out", 1)
    land(ctl.where("seq > 200"), f"{root}/in/control_feed")    # overlaps the first delivery
    got = jobs.run_append_control(spark, f"{root}/in", f"{root}/out", 1)
    assert got.count() == got.select("seq").distinct().count()
    assert got.count() == got.select("id").distinct().count()
    ordered = [r.id for r in got.orderBy("seq").collect()]
    assert ordered == sorted(ordered)


def test_a_store_writes_one_file_for_each_session(spark):
    start = datetime(2025, 6, 14, 12, tzinfo=timezone.utc)
    store = LapStore(spark, f"{config.run_dir(spark, 'test-store-files')}/laps")
    rows = [(i, s, 7, i, start, 90.0, 300, 1, None, None, None, i) for s in range(5) for i in range(s * 20 + 1, s * 20 + 21)]
    columns = ["lap_seq", "session_key", "driver_number", "lap_number", "date_start", "lap_duration", "st_speed", "position",
               "name_acronym", "team_name", "team_colour", "first_seq"]
    types = {**schemas.FIELD_TYPES, "lap_seq": "long", "first_seq": "long"}
    new = spark.createDataFrame(rows, ", ".join(f"{c} {t if isinstance(t := types[c], str) else t.simpleString()}" for c in columns))
    store.upsert(new.repartition(8))
    assert store.table().count() == 100 and len(store.read().inputFiles()) == 5


def test_a_batch_replaces_only_the_laps_it_can_change(spark):
    root = config.run_dir(spark, "test-affected-laps")
    start = datetime(2025, 6, 14, 12, tzinfo=timezone.utc)
    lap = [(i, 1, start + timedelta(minutes=i), 7, 60.0, i, 300) for i in range(1, 40)]
    place = [(i, 1, 7, start + timedelta(minutes=i, seconds=-1), 1 + i % 20) for i in range(1, 40)]
    spark.createDataFrame([], schemas.DRIVER).write.parquet(f"{root}/in/driver_feed")
    land(spark.createDataFrame(lap, schemas.LAP), f"{root}/in/lap_feed")
    land(spark.createDataFrame(place, schemas.POSITION), f"{root}/in/position_feed")
    jobs.run_driver_laps(spark, f"{root}/in", f"{root}/out", 1)
    land(spark.createDataFrame([(99, 1, 7, start + timedelta(minutes=35, seconds=-1), 20)], schemas.POSITION), f"{root}/in/position_feed")
    got = jobs.run_driver_laps(spark, f"{root}/in", f"{root}/out", 1)
    assert {r.lap_number: r.position for r in got.collect()} == {i: 20 if i == 35 else 1 + i % 20 for i in range(1, 40)}
    store = LapStore(spark, f"{root}/out/driver_laps")
    newest = store.read().agg(F.max("version")).first()[0]
    assert [r.lap_number for r in store.changes(1, newest - 1).collect()] == [35]


def test_tables_of_a_batch_do_not_carry_the_plans_before_them(spark, monkeypatch):
    root = config.run_dir(spark, "test-short-plans")
    land(laps_df(spark), f"{root}/in/lap_feed")
    land(positions_df(spark), f"{root}/in/position_feed")
    land(drivers_df(spark), f"{root}/in/driver_feed")
    plans, replace = [], LapStore.replace_keys

    def noted(store, new, touched):
        plans.append(new._jdf.queryExecution().optimizedPlan().toString())
        replace(store, new, touched)
    monkeypatch.setattr(LapStore, "replace_keys", noted)
    assert jobs.run_driver_laps(spark, f"{root}/in", f"{root}/out").count() > 0
    assert plans and not any("InMemoryRelation" in plan or "Join" in plan for plan in plans)
    assert not Path(f"{root}/out/staging/driver_laps-0").exists()


def test_earlier_arrival_numbers_are_not_broadcast(spark, tmp_path):
    spark.range(1000).withColumnRenamed("id", "seq").write.parquet(f"{tmp_path}/seen")
    new = jobs.unseen(spark.range(990, 1010).withColumnRenamed("id", "seq"), spark.read.parquet(f"{tmp_path}/seen"))
    assert "Broadcast" not in new._jdf.queryExecution().executedPlan().toString()
    assert sorted(r.seq for r in new.collect()) == list(range(1000, 1010))


def test_a_batch_of_positions_reads_only_its_sessions(spark, monkeypatch):
    root, start = config.run_dir(spark, "test-latest-sessions"), datetime(2025, 6, 14, 12, tzinfo=timezone.utc)
    asked, of_sessions = [], jobs.of_sessions
    monkeypatch.setattr(jobs, "of_sessions", lambda stored, keys: asked.append(of_sessions(stored, keys)) or asked[-1])
    for batch in range(3):
        jobs.merge_latest(spark, root, spark.createDataFrame([(batch, batch, 7, start, 1)], schemas.POSITION), batch)
    jobs.merge_latest(spark, root, spark.createDataFrame([(9, 1, 7, start, 4)], schemas.POSITION), 3)
    assert "session_key#" in asked[-1]._jdf.queryExecution().executedPlan().toString().split("PartitionFilters")[1]
    latest = spark.read.parquet(f"{root}/latest_position").orderBy("session_key").collect()
    assert [(r.session_key, r.seq) for r in latest] == [(0, 0), (1, 9), (2, 2)]
