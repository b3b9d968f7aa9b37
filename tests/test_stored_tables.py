"""Stores, catalog tables, driver history and topics: a repeated run changes nothing.

All rows here are made up for the tests.
"""

from datetime import datetime, timedelta

from pyspark.sql import functions as F

from pitwall import config, schemas
from pitwall.sinks import catalog
from pitwall.sinks.drivers import DriverHistory
from pitwall.sinks.store import ControlStore, Header, LapStore
from pitwall.sinks.topics import publish

START = datetime(2025, 6, 1, 12)


def test_driver_history_closes_versions_and_ignores_repeats(spark):
    history = DriverHistory(spark, f"{config.run_dir(spark, 'test-drivers')}/history")

    def messages(*rows):
        return spark.createDataFrame(
            [(7, START + timedelta(hours=h), name, "Red", None, offset, 0) for offset, (h, name) in enumerate(rows)],
            "driver_number int, valid_from timestamp, name_acronym string, team_name string, team_colour string, "
            "offset long, partition int")

    def ranges():
        return [(r.name_acronym, (r.valid_from - START).seconds // 3600, r.valid_to and (r.valid_to - START).seconds // 3600)
                for r in history.read().orderBy("valid_from").collect()]

    first = messages((0, "ABC"), (1, "ABC"), (2, None), (2, "XYZ"), (3, "ABC"))
    assert history.add(first) == 3 and history.add(first) == 0
    assert ranges() == [("ABC", 0, 2), ("XYZ", 2, 3), ("ABC", 3, None)]
    later = messages((4, "ABC"), (5, "NEW"))
    assert history.add(later) == 2 and history.add(later) == 0
    assert ranges() == [("ABC", 0, 2), ("XYZ", 2, 3), ("ABC", 3, 5), ("NEW", 5, None)]


def test_catalog_tables_refuse_rows_and_keep_wall_clock_times(spark):
    database = "pitwall_test_catalog"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{config.run_dir(spark, 'test-catalog')}'")
    rows = [(1, 1, START, 7, 90.0, 1, 300, 2, "ABC", "Red", None), (2, 1, START, 7, 91.0, 1, 300, 2, "ABC", "Red", None),
            (3, 1, None, None, 90.0, 1, 300, 2, "ABC", "Red", None), (4, 1, None, None, 90.0, 1, 300, 2, "ABC", "Red", None),
            (5, 1, START, 8, 90.0, 1, 300, 2, "ABC", "x" * 256, None)]
    laps = spark.createDataFrame(rows, schemas.STORED_LAPS)
    for _ in range(2):
        catalog.declare(spark, database)
        catalog.load(laps, database, "driver_laps")
        assert {r.id for r in spark.table(f"{database}.driver_laps").collect()} == {2, 3, 4}
        assert {r.id: r.reason for r in spark.table(f"{database}.driver_laps_refused").collect()} == {
            1: "lap key repeated", 5: "team_name too long"}
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        text = spark.table(f"{database}.driver_laps").where("id = 2").select(F.col("date_start").cast("string")).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert text == laps.where("id = 2").select(F.col("date_start").cast("string")).first()[0]


def test_a_repeated_run_leaves_each_message_once(spark):
    path = f"{config.run_dir(spark, 'test-topics')}/topics"
    messages = spark.range(20).selectExpr("concat('t', id % 2) AS topic", "'k' AS key", "string(id) AS value")
    for run in (1, 1, 2, 2):
        publish(messages, path, run=run)
    assert [r["count"] for r in spark.read.parquet(path).groupBy("run", "topic").count().collect()] == [10] * 4


def test_ids_go_on_from_the_header_without_a_look_at_other_sessions(spark):
    store = LapStore(spark, f"{config.run_dir(spark, 'test-header')}/laps")

    def lap(session, number):
        return spark.createDataFrame([(number, session, START, 7, 90.0, number, 300, 1, "ABC", None, None)],
                                     schemas.STORED_LAPS).withColumnRenamed("id", "first_seq")

    store.upsert(lap(1, 1))
    store.upsert(lap(2, 1))
    assert store.header.read(store.read())[:2] == (2, 2)
    Header(spark, store.path).save(3, 10, 5)            # a write that failed after it had taken ids up to 10
    store.upsert(lap(1, 2))
    store.upsert(lap(1, 2))
    assert sorted((r.session_key, r.lap_number, r.id) for r in store.table().collect()) == [(1, 1, 1), (1, 2, 11), (2, 1, 2)]
    plan = store.merge(lap(1, 3))._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(session_key" in plan or "session_key#" in plan.split("PartitionFilters: [", 1)[1][:60]


def test_messages_of_many_sessions_are_stored_in_few_files(spark):
    store = ControlStore(spark, f"{config.run_dir(spark, 'test-control')}/control")

    def messages(first, last):
        return spark.range(first, last).selectExpr("id AS seq", "id % 40 AS session_key", "timestamp_millis(id) AS date",
                                                   "'Flag' AS category", "'GREEN' AS flag", "'made up' AS message")

    assert [store.append(messages(*part)) for part in ((0, 80), (0, 80), (40, 120))] == [80, 0, 40]
    rows = store.read().orderBy("id").collect()
    assert [(r.id, r.seq, r.session_key) for r in rows] == [(n + 1, n, n % 40) for n in range(120)]
    assert len(store.read().inputFiles()) < 40
