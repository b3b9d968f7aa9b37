"""Landing of broker topics.  The messages are made up for the tests."""

from datetime import datetime

from pitwall import config
from pitwall.sinks.landing import land_topics

LOG = "topic string, partition int, offset long, msg_key string, value string, ingested_at timestamp"
NOW = datetime(2025, 6, 1)


def log(spark, *messages):
    return spark.createDataFrame([(*m, NOW) for m in messages], LOG)


def test_types_are_strict_and_deletions_stay(spark):
    root = config.run_dir(spark, "test-landing")
    counts = land_topics(log(
        spark,
        ("f1-position", 0, 1, None, '{"session_key": 7, "driver_number": "16", "position": 5.0}'),
        ("f1-position", 0, 2, None, '\n{"session_key": 7, "driver_number": 16, "position": 5}'),
        ("f1-position", 0, 3, None, '{"session_key": 7'),
        ("f1-position", 0, 4, None, None),
        ("f1-position-deduped", 2, 1, '{"driver_number": 16, "session_key": 7}', None),
    ), root)
    assert sorted(tuple(r) for r in counts.collect()) == [("f1-position", 4, 2, 2), ("f1-position-deduped", 1, 1, 0)]
    landed = spark.read.parquet(f"{root}/f1-position").select("seq", "session_key", "driver_number", "position")
    assert sorted(tuple(r) for r in landed.collect()) == [(1, 7, None, None), (2, 7, 16, 5)]
    deletion = spark.read.parquet(f"{root}/f1-position-deduped").first()
    assert (deletion.partition, deletion.seq, deletion.deleted, deletion.driver_number) == (2, 1, True, 16)
    assert spark.read.parquet(f"{root}/quarantine").count() == 2


def test_a_second_run_continues_after_the_saved_offsets(spark):
    root = config.run_dir(spark, "test-landing")
    first = [("f1-control", p, 1, None, '{"action": "new_session", "session_key": 1}') for p in (0, 1)]
    land_topics(log(spark, *first), root)
    more = ("f1-control", 1, 2, None, '{"action": "new_session", "session_key": 2}')
    for _ in range(2):
        counts = land_topics(log(spark, *first, more), root)
        assert [tuple(r) for r in counts.collect()] == [("f1-control", 3, 3, 0)]
    assert spark.read.parquet(f"{root}/f1-control").count() == 3
