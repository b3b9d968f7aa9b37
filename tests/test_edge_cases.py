"""Hand-built cases for the behaviours the sample tables cannot pin down.

All sessions, drivers, teams, laps and messages here are made up for the tests.
"""

import json
from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from pitwall import schemas
from pitwall.functions.jsonfmt import parse_object, typed_field
from pitwall.functions.timefmt import format_export, normalise_time_text, parse_time_text
from pitwall.operators import laps as lap_ops
from pitwall.operators import positions as pos_ops
from pitwall.operators import snapshots as snap

T0 = datetime(2024, 3, 2, 15, 0, 0, tzinfo=timezone.utc)


def at(seconds):
    return T0 + timedelta(seconds=seconds)


def positions_df(spark):
    rows = [  # seq, session, driver, t, position
        (1, 100, 1, at(0), 3), (2, 100, 1, at(90), 2), (3, 100, 1, at(90), 1),
        (4, 100, 1, at(60), 7), (5, 100, 2, at(50), 5), (6, 100, 2, at(150), None),
        (7, 101, 1, at(0), 9), (8, 100, 3, at(0), 8)]
    return spark.createDataFrame(rows, schemas.POSITION)


def laps_df(spark):
    rows = [  # seq, session, date_start, driver, duration, lap, speed
        (1, 100, at(0), 1, 70.0, 1, 300), (2, 100, at(70), 1, 90.0, 2, 301),
        (3, 100, at(160), 1, 88.0, 3, 302), (4, 100, at(10), 2, 91.0, 1, 290),
        (5, 100, at(101), 2, 92.0, 2, 291), (6, 100, at(193), 2, 93.0, 3, 292),
        (7, 100, at(160), 1, 87.5, 3, 302), (8, 100, at(5), 3, 95.0, 1, 280),
        (9, 100, at(100), 3, None, 2, 281)]
    return spark.createDataFrame(rows, schemas.LAP)


def drivers_df(spark):
    rows = [(1, 100, 1, "AAA", "Red", "FF0000"), (2, 100, 2, "BBB", "Blue", "0000FF"),
            (3, 100, 2, "BBB", "Navy", "000080")]
    return spark.createDataFrame(rows, schemas.DRIVER)


def test_flagship_edge_cases(spark):
    out = lap_ops.driver_laps(laps_df(spark), pos_ops.position_versions(positions_df(spark)),
                              drivers_df(spark), block_rows=2)
    got = sorted((r.session_key, r.driver_number, r.lap_number, r.lap_duration, r.position, r.team_name)
                 for r in out.collect())
    assert got == [(100, 1, 1, 70.0, 3, "Red"), (100, 1, 2, 90.0, 7, "Red"),
                   (100, 1, 3, 87.5, 1, "Red"), (100, 2, 2, 92.0, 5, "Navy"),
                   (100, 3, 1, 95.0, 8, None)]


def test_accepted_versions_skip_out_of_order_rows(spark):
    versions = pos_ops.accepted_versions(positions_df(spark), block_rows=2)
    out = lap_ops.driver_laps(laps_df(spark), versions, drivers_df(spark), block_rows=2)
    got = {(r.driver_number, r.lap_number): r.position for r in out.collect()}
    assert got[(1, 2)] == 3


def test_latest_position_prefers_date_then_seq(spark):
    got = {(r.session_key, r.driver_number): (r.seq, r.position)
           for r in pos_ops.latest_position(positions_df(spark)).collect()}
    assert got[(100, 1)] == (3, 1)
    assert got[(100, 2)] == (6, None)


def test_complete_laps_keep_nan_and_zero_speed(spark):
    rows = [(1, 100, at(0), 1, float("nan"), 1, 0), (2, 100, at(0), 1, None, 2, 300)]
    out = lap_ops.complete_laps(spark.createDataFrame(rows, schemas.LAP)).collect()
    assert [r.seq for r in out] == [1]


def test_time_text(spark):
    cases = ["2024-03-02T15:00:00.123999+00:00", "2024-03-02T15:00:00Z",
             "2024-03-02T15:00:00.500+03:00", "nope", "2024", None, "2024-03-02"]
    df = spark.createDataFrame([(c,) for c in cases], "t string")
    rows = df.select("t", normalise_time_text(F.col("t")).alias("n"),
                     parse_time_text(F.col("t")).alias("p")).collect()
    got = {r.t: (r.n, r.p) for r in rows}
    assert got["2024-03-02T15:00:00.123999+00:00"][0] == "2024-03-02T15:00:00.123Z"
    assert got["2024-03-02T15:00:00Z"][0] == "2024-03-02T15:00:00.000Z"
    assert got["2024-03-02T15:00:00.500+03:00"][0] == "2024-03-02T15:00:00.500Z"
    assert got["2024-03-02T15:00:00.500+03:00"][1].replace(tzinfo=None) == datetime(2024, 3, 2, 12, 0, 0, 500000)
    assert got["nope"] == ("nope", None)
    assert got["2024"] == ("2024", None)
    assert got[None] == (None, None)
    assert got["2024-03-02"] == ("2024-03-02", None)


def test_export_time_text(spark):
    df = spark.createDataFrame([(datetime(2025, 6, 14, 13, 0, 1, 234000),),
                                (datetime(2025, 6, 14, 13, 0, 1),), (None,)], "t timestamp")
    got = [r[0] for r in df.select(format_export(F.col("t"))).collect()]
    assert got == ["2025-06-14T13:00:01.234000", "2025-06-14T13:00:01", None]


def test_tolerant_field_decoding(spark):
    # Made-up messages, some deliberately broken ('{bad' is truncated JSON).
    values = ['{"n": 5}', '{"n": "5"}', '{"n": 5.0}', '{"n": 5.5}', '{"n": true}', '{"n": "x"}',
              '{"m": 1}', '{bad', '[1, 2]', None]
    df = spark.createDataFrame([(v,) for v in values], "value string")
    v = parse_object(F.col("value"))
    got = [r[0] for r in df.select(F.when(v.isNotNull(), typed_field(v, "n", schemas.FIELD_TYPES["driver_number"]))
                                    .otherwise(F.lit(-1))).collect()]
    assert got == [5, 5, 5, None, None, None, None, -1, -1, -1]


def polls_df(spark, rows):
    """rows: (fetch_id, cycle, feed, status, body)."""
    data = [(f, c, feed, T0, s, b) for f, c, feed, s, b in rows]
    return spark.createDataFrame(
        data, "fetch_id long, cycle long, feed string, fetched_at timestamp, http_status int, body string")


def rc(key, n=1):
    return json.dumps([{"session_key": key, "date": "2024-03-02T15:00:00Z", "category": "Flag",
                        "flag": "GREEN", "message": f"m{i}"} for i in range(n)])


def test_size_marks_and_delta(spark):
    sizes = [2, 2, 4, 3, 5]
    rows = []
    for i, n in enumerate(sizes):
        cycle = i + 1
        rows.append((cycle * 10, cycle, "race_control", 200, rc(100)))
        body = json.dumps([{"session_key": 100, "driver_number": 1, "date": "2024-03-02T15:00:00Z",
                            "position": k} for k in range(n)])
        rows.append((cycle * 10 + 1, cycle, "position", 200, body))
    polls = polls_df(spark, rows)
    marked = snap.marked_fetches(polls, block_rows=2).where(F.col("feed") == "position")
    got = [(r.size, max(r.size - r.mark, 0)) for r in marked.orderBy("fetch_id").collect()]
    assert [g[1] for g in got] == [2, 0, 2, 0, 1]
    new = snap.new_elements(polls, snap.marked_fetches(polls, block_rows=2)) \
        .where(F.col("feed") == "position")
    ords = sorted((r.fetch_id, r.ordinal) for r in new.collect())
    assert ords == [(11, 0), (11, 1), (31, 2), (31, 3), (51, 4)]


def test_session_events_sequence(spark):
    # First keys per cycle: 100, 100, empty, 101, 100, and a failed fetch.
    rows = [(1, 1, "race_control", 200, rc(100)), (2, 2, "race_control", 200, rc(100)),
            (3, 3, "race_control", 200, "[]"), (4, 4, "race_control", 200, rc(101)),
            (5, 5, "race_control", 200, rc(100)), (6, 6, "race_control", 503, None)]
    fetches = snap.fetch_table(snap.with_array(polls_df(spark, rows)))
    ev = snap.session_events(fetches, block_rows=2).where("event").orderBy("cycle").collect()
    assert [(r.cycle, r.session_key, r.epoch) for r in ev] == [(1, 100, 1), (4, 101, 2), (5, 100, 3)]


def test_null_session_key_emits_again(spark):
    rows = [(1, 1, "race_control", 200, rc(100)), (2, 2, "race_control", 200, rc(None)),
            (3, 3, "race_control", 200, rc(100))]
    fetches = snap.fetch_table(snap.with_array(polls_df(spark, rows)))
    ev = snap.session_events(fetches).where("event").orderBy("cycle").collect()
    assert [r.cycle for r in ev] == [1, 2, 3]


def lap_body(records):
    return json.dumps(records)


def test_times_in_the_form_of_messages_read_like_any_other(spark):
    """Made-up times, among them days and hours that do not exist."""
    texts = ["2025-02-28T23:59:59.999Z", "2024-02-29T00:00:00.500Z", "2025-02-29T10:00:00.000Z", "2025-13-01T00:00:00.000Z",
             "2025-02-28T24:00:00.000Z", "2025-02-28T23:59:60.000Z"]
    times = spark.createDataFrame([(t,) for t in texts], "t string").select(
        parse_time_text(F.col("t")).alias("short"), parse_time_text(F.replace("t", F.lit("Z"), F.lit("+00:00"))).alias("long")).collect()
    assert [r.short for r in times] == [r.long for r in times]
    assert [r.short is None for r in times] == [False, False, True, True, True, True]


def test_only_json_objects_are_messages(spark):
    texts = ['{"a": 1}', ' \n\t{"a": 1}', "{", "[1]", '"{"', "7", "null", "", None]
    read = spark.createDataFrame([(t,) for t in texts], "t string").select(parse_object(F.col("t")).isNotNull().alias("ok"))
    assert [r.ok for r in read.collect()] == [True, True] + [False] * 7
