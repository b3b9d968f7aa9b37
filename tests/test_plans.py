"""Plan shape: no Cartesian products, nested-loop joins or Python UDFs in the core queries,
and filters and column pruning reach the Parquet scans."""

from pathlib import Path

import pytest

from pitwall.plans import laps, serving

QUERIES = [laps.driver_laps, laps.asof_position, laps.asof_position_accepted, laps.latest_position,
           laps.enriched_laps,
           
           
            serving.export_rows,
           serving.incremental_scan_laps]
FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"]


@pytest.mark.parametrize("query", QUERIES, ids=lambda q: q.__name__)
def test_plan_has_no_cross_products_or_python(spark, data_root, query):
    df = query(spark, str(Path(data_root) / "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    for name in FORBIDDEN:
        assert name not in plan


def test_session_and_cursor_filters_reach_the_scan(spark, data_root):
    df = serving.incremental_scan_laps(spark, str(Path(data_root) / "sf0.001"), session_key=50000,
                                       cursor=10)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(session_key), IsNotNull(id), EqualTo(session_key,50000), GreaterThan(id,10)]" in plan


def test_latest_position_reads_only_needed_columns(spark, data_root):
    df = laps.latest_position(spark, str(Path(data_root) / "sf0.001")).select("session_key", "position")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<seq:bigint,session_key:bigint,driver_number:int,date:timestamp,position:int>" in plan
