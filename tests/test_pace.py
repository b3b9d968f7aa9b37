"""The season fit against a plain least-squares solution with one column per session and driver."""

from pathlib import Path

import numpy as np
import pytest

from pitwall import schemas
from pitwall.operators import pace
from pitwall.plans.pace import season_pace
from pitwall.sources.tables import read_stored_laps


def fitted(laps):
    """Driver number -> pace, solved over single laps."""
    laps = laps[np.isfinite(laps["lap_duration"]) & laps["driver_number"].notna()]
    drivers, d = np.unique(laps["driver_number"].astype(int), return_inverse=True)
    sessions, s = np.unique(laps["session_key"], return_inverse=True)
    rows = np.arange(len(laps))
    x = np.zeros((len(laps), len(drivers) + len(sessions)))
    x[rows, d] = 1
    x[rows, len(drivers) + s] = 1
    y = laps["lap_duration"].to_numpy(float)
    offsets = np.linalg.lstsq(x, y, rcond=None)[0][:len(drivers)]
    group = np.arange(len(drivers))
    for _ in drivers:
        for session in range(len(sessions)):
            together = np.isin(group, group[d[s == session]])
            group[together] = group[together].min()
    out = {}
    for g in np.unique(group):
        inside = np.isin(d, np.flatnonzero(group == g))
        level = y[inside].mean() - offsets[d[inside]].mean()
        out |= {int(drivers[i]): offsets[i] + level for i in np.flatnonzero(group == g)}
    return out


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_season_pace_is_the_least_squares_fit(spark, data_root, scale):
    tables = str(Path(data_root) / scale)
    got = {r.driver_number: r.pace_s for r in season_pace(spark, tables).collect()}
    assert got == pytest.approx(fitted(read_stored_laps(spark, tables).toPandas()), abs=1e-6)


def test_drivers_without_common_sessions_form_their_own_groups(spark):
    laps = [(1, 1, 1, 90.0), (2, 1, 2, 92.0), (3, 2, 1, 80.0), (4, 2, 2, 82.0), (5, 3, 9, 70.0), (6, 3, 9, float("inf"))]
    df = spark.createDataFrame([(i, s, None, d, t, 1, None, None, None, None, None) for i, s, d, t in laps],
                               schemas.STORED_LAPS)
    got = {r.driver_number: r.pace_s for r in pace.season_pace(df).collect()}
    assert got == pytest.approx({1: 85.0, 2: 87.0, 9: 70.0})
    assert pace.season_pace(df.limit(0)).count() == 0
