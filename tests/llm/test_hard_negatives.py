"""Hard negatives against all inner products in plain Python."""

import math

import numpy as np
import pytest

from pitwall.llm import hard_negatives

ROW = "vec_id long, label int, embedding array<float>, id string"


def expected(rows, positives=5, negatives=10):
    known = {}
    for key, label, vector, _ in rows:
        if key is not None and label is not None and vector is not None:
            values = [math.inf if x is None else x for x in vector]
            known[key] = min(known.get(key, (label, values)), (label, values))
    clean = {k: (label, [math.floor(256 * x) for x in v]) for k, (label, v) in known.items() if all(map(math.isfinite, v))}
    out = []
    for a, (label, anchor) in clean.items():
        if a % 10:
            continue
        scored = sorted((-sum(x * y for x, y in zip(anchor, v)), k, other) for k, (other, v) in clean.items() if k != a)
        for score, positive, _ in [s for s in scored if s[2] == label][:positives]:
            inside = [s for s in scored if s[2] != label and 30 * -score <= 100 * -s[0] <= 90 * -score]
            out += [(a, positive, rank, k, -score, -s) for rank, (s, k, _) in enumerate(inside[:negatives], 1)]
    return sorted(out)


def mined(spark, rows, **sizes):
    table = spark.createDataFrame(rows, ROW)
    return sorted(map(tuple, hard_negatives.mine(table, table["vec_id"] % 10 == 0, **sizes).collect()))


@pytest.fixture(scope="module")
def rows():
    """One label holds a third of the rows; vectors repeat, so that scores tie."""
    rng = np.random.default_rng(8)
    spread = [(i, 0 if i % 3 == 0 else int(rng.integers(1, 6)), (rng.normal(size=24) / 5).tolist(), "x") for i in range(300)]
    copies = [(i + 300, int(rng.integers(0, 6)), spread[i % 7][2], "x") for i in range(60)]
    odd = [(400, None, [0.5] * 24, "x"), (410, 1, None, "x"), (420, 1, [0.1, None], "x"), (430, 2, [math.nan] * 24, "x"),
           (440, 2, [math.inf] + [0.0] * 23, "x"), (450, 3, [], "x"), (460, 3, [0.4] * 9, "x"), (470, 9, [0.2] * 24, "x"),
           (None, 1, [0.1] * 24, "x"), spread[0], (10, 5, [0.3] * 24, "x"), (480, 3, [300.0] * 24, "x")]
    return [*spread, *copies, *odd]


@pytest.mark.parametrize("sizes", [{}, {"block_rows": 50, "anchor_block_rows": 7}])
def test_equals_all_inner_products(spark, rows, sizes):
    found = mined(spark, rows, **sizes)
    assert len(found) > 500 and found == expected(rows)


def test_empty_table_and_single_rows(spark):
    assert mined(spark, []) == []
    assert mined(spark, [(10, 1, [0.5], "x"), (11, 2, [0.5], "x")]) == []


def test_scan_drops_rows_before_it_has_read_all_dimensions():
    rng = np.random.default_rng(1)
    matrix = np.floor(rng.normal(size=(64, 4000)) * np.geomspace(200, 1, 64)[:, None])
    block = hard_negatives.Block(np.arange(4000), np.zeros(4000), matrix)
    seen = []

    def keep(least, most):
        seen.append(len(most))
        return most >= hard_negatives._at_rank(least, 5)

    places, scores = hard_negatives.scan(matrix[:, 0], block, np.arange(4000), keep)
    exact = matrix[:, 0] @ matrix
    assert set(places) >= set(np.argsort(-exact)[:5]) and (scores == exact[places]).all()
    assert seen[0] == 4000 and seen[-1] < 400
