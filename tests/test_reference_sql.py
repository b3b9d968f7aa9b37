"""Every query that has a reference SQL file beside its code must return the same rows."""

import importlib
import pkgutil
from pathlib import Path

import pytest

import oracle
import pitwall.plans

PLANS = Path(pitwall.plans.__file__).parent


def _functions():
    found = {}
    for mod in pkgutil.iter_modules([str(PLANS)]):
        module = importlib.import_module(f"pitwall.plans.{mod.name}")
        for sql in PLANS.glob("*.sql"):
            if hasattr(module, sql.stem):
                found[sql.stem] = getattr(module, sql.stem)
    return found


FUNCTIONS = _functions()
SCALES = ["sf0.001", "odd"]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", sorted(FUNCTIONS))
def test_query_matches_sql(spark, data_root, name, scale):
    tables = str(Path(data_root) / scale)
    df = FUNCTIONS[name](spark, tables)
    ok, message = oracle.compare(df, oracle.duck(tables), (PLANS / f"{name}.sql").read_text())
    assert ok, message
