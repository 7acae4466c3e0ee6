"""Physical plans stay in the JVM: no Python UDFs, and no nested-loop or Cartesian joins."""

from __future__ import annotations

import contextlib
import importlib
import inspect
import io

import pytest

MODULES = ["statistics", "lookups", "changes", "reports", "streams"]


def _jobs():
    for mod in MODULES:
        m = importlib.import_module(f"tirelire.plans.{mod}")
        for name, fn in inspect.getmembers(m, inspect.isfunction):
            if fn.__module__ == m.__name__ and not name.startswith("_"):
                yield name, fn


@pytest.mark.parametrize("name,job", list(_jobs()), ids=[n for n, _ in _jobs()])
def test_plan_has_no_python_or_nested_loops(spark, sf0001, name, job):
    df = job(spark, sf0001)
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    plan = buf.getvalue()
    for marker in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas"):
        assert marker not in plan, marker
    assert "BroadcastNestedLoopJoin" not in plan
    assert "CartesianProduct" not in plan
