"""Physical plans: metadata work stays in the JVM and matching uses no Cartesian product."""

from __future__ import annotations

import pytest

from seiscut.plans import jobs

PYTHON_NODES = ("MapInArrow", "ArrowEvalPython", "BatchEvalPython", "FlatMapGroupsInPandas", "PythonUDF")


@pytest.fixture(scope="module")
def svc(spark, small):
    return jobs.service(spark, small)


@pytest.mark.parametrize("stage", ["parsed", "selections", "matches", "ranges", "budget", "missing", "outcomes"])
def test_metadata_stages_have_no_python(svc, stage):
    df = getattr(svc, stage)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not any(node in plan for node in PYTHON_NODES), plan
    assert "CartesianProduct" not in plan
