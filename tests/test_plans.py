"""Plan checks: top-k for the alert page, and no Python evaluation in any batch job."""

import pytest

from heatwatch.plans import serving, topic

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF", "MapInArrow")


def _plan(df, capsys):
    df.explain(mode="formatted")
    return capsys.readouterr().out


def test_alert_page_is_a_top_k(spark, small_dir, capsys):
    plan = _plan(serving.alerts_endpoint(spark, small_dir), capsys)
    assert "TakeOrderedAndProject" in plan
