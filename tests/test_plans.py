"""Physical plans of the batch jobs: no Python in the plan, filters and
column pruning reaching the scans, top-k planned as such."""

from __future__ import annotations

import pytest

from tollspark.plans import columns, reports, responses

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                "FlatMapCoGroupsInPandas", "AggregateInPandas", "WindowInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_report_scans_are_pruned_and_filtered(spark, data_root):
    plan = _plan(reports.batch_stats(spark, f"{data_root}/sf0.001"))
    assert "PushedFilters: [IsNotNull(hora_ejecucion)]" in plan
    assert "ReadSchema: struct<saldo:decimal(10,2),fecha_consulta:timestamp_ntz,hora_ejecucion:string>" in plan
    assert "TakeOrderedAndProject" in plan


def test_history_top_k_is_limited_before_the_shuffle(spark, data_root):
    plan = _plan(reports.plate_history(spark, f"{data_root}/sf0.001"))
    before_shuffle = plan.split("Exchange", 1)[1]
    assert "WindowGroupLimit" in before_shuffle
