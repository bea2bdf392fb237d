"""Jobs against their reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import pytest
from tollspark.plans import columns, reference, reports


def test_newest_first_output_is_in_order(spark, data_root):
    rows = reports.lookups_newest_first(spark, f"{data_root}/sf0.01").collect()
    assert [r["orden"] for r in rows] == list(range(1, len(rows) + 1))
