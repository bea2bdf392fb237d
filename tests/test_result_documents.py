"""Vehicles, errors and reply documents of plate requests, rebuilt in plain
Python from the outcome of each key."""

from __future__ import annotations

import json
from decimal import Decimal

import pytest

from compare import normalized, spark_rows
from tollspark.plans import responses


@pytest.fixture(params=["sf0.001", "odd"])
def tables(request, data_root):
    return f"{data_root}/{request.param}"


def test_resolve_vehicle(spark, tables):
    ids = {v["plate"]: v["id"] for v in spark.read.parquet(f"{tables}/vehicles.parquet").orderBy("id", ascending=False).collect()}
    expected = [(r["request_id"], r["pos"], r["plate"], ids.get(r["plate"]), r["plate"] in ids)
                for r in responses.plate_outcome_split(spark, tables).collect() if r["resultado"] == "consultado"]
    assert expected and spark_rows(responses.resolve_vehicle(spark, tables)) == normalized(expected)
