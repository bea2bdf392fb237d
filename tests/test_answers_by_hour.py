"""Hourly answer counts against plain Python over every attempt."""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter, defaultdict

import pytest

from tollspark.plans import reports, responses


def _kind(row):
    if row["fetch_error"] is not None:
        return "sin_respuesta"
    try:
        body = json.loads(row["body"])
    except (TypeError, ValueError):
        return "no_json"
    plate = "/placa" in row["endpoint"]
    if plate and not (row["http_status"] and 200 <= row["http_status"] <= 299):
        return "http_error"
    body = body if isinstance(body, dict) else {}
    message = str(body.get("message")).lower()
    if plate and body.get("success") is False and "recaptcha" in message and "inválido" in message:
        return "captcha"
    return "consultados" if body.get("success") else "rechazos"


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_answers_by_hour(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    attempts = {(r["request_id"], r["pos"], r["attempt"]): r
                for r in spark.read.parquet(f"{tables}/lookup_responses.parquet").collect()}
    expected = defaultdict(Counter)
    for (_, _, attempt), row in attempts.items():
        hour = (row["captured_at"] - dt.timedelta(hours=5)).replace(minute=0, second=0, microsecond=0)
        expected[row["endpoint"], hour].update(["intentos", _kind(row)] + ["reintentos"] * (attempt > 0))
    rows = responses.site_answers_by_hour(spark, tables).collect()
    found = {(r["endpoint"], r["hora"]): Counter({k: v for k, v in r.asDict().items() if k not in ("endpoint", "hora") and v})
             for r in rows}
    assert found == dict(expected) and len(found) == len(rows)


def test_refresh_requests_hold_the_due_plates_in_order(spark, data_root, scratch):
    due = reports.fleet_refresh_plan(spark, f"{data_root}/sf0.01", max_hours=0, out_dir=f"{scratch}/requests").orderBy("orden").collect()
    made = spark.read.parquet(f"{scratch}/requests").collect()
    made.sort(key=lambda r: int(r["request_id"].rsplit("-", 1)[1]))
    assert [k for r in made for k in r["keys"]] == [r["plate"] for r in due]
    assert len(due) == spark.read.parquet(f"{data_root}/sf0.01/vehicles.parquet").count()
    assert max(len(r["keys"]) for r in made) <= 600 and {r["mode"] for r in made} == {"bulk"}
