"""Reports on given plates and sessions, against plain Python over the whole tables."""

from __future__ import annotations

import datetime as dt
import json
from collections import defaultdict

import pytest

from compare import spark_rows
from tollspark.plans import reports, sessions


@pytest.fixture(scope="module")
def odd(data_root):
    return f"{data_root}/odd"


def test_history_of_given_plates_equals_the_full_report(spark, odd):
    full = reports.plate_history(spark, odd)
    plates = sorted({r["placa"] for r in full.select("placa").collect()})[:10]
    found = reports.plate_history(spark, odd, plates=[*plates, "not registered"])
    assert spark_rows(found) == spark_rows(full.filter(full["placa"].isin(plates)))
    assert "PushedFilters: [In(vehiculo_id" in found._jdf.queryExecution().toString()
    assert reports.plate_history(spark, odd, plates=[]).count() == 0


def test_history_in_vehicle_order_is_the_same_history(spark, odd, scratch):
    stored = reports.history_by_vehicle(spark, odd, f"{scratch}/history")
    assert spark_rows(stored) == spark_rows(reports.table_scan(spark, odd))


def test_history_replies(spark, odd):
    newest = defaultdict(list)
    for row in reports.plate_history(spark, odd, limit=3).orderBy("rango").collect():
        newest[row["vehiculo_id"]].append(row)
    vehicles = {}
    for row in spark.read.parquet(f"{odd}/vehicles.parquet").collect():
        if row["plate"] not in vehicles or row["id"] < vehicles[row["plate"]]["id"]:
            vehicles[row["plate"]] = row
    replies = reports.plate_history_replies(spark, odd, limit=3).collect()
    assert len({r["consulta"] for r in replies}) == len(replies) > 100
    for reply in replies:
        vehicle = vehicles.get(reply["consulta"])
        assert reply["vehiculo_id"] == (vehicle and vehicle["id"])
        lookups = newest[vehicle["id"]] if vehicle else []
        entries = json.loads(reply["historial"])
        assert [e["id"] for e in entries] == [r["id"] for r in lookups] and reply["total_registros"] == len(entries)
        for entry, row in zip(entries, lookups):
            when = row["fecha_consulta"]
            assert entry["fecha_consulta"] == (when and when.isoformat(timespec="milliseconds"))
            assert entry["saldo"] == (None if row["saldo"] is None else float(row["saldo"])) and len(entry) == 9
    one = next(r for r in replies if r["total_registros"])
    assert reports.plate_history_replies(spark, odd, [one["consulta"], "?"], 3).orderBy("consulta").collect()[1] == one


def test_recycle_decisions(spark, odd):
    events = [r for t in ("session_events", "long_session_events") for r in spark.read.parquet(f"{odd}/{t}.parquet").collect()]
    last = {}
    for row in (*sessions.session_health(spark, odd).collect(),):
        if row["seq"] >= last.get(row["session_id"], (-1,))[0]:
            last[row["session_id"]] = (row["seq"], json.loads(row["limites"]))
    start, now = {}, max(r["ts"] for r in events)
    for r in sorted(events, key=lambda r: -r["seq"]):
        start[r["session_id"]] = r["ts"]
    rows = {r["session_id"]: r for r in sessions.session_recycle_decision(spark, odd).collect()}
    assert rows.keys() == {*start, ""}
    assert tuple(rows[""]) == ("", True, '["missing_session"]', None)
    for session, first in start.items():
        age = (now - first) // dt.timedelta(milliseconds=1)
        assert rows[session]["edad_ms"] == age
        if session in last:
            expected = [x for x in last[session][1] if not x.startswith("max_age")]
            if age >= 900_000:
                expected.insert(sum(x.startswith("max_") for x in expected), f"max_age_ms:{age}/900000")
            assert json.loads(rows[session]["razones"]) == expected
