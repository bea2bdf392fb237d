"""History repair, follow-up requests and tag balances against plain Python models."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from compare import normalized, spark_rows
from tollspark.functions.clock import panama_literal
from tollspark.operators import tags
from tollspark.plans import maintenance, responses, sessions

NOW = dt.datetime(2026, 1, 2, 3, 4, 5)
FOLDERS = ["sf0.001", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_history_repair(spark, data_root, scratch, folder):
    tables = f"{data_root}/{folder}"
    log, vehicles = (spark.read.parquet(f"{tables}/{t}.parquet").collect() for t in ("lookup_log", "vehicles"))
    plates = {v["id"]: v["plate"] for v in vehicles}
    ids = {}
    for v in vehicles:
        ids[v["plate"]] = min(v["id"], ids.get(v["plate"], v["id"]))
    seen, expected = set(), []
    for old in sorted((r.asDict() for r in log), key=lambda r: r["id"]):
        row = dict(old)
        row["placa"] = old["placa"] if old["placa"] is not None else plates.get(old["vehiculo_id"])
        if old["vehiculo_id"] not in plates:
            row["vehiculo_id"] = ids.get(old["placa"])
        if old["hora_ejecucion"] is None and old["fecha_consulta"] is not None:
            row["hora_ejecucion"] = old["fecha_consulta"].strftime("%H:%M")
        repaired = row != old
        row["actualizado_en"] = NOW if repaired else old["actualizado_en"]
        same = tuple(v for k, v in row.items() if k not in ("id", "actualizado_en"))
        if same not in seen:
            seen.add(same)
            expected.append((*row.values(), repaired))
    kept = maintenance.history_repair(spark, tables, panama_literal(str(NOW)), scratch)
    assert spark_rows(kept) == normalized(expected)
    removed = spark.read.parquet(f"{scratch}/removed_repeats/v=000001")
    assert removed.count() == len(log) - len(expected)


def test_latest_reading_wins_ties_by_balance_then_answer(spark):
    # Pages and answers made up for the test.
    early, late = dt.datetime(2026, 1, 1), dt.datetime(2026, 1, 2)
    pages = spark.createDataFrame([("123", early, "saldo B/.5.00"), ("123", early, "saldo B/.5.00"), ("9", late, None),
                                   ("77", late, "saldo B/.1.50"), (None, late, "saldo B/.1.50")],
                                  "numero string, captured_at timestamp, body_text string")
    outcomes = spark.createDataFrame([("0000000123", "4.00", early, None), ("77", "1.50", late, None), ("8", None, late, "x")],
                                     "panapass string, saldo string, captured_at timestamp, error string")
    captures = tags.balance_captures(pages, outcomes)
    rows = {r["numero"]: r for r in tags.latest_balances(captures.filter("motivo is null")).collect()}
    assert {k: (float(r["saldo"]), r["fuente"], r["lecturas"]) for k, r in rows.items()} == {
        "0000000123": (5.0, "pagina", 2), "0000000077": (1.5, "respuesta", 2)}
    assert {r["motivo"] for r in captures.filter("motivo is not null").collect()} == {"Error", "Sin número", "x"}


@pytest.mark.parametrize("folder", FOLDERS)
def test_every_capture_is_a_reading_or_set_aside(spark, data_root, scratch, folder):
    latest = sessions.tag_latest_balances(spark, f"{data_root}/{folder}", scratch)
    readings = spark.read.parquet(f"{scratch}/readings")
    assert latest.count() == readings.select("numero").distinct().count() > 0
    assert latest.agg(F.sum("lecturas")).first()[0] == readings.distinct().count()
