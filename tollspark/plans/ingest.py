"""Storage jobs: ingest answers into the history, append rows, load vehicles.

The input tables are never changed. Each job writes under a folder of the
shared checkpoint root (or ``out_dir``): appended history parts, a new
vehicle table version, and the side outputs (rejected requests, response
rows that match no accepted key).
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollspark.functions.clock import panama_now
from tollspark.operators import requests as rq
from tollspark.operators.ingest import (
    LookupHistory, append_lookups, final_plate_answers, ingest_lookups, load_vehicles, match_to_requests,
)
from tollspark.plans.inputs import Tables
from tollspark.schemas import VEHICLES
from tollspark.session import work_dir
from tollspark.sources.store import VersionedTable

INGEST_COLUMNS = ["request_id", "pos", "id", "vehiculo_id", "placa", "chk_defaulter", "type_account",
                  "saldo", "adeudado", "fecha_consulta", "exitosa", "mensaje_error", "hora_ejecucion"]


def _run_ingest(spark: SparkSession, tables_dir: str, out_dir: str, run_name: str | None = None):
    """Ingest bulk and sync answers into the history kept under ``out_dir``.

    Writes the rejected requests and the unmatched response rows beside the
    history, then appends the new rows. Returns (stored rows, receipts).
    Running it again with the same ``out_dir`` stores only lookups that are
    new since; each run appends under a name of its own unless one is given.
    """
    t = Tables(spark, tables_dir)
    rejected = rq.validate(t.requests).filter(~F.col("aceptada")).select(
        "request_id", "mode", "n_keys", "motivo")
    tag = uuid.uuid4().hex[:8]
    rejected.write.mode("errorifexists").parquet(f"{out_dir}/rejected_requests-{tag}")
    orphans = match_to_requests(t.requests, t.responses, ("bulk", "sync", "single", "tag"), how="left_anti")
    orphans.write.mode("errorifexists").parquet(f"{out_dir}/unmatched_responses-{tag}")
    finals = final_plate_answers(t.requests, t.responses, ("bulk", "sync"))
    history = LookupHistory(spark, t.lookup_log, f"{out_dir}/lookup_log")
    return ingest_lookups(finals, t.vehicles, history, panama_now(), run_name or f"bulk-{tag}")


def bulk_lookup_ingest(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                       run_name: str | None = None) -> DataFrame:
    """New history rows from bulk and sync requests, as appended."""
    base = out_dir or work_dir(spark, "bulk_ingest")
    stored, _ = _run_ingest(spark, tables_dir, base, run_name)
    return stored.select(*INGEST_COLUMNS)


def lookup_ingest_receipts(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """One storage receipt per successful bulk or sync lookup."""
    _, receipts = _run_ingest(spark, tables_dir, out_dir or work_dir(spark, "ingest_receipts"))
    return receipts


def lookup_append(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Append the history's successful rows again as new, cleaned rows.

    New rows are the successful history rows with ids and audit stamps
    dropped and zero balances given as missing; the append fills defaults
    and assigns ids above the existing ones. Returns the table after it.
    """
    log = Tables(spark, tables_dir).lookup_log
    new = (log.filter(F.col("exitosa"))
           .withColumn("saldo", F.when(F.col("saldo") != 0, F.col("saldo")))
           .drop("id", "creado_en", "actualizado_en"))
    history = LookupHistory(spark, log, f"{out_dir or work_dir(spark, 'lookup_append')}/lookup_log")
    table = append_lookups(new, history, panama_now(), f"append-{uuid.uuid4().hex[:8]}")
    return table.select("id", "vehiculo_id", "placa", "saldo", "adeudado", "fecha_consulta", "exitosa",
                        "hora_ejecucion")


def vehicle_seed_load(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The vehicle register after inserting unregistered candidate plates,
    written as a new table version."""
    t = Tables(spark, tables_dir)
    table = VersionedTable(spark, f"{out_dir or work_dir(spark, 'vehicle_load')}/vehicles", VEHICLES)
    current = table.read() if table.exists() else t.vehicles
    return table.write_version(load_vehicles(current, t.vehicle_candidates, panama_now()))
