"""Jobs that write: ingest, appends, vehicle loads and maintenance versions."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from compare import spark_rows
from tollspark.functions.clock import panama_literal
from tollspark.operators import maintenance as mt
from tollspark.operators.requests import explode_keys
from tollspark.plans import ingest, maintenance, responses
from tollspark.plans.reports import table_scan
from tollspark.schemas import LOOKUP_LOG
from tollspark.sources.store import VersionedTable
from tollspark.sources.tables import SchemaMismatch, read_table


def test_bulk_ingest_rerun_appends_nothing(spark, data_root, scratch):
    tables = f"{data_root}/sf0.01"
    first = ingest.bulk_lookup_ingest(spark, tables, out_dir=scratch, run_name="one")
    rows = first.collect()
    log = read_table(spark, tables, "lookup_log")
    top = log.agg(F.max("id")).first()[0]
    ids = [r["id"] for r in rows]
    assert len(ids) == len(set(ids)) and min(ids) > top
    assert len({(r["request_id"], r["pos"]) for r in rows}) == len(rows)
    assert all(r["exitosa"] and r["mensaje_error"] is None for r in rows)
    again = ingest.bulk_lookup_ingest(spark, tables, out_dir=scratch, run_name="two")
    assert again.count() == 0


def test_second_ingest_stores_what_is_new(spark, data_root, scratch):
    """Half of the requests first, then all of them, into one folder."""
    tables, half = f"{data_root}/sf0.001", f"{scratch}/half"
    for name in ("vehicles", "lookup_responses", "lookup_log"):
        spark.read.parquet(f"{tables}/{name}.parquet").write.parquet(f"{half}/{name}.parquet")
    requests = spark.read.parquet(f"{tables}/lookup_requests.parquet")
    requests.filter(F.crc32(F.col("request_id").cast("binary")) % 2 == 0).write.parquet(f"{half}/lookup_requests.parquet")
    first = ingest.bulk_lookup_ingest(spark, half, out_dir=f"{scratch}/out").select("request_id", "pos").collect()
    receipts = ingest.lookup_ingest_receipts(spark, tables, out_dir=f"{scratch}/out").collect()
    whole = ingest.bulk_lookup_ingest(spark, tables, out_dir=f"{scratch}/whole").select("request_id", "pos").collect()
    second = [(r["request_id"], r["pos"]) for r in receipts]
    assert first and second and sorted([tuple(r) for r in first] + second) == sorted(tuple(r) for r in whole)
    stored = VersionedTable(spark, f"{scratch}/out/lookup_log").read()
    assert {r["registro_id"] for r in receipts} <= {r["id"] for r in stored.select("id").collect()}


def test_jobs_run_twice_into_one_folder(spark, data_root, scratch):
    tables = f"{data_root}/sf0.001"
    once = ingest.lookup_append(spark, tables, out_dir=f"{scratch}/a").count()
    log = read_table(spark, tables, "lookup_log")
    assert ingest.lookup_append(spark, tables, out_dir=f"{scratch}/a").count() == 2 * once - log.count()
    first = responses.sync_lookup_envelopes(spark, tables, out_dir=f"{scratch}/s")
    assert spark_rows(responses.sync_lookup_envelopes(spark, tables, out_dir=f"{scratch}/s")) == spark_rows(first)


def test_append_names_match_as_a_whole(spark, scratch):
    table = VersionedTable(spark, f"{scratch}/t")
    table.append(spark.range(1), "run-2")
    assert table.find_append("run") is None and table.find_append("run-2")


def test_drifted_second_file_fails_the_scan(spark, data_root, scratch):
    log = spark.read.parquet(f"{data_root}/sf0.001/vehicles.parquet").limit(5)
    log.write.parquet(f"{scratch}/vehicles.parquet")
    log.withColumn("id", F.col("id").cast("int")).write.mode("append").parquet(f"{scratch}/vehicles.parquet")
    with pytest.raises(Exception):
        read_table(spark, scratch, "vehicles")


@pytest.mark.parametrize("drift", [lambda log: log.withColumn("extra", F.lit(1)), lambda log: log.drop("mensaje_error")])
def test_scan_checks_the_columns_of_every_file(spark, data_root, scratch, drift):
    for name in ("vehicles", "lookup_log"):
        spark.read.parquet(f"{data_root}/sf0.001/{name}.parquet").write.parquet(f"{scratch}/a b/{name}.parquet")
    assert table_scan(spark, f"{scratch}/a b").count() == 900
    log = spark.read.parquet(f"{data_root}/sf0.001/lookup_log.parquet")
    drift(log.limit(5)).write.mode("append").parquet(f"{scratch}/a b/lookup_log.parquet")
    with pytest.raises(SchemaMismatch):
        table_scan(spark, f"{scratch}/a b")


def test_only_answers_of_no_request_are_set_aside(spark, data_root, scratch):
    tables = f"{data_root}/sf0.001"
    ingest.bulk_lookup_ingest(spark, tables, out_dir=scratch)
    aside = next(f for f in os.listdir(scratch) if f.startswith("unmatched"))
    keys = {(r["request_id"], r["pos"]) for r in explode_keys(read_table(spark, tables, "lookup_requests")).collect()}
    answers = [(r["request_id"], r["pos"]) for r in read_table(spark, tables, "lookup_responses").collect()]
    found = [(r["request_id"], r["pos"]) for r in spark.read.parquet(f"{scratch}/{aside}").collect()]
    assert sorted(found) == sorted(a for a in answers if a not in keys)


def test_column_in_another_case_is_kept(spark):
    df = spark.createDataFrame([(1, "07:06")], "id long, hora_ejecucion string")
    assert mt.add_column(df, "HORA_EJECUCION").first()["hora_ejecucion"] == "07:06"


def test_ingest_keeps_exactly_the_successes(spark, data_root, scratch):
    tables = f"{data_root}/odd"
    stored = {(r["request_id"], r["pos"]) for r in ingest.bulk_lookup_ingest(spark, tables, out_dir=scratch)
              .collect()}
    split = responses.plate_outcome_split(spark, tables).filter(F.col("resultado") == "consultado")
    keys = explode_keys(read_table(spark, tables, "lookup_requests")).filter(F.col("mode").isin("bulk", "sync"))
    expected = {(r["request_id"], r["pos"]) for r in split.join(keys, ["request_id", "pos"], "left_semi").collect()}
    assert stored == expected


def test_receipts_cover_every_stored_row(spark, data_root, scratch):
    receipts = ingest.lookup_ingest_receipts(spark, f"{data_root}/sf0.001", out_dir=scratch).collect()
    assert receipts and all(r["exito"] and r["registro_id"] is not None and r["error"] is None for r in receipts)
    assert all(r["mensaje"] == f"Consulta guardada exitosamente para placa {r['placa']}" for r in receipts)


def test_vehicle_load_is_idempotent(spark, data_root, scratch):
    tables = f"{data_root}/odd"
    vehicles = read_table(spark, tables, "vehicles")
    candidates = read_table(spark, tables, "vehicle_candidates")
    once = ingest.vehicle_seed_load(spark, tables, out_dir=scratch)
    new_plates = candidates.select("plate").distinct().join(vehicles.select("plate"), "plate", "left_anti")
    assert once.count() == vehicles.count() + new_plates.count()
    assert once.select("plate").distinct().count() == once.count()
    twice = ingest.vehicle_seed_load(spark, tables, out_dir=scratch)
    assert spark_rows(twice) == spark_rows(once)
    added = once.join(vehicles.select("id"), "id", "left_anti")
    assert added.agg(F.min("id")).first()[0] > vehicles.agg(F.max("id")).first()[0]


def test_lookup_append(spark, data_root, scratch):
    tables = f"{data_root}/sf0.001"
    log = read_table(spark, tables, "lookup_log")
    out = ingest.lookup_append(spark, tables, out_dir=scratch)
    new = log.filter("exitosa").count()
    assert out.count() == log.count() + new
    added = out.join(log.select("id"), "id", "left_anti")
    top = log.agg(F.max("id")).first()[0]
    assert added.count() == new and added.agg(F.min("id")).first()[0] == top + 1
    assert added.filter(F.col("saldo").isNull() | F.col("adeudado").isNull()).count() == 0
    assert added.select("id").distinct().count() == new


def test_add_and_reset_column(spark, data_root, scratch):
    tables = f"{data_root}/sf0.001"
    log = read_table(spark, tables, "lookup_log")
    same = maintenance.add_column(spark, tables, out_dir=f"{scratch}/a")
    assert spark_rows(same) == spark_rows(log.select("id", "hora_ejecucion"))
    without = log.drop("hora_ejecucion")
    added = mt.add_column(mt.add_column(without))
    assert added.columns[-1] == "hora_ejecucion" and added.filter(F.col("hora_ejecucion").isNotNull()).count() == 0
    reset = maintenance.reset_column(spark, tables, type_="timestamp", out_dir=f"{scratch}/b")
    assert reset.schema["hora_ejecucion"].dataType.simpleString() == "timestamp"


def test_retype_fails_without_writing(spark, scratch):
    # A made-up history row with a label one character too long.
    row = (1, None, "AB1234", "0", "1", Decimal("1.00"), Decimal("0.00"), dt.datetime(2025, 1, 1), True,
           None, None, None, "12:345")
    df = spark.createDataFrame([row], LOOKUP_LOG)
    table = VersionedTable(spark, f"{scratch}/log")
    with pytest.raises(mt.ValueTooLong):
        table.write_version(mt.retype_column(df))
    assert not table.exists()


def test_update_rows_and_migration(spark, data_root, scratch):
    tables = f"{data_root}/sf0.001"
    now = panama_literal("2030-01-01 00:00:00")
    log = read_table(spark, tables, "lookup_log")
    updated = maintenance.update_rows(spark, tables, now=now, out_dir=f"{scratch}/u")
    labelled = log.filter(F.col("hora_ejecucion").isNotNull()).count()
    assert updated.count() == log.count()
    assert updated.filter(F.col("actualizado_en") == dt.datetime(2030, 1, 1)).count() == labelled
    migrated = maintenance.batch_label_migration(spark, tables, now=now, out_dir=f"{scratch}/m")
    assert migrated.filter(F.col("hora_ejecucion").isNotNull()).count() == 0
    assert migrated.filter(F.col("actualizado_en") != dt.datetime(2030, 1, 1)).count() == 0


def test_detach_deleted_vehicles(spark, data_root, scratch):
    tables = f"{data_root}/odd"
    log = read_table(spark, tables, "lookup_log")
    vehicles = read_table(spark, tables, "vehicles")
    orphans = log.filter(F.col("vehiculo_id").isNotNull()).join(
        vehicles.select(F.col("id").alias("vehiculo_id")), "vehiculo_id", "left_anti").count()
    out = maintenance.detach_deleted_vehicles(spark, tables, out_dir=scratch)
    assert out.count() == log.count()
    assert out.filter("desvinculada").count() == orphans
    assert out.filter("desvinculada AND vehiculo_id IS NOT NULL").count() == 0
