"""Maintenance jobs on the stored history: each writes a new table version.

The input history is read, changed by one projection, and written as a new
version of a history table under the shared checkpoint root (or
``out_dir``); the returned DataFrame is that version read back, narrowed to
the id and the columns the job changes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tollspark.functions.clock import panama_now
from tollspark.operators import maintenance as mt
from tollspark.plans.inputs import Tables
from tollspark.session import work_dir
from tollspark.sources.store import VersionedTable


def _write(spark: SparkSession, df: DataFrame, out_dir: str | None, name: str) -> DataFrame:
    table = VersionedTable(spark, f"{out_dir or work_dir(spark, name)}/lookup_log")
    return table.write_version(df)


def add_column(spark: SparkSession, tables_dir: str, name: str = mt.LABEL, type_: str = "string",
               out_dir: str | None = None) -> DataFrame:
    log = Tables(spark, tables_dir).lookup_log
    return _write(spark, mt.add_column(log, name, type_), out_dir, "add_column").select("id", name)


def reset_column(spark: SparkSession, tables_dir: str, name: str = mt.LABEL, type_: str = "string",
                 out_dir: str | None = None) -> DataFrame:
    log = Tables(spark, tables_dir).lookup_log
    return _write(spark, mt.reset_column(log, name, type_), out_dir, "reset_column").select("id", name)


def retype_column(spark: SparkSession, tables_dir: str, name: str = mt.LABEL, max_len: int = 5,
                  out_dir: str | None = None) -> DataFrame:
    log = Tables(spark, tables_dir).lookup_log
    return _write(spark, mt.retype_column(log, name, max_len), out_dir, "retype_column").select("id", name)


def update_rows(spark: SparkSession, tables_dir: str, where: Column | None = None,
                values: dict[str, Column] | None = None, now: Column | None = None,
                out_dir: str | None = None) -> DataFrame:
    """Default: empty every batch label that is set, stamping the rows."""
    log = Tables(spark, tables_dir).lookup_log
    where = where if where is not None else F.col(mt.LABEL).isNotNull()
    values = values if values is not None else {mt.LABEL: F.lit(None).cast("string")}
    changed = mt.update_rows(log, where, values, now if now is not None else panama_now())
    return _write(spark, changed, out_dir, "update_rows").select("id", *values, "actualizado_en")


def detach_deleted_vehicles(spark: SparkSession, tables_dir: str, now: Column | None = None,
                            out_dir: str | None = None) -> DataFrame:
    t = Tables(spark, tables_dir)
    changed = mt.detach_deleted_vehicles(t.lookup_log, t.vehicles, now if now is not None else panama_now())
    return _write(spark, changed, out_dir, "detach_vehicles").select(
        "id", "vehiculo_id", "actualizado_en", "desvinculada")


def batch_label_migration(spark: SparkSession, tables_dir: str, now: Column | None = None,
                          out_dir: str | None = None) -> DataFrame:
    """Label column present and empty in every row; its length is checked."""
    log = Tables(spark, tables_dir).lookup_log
    migrated = mt.retype_column(mt.migrate_batch_label(log, now if now is not None else panama_now()))
    written = _write(spark, migrated, out_dir, "label_migration")
    return written.select("id", "vehiculo_id", "placa", "saldo", "fecha_consulta", "actualizado_en", mt.LABEL)


def history_repair(spark: SparkSession, tables_dir: str, now: Column | None = None,
                   out_dir: str | None = None) -> DataFrame:
    """The history with lost values filled and each lookup stored once; the
    removed repeats are written to ``removed_repeats`` beside the new version."""
    t = Tables(spark, tables_dir)
    base = out_dir or work_dir(spark, "history_repair")
    repaired = mt.repair_lookups(t.lookup_log, t.vehicles, now if now is not None else panama_now())
    kept = _write(spark, mt.first_of_repeats(repaired), base, "history_repair")
    removed = repaired.join(kept.select("id"), "id", "left_anti")
    VersionedTable(spark, f"{base}/removed_repeats").write_version(removed)
    return kept


def constraint_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return mt.constraint_violations(t.lookup_log, t.vehicles)
