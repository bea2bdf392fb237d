"""Report jobs over the stored history and the vehicle register."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollspark.operators import reports as rp
from tollspark.operators.requests import PLATE_MODES, bulk_requests, explode_keys
from tollspark.plans.inputs import Tables
from tollspark.session import work_dir


def table_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored history exactly as stored, after checking every file of both tables."""
    checked = Tables(spark, tables_dir, check=True)
    checked.vehicles
    return checked.lookup_log


def global_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rp.global_stats(Tables(spark, tables_dir).lookup_log)


def batch_stats(spark: SparkSession, tables_dir: str, limit: int | None = rp.DEFAULT_LIMIT) -> DataFrame:
    return rp.batch_stats(Tables(spark, tables_dir).lookup_log, limit)


def batch_stats_by_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rp.batch_stats_by_date(Tables(spark, tables_dir).lookup_log)


def batch_plates(spark: SparkSession, tables_dir: str, limit: int | None = rp.DEFAULT_LIMIT) -> DataFrame:
    t = Tables(spark, tables_dir)
    return rp.batch_plates(t.lookup_log, t.vehicles, limit)


def batch_plates_by_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return rp.batch_plates_by_date(t.lookup_log, t.vehicles)


def success_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rp.success_stats(Tables(spark, tables_dir).lookup_log)


def table_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return rp.table_counts(t.lookup_log, t.vehicles)


def plate_history(spark: SparkSession, tables_dir: str, limit: int | None = rp.DEFAULT_LIMIT,
                  plates: list[str] | None = None) -> DataFrame:
    """The newest lookups of every registered vehicle, or of those with one of ``plates``."""
    t = Tables(spark, tables_dir)
    if plates is None:
        return rp.plate_history(t.lookup_log, t.vehicles, limit)
    asked = t.vehicles.filter(F.col("plate").isin(plates))
    return rp.plate_history(rp.lookups_of_vehicles(t.lookup_log, asked), asked, limit)


def plate_history_replies(spark: SparkSession, tables_dir: str, plates: list[str] | None = None,
                          limit: int | None = rp.DEFAULT_LIMIT) -> DataFrame:
    """The answer to a history request for each of ``plates``, by default every
    plate that an accepted request asked for."""
    t = Tables(spark, tables_dir)
    if plates is None:
        asked = explode_keys(t.requests).filter(F.col("mode").isin(*PLATE_MODES)).select(F.col("lookup_key").alias("consulta"))
    else:
        asked = spark.createDataFrame([(plate,) for plate in plates], "consulta string")
    return rp.history_replies(t.lookup_log, t.vehicles, asked, limit)


def vehicle_month_statement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each registered vehicle topped up and spent in every month."""
    t = Tables(spark, tables_dir)
    return rp.month_statements(t.lookup_log, t.vehicles)


def fleet_refresh_plan(spark: SparkSession, tables_dir: str, now: dt.datetime | None = None, max_hours: int = 24,
                       out_dir: str | None = None) -> DataFrame:
    """Vehicles whose balance is unknown or out of date at the Panama time ``now`` (by
    default that of the latest lookup). New bulk requests for them are written in
    the form of lookup_requests."""
    t = Tables(spark, tables_dir)
    # One value to the Spark driver.
    at = now or t.lookup_log.agg(F.max("fecha_consulta")).first()[0]
    due = rp.refresh_plan(t.lookup_log, t.vehicles, F.lit(at).cast("timestamp_ntz"), max_hours).checkpoint()
    bulk_requests(due, "plate", "orden", f"actualizacion-{uuid.uuid4().hex[:8]}").write.mode("errorifexists").parquet(
        out_dir or work_dir(spark, "refresh_requests"))
    return due


def history_by_vehicle(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The history written in the layout that lookups of a few plates read fastest."""
    return rp.write_by_vehicle(Tables(spark, tables_dir).lookup_log, out_dir or work_dir(spark, "history_by_vehicle"))


def batch_detail(spark: SparkSession, tables_dir: str, label: str | None = None,
                 date: str | None = None) -> DataFrame:
    t = Tables(spark, tables_dir)
    return rp.batch_detail(t.lookup_log, t.vehicles, label, date)


def lookups_enriched(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return rp.lookups_enriched(t.lookup_log, t.vehicles)


def lookups_newest_first(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rp.lookups_newest_first(Tables(spark, tables_dir).lookup_log)


def latest_lookups(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    t = Tables(spark, tables_dir)
    return rp.latest_lookups(t.lookup_log, t.vehicles, n)


def latest_batched_lookups(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    t = Tables(spark, tables_dir)
    return rp.latest_batched_lookups(t.lookup_log, t.vehicles, n)


def vehicle_sample(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    return rp.vehicle_sample(Tables(spark, tables_dir).vehicles, n)


def _plates(spark: SparkSession, t: Tables, plates: list[str] | None) -> DataFrame:
    """The caller's plate list, or by default every plate key requested."""
    if plates is not None:
        return spark.createDataFrame([(p,) for p in plates], "consulta string")
    keys = explode_keys(t.requests).filter(F.col("mode") != "tag")
    return keys.select(F.col("lookup_key").alias("consulta"))


def vehicle_by_plate(spark: SparkSession, tables_dir: str, plates: list[str] | None = None) -> DataFrame:
    """Registered vehicle of each plate of a list (default: all requested plates)."""
    t = Tables(spark, tables_dir)
    return rp.vehicles_by_plate(t.vehicles, _plates(spark, t, plates))


def lookups_by_plate(spark: SparkSession, tables_dir: str, plates: list[str] | None = None) -> DataFrame:
    """Stored lookups of the plates of a list (default: all requested plates)."""
    t = Tables(spark, tables_dir)
    return rp.lookups_by_plate(t.lookup_log, _plates(spark, t, plates))


def vehicle_latest_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return rp.vehicle_latest_balance(t.lookup_log, t.vehicles)


def vehicle_defaulter_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Changes of defaulter flag or account type between consecutive lookups."""
    t = Tables(spark, tables_dir)
    return rp.vehicle_status_changes(t.lookup_log, t.vehicles)


def vehicle_balance_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Balance changes between consecutive stored lookups of each vehicle."""
    t = Tables(spark, tables_dir)
    return rp.vehicle_balance_changes(t.lookup_log, t.vehicles)


def fleet_balance_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the registered fleet held and owed on every day of the history."""
    t = Tables(spark, tables_dir)
    return rp.fleet_balance_by_day(t.lookup_log, t.vehicles)


# Reference SQL (DuckDB, tables registered as views under their names) for
# the reports above; tests compare the jobs with these. Means are rounded
# half away from zero on whole cents, as the jobs do.

TABLE_SCAN_SQL = "SELECT * FROM lookup_log"

GLOBAL_STATS_SQL = """
SELECT total_consultas, consultas_con_saldo, consultas_sin_saldo, vehiculos_consultados,
       con_vehiculo_asociado, ultima_consulta,
       CAST(CASE WHEN n > 0 THEN CAST(sign(c) * ((2 * abs(c) + n) // (2 * n)) AS DECIMAL(18,0)) * 0.01 END
            AS DECIMAL(12,2)) AS saldo_promedio
FROM (SELECT count(*) AS total_consultas,
             count(*) FILTER (WHERE saldo > 0) AS consultas_con_saldo,
             count(*) FILTER (WHERE saldo = 0) AS consultas_sin_saldo,
             count(DISTINCT vehiculo_id) AS vehiculos_consultados,
             count(vehiculo_id) AS con_vehiculo_asociado,
             max(fecha_consulta) AS ultima_consulta,
             CAST(coalesce(sum(saldo), 0) * 100 AS BIGINT) AS c, count(saldo) AS n
      FROM lookup_log)
"""

_BATCH_GROUP_SQL = """
SELECT {keys}, count(*) AS total_consultas,
       count(*) FILTER (WHERE saldo > 0) AS consultas_con_saldo,
       CAST(coalesce(sum(saldo), 0) * 100 AS BIGINT) AS c, count(saldo) AS n,
       min(fecha_consulta) AS primera_consulta, max(fecha_consulta) AS ultima_consulta
FROM lookup_log WHERE hora_ejecucion IS NOT NULL GROUP BY ALL
"""

_BATCH_COLUMNS_SQL = """
       total_consultas, consultas_con_saldo,
       CAST(CASE WHEN n > 0 THEN CAST(CAST(sign(c) * ((2 * abs(c) + n) // (2 * n)) AS DECIMAL(18,0)) * 0.01
                                     AS DECIMAL(18,2)) ELSE 0 END AS VARCHAR) AS saldo_promedio,
       CAST(CAST(CAST(c AS DECIMAL(18,0)) * 0.01 AS DECIMAL(18,2)) AS VARCHAR) AS saldo_total,
       primera_consulta, ultima_consulta,
       date_diff('millisecond', primera_consulta, ultima_consulta) AS duracion_lote
"""

BATCH_STATS_SQL = f"""
SELECT hora_ejecucion AS lote_hora_ejecucion, {_BATCH_COLUMNS_SQL}
FROM ({_BATCH_GROUP_SQL.format(keys="hora_ejecucion")})
ORDER BY lote_hora_ejecucion DESC LIMIT 10
"""

BATCH_STATS_BY_DATE_SQL = f"""
SELECT fecha, hora_ejecucion AS lote_hora_ejecucion, {_BATCH_COLUMNS_SQL}
FROM ({_BATCH_GROUP_SQL.format(keys="CAST(fecha_consulta AS DATE) AS fecha, hora_ejecucion")})
"""

BATCH_PLATES_SQL = """
WITH top AS (SELECT DISTINCT hora_ejecucion FROM lookup_log WHERE hora_ejecucion IS NOT NULL
             ORDER BY hora_ejecucion DESC LIMIT 10)
SELECT l.hora_ejecucion, count(*) AS total_consultas,
       CAST(to_json(list(v.plate ORDER BY l.id)) AS VARCHAR) AS placas,
       min(l.fecha_consulta) AS primera_consulta, max(l.fecha_consulta) AS ultima_consulta
FROM lookup_log l JOIN top USING (hora_ejecucion) LEFT JOIN vehicles v ON v.id = l.vehiculo_id
GROUP BY l.hora_ejecucion
"""

BATCH_PLATES_BY_DATE_SQL = """
SELECT CAST(l.fecha_consulta AS DATE) AS fecha, l.hora_ejecucion, count(*) AS total_consultas,
       CAST(to_json(list(v.plate ORDER BY l.id)) AS VARCHAR) AS placas,
       min(l.fecha_consulta) AS primera_consulta, max(l.fecha_consulta) AS ultima_consulta
FROM lookup_log l LEFT JOIN vehicles v ON v.id = l.vehiculo_id
WHERE l.hora_ejecucion IS NOT NULL
GROUP BY 1, 2
"""

SUCCESS_STATS_SQL = """
SELECT count(*) AS total_consultas, count(*) FILTER (WHERE exitosa) AS exitosas,
       count(*) FILTER (WHERE NOT exitosa) AS fallidas, count(DISTINCT placa) AS placas_unicas
FROM lookup_log
"""

TABLE_COUNTS_SQL = """
SELECT (SELECT count(*) FROM vehicles) AS vehiculos,
       (SELECT count(hora_ejecucion) FROM lookup_log) AS consultas_con_hora
"""

PLATE_HISTORY_SQL = """
SELECT id, vehiculo_id, chk_defaulter, type_account, saldo, adeudado, fecha_consulta, exitosa,
       mensaje_error, creado_en, actualizado_en, hora_ejecucion, placa, auto_nombre, vehiculo_creado,
       CAST(rango AS INTEGER) AS rango,
       CAST(count(*) OVER (PARTITION BY vehiculo_id) AS INTEGER) AS total_registros
FROM (SELECT l.* EXCLUDE (placa), v.plate AS placa, v.auto_nombre, v.creado_en AS vehiculo_creado,
             row_number() OVER (PARTITION BY l.vehiculo_id
                                ORDER BY l.fecha_consulta DESC NULLS FIRST, l.id DESC) AS rango
      FROM lookup_log l JOIN vehicles v ON v.id = l.vehiculo_id)
WHERE rango <= 10
"""

BATCH_DETAIL_SQL = """
WITH label AS (SELECT arg_max(hora_ejecucion, id) AS h FROM lookup_log)
SELECT l.id, l.vehiculo_id, l.placa, l.saldo, l.adeudado, l.fecha_consulta, l.exitosa, l.hora_ejecucion,
       v.plate, v.auto_nombre, CAST(row_number() OVER (ORDER BY l.id) AS INTEGER) AS orden
FROM lookup_log l JOIN label ON l.hora_ejecucion = label.h LEFT JOIN vehicles v ON v.id = l.vehiculo_id
"""

LOOKUPS_ENRICHED_SQL = """
SELECT l.id, l.vehiculo_id, l.placa, l.saldo, l.adeudado, l.fecha_consulta, l.exitosa, l.hora_ejecucion,
       v.auto_nombre,
       row_number() OVER (ORDER BY l.fecha_consulta DESC NULLS FIRST, l.id DESC) AS orden
FROM lookup_log l LEFT JOIN vehicles v ON v.id = l.vehiculo_id
"""

LOOKUPS_NEWEST_FIRST_SQL = """
SELECT id, placa, saldo, fecha_consulta, hora_ejecucion,
       row_number() OVER (ORDER BY fecha_consulta DESC NULLS FIRST, id DESC) AS orden
FROM lookup_log ORDER BY orden
"""

LATEST_LOOKUPS_SQL = """
SELECT l.id, l.vehiculo_id, l.placa, l.saldo, l.adeudado, l.fecha_consulta, l.exitosa, l.hora_ejecucion, v.plate
FROM (SELECT * FROM lookup_log ORDER BY id DESC LIMIT 10) l LEFT JOIN vehicles v ON v.id = l.vehiculo_id
"""

LATEST_BATCHED_LOOKUPS_SQL = """
SELECT l.id, v.plate, l.saldo, l.fecha_consulta, l.hora_ejecucion
FROM (SELECT * FROM lookup_log WHERE hora_ejecucion IS NOT NULL
      ORDER BY hora_ejecucion DESC, id DESC LIMIT 20) l
LEFT JOIN vehicles v ON v.id = l.vehiculo_id
"""

VEHICLE_SAMPLE_SQL = "SELECT id, auto_nombre, plate, creado_en FROM vehicles ORDER BY id LIMIT 5"

VEHICLE_BALANCE_CHANGES_SQL = """
SELECT vehiculo_id, plate, consulta_id, consulta_anterior_id, saldo_anterior, saldo,
       saldo - saldo_anterior AS cambio, fecha_anterior, fecha_consulta,
       epoch_ms(fecha_consulta) - epoch_ms(fecha_anterior) AS intervalo_ms
FROM (SELECT l.vehiculo_id, v.plate, l.id AS consulta_id, l.saldo, l.fecha_consulta,
             lag(l.id) OVER w AS consulta_anterior_id, lag(l.saldo) OVER w AS saldo_anterior,
             lag(l.fecha_consulta) OVER w AS fecha_anterior
      FROM lookup_log l JOIN vehicles v ON v.id = l.vehiculo_id
      WHERE l.exitosa
      WINDOW w AS (PARTITION BY l.vehiculo_id ORDER BY l.fecha_consulta ASC NULLS FIRST, l.id))
WHERE consulta_anterior_id IS NOT NULL AND saldo IS DISTINCT FROM saldo_anterior
"""

VEHICLE_DEFAULTER_CHANGES_SQL = """
SELECT vehiculo_id, plate, consulta_id, consulta_anterior_id, chk_defaulter_anterior, chk_defaulter,
       type_account_anterior, type_account, fecha_anterior, fecha_consulta
FROM (SELECT l.vehiculo_id, v.plate, l.id AS consulta_id, l.chk_defaulter, l.type_account, l.fecha_consulta,
             lag(l.id) OVER w AS consulta_anterior_id, lag(l.chk_defaulter) OVER w AS chk_defaulter_anterior,
             lag(l.type_account) OVER w AS type_account_anterior, lag(l.fecha_consulta) OVER w AS fecha_anterior
      FROM lookup_log l JOIN vehicles v ON v.id = l.vehiculo_id
      WHERE l.exitosa
      WINDOW w AS (PARTITION BY l.vehiculo_id ORDER BY l.fecha_consulta ASC NULLS FIRST, l.id))
WHERE consulta_anterior_id IS NOT NULL
  AND (chk_defaulter IS DISTINCT FROM chk_defaulter_anterior OR type_account IS DISTINCT FROM type_account_anterior)
"""

VEHICLE_LATEST_BALANCE_SQL = """
SELECT v.id AS vehiculo_id, v.plate, v.auto_nombre, r.id AS consulta_id, r.saldo, r.adeudado,
       r.chk_defaulter, r.fecha_consulta, r.consultas
FROM (SELECT *, row_number() OVER (PARTITION BY vehiculo_id
                                   ORDER BY fecha_consulta DESC NULLS LAST, id DESC) AS k,
             count(*) OVER (PARTITION BY vehiculo_id) AS consultas
      FROM lookup_log WHERE exitosa AND vehiculo_id IS NOT NULL) r
JOIN vehicles v ON v.id = r.vehiculo_id
WHERE r.k = 1
"""
