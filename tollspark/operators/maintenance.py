"""Schema and row maintenance of the stored tables.

Plain Parquet has no UPDATE, DELETE or ALTER, so each operation here is a
projection that the caller writes as a new table version
(:class:`tollspark.sources.store.VersionedTable`). Every one is a narrow,
single-pass plan except the checks that need a join or a key count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tollspark.functions.clock import hhmm_label
from tollspark.operators.common import dimension_join, id_bitmaps

LABEL = "hora_ejecucion"


class ValueTooLong(ValueError):
    """A value does not fit the column's declared length."""


def add_column(df: DataFrame, name: str = LABEL, type_: str = "string") -> DataFrame:
    """Add ``name`` as a NULL column, last, unless it is already there (in any
    case, as Spark finds columns)."""
    if name.lower() in (c.lower() for c in df.columns):
        return df
    return df.withColumn(name, F.lit(None).cast(type_))


def reset_column(df: DataFrame, name: str = LABEL, type_: str = "string") -> DataFrame:
    """Drop ``name`` if present and add it again, last, NULL, with ``type_``."""
    return df.drop(name).withColumn(name, F.lit(None).cast(type_))


def longest_value(df: DataFrame, name: str = LABEL) -> int:
    """Character length of the longest non-NULL value (one value to the Spark driver)."""
    value = df.agg(F.max(F.length(F.col(name).cast("string")))).first()[0]
    return int(value or 0)


def retype_column(df: DataFrame, name: str = LABEL, max_len: int = 5) -> DataFrame:
    """The column as text of at most ``max_len`` characters; raises if longer.

    The check runs before anything is written, over the one column only.
    """
    longest = longest_value(df, name)
    if longest > max_len:
        raise ValueTooLong(f"{name} holds a value of {longest} characters, more than {max_len}")
    return df.withColumn(name, F.col(name).cast("string"))


def update_rows(df: DataFrame, where: Column, values: dict[str, Column], now: Column,
                stamp: str = "actualizado_en") -> DataFrame:
    """Matched rows take ``values`` and a fresh ``stamp``; a NULL match is no match."""
    matched = F.coalesce(where, F.lit(False))
    changes = {name: F.when(matched, value.cast(df.schema[name].dataType)).otherwise(F.col(name))
               for name, value in values.items()}
    changes[stamp] = F.when(matched, now.cast("timestamp_ntz")).otherwise(F.col(stamp))
    return df.withColumns(changes)


def migrate_batch_label(df: DataFrame, now: Column, name: str = LABEL) -> DataFrame:
    """Label column present (added if absent), emptied in every row, stamped."""
    with_label = add_column(df, name, "string")
    return update_rows(with_label, F.lit(True), {name: F.lit(None).cast("string")}, now)


def detach_deleted_vehicles(log: DataFrame, vehicles: DataFrame, now: Column) -> DataFrame:
    """NULL the vehicle of history rows whose vehicle no longer exists.

    Marks them ``desvinculada`` and refreshes their update stamp; the
    history itself is kept.
    """
    ids = vehicles.select(F.col("id").alias("_vid")).distinct().withColumn("_alive", F.lit(True))
    joined = dimension_join(log, ids, F.col("vehiculo_id") == F.col("_vid"), "left")
    orphan = F.col("vehiculo_id").isNotNull() & F.col("_alive").isNull()
    return joined.withColumns({
        "vehiculo_id": F.when(orphan, F.lit(None).cast("bigint")).otherwise(F.col("vehiculo_id")),
        "actualizado_en": F.when(orphan, now.cast("timestamp_ntz")).otherwise(F.col("actualizado_en")),
        "desvinculada": orphan,
    }).drop("_vid", "_alive")


def repair_lookups(log: DataFrame, vehicles: DataFrame, now: Column) -> DataFrame:
    """Fill lost plates, vehicle links and batch labels from what the row had.

    A link to a vehicle that does not exist counts as lost. Rows that change
    are marked ``reparada`` and get the update stamp ``now``.
    """
    by_id = vehicles.select(F.col("id").alias("_vid"), F.col("plate").alias("_plate"))
    by_plate = vehicles.filter(F.col("plate").isNotNull()).groupBy(F.col("plate").alias("_own")).agg(
        F.min("id").alias("_found"))
    rows = dimension_join(log, by_id, F.col("vehiculo_id") == F.col("_vid"), "left")
    rows = dimension_join(rows, by_plate, F.col("placa") == F.col("_own"), "left")
    values = {"placa": F.coalesce("placa", "_plate"), "vehiculo_id": F.coalesce("_vid", "_found"),
              LABEL: F.coalesce(F.col(LABEL), hhmm_label(F.col("fecha_consulta")))}
    changed = F.lit(False)
    for name, value in values.items():
        changed = changed | ~value.eqNullSafe(F.col(name))
    stamp = F.when(changed, now.cast("timestamp_ntz")).otherwise(F.col("actualizado_en"))
    return rows.withColumns({**values, "actualizado_en": stamp, "reparada": changed}).select(*log.columns, "reparada")


def first_of_repeats(log: DataFrame) -> DataFrame:
    """Rows equal in all but id, update stamp and ``reparada`` are one lookup
    stored twice; the lowest id stays."""
    own = ["id", "actualizado_en", "reparada"]
    same = [c for c in log.columns if c not in own]
    kept = log.groupBy(*same).agg(F.min_by(F.struct(*own), "id").alias("_own"))
    return kept.select(*same, "_own.*").select(*log.columns)


def _violation(tabla: str, regla: str, columna: str) -> Column:
    return F.struct(F.lit(tabla).alias("tabla"), F.lit(regla).alias("regla"),
                    F.lit(columna).alias("columna"))


def _row_rules(df: DataFrame, tabla: str, rules: list[tuple[str, str, Column]]) -> DataFrame:
    """Rules decided by one row alone: one narrow pass, exploded per broken rule."""
    found = F.array_compact(F.array(*[F.when(test, _violation(tabla, regla, col))
                                      for regla, col, test in rules]))
    return (df.select(F.col("id").cast("string").alias("fila"), found.alias("_v"))
            .filter(F.size("_v") > 0)
            .select(F.explode("_v").alias("_v"), "fila")
            .select("_v.tabla", "_v.regla", "_v.columna", "fila"))


def _shared(df: DataFrame, tabla: str, regla: str, column: str) -> DataFrame:
    """Rows whose non-NULL ``column`` value occurs more than once (each listed)."""
    dup = (df.filter(F.col(column).isNotNull()).groupBy(column).count()
           .filter(F.col("count") > 1).select(column))
    return (df.join(dup, column, "left_semi")
            .select(F.lit(tabla).alias("tabla"), F.lit(regla).alias("regla"),
                    F.lit(column).alias("columna"), F.col("id").cast("string").alias("fila")))


def _shared_ids(df: DataFrame, tabla: str) -> DataFrame:
    """:func:`_shared` for ids. Only buckets with more rows than different ids hold
    repeats, so only their rows are grouped by id."""
    repeated = id_bitmaps(df.filter(F.col("id").isNotNull()), "id", F.count("*").alias("n")).filter("n > ids")
    rows = df.select("id", F.bitmap_bucket_number("id").alias("bucket"))
    return _shared(dimension_join(rows, repeated.select("bucket"), "bucket", "left_semi"), tabla, "primary_key", "id")


def constraint_violations(log: DataFrame, vehicles: DataFrame,
                          log_name: str = "lookup_log", vehicles_name: str = "vehicles") -> DataFrame:
    """One row per (table, rule, row) broken.

    Rules: primary key (NULL or shared id), unique plate, not-null plate,
    foreign key to a vehicle, declared text lengths and NUMERIC(10,2) range.
    """
    def too_long(col: str, n: int) -> Column:
        return F.coalesce(F.length(col) > n, F.lit(False))

    def too_big(col: str) -> Column:
        return F.coalesce(F.abs(F.col(col)) >= F.lit(100_000_000), F.lit(False))

    v_rows = _row_rules(vehicles, vehicles_name, [
        ("primary_key", "id", F.col("id").isNull()),
        ("not_null", "plate", F.col("plate").isNull()),
        ("length", "auto_nombre", too_long("auto_nombre", 100)),
        ("length", "plate", too_long("plate", 20)),
    ])
    l_rows = _row_rules(log, log_name, [
        ("primary_key", "id", F.col("id").isNull()),
        ("not_null", "placa", F.col("placa").isNull()),
        ("length", "placa", too_long("placa", 20)),
        ("length", "chk_defaulter", too_long("chk_defaulter", 10)),
        ("length", "type_account", too_long("type_account", 10)),
        ("length", "hora_ejecucion", too_long("hora_ejecucion", 5)),
        ("numeric", "saldo", too_big("saldo")),
        ("numeric", "adeudado", too_big("adeudado")),
    ])
    ids = vehicles.select(F.col("id").alias("vehiculo_id")).filter(F.col("vehiculo_id").isNotNull()).distinct()
    orphans = dimension_join(log.filter(F.col("vehiculo_id").isNotNull()), ids, "vehiculo_id", "left_anti")
    fk = orphans.select(F.lit(log_name).alias("tabla"), F.lit("foreign_key").alias("regla"),
                        F.lit("vehiculo_id").alias("columna"), F.col("id").cast("string").alias("fila"))
    return (v_rows.unionByName(l_rows)
            .unionByName(_shared_ids(vehicles, vehicles_name))
            .unionByName(_shared_ids(log, log_name))
            .unionByName(_shared(vehicles, vehicles_name, "unique_plate", "plate"))
            .unionByName(fk))
