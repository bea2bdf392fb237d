"""Reports over the stored lookup history and the vehicle register.

Every report starts from a pruned scan (only the columns it uses) and pushes
its filters into the Parquet reader. Grouped reports aggregate map-side
before their one shuffle; top-k reports use Spark's ordered take or a
window group limit, so the hot fleet vehicle never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tollspark.functions.amounts import amount_text, exact_mean
from tollspark.operators.common import dimension_join, id_bitmaps, positions_by_id, positions_by_sort, with_previous

DEFAULT_LIMIT = 10
# Up to so many vehicles, a report on some names their ids in the scan.
FEW_VEHICLES = 1_000


def check_limit(limit: int | None, default: int = DEFAULT_LIMIT) -> int:
    """A missing or zero limit means the default; a negative one is an error."""
    if limit is None or limit == 0:
        return default
    if limit < 0:
        raise ValueError(f"limit must not be negative: {limit}")
    return int(limit)


def newest_first() -> list[Column]:
    """Lookup time descending with NULLs first, ties by id descending."""
    return [F.col("fecha_consulta").desc_nulls_first(), F.col("id").desc()]


def global_stats(log: DataFrame) -> DataFrame:
    """One summary row: counts by balance sign, vehicles, latest lookup, mean.

    The rows are summed up per range of vehicle ids first, which counts the
    different vehicles on the way.
    """
    ranges = id_bitmaps(
        log, "vehiculo_id",
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("saldo") > 0).alias("above"),
        F.count_if(F.col("saldo") == 0).alias("zero"), F.count("vehiculo_id").alias("linked"),
        F.max("fecha_consulta").alias("latest"), F.sum("saldo").alias("total"), F.count("saldo").alias("balances"))

    def total(column: str) -> Column:
        return F.coalesce(F.sum(column), F.lit(0)).cast("long")

    return ranges.agg(
        total("n").alias("total_consultas"), total("above").alias("consultas_con_saldo"),
        total("zero").alias("consultas_sin_saldo"),
        F.coalesce(F.sum(F.when(F.col("bucket").isNotNull(), F.col("ids"))), F.lit(0)).cast("long").alias("vehiculos_consultados"),
        total("linked").alias("con_vehiculo_asociado"), F.max("latest").alias("ultima_consulta"),
        F.sum("total").alias("_total"), total("balances").alias("_n"),
    ).select(
        "total_consultas", "consultas_con_saldo", "consultas_sin_saldo",
        "vehiculos_consultados", "con_vehiculo_asociado", "ultima_consulta",
        exact_mean(F.col("_total"), F.col("_n"), "decimal(12,2)").alias("saldo_promedio"),
    )


def _batch_aggs() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("total_consultas"),
        F.count_if(F.col("saldo") > 0).alias("consultas_con_saldo"),
        F.sum("saldo").alias("_total"),
        F.count("saldo").alias("_n"),
        F.min("fecha_consulta").alias("primera_consulta"),
        F.max("fecha_consulta").alias("ultima_consulta"),
    ]


def _batch_columns() -> list[Column]:
    zero = F.lit("0.00")
    return [
        "total_consultas", "consultas_con_saldo",
        F.coalesce(amount_text(exact_mean(F.col("_total"), F.col("_n"))), zero).alias("saldo_promedio"),
        F.coalesce(amount_text(F.col("_total")), zero).alias("saldo_total"),
        "primera_consulta", "ultima_consulta",
        F.timestamp_diff("MILLISECOND", F.col("primera_consulta"), F.col("ultima_consulta"))
        .alias("duracion_lote"),
    ]


def batch_stats(log: DataFrame, limit: int | None = DEFAULT_LIMIT) -> DataFrame:
    """Per batch label (latest in the day first), counts, total, mean and span.

    Batches of different days with the same HH:MM share a label and merge.
    """
    labelled = log.filter(F.col("hora_ejecucion").isNotNull())
    grouped = labelled.groupBy(F.col("hora_ejecucion").alias("lote_hora_ejecucion")).agg(*_batch_aggs())
    top = grouped.orderBy(F.col("lote_hora_ejecucion").desc()).limit(check_limit(limit))
    return top.select("lote_hora_ejecucion", *_batch_columns())


def batch_totals(log: DataFrame) -> DataFrame:
    """What :func:`batch_stats` needs of ``log``, summed up per label and day. Totals of
    parts of a history stand for the whole of it."""
    labelled = log.filter(F.col("hora_ejecucion").isNotNull())
    return labelled.groupBy("hora_ejecucion", F.to_date("fecha_consulta").alias("fecha")).agg(*_batch_aggs())


def batch_stats_of_totals(totals: DataFrame, limit: int | None = DEFAULT_LIMIT) -> DataFrame:
    """:func:`batch_stats` of the lookups behind ``totals``."""
    whole = totals.groupBy(F.col("hora_ejecucion").alias("lote_hora_ejecucion")).agg(
        *[F.sum(c).alias(c) for c in ("total_consultas", "consultas_con_saldo", "_total", "_n")],
        F.min("primera_consulta").alias("primera_consulta"), F.max("ultima_consulta").alias("ultima_consulta"))
    top = whole.orderBy(F.col("lote_hora_ejecucion").desc()).limit(check_limit(limit))
    return top.select("lote_hora_ejecucion", *_batch_columns())


def batch_stats_by_date(log: DataFrame) -> DataFrame:
    """Batch statistics keyed by (date, label), so days never merge."""
    labelled = log.filter(F.col("hora_ejecucion").isNotNull())
    grouped = labelled.groupBy(
        F.to_date("fecha_consulta").alias("fecha"),
        F.col("hora_ejecucion").alias("lote_hora_ejecucion"),
    ).agg(*_batch_aggs())
    return grouped.select("fecha", "lote_hora_ejecucion", *_batch_columns())


def _plates_in_id_order(rows: DataFrame, vehicles: DataFrame, keys: list[Column | str]) -> DataFrame:
    """JSON array of each row's vehicle plate (NULL when none) in id order."""
    plates = dimension_join(rows, vehicles.select(F.col("id").alias("vehiculo_id"), "plate"),
                            "vehiculo_id", "left")
    # Collect (id, plate) structs: a bare collect_list would drop NULL plates.
    return plates.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("total_consultas"),
        F.to_json(F.transform(F.array_sort(F.collect_list(F.struct("id", "plate"))),
                              lambda s: s["plate"])).alias("placas"),
        F.min("fecha_consulta").alias("primera_consulta"),
        F.max("fecha_consulta").alias("ultima_consulta"),
    )


def batch_plates(log: DataFrame, vehicles: DataFrame, limit: int | None = DEFAULT_LIMIT) -> DataFrame:
    """Plates of the latest-in-the-day batch labels, in arrival order.

    The labels are chosen first (a tiny aggregate), and only their rows are
    gathered, so the plate arrays are built for ``limit`` labels only.
    """
    labelled = log.filter(F.col("hora_ejecucion").isNotNull()).select(
        "id", "vehiculo_id", "fecha_consulta", "hora_ejecucion")
    labels = (labelled.select("hora_ejecucion").distinct()
              .orderBy(F.col("hora_ejecucion").desc()).limit(check_limit(limit)))
    # At most ``limit`` labels: a proven bound, so they are broadcast.
    chosen = labelled.join(F.broadcast(labels), "hora_ejecucion", "left_semi")
    return _plates_in_id_order(chosen, vehicles, ["hora_ejecucion"]).select(
        "hora_ejecucion", "total_consultas", "placas", "primera_consulta", "ultima_consulta")


def batch_plates_by_date(log: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Plates of every batch keyed by (date, label), in arrival order."""
    labelled = log.filter(F.col("hora_ejecucion").isNotNull()).select(
        "id", "vehiculo_id", "fecha_consulta", "hora_ejecucion",
        F.to_date("fecha_consulta").alias("fecha"))
    return _plates_in_id_order(labelled, vehicles, ["fecha", "hora_ejecucion"]).select(
        "fecha", "hora_ejecucion", "total_consultas", "placas", "primera_consulta", "ultima_consulta")


def success_stats(log: DataFrame) -> DataFrame:
    return log.agg(
        F.count(F.lit(1)).alias("total_consultas"),
        F.count_if(F.col("exitosa")).alias("exitosas"),
        F.count_if(~F.col("exitosa")).alias("fallidas"),
        F.count_distinct("placa").alias("placas_unicas"),
    )


def table_counts(log: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Vehicles registered and lookups carrying a batch label.

    Both tables feed one aggregate through a union of two narrow
    projections, so the count is one job with no join.
    """
    v = vehicles.select(F.lit(1).alias("_v"), F.lit(0).alias("_c"))
    c = log.select(F.lit(0).alias("_v"), F.col("hora_ejecucion").isNotNull().cast("int").alias("_c"))
    return v.unionByName(c).agg(
        F.coalesce(F.sum("_v"), F.lit(0)).cast("bigint").alias("vehiculos"),
        F.coalesce(F.sum("_c"), F.lit(0)).cast("bigint").alias("consultas_con_hora"),
    )


def plate_history(log: DataFrame, vehicles: DataFrame, limit: int | None = DEFAULT_LIMIT) -> DataFrame:
    """Each registered vehicle's newest lookups, with vehicle details.

    The per-vehicle top-k runs before the join. Spark plans the
    ``row_number() <= k`` filter as a window group limit, which keeps only k
    rows per vehicle in every map task before the shuffle, so the fleet
    vehicle's many rows are cut down where they are read.
    """
    k = check_limit(limit)
    cols = ["id", "vehiculo_id", "chk_defaulter", "type_account", "saldo", "adeudado",
            "fecha_consulta", "exitosa", "mensaje_error", "creado_en", "actualizado_en",
            "hora_ejecucion"]
    per_vehicle = Window.partitionBy("vehiculo_id").orderBy(*newest_first())
    top = (log.filter(F.col("vehiculo_id").isNotNull()).select(*cols)
           .withColumn("rango", F.row_number().over(per_vehicle))
           .filter(F.col("rango") <= k))
    dims = vehicles.select(F.col("id").alias("vehiculo_id"), F.col("plate").alias("placa"),
                           "auto_nombre", F.col("creado_en").alias("vehiculo_creado"))
    joined = dimension_join(top, dims, "vehiculo_id", "inner")
    kept = F.count(F.lit(1)).over(Window.partitionBy("vehiculo_id"))
    return joined.select(*cols, "placa", "auto_nombre", "vehiculo_creado",
                         F.col("rango").cast("int"), kept.cast("int").alias("total_registros"))


def lookups_of_vehicles(log: DataFrame, vehicles: DataFrame) -> DataFrame:
    """The lookups of ``vehicles``. For a few of them their ids become a filter that the
    scan applies, so that row groups without them are not read."""
    ids = vehicles.select("id").limit(FEW_VEHICLES + 1).collect()
    if len(ids) <= FEW_VEHICLES:
        return log.filter(F.col("vehiculo_id").isin([row["id"] for row in ids]))
    return dimension_join(log, vehicles.select(F.col("id").alias("vehiculo_id")), "vehiculo_id", "left_semi")


def write_by_vehicle(log: DataFrame, path: str) -> DataFrame:
    """Write the history so that a vehicle's lookups lie together, and read it back.

    Rows are range-partitioned by vehicle and id, which splits the fleet vehicle's, and
    sorted within each file; Bloom filters tell which row groups hold a vehicle or a plate.
    """
    (log.repartitionByRange("vehiculo_id", "id").sortWithinPartitions("vehiculo_id", "id").write
     .option("parquet.bloom.filter.enabled#vehiculo_id", "true").option("parquet.bloom.filter.enabled#placa", "true")
     .mode("errorifexists").parquet(path))
    return log.sparkSession.read.schema(log.schema).parquet(path)


def history_replies(log: DataFrame, vehicles: DataFrame, plates: DataFrame,
                    limit: int | None = DEFAULT_LIMIT) -> DataFrame:
    """Per distinct text of ``plates`` (column ``consulta``), the vehicle with exactly
    that plate and its newest lookups as a JSON array.

    Unregistered plates get an empty array, and so do vehicles without lookups. Only
    ``limit`` lookups a vehicle are gathered.
    """
    asked = plates.filter(F.col("consulta").isNotNull()).distinct()
    register = vehicles.groupBy("plate").agg(F.min_by(F.struct("id", "auto_nombre", "creado_en"), "id").alias("v"))
    found = asked.join(register, F.col("consulta") == F.col("plate"), "left").select(
        "consulta", F.col("v.id").alias("vehiculo_id"), "v.auto_nombre", F.col("v.creado_en").alias("vehiculo_creado"))
    known = found.filter(F.col("vehiculo_id").isNotNull()).select(F.col("vehiculo_id").alias("id"))
    newest = (lookups_of_vehicles(log, known)
              .withColumn("rango", F.row_number().over(Window.partitionBy("vehiculo_id").orderBy(*newest_first())))
              .filter(F.col("rango") <= check_limit(limit)))
    entry = F.struct("id", "chk_defaulter", "type_account", "saldo", "adeudado",
                     F.date_format("fecha_consulta", "yyyy-MM-dd'T'HH:mm:ss.SSS").alias("fecha_consulta"),
                     "exitosa", "mensaje_error", "hora_ejecucion")
    lists = newest.groupBy("vehiculo_id").agg(F.array_sort(F.collect_list(F.struct("rango", entry.alias("e")))).alias("_h"))
    replies = lists.select("vehiculo_id", F.size("_h").alias("n"),
                           F.to_json(F.col("_h.e"), {"ignoreNullFields": "false"}).alias("historial"))
    return found.join(replies, "vehiculo_id", "left").select(
        "consulta", "vehiculo_id", "auto_nombre", "vehiculo_creado",
        F.coalesce("n", F.lit(0)).cast("int").alias("total_registros"), F.coalesce("historial", F.lit("[]")).alias("historial"))


def default_batch_label(log: DataFrame) -> str | None:
    """The label of the most recently stored lookup (one value to the Spark driver)."""
    return log.agg(F.max_by("hora_ejecucion", "id")).first()[0]


def batch_detail(log: DataFrame, vehicles: DataFrame, label: str | None = None,
                 date: str | None = None) -> DataFrame:
    """All lookups of one batch label, with plate and name, by id.

    The label alone merges the batches of that minute on every day; giving
    ``date`` (``yyyy-MM-dd`` of the lookup time) keeps only that day's batch.
    """
    if label is None:
        label = default_batch_label(log)
    matched = F.col("hora_ejecucion") == F.lit(label)
    if date is not None:
        matched = matched & (F.to_date("fecha_consulta") == F.to_date(F.lit(date)))
    rows = log.filter(matched).select(
        "id", "vehiculo_id", "placa", "saldo", "adeudado", "fecha_consulta", "exitosa", "hora_ejecucion")
    dims = vehicles.select(F.col("id").alias("vehiculo_id"), "plate", "auto_nombre")
    joined = dimension_join(rows, dims, "vehiculo_id", "left")
    return positions_by_id(joined, "id", "orden").select(
        "id", "vehiculo_id", "placa", "saldo", "adeudado", "fecha_consulta", "exitosa", "hora_ejecucion",
        "plate", "auto_nombre", F.col("orden").cast("int"))


def lookups_enriched(log: DataFrame, vehicles: DataFrame) -> DataFrame:
    """The whole history with each vehicle's name and its newest-first position."""
    rows = log.select("id", "vehiculo_id", "placa", "saldo", "adeudado", "fecha_consulta",
                      "exitosa", "hora_ejecucion")
    dims = vehicles.select(F.col("id").alias("vehiculo_id"), "auto_nombre")
    joined = dimension_join(rows, dims, "vehiculo_id", "left")
    return positions_by_sort(joined, newest_first(), "orden").select(
        "id", "vehiculo_id", "placa", "saldo", "adeudado", "fecha_consulta", "exitosa", "hora_ejecucion",
        "auto_nombre", "orden")


def lookups_newest_first(log: DataFrame) -> DataFrame:
    """The whole history sorted newest first; the output is in that order."""
    rows = log.select("id", "placa", "saldo", "fecha_consulta", "hora_ejecucion")
    return positions_by_sort(rows, newest_first(), "orden", keep_order=True)


def _with_plate(top: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Left-join a handful of rows to their vehicles' plates.

    The few vehicle ids are broadcast into a semi-join over the register, so
    the register is filtered where it is read instead of being shuffled.
    """
    ids = top.select(F.col("vehiculo_id").alias("id")).filter(F.col("id").isNotNull()).distinct()
    wanted = vehicles.select("id", "plate").join(F.broadcast(ids), "id", "left_semi")
    plates = wanted.select(F.col("id").alias("vehiculo_id"), "plate")
    return top.join(F.broadcast(plates), "vehiculo_id", "left")


def latest_lookups(log: DataFrame, vehicles: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most recently stored lookups with the vehicle's plate."""
    cols = ["id", "vehiculo_id", "placa", "saldo", "adeudado", "fecha_consulta", "exitosa",
            "hora_ejecucion"]
    top = log.select(*cols).orderBy(F.col("id").desc()).limit(check_limit(n))
    return _with_plate(top, vehicles).select(*cols, "plate")


def latest_batched_lookups(log: DataFrame, vehicles: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` labelled lookups latest by label (as text), then by id."""
    top = (log.filter(F.col("hora_ejecucion").isNotNull())
           .select("id", "vehiculo_id", "saldo", "fecha_consulta", "hora_ejecucion")
           .orderBy(F.col("hora_ejecucion").desc(), F.col("id").desc())
           .limit(check_limit(n, 20)))
    return _with_plate(top, vehicles).select("id", "plate", "saldo", "fecha_consulta", "hora_ejecucion")


def vehicle_sample(vehicles: DataFrame, n: int = 5) -> DataFrame:
    return vehicles.select("id", "auto_nombre", "plate", "creado_en").orderBy("id").limit(check_limit(n, 5))


def vehicles_by_plate(vehicles: DataFrame, plates: DataFrame) -> DataFrame:
    """Registered vehicle of each distinct requested plate (exact match).

    ``plates`` has one string column ``consulta``; unmatched plates give no
    row.
    """
    wanted = plates.select("consulta").filter(F.col("consulta").isNotNull()).distinct()
    return wanted.join(vehicles.select("id", "auto_nombre", "plate", "creado_en"),
                       F.col("consulta") == F.col("plate"), "inner").select(
        "consulta", "id", "auto_nombre", "plate", "creado_en")


def lookups_by_plate(log: DataFrame, plates: DataFrame) -> DataFrame:
    """Stored lookups whose own plate text equals a requested plate exactly."""
    wanted = plates.select(F.col("consulta").alias("placa")).filter(F.col("placa").isNotNull()).distinct()
    rows = log.select("id", "vehiculo_id", "placa", "saldo", "adeudado", "fecha_consulta",
                      "exitosa", "hora_ejecucion")
    return dimension_join(rows, wanted, "placa", "left_semi").select(*rows.columns)


def vehicle_latest_balance(log: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Each vehicle's newest successful lookup (NULL times last, then id).

    ``max_by`` over a (time present, time, id) key is an aggregate, so it
    combines map-side and the fleet vehicle's rows never gather in one task.
    """
    ok = log.filter(F.col("exitosa") & F.col("vehiculo_id").isNotNull())
    rank = F.struct(F.col("fecha_consulta").isNotNull(), F.col("fecha_consulta"), F.col("id"))
    latest = ok.groupBy("vehiculo_id").agg(
        F.max_by(F.struct("id", "saldo", "adeudado", "chk_defaulter", "fecha_consulta"), rank).alias("_r"),
        F.count(F.lit(1)).alias("consultas"),
    )
    dims = vehicles.select(F.col("id").alias("vehiculo_id"), "plate", "auto_nombre")
    return dimension_join(latest, dims, "vehiculo_id", "inner").select(
        "vehiculo_id", "plate", "auto_nombre", F.col("_r.id").alias("consulta_id"),
        "_r.saldo", "_r.adeudado", "_r.chk_defaulter", "_r.fecha_consulta", "consultas")


def vehicle_status_changes(log: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Consecutive successful lookups of a registered vehicle whose defaulter
    flag or account type differs (NULL counts as a value), oldest first.
    """
    ok = log.filter(F.col("exitosa") & F.col("vehiculo_id").isNotNull()).select(
        "id", "vehiculo_id", "chk_defaulter", "type_account", "fecha_consulta")
    order = [F.col("fecha_consulta").asc_nulls_first(), F.col("id").asc()]
    paired = with_previous(ok, "vehiculo_id", order, ["id", "chk_defaulter", "type_account", "fecha_consulta"])
    changed = paired.filter(
        F.col("prev_id").isNotNull()
        & ~(F.col("chk_defaulter").eqNullSafe(F.col("prev_chk_defaulter"))
            & F.col("type_account").eqNullSafe(F.col("prev_type_account"))))
    dims = vehicles.select(F.col("id").alias("vehiculo_id"), "plate")
    return dimension_join(changed, dims, "vehiculo_id", "inner").select(
        "vehiculo_id", "plate", F.col("id").alias("consulta_id"), F.col("prev_id").alias("consulta_anterior_id"),
        F.col("prev_chk_defaulter").alias("chk_defaulter_anterior"), "chk_defaulter",
        F.col("prev_type_account").alias("type_account_anterior"), "type_account",
        F.col("prev_fecha_consulta").alias("fecha_anterior"), "fecha_consulta",
    )


def vehicle_balance_changes(log: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Consecutive successful lookups of a registered vehicle whose balance
    differs, oldest first (lookup time with NULLs first, then id).

    The previous lookup comes from :func:`with_previous`, which stays spread
    over tasks even for the fleet vehicle.
    """
    ok = log.filter(F.col("exitosa") & F.col("vehiculo_id").isNotNull()).select(
        "id", "vehiculo_id", "saldo", "fecha_consulta")
    order = [F.col("fecha_consulta").asc_nulls_first(), F.col("id").asc()]
    paired = with_previous(ok, "vehiculo_id", order, ["id", "saldo", "fecha_consulta"])
    changed = paired.filter(F.col("prev_id").isNotNull() & ~F.col("saldo").eqNullSafe(F.col("prev_saldo")))
    dims = vehicles.select(F.col("id").alias("vehiculo_id"), "plate")
    return dimension_join(changed, dims, "vehiculo_id", "inner").select(
        "vehiculo_id", "plate", F.col("id").alias("consulta_id"), F.col("prev_id").alias("consulta_anterior_id"),
        F.col("prev_saldo").alias("saldo_anterior"), "saldo",
        (F.col("saldo") - F.col("prev_saldo")).alias("cambio"),
        F.col("prev_fecha_consulta").alias("fecha_anterior"), "fecha_consulta",
        F.timestamp_diff("MILLISECOND", F.col("prev_fecha_consulta"), F.col("fecha_consulta")).alias("intervalo_ms"),
    )


def month_statements(log: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Per registered vehicle and month with a lookup: opening balance, top-ups, spending
    and closing balance.

    A rise against the vehicle's previous lookup is a top-up, a fall is spending, both in the
    later lookup's month. The first month opens with the first balance seen.
    """
    seen = log.filter(F.col("exitosa") & F.col("saldo").isNotNull() & F.col("fecha_consulta").isNotNull())
    rows = dimension_join(seen.select("id", "vehiculo_id", "saldo", "fecha_consulta"),
                          vehicles.select(F.col("id").alias("vehiculo_id"), "plate"), "vehiculo_id", "inner")
    paired = with_previous(rows, "vehiculo_id", [F.col("fecha_consulta"), F.col("id")], ["saldo"])
    before = F.coalesce("prev_saldo", "saldo")
    change, when = F.col("saldo") - before, F.struct("fecha_consulta", "id")
    months = paired.groupBy("vehiculo_id", "plate", F.trunc("fecha_consulta", "month").alias("mes")).agg(
        F.min_by(before, when).alias("saldo_inicial"),
        F.sum(F.greatest(change, F.lit(0))).cast("decimal(20,2)").alias("recargas"),
        F.sum(F.greatest(-change, F.lit(0))).cast("decimal(20,2)").alias("consumo"),
        F.max_by("saldo", when).alias("saldo_final"))
    return months.select("vehiculo_id", "plate", "mes", "saldo_inicial", "recargas", "consumo", "saldo_final")


def refresh_plan(log: DataFrame, vehicles: DataFrame, now: Column, max_hours: int) -> DataFrame:
    """Vehicles without a successful lookup in the last ``max_hours`` before ``now``, in the
    order to look them up: never seen first, then the longest ago."""
    last = log.filter(F.col("exitosa")).groupBy(F.col("vehiculo_id").alias("_vid")).agg(
        F.max("fecha_consulta").alias("ultima_consulta"))
    due = F.col("ultima_consulta").isNull() | (F.col("ultima_consulta") + F.make_dt_interval(hours=F.lit(max_hours)) <= now)
    rows = vehicles.join(last, F.col("id") == F.col("_vid"), "left").filter(due).select(
        F.col("id").alias("vehiculo_id"), "plate", "ultima_consulta")
    return positions_by_sort(rows, [F.col("ultima_consulta").asc_nulls_first(), F.col("vehiculo_id")], "orden")


def fleet_balance_by_day(log: DataFrame, vehicles: DataFrame) -> DataFrame:
    """For every date of the history, the fleet's standing by each vehicle's
    last successful lookup up to that date.

    The history is first reduced to one row per vehicle and date, by an
    aggregate that combines map-side. Each such row changes the fleet's totals
    by its difference to the vehicle's row before it, so the totals of a date
    are a running sum over one small row per date.
    """
    zero = F.lit(0).cast("decimal(10,2)")
    rows = log.filter(F.col("exitosa") & F.col("fecha_consulta").isNotNull() & F.col("vehiculo_id").isNotNull())
    daily = rows.groupBy("vehiculo_id", F.to_date("fecha_consulta").alias("fecha")).agg(F.max_by(
        F.struct(F.coalesce(F.col("chk_defaulter") == "1", F.lit(False)).cast("int").alias("moroso"),
                 F.coalesce("saldo", zero).alias("saldo"), F.coalesce("adeudado", zero).alias("adeudado")),
        F.struct("fecha_consulta", "id")).alias("now"))
    known = dimension_join(daily, vehicles.select(F.col("id").alias("vehiculo_id")), "vehiculo_id", "left_semi")
    before = F.lag("now").over(Window.partitionBy("vehiculo_id").orderBy("fecha"))
    steps = known.withColumn("before", before).groupBy("fecha").agg(
        F.count_if(F.col("before").isNull()).alias("vehiculos"), F.count(F.lit(1)).alias("consultados"),
        *[F.sum(F.col(f"now.{c}") - F.coalesce(F.col(f"before.{c}"), F.lit(0))).alias(c)
          for c in ("moroso", "saldo", "adeudado")])
    dates = steps.agg(F.explode(F.sequence(F.min("fecha"), F.max("fecha"))).alias("fecha"))
    upto = Window.orderBy("fecha").rowsBetween(Window.unboundedPreceding, 0)
    return dates.join(steps, "fecha", "left").select(
        "fecha", F.sum("vehiculos").over(upto).alias("vehiculos"),
        F.coalesce("consultados", F.lit(0)).alias("consultados"), F.sum("moroso").over(upto).alias("morosos"),
        F.sum("saldo").over(upto).cast("decimal(20,2)").alias("saldo_total"),
        F.sum("adeudado").over(upto).cast("decimal(20,2)").alias("adeudado_total"))
