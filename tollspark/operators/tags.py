"""Toll-tag balance pages: reading the page text and totalling balances."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tollspark.functions.amounts import PAGE_AMOUNT, balboa_text, exact_mean

# Texts that mark an error page (case-sensitive).
ERROR_MARKS = ("no válido", "Error", "incorrecto")
TAG_NUMBER = r"(\d{10})"


def page_balances(pages: DataFrame) -> DataFrame:
    """One row per captured page (repeats kept): number, balance text, amount.

    A failed capture gives 'Error'; an error page 'Número inválido'; other
    pages the first ten-digit number (else the requested one) and the first
    ``B/.<digits>.<digits>`` amount, or 'No encontrado' and 0.
    """
    text = F.col("body_text")
    error_page = F.lit(False)
    for mark in ERROR_MARKS:
        error_page = error_page | text.contains(mark)
    has_amount = text.rlike(PAGE_AMOUNT)
    amount = F.regexp_extract(text, PAGE_AMOUNT, 1)
    has_number = text.rlike(TAG_NUMBER)
    zero = F.lit(0).cast("decimal(12,2)")
    return pages.select(
        F.col("numero").alias("numero_pedido"),
        "captured_at",
        F.when(text.isNull() | error_page, F.col("numero"))
        .when(has_number, F.regexp_extract(text, TAG_NUMBER, 1))
        .otherwise(F.col("numero")).alias("numero"),
        F.when(text.isNull(), F.lit("Error"))
        .when(error_page, F.lit("Número inválido"))
        .when(has_amount, F.concat(F.lit("B/."), amount))
        .otherwise(F.lit("No encontrado")).alias("saldo_completo"),
        F.when(text.isNull() | error_page | ~has_amount, zero)
        .otherwise(amount.try_cast("decimal(12,2)")).alias("cantidad"),
    )


def partial_totals(balances: DataFrame) -> DataFrame:
    """Sum, positive count and row count of page amounts (combinable)."""
    return balances.agg(
        F.coalesce(F.sum("cantidad"), F.lit(0)).cast("decimal(14,2)").alias("total_saldo"),
        F.count_if(F.col("cantidad") > 0).alias("con_saldo"),
        F.count(F.lit(1)).alias("consultas"),
    )


def summary_from_totals(totals: DataFrame) -> DataFrame:
    """Final summary from (possibly several) partial totals rows.

    The mean is per positive balance, not per lookup, and 0 without any.
    """
    t = totals.agg(
        F.coalesce(F.sum("total_saldo"), F.lit(0)).cast("decimal(14,2)").alias("total_saldo"),
        F.coalesce(F.sum("con_saldo"), F.lit(0)).cast("bigint").alias("con_saldo"),
        F.coalesce(F.sum("consultas"), F.lit(0)).cast("bigint").alias("consultas"),
    )
    mean = F.coalesce(exact_mean(F.col("total_saldo"), F.col("con_saldo"), "decimal(14,2)"),
                      F.lit(0).cast("decimal(14,2)"))
    return t.withColumn("promedio", mean).withColumns({
        "total_texto": balboa_text(F.col("total_saldo")),
        "promedio_texto": balboa_text(F.col("promedio")),
    })


def balance_summary(balances: DataFrame) -> DataFrame:
    return summary_from_totals(partial_totals(balances))


def balance_captures(pages: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Page balances and tag answers (with captured_at) in one form: numero,
    saldo, leido_en, fuente, and ``motivo``, why a capture gives no reading."""
    found = F.col("saldo_completo").startswith("B/.")
    seen = page_balances(pages).select(
        "numero", F.when(found, F.col("cantidad")).cast("decimal(20,2)").alias("saldo"),
        F.col("captured_at").alias("leido_en"), F.lit("pagina").alias("fuente"),
        F.when(~found, F.col("saldo_completo")).alias("motivo"))
    answered = outcomes.select(
        F.col("panapass").alias("numero"), F.col("saldo").try_cast("decimal(20,2)").alias("saldo"),
        F.col("captured_at").alias("leido_en"), F.lit("respuesta").alias("fuente"), F.col("error").alias("motivo"))
    number = F.when(F.col("numero").rlike(r"^[0-9]{1,9}\z"), F.lpad("numero", 10, "0")).otherwise(F.col("numero"))
    reason = (F.when(F.coalesce("numero", F.lit("")) == "", F.lit("Sin número"))
              .when(F.col("saldo").isNull(), F.coalesce("motivo", F.lit("Sin saldo"))))
    return seen.unionByName(answered).withColumns({"numero": number, "motivo": reason})


def latest_balances(readings: DataFrame) -> DataFrame:
    """Each tag's latest reading (at equal times the higher balance, then the
    answer) and its number of different readings. Both steps combine map-side."""
    different = readings.select("numero", "leido_en", "saldo", "fuente").distinct()
    return different.groupBy("numero").agg(
        F.max(F.struct("leido_en", "saldo", "fuente")).alias("_r"), F.count(F.lit(1)).alias("lecturas"),
    ).select("numero", "_r.saldo", "_r.leido_en", "_r.fuente", "lecturas")
