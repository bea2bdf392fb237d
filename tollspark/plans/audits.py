"""Audit jobs: how long requests really took, and keys that nearly match a plate.

Both read the captured tables only and run as plain DataFrame plans.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tollspark.functions.jsvalues import js_trim
from tollspark.operators import requests as rq
from tollspark.operators.common import dimension_join
from tollspark.plans.inputs import Tables

# Seconds per plate the service quotes when it accepts a bulk request.
SECONDS_PER_PLATE = 3

# Full-width Latin capitals, small letters and digits, and the ASCII
# characters they stand for (the Unicode blocks are contiguous).
_FULL_WIDTH = "".join(chr(c) for c in range(0xFF21, 0xFF3B)) + "".join(
    chr(c) for c in range(0xFF41, 0xFF5B)) + "".join(chr(c) for c in range(0xFF10, 0xFF1A))
_ASCII = "ABCDEFGHIJKLMNOPQRSTUVWXYZ" + "abcdefghijklmnopqrstuvwxyz" + "0123456789"


def request_durations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per finished bulk request: the quoted time against the time it took.

    The quote is whole minutes of three seconds per plate; the actual time
    runs from submission to finish. ``segundos_por_placa`` is the actual
    time per key and ``excedido`` whether the quote was exceeded.
    """
    bulk = rq.accepted(Tables(spark, tables_dir).requests).filter(
        (F.col("mode") == "bulk") & F.col("finished_at").isNotNull())
    n = F.col("n_keys")
    quoted_ms = F.ceil(n * F.lit(SECONDS_PER_PLATE) / F.lit(60)) * F.lit(60_000)
    actual_ms = F.timestamp_diff("MILLISECOND", F.col("submitted_at"), F.col("finished_at"))
    return bulk.select(
        "request_id", n.alias("total"),
        quoted_ms.cast("bigint").alias("estimado_ms"),
        actual_ms.alias("duracion_ms"),
        (actual_ms / n / F.lit(1000)).cast("decimal(12,3)").alias("segundos_por_placa"),
        (actual_ms > quoted_ms).alias("excedido"),
        F.col("fatal_error").isNotNull().alias("con_error"),
    )


def canonical_plate(text: Column) -> Column:
    """A plate reduced for comparison: full-width characters made ASCII,
    blanks trimmed, inner blanks and hyphens removed, upper case."""
    ascii_ = F.translate(text, _FULL_WIDTH, _ASCII)
    return F.upper(F.regexp_replace(js_trim(ascii_), r"[\s\p{Z}\-]+", ""))


def plate_key_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requested plate keys that match no registered plate exactly but do
    once case, blanks, hyphens and full-width characters are set aside.

    These are the lookups that were stored without a vehicle only because of
    how the key was typed. Registered plates are reduced the same way; a key
    whose reduced form matches several plates lists each of them.
    """
    t = Tables(spark, tables_dir)
    keys = rq.explode_keys(t.requests).filter(F.col("mode") != "tag").filter(F.col("lookup_key").isNotNull())
    plates = t.vehicles.filter(F.col("plate").isNotNull()).select(
        F.col("id").alias("vehiculo_id"), "plate", canonical_plate(F.col("plate")).alias("_canon"))
    exact = keys.join(plates.select(F.col("plate").alias("lookup_key")).distinct(), "lookup_key", "left_anti")
    reduced = exact.withColumn("_canon", canonical_plate(F.col("lookup_key"))).filter(F.col("_canon") != "")
    return dimension_join(reduced, plates, "_canon", "inner").select(
        "request_id", "pos", "lookup_key", F.col("_canon").alias("forma_canonica"), "vehiculo_id", "plate")


# Reference SQL (DuckDB) for request_durations.
REQUEST_DURATIONS_SQL = """
SELECT request_id, CAST(len(keys) AS INTEGER) AS total,
       CAST(ceil(3 * len(keys) / 60.0) AS BIGINT) * 60000 AS estimado_ms,
       ((epoch_us(finished_at) - epoch_us(submitted_at)) // 1000) AS duracion_ms,
       CAST(((epoch_us(finished_at) - epoch_us(submitted_at)) // 1000) / len(keys) / 1000.0 AS DECIMAL(12,3))
         AS segundos_por_placa,
       ((epoch_us(finished_at) - epoch_us(submitted_at)) // 1000) > CAST(ceil(3 * len(keys) / 60.0) AS BIGINT) * 60000
         AS excedido,
       fatal_error IS NOT NULL AS con_error
FROM lookup_requests
WHERE mode = 'bulk' AND keys IS NOT NULL AND len(keys) > 0 AND finished_at IS NOT NULL
"""
