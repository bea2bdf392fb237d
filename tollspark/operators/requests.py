"""Submitted requests: validation, one row per key, batches and progress.

Requests are small (a bulk request holds at most a few hundred keys), but
there are many of them, so every step here is keyed by request and never
gathers more than one request's keys in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tollspark.functions.clock import (
    PANAMA_OFFSET_HOURS, hhmm_label, iso_local_text, micros_to_ntz, truncate_millis,
)
from tollspark.functions.jsvalues import js_trim
from tollspark.operators.common import dimension_join
from tollspark.schemas import LOOKUP_REQUESTS

BULK_BATCH_SIZE = 5
SYNC_MAX_KEYS = 5
BULK_MAX_KEYS = 600
BATCH_ERROR = "Error en lote de procesamiento"
PLATE_MODES = ("bulk", "sync", "single")


def validate(requests: DataFrame) -> DataFrame:
    """Give each request ``motivo`` (reject reason) and ``aceptada``.

    The first rule that applies: no keys at all; a sync request with more
    than five plates; a single request whose plate is empty after trimming.
    Keys of bulk and tag lists are not checked one by one.
    """
    n = F.size("keys")
    first = F.element_at("keys", 1)
    motivo = (
        F.when(F.col("keys").isNull() | (n == 0), F.lit("missing_keys"))
        .when((F.col("mode") == "sync") & (n > SYNC_MAX_KEYS), F.lit("too_many_plates"))
        .when((F.col("mode") == "single")
              & (first.isNull() | (js_trim(first) == F.lit(""))), F.lit("invalid_plate"))
    )
    return requests.withColumns({
        "n_keys": F.when(F.col("keys").isNotNull(), n).cast("int"),
        "motivo": motivo,
    }).withColumn("aceptada", F.col("motivo").isNull())


def accepted(requests: DataFrame) -> DataFrame:
    return validate(requests).filter("aceptada")


def explode_keys(requests: DataFrame) -> DataFrame:
    """One row per key of accepted requests, in order, repeats and NULLs kept."""
    return accepted(requests).select(
        "request_id", "mode", "n_keys", "caller_token", "submitted_at", "finished_at", "fatal_error",
        F.posexplode("keys").alias("pos", "lookup_key"),
    ).withColumn("pos", F.col("pos").cast("int"))


def batch_columns(size: int = BULK_BATCH_SIZE):
    """batch_no, batch_pos and batch_len of a key from mode, pos and n_keys.

    Bulk requests are cut into consecutive batches of ``size``; a sync
    request is one batch; single and tag keys are each their own batch.
    Computed from the position alone, so no window or shuffle is needed.
    """
    pos, n, mode = F.col("pos"), F.col("n_keys"), F.col("mode")
    bulk_no = F.floor(pos / F.lit(size)) + F.lit(1)
    return {
        "batch_no": (F.when(mode == "bulk", bulk_no)
                     .when(mode == "sync", F.lit(1))
                     .otherwise(pos + F.lit(1))).cast("int"),
        "batch_pos": (F.when(mode == "bulk", F.pmod(pos, F.lit(size)))
                      .when(mode == "sync", pos)
                      .otherwise(F.lit(0))).cast("int"),
        "batch_len": (F.when(mode == "bulk", F.least(F.lit(size), n - (bulk_no - F.lit(1)) * F.lit(size)))
                      .when(mode == "sync", n)
                      .otherwise(F.lit(1))).cast("int"),
    }


def assign_batches(keys: DataFrame, size: int = BULK_BATCH_SIZE) -> DataFrame:
    return keys.withColumns(batch_columns(size))


def stamp_batches(keys: DataFrame, responses: DataFrame) -> DataFrame:
    """Start time of each answered bulk or sync batch, given to its keys.

    The start is the earliest capture over all response rows of the batch,
    truncated to milliseconds; the local time is five hours back (Panama has
    no daylight saving). One aggregate per batch carries the batch's
    positions (at most the batch size), so keys get the stamp without a
    second join.
    """
    plate = assign_batches(keys.filter(F.col("mode").isin("bulk", "sync")))
    rows = plate.select("request_id", "pos", "batch_no").join(
        responses.select("request_id", "pos", "captured_at"), ["request_id", "pos"])
    per_batch = rows.groupBy("request_id", "batch_no").agg(
        F.min("captured_at").alias("_first"),
        F.collect_set("pos").alias("_positions"),
    )
    micros = truncate_millis(F.col("_first"))
    local = micros_to_ntz(micros - F.lit(PANAMA_OFFSET_HOURS * 3_600_000_000))
    return per_batch.select(
        "request_id", F.explode("_positions").alias("pos"), "batch_no",
        F.timestamp_micros(micros).alias("inicio_utc"),
        local.alias("fecha_consulta"),
    ).withColumns({
        "hora_ejecucion": hhmm_label(F.col("fecha_consulta")),
        "fecha_iso": iso_local_text(F.col("fecha_consulta")),
    })


def missing_batch_plates(keys: DataFrame, failed_batches: DataFrame,
                         responses: DataFrame, size: int = BULK_BATCH_SIZE) -> DataFrame:
    """Keys of failed bulk batches that got no outcome, as batch errors.

    A key text is reported at the first failed batch that holds it, and only
    if no response row exists for that text at a position of that batch or
    an earlier one; a key reported once is not reported again by a later
    failed batch. It is reported once per batch, at its lowest position.
    All grouping is by (request, key text), so a hot plate shared by many
    requests does not concentrate in one task. Keys and answers are first
    narrowed to the requests that have a failed batch (a semi-join on the
    few failed requests), so the rest of the plan only sees those.
    """
    failed = failed_batches.select("request_id", "batch_no").distinct()
    failed_requests = failed.select("request_id").distinct()
    bulk = assign_batches(
        dimension_join(keys.filter(F.col("mode") == "bulk"), failed_requests, "request_id", "left_semi"),
        size).select("request_id", "pos", "lookup_key", "batch_no")
    in_failed = bulk.join(failed, ["request_id", "batch_no"], "inner")
    first_failed = in_failed.groupBy("request_id", "lookup_key").agg(
        F.min("batch_no").alias("batch_no"))
    answers = dimension_join(responses.select("request_id", "pos"), failed_requests, "request_id", "left_semi")
    answered_at = (
        bulk.join(answers.distinct(), ["request_id", "pos"], "left_semi")
        .groupBy("request_id", "lookup_key").agg(F.min("batch_no").alias("_answered_batch"))
    )
    key = [F.col("f.request_id") == F.col("a.request_id"),
           F.col("f.lookup_key").eqNullSafe(F.col("a.lookup_key"))]
    reported = (
        first_failed.alias("f").join(answered_at.alias("a"), key, "left")
        .filter(F.col("a._answered_batch").isNull() | (F.col("a._answered_batch") > F.col("f.batch_no")))
        .select("f.request_id", "f.lookup_key", "f.batch_no")
    )
    kkey = [F.col("r.request_id") == F.col("k.request_id"),
            F.col("r.batch_no") == F.col("k.batch_no"),
            F.col("r.lookup_key").eqNullSafe(F.col("k.lookup_key"))]
    return (
        reported.alias("r").join(in_failed.alias("k"), kkey, "inner")
        .groupBy("r.request_id", "r.batch_no", "r.lookup_key").agg(F.min("k.pos").alias("pos"))
        .select(
            F.col("request_id"), F.col("batch_no").cast("int"), F.col("pos").cast("int"),
            F.col("lookup_key").alias("plate"), F.lit(BATCH_ERROR).alias("error"),
        )
    )


def unresolved_keys(keys: DataFrame, resolved: DataFrame) -> DataFrame:
    """Per request, ``keys``: the texts that none of the ``resolved`` positions
    (request_id, pos) holds, each once, by first position. Blank ones are left out."""
    marked = keys.filter(js_trim(F.col("lookup_key")) != "").join(
        resolved.select("request_id", "pos", F.lit(True).alias("_resolved")), ["request_id", "pos"], "left")
    unanswered = marked.groupBy("request_id", "lookup_key").agg(
        F.min("pos").alias("pos"), F.count("_resolved").alias("_answers")).filter(F.col("_answers") == 0)
    in_order = F.array_sort(F.collect_list(F.struct("pos", "lookup_key")))
    return unanswered.groupBy("request_id").agg(in_order.alias("_k")).select(
        "request_id", F.col("_k.lookup_key").alias("keys"))


def bulk_requests(rows: DataFrame, key: str, position: str, name: str) -> DataFrame:
    """New bulk requests, in the form of lookup_requests, for the keys of ``rows`` in the order
    of ``position`` (from 1), as many in each as a request may hold."""
    grouped = rows.groupBy(F.floor((F.col(position) - 1) / BULK_MAX_KEYS).alias("n")).agg(
        F.array_sort(F.collect_list(F.struct(position, key))).alias("k"))
    values = {"request_id": F.concat(F.lit(f"{name}-"), F.col("n")), "mode": F.lit("bulk"), "keys": F.col(f"k.{key}"),
              "caller_token": F.lit(False), "submitted_at": F.current_timestamp()}
    return grouped.select(*[values.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in LOOKUP_REQUESTS.fields])


def receipts(requests: DataFrame) -> DataFrame:
    """Acknowledgement of each accepted bulk request with its estimated time
    (three seconds per plate, rounded up to whole minutes)."""
    bulk = accepted(requests).filter(F.col("mode") == "bulk")
    n = F.col("n_keys")
    return bulk.select(
        F.col("request_id").alias("requestId"),
        n.cast("int").alias("totalPlacas"),
        F.concat(F.ceil(n * F.lit(3) / F.lit(60)).cast("string"), F.lit(" minutos")).alias("estimatedTime"),
        F.lit("processing").alias("status"),
    )


def status_columns():
    """Status of a request from its end marker: error, completed or processing."""
    return (
        F.when(F.col("fatal_error").isNotNull(), F.lit("error"))
        .when(F.col("finished_at").isNotNull(), F.lit("completed"))
        .otherwise(F.lit("processing"))
    )
