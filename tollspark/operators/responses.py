"""Captured responses: decoding, final attempts and outcome splits.

Each body is parsed once, right after the scan, into flat text columns; the
Variant itself never travels through a shuffle. Everything here is a column
expression or a keyed aggregate, so the plans stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tollspark.functions.amounts import extract_amount, lenient_amount, normalize_amount
from tollspark.functions.clock import to_local_time
from tollspark.functions.errors import is_captcha_rejection
from tollspark.functions.jsvalues import (
    is_json_object, js_present, js_text, js_truthy, with_parsed,
)

UNEXPECTED_ERROR = "Error inesperado en la consulta"
RESPONSE_KEY = ["request_id", "pos", "attempt"]
KEY = ["request_id", "pos"]

# Payload fields read from plate and tag answers: output column -> JSON field.
PAYLOAD_FIELDS = {
    "success": "success",
    "message": "message",
    "chk_defaulter": "chkDefaulter",
    "type_account": "typeAccount",
    "balance_amount": "balanceAmount",
    "total_amount": "totalAmount",
    "saldo_text": "saldo",
    "numero_payload": "numero",
}


def is_plate_endpoint(endpoint: Column) -> Column:
    return endpoint.contains("/placa")


def is_tag_endpoint(endpoint: Column) -> Column:
    return endpoint.contains("/tag/")


def decode_payload(df: DataFrame) -> DataFrame:
    """Parse ``body`` once and add the payload texts and flags.

    Adds ``es_json`` (the body is a complete JSON document), ``es_objeto``
    (a JSON object), ``exito`` (success truthy in JavaScript terms),
    ``rechazada`` (captcha refusal worth a retry) and one text column per
    entry of :data:`PAYLOAD_FIELDS`, as JavaScript's ``String(value)`` would
    render it.
    """
    out, v = with_parsed(df, "body", "_v"), F.col("_v")
    cols = {
        "es_json": v.isNotNull(),
        "es_objeto": is_json_object(F.col("body"), v),
        "exito": js_truthy(v, "success"),
        "rechazada": is_captcha_rejection(v, js_text(v, "message")),
        "_message_truthy": js_truthy(v, "message"),
        "_error_truthy": js_truthy(v, "error"),
        "_error_text": js_text(v, "error"),
        "_balance_present": js_present(v, "balanceAmount"),
    }
    for name, field in PAYLOAD_FIELDS.items():
        cols[name] = js_text(v, field)
    return out.withColumns(cols).drop("_v")


def flag_rejections(df: DataFrame) -> DataFrame:
    """Add ``rechazada`` only, for jobs that read nothing else from the body."""
    return with_parsed(df, "body", "_v").withColumn(
        "rechazada", is_captcha_rejection(F.col("_v"), js_text(F.col("_v"), "message"))).drop("_v")


def body_preview(body: Column) -> Column:
    """First 1,000 characters, every whitespace run made one blank, trimmed."""
    return F.trim(F.regexp_replace(F.substring(F.coalesce(body, F.lit("")), 1, 1000),
                                   r"[\s\p{Z}\x{FEFF}]+", " "))


def with_plate_status(df: DataFrame) -> DataFrame:
    """Add ``estado`` and ``fallo`` of a plate answer, tested in order:
    fetch failed, body not JSON, HTTP status not 2xx, else ok."""
    ok_status = F.coalesce(F.col("http_status").between(200, 299), F.lit(False))
    detail = (
        F.when(F.col("_message_truthy"), F.col("message"))
        .when(F.col("_error_truthy"), F.col("_error_text"))
        .otherwise(F.lit("sin detalle"))
    )
    estado = (
        F.when(F.col("fetch_error").isNotNull(), F.lit("fetch_failed"))
        .when(~F.col("es_json"), F.lit("not_json"))
        .when(~ok_status, F.lit("http_error"))
        .otherwise(F.lit("ok"))
    )
    fallo = (
        F.when(F.col("fetch_error").isNotNull(), F.col("fetch_error"))
        .when(~F.col("es_json"), body_preview(F.col("body")))
        .when(~ok_status,
              F.concat(F.lit("Error HTTP "), F.coalesce(F.col("http_status").cast("string"), F.lit("null")),
                       F.lit(" consultando placa: "), detail))
    )
    return df.withColumns({"estado": estado, "fallo": fallo})


def with_amounts(df: DataFrame) -> DataFrame:
    """Add ``saldo`` and ``fuente`` (balance) and ``adeudado`` (amount owed).

    The balance comes from balanceAmount when it is present and not empty (a
    junk value gives 0.00 and does not fall back), else from the first
    balboa amount in the message, else 0.00. The amount owed reads only
    totalAmount.
    """
    from_message = extract_amount(F.col("message"))
    saldo = (
        F.when(F.col("_balance_present"), normalize_amount(F.col("balance_amount")))
        .otherwise(F.coalesce(from_message, F.lit(0).cast("decimal(22,2)")))
    )
    fuente = (
        F.when(F.col("_balance_present"), F.lit("balanceAmount"))
        .when(from_message.isNotNull(), F.lit("message"))
        .otherwise(F.lit("none"))
    )
    return df.withColumns({
        "saldo": saldo.cast("decimal(22,2)"),
        "fuente": fuente,
        "adeudado": normalize_amount(F.col("total_amount")),
    })


def attempt_bits() -> Column:
    """The attempts of a key that arrived, a bit each."""
    return F.bit_or(F.expr("shiftleft(CAST(1 AS BIGINT), attempt)"))


def final_attempts(decoded: DataFrame, max_retries: int = 2, *also: Column) -> DataFrame:
    """Reduce the attempt log to the answer that counts per (request_id, pos).

    Attempts 0..max_retries are considered (only 0 when the caller supplied
    its own token). The lowest attempt that is not a captcha refusal wins,
    else the highest attempt. One aggregation per key: ``min_by`` over
    (refused, signed attempt) picks the winning row, and a bit mask counts
    distinct attempts, so exact copies need no separate de-duplication and
    the aggregate combines map-side before the shuffle.

    ``decoded`` must carry ``rechazada`` (see :func:`decode_payload`). ``also``
    are further aggregates over the attempts considered. Works on streams too.
    """
    limit = F.when(F.col("caller_token"), F.lit(0)).otherwise(F.lit(max_retries))
    considered = decoded.filter((F.col("attempt") >= 0) & (F.col("attempt") <= limit))
    payload_cols = [c for c in considered.columns if c not in KEY]
    rank = F.struct(F.col("rechazada"),
                    F.when(F.col("rechazada"), -F.col("attempt")).otherwise(F.col("attempt")))
    if max_retries < 62:
        tried = F.bit_count(attempt_bits()).cast("int")
    else:
        tried = F.count_distinct("attempt").cast("int")
    picked = considered.groupBy(*KEY).agg(
        F.min_by(F.struct(*payload_cols), rank).alias("_row"),
        tried.alias("intentos"), *also,
    )
    return picked.select(*KEY, "_row.*", *picked.columns[len(KEY) + 1:])


def plate_outcome_columns(df: DataFrame) -> DataFrame:
    """Outcome of final plate answers that carry ``estado`` and amounts.

    A truthy success is 'consultado' with its cleaned fields; a decoded
    answer whose success is falsy is a refusal with the payload message;
    anything else (failed fetch, non-JSON body, HTTP error) is the generic
    unexpected error.
    """
    ok = F.col("estado") == "ok"
    success = ok & F.col("exito")
    return df.withColumns({
        "resultado": F.when(success, F.lit("consultado")).otherwise(F.lit("error")),
        "o_chk_defaulter": F.when(success, F.col("chk_defaulter")),
        "o_type_account": F.when(success, F.col("type_account")),
        "o_saldo": F.when(success, F.col("saldo").try_cast("decimal(10,2)")),
        "o_adeudado": F.when(success, F.col("adeudado").try_cast("decimal(10,2)")),
        "error": (F.when(success, F.lit(None).cast("string"))
                  .when(ok, F.col("message"))
                  .otherwise(F.lit(UNEXPECTED_ERROR))),
        "origen": (F.when(success, F.lit(None).cast("string"))
                   .when(ok, F.lit("rechazo")).otherwise(F.lit("excepcion"))),
    })


def plate_outcomes(finals: DataFrame) -> DataFrame:
    """One outcome row per key of final plate answers. Their status is worked out
    here unless they carry it already."""
    judged = finals if "estado" in finals.columns else with_plate_status(finals)
    out = plate_outcome_columns(with_amounts(judged))
    return out.select(
        "request_id", "pos", F.col("lookup_key").alias("plate"), "resultado",
        F.col("o_chk_defaulter").alias("chk_defaulter"),
        F.col("o_type_account").alias("type_account"),
        F.col("o_saldo").alias("saldo"), F.col("o_adeudado").alias("adeudado"),
        "error", "origen",
    )


def with_tag_status(df: DataFrame) -> DataFrame:
    """Tag answers: estado 'ok' for a JSON body, else 'error' with every
    payload column NULL. The HTTP status is ignored. ``numero`` is the
    payload's number when present, else the requested key."""
    ok = F.col("es_json")
    return df.withColumns({
        "estado": F.when(ok, F.lit("ok")).otherwise(F.lit("error")),
        "exito": F.when(ok, F.col("exito")),
        "saldo_text": F.when(ok, F.col("saldo_text")),
        "message": F.when(ok, F.col("message")),
        "numero": F.when(ok, F.coalesce(F.col("numero_payload"), F.col("lookup_key"))),
    })


def tag_outcomes(decoded_tag: DataFrame, *keep: str) -> DataFrame:
    """Split decoded tag answers into balances (lenient reading) and errors;
    ``keep`` names columns to carry along."""
    success = (F.col("estado") == "ok") & F.coalesce(F.col("exito"), F.lit(False))
    return decoded_tag.select(
        "request_id", "pos",
        F.when(success, F.col("numero")).otherwise(F.col("lookup_key")).alias("panapass"),
        F.when(success, F.lit("consultado")).otherwise(F.lit("error")).alias("resultado"),
        F.when(success, lenient_amount(F.col("saldo_text"))).alias("saldo"),
        F.when(success, F.lit(None).cast("string"))
        .when(F.col("estado") == "ok", F.col("message"))
        .otherwise(F.lit(UNEXPECTED_ERROR)).alias("error"), *keep,
    )


# What an answer amounts to, in the order of the report.
ANSWER_CLASSES = ["consultados", "rechazos", "captcha", "http_error", "no_json", "sin_respuesta"]


def answers_by_hour(responses: DataFrame) -> DataFrame:
    """Per endpoint and Panama hour, all attempts, the retries among them, and how
    many fall in each of ANSWER_CLASSES. Repeated rows are one attempt."""
    plate = is_plate_endpoint(F.col("endpoint"))
    kind = (F.when(F.col("fetch_error").isNotNull(), "sin_respuesta")
            .when(~F.col("es_json"), "no_json")
            .when(plate & ~F.coalesce(F.col("http_status").between(200, 299), F.lit(False)), "http_error")
            .when(plate & F.col("rechazada"), "captcha")
            .when(F.col("exito"), "consultados").otherwise("rechazos"))
    attempts = decode_payload(responses).select(
        *RESPONSE_KEY, "endpoint", F.date_trunc("hour", to_local_time(F.col("captured_at"))).cast("timestamp_ntz").alias("hora"),
        kind.alias("kind")).dropDuplicates(RESPONSE_KEY)
    return attempts.groupBy("endpoint", "hora").agg(
        F.count(F.lit(1)).alias("intentos"), F.count_if(F.col("attempt") > 0).alias("reintentos"),
        *[F.count_if(F.col("kind") == c).alias(c) for c in ANSWER_CLASSES])
