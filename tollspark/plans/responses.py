"""Answer jobs: decoding, final attempts, outcome splits and reply envelopes."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollspark.functions.clock import panama_now
from tollspark.operators import requests as rq
from tollspark.operators.common import dimension_join
from tollspark.operators.ingest import LookupHistory, final_plate_answers, ingest_lookups
from tollspark.operators.responses import (
    KEY, RESPONSE_KEY, answers_by_hour, decode_payload, final_attempts as pick_final, flag_rejections, is_plate_endpoint, is_tag_endpoint,
    plate_outcomes, tag_outcomes, with_plate_status, with_tag_status,
)
from tollspark.plans.inputs import Tables
from tollspark.plans.requests import (
    envelope_documents, outcome_lists, plate_items, plate_outcomes_of, plate_request_outcomes, result_lists,
    with_empty_lists,
)
from tollspark.session import work_dir
from tollspark.sources.store import write_json_documents


def final_attempt(spark: SparkSession, tables_dir: str, max_retries: int = 2) -> DataFrame:
    """The answer that counts for each requested key, with attempts seen."""
    columns = ["lookup_key", "attempt", "captured_at", "http_status", "body", "fetch_error"]
    flagged = flag_rejections(Tables(spark, tables_dir).responses).select(*KEY, *columns, "caller_token", "rechazada")
    return pick_final(flagged, max_retries).select(*KEY, *columns, "intentos", "rechazada")


def plate_response_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    plate = Tables(spark, tables_dir).responses.filter(is_plate_endpoint(F.col("endpoint")))
    decoded = with_plate_status(decode_payload(plate))
    ok = F.col("estado") == "ok"
    payload = ["success", "message", "chk_defaulter", "type_account", "balance_amount", "total_amount"]
    return decoded.select(
        *RESPONSE_KEY, "estado", "fallo",
        *[F.when(ok, F.col(c)).alias(c) for c in payload[:1]],
        F.when(ok, F.col("exito")).alias("exito"),
        *[F.when(ok, F.col(c)).alias(c) for c in payload[1:]],
    ).dropDuplicates(RESPONSE_KEY)


def tag_response_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    tag = Tables(spark, tables_dir).responses.filter(is_tag_endpoint(F.col("endpoint")))
    decoded = with_tag_status(decode_payload(tag))
    return decoded.select(
        *RESPONSE_KEY, "lookup_key", "estado", "exito", F.col("saldo_text").alias("saldo"), "message", "numero",
    ).dropDuplicates(RESPONSE_KEY).drop("attempt")


def site_answers_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the toll site answered in every hour, by endpoint."""
    return answers_by_hour(Tables(spark, tables_dir).responses)


def _final_plate(t: Tables) -> DataFrame:
    plate = t.responses.filter(is_plate_endpoint(F.col("endpoint")))
    # The status is worked out first, so that no body goes through the aggregation.
    decoded = with_plate_status(decode_payload(plate)).select(
        *KEY, "attempt", "caller_token", "lookup_key", "rechazada", "estado", "exito", "message", "chk_defaulter",
        "type_account", "balance_amount", "total_amount", "_balance_present")
    return pick_final(decoded)


def plate_outcome_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every final plate answer as a success with amounts or an error."""
    return plate_outcomes(_final_plate(Tables(spark, tables_dir))).drop("origen")


def tag_outcome_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    tag = Tables(spark, tables_dir).responses.filter(is_tag_endpoint(F.col("endpoint")))
    decoded = with_tag_status(decode_payload(tag)).dropDuplicates(RESPONSE_KEY)
    return tag_outcomes(decoded)


def resolve_vehicle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Successful plate outcomes with the vehicle registered under the exact plate."""
    t = Tables(spark, tables_dir)
    ok = plate_outcomes(_final_plate(t)).filter(F.col("resultado") == "consultado")
    plates = t.vehicles.filter(F.col("plate").isNotNull()).groupBy("plate").agg(
        F.min("id").alias("vehiculo_id"))
    joined = dimension_join(ok.select("request_id", "pos", "plate"), plates, "plate", "left")
    return joined.select("request_id", "pos", "plate", "vehiculo_id",
                         F.col("vehiculo_id").isNotNull().alias("vehiculo_encontrado"))


def single_lookup_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each single lookup's cleaned result or error, with an outcome code."""
    t = Tables(spark, tables_dir)
    finals = final_plate_answers(t.requests, t.responses, ("single",), keep_body=True).filter(F.col("pos") == 0)
    ok = F.col("estado") == "ok"
    success = ok & F.col("exito")
    codigo = F.when(success, F.lit(200)).when(ok, F.lit(422)).otherwise(F.lit(500))
    return finals.select(
        "request_id", F.col("lookup_key").alias("placa"), F.col("captured_at").alias("consultado_en"),
        codigo.alias("codigo"),
        F.when(success, F.col("chk_defaulter")).alias("chk_defaulter"),
        F.when(success, F.col("type_account")).alias("type_account"),
        F.when(success, F.col("saldo").try_cast("decimal(10,2)")).alias("saldo"),
        F.when(success, F.col("adeudado").try_cast("decimal(10,2)")).alias("adeudado"),
        F.when(success, F.lit(None).cast("string"))
        .when(ok, F.when(F.col("_message_truthy"), F.col("message")).otherwise(F.lit("Error en la consulta")))
        .otherwise(F.col("fallo")).alias("error"),
        F.when(ok, F.col("body")).alias("raw_data"),
        F.lit(False).alias("persistencia"),
    )


def sync_lookup_envelopes(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per sync request, the reply listing successes and errors in key order.

    The successes are stored in a new lookup history (appended after the
    existing one) and one JSON document per request is written. The final
    answers and the envelopes are checkpointed once each, since each feeds
    two outputs.
    """
    t = Tables(spark, tables_dir)
    tag = uuid.uuid4().hex[:8]
    base = out_dir or work_dir(spark, "sync_lookup")
    finals = final_plate_answers(t.requests, t.responses, ("sync",)).checkpoint(eager=True)
    history = LookupHistory(spark, t.lookup_log, f"{base}/lookup_log")
    ingest_lookups(finals, t.vehicles, history, panama_now(), f"sync-{tag}")
    outcomes = plate_outcomes_of(finals).withColumn("_ok", F.col("resultado") == "consultado")
    lists = outcome_lists(outcomes, *plate_items())
    acc = rq.accepted(t.requests).filter(F.col("mode") == "sync")
    envelopes = with_empty_lists(acc, lists).checkpoint(eager=True)
    write_json_documents(envelope_documents(envelopes), f"{base}/envelopes-{tag}", "documento")
    return envelopes


def result_export_json(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """One JSON reply document per bulk or sync request, written to a folder."""
    t = Tables(spark, tables_dir)
    outcomes = plate_request_outcomes(t, ("bulk", "sync"))
    lists = result_lists(t, outcomes, t.responses)
    acc = rq.accepted(t.requests).filter(F.col("mode").isin("bulk", "sync"))
    # Checkpointed once: the documents are both written and returned.
    docs = envelope_documents(with_empty_lists(acc, lists)).checkpoint(eager=True)
    write_json_documents(docs, out_dir or work_dir(spark, "result_export"), "documento")
    return docs
