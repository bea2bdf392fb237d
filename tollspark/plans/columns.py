"""Column cleaning jobs: one row per captured answer, event or stored row.

Each job computes its few columns right after the scan and then removes
exact repeated rows by key, so the de-duplication shuffle carries only the
small derived columns, never the raw bodies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollspark.functions.amounts import (
    amount_text, balboa_text, extract_amount, lenient_amount, normalize_amount,
)
from tollspark.functions.clock import hhmm_label, iso_local_text, to_local_time as local_time
from tollspark.functions.errors import DEBUG_PREFIX, diagnostic_payload
from tollspark.functions.jsvalues import is_json_object, with_parsed
from tollspark.operators.responses import (
    RESPONSE_KEY, decode_payload, flag_rejections, is_plate_endpoint, is_tag_endpoint, with_amounts,
)
from tollspark.operators.sessions import classify_errors as classify
from tollspark.plans.inputs import Tables


def _objects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct-key answers whose body is a JSON object, with payload texts."""
    decoded = decode_payload(Tables(spark, tables_dir).responses)
    return decoded.filter(F.col("es_objeto"))


def normalize_amounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """balanceAmount and totalAmount of every answer cleaned with the cents rule."""
    rows = _objects(spark, tables_dir).select(
        *RESPONSE_KEY,
        F.array(
            F.struct(F.lit("balanceAmount").alias("campo"), F.col("balance_amount").alias("crudo")),
            F.struct(F.lit("totalAmount").alias("campo"), F.col("total_amount").alias("crudo")),
        ).alias("_values"),
    ).dropDuplicates(RESPONSE_KEY)
    return rows.select(*RESPONSE_KEY, F.explode("_values").alias("_v")).select(
        *RESPONSE_KEY, "_v.campo", "_v.crudo", normalize_amount(F.col("_v.crudo")).alias("monto"))


def extract_amounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First balboa amount written in each answer's message."""
    rows = _objects(spark, tables_dir).filter(F.col("message").isNotNull())
    return rows.select(*RESPONSE_KEY, "message", extract_amount(F.col("message")).alias("monto")
                       ).dropDuplicates(RESPONSE_KEY)


def resolve_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = with_amounts(_objects(spark, tables_dir))
    return rows.select(*RESPONSE_KEY, "saldo", "fuente").dropDuplicates(RESPONSE_KEY)


def resolve_owed(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = with_amounts(_objects(spark, tables_dir))
    return rows.select(*RESPONSE_KEY, "adeudado").dropDuplicates(RESPONSE_KEY)


def tag_amounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tag balances read the lenient way: longest leading number, in units."""
    tag = Tables(spark, tables_dir).responses.filter(is_tag_endpoint(F.col("endpoint")))
    rows = decode_payload(tag).filter(F.col("es_objeto") & F.col("saldo_text").isNotNull())
    return rows.select("request_id", "pos", F.col("saldo_text").alias("crudo"),
                       lenient_amount(F.col("saldo_text")).alias("monto")
                       ).dropDuplicates(["request_id", "pos"])


def to_local_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = Tables(spark, tables_dir).responses.select(*RESPONSE_KEY, "captured_at")
    return rows.dropDuplicates(RESPONSE_KEY).withColumn("local", local_time(F.col("captured_at")))


def time_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = Tables(spark, tables_dir).responses.select(*RESPONSE_KEY, "captured_at").dropDuplicates(RESPONSE_KEY)
    local = local_time(F.col("captured_at"))
    return rows.select(*RESPONSE_KEY, hhmm_label(local).alias("etiqueta"), iso_local_text(local).alias("iso"))


def classify_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return classify(Tables(spark, tables_dir).session_events)


def flag_rejected_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    plate = Tables(spark, tables_dir).responses.filter(is_plate_endpoint(F.col("endpoint")))
    return flag_rejections(plate).select(*RESPONSE_KEY, "rechazada").dropDuplicates(RESPONSE_KEY)


def failure_diagnostics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The JSON diagnostic after the debug prefix of error messages."""
    events = Tables(spark, tables_dir).session_events
    errors = events.filter((F.col("kind") == "error") & F.col("message").contains(DEBUG_PREFIX))
    payload = diagnostic_payload(F.col("message"))
    rows = errors.select("session_id", "seq", payload.alias("payload")).filter(F.col("payload") != "")
    rows = with_parsed(rows.dropDuplicates(["session_id", "seq"]), "payload", "_v")
    v = F.col("_v")
    obj = is_json_object(F.col("payload"), v)

    def field(name: str, type_: str = "string"):
        return F.when(obj, F.try_variant_get(v, f"$.{name}", type_))

    return rows.select(
        "session_id", "seq",
        field("endpoint").alias("endpoint"),
        field("status", "int").alias("status"),
        field("contentType").alias("content_type"),
        field("bodyPreview").alias("body_preview"),
        field("fetchError").alias("fetch_error"),
        F.when(~obj, F.col("payload")).alias("raw"),
    )


def format_amounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    log = Tables(spark, tables_dir).lookup_log
    return log.select("id", amount_text(F.col("saldo")).alias("saldo_texto"),
                      balboa_text(F.col("saldo")).alias("saldo_bal"),
                      amount_text(F.col("adeudado")).alias("adeudado_texto"))
