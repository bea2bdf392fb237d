"""Declared schemas of the stored tables and of the captured inputs."""

from pyspark.sql.types import (
    ArrayType, BooleanType, DecimalType, IntegerType, LongType, StringType,
    StructField, StructType, TimestampNTZType, TimestampType,
)

AMOUNT = DecimalType(10, 2)

# Registered vehicles (the dimension the lookups link to).
VEHICLES = StructType([
    StructField("id", LongType()),
    StructField("auto_nombre", StringType()),
    StructField("plate", StringType()),
    StructField("creado_en", TimestampNTZType()),
])

# Stored history of lookups; timestamps are Panama wall-clock time.
LOOKUP_LOG = StructType([
    StructField("id", LongType()),
    StructField("vehiculo_id", LongType()),
    StructField("placa", StringType()),
    StructField("chk_defaulter", StringType()),
    StructField("type_account", StringType()),
    StructField("saldo", AMOUNT),
    StructField("adeudado", AMOUNT),
    StructField("fecha_consulta", TimestampNTZType()),
    StructField("exitosa", BooleanType()),
    StructField("mensaje_error", StringType()),
    StructField("creado_en", TimestampNTZType()),
    StructField("actualizado_en", TimestampNTZType()),
    StructField("hora_ejecucion", StringType()),
])

VEHICLE_CANDIDATES = StructType([
    StructField("plate", StringType()),
    StructField("auto_nombre", StringType()),
    StructField("source_file", StringType()),
])

LOOKUP_REQUESTS = StructType([
    StructField("request_id", StringType()),
    StructField("mode", StringType()),
    StructField("keys", ArrayType(StringType())),
    StructField("caller_token", BooleanType()),
    StructField("submitted_at", TimestampType()),
    StructField("finished_at", TimestampType()),
    StructField("fatal_error", StringType()),
])

LOOKUP_RESPONSES = StructType([
    StructField("request_id", StringType()),
    StructField("pos", IntegerType()),
    StructField("lookup_key", StringType()),
    StructField("attempt", IntegerType()),
    StructField("caller_token", BooleanType()),
    StructField("captured_at", TimestampType()),
    StructField("batch_started_at", TimestampType()),
    StructField("endpoint", StringType()),
    StructField("http_status", IntegerType()),
    StructField("content_type", StringType()),
    StructField("body", StringType()),
    StructField("fetch_error", StringType()),
    StructField("ingested_at", TimestampType()),
])

FAILED_BATCHES = StructType([
    StructField("request_id", StringType()),
    StructField("batch_no", IntegerType()),
])

SESSION_EVENTS = StructType([
    StructField("session_id", StringType()),
    StructField("seq", LongType()),
    StructField("ts", TimestampType()),
    StructField("kind", StringType()),
    StructField("placa", StringType()),
    StructField("plates_inc", IntegerType()),
    StructField("batches_inc", IntegerType()),
    StructField("message", StringType()),
])

TAG_PAGES = StructType([
    StructField("numero", StringType()),
    StructField("captured_at", TimestampType()),
    StructField("body_text", StringType()),
])

TABLES = {
    "vehicles": VEHICLES,
    "lookup_log": LOOKUP_LOG,
    "vehicle_candidates": VEHICLE_CANDIDATES,
    "lookup_requests": LOOKUP_REQUESTS,
    "lookup_responses": LOOKUP_RESPONSES,
    "failed_batches": FAILED_BATCHES,
    "session_events": SESSION_EVENTS,
    "long_session_events": SESSION_EVENTS,
    "tag_pages": TAG_PAGES,
}
