"""Storing successful plate lookups as their final answers stream in.

The stream keeps, for every requested key, the answer that counts so far and
which attempts have arrived: Spark's own streaming state, checkpointed and
carried across micro-batches, successes and failures alike. A key is decided once its
lowest answer that is no captcha refusal has arrived with all attempts before it,
or all allowed attempts were refused; no later answer changes it. Decided successes
are appended to the history by the code of the batch ingest.

Keys that still wait for an earlier attempt are few. They are kept in a table
that each micro-batch writes anew, and at the end of a run their successes are
stored beside the history, to be replaced by the next run. So the rows
stored are those of the batch ingest over all answers read so far, however these are
split into files and runs.

A micro-batch's append is named by its batch id, and keys in the history's
ledger are skipped, so a replayed batch stores nothing twice.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tollspark.functions.clock import panama_now
from tollspark.operators.common import max_id
from tollspark.operators.ingest import HISTORY_COLUMNS, LEDGER, LookupHistory, ingest_lookups, match_to_requests
from tollspark.operators.responses import (
    KEY, attempt_bits, decode_payload, final_attempts, is_plate_endpoint, with_amounts, with_plate_status,
)
from tollspark.plans.inputs import Tables
from tollspark.schemas import LOOKUP_RESPONSES
from tollspark.session import checkpoint_root, work_dir
from tollspark.sources.store import VersionedTable
from tollspark.sources.tables import table_path
from tollspark.streaming.common import batch_name, file_stream, run_to_end

MAX_RETRIES = 2

FIELDS = ["request_id", "pos", "lookup_key", "attempt", "caller_token", "rechazada", "estado", "exito", "es_objeto",
          "chk_defaulter", "type_account", "balance_amount", "total_amount", "message", "_balance_present",
          "batch_started_at"]


def decided() -> Column:
    """No further attempt can change this answer: all before it have arrived, and it
    is no captcha refusal or the last one allowed."""
    before = F.expr("shiftleft(CAST(1 AS BIGINT), attempt) - 1")
    last = F.when(F.col("caller_token"), F.lit(0)).otherwise(F.lit(MAX_RETRIES))
    return (F.col("seen").bitwiseAND(before) == before) & (~F.col("rechazada") | (F.col("attempt") == last))


def answers_so_far(responses: DataFrame, requests: DataFrame) -> DataFrame:
    """Per key of accepted bulk and sync requests, the answer that counts so far
    and the attempts ``seen``."""
    plate = responses.filter(is_plate_endpoint(F.col("endpoint")))
    decoded = with_plate_status(decode_payload(match_to_requests(requests, plate, ("bulk", "sync"))))
    return final_attempts(decoded.select(*FIELDS), MAX_RETRIES, attempt_bits().alias("seen"))


class LookupIngestStream:
    """Stream ingest into a history whose appended parts live under ``base``."""

    def __init__(self, spark: SparkSession, tables: Tables, base: str):
        checkpoint_root(spark)
        self.spark = spark
        self.tables = tables
        self.base = base.rstrip("/")
        self.history = LookupHistory(spark, tables.lookup_log, f"{self.base}/lookup_log")
        self.waiting = VersionedTable(spark, f"{self.base}/waiting_answers")
        self.unsettled = VersionedTable(spark, f"{self.base}/unsettled_lookups", LEDGER)
        if self.unsettled.exists():
            self.history.reserve(max_id(self.unsettled.read()))

    def _store(self, finals: DataFrame, history: LookupHistory, name: str) -> DataFrame:
        return ingest_lookups(with_amounts(finals), self.tables.vehicles, history, panama_now(), name)[0]

    def _handle(self, batch: DataFrame, batch_id: int) -> None:
        keys = batch.checkpoint()
        self._store(keys.filter(decided()), self.history, batch_name(batch_id))
        waiting = keys.filter(~decided())
        if self.waiting.exists():
            waiting = waiting.unionByName(self.waiting.read().join(keys.select(*KEY), KEY, "left_anti"))
        self.waiting.write_version(waiting)

    def _store_waiting(self) -> None:
        """Store the keys still waiting as they stand, in place of those of the last run."""
        history = LookupHistory(self.spark, None, f"{self.base}/waiting_lookups-{uuid.uuid4().hex[:8]}")
        history.reserve(self.history.highest_id())
        self.unsettled.write_version(self._store(self.waiting.read(), history, "waiting"))
        self.history.reserve(history.highest_id())

    def run(self, source: str, files_per_batch: int | None = None) -> None:
        answers = answers_so_far(file_stream(self.spark, LOOKUP_RESPONSES, source, files_per_batch),
                                 self.tables.requests)
        run_to_end(answers, self._handle, f"{self.base}/checkpoint", output_mode="update")
        if self.waiting.exists():
            self._store_waiting()

    def stored(self) -> DataFrame:
        """Rows stored by the stream so far, with their request and position."""
        rows = self.spark.createDataFrame([], LEDGER)
        for table in (self.history.parts, self.unsettled):
            if table.exists():
                rows = rows.unionByName(table.read())
        return rows.select("request_id", "pos", *HISTORY_COLUMNS)


def stream_lookup_ingest(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                         source: str | None = None) -> DataFrame:
    """Stream the captured answers into the history; return the rows stored."""
    job = LookupIngestStream(spark, Tables(spark, tables_dir), out_dir or work_dir(spark, "lookup_stream"))
    job.run(source or table_path(tables_dir, "lookup_responses"))
    return job.stored().select(
        "request_id", "pos", "id", "vehiculo_id", "placa", "chk_defaulter", "type_account", "saldo",
        "adeudado", "fecha_consulta", "exitosa", "mensaje_error", "hora_ejecucion")
