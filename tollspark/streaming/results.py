"""Successes and errors of bulk requests, readable while the requests run.

Every micro-batch appends its decoded answers to a table of small rows and
notes its latest arrival time. The report applies the batch rules to that
table, so neither the order of files nor a late row changes the outcome.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollspark.operators import requests as rq
from tollspark.operators.ingest import match_to_requests
from tollspark.operators.responses import (
    decode_payload, final_attempts, is_plate_endpoint, with_amounts, with_plate_status,
)
from tollspark.plans.inputs import Tables
from tollspark.plans.requests import plate_outcomes_of, result_lists, with_empty_lists
from tollspark.schemas import LOOKUP_RESPONSES
from tollspark.session import work_dir
from tollspark.sources.store import VersionedTable
from tollspark.sources.tables import table_path
from tollspark.streaming.common import LatestArrival, batch_name, file_stream, run_to_end
from tollspark.streaming.ingest import FIELDS


def bulk_answers(responses: DataFrame, requests: DataFrame) -> DataFrame:
    """Decoded plate answers that match a key of an accepted bulk request."""
    matched = match_to_requests(requests, responses.filter(is_plate_endpoint(F.col("endpoint"))), ("bulk",))
    return with_plate_status(decode_payload(matched)).select(*FIELDS, "mode")


class RequestResultsStream:
    """Full status answers kept under ``base`` (answer table plus checkpoint)."""

    def __init__(self, spark: SparkSession, tables: Tables, base: str):
        self.spark = spark
        self.tables = tables
        self.base = base.rstrip("/")
        self.answers = VersionedTable(spark, f"{self.base}/answers")
        self.arrival = LatestArrival(spark, f"{self.base}/latest_arrival")

    def _handle(self, batch: DataFrame, batch_id: int) -> None:
        self.arrival.note(batch)
        self.answers.append(bulk_answers(batch, self.tables.requests), batch_name(batch_id))

    def run(self, source: str, files_per_batch: int | None = None) -> None:
        run_to_end(file_stream(self.spark, LOOKUP_RESPONSES, source, files_per_batch), self._handle,
                   f"{self.base}/checkpoint")

    def report(self) -> DataFrame:
        """Every bulk request's answer so far; those completed more than an
        hour before the latest arrival are left out."""
        t = self.tables
        bulk = self.arrival.without_expired(rq.accepted(t.requests).filter(F.col("mode") == "bulk")).withColumn(
            "status", rq.status_columns())
        answers = self.answers.read() if self.answers.exists() else bulk_answers(t.responses.limit(0), t.requests)
        outcomes = plate_outcomes_of(with_amounts(final_attempts(answers)))
        lists = with_empty_lists(bulk, result_lists(t, outcomes, answers))
        return bulk.join(lists, "request_id").select(
            "request_id", "status", F.col("n_keys").alias("total"),
            (F.col("n_consultados") + F.col("n_errores")).alias("procesados"), "consultados", "errores",
            F.col("submitted_at").alias("iniciado"), F.col("finished_at").alias("finalizado"),
            F.col("fatal_error").alias("error"))


def stream_request_results(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                           source: str | None = None) -> DataFrame:
    """Stream the captured answers and return every bulk request's full answer."""
    job = RequestResultsStream(spark, Tables(spark, tables_dir), out_dir or work_dir(spark, "results_stream"))
    job.run(source or table_path(tables_dir, "lookup_responses"))
    return job.report()
