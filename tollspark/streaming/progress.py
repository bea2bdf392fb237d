"""Request progress kept current as answers stream in.

What each attempt's answer means (refused or not, success or not) is kept as a
small row for as long as its request is shown. Every micro-batch writes these
rows anew: it adds its own and leaves out requests that were completed more than an
hour before the latest arrival, so the state holds running and recent requests
only. The report applies the batch rule to it: each key counts by its final
attempt so far, whatever order the files came in, and keys lost in failed
bulk batches are added.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollspark.operators import requests as rq
from tollspark.operators.common import dimension_join
from tollspark.operators.responses import (
    RESPONSE_KEY, decode_payload, final_attempts, is_plate_endpoint, is_tag_endpoint, with_plate_status,
)
from tollspark.plans.inputs import Tables
from tollspark.schemas import LOOKUP_RESPONSES
from tollspark.session import work_dir
from tollspark.sources.store import VersionedTable
from tollspark.sources.tables import table_path
from tollspark.streaming.common import LatestArrival, file_stream, run_to_end

OUTCOME = "request_id string, pos int, attempt int, caller_token boolean, rechazada boolean, ok boolean"


def answer_outcomes(responses: DataFrame, requests: DataFrame) -> DataFrame:
    """Answers of accepted requests with their success flag, as the mode reads it.

    Plate requests read plate answers (a success is a decoded 2xx JSON answer
    with a truthy success); tag requests read tag answers (any JSON answer
    with a truthy success).
    """
    req = rq.accepted(requests).select(
        F.col("request_id").alias("_rid"), "mode", "n_keys")
    cond = ((F.col("request_id") == F.col("_rid")) & (F.col("pos") >= 0)
            & (F.col("pos") < F.col("n_keys")))
    matched = dimension_join(responses, req, cond, "inner")
    plate = is_plate_endpoint(F.col("endpoint")) & (F.col("mode") != "tag")
    tag = is_tag_endpoint(F.col("endpoint")) & (F.col("mode") == "tag")
    decoded = with_plate_status(decode_payload(matched.filter(plate | tag)))
    ok = F.when(F.col("mode") == "tag", F.col("es_json") & F.col("exito")).otherwise(
        (F.col("estado") == "ok") & F.col("exito"))
    return decoded.select(
        "request_id", "pos", "attempt", "caller_token", "rechazada", F.coalesce(ok, F.lit(False)).alias("ok"))


class RequestProgressStream:
    """Per-request progress kept under ``base`` (state table plus checkpoint)."""

    def __init__(self, spark: SparkSession, tables: Tables, base: str):
        self.spark = spark
        self.tables = tables
        self.base = base.rstrip("/")
        self.outcomes = VersionedTable(spark, f"{self.base}/answer_outcomes")
        self.arrival = LatestArrival(spark, f"{self.base}/latest_arrival")

    def _live(self) -> DataFrame:
        return self.arrival.without_expired(rq.accepted(self.tables.requests))

    def _handle(self, batch: DataFrame, batch_id: int) -> None:
        self.arrival.note(batch)
        rows = answer_outcomes(batch, self.tables.requests)
        if self.outcomes.exists():
            rows = rows.unionByName(self.outcomes.read())
        kept = dimension_join(rows, self._live().select("request_id"), "request_id", "left_semi")
        # A batch that is replayed after a failure adds the same rows again.
        self.outcomes.write_version(kept.dropDuplicates(RESPONSE_KEY))

    def run(self, source: str, files_per_batch: int | None = None) -> None:
        run_to_end(file_stream(self.spark, LOOKUP_RESPONSES, source, files_per_batch), self._handle,
                   f"{self.base}/checkpoint")

    def report(self) -> DataFrame:
        """The status report as of the latest answer that arrived."""
        t = self.tables
        rows = self.outcomes.read() if self.outcomes.exists() else self.spark.createDataFrame([], OUTCOME)
        missing = rq.missing_batch_plates(rq.explode_keys(t.requests), t.failed_batches, rows).select(
            "request_id", F.lit(False).alias("ok"))
        counts = final_attempts(rows).select("request_id", "ok").unionByName(missing).groupBy("request_id").agg(
            F.count_if("ok").alias("_ok"), F.count_if(~F.col("ok")).alias("_failed"))
        c, e = F.coalesce("_ok", F.lit(0)), F.coalesce("_failed", F.lit(0))
        return self._live().join(counts, "request_id", "left").select(
            "request_id", F.col("n_keys").cast("int").alias("total"),
            (c + e).cast("bigint").alias("procesados"), c.cast("bigint").alias("consultados"),
            e.cast("bigint").alias("errores"),
            F.col("submitted_at").alias("iniciado"), F.col("finished_at").alias("finalizado"),
            rq.status_columns().alias("status"), F.col("fatal_error").alias("error"))


def stream_request_progress(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                            source: str | None = None) -> DataFrame:
    """Stream the captured answers and return the progress report at the end."""
    job = RequestProgressStream(spark, Tables(spark, tables_dir), out_dir or work_dir(spark, "progress_stream"))
    job.run(source or table_path(tables_dir, "lookup_responses"))
    return job.report()
