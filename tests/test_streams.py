"""Streaming jobs: equal to their batch jobs, and resumable without duplicates.

The input tables are re-cut into several files in arrival order (the same
rows, split for the test) and fed to the streams in two runs, so the second
run resumes from the first run's checkpoint.
"""

from __future__ import annotations

import datetime as dt
import os

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from compare import spark_rows
from tollspark.plans import ingest as batch_ingest
from tollspark.plans import sessions as batch_sessions
from tollspark.streaming.ingest import LookupIngestStream, stream_lookup_ingest
from tollspark.plans.responses import result_export_json
from tollspark.streaming.progress import RequestProgressStream
from tollspark.streaming.results import RequestResultsStream
from tollspark.streaming.tags import TagBalanceStream
from tollspark.plans.inputs import Tables
from tollspark.schemas import FAILED_BATCHES, LOOKUP_REQUESTS, LOOKUP_RESPONSES

SMALL = "sf0.001"


def _cut(tables_dir: str, name: str, order: str | None, parts: int, folder: str) -> list[str]:
    """Write the table's rows as ``parts`` files in ``order`` (file order if None)."""
    table = pq.read_table(f"{tables_dir}/{name}.parquet")
    if order:
        table = table.take(pc.sort_indices(table, sort_keys=[(order, "ascending")]))
    os.makedirs(folder, exist_ok=True)
    size = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = f"{folder}/part-{i:03d}.parquet"
        pq.write_table(table.slice(i * size, size), path)
        paths.append(path)
    return paths


def _feed(paths: list[str], landing: str, upto: int) -> None:
    """Move the first ``upto`` cut files into the folder the stream reads."""
    os.makedirs(landing, exist_ok=True)
    for path in paths[:upto]:
        target = f"{landing}/{os.path.basename(path)}"
        if not os.path.exists(target):
            os.link(path, target)


def test_tag_stream_equals_batch(spark, data_root, scratch):
    tables = f"{data_root}/{SMALL}"
    paths = _cut(tables, "tag_pages", "captured_at", 3, f"{scratch}/cut")
    job = TagBalanceStream(spark, f"{scratch}/job")
    _feed(paths, f"{scratch}/in", 2)
    job.run(f"{scratch}/in", files_per_batch=1)
    _feed(paths, f"{scratch}/in", 3)
    job.run(f"{scratch}/in", files_per_batch=1)
    assert spark_rows(job.summary()) == spark_rows(batch_sessions.tag_balance_summary(spark, tables))
    assert job.page_rows().count() == spark.read.parquet(f"{tables}/tag_pages.parquet").count()


def test_ingest_stream_equals_batch_and_resumes(spark, data_root, scratch):
    tables = f"{data_root}/{SMALL}"
    paths = _cut(tables, "lookup_responses", "ingested_at", 3, f"{scratch}/cut")
    job = LookupIngestStream(spark, Tables(spark, tables), f"{scratch}/job")
    _feed(paths, f"{scratch}/in", 1)
    job.run(f"{scratch}/in", files_per_batch=1)
    _feed(paths, f"{scratch}/in", 3)
    job.run(f"{scratch}/in", files_per_batch=1)
    job.run(f"{scratch}/in", files_per_batch=1)
    stored = job.stored()
    batch = batch_ingest.bulk_lookup_ingest(spark, tables, out_dir=f"{scratch}/batch")
    assert spark_rows(stored.drop("id", "creado_en", "actualizado_en")) == spark_rows(batch.drop("id"))
    ids = [r["id"] for r in stored.select("id").collect()]
    log_top = spark.read.parquet(f"{tables}/lookup_log.parquet").agg(F.max("id")).first()[0]
    assert len(ids) == len(set(ids)) and min(ids) > log_top


def test_registered_ingest_stream_reads_the_table(spark, data_root, scratch):
    tables = f"{data_root}/{SMALL}"
    out = stream_lookup_ingest(spark, tables, out_dir=scratch)
    batch = batch_ingest.bulk_lookup_ingest(spark, tables, out_dir=f"{scratch}/batch")
    assert spark_rows(out.drop("id")) == spark_rows(batch.drop("id"))


def _overlapping(spark, data_root, scratch):
    """The tables with every request unfinished, and their answers dealt to
    five files that all cover the same time."""
    source, tables = f"{data_root}/{SMALL}", f"{scratch}/tables"
    for name in ("vehicles", "lookup_log", "failed_batches", "lookup_responses"):
        os.makedirs(tables, exist_ok=True)
        os.symlink(f"{source}/{name}.parquet", f"{tables}/{name}.parquet")
    spark.read.parquet(f"{source}/lookup_requests.parquet").withColumn(
        "finished_at", F.lit(None).cast("timestamp")).write.parquet(f"{tables}/lookup_requests.parquet")
    answers = pq.read_table(f"{source}/lookup_responses.parquet")
    os.makedirs(f"{scratch}/cut")
    paths = [f"{scratch}/cut/part-{k}.parquet" for k in range(5)]
    for k, path in enumerate(paths):
        pq.write_table(answers.take(list(range(k, answers.num_rows, 5))), path)
    return tables, paths


def _by_attempt(tables, folder, attempts):
    """Answers dealt to one file per attempt, in the order of ``attempts``."""
    answers = pq.read_table(f"{tables}/lookup_responses.parquet")
    os.makedirs(folder)
    paths = []
    for k, attempt in enumerate(attempts):
        paths.append(f"{folder}/part-{k}.parquet")
        pq.write_table(answers.filter(pc.equal(answers["attempt"], attempt)), paths[-1])
    return paths


@pytest.mark.parametrize("attempts", [[0, 1, 2], [2, 1, 0]])
def test_ingest_stream_remembers_decided_keys_across_runs(spark, data_root, scratch, attempts):
    """Some keys fail for good at attempt 0 and succeed at attempt 1, which must not be stored,
    whichever comes first. Every file is read by a job that starts anew."""
    tables = f"{data_root}/odd"
    paths = _by_attempt(tables, f"{scratch}/cut", attempts)
    for upto in (1, 2, 3):
        _feed(paths, f"{scratch}/in", upto)
        job = LookupIngestStream(spark, Tables(spark, tables), f"{scratch}/job")
        job.run(f"{scratch}/in", files_per_batch=1)
        ids = [r["id"] for r in job.stored().select("id").collect()]
        assert ids and len(ids) == len(set(ids))
    batch = batch_ingest.bulk_lookup_ingest(spark, tables, out_dir=f"{scratch}/batch")
    assert spark_rows(job.stored().drop("id", "creado_en", "actualizado_en")) == spark_rows(batch.drop("id"))


def test_progress_expires_by_answers_that_match_nothing(spark, data_root, scratch):
    """Made-up requests that finished at 12:02; the stream's latest answer, at 17:00, belongs to none."""
    tables = f"{scratch}/tables"
    noon = dt.datetime(2026, 3, 1, 12, 2)
    requests = [("done", "bulk", ["A"], False, noon, noon, None), ("dead", "bulk", ["A"], False, noon, noon, "boom"),
                ("runs", "bulk", ["A"], False, noon, None, None)]
    spark.createDataFrame(requests, LOOKUP_REQUESTS).write.parquet(f"{tables}/lookup_requests.parquet")
    spark.createDataFrame([], FAILED_BATCHES).write.parquet(f"{tables}/failed_batches.parquet")
    job = RequestProgressStream(spark, Tables(spark, tables), f"{scratch}/job")
    shown = []
    for k, (names, at) in enumerate([(["done", "dead", "runs"], noon), (["nobody"], noon.replace(hour=17))]):
        rows = [(name, 0, "A", 0, False, at, at, "/api/placa", 200, "application/json", '{"success":true}', None, at)
                for name in names]
        spark.createDataFrame(rows, LOOKUP_RESPONSES).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        job.run(f"{scratch}/in")
        shown.append({(r["request_id"], r["consultados"]) for r in job.report().collect()})
    assert shown == [{("done", 1), ("dead", 1), ("runs", 1)}, {("dead", 1), ("runs", 1)}]
    assert {r[0] for r in job.outcomes.read().select("request_id").collect()} == {"dead", "runs"}


def test_tag_summary_before_any_page(spark, scratch):
    row = TagBalanceStream(spark, f"{scratch}/job").summary().first()
    assert (row["consultas"], row["con_saldo"], row["total_texto"], row["promedio_texto"]) == (0, 0, "B/.0.00", "B/.0.00")


def test_ingest_stream_equals_batch_on_odd_rows(spark, data_root, scratch):
    tables = f"{data_root}/odd"
    paths = _cut(tables, "lookup_responses", "ingested_at", 2, f"{scratch}/cut")
    job = LookupIngestStream(spark, Tables(spark, tables), f"{scratch}/job")
    _feed(paths, f"{scratch}/in", 2)
    job.run(f"{scratch}/in", files_per_batch=1)
    batch = batch_ingest.bulk_lookup_ingest(spark, tables, out_dir=f"{scratch}/batch")
    assert spark_rows(job.stored().drop("id", "creado_en", "actualizado_en")) == spark_rows(batch.drop("id"))


def test_partial_results_grow_to_the_exported_documents(spark, data_root, scratch):
    tables, paths = _overlapping(spark, data_root, scratch)
    job = RequestResultsStream(spark, Tables(spark, tables), f"{scratch}/results")
    done = []
    for upto in (3, 5):
        _feed(paths, f"{scratch}/in", upto)
        job.run(f"{scratch}/in", files_per_batch=1)
        rows = job.report().collect()
        done.append(sum(r["procesados"] for r in rows))
    assert 0 < done[0] < done[1]
    exported = {r["request_id"]: r["documento"] for r in result_export_json(spark, tables, f"{scratch}/export").collect()}
    assert rows and all(exported[r["request_id"]] == f'{{"consultados":{r["consultados"]},"errores":{r["errores"]}}}'
                        for r in rows)
