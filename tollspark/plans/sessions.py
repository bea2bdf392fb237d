"""Session-log and tag-page jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollspark.operators import sessions as ss
from tollspark.operators import tags as tg
from tollspark.operators.responses import RESPONSE_KEY, decode_payload, is_tag_endpoint, tag_outcomes, with_tag_status
from tollspark.plans.inputs import Tables
from tollspark.session import work_dir


def session_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ss.session_metrics(Tables(spark, tables_dir).session_events)


def error_streaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ss.error_streaks(Tables(spark, tables_dir).session_events)


def session_health(spark: SparkSession, tables_dir: str,
                   policy: ss.RecyclePolicy = ss.RecyclePolicy(), force: bool = False) -> DataFrame:
    return ss.session_health(Tables(spark, tables_dir).session_events, policy, force)


def session_recycle_points(spark: SparkSession, tables_dir: str,
                           policy: ss.RecyclePolicy = ss.RecyclePolicy()) -> DataFrame:
    """When each session should have been recycled, sessions that ran on without limits included."""
    t = Tables(spark, tables_dir)
    return ss.recycle_points(t.session_events.unionByName(t.long_session_events), policy)


def session_recycle_decision(spark: SparkSession, tables_dir: str, sessions: list[str | None] | None = None,
                             now: dt.datetime | None = None, force: bool = False,
                             policy: ss.RecyclePolicy = ss.RecyclePolicy()) -> DataFrame:
    """Whether to restart each of ``sessions`` at the time ``now``, and why.

    By default every session on record is judged at the time of the latest event,
    with the empty id as an example of one that does not exist.
    """
    t = Tables(spark, tables_dir)
    events = t.session_events.unionByName(t.long_session_events)
    asked = spark.createDataFrame([(s,) for s in ([""] if sessions is None else sessions)], "session_id string")
    if sessions is None:
        asked = asked.unionByName(events.select("session_id"))
    # One value to the Spark driver.
    at = F.lit(now) if now else F.lit(events.agg(F.unix_micros(F.max("ts"))).first()[0])
    return ss.recycle_decisions(events, asked, at if now else F.timestamp_micros(at), policy, force)


def tag_page_balances(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per-page balances; their summary is written alongside."""
    balances = tg.page_balances(Tables(spark, tables_dir).tag_pages)
    tg.balance_summary(balances).write.mode("errorifexists").parquet(
        out_dir or work_dir(spark, "tag_balance_summary"))
    return balances


def tag_balance_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tg.balance_summary(tg.page_balances(Tables(spark, tables_dir).tag_pages))


def tag_latest_balances(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Latest known balance of every toll tag, from pages and answers. All
    readings are written as a history, other captures aside with their reason."""
    t = Tables(spark, tables_dir)
    answers = decode_payload(t.responses.filter(is_tag_endpoint(F.col("endpoint")))).dropDuplicates(RESPONSE_KEY)
    captures = tg.balance_captures(t.tag_pages, tag_outcomes(with_tag_status(answers), "captured_at")).checkpoint()
    base = out_dir or work_dir(spark, "tag_latest_balances")
    readings = captures.filter(F.col("motivo").isNull()).drop("motivo")
    readings.write.mode("errorifexists").parquet(f"{base}/readings")
    captures.filter(F.col("motivo").isNotNull()).write.mode("errorifexists").parquet(f"{base}/without_reading")
    return tg.latest_balances(readings)
