"""Properties: no key lost, results independent of partitioning, and the
cents rule against a plain Python model on generated values."""

from __future__ import annotations

import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from compare import spark_rows
from tollspark.functions.amounts import normalize_amount
from tollspark.operators import reports
from tollspark.operators.responses import decode_payload, final_attempts, is_plate_endpoint, plate_outcomes
from tollspark.sources.tables import read_table

# JavaScript blanks: ASCII whitespace, Unicode spaces, line separators, byte-order mark.
_BLANKS = "\t\n\x0b\x0c\r \u00a0\u1680\u2028\u2029\u202f\u205f\u3000\ufeff" + "".join(
    chr(c) for c in range(0x2000, 0x200B))
_NUMBER = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")


def cents_rule(raw: str | None) -> Decimal:
    """The cents rule written plainly: the reading the Spark expression must match."""
    if raw is None:
        return Decimal("0.00")
    text = raw.strip(_BLANKS).replace(",", ".")
    if not _NUMBER.fullmatch(text):
        return Decimal("0.00")
    try:
        value = Decimal(text)
    except InvalidOperation:
        return Decimal("0.00")
    if value.copy_abs() >= Decimal("1e20"):
        return Decimal("0.00")
    if "." not in raw and "," not in raw:
        value = value / 100
    return value.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)


_pieces = st.sampled_from(["0", "1", "2", "5", "9", "12", "25", "50", "100", "1550", ".", ",", "-", "+",
                           "e", "E", "3", " ", "\t", "\u00a0", "x", "d", "005"])
_raw = st.one_of(st.none(), st.lists(_pieces, max_size=7).map("".join))


@settings(max_examples=15, deadline=None)
@given(st.lists(_raw, min_size=1, max_size=40))
def test_cents_rule_matches_model(spark_session_for_hypothesis, values):
    df = spark_session_for_hypothesis.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    got = {r["i"]: r["m"] for r in df.select("i", normalize_amount(F.col("v")).alias("m")).collect()}
    for i, v in enumerate(values):
        assert got[i] == cents_rule(v), repr(v)


def test_outcome_split_loses_no_key(spark, data_root):
    responses = read_table(spark, f"{data_root}/odd", "lookup_responses")
    plate = responses.filter(is_plate_endpoint(F.col("endpoint")))
    finals = final_attempts(decode_payload(plate))
    outcomes = plate_outcomes(finals)
    keys = {(r["request_id"], r["pos"]) for r in finals.select("request_id", "pos").collect()}
    rows = outcomes.select("request_id", "pos", "resultado").collect()
    assert len(rows) == len(keys) == len({(r[0], r[1]) for r in rows})
    assert {r[2] for r in rows} <= {"consultado", "error"}


def test_reports_do_not_depend_on_partitioning(spark, data_root):
    tables = f"{data_root}/odd"
    log = read_table(spark, tables, "lookup_log")
    vehicles = read_table(spark, tables, "vehicles")
    shuffled = log.repartition(13, "placa")
    for job in (reports.batch_stats, reports.global_stats):
        assert spark_rows(job(shuffled)) == spark_rows(job(log))
    for job in (reports.plate_history, reports.vehicle_latest_balance, reports.batch_plates):
        assert spark_rows(job(shuffled, vehicles.repartition(3))) == spark_rows(job(log, vehicles))


def test_cents_rule_extremes(spark):
    values = ["1e1200100", "1e-1200100", "-1e19", "99999999999999999999", "9999999999999999999", "1e19,5"]
    df = spark.createDataFrame(list(enumerate(values)), "i int, v string")
    got = {r["i"]: r["m"] for r in df.select("i", normalize_amount(F.col("v")).alias("m")).collect()}
    assert [got[i] for i in range(len(values))] == [cents_rule(v) for v in values]
