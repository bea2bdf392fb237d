"""Cleaning rules on small built rows, including odd values."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tollspark.functions.amounts import exact_mean, extract_amount, lenient_amount, normalize_amount
from tollspark.functions.clock import hhmm_label, iso_local_text, to_local_time
from tollspark.functions.errors import classify_error
from tollspark.operators.responses import decode_payload, with_amounts

# balanceAmount as written in a JSON body -> cleaned amount (cents rule).
# The bodies built from these values are made up for the test.
NORMALIZE = [
    ('"2550"', "25.50"), ('"25.50"', "25.50"), ('"25,50"', "25.50"), ('"25"', "0.25"),
    ('"25.0"', "25.00"), ("25.0", "0.25"), ("25.50", "25.50"), ("1e3", "10.00"), ('"1e3"', "10.00"),
    ('"-150"', "-1.50"), ('"\\t100\\n"', "1.00"), ('".5"', "0.50"), ('"1,234"', "1.23"),
    ('"1,234.56"', "0.00"), ('"1.005"', "1.01"), ('"12d"', "0.00"), ('"Infinity"', "0.00"),
    ('""', "0.00"), ("null", "0.00"), ('"0x1F"', "0.00"), ('"1e25"', "0.00"), ('"\\u00a012\\u3000"', "0.12"),
]


def _amount_rows(spark, values):
    bodies = [(i, f'{{"success": true, "balanceAmount": {v}}}') for i, (v, _) in enumerate(values)]
    df = spark.createDataFrame(bodies, "i int, body string")
    return {r["i"]: r for r in decode_payload(df).withColumn(
        "monto", normalize_amount(F.col("balance_amount"))).collect()}


def test_normalize_amounts(spark):
    got = _amount_rows(spark, NORMALIZE)
    for i, (raw, expected) in enumerate(NORMALIZE):
        assert got[i]["monto"] == Decimal(expected), raw


def test_numbers_render_as_javascript_text(spark):
    values = [("25.0", "25"), ("1e3", "1000"), ("25.50", "25.5"), ("1e21", "1e+21"), ("1.5e-7", "1.5e-7"),
              ('"25.0"', "25.0"), ("null", None), ("true", "true")]
    got = _amount_rows(spark, values)
    for i, (raw, expected) in enumerate(values):
        assert got[i]["balance_amount"] == expected, raw


@pytest.mark.parametrize("text,expected", [
    ("Saldo B/. 12.50", "12.50"), ("b/7", "7.00"), ("B/.3,5", "3.50"), ("B/.12.345", "12.34"),
    ("B/. 1,234.56", "1.23"), ("B/.1.00 y B/.2.00", "1.00"), ("B/. -4.00", None), ("sin monto", None),
    (None, None),
])
def test_extract_amounts(spark, text, expected):
    row = spark.createDataFrame([(text,)], "m string").select(extract_amount(F.col("m")).alias("x")).first()
    assert row["x"] == (Decimal(expected) if expected else None)


@pytest.mark.parametrize("text,expected", [
    ("25.50", "25.50"), ("2550", "2550.00"), ("25,50", "25.00"), ("12abc", "12.00"), ("B/.5", None),
    ("  7.", "7.00"), ("-3.456", "-3.46"), (".5", "0.50"), ("", None),
])
def test_lenient_tag_amounts(spark, text, expected):
    row = spark.createDataFrame([(text,)], "m string").select(lenient_amount(F.col("m")).alias("x")).first()
    assert row["x"] == (Decimal(expected) if expected else None)


def test_balance_falls_back_to_message_only_when_absent(spark):
    bodies = [
        '{"success": true, "balanceAmount": "", "message": "B/. 4.00"}',
        '{"success": true, "balanceAmount": " ", "message": "B/. 4.00"}',
        '{"success": true, "balanceAmount": "abc", "message": "B/. 4.00"}',
        '{"success": true, "balanceAmount": 0, "message": "B/. 4.00"}',
        '{"success": true, "message": "sin monto"}',
    ]
    df = spark.createDataFrame(list(enumerate(bodies)), "i int, body string")
    got = {r["i"]: (r["saldo"], r["fuente"]) for r in with_amounts(decode_payload(df)).collect()}
    assert got == {0: (Decimal("4.00"), "message"), 1: (Decimal("0.00"), "balanceAmount"),
                   2: (Decimal("0.00"), "balanceAmount"), 3: (Decimal("0.00"), "balanceAmount"),
                   4: (Decimal("0.00"), "none")}


def test_truthiness_and_refusals(spark):
    bodies = [
        '{"success": false, "message": "reCAPTCHA inválido"}',
        '{"success": false, "message": "recaptcha invalido"}',
        '{"success": "false", "message": "reCAPTCHA inválido"}',
        '{"success": 0, "message": "x"}',
        '{"success": "0"}',
        "<html>not json</html>",
        '{"success": true} trailing',
    ]
    df = spark.createDataFrame(list(enumerate(bodies)), "i int, body string")
    got = {r["i"]: (r["exito"], r["rechazada"], r["es_json"]) for r in decode_payload(df).collect()}
    assert got[0] == (False, True, True)
    assert got[1] == (False, False, True)
    assert got[2] == (True, False, True)
    assert got[3][0] is False and got[4][0] is True
    assert got[5][2] is False and got[6][2] is False


def test_local_time_and_labels(spark):
    rows = [(dt.datetime(2025, 10, 4, 9, 30, 45, 123456),), (dt.datetime(2025, 10, 4, 23, 59, 59, 999999),),
            (dt.datetime(2025, 1, 1, 3, 0, 0),)]
    df = spark.createDataFrame(rows, "ts timestamp")
    local = to_local_time(F.col("ts"))
    got = df.select(local.alias("l"), hhmm_label(local).alias("h"), iso_local_text(local).alias("iso")).collect()
    assert [r["h"] for r in got] == ["04:30", "18:59", "22:00"]
    assert got[0]["l"] == dt.datetime(2025, 10, 4, 4, 30, 45, 123000)
    assert got[1]["iso"] == "2025-10-04T18:59:59.999-05:00"
    assert got[2]["l"] == dt.datetime(2024, 12, 31, 22, 0)


def test_labels_do_not_depend_on_session_zone(spark):
    df = spark.createDataFrame([(dt.datetime(2025, 10, 4, 9, 30, 45),)], "ts timestamp")
    before = df.select(hhmm_label(to_local_time(F.col("ts")))).first()[0]
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        instant = spark.sql("SELECT TIMESTAMP'2025-10-04 18:30:45' AS ts")
        after = instant.select(hhmm_label(to_local_time(F.col("ts")))).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert before == after == "04:30"


@pytest.mark.parametrize("message,expected", [
    ("reCAPTCHA invalid timeout", "recaptcha_invalid"), ("Navigation failed", "navigation"),
    ("waiting for networkidle", "navigation"), (None, "generic"), ("boom", "generic"),
])
def test_classify_errors(spark, message, expected):
    row = spark.createDataFrame([(message,)], "m string").select(classify_error(F.col("m"))).first()
    assert row[0] == expected


def test_exact_mean_rounds_half_away_from_zero(spark):
    df = spark.createDataFrame([(Decimal("2.01"), 2), (Decimal("-2.01"), 2), (Decimal("3.00"), 3),
                                (Decimal("0.00"), 0)], "t decimal(20,2), n long")
    got = [r[0] for r in df.select(exact_mean(F.col("t"), F.col("n"))).collect()]
    assert got == [Decimal("1.01"), Decimal("-1.01"), Decimal("1.00"), None]
