"""Captcha refusals, error diagnostics and tag answers, rebuilt in plain Python
from the captured texts."""

from __future__ import annotations

import re
from decimal import ROUND_HALF_UP, Decimal

import pytest

from compare import normalized, spark_rows
from test_decode_model import js_text, parse, truthy
from tollspark.plans import columns, responses


@pytest.fixture(params=["sf0.01", "odd"])
def tables(request, data_root):
    return f"{data_root}/{request.param}"


def _answers(spark, tables, path):
    """Each different answer of an endpoint, whether it is JSON, and its fields."""
    for row in spark.read.parquet(f"{tables}/lookup_responses.parquet").distinct().collect():
        if path in (row["endpoint"] or ""):
            is_json, payload = parse(row["body"])
            yield row, is_json, payload if isinstance(payload, dict) else {}


def _leading_number(text):
    found = re.match(r"\s*([+-]?(\d+(\.\d*)?|\.\d+))", text or "", re.ASCII)
    return Decimal(found[1]).quantize(Decimal("0.01"), ROUND_HALF_UP) if found else None


def test_captcha_refusals(spark, tables):
    expected = []
    for r, _, fields in _answers(spark, tables, "/placa"):
        message = (js_text(fields.get("message")) or "").lower()
        refused = fields.get("success") is False and "recaptcha" in message and "inválido" in message
        expected.append((r["request_id"], r["pos"], r["attempt"], refused))
    assert {row[3] for row in expected} == {True, False}
    assert spark_rows(columns.flag_rejected_responses(spark, tables)) == normalized(expected)


def test_error_diagnostics(spark, tables):
    expected = []
    for r in spark.read.parquet(f"{tables}/session_events.parquet").distinct().collect():
        payload = (r["message"] or "").partition("PLACA_HTTP_DEBUG|")[2]
        if r["kind"] != "error" or not payload:
            continue
        _, fields = parse(payload)
        if isinstance(fields, dict):
            values = [fields.get(f) for f in ("endpoint", "status", "contentType", "bodyPreview", "fetchError")]
            expected.append((r["session_id"], r["seq"], *values, None))
        else:
            expected.append((r["session_id"], r["seq"], *[None] * 5, payload))
    assert expected and spark_rows(columns.failure_diagnostics(spark, tables)) == normalized(expected)


def test_tag_answers_and_their_outcomes(spark, tables):
    decoded, outcomes = [], []
    for r, is_json, fields in _answers(spark, tables, "/tag/"):
        key, asked = (r["request_id"], r["pos"]), r["lookup_key"]
        if not is_json:
            decoded.append((*key, asked, "error", *[None] * 4))
            outcomes.append((*key, asked, "error", None, "Error inesperado en la consulta"))
            continue
        success = truthy(fields.get("success"))
        balance, message, number = (js_text(fields.get(f)) for f in ("saldo", "message", "numero"))
        number = asked if number is None else number
        decoded.append((*key, asked, "ok", success, balance, message, number))
        outcomes.append((*key, number, "consultado", _leading_number(balance), None) if success
                        else (*key, asked, "error", None, message))
    assert decoded and spark_rows(responses.tag_response_decode(spark, tables)) == normalized(decoded)
    assert spark_rows(responses.tag_outcome_split(spark, tables)) == normalized(outcomes)
