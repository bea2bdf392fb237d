"""Answer decoding against a plain-Python reading of the same bodies.

Python's json module plays JavaScript's JSON.parse; the model renders field
values the way String(value) does and applies JavaScript truthiness.
"""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from tollspark.functions.jsvalues import with_parsed
from tollspark.operators.responses import decode_payload


def js_text(value):
    """String(value) for JSON scalars; None for missing or null."""
    if value is None:
        return None
    if isinstance(value, str):
        return value
    if isinstance(value, bool):
        return "true" if value else "false"
    if isinstance(value, int):
        return str(value)
    if isinstance(value, float):
        if value == int(value) and abs(value) < 1e21:
            return str(int(value))
        text = repr(value)
        if "e" in text:
            mantissa, exponent = text.split("e")
            exponent = int(exponent)
            return f"{mantissa}e{'+' if exponent > 0 else '-'}{abs(exponent)}"
        return text
    return None


def truthy(value) -> bool:
    if isinstance(value, str):
        return value != ""
    return not (value is None or value is False or value == 0)


def parse(body):
    if body is None:
        return False, None
    try:
        return True, json.loads(body)
    except ValueError:
        return False, None


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_decoding_matches_python_model(spark, data_root, folder):
    answers = spark.read.parquet(f"{data_root}/{folder}/lookup_responses.parquet").select("body").distinct()
    rows = decode_payload(answers).select(
        "body", "es_json", "es_objeto", "exito", "message", "balance_amount", "total_amount").collect()
    mismatches = []
    for r in rows:
        ok, payload = parse(r["body"])
        expected = {"es_json": ok, "es_objeto": ok and isinstance(payload, dict)}
        if expected["es_objeto"]:
            expected["exito"] = truthy(payload.get("success"))
            for column, field in (("message", "message"), ("balance_amount", "balanceAmount"),
                                  ("total_amount", "totalAmount")):
                value = payload.get(field)
                if not isinstance(value, (dict, list)):
                    expected[column] = js_text(value)
        mismatches += [(column, r[column], value) for column, value in expected.items() if r[column] != value]
    assert mismatches == []


def test_bodies_are_one_document_as_json_parse_reads_them(spark):
    """Made-up bodies: what JSON.parse accepts, and what it refuses."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    good = ['{"success":true}', ' [1,2] ', "12", '"x"', "true", "null", '{"success":true,"success":true}']
    bad = ['{"success":true}{"x":1}', "12 x", "1,2", '1,"end"', "", "{", "<html>", "[1]]"]
    rows = spark.createDataFrame([(b,) for b in good + bad], "body string")
    found = [r[0] for r in with_parsed(rows, "body", "parsed").select(F.col("parsed").isNotNull()).collect()]
    assert found == [True] * len(good) + [False] * len(bad)
