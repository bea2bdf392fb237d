"""Plate answer decoding (status and failure text) against a Python model."""

from __future__ import annotations

import json
import re

import pyarrow.parquet as pq
import pytest

from compare import normalized, spark_rows
from test_decode_model import js_text, truthy
from tollspark.plans import responses

_BLANK = "[\t\n\x0b\x0c\r \u00a0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000\ufeff]"


def model(tables_dir: str) -> list[tuple]:
    out = {}
    for r in pq.read_table(f"{tables_dir}/lookup_responses.parquet").to_pylist():
        if "/placa" not in r["endpoint"]:
            continue
        key = (r["request_id"], r["pos"], r["attempt"])
        body = r["body"]
        try:
            payload, parsed = (json.loads(body), True) if body is not None else (None, False)
        except ValueError:
            payload, parsed = None, False
        obj = payload if isinstance(payload, dict) else {}
        fields = [None] * 7
        if r["fetch_error"] is not None:
            estado, fallo = "fetch_failed", r["fetch_error"]
        elif not parsed:
            estado = "not_json"
            fallo = re.sub(f"{_BLANK}+", " ", (body or "")[:1000]).strip(" ")
        elif not (r["http_status"] is not None and 200 <= r["http_status"] <= 299):
            detail = (js_text(obj.get("message")) if truthy(obj.get("message"))
                      else js_text(obj.get("error")) if truthy(obj.get("error")) else "sin detalle")
            # A missing status prints as JavaScript prints null in a template.
            status = "null" if r["http_status"] is None else r["http_status"]
            estado, fallo = "http_error", f"Error HTTP {status} consultando placa: {detail}"
        else:
            estado, fallo = "ok", None
            fields = [js_text(obj.get("success")), truthy(obj.get("success"))] + [
                js_text(obj.get(f)) for f in ("message", "chkDefaulter", "typeAccount", "balanceAmount",
                                              "totalAmount")]
        out[key] = (*key, estado, fallo, *fields)
    return normalized(out.values())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_plate_decode_matches_model(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    assert spark_rows(responses.plate_response_decode(spark, tables)) == model(tables)
