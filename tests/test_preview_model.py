"""Single lookup previews against a Python model."""

from __future__ import annotations

import re
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from compare import normalized, spark_rows
from test_decode_model import js_text, truthy
from test_envelope_model import _final
from test_ingest_model import _extract
from test_properties import cents_rule
from tollspark.plans import responses

# JavaScript blanks: ASCII whitespace, Unicode spaces, line separators, byte-order mark.
_BLANK = "[\t\n\x0b\x0c\r \u00a0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000\ufeff]"


def _failure(r, parsed, obj) -> str:
    if r["fetch_error"] is not None:
        return r["fetch_error"]
    if not parsed:
        return re.sub(f"{_BLANK}+", " ", (r["body"] or "")[:1000]).strip(" ")
    detail = (js_text(obj.get("message")) if truthy(obj.get("message"))
              else js_text(obj.get("error")) if truthy(obj.get("error")) else "sin detalle")
    status = "null" if r["http_status"] is None else r["http_status"]
    return f"Error HTTP {status} consultando placa: {detail}"


def model(tables_dir: str) -> list[tuple]:
    blanks = re.compile(f"^{_BLANK}+|{_BLANK}+$")
    singles = {r["request_id"]: r for r in pq.read_table(f"{tables_dir}/lookup_requests.parquet").to_pylist()
               if r["mode"] == "single" and r["keys"] and r["keys"][0] is not None
               and blanks.sub("", r["keys"][0]) != ""}
    attempts = {}
    for r in pq.read_table(f"{tables_dir}/lookup_responses.parquet").to_pylist():
        if r["request_id"] in singles and r["pos"] == 0 and "/placa" in r["endpoint"]:
            attempts.setdefault(r["request_id"], {}).setdefault(r["attempt"], r)
    out = []
    for rid, by_attempt in attempts.items():
        final = _final(by_attempt)
        if final is None:
            continue
        r, parsed, obj, _ = final
        decoded = r["fetch_error"] is None and parsed and r["http_status"] is not None \
            and 200 <= r["http_status"] <= 299
        row = [rid, r["lookup_key"], r["captured_at"]]
        if decoded and truthy(obj.get("success")):
            balance = js_text(obj.get("balanceAmount"))
            saldo = cents_rule(balance) if balance not in (None, "") else (
                _extract(js_text(obj.get("message"))) or Decimal("0.00"))
            row += [200, js_text(obj.get("chkDefaulter")), js_text(obj.get("typeAccount")), saldo,
                    cents_rule(js_text(obj.get("totalAmount"))), None, r["body"]]
        elif decoded:
            message = js_text(obj.get("message")) if truthy(obj.get("message")) else "Error en la consulta"
            row += [422, None, None, None, None, message, r["body"]]
        else:
            row += [500, None, None, None, None, _failure(r, parsed, obj), None]
        out.append((*row, False))
    return normalized(out)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_single_preview_matches_model(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    assert spark_rows(responses.single_lookup_preview(spark, tables)) == model(tables)
