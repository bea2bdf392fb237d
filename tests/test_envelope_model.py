"""Reply envelopes of sync and tag requests against a Python model.

Envelopes are compared as parsed JSON (numbers as decimals), so spacing and
trailing zeros do not matter, but order, keys and nulls do.
"""

from __future__ import annotations

import json
import re
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from test_decode_model import js_text, truthy
from test_ingest_model import _extract
from test_properties import cents_rule
from tollspark.plans import responses

# Leading JavaScript blanks, then the longest plain decimal number.
_LEADING = re.compile("^[\t\n\x0b\x0c\r \u00a0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000\ufeff]*" r"([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+))")
UNEXPECTED = "Error inesperado en la consulta"


def _lenient(text):
    found = _LEADING.match(text) if text is not None else None
    return Decimal(found.group(1)).quantize(Decimal("0.01")) if found else None


def _final(by_attempt):
    rows = {}
    for a, r in by_attempt.items():
        try:
            payload, parsed = (json.loads(r["body"]), True) if r["body"] is not None else (None, False)
        except ValueError:
            payload, parsed = None, False
        obj = payload if isinstance(payload, dict) else {}
        message = (js_text(obj.get("message")) or "").lower()
        refused = obj.get("success") is False and "recaptcha" in message and "inválido" in message
        rows[a] = (r, parsed, obj, refused)
    limit = 0 if next(iter(by_attempt.values()))["caller_token"] else 2
    usable = {a: d for a, d in rows.items() if 0 <= a <= limit}
    if not usable:
        return None
    open_ = sorted(a for a, d in usable.items() if not d[3])
    return usable[open_[0]] if open_ else usable[max(usable)]


def model(tables_dir: str, mode: str) -> dict:
    reqs = {r["request_id"]: r for r in pq.read_table(f"{tables_dir}/lookup_requests.parquet").to_pylist()
            if r["mode"] == mode and r["keys"] and (mode != "sync" or len(r["keys"]) <= 5)}
    endpoint = "/tag/" if mode == "tag" else "/placa"
    attempts = {}
    for r in pq.read_table(f"{tables_dir}/lookup_responses.parquet").to_pylist():
        req = reqs.get(r["request_id"])
        if req is not None and endpoint in r["endpoint"] and 0 <= r["pos"] < len(req["keys"]):
            attempts.setdefault((r["request_id"], r["pos"]), {}).setdefault(r["attempt"], r)
    out = {rid: ([], []) for rid in reqs}
    for (rid, pos), by_attempt in sorted(attempts.items()):
        final = _final(by_attempt)
        if final is None:
            continue
        r, parsed, obj, _ = final
        key = r["lookup_key"]
        if mode == "tag":
            if parsed and truthy(obj.get("success")):
                numero = js_text(obj.get("numero"))
                out[rid][0].append({"panapass": numero if numero is not None else key,
                                    "saldo": _lenient(js_text(obj.get("saldo")))})
            else:
                out[rid][1].append({"panapass": key,
                                    "error": js_text(obj.get("message")) if parsed else UNEXPECTED})
            continue
        ok_status = r["http_status"] is not None and 200 <= r["http_status"] <= 299
        decoded = r["fetch_error"] is None and parsed and ok_status
        if decoded and truthy(obj.get("success")):
            balance = js_text(obj.get("balanceAmount"))
            saldo = cents_rule(balance) if balance not in (None, "") else (
                _extract(js_text(obj.get("message"))) or Decimal("0.00"))
            out[rid][0].append({"plate": key, "chkDefaulter": js_text(obj.get("chkDefaulter")),
                                "typeAccount": js_text(obj.get("typeAccount")), "saldo": saldo,
                                "adeudado": cents_rule(js_text(obj.get("totalAmount")))})
        else:
            out[rid][1].append({"plate": key, "error": js_text(obj.get("message")) if decoded else UNEXPECTED})
    return out


def _as_json(rows):
    return {r["request_id"]: (json.loads(r["consultados"], parse_float=Decimal),
                              json.loads(r["errores"], parse_float=Decimal),
                              r["n_consultados"], r["n_errores"]) for r in rows}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_sync_envelopes_match_model(spark, data_root, scratch, folder):
    tables = f"{data_root}/{folder}"
    got = _as_json(responses.sync_lookup_envelopes(spark, tables, out_dir=scratch).collect())
    expected = {rid: (ok, err, len(ok), len(err)) for rid, (ok, err) in model(tables, "sync").items()}
    assert got == expected
