"""Batch ingest against a brute-force Python model of the same rules."""

from __future__ import annotations

import datetime as dt
import json
import re
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from compare import normalized, spark_rows
from test_decode_model import js_text, truthy
from test_properties import cents_rule
from tollspark.plans import ingest

# JavaScript's \s: ASCII blanks, Unicode space separators, line and paragraph
# separators and the byte-order mark.
_JS_SPACE = "[\t\n\x0b\x0c\r \u00a0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000\ufeff]"
_BALBOA = re.compile(rf"B/\.?{_JS_SPACE}*([0-9]+(?:[.,][0-9]{{1,2}})?)", re.IGNORECASE)


def _rows(path):
    return pq.read_table(path).to_pylist()


def _extract(message):
    if message is None:
        return None
    found = _BALBOA.search(message)
    return Decimal(found.group(1).replace(",", ".")).quantize(Decimal("0.01")) if found else None


def model(tables_dir: str) -> list[tuple]:
    requests = {r["request_id"]: r for r in _rows(f"{tables_dir}/lookup_requests.parquet")
                if r["keys"] and (r["mode"] == "bulk" or (r["mode"] == "sync" and len(r["keys"]) <= 5))}
    plates = {}
    for v in _rows(f"{tables_dir}/vehicles.parquet"):
        if v["plate"] is not None:
            plates[v["plate"]] = min(plates.get(v["plate"], v["id"]), v["id"])
    attempts: dict[tuple, dict[int, dict]] = {}
    for r in _rows(f"{tables_dir}/lookup_responses.parquet"):
        req = requests.get(r["request_id"])
        if req is None or "/placa" not in r["endpoint"] or not 0 <= r["pos"] < len(req["keys"]):
            continue
        attempts.setdefault((r["request_id"], r["pos"]), {}).setdefault(r["attempt"], r)
    out = []
    for (rid, pos), by_attempt in attempts.items():
        decoded = {}
        for a, r in by_attempt.items():
            try:
                payload = json.loads(r["body"]) if r["body"] is not None else None
                parsed = r["body"] is not None
            except ValueError:
                payload, parsed = None, False
            message = js_text(payload.get("message")) if isinstance(payload, dict) else None
            refused = (isinstance(payload, dict) and payload.get("success") is False
                       and "recaptcha" in (message or "").lower() and "inválido" in (message or "").lower())
            decoded[a] = (r, parsed, payload, refused)
        limit = 0 if next(iter(by_attempt.values()))["caller_token"] else 2
        usable = {a: d for a, d in decoded.items() if 0 <= a <= limit}
        if not usable:
            continue
        open_ = sorted(a for a, d in usable.items() if not d[3])
        r, parsed, payload, _ = usable[open_[0]] if open_ else usable[max(usable)]
        ok_status = r["http_status"] is not None and 200 <= r["http_status"] <= 299
        if r["fetch_error"] is not None or not parsed or not ok_status or not isinstance(payload, dict):
            continue
        if not truthy(payload.get("success")):
            continue
        balance = js_text(payload.get("balanceAmount"))
        if balance is not None and balance != "":
            saldo = cents_rule(balance)
        else:
            saldo = _extract(js_text(payload.get("message"))) or Decimal("0.00")
        started = r["batch_started_at"]
        fecha = None
        if started is not None:
            started = started.replace(tzinfo=None) if started.tzinfo else started
            fecha = started.replace(microsecond=started.microsecond // 1000 * 1000) - dt.timedelta(hours=5)
        out.append((rid, pos, plates.get(r["lookup_key"]), r["lookup_key"], js_text(payload.get("chkDefaulter")),
                    js_text(payload.get("typeAccount")), saldo, cents_rule(js_text(payload.get("totalAmount"))),
                    fecha, True, None, fecha.strftime("%H:%M") if fecha else None))
    return normalized(out)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_bulk_ingest_matches_model(spark, data_root, scratch, folder):
    tables = f"{data_root}/{folder}"
    stored = ingest.bulk_lookup_ingest(spark, tables, out_dir=scratch).drop("id")
    assert spark_rows(stored) == model(tables)
