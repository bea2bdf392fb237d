"""Audit jobs: request durations against SQL, plate variants against a model."""

from __future__ import annotations

import datetime as dt
import unicodedata

import pytest

from compare import duck, duck_rows, spark_rows
from tollspark.plans import audits


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_request_durations(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    assert spark_rows(audits.request_durations(spark, tables)) == duck_rows(
        duck(tables), audits.REQUEST_DURATIONS_SQL)


def _model(key: str) -> str:
    text = unicodedata.normalize("NFKC", key).strip()
    return "".join(ch for ch in text if not ch.isspace() and ch != "-").upper()


def test_plate_key_variants(spark, tmp_path):
    # Made-up register and requests for the test, with dirty keys.
    vehicles = [(1, "Auto 1", "AB1234", None), (2, "Auto 2", "CD5678", None), (3, "Auto 3", "EF-9012", None)]
    keys = ["AB1234", "ab1234", " AB-1234\t", "ＡＢ１２３４", "CD 5678", "ef9012", "ZZ0000", "", None, "CD5678"]
    now = dt.datetime(2025, 1, 1)
    folder = tmp_path / "tables"
    spark.createDataFrame(vehicles, "id bigint, auto_nombre string, plate string, creado_en timestamp_ntz") \
        .write.parquet(str(folder / "vehicles.parquet"))
    spark.createDataFrame([("r", "bulk", keys, False, now, now, None)],
                          "request_id string, mode string, keys array<string>, caller_token boolean, "
                          "submitted_at timestamp, finished_at timestamp, fatal_error string") \
        .write.parquet(str(folder / "lookup_requests.parquet"))
    got = sorted((r["pos"], r["plate"]) for r in audits.plate_key_variants(spark, str(folder)).collect())
    plates = {p for _, _, p, _ in vehicles}
    expected = sorted((pos, plate) for pos, key in enumerate(keys) if key is not None and key not in plates
                      for plate in plates if _model(key) and _model(key) == _model(plate))
    assert got == expected
