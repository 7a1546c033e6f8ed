"""Jobs without reference SQL against plain-Python versions over the tables."""

import csv
import datetime as dt
import hashlib
import io
import re
import json
import zipfile

import pyarrow.parquet as pq
import pytest

from ledgerlake.plans import ingest, warehouse
from ledgerlake.sources.csvtext import NULL_TOKENS
from tests.compare import rows_of_spark

SUFFIXES = ["_dataset.csv", "_dataset.zip", ".csv", ".zip"]
EXPECTED = ingest.EXPECTED_COLUMNS


def table_of(name):
    for s in SUFFIXES:
        if name.endswith(s):
            return name[: -len(s)]
    return name


def landing_model(folder):
    """Listed files with hash, table and parsed CSV (None when unreadable)."""
    files = []
    for r in pq.read_table(f"{folder}/landing_files.parquet").to_pylist():
        name = r["path"].rsplit("/", 1)[-1]
        if not (name.endswith(".csv") or name.endswith(".zip")):
            continue
        data, parsed = r["content"], None
        try:
            if name.endswith(".zip"):
                with zipfile.ZipFile(io.BytesIO(data)) as z:
                    members = z.infolist()
                    data = z.read(members[0]) if len(members) == 1 else b""
            lines = [l for l in csv.reader(io.StringIO(data.decode("utf-8-sig"), newline="")) if l] if data else []
            if lines:
                header, body = lines[0], lines[1:]
                rows = [[(None if v == "" or v in NULL_TOKENS else v) for v in (rec + [""] * len(header))[: len(header)]] for rec in body]
                parsed = (header, rows)
        except (zipfile.BadZipFile, UnicodeDecodeError):
            parsed = None
        clean = [re.sub("dataset", "", re.sub("dataset", "", h.lower())).strip("_") for h in parsed[0]] if parsed else None
        valid = bool(clean) and len(set(clean)) == len(clean) and all(clean)
        files.append(
            {
                "path": r["path"],
                "name": name,
                "table": table_of(name),
                "hash": hashlib.sha256(r["content"]).hexdigest(),
                "parsed": parsed,
                "clean": clean,
                "valid": valid,
                "modified_at": r["modified_at"],
            }
        )
    return sorted(files, key=lambda f: f["path"].encode())


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    import os

    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def test_zip_scan(spark, folder):
    expected = set()
    for f in landing_model(folder):
        if f["name"].endswith(".zip") and f["parsed"]:
            header, rows = f["parsed"]
            for i, row in enumerate(rows, start=1):
                expected |= {(f["path"], i, h, v) for h, v in zip(header, row)}
    assert set(rows_of_spark(ingest.zip_csv_scan(spark, folder))) == expected


def test_normalize_columns(spark, folder):
    expected = set()
    for f in landing_model(folder):
        if f["parsed"]:
            for i, (raw, clean) in enumerate(zip(f["parsed"][0], f["clean"]), start=1):
                expected.add((f["path"], i, raw, clean, f["valid"]))
    assert set(rows_of_spark(ingest.normalize_columns(spark, folder))) == expected


def _ledger(folder):
    return pq.read_table(f"{folder}/processed_files.parquet").to_pylist()


def test_add_lineage(spark, folder):
    known = {r["file_hash"] for r in _ledger(folder)}
    first = {}
    for f in landing_model(folder):
        if f["hash"] not in known and f["hash"] not in first:
            first[f["hash"]] = f
    run = ingest.EXAMPLE_RUN_TIME.isoformat(sep=" ")
    expected = {
        (f["path"], i, run, f["name"], f["hash"])
        for f in first.values()
        if f["parsed"]
        for i in range(1, len(f["parsed"][1]) + 1)
    }
    assert set(rows_of_spark(ingest.add_lineage(spark, folder))) == expected


def test_schema_drift(spark, folder):
    expected = set()
    for f in landing_model(folder):
        if f["parsed"] and f["table"] in EXPECTED:
            actual, want = set(f["clean"]), set(EXPECTED[f["table"]])
            missing = tuple(sorted(want - actual))
            expected.add((f["path"], f["table"], tuple(sorted(actual - want)), missing, not missing))
    assert set(rows_of_spark(ingest.check_schema_drift(spark, folder))) == expected


def test_volume_anomaly(spark, folder):
    history = {}
    for r in _ledger(folder):
        history.setdefault(table_of(r["file_name"]), []).append(r["row_count"])
    expected = set()
    for f in landing_model(folder):
        if not f["parsed"]:
            continue
        n = len(f["parsed"][1])
        counts = history.get(f["table"])
        mean = sum(counts) / len(counts) if counts else None
        dev = abs(n - mean) / mean if mean else None
        expected.add((f["path"], f["table"], n, round(mean, 6) if mean is not None else None,
                      round(dev, 6) if dev is not None else None, dev is None or dev <= 0.5))
    assert set(rows_of_spark(ingest.check_volume_anomaly(spark, folder))) == expected


def test_ingest_outcomes(spark, folder):
    known = {r["file_hash"] for r in _ledger(folder)}
    seen, stopped, expected = set(), False, set()
    for f in landing_model(folder):
        if stopped:
            outcome = "pending"
        elif f["hash"] in known or f["hash"] in seen:
            outcome = "skipped"
        elif not f["parsed"]:
            outcome, stopped = "failed", True
        else:
            outcome = "loaded"
        seen.add(f["hash"])
        rows = len(f["parsed"][1]) if outcome == "loaded" else 0
        expected.add((f["path"], f["table"], f["hash"], outcome, rows))
    assert set(rows_of_spark(ingest.ingest_landing_files(spark, folder))) == expected


def test_rebuild_from_bronze(spark, folder):
    times = {r["file_hash"]: r["processed_at"] for r in _ledger(folder)}
    first = {}
    for f in landing_model(folder):
        if f["hash"] not in first:
            first[f["hash"]] = f
    expected = {
        (f["table"], h, len(f["parsed"][1]), (times.get(h) or ingest.EXAMPLE_RUN_TIME).isoformat(sep=" "))
        for h, f in first.items()
        if f["parsed"]
    }
    assert set(rows_of_spark(ingest.rebuild_from_bronze(spark, folder))) == expected


def test_latest_per_key_one_row_from_latest_load(spark, folder):
    staged = rows_of_spark(warehouse.stg_orders(spark, folder))
    latest = {}
    for r in staged:
        if r[0] is not None:
            latest[r[0]] = max(latest.get(r[0], r[8]), r[8])
    got = rows_of_spark(warehouse.latest_per_key(spark, folder))
    assert sorted(r[0] for r in got) == sorted(latest)
    assert all(r[8] == latest[r[0]] for r in got)
    assert set(got) <= set(staged)


def model_outcomes(folder):
    known = {r["file_hash"] for r in _ledger(folder)}
    seen, stopped, out = set(), False, []
    for f in landing_model(folder):
        if stopped:
            outcome = "pending"
        elif f["hash"] in known or f["hash"] in seen:
            outcome = "skipped"
        elif not f["parsed"]:
            outcome, stopped = "failed", True
        else:
            outcome = "loaded"
        seen.add(f["hash"])
        out.append({**f, "outcome": outcome, "rows": len(f["parsed"][1]) if outcome == "loaded" else 0})
    return out


def test_silver_snapshot(spark, folder):
    last = {}
    for f in model_outcomes(folder):
        if f["outcome"] == "loaded":
            last[f["table"]] = f
    expected = {(t, f["path"], f["rows"]) for t, f in last.items()}
    assert set(rows_of_spark(ingest.silver_snapshot(spark, folder))) == expected


def test_file_ledger(spark, folder):
    ledger = _ledger(folder)
    next_id = max(r["file_id"] for r in ledger) + 1
    loaded = [f for f in model_outcomes(folder) if f["outcome"] == "loaded"]
    run = ingest.EXAMPLE_RUN_TIME.isoformat(sep=" ")
    expected = {(next_id + i, f["name"], f["hash"], run, f["rows"]) for i, f in enumerate(loaded)}
    assert set(rows_of_spark(ingest.file_ledger(spark, folder))) == expected


def test_bronze_archive_and_audit(spark, folder):
    outcomes = model_outcomes(folder)
    day = ingest.EXAMPLE_RUN_TIME.strftime("%Y-%m-%d")
    expected = {(f["path"], f"bronze/{day}/{f['hash']}/{f['name']}") for f in outcomes if f["outcome"] == "loaded"}
    assert set(rows_of_spark(ingest.bronze_archive(spark, folder))) == expected
    audit = {
        (f["path"], f"ingest_{f['table']}", "SUCCESS" if f["outcome"] == "loaded" else "FAILED", f["rows"], f["outcome"] == "failed")
        for f in outcomes
        if f["outcome"] in ("loaded", "failed")
    }
    assert set(rows_of_spark(ingest.job_audit(spark, folder))) == audit


def test_raw_append(spark, folder):
    counts = {}
    for t in ["customers", "orders", "order_items", "order_payments"]:
        for r in pq.read_table(f"{folder}/raw_{t}.parquet", columns=["_metadata_file_hash"]).to_pylist():
            key = (t, r["_metadata_file_hash"])
            counts[key] = counts.get(key, 0) + 1
    for f in model_outcomes(folder):
        if f["outcome"] == "loaded" and f["rows"]:
            counts[(f["table"], f["hash"])] = f["rows"]
    expected = {(t, h, n) for (t, h), n in counts.items()}
    assert set(rows_of_spark(ingest.raw_append(spark, folder))) == expected


def test_stream_file_arrival_outcomes(spark, small):
    from ledgerlake.streaming import files as file_streams

    known = {r["file_hash"] for r in _ledger(small)}
    seen, expected = set(), set()
    for f in sorted(landing_model(small), key=lambda f: (f["modified_at"], f["path"].encode())):
        if f["hash"] in known or f["hash"] in seen:
            outcome = "skipped"
        elif not f["parsed"]:
            outcome = "failed"
        else:
            outcome = "loaded"
        seen.add(f["hash"])
        expected.add((f["path"], f["table"], f["hash"], outcome, len(f["parsed"][1]) if outcome == "loaded" else 0))
    assert set(rows_of_spark(file_streams.stream_file_arrival(spark, small))) == expected


def test_unreadable_zips(spark, folder):
    expected = {f["path"] for f in landing_model(folder) if f["name"].endswith(".zip") and not f["parsed"]}
    assert {r.path for r in ingest.unreadable_zips(spark, folder).collect()} == expected
