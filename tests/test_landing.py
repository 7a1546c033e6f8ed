"""Landing files: CSV splitting, names, scans, and ingestion invariants."""

import csv
import datetime as dt
import hashlib
import io
import os
import zipfile

import pyarrow.parquet as pq
import pytest

from ledgerlake.functions.names import clean_column_name_expr
from ledgerlake.plans import ingest
from ledgerlake.sources import landing as ld
from ledgerlake.sources.csvtext import NULL_TOKENS, UnreadableFile, parse_file, split_records
from tests.compare import rows_of_spark


def test_split_records_dialect():
    text = 'a,b,c\r\n1,"x ""q"" y",\n2,"line\nbreak",NA\n3,"NA",""\n\n'
    records = split_records(text)
    assert records[1] == [("1", False), ('x "q" y', True), ("", False)]
    assert records[2] == [("2", False), ("line\nbreak", True), ("NA", False)]
    assert records[3] == [("3", False), ("NA", True), ("", True)]
    assert len(records) == 4


def test_header_cleaning(spark):
    cases = {"DATASET_seller": "seller", "a_dataset_b": "a__b", "datdatasetaset": "", " Zip Code_": " zip code", "___": ""}
    names = spark.createDataFrame([(c,) for c in cases], "name string")
    assert {r[0]: r[1] for r in names.select("name", clean_column_name_expr("name")).collect()} == cases


def test_damaged_zip_is_reported():
    packed = io.BytesIO()
    with zipfile.ZipFile(packed, "w", zipfile.ZIP_DEFLATED) as archive:
        archive.writestr("a.csv", "a,b\n" + "1,2\n" * 500)
    # Deliberately damaged inside the compressed data.
    data = bytearray(packed.getvalue())
    data[40:60] = b"\xff" * 20
    with pytest.raises(UnreadableFile):
        parse_file(bytes(data), True)


def brute_scan(folder):
    """Records of listed CSV files with Python's csv module; a null token or
    empty text is NULL (the files hold no quoted null tokens)."""
    out = set()
    for row in pq.read_table(f"{folder}/landing_files.parquet").to_pylist():
        name = row["path"].rsplit("/", 1)[-1]
        if not name.endswith(".csv") or not row["content"]:
            continue
        lines = [r for r in csv.reader(io.StringIO(row["content"].decode("utf-8-sig"), newline="")) if r]
        if not lines:
            continue
        header = lines[0]
        for i, rec in enumerate(lines[1:], start=1):
            for j, col in enumerate(header):
                v = rec[j] if j < len(rec) else None
                out.add((row["path"], i, col, None if v is None or v == "" or v in NULL_TOKENS else v))
    return out


@pytest.mark.parametrize("scale", ["small", "odd"])
def test_csv_scan_matches_python_csv(spark, request, scale):
    folder = request.getfixturevalue(scale)
    got = set(rows_of_spark(ingest.csv_scan(spark, folder)))
    assert got == brute_scan(folder)


@pytest.mark.parametrize("scale", ["small", "odd"])
def test_fingerprint_equals_hashlib(spark, request, scale):
    folder = request.getfixturevalue(scale)
    expected = {
        (r["path"], hashlib.sha256(r["content"]).hexdigest(), len(r["content"]))
        for r in pq.read_table(f"{folder}/landing_files.parquet").to_pylist()
    }
    assert set(rows_of_spark(ingest.file_fingerprint(spark, folder))) == expected


def test_manifest_rules(spark):
    rows = [(p, dt.datetime(2024, 1, 1), 1, b"x") for p in [
        "landing/d/1/orders_dataset.csv", "landing/d/2/ORDERS.CSV", "landing/d/3/notes.txt",
        "landing/d/4/order payments.csv", "landing/d/5/items_dataset.zip", "landing/d/6/x.csv.zip",
    ]]
    df = spark.createDataFrame(rows, "path string, modified_at timestamp_ntz, size_bytes bigint, content binary")
    got = {r.path.rsplit("/", 1)[-1]: r.table_name for r in ld.landing_manifest(df).collect()}
    assert got == {"orders_dataset.csv": "orders", "order payments.csv": "order payments",
                   "items_dataset.zip": "items", "x.csv.zip": "x.csv"}


def _zip(members: dict) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        for name, data in members.items():
            z.writestr(name, data)
    return buf.getvalue()


def _write(root, rel, data: bytes):
    path = os.path.join(root, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as f:
        f.write(data)


# Made-up landing files for the tests below; ids and values are invented.
ORDERS = b"order_id,customer_id,order_status\no1,c1,delivered\no2,c2,shipped\n"
REORDERED = b'Order_Status,ORDER_ID_Dataset,customer_id\r\n"line\nbreak",o3,c3\r\n'


@pytest.fixture()
def landing_dir(tmp_path):
    root = tmp_path / "landing"
    _write(root, "d1/a/orders_dataset.csv", ORDERS)
    _write(root, "d1/b/orders copy.csv", ORDERS)
    _write(root, "d2/a/orders.csv", REORDERED)
    _write(root, "d2/b/order_items.csv", b"order_id,order_item_id\n")
    _write(root, "d2/c/customers_dataset.zip", _zip({"customers.csv": b"customer_id\nk1\n"}))
    _write(root, "d3/a/notes.txt", b"ignored")
    return str(root)


def test_ingest_folder_rules_and_rerun(spark, tmp_path, landing_dir):
    lake = ingest.Lake(spark, str(tmp_path / "lake"))
    run = dt.datetime(2024, 3, 1, 12, 0)
    landing = ld.read_landing_folder(spark, landing_dir)
    out = {r.path: (r.outcome, r.rows_loaded) for r in ingest.ingest(lake, landing, run, landing_dir).collect()}
    assert out == {
        "landing/d1/a/orders_dataset.csv": ("loaded", 2),
        "landing/d1/b/orders copy.csv": ("skipped", 0),
        "landing/d2/a/orders.csv": ("loaded", 1),
        "landing/d2/b/order_items.csv": ("loaded", 0),
        "landing/d2/c/customers_dataset.zip": ("loaded", 1),
    }
    orders = {r.order_id: (r.order_status, r._metadata_source_file) for r in lake.read_raw("orders").collect()}
    assert orders == {"o1": ("delivered", "orders_dataset.csv"), "o2": ("shipped", "orders_dataset.csv"),
                      "o3": ("line\nbreak", "orders.csv")}
    ledger = lake.logs.read("processed_files").collect()
    assert sorted((r.file_id, r.row_count) for r in ledger) == [(1, 2), (2, 1), (3, 0), (4, 1)]
    # loaded files moved to the dated archive, the skipped copy stays
    assert not os.path.exists(os.path.join(landing_dir, "d1/a/orders_dataset.csv"))
    assert os.path.exists(os.path.join(landing_dir, "d1/b/orders copy.csv"))
    digest = hashlib.sha256(ORDERS).hexdigest()
    assert os.path.exists(os.path.join(str(tmp_path / "lake"), f"bronze/2024-03-01/{digest}/orders_dataset.csv"))
    # the same bytes again (still in landing under another name) add nothing
    again = ingest.ingest(lake, ld.read_landing_folder(spark, landing_dir), run, landing_dir)
    assert {r.outcome for r in again.collect()} == {"skipped"}
    assert lake.read_raw("orders").count() == 3
    audit = lake.logs.read("audit_jobs").collect()
    assert sorted(r.job_name for r in audit) == ["ingest_customers", "ingest_order_items", "ingest_orders", "ingest_orders"]


def test_failed_zip_stops_the_run(spark, tmp_path):
    root = tmp_path / "landing"
    _write(root, "a/customers_dataset.zip", _zip({"a.csv": b"x\n1\n", "b.csv": b"x\n2\n"}))
    _write(root, "b/orders.csv", ORDERS)
    lake = ingest.Lake(spark, str(tmp_path / "lake"))
    out = {r.path: r.outcome for r in ingest.ingest(lake, ld.read_landing_folder(spark, str(root)), dt.datetime(2024, 1, 1), str(root)).collect()}
    assert out == {"landing/a/customers_dataset.zip": "failed", "landing/b/orders.csv": "pending"}
    assert os.path.exists(root / "a/customers_dataset.zip")
    [audit] = lake.logs.read("audit_jobs").collect()
    assert audit.status == "FAILED" and audit.error_message


def test_crash_between_raw_and_ledger_then_retry(spark, tmp_path, monkeypatch):
    root = tmp_path / "landing"
    _write(root, "a/orders.csv", ORDERS)
    lake = ingest.Lake(spark, str(tmp_path / "lake"))
    landing = ld.read_landing_folder(spark, str(root))
    original = ingest.MetadataLogs.append

    def crash_on_ledger(self, name, df):
        if name == "processed_files":
            raise RuntimeError("stopped before the ledger write")
        return original(self, name, df)

    monkeypatch.setattr(ingest.MetadataLogs, "append", crash_on_ledger)
    with pytest.raises(RuntimeError):
        ingest.ingest(lake, landing, dt.datetime(2024, 1, 1))
    monkeypatch.setattr(ingest.MetadataLogs, "append", original)
    assert lake.read_raw("orders").count() == 2
    ingest.ingest(lake, landing, dt.datetime(2024, 1, 2))
    assert lake.read_raw("orders").count() == 2
    assert lake.logs.read("processed_files").count() == 1


@pytest.mark.parametrize("scale", ["small"])
def test_unseen_files_one_per_content(spark, request, scale):
    folder = request.getfixturevalue(scale)
    files = pq.read_table(f"{folder}/landing_files.parquet").to_pylist()
    known = {r["file_hash"] for r in pq.read_table(f"{folder}/processed_files.parquet").to_pylist()}
    best = {}
    for r in files:
        name = r["path"].rsplit("/", 1)[-1]
        if not (name.endswith(".csv") or name.endswith(".zip")):
            continue
        h = hashlib.sha256(r["content"]).hexdigest()
        if h in known:
            continue
        if h not in best or r["path"].encode() < best[h].encode():
            best[h] = r["path"]
    got = {r.path for r in ingest.unseen_files(spark, folder).collect()}
    assert got == set(best.values())


def test_schema_drift_flags_missing_columns(spark, small):
    rows = {r.path: r for r in ingest.check_schema_drift(spark, small).collect()}
    assert all(r.passed == (len(r.missing_columns) == 0) for r in rows.values())
    assert rows and all(r.table_name in ingest.EXPECTED_COLUMNS for r in rows.values())



def test_append_new_columns_keeps_every_row(spark, small):
    from ledgerlake.plans import warehouse

    widened = warehouse.append_new_columns(spark, small)
    raw = pq.read_table(f"{small}/raw_order_payments.parquet").num_rows
    files = [
        r for r in pq.read_table(f"{small}/landing_files.parquet").to_pylist()
        if r["path"].rsplit("/", 1)[-1] in ("order_payments.csv", "order_payments_dataset.csv") and r["content"]
    ]
    records = sum(max(len([l for l in csv.reader(io.StringIO(r["content"].decode("utf-8-sig"), newline="")) if l]) - 1, 0) for r in files)
    assert widened.count() == raw + records
    assert widened.columns[-1] == "payment_channel"


def test_parse_file_edge_cases():
    header, rows = parse_file(b'\xef\xbb\xbfa,b\r\n1,"NA"\n  ,NULL\r\n', False)
    assert header == ["a", "b"]
    assert rows == [["1", "NA"], ["  ", None]]
    # A carriage return alone is text.
    assert parse_file(b"a,b\nx\ry,2\n", False)[1] == [["x\ry", "2"]]
    header, rows = parse_file(b"a,b,c\n1\n2,3,4,5\n", False)
    assert rows == [["1", None, None], ["2", "3", "4"]]
    assert parse_file(b"a,b\n", False) == (["a", "b"], [])
    for bad, is_zip in [(b"", False), (b"\n\n", False), (b"not a zip", True), (b"\xff\xfe\x00a", False)]:
        with pytest.raises(UnreadableFile):
            parse_file(bad, is_zip)


def test_landing_folder_keeps_special_names(spark, tmp_path):
    day = tmp_path / "landing" / "day"
    day.mkdir(parents=True)
    for name in ("a+b.csv", "50%off.csv"):
        (day / name).write_text("a\n1\n")
    listed = {r.path for r in ld.read_landing_folder(spark, str(tmp_path / "landing")).collect()}
    assert listed == {"landing/day/a+b.csv", "landing/day/50%off.csv"}
