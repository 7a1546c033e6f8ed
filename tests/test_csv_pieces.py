"""CSV files read in pieces give the same records as files parsed whole."""

import random

import pytest

from ledgerlake.sources import landing as ld
from ledgerlake.sources.csvpieces import ends_inside, parse_csv_folder


def rows(parsed):
    return {(r.path, r.record_number): None if r.fields is None else tuple(r.fields) for r in parsed.collect()}


def made_up_file(seed: int, records: int) -> bytes:
    """Records with quotes, line breaks inside fields, null tokens, blank lines and odd widths."""
    r = random.Random(seed)
    values = ["1", "", '""', "NA", '"NA"', 'a"b', '"say ""hi"", then\nleave"', '"x\r\n\r\ny,"', "é ü", '"a"b', '"\n"', "'", '","']
    end = r.choice(["\n", "\r\n"])
    body = [",".join(r.choices(values, k=r.choice([1, 3, 3, 3, 5]))) + end * r.choice([1, 1, 1, 2]) for _ in range(records)]
    return ("n,text,\"last one\"" + end + "".join(body)).encode()


@pytest.mark.parametrize("piece_bytes", ["64b", "1000b", "128m"])
def test_pieces_equal_whole_files(spark, tmp_path, piece_bytes):
    folder = tmp_path / "landing"
    (folder / "day 1+2").mkdir(parents=True)
    for k, records in enumerate([0, 1, 30, 400]):
        (folder / "day 1+2" / f"a%20 {k}.csv").write_bytes(made_up_file(k, records))
    long_field = '"' + "line, of a long field\n" * 300 + '"'
    (folder / "long.csv").write_bytes(f"﻿a,b\n1,{long_field}\n2,x".encode())
    (folder / "empty.csv").write_bytes(b"")
    (folder / "blank.csv").write_bytes(b"\n\r\n")
    (folder / "latin.csv").write_bytes(b"a,b\n" + b"1,2\n" * 100 + b"\xe9,2\n")
    (folder / "other.txt").write_bytes(b"a,b\n1,2\n")
    settings = {"spark.sql.files.maxPartitionBytes": piece_bytes, "spark.sql.files.openCostInBytes": "1b"}
    before = {key: spark.conf.get(key) for key in settings}
    whole = ld.parse_landing(ld.read_landing_folder(spark, str(folder)).where("path like '%.csv'"))
    expected = rows(whole)
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        parsed = parse_csv_folder(spark, str(folder))
        assert rows(parsed) == expected
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


def test_unclosed_field_makes_a_file_unreadable(spark, tmp_path):
    folder = tmp_path / "landing"
    folder.mkdir()
    (folder / "open.csv").write_bytes(b'a,b\n1,"never closed\n2,3\n')
    (folder / "late.csv").write_bytes(b'a,b\n1,"two\nlines" and more\n2,3\n')
    found = parse_csv_folder(spark, str(folder)).collect()
    assert {(r.path, r.record_number, r.fields) for r in found} == {("landing/open.csv", -1, None), ("landing/late.csv", -1, None)}
    assert all(r.error for r in found)


def test_state_at_line_ends():
    assert ends_inside('1,"a', False) and ends_inside('b""', True) and ends_inside('b",2,"', True)
    assert not (ends_inside('b"', True) or ends_inside('1,a"b', False) or ends_inside('"a"b,2', False) or ends_inside("", False))
