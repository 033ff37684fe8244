"""Loading CSV deliveries of different layouts; all files are made up for the test."""

from __future__ import annotations

import datetime
import gzip
import os

import pytest

from drivewise.operators import ingest
from drivewise.plans import jobs
from drivewise.sources.deliveries import read_deliveries
from drivewise.sources.tables import DRIVE_DAY_SCHEMA

DAY = datetime.date(2026, 1, 2)
FILES = {
    "a.csv": 'date,serial_number,model,capacity_bytes,failure,smart_1_normalized,ingest_ts\n'
    '2026-01-02,007,"M, ""x""\nline two",5,0,100,2026-01-03 04:05:06.000007\n'
    '2026-01-02,A1, M  ,,,,2026-01-03 00:00:00\n'
    '2026-01-02,A2,"",5,0,,\n',
    "sub/b.csv": 'serial_number,failure,unknown,model,date\r\nB1,1,zz,Ünï,2026-01-02\r\nB1,1,yy,Ünï,2026-01-02\r\nB2,0,,"a\r\nb",2026-01-02\r\n',
    "bad.csv": "date,serial_number,failure,smart_9_raw\n2026-01-02,C1,zero,1\n2026,C2,0,1\n2026-01-02,C3,0,99999999999999999999\n2026-01-02,C4\n2026-02-30,C5,0,1\n2026-01-02,C6,0,12\n",
    "header.csv": "date,serial_number\n",
    "nothing.csv": "",
    "notes.txt": "date,serial_number\n2026-01-02,X\n",
}


@pytest.fixture
def folder(tmp_path):
    os.mkdir(tmp_path / "sub")
    for name, content in FILES.items():
        (tmp_path / name).write_bytes(content.encode())
    return str(tmp_path)


def test_columns_follow_each_header_and_texts_stay(spark, folder):
    rows, unreadable = read_deliveries(spark, folder)
    assert rows.schema == DRIVE_DAY_SCHEMA
    got = {x.serial_number: x for x in rows.collect()}
    assert rows.count() == 7 and set(got) == {"007", "A1", "A2", "B1", "B2", "C6"}
    assert got["007"].model == 'M, "x"\nline two' and got["007"].ingest_ts == datetime.datetime(2026, 1, 3, 4, 5, 6, 7)
    assert got["A1"].model == " M  " and got["A1"].capacity_bytes is None and got["A2"].model == "" and got["A2"].ingest_ts is None
    assert got["B1"].date == DAY and got["B1"].failure == 1 and got["B1"].model == "Ünï" and got["B2"].model == "a\r\nb"
    assert {(x.serial_number, x.reason) for x in unreadable.collect()} == {
        ("C1", "unreadable_failure"), ("C2", "unreadable_date"), ("C3", "unreadable_smart_9_raw"), ("C4", "broken_record"), ("C5", "unreadable_date"),
    }
    assert {x.failure for x in unreadable.where("serial_number = 'C1'").collect()} == {"zero"}


def test_compressed_files_are_read_too(spark, tmp_path):
    (tmp_path / "a.csv.gz").write_bytes(gzip.compress(FILES["a.csv"].encode()))
    rows, unreadable = read_deliveries(spark, str(tmp_path))
    assert {x.serial_number for x in rows.collect()} == {"007", "A1", "A2"} and unreadable.isEmpty()


def test_files_are_parsed_once(spark, folder, tmp_path):
    rows, unreadable = read_deliveries(spark, folder, stored=str(tmp_path / "delivered"))
    for part in (rows, unreadable):
        assert part.inputFiles() and all("/delivered/" in x for x in part.inputFiles())


def test_deliveries_are_curated(spark, folder, tmp_path):
    got = jobs.ingest_csv_deliveries(spark, folder, str(tmp_path / "out"))
    assert sorted(x.serial_number for x in got.collect()) == ["007", "A1", "A2", "B1", "B2", "C6"]
    assert spark.read.parquet(str(tmp_path / "out" / "unreadable")).count() == 5


def test_an_unknown_arrival_is_the_earliest(spark):
    old, new = datetime.datetime(2026, 1, 3), datetime.datetime(2026, 1, 4)
    rows = [("a", DAY, 0, 1, None), ("a", DAY, 0, 2, old), ("b", DAY, 0, 1, None), ("b", DAY, 0, 2, None), ("c", DAY, 0, 3, None), ("c", DAY, 0, 3, None), ("d", DAY, 0, 1, new), ("d", DAY, 0, 2, old)]
    schema = "serial_number string, date date, failure long, smart_9_raw long, ingest_ts timestamp_ntz"
    kept, quarantine = ingest.curate(spark.createDataFrame(rows, schema))
    assert {(x.serial_number, x.smart_9_raw) for x in kept.collect()} == {("a", 2), ("c", 3), ("d", 1)}
    assert [x.serial_number for x in quarantine.collect()] == ["b", "b"]
