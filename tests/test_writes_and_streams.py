"""Jobs that write: CSV round trip, warehouse gate, and streams across restarts."""

from __future__ import annotations

import os
import re
import shutil
import tempfile
from decimal import Decimal

import pytest
from careops.sources import files
from careops.sources.files import read_csv, write_csv
from careops.sources.storage import stored
from careops.sources.tables import TABLES
from careops.operators import measures
from careops.streaming import jobs as streams
from tests.fixtures import PATIENTS, tiny_clinic, write_tiny_clinic


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.fixture(scope="module")
def folder(spark):
    path = tempfile.mkdtemp(prefix="careops-tiny-")
    write_tiny_clinic(spark, path)
    return path


def test_csv_round_trip_keeps_text_exactly(spark):
    # Made-up rows with commas, quotes, a line break and padding.
    odd = [
        ("P9", "Zoë", "O'Neil, Jr.", "F", "2000-01-01", "5550000009", 'Flat "B"\nRiver Rd', "2020-01-01",
         " CareOne ", "INS000009", None, 24, "Adult"),
        *PATIENTS,
    ]
    m = tiny_clinic(spark, patients=odd)
    out = tempfile.mkdtemp(prefix="careops-csv-") + "/patients"
    write_csv(m.patients, out)
    back = read_csv(spark, out, m.patients.schema)
    assert _rows(back) == _rows(m.patients)


def test_csv_marks_empty_text_apart_from_null(spark):
    import glob

    out = tempfile.mkdtemp(prefix="careops-csv-") + "/t"
    write_csv(spark.createDataFrame([("a", "", None)], "x string, y string, z string").coalesce(1), out)
    text = "".join(open(f).read() for f in glob.glob(f"{out}/*.csv"))
    assert text.splitlines()[1] == 'a,"",'


def _write(m, path):
    for t in TABLES:
        m.raw(t).write.parquet(f"{path}/{t}.parquet")
    return path


def test_incremental_load_survives_restarts(spark):
    src = tempfile.mkdtemp(prefix="careops-stream-src-")
    parts = tempfile.mkdtemp(prefix="careops-stream-parts-")
    m = tiny_clinic(spark)
    bills = m.raw_billing
    bills.where("bill_id <= 'B2'").coalesce(1).write.parquet(f"{parts}/part1")
    shutil.copy(next(p for p in _parquet_files(f"{parts}/part1")), f"{src}/billing-1.parquet")
    first = streams.incremental_billing_load(spark, src)
    assert first.count() == 2
    # A restart with no new file loads nothing again.
    assert streams.incremental_billing_load(spark, src).count() == 2
    bills.where("bill_id > 'B2'").union(bills.where("bill_id = 'B1'")).coalesce(1).write.parquet(f"{parts}/part2")
    shutil.copy(next(p for p in _parquet_files(f"{parts}/part2")), f"{src}/billing-2.parquet")
    final = streams.incremental_billing_load(spark, src)
    assert _rows(final) == _rows(m.billing.union(m.billing.where("bill_id = 'B1'")))


def test_blank_slicer_values(spark):
    m = tiny_clinic(spark)
    total = lambda **chosen: measures.evaluate_measures(
        m, ["total_appointments"], filters=chosen).first()["total_appointments"] or 0
    insurers = [r[0] for r in m.patients.select("insurance_provider").distinct().collect()]
    visits = m.appointments.join(m.patients.where("insurance_provider is null"), "patient_id").count()
    assert total(insurance_provider=[None]) == visits + m.appointments.join(m.patients, "patient_id", "left_anti").count()
    assert total(insurance_provider=[*insurers, None]) == total()


def _parquet_files(path):
    import glob

    return sorted(glob.glob(f"{path}/*.parquet"))


def test_ingest_raw_csv_export(spark):
    import os

    from careops.operators.cleaning import clean_billing
    from careops.sources.files import ingest_csv

    folder = tempfile.mkdtemp(prefix="careops-ingest-")
    # A made-up raw export: padded money header, quoted money with a comma, CRLF line ends.
    text = (
        "bill_id,patient_id,treatment_id,bill_date, amount ,payment_method,payment_status\r\n"
        'B1,P1,T1,2023-01-10," 1,000.00 ",Cash,Paid\r\n'
        "B2,P1,T2, 2023-02-05 , 200.00 ,Insurance,Pending\r\n"
    )
    with open(os.path.join(folder, "billing.csv"), "w", encoding="utf-8") as f:
        f.write(text)
    raw = ingest_csv(spark, folder, "billing")
    assert raw.columns[4] == "amount"
    typed = {r["bill_id"]: (r["amount"], r["bill_date"]) for r in clean_billing(raw).collect()}
    assert typed["B1"][0] == Decimal("1000.00")
    assert typed["B2"][0] == Decimal("200.00") and str(typed["B2"][1]) == "2023-02-05"


@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_large_exports_are_split_between_records(spark, end):
    # Made-up values with quotes, commas and line breaks, some longer than a block of the file.
    notes = ["plain", "", 'a "quoted" word', f"two{end}lines", f'"{end}{end},"', "x, y", f"long{end}" * 400, None, "é 語", '"']
    rows = [(f"T{i}", "A1", "ECG", notes[i % len(notes)], " 1,000.00 ", "2023-01-01") for i in range(500)]
    quoted = lambda v: "" if v is None else '"' + v.replace('"', '""') + '"' if any(c in v for c in ',"\r\n') else v
    path = tempfile.mkdtemp(prefix="careops-csv-")
    for name, part in (("a", rows[:450]), ("b", rows[450:]), ("c", [])):
        header = ["treatment_id", "appointment_id", "treatment_type", "description", " cost ", "treatment_date"]
        with open(f"{path}/{name}.csv", "w", encoding="utf-8", newline="") as f:
            f.write("".join(",".join(map(quoted, r)) + end for r in [header, *part]))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        df = files.ingest_csv(spark, path, "treatments")
        assert spark.read.text(path).rdd.getNumPartitions() > 50
        assert _rows(df) == sorted(((*r[:3], r[3] or None, *r[4:]) for r in rows), key=repr)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_csv_lines_stay_in_their_tasks(spark, capsys):
    # Made-up bills, some with a line break in a value; each batch holds fewer lines than a block of the file.
    methods = ["Cash", "Bank\ntransfer", 'a "new" way', "Cash", "x\n\ny"]
    path = tempfile.mkdtemp(prefix="careops-csv-")
    with open(f"{path}/billing.csv", "w", encoding="utf-8", newline="") as f:
        f.write("bill_id,patient_id,treatment_id,bill_date, amount ,payment_method,payment_status\r\n")
        for i in range(200):
            f.write(f'B{i},P1,T1,2023-01-10,5.00,"{methods[i % 5].replace(chr(34), chr(34) * 2)}",Paid\r\n')
    size = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(size)
    spark.conf.set(size, "7")
    try:
        df = files.ingest_csv(spark, path, "billing")
        assert {r["bill_id"]: r["payment_method"] for r in df.collect()} == {f"B{i}": methods[i % 5] for i in range(200)}
    finally:
        spark.conf.set(size, before)
    df.explain("formatted")
    nodes = capsys.readouterr().out.split("\n\n")
    moved = [node for node in nodes if re.match(r"\(\d+\) Exchange", node.strip())]
    assert moved and not any("value#" in node for node in moved)


def test_stored_tables_take_less_room_than_by_default(spark):
    df = spark.range(20000).selectExpr("id", "concat('B', id * 7919 % 20000) AS bill_id", "id % 977 AS amount").coalesce(1)
    path = tempfile.mkdtemp(prefix="careops-stored-")
    assert _rows(stored(df, f"{path}/stored")) == _rows(df)
    df.write.parquet(f"{path}/default")
    small, default = (sum(map(os.path.getsize, _parquet_files(f"{path}/{name}"))) for name in ("stored", "default"))
    assert small < 0.9 * default
