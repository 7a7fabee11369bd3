"""Delivered-file parsing, and the stores that merge late readings batch by batch."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from wattscope.operators import daily as D
from wattscope.operators import store
from wattscope.sources.delivery import parse_lines, read_delivery_files
from wattscope.session import write_marker
from wattscope.sources.tables import clean_readings, read_readings

UTC = dt.timezone.utc

# Made-up delivery files for the test, with the kinds of damage real ones carry.
LINES = [
    ("a.csv", 1, "ID;horodate;valeur"),
    ("a.csv", 2, "100000000001;2024-03-31T00:30:00+01:00;1.500"),
    ("a.csv", 3, "100000000001;2024-03-31 03:00:00+02:00;0.000\r"),
    ("a.csv", 4, "100000000001;2024-03-31T01:00:00Z;NaN"),
    ("a.csv", 5, "100000000001;2024-03-31 02:00:00;"),
    ("a.csv", 6, "100000000001;31/03/2024 03:00;1.0"),
    ("a.csv", 7, "100000000001;2024-03-31T04:00:00+02:00;1,5"),
    ("a.csv", 8, "PDL100000000001;2024-03-31T04:00:00+02:00;1.5"),
    ("a.csv", 9, "100000000001;2024-03-31T04:00:00+02:00;1.5;2"),
    ("a.csv", 10, ""),
    ("a.csv", 11, "\r"),
    ("a.csv", 12, "x" * 300),
    ("a.csv", 13, "99999999999999999999;2024-03-31T04:00:00+02:00;1.5"),
    ("b.csv", 1, "\ufeffHORODATE; valeur ;id\r"),
    ("b.csv", 2, "2024-01-01T00:00:00+01:00;2.25;123456789012\r"),
    ("c.csv", 1, "ID;horodate"),
    ("c.csv", 2, "1;2024-01-01T00:00:00Z"),
]


@pytest.fixture(scope="module")
def parsed(spark):
    lines = spark.createDataFrame(LINES, "file_name string, line_no long, line string")
    typed, quarantine = parse_lines(lines)
    return {(r.file_name, r.line_no): r for r in typed.collect()}, {
        (r.file_name, r.line_no): r.reason for r in quarantine.collect()
    }


def test_valid_lines_become_utc_readings(parsed):
    typed, _ = parsed
    assert typed[("a.csv", 2)].ts == dt.datetime(2024, 3, 30, 23, 30)
    assert typed[("a.csv", 2)].power_kw == 1.5 and typed[("a.csv", 2)].meter_id == 100000000001
    assert typed[("a.csv", 3)].ts == dt.datetime(2024, 3, 31, 1, 0) and typed[("a.csv", 3)].power_kw == 0.0
    assert typed[("a.csv", 4)].power_kw is None and typed[("a.csv", 4)].ts == dt.datetime(2024, 3, 31, 1)
    assert typed[("a.csv", 5)].ts == dt.datetime(2024, 3, 31, 2) and typed[("a.csv", 5)].power_kw is None


def test_header_binds_by_name(parsed):
    typed, _ = parsed
    row = typed[("b.csv", 2)]
    assert (row.meter_id, row.power_kw, row.ts) == (123456789012, 2.25, dt.datetime(2023, 12, 31, 23))


def test_bad_lines_are_quarantined_and_empty_lines_skipped(parsed):
    typed, quarantine = parsed
    assert quarantine[("a.csv", 6)] == "bad time"
    assert quarantine[("a.csv", 7)] == "bad value"
    assert quarantine[("a.csv", 8)] == "bad id"
    assert quarantine[("a.csv", 9)] == "field count"
    assert quarantine[("a.csv", 12)] == "field count"
    assert quarantine[("a.csv", 13)] == "bad id"
    assert quarantine[("c.csv", 1)] == "bad header" and quarantine[("c.csv", 2)] == "bad header"
    assert ("a.csv", 10) not in typed and ("a.csv", 10) not in quarantine
    assert ("a.csv", 11) not in typed and ("a.csv", 11) not in quarantine
    assert len(typed) + len(quarantine) == len(LINES) - 2 - 2


def test_files_on_disk_read_whole(spark):
    folder = tempfile.mkdtemp(prefix="delivery-")
    with open(os.path.join(folder, "f1.csv"), "w", newline="") as f:
        f.write("ID;horodate;valeur\r\n1;2024-01-01T00:00:00Z;1.0\r\n")
    lines = read_delivery_files(spark, folder)
    typed, quarantine = parse_lines(lines)
    rows = typed.collect()
    assert len(rows) == 1 and rows[0].line_no == 2 and quarantine.count() == 0


def test_reduce_latest_prefers_latest_then_largest(spark):
    t = dt.datetime(2024, 1, 1, tzinfo=UTC)
    r1, r2 = dt.datetime(2024, 1, 2, tzinfo=UTC), dt.datetime(2024, 1, 3, tzinfo=UTC)
    rows = spark.createDataFrame(
        [(1, t, 5.0, r1), (1, t, None, r2), (1, t, 2.0, r2), (2, t, None, r1), (2, t, None, r1)],
        "meter_id long, ts timestamp, power_kw double, received_at timestamp",
    )
    got = {r.meter_id: (r.power_kw, r.received_at) for r in store.reduce_latest(rows).collect()}
    assert got[1][0] == 2.0 and got[2][0] is None


def test_upsert_equals_rule_on_whole_table(spark, sf_small):
    readings = read_readings(spark, sf_small)
    root = tempfile.mkdtemp(prefix="store-")
    s = store.ReadingStore(spark, root)
    cutoff = dt.datetime(2024, 7, 1, tzinfo=UTC)
    s.merge(readings.where(F.col("received_at") < F.lit(cutoff)), "initial")
    batches = store.arrival_batches(readings.where(F.col("received_at") >= F.lit(cutoff)), 3)
    for i, b in enumerate(batches):
        s.merge(b, f"b{i}")
    s.merge(batches[0], "again")
    s.merge(batches[1], "b1")
    want = store.reduce_latest(clean_readings(readings)).select(*store.READING_COLUMNS)
    got = s.read()
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_refresh_equals_full_rebuild(spark, sf_small):
    readings = read_readings(spark, sf_small)
    root = tempfile.mkdtemp(prefix="daily-store-")
    s = store.DailyStore(spark, root, buckets=4)
    cutoff = dt.datetime(2024, 7, 1, tzinfo=UTC)
    s.apply(readings.where(F.col("received_at") < F.lit(cutoff)), "initial")
    for i, b in enumerate(store.arrival_batches(readings.where(F.col("received_at") >= F.lit(cutoff)), 4)):
        s.apply(b, f"b{i}")
    want = D.build_daily(clean_readings(readings))
    got = s.read()
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0


def test_pending_batch_is_finished_on_restart(spark, sf_small, monkeypatch):
    # Keep the first store's staged copy so the test can replay it into a second store.
    monkeypatch.setattr(store, "remove_own_dir", lambda spark, path: None)
    readings = read_readings(spark, sf_small)
    cutoff = dt.datetime(2024, 7, 1, tzinfo=UTC)
    early = readings.where(F.col("received_at") < F.lit(cutoff))
    late = readings.where(F.col("received_at") >= F.lit(cutoff))
    root = tempfile.mkdtemp(prefix="store-restart-")
    s = store.DailyStore(spark, root, buckets=4)
    s.apply(early, "initial")
    s.apply(late, "late")
    # A stop between staging and overwrite leaves the staged copy and the pending marker only.
    copy = root + "-copy"
    s2 = store.DailyStore(spark, copy, buckets=4)
    s2.apply(early, "initial")
    staged = spark.read.parquet(f"{root}/_staging/late")
    staged.write.mode("overwrite").partitionBy("bucket").parquet(f"{copy}/_staging/late")
    write_marker(spark, f"{copy}/_pending/late", "staged")
    s2.apply(late.limit(0), "late")
    s2.apply(late, "late")
    assert s2.read().exceptAll(s.read()).count() == 0 and s2.read().count() == s.read().count()


def test_stop_inside_first_batch_rebuilds_it(spark, sf_small):
    readings = read_readings(spark, sf_small)
    root = tempfile.mkdtemp(prefix="store-first-")
    # A stop while the first batch was being written: its name is recorded, part
    # of its rows are in the table, and its done marker is missing.
    write_marker(spark, f"{root}/_first", "initial")
    D.build_daily(clean_readings(readings)).limit(10).withColumn("bucket", F.lit(0)).withColumn(
        "sum_kw", F.lit(None).cast("decimal(34,6)")
    ).withColumn("n_values", F.lit(0).cast("long")).write.partitionBy("bucket").parquet(f"{root}/table")
    s = store.DailyStore(spark, root, buckets=4)
    s.apply(readings, "initial")
    s.apply(readings, "initial")
    want = D.build_daily(clean_readings(readings))
    assert s.read().exceptAll(want).count() == 0 and want.exceptAll(s.read()).count() == 0


def test_stores_with_many_buckets_equal_rebuild(spark, sf_small, monkeypatch):
    monkeypatch.setattr(store, "ROWS_PER_PARTITION", 5)
    readings = read_readings(spark, sf_small)
    cutoff = dt.datetime(2024, 7, 1, tzinfo=UTC)
    early = readings.where(F.col("received_at") < F.lit(cutoff))
    late = store.arrival_batches(readings.where(F.col("received_at") >= F.lit(cutoff)), 2)
    rs = store.ReadingStore(spark, tempfile.mkdtemp(prefix="many-r-"))
    ds = store.DailyStore(spark, tempfile.mkdtemp(prefix="many-d-"))
    rs.merge(early, "initial")
    ds.apply(early, "initial")
    for i, b in enumerate(late):
        rs.merge(b, f"b{i}")
        ds.apply(b, f"b{i}")
    assert rs.buckets() > 1 and ds.buckets() > 8
    # Staged copies written by these calls are gone once committed.
    assert not os.path.exists(os.path.join(rs.root, "_staging", "b0"))
    want_r = store.reduce_latest(clean_readings(readings)).select(*store.READING_COLUMNS)
    assert rs.read().exceptAll(want_r).count() == 0 and want_r.exceptAll(rs.read()).count() == 0
    want_d = D.build_daily(clean_readings(readings))
    assert ds.read().exceptAll(want_d).count() == 0 and want_d.exceptAll(ds.read()).count() == 0


def _python_parse(rows):
    """An independent, line-by-line reading of the delivery format, for comparison."""
    import re

    by_file = {}
    for f, n, line in rows:
        by_file.setdefault(f, {})[n] = line
    typed, bad = {}, set()
    number = re.compile(r"^[+-]?(\d+(\.\d*)?|\.\d+)$")
    iso = re.compile(r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,6})?)?(Z|[+-]\d{2}:?\d{2})?$")
    for f, lines in by_file.items():
        head = lines.get(1)
        names = None
        if head is not None:
            cols = [c.strip().lower() for c in head.rstrip("\r").lstrip("\ufeff").split(";")]
            if sorted(cols) == ["horodate", "id", "valeur"]:
                names = cols
        for n, line in lines.items():
            text = line[:-1] if line.endswith("\r") else line
            if names is not None and n == 1:
                continue
            if text == "":
                continue
            parts = text.split(";")
            if names is None or len(parts) != 3:
                bad.add((f, n))
                continue
            rec = dict(zip(names, parts))
            ok_id = re.fullmatch(r"\d{1,19}", rec["id"]) and int(rec["id"]) < 2**63
            t = rec["horodate"]
            when = None
            if iso.match(t):
                t2 = t.replace(" ", "T", 1).replace("Z", "+00:00")
                t2 = re.sub(r"([+-]\d{2})(\d{2})$", r"\1:\2", t2)
                try:
                    when = dt.datetime.fromisoformat(t2)
                except ValueError:
                    when = None
                if when is not None and when.tzinfo is None:
                    when = when.replace(tzinfo=UTC)
            v = rec["valeur"]
            missing = v in ("", "NaN", "nan", "NA", "N/A", "n/a", "null", "NULL")
            if not ok_id or when is None or (not missing and not number.match(v)):
                bad.add((f, n))
                continue
            typed[(f, n)] = (int(rec["id"]), when.astimezone(UTC).replace(tzinfo=None), None if missing else float(v))
    return typed, bad


def test_parser_agrees_with_plain_python_on_every_delivered_line(spark, sf_mid):
    from wattscope.sources.tables import read_table

    lines = read_table(spark, sf_mid, "reading_lines")
    want_typed, want_bad = _python_parse([tuple(r) for r in lines.collect()])
    typed, quarantine = parse_lines(lines)
    got_typed = {(r.file_name, r.line_no): (r.meter_id, r.ts, r.power_kw) for r in typed.collect()}
    got_bad = {(r.file_name, r.line_no) for r in quarantine.collect()}
    assert got_typed == want_typed
    assert got_bad == want_bad


def test_batch_ingest_writes_both_tables(spark):
    from wattscope.plans.ingest import ingest_lines, read_quarantine

    lines = spark.createDataFrame(LINES, "file_name string, line_no long, line string")
    out = tempfile.mkdtemp(prefix="ingest-")
    typed = ingest_lines(lines, out)
    want_typed, want_bad = parse_lines(lines)
    assert typed.count() == want_typed.count()
    assert read_quarantine(spark, out).count() == want_bad.count()
    again = ingest_lines(lines, out)
    assert again.count() == want_typed.count()
