import datetime as dt
import glob
import os
from decimal import Decimal

import pytest

from meterframe.plans import streams
from meterframe.plans.catalog import read_table
from meterframe.plans.sql_files import read_sql
from meterframe.schemas import LANDED_FILES
from meterframe.streaming.readings_store import ReadingsStore
from tests.oracle import assert_same, duck


def _split_copy(spark, src, name, dest, parts):
    """Write a table as several Parquet files, so that a stream sees it in several batches."""
    df = read_table(spark, src, name).orderBy(*read_table(spark, src, name).columns[:2])
    rows = df.collect()
    size = (len(rows) + parts - 1) // parts
    for i in range(parts):
        chunk = rows[i * size:(i + 1) * size]
        spark.createDataFrame(chunk, df.schema).coalesce(1).write.parquet(f"{dest}/part{i}")
    return [f"{dest}/part{i}" for i in range(parts)]


def test_landing_audit_matches_sql(spark, sf001):
    assert_same(streams.stream_landing_audit(spark, sf001), duck(sf001), read_sql("hourly_landings"))


def test_landing_audit_of_a_table_in_several_files(spark, tmp_folder):
    """The landing log may be a folder of Parquet files; a copy in another file counts once."""
    at = [dt.datetime(2025, 1, 1, 5, m, tzinfo=dt.timezone.utc) for m in (0, 59)]
    rows = [(1, "a.csv", at[0], "S", 1), (2, "a.csv", at[1], "S", 2)]
    for part in (rows, rows[:1]):
        spark.createDataFrame(part, LANDED_FILES).coalesce(1).write.mode("append").parquet(
            f"{tmp_folder}/landed_files.parquet"
        )
    found = streams.stream_landing_audit(spark, tmp_folder)
    assert [tuple(r) for r in found.selectExpr("hour(window_start)", "landings", "files", "retries").collect()] == [
        (5, 2, 1, 1)
    ]


def test_landing_audit_restart(spark, data_root, tmp_folder):
    odd = f"{data_root}/odd"
    parts = _split_copy(spark, odd, "landed_files", f"{tmp_folder}/parts", 3)
    source = f"{tmp_folder}/source"
    os.makedirs(source)
    work = f"{tmp_folder}/work"
    for i, part in enumerate(parts):
        for f in os.listdir(part):
            if f.endswith(".parquet"):
                os.link(f"{part}/{f}", f"{source}/p{i}-{f}")
        result = streams.run_landing_audit(spark, source, work)
    assert_same(result, duck(odd), read_sql("hourly_landings"))


def test_apply_deliveries_matches_sql(spark, data_root):
    for sf in ("sf0.01", "sf0.1"):
        d = f"{data_root}/{sf}"
        con = duck(d, {"applied_upserts": read_sql("applied_upserts")})
        assert_same(streams.stream_apply_deliveries(spark, d), con, read_sql("readings_after_landed_upserts"))


def test_apply_deliveries_restart(spark, sf001, tmp_folder):
    parts = _split_copy(spark, sf001, "reading_deliveries", f"{tmp_folder}/parts", 2)
    source = f"{tmp_folder}/source"
    os.makedirs(source)
    work = f"{tmp_folder}/work"
    table = read_table(spark, sf001, "meter_readings")
    logs = [lambda name=name: read_table(spark, sf001, name) for name in ("landed_files", "file_manifests")]
    for i, part in enumerate(parts):
        for f in os.listdir(part):
            if f.endswith(".parquet"):
                os.link(f"{part}/{f}", f"{source}/p{i}-{f}")
        applier = streams.run_apply_deliveries(spark, source, table, *logs, work)
    con = duck(sf001, {"applied_upserts": read_sql("applied_upserts")})
    assert_same(applier.table(), con, read_sql("readings_after_landed_upserts"))


def _upsert(nmi, day, c):
    return (f"INSERT INTO meter_readings(nmi, timestamp, consumption) VALUES('{nmi}', '{day}', {c}) "
            f"ON CONFLICT (nmi, timestamp) DO UPDATE SET consumption = {c};")


def _land(spark, source, rows):
    """Add made-up lines to the folder that a stream reads."""
    spark.createDataFrame(rows, "file_name string, line_no long, line string").coalesce(1).write.mode(
        "append"
    ).parquet(source)


def _landings(spark, *files):
    rows = [(n, f, dt.datetime(2025, 1, 1 + n, tzinfo=dt.timezone.utc), "S", 1) for n, f in enumerate(files)]
    return spark.createDataFrame(
        rows, "landing_id long, file_name string, landed_at timestamp, sender string, attempt int"
    )


def _counts(spark, **lines):
    rows = [(name.replace("_", ".", 1), n) for name, n in lines.items()]
    return spark.createDataFrame(rows, "file_name string, line_count long")


def _empty_table(spark):
    return spark.createDataFrame([], "id string, nmi string, timestamp timestamp_ntz, consumption decimal(28,6)")


def _values(table):
    return {(r["nmi"], r["timestamp"].strftime("%Y%m%d")): r["consumption"] for r in table.collect()}


def test_delivery_stream_reports_failures_and_applies_unlanded_files_last(spark, tmp_folder):
    # Made-up delivery scripts: "a.sql" has no landing, so it is applied last
    # although its name sorts first; "b.sql" holds one failing line.
    source = f"{tmp_folder}/source"
    _land(spark, source, [
        ("a.sql", 1, _upsert("N1", "20250101", "1")),
        ("b.sql", 1, _upsert("N1", "20250101", "2")),
        ("b.sql", 2, "-- comment"),
        ("b.sql", 3, _upsert("N2", "20250132", "3")),
        ("c.csv", 1, "N3,20250101,3"),
    ])
    applier = streams.run_apply_deliveries(
        spark, source, _empty_table(spark), lambda: _landings(spark, "b.sql"),
        lambda: _counts(spark, b_sql=3), f"{tmp_folder}/work",
    )
    assert _values(applier.table()) == {("N1", "20250101"): Decimal(1)}
    failures = [(r["file_name"], r["line_no"], r["reason"]) for r in applier.failures().collect()]
    assert failures == [("b.sql", 3, "bad_timestamp")]


def test_delivery_stream_goes_on_after_late_lines_and_late_landings(spark, tmp_folder):
    # Made-up scripts: "a.sql" comes in halves; "b.sql" lands in the log only after the
    # first run, before "c.sql"; "d.sql" never gets its second line.
    source, work = f"{tmp_folder}/source", f"{tmp_folder}/work"

    def counts():
        return _counts(spark, a_sql=2, b_sql=1, c_sql=1, d_sql=2)

    _land(spark, source, [
        ("a.sql", 2, _upsert("N1", "20250101", "1")),
        ("b.sql", 1, _upsert("N2", "20250101", "2")),
        ("d.sql", 1, _upsert("N4", "20250101", "9")),
    ])
    first = streams.run_apply_deliveries(
        spark, source, _empty_table(spark), lambda: _landings(spark, "a.sql", "d.sql"), counts, work
    )
    assert _values(first.table()) == {("N2", "20250101"): Decimal(2)}
    assert {r["file_name"] for r in first.never_whole().collect()} == {"a.sql", "c.sql", "d.sql"}
    _land(spark, source, [
        ("a.sql", 1, _upsert("N3", "20250101", "3")),
        ("c.sql", 1, _upsert("N2", "20250101", "4")),
    ])
    second = streams.run_apply_deliveries(
        spark, source, _empty_table(spark), lambda: _landings(spark, "a.sql", "b.sql", "c.sql", "d.sql"), counts, work
    )
    assert _values(second.table()) == {
        ("N1", "20250101"): Decimal(1), ("N2", "20250101"): Decimal(4), ("N3", "20250101"): Decimal(3)
    }
    assert [r["file_name"] for r in second.never_whole().collect()] == ["d.sql"]


def test_records_find_their_header_in_an_earlier_batch(spark, tmp_folder):
    # A made-up interval data file whose header and records come in different batches.
    def record(day, value):
        return f"300,{day}," + ",".join([value] * 48) + ",A,,,20250105000000,"

    lines = [
        ("f.csv", 1, "100,NEM12,202501010000,AAA,BBB"),
        ("f.csv", 2, "200,NMI0000001,E1,1,E1,N1,M1,KWH,30,"),
        ("f.csv", 3, record("20250101", "1")),
        ("f.csv", 4, record("20250102", "2")),
        ("f.csv", 5, "900"),
    ]
    want = {("NMI0000001", "20250101"): Decimal(48), ("NMI0000001", "20250102"): Decimal(96)}
    for name, steps in {"forth": (lines[:3], lines[3:]), "back": (lines[3:], lines[:3]), "once": (lines,)}.items():
        for step in steps:
            _land(spark, f"{tmp_folder}/{name}", step)
            updater = streams.run_daily_readings(
                spark, f"{tmp_folder}/{name}", _empty_table(spark), lambda: _counts(spark, f_csv=5),
                f"{tmp_folder}/work-{name}",
            )
        assert _values(updater.store.read()) == want
        assert updater.rejects().count() == 0


def test_interrupted_swap_is_finished_before_the_next_merge(spark, tmp_folder, monkeypatch):
    def update(nmi, day, value, version):
        return spark.createDataFrame(
            [(nmi, dt.datetime(2025, 1, day), Decimal(value), version)],
            "nmi string, timestamp timestamp_ntz, consumption decimal(28,6), version long",
        )

    store = ReadingsStore(spark, f"{tmp_folder}/table", f"{tmp_folder}/staging")
    store.create(_empty_table(spark), "bigint")
    store.apply(update("N1", 1, 1, 1))
    before = {r["nmi"]: r["id"] for r in store.read().collect()}

    def crash(stage):
        # As if the day's old files were deleted and the new ones not yet in place.
        for f in glob.glob(f"{tmp_folder}/table/day=2025-01-01/*"):
            os.remove(f)
        raise RuntimeError("lost")

    with monkeypatch.context() as m:
        m.setattr(store, "_swap_in", crash)
        with pytest.raises(RuntimeError):
            store.apply(update("N2", 1, 2, 2))
    again = ReadingsStore(spark, f"{tmp_folder}/table", f"{tmp_folder}/staging")
    again.create(_empty_table(spark), "bigint")
    again.apply(update("N2", 1, 2, 2))
    assert _values(again.read()) == {("N1", "20250101"): Decimal(1), ("N2", "20250101"): Decimal(2)}
    assert {r["nmi"]: r["id"] for r in again.read().collect()}["N1"] == before["N1"]
