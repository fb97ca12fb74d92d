"""Interval data edge cases on small files the tests write themselves (all made up for the test)."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from meterframe.operators.consumption import daily_last, daily_sum, record_totals_fixed
from meterframe.operators.intervals import coalesce_intervals, explode_intervals
from meterframe.operators.quality import check_date_order, validate_records
from meterframe.sources.lines import lines_from_table
from meterframe.sources.nem12 import read_interval_days


def lines_table(spark, files, copies=()):
    rows = [(name, i + 1, line) for name, ls in files.items() for i, line in enumerate(ls)]
    rows += [r for r in rows if r[0] in copies]
    return spark.createDataFrame(rows, "file_name string, line_no long, line string")


def header(nmi="NMI0000001", suffix="E1", uom="kWh", length=30):
    return f"200,{nmi},E1Q1,{suffix},{suffix},N1,M1,{uom},{length},"


def record(day="20251001", values=None, n=48, value="1", trailer="A,,,20251002000000,"):
    vals = values if values is not None else [value] * n
    return ",".join(["300", day, *vals] + ([trailer] if trailer else []))


def days_of(spark, files, on_error="drop", **kw):
    return read_interval_days(lines_from_table(lines_table(spark, files, **kw)), on_error=on_error)


def readings(df):
    return {(r["nmi"], str(r["timestamp"])[:10]): r["consumption"] for r in df.collect()}


def test_one_block_of_48_ones(spark):
    got = readings(daily_last(days_of(spark, {"a.csv": ["100,NEM12,x,y,z", header(), record(), "900"]})))
    assert got == {("NMI0000001", "2025-10-01"): Decimal(48)}


def test_last_wins_and_sum_adds_across_channels(spark):
    files = {"a.csv": [header(suffix="E1", length=15), record(n=96), header(suffix="Q1"), record(n=48)]}
    days = days_of(spark, files)
    assert readings(daily_last(days)) == {("NMI0000001", "2025-10-01"): Decimal(48)}
    assert readings(daily_sum(days)) == {("NMI0000001", "2025-10-01"): Decimal(144)}
    assert daily_sum(days, extra_keys=["suffix"]).count() == 2


def test_interval_lengths_and_fixed_width(spark):
    files = {"a.csv": [header("NMI0000015", length=15), record(n=96), header("NMI0000005", length=5), record(n=288)]}
    days = days_of(spark, files)
    assert readings(daily_sum(days)) == {("NMI0000015", "2025-10-01"): 96, ("NMI0000005", "2025-10-01"): 288}
    fixed = record_totals_fixed(days)
    assert {r["nmi"]: r["total"] for r in fixed.collect()} == {"NMI0000015": 48, "NMI0000005": 48}


def test_other_record_types_and_blank_lines_are_skipped(spark):
    files = {"a.csv": ["100,NEM12,x,y,z", header(), record(), "400,1,48,A,,", "500,O,S1,20251001,", "", "900"]}
    assert days_of(spark, files).count() == 1


def test_short_and_long_records(spark):
    files = {"a.csv": [header(), record(n=21, trailer=""), record(day="20251002", n=49)]}
    days = days_of(spark, files, on_error="keep")
    totals = {str(r["interval_date"]): r["total"] for r in days.collect()}
    assert totals == {"2025-10-01": 21, "2025-10-02": 48}
    _, rejects = validate_records(days)
    assert {r["reason"] for r in rejects.collect()} == {"too_few_values", "too_many_values"}


def test_bad_records_fail_or_are_reported(spark):
    files = {"dir with space/a#1.csv": [header(), record(values=["1"] * 47 + [""]), record(day="20230229")]}
    with pytest.raises(ValueError, match=r"a#1.csv line 2: bad_value"):
        days_of(spark, files, on_error="fail")
    kept = days_of(spark, files, on_error="keep")
    assert sorted(r["problem"] for r in kept.collect()) == ["bad_date", "bad_value"]
    assert days_of(spark, files).count() == 0


def test_crlf_and_byte_order_mark(spark):
    plain = {"a.csv": ["100,NEM12,x,y,z", header(), record(), "900"]}
    dirty = {"a.csv": ["﻿100,NEM12,x,y,z\r", header() + "\r", record() + "\r", "900\r"]}
    assert readings(daily_last(days_of(spark, plain))) == readings(daily_last(days_of(spark, dirty)))


def test_pieces_of_one_file_share_headers(spark):
    files = {
        "f_1of2.csv": ["100,NEM12,x,y,z", header("NMI0000001"), record(), header("NMI0000002")],
        "f_2of2.csv": [record(value="2"), "900"],
        "g.csv": [record(value="3"), header("NMI0000003"), record()],
    }
    days = days_of(spark, files, on_error="keep")
    got = {(r["source_file"], r["line_no"]): (r["nmi"], r["problem"]) for r in days.collect()}
    assert got[("f_2of2.csv", 1)] == ("NMI0000002", None)
    assert got[("g.csv", 1)] == (None, "no_header")


def test_wrapped_record_and_copied_lines(spark):
    full = record(values=[str(i) for i in range(48)])
    head, tail = full[:200].rsplit(",", 1)[0], None
    tail = full[len(head) + 1:]
    files = {"a.csv": [header(), head, tail, record(day="20251002")]}
    days = days_of(spark, files, copies=("a.csv",))
    got = {str(r["interval_date"]): r["total"] for r in days.collect()}
    assert got == {"2025-10-01": Decimal(sum(range(48))), "2025-10-02": Decimal(48)}


def test_buckets_do_not_change_results(spark):
    ls = [header("NMI0000001")] + [record(day=f"202510{d:02d}", value=str(d)) for d in range(1, 29)]
    ls += [header("NMI0000002")] + [record(day=f"202510{d:02d}") for d in range(1, 10)]
    table = lines_table(spark, {"a.csv": ls, "b.csv": ls[::-1][:5]}, copies=("a.csv",))
    whole = daily_sum(read_interval_days(lines_from_table(table), on_error="keep"))
    tiny = daily_sum(read_interval_days(lines_from_table(table), on_error="keep", bucket_lines=3))
    assert whole.count() == 37 and whole.exceptAll(tiny).count() == 0 and tiny.exceptAll(whole).count() == 0


def test_date_order_findings(spark):
    ls = [header(), record("20251001"), record("20251003"), record("20251003"), record("20251002")]
    days = days_of(spark, {"a.csv": ls}, on_error="keep")
    for bucket_lines in (16384, 2):
        found = check_date_order(days, bucket_lines=bucket_lines)
        assert sorted((r["line_no"], r["reason"]) for r in found.collect()) == [
            (3, "gap"), (4, "repeated_date"), (5, "out_of_order")]


def test_coalesce_and_explode_preserve_totals(spark):
    vals = [f"{i / 8:.3f}" for i in range(96)]
    days = days_of(spark, {"a.csv": [header(length=15), record(values=vals)]})
    total = days.first()["total"]
    coarse = coalesce_intervals(days, 30).first()
    assert coarse["interval_length"] == 30 and len(coarse["values"]) == 48 and sum(coarse["values"]) == total
    ints = explode_intervals(days)
    assert ints.count() == 96 and ints.agg(F.sum("value")).first()[0] == total
    last = ints.where("interval_no = 96").first()["interval_end"]
    assert str(last) == "2025-10-02 00:00:00"
    first = ints.where("interval_no = 1").first()["interval_end"]
    assert str(first) == "2025-10-01 00:15:00"


def test_validation_reasons(spark):
    files = {"a.csv": [
        header("nmi0000001"), record(),
        header("NMI00000011"), record(),
        header(length=10), record(n=144),
        header(), record(values=["1"] * 47 + ["N/A"]),
        header(), record(),
    ]}
    valid, rejects = validate_records(days_of(spark, files, on_error="keep"))
    assert sorted(r["reason"] for r in rejects.collect()) == [
        "bad_interval_length", "bad_nmi", "bad_nmi", "bad_value"]
    assert valid.count() == 1


def test_uncut_file_and_pieces_of_the_same_name_keep_all_lines(spark):
    files = {
        "x.csv": [header("NMI0000001"), record("20251001")],
        "x_1of2.csv": [header("NMI0000002"), record("20251001")],
        "x_2of2.csv": [record("20251002")],
    }
    days = days_of(spark, files)
    got = sorted((r["nmi"], str(r["interval_date"])) for r in days.collect())
    assert got == [("NMI0000001", "2025-10-01"), ("NMI0000002", "2025-10-01"), ("NMI0000002", "2025-10-02")]
