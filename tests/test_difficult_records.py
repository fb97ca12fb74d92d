"""Records and statements that are easy to lose or to misread, with hand-written results."""

import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from meterframe.functions.sql_text import parse_upsert
from meterframe.operators.totals import interval_totals
from meterframe.plans import daily, exports, readings
from meterframe.sources.lines import lines_from_table
from meterframe.sources.nem12 import read_interval_days

HEADER = "200,{nmi},E1,1,{suffix},N1,S1,kWh,{length},"
DAY = datetime.date


def record(day, values, updated="20251006010101"):
    return ",".join(["300", day, *values, "A", "", "", updated, ""])


def tables(spark, folder, lines, copies=1):
    """A folder of tables made up for a test, with one interval data file."""
    rows = [("inbox/x/a.csv", number, line) for number, line in enumerate(lines, 1)] * copies
    spark.createDataFrame(rows, "file_name string, line_no long, line string").write.parquet(
        folder + "/nem12_lines.parquet"
    )
    spark.createDataFrame(
        [], "id string, nmi string, timestamp timestamp_ntz, consumption decimal(28,6)"
    ).write.parquet(folder + "/meter_readings.parquet")
    return folder


def test_first_48_fields_count_whatever_follows(spark, tmp_folder):
    values = ["1"] * 59 + [""] + ["1"] * 36
    lines = [HEADER.format(nmi="M1", suffix="E1", length=15), record("20251001", values)]
    folder = tables(spark, tmp_folder, lines)
    for job in (daily.daily_sum_fixed_width, exports.fixed_width_daily_sum):
        assert [r.consumption for r in job(spark, folder).collect()] == [Decimal(48)]
    assert [r.total for r in daily.record_totals_first_48(spark, folder).collect()] == [Decimal(48)]
    assert daily.daily_sum_readings(spark, folder).count() == 0


def test_copies_of_a_line_count_once(spark, tmp_folder):
    lines = ["100,NEM12,202510010000,A,B", HEADER.format(nmi="M1", suffix="E1", length=30)]
    lines.append(record("20251001", ["1"] * 48))
    folder = tables(spark, tmp_folder, lines, copies=2)
    assert sorted(r.line_no for r in daily.filtered_records(spark, folder).collect()) == [2, 3]


def test_an_impossible_date_does_not_hide_a_step_back(spark, tmp_folder):
    days = ["20251005", "20251132", "20251001"]
    lines = [HEADER.format(nmi="M1", suffix="E1", length=30)]
    folder = tables(spark, tmp_folder, lines + [record(day, ["1"] * 48) for day in days])
    found = daily.date_order_findings(spark, folder).collect()
    assert [(r.line_no, r.interval_date, r.previous_date, r.reason) for r in found] == [
        (4, DAY(2025, 10, 1), DAY(2025, 10, 5), "out_of_order")
    ]


def test_update_times_have_no_time_zone(spark, tmp_folder):
    """02:15 does not exist in Sydney on this day, but still comes before 03:10."""
    lines = [HEADER.format(nmi="M1", suffix="E1", length=30)]
    lines.append(record("20251001", ["2"] * 48, updated="20251005031000"))
    lines.append(record("20251001", ["1"] * 48, updated="20251005021500"))
    folder = tables(spark, tmp_folder, lines)
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Australia/Sydney")
    try:
        found = daily.daily_latest_update(spark, folder).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert [r.consumption for r in found] == [Decimal(96)]


def test_meters_the_table_cannot_hold_are_refused(spark, tmp_folder):
    lines = []
    for nmi in ("M123456789", "M1234567890"):
        lines += [HEADER.format(nmi=nmi, suffix="E1", length=30), record("20251001", ["1"] * 48)]
    table, refused = readings.upsert_daily_readings_report(spark, tables(spark, tmp_folder, lines))
    assert [r.nmi for r in table.collect()] == ["M123456789"]
    assert [r.nmi for r in refused.collect()] == ["M1234567890"]


@pytest.mark.parametrize(
    ("nmi", "first", "second", "reason"),
    [
        ("M''1", "2.5", "2.50", None),
        ("M'1", "2.5", "2.5", "bad_statement"),
        ("M" * 100_000, "2.5", "2.5", "bad_nmi"),
        ("M1", "288.6499999999999", "288.6499999999998", "bad_consumption"),
    ],
)
def test_upsert_statements(spark, nmi, first, second, reason):
    line = (
        f"INSERT INTO meter_readings(nmi, timestamp, consumption) VALUES('{nmi}', '20251001', {first})"
        f" ON CONFLICT (nmi, timestamp) DO UPDATE SET consumption = {second};"
    )
    row = spark.createDataFrame([(line,)], "line string")
    assert row.select(parse_upsert(F.col("line"))["reason"].alias("reason")).first().reason == reason


@pytest.mark.parametrize(
    ("first", "second", "same"),
    [
        ("123456789012345.12345670", "123456789012345.12345671", False),
        ("123456789012345.1234567", "+0123456789012345.12345670", True),
        ("12.5e1", "125", True),
        ("-0.0", "0e5", True),
        ("-1", "1", False),
        (".001", "1E-3", True),
    ],
)
def test_numbers_written_in_two_ways(spark, first, second, same):
    line = (
        f"INSERT INTO meter_readings(nmi, timestamp, consumption) VALUES('M1', '20251001', {first})"
        f" ON CONFLICT (nmi, timestamp) DO UPDATE SET consumption = {second};"
    )
    row = spark.createDataFrame([(line,)], "line string")
    reason = row.select(parse_upsert(F.col("line"))["reason"].alias("reason")).first().reason
    assert reason == (None if same else "bad_consumption")


def test_totals_summed_before_the_shuffle_equal_those_of_whole_records(spark):
    """Headers and records disagree on the number of values in every way; lines are made up."""
    lines = ["100,NEM12,202510010000,A,B", record("20251001", ["1"] * 48)]
    for length in (30, 15, 5, 60, 10, 7, 0, ""):
        lines.append(HEADER.format(nmi=f"M{length}", suffix="E1", length=length))
        for day, count in enumerate((48, 96, 288, 20, 144, 49), 10):
            lines.append(record(f"202510{day}", [f"{k}.25" for k in range(count)]))
        lines.append(record("20251020", ["1"] * 47 + ["x"], updated="no time"))
        cut = record("20251021", [f"{k}.125" for k in range(96)]).split(",")
        lines += [",".join(cut[:55]), ",".join(cut[55:]), record("20251132", ["1"] * 48), ""]
    rows = [("a_1of2.csv" if k < 40 else "a_2of2.csv", k, line) for k, line in enumerate(lines)]
    table = lines_from_table(spark.createDataFrame(rows + rows[:9], "file_name string, line_no long, line string"))
    whole = read_interval_days(table, on_error="keep")
    for bucket_lines in (16_384, 3):
        summed = interval_totals(table, bucket_lines)
        columns = [name for name in summed.columns if name != "file_pos"]
        assert sorted(map(str, summed.select(columns).collect())) == sorted(map(str, whole.select(columns).collect()))
        order = [(row.file, row.pos) for row in summed.orderBy("file_pos").collect()]
        assert order == sorted(order) and len(order) == len(set(order))
