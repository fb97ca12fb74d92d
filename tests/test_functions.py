import re
from decimal import Decimal

from pyspark.sql import functions as F

from meterframe.functions.dates import parse_yyyymmdd
from meterframe.functions.ids import reading_id
from meterframe.functions.numbers import decimal_text, parse_decimal, parse_number_field
from meterframe.functions.sql_text import parse_upsert, render_upsert


def _one(spark, col, value, schema="s string"):
    return spark.createDataFrame([(value,)], schema).select(col.alias("r")).first()["r"]


def test_upsert_statement_text(spark):
    got = _one(spark, render_upsert(F.col("s"), F.lit("20201112"), F.lit("333.456")), "nmi")
    assert got == (
        "INSERT INTO meter_readings(nmi, timestamp, consumption) VALUES('nmi', '20201112', 333.456) "
        "ON CONFLICT (nmi, timestamp) DO UPDATE SET consumption = 333.456;"
    )


def test_upsert_doubles_quotes_and_parses_back(spark):
    line = _one(spark, render_upsert(F.col("s"), F.lit("20240229"), F.lit("1.5")), "O'BRIEN001")
    assert "VALUES('O''BRIEN001', '20240229', 1.5)" in line
    p = parse_upsert(F.col("s"))
    row = spark.createDataFrame([(line,)], "s string").select(*[c.alias(k) for k, c in p.items()]).first()
    assert row["nmi"] == "O'BRIEN001" and row["reason"] is None and row["consumption"] == Decimal("1.500000")


def test_upsert_rejects(spark):
    # Made-up statements for the test, each breaking one rule.
    lines = [
        ("INSERT INTO meter_readings(nmi, timestamp, consumption) VALUES('A', 20251101, 1.0) "
         "ON CONFLICT (nmi, timestamp) DO UPDATE SET consumption = 1.0", "bad_statement"),
        ("INSERT INTO meter_readings(nmi, timestamp, consumption) VALUES('O'BRIEN', '20251101', 1.0) "
         "ON CONFLICT (nmi, timestamp) DO UPDATE SET consumption = 1.0;", "bad_statement"),
        ("INSERT INTO meter_readings(nmi, timestamp, consumption) VALUES('ABCDEFGHIJK', '20251101', 1.0) "
         "ON CONFLICT (nmi, timestamp) DO UPDATE SET consumption = 1.0;", "bad_nmi"),
        ("INSERT INTO meter_readings(nmi, timestamp, consumption) VALUES('A', '20251132', 1.0) "
         "ON CONFLICT (nmi, timestamp) DO UPDATE SET consumption = 1.0;", "bad_timestamp"),
        ("INSERT INTO meter_readings(nmi, timestamp, consumption) VALUES('A', '20251101', 1.0) "
         "ON CONFLICT (nmi, timestamp) DO UPDATE SET consumption = 2.0;", "bad_consumption"),
        ("INSERT INTO meter_readings(nmi, timestamp, consumption) VALUES('A', '20251101', abc) "
         "ON CONFLICT (nmi, timestamp) DO UPDATE SET consumption = abc;", "bad_consumption"),
        ("INSERT INTO meter_readings(nmi, timestamp, consumption) VALUES('A', '20251101', 30255E-3) "
         "ON CONFLICT (nmi, timestamp) DO UPDATE SET consumption = 30255E-3;", None),
        ("INSERT INTO meter_readings(nmi, timestamp, consumption) VALUES('A', '20251101', 1.50) "
         "ON CONFLICT (nmi, timestamp) DO UPDATE SET consumption = 1.5;", None),
    ]
    df = spark.createDataFrame(lines, "s string, want string")
    got = df.select("want", parse_upsert(F.col("s"))["reason"].alias("got")).collect()
    assert all(r["want"] == r["got"] for r in got), got


def test_decimal_text(spark):
    df = spark.createDataFrame([("12.5",), ("3",), ("0",), ("12345678.9",), ("-0.000001",)], "s string")
    got = [r[0] for r in df.select(decimal_text(F.col("s").cast("decimal(28,6)"))).collect()]
    assert got == ["12.5", "3.0", "0.0", "12345678.9", "-0.000001"]


def test_number_fields(spark):
    good = [" 1.5", ".123", "1e3", "-2", "+.5", "30255E-3", "1."]
    bad = ["", "N/A", "abc", "١٢", "\t1", "1,5", "1e", "."]
    df = spark.createDataFrame([(v,) for v in good + bad], "s string")
    got = [r[0] for r in df.select(parse_number_field(F.col("s"))).collect()]
    assert all(v is not None for v in got[: len(good)]) and all(v is None for v in got[len(good):])
    assert [r[0] for r in df.select(parse_decimal(F.col("s"))).collect()] == got


def test_exact_total_of_strings(spark):
    from meterframe.operators.consumption import record_total

    df = spark.createDataFrame([(["1.23", "0.456", "0.0", "10"],)], "v array<string>")
    total = df.select(record_total(F.transform("v", lambda x: parse_number_field(x)))).first()[0]
    assert total == Decimal("11.686")


def test_dates(spark):
    df = spark.createDataFrame([("20240229",), ("20230229",), ("2025113",), ("2025-11-03",), ("20251132",)], "s string")
    got = [r[0] for r in df.select(parse_yyyymmdd(F.col("s"))).collect()]
    assert str(got[0]) == "2024-02-29" and got[1:] == [None, None, None, None]


def test_reading_ids_are_stable_version_3_uuids(spark):
    df = spark.createDataFrame([("NMI0000001", "2025-10-01"), ("NMI0000001", "2025-10-02")], "n string, d string")
    ids = [r[0] for r in df.select(reading_id(F.col("n"), F.col("d").cast("timestamp_ntz"))).collect()]
    again = [r[0] for r in df.select(reading_id(F.col("n"), F.col("d").cast("timestamp_ntz"))).collect()]
    assert ids == again and len(set(ids)) == 2
    assert all(re.fullmatch(r"[0-9a-f]{8}-[0-9a-f]{4}-3[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}", i) for i in ids)
