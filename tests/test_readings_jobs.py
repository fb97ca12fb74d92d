from meterframe.plans import readings
from meterframe.plans.sql_files import read_sql
from tests.oracle import assert_same, duck


def test_conform_readings(spark, sf001):
    assert_same(readings.conform_readings(spark, sf001), duck(sf001), read_sql("conformed_csv_readings"))


def test_landing_dedup(spark, sf001):
    assert_same(readings.landing_dedup(spark, sf001), duck(sf001), read_sql("landing_summary"))


def test_landing_dedup_odd(spark, data_root):
    odd = f"{data_root}/odd"
    assert_same(readings.landing_dedup(spark, odd), duck(odd), read_sql("landing_summary"))


def test_lookup_meter(spark, sf001):
    assert_same(readings.lookup_meter(spark, sf001), duck(sf001), read_sql("meter_lookup"))


def test_rollup_weekly(spark, sf001):
    assert_same(readings.rollup_consumption(spark, sf001), duck(sf001), read_sql("weekly_consumption"))


def test_rollup_monthly(spark, sf001):
    assert_same(readings.rollup_consumption_monthly(spark, sf001), duck(sf001), read_sql("monthly_consumption"))


def test_append_readings(spark, data_root):
    for sf in ("sf0.01", "sf0.1"):
        d = f"{data_root}/{sf}"
        assert_same(readings.append_readings(spark, d), duck(d), read_sql("readings_after_csv_append"))
