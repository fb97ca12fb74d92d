from meterframe.plans import daily
from meterframe.plans.sql_files import compose
from tests.oracle import assert_same, duck

RECORDS = ("record_lines", "interval_records")


def test_daily_last_matches_sql(spark, sf001):
    assert_same(daily.daily_last_readings(spark, sf001), duck(sf001), compose("daily_last_readings", *RECORDS))


def test_daily_sum_matches_sql(spark, sf001):
    assert_same(daily.daily_sum_readings(spark, sf001), duck(sf001), compose("daily_sum_readings", *RECORDS))


def test_daily_last_on_odd_tables(spark, data_root):
    odd = f"{data_root}/odd"
    assert_same(daily.daily_last_readings(spark, odd), duck(odd), compose("daily_last_readings", *RECORDS))


def test_daily_sum_on_odd_tables(spark, data_root):
    odd = f"{data_root}/odd"
    assert_same(daily.daily_sum_readings(spark, odd), duck(odd), compose("daily_sum_readings", *RECORDS))


def test_daily_last_at_sf01(spark, data_root):
    d = f"{data_root}/sf0.1"
    assert_same(daily.daily_last_readings(spark, d), duck(d), compose("daily_last_readings", *RECORDS))


def test_daily_jobs_return_one_row_per_meter_day(spark, sf001):
    n = daily.meter_day_count(spark, sf001).first()[0]
    assert n > 0
    assert daily.daily_last_readings(spark, sf001).count() == n
    assert daily.daily_sum_readings(spark, sf001).count() == n
    assert daily.daily_last_readings(spark, sf001).select("nmi", "timestamp").distinct().count() == n
