"""Interval-data jobs compared with their SQL restatements on the given tables."""

import pytest
from pyspark.sql import functions as F

from meterframe.plans import daily, exports, generated, readings, streams
from meterframe.plans.sql_files import compose
from tests.oracle import assert_same, duck

RECORDS = ("record_lines", "interval_records")

CASES = [
    (daily.filtered_records, "filtered_record_lines", ()),
    (daily.channel_headers, "channel_headers", ()),
    (daily.records_with_headers, "records_with_headers", ("record_lines",)),
    (daily.record_totals_table, "record_totals", RECORDS),
    (daily.record_totals_first_48, "record_totals_first_48", RECORDS),
    (daily.daily_sum_fixed_width, "daily_sum_first_48", RECORDS + ("record_totals_first_48",)),
    (daily.daily_sum_by_channel, "daily_sum_by_channel", RECORDS),
    (daily.daily_latest_update, "daily_latest_update", RECORDS),
    (exports.fixed_width_daily_sum, "daily_sum_first_48", RECORDS + ("record_totals_first_48",)),
    (daily.blocks, "channel_blocks", ("record_lines", "channel_headers")),
    (daily.date_order_findings, "date_order_findings", ("record_lines",)),
    (daily.validation_rejects, "rejected_records", ("record_lines",)),
    (daily.load_reconciliation, "load_reconciliation", RECORDS),
    (daily.interval_values, "interval_values", RECORDS),
    (daily.half_hourly, "half_hourly_records", RECORDS),
    (daily.intervals, "record_intervals", RECORDS),
    (daily.meter_day_count, "meter_day_count", RECORDS),
    (exports.statistics_export, "meter_day_count", RECORDS),
    (exports.csv_export, "daily_last_readings", RECORDS),
    (readings.upsert_daily_readings, "readings_after_daily_upsert", RECORDS + ("daily_last_readings",)),
    (streams.stream_daily_last, "readings_after_daily_upsert", RECORDS + ("daily_last_readings",)),
]


@pytest.mark.parametrize("job,sql,views", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, sf001, job, sql, views):
    assert_same(job(spark, sf001), duck(sf001), compose(sql, *views))


def test_sql_export_round_trip(spark, sf001):
    """Statements read back equal the readings; meter ids too long for the table are refused."""
    back = exports.sql_export(spark, sf001)
    assert {r[0] for r in back.select("reason").distinct().collect()} <= {None, "bad_nmi"}
    con = duck(sf001)
    daily_sql = compose("daily_last_readings", *RECORDS)
    assert_same(back.where("reason is null").drop("reason"), con,
                f"SELECT * FROM ({daily_sql}) WHERE length(nmi) BETWEEN 1 AND 10")
    assert back.where("reason = 'bad_nmi'").count() == con.sql(
        f"SELECT count(*) FROM ({daily_sql}) WHERE length(nmi) > 10").fetchall()[0][0]


def test_sharded_export_keeps_each_meter_in_one_shard(spark, sf001):
    back = exports.sharded_export(spark, sf001, shards=4)
    assert back.where("shard < 0 or shard >= 4").count() == 0
    assert back.groupBy("nmi").agg(F.count_distinct("shard").alias("n")).where("n <> 1").count() == 0
    assert_same(back.drop("shard"), duck(sf001), compose("daily_last_readings", *RECORDS))


def test_generated_lines_round_trip(spark, sf001, tmp_folder):
    """Generated files read back by the parser give exactly the generated day totals."""
    from pyspark.sql import functions as F

    from meterframe.operators.consumption import daily_sum, record_totals
    from meterframe.sources.lines import lines_from_table
    from meterframe.sources.nem12 import read_interval_days

    gen_lines = generated.generated_lines(spark, sf001, files=3)
    parsed = daily_sum(record_totals(read_interval_days(lines_from_table(gen_lines), on_error="fail")))
    days = generated.generated_days(spark, sf001)
    want = daily_sum(
        days.select("nmi", "interval_date", F.aggregate("values", F.lit(0).cast("decimal(28,6)"),
                                                        lambda a, x: (a + x).cast("decimal(28,6)")).alias("total"))
    )
    assert parsed.exceptAll(want).count() == 0 and want.exceptAll(parsed).count() == 0
    assert want.count() > 0


def test_generated_records_are_not_broadcast(spark):
    """A few short spans give many records; these must not be sent whole to every executor."""
    from meterframe.sources.generate import generate_interval_days, render_lines

    spans = spark.sql("""SELECT concat('M', id) AS nmi, DATE'2020-01-01' AS first_date, DATE'2022-12-31' AS last_date
                         FROM range(10)""")
    limit = "spark.sql.maxBroadcastTableSize"
    spark.conf.set(limit, "1MB")
    try:
        lines = render_lines(generate_interval_days(spans), files=2).select("file_name", "line_no", "line").collect()
    finally:
        spark.conf.unset(limit)
    records = 10 * 2 * (3 * 365 + 1)
    assert sum(r["line"].startswith("300,") for r in lines) == records
    for name in {r["file_name"] for r in lines}:
        numbers = sorted(r["line_no"] for r in lines if r["file_name"] == name)
        assert numbers == list(range(1, len(numbers) + 1))
