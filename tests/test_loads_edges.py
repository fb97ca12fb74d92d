"""Loads into the readings table on small made-up deliveries."""

import datetime as dt
import random
from decimal import Decimal

from meterframe.operators.landing import landing_dedup
from meterframe.operators.quality import reconcile_load
from meterframe.operators.tables import (
    append_readings,
    conform_delivered_csv,
    first_come_files,
    merge_readings,
    settle_first_files,
)

TABLE = "id string, nmi string, timestamp timestamp_ntz, consumption decimal(28,6)"
LINES = "file_name string, line_no long, line string"


def table(spark, rows=()):
    return spark.createDataFrame(
        [(i, n, dt.datetime.strptime(d, "%Y%m%d"), Decimal(c)) for i, n, d, c in rows], TABLE
    )


def as_dict(df):
    return {(r["nmi"], r["timestamp"].strftime("%Y%m%d")): (r["id"], r["consumption"]) for r in df.collect()}


def test_first_come_files_follow_a_chain(spark):
    # a and b share a key, b and c share another: a loads, so b is refused, so c loads.
    pairs = spark.createDataFrame(
        [("a", "N1", dt.datetime(2025, 1, 1)), ("b", "N1", dt.datetime(2025, 1, 1)),
         ("b", "N2", dt.datetime(2025, 1, 2)), ("c", "N2", dt.datetime(2025, 1, 2)),
         ("d", "N3", dt.datetime(2025, 1, 3))],
        "file_name string, nmi string, timestamp timestamp_ntz",
    )
    got = {r["file_name"]: r["loads"] for r in first_come_files(pairs).collect()}
    assert got == {"a": True, "b": False, "c": True, "d": True}


def test_files_load_as_if_taken_one_by_one(spark):
    draw = random.Random(3)
    keys = {f"f{k:02}": {draw.randrange(60) for _ in range(draw.randint(1, 5))} for k in range(40)}
    taken, expected = set(), {}
    for name in sorted(keys):
        expected[name] = not keys[name] & taken
        taken |= keys[name] if expected[name] else set()
    day = dt.datetime(2025, 1, 1)
    pairs = spark.createDataFrame(
        [(name, f"N{key}", day) for name, held in keys.items() for key in held],
        "file_name string, nmi string, timestamp timestamp_ntz",
    )
    assert {r["file_name"]: r["loads"] for r in first_come_files(pairs).collect()} == expected


def test_each_round_of_a_chain_reads_fewer_rows(spark):
    # Each file shares one key with the next.
    day = dt.datetime(2025, 1, 1)
    rows = [(f"f{k}", f"N{key}", day) for k in range(8) for key in (k, k + 1)]
    still_open = spark.createDataFrame(rows, "file_name string, nmi string, timestamp timestamp_ntz")
    sizes, refused = [], []
    while settled := settle_first_files(still_open):
        refused += [row["file_name"] for row in settled[0].collect()]
        still_open = settled[1]
        sizes.append(still_open.count())
    assert refused == ["f1", "f3", "f5", "f7"]
    assert sizes == sorted(set(sizes), reverse=True) and sizes[-1] == 0


def test_append_is_all_or_nothing_per_file(spark):
    existing = table(spark, [("id-1", "N1", "20250101", "1")])
    deliveries = spark.createDataFrame([
        ("d/1.csv", 1, "nmi,timestamp,consumption"), ("d/1.csv", 2, "N2,20250101,2.0000005\r"), ("d/1.csv", 3, ""),
        ("d/2.csv", 1, "N3,20250101,3"), ("d/2.csv", 2, "N1,20250101,9"),
        ("d/3.csv", 1, "N2,20250101,5"),
        ("d/4.csv", 1, "N4,20250101,4"), ("d/4.csv", 2, "N4,20250101,4"),
        ("d/5.csv", 1, "N5,20250101,1e1"), ("d/5.csv", 2, "N6,20250101,x"),
        ("d/6.csv", 1, " N6,20250101, 6 "),
        ("d/7.csv", 1, "N2,20250101,7"), ("d/7.csv", 2, "N7,20250101"),
    ], LINES)
    after, refused = append_readings(existing, deliveries)
    got = as_dict(after)
    assert got[("N1", "20250101")] == ("id-1", Decimal(1))
    assert got[("N2", "20250101")][1] == Decimal("2.000001")
    assert got[(" N6", "20250101")][1] == Decimal(6)
    assert set(got) == {("N1", "20250101"), ("N2", "20250101"), (" N6", "20250101")}
    reasons = {r["file_name"]: (r["line_no"], r["reason"]) for r in refused.collect()}
    assert reasons == {
        "d/2.csv": (2, "existing_key"), "d/3.csv": (1, "loaded_by_earlier_file"),
        "d/4.csv": (2, "repeated_key"), "d/5.csv": (2, "bad_consumption"),
        "d/7.csv": (1, "loaded_by_earlier_file"),
    }


def test_reconciliation_counts_missing_and_unexpected_readings(spark):
    days = spark.createDataFrame(
        [("N1", dt.date(2025, 1, 1)), ("N1", dt.date(2025, 1, 1)), ("N1", dt.date(2025, 1, 2))],
        "nmi string, interval_date date",
    )
    loaded = table(spark, [("a", "N1", "20250101", "1"), ("b", "N2", "20250101", "1"), ("c", "N3", "20250101", "1")])
    assert tuple(reconcile_load(days, loaded).first()) == (2, 3, 1, 2)


def test_conform_names_the_first_rule_broken_and_gives_passing_lines_an_id(spark):
    deliveries = spark.createDataFrame([
        ("a.csv", 1, "N1,20250101,1.0000005"), ("a.csv", 2, "N2,20250101,1"), ("b.csv", 1, "N2,20250101,x"),
        ("b.csv", 2, "N2,20250101,2"), ("b.csv", 3, "N3,20250230,2"), ("b.csv", 4, ",20250101,2"),
    ], LINES)
    rows = conform_delivered_csv(deliveries).orderBy("file_name", "line_no").collect()
    assert [r["reason"] for r in rows] == [
        None, "duplicate_key", "bad_consumption", "duplicate_key", "bad_timestamp", "bad_nmi"
    ]
    assert rows[0]["consumption"] == Decimal("1.000001")
    assert len(rows[0]["id"]) == 36 and all(r["id"] is None for r in rows[1:])


def test_merge_is_idempotent_and_keeps_ids(spark):
    existing = table(spark, [("id-1", "N1", "20250101", "1"), ("id-2", "N2", "20250101", "2")])
    updates = spark.createDataFrame(
        [("N1", dt.datetime(2025, 1, 1), Decimal(10)), ("N3", dt.datetime(2025, 1, 1), Decimal(3))],
        "nmi string, timestamp timestamp_ntz, consumption decimal(28,6)",
    )
    once = merge_readings(existing, updates)
    twice = merge_readings(once, updates)
    assert as_dict(once) == as_dict(twice)
    got = as_dict(once)
    assert got[("N1", "20250101")] == ("id-1", Decimal(10)) and got[("N2", "20250101")] == ("id-2", Decimal(2))
    shuffled = merge_readings(existing, updates, max_broadcast_rows=0)
    assert as_dict(shuffled) == got


def test_landing_dedup_with_copies_and_unknown_senders(spark):
    t = dt.datetime(2025, 1, 1, 10, tzinfo=dt.timezone.utc)
    rows = [
        (2, "f", t, None, 1), (2, "f", t, None, 1), (1, "f", t, None, 1),
        (3, "f", t + dt.timedelta(hours=2), "S2", 2), (4, "f", t + dt.timedelta(hours=1), "S1", None),
        (5, "g", t, None, None),
    ]
    df = spark.createDataFrame(rows, "landing_id long, file_name string, landed_at timestamp, sender string, attempt int")
    got = {r["file_name"]: r for r in landing_dedup(df).collect()}
    assert got["f"]["first_landing_id"] == 1 and got["f"]["landings"] == 4 and got["f"]["sender"] == "S1"
    assert got["g"]["sender"] is None and got["g"]["landings"] == 1


def test_lookup_on_laid_out_table_prunes_and_pushes_down(spark, sf001, tmp_folder):
    import datetime as dt2

    from meterframe.operators.analytics import lookup_meter
    from meterframe.plans.catalog import read_table
    from meterframe.sinks.files import write_readings_table

    path = f"{tmp_folder}/readings"
    write_readings_table(read_table(spark, sf001, "meter_readings"), path)
    table = spark.read.parquet(path)
    start, end = dt2.date(2025, 10, 6), dt2.date(2025, 10, 19)
    nmis = ["ZH40000001", "ZQ00000001"]
    got = lookup_meter(table, nmis, start, end)
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(month" in plan and "In(nmi" in plan
    want = lookup_meter(read_table(spark, sf001, "meter_readings"), nmis, start, end)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0 and want.count() > 0
