"""Numbering lines of text files the test writes itself, at any split size."""

import os

from meterframe.operators.consumption import daily_last
from meterframe.sources.lines import scan_lines
from meterframe.sources.nem12 import read_interval_days


def _write(folder, name, text):
    path = os.path.join(folder, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(text)
    return path


def _files(tmp_folder):
    rec = "300,20251001," + ",".join(["1.5"] * 48) + ",A,,,20251002000000,"
    hdr = "200,NMI0000001,E1,E1,E1,N1,M1,kWh,30,"
    other = hdr.replace("NMI0000001", "NMI0000009")
    _write(tmp_folder, "in box/a#1.csv", "﻿100,NEM12,x,y,z\r\n" + other + "\r\n" + rec + "\r\n900")
    body = [hdr] + [rec.replace("20251001", f"202510{d:02d}") for d in range(1, 31)]
    _write(tmp_folder, "in box/b_1of2.csv", "\n".join(["100,NEM12,x,y,z"] + body[:10]) + "\n")
    _write(tmp_folder, "in box/b_2of2.csv", "\n".join(body[10:] + ["900"]) + "\n")
    return os.path.join(tmp_folder, "in box")


def test_line_numbers_and_cleaning(spark, tmp_folder):
    root = _files(tmp_folder)
    lines = scan_lines(spark, root).collect()
    by_file = {}
    for r in lines:
        by_file.setdefault(r["source_file"].rsplit("/", 1)[-1], []).append((r["line_no"], r["value"]))
    a = sorted(by_file["a%231.csv"])
    assert [n for n, _ in a] == [1, 2, 3, 4] and a[0][1] == "100,NEM12,x,y,z" and a[3][1] == "900"
    assert sorted(n for n, _ in by_file["b_2of2.csv"]) == list(range(1, 23))


def test_same_readings_at_any_split_size(spark, tmp_folder):
    root = _files(tmp_folder)
    whole = daily_last(read_interval_days(scan_lines(spark, root), on_error="fail"))
    assert whole.count() == 31
    spark.conf.set("spark.sql.files.maxPartitionBytes", "300")
    spark.conf.set("spark.sql.files.openCostInBytes", "0")
    try:
        scan = scan_lines(spark, root)
        assert scan.rdd.getNumPartitions() > 10
        split = daily_last(read_interval_days(scan, on_error="fail"))
        assert split.exceptAll(whole).count() == 0 and whole.exceptAll(split).count() == 0
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.files.openCostInBytes")
