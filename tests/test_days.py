"""Daily runs over several days, from stored pages and from CSV files made up for the test."""

import datetime as dt

import pytest
from autolot.operators.raw import winning_rows
from autolot.operators.staging import empty_staging, upsert
from autolot.plans import store
from autolot.plans import loads as L
from autolot.plans.csv_loads import load_csv_files
from autolot.schemas import RAW_CSV_FILES_SCHEMA
from tests.test_golden_run import new_root

HEADER = "Tên xe,Link xe,Giá xe_raw,Ngày đăng,Nơi bán"
DAYS = [dt.date(2024, 3, k) for k in (1, 2, 3, 4)]


def rows_of(frame):
    return sorted(map(tuple, frame.collect()))


def csv_files(spark):
    body = lambda *lines: "﻿" + "\r\n".join([HEADER, *lines]) + "\r\n"
    return spark.createDataFrame([
        (7, DAYS[0], "b.csv", body('"Kia ""S""\n2015",a,199 Triệu,1/3/2024,Huế', "Vios,b,1 Tỷ,31/02/2024,Huế", "Vios,b,1 Tỷ,1/3/2024,Huế")),
        (3, DAYS[0], "a.csv", body("Vios,a,5 Tỷ,1/3/2024,Huế", "Vios,,1 Tỷ,x,Huế", "Vios,old,1 Tỷ,1/3/2024,Huế")),
        (9, DAYS[2], "c.csv", body("Vios,c,2 Tỷ,1/3/2024,Huế", "Vios,a,3 Tỷ,1/3/2024,Huế")),
        (10, DAYS[3], "d.csv", body()),
    ], RAW_CSV_FILES_SCHEMA)


def known(spark):
    return upsert(empty_staging(spark), winning_rows(L.good_of(L.tag_raw(spark.createDataFrame(
        [(20240101, 1, "old", "Vios")], "batch_id long, source_seq long, link string, model string")))))


def test_csv_rows_are_traced_to_file_and_line(spark):
    root = new_root()
    staging = load_csv_files(spark, csv_files(spark), known(spark), root)
    assert {r.link: (r.listing_id, r.price) for r in staging.collect()} == {"old": (1, 10**9), "a": (2, 3 * 10**9), "b": (3, 10**9), "c": (4, 2 * 10**9)}
    assert rows_of(spark.read.parquet(f"{root}/csv_rejects")) == [(3, 3, "a.csv", "", "bad_date"), (7, 3, "b.csv", "b", "bad_date")]
    assert rows_of(spark.read.parquet(f"{root}/csv_load_counts")) == [
        (3, "a.csv", DAYS[0], 3, 1, 2, 1), (7, "b.csv", DAYS[0], 3, 1, 2, 1), (9, "c.csv", DAYS[2], 2, 0, 2, 1), (10, "d.csv", DAYS[3], 0, 0, 0, 0)]
    with pytest.raises(FileNotFoundError):
        load_csv_files(spark, csv_files(spark), known(spark), new_root(), days=[DAYS[1]])
