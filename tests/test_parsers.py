"""Edge cases of the column parsers, on small rows built here."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from autolot.functions.parse import (
    business_key,
    parse_digits,
    parse_post_date,
    parse_price,
    price_band,
    resolve_link,
    type_year_label,
    year_from_text,
)

PRICES = [
    ("1 Tỷ 250 Triệu", 1250000000),
    ("1 Tỷ 50 Tr.", 1050000000),
    ("2 Tỷ", 2000000000),
    ("3 ty", 3000000000),
    ("2 TỶ", 2000000000),
    ("850 Triệu", 850000000),
    ("850tr", 850000000),
    ("1 Tỷ 200", 1000000000),
    ("1,5 Tỷ", 5000000000),
    ("1.250 Triệu", 250000000),
    ("Triệu 500", 500000000),
    ("Giá trên 500", 500000000),
    ("2 Tỉ", None),
    ("500000000", None),
    ("Liên hệ", 0),
    ("0 Triệu", 0),
    ("0 Tỷ", None),
    ("", None),
    ("   ", None),
    (None, None),
    ("99999999999 Tỷ", None),
    ("482 Triệu", 482000000),
]


def _eval(spark, values, fn, typ="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {typ}")
    return [r[0] for r in df.select(fn(F.col("x"))).collect()]


def test_parse_price(spark):
    got = _eval(spark, [p for p, _ in PRICES], parse_price)
    assert got == [e for _, e in PRICES]


def test_parse_digits(spark):
    cases = [("80,000 Km", 80000), ("0 Km", 0), ("-5", 5), ("1.5 vạn", 15), ("Km", None), ("", None),
             ("3000000000", None), ("000123", 123), (None, None)]
    assert _eval(spark, [c for c, _ in cases], parse_digits) == [e for _, e in cases]


def test_parse_post_date(spark):
    d = dt.date(2024, 3, 5)
    cases = [("5/3/2024", d), ("05/03/2024", d), ("31/02/2024", None), ("2024-03-05", None), ("5/3/24", None),
             (" 5/3/2024", None), ("5/3/2024 ", None), ("5/3/2024\n", None), ("", None), (None, None)]
    assert _eval(spark, [c for c, _ in cases], parse_post_date) == [e for _, e in cases]


def test_year_from_text(spark):
    cases = [("2015", 2015), ("", None), ("20l5", None), ("2015\n", None), ("1234567890", None), (None, None)]
    assert _eval(spark, [c for c, _ in cases], year_from_text) == [e for _, e in cases]


def test_business_key_examples(spark):
    df = spark.createDataFrame([("Kia Morning", "2015"), (None, None)], "m string, y string")
    got = [r[0] for r in df.select(business_key("m", "y")).collect()]
    assert got == ["86857f98489cb21c4aa900af565ecbc4", "b14a7b8059d9c055954c92674ce60032"]
    loc = spark.createDataFrame([("Hà Nội",), ("Ha Noi",)], "l string")
    assert [r[0] for r in loc.select(business_key("l")).collect()] == [
        "06138fe51b32e70959ca4a729cf1ba5c", "995e856381b8072a2a6afe00fb8617e1"]


@pytest.mark.parametrize("price,label", [
    (199999999, "<200M"), (200000000, "200-500M"), (500000000, "200-500M"), (500000001, "500M-1T"),
    (1000000000, "500M-1T"), (1000000001, ">1T"), (None, "Unknown")])
def test_price_band(spark, price, label):
    df = spark.createDataFrame([(price,)], "p long")
    assert df.select(price_band("p")["bucket_label"]).first()[0] == label


def test_resolve_link_and_label(spark):
    df = spark.createDataFrame(
        [(" xe-a ", "Xe cũ", "2015"), ("/xe-b", "Xe mới", ""), (None, "", ""), ("", "", ""),
         ("https://h.example/x", "", "2020")], "h string, t string, y string")
    rows = df.select(resolve_link("h", "https://cars.example").alias("l"), type_year_label("t", "y").alias("ty")).collect()
    assert [r.l for r in rows] == ["https://cars.example/xe-a", "https://cars.example/xe-b", "", "",
                                   "https://cars.example/https://h.example/x"]
    assert [r.ty for r in rows] == ["Xe cũ - 2015", "Xe mới", "", "", "2020"]
