"""A two-batch load through staging, the warehouse and the marts, on rows built here."""

import datetime as dt
import os
import tempfile
import uuid
from contextlib import contextmanager
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from autolot.operators.staging import empty_staging
from autolot.plans import loads as L
from autolot.plans import store
from autolot.schemas import RAW_COLUMNS, RAW_SCHEMA

# Listings made up for the test:
# (batch, seq, link, model, year_raw, price_raw, location, posted_raw, views_raw, exterior_color)
ROWS = [
    (1, 1, "a", "Kia Morning", "2015", "199 Triệu", "Hà Nội", "1/3/2024", "10", "Đỏ"),
    (1, 2, "b", "Kia Morning", "2015", "200 Triệu", "Ha Noi", "01/03/2024", "0", "Trắng"),
    (1, 3, "c", "Toyota Vios", "2020", "480 Triệu", "TP HCM", "2/3/2024", "40", "Bạc"),
    (1, 4, "d", "Ford Everest", "2022", "1 Tỷ", "TP HCM", "2/3/2024", "70", "Đen"),
    (1, 5, "e", "Lexus RX", "2021", "Liên hệ", "", "", "", ""),
    (1, 6, "c", "Toyota Vios", "2020", "500 Triệu", "TP HCM", "2/3/2024", "45", "Bạc"),
    (1, 7, "x", "Mazda 3", "2019", "550 Triệu", "Hà Nội", "31/02/2024", "5", "Đỏ"),
    (2, 1, "a", "Kia Morning", "2015", "190 Triệu", "Hà Nội", "1/3/2024", "25", "Xanh"),
    (2, 2, "f", "Lexus RX", "2021", "3 Tỷ 250 Tr.", "Hà Nội", "6/3/2024", "70", "Đen"),
]
FIELDS = ["batch_id", "source_seq", "link", "model", "year_raw", "price_raw", "location", "posted_raw",
          "views_raw", "exterior_color"]
LOAD_TS = dt.datetime(2024, 3, 10)


def raw_frame(spark, rows=ROWS):
    out = []
    for r in rows:
        d = dict(zip(FIELDS, r))
        out.append(tuple([d["batch_id"], d["source_seq"]] + [d.get(c, "") for c in RAW_COLUMNS]
                         + [dt.datetime(2024, 3, 1)]))
    return spark.createDataFrame(out, RAW_SCHEMA)


def new_root():
    return os.path.join(tempfile.gettempdir(), "autolot-test-" + uuid.uuid4().hex[:10])


@contextmanager
def stopped_before_fact(monkeypatch):
    """A load in this block stops after staging and dimensions are written."""
    def stop(*_):
        raise InterruptedError

    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(L.W, "fact_rows", stop)
        yield


@pytest.fixture(scope="module")
def golden(spark):
    root = new_root()
    report = L.replay_batches(spark, raw_frame(spark), empty_staging(spark), root, load_ts=LOAD_TS,
                              initial_load_ts=LOAD_TS)
    marts = L.refresh_marts(spark, root, refreshed_at=LOAD_TS)
    return root, report, marts


def test_batches_and_ids(spark, golden):
    root, report, _ = golden
    rep = {r.batch_id: r for r in report.collect()}
    assert rep[1].staging_rows == 5 and rep[2].staging_rows == 6
    assert rep[1].rows_rejected == 1 and rep[1].rows_read == 7
    assert rep[1].new_links == 5 and rep[2].new_links == 1
    assert rep[1].fact_rows == 5 and rep[2].fact_rows == 6
    staging = store.read_batches(spark, root, "staging").filter("batch_id = 2")
    ids = {r.link: r.listing_id for r in staging.collect()}
    assert ids == {"a": 1, "b": 2, "c": 3, "d": 4, "e": 5, "f": 6}
    rejects = store.read_batches(spark, root, "rejects").collect()
    assert [(r.link, r.reason) for r in rejects] == [("x", "bad_date")]


def test_dimensions(spark, golden):
    root, _, _ = golden
    dims = L.current_dims(spark, root)
    assert dims["dim_model"].count() == 4
    assert dims["dim_location"].count() == 4
    kia = dims["dim_model"].filter(F.col("model") == "Kia Morning").first()
    assert kia.exterior_color == "Trắng"


def test_marts(golden):
    _, _, marts = golden

    def m(v):
        return Decimal(v) * 1_000_000

    a1 = [(r.model, r.year, r.listings_count, r.avg_price, r.min_price, r.max_price)
          for r in marts["price_by_model"].orderBy("id").collect()]
    assert a1 == [
        ("Kia Morning", 2015, 4, m("197.25"), m(190), m(200)),
        ("Lexus RX", 2021, 3, m(3250), m(3250), m(3250)),
        ("Ford Everest", 2022, 2, m(1000), m(1000), m(1000)),
        ("Toyota Vios", 2020, 2, m(500), m(500), m(500)),
    ]
    a2 = [(r.location, r.listings_count, r.avg_price) for r in marts["listings_by_location"].orderBy("id").collect()]
    assert a2 == [("Ha Noi", 5, m("807.8")), ("TP HCM", 4, m(750)), ("", 2, None)]
    a3 = [(r.posted_date, r.total_listings, r.total_views, r.avg_views_per_listing)
          for r in marts["views_by_day"].orderBy("id").collect()]
    assert a3 == [(dt.date(2024, 3, 6), 1, 70, Decimal("70.00")), (dt.date(2024, 3, 2), 4, 230, Decimal("57.50")),
                  (dt.date(2024, 3, 1), 4, 35, Decimal("8.75")), (None, 2, 0, Decimal("0.00"))]
    a4 = [(r.bucket_label, r.listings_count, r.avg_price) for r in marts["price_buckets"].orderBy("id").collect()]
    assert a4 == [("200-500M", 4, m(350)), ("500M-1T", 2, m(1000)), ("<200M", 2, m("194.5")),
                  ("Unknown", 2, None), (">1T", 1, m(3250))]
    t1 = [r.source_fact_id for r in marts["top_listings"].orderBy("id").collect()]
    assert t1 == [4, 9, 11, 3, 8, 6, 1, 2, 5, 7, 10]


def test_resume_after_stop_matches_uninterrupted(spark, golden, monkeypatch):
    _, report, _ = golden
    root = new_root()
    raw = raw_frame(spark)
    L.replay_batches(spark, raw, empty_staging(spark), root, load_ts=LOAD_TS, initial_load_ts=LOAD_TS, last_day=1)
    with stopped_before_fact(monkeypatch):
        L.replay_batches(spark, raw, empty_staging(spark), root, load_ts=LOAD_TS, initial_load_ts=LOAD_TS)
    resumed = L.replay_batches(spark, raw, empty_staging(spark), root, load_ts=LOAD_TS, initial_load_ts=LOAD_TS)
    assert sorted(resumed.collect()) == sorted(report.collect())
    nothing_left = L.replay_batches(spark, raw, empty_staging(spark), root, load_ts=LOAD_TS, initial_load_ts=LOAD_TS)
    assert sorted(nothing_left.collect()) == sorted(report.collect())


def test_retry_last_batch_changes_nothing(spark):
    root = new_root()
    raw = raw_frame(spark)
    L.replay_batches(spark, raw, empty_staging(spark), root, load_ts=LOAD_TS, initial_load_ts=LOAD_TS)
    fact_before = sorted(store.read_batches(spark, root, "fact").collect())
    L.replay_batches(spark, raw, empty_staging(spark), root, load_ts=LOAD_TS, after=1, first_day=2, last_day=2)
    fact_after = sorted(store.read_batches(spark, root, "fact").collect())
    assert fact_after == fact_before
    dims = L.current_dims(spark, root)
    assert dims["dim_model"].count() == 4


def test_corrected_rerun_replaces_all_that_the_batch_wrote(spark, monkeypatch):
    """Batch 2 first has a reject and a new location, then neither; a stopped rerun in between changes nothing."""
    root = new_root()
    args = dict(load_ts=LOAD_TS, initial_load_ts=LOAD_TS)
    raw = raw_frame(spark)
    second = F.col("batch_id") == 2
    bad = raw.withColumn("posted_raw", F.when(second & (F.col("link") == "f"), "31/02/2024").otherwise(F.col("posted_raw"))).withColumn(
        "location", F.when(second & (F.col("link") != "f"), "Elsewhere").otherwise(F.col("location")))
    L.replay_batches(spark, bad, empty_staging(spark), root, **args)

    def stored():
        return [sorted(map(str, store.read_batches(spark, root, t).collect())) for t in ("staging", "fact", "rejects", "batch_counts")]

    def second_batch():
        places = {r.location for r in L.current_dims(spark, root)["dim_location"].collect()}
        return [r.link for r in store.read_batches(spark, root, "rejects").filter(second).collect()], "Elsewhere" in places

    assert second_batch() == (["f"], True)
    before = stored()
    good = raw.filter(F.col("link") != "x")
    with stopped_before_fact(monkeypatch):
        L.replay_batches(spark, good, empty_staging(spark), root, after=1, **args)
    assert stored() == before
    L.replay_batches(spark, good, empty_staging(spark), root, after=1, **args)
    assert second_batch() == ([], False)


def test_tables_without_rows(spark):
    root = new_root()
    assert L.load_warehouse(spark, empty_staging(spark), root, batch_id=1, load_ts=LOAD_TS).count() == 0
    assert store.last_completed(spark, root) == 1
    assert store.read_batches(spark, root, "fact").count() == 0
    root = new_root()
    assert L.load_staging(spark, raw_frame(spark).filter("link = 'a'"), empty_staging(spark), root, load_ts=LOAD_TS).count() == 1
    assert store.read_batches(spark, root, "rejects").count() == 0
