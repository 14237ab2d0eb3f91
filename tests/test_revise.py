"""Days corrected after later ones are loaded, against warehouses that had the right rows from the start."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from autolot.operators.staging import empty_staging
from autolot.plans import loads as L
from autolot.plans import store
from autolot.schemas import DIM_BK, DIMENSIONS, MART_NAMES
from tests.test_golden_run import new_root, raw_frame

# Listings made up for the test: (batch, seq, link, model, year_raw, price_raw, location, posted_raw, views_raw, exterior_color)
DAYS = [
    (20240301, 1, "a", "Kia Morning", "2015", "199 Triệu", "Hà Nội", "1/3/2024", "10", "Đỏ"),
    (20240301, 2, "b", "Toyota Vios", "2020", "480 Triệu", "TP HCM", "2/3/2024", "40", "Bạc"),
    (20240302, 1, "a", "Kia Morning", "2015", "190 Triệu", "Huế", "1/3/2024", "11", "Xanh"),
    (20240302, 2, "c", "Ford Everest", "2022", "1 Tỷ", "Huế", "2/3/2024", "70", "Đen"),
    (20240302, 3, "d", "Lexus RX", "2021", "3 Tỷ", "TP HCM", "2/3/2024", "71", "Đen"),
    (20240302, 4, "x", "Mazda 3", "2019", "550 Triệu", "Hà Nội", "31/02/2024", "5", "Đỏ"),
    (20240303, 1, "b", "Toyota Vios", "2020", "470 Triệu", "TP HCM", "2/3/2024", "44", "Bạc"),
    (20240303, 2, "d", "Lexus RX", "2021", "2 Tỷ", "Hà Nội", "2/3/2024", "80", "Trắng"),
    (20240304, 1, "a", "Kia Morning", "2015", "180 Triệu", "Hà Nội", "1/3/2024", "15", "Đỏ"),
]
START = dt.datetime(2024, 1, 1)


def replay(spark, raw, **kw):
    root = new_root()
    L.replay_batches(spark, raw, empty_staging(spark), root, initial_load_ts=START, **kw)
    return root


def contents(spark, root):
    """Everything stored, with keys replaced by what they stand for."""
    dims = L.current_dims(spark, root)
    fact = L.fact_with_business_keys(store.read_batches(spark, root, "fact"), dims)
    assert fact.count() == fact.select("fact_id").distinct().count()
    assert all(d.count() == d.select("surrogate_key").distinct().count() for d in dims.values())
    tables = {
        "fact": fact.select("batch_id", "link", *DIM_BK.values(), "price", "km", "posted_date", "views", "loaded_at"),
        "staging": store.read_batches(spark, root, "staging").drop("listing_id"),
        "rejects": store.read_batches(spark, root, "rejects"),
        "counts": L.batch_report(spark, root),
        **{d: dims[d].drop("surrogate_key") for d in DIMENSIONS},
    }
    marts = L.refresh_marts(spark, root, refreshed_at=START)
    tables |= {m: marts[m].drop("source_fact_id") for m in MART_NAMES}
    return {name: sorted(map(str, df.select(*sorted(df.columns)).collect())) for name, df in tables.items()}


def test_rerun_of_an_earlier_day_corrects_later_ones(spark):
    """The rerun brings two new models and a day that was never loaded."""
    raw = raw_frame(spark, DAYS)
    root = replay(spark, raw.filter("batch_id != 20240303"))
    wrong = F.col("link").isin("c", "d") & (F.col("batch_id") == 20240302)
    right = raw.withColumn("model", F.when(wrong, F.concat(F.lit("New "), "model")).otherwise(F.col("model")))
    L.replay_batches(spark, right, empty_staging(spark), root, after=20240301, last_day=20240303)
    assert contents(spark, root) == contents(spark, replay(spark, right))


def test_rerun_of_an_earlier_snapshot_never_gives_a_key_twice(spark):
    root = new_root()
    staging = lambda *models: spark.createDataFrame([(k, f"{m}-link", m) for k, m in enumerate(models, 1)], "listing_id long, link string, model string")
    full = lambda df: empty_staging(spark).unionByName(df, allowMissingColumns=True)
    for batch, models in ((1, "AB"), (2, "AC"), (3, "ACE"), (2, "ABD")):
        L.load_warehouse(spark, full(staging(*models)), root, batch_id=batch, load_ts=START)
    fact = store.read_batches(spark, root, "fact")
    star = L.W.join_star(fact, L.current_dims(spark, root)["dim_model"], L.current_dims(spark, root)["dim_location"])
    assert sorted((r.batch_id, r.link, r.model) for r in star.collect()) == [(b, f"{m}-link", m) for b, ms in ((1, "AB"), (2, "ABD"), (3, "ACE")) for m in ms]
    assert fact.select("fact_id").distinct().count() == 8
