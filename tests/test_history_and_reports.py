"""Reports and warehouse checks on rows made up for the test, against expected tables."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from autolot.operators import history as H
from autolot.operators import reports as RP
from autolot.operators import warehouse as W
from autolot.operators.staging import empty_staging, upsert
from autolot.operators.raw import winning_rows
from autolot.plans import loads as L
from autolot.schemas import DIM_FACT_KEY, DIMENSIONS
from tests.test_golden_run import LOAD_TS, new_root, raw_frame


def test_stretches_expand_to_the_same_snapshots(spark):
    rng = random.Random(1)
    ids = [20240101, 20240103, 20240104, 20240110, 20240201]
    rows = [(b, link, rng.choice([1, 2, None]), rng.choice([None, "m"])) for b in ids for link in "abcdefgh" if rng.random() < 0.8]
    values = "batch_id long, link string, price long, model_bk string"
    fact = spark.createDataFrame(rows, values)
    kinds = {"km": "long", "views": "int", "posted_date": "date"}
    fact = fact.withColumns({c: F.lit(None).cast(kinds.get(c, "string")) for c in H.VALUES if c not in fact.columns})
    batches = L.batch_index(spark.createDataFrame([(b,) for b in ids], "batch_id long"))
    history = H.compact_snapshots(fact, batches)
    back = H.expand_stretches(history, batches).select("batch_id", "link", "price", "model_bk")
    assert sorted(map(str, back.collect())) == sorted(map(str, fact.select("batch_id", "link", "price", "model_bk").collect()))
    stretches = 0
    for link in "abcdefgh":
        seen = {r[0]: r[2:] for r in rows if r[1] == link}
        stretches += sum(b in seen and (k == 0 or seen.get(ids[k - 1], "away") != seen[b]) for k, b in enumerate(ids))
    assert history.count() == stretches and history.agg(F.sum("batches")).first()[0] == len(rows)


def test_lifetimes_and_price_drops(spark):
    day = lambda k: 20240300 + k
    seen = [(day(1), 1, "a", "Lan 0900 111 222", "100 Triệu"), (day(9), 1, "a", "N/A", "95 Triệu"), (day(2), 1, "b", "Mai 0900 111 222, 0900 333 444", "200 Triệu"),
            (day(5), 1, "b", "Mai 0900 111 222, 0900 333 444", "189 Triệu"), (day(5), 2, "b", "", "Liên hệ"), (day(4), 1, "b", "Mai 0900 111 222, 0900 333 444", "180 Triệu"),
            (day(3), 1, "c", "", "1 Tỷ"), (day(3), 1, "c", "", "1 Tỷ"), (day(4), 1, "d", "Tú 0900 333 444", "")]
    raw = spark.createDataFrame(seen, "batch_id long, source_seq long, link string, seller string, price_raw string")
    lifetimes = RP.listing_lifetimes(raw)
    assert sorted(map(tuple, RP.lifetime_by_dealer(lifetimes).collect())) == [("", 1, 0.0, 0.0, 0), ("Lan 0900 111 222", 3, 11 / 3, 3.0, 8)]
    drops = lambda share: sorted(map(tuple, RP.price_drops(L.good_of(L.tag_raw(raw)), lifetimes, share).collect()))
    assert drops(0.05) == [("b", "Lan 0900 111 222", 200_000_000, 180_000_000, 0.1, 3)]
    assert [d[0] for d in drops(0.04)] == ["a", "b"]


def test_upsert_against_expected_table(spark):
    first = raw_frame(spark, [(1, 1, "a", "Kia", "2015", "1 Tỷ", "Huế", "1/3/2024", "5", "Đỏ"), (1, 2, "b", "Vios", "2016", "2 Tỷ", "Huế", "", "", "")])
    then = raw_frame(spark, [(2, 1, "c", "Audi", "2020", "3 Tỷ", "", "2/3/2024", "7", ""), (2, 2, "A", "Kia", "2015", "", "", "", "", ""), (2, 3, "a", "KIA", "2015", "", "Đà Nẵng", "", "6", "")])
    staging = empty_staging(spark)
    for raw in (first, then):
        staging = upsert(staging, winning_rows(L.good_of(L.tag_raw(raw))), LOAD_TS)
    got = sorted(tuple(r) for r in staging.select("listing_id", "link", "model", "price", "posted_date", "views", "location").collect())
    assert got == [(1, "a", "KIA", None, None, 6, "Đà Nẵng"), (2, "b", "Vios", 2 * 10**9, None, None, "Huế"),
                   (3, "c", "Audi", 3 * 10**9, dt.date(2024, 3, 2), 7, ""), (4, "A", "Kia", None, None, None, "")]


def small_star(spark):
    fact = spark.createDataFrame([("a", 1, 1), ("b", 2, 9), ("c", None, 1)], "link string, model_sk long, location_sk long")
    fact = fact.withColumns({k: F.lit(1).cast("long") for k in DIM_FACT_KEY.values() if k not in fact.columns})
    dims = {d: spark.createDataFrame([(1,)], "surrogate_key long") for d in DIMENSIONS}
    dims["dim_model"] = spark.createDataFrame([(1, "Kia", 2015)], "surrogate_key long, model string, year int")
    dims["dim_location"] = spark.createDataFrame([(1, "Huế")], "surrogate_key long, location string")
    return fact, dims


def test_star_keeps_facts_without_members_and_reports_them(spark):
    fact, dims = small_star(spark)
    star = W.join_star(fact, dims["dim_model"], dims["dim_location"])
    assert sorted(map(tuple, star.select("link", "model", "year", "location").collect())) == [("a", "Kia", 2015, "Huế"), ("b", None, None, None), ("c", None, None, "Huế")]
    assert sorted(map(tuple, W.check_foreign_keys(fact, dims).collect())) == [("b", "location_sk", 9), ("b", "model_sk", 2)]


def test_a_broken_key_stops_the_load(spark, monkeypatch):
    monkeypatch.setattr(W, "check_foreign_keys", lambda fact, dims: fact)
    root = new_root()
    staging = upsert(empty_staging(spark), winning_rows(L.good_of(L.tag_raw(raw_frame(spark)))), LOAD_TS)
    with pytest.raises(L.LoadError):
        L.load_warehouse(spark, staging, root, load_ts=LOAD_TS)
    assert L.store.last_completed(spark, root) is None
