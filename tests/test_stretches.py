"""Staging and fact rows that stay the same over several batches, with listings made up for the test."""

from pyspark.sql import functions as F

from autolot.operators.staging import empty_staging
from autolot.plans import loads as L
from autolot.plans import store
from tests.test_golden_run import LOAD_TS, new_root, raw_frame


def test_a_row_is_stored_once_and_read_for_every_batch(spark):
    row = lambda batch, link, price: (batch, 1, link, "Kia Morning", "2015", price, "Huế", "1/3/2024", "5", "Đỏ")
    raw = raw_frame(spark, [row(1, "a", "1 Tỷ"), row(2, "b", "2 Tỷ"), row(3, "c", "3 Tỷ"), row(4, "a", "4 Tỷ")])
    root = new_root()
    L.replay_batches(spark, raw, empty_staging(spark), root, load_ts=LOAD_TS, initial_load_ts=LOAD_TS)
    for table in ("staging", "fact"):
        assert store.read_stored(spark, root, table)[0].count() == 4
    fact = store.read_batches(spark, root, "fact").orderBy("fact_id").select("fact_id", "batch_id", "link", (F.col("price") / 10**9).cast("int")).collect()
    assert list(map(tuple, fact)) == [(1, 1, "a", 1), (2, 2, "a", 1), (3, 2, "b", 2), (4, 3, "a", 1), (5, 3, "b", 2), (6, 3, "c", 3),
                                      (7, 4, "a", 4), (8, 4, "b", 2), (9, 4, "c", 3)]


def test_copies_of_raw_rows_are_dropped_where_their_batch_already_is(spark):
    row = (1, 1, "a", "Kia Morning", "2015", "1 Tỷ", "Huế", "1/3/2024", "5", "Đỏ")
    shuffles = []

    def tagged(rows):
        out = L.tag_raw(rows)
        shuffles.append(out._jdf.queryExecution().executedPlan().toString().count("Exchange "))
        return out

    assert store.write_batches(raw_frame(spark, [row, row]), new_root(), "parsed_raw", "a", batches=2, then=tagged).count() == 1
    assert shuffles == [1]
