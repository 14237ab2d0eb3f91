"""Dense ids and key lookups on rows built here, against direct computation."""

from pyspark.sql import functions as F

from autolot.operators import warehouse as W
from autolot.operators.keys import assign_dense_ids


def test_dense_ids_follow_order_without_gaps(spark):
    rows = [(b, s) for b in (3, 1, 2) for s in (50, 7, 1_500_000, 9)]
    df = spark.createDataFrame(rows, "b long, s long")
    out = assign_dense_ids(df, ["b", "s"], [F.col("b"), F.floor(F.col("s") / 1000)], "id", start=100)
    got = [(r.b, r.s, r.id) for r in out.orderBy("id").collect()]
    want = [(b, s, 101 + i) for i, (b, s) in enumerate(sorted(rows))]
    assert got == want


def test_salted_lookup_equals_plain_join(spark, monkeypatch):
    # One hot key holds most rows; the salted path must give the same answer as a plain join.
    rows = [(i, "hot" if i % 3 else f"k{i % 7}") for i in range(300)] + [(999, "missing")]
    df = spark.createDataFrame(rows, "listing_id long, seller_bk string")
    km = spark.createDataFrame([("hot", 1)] + [(f"k{j}", 10 + j) for j in range(7)],
                               "business_key string, surrogate_key long")
    monkeypatch.setattr(W, "BROADCAST_MEMBERS", 0)
    salted = W.lookup_keys(df, km, "seller_bk", "seller_sk", members=8)
    plain = df.join(km.withColumnRenamed("business_key", "seller_bk").withColumnRenamed("surrogate_key", "seller_sk"),
                    "seller_bk", "left")
    cols = ["listing_id", "seller_bk", "seller_sk"]
    assert sorted(salted.select(*cols).collect()) == sorted(plain.select(*cols).collect())
