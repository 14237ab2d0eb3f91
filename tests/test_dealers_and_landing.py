"""Dealers connected through long chains of phones, and raw files landed on several days. All names and numbers are made up."""

from autolot.operators.entities import seller_entities


def test_long_chain_and_shared_hotline(spark):
    chain = [f"Salon {i:03d} - 09{i:08d} - 09{i + 1:08d}" for i in range(200)]
    hotline = [f"Branch {i} - 0800 111 222" for i in range(50)]
    rows = seller_entities(spark.createDataFrame([(s,) for s in [*chain, *hotline, "No phone"]], "seller string")).collect()
    assert {r.seller: (r.entity, r.entity_size) for r in rows} == {
        **{s: (min(chain), 200) for s in chain}, **{s: (min(hotline), 50) for s in hotline}, "No phone": ("No phone", 1)}
