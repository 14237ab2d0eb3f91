import math

import numpy as np
import pytest

from autolot.llm import impact_search, queries


def brute_force(rows, asked, k=10):
    ok = [(i, [math.floor(1024 * x) for x in v]) for i, v in rows if v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = set()
    for q, v in ok:
        if asked(q):
            scores = sorted((-sum(a * b for a, b in zip(v, w)), i) for i, w in ok if i != q)[:k]
            out |= {(q, r, i, -s) for r, (s, i) in enumerate(scores, 1)}
    return out


def result(df):
    rows = [tuple(r) for r in df.select("query_id", "rank", "vec_id", "score").collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


@pytest.mark.parametrize("block", [40, 8192])
def test_odd_vectors_match_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(impact_search, "BLOCK_VECTORS", block)
    monkeypatch.setattr(impact_search, "BLOCK_QUERIES", block // 10)
    rng = np.random.default_rng(2)
    rows = [(i, [float(x) for x in rng.normal(size=6)]) for i in range(300)] + [(1000 + i, [0.5] * 6) for i in range(30)]
    rows += [(2000, None), (2010, [1.0, None]), (2020, [float("nan")] * 6), (2030, [float("inf")] * 6), (2040, []), (2050, [0.0] * 6), (2060, [-3.0, 2.0]), (2070, [1e-9, -1e-9])]
    table = spark.createDataFrame([(v, i, i) for i, v in rows], "embedding array<double>, vec_id long, score long").repartition(5)
    assert result(impact_search.search(table, table.filter("vec_id % 10 = 0"))) == brute_force(rows, lambda i: i % 10 == 0)


def test_few_vectors_and_empty_table(spark):
    table = spark.createDataFrame([(1, [1.0]), (2, [2.0])], "vec_id long, embedding array<float>")
    assert result(impact_search.search(table, table)) == {(1, 1, 2, 1024 * 2048), (2, 1, 1, 1024 * 2048)}
    assert impact_search.search(table.limit(0), table).count() == 0 and impact_search.search(table, table.limit(0)).count() == 0


def test_sample_embeddings(spark, sf001):
    rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{sf001}/embeddings.parquet").collect()]
    assert result(queries.best_matches(spark, sf001)) == brute_force(rows, lambda i: i % 100 == 0)


def test_search_stops_before_the_last_segment():
    rng = np.random.default_rng(4)
    vectors = np.floor(1024 * rng.normal(size=(2000, 32)) / 6)
    vectors[:10] = vectors[10]
    read = []
    original = impact_search.segments

    def counted(v):
        for s in original(v):
            read.append(1)
            yield s

    impact_search.segments = counted
    try:
        impact_search.best_in_block(np.arange(2000), vectors, np.array([0]), vectors[:1], 10)
    finally:
        impact_search.segments = original
    assert len(read) < len(original(vectors))
