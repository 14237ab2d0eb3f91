import re
from collections import Counter, defaultdict

import pytest

from autolot.llm import mixing, queries

SCHEMA = "doc_id long, text string, source string, taken string"


def reshared(sizes, weights=(5, 2, 1), most=3):
    """Targets by sharing the excess again and again."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target, full, left = {}, set(), sum(sizes.values())
    while True:
        open_ = [s for s in names if s not in full]
        rate = (left - sum(most * sizes[s] for s in full)) / max(1, sum(weight[s] for s in open_))
        over = {s for s in open_ if weight[s] * rate > most * sizes[s]}
        if not over:
            return {s: most * sizes[s] if s in full else weight[s] * rate for s in names}
        full |= over


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def check(rows, got):
    sizes = defaultdict(int)
    for _, t, s, _ in rows:
        sizes[s] += len(words(t))
    want = reshared(sizes)
    taken = Counter()
    for r in got:
        taken[r.source] += r.taken
        assert 0 <= r.taken <= 3 * r.size and r.source_size == sizes[r.source]
        assert r.target == pytest.approx(want[r.source])
    assert all(abs(taken[s] - want[s]) <= 1 for s in sizes)


def test_budgets_are_met_to_the_word(spark):
    rows = [(i, "w " * (i % 37), ["a", "b", "b", "b", "c", None, "é"][i % 7], "x") for i in range(900)]
    rows += [(1000 + i, None, "empty", "x") for i in range(3)] + [(5000, " one\ntwo  three " * 700, "a", "x"), (None, "no id", "a", "x")]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(7)
    got = mixing.measure_mix(docs).collect()
    check(rows, got)
    assert sorted(map(str, mixing.measure_mix(docs.repartition(3)).collect())) == sorted(map(str, got))
    mixed = mixing.mix(docs).collect()
    taken = Counter()
    for r in mixed:
        taken[r.doc_id] += len(words(r.text))
    assert taken == Counter({r.doc_id: r.taken for r in got if r.taken})
    assert {r.taken for r in mixed} == {"x"}


def test_repeated_rows_share_the_cut(spark):
    rows = [(1, "w " * 100, "a", "x")] * 6 + [(2, "v " * 400, "b", "x")]
    got = mixing.measure_mix(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(got) == 7 and all(abs(sum(r.taken for r in got if r.source == s) - [r.target for r in got if r.source == s][0]) <= 6 for s in "ab")


def test_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert mixing.measure_mix(docs).count() == 0 and mixing.mix(docs).count() == 0


def test_sample_documents(spark, sf0001):
    rows = [(r.doc_id, r.text, r.source, None) for r in queries.documents(spark, sf0001).collect()]
    check(rows, [r.__class__(**r.asDict(), source={d: s for d, _, s, _ in rows}[r.doc_id]) for r in queries.weighted_mix(spark, sf0001).collect()])
