import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from autolot.llm import pitman_yor, queries


def brute_force(rows):
    """Everything but the model's own score: held_out, n_tokens, n_known, train_tokens and base_score."""
    tokens = lambda t: [*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")), None]
    held = lambda d: zlib.crc32(("" if d is None else str(d)).encode()) % 10 == 0
    seen = Counter(w for d, t in rows if not held(d) for w in tokens(t))
    n, v = sum(seen.values()), len(seen)
    return sorted(((str(d), held(d), len(tokens(t)), sum(seen[w] > 0 for w in tokens(t)), n,
                    pytest.approx(sum(math.log10((seen[w] + 0.1) / (n + 0.1 * (v + 1))) for w in tokens(t)))) for d, t in rows), key=lambda r: r[:4])


def plain(rows):
    return sorted(((str(r.doc_id), r.held_out, r.n_tokens, r.n_known, r.train_tokens, r.base_score) for r in rows), key=lambda r: r[:4])


def test_odd_rows(spark):
    rows = [(i, t) for i, t in enumerate(["A b a", None, "", " \n", "é É x", "a b " * 500, "same", "same"] * 6)] + [(None, "no id"), (3, "again a b")]
    docs = spark.createDataFrame([(t, d, 0.5) for d, t in rows], "text string, doc_id long, score double").repartition(4)
    got = pitman_yor.score(docs).collect()
    assert plain(got) == brute_force(rows)
    assert all(r.score < 0 for r in got)
    assert pitman_yor.score(docs.limit(0)).count() == 0


def test_nothing_to_train_on(spark):
    held = next(i for i in range(100) if zlib.crc32(str(i).encode()) % 10 == 0)
    row = pitman_yor.score(spark.createDataFrame([(held, "a b")], "doc_id long, text string")).first()
    assert (row.held_out, row.n_tokens, row.n_known, row.train_tokens) == (True, 3, 0, 0) and row.score <= 0


def test_small_blocks_give_the_same_counts(spark, monkeypatch, sf0001):
    monkeypatch.setattr(pitman_yor, "BLOCK_BYTES", 20_000)
    rows = [(r.doc_id, r.text) for r in queries.documents(spark, sf0001).collect()]
    assert plain(queries.language_model_scores(spark, sf0001).collect()) == brute_force(rows)


def test_held_out_documents_are_more_probable_than_by_the_baseline(spark, sf001):
    rows = [r for r in queries.language_model_scores(spark, sf001).collect() if r.held_out]
    perplexity = lambda column: 10 ** (-sum(r[column] for r in rows) / sum(r.n_tokens for r in rows))
    assert perplexity("score") < 0.8 * perplexity("base_score")


def test_scores_hardly_depend_on_the_number_of_buckets(spark, monkeypatch, sf0001):
    per_token = []
    for words_per_bucket in (10**9, 1000):
        monkeypatch.setattr(pitman_yor, "WORDS_PER_BUCKET", words_per_bucket)
        rows = [r for r in queries.language_model_scores(spark, sf0001).collect() if r.held_out]
        per_token.append(sum(r.score for r in rows) / sum(r.n_tokens for r in rows))
    assert per_token[0] == pytest.approx(per_token[1], abs=0.02)


def test_most_frequent_words_leave_out_ties_for_the_last_place(spark):
    counted = spark.createDataFrame([(1, 9), (2, 5), (3, 5), (4, 2)], "word long, n long")
    chosen = lambda most: sorted(r.word for r in pitman_yor.most_frequent(counted, most).collect())
    assert [chosen(k) for k in range(6)] == [[], [1], [1], [1, 2, 3], [1, 2, 3, 4], [1, 2, 3, 4]]
    assert pitman_yor.most_frequent(counted.limit(0), 3).count() == 0


def test_words_beyond_the_contexts_are_predicted_by_the_root(spark, sf0001):
    """Not by the root alone: their restaurants are seated after it, and predict as well as if seated with it."""
    docs = queries.documents(spark, sf0001)
    cost = lambda contexts: [-r.score for r in pitman_yor.score(docs, pitman_yor.Model(contexts=contexts)).collect() if r.held_out]
    few, all_words = cost(10), cost(10**6)
    assert len(few) == len(all_words) and sum(few) == pytest.approx(sum(all_words), rel=0.01)


def test_a_rare_word_predicts_its_follower(spark):
    """Made-up texts: "rare" is always followed by "friend", though both are too rare for a place among the contexts."""
    held = [i for i in range(200) if zlib.crc32(str(i).encode()) % 10 == 0][:2]
    rows = [(i, "a b " * 20 + ("rare friend" if i % 20 == 7 else "other thing")) for i in range(200) if zlib.crc32(str(i).encode()) % 10]
    rows += [(held[0], "rare friend"), (held[1], "friend rare")]
    got = {r.doc_id: r.score for r in pitman_yor.score(spark.createDataFrame(rows, "doc_id long, text string"), pitman_yor.Model(contexts=2)).collect()}
    assert got[held[0]] > got[held[1]] + 1


def test_probabilities_add_up_to_one(spark):
    """Texts of one word, scored after the same start, cover the vocabulary; what is left is for unknown words."""
    rng = np.random.default_rng(3)
    vocabulary = [f"w{i}" for i in range(40)]
    ids = iter(i for i in range(10**6) if zlib.crc32(str(i).encode()) % 10 == 0)
    train = [(i, " ".join(rng.choice(vocabulary, 30, p=np.arange(1, 41) / 820))) for i in range(10**6, 10**6 + 400) if zlib.crc32(str(i).encode()) % 10]
    asked = [(next(ids), w) for w in vocabulary] + [(next(ids), w + " " + w) for w in vocabulary] + [(next(ids), "")]
    got = {r.doc_id: r.score for r in pitman_yor.score(spark.createDataFrame(train + asked, "doc_id long, text string")).collect()}
    once, twice = (np.array([got[d] for d, _ in asked[k : k + 40]]) for k in (0, 40))
    # p(w | start) p(end | w) and p(w | start) p(w | w) p(end | w): their ratio is p(w | w), near w's frequency.
    assert 0.9 < (10 ** (twice - once)).sum() < 1.1
    assert 10 ** got[asked[-1][0]] < 0.05


def test_seating_follows_the_new_table_weight():
    rng = np.random.default_rng(1)
    counts = np.array([0, 1, 2, 50] * 500)
    few, many = (pitman_yor.reseated(counts, 0.5, np.full(len(counts), w), rng).reshape(-1, 4) for w in (0.01, 30.0))
    assert (few[:, :2] == [0, 1]).all() and few[:, 3].mean() < 1.5 < 10 < many[:, 3].mean() < 50
    # Two customers share a table with probability (1 - d) / (1 - d + w).
    even = pitman_yor.reseated(np.full(20000, 2), 0.5, np.full(20000, 0.5), rng)
    assert even.mean() == pytest.approx(1.5, abs=0.02)


def test_all_customers_are_reseated():
    """The mean number of tables is that of all seatings, weighed one by one through their recursion."""
    rng = np.random.default_rng(2)
    d, most = 0.75, 1000
    log_ways, means = np.full(most + 2, -np.inf), {}
    log_ways[0] = 0
    t = np.arange(most + 2)
    for n in range(most):
        with np.errstate(divide="ignore"):
            log_ways = np.logaddexp(np.append(-np.inf, log_ways[:-1]), log_ways + np.log(np.maximum(n - d * t, 0)))
        for w in (0.001, 2.0, 225.0, 5000.0) if n + 1 in (7, 200, 201, 1000) else ():
            p = log_ways + t * np.log(w)
            p = np.exp(p - p.max())
            means[n + 1, w] = (p * t).sum() / p.sum()
    for (n, w), mean in means.items():
        assert pitman_yor.reseated(np.full(4000, n), d, np.full(4000, w), rng).mean() == pytest.approx(mean, rel=0.03), (n, w)
    assert means[1000, 225.0] > 250
