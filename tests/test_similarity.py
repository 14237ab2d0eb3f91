"""Near-duplicate descriptions compared with an all-pairs check on texts built here."""

import itertools
import random

from autolot.operators.similarity import near_duplicates


def _jaccard(a, b):
    def sh(t):
        w = t.lower().split()
        return {" ".join(w[i:i + 3]) for i in range(len(w) - 2)}
    A, B = sh(a), sh(b)
    return len(A & B) / len(A | B) if A and B else 0.0


def test_near_duplicates_match_brute_force(spark):
    rng = random.Random(3)
    vocab = [f"w{i}" for i in range(400)]
    docs = []
    for g in range(6):
        base = [rng.choice(vocab) for _ in range(120)]
        for k in range(4):
            words = list(base)
            for _ in range(k * 2):
                words[rng.randrange(len(words))] = rng.choice(vocab)
            docs.append((f"https://cars.example/g{g}-{k}", " ".join(words)))
    docs.append(("https://cars.example/short", "two words"))
    df = spark.createDataFrame(docs, "url string, description string")
    got = {(r.url_a, r.url_b): r.similarity for r in near_duplicates(df).collect()}
    truth = {}
    for (ua, ta), (ub, tb) in itertools.combinations(sorted(docs), 2):
        j = _jaccard(ta, tb)
        if j >= 0.8:
            truth[(ua, ub)] = j
    assert truth, "the generated texts must contain near copies"
    assert set(got) <= set(truth)
    assert len(set(got) & set(truth)) >= 0.95 * len(truth)
    for k, v in got.items():
        assert abs(v - truth[k]) < 1e-9
