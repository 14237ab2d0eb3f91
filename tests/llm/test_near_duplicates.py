import random
import re

from autolot.llm import near_duplicates, queries


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_force(rows):
    """Number of shingles and smallest linked doc_id, by comparing all pairs that share a shingle."""
    sets = {d: shingles(t) for d, t in rows}
    holders = {}
    for d, s in sets.items():
        for x in s:
            holders.setdefault(x, []).append(d)
    group = {d: d for d in sets}

    def top(d):
        while group[d] != d:
            d = group[d]
        return d

    for d, s in sorted(sets.items()):
        for e in {e for x in s for e in holders[x] if e < d}:
            common = len(s & sets[e])
            if top(d) != top(e) and 100 * common >= 75 * (len(s) + len(sets[e]) - common):
                a, b = sorted((top(d), top(e)))
                group[b] = a
    return {d: (len(s), top(d)) for d, s in sets.items()}


def grouped(df):
    rows = df.collect()
    assert len(rows) == len({r.doc_id for r in rows})
    return {r.doc_id: (r.n_shingles, r.component_id) for r in rows}


def test_copies_edits_and_odd_rows(spark):
    rng = random.Random(5)
    word = lambda: "".join(rng.choices("abcdefgh", k=5))
    base = [word() for _ in range(120)]
    rows = [(100 + i, " ".join(base)) for i in range(60)]
    for i in range(260):  # a large group whose members are close to the base and less so to each other
        copy = list(base)
        for _ in range(rng.randrange(1, 4)):
            copy[rng.randrange(120)] = word()
        rows.append((1000 + i, " ".join(copy)))
    for i in range(40):  # a chain in which only neighbours are linked
        rows.append((3000 - i, " ".join(f"w{k}" for k in range(i * 8, i * 8 + 100))))
    for i in range(80):  # a shared passage in texts that differ otherwise
        rows.append((5000 + i, " ".join(base[:60] + [word() for _ in range(60)])))
    rows += [(1, None), (2, ""), (3, " \n"), (4, "One two"), (5, "one  TWO\n"), (6, "one two three"), (7, "a b c d e"), (8, "A b c d e"), (9, "É b"), (10, "é b")]
    docs = spark.createDataFrame([(t, d, "x") for d, t in rows], "text string, doc_id long, node string").repartition(6)
    assert grouped(near_duplicates.near_duplicate_groups(docs)) == brute_force(rows)
    kept = near_duplicates.keep_one(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {d for d, (_, c) in brute_force(rows).items() if d == c}


def test_crowd_of_edits_of_one_text(spark):
    rng = random.Random(8)
    word = lambda: "".join(rng.choices("abcdefgh", k=6))
    base = [word() for _ in range(150)]
    rows = []
    for i in range(500):  # from near copies of the base to texts that only resemble it, and pairs of those
        copy = [word() if rng.random() < i % 10 / 100 else w for w in base]
        rows.append((10 * i, " ".join(copy)))
        if i % 25 == 9:
            copy[rng.randrange(150)] = word()
            rows.append((10 * i + 1, " ".join(copy)))
    want = brute_force(rows)
    assert len({c for _, c in want.values()}) > 100
    assert grouped(near_duplicates.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"))) == want


def test_repeated_rows_missing_ids_and_empty_table(spark):
    rows = [(1, "a b c d e f"), (1, "a b c d e f"), (2, "a b c d e f"), (None, "a b c d e f"), (None, "other words here"), (3, None), (3, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted(((r.doc_id, r.n_shingles, r.component_id) for r in near_duplicates.near_duplicate_groups(docs).collect()), key=str)
    assert got == sorted([(1, 2, 1), (1, 2, 1), (2, 2, 1), (None, 2, 1), (None, 1, None), (3, 0, 3), (3, 0, 3)], key=str)
    assert near_duplicates.near_duplicate_groups(docs.limit(0)).count() == 0


def test_sample_documents(spark, sf001):
    rows = [(r.doc_id, r.text) for r in queries.documents(spark, sf001).collect()]
    assert grouped(queries.near_duplicate_documents(spark, sf001)) == brute_force(rows)
