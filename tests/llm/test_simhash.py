import random

from pyspark.sql import functions as F

from autolot.llm import simhash

SCHEMA = "doc_id long, text string, fingerprint string"


def prints(spark, rows):
    docs = spark.createDataFrame([(k, t, "kept out") for k, t in rows], SCHEMA)
    return {r.doc_id: r.fingerprint for r in simhash.fingerprints(docs, ["doc_id"]).collect()}


def by_votes(spark, text):
    """The fingerprint from one signed sum per bit."""
    words = text.lower().split()
    pairs = spark.createDataFrame([(a, b) for a, b in zip(words, [*words[1:], None])], "a string, b string")
    sums = [0] * 64
    for a, h in pairs.select("a", F.xxhash64("a", "b")).collect():
        for k in range(64):
            sums[k] += (len(a) + 1) * (1 if h >> k & 1 else -1)
    return simhash.signed(sum(1 << k for k in range(64) if sums[k] > 0))


def test_fingerprints(spark):
    rng = random.Random(2)
    words = ["".join(rng.choices("aeioubcdtn", k=rng.randrange(1, 9))) for _ in range(3000)]
    long = " ".join(rng.choices(words, k=400))
    got = prints(spark, [(1, long), (2, long.upper().replace(" ", "\n ")), (3, long[:-200] + " new end"), (4, " ".join(rng.choices(words, k=400))),
                         (5, None), (6, ""), (7, " \t\n"), (8, "one"), (9, long), (9, long), (None, "two words"), (10, "w " * 300_000)])
    assert got[1] == by_votes(spark, long) == got[2] == got[9]
    assert got[5] == got[6] == got[7] != got[8]
    bits = lambda a, b: (got[a] ^ got[b]).bit_count() if got[a] ^ got[b] >= 0 else ((got[a] ^ got[b]) + (1 << 64)).bit_count()
    assert bits(1, 3) < 16 < bits(1, 4) and None in got and 10 in got
    assert prints(spark, []) == {}


def test_all_fingerprints_within_a_radius(spark):
    rng = random.Random(4)
    values = [rng.getrandbits(64) for _ in range(40)]
    for v in values[:20]:
        for flips in range(6):
            values += [v ^ sum(1 << k for k in rng.sample(range(64), flips))] * rng.choice([1, 3])
    rows = [simhash.signed(v) for v in values]
    table = spark.createDataFrame([(v,) for v in [*rows, None]], "fingerprint long")
    for radius, equal_blocks in ((0, 1), (3, 2), (4, 3)):
        want = {(a, b, d) for a in set(rows[::7]) for b in set(rows) if (d := ((a ^ b) % (1 << 64)).bit_count()) <= radius}
        queries = spark.createDataFrame([(v,) for v in rows[::7]], "fingerprint long")
        got = [tuple(r) for r in simhash.within(queries, table, radius, equal_blocks).collect()]
        assert len(got) == len(set(got)) and set(got) == want
