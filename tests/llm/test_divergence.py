import random
import re
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from autolot.llm import divergence


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def directly(rows, min_docs, top):
    """The same distances and marks from plain dictionaries."""
    uses, holders = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in rows:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower(text))
        uses[lang or "", source or ""].update(terms)
        holders[lang or ""].update(set(terms))
    out = set()
    for lang, held in holders.items():
        kept = [t for t, n in held.items() if n >= min_docs]
        groups = {s: {t: c[t] for t in kept} for (k, s), c in uses.items() if k == lang}
        whole = {t: sum(g[t] for g in groups.values()) for t in kept}

        def shares(counts):
            total = sum(counts.values()) + 5 * len(kept)
            return {t: 1 + 10**9 * (n + 5) // total for t, n in counts.items()}

        p, q = {s: shares(g) for s, g in groups.items()}, shares(whole)
        for s, g in groups.items():
            pairs = sorted((-sum(abs(p[s][t] - p[o][t]) for t in kept), o.encode()) for o in groups if o != s)
            marks = sorted((q[t] - p[s][t], t.encode()) for t in kept if g[t] and p[s][t] > q[t])[:top]
            out |= {(lang, s, part, item.decode(), -v, k) for part, found in (("pair", pairs), ("term", marks)) for k, (v, item) in enumerate(found, 1)}
    return out


def test_equals_direct_computation_over_many_cells(spark, monkeypatch):
    monkeypatch.setattr(divergence, "SOURCES_PER_BLOCK", 2)
    monkeypatch.setattr(divergence, "TERMS_PER_BLOCK", 8)
    monkeypatch.setattr(divergence, "PIECE", 50)
    monkeypatch.setattr(divergence, "TERMS_HELD", 30)
    rng = random.Random(3)
    words = [*"abcdefghijklmnopqrstuvwxyz", "The", "THE", "été", "ÉTÉ", "nhà", "日本", "x1y", "don't", "𝒳"]
    rows = [(rng.choice(["en", "vi", None]), rng.choice(["a", "é", "z", None, "", "hot", "hot", "hot"]), " ".join(rng.choices(words, k=rng.randrange(40)))) for _ in range(200)]
    rows += [("en", "silent", None), ("en", "silent", " 12 !"), ("xx", "p", "rare"), ("xx", "q", ""), ("yy", "alone", "w")] + rows[:5] + [("en", "a", "long " * 20_000)]
    docs = spark.createDataFrame(rows, "lang string, source string, text string").withColumn("value", F.lit(1))
    got = divergence.source_divergence(docs, min_docs=6, top_terms=4).collect()
    assert len(got) == len({tuple(r) for r in got}) and {tuple(r) for r in got} == directly(rows, 6, 4)
    assert divergence.source_divergence(docs.limit(0)).count() == 0
