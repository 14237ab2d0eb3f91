"""Near-duplicate listing descriptions: MinHash signatures, LSH banding, exact Jaccard check."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SHINGLE_WORDS = 3
BANDS = 10
ROWS_PER_BAND = 3


def shingles(docs: DataFrame, text: str = "description") -> DataFrame:
    """(url, shingles): distinct 3-word shingles of the lower-cased text split on white space.

    Each shingle is kept as the 64-bit hash of its three words, so set
    operations run on primitive arrays (hash sets) rather than on strings.
    """
    words = docs.select("url", F.split(F.trim(F.lower(text)), r"(?U)\s+").alias("w")).filter(
        F.size("w") >= SHINGLE_WORDS)
    sh = F.transform(F.sequence(F.lit(1), F.size("w") - SHINGLE_WORDS + 1),
                     lambda i: F.xxhash64(*[F.element_at("w", i + j) for j in range(SHINGLE_WORDS)]))
    return words.select("url", F.array_distinct(sh).alias("shingles"))


def near_duplicates(docs: DataFrame, threshold: float = 0.8, seed: int = 7) -> DataFrame:
    """Pairs (url_a < url_b) whose shingle sets have Jaccard similarity of at least `threshold`.

    Signatures are 30 MinHash values (the smallest 64-bit hash of any
    shingle under 30 seeded hash functions). Candidates are pairs agreeing
    on all hashes of at least one band of the signatures (10 bands of 3 hashes: a pair at similarity 0.8 is
    missed with probability about 0.001); every candidate's similarity is
    then computed exactly from the shingle sets, so no pair below the
    threshold is returned.
    """
    # Shingle sets feed the signatures and the exact check: checkpoint them once.
    sh = shingles(docs).checkpoint()
    n = BANDS * ROWS_PER_BAND
    ex = sh.select("url", F.explode("shingles").alias("s"))
    sig = ex.groupBy("url").agg(*[F.min(F.xxhash64("s", F.lit(seed + i))).alias(f"h{i}") for i in range(n)])
    bands = sig.select("url", F.posexplode(F.array(*[
        F.xxhash64(*[F.col(f"h{b * ROWS_PER_BAND + j}") for j in range(ROWS_PER_BAND)]) for b in range(BANDS)
    ])).alias("band", "key"))
    a = bands.alias("a")
    b = bands.alias("b")
    cand = a.join(b, (F.col("a.band") == F.col("b.band")) & (F.col("a.key") == F.col("b.key"))
                  & (F.col("a.url") < F.col("b.url"))).select(
        F.col("a.url").alias("url_a"), F.col("b.url").alias("url_b")).distinct()
    sa = sh.select(F.col("url").alias("url_a"), F.col("shingles").alias("sa"))
    sb = sh.select(F.col("url").alias("url_b"), F.col("shingles").alias("sb"))
    scored = cand.join(sa, "url_a").join(sb, "url_b").select(
        "url_a", "url_b",
        (F.size(F.array_intersect("sa", "sb")) / F.size(F.array_union("sa", "sb"))).cast("double").alias("similarity"))
    return scored.filter(F.col("similarity") >= threshold)
