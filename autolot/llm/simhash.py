"""SimHash fingerprints of texts, and all fingerprints within a Hamming distance.

Every pair of neighbouring words is a term. The bits of its hash vote for or against the
bits of the fingerprint with a weight that grows with the length of the words, as long
words are rarer and tell more. Texts that share most of their terms thus get fingerprints
that differ in few bits.

Fingerprints within a distance are found by permuted block tables. Bits are cut into more
blocks than may differ, so some blocks of two such fingerprints are equal: each table joins
on one choice of blocks. Everything here is a DataFrame expression.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 64
SPACE = " \t\n\v\f\r"
# Two 32-bit counters in one number: bit k of a hash counts in one, bit k + 32 in the other.
BOTH_COUNTERS, COUNTER = (1 << 32) + 1, (1 << 32) - 1


def fingerprints(texts: DataFrame, keys: list[str], text: str = "text") -> DataFrame:
    """The keys and the 64-bit fingerprint (long) of each text.

    Rows with equal keys are pieces of one text and vote together, so repeating a row changes
    nothing. Case and white space don't count. Null, empty and blank texts have the
    fingerprint of one empty word. Columns other than the keys are left out.
    """
    words = F.split(F.lower(F.btrim(F.coalesce(F.col(text), F.lit("")), F.lit(SPACE))), f"[{SPACE}]+")
    rows = texts.select(*keys, words.alias("_words"))
    terms = rows.select(*keys, F.inline(F.arrays_zip(F.col("_words").alias("_word"), F.slice("_words", F.lit(2), F.size("_words")).alias("_next"))))
    weight = F.length("_word") + 1
    terms = terms.select(*keys, F.xxhash64("_word", "_next").alias("_hash"), weight.cast("long").alias("_weight"))
    votes = [F.sum(F.shiftright("_hash", k).bitwiseAND(F.lit(BOTH_COUNTERS)) * F.col("_weight")).alias(f"_{k}") for k in range(32)]
    counts = terms.groupBy(*keys).agg(F.sum("_weight").alias("_all"), *votes)
    bits = F.lit(0).cast("long")
    for k in range(32):
        low, high = F.col(f"_{k}").bitwiseAND(F.lit(COUNTER)), F.shiftrightunsigned(f"_{k}", 32)
        for bit, votes_for in ((k, low), (k + 32, high)):
            bits = bits.bitwiseOR(F.when(2 * votes_for > F.col("_all"), F.lit(signed(1 << bit)).cast("long")).otherwise(F.lit(0).cast("long")))
    return counts.select(*keys, bits.alias("fingerprint"))


def distance(a: Column, b: Column) -> Column:
    """Number of bits in which two fingerprints differ."""
    return F.bit_count(a.bitwiseXOR(b))


def likeness(a: Column, b: Column) -> Column:
    """Share of bits in which two fingerprints agree, 0 to 1."""
    return 1 - distance(a, b) / BITS


def signed(bits: int) -> int:
    """The long that holds these 64 bits."""
    return bits - (1 << BITS if bits >> (BITS - 1) else 0)


def table_masks(radius: int, equal_blocks: int) -> list[int]:
    """The bits that each table compares: every choice of equal_blocks out of radius + equal_blocks blocks."""
    n = radius + equal_blocks
    edges = [k * BITS // n for k in range(n + 1)]
    blocks = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    return [signed(sum(chosen)) for chosen in combinations(blocks, equal_blocks)]


def within(queries: DataFrame, prints: DataFrame, radius: int = 3, equal_blocks: int = 2) -> DataFrame:
    """All pairs of a query's fingerprint and one of `prints` that differ in at most radius bits.

    Both tables need the column fingerprint; nulls take no part. Every value counts once,
    however many texts have it. Returns fingerprint (of the query), near and distance, each
    pair once. More equal blocks mean more tables with fewer chance matches: 2 suit up to
    about a hundred million fingerprints.
    """
    masks = table_masks(radius, equal_blocks)
    blocks = F.posexplode(F.array(*(F.col("fingerprint").bitwiseAND(F.lit(m).cast("long")) for m in masks))).alias("table", "block")
    tables = lambda df: df.select("fingerprint").filter("fingerprint is not null").distinct().select("fingerprint", blocks)
    met = tables(queries).alias("q").join(tables(prints).alias("p"), ["table", "block"])
    a, b = F.col("q.fingerprint"), F.col("p.fingerprint")
    # A pair that meets in several tables counts in the first of them.
    differ = a.bitwiseXOR(b)
    first = F.array_position(F.array(*(differ.bitwiseAND(F.lit(m).cast("long")) == 0 for m in masks)), True) - 1
    return met.filter(distance(a, b) <= radius).filter(first == F.col("table")).select(a.alias("fingerprint"), b.alias("near"), distance(a, b).alias("distance"))
