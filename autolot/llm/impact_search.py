"""Exact top-k search by inner product over an impact-ordered index.

Vectors are dealt into blocks. The index of a block has one posting segment for each level
of impact: all components whose size lies between two powers of two. Queries take the
segments from the greatest impact down and add up scores. What the segments not yet read
could still add to a score is bounded by the product of the query's length and that of
the vector's unread part. Once this proves that only a few vectors of the block can be
among a query's best, reading stops and these are scored again exactly.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from autolot.session import ship_with_tasks

BLOCK_VECTORS = 8192
BLOCK_QUERIES = 2048


def matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as rows of whole numbers, short ones filled up with zeros."""
    vectors = vectors.combine_chunks()
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(vectors), width))
    out[np.arange(width) < lengths[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return out


def segments(vectors: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Posting segments by falling impact, each with the length of every vector's part below it."""
    level = np.frexp(np.abs(vectors))[1]
    out = []
    for impact in np.unique(level[vectors != 0])[::-1]:
        below = np.where(level < impact, vectors, 0)
        out.append((np.where(level == impact, vectors, 0), np.sqrt((below**2).sum(axis=1))))
    return out


def best_in_block(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int) -> list[tuple[np.ndarray, ...]]:
    """(query ids, vector ids, scores) of each query's k best vectors of a block, itself left out."""
    scores = np.zeros((len(queries), len(vectors)))
    lengths = np.sqrt((queries**2).sum(axis=1))[:, None]
    own = query_ids[:, None] == ids
    possible = ~own
    for postings, unread in segments(vectors):
        scores += queries @ postings.T
        margin = lengths * unread * (1 + 1e-9)
        if len(ids) > k + 1:
            sure = np.where(own, -np.inf, scores - margin)
            possible = ~own & (scores + margin >= np.partition(sure, -k, axis=1)[:, -k, None])
        if np.count_nonzero(possible) <= 4 * k * len(queries):
            break
    found = []
    for i, row in enumerate(possible):
        at = np.flatnonzero(row)
        exact = vectors[at].astype(np.int64) @ queries[i].astype(np.int64)
        best = np.lexsort((ids[at], -exact))[:k]
        found.append((np.full(len(best), query_ids[i]), ids[at[best]], exact[best]))
    return found


def search(vectors: DataFrame, queries: DataFrame, k: int = 10, scale: int = 1024) -> DataFrame:
    """The k vectors with the highest score for each query: query_id, rank (from 1), vec_id, score.

    Both tables need vec_id and embedding; other columns are ignored. A component x counts
    as floor(scale * x), the score is the inner product, and equal scores are ranked by
    vec_id. Vectors that are null or have null or non-finite components take no part, nor
    do rows without vec_id. A query isn't compared with rows of its own id; of several
    queries with one id, the least vector counts. Missing components count as 0. Scores
    must fit in 64 bits. All vectors are searched for all queries, block by block.
    """
    ship_with_tasks(sys.modules[__name__])
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double")).alias("vector")
    usable = lambda df: df.filter(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & finite).select(F.col("vec_id").cast("long").alias("vec_id"), whole)
    rows, asked = usable(vectors), usable(queries).groupBy("vec_id").agg(F.min("vector").alias("vector"))
    n_blocks = max(1, -(-rows.count() // BLOCK_VECTORS))
    n_groups = max(1, -(-asked.count() // BLOCK_QUERIES))
    dealt = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    blocks = rows.select("vec_id", "vector", dealt(n_blocks).alias("block"), every(n_groups).alias("queries"))
    groups = asked.select("vec_id", "vector", every(n_blocks).alias("block"), dealt(n_groups).alias("queries"))

    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        names = ["query_id", "vec_id", "score"]
        if not left.num_rows or not right.num_rows:
            return pa.table({n: pa.array([], pa.int64()) for n in names})
        width = max(max(t["vector"].combine_chunks().value_lengths().to_pylist()) for t in (left, right))
        found = best_in_block(left["vec_id"].to_numpy(), matrix(left["vector"], width), right["vec_id"].to_numpy(), matrix(right["vector"], width), k)
        return pa.table({n: pa.array(np.concatenate(c).astype(np.int64)) for n, c in zip(names, zip(*found))})

    keys = ["block", "queries"]
    best = blocks.groupBy(*keys).cogroup(groups.groupBy(*keys)).applyInArrow(run, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
