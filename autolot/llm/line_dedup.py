"""Removal of lines that several documents share, keeping them in one document.

Line hashes are range-partitioned and sorted by (hash, document, position), so a line
found in every document is spread over many tasks. Each task streams its sorted rows
once and knows the first document of every line it meets. Only the line at the edge of
a task can have begun in an earlier one; those few lines are settled by a small join.
The result is not text but one compressed bitmap of kept lines per document, which
`apply_keep_bitmaps` turns into text next to the documents.
"""

from __future__ import annotations

import hashlib
import sys
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from autolot.llm import words
from autolot.llm.columns import put_back, set_aside
from autolot.session import checkpoint_dir, ship_with_tasks

LINES = "hi long, lo long, doc_id long, text_key long, pos long"
SHARED = "hi long, lo long, doc_id long, text_key long, pos long, first_doc long, at_edge boolean"
NO_ID = 2**63 - 1


def line_key(line: bytes) -> bytes:
    """The form in which lines are compared: trimmed of ASCII white space, A-Z in lower case."""
    return line.strip().lower()


def hashed_lines(batches: Iterator[pa.RecordBatch], min_chars: int) -> Iterator[pa.RecordBatch]:
    """A row for every line that is long enough to be compared, with a 128-bit hash of its key."""
    for batch in batches:
        for part in words.slices(batch, "text"):
            keys, docs, texts, places = [], [], [], []
            rows = zip(part.column("doc_id").to_pylist(), part.column("text_key").to_pylist(),
                       part.column("text").cast(pa.large_binary()).to_pylist())
            for doc_id, text_key, text in rows:
                for pos, line in enumerate((text or b"").split(b"\n")):
                    key = line_key(line)
                    if len(key) >= min_chars and (len(key) >= 4 * min_chars or len(key.decode("utf-8", "replace")) >= min_chars):
                        keys.append(hashlib.blake2b(key, digest_size=16).digest())
                        docs.append(doc_id)
                        texts.append(text_key)
                        places.append(pos)
            halves = np.frombuffer(b"".join(keys), "<i8").reshape(-1, 2)
            yield pa.RecordBatch.from_arrays(
                [pa.array(halves[:, 0]), pa.array(halves[:, 1]), *(pa.array(x, pa.int64()) for x in (docs, texts, places))],
                names=["hi", "lo", "doc_id", "text_key", "pos"])


def first_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Stream sorted lines and attach the first document of each line within the task.

    Passes on only lines found after their first document, and all rows of the line
    that the task begins with.
    """
    edge = current = None
    for batch in batches:
        if not batch.num_rows:
            continue
        hi, lo, doc = (batch.column(k).to_numpy() for k in ("hi", "lo", "doc_id"))
        if current is None:
            edge = current = (hi[0], lo[0])
            first = doc[0]
        new = np.ones(len(hi), bool)
        new[1:] = (hi[1:] != hi[:-1]) | (lo[1:] != lo[:-1])
        new[0] = (hi[0], lo[0]) != current
        begins = np.flatnonzero(new)
        firsts = np.concatenate([[first], doc[begins]])[np.cumsum(new)]
        current, first = (hi[-1], lo[-1]), firsts[-1]
        at_edge = (hi == edge[0]) & (lo == edge[1])
        keep = pa.array(at_edge | (doc != firsts))
        full = pa.RecordBatch.from_arrays([*batch.columns, pa.array(firsts), pa.array(at_edge)],
                                          names=[*batch.schema.names, "first_doc", "at_edge"])
        yield full.filter(keep)


def task_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The last line of a task's sorted rows with its first document there."""
    last = None
    for batch in batches:
        if batch.num_rows:
            hi, lo, doc = (batch.column(k).to_numpy() for k in ("hi", "lo", "doc_id"))
            same = np.flatnonzero((hi == hi[-1]) & (lo == lo[-1]))[0]
            if last is None or last[:2] != (hi[-1], lo[-1]):
                last = (hi[-1], lo[-1], doc[same])
    if last is not None:
        yield pa.RecordBatch.from_arrays([pa.array([x], pa.int64()) for x in last], names=["hi", "lo", "doc_id"])


def packed_bitmap(dropped: np.ndarray) -> bytes:
    """A compressed bitmap with a 1 for every kept line; lines past its end are kept."""
    keep = np.ones((int(max(dropped)) // 8 + 1) * 8, np.uint8)
    keep[dropped] = 0
    return zlib.compress(np.packbits(keep).tobytes())


def kept_lines(text: str, bitmap: bytes) -> str:
    """The text without the lines that the bitmap leaves out."""
    keep = np.unpackbits(np.frombuffer(zlib.decompress(bitmap), np.uint8)).tolist()
    lines = text.split("\n")
    return "\n".join([line for line, k in zip(lines, keep) if k] + lines[len(keep) :])


def with_text_key(docs: DataFrame) -> DataFrame:
    """doc_id (null: the greatest id), text, and a hash that tells apart rows that share an id."""
    return docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"), F.col("text").cast("string").alias("text"),
                       F.xxhash64("text").alias("text_key"))


def keep_bitmaps(docs: DataFrame, min_chars: int = 10) -> DataFrame:
    """Compressed bitmaps of the lines to keep, for documents that lose any.

    A line is compared by `line_key`. If a key of at least min_chars code points is in
    two or more documents, it stays only in the one with the smallest doc_id, there as
    often as it was. Documents need columns doc_id and text; other columns are ignored.
    Rows with the same doc_id count as one document, and so do all rows without one,
    which come last. A null text is one empty line. An empty table gives an empty result.

    Returns doc_id, text_key (tells apart rows sharing an id), n_dropped and keep_bitmap.
    """
    ship_with_tasks(words, sys.modules[__name__])
    checkpoint_dir(docs.sparkSession)
    keyed = with_text_key(docs)
    lines = keyed.mapInArrow(lambda batches: hashed_lines(batches, min_chars), LINES)
    ranged = lines.repartitionByRange("hi", "lo", "doc_id").sortWithinPartitions("hi", "lo", "doc_id", "pos").checkpoint()
    ends = ranged.mapInArrow(task_ends, "hi long, lo long, doc_id long").groupBy("hi", "lo").agg(F.min("doc_id").alias("earlier"))
    found = ranged.mapInArrow(first_documents, SHARED)
    settled = found.filter(~F.col("at_edge")).select("doc_id", "text_key", "pos").unionAll(
        # One row per task at most, so the broadcast side is as small as the number of tasks.
        found.filter("at_edge").join(F.broadcast(ends), ["hi", "lo"], "left")
        .filter(F.col("doc_id") > F.least("first_doc", "earlier")).select("doc_id", "text_key", "pos"))
    dropped = settled.groupBy("doc_id", "text_key").agg(F.collect_set("pos").alias("dropped"))

    pack = F.pandas_udf(lambda positions: positions.map(packed_bitmap), "binary")
    return dropped.select("doc_id", "text_key", F.size("dropped").cast("long").alias("n_dropped"), pack("dropped").alias("keep_bitmap"))


def apply_keep_bitmaps(docs: DataFrame, bitmaps: DataFrame, count_as: str | None = "n_dropped") -> DataFrame:
    """The documents with all their columns and their text cut to the kept lines.

    The number of dropped lines is added as column count_as, in place of one of that name;
    None adds no column. A null text stays null. Columns of any other names don't clash.
    """
    ship_with_tasks(words, sys.modules[__name__])
    cut = F.pandas_udf(lambda texts, maps: pd.Series([None if t is None else kept_lines(t, b) for t, b in zip(texts, maps)]), "string")
    kept = bitmaps.select(F.struct("doc_id", "text_key").alias("_of"), F.struct("n_dropped", "keep_bitmap").alias("_kept"))
    key = F.struct(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"), F.xxhash64(F.col("text").cast("string")).alias("text_key"))
    # The bitmaps are far smaller than the texts: hashing them spares the texts a sort.
    joined = set_aside(docs, "doc_id", "text").withColumn("_key", key).join(kept.hint("shuffle_hash"), F.col("_key") == F.col("_of"), "left")
    shorter = cut(F.when(F.col("_kept").isNotNull(), F.col("text")), F.col("_kept.keep_bitmap"))
    text = F.when(F.col("_kept").isNotNull(), shorter).otherwise(F.col("text"))
    count = [F.coalesce("_kept.n_dropped", F.lit(0)).cast("long").alias(count_as)] if count_as else []
    columns = [c for c in docs.columns if c != count_as]
    return joined.select(*(text.alias("text") if c == "text" else column for c, column in zip(columns, put_back(columns, "doc_id", "text"))), *count)
