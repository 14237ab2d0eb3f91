"""Documents and their lengths in flat token files that have no index.

A token file is nothing but token ids of fixed width, with a separator id at the end of
each document. Files are cut into blocks that are searched for separators at once. The
document that runs over the edge of a block is measured by a prefix scan over one small
row per block: the last separator before it, and the number of documents so far.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from autolot.session import checkpoint_dir, ship_with_tasks

BLOCK_TOKENS = 1 << 20


def document_lengths(spark: SparkSession, path: str, separator: int, width: int = 2, block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """file, document (from 0), first_token, n_tokens (without the separator) and closed.

    Reads all files of a folder as little-endian unsigned ids of `width` bytes (1, 2, 4 or
    8). Two separators in a row enclose an empty document. Tokens after the last separator
    are a document that isn't closed. Empty files have none; a file whose size isn't a
    multiple of the width is an error. A file may have up to 2 GB.
    """
    ship_with_tasks(sys.modules[__name__])
    checkpoint_dir(spark)
    size = block_tokens * width
    files = spark.read.format("binaryFile").load(path).filter("length > 0")
    n_blocks = F.ceil(F.col("length") / size).cast("int")
    blocks = files.select(F.col("path").alias("file"), "content", F.explode(F.sequence(F.lit(0), n_blocks - 1)).alias("block")).select(
        "file", "block", F.substring("content", F.col("block") * size + 1, F.lit(size)).alias("tokens"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                block = batch.column("block")[i].as_py()
                ids = np.frombuffer(batch.column("tokens")[i].as_buffer(), f"<u{width}")
                ends = np.flatnonzero(ids == separator) + block * block_tokens
                yield pa.RecordBatch.from_arrays([batch.column("file").slice(i, 1), pa.array([block], pa.int32()), pa.array([block * block_tokens + len(ids)], pa.int64()),
                                                  pa.array([ends], pa.list_(pa.int64()))], names=["file", "block", "tokens_so_far", "ends"])

    scanned = blocks.mapInArrow(run, "file string, block int, tokens_so_far long, ends array<long>").checkpoint()
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    last = F.row_number().over(Window.partitionBy("file").orderBy(F.desc("block"))) == 1
    edges = scanned.select("file", "block", F.array_max("ends").alias("end"), F.size("ends").alias("n")).select(
        "file", "block", F.coalesce(F.max("end").over(earlier), F.lit(-1)).alias("before"), F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("number"), last.alias("last"))
    joined = scanned.join(edges, ["file", "block"])
    rest = F.when(F.col("last") & (F.greatest("before", F.coalesce(F.array_max("ends"), F.lit(-1))) + 1 < F.col("tokens_so_far")), F.array("tokens_so_far")).otherwise(
        F.array().cast("array<long>"))
    stops = joined.withColumn("starts", F.concat(F.array(F.col("before") + 1), F.transform("ends", lambda e: e + 1))).withColumn("stops", F.concat("ends", rest))
    found = F.transform("stops", lambda stop, i: F.struct((F.col("number") + i).alias("document"), F.get("starts", i).alias("first_token"), (stop - F.get("starts", i)).alias("n_tokens"),
                                                          (i < F.size("ends")).alias("closed")))
    return stops.select("file", F.inline(found))
