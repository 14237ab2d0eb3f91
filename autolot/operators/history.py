"""Full snapshots of every batch, kept as one row per link and unchanged stretch of batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from autolot.schemas import DIM_BK

VALUES = ["price", "km", "views", "posted_date", *DIM_BK.values()]


def compact_snapshots(snapshots: DataFrame, batches: DataFrame) -> DataFrame:
    """Stretches of neighbouring batches in which a link keeps all its values; NULL equals NULL.

    `batches` numbers the batch ids from 0 (idx). Returns link, from_batch, to_batch, batches (how
    many) and the values. A value that comes back, or a link that was away, starts a new stretch.
    Rows of `snapshots` belong to one batch, or hold until next_batch if they have it (NULL: to the end).
    """
    by_batch = Window.partitionBy("link").orderBy("idx")
    if "next_batch" in snapshots.columns:
        ends = batches.select(F.col("batch_id").alias("next_batch"), (F.col("idx") - 1).alias("last"))
        snapshots = snapshots.join(F.broadcast(ends), "next_batch", "left").withColumn("last", F.coalesce("last", F.lit(batches.count() - 1)))
    else:
        snapshots = snapshots.withColumn("last", F.lit(None).cast("int"))
    rows = snapshots.join(F.broadcast(batches), "batch_id").select("link", "idx", F.coalesce("last", "idx").alias("last"), F.struct(*VALUES).alias("now"))
    same = (F.lag("last").over(by_batch) == F.col("idx") - 1) & F.lag("now").over(by_batch).eqNullSafe(F.col("now"))
    marked = rows.withColumn("starts", F.when(same, 0).otherwise(1))
    numbered = marked.withColumn("stretch", F.sum("starts").over(by_batch))
    out = numbered.groupBy("link", "stretch").agg(F.min("idx").alias("idx"), F.max("last").alias("last"), F.first("now").alias("now"))
    named = lambda at, name: F.broadcast(batches.select(F.col("idx").alias(at), F.col("batch_id").alias(name)))
    out = out.withColumn("batches", (F.col("last") - F.col("idx") + 1).cast("long")).join(named("idx", "from_batch"), "idx").join(named("last", "to_batch"), "last")
    return out.select("link", "from_batch", "to_batch", "batches", "now.*")


def expand_stretches(history: DataFrame, batches: DataFrame) -> DataFrame:
    """The snapshots that compact_snapshots was given: batch_id, link and the values."""
    inside = (F.col("batch_id") >= F.col("from_batch")) & (F.col("batch_id") <= F.col("to_batch"))
    ids = batches.agg(F.array_sort(F.collect_list("batch_id")).alias("ids"))
    rows = history.crossJoin(F.broadcast(ids)).withColumn("batch_id", F.explode("ids"))
    return rows.filter(inside).select("batch_id", "link", *VALUES)
