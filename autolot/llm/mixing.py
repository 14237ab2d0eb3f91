"""Mixing of sources to target weights by exact word budgets.

Rows get hash-random keys and are range-partitioned and sorted by (source, key), so a
source with most of the rows is spread over many tasks. Sums per task and source, added
up in order, show in which task a source's budget ends; only there rows are added up one
by one. What comes out is one small row per source: how often the whole source is taken,
and the key at which its last, partial round stops. Texts themselves are never shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from autolot.llm.columns import put_back, set_aside
from autolot.session import checkpoint_dir

WORD = r"[^\x20\x09-\x0D]+"
WORD_START = r"(?<=[\x20\x09-\x0D])(?=[^\x20\x09-\x0D])"
BROADCAST_SOURCES = 100_000


def measured(docs: DataFrame, seed: int = 0) -> DataFrame:
    """The documents with _size (words in the text; null: 0) and _key (a random number fixed by the row and the seed)."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return docs.withColumns({"_size": F.regexp_count(text, F.lit(WORD)).cast("long"), "_key": F.xxhash64(F.lit(seed), "doc_id", "text")})


def source_targets(sizes: DataFrame, weights: Sequence[float], max_epochs: int) -> DataFrame:
    """Target words of each source of (source, source_size).

    Sources sorted by code point, null last, take the weights in turn. The total is
    shared by weight; no source gets more than max_epochs times its size, and what it
    can't take is shared again among the others.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    capped = sizes.withColumn("weight", F.get(F.array(*map(F.lit, map(float, weights))), turn)).withColumn("most", max_epochs * F.col("source_size"))
    # Filling all sources at one rate, the first to be full are those with the least room per
    # weight. The final rate is the greatest of the rates that remain after each of them.
    by_room = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    before, rest = by_room.rowsBetween(Window.unboundedPreceding, -1), by_room.rowsBetween(0, Window.unboundedFollowing)
    left = F.sum("source_size").over(Window.partitionBy()) - F.coalesce(F.sum("most").over(before), F.lit(0))
    rates = capped.withColumn("rate", left / F.sum("weight").over(rest))
    rate = F.max("rate").over(Window.partitionBy())
    return rates.select("source", "source_size", F.least(F.col("most").cast("double"), F.col("weight") * rate).alias("target"))


def mixing_plan(rows: DataFrame, weights: Sequence[float] = (5, 2, 1), max_epochs: int = 3) -> DataFrame:
    """One row per source: source_size, target, epochs and, for the last round, the cut.

    `rows` has source, _size and _key and should be sorted into ranges by `ranged`. In
    the last round rows with a key below cut_key are taken whole and those with that very
    key take cut_words. Without a last round both are null.
    """
    by_task = rows.groupBy("source", F.spark_partition_id().alias("task")).agg(F.sum("_size").alias("words"))
    targets = source_targets(by_task.groupBy("source").agg(F.sum("words").alias("source_size")), weights, max_epochs)
    budget = F.floor(F.col("target") + 0.5)
    epochs = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(F.lit(0))
    plan = targets.withColumn("epochs", epochs).withColumn("left", budget - F.col("epochs") * F.col("source_size"))

    earlier = Window.partitionBy("source").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    tasks = by_task.withColumn("before", F.coalesce(F.sum("words").over(earlier), F.lit(0)))
    same = F.col("s.source").eqNullSafe(F.col("p.source"))
    ends = tasks.alias("s").join(plan.alias("p"), same).filter("before < left and left <= before + words").select("s.source", "task", "before", "left")
    inside = rows.select("source", "_size", "_key", F.spark_partition_id().alias("task")).alias("s").join(
        ends.alias("p"), same & (F.col("s.task") == F.col("p.task"))).select("s.source", "_size", "_key", "before", "left")
    # RANGE: rows with equal keys are one step, and share what is left for them.
    upto = Window.partitionBy("source").orderBy("_key")
    steps = inside.groupBy("source", "_key", "before", "left").agg(F.sum("_size").alias("words"), F.count("*").alias("n"))
    steps = steps.withColumn("end", F.col("before") + F.sum("words").over(upto))
    cuts = steps.filter("end - words < left and left <= end").select(
        "source", F.col("_key").alias("cut_key"), F.floor((F.col("left") - F.col("end") + F.col("words")) / F.col("n")).alias("cut_words"))
    return plan.alias("s").join(cuts.alias("p"), same, "left").select("s.source", "source_size", "target", "epochs", "cut_key", "cut_words")


def ranged(rows: DataFrame) -> DataFrame:
    """Rows sorted into ranges of (source, _key); written out, as ranges may differ when computed again."""
    checkpoint_dir(rows.sparkSession)
    return rows.repartitionByRange("source", "_key").sortWithinPartitions("source", "_key").checkpoint()


def words_taken() -> Column:
    """Words that the mix takes of a row, repeats counted."""
    last = F.when(F.col("_key") < F.col("cut_key"), F.col("_size")).when(F.col("_key") == F.col("cut_key"), F.least("_size", "cut_words"))
    return (F.col("epochs") * F.col("_size") + F.coalesce(last, F.lit(0))).cast("long")


def with_plan(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """Rows with `taken`, source_size and target of their source."""
    plan = plan.checkpoint()
    small = F.broadcast(plan) if plan.count() <= BROADCAST_SOURCES else plan
    joined = rows.alias("d").join(small.alias("p"), F.col("d.source").eqNullSafe(F.col("p.source")), "left")
    return joined.select("d.*", F.col("p.source_size").alias("_source_size"), F.col("p.target").alias("_target"), words_taken().alias("_taken"))


def measure_mix(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), max_epochs: int = 3, seed: int = 0) -> DataFrame:
    """doc_id, source, size, source_size, target and taken of every document.

    Documents need doc_id, source and text; a null source is a source of its own. The
    same rows and seed give the same mix. Equal rows share a cut that falls on them.
    """
    rows = ranged(measured(docs.select("doc_id", "source", "text"), seed).drop("text"))
    return with_plan(rows, mixing_plan(rows, weights, max_epochs)).select(
        "doc_id", "source", F.col("_size").alias("size"), F.col("_source_size").alias("source_size"), F.col("_target").alias("target"), F.col("_taken").alias("taken"))


def mix(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), max_epochs: int = 3, seed: int = 0) -> DataFrame:
    """The mixed documents: each as often as it is taken, with all its columns.

    The document on which a source's budget ends comes last with just the words that are
    left. Documents that aren't taken, such as those without words, drop out.
    """
    used = "doc_id", "source", "text"
    rows = measured(set_aside(docs, *used), seed)
    plan = mixing_plan(ranged(rows.select("source", "_size", "_key")), weights, max_epochs)
    taken = with_plan(rows, plan).filter("_taken > 0")
    copies = taken.withColumn("_left", F.explode(F.transform(F.sequence(F.lit(0), F.ceil(F.col("_taken") / F.col("_size")).cast("int") - 1),
                                                             lambda k: F.least("_size", F.col("_taken") - k * F.col("_size")))))
    pieces = F.split("text", WORD_START)
    lead = F.when(F.col("text").rlike(r"^[\x20\x09-\x0D]"), 1).otherwise(0)
    cut = F.array_join(F.slice(pieces, F.lit(1), (F.col("_left") + lead).cast("int")), "")
    text = F.when(F.col("_left") < F.col("_size"), cut).otherwise(F.col("text"))
    return copies.select(*(text.alias("text") if c == "text" else column for c, column in zip(docs.columns, put_back(docs.columns, *used))))
