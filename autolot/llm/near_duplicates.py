"""Near-duplicate documents by SetSketch registers of their word shingles.

Every shingle draws one exponential number per register, in rising order, and a register
keeps the smallest, rounded down on an exponential scale. Two texts agree in a register
with about the probability of their Jaccard similarity, so texts that agree in all
registers of a band become candidates. A joint likelihood over all registers and both set
sizes discards the hopeless ones; full shingle sets decide on the rest.

A group of thousands of copies never makes all its pairs. Equal sets become one class
first, and each text is compared with the smallest one of its buckets only, which joins
most copies. Buckets that then still hold several groups form crowds: texts that resemble
each other but may not be near-duplicates. A crowd's most central text is compared with all
others, and each set is kept as its differences from that text's. Similar sets must have many
differences in common, so they meet in an index of each text's rarest differences, while
texts that merely stem from the same original hardly ever do.
"""

from __future__ import annotations

import hashlib
import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from autolot.llm import words
from autolot.operators.graph import connected_components
from autolot.session import checkpoint_dir, new_work_dir, ship_with_tasks

SHINGLE = 5
REGISTERS = 512
BAND_ROWS = 7
STEP = np.log(1.001)
# For estimates, the first registers do: at a similarity of 0.75 they deviate by 0.038, a fifth of the margin.
ESTIMATE_REGISTERS = 128
MARGIN = 0.2
BROADCAST_VALUES = 2_000_000  # of eight bytes
NO_ID = 2**63 - 1
# Shingles that a lesser share of a crowd has all count as equally rare.
FREQUENT = 1 / 64


def shingle_sets(data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """Sorted distinct hashes of the five-word shingles of each text, A-Z in lower case.

    A text of one to four words has its whole word sequence as one shingle.
    """
    data = words.LOWER[data]
    text_of, starts, ends = words.spans(data, offsets)
    hashed = words.hashes(data, starts, ends)
    at, runs = words.runs(text_of, hashed, SHINGLE)
    n = len(offsets) - 1
    ends_of = np.searchsorted(text_of[at], np.arange(n), "right")
    n_words = np.bincount(text_of, minlength=n)
    first_word = np.cumsum(n_words) - n_words
    sets = [np.unique(runs[a:b]) for a, b in zip(np.append(0, ends_of[:-1]), ends_of)]
    for i in np.flatnonzero((n_words > 0) & (n_words < SHINGLE)):
        short = hashed[first_word[i] : first_word[i] + n_words[i]]
        sets[i] = np.frombuffer(hashlib.blake2b(short.tobytes(), digest_size=8).digest(), np.uint64)
    return sets


def sketch(sets: list[np.ndarray], m: int = REGISTERS) -> np.ndarray:
    """m 16-bit registers for each set.

    The numbers that a shingle draws for its registers rise, so it stops at the first one
    above all of its text's minima. Large sets need one or two draws per shingle.
    """
    sizes = np.fromiter(map(len, sets), np.int64, len(sets))
    low = np.full((len(sets), m), np.inf)
    flat = low.ravel()
    shingle = np.concatenate([*sets, np.zeros(0, np.uint64)])
    text = np.repeat(np.arange(len(sets)), sizes)
    place = (shingle % np.uint64(m)).astype(np.int64)
    stride = ((shingle >> np.uint64(20)) % np.uint64(m)).astype(np.int64) | 1
    x = np.zeros(len(shingle))
    check = 0
    for k in range(m):
        draw = words.mix(shingle + np.uint64((k + 1) * words.BASE % 2**64))
        x -= np.log(((draw >> np.uint64(11)) + np.uint64(1)) * 2.0**-53) / (m - k)
        np.minimum.at(flat, text * m + place, x)
        place = (place + stride) % m
        if k == check:
            check = k + 1 + k // 4
            open_texts = np.unique(text)
            highest = np.zeros(len(sets))
            highest[open_texts] = low[open_texts].max(axis=1)
            left = x < highest[text]
            shingle, text, place, stride, x = shingle[left], text[left], place[left], stride[left], x[left]
            if not len(x):
                break
    return np.clip(np.floor(-np.log(np.maximum(low, 1e-20)) / STEP) + 16_384, 0, 65_535).astype("<u2")


def estimate(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """Similarity of pairs of sets with the greatest likelihood, from registers and set sizes.

    Equal registers speak for the intersection and greater ones for what only that set has.
    """
    equal, above, below = (a == b).sum(axis=1), (a > b).sum(axis=1), (a < b).sum(axis=1)
    least, most = np.zeros(len(a)), np.minimum(size_a, size_b).astype(float)
    for _ in range(40):
        common = (least + most) / 2
        with np.errstate(divide="ignore", invalid="ignore"):
            slope = equal / common - above / (size_a - common) - below / (size_b - common) + a.shape[1] / (size_a + size_b - common)
        least, most = np.where(slope > 0, common, least), np.where(slope > 0, most, common)
    return most / (size_a + size_b - most)


def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Set size, set digest, registers and band buckets of each document."""
    n_bands = REGISTERS // BAND_ROWS
    factors = words.mix(np.arange(1, n_bands * BAND_ROWS + 1, dtype=np.uint64)).reshape(n_bands, BAND_ROWS) | np.uint64(1)
    for batch in batches:
        for part in words.slices(batch, "text"):
            sets = shingle_sets(*words.buffers(part.column("text")))
            registers = sketch(sets)
            bands = registers[:, : n_bands * BAND_ROWS].reshape(-1, n_bands, BAND_ROWS).astype(np.uint64)
            buckets = words.mix((words.mix(bands + np.uint64(1)) * factors).sum(axis=2)).view(np.int64)
            offsets = pa.array(np.arange(len(sets) + 1, dtype=np.int32) * n_bands)
            yield pa.RecordBatch.from_arrays([
                part.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()),
                pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets], pa.binary()),
                pa.array([r.tobytes() for r in registers[:, :ESTIMATE_REGISTERS]], pa.binary()),
                pa.ListArray.from_arrays(offsets, pa.array(buckets.ravel()))], names=["doc_id", "n_shingles", "digest", "registers", "buckets"])


def full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The digest and the whole shingle set of each document."""
    for batch in batches:
        for part in words.slices(batch, "text"):
            sets = shingle_sets(*words.buffers(part.column("text")))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets], pa.binary()),
                                              pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))], names=["node", "digest", "shingles"])


class Workspace:
    """Writes intermediate tables to the shared folder, so that none is computed twice."""

    def __init__(self, df: DataFrame):
        self.spark, self.folder, self.n = df.sparkSession, new_work_dir(df.sparkSession, "near-duplicates"), 0

    def stored(self, df: DataFrame) -> DataFrame:
        self.n += 1
        path = f"{self.folder}/{self.n}"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def small(self, df: DataFrame, row_values: Column | None = None) -> DataFrame:
        """A stored table for the lesser side of a join: sent to all tasks if it has few values (one a row by default)."""
        df = self.stored(df)
        n_values = df.agg(F.sum(F.lit(1) if row_values is None else row_values)).first()[0] or 0
        return F.broadcast(df) if n_values <= BROADCAST_VALUES else df


def likely(pairs: DataFrame, nodes: DataFrame, percent: int, work: Workspace) -> DataFrame:
    """The pairs (a, b) of nodes that set sizes and registers leave possible."""
    estimate_of = F.pandas_udf(lambda a, b, n, m: estimated(a, b, n, m), "double")
    side = lambda name: nodes.select(F.col("node").alias(name), F.col("registers").alias(f"r{name}"), F.col("n_shingles").alias(f"n{name}"))
    sized = pairs.join(side("a"), "a").join(side("b"), "b").filter(100 * F.least("na", "nb") >= percent * F.greatest("na", "nb"))
    return work.stored(sized.filter(estimate_of("ra", "rb", "na", "nb") >= percent / 100 - MARGIN).select("a", "b").distinct())


def sets_of(wanted: DataFrame, docs: DataFrame, work: Workspace) -> DataFrame:
    """node, digest and shingles of the wanted nodes."""
    named = docs.join(work.small(wanted.distinct().withColumnRenamed("node", "doc_id")), "doc_id").select("doc_id", "text")
    return work.small(named.mapInArrow(full_sets, "node long, digest binary, shingles array<long>").dropDuplicates(["node", "digest"]), F.size("shingles"))


def confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) of nodes whose shingle sets are similar enough."""
    similar = F.pandas_udf(lambda a, b: enough(a, b, percent), "boolean")
    whole = lambda name: sets.select(F.col("node").alias(name), F.col("shingles").alias(f"s{name}"))
    return pairs.join(whole("a"), "a").join(whole("b"), "b").filter(similar("sa", "sb")).select("a", "b").distinct()


def crowds_of(members: DataFrame, groups: DataFrame, work: Workspace) -> DataFrame:
    """node, component and crowd of all nodes in buckets that hold several groups.

    Two nodes of such a bucket are in one crowd.
    """
    grouped = members.join(groups, "node", "left").select("bucket", "low", "node", F.coalesce("component", "node").alias("component"))
    mixed = grouped.groupBy("bucket").agg(F.min("component").alias("least"), F.max("component").alias("greatest")).filter("least < greatest").select("bucket")
    met = work.stored(grouped.join(work.small(mixed), "bucket").select("low", "node", "component").distinct())
    crowds = connected_components(met.select("low", "node")).withColumnRenamed("component", "crowd")
    return work.stored(met.select("node", "component").distinct().join(crowds, "node"))


def centrality(shingles: pd.Series, frequent: pd.Series, n_with: pd.Series, n_members: pd.Series) -> pd.Series:
    """Greatest for the set of a crowd with the fewest differences from all others, if rare shingles count as held by none."""
    return pd.Series([int(2 * c[np.isin(f, s, assume_unique=True)].sum() - n * len(s)) for s, f, c, n in zip(shingles, frequent, n_with, n_members)], dtype="int64")


def differences(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Each set's differences from its crowd's central set: their number and the rarest of them.

    Sets x and y with d(x) and d(y) differences are similar enough only if they share o of
    them, where 2 o = d(x) + d(y) - |x ^ y|, and |x ^ y| has a limit that follows from the
    size of either. Of o shared ones, the rarest is among the d(x) - o + 1 rarest of x, and so
    for y. `far` and `near` say how many those can be at most, for partners with no more and
    with no fewer differences. Sets linked to the central one (`inside`) need only partners that
    aren't, whose many differences leave fewer to look up.
    """
    for batch in batches:
        out = []
        columns = [batch.column(c) for c in ("shingles", "central", "frequent", "n_with")]
        for i, n_members in enumerate(batch.column("n_members").to_pylist()):
            own, central, frequent, n_with = (c[i].values.to_numpy() for c in columns)
            lacks, adds = np.setdiff1d(central, own, assume_unique=True), np.setdiff1d(own, central, assume_unique=True)
            shingle = np.concatenate([lacks, adds])
            holders = np.zeros(len(shingle), np.int64)
            if len(frequent):
                at = np.minimum(np.searchsorted(frequent, shingle), len(frequent) - 1)
                holders = np.where(frequent[at] == shingle, n_with[at], 0)
            holders[: len(lacks)] = n_members - holders[: len(lacks)]
            n, d = len(own), len(shingle)
            common = n - len(adds)
            inside = 100 * common >= percent * (len(central) + n - common)
            most = (100 - percent) * n // percent
            far, near = most + 1, most // 2 + 1
            if inside:
                fewest = (d * (100 + percent) + (100 - percent) * (n - len(central))) // (2 * (100 + percent)) + 1
                far, near = max(0, min(far, fewest)), max(0, min(near, fewest))
            out.append((n, d, inside, far, near, shingle[np.lexsort((shingle, holders))[: max(far, near)]]))
        kinds = [pa.int64(), pa.int64(), pa.bool_(), pa.int32(), pa.int32(), pa.list_(pa.int64())]
        found = [pa.array(c, k) for c, k in zip(zip(*out), kinds)] if out else [pa.array([], k) for k in kinds]
        yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("crowd", "node", "component", "central_node")), *found],
                                         names=["crowd", "node", "component", "central_node", "n", "d", "inside", "far", "near", "rarest"])


def linked_in_crowds(crowds: DataFrame, sets: DataFrame, percent: int, work: Workspace) -> DataFrame:
    """The links (a, b) of nodes to the central node of their crowd, and all others between different groups of a crowd."""
    own = work.stored(sets.join(crowds, "node"))
    n_members = work.small(own.groupBy("crowd").agg(F.count("*").alias("n_members")))
    held = own.select("crowd", F.explode("shingles").alias("shingle")).groupBy("crowd", "shingle").agg(F.count("*").alias("n")).filter("n > 1")
    held = held.join(n_members, "crowd").filter(F.col("n") > FREQUENT * F.col("n_members")).groupBy("crowd").agg(F.sort_array(F.collect_list(F.struct("shingle", "n"))).alias("held"))
    lists = n_members.join(held, "crowd", "left").select("crowd", "n_members", *(
        F.coalesce(F.col(f"held.{c}"), F.array().cast("array<long>")).alias(name) for c, name in (("shingle", "frequent"), ("n", "n_with"))))
    lists = work.small(lists, 2 * F.size("frequent") + 2)
    score = F.pandas_udf(lambda s, f, c, n: centrality(s, f, c, n), "long")
    scored = own.join(lists, "crowd").select("crowd", "node", "digest", score("shingles", "frequent", "n_with", "n_members").alias("score"))
    best = scored.groupBy("crowd").agg(F.max(F.struct("score", "node", "digest")).alias("best")).select("crowd", "best.node", "best.digest")
    central = own.join(work.small(best), ["crowd", "node", "digest"]).select("crowd", F.col("node").alias("central_node"), F.col("shingles").alias("central"))
    lists = work.small(lists.join(central, "crowd"), 2 * F.size("frequent") + F.size("central") + 3)
    compare = lambda batches: differences(batches, percent)
    compared = work.stored(own.join(lists, "crowd").select("crowd", "node", "component", "central_node", "shingles", "central", "frequent", "n_with", "n_members").mapInArrow(
        compare, "crowd long, node long, component long, central_node long, n long, d long, inside boolean, far int, near int, rarest array<long>"))

    index = lambda side: compared.select("crowd", F.posexplode(F.slice("rarest", F.lit(1), F.col(side))).alias("at", "shingle"), "node", "component", "n", "d", "inside").alias(side)
    shared = F.expr(f"ceil({percent} * (far.n + near.n) / {100 + percent}) - (far.n + near.n - far.d - near.d) / 2")
    meet = index("far").join(index("near"), (
        F.expr("far.crowd = near.crowd AND far.shingle = near.shingle AND far.component != near.component AND NOT (far.inside AND near.inside)")
        & F.expr("far.d > near.d OR far.d = near.d AND far.node > near.node") & (F.expr("least(far.d - far.at, near.d - near.at)") >= shared)))
    pairs = work.stored(meet.select(F.least("far.node", "near.node").alias("a"), F.greatest("far.node", "near.node").alias("b")).distinct())
    return compared.filter("inside AND node != central_node").select(F.col("central_node").alias("a"), F.col("node").alias("b")).unionAll(confirmed(pairs, sets, percent))


def estimated(a: pd.Series, b: pd.Series, size_a: pd.Series, size_b: pd.Series) -> pd.Series:
    """`estimate` for columns of packed registers."""
    unpack = lambda column: np.frombuffer(b"".join(column), "<u2").reshape(len(column), ESTIMATE_REGISTERS)
    return pd.Series(estimate(unpack(a), unpack(b), size_a.to_numpy(), size_b.to_numpy()))


def enough(a: pd.Series, b: pd.Series, percent: int) -> pd.Series:
    """Whether sets have an intersection of at least `percent` of their union."""
    def one(x: np.ndarray, y: np.ndarray) -> bool:
        both = len(x) + len(y)
        common = both - len(np.unique(np.concatenate([x, y])))
        return 100 * common >= percent * (both - common)

    return pd.Series([one(x, y) for x, y in zip(a, b)], dtype=bool)


def near_duplicate_groups(docs: DataFrame, percent: int = 75) -> DataFrame:
    """doc_id, n_shingles and component_id (smallest doc_id of the group) of every document.

    Two documents are linked if their sets of five-word shingles have an intersection of at
    least `percent` of their union; groups are connected through links. A document without
    words, or with a null text, has no shingles and is alone. Documents need doc_id and
    text. Equal texts are in one group whatever their ids. Rows without a doc_id come last,
    as one id. Different texts that are first found under one repeated id form one group.
    """
    ship_with_tasks(words, sys.modules[__name__])
    checkpoint_dir(docs.sparkSession)
    work = Workspace(docs)
    docs = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"), F.col("text").cast("string").alias("text"))
    measured = work.stored(docs.mapInArrow(features, "doc_id long, n_shingles long, digest binary, registers binary, buckets array<long>"))

    # One node for each distinct set, named by the smallest document that has it.
    rows = measured.filter("n_shingles > 0").select("doc_id", "digest")
    classes = work.stored(rows.groupBy("digest").agg(F.min("doc_id").alias("node")))
    copies = work.small(rows.join(classes, "digest").filter("doc_id > node").select("doc_id", "digest").distinct())
    nodes = measured.filter("n_shingles > 0").join(copies, ["doc_id", "digest"], "left_anti").withColumnRenamed("doc_id", "node")

    buckets = nodes.select(F.explode("buckets").alias("bucket"), "node")
    shared = work.small(buckets.groupBy("bucket").agg(F.min("node").alias("low"), F.max("node").alias("high")).filter("low < high").select("bucket", "low"))
    members = work.stored(buckets.join(shared, "bucket"))
    # First each node is compared with its smallest candidate only, which joins most copies.
    pairs = work.stored(members.filter("low < node").groupBy("node").agg(F.min("low").alias("a")).select("a", F.col("node").alias("b")))
    close = likely(pairs, nodes, percent, work)
    sets = sets_of(close.select(F.explode(F.array("a", "b")).alias("node")), docs, work)
    links = work.stored(confirmed(close, sets, percent))
    groups = work.stored(connected_components(links))

    # What is left to compare are nodes of different groups that share a bucket.
    crowds = crowds_of(members, groups, work)
    sets = sets_of(crowds.select("node"), docs, work)
    found = work.stored(linked_in_crowds(crowds, sets, percent, work))
    if not found.isEmpty():
        groups = work.stored(connected_components(links.unionAll(found)))
    grouped = classes.join(groups, "node", "left").select("digest", F.coalesce("component", "node").alias("node"))
    labelled = measured.select("doc_id", "n_shingles", "digest").join(grouped, "digest", "left")
    return labelled.select(F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"), "n_shingles",
                           F.nullif(F.coalesce("node", "doc_id"), F.lit(NO_ID)).alias("component_id"))


def keep_one(docs: DataFrame, percent: int = 75) -> DataFrame:
    """The documents, with all their columns, without those that are near-duplicates of one with a smaller doc_id.

    Rows without a doc_id all stay, as do rows that repeat a kept doc_id.
    """
    dropped = near_duplicate_groups(docs, percent).filter("component_id < doc_id").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(*(F.col(f"`{c}`") for c in docs.columns))
