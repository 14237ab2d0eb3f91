"""How far apart the sources of each language are in the terms that they use.

Terms are counted inside tasks and added up per (lang, source, term). The distances of all
pairs of sources are then computed in a cube of cells (block of sources, block of sources,
block of terms). A cell gets the slices of its two blocks of sources for its terms, each
slice being sent once per block of sources, and returns a partial distance for each of its
pairs; these are added up along the terms. So neither a source nor a term that is in most
documents ever has to fit into one task.
"""

from __future__ import annotations

import sys
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from autolot.session import new_work_dir, ship_with_tasks

ship_with_tasks(sys.modules[__name__])

# Bytes of terms: ASCII letters, lower-cased, and all of characters beyond ASCII. Others separate.
TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
PIECE = 1 << 20
TERMS_HELD = 400_000

SOURCES_PER_BLOCK, TERMS_PER_BLOCK = 64, 4096
SCALE, SMOOTHING = 1_000_000_000, 5


def terms_of(text: bytes) -> Iterator[list[bytes]]:
    """The terms of a text, in lists of bounded length unless a single term is longer."""
    text, at = text.translate(TERM_BYTES), 0
    while at < len(text):
        to = text.find(b" ", at + PIECE)
        to = len(text) if to < 0 else to
        yield text[at:to].split()
        at = to


def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences of each term, and documents that hold it, per lang and source."""
    uses, holders = defaultdict(Counter), defaultdict(Counter)

    def flushed() -> Iterator[pa.RecordBatch]:
        for (lang, source), terms in uses.items():
            held = holders[lang, source]
            names = pa.array(list(terms), pa.binary()).cast(pa.string())
            yield pa.RecordBatch.from_arrays(
                [pa.repeat(lang, len(terms)), pa.repeat(source, len(terms)), names, pa.array(terms.values(), pa.int64()), pa.array([held[t] for t in terms], pa.int64())],
                names=["lang", "source", "term", "uses", "docs"])
        uses.clear()
        holders.clear()

    held = 0
    for batch in batches:
        for lang, source, text in zip(batch["lang"].to_pylist(), batch["source"].to_pylist(), batch["text"].cast(pa.large_binary())):
            group, distinct = (lang, source), set()
            held -= len(uses[group])
            for terms in terms_of(text.as_py()):
                uses[group].update(terms)
                distinct.update(terms)
            holders[group].update(distinct)
            held += len(uses[group])
            if held > TERMS_HELD:
                yield from flushed()
                held = 0
    yield from flushed()


def share(uses: Column, total: Column, n_terms: Column) -> Column:
    """1 + the smoothed share of a term in billionths, rounded down; null without terms."""
    part = F.lit(SCALE).cast("decimal(10,0)") * (uses + SMOOTHING).cast("decimal(20,0)")
    whole = (total + SMOOTHING * n_terms).cast("decimal(20,0)")
    return F.when(n_terms > 0, 1 + F.call_function("div", part, whole))


def term_table(docs: DataFrame, min_docs: int) -> DataFrame:
    """lang, source, term, uses, lang_uses, and first (1 in one row of each lang and term), for terms in min_docs documents of a lang."""
    counts = docs.mapInArrow(counted, "lang string, source string, term string, uses long, docs long")
    sums = counts.groupBy("lang", "source", "term").agg(F.sum("uses").alias("uses"), F.sum("docs").alias("docs"))
    same = Window.partitionBy("lang", "term")
    first = (F.row_number().over(same.orderBy("source")) == 1).cast("int")
    rows = sums.select("lang", "source", "term", "uses", F.sum("docs").over(same).alias("holders"), F.sum("uses").over(same).alias("lang_uses"), first.alias("first"))
    return rows.filter(F.col("holders") >= min_docs).drop("holders")


def source_table(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """One row per lang and source: total uses of it and of its lang, n_terms of the lang, and its place among the n_sources of the lang."""
    by_source = terms.groupBy("lang", "source").agg(F.sum("uses").alias("total"))
    by_lang = terms.groupBy("lang").agg(F.sum("uses").alias("lang_total"), F.sum("first").alias("n_terms"))
    rows = docs.select("lang", "source").distinct().join(by_source, ["lang", "source"], "left").join(by_lang, "lang", "left").na.fill(0)
    return rows.withColumns({"place": F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1,
                             "n_sources": F.count("*").over(Window.partitionBy("lang"))})


def cell_distances(key: tuple, slices: pa.Table) -> pa.Table:
    """Summed differences of every pair of sources of a cell over its terms.

    Rows without a term head a source: their share is that of terms it lacks.
    """
    lang, low, high = (k.as_py() for k in key[:3])
    heads = slices.filter(pc.is_null(slices["term"])).sort_by("place")
    uses = slices.filter(pc.is_valid(slices["term"]))
    places, absent = heads["place"].to_numpy(), heads["share"].to_numpy()
    terms = uses["term"].combine_chunks().dictionary_encode()
    terms = terms.combine_chunks() if isinstance(terms, pa.ChunkedArray) else terms
    n_terms = len(terms.dictionary)
    shares = np.repeat(absent[:, None], n_terms, axis=1)
    shares[np.searchsorted(places, uses["place"].to_numpy()), terms.indices.to_numpy()] = uses["share"].to_numpy()
    unused = heads["block_terms"][0].as_py() - n_terms
    block = places // SOURCES_PER_BLOCK
    found = []
    for a in np.flatnonzero(block == low):
        others = np.flatnonzero((block == high) & (places > places[a]))
        apart = np.abs(shares[others] - shares[a]).sum(axis=1) + unused * np.abs(absent[others] - absent[a])
        found.append((np.repeat(places[a], len(others)), places[others], apart))
    a, b, apart = (np.concatenate(c).astype(np.int64) for c in zip(*found))
    return pa.table({"lang": pa.repeat(lang, len(a)), "a": a, "b": b, "apart": apart})


def source_distances(used: DataFrame, sources: DataFrame) -> DataFrame:
    """Distance of every two sources (places a < b) of a lang, from the cells of the cube."""
    blocks = F.greatest(F.lit(1), F.ceil(F.col("n_terms") / TERMS_PER_BLOCK))
    block = F.pmod(F.xxhash64("term"), blocks)
    sizes = used.groupBy("lang", block.alias("block")).agg(F.sum("first").alias("block_terms"))
    heads = sources.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1))).join(sizes, ["lang", "block"], "left").select(
        "lang", "place", "n_sources", "block", F.lit(None).cast("string").alias("term"), F.coalesce(share(F.lit(0), F.col("total"), F.col("n_terms")), F.lit(0)).alias("share"),
        F.coalesce("block_terms", F.lit(0)).alias("block_terms"))
    slices = heads.unionByName(used.select("lang", "place", "n_sources", block.alias("block"), "term", "share", F.lit(0).cast("long").alias("block_terms")))
    own = F.floor(F.col("place") / SOURCES_PER_BLOCK)
    sent = slices.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("n_sources") - 1) / SOURCES_PER_BLOCK))))
    cells = sent.groupBy("lang", F.least(own, "other").alias("low"), F.greatest(own, "other").alias("high"), "block")
    return cells.applyInArrow(cell_distances, "lang string, a long, b long, apart long").groupBy("lang", "a", "b").agg(F.sum("apart").alias("value"))


def source_divergence(docs: DataFrame, min_docs: int = 30, top_terms: int = 50) -> DataFrame:
    """Distances between the sources of each lang, and the terms that mark each source.

    Of `docs` only lang, source and text count; nulls are read as ''. Returns lang, source,
    part, item, value and rank. Part 'pair' has every other source of the lang, the farthest
    first, with the summed differences of smoothed term shares in billionths. Part 'term' has
    the top_terms terms that the source uses most above its lang's share. Ties are ranked by
    item. A source without terms differs by its smoothed shares alone, a lang without terms
    has distances of 0, and a lang with one source has no pairs. No documents give no rows.
    """
    docs = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    spark, work = docs.sparkSession, new_work_dir(docs.sparkSession, "source-divergence")
    term_table(docs, min_docs).write.parquet(f"{work}/terms")
    terms = spark.read.parquet(f"{work}/terms")
    source_table(docs, terms).write.parquet(f"{work}/sources")
    sources = spark.read.parquet(f"{work}/sources")
    used = terms.join(sources, ["lang", "source"]).withColumn("share", share(F.col("uses"), F.col("total"), F.col("n_terms")))

    above = F.col("share") - share(F.col("lang_uses"), F.col("lang_total"), F.col("n_terms"))
    marks = used.select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), above.alias("value")).filter("value > 0")
    apart = source_distances(used, sources)
    way = lambda a, b: F.struct(F.col(a).alias("from"), F.col(b).alias("to"))
    both = apart.select("lang", "value", F.inline(F.array(way("a", "b"), way("b", "a"))))
    name = lambda place, as_name: sources.select("lang", F.col("place").cast("long").alias(place), F.col("source").alias(as_name))
    pairs = both.join(name("from", "source"), ["lang", "from"]).join(name("to", "item"), ["lang", "to"]).select(
        "lang", "source", F.lit("pair").alias("part"), "item", "value")
    place = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    return pairs.withColumn("rank", place).unionByName(marks.withColumn("rank", place).filter(F.col("rank") <= top_terms))
