"""The corpus jobs over a folder of tables: each takes (spark, folder) and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from autolot.llm import byte_bpe, divergence, fertility, impact_search, line_dedup, mixing, near_duplicates, pitman_yor, sanitise, secret_scan


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def shared_line_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Lines and dropped lines of every document, and a digest of the text that is left."""
    docs = documents(spark, folder).select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    docs = docs.withColumn("n_lines", (F.length("text") - F.length(F.replace("text", F.lit("\n"), F.lit(""))) + 1).cast("long"))
    kept = line_dedup.apply_keep_bitmaps(docs, line_dedup.keep_bitmaps(docs))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def token_ids_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded bytes of every document."""
    encoded = byte_bpe.encode(documents(spark, folder).select("doc_id", "text")).drop("text")
    decoded = byte_bpe.decode(encoded)
    return decoded.select("doc_id", (F.length("token_ids") / 4).cast("long").alias("n_tokens"),
                          F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts, a digest of the three general kinds, and all spans."""
    found = secret_scan.scan(documents(spark, folder).select("doc_id", "text")).drop("text")
    return span_summary(found, "secrets", ["assign", "access", "hex"])


def span_summary(found: DataFrame, spans: str, kinds: list[str]) -> DataFrame:
    """n_<kind> of the given kinds, base_sha256 over their spans, and all spans, as kind:start:end in order."""
    joined = lambda array: F.array_join(F.transform(array, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    number = lambda kind: F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(number, kinds), F.sha2(joined(F.filter(spans, lambda s: s["kind"].isin(kinds))), 256).alias("base_sha256"), joined(F.col(spans)).alias("spans"))


def weighted_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of all sources with weights 5, 2 and 1 in turn takes of every document."""
    return mixing.measure_mix(documents(spark, folder)).select("doc_id", "size", "source_size", "target", "taken")


def text_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Word and tokeniser measures of every document, and whether the quality rules keep it."""
    judged = fertility.judge(fertility.measure(documents(spark, folder).select("doc_id", "lang", "text")).drop("text"))
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return judged.select("doc_id", *(f"measures.{x}" for x in names), "base_failed", "kept", "measures.n_tokens", "measures.n_fallback", "measures.entropy")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document, and whether it is the one that stays."""
    return near_duplicates.near_duplicate_groups(documents(spark, folder)).withColumn("kept", F.col("doc_id") == F.col("component_id"))


def best_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most similar vectors for every hundredth embedding."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    return impact_search.search(vectors, vectors.filter("vec_id % 100 = 0"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How probable a model of the other documents finds every document, beside a plain baseline."""
    return pitman_yor.score(documents(spark, folder))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of every document: counts, a digest of the pattern matches, and all spans."""
    found = sanitise.personal_data(documents(spark, folder).select("doc_id", "text")).drop("text")
    return span_summary(found, "personal", list(sanitise.KINDS))


def source_differences(spark: SparkSession, folder: str) -> DataFrame:
    """Distances between the sources of each language, and the terms that mark each source."""
    return divergence.source_divergence(documents(spark, folder))
