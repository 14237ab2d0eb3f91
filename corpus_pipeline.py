"""From raw documents to a tokenised training mix.

Each stage takes (spark, docs, folder), with docs in the columns of the documents table,
and returns the documents for the next stage; the last adds token ids. `run` stores every
stage's result in the shared folder and goes on from there, so a lost executor never
costs more than the stage that it worked on.

All stages take null, empty and very long texts, repeated rows and empty tables, and keep
columns of any other names as they are. Null texts have no words, so the quality rules drop them.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from autolot.llm import byte_bpe, fertility, line_dedup, mixing, near_duplicates
from autolot.llm.columns import put_back, set_aside
from autolot.session import new_work_dir


def with_length(docs: DataFrame, columns: list[str]) -> DataFrame:
    """The given columns, with n_chars as the text now is."""
    return docs.withColumn("n_chars", F.length("text").cast("long")).select(*(F.col(f"`{c}`") for c in columns))


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that are too short, repeat themselves or aren't text in their language."""
    used = "text", "lang"
    return fertility.judge(fertility.measure(set_aside(docs, *used))).filter("kept").select(*put_back(docs.columns, *used))


def shared_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep each line that several documents share in one of them only."""
    return with_length(line_dedup.apply_keep_bitmaps(docs, line_dedup.keep_bitmaps(docs), count_as=None), docs.columns)


def near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return near_duplicates.keep_one(docs)


def source_mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take each source to its target weight; documents taken more than once are repeated."""
    return with_length(mixing.mix(docs), docs.columns)


def tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Add the token ids of each text."""
    return byte_bpe.encode(docs)


STAGES = [("quality rules", quality_rules), ("shared lines", shared_lines), ("near copies", near_copies), ("source mix", source_mix), ("tokens", tokens)]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of a folder after all stages."""
    work = new_work_dir(spark, "corpus-pipeline")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{work}/{i}")
        docs = spark.read.parquet(f"{work}/{i}")
    return docs
