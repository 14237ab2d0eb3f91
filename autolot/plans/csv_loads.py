"""Loads from landed CSV files in which every row keeps its file and line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from autolot.plans import loads as L
from autolot.plans import store
from autolot.schemas import RAW_COLUMNS
from autolot.sources.csv_files import read_csv_files

# Lines of one file; source_seq is the file's place in its day times this, plus the line.
LINES_PER_FILE = 1 << 40


def csv_rows(files: DataFrame, days: list | None = None) -> DataFrame:
    """Raw rows of stored CSV files, with file_id and line (the header is line 1).

    A day is a batch, and its rows follow in order of file_id and line.
    """
    order = F.row_number().over(Window.partitionBy("crawl_day").orderBy("file_id"))
    places = files.select("file_id", "crawl_day", order.alias("_place"))
    rows = read_csv_files(files, days).withColumn("line", F.col("record_no") + 1).join(places.select("file_id", "_place"), "file_id")
    return rows.select(F.date_format("crawl_day", "yyyyMMdd").cast("long").alias("batch_id"),
                       (F.col("_place") * F.lit(LINES_PER_FILE) + F.col("line")).alias("source_seq"), "file_id", "line", *RAW_COLUMNS)


def file_rejects(tagged: DataFrame, files: DataFrame) -> DataFrame:
    """file_id, line, file_name, link ('' if blank) and reason of every record that can't load."""
    link = F.when(F.trim("link") == "", "").otherwise(F.coalesce("link", F.lit("")))
    return L.rejects_of(tagged).join(files.select("file_id", "file_name"), "file_id").select("file_id", "line", "file_name", link.alias("link"), "reason")


def file_counts(tagged: DataFrame, files: DataFrame, staging: DataFrame) -> DataFrame:
    """Records read, rejected and loaded per file, and the links that it brings first; files without records too."""
    counts = tagged.groupBy("file_id").agg(F.count("*").alias("rows_read"), F.count("reason").alias("rows_rejected"))
    firsts = L.good_of(tagged).groupBy("link").agg(F.min_by("file_id", F.struct("batch_id", "source_seq")).alias("file_id"))
    new = firsts.join(staging.select("link"), "link", "left_anti").groupBy("file_id").agg(F.count("*").alias("new_links"))
    rows = files.select("file_id", "file_name", "crawl_day").join(counts, "file_id", "left").join(new, "file_id", "left").na.fill(0)
    return rows.select("file_id", "file_name", "crawl_day", "rows_read", "rows_rejected", (F.col("rows_read") - F.col("rows_rejected")).alias("rows_loaded"), "new_links")


def load_csv_files(spark: SparkSession, files: DataFrame, staging: DataFrame, root: str, days: list | None = None, load_ts=None) -> DataFrame:
    """Upsert the rows of CSV files onto staging; returns the new staging version.

    Also writes the tables csv_rejects and csv_load_counts under `root`. With `days` given, only
    their files are read, and a day without a file fails the load.
    """
    new = L.load_staging(spark, csv_rows(files, days), staging, root, load_ts)
    if days is not None:
        files = files.filter(F.col("crawl_day").isin(*days))
    tagged = store.read_batches(spark, root, "parsed_raw")
    L.in_parallel([lambda: file_rejects(tagged, files).write.parquet(store.path(root, "csv_rejects")),
                   lambda: file_counts(tagged, files, staging).write.parquet(store.path(root, "csv_load_counts"))])
    return new
