"""Listing rows kept current from list and detail pages read as streams.

Cards are extracted from each arriving list page and appended to the card
state; each arriving detail page updates the detail state of its link,
which keeps only the latest usable page (status 200, non-empty html;
latest fetched_at, then greatest page_id) whatever the arrival order. The
listing rows are the cards joined to the detail state, so a late detail
page updates cards already emitted.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from autolot.operators import extract as X
from autolot.schemas import DEFAULT_BASE_URL, DETAIL_PAGES_SCHEMA, LIST_PAGES_SCHEMA, RAW_HEADERS, SPEC_COLUMNS
from autolot.streaming.paths import stream_source, versions

DETAIL_FIELDS = ["posted_raw", "views_raw", *SPEC_COLUMNS]


def _run(spark: SparkSession, schema, path: str, out: str, fn, max_files: int | None) -> None:
    src, opts = stream_source(spark, path)
    reader = spark.readStream.schema(schema).options(**opts)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    q = (reader.parquet(src).writeStream.option("checkpointLocation", os.path.join(out, "checkpoint"))
         .foreachBatch(fn).trigger(availableNow=True).start())
    q.awaitTermination()


def extract_pages_stream(spark: SparkSession, list_path: str, detail_path: str, out: str,
                         base_url: str = DEFAULT_BASE_URL, max_files: int | None = None) -> DataFrame:
    cards_root = os.path.join(out, "cards")
    details_root = os.path.join(out, "details")

    def add_cards(batch: DataFrame, epoch: int) -> None:
        cards = X.with_card_links(X.extract_cards(batch), base_url).filter(F.col("link") != "")
        cards = cards.join(batch.select("page_id", F.to_date("fetched_at").alias("crawl_day")), "page_id")
        cards.write.mode("overwrite").parquet(os.path.join(cards_root, f"epoch={epoch}"))

    def add_details(batch: DataFrame, epoch: int) -> None:
        s = batch.sparkSession
        usable = batch.filter((F.col("http_status") == 200) & (F.col("html") != ""))
        best = X.usable_detail_pages(usable)
        pages = usable.join(best.select("page_id"), "page_id", "left_semi")
        fields = X.detail_fields(pages).select("url", "detail_page_id", *DETAIL_FIELDS)
        fields = fields.join(pages.select(F.col("page_id").alias("detail_page_id"), "fetched_at"), "detail_page_id")
        earlier = [e for e in versions(s, details_root) if e < epoch]
        if earlier:
            old = s.read.parquet(os.path.join(details_root, f"epoch={earlier[-1]}"))
            fields = old.unionByName(fields)
        cols = ["detail_page_id", *DETAIL_FIELDS]
        merged = fields.groupBy("url").agg(
            F.max_by(F.struct("fetched_at", *cols), F.struct("fetched_at", "detail_page_id")).alias("b"))
        merged.select("url", *[F.col("b")[c].alias(c) for c in ["fetched_at", *cols]]).write.mode(
            "overwrite").parquet(os.path.join(details_root, f"epoch={epoch}"))

    _run(spark, LIST_PAGES_SCHEMA, list_path, os.path.join(out, "list"), add_cards, max_files)
    _run(spark, DETAIL_PAGES_SCHEMA, detail_path, os.path.join(out, "detail"), add_details, max_files)
    cards = spark.read.parquet(cards_root)
    stored = versions(spark, details_root)
    if not stored:
        details = spark.createDataFrame([], "url string, detail_page_id long, " + ", ".join(f"{c} string" for c in DETAIL_FIELDS))
    else:
        details = spark.read.parquet(os.path.join(details_root, f"epoch={stored[-1]}"))
    out_df = X.enrich_listings(cards, details)
    return out_df.select("page_id", "card_pos", "crawl_day",
                         *[F.coalesce(F.col(c), F.lit("")).alias(c) for c, _ in RAW_HEADERS])
