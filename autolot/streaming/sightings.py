"""Raw sightings per hour of landing, from the raw table read as a stream."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from autolot.streaming.paths import stream_source, versions

from autolot.schemas import RAW_SCHEMA

# Rows land at most four days after their crawl day.
LATENESS = "4 days"


def sightings_per_hour_stream(spark: SparkSession, raw_path: str, out: str) -> DataFrame:
    """Hourly windows of landed_at: rows, distinct links and the share of the most frequent link.

    Copies of a position are removed with state bounded by the watermark;
    each micro-batch adds its (hour, link) counts to the stored partial
    counts, written as a new version per micro-batch, so the result never
    needs all rows of an hour in one place and survives a restart from the
    checkpoint.
    """
    src, opts = stream_source(spark, raw_path)
    raw = (spark.readStream.schema(RAW_SCHEMA).options(**opts).parquet(src)
           .select("batch_id", "source_seq", "link", "landed_at",
                   F.col("landed_at").cast("timestamp").alias("event_time"))
           .withWatermark("event_time", LATENESS)
           .dropDuplicates(["batch_id", "source_seq", "event_time"]))
    parts = os.path.join(out, "partials")

    def merge(batch: DataFrame, epoch: int) -> None:
        spark_ = batch.sparkSession
        new = batch.groupBy(F.date_trunc("hour", "landed_at").alias("window_start"), "link").agg(
            F.count(F.lit(1)).alias("rows"))
        prev_epochs = [e for e in versions(spark_, parts) if e < epoch]
        if prev_epochs:
            old = spark_.read.parquet(os.path.join(parts, f"epoch={max(prev_epochs)}"))
            new = old.unionByName(new).groupBy("window_start", "link").agg(F.sum("rows").alias("rows"))
        new.write.mode("overwrite").parquet(os.path.join(parts, f"epoch={epoch}"))

    q = (raw.writeStream.outputMode("append").option("checkpointLocation", os.path.join(out, "checkpoint"))
         .foreachBatch(merge).trigger(availableNow=True).start())
    q.awaitTermination()
    last = max(versions(spark, parts))
    p = spark.read.parquet(os.path.join(parts, f"epoch={last}"))
    return p.groupBy("window_start").agg(
        F.sum("rows").cast("long").alias("rows"), F.count(F.lit(1)).alias("links"),
        (F.max("rows") / F.sum("rows")).cast("double").alias("pinned_share"),
    ).select(F.col("window_start").cast("timestamp_ntz"), "rows", "links", "pinned_share")

