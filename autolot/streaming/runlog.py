"""The run log kept current from run events read as a stream."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from autolot.streaming.paths import stream_source

from autolot.operators.runlog import ERROR_TAIL
from autolot.schemas import RUN_EVENTS_SCHEMA


def step_partials(events: DataFrame) -> DataFrame:
    """Mergeable per-step aggregates: repeated events and arrival order change nothing."""
    is_end = F.col("event_kind") == "end"
    end = F.struct(F.col("event_time").alias("t"), F.col("event_id").alias("i"), F.col("status").alias("status"),
                   F.col("records_processed").alias("records"), F.col("error_message").alias("error"),
                   F.col("log_file_path").alias("log"))
    names = F.struct(is_end.cast("int").alias("k"), F.col("event_time").alias("t"), F.col("event_id").alias("i"),
                     F.col("pipeline_name").alias("pipeline_name"), F.col("step_name").alias("step_name"))
    return events.groupBy("run_id", "step_order").agg(
        F.max(names).alias("names"),
        F.min(F.when(F.col("event_kind") == "start", F.col("event_time"))).alias("start_time"),
        F.max(F.when(is_end, end)).alias("e"),
    )


def finish(partials: DataFrame) -> DataFrame:
    return partials.select(
        "run_id", "step_order",
        F.col("names.pipeline_name").alias("pipeline_name"), F.col("names.step_name").alias("step_name"),
        F.col("start_time").cast("timestamp_ntz").alias("start_time"),
        F.col("e.t").cast("timestamp_ntz").alias("end_time"),
        F.coalesce(F.col("e.status"), F.lit("RUNNING")).alias("status"),
        F.coalesce(F.col("e.records"), F.lit(0)).cast("long").alias("records_processed"),
        F.right(F.col("e.error"), F.lit(ERROR_TAIL)).alias("error_message"),
        F.col("e.log").alias("log_file_path"),
    )


def run_log_stream(spark: SparkSession, events_path: str, out: str, max_files: int | None = None) -> DataFrame:
    """Fold events arriving under `events_path` into the run log stored at `out`.

    The streaming aggregation keeps one state row per step; each micro-batch
    writes the whole log (complete mode) into a new version folder, and the
    checkpoint lets a stopped stream resume without losing or doubling
    events. Runs until the input present now is consumed; returns the log.
    """
    reader = spark.readStream.schema(RUN_EVENTS_SCHEMA)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    src, opts = stream_source(spark, events_path)
    events = reader.options(**opts).parquet(src)
    table = os.path.join(out, "run_log")

    def publish(batch: DataFrame, epoch: int) -> None:
        finish(batch).write.mode("overwrite").parquet(os.path.join(table, f"epoch={epoch}"))

    q = (step_partials(events).writeStream.outputMode("complete")
         .option("checkpointLocation", os.path.join(out, "checkpoint"))
         .foreachBatch(publish).trigger(availableNow=True).start())
    q.awaitTermination()
    latest = spark.read.parquet(table).agg(F.max("epoch").alias("m")).first()["m"]
    return spark.read.parquet(os.path.join(table, f"epoch={latest}"))
