"""Staging kept current from raw rows read as a stream.

Each micro-batch is conformed and checked like a batch load; its rejects
are written as they arrive, and its last loadable row per link is written as
a set of changes, without reading what is stored already. Staging is the
merge of all changes: per link the row with the greatest (batch_id,
source_seq) wins, whatever the arrival order, so late rows and repeated
rows end where the batch load ends. Every change brings a listing_id above
those of earlier micro-batches and the smallest one counts, so a link keeps
the id it got when it was first seen.

Once the changes outnumber the rows they apply to, they are merged into a new
base. So the work of a micro-batch follows its own rows, and readers never
merge more changes than about the table's own size. A restart from the
checkpoint that replays a micro-batch rewrites the same folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from autolot.operators.raw import winning_rows
from autolot.operators.staging import load_time_fn, max_listing_id, new_link_ids, staging_values
from autolot.plans.loads import good_of, rejects_of, tag_raw
from autolot.schemas import RAW_SCHEMA, STAGING_COLUMNS
from autolot.streaming.paths import stream_source, versions

STATE_COLUMNS = STAGING_COLUMNS + ["batch_id", "source_seq"]

# Ids set apart for each micro-batch, more than it can have links.
IDS_PER_EPOCH = 1 << 32


def stored(df: DataFrame, path: str) -> DataFrame:
    """Write rows that several steps need, so that they are worked out once; returns them as read back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def changes_of(wins: DataFrame, load_ts, start: int) -> DataFrame:
    """The winning rows of a micro-batch, one per link, in staging columns, with ids above `start`."""
    rows = staging_values(wins, load_time_fn(load_ts)).join(wins.select("link", "source_seq"), "link")
    return new_link_ids(rows, start).select(*STATE_COLUMNS)


def merged(changes: DataFrame) -> DataFrame:
    """One row per link: the newest raw row's values under the first id that the link got."""
    values = [c for c in STATE_COLUMNS if c not in ("link", "listing_id")]
    newest = F.max_by(F.struct(*values), F.struct("batch_id", "source_seq"))
    return (changes.groupBy("link").agg(F.min("listing_id").alias("listing_id"), newest.alias("newest"))
            .select("link", "listing_id", "newest.*").select(*STATE_COLUMNS))


class StagingChanges:
    """Stored changes of a stream over an initial staging table, and the bases merged from them."""

    def __init__(self, initial: DataFrame, out: str):
        self.initial, self.out = initial, out
        self.first_id = max_listing_id(initial)

    def _stored(self, spark: SparkSession, kind: str, epochs: list[int]) -> DataFrame:
        return spark.read.schema(self.initial.schema).parquet(*(f"{self.out}/{kind}/epoch={e}" for e in epochs))

    def parts(self, spark: SparkSession, epoch: int) -> tuple[DataFrame, DataFrame | None]:
        """The newest base from before an epoch, and the changes after it up to the epoch."""
        bases = [e for e in versions(spark, f"{self.out}/bases") if e < epoch]
        base = self._stored(spark, "bases", bases[-1:]) if bases else self.initial
        recent = [e for e in versions(spark, f"{self.out}/changes") if (bases[-1] if bases else -1) < e <= epoch]
        return base, self._stored(spark, "changes", recent) if recent else None

    def add(self, micro: DataFrame, epoch: int, load_ts) -> None:
        spark = micro.sparkSession
        start = self.first_id + epoch * IDS_PER_EPOCH
        wins = stored(winning_rows(good_of(micro)), f"{self.out}/winning_rows/epoch={epoch}")
        changes_of(wins, load_ts, start).write.mode("overwrite").parquet(f"{self.out}/changes/epoch={epoch}")
        base, recent = self.parts(spark, epoch)
        # Counts of stored rows come from the files' footers.
        if recent.count() > base.count():
            merged(base.unionByName(recent)).write.mode("overwrite").parquet(f"{self.out}/bases/epoch={epoch}")

    def current(self, spark: SparkSession) -> DataFrame:
        """Staging after all stored changes."""
        stored = versions(spark, f"{self.out}/changes")
        base, recent = self.parts(spark, stored[-1] + 1 if stored else 0)
        return base if recent is None else merged(base.unionByName(recent))


def raw_to_staging_stream(spark: SparkSession, raw_path: str, staging: DataFrame, out: str,
                          load_ts=None, max_files: int | None = None) -> DataFrame:
    """Run the stream over what has landed under `raw_path`; returns the final staging state."""
    src, opts = stream_source(spark, raw_path)
    reader = spark.readStream.schema(RAW_SCHEMA).options(**opts)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    raw = reader.parquet(src)
    initial = staging.select(*STAGING_COLUMNS, F.lit(-1).cast("long").alias("batch_id"),
                             F.lit(-1).cast("long").alias("source_seq"))
    changes = StagingChanges(initial, out)

    def apply(batch: DataFrame, epoch: int) -> None:
        tagged = stored(tag_raw(batch), f"{out}/parsed_raw/epoch={epoch}")
        rejects_of(tagged).write.mode("overwrite").parquet(f"{out}/rejects/epoch={epoch}")
        changes.add(tagged, epoch, load_ts)

    q = (raw.writeStream.option("checkpointLocation", f"{out}/checkpoint")
         .foreachBatch(apply).trigger(availableNow=True).start())
    q.awaitTermination()
    return changes.current(spark)
