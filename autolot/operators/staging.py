"""Upserting raw batches onto the staging table, keyed on the listing link.

Applying batches one after another, where the last row per link wins whole,
gives the same table as applying in one pass the last good row per link over
all batches: so any number of batches is one shuffle on `link`, not a loop.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from autolot.functions.parse import parse_digits, parse_post_date, parse_price
from autolot.operators.keys import assign_dense_ids
from autolot.schemas import STAGING_COLUMNS, STAGING_SCHEMA, STAGING_TEXT

LoadTime = Callable[[Column], Column]

# Rows per numbering range when new ids are assigned (see assign_dense_ids).
ID_RANGE = 1 << 20


def batch_day(batch_id: Column) -> Column:
    """The crawl day of a yyyymmdd batch id."""
    return F.try_to_date(batch_id.cast("string"), "yyyyMMdd")


def midnight_after(batch_id: Column) -> Column:
    """Default load time of a batch: midnight after its crawl day (NULL if not a day)."""
    return F.date_add(batch_day(batch_id), 1).cast("timestamp_ntz")


def load_time_fn(load_ts) -> LoadTime:
    """A load-time rule from None (midnight after the day), a value, or a function."""
    if load_ts is None:
        return midnight_after
    if callable(load_ts):
        return load_ts
    return lambda _b: F.lit(load_ts).cast("timestamp_ntz")


def staging_values(win: DataFrame, load_ts: LoadTime) -> DataFrame:
    """Staging columns of winning conformed raw rows (keeps batch_id, first_*).

    Uses the parsed values carried from the reject check when present.
    """
    extra = [c for c in ("listing_id", "first_batch", "first_seq", "seen_from") if c in win.columns]
    return win.select(
        "batch_id", *extra,
        *[F.col(c) for c in STAGING_TEXT],
        *[(F.col(c) if c in win.columns else fn(src)).alias(c) for c, fn, src in (
            ("price", parse_price, "price_raw"), ("posted_date", parse_post_date, "posted_raw"),
            ("views", parse_digits, "views_raw"), ("km", parse_digits, "km_raw"))],
        load_ts(F.col("batch_id")).alias("updated_at"),
    )


def new_link_ids(new: DataFrame, start: int) -> DataFrame:
    """Ids start+1, ... for new links in first-appearance order (first_batch, first_seq)."""
    return assign_dense_ids(
        new,
        order_cols=["first_batch", "first_seq"],
        range_cols=[F.col("first_batch"), F.floor(F.col("first_seq") / ID_RANGE)],
        id_col="listing_id",
        start=start,
    )


def max_listing_id(current: DataFrame) -> int:
    """Greatest listing id so far (0 for an empty table); a single scalar."""
    row = current.agg(F.max("listing_id").alias("m")).first()
    return int(row["m"] or 0)


def upsert(current: DataFrame, winners: DataFrame, load_ts=None, start_id: int | None = None) -> DataFrame:
    """Apply winning rows (one per link, see winning_rows) onto staging.

    Known links keep their listing_id and take every other column from the
    winner, with updated_at the winner's batch load time; new links get ids
    above every existing one in order of first appearance; links without a
    winner are left unchanged. One full outer join on link.
    """
    lt = load_time_fn(load_ts)
    start = max_listing_id(current) if start_id is None else start_id
    vals = staging_values(winners, lt).drop("batch_id")
    cur = current.select(*STAGING_COLUMNS)
    joined = vals.alias("w").join(cur.alias("c"), "link", "full_outer")
    has_w = F.col("w.first_batch").isNotNull()
    out_cols = [c for c in STAGING_COLUMNS if c not in ("listing_id", "link")]

    known = joined.filter(F.col("c.listing_id").isNotNull()).select(
        F.col("c.listing_id").alias("listing_id"),
        F.col("link"),
        *[F.when(has_w, F.col(f"w.{c}")).otherwise(F.col(f"c.{c}")).alias(c) for c in out_cols],
    )
    fresh = joined.filter(F.col("c.listing_id").isNull()).select(
        F.col("link"), F.col("w.first_batch").alias("first_batch"), F.col("w.first_seq").alias("first_seq"),
        *[F.col(f"w.{c}").alias(c) for c in out_cols],
    )
    fresh = new_link_ids(fresh, start).drop("first_batch", "first_seq")
    return known.unionByName(fresh).select(*STAGING_COLUMNS)


def empty_staging(spark) -> DataFrame:
    return spark.createDataFrame([], STAGING_SCHEMA)
