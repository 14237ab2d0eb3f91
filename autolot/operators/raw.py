"""Raw listing rows: conforming, copy removal, rejects and last-row-per-link."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from autolot.functions.parse import with_parsed_measures
from autolot.schemas import LENGTH_LIMITS, MISSING_TOKENS, RAW_COLUMNS

REJECT_REASONS = ["too_long", "overflow", "bad_date"]


def conform_value(c: Column) -> Column:
    """NULL and the missing-value tokens become ''; any other value is kept byte for byte."""
    return F.when(c.isNull() | c.isin(*MISSING_TOKENS), F.lit("")).otherwise(c)


def conform_raw(raw: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Conform the 18 raw text columns; `link` is never changed.

    Columns missing from the input are added as ''. `keep` names extra
    columns to carry through (default: those that tell where a row came from, when present).
    """
    if keep is None:
        keep = [c for c in ("batch_id", "source_seq", "file_id", "line") if c in raw.columns]
    cols = []
    for c in RAW_COLUMNS:
        if c not in raw.columns:
            cols.append(F.lit("").alias(c))
        elif c == "link":
            cols.append(F.col(c))
        else:
            cols.append(conform_value(F.col(c)).alias(c))
    return raw.select(*[F.col(k) for k in keep], *cols)


def drop_copies(raw: DataFrame, keys: tuple[str, ...] = ("batch_id", "source_seq")) -> DataFrame:
    """Keep one row per position; rows landed twice are identical copies."""
    return raw.dropDuplicates(list(keys))


def reject_reason(df: DataFrame) -> Column:
    """First failing reason of a parsed conformed row (see with_reject_reason), else NULL."""
    too_long = None
    for c, limit in LENGTH_LIMITS.items():
        if limit is None:
            continue
        cond = F.coalesce(F.length(F.col(c)) > limit, F.lit(False))
        too_long = cond if too_long is None else (too_long | cond)
    overflow = F.col("price_overflow") | F.col("km_overflow") | F.col("views_overflow")
    bad_date = (F.col("posted_raw") != "") & F.col("posted_date").isNull()
    return (
        F.when(too_long, F.lit("too_long"))
        .when(overflow, F.lit("overflow"))
        .when(bad_date, F.lit("bad_date"))
    )


PARSED = ["price", "posted_date", "views", "km"]
FLAGS = ["price_overflow", "km_overflow", "views_overflow"]


def with_reject_reason(conformed: DataFrame) -> DataFrame:
    """Conformed rows with parsed price, posted_date, views and km plus the reject reason."""
    parsed = with_parsed_measures(conformed)
    return parsed.withColumn("reason", reject_reason(parsed)).drop(*FLAGS)


def split_rejects(conformed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(good rows, rejects) of conformed raw rows.

    Rejects carry batch_id, source_seq, link and reason. The reason is computed
    once; callers that use both sides should persist or write the tagged rows.
    """
    tagged = with_reject_reason(conformed)
    good = tagged.filter(F.col("reason").isNull()).drop("reason", *PARSED)
    rejects = tagged.filter(F.col("reason").isNotNull()).select("batch_id", "source_seq", "link", "reason")
    return good, rejects


def latest_per_key(raw: DataFrame, key: list[str] | None = None, order: str = "source_seq") -> DataFrame:
    """Last row per (batch, link) with where the link first appeared.

    Returns batch_id, link, source_seq (the winner), first_seq and sightings
    (distinct positions). The aggregation is partial on the map side, so a hot
    link (a pinned advertisement seen thousands of times) is combined before
    the shuffle instead of landing whole in one task.
    """
    key = key or ["batch_id", "link"]
    return raw.groupBy(*key).agg(
        F.max(order).alias("source_seq"),
        F.min(order).alias("first_seq"),
        F.count_distinct(order).alias("sightings"),
    )


def winning_rows(good: DataFrame, key: str = "link", order: tuple[str, ...] = ("batch_id", "source_seq"),
                 per: str | None = None) -> DataFrame:
    """The last good row per link (optionally per link and value of the column `per`), whole.

    Also returns first_batch and first_seq: where the link first appeared
    among the given rows. Uses max_by/min over a struct, which aggregates
    partially before the shuffle, so hot links do not skew one task.
    """
    group = [per, key] if per else [key]
    value_cols = [c for c in good.columns if c not in group]
    order_struct = F.struct(*[F.col(o) for o in order])
    aggs = [
        F.max_by(F.struct(*[F.col(c) for c in value_cols]), order_struct).alias("_w"),
        F.min(order_struct).alias("_first"),
    ]
    out = good.groupBy(*group).agg(*aggs)
    return out.select(
        *group,
        *[F.col("_w")[c].alias(c) for c in value_cols],
        F.col("_first")[order[0]].alias("first_batch"),
        F.col("_first")[order[-1]].alias("first_seq"),
    )
