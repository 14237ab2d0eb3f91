"""Analytic reports over raw sightings and the staging table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from autolot.functions.parse import (
    group_key,
    half_up_mean,
    parse_digits,
    parse_price,
    year_from_text,
)
from autolot.operators.entities import seller_entities
from autolot.operators.raw import conform_raw, drop_copies
from autolot.operators.staging import batch_day, midnight_after
from autolot.schemas import LENGTH_LIMITS, MISSING_TOKENS, RAW_COLUMNS

DEC = "decimal(38,0)"


def raw_quality_profile(raw: DataFrame) -> DataFrame:
    """Per batch and raw text column: rows, NULLs, missing-value tokens, blanks and over-long values.

    One pass computes all counts per batch; the small result is then unpivoted.
    """
    rows = drop_copies(raw)
    aggs = [F.count(F.lit(1)).alias("rows")]
    for c in RAW_COLUMNS:
        limit = LENGTH_LIMITS[c]
        aggs += [
            F.count(F.when(F.col(c).isNull(), 1)).alias(f"{c}__null"),
            F.count(F.when(F.col(c).isin(*MISSING_TOKENS), 1)).alias(f"{c}__token"),
            F.count(F.when(F.col(c) == "", 1)).alias(f"{c}__blank"),
            (F.count(F.when(F.length(c) > limit, 1)) if limit else F.lit(0).cast("long")).alias(f"{c}__long"),
        ]
    per = rows.groupBy("batch_id").agg(*aggs)
    stacked = per.select("batch_id", "rows", F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"{c}__null").alias("null_count"),
                 F.col(f"{c}__token").alias("token_count"), F.col(f"{c}__blank").alias("blank_count"),
                 F.col(f"{c}__long").cast("long").alias("long_count"))
        for c in RAW_COLUMNS])).alias("s"))
    return stacked.select("batch_id", "s.column_name", "rows", "s.null_count", "s.token_count",
                          "s.blank_count", "s.long_count")


def listing_sighting_span(raw: DataFrame) -> DataFrame:
    """Per link: first and last batch, distinct days seen and sightings (copies once)."""
    rows = drop_copies(raw.select("batch_id", "source_seq", "link"))
    return rows.groupBy("link").agg(
        F.min("batch_id").alias("first_batch"), F.max("batch_id").alias("last_batch"),
        F.count_distinct("batch_id").alias("days_seen"), F.count(F.lit(1)).alias("sightings"))


def daily_new_listings(raw: DataFrame, staging: DataFrame) -> DataFrame:
    """Per batch: distinct links sighted, links first seen (and not in staging), links last seen."""
    per = raw.select("batch_id", "link").distinct()
    span = per.groupBy("link").agg(F.min("batch_id").alias("first"), F.max("batch_id").alias("last"))
    fresh = span.join(staging.select("link"), "link", "left_anti")
    sighted = per.groupBy("batch_id").agg(F.count(F.lit(1)).alias("sighted"))
    first = fresh.groupBy(F.col("first").alias("batch_id")).agg(F.count(F.lit(1)).alias("first_seen"))
    last = span.groupBy(F.col("last").alias("batch_id")).agg(F.count(F.lit(1)).alias("last_seen"))
    out = sighted.join(first, "batch_id", "left").join(last, "batch_id", "left")
    return out.select("batch_id", "sighted", F.coalesce("first_seen", F.lit(0)).alias("first_seen"),
                      F.coalesce("last_seen", F.lit(0)).alias("last_seen"))


def late_rows_report(raw: DataFrame) -> DataFrame:
    """Per batch: rows, rows landed at or after midnight following the day, and the largest delay."""
    rows = drop_copies(raw.select("batch_id", "source_seq", "landed_at"))
    cutoff = midnight_after(F.col("batch_id"))
    delay = F.unix_timestamp("landed_at") - F.unix_timestamp(cutoff)
    late = F.col("landed_at") >= cutoff
    return rows.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(late, 1)).alias("late_rows"),
        F.max(F.when(late, delay)).cast("long").alias("max_delay_seconds"))


def link_case_collisions(links: DataFrame, prefix: int = 700) -> DataFrame:
    """Distinct links that a case-insensitive or prefix-limited unique key would merge."""
    d = links.select("link").distinct()
    d = d.withColumns({"_lower": F.lower("link"), "_pre": F.lower(F.substring("link", 1, prefix))})
    by_lower = d.groupBy("_lower").agg(F.count(F.lit(1)).alias("_n_case"))
    by_pre = d.groupBy("_pre").agg(F.count(F.lit(1)).alias("group_size"),
                                   F.count_distinct("_lower").alias("_n_lower"))
    j = d.join(by_lower, "_lower").join(by_pre, "_pre")
    return j.filter((F.col("_n_case") > 1) | (F.col("_n_lower") > 1)).select(
        "link", F.when(F.col("_n_case") > 1, F.lit("case")).otherwise(F.lit("prefix")).alias("kind"),
        F.col("group_size").cast("long"))


def location_variants(conformed: DataFrame) -> DataFrame:
    """Each distinct location text with its spelling-group label, rows and group size."""
    per = conformed.groupBy("location").agg(F.count(F.lit(1)).alias("rows"))
    per = per.withColumn("_g", group_key("location"))
    groups = per.groupBy("_g").agg(F.min("location").alias("group_label"),
                                   F.count(F.lit(1)).alias("variants_in_group"))
    return per.join(groups, "_g").select(
        F.col("location").alias("variant"), F.col("group_label").cast("string"), "rows", "variants_in_group")


def sightings(good: DataFrame) -> DataFrame:
    """The last row per (batch, link) of loadable conformed rows."""
    cols = [c for c in good.columns if c not in ("batch_id", "link", "source_seq")]
    g = good.groupBy("batch_id", "link").agg(
        F.max_by(F.struct("source_seq", *cols), F.col("source_seq")).alias("w"))
    return g.select("batch_id", "link", *[F.col("w")[c].alias(c) for c in ["source_seq", *cols]])


def price_history(good: DataFrame) -> DataFrame:
    """Every change of a listing's asking price between consecutive priced sightings.

    The window is per link over its sightings, at most one per crawl day.
    """
    s = sightings(good.select("batch_id", "link", "source_seq", "price_raw"))
    s = s.select("link", "batch_id", parse_price("price_raw").alias("price")).filter(
        F.col("price").isNotNull() & (F.col("price") != 0))
    w = Window.partitionBy("link").orderBy("batch_id")
    s = s.withColumns({"prev_batch_id": F.lag("batch_id").over(w), "old_price": F.lag("price").over(w)})
    ch = s.filter(F.col("old_price").isNotNull() & (F.col("old_price") != F.col("price")))
    return ch.select("link", "batch_id", "prev_batch_id", "old_price", F.col("price").alias("new_price"),
                     (F.lit(100.0) * (F.col("price") - F.col("old_price")).cast("double")
                      / F.col("old_price").cast("double")).alias("change_pct"))


def views_growth(good: DataFrame) -> DataFrame:
    """View increase and daily view rate between consecutive sightings with a view count."""
    s = sightings(good.select("batch_id", "link", "source_seq", "views_raw"))
    s = s.select("link", "batch_id", parse_digits("views_raw").alias("views")).filter(F.col("views").isNotNull())
    w = Window.partitionBy("link").orderBy("batch_id")
    s = s.withColumns({"prev_batch_id": F.lag("batch_id").over(w), "_pv": F.lag("views").over(w)})
    s = s.filter(F.col("prev_batch_id").isNotNull())
    days = F.datediff(batch_day(F.col("batch_id")), batch_day(F.col("prev_batch_id")))
    return s.select("link", "batch_id", "prev_batch_id",
                    (F.col("views").cast("long") - F.col("_pv").cast("long")).alias("views_delta"),
                    days.cast("int").alias("days"),
                    ((F.col("views").cast("long") - F.col("_pv").cast("long")).cast("double") / days).alias("per_day"))


def _model_year(df: DataFrame) -> DataFrame:
    return df.withColumn("year", F.coalesce(year_from_text("year_raw"), F.lit(0)))


def monthly_price_trend(good: DataFrame) -> DataFrame:
    """Average asking price per model group and year by calendar month of crawl."""
    g = good.withColumn("month", F.trunc(batch_day(F.col("batch_id")), "month"))
    last = g.groupBy("month", "link").agg(
        F.max_by(F.struct("price_raw", "model", "year_raw"), F.struct("batch_id", "source_seq")).alias("w"))
    rows = last.select("month", F.col("w.model").alias("model"), F.col("w.year_raw").alias("year_raw"),
                       parse_price("w.price_raw").alias("price")).filter(
        F.col("price").isNotNull() & (F.col("price") != 0))
    rows = _model_year(rows)
    pre = rows.groupBy("month", "model", "year").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("price").cast(DEC)).alias("s"))
    out = pre.groupBy("month", group_key("model").alias("_g"), "year").agg(
        F.min("model").alias("model"), F.sum("n").alias("listings"), F.sum("s").alias("s"))
    return out.select("month", F.col("model").cast("string"), F.col("year").cast("int"),
                      F.col("listings").cast("long"), half_up_mean(F.col("s"), F.col("listings")).alias("avg_price"))


def seller_inventory(staging: DataFrame, total_rows: int) -> DataFrame:
    """Per seller text: listings, priced listings, price average and range, and share of all rows."""
    priced = F.col("price").isNotNull() & (F.col("price") != 0)
    p = F.when(priced, F.col("price"))
    g = staging.groupBy("seller").agg(
        F.count(F.lit(1)).alias("listings"), F.count(p).alias("priced_listings"),
        F.sum(p.cast(DEC)).alias("_s"), F.min(p).alias("min_price"), F.max(p).alias("max_price"))
    return g.select("seller", "listings", "priced_listings",
                    half_up_mean(F.col("_s"), F.col("priced_listings")).alias("avg_price"),
                    "min_price", "max_price",
                    (F.col("listings").cast("double") / F.lit(float(total_rows) if total_rows else None)).alias("share"))


def exact_medians(values: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Exact median of `value` per key group (mean of the middle two for even counts).

    Values are first counted per (group, value) with a partial aggregation;
    the running count per group then runs over distinct values only, so a hot
    group never sends all of its rows to one task. Returns keys, n and
    median as decimal(38,2).
    """
    counts = values.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_c"))
    w = Window.partitionBy(*keys).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counts = counts.withColumn("_cum", F.sum("_c").over(w))
    n = F.sum("_c").over(Window.partitionBy(*keys))
    counts = counts.withColumn("_n", n)
    lo = F.floor((F.col("_n") + 1) / 2)
    hi = F.floor(F.col("_n") / 2) + 1
    first = F.col("_cum") - F.col("_c") + 1
    hit_lo = (first <= lo) & (F.col("_cum") >= lo)
    hit_hi = (first <= hi) & (F.col("_cum") >= hi)
    picked = counts.filter(hit_lo | hit_hi).groupBy(*keys).agg(
        F.first("_n").alias("n"),
        F.max(F.when(hit_lo, F.col(value))).alias("_lo"),
        F.max(F.when(hit_hi, F.col(value))).alias("_hi"))
    return picked.select(*keys, "n", ((F.col("_lo").cast("decimal(38,2)") + F.col("_hi").cast("decimal(38,2)"))
                                      / F.lit(2)).cast("decimal(38,2)").alias("median"))


def _priced_groups(staging: DataFrame) -> DataFrame:
    """Priced listings with their year and `label`, the smallest text of their model's spelling group.

    Texts are compared by collation once each, not per listing; from then on the label is the group.
    """
    rows = _model_year(staging.filter(F.col("price").isNotNull() & (F.col("price") != 0)))
    texts = rows.select("model").distinct().withColumn("_g", group_key("model"))
    labels = texts.groupBy("_g").agg(F.min("model").alias("label"))
    return rows.join(texts.join(labels, "_g").select("model", "label"), "model")


def price_median_by_model(staging: DataFrame) -> DataFrame:
    """Exact median asking price per model spelling group and year."""
    rows = _priced_groups(staging)
    med = exact_medians(rows.select("label", "year", "price"), ["label", "year"], "price")
    return med.select(
        F.col("label").cast("string").alias("model"), F.col("year").cast("int"),
        F.col("n").cast("long").alias("priced_listings"), F.col("median").cast("decimal(18,2)").alias("median_price"))


def price_outliers(staging: DataFrame, k: float = 5.0, min_prices: int = 5) -> DataFrame:
    """Listings whose price is more than k median absolute deviations from their group's median."""
    rows = _priced_groups(staging)
    med = exact_medians(rows.select("label", "year", "price"), ["label", "year"], "price").filter(F.col("n") >= min_prices)
    dev = rows.join(med.select("label", "year", F.col("median").alias("M")), ["label", "year"]).withColumn(
        "_dev", F.abs(F.col("price").cast("decimal(38,2)") - F.col("M")))
    mad = exact_medians(dev.select("label", "year", "_dev"), ["label", "year"], "_dev").filter(F.col("median") != 0)
    j = dev.join(mad.select("label", "year", F.col("median").alias("D")), ["label", "year"])
    out = j.filter(F.col("_dev") > F.lit(k) * F.col("D"))
    return out.select("link", F.col("label").cast("string").alias("model"), F.col("year").cast("int"), "price",
                      F.col("M").cast("double").alias("group_median"),
                      ((F.col("price").cast("decimal(38,2)") - F.col("M")) / F.col("D")).cast("double").alias("robust_score"))


def repost_candidates(staging: DataFrame) -> DataFrame:
    """Links sharing seller, model, year text, colour and km (km above 0) with another link."""
    keys = ["seller", "model", "year_raw", "exterior_color", "km"]
    rows = staging.filter(F.col("km").isNotNull() & (F.col("km") > 0)).select("link", *keys)
    groups = rows.groupBy(*keys).agg(F.min("link").alias("group_first"), F.count(F.lit(1)).alias("group_size")) \
        .filter(F.col("group_size") >= 2)
    return rows.join(groups, [rows[k].eqNullSafe(groups[k]) for k in keys]).select(
        "link", "group_first", F.col("group_size").cast("long"))


def approx_distinct_links_per_day(raw: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct links per batch (relative standard deviation `rsd`)."""
    return raw.groupBy("batch_id").agg(F.approx_count_distinct("link", rsd).cast("double").alias("est_links"))


def approx_price_quantiles(staging: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median and 90th percentile price per model group from a mergeable quantile sketch."""
    rows = staging.filter(F.col("price").isNotNull() & (F.col("price") != 0))
    g = rows.groupBy(group_key("model").alias("_g")).agg(
        F.min("model").alias("model"), F.count(F.lit(1)).alias("priced_listings"),
        F.percentile_approx("price", [0.5, 0.9], accuracy).alias("q"))
    return g.select(F.col("model").cast("string"), "priced_listings",
                    F.col("q")[0].cast("long").alias("p50"), F.col("q")[1].cast("long").alias("p90"))


def top_sellers(conformed: DataFrame, n: int = 20) -> DataFrame:
    """The n sellers with the most sightings ('' excluded), counted exactly with a partial aggregation."""
    g = conformed.filter(F.col("seller") != "").groupBy("seller").agg(F.count(F.lit(1)).alias("est_rows"))
    return g.orderBy(F.desc("est_rows"), F.asc("seller")).limit(n)


def listing_lifetimes(raw: DataFrame) -> DataFrame:
    """link, dealer and days between the first and last sighting of every link.

    The dealer is the group of sellers sharing phones (see seller_entities) that the link's
    latest seller text belongs to; '' if it never names one.
    """
    rows = conform_raw(raw)
    named = F.when(F.col("seller") != "", F.struct("batch_id", "source_seq"))
    links = rows.groupBy("link").agg(F.min("batch_id").alias("first"), F.max("batch_id").alias("last"), F.max_by("seller", named).alias("seller"))
    dealers = seller_entities(rows.select("seller").filter("seller != ''")).select("seller", F.col("entity").alias("dealer"))
    days = F.date_diff(batch_day(F.col("last")), batch_day(F.col("first")))
    return links.join(dealers, "seller", "left").select("link", F.coalesce("dealer", F.lit("")).alias("dealer"), days.alias("days"))


def lifetime_by_dealer(lifetimes: DataFrame) -> DataFrame:
    """Listings and mean, median and longest lifetime of each dealer."""
    return lifetimes.groupBy("dealer").agg(
        F.count(F.lit(1)).alias("listings"), F.avg("days").alias("avg_days"), F.median("days").alias("median_days"), F.max("days").alias("max_days"))


def price_drops(good: DataFrame, lifetimes: DataFrame, min_drop: float = 0.05) -> DataFrame:
    """Links whose latest price is below their first by more than min_drop of it, with dealer and days on sale."""
    daily = good.groupBy("link", "batch_id").agg(F.max_by("price", "source_seq").alias("price")).filter("price != 0")
    ends = daily.groupBy("link").agg(F.min_by("price", "batch_id").alias("first_price"), F.max_by("price", "batch_id").alias("last_price"))
    dropped = ends.withColumn("drop_share", (F.col("first_price") - F.col("last_price")) / F.col("first_price")).filter(F.col("drop_share") > min_drop)
    return dropped.join(lifetimes, "link").select("link", "dealer", "first_price", "last_price", "drop_share", F.col("days").alias("days_on_sale"))
