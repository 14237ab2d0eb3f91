"""The five marts, built from the fact table and two dimensions.

Each batch of the fact is first reduced to its parts: counts, sums and extremes by surrogate
key, day and price band, and its most viewed rows. Parts of different batches add up, so the
marts are made from the parts of all batches, and a new day reads only its own fact rows.

Grouping by spelling variants (case, accents, trailing spaces ignored) uses a
collation, which Spark aggregates by sorting; it sees only the small per-member parts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from autolot.functions.parse import group_key, half_up_mean, price_band
from autolot.plans.store import each_batch

DEC = "decimal(38,0)"


def _number(df: DataFrame, *order: Column) -> DataFrame:
    """Adds id 1, 2, ... in the given order over an already aggregated (small) mart."""
    return df.withColumn("id", F.row_number().over(Window.orderBy(*order)).cast("long"))


TOP_COLUMNS = ["batch_id", "fact_id", "listing_id", "model_sk", "location_sk", "price", "views", "posted_date", "link"]


def top_order() -> list[Column]:
    return [F.desc("views"), F.asc("batch_id"), F.asc("listing_id")]


def mart_parts(fact: DataFrame, batches: DataFrame) -> DataFrame:
    """Counts, sums and extremes of each batch for the four grouped marts.

    `fact` is as stored: rows hold over several batches, and are added up before they are given to
    each of them. Column `mart` tells which mart a row belongs to; only the keys of that mart are set.
    """
    b = price_band("price")
    held = ["attempt", "batch_id", "next_batch"]
    rows = fact.select(*held, "model_sk", "location_sk", "posted_date", "price", "views",
                       *[b[c].alias(c) for c in ("bucket_label", "bucket_min", "bucket_max")])
    band = ["bucket_label", "bucket_min", "bucket_max"]
    keys = {"price_by_model": ["model_sk"], "listings_by_location": ["location_sk"], "views_by_day": ["posted_date"], "price_buckets": band}
    every = ["model_sk", "location_sk", "posted_date", *band]
    mart = F.lit("price_buckets")
    for name in ("price_by_model", "listings_by_location", "views_by_day"):
        mart = F.when(F.grouping(keys[name][0]) == 0, name).otherwise(mart)
    parts = rows.groupingSets([[*held, *k] for k in keys.values()], *held, *every).agg(
        mart.alias("mart"),
        F.count(F.lit(1)).alias("n_rows"),
        F.count("price").alias("n_priced"),
        F.sum(F.col("price").cast(DEC)).alias("price_sum"),
        F.min("price").alias("price_min"),
        F.max("price").alias("price_max"),
        F.sum(F.coalesce(F.col("views"), F.lit(0)).cast("long")).alias("views_sum"),
    )
    # All parts of a group come to one task before they are repeated for each batch.
    spread = each_batch(parts.repartition("mart", *every), batches)
    return spread.groupBy("batch_id", *every, "mart").agg(
        *[F.sum(c).cast(t).alias(c) for c, t in (("n_rows", "long"), ("n_priced", "long"), ("price_sum", DEC))],
        F.min("price_min").alias("price_min"), F.max("price_max").alias("price_max"), F.sum("views_sum").alias("views_sum"))


def top_parts(fact: DataFrame, batches: DataFrame, n: int = 100) -> DataFrame:
    """The n most viewed rows of each batch (NULL views as 0; ties by listing_id), from the fact as stored."""
    def top(rows: DataFrame, *per: str) -> DataFrame:
        place = F.row_number().over(Window.partitionBy(*per).orderBy(F.desc("views"), F.asc("listing_id")))
        return rows.withColumn("_place", place).filter(F.col("_place") <= n).drop("_place")

    rows = fact.withColumn("views", F.coalesce("views", F.lit(0)).cast("int")).select("attempt", "next_batch", "series", *TOP_COLUMNS)
    # The top of the rows that begin in each batch shows how many views a row needs at least.
    begun = top(each_batch(top(rows, "attempt", "batch_id"), batches), "batch_id")
    needed = begun.groupBy("batch_id").agg(F.when(F.count(F.lit(1)) == n, F.min("views")).otherwise(0).alias("_needed"))
    enough = each_batch(rows, batches.join(needed, "batch_id", "left")).filter(F.col("views") >= F.coalesce("_needed", F.lit(0)))
    return top(enough.select(*TOP_COLUMNS), "batch_id")


def mart_sizes(parts: DataFrame, batches: DataFrame, dim_model: DataFrame, dim_location: DataFrame, n: int = 100) -> DataFrame:
    """batch_id and mart_rows: how many rows the five marts have together after each batch.

    A group of a mart is there from the first batch that has it.
    """
    of = lambda mart: parts.filter(F.col("mart") == mart)
    models = dim_model.select(F.col("surrogate_key").alias("model_sk"), group_key(F.coalesce("model", F.lit("Unknown"))).alias("g"), F.coalesce("year", F.lit(0)).alias("y"))
    places = dim_location.select(F.col("surrogate_key").alias("location_sk"), group_key(F.coalesce("location", F.lit("Unknown"))).alias("g"))
    groups = [of("price_by_model").join(models, "model_sk").groupBy("g", "y"), of("listings_by_location").join(places, "location_sk").groupBy("g"),
              of("views_by_day").groupBy("posted_date"), of("price_buckets").groupBy("bucket_label")]
    new = [g.agg(F.min("batch_id").alias("batch_id")).groupBy("batch_id").agg(F.count("*").alias("groups"), F.lit(0).cast("long").alias("facts")) for g in groups]
    new.append(of("price_buckets").groupBy("batch_id").agg(F.lit(0).cast("long").alias("groups"), F.sum("n_rows").alias("facts")))
    new.append(batches.select("batch_id", F.lit(0).cast("long").alias("groups"), F.lit(0).cast("long").alias("facts")))
    so_far = Window.orderBy("batch_id")
    total = reduce(DataFrame.unionByName, new).groupBy("batch_id").agg(F.sum("groups").alias("groups"), F.sum("facts").alias("facts"))
    return total.select("batch_id", (F.sum("groups").over(so_far) + F.least(F.lit(n), F.sum("facts").over(so_far))).alias("mart_rows"))


def price_by_model(parts: DataFrame, dim_model: DataFrame) -> DataFrame:
    """Listings and average/lowest/highest price by model spelling group and year.

    NULL model is 'Unknown' and NULL year 0; the label is the group's smallest
    model text in code-point order. Ids follow count descending, then model
    and year ascending.
    """
    m = dim_model.select(F.col("surrogate_key").alias("model_sk"), "model", "year")
    rows = parts.join(m, "model_sk", "left").select(
        F.coalesce("model", F.lit("Unknown")).alias("model"),
        F.coalesce("year", F.lit(0)).alias("year"),
        "n_rows", "n_priced", "price_sum", "price_min", "price_max",
    )
    g = rows.groupBy(group_key("model").alias("_g"), "year").agg(
        F.min("model").alias("model"),
        F.sum("n_rows").alias("listings_count"),
        F.sum("n_priced").alias("_n"),
        F.sum("price_sum").alias("_s"),
        F.min("price_min").alias("min_price"),
        F.max("price_max").alias("max_price"),
    )
    out = g.select(
        F.col("model").cast("string").alias("model"),
        F.col("year").cast("int").alias("year"),
        F.col("listings_count").cast("long").alias("listings_count"),
        half_up_mean(F.col("_s"), F.col("_n")).alias("avg_price"),
        F.col("min_price").cast("decimal(18,2)").alias("min_price"),
        F.col("max_price").cast("decimal(18,2)").alias("max_price"),
    )
    out = _number(out, F.desc("listings_count"), F.asc("model"), F.asc("year"))
    return out.select("id", "model", "year", "listings_count", "avg_price", "min_price", "max_price")


def listings_by_location(parts: DataFrame, dim_location: DataFrame) -> DataFrame:
    """Listings and average price by location spelling group ('' its own group, NULL 'Unknown')."""
    loc = dim_location.select(F.col("surrogate_key").alias("location_sk"), "location")
    rows = parts.join(loc, "location_sk", "left").select(
        F.coalesce("location", F.lit("Unknown")).alias("location"), "n_rows", "n_priced", "price_sum"
    )
    g = rows.groupBy(group_key("location").alias("_g")).agg(
        F.min("location").alias("location"),
        F.sum("n_rows").alias("listings_count"),
        F.sum("n_priced").alias("_n"),
        F.sum("price_sum").alias("_s"),
    )
    out = g.select(
        F.col("location").cast("string").alias("location"),
        F.col("listings_count").cast("long").alias("listings_count"),
        half_up_mean(F.col("_s"), F.col("_n")).alias("avg_price"),
    )
    out = _number(out, F.desc("listings_count"), F.asc("location"))
    return out.select("id", "location", "listings_count", "avg_price")


def views_by_day(parts: DataFrame) -> DataFrame:
    """Listings and views by posting date (NULL a group of its own), newest first."""
    g = parts.groupBy("posted_date").agg(F.sum("n_rows").alias("total_listings"), F.sum("views_sum").alias("total_views"))
    out = g.select(
        "posted_date",
        F.col("total_listings").cast("long").alias("total_listings"),
        F.col("total_views").cast("long").alias("total_views"),
        half_up_mean(F.col("total_views"), F.col("total_listings"), 2, 12).alias("avg_views_per_listing"),
    )
    out = _number(out, F.col("posted_date").desc_nulls_last())
    return out.select("id", "posted_date", "total_listings", "total_views", "avg_views_per_listing")


def price_buckets(parts: DataFrame) -> DataFrame:
    """Listings and average price per price band; empty bands are absent."""
    g = parts.groupBy("bucket_label", "bucket_min", "bucket_max").agg(
        F.sum("n_rows").alias("listings_count"), F.sum("n_priced").alias("_n"), F.sum("price_sum").alias("_s"))
    out = g.select(
        "bucket_label", "bucket_min", "bucket_max",
        F.col("listings_count").cast("long").alias("listings_count"),
        half_up_mean(F.col("_s"), F.col("_n")).alias("avg_price"),
    )
    out = _number(out, F.desc("listings_count"), F.asc("bucket_label"))
    return out.select("id", "bucket_label", "bucket_min", "bucket_max", "listings_count", "avg_price")


def top_listings(parts: DataFrame, dim_model: DataFrame, dim_location: DataFrame, n: int = 100) -> DataFrame:
    """The n most viewed of the batches' top rows, ties by batch and listing_id, with model and location.

    The limit is taken before the dimension lookups.
    """
    top = parts.orderBy(*top_order()).limit(n)
    m = dim_model.select(F.col("surrogate_key").alias("model_sk"), "model")
    loc = dim_location.select(F.col("surrogate_key").alias("location_sk"), "location")
    joined = top.join(F.broadcast(m.join(top.select("model_sk"), "model_sk", "left_semi")), "model_sk", "left") \
        .join(F.broadcast(loc.join(top.select("location_sk"), "location_sk", "left_semi")), "location_sk", "left")
    out = joined.select(
        F.col("fact_id").alias("source_fact_id"),
        F.coalesce("model", F.lit("")).alias("model"),
        "price", "views", "posted_date",
        F.coalesce("location", F.lit("")).alias("location"),
        "link", "batch_id", "listing_id",
    )
    out = _number(out, *top_order())
    return out.select("id", "source_fact_id", "model", "price", "views", "posted_date", "location", "link")
