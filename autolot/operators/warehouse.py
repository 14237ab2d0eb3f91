"""Star schema: cleaned measures, business keys, type-1 dimensions and the fact.

All functions take staging *snapshots*: staging rows tagged with the batch_id
of the load that saw them. A single load is one batch; a replay of many
batches passes every snapshot at once and gets every batch's dimension
changes and fact rows from the same set-based plan.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from autolot.functions.parse import business_key, parse_digits, year_from_text
from autolot.operators.keys import assign_dense_ids
from autolot.schemas import DIM_BK, DIM_FACT_KEY, DIMENSIONS

ID_RANGE = 1 << 20

DIM_ATTR_TYPES: dict[str, T.DataType] = {
    "year": T.IntegerType(), "seats": T.IntegerType(), "doors": T.IntegerType(),
}

FACT_COLUMNS = [
    "fact_id", "listing_id", "link", *DIM_FACT_KEY.values(),
    "price", "km", "posted_date", "views", "loaded_at", "batch_id",
]


def _zero_to_null(c: Column) -> Column:
    return F.when(c != 0, c)


def clean_measures(staging: DataFrame) -> DataFrame:
    """Warehouse measures: seats/doors digits only, zero price/km/views/seats/doors NULL, year int.

    A new car's real 0 km therefore becomes NULL, as in the original loader.
    """
    return staging.withColumns({
        "price": _zero_to_null(F.col("price")).cast("long"),
        "km": _zero_to_null(F.col("km")).cast("long"),
        "views": _zero_to_null(F.col("views")).cast("int"),
        "seats": _zero_to_null(parse_digits("seats_raw")),
        "doors": _zero_to_null(parse_digits("doors_raw")),
        "year": year_from_text("year_raw"),
    })


def with_business_keys(staging: DataFrame) -> DataFrame:
    """Adds the six business keys (hex MD5 of the key parts, NULL parts as '')."""
    return staging.withColumns({DIM_BK[d]: business_key(*parts) for d, (parts, _) in DIMENSIONS.items()})


def prepare(snapshots: DataFrame) -> DataFrame:
    """Cleaned measures plus business keys of staging snapshots."""
    return with_business_keys(clean_measures(snapshots))


def empty_dimension(spark, dim: str) -> DataFrame:
    _, attrs = DIMENSIONS[dim]
    fields = [T.StructField("surrogate_key", T.LongType()), T.StructField("business_key", T.StringType())]
    fields += [T.StructField(a, DIM_ATTR_TYPES.get(a, T.StringType())) for a in attrs]
    fields += [T.StructField("updated_at", T.TimestampNTZType())]
    return spark.createDataFrame([], T.StructType(fields))


def latest_members(prep: DataFrame, dim: str) -> DataFrame:
    """Attributes of a dimension's members in each batch in which they can change.

    Rows of `prep` hold from batch_id until next_batch. A member can only change where one of its
    rows begins or ends, so there the listing with the greatest listing_id is looked up.
    """
    _, attrs = DIMENSIONS[dim]
    rows = prep.select(F.col(DIM_BK[dim]).alias("business_key"), F.col("batch_id").alias("_from"), F.col("next_batch").alias("_next"), "listing_id", *attrs)
    spans = rows.groupBy("business_key", "_from", "_next").agg(F.max("listing_id").alias("listing_id"))
    turns = spans.select("business_key", F.explode(F.array("_from", "_next")).alias("batch_id")).filter("batch_id is not null").distinct()
    holds = (F.col("batch_id") >= F.col("_from")) & (F.col("_next").isNull() | (F.col("batch_id") < F.col("_next")))
    latest = spans.join(turns, "business_key").filter(holds).groupBy("business_key", "batch_id").agg(F.max("listing_id").alias("listing_id"))
    return latest.join(rows, ["business_key", "listing_id"]).filter(holds).select("batch_id", "business_key", *attrs)


def dimension_versions(prep: DataFrame, dim: str, prior: DataFrame, load_ts) -> DataFrame:
    """New and changed members of one dimension, per batch.

    In each batch the member's attributes come from the listing with the
    greatest listing_id having its business key (the original loader's cursor
    order). A row is emitted where a member first appears or where any
    attribute differs, NULL-safe, from its state before that batch. Columns:
    business_key, batch_id, attributes, is_new, changed (sorted names),
    updated_at. Members absent from a batch keep their state. Rows of `prep` belong to one
    batch, or hold until next_batch if they have it.
    """
    _, attrs = DIMENSIONS[dim]
    bk = DIM_BK[dim]
    if "next_batch" in prep.columns:
        per_batch = latest_members(prep, dim)
    else:
        per_batch = prep.groupBy("batch_id", F.col(bk).alias("business_key")).agg(
            F.max_by(F.struct(*[F.col(a) for a in attrs]), F.col("listing_id")).alias("a")
        ).select("batch_id", "business_key", *[F.col("a")[a].alias(a) for a in attrs])
    per_batch = per_batch.withColumn("_prior", F.lit(False))
    before = prior.select(
        F.lit(None).cast("long").alias("batch_id"), "business_key", *attrs, F.lit(True).alias("_prior")
    )
    seq = per_batch.unionByName(before)
    w = Window.partitionBy("business_key").orderBy(F.col("batch_id").asc_nulls_first())
    prev = {a: F.lag(a).over(w) for a in attrs}
    has_prev = F.lag("_prior").over(w).isNotNull()
    diff = [F.when(has_prev & ~F.col(a).eqNullSafe(prev[a]), F.lit(a)) for a in attrs]
    out = seq.select(
        "batch_id", "business_key", *attrs, "_prior",
        (~has_prev).alias("is_new"),
        F.array_sort(F.filter(F.array(*diff), lambda x: x.isNotNull())).alias("changed"),
    ).filter(~F.col("_prior") & (F.col("is_new") | (F.size("changed") > 0)))
    return out.drop("_prior").withColumn("updated_at", load_ts(F.col("batch_id")))


def member_keys(versions: DataFrame, given: DataFrame | None, start: int) -> DataFrame:
    """business_key, batch_id and surrogate_key of members new in these batches.

    Members that had a key before (`given`: business_key, surrogate_key) keep it; the others get
    start+1, ... by (first batch, business key).
    """
    new = versions.filter("is_new").select("batch_id", "business_key")
    known = None
    if given is not None:
        known = new.join(given, "business_key").select("business_key", "batch_id", "surrogate_key")
        new = new.join(given, "business_key", "left_anti")
    fresh = assign_dense_ids(
        new,
        order_cols=["batch_id", "business_key"],
        range_cols=[F.col("batch_id"), F.substring("business_key", 1, 3)],
        id_col="surrogate_key",
        start=start,
    ).select("business_key", "batch_id", "surrogate_key")
    return fresh if known is None else known.unionByName(fresh)


def max_key(df: DataFrame, col: str) -> int:
    row = df.agg(F.max(col).alias("m")).first()
    return int(row["m"] or 0)


def apply_versions(prior: DataFrame, versions: DataFrame, new_keys: DataFrame, dim: str) -> DataFrame:
    """The dimension after all batches: prior members overwritten by their last version.

    `new_keys` maps business keys of members new in these batches to their
    surrogate keys.
    """
    _, attrs = DIMENSIONS[dim]
    last = versions.groupBy("business_key").agg(
        F.max_by(F.struct(*attrs, "updated_at"), F.col("batch_id")).alias("v")
    ).select("business_key", *[F.col("v")[a].alias(a) for a in attrs], F.col("v")["updated_at"].alias("updated_at"))
    keyed_prior = prior.select("business_key", "surrogate_key")
    keys = keyed_prior.unionByName(new_keys.select("business_key", "surrogate_key"))
    changed = last.join(keys, "business_key")
    untouched = prior.join(last.select("business_key"), "business_key", "left_anti")
    cols = ["surrogate_key", "business_key", *attrs, "updated_at"]
    return untouched.select(*cols).unionByName(changed.select(*cols))


def key_map(dimension: DataFrame) -> DataFrame:
    return dimension.select("business_key", "surrogate_key")


# Key maps up to this many members are broadcast (a 32-character key and a long per member,
# about 100 MB at the bound); larger ones are joined with salting.
BROADCAST_MEMBERS = 1_000_000
# Salt buckets for a shuffle join with a large key map: rows of one hot key are spread
# over this many tasks, at the cost of as many copies of the key map.
SALT_BUCKETS = 32


def lookup_keys(rows: DataFrame, key_map: DataFrame, bk: str, sk: str, members: int,
                salt_on: str = "listing_id") -> DataFrame:
    """Left-join surrogate keys onto rows by business key, safe for a dominant key.

    A key map within BROADCAST_MEMBERS is broadcast (its size is the member
    count, checked by the caller). Beyond that, the rows get a salt from a
    hash of `salt_on` and the key map is copied once per salt value, so the
    rows of one business key holding a third of all rows are split over
    SALT_BUCKETS tasks instead of landing in one.
    """
    m = key_map.select(F.col("business_key").alias(bk), F.col("surrogate_key").alias(sk))
    if members <= BROADCAST_MEMBERS:
        return rows.join(F.broadcast(m), bk, "left")
    salted_rows = rows.withColumn("_salt", F.pmod(F.xxhash64(salt_on), F.lit(SALT_BUCKETS)))
    salted_map = m.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(SALT_BUCKETS - 1))))
    return salted_rows.join(salted_map, [bk, "_salt"], "left").drop("_salt")


def attach_keys(prep: DataFrame, dims: dict[str, DataFrame], members: dict[str, int] | None = None) -> DataFrame:
    """Surrogate key of each dimension member, looked up by business key.

    Left joins, so a missing member leaves a NULL key (reported by
    check_foreign_keys). `members` gives each dimension's member count, which
    decides between a broadcast and a salted shuffle join (see lookup_keys).
    """
    out = prep
    for dim, sk in DIM_FACT_KEY.items():
        n = members[dim] if members and dim in members else dims[dim].count()
        out = lookup_keys(out, key_map(dims[dim]), DIM_BK[dim], sk, n)
    return out


def number_facts(prep: DataFrame, start: int, given: DataFrame | None = None) -> DataFrame:
    """Snapshots with a fact_id that increases with (batch_id, listing_id) from start+1 on.

    Rows of a batch that is loaded again keep the fact_id that `given` (batch_id, link, fact_id)
    has for them.
    """
    known = None
    if given is not None:
        matched = prep.join(given, ["batch_id", "link"], "left")
        known, prep = matched.filter("fact_id is not null"), matched.filter("fact_id is null").drop("fact_id")
    fresh = assign_dense_ids(
        prep,
        order_cols=["batch_id", "listing_id"],
        range_cols=[F.col("batch_id"), F.floor(F.col("listing_id") / ID_RANGE)],
        id_col="fact_id",
        start=start,
    )
    return (fresh if known is None else known.unionByName(fresh)).withColumn("series", F.lit(0))


def number_stretches(prep: DataFrame, batches: DataFrame, start: int) -> tuple[DataFrame, DataFrame]:
    """As number_facts, for rows that hold until next_batch: (rows, batches with ids_before).

    A row's fact_id in a batch is its fact_id here plus ids_before of the batch, at the place that
    `series` names. The first is the place of its listing among all, so ids have no gaps if
    listings appear in the order of their ids.
    """
    listings = prep.groupBy("listing_id").agg(F.min("batch_id").alias("_first"))
    places = assign_dense_ids(listings, ["listing_id"], [F.floor(F.col("listing_id") / ID_RANGE)], "fact_id")
    begun = places.groupBy(F.col("_first").alias("batch_id")).agg(F.max("fact_id").alias("_n")).join(batches.withColumn("_given", F.lit(True)), "batch_id", "full_outer")
    # One row per batch from here on.
    so_far, earlier = Window.orderBy("batch_id"), Window.orderBy("batch_id").rowsBetween(Window.unboundedPreceding, -1)
    sizes = begun.withColumn("_n", F.coalesce(F.max("_n").over(so_far), F.lit(0))).filter("_given")
    numbers = sizes.select("batch_id", F.array(F.coalesce(F.sum("_n").over(earlier), F.lit(0)) + start).alias("ids_before"))
    return prep.join(places.drop("_first"), "listing_id").withColumn("series", F.lit(0)), numbers


def number_again(prep: DataFrame, given: DataFrame, series: int) -> DataFrame:
    """As number_stretches, for batches that are loaded again: a link keeps its fact_id where it has one.

    `given` has the stretches of the fact as it is. Rows are cut where these begin and end. Links
    that are new in a batch are numbered in `series`, for which offsets_again gives ids_before.
    """
    by_batch = Window.partitionBy("link").orderBy("batch_id")
    spans = given.select("link", "batch_id", "next_batch", "fact_id", "series",
                         F.coalesce(F.lag("next_batch").over(by_batch), F.lit(-1)).alias("_until"), F.lead("batch_id").over(by_batch).alias("_later"))
    span = lambda first, end, *key: F.struct(first.cast("long").alias("_first"), end.cast("long").alias("_end"), key[0].cast("long").alias("fact_id"), key[1].cast("int").alias("series"))
    none = F.lit(None)
    # A link's spans and the gaps between them cover all batches.
    covered = F.array(span(F.col("batch_id"), F.col("next_batch"), F.col("fact_id"), F.col("series")),
                      F.when(F.col("_until") < F.col("batch_id"), span(F.col("_until"), F.col("batch_id"), none, none)),
                      F.when(F.col("_later").isNull() & F.col("next_batch").isNotNull(), span(F.col("next_batch"), none, none, none)))
    known = spans.select(F.col("link").alias("_link"), F.inline(F.filter(covered, lambda s: s.isNotNull())))
    meets = (F.col("link") == F.col("_link")) & (F.col("_end").isNull() | (F.col("batch_id") < F.col("_end"))) & (
        F.col("next_batch").isNull() | (F.col("next_batch") > F.col("_first")))
    cut = prep.join(known, meets, "left").withColumns({"batch_id": F.greatest("batch_id", "_first"), "next_batch": F.least("next_batch", "_end")})
    listings = cut.filter("fact_id is null").select("listing_id").distinct()
    places = assign_dense_ids(listings, ["listing_id"], [F.floor(F.col("listing_id") / ID_RANGE)], "_place")
    return cut.join(places, "listing_id", "left").withColumns({
        "fact_id": F.coalesce("fact_id", "_place"), "series": F.coalesce("series", F.lit(series))}).drop("_link", "_first", "_end", "_place")


def offsets_again(fact: DataFrame, batches: list[int], had: dict[int, list[int]], series: int, start: int) -> list[tuple[int, list[int]]]:
    """batch_id and ids_before of batches numbered by number_again; those that batches `had` stay."""
    widths = {r["series"]: r["n"] for r in fact.groupBy("series").agg(F.max("fact_id").alias("n")).collect()}
    out = []
    for b in batches:
        before = list(had.get(b, []))
        while len(before) <= series:
            before.append(start)
            start += widths.get(len(before) - 1, 0)
        out.append((b, before))
    return out


def fact_rows(numbered: DataFrame, dims: dict[str, DataFrame], load_ts) -> DataFrame:
    """Fact rows of numbered snapshots, with the surrogate key of each member."""
    return attach_keys(numbered, dims).withColumn("loaded_at", load_ts(F.col("batch_id"))).select(*FACT_COLUMNS, "next_batch", "series")


def check_foreign_keys(fact: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Fact keys pointing to no member: link, key_column, missing_key. NULL keys are skipped."""
    parts = []
    for dim, sk in DIM_FACT_KEY.items():
        missing = fact.filter(F.col(sk).isNotNull()).join(
            dims[dim].select(F.col("surrogate_key").alias(sk)), sk, "left_anti"
        )
        parts.append(missing.select("link", F.lit(sk).alias("key_column"), F.col(sk).cast("long").alias("missing_key")))
    return reduce(DataFrame.unionByName, parts)


def join_star(fact: DataFrame, dim_model: DataFrame, dim_location: DataFrame) -> DataFrame:
    """Facts with model, year and location attached; facts without a member keep NULLs."""
    m = dim_model.select(F.col("surrogate_key").alias("model_sk"), "model", "year")
    loc = dim_location.select(F.col("surrogate_key").alias("location_sk"), "location")
    return fact.join(m, "model_sk", "left").join(loc, "location_sk", "left")
