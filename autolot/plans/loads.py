"""Staging loads, warehouse loads, mart refreshes and multi-batch replays.

A replay of many crawl days is one set-based plan, not a loop over days:

1. every raw batch is conformed and its rejects set aside;
2. the last good row per (batch, link) is found with a partial aggregation;
3. each link's rows become stretches of batches in which they hold. Together they are the
   staging version after each batch, which is also that batch's fact snapshot, and they are
   stored as such (see autolot.plans.store);
4. dimensions are derived from all stretches at once (new and changed members
   per batch), surrogate and fact ids are assigned by range-partitioned dense
   numbering, and every table is written partitioned by batch.

A batch is complete only after its row lands in the batch log, so a stopped
replay resumes from the last complete batch and recomputes the rest.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from autolot.operators import marts as M
from autolot.operators import warehouse as W
from autolot.operators.history import compact_snapshots
from autolot.operators.raw import conform_raw, drop_copies, winning_rows, with_reject_reason
from autolot.operators.staging import (
    load_time_fn,
    max_listing_id,
    new_link_ids,
    staging_values,
    upsert,
)
from autolot.plans import store
from autolot.schemas import DIMENSIONS, MART_NAMES, STAGING_COLUMNS


class LoadError(RuntimeError):
    """A load that must not publish (bad keys, missing input)."""


def in_parallel(tasks: list, workers: int = 6) -> list:
    """Run independent Spark actions from driver threads so their jobs share the cluster.

    Results come back in task order; the first failure is raised after all finish.
    """
    from concurrent.futures import ThreadPoolExecutor

    with ThreadPoolExecutor(max_workers=min(workers, len(tasks)) or 1) as pool:
        futures = [pool.submit(t) for t in tasks]
        return [f.result() for f in futures]


# ---------------------------------------------------------------- staging


def tag_raw(raw: DataFrame) -> DataFrame:
    """Distinct raw positions, conformed, with a reject reason (NULL when loadable)."""
    return with_reject_reason(conform_raw(drop_copies(raw)))


def rejects_of(tagged: DataFrame) -> DataFrame:
    origin = [c for c in ("file_id", "line") if c in tagged.columns]
    return tagged.filter(F.col("reason").isNotNull()).select("batch_id", "source_seq", *origin, "link", "reason")


def good_of(tagged: DataFrame) -> DataFrame:
    """Loadable rows, keeping the parsed price, posted_date, views and km."""
    return tagged.filter(F.col("reason").isNull()).drop("reason")


def apply_raw(staging: DataFrame, raw: DataFrame, load_ts=None) -> DataFrame:
    """Staging after applying every batch of `raw` in (batch_id, source_seq) order."""
    return upsert(staging, winning_rows(good_of(tag_raw(raw))), load_ts)


def apply_raw_once(staging: DataFrame, raw: DataFrame, folder: str, load_ts=None) -> DataFrame:
    """As apply_raw, for results that are read several times: raw rows are parsed once and the result is stored in `folder`."""
    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(store.path(folder, name))
        return df.sparkSession.read.schema(df.schema).parquet(store.path(folder, name))

    winners = stored(winning_rows(good_of(stored(tag_raw(raw), "parsed_raw"))), "winning_rows")
    return stored(upsert(staging, winners, load_ts), "staging")


def load_staging(spark: SparkSession, raw: DataFrame, staging: DataFrame, root: str, load_ts=None) -> DataFrame:
    """Apply all raw batches onto staging and store the result.

    Writes rejects and per-batch counts (rows read, rejected, loaded), then a
    new staging version tagged with the last batch applied; the input staging
    is not touched. Returns the new staging version as read back.
    """
    ids = sorted(int(r["batch_id"]) for r in raw.select("batch_id").distinct().collect())
    n_raw = raw.count()
    nb = max(1, len(ids))
    spread = store.spread_for(n_raw / nb)
    # Parse and tag raw rows once; rejects, counts and the upsert read the stored result.
    attempt = store.new_attempt()
    tagged = store.write_batches(raw, root, "parsed_raw", attempt, spread, "source_seq", nb, then=tag_raw)
    store.write_batches(rejects_of(tagged), root, "rejects", attempt, spread, "source_seq", nb)
    counts = tagged.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("rows_read"),
        F.count("reason").alias("rows_rejected"),
    ).withColumn("rows_loaded", F.col("rows_read") - F.col("rows_rejected"))
    store.write_batches(counts, root, "batch_counts", attempt, batches=nb)
    last = ids[-1] if ids else None
    new = upsert(staging, winning_rows(good_of(tagged)), load_ts)
    version = last if last is not None else 0
    spread = store.spread_for(staging.count() + n_raw)
    new = new.withColumns({"batch_id": F.lit(version).cast("long"), "next_batch": F.lit(version + 1).cast("long")})
    written = store.write_batches(new, root, "staging", attempt, spread, "link")
    store.commit(spark, root, attempt, dict.fromkeys([*ids, version]))
    return written.select(*STAGING_COLUMNS)


# -------------------------------------------------------------- snapshots


def batch_index(batch_ids: DataFrame) -> DataFrame:
    """Distinct batch ids numbered 0, 1, ... in ascending order.

    One row per crawl day, so the single ordered window here is over a small
    table whose size grows with days, not with listings.
    """
    b = batch_ids.select("batch_id").distinct()
    return b.withColumn("idx", (F.row_number().over(Window.orderBy("batch_id")) - 1).cast("int"))


def staging_snapshots(state: DataFrame, tagged: DataFrame, load_ts, extra_batches: list[int] = (),
                      ids: DataFrame | None = None, greatest_id: int = 0) -> tuple[DataFrame, DataFrame]:
    """Staging after each batch, for all batches at once: (stretches, batch index).

    `state` is staging before the first batch. Rows of the result are the
    staging columns plus batch_id and next_batch: a link has its row from batch_id until
    next_batch, or to the end if that is NULL.
    If `tagged` has a column seen_from, a row counts from that batch on, which may be later
    than its own. `ids` (link, listing_id) are those that links have already, by default the
    ones in `state`; new links get ids above these and greatest_id.
    """
    spark = tagged.sparkSession
    lt = load_time_fn(load_ts)
    good = good_of(tagged)
    clock = "seen_from" if "seen_from" in good.columns else "batch_id"
    wins = winning_rows(good, per=clock)
    if clock != "batch_id":
        # A row that is seen late loses to a newer one that was seen before it.
        before = Window.partitionBy("link").orderBy(clock).rowsBetween(Window.unboundedPreceding, -1)
        position = F.struct("batch_id", "source_seq")
        wins = wins.withColumn("_best", F.max(position).over(before)).filter(F.col("_best").isNull() | (position > F.col("_best"))).drop("_best")
    seen = tagged.select(F.col(clock).alias("batch_id"))
    if extra_batches:
        seen = seen.unionByName(spark.createDataFrame([(int(b),) for b in extra_batches], "batch_id long"))
    bidx = batch_index(seen)

    known = state.select("link", "listing_id") if ids is None else ids
    firsts = wins.groupBy("link").agg(F.min(F.struct("first_batch", "first_seq")).alias("f")).select("link", "f.first_batch", "f.first_seq")
    fresh = new_link_ids(firsts.join(known, "link", "left_anti"), max(greatest_id, max_listing_id(known))).select("link", "listing_id")
    idmap = known.unionByName(fresh)

    vals = staging_values(wins, lt).drop("first_batch", "first_seq").join(idmap, "link")
    if clock != "batch_id":
        vals = vals.drop("batch_id").withColumnRenamed(clock, "batch_id")
    first_batch = bidx.agg(F.min("batch_id")).first()[0]
    cols = ["batch_id", *STAGING_COLUMNS, "_new"]
    base = state.select(F.lit(first_batch).cast("long").alias("batch_id"), *STAGING_COLUMNS, F.lit(False).alias("_new"))
    following = F.lead("batch_id").over(Window.partitionBy("link").orderBy("batch_id", "_new"))
    rows = base.unionByName(vals.withColumn("_new", F.lit(True)).select(*cols)).withColumn("next_batch", following)
    stretches = rows.filter(F.col("next_batch").isNull() | (F.col("next_batch") > F.col("batch_id"))).drop("_new")
    # Most stretches begin in the first batch, which has all of the state.
    stretches.rows_per_batch_bound = state.count()
    return stretches, bidx


# -------------------------------------------------------------- warehouse


def given_keys(spark: SparkSession, root: str, dim: str) -> DataFrame | None:
    """business_key and surrogate_key of every member that a dimension ever had."""
    keys = store.read_logged(spark, root, f"dim_keys/{dim}")
    return None if keys is None else keys.groupBy("business_key").agg(F.min("surrogate_key").alias("surrogate_key"))


def dims_as_of(spark: SparkSession, root: str, after: int | None) -> dict[str, DataFrame]:
    """Each dimension as it stood after batch `after` (empty before any batch).

    Reads the stored state written by the run that ended with `after`; when
    no run ended there (a retry of a middle batch), rebuilds it from the
    member versions of completed batches up to `after`.
    """
    out = {}
    attempt = store.completed(spark, root, "dim_versions").get(after)
    for dim, (_, attrs) in DIMENSIONS.items():
        if after is None:
            out[dim] = W.empty_dimension(spark, dim)
            continue
        state_path = store.path(root, "dim_state", dim, f"attempt={attempt}", f"batch_id={after}")
        if store.exists(spark, state_path):
            out[dim] = spark.read.parquet(state_path)
            continue
        v = store.read_batches(spark, root, f"dim_versions/{dim}", upto=after)
        keys = given_keys(spark, root, dim)
        if v is None or keys is None:
            out[dim] = W.empty_dimension(spark, dim)
            continue
        last = v.groupBy("business_key").agg(
            F.max_by(F.struct(*attrs, "updated_at"), F.col("batch_id")).alias("v"))
        out[dim] = last.join(keys, "business_key").select(
            "surrogate_key", "business_key", *[F.col("v")[a].alias(a) for a in attrs],
            F.col("v")["updated_at"].alias("updated_at"))
    return out


def current_dims(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return dims_as_of(spark, root, store.last_completed(spark, root))


def load_snapshots(spark: SparkSession, snaps: DataFrame, root: str, attempt: str, after: int | None, load_ts,
                   batch_ids: list[int], withdrawn: list[int] = (), without_fact: list[int] = ()) -> dict:
    """Load staging snapshots (one or many batches) into dimensions and fact.

    `snaps` has a row per batch and link, or stretches (see staging_snapshots) if it has all later batches too.

    Writes, per batch: the staging version, member versions, new member keys
    and the fact partition, plus each dimension's state after the last
    batch; checks foreign keys. Batches after `after` that are loaded already and not given
    again (or withdrawn) keep their fact, and their member versions are worked out anew.
    Links, members and fact rows that had a key keep it. Batches in `without_fact` get no fact
    rows. Nothing counts until the caller
    commits: the result holds the written fact and dimensions, each batch's "sizes", and under
    "live" and "marks" what to pass to `store.commit`.
    """
    lt = load_time_fn(load_ts)
    bound = getattr(snaps, "rows_per_batch_bound", None)
    spread = store.spread_for(bound if bound is not None else snaps.count())
    ids = sorted(batch_ids)
    nb = max(1, len(ids))
    stretched = "next_batch" in snaps.columns
    if not stretched:
        snaps = snaps.withColumn("next_batch", F.col("batch_id") + 1)
    snaps = store.write_batches(snaps.select("batch_id", "next_batch", *STAGING_COLUMNS), root, "staging", attempt, spread, "link", nb)
    loaded = store.completed(spark, root)
    marks = store.greatest_keys(spark, root)
    later = [b for b in loaded if (after is None or b > after) and b not in ids and b not in withdrawn]
    last = max([*ids, *later])
    prep = W.prepare(snaps)
    seen = prep if stretched else prep.drop("next_batch")
    if later:
        seen = seen.unionByName(W.prepare(store.read_batches(spark, root, "staging", only=later).select("batch_id", *STAGING_COLUMNS)))
    prior = dims_as_of(spark, root, after)

    def load_dimension(dim: str) -> tuple[DataFrame, int]:
        written = store.write_batches(W.dimension_versions(seen, dim, prior[dim], lt), root, f"dim_versions/{dim}", attempt,
                                      spread, "business_key", nb)
        keys = W.member_keys(written, given_keys(spark, root, dim), marks.get(dim, 0))
        keys = store.write_batches(keys, root, f"dim_keys/{dim}", attempt, spread, "business_key", nb)
        state = W.apply_versions(prior[dim], written, keys.select("business_key", "surrogate_key"), dim)
        state_path = store.path(root, "dim_state", dim, f"attempt={attempt}", f"batch_id={last}")
        state.write.parquet(state_path)
        return spark.read.parquet(state_path), W.max_key(keys, "surrogate_key")

    loaded_dims = dict(zip(DIMENSIONS, in_parallel([lambda d=d: load_dimension(d) for d in DIMENSIONS])))
    dims = {dim: state for dim, (state, _) in loaded_dims.items()}
    again = [b for b in ids if b in loaded]
    batches = spark.createDataFrame([(b,) for b in ids], "batch_id long")
    greatest, series, had = marks.get("fact_id", 0), 0, {}
    if stretched and again:
        had = {r["batch_id"]: r["ids_before"] for r in store.read_stored(spark, root, "fact")[1].collect()}
        series = max(map(len, had.values()), default=0)
        numbered = W.number_again(prep, store.read_stretches(spark, root, "fact"), series)
    elif stretched:
        numbered, numbers = W.number_stretches(prep, batches.filter(~F.col("batch_id").isin(*without_fact)), greatest)
    else:
        given = store.read_batches(spark, root, "fact", only=again).select("batch_id", "link", "fact_id") if again else None
        numbered, numbers = W.number_facts(prep, greatest, given), batches.withColumn("ids_before", F.array(F.lit(0).cast("long")))
    fact = store.write_batches(W.fact_rows(numbered, dims, lt), root, "fact", attempt, spread, "link", nb)
    if stretched and again:
        numbers = spark.createDataFrame(W.offsets_again(fact, ids, had, series, greatest), "batch_id long, ids_before array<bigint>")
    numbers = store.write_batches(numbers.withColumn("loaded_at", lt(F.col("batch_id"))).coalesce(1), root, "fact_batches", attempt, batches=1)
    bad = W.check_foreign_keys(fact, dims).limit(1).count()
    if bad:
        raise LoadError("fact rows point to missing dimension members")
    sizes = batch_sizes(fact, numbers, snaps, batches)
    marks = {dim: key for dim, (_, key) in loaded_dims.items()}
    marks |= {"fact_id": W.max_key(sizes, "fact_id"), "listing_id": W.max_key(snaps, "listing_id")}
    return {"fact": store.each_batch(fact, numbers).select(*W.FACT_COLUMNS), "sizes": sizes, **dims, "marks": marks,
            "live": dict.fromkeys(ids) | dict.fromkeys(later, ["dim_versions"])}


def batch_sizes(fact: DataFrame, numbers: DataFrame, snaps: DataFrame, batches: DataFrame) -> DataFrame:
    """staging_rows, fact_rows, priced_rows and the greatest fact_id of each batch, from staging and fact as stored.

    Rows are counted before they are given to each batch in which they hold.
    """
    facts = fact.groupBy("batch_id", "next_batch", "series").agg(F.count(F.lit(1)).alias("fact_rows"), F.count("price").alias("priced_rows"), F.max("fact_id").alias("fact_id"))
    facts = store.each_batch(facts, numbers).groupBy("batch_id").agg(F.sum("fact_rows").alias("fact_rows"), F.sum("priced_rows").alias("priced_rows"), F.max("fact_id").alias("fact_id"))
    staged = snaps.groupBy("batch_id", "next_batch").agg(F.count(F.lit(1)).alias("staging_rows"))
    return store.each_batch(staged, batches).groupBy("batch_id").agg(F.sum("staging_rows").alias("staging_rows")).join(facts, "batch_id", "left")


def load_warehouse(spark: SparkSession, staging: DataFrame, root: str, batch_id: int = 1, load_ts=None) -> DataFrame:
    """Load a staging table as one batch; returns the fact rows with business keys.

    A batch that is loaded again is replaced; later ones stay, and dimension members show
    their latest batch as before.
    """
    after = store.last_completed(spark, root, before=batch_id)
    attempt = store.new_attempt()
    snaps = staging.withColumn("batch_id", F.lit(batch_id).cast("long"))
    out = load_snapshots(spark, snaps, root, attempt, after, load_ts, [batch_id])
    store.commit(spark, root, attempt, out["live"], marks=out["marks"])
    return fact_with_business_keys(out["fact"], out)


def fact_with_business_keys(fact: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    out = fact
    from autolot.schemas import DIM_BK, DIM_FACT_KEY
    for dim, sk in DIM_FACT_KEY.items():
        m = dims[dim].select(F.col("surrogate_key").alias(sk), F.col("business_key").alias(DIM_BK[dim]))
        out = out.join(m, sk, "left")
    return out


def compact_history(spark: SparkSession, root: str) -> DataFrame:
    """Write the fact of all batches as stretches (see autolot.operators.history) to a new table and return it."""
    fact = store.read_stretches(spark, root, "fact")
    batches = batch_index(store.read_stored(spark, root, "fact")[1])
    out = store.path(root, "fact_history", store.new_attempt())
    compact_snapshots(fact_with_business_keys(fact, current_dims(spark, root)), batches).write.parquet(out)
    return spark.read.parquet(out)


# ------------------------------------------------------------------ marts


def compute_marts(parts: DataFrame, top: DataFrame, dims: dict[str, DataFrame], top_n: int = 100) -> dict[str, DataFrame]:
    of = lambda mart: parts.filter(F.col("mart") == mart)
    return {
        "price_by_model": M.price_by_model(of("price_by_model"), dims["dim_model"]),
        "listings_by_location": M.listings_by_location(of("listings_by_location"), dims["dim_location"]),
        "views_by_day": M.views_by_day(of("views_by_day")),
        "price_buckets": M.price_buckets(of("price_buckets")),
        "top_listings": M.top_listings(top, dims["dim_model"], dims["dim_location"], top_n),
    }


def update_mart_parts(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """The mart parts and top rows of all batches; reads the fact only of batches that are new or were replaced."""
    facts, parts = store.completed(spark, root, "fact"), store.completed(spark, root, "mart_parts")
    new = [b for b, attempt in facts.items() if parts[b] <= attempt]
    if new:
        stored = store.read_stored(spark, root, "fact", only=new)
        if stored is None:
            raise LoadError("no fact table to build marts from")
        attempt = store.new_attempt()
        in_parallel([lambda: store.write_batches(M.mart_parts(*stored), root, "mart_parts", attempt, batches=len(new)),
                     lambda: store.write_batches(M.top_parts(*stored), root, "mart_parts_top", attempt, batches=len(new))])
        store.commit(spark, root, attempt, dict.fromkeys(new, ["mart_parts", "mart_parts_top"]))
    return store.read_batches(spark, root, "mart_parts"), store.read_batches(spark, root, "mart_parts_top")


def refresh_marts(spark: SparkSession, root: str, refreshed_at=None, version: str | None = None) -> dict[str, DataFrame]:
    """Bring all five marts up to date with the whole fact and publish them together.

    Each mart is written whole, with a refresh time, into a new version
    folder; only after all five are written is the version published, so a
    failure leaves the previous marts live. Returns the published marts.
    """
    refreshed_at = refreshed_at or _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
    if not store.completed(spark, root):
        raise LoadError("no fact table to build marts from")
    parts, top = update_mart_parts(spark, root)
    marts = compute_marts(parts, top, current_dims(spark, root))
    version = version or _dt.datetime.now().strftime("v%Y%m%d%H%M%S%f")

    def write(name: str) -> None:
        marts[name].withColumn("refreshed_at", F.lit(refreshed_at).cast("timestamp_ntz")).write.mode(
            "overwrite").parquet(store.path(root, "marts", version, name))

    in_parallel([lambda n=n: write(n) for n in marts])
    spark.createDataFrame([(version,)], "version string").write.mode("append").parquet(
        store.path(root, "marts_published"))
    return published_marts(spark, root)


def published_marts(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    versions = spark.read.parquet(store.path(root, "marts_published")).agg(F.max("version").alias("v")).first()
    v = versions["v"]
    return {name: spark.read.parquet(store.path(root, "marts", v, name)) for name in MART_NAMES}


# ----------------------------------------------------------------- replay


def replay_batches(spark: SparkSession, raw: DataFrame, staging: DataFrame, root: str, load_ts=None,
                   initial_load_ts=None, after="auto", first_day: int | None = None, last_day: int | None = None,
                   as_landed: bool = False, initial_fact: bool = True) -> DataFrame:
    """Apply raw batches in batch order through staging and the warehouse.

    Starts after the last complete batch in `root` (or from `staging` as
    batch 0 in an empty warehouse, with fact rows if initial_fact), appends one fact snapshot per batch and
    returns the per-batch report (see batch_report). With nothing left to
    apply, the stored report is returned and no table changes.

    With `after` given, batches beyond it that are loaded already are loaded again, and all
    later ones are corrected (see autolot.plans.revise). `as_landed` lets rows that landed
    late count only from the first batch that could know them.
    """
    raw = in_days(raw, first_day, last_day)
    if after != "auto" and after is not None and store.last_completed(spark, root) > after:
        from autolot.plans.revise import revise_batches
        return revise_batches(spark, root, raw.filter(F.col("batch_id") > after), load_ts=load_ts)
    staged = stage_batches(spark, raw, staging, root, load_ts, initial_load_ts, as_landed=as_landed, initial_fact=initial_fact)
    return load_staged(spark, root, staged) if staged else batch_report(spark, root)


def stage_batches(spark: SparkSession, raw: DataFrame, staging: DataFrame, root: str, load_ts=None, initial_load_ts=None,
                  days: list[int] = (), as_landed: bool = False, initial_fact: bool = True) -> dict | None:
    """Parse raw rows of batches after the last complete one and work out staging after each; None if there are none.

    An empty warehouse starts from `staging` as batch 0, which gets fact rows of its own only
    with initial_fact. `days` names batches to load even if no raw row has them. Pass the
    result to load_staged; nothing counts before that.
    """
    lt = load_time_fn(load_ts)
    after = store.last_completed(spark, root)
    extra = [d for d in days if after is None or d > after]
    if after is None:
        state = staging.select(*STAGING_COLUMNS)
        extra.append(0)
        if initial_load_ts is None:
            initial_load_ts = staging.agg(F.max("updated_at").alias("m")).first()["m"]
        lt = _with_initial(lt, initial_load_ts)
    else:
        raw = raw.filter(F.col("batch_id") > after)
        state = store.read_batches(spark, root, "staging", only=[after]).select(*STAGING_COLUMNS)
    # Parse and tag raw rows once; everything after reads the stored result.
    raw_ids = sorted(int(r["batch_id"]) for r in raw.select("batch_id").distinct().collect())
    ids = sorted({*raw_ids, *extra})
    if not ids:
        return None
    nb = max(1, len(raw_ids))
    spread = store.spread_for(raw.count() / nb)
    attempt = store.new_attempt()
    if as_landed:
        rows = tag_raw(raw).join(seen_from(raw, raw_ids), ["batch_id", "source_seq"])
        tagged = store.write_batches(rows, root, "parsed_raw", attempt, spread, "source_seq", nb)
    else:
        tagged = store.write_batches(raw, root, "parsed_raw", attempt, spread, "source_seq", nb, then=tag_raw)
    store.write_batches(rejects_of(tagged), root, "rejects", attempt, spread, "source_seq", nb)
    counted = tagged.filter("seen_from is not null") if as_landed else tagged
    greatest = store.greatest_keys(spark, root).get("listing_id", 0)
    snaps, bidx = staging_snapshots(state, counted, lt, ids, greatest_id=greatest)
    return {"tagged": tagged, "snaps": snaps, "bidx": bidx, "state": state, "attempt": attempt, "after": after, "ids": ids,
            "load_ts": lt, "without_fact": [] if initial_fact else [0]}


def load_staged(spark: SparkSession, root: str, staged: dict) -> DataFrame:
    """Load staged batches into the warehouse and make them live; returns the report of all batches."""
    attempt, ids = staged["attempt"], staged["ids"]
    out = load_snapshots(spark, staged["snaps"], root, attempt, staged["after"], staged["load_ts"], ids, without_fact=staged["without_fact"])
    counts = batch_counts(staged["tagged"], out["sizes"], staged["bidx"], staged["state"])
    store.write_batches(counts, root, "batch_counts", attempt, batches=len(ids))
    store.commit(spark, root, attempt, out["live"], marks=out["marks"])
    return batch_report(spark, root)


def in_days(raw: DataFrame, first_day: int | None, last_day: int | None) -> DataFrame:
    if first_day is not None:
        raw = raw.filter(F.col("batch_id") >= first_day)
    return raw if last_day is None else raw.filter(F.col("batch_id") <= last_day)


def seen_from(raw: DataFrame, batches: list[int]) -> DataFrame:
    """For each position, the first of the batches (days as yyyymmdd, sorted) that ended after the row landed."""
    day = F.greatest("batch_id", F.date_format("landed_at", "yyyyMMdd").cast("long"))
    later = F.filter(F.array(*(F.lit(b).cast("long") for b in batches)), lambda b: b >= F.col("_day"))
    found = drop_copies(raw).select("batch_id", "source_seq", day.alias("_day"))
    return found.select("batch_id", "source_seq", F.get(later, F.lit(0)).alias("seen_from"))


def _with_initial(lt, init_ts):
    return lambda b: F.when(b == 0, F.lit(init_ts).cast("timestamp_ntz")).otherwise(lt(b))


def batch_counts(tagged: DataFrame, sizes: DataFrame, bidx: DataFrame, state: DataFrame) -> DataFrame:
    """Per-batch counts, from the raw rows of these batches and batch_sizes; `state` is staging before them."""
    read = tagged.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("rows_read"), F.count("reason").alias("rows_rejected"))
    n0 = state.count()
    w = Window.orderBy("batch_id")
    out = (bidx.join(read, "batch_id", "left").join(sizes, "batch_id", "left")
           .na.fill(0, ["rows_read", "rows_rejected", "staging_rows", "fact_rows", "priced_rows"]))
    out = out.withColumn(
        "new_links", F.col("staging_rows") - F.coalesce(F.lag("staging_rows").over(w), F.lit(n0)))
    return out.select("batch_id", *[F.col(c).cast("long") for c in
                                    ["rows_read", "rows_rejected", "new_links", "staging_rows", "fact_rows", "priced_rows"]])


def batch_report(spark: SparkSession, root: str, include_initial: bool = False) -> DataFrame:
    """rows_read, rows_rejected, new_links, staging_rows, fact_rows, priced_rows per completed batch."""
    rep = store.read_batches(spark, root, "batch_counts")
    if not include_initial:
        rep = rep.filter(F.col("batch_id") != 0)
    return rep.select("batch_id", "rows_read", "rows_rejected", "new_links", "staging_rows", "fact_rows", "priced_rows")
