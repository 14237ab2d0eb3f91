"""Named jobs over a folder of input tables: each takes (spark, root) and returns a DataFrame.

`root` holds the Parquet inputs (raw_listings, staging_listings, list_pages,
detail_pages, raw_csv_files, run_events). Jobs that store tables write them
into a fresh folder beside the session's checkpoint folder.
"""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from autolot.functions.parse import (
    parse_digits as parse_digits_fn,
    parse_post_date as parse_post_date_fn,
    parse_price as parse_price_fn,
    price_band as price_band_fn,
)
from autolot.operators import extract as X
from autolot.operators import raw as R
from autolot.operators import reports as RP
from autolot.operators import runlog as RL
from autolot.operators import warehouse as W
from autolot.plans import loads as L
from autolot.plans import store
from autolot.schemas import DEFAULT_BASE_URL, DIM_BK, DIM_FACT_KEY, DIMENSIONS, MART_NAMES, RAW_COLUMNS, RAW_HEADERS
from autolot.session import new_work_dir
from autolot.sources.tables import read_table


# Load time used when staging_listings is loaded on its own as batch 1.
WAREHOUSE_LOAD_TS = _dt.datetime(2024, 7, 1)


def _raw(spark, root):
    return read_table(spark, root, "raw_listings")


def _staging(spark, root):
    return read_table(spark, root, "staging_listings")


def _conformed(spark, root, copies: bool = False) -> DataFrame:
    raw = _raw(spark, root)
    if not copies:
        raw = R.drop_copies(raw)
    return R.conform_raw(raw)


# ------------------------------------------------------------ raw rows


def conform_raw(spark: SparkSession, root: str) -> DataFrame:
    """Every raw row, copies included, with NULLs and missing-value tokens as ''."""
    return _conformed(spark, root, copies=True)


def parse_price(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct conformed price text with its price in whole dong."""
    t = _conformed(spark, root).select("price_raw").distinct()
    return t.select("price_raw", parse_price_fn("price_raw").alias("price"))


def parse_digits(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct conformed km or view-count text with the number its digits form."""
    c = _conformed(spark, root)
    t = c.select(F.col("km_raw").alias("text")).union(c.select(F.col("views_raw").alias("text"))).distinct()
    return t.select("text", parse_digits_fn("text").alias("value"))


def parse_post_date(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct conformed posting-date text with its date (NULL when not a real d/m/yyyy date)."""
    t = _conformed(spark, root).select("posted_raw").distinct()
    return t.select("posted_raw", parse_post_date_fn("posted_raw").alias("posted_date"))


def split_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Raw rows that cannot load, with their batch, position, link and first failing reason; stored as a table."""
    _, rejects = R.split_rejects(_conformed(spark, root))
    out = new_work_dir(spark, "rejects")
    rejects.write.parquet(out)
    return spark.read.parquet(out)


def latest_per_key(spark: SparkSession, root: str) -> DataFrame:
    """Per batch and link: the winning position, the first position and the number of sightings."""
    return R.latest_per_key(R.drop_copies(_raw(spark, root)).select("batch_id", "link", "source_seq"))


def reject_summary(spark: SparkSession, root: str) -> DataFrame:
    """Rejected raw rows and distinct links per batch and reason."""
    _, rejects = R.split_rejects(_conformed(spark, root))
    return rejects.groupBy("batch_id", "reason").agg(
        F.count(F.lit(1)).alias("rejected"), F.count_distinct("link").alias("links"))


# -------------------------------------------------------------- staging


def upsert_staging(spark: SparkSession, root: str, batch_id: int | None = None) -> DataFrame:
    """Staging after applying one raw batch (default: the earliest) onto staging_listings."""
    raw = _raw(spark, root)
    if batch_id is None:
        batch_id = raw.agg(F.min("batch_id").alias("m")).first()["m"]
    return L.apply_raw(_staging(spark, root), raw.filter(F.col("batch_id") == batch_id))


def assign_keys(spark: SparkSession, root: str) -> DataFrame:
    """Ids for links new to staging in the earliest raw batch, in first-appearance order."""
    from autolot.operators.staging import max_listing_id, new_link_ids
    raw = _raw(spark, root)
    b = raw.agg(F.min("batch_id").alias("m")).first()["m"]
    tagged = L.tag_raw(raw.filter(F.col("batch_id") == b))
    wins = R.winning_rows(L.good_of(tagged))
    staging = _staging(spark, root)
    new = wins.join(staging.select("link"), "link", "left_anti").select("link", "first_batch", "first_seq")
    return new_link_ids(new, max_listing_id(staging)).select("link", "listing_id", "first_seq")


def load_staging(spark: SparkSession, root: str) -> DataFrame:
    """Final staging after applying every raw batch in order; stores rejects, counts and the new version."""
    out = new_work_dir(spark, "load-staging")
    return L.load_staging(spark, _raw(spark, root), _staging(spark, root), out)


def final_staging(spark: SparkSession, root: str) -> DataFrame:
    """Staging after all raw batches, stored once for the reports and models that read it again and again."""
    return L.apply_raw_once(_staging(spark, root), _raw(spark, root), new_work_dir(spark, "final-staging"))


# ------------------------------------------------------------ warehouse


def clean_measures(spark: SparkSession, root: str) -> DataFrame:
    """Warehouse measures of each staging listing: zeros NULL, seats/doors digits, year as int."""
    c = W.clean_measures(_staging(spark, root))
    return c.select("listing_id", "price", "km", "views", "seats", "doors", "year")


def business_key(spark: SparkSession, root: str) -> DataFrame:
    """The six dimension business keys (hex MD5) of each staging listing."""
    k = W.with_business_keys(_staging(spark, root))
    return k.select("listing_id", *DIM_BK.values())


def price_band(spark: SparkSession, root: str) -> DataFrame:
    """Price band label and bounds of each staging listing's cleaned price."""
    c = W.clean_measures(_staging(spark, root))
    b = price_band_fn("price")
    return c.select("listing_id", b["bucket_label"].alias("bucket_label"),
                    b["bucket_min"].alias("bucket_min"), b["bucket_max"].alias("bucket_max"))


def _warehouse(spark: SparkSession, root: str) -> tuple[str, DataFrame, dict[str, DataFrame]]:
    """Load staging_listings as batch 1 into a fresh warehouse."""
    out = new_work_dir(spark, "warehouse")
    fact_bk = L.load_warehouse(spark, _staging(spark, root), out, batch_id=1, load_ts=WAREHOUSE_LOAD_TS)
    dims = L.current_dims(spark, out)
    return out, fact_bk, dims


def load_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """Fact rows of staging_listings loaded as batch 1, with each member's business key."""
    _, fact_bk, _ = _warehouse(spark, root)
    return fact_bk.select("link", *DIM_BK.values(), "price", "km", "posted_date", "views", "batch_id")


def _dim_job(dim: str):
    _, attrs = DIMENSIONS[dim]

    def job(spark: SparkSession, root: str) -> DataFrame:
        _, _, dims = _warehouse(spark, root)
        cols = ["surrogate_key", "business_key", *attrs]
        if dim == "dim_model":
            cols.append("updated_at")
        return dims[dim].select(*cols)

    job.__name__ = dim
    job.__doc__ = f"The {dim[4:].replace('_', ' ')} dimension built from staging_listings."
    return job


dim_model = _dim_job("dim_model")
dim_location = _dim_job("dim_location")
dim_seller = _dim_job("dim_seller")
dim_origin = _dim_job("dim_origin")
dim_condition = _dim_job("dim_condition")
dim_body_style = _dim_job("dim_body_style")


def build_fact(spark: SparkSession, root: str) -> DataFrame:
    """Fact rows of staging_listings (batch 1) with the six surrogate keys and cleaned measures."""
    out, _, _ = _warehouse(spark, root)
    fact = store.read_batches(spark, out, "fact")
    return fact.select("fact_id", "link", *DIM_FACT_KEY.values(), "price", "km", "views", "posted_date", "batch_id")


def join_star(spark: SparkSession, root: str) -> DataFrame:
    """Fact rows with model, year and location attached."""
    out, _, dims = _warehouse(spark, root)
    fact = store.read_batches(spark, out, "fact")
    star = W.join_star(fact, dims["dim_model"], dims["dim_location"])
    return star.select("link", "model", "year", "location", "price", "views", "posted_date", "batch_id")


def check_foreign_keys(spark: SparkSession, root: str) -> DataFrame:
    """Fact keys with no member after deleting some seller and origin members from a fresh load."""
    out, _, dims = _warehouse(spark, root)
    fact = store.read_batches(spark, out, "fact")
    damaged = dict(dims)
    damaged["dim_seller"] = dims["dim_seller"].filter(~F.coalesce(F.col("seller").contains("Hưng Thịnh"), F.lit(False)))
    damaged["dim_origin"] = dims["dim_origin"].filter(F.col("business_key") != F.md5(F.lit("")))
    return W.check_foreign_keys(fact, damaged)


def _marts(spark: SparkSession, root: str) -> tuple[str, dict[str, DataFrame]]:
    out, _, _ = _warehouse(spark, root)
    return out, L.refresh_marts(spark, out)


def _mart_job(name: str):
    def job(spark: SparkSession, root: str) -> DataFrame:
        _, marts = _marts(spark, root)
        return marts[name].drop("refreshed_at")

    job.__name__ = name
    job.__doc__ = f"The {name.replace('_', ' ')} mart over the warehouse loaded from staging_listings."
    return job


price_by_model = _mart_job("price_by_model")
listings_by_location = _mart_job("listings_by_location")
views_by_day = _mart_job("views_by_day")
price_buckets = _mart_job("price_buckets")
top_listings = _mart_job("top_listings")


def refresh_marts(spark: SparkSession, root: str) -> DataFrame:
    """Row and listing totals of each published mart."""
    _, marts = _marts(spark, root)
    parts = []
    for name in MART_NAMES:
        df = marts[name]
        if name == "top_listings":
            listings = F.count(F.lit(1))
        elif name == "views_by_day":
            listings = F.sum("total_listings")
        else:
            listings = F.sum("listings_count")
        parts.append(df.agg(F.lit(name).alias("mart"), F.count(F.lit(1)).alias("row_count"),
                            F.coalesce(listings, F.lit(0)).cast("long").alias("listings")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def load_counts(spark: SparkSession, root: str) -> DataFrame:
    """Row counts of the fact, the six dimensions and the five marts after a load and refresh."""
    out, marts = _marts(spark, root)
    tables = {"fact_listing": store.read_batches(spark, out, "fact")}
    tables.update(L.current_dims(spark, out))
    tables.update(marts)
    parts = [df.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).cast("long").alias("row_count"))
             for name, df in tables.items()]
    res = parts[0]
    for p in parts[1:]:
        res = res.unionByName(p)
    return res


def append_fact(spark: SparkSession, root: str) -> DataFrame:
    """Batches 1 and 2 appended from staging, then batch 2 rerun later: rows and load times per batch."""
    import datetime as dt
    out = new_work_dir(spark, "append-fact")
    staging = _staging(spark, root)
    L.load_warehouse(spark, staging, out, batch_id=1, load_ts=dt.datetime(2024, 7, 1))
    L.load_warehouse(spark, staging, out, batch_id=2, load_ts=dt.datetime(2024, 7, 2))
    L.load_warehouse(spark, staging, out, batch_id=2, load_ts=dt.datetime(2024, 7, 3))
    fact = store.read_batches(spark, out, "fact")
    return fact.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("loaded_at").alias("load_times"))


# ----------------------------------------------------------------- replay

# Load time of staging_listings when a replay loads it as batch 0.
INITIAL_LOAD_TS = _dt.datetime(2024, 1, 1)


def _replay(spark: SparkSession, root: str, **kw) -> tuple[str, DataFrame]:
    out = new_work_dir(spark, "replay")
    rep = L.replay_batches(spark, _raw(spark, root), _staging(spark, root), out,
                           initial_load_ts=INITIAL_LOAD_TS, **kw)
    return out, rep


def replay_all_batches(spark: SparkSession, root: str) -> DataFrame:
    """Every raw batch applied in order through staging and the warehouse: counts per batch."""
    _, rep = _replay(spark, root)
    return rep


def backfill_days(spark: SparkSession, root: str, first_day: int | None = None, last_day: int | None = None) -> DataFrame:
    """Past crawl days in a range applied in day order, each loaded at midnight after its day."""
    _, rep = _replay(spark, root, first_day=first_day, last_day=last_day)
    return rep


def withdraw_day(spark: SparkSession, root: str, batch_id: int | None = None) -> DataFrame:
    """All batches replayed, then one taken back as if it had never been loaded: counts per remaining batch.

    By default that is the first batch from April 2024 on, or the last of all.
    """
    from autolot.plans.revise import revise_batches
    if batch_id is None:
        row = _raw(spark, root).agg(F.min(F.when(F.col("batch_id") >= 20240401, F.col("batch_id"))), F.max("batch_id")).first()
        batch_id = row[0] or row[1]
    out, _ = _replay(spark, root)
    report = revise_batches(spark, out, withdraw=[batch_id])
    L.refresh_marts(spark, out)
    return report


def refresh_marts_daily(spark: SparkSession, root: str) -> DataFrame:
    """All rows of the five marts over every batch, made from the parts that each batch adds.

    After half of the batches the marts are published once; the second refresh reads only the
    fact rows of the other half.
    """
    raw, staging, out = _raw(spark, root), _staging(spark, root), new_work_dir(spark, "daily-marts")
    mid = raw.select("batch_id").distinct().agg(F.percentile_approx("batch_id", 0.5)).first()[0]
    for last_day in (mid, None):
        L.replay_batches(spark, raw, staging, out, initial_load_ts=INITIAL_LOAD_TS, last_day=last_day, initial_fact=False)
        marts = L.refresh_marts(spark, out)
    money, none = "decimal(18,2)", F.lit(None)
    shown = {
        "price_by_model": ("model", F.col("year"), "listings_count", "avg_price", F.col("min_price"), F.col("max_price")),
        "listings_by_location": ("location", none, "listings_count", "avg_price", none, none),
        "views_by_day": ("posted_date", none, "total_listings", "avg_views_per_listing", none, none),
        "price_buckets": ("bucket_label", none, "listings_count", "avg_price", none, none),
        "top_listings": ("link", none, F.lit(1), "views", none, none),
    }
    rows = [marts[name].select(F.lit(name).alias("mart"), "id", F.col(label).cast("string").alias("label"), year.cast("int").alias("year"),
                               (F.col(n) if isinstance(n, str) else n).cast("long").alias("listings"), F.col(average).cast(money).alias("average"),
                               low.cast(money).alias("lowest"), high.cast(money).alias("highest"))
            for name, (label, year, n, average, low, high) in shown.items()]
    return reduce(DataFrame.unionByName, rows)


def compact_fact_history(spark: SparkSession, root: str) -> DataFrame:
    """The fact snapshots of all batches as one row per link and unchanged stretch of batches."""
    out, _ = _replay(spark, root, initial_fact=False)
    return L.compact_history(spark, out)


def restate_late_days(spark: SparkSession, root: str) -> DataFrame:
    """Snapshots published with the rows landed by each day's end, restated with all late rows: changes per batch."""
    from autolot.plans.revise import restate_late_rows
    out, _ = _replay(spark, root, as_landed=True)
    return restate_late_rows(spark, out)


# ------------------------------------------------------------ pages



def _list_pages(spark, root):
    return read_table(spark, root, "list_pages")


def _detail_pages(spark, root):
    return read_table(spark, root, "detail_pages")


def extract_cards(spark: SparkSession, root: str) -> DataFrame:
    """Every readable listing card of the stored list pages with its text fields."""
    return X.extract_cards(_list_pages(spark, root))


def resolve_link(spark: SparkSession, root: str) -> DataFrame:
    """The absolute listing link of every card."""
    c = X.with_card_links(X.extract_cards(_list_pages(spark, root)), DEFAULT_BASE_URL)
    return c.select("page_id", "card_pos", "link")


def type_year_label(spark: SparkSession, root: str) -> DataFrame:
    """The 'type - year' label of every card."""
    c = X.with_card_links(X.extract_cards(_list_pages(spark, root)), DEFAULT_BASE_URL)
    return c.select("page_id", "card_pos", "type_year")


def extract_post_meta(spark: SparkSession, root: str) -> DataFrame:
    """Posting date text and view count text of every stored detail page."""
    d = _detail_pages(spark, root)
    meta = X.post_meta(X.detail_parts(d))
    return d.select("page_id", "url").join(meta, "page_id")


def extract_specs(spark: SparkSession, root: str) -> DataFrame:
    """Specification label/value pairs of every detail page, in page order."""
    d = _detail_pages(spark, root)
    return d.select("page_id", "url").join(X.spec_pairs(X.detail_parts(d)), "page_id")


def pivot_specs(spark: SparkSession, root: str) -> DataFrame:
    """The ten spec columns of every detail page having at least one known label."""
    d = _detail_pages(spark, root)
    return d.select("page_id", "url").join(X.pivot_specs(X.spec_pairs(X.detail_parts(d))), "page_id")


def enrich_listings(spark: SparkSession, root: str) -> DataFrame:
    """Linked cards with the fields of their listing's latest usable detail page."""
    cards = X.with_card_links(X.extract_cards(_list_pages(spark, root)), DEFAULT_BASE_URL)
    out = X.enrich_listings(cards, X.detail_fields(_detail_pages(spark, root)))
    return out.select("page_id", "card_pos", "link", "detail_page_id", "posted_raw", "views_raw",
                      "km_raw", "condition", "origin", "body_style", "engine", "exterior_color",
                      "interior_color", "seats_raw", "doors_raw", "year_raw")


def extract_listings_from_pages(spark: SparkSession, root: str) -> DataFrame:
    """Raw listing rows of every linked card, landed as one CSV folder per crawl day."""
    from autolot.sources.csv_files import write_raw_csv_days
    rows = X.listings_from_pages(_list_pages(spark, root), _detail_pages(spark, root))
    out = new_work_dir(spark, "extract")
    written = write_raw_csv_days(rows, out, day_col="crawl_day")
    return written.select("page_id", "card_pos", "crawl_day", *RAW_COLUMNS)


def detail_fetch_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per crawl day: linked cards, distinct links, and links with a usable, failed-only or no detail page."""
    lp = _list_pages(spark, root)
    cards = X.with_card_links(X.extract_cards(lp), DEFAULT_BASE_URL).filter(F.col("link") != "")
    cards = cards.join(lp.select("page_id", F.to_date("fetched_at").alias("crawl_day")), "page_id")
    d = _detail_pages(spark, root)
    status = d.groupBy(F.col("url").alias("link")).agg(
        F.max(((F.col("http_status") == 200) & (F.col("html") != "")).cast("int")).alias("usable"))
    per_link = cards.groupBy("crawl_day", "link").agg(F.count(F.lit(1)).alias("n"))
    j = per_link.join(status, "link", "left")
    return j.groupBy("crawl_day").agg(
        F.sum("n").cast("long").alias("linked_cards"),
        F.count(F.lit(1)).alias("distinct_links"),
        F.count(F.when(F.col("usable") == 1, 1)).alias("with_detail"),
        F.count(F.when(F.col("usable") == 0, 1)).alias("failed_only"),
        F.count(F.when(F.col("usable").isNull(), 1)).alias("missing"),
    )


def spec_label_census(spark: SparkSession, root: str) -> DataFrame:
    """Each spec label found in detail pages: pages, occurrences, pages repeating it, and whether it maps to a raw column."""
    pairs = X.spec_pairs(X.detail_parts(_detail_pages(spark, root)))
    per_page = pairs.groupBy("label", "page_id").agg(F.count(F.lit(1)).alias("n"))
    headers = [h for _, h in RAW_HEADERS]
    return per_page.groupBy("label").agg(
        F.count(F.lit(1)).alias("pages"),
        F.sum("n").cast("long").alias("occurrences"),
        F.count(F.when(F.col("n") > 1, 1)).alias("repeated_pages"),
    ).withColumn("mapped", F.col("label").isin(*headers))


# ------------------------------------------------------------- csv files


def read_raw_csv(spark: SparkSession, root: str) -> DataFrame:
    """Every record of the landed CSV files as text bound by header name."""
    from autolot.sources.csv_files import read_csv_files
    return read_csv_files(read_table(spark, root, "raw_csv_files"))


def write_raw_csv(spark: SparkSession, root: str) -> DataFrame:
    """Raw rows landed as one CSV folder per crawl day, as read back."""
    from autolot.sources.csv_files import write_raw_csv_days
    rows = _raw(spark, root).select("batch_id", "source_seq", *RAW_COLUMNS)
    out = new_work_dir(spark, "raw-csv")
    back = write_raw_csv_days(rows, out, day_col="batch_id", order_cols=("source_seq",))
    return back.select("batch_id", "source_seq", *RAW_COLUMNS)


def _csv_load(spark: SparkSession, root: str) -> tuple[str, DataFrame]:
    from autolot.plans.csv_loads import load_csv_files
    out = new_work_dir(spark, "load-staging-csv")
    return out, load_csv_files(spark, read_table(spark, root, "raw_csv_files"), _staging(spark, root), out)


def load_staging_from_csv(spark: SparkSession, root: str) -> DataFrame:
    """Staging after upserting the rows of every landed CSV file, day by day in file and line order."""
    return _csv_load(spark, root)[1]


def csv_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Every CSV record that could not load, with its file, line, link and reason."""
    return spark.read.parquet(store.path(_csv_load(spark, root)[0], "csv_rejects"))


def csv_load_counts(spark: SparkSession, root: str) -> DataFrame:
    """Records read, rejected and loaded from each landed CSV file, and the links that it brought first."""
    return spark.read.parquet(store.path(_csv_load(spark, root)[0], "csv_load_counts"))


# --------------------------------------------------------------- run log



def _events(spark, root):
    return read_table(spark, root, "run_events")


def run_log(spark: SparkSession, root: str) -> DataFrame:
    """One row per step execution folded from the run events."""
    return RL.run_log(_events(spark, root))


def run_status(spark: SparkSession, root: str) -> DataFrame:
    """Whether each run succeeded: all four steps ended in success."""
    ev = _events(spark, root)
    return RL.run_status(RL.run_log(ev), ev)


def stale_running_steps(spark: SparkSession, root: str, now=None) -> DataFrame:
    """Steps stuck in RUNNING or that ran over the one-hour timeout (now: latest event time)."""
    ev = _events(spark, root)
    if now is None:
        now = ev.agg(F.max("event_time").alias("m")).first()["m"]
    return RL.stale_running_steps(RL.run_log(ev), now)


def step_duration_stats(spark: SparkSession, root: str) -> DataFrame:
    """Executions, failures and durations per pipeline step."""
    return RL.step_duration_stats(RL.run_log(_events(spark, root)))


def batch_gap_report(spark: SparkSession, root: str, first_day: str = "2024-01-01", last_day: str = "2024-06-30") -> DataFrame:
    """For each day of the crawl span: raw rows, runs and successful runs (zeros for empty days)."""
    days = spark.range(1).select(F.explode(F.sequence(F.to_date(F.lit(first_day)), F.to_date(F.lit(last_day)))).alias("d"))
    days = days.select(F.date_format("d", "yyyyMMdd").cast("long").alias("batch_id"))
    raw = R.drop_copies(_raw(spark, root).select("batch_id", "source_seq")).groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("raw_rows"))
    ev = _events(spark, root)
    st = RL.run_status(RL.run_log(ev), ev).groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("runs"), F.count(F.when(F.col("succeeded"), 1)).alias("succeeded_runs"))
    out = days.join(raw, "batch_id", "left").join(st, "batch_id", "left")
    return out.select("batch_id", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                                    for c in ("raw_rows", "runs", "succeeded_runs")])


# --------------------------------------------------------------- reports



def _good(spark, root):
    return L.good_of(L.tag_raw(_raw(spark, root)))


def raw_quality_profile(spark: SparkSession, root: str) -> DataFrame:
    """NULLs, missing-value tokens, blanks and over-long values per batch and raw column."""
    return RP.raw_quality_profile(_raw(spark, root))


def listing_sighting_span(spark: SparkSession, root: str) -> DataFrame:
    """First and last crawl day, days seen and sightings of every link."""
    return RP.listing_sighting_span(_raw(spark, root))


def daily_new_listings(spark: SparkSession, root: str) -> DataFrame:
    """Links sighted, first seen and last seen per crawl day."""
    return RP.daily_new_listings(_raw(spark, root), _staging(spark, root))


def late_rows_report(spark: SparkSession, root: str) -> DataFrame:
    """Rows landed after their crawl day ended, and the largest delay, per day."""
    return RP.late_rows_report(_raw(spark, root))


def link_case_collisions(spark: SparkSession, root: str) -> DataFrame:
    """Links that a case-insensitive or 700-character unique key would wrongly merge."""
    links = _raw(spark, root).select("link").unionByName(_staging(spark, root).select("link"))
    return RP.link_case_collisions(links)


def location_variants(spark: SparkSession, root: str) -> DataFrame:
    """Spellings of each location and the group they fall in under accent- and case-insensitive comparison."""
    return RP.location_variants(_conformed(spark, root))


def price_history(spark: SparkSession, root: str) -> DataFrame:
    """Every asking-price change of a listing between consecutive priced sightings."""
    return RP.price_history(_good(spark, root))


def views_growth(spark: SparkSession, root: str) -> DataFrame:
    """View increase and views per day between consecutive sightings of each listing."""
    return RP.views_growth(_good(spark, root))


def monthly_price_trend(spark: SparkSession, root: str) -> DataFrame:
    """Average asking price per model group, year and month of crawl."""
    return RP.monthly_price_trend(_good(spark, root))


def seller_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Listings, priced listings, price range and market share of each seller in the final staging."""
    st = final_staging(spark, root)
    return RP.seller_inventory(st, st.count())


def price_median_by_model(spark: SparkSession, root: str) -> DataFrame:
    """Exact median asking price per model group and year over the final staging."""
    return RP.price_median_by_model(final_staging(spark, root))


def price_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Listings priced more than five median absolute deviations from their model group's median."""
    return RP.price_outliers(final_staging(spark, root))


def repost_candidates(spark: SparkSession, root: str) -> DataFrame:
    """Links that look like the same car reposted by the same seller."""
    return RP.repost_candidates(final_staging(spark, root))


def _lifetimes(spark: SparkSession, root: str) -> DataFrame:
    from autolot.session import checkpoint_dir
    checkpoint_dir(spark)
    return RP.listing_lifetimes(_raw(spark, root))


def listing_lifetime_by_dealer(spark: SparkSession, root: str) -> DataFrame:
    """How fast each dealer sells: days between first and last sighting of its listings."""
    return RP.lifetime_by_dealer(_lifetimes(spark, root))


def price_drop_alerts(spark: SparkSession, root: str, min_drop: float = 0.05) -> DataFrame:
    """Listings whose price fell by more than min_drop since first seen, with dealer and days on sale."""
    return RP.price_drops(_good(spark, root), _lifetimes(spark, root), min_drop)


def approx_distinct_links_per_day(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct links per crawl day (HyperLogLog++, 1% standard error)."""
    return RP.approx_distinct_links_per_day(_raw(spark, root))


def approx_price_quantiles_by_model(spark: SparkSession, root: str) -> DataFrame:
    """Median and 90th-percentile asking price per model group, from a quantile sketch."""
    return RP.approx_price_quantiles(final_staging(spark, root))


def approx_top_sellers(spark: SparkSession, root: str) -> DataFrame:
    """The 20 sellers with the most raw sightings."""
    return RP.top_sellers(_conformed(spark, root))


# ------------------------------------------------------- replay results


def _replayed(spark: SparkSession, root: str) -> str:
    out, rep = _replay(spark, root)
    return out


def current_listings(spark: SparkSession, root: str) -> DataFrame:
    """The latest fact snapshot after replaying every batch, with model, year and location."""
    out = _replayed(spark, root)
    fact = store.read_batches(spark, out, "fact", only=[store.last_completed(spark, out)])
    dims = L.current_dims(spark, out)
    star = W.join_star(fact, dims["dim_model"], dims["dim_location"])
    return star.select("link", "model", "year", "location", "price", "km", "views", "posted_date")


def fact_snapshot_diff(spark: SparkSession, root: str) -> DataFrame:
    """Listings added or changed in each fact snapshot against the one before it."""
    from pyspark.sql import Window
    out = _replayed(spark, root)
    fact = store.read_stretches(spark, out, "fact")
    values = F.struct("price", "km", "views", "posted_date", *DIM_FACT_KEY.values())
    by_batch = Window.partitionBy("link").orderBy("batch_id")
    # A row holds until its next_batch, so a link differs from the batch before only where a row begins.
    f = fact.select("batch_id", "next_batch", "link", values.alias("now"))
    f = f.withColumns({"_until": F.lag("next_batch").over(by_batch), "_before": F.lag("now").over(by_batch)})
    added = F.col("_until").isNull() | (F.col("_until") != F.col("batch_id"))
    first = store.read_stored(spark, out, "fact")[1].agg(F.min("batch_id")).first()[0]
    return f.filter((F.col("batch_id") > first) & (added | ~F.col("now").eqNullSafe(F.col("_before")))).select(
        "batch_id", "link", F.when(added, F.lit("added")).otherwise(F.lit("changed")).alias("change"))


def dimension_change_log(spark: SparkSession, root: str) -> DataFrame:
    """Model-dimension attributes each batch overwrote during the replay."""
    out = _replayed(spark, root)
    v = store.read_batches(spark, out, "dim_versions/dim_model")
    return v.filter(~F.col("is_new") & (F.size("changed") > 0)).select("business_key", "batch_id", "changed")


def _stored_counts(spark: SparkSession, out: str) -> DataFrame:
    tables = {
        "staging": store.read_batches(spark, out, "staging"),
        "rejects": store.read_batches(spark, out, "rejects"),
        "fact": store.read_batches(spark, out, "fact"),
    }
    last = store.last_completed(spark, out)
    tables["staging"] = tables["staging"].filter(F.col("batch_id") == last)
    tables.update(L.current_dims(spark, out))
    tables.update(L.published_marts(spark, out))
    parts = [df.agg(F.lit(n).alias("table_name"), F.count(F.lit(1)).cast("long").alias("row_count"))
             for n, df in tables.items()]
    res = parts[0]
    for p in parts[1:]:
        res = res.unionByName(p)
    return res


def retry_batch(spark: SparkSession, root: str) -> DataFrame:
    """Row counts of every stored table after rerunning the last batch of a full replay."""
    out = _replayed(spark, root)
    refreshed_at = _dt.datetime.now()
    L.refresh_marts(spark, out, refreshed_at, version="v1")
    last = store.last_completed(spark, out)
    prev = store.last_completed(spark, out, before=last)
    L.replay_batches(spark, _raw(spark, root), _staging(spark, root), out, after=prev,
                     first_day=last, last_day=last)
    L.refresh_marts(spark, out, refreshed_at, version="v2")
    return _stored_counts(spark, out)


def resume_after_stop(spark: SparkSession, root: str) -> DataFrame:
    """A replay that stopped after half the days, with the next one partly written, and was resumed."""
    out = new_work_dir(spark, "resume")
    raw, staging = _raw(spark, root), _staging(spark, root)
    days = raw.select("batch_id").distinct()
    mid = days.agg(F.percentile_approx("batch_id", 0.5).alias("m")).first()["m"]
    L.replay_batches(spark, raw, staging, out, initial_load_ts=INITIAL_LOAD_TS, last_day=mid)
    unfinished = L.tag_raw(raw.filter(F.col("batch_id") > mid))
    store.write_batches(unfinished, out, "parsed_raw", store.new_attempt())
    return L.replay_batches(spark, raw, staging, out, initial_load_ts=INITIAL_LOAD_TS)


# -------------------------------------------------------------- streaming


def stream_run_log(spark: SparkSession, root: str) -> DataFrame:
    """The run log kept by a streaming fold of run events (checkpointed)."""
    from autolot.sources.tables import table_path
    from autolot.streaming.runlog import run_log_stream
    return run_log_stream(spark, table_path(root, "run_events"), new_work_dir(spark, "stream-run-log"))


def stream_sightings_per_hour(spark: SparkSession, root: str) -> DataFrame:
    """Rows, distinct links and top-link share per landing hour, from raw rows read as a stream."""
    from autolot.sources.tables import table_path
    from autolot.streaming.sightings import sightings_per_hour_stream
    return sightings_per_hour_stream(spark, table_path(root, "raw_listings"), new_work_dir(spark, "stream-hourly"))


# -------------------------------------------------------------- daily run


def run_daily_etl(spark: SparkSession, root: str, day: _dt.date | None = None) -> DataFrame:
    """One day's run (default: the last day with list pages): extract, stage, warehouse, marts.

    Raises StepFailed, after logging it, when a step fails; later steps don't start.
    """
    if day is None:
        day = _list_pages(spark, root).agg(F.max(F.to_date("fetched_at")).alias("d")).first()["d"]
    return run_crawl_days(spark, root, day, day).drop("batch_id")


def run_crawl_days(spark: SparkSession, root: str, first_day: _dt.date | None = None, last_day: _dt.date | None = None) -> DataFrame:
    """The daily run for every calendar day that list pages span, or a given range: results per day and step."""
    from autolot.plans import daily
    lp = _list_pages(spark, root)
    if first_day is None or last_day is None:
        span = lp.agg(F.min(F.to_date("fetched_at")), F.max(F.to_date("fetched_at"))).first()
        first_day, last_day = first_day or span[0], last_day or span[1]
    return daily.run_crawl_days(spark, lp, _detail_pages(spark, root), _staging(spark, root), new_work_dir(spark, "daily"), first_day, last_day)


def run_csv_days(spark: SparkSession, root: str, first_day: _dt.date = _dt.date(2024, 1, 1), last_day: _dt.date = _dt.date(2024, 6, 30)) -> DataFrame:
    """The daily run from landed CSV files for every calendar day: results per day and step; days without a file fail."""
    from autolot.plans import daily
    return daily.run_csv_days(spark, read_table(spark, root, "raw_csv_files"), _staging(spark, root), new_work_dir(spark, "daily-csv"), first_day, last_day)


# ------------------------------------------------ graph, similarity, models


def seller_entity_resolution(spark: SparkSession, root: str) -> DataFrame:
    """Seller texts grouped into dealers that share a phone number, directly or through others."""
    from autolot.operators.entities import seller_entities
    from autolot.session import checkpoint_dir
    checkpoint_dir(spark)
    sellers = _conformed(spark, root).select("seller").filter(F.col("seller") != "")
    return seller_entities(sellers)


def near_duplicate_descriptions(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of listings whose latest usable detail-page descriptions are nearly the same text."""
    from autolot.operators.similarity import near_duplicates
    from autolot.session import checkpoint_dir
    checkpoint_dir(spark)
    d = _detail_pages(spark, root)
    chosen = X.usable_detail_pages(d)
    pages = d.join(chosen.select("page_id"), "page_id", "left_semi")
    parts = X.detail_parts(pages).join(pages.select("page_id", "url"), "page_id")
    return near_duplicates(parts.filter(F.col("description").isNotNull()).select("url", "description"))


def price_estimate_model(spark: SparkSession, root: str) -> DataFrame:
    """Estimated asking prices of unpriced listings in the final staging, from a boosted-tree model."""
    from autolot.operators.ml import price_estimates
    est, _ = price_estimates(final_staging(spark, root))
    return est


def price_segment_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Market segments of priced listings in the final staging by price, age and mileage."""
    from autolot.operators.ml import price_segments
    return price_segments(final_staging(spark, root))


def stream_raw_to_staging(spark: SparkSession, root: str) -> DataFrame:
    """Staging kept current from raw rows read as a stream, ending where the batch load ends."""
    from autolot.sources.tables import table_path
    from autolot.streaming.staging import raw_to_staging_stream
    st = raw_to_staging_stream(spark, table_path(root, "raw_listings"), _staging(spark, root),
                               new_work_dir(spark, "stream-staging"))
    return st.select("listing_id", "link", "price_raw", "price", "posted_date", "views", "km",
                     "model", "location", "seller")


def stream_extract_pages(spark: SparkSession, root: str) -> DataFrame:
    """Listing rows from list and detail pages read as streams; late detail pages update their cards."""
    from autolot.sources.tables import table_path
    from autolot.streaming.pages import extract_pages_stream
    return extract_pages_stream(spark, table_path(root, "list_pages"), table_path(root, "detail_pages"),
                                new_work_dir(spark, "stream-pages"))
