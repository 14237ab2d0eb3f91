"""Folder layout of a warehouse and safe reads of its batch-partitioned tables.

Layout under a warehouse root:

    <table>/attempt=A/batch_id=B/    rows of batch B as written by attempt A
    <table>/_schema.json             the table's columns, so that tables without rows can be read
    dim_state/<dim>/attempt=A/       a dimension after the last batch of attempt A
    batch_log/                       what each attempt made live, appended last
    marts/<version>/<mart>/          mart tables; marts_published/ names the live version

Tables are staging (after each batch), rejects, batch_counts, fact, dim_versions/<dim>
(members new or changed in a batch) and dim_keys/<dim>.

Staging and fact have a full snapshot for every batch, but a row that stays the same over
several batches of an attempt is stored once, in the partition of the first of them. It holds
until its next_batch (to the end if NULL), and readers get it for each batch. So a table grows
with what changes, not with the number of days. fact_batches has what differs between the
batches of such a fact row: its load time, and what to add to its fact_id. That is one of
several numbers, and the row's `series` tells which.

Every load writes under an attempt of its own. A batch counts only once the batch log
names it, which happens after all of its tables are written, and readers take each batch
from the latest attempt logged for it. So a stopped load is never seen, and a rerun
replaces everything that the batch wrote, including tables in which it now has no rows.
A correction may replace only some tables of a batch, and a withdrawn batch is logged as
such. The log also holds the greatest key of each kind ever given, so that none is given
twice. Files of earlier attempts stay until someone removes them.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BATCH_LOG_SCHEMA = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("attempt", T.StringType()),
    T.StructField("tables", T.ArrayType(T.StringType())),
    T.StructField("withdrawn", T.BooleanType()),
    T.StructField("marks", T.MapType(T.StringType(), T.LongType())),
    T.StructField("completed_at", T.TimestampNTZType()),
])


def path(root: str, *parts: str) -> str:
    return os.path.join(root, *parts)


def exists(spark: SparkSession, p: str) -> bool:
    """True when something has been written at `p` (a file-system check, no Spark job)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(p)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def new_attempt() -> str:
    """A name for one load's writes; later names sort after earlier ones."""
    return f"a{dt.datetime.now(dt.timezone.utc):%Y%m%d%H%M%S%f}-{uuid.uuid4().hex[:6]}"


def log_entries(spark: SparkSession, root: str) -> list:
    """All entries of the batch log, oldest attempt first (a few per batch, so this is small)."""
    p = path(root, "batch_log")
    if not exists(spark, p):
        return []
    return sorted(spark.read.schema(BATCH_LOG_SCHEMA).parquet(p).collect(), key=lambda r: r["attempt"])


def completed(spark: SparkSession, root: str, table: str | None = None) -> dict[int, str]:
    """The live attempt of every completed batch, by batch id; that of one table if it is given."""
    live = {}
    for r in log_entries(spark, root):
        if r["tables"] is None or (table and table.split("/")[0] in r["tables"]):
            if r["withdrawn"]:
                live.pop(r["batch_id"], None)
            else:
                live[r["batch_id"]] = r["attempt"]
    return dict(sorted(live.items()))


def last_completed(spark: SparkSession, root: str, before: int | None = None) -> int | None:
    """The greatest completed batch id, below `before` if that is given."""
    return max((b for b in completed(spark, root) if before is None or b < before), default=None)


def greatest_keys(spark: SparkSession, root: str) -> dict[str, int]:
    """The greatest key of each kind (listing_id, fact_id, dimension names) ever given."""
    marks: dict[str, int] = {}
    for r in log_entries(spark, root):
        for kind, key in (r["marks"] or {}).items():
            marks[kind] = max(key, marks.get(kind, 0))
    return marks


def commit(spark: SparkSession, root: str, attempt: str, batches: dict[int, list[str] | None],
           withdrawn: list[int] = (), marks: dict[str, int] | None = None) -> None:
    """Make what an attempt wrote live, all at once, in one file of the log.

    `batches` names the tables that the attempt replaced in each batch (None: all of them),
    `withdrawn` the batches that no longer count, and `marks` the greatest key given so far of
    each kind.
    """
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    rows = [(b, attempt, tables, False, marks or {}, now) for b, tables in batches.items()]
    rows += [(b, attempt, None, True, marks or {}, now) for b in withdrawn]
    spark.createDataFrame(rows, BATCH_LOG_SCHEMA).coalesce(1).write.mode("append").parquet(path(root, "batch_log"))


def _schema_file(spark: SparkSession, root: str, name: str):
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path(root, name, "_schema.json"))
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


# Target rows per written file; a batch larger than this is spread over several tasks.
ROWS_PER_FILE = 1_000_000


def spread_for(rows_per_batch: int) -> int:
    """How many tasks (and files) to give each batch of about `rows_per_batch` rows."""
    return max(1, -(-int(rows_per_batch) // ROWS_PER_FILE))


def write_batches(df: DataFrame, root: str, name: str, attempt: str, spread: int = 1, key: str | None = None,
                  batches: int | None = None, then: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Write an attempt's rows of a table, partitioned by batch; returns them as read back.

    Rows are first clustered by batch and, for large batches, by a hash of
    `key` into `spread` buckets, so each batch lands as a few files of
    bounded size instead of one small file per (task, batch). With the
    number of batches known, the clustering uses an explicit task count, so
    the writes of many small batches still run in parallel. `then` makes the table's rows from
    the clustered ones; what it groups by batch needn't be shuffled again.
    """
    parts = [F.col("batch_id")]
    if spread > 1 and key is not None:
        parts.append(F.pmod(F.xxhash64(key), F.lit(spread)))
    if batches:
        n = max(1, min(batches * spread, 2 * df.sparkSession.sparkContext.defaultParallelism * max(1, spread)))
        df = df.repartition(n, *parts)
    else:
        df = df.repartition(*parts)
    if then is not None:
        df = then(df)
    p = path(root, name, f"attempt={attempt}")
    df.write.partitionBy("batch_id").parquet(p)
    schema = df.drop("batch_id").schema.add("batch_id", T.LongType())
    fs, file = _schema_file(df.sparkSession, root, name)
    out = fs.create(file, True)
    out.write(bytearray(schema.json().encode()))
    out.close()
    return df.sparkSession.read.schema(schema).parquet(p)


def each_batch(rows: DataFrame, batches: DataFrame) -> DataFrame:
    """Rows that hold over several batches, once for each of the given batches in which they do.

    `batches` has batch_id, for rows of several attempts also attempt, and columns to add. Nothing
    is shuffled, so reduce the result before it is: it can have many more rows than are stored.
    """
    begin = rows.withColumnRenamed("batch_id", "_from").withColumnRenamed("attempt", "_attempt")
    holds = (F.col("batch_id") >= F.col("_from")) & (F.col("next_batch").isNull() | (F.col("batch_id") < F.col("next_batch")))
    if "attempt" in rows.columns:
        holds = (F.col("attempt") == F.col("_attempt")) & holds
    out = begin.drop("loaded_at").join(F.broadcast(batches), holds) if "loaded_at" in batches.columns else begin.join(F.broadcast(batches), holds)
    if "ids_before" in batches.columns and "fact_id" in rows.columns:
        out = out.withColumn("fact_id", F.col("fact_id") + F.get("ids_before", "series")).drop("series")
    return out.drop("_from", "_attempt", "next_batch", "attempt", "ids_before")


def live_batches(spark: SparkSession, root: str, name: str, upto: int | None = None, only: list[int] | None = None) -> list[tuple[str, int]]:
    """(attempt, batch) of each completed batch of a table."""
    return [(attempt, batch) for batch, attempt in completed(spark, root, name).items()
            if (upto is None or batch <= upto) and (only is None or batch in only)]


def read_stored(spark: SparkSession, root: str, name: str, only: list[int] | None = None) -> tuple[DataFrame, DataFrame] | None:
    """Rows of staging or fact as they are stored, and the batches to give to each_batch (None if never written)."""
    live = live_batches(spark, root, name, only=only)
    rows = _all_attempts(spark, root, name)
    if rows is None:
        return None
    batches = spark.createDataFrame(live, "attempt string, batch_id long")
    details = _all_attempts(spark, root, f"{name}_batches")
    if details is not None:
        batches = batches.join(details, ["attempt", "batch_id"])
    return rows.filter(F.col("attempt").isin(*{a for a, _ in live}) & (F.col("batch_id") <= max((b for _, b in live), default=0))), batches


def read_batches(spark: SparkSession, root: str, name: str, upto: int | None = None, only: list[int] | None = None,
                 links: DataFrame | None = None) -> DataFrame | None:
    """Rows of completed batches of a table, each from its live attempt (None if never written).

    `upto` leaves out later batches, `only` all but the given ones, and `links` all other links.
    """
    live = live_batches(spark, root, name, upto, only)
    rows = _all_attempts(spark, root, name)
    if rows is None:
        return None
    if "next_batch" in rows.columns:
        rows, batches = read_stored(spark, root, name, [b for _, b in live])
        return each_batch(rows if links is None else rows.join(links, "link", "left_semi"), batches)
    batches_of: dict[str, list[int]] = {}
    for attempt, batch in live:
        batches_of.setdefault(attempt, []).append(batch)
    wanted = F.lit(False)
    for attempt, ids in batches_of.items():
        wanted = wanted | ((F.col("attempt") == attempt) & F.col("batch_id").isin(*ids))
    rows = rows.filter(wanted).drop("attempt")
    return rows if links is None else rows.join(links, "link", "left_semi")


def within(rows: DataFrame, ids: list[int]) -> DataFrame:
    """Rows that hold until next_batch, as seen by the given batches (sorted): both ends are among them.

    Rows that hold in none of these batches are left out.
    """
    # Joins with the few batches, as nested array functions would search them again for each other.
    steps = rows.sparkSession.createDataFrame(list(zip([-1, *ids], ids)), "after long, upto long")
    begin, end = (F.broadcast(steps.select(F.col("after").alias(f"_after_{c}"), F.col("upto").alias(f"_{c}"))) for c in ("begin", "end"))
    rows = rows.join(begin, (F.col("batch_id") > F.col("_after_begin")) & (F.col("batch_id") <= F.col("_begin")))
    rows = rows.join(end, (F.col("next_batch") > F.col("_after_end")) & (F.col("next_batch") <= F.col("_end")), "left")
    rows = rows.withColumns({"batch_id": F.col("_begin"), "next_batch": F.col("_end")}).drop("_after_begin", "_begin", "_after_end", "_end")
    return rows.filter(F.col("next_batch").isNull() | (F.col("batch_id") < F.col("next_batch")))


def read_stretches(spark: SparkSession, root: str, name: str) -> DataFrame:
    """All live rows of staging or fact, each once for neighbouring batches of one attempt in which it is the same.

    batch_id is the first of these batches, and next_batch the one after the last (NULL if there is none).
    """
    rows, batches = read_stored(spark, root, name)
    live = [(r["attempt"], r["batch_id"]) for r in batches.select("attempt", "batch_id").orderBy("batch_id").collect()]
    ids = [b for _, b in live]
    starts = [k for k in range(len(live)) if k == 0 or live[k][0] != live[k - 1][0]]
    runs = [(live[k][0], ids[k], ids[end] if end < len(ids) else None) for k, end in zip(starts, [*starts[1:], len(ids)])]
    rows = rows.join(F.broadcast(spark.createDataFrame(runs, "attempt string, _first long, _end long")), "attempt")
    rows = rows.filter((F.col("_end").isNull() | (F.col("batch_id") < F.col("_end"))) & (F.col("next_batch").isNull() | (F.col("next_batch") > F.col("_first"))))
    rows = rows.withColumns({"batch_id": F.greatest("batch_id", "_first"), "next_batch": F.least("next_batch", "_end")})
    return within(rows.drop("attempt", "_first", "_end"), ids)


def read_logged(spark: SparkSession, root: str, name: str) -> DataFrame | None:
    """Rows of a table from every attempt that was ever live (None if never written)."""
    attempts = sorted({r["attempt"] for r in log_entries(spark, root)})
    rows = _all_attempts(spark, root, name)
    return None if rows is None else rows.filter(F.col("attempt").isin(*attempts)).drop("attempt")


def _all_attempts(spark: SparkSession, root: str, name: str) -> DataFrame | None:
    fs, file = _schema_file(spark, root, name)
    if not fs.exists(file):
        return None
    stream = fs.open(file)
    schema = T.StructType.fromJson(json.loads(bytes(stream.readAllBytes()).decode()))
    stream.close()
    return spark.read.schema(schema.add("attempt", T.StringType())).parquet(path(root, name))
