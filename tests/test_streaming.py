"""Streaming jobs fed by several landed files, compared with their batch versions."""

import datetime as dt
import os
import tempfile
import uuid

import pytest
from autolot.operators.staging import empty_staging
from autolot.plans import loads as L
from autolot.streaming.paths import versions
from autolot.streaming.staging import STATE_COLUMNS, StagingChanges, raw_to_staging_stream
from tests.test_golden_run import ROWS, raw_frame


def _land(df, folder, order_col):
    """Write one file per distinct value of order_col, so each file is its own micro-batch."""
    values = sorted({r[0] for r in df.select(order_col).distinct().collect()})
    for i, v in enumerate(values):
        df.filter(df[order_col] == v).coalesce(1).write.parquet(os.path.join(folder, f"part{i:03d}"))
    return folder


@pytest.mark.parametrize("scheme", ["", "file:"])
def test_stream_staging_matches_batch_with_late_and_repeated_rows(spark, scheme):
    # Batch 2's rows arrive first, batch 1's later, and one row arrives twice.
    rows = ROWS + [ROWS[0]]
    raw = raw_frame(spark, rows)
    arrival = {1: dt.datetime(2024, 3, 5), 2: dt.datetime(2024, 3, 2)}
    raw = raw.withColumn("landed_at", raw["landed_at"])
    raw = spark.createDataFrame(
        [r[:-1] + (arrival[r.batch_id] + dt.timedelta(minutes=r.source_seq),) for r in raw.collect()], raw.schema)
    base = os.path.join(tempfile.gettempdir(), "autolot-stream-" + uuid.uuid4().hex[:8])
    landed = os.path.join(base, "landed")
    os.makedirs(landed)
    files = sorted(raw.collect(), key=lambda r: r.landed_at)
    for i, r in enumerate(files):
        spark.createDataFrame([r], raw.schema).coalesce(1).write.parquet(os.path.join(landed, f"f{i:03d}.parquet"))
    got = raw_to_staging_stream(spark, os.path.join(landed, "*"), empty_staging(spark), scheme + os.path.join(base, "out"),
                                load_ts=dt.datetime(2024, 3, 10), max_files=1)
    want = L.apply_raw(empty_staging(spark), raw, load_ts=dt.datetime(2024, 3, 10))
    cols = ["link", "price", "posted_date", "views", "km", "model", "location", "exterior_color"]
    assert sorted(got.select(*cols).collect()) == sorted(want.select(*cols).collect())
    ids = [r.listing_id for r in got.collect()]
    assert len(set(ids)) == len(ids) == 6
    # The rows of each micro-batch are parsed once, and all later steps read them from there.
    assert len(versions(spark, os.path.join(base, "out", "parsed_raw"))) == len(files)


def test_micro_batches_write_their_own_rows_and_links_keep_their_first_id(spark, tmp_path):
    raw = raw_frame(spark, ROWS)
    known = L.apply_raw(empty_staging(spark), raw.filter("batch_id = 1"), load_ts=dt.datetime(2024, 3, 10))
    initial = known.selectExpr("*", "-1L as batch_id", "-1L as source_seq").select(*STATE_COLUMNS)
    changes = StagingChanges(initial, str(tmp_path))
    given = {r.link: r.listing_id for r in known.collect()}
    arrivals = [raw.filter("batch_id = 2"), raw.filter("batch_id = 1"), raw.limit(0), raw, raw.filter("batch_id = 2")]
    for epoch, rows in enumerate(arrivals):
        for _ in range(2 if epoch == 1 else 1):  # The second micro-batch is replayed.
            changes.add(L.tag_raw(rows), epoch, dt.datetime(2024, 3, 10))
        written = spark.read.parquet(f"{tmp_path}/changes/epoch={epoch}")
        assert written.count() == L.good_of(L.tag_raw(rows)).select("link").distinct().count()
        now = {r.link: r.listing_id for r in changes.current(spark).collect()}
        assert now | given == now and len(set(now.values())) == len(now)
        given = now
    assert versions(spark, f"{tmp_path}/bases")
    want = L.apply_raw(empty_staging(spark), raw, load_ts=dt.datetime(2024, 3, 10)).drop("listing_id")
    assert sorted(changes.current(spark).select(*want.columns).collect(), key=lambda r: r.link) == sorted(want.collect(), key=lambda r: r.link)
