"""Corpus jobs on workers that can't import the package."""

import os
import subprocess
import sys

SCRIPT = """
import sys
sys.path.insert(0, sys.argv[1])
from autolot.llm import byte_bpe, fertility, line_dedup, near_duplicates, pitman_yor, secret_scan
from autolot.session import local_session

spark = local_session(cores="2", shuffle_partitions=2, memory="2g")

def importable(batches):
    import importlib.util
    import pyarrow as pa
    for batch in batches:
        yield pa.RecordBatch.from_pydict({"found": [importlib.util.find_spec("autolot") is not None]})

assert not any(r.found for r in spark.range(1).mapInArrow(importable, "found boolean").collect())
docs = spark.createDataFrame([(i, f"some words of text {i} and a shared line\\nthe shared line itself") for i in range(30)], "doc_id long, text string")
ids = byte_bpe.encode(docs)
assert ids.count() == 30 and byte_bpe.decode(ids).filter("decoded = cast(text as binary)").count() == 30
assert fertility.judge(fertility.measure(docs)).filter("measures.n_tokens > 0").count() == 30
assert pitman_yor.score(docs).filter("score < 0").count() == 30
assert line_dedup.apply_keep_bitmaps(docs, line_dedup.keep_bitmaps(docs)).filter("n_dropped = 1").count() == 29
assert near_duplicates.near_duplicate_groups(docs).count() == 30
"""


def test_jobs_run_where_workers_lack_the_package(tmp_path):
    root = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    env = {k: v for k, v in os.environ.items() if k not in ("PYTHONPATH", "SPARK_HOME", "PYSPARK_GATEWAY_PORT", "PYSPARK_GATEWAY_SECRET")}
    (tmp_path / "script.py").write_text(SCRIPT)
    run = subprocess.run([sys.executable, "script.py", root], cwd=tmp_path, env=env, capture_output=True, text=True, timeout=300)
    assert run.returncode == 0, run.stderr[-3000:]
