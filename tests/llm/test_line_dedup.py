import hashlib
from collections import defaultdict

import pytest

from autolot.llm import line_dedup, queries


def brute_force(rows, min_chars=10):
    """Kept text of every (doc_id, text), by a dictionary of first documents."""
    homes = defaultdict(set)
    order = lambda d: 2**63 - 1 if d is None else d
    key = lambda line: line.strip(" \t\n\x0b\x0c\r").translate({c: c + 32 for c in range(65, 91)})
    for d, t in rows:
        for line in (t or "").split("\n"):
            homes[key(line)].add(order(d))
    return [None if t is None else "\n".join(x for x in t.split("\n") if len(key(x)) < min_chars or min(homes[key(x)]) == order(d)) for d, t in rows]


def dedup(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    out = line_dedup.apply_keep_bitmaps(docs, line_dedup.keep_bitmaps(docs))
    return sorted(((r.doc_id, r.text) for r in out.collect()), key=str)


def test_odd_rows_match_brute_force(spark):
    shared = "A line that many documents hold"
    rows = [(3, f"{shared}\nown words of three"), (1, f"  {shared.upper()}\t\n{shared}\nshort"), (2, shared), (None, f"x\n{shared}"),
            (4, None), (5, ""), (6, "short\nshort"), (7, "naïve café\nNAïVE CAFé  "), (8, "naïve café"), (7, "naïve café"), (7, "naïve café"),
            (9, "\n".join(f"line number {i % 50} here" for i in range(300))), (10, "line number 7 here\r\néééééé\néééééé"), (11, "éééééé")]
    assert dedup(spark, rows) == sorted(zip((d for d, _ in rows), brute_force(rows)), key=str)


def test_line_in_every_document_is_spread_over_tasks(spark):
    rows = [(i, f"the very common line\nonly in document {i}\nin a pair {i // 2} of them") for i in range(3000)]
    assert dedup(spark, rows) == sorted(zip((d for d, _ in rows), brute_force(rows)), key=str)


def test_empty_table(spark):
    assert dedup(spark, []) == []


def test_digest_matches_brute_force_on_the_sample(spark, sf0001):
    rows = [(r.doc_id, r.text or "") for r in queries.documents(spark, sf0001).collect()]
    want = {d: hashlib.sha256(t.encode()).hexdigest() for (d, _), t in zip(rows, brute_force(rows))}
    got = queries.shared_line_removal(spark, sf0001).collect()
    assert {r.doc_id: r.kept_sha256 for r in got} == want
    assert sum(r.n_dropped for r in got) > 0


@pytest.mark.parametrize("dropped", [[0], [7], [8, 9], [0, 63]])
def test_bitmap_round_trip(dropped):
    lines = [str(i) for i in range(80)]
    kept = line_dedup.kept_lines("\n".join(lines), line_dedup.packed_bitmap(dropped)).split("\n")
    assert kept == [x for i, x in enumerate(lines) if i not in dropped]
