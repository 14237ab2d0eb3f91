"""All conversations in these tests are made up, faults included."""

import hashlib
import heapq
import random
import re

from autolot.llm import conversation_repair as R

SCHEMA = "conv_id long, turn long, role string, text string, note string"


def by_search(turns):
    """Cheapest (cost, audit, roles) by trying edits in order of cost, without any grammar states."""
    queue = [(0, "", 0, "")]
    while True:
        cost, audit, at, roles = heapq.heappop(queue)
        if at == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, audit, roles
        if len(roles) < len(turns) + 3:
            for role in "ua":
                heapq.heappush(queue, (cost + 2, audit + "I", at, roles + role))
        if at < len(turns):
            initial, must_go, cut_off = turns[at]
            heapq.heappush(queue, (cost + 3, audit + "D", at + 1, roles))
            if not must_go:
                heapq.heappush(queue, (cost + cut_off, audit + "K", at + 1, roles + initial))
                for role in "ua":
                    heapq.heappush(queue, (cost + cut_off + 2, audit + "R", at + 1, roles + role))


def test_parser_finds_the_cheapest_edits():
    rng, parser = random.Random(5), R.RepairParser()
    for _ in range(400):
        turns = [(rng.choice("uuaasx"), rng.random() < 0.15, rng.random() < 0.2) for _ in range(rng.randrange(6))]
        one = R.Conversation(0, parser)
        for turn in turns:
            one.front, rise, places = parser.step(one.front, *turn)
            one.cost += rise
            one.audits = [(one.audits[before], edits, roles) for before, edits, roles in places]
        assert one.result()[6:] == by_search(turns), turns


def repaired_lines(spark, rows):
    turns = spark.createDataFrame(rows, SCHEMA)
    repairs = R.find_repairs(turns)
    fixed = R.repaired(turns, repairs)
    lines = {}
    for r in sorted(fixed.collect(), key=lambda r: (r.conv_id is not None, r.conv_id, r.position)):
        assert r.position == len(lines.setdefault(r.conv_id, []))
        lines[r.conv_id].append(f"{r.role}:{r.text}")
    digests = {r.conv_id: r.sha256 for r in R.transcript_digests(fixed).collect()}
    assert digests == {k: hashlib.sha256("\n".join(v).encode()).hexdigest() for k, v in lines.items()}
    return {r.conv_id: r for r in repairs.collect()}, lines


def test_faults_and_repairs(spark):
    found, lines = repaired_lines(spark, [
        (1, 0, "user", "Hi.", "a"), (1, 1, "assistant", "Hello.", "b"), (1, 1, "assistant", "Hello.", "b"), (1, 4, "user", "Bye", "c"),
        (2, 0, "user", " \n", None), (2, 1, "user", "", None),
        (3, None, "system", "Be kind.", ""), (3, 5, None, "Why?", ""), (3, 5, "assistant", "Because.", ""),
        (None, None, None, None, None),
    ])
    assert found[1][1:] == (2, 0, 1, 1, 1, 6, "KKDD", "ua")
    assert lines[1] == ["user:Hi.", "assistant:Hello."]
    assert found[2][1:] == (0, 2, 0, 0, 1, 6, "DD", "") and 2 not in lines
    assert found[3][1:] == (0, 0, 0, 0, 2, 2, "KRK", "sua") and lines[3][1] == "user:Why?"
    assert found[None][1:] == (0, 1, 0, 0, 0, 3, "D", "")


def test_very_long_conversation_and_no_turns(spark):
    rows = [(7, k, "user" if k % 2 == 0 else "assistant", f"{k} {'word ' * (20_000 if k == 9 else 1)}.", None) for k in range(30_001)]
    found, lines = repaired_lines(spark, rows)
    assert found[7].cost == 2 and found[7].audit == "K" * 30_001 + "I" and len(lines[7]) == 30_002
    assert R.find_repairs(spark.createDataFrame([], SCHEMA)).count() == 0
