"""Repair of conversations whose turns are missing, repeated, cut off or under a wrong role.

The order of roles follows a grammar. A generalised LR parser reads the turns of a
conversation and at every turn follows all ways to keep it, give it another role, delete
it or insert a turn before it. Its stacks share their lower parts; of ways that lead to
equal stacks only the one with the least (cost, audit) goes on. The audit is the string
of edits in order: K keep, R rerole, D delete, I insert.

Turns are sorted by conversation and read as a stream, so a task holds the facts of one
conversation (about a hundred bytes a turn) but never its texts. The audit and the
repaired turns need all turns of a conversation in order, so one conversation is read by
one task, however long it is.
"""

from __future__ import annotations

import hashlib
import sys
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from autolot.session import ship_with_tasks

ship_with_tasks(sys.modules[__name__])

# (head, body) with role initials as terminals: an optional system turn, then pairs of user and assistant.
ROLE_GRAMMAR = (("C", ""), ("C", "T"), ("C", "sT"), ("T", "ua"), ("T", "Tua"))
ROLE_NAMES = {"u": "user", "a": "assistant"}
LEGAL_PAIRS = ("su", "ua", "au")
DELETE, REROLE, INSERT, CUT_OFF = 3, 2, 2, 1
SPACE = " \t\n\v\f\r"


class RepairParser:
    """Cheapest edits of role sequences under a grammar; steps are remembered, as few differ.

    A front is what is known between two turns: (stack, cost above the cheapest, place in
    the order of audits) for every stack that is still possible.
    """

    def __init__(self, rules: Sequence[tuple[str, str]] = ROLE_GRAMMAR):
        self.rules = rules
        self.bottom = (self.closed({(k, 0) for k, (head, _) in enumerate(rules) if head == rules[0][0]}), None)
        self.fronts = [((self.bottom, 0, 0),)]
        self.numbers = {self.fronts[0]: 0}
        self.steps: dict = {}

    def closed(self, items: set) -> frozenset:
        todo = list(items)
        while todo:
            rule, dot = todo.pop()
            wanted = self.rules[rule][1][dot : dot + 1]
            new = {(k, 0) for k, (head, _) in enumerate(self.rules) if head == wanted} - items
            items |= new
            todo += new
        return frozenset(items)

    def after(self, state: frozenset, symbol: str) -> frozenset:
        return self.closed({(rule, dot + 1) for rule, dot in state if self.rules[rule][1][dot : dot + 1] == symbol != ""})

    def reductions(self, stack: tuple) -> tuple[set, bool]:
        """The stack and all that it reduces to, and whether it can stand for a whole conversation."""
        found, todo, whole = {stack}, [stack], False
        while todo:
            top = todo.pop()
            for rule, dot in top[0]:
                head, body = self.rules[rule]
                if dot < len(body):
                    continue
                below = top
                for _ in body:
                    below = below[1]
                whole |= below == self.bottom and head == self.rules[0][0]
                state = self.after(below[0], head)
                if state and (state, below) not in found:
                    found.add((state, below))
                    todo.append((state, below))
        return found, whole

    def shifted(self, stack: tuple, role: str) -> list[tuple]:
        return [(state, s) for s in self.reductions(stack)[0] if (state := self.after(s[0], role))]

    def with_inserts(self, front: tuple) -> dict:
        """Best (cost, place of the audit so far, edits since, roles since) of each stack, after any inserts."""
        best = {stack: (cost, place, "", "") for stack, cost, place in front}
        todo = list(best)
        while todo:
            stack = todo.pop()
            cost, place, edits, roles = best[stack]
            for role in ROLE_NAMES:
                way = (cost + INSERT, place, edits + "I", roles + role)
                for new in self.shifted(stack, role):
                    if new not in best or way < best[new]:
                        best[new] = way
                        todo.append(new)
        return best

    def step(self, front: int, initial: str, must_go: bool, cut_off: bool) -> tuple[int, int, list]:
        """The next front, the rise of the least cost, and (place before, edits, roles) of each of its places."""
        key = front, initial, must_go, cut_off
        if key in self.steps:
            return self.steps[key]
        best: dict = {}
        for stack, (cost, place, edits, roles) in self.with_inserts(self.fronts[front]).items():
            ways = [(stack, (cost + DELETE, place, edits + "D", roles))]
            if not must_go:
                cost += CUT_OFF * cut_off
                ways += [(new, (cost, place, edits + "K", roles + initial)) for new in self.shifted(stack, initial)]
                ways += [(new, (cost + REROLE, place, edits + "R", roles + role)) for role in ROLE_NAMES for new in self.shifted(stack, role)]
            for new, way in ways:
                if new not in best or way < best[new]:
                    best[new] = way
        # All audits now end in an edit of the same turn, so none begins another, and their
        # order stays whatever follows.
        places = sorted({way[1:] for way in best.values()})
        least = min(way[0] for way in best.values())
        after = tuple(sorted(((stack, way[0] - least, places.index(way[1:])) for stack, way in best.items()), key=lambda s: s[1:]))
        if after not in self.numbers:
            self.numbers[after] = len(self.fronts)
            self.fronts.append(after)
        self.steps[key] = self.numbers[after], least, places
        return self.steps[key]

    def end(self, front: int) -> tuple[int, int, str, str]:
        """Cost above the front's least, place, last edits and roles of the best whole conversation."""
        return min(way for stack, way in self.with_inserts(self.fronts[front]).items() if self.reductions(stack)[1])


class Conversation:
    """What is known of one conversation while its turns go by in order."""

    def __init__(self, key, parser: RepairParser):
        self.key, self.parser = key, parser
        self.front, self.cost, self.audits = 0, 0, [(None, "", "")]
        self.seen: set[bytes] = set()
        self.first_turn = self.last_turn = self.last_role = None
        self.turns = self.blank = self.duplicate = self.truncated = self.illegal = 0

    def add(self, turn: int | None, role: str, text: str) -> None:
        if turn is not None and turn != self.last_turn:
            self.first_turn = turn if self.first_turn is None else self.first_turn
            self.last_turn = turn
            self.turns += 1
        if self.last_role is not None:
            self.illegal += self.last_role + role[:1] not in LEGAL_PAIRS
        self.last_role = role[:1]
        said = text.rstrip(SPACE)
        digest = hashlib.blake2b(f"{len(role)}:{role}{text}".encode(), digest_size=16).digest()
        blank, duplicate = not said, digest in self.seen
        self.seen.add(digest)
        cut_off = not blank and not duplicate and said[-1] not in ".!?"
        self.blank += blank
        self.duplicate += duplicate and not blank
        self.truncated += cut_off
        self.front, rise, places = self.parser.step(self.front, role[:1], blank or duplicate, cut_off)
        self.cost += rise
        self.audits = [(self.audits[before], edits, roles) for before, edits, roles in places]

    def result(self) -> tuple:
        more, place, edits, roles = self.parser.end(self.front)
        parts, at = [(edits, roles)], self.audits[place]
        while at is not None:
            parts.append(at[1:])
            at = at[0]
        audit, order = ("".join(part[k] for part in reversed(parts)) for k in (0, 1))
        gaps = self.last_turn - self.first_turn + 1 - self.turns if self.turns else 0
        return self.key, gaps, self.blank, self.duplicate, self.truncated, self.illegal, self.cost + more, audit, order


MEASURES = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, roles string"


def as_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field in zip(zip(*rows), schema)], schema=schema)


def audited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each conversation of sorted turns."""
    parser, now, schema = RepairParser(), None, None
    for batch in batches:
        if schema is None:
            longs = [pa.field(n, pa.int64()) for n in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
            schema = pa.schema([batch.schema.field("conv_id"), *longs, pa.field("audit", pa.string()), pa.field("roles", pa.string())])
        done = []
        for key, turn, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "turn", "role", "text"))):
            if now is None or key != now.key:
                done += [now.result()] if now else []
                now = Conversation(key, parser)
            now.add(turn, role, text)
        if done:
            yield as_batch(done, schema)
    if now:
        yield as_batch([now.result()], schema)


def plain(turns: DataFrame) -> DataFrame:
    """The four columns that count; a null role or text is empty."""
    return turns.select("conv_id", F.col("turn").cast("long").alias("turn"), *(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")))


def find_repairs(turns: DataFrame) -> DataFrame:
    """Faults and the cheapest repair of every conversation of (conv_id, turn, role, text).

    Turns are taken by turn number, nulls first, equal numbers by role and text. Returns
    conv_id; gaps (missing turn numbers); blank, duplicate and truncated turns, each turn
    under its first fault; illegal (neighbouring roles that the grammar forbids); cost and
    audit of the cheapest repair, the least audit among equals; and roles, the initials that
    it leads to. A null conv_id is a conversation too. Other columns are ignored, and no
    turns give no rows.
    """
    rows = plain(turns)
    order = [F.col("conv_id"), F.col("turn").asc_nulls_first(), "role", "text"]
    kind = rows.schema["conv_id"].dataType.simpleString()
    return rows.repartition("conv_id").sortWithinPartitions(*order).mapInArrow(audited, f"conv_id {kind}, {MEASURES}")


def rebuilt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Applies the audit that precedes the turns of each conversation."""
    audit, at, roles, position, key, schema = "", 0, "", 0, None, None
    for batch in batches:
        schema = schema or pa.schema([batch.schema.field("conv_id"), ("position", pa.int64()), ("turn", pa.int64()), ("role", pa.string()), ("text", pa.string()), ("edit", pa.string())])
        out = []

        def inserted() -> None:
            nonlocal at, position
            while audit[at : at + 1] == "I":
                out.append((key, position, None, ROLE_NAMES[roles[position]], "", "I"))
                at, position = at + 1, position + 1

        for conv, turn, role, text, new_audit, new_roles in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "turn", "role", "text", "audit", "roles"))):
            if new_audit is not None:
                audit, roles, key, at, position = new_audit, new_roles, conv, 0, 0
                inserted()
                continue
            edit = audit[at]
            at += 1
            if edit != "D":
                out.append((conv, position, turn, role if edit == "K" else ROLE_NAMES[roles[position]], text, edit))
                position += 1
            inserted()
        if out:
            yield as_batch(out, schema)


def repaired(turns: DataFrame, repairs: DataFrame) -> DataFrame:
    """The turns after the repairs that `find_repairs` found for them.

    Returns conv_id, position (from 0), turn (null where inserted), role, text and edit (K, R
    or I). The turns of a conversation follow one another in order within a partition.
    """
    rows = plain(turns).withColumns({"audit": F.lit(None).cast("string"), "roles": F.lit(None).cast("string")})
    heads = repairs.select("conv_id", F.lit(None).cast("long").alias("turn"), F.lit("").alias("role"), F.lit("").alias("text"), "audit", "roles")
    order = [F.col("conv_id"), F.col("audit").isNull(), F.col("turn").asc_nulls_first(), "role", "text"]
    kind = rows.schema["conv_id"].dataType.simpleString()
    return heads.unionByName(rows).repartition("conv_id").sortWithinPartitions(*order).mapInArrow(
        rebuilt, f"conv_id {kind}, position long, turn long, role string, text string, edit string")


def digested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    now, digest, schema = None, None, None
    for batch in batches:
        schema = schema or pa.schema([batch.schema.field("conv_id"), ("sha256", pa.string())])
        done = []
        for key, position, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "position", "role", "text"))):
            if position == 0:
                done += [(now, digest.hexdigest())] if digest else []
                now, digest = key, hashlib.sha256()
            digest.update(f"{chr(10) if position else ''}{role}:{text}".encode())
        if done:
            yield as_batch(done, schema)
    if digest:
        yield as_batch([(now, digest.hexdigest())], schema)


def transcript_digests(repaired_turns: DataFrame) -> DataFrame:
    """SHA-256 of the lines role:text of every conversation that `repaired` returned with turns."""
    kind = repaired_turns.schema["conv_id"].dataType.simpleString()
    return repaired_turns.mapInArrow(digested, f"conv_id {kind}, sha256 string")
