"""Secrets in text found by one automaton for all rules.

The rules' patterns become one nondeterministic automaton, which subset construction and
minimisation turn into a transition array over classes of bytes. One pass over the bytes
of many texts at once tells which rules can match in which text; only there the rule's
own pattern then fixes the spans.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator
from dataclasses import dataclass
from re import _constants as node
from re import _parser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from autolot.llm import words
from autolot.session import ship_with_tasks

LANE_BYTES = 512
SPANS = T.ArrayType(T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType())]))


@dataclass(frozen=True)
class Rule:
    """`trigger` matches somewhere in whatever text the rule has a span in; `pattern` gives the
    leftmost spans, of which those count whose group `part` has at least `min_chars`."""

    kind: str
    trigger: str
    pattern: str
    part: int = 0
    min_chars: int = 0


# Only A-Z fold: the automaton reads bytes, in which a long s or a Kelvin sign is no letter.
NAMES = "(?ai:password|passwd|secret|token|api_?key)"
RULES = (
    Rule("assign", NAMES + r"""["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=-]{6}""",
         NAMES + r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 6),
    Rule("access", "AKIA[A-Z0-9]{16}", "AKIA[A-Z0-9]+", 0, 20),
    Rule("hex", "[0-9a-f]{24}", "[0-9a-f]+", 0, 24),
    # Published formats of keys and tokens that name their issuer or purpose.
    Rule("private_key", "-----BEGIN [A-Z ]*PRIVATE KEY-----", "-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\\s]*(?:-----END [A-Z ]*PRIVATE KEY-----)?"),
    Rule("code_host", "gh[pousr]_[A-Za-z0-9]{8}", "gh[pousr]_[A-Za-z0-9]+", 0, 40),
    Rule("chat", "xox[abprs]-[A-Za-z0-9]", "xox[abprs]-[A-Za-z0-9-]+", 0, 20),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]+\.eyJ", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+"),
)


class Nfa:
    """A nondeterministic automaton over bytes: `moves` by byte set, `free` moves without one."""

    def __init__(self) -> None:
        self.moves: list[list[tuple[frozenset[int], int]]] = []
        self.free: list[list[int]] = []

    def state(self) -> int:
        self.moves.append([])
        self.free.append([])
        return len(self.moves) - 1

    def add(self, parsed, at: int, any_case: bool) -> int:
        """Append a parsed pattern after state `at`; return its last state."""
        for kind, value in parsed:
            if kind is node.SUBPATTERN:
                at = self.add(value[3], at, any_case or bool(value[1] & re.IGNORECASE))
            elif kind is node.BRANCH:
                end = self.state()
                for branch in value[1]:
                    self.free[self.add(branch, at, any_case)].append(end)
                at = end
            elif kind is node.MAX_REPEAT:
                least, most, body = value
                for _ in range(least):
                    at = self.add(body, at, any_case)
                if most is node.MAXREPEAT:
                    loop = self.state()
                    self.free[at].append(loop)
                    self.free[self.add(body, loop, any_case)].append(loop)
                    at = loop
                else:
                    end = self.state()
                    self.free[at].append(end)
                    for _ in range(most - least):
                        at = self.add(body, at, any_case)
                        self.free[at].append(end)
                    at = end
            else:
                to = self.state()
                self.moves[at].append((byte_set(kind, value, any_case), to))
                at = to
        return at

    def closure(self, states: set[int]) -> frozenset[int]:
        found, todo = set(states), list(states)
        while todo:
            for s in self.free[todo.pop()]:
                if s not in found:
                    found.add(s)
                    todo.append(s)
        return frozenset(found)


def byte_set(kind, value, any_case: bool) -> frozenset[int]:
    """The bytes that a literal or a character class of a pattern accepts."""
    if kind is node.LITERAL:
        found = {value}
    elif kind is node.IN and value[0][0] is not node.NEGATE:
        found = {c for k, v in value for c in (range(v[0], v[1] + 1) if k is node.RANGE else byte_set(k, v, False))}
    else:
        raise ValueError(f"triggers take literals, classes, groups, branches and repeats, not {kind}")
    if any_case:
        found |= {ord(x) for c in found for x in (chr(c).lower(), chr(c).upper())}
    return frozenset(found)


@dataclass
class Automaton:
    """`table[state * n_classes + class]` is the next state times n_classes; state 0 is the start."""

    byte_class: np.ndarray
    table: np.ndarray
    accepts: np.ndarray
    resets: np.ndarray


def compile_rules(rules: tuple[Rule, ...]) -> Automaton:
    """The minimal deterministic automaton that searches for all triggers at once."""
    nfa = Nfa()
    start = nfa.state()
    final = {nfa.add(_parser.parse(rule.trigger), start, False): 1 << k for k, rule in enumerate(rules)}
    sets = sorted({s for moves in nfa.moves for s, _ in moves}, key=sorted)
    signature: dict[tuple[bool, ...], int] = {}
    byte_class = np.array([signature.setdefault(tuple(b in s for s in sets), len(signature)) for b in range(256)], np.uint8)
    sample = [int(np.argmax(byte_class == c)) for c in range(len(signature))]

    first = nfa.closure({start})
    number, todo, rows, accepts = {first: 0}, [first], [], []
    for states in todo:
        accepts.append(sum({final[s] for s in states if s in final}))
        row = []
        for byte in sample:
            to = nfa.closure({t for s in states for accepted, t in nfa.moves[s] if byte in accepted} | {start})
            if to not in number:
                number[to] = len(todo)
                todo.append(to)
            row.append(number[to])
        rows.append(row)
    table, accepts = np.array(rows), np.array(accepts)

    _, block = np.unique(accepts, return_inverse=True)
    while True:
        _, first_of, finer = np.unique(np.column_stack([block, block[table]]), axis=0, return_index=True, return_inverse=True)
        finer = finer.ravel()
        if finer.max() == block.max():
            break
        block = finer
    order = np.argsort(np.argsort(first_of))  # the start state keeps number 0
    block, kept = order[finer], np.sort(first_of)
    small = block[table[kept]]
    return Automaton(byte_class, (small * len(sample)).astype(np.int32).ravel(), accepts[kept].astype(np.int32), (small == 0).all(axis=0)[byte_class])


def triggered(data: np.ndarray, offsets: np.ndarray, automaton: Automaton) -> np.ndarray:
    """For every text, the bits of the rules whose trigger matches in it.

    Texts are cut into lanes after bytes that lead every state back to the start, so no
    match crosses a cut, and all lanes advance together, one byte a step.
    """
    n_classes = len(automaton.table) // len(automaton.accepts)
    safe = np.flatnonzero(automaton.resets[data]) + 1
    wanted = np.searchsorted(safe, np.arange(LANE_BYTES, len(data), LANE_BYTES))
    cuts = np.unique(np.concatenate([offsets, safe[wanted[wanted < len(safe)]]]))
    starts, lengths = cuts[:-1], np.diff(cuts)
    text_of = np.searchsorted(offsets, starts, "right") - 1
    order = np.argsort(-lengths, kind="stable")
    at, text_of, lengths = starts[order], text_of[order], lengths[order]
    classes = automaton.byte_class[data]
    state, seen = np.zeros(len(at), np.int32), np.zeros(len(at), np.int32)
    accepts = np.repeat(automaton.accepts, n_classes)
    running = np.searchsorted(-lengths, -np.arange(lengths[0] if len(lengths) else 0), "left")
    for step, n in enumerate(running):
        moved = automaton.table[state[:n] + classes[at[:n] + step]]
        state[:n] = moved
        seen[:n] |= accepts[moved]
    found = np.zeros(len(offsets) - 1, np.int32)
    np.bitwise_or.at(found, text_of, seen)
    return found


def rule_spans(text: str, rules: tuple[Rule, ...], bits: int) -> list[dict]:
    """Spans of the triggered rules in code points, by start and then in the order of the rules."""
    found = [(m.start(), k, m.end()) for k, rule in enumerate(rules) if bits >> k & 1
             for m in re.finditer(rule.pattern, text) if len(m[rule.part]) >= rule.min_chars]
    return [{"kind": rules[k].kind, "start": a, "end": b} for a, k, b in sorted(found)]


def scan(docs: DataFrame, rules: tuple[Rule, ...] = RULES, column: str = "text", into: str = "secrets") -> DataFrame:
    """Add the secrets in whole texts as an array of (kind, start, end), in code points.

    Spans of one rule don't overlap; spans of different rules may. Null and empty texts
    have none. Other columns stay; one named like `into` is replaced.
    """
    ship_with_tasks(words, sys.modules[__name__])
    automaton = compile_rules(rules)
    base = docs.drop(into)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in words.slices(batch, column):
                texts = part.column(column)
                hits = triggered(*words.buffers(texts), automaton).tolist()
                spans = [rule_spans(texts[i].as_py(), rules, bits) if bits else [] for i, bits in enumerate(hits)]
                kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(spans, kind)], names=[*part.schema.names, into])

    return base.mapInArrow(run, T.StructType([*base.schema.fields, T.StructField(into, SPANS)]))
