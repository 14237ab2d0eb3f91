"""Byte-level BPE encoding and decoding of text columns with a public rank file.

A piece of text is merged pair by pair: the adjacent pair with the smallest rank goes
first, the leftmost of equals. A segment tree over the byte positions of a piece holds
the smallest (rank, position) of every range, so its root names the next merge, and a
merge changes three leaves and their paths to the root. Trees of equal size are the rows
of one array, and a step merges one pair in every unfinished piece at once. Pieces met
before are taken from a bounded cache.
"""

from __future__ import annotations

import base64
import os
import re
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from autolot.llm import words
from autolot.session import ship_with_tasks

# The split pattern published with the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Text cut where PATTERN always cuts: before the last white space character of a run that a
# word follows. Python's \s also holds U+001C to U+001F, which PATTERN's does not.
CHUNKS = r"[^\S\x1c-\x1f]+(?![\S\x1c-\x1f])|[^\S\x1c-\x1f]?[\S\x1c-\x1f]+"
RANK_FILE = "byte_bpe_multi_50k.tiktoken"
CACHED_CHUNKS = 400_000
CELLS_PER_STEP = 200_000
NONE = np.int64(2**62)


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ranks from a rank file (base64 token, space, rank on each line)."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


class Vocabulary:
    """Ranks of tokens, of single bytes and of all pairs of tokens that make up a token."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.size = max(ranks.values()) + 1
        self.tokens = [b""] * self.size
        for token, rank in ranks.items():
            self.tokens[rank] = token
        self.packed = [i.to_bytes(4, "little") for i in range(self.size)]
        self.of_byte = np.array([ranks[bytes([b])] for b in range(256)], np.int64)
        pairs = {ranks[t[:k]] * self.size + ranks[t[k:]]: r for t, r in ranks.items() for k in range(1, len(t)) if t[:k] in ranks and t[k:] in ranks}
        self.pairs = np.array(sorted(pairs), np.int64)
        self.pair_ranks = np.array([pairs[p] for p in self.pairs.tolist()], np.int64)

    def rank_of_pairs(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each joined pair, or NONE where it is no token or a side is missing (-1)."""
        key = left * self.size + right
        at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        return np.where((self.pairs[at] == key) & (left >= 0) & (right >= 0), self.pair_ranks[at], NONE)


def merge_pieces(pieces: list[bytes], vocabulary: Vocabulary) -> list[bytes]:
    """Packed token ids of each piece."""
    n, width = len(pieces), 1 << max(1, (max(map(len, pieces)) - 1).bit_length())
    lengths = np.fromiter(map(len, pieces), np.int64, n)
    place = np.arange(width)
    held = place < lengths[:, None]
    ids = np.full((n, width), -1, np.int64)
    ids[held] = vocabulary.of_byte[np.frombuffer(b"".join(pieces), np.uint8)]
    after = np.where(place + 1 < lengths[:, None], place + 1, -1).ravel()
    before = np.tile(place - 1, n)

    right = np.full((n, width), -1, np.int64)
    right[:, :-1] = ids[:, 1:]
    rank = vocabulary.rank_of_pairs(ids, right)
    tree = np.full((n, 2 * width), NONE, np.int64)
    tree[:, width:] = np.where(rank < NONE, rank * width + place, NONE)
    level = width
    while level > 1:
        tree[:, level // 2 : level] = np.minimum(tree[:, level : 2 * level : 2], tree[:, level + 1 : 2 * level : 2])
        level //= 2
    ids, tree = ids.ravel(), tree.ravel()

    rows = np.flatnonzero(tree[1 :: 2 * width] < NONE)
    while len(rows):
        best = tree[rows * 2 * width + 1]
        cell = rows * width
        at = best % width
        merged = best // width
        gone = after[cell + at]
        following = after[cell + gone]
        previous = before[cell + at]
        ids[cell + at] = merged
        ids[cell + gone] = -1
        after[cell + at] = following
        more, has = following >= 0, previous >= 0
        before[(cell + following)[more]] = at[more]
        # New ranks of the merged pair's two neighbourhoods; the swallowed position has none.
        rank = vocabulary.rank_of_pairs(np.concatenate([merged, np.where(has, ids[cell + previous], -1)]),
                                        np.concatenate([np.where(more, ids[cell + following], -1), merged]))
        places = np.concatenate([at, np.where(has, previous, at)])
        value = np.where(rank < NONE, rank * width + places, NONE)
        value[len(rows) :] = np.where(has, value[len(rows) :], value[: len(rows)])
        root = np.tile(rows * 2 * width, 3)
        node = np.concatenate([places, gone]) + width
        tree[root + node] = np.concatenate([value, np.full(len(rows), NONE)])
        for _ in range(width.bit_length() - 1):
            node >>= 1
            child = root + 2 * node
            tree[root + node] = np.minimum(tree[child], tree[child + 1])
        rows = rows[tree[rows * 2 * width + 1] < NONE]
    live = ids >= 0
    ends = (np.cumsum(live.reshape(n, width).sum(axis=1)) * 4).tolist()
    packed = ids[live].astype("<u4").tobytes()
    return [packed[a:b] for a, b in zip([0, *ends], ends)]


class Encoder:
    """Encodes texts to little-endian 32-bit token ids."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.known: dict[str, bytes] = {}

    def learn(self, chunks: set[str]) -> None:
        """Encode chunks that aren't in the cache yet."""
        split = regex.compile(PATTERN).findall
        whole = {c for c in chunks if c.isalpha() or c[0] == " " and c[1:].isalpha()}
        pieces_of = {c: split(c) for c in chunks - whole}
        whole.update(*pieces_of.values())
        texts = [c for c in whole if c not in self.known]
        ranks, packed, longer = self.vocabulary.ranks, self.vocabulary.packed, []
        for text in texts:
            piece = text.encode()
            rank = ranks.get(piece)
            if rank is None:
                longer.append((len(piece), piece, text))
            else:
                self.known[text] = packed[rank]
        longer.sort()
        at = 0
        while at < len(longer):
            width = 1 << (longer[at][0] - 1).bit_length()
            to = at + 1
            while to < len(longer) and longer[to][0] <= width and (to - at) * width < CELLS_PER_STEP:
                to += 1
            part = longer[at:to]
            self.known.update(zip((x[2] for x in part), merge_pieces([x[1] for x in part], self.vocabulary)))
            at = to
        for chunk, pieces in pieces_of.items():
            self.known[chunk] = b"".join([self.known[p] for p in pieces])

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Packed token ids of each text; a null text has none."""
        split = re.compile(CHUNKS).findall
        chunks_of = [split(t) if t else [] for t in texts]
        chunks = set().union(*chunks_of)
        if len(self.known) > CACHED_CHUNKS:
            # Common chunks recur in every few texts, so those of these texts are the ones to keep.
            self.known = {c: self.known[c] for c in chunks if c in self.known}
        self.learn(chunks.difference(self.known))
        look_up = self.known.__getitem__
        return [b"".join(map(look_up, chunks)) for chunks in chunks_of]


def decode_ids(packed: bytes | None, tokens: list[bytes]) -> bytes:
    """The bytes that packed token ids stand for."""
    return b"".join(map(tokens.__getitem__, np.frombuffer(packed or b"", "<u4").tolist()))


def encoder_of(shared: dict) -> Encoder:
    """The encoder for the ranks in a broadcast dictionary.

    It is made once in each worker and kept in the dictionary, with its cache, for later tasks.
    Sent by itself, it would need this package on the executors.
    """
    if "encoder" not in shared:
        shared["encoder"] = Encoder(Vocabulary(shared["ranks"]))
    return shared["encoder"]


def vocabulary_path(folder: str | None = None) -> str:
    """The default rank file, in the given folder or the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], RANK_FILE)


def encode(docs: DataFrame, ranks_path: str | None = None, column: str = "text", into: str = "token_ids") -> DataFrame:
    """Add the token ids of whole texts as packed little-endian 32-bit integers.

    The ids are those of the byte-level BPE of the rank file, without special tokens. A
    null or empty text has no ids (empty binary). All other columns stay; one named like
    `into` is replaced.
    """
    ship_with_tasks(words, sys.modules[__name__])
    shared = docs.sparkSession.sparkContext.broadcast({"ranks": read_ranks(ranks_path or vocabulary_path())})
    base = docs.drop(into)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_of(shared.value)
        for batch in batches:
            for part in words.slices(batch, column):
                ids = encoder.encode(part.column(column).to_pylist())
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(ids, pa.binary())], names=[*part.schema.names, into])

    return base.mapInArrow(run, T.StructType([*base.schema.fields, T.StructField(into, T.BinaryType())]))


def decode(encoded: DataFrame, ranks_path: str | None = None, column: str = "token_ids", into: str = "decoded") -> DataFrame:
    """Add the bytes that packed token ids stand for; null ids give empty bytes."""
    ship_with_tasks(words, sys.modules[__name__])
    ranks = read_ranks(ranks_path or vocabulary_path())
    shared = encoded.sparkSession.sparkContext.broadcast([t for t, _ in sorted(ranks.items(), key=lambda x: x[1])])
    base = encoded.drop(into)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in words.slices(batch, column):
                texts = [decode_ids(ids, shared.value) for ids in part.column(column).to_pylist()]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.binary())], names=[*part.schema.names, into])

    return base.mapInArrow(run, T.StructType([*base.schema.fields, T.StructField(into, T.BinaryType())]))
