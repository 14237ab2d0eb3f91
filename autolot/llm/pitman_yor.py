"""A hierarchical Pitman-Yor language model, trained and applied in blocks of documents.

The root restaurant serves all words. Every word of the corpus has a restaurant of its own
for the words that follow it, and all of these share the root as their parent. For the most
frequent words a new table there is a customer of the root, and all are seated together. The
restaurants of the other words are small, so each is seated whole in one task, once the root
is finished; to the root, each of their customers has a table of its own.

A block of documents is stored once, as numbers into the sorted words of the block. It asks
for what the model knows about its words and word pairs; requests go to the task that holds
a word's share of the corpus. There all customers are seated anew, again and again, by Gibbs
sampling, and every kept sample of the seating is sent back to the blocks that asked. These
then send the tokens that follow rarer words to the tasks that hold those words' restaurants,
and get back their share of each text's score. A text's probability is that of its tokens,
each averaged over the samples.
"""

from __future__ import annotations

import sys
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from autolot.llm import words
from autolot.session import checkpoint_dir, new_work_dir, ship_with_tasks

END = np.uint64(0)
BLOCK_BYTES = 12_000_000
WORDS_PER_BUCKET = 250_000
# Tokens after rarer words that one task handles at a time.
FOLLOWERS_PER_BUCKET = 1_500_000
# Dishes with more customers get their tables by an approximation that is the better the more there are.
EXACT = 200
DRAWN_AT_ONCE = 4_000_000
BLOCKS = "block long, doc_ids binary, lengths binary, held_out binary, tokens binary, words binary, frequent array<struct<word:long,n:long>>"
REQUESTS = "bucket int, block long, words binary, counts binary, pair_word binary, pair_context binary, pair_counts binary"
REPLIES = "block long, bucket int, counts binary, customers binary, tables binary, pair_counts binary, pair_tables binary, totals array<long>"
TEXTS = "array<struct<doc_id:long,held_out:boolean,n_tokens:long,n_known:long,base_score:double,score:double>>"
FOLLOWERS = f"bucket int, block long, contexts binary, context_pairs binary, words binary, chances binary, pair_word binary, pair_tokens binary, text_of binary, texts {TEXTS}"
SHARES = f"block long, shares binary, texts {TEXTS}"
TEXTS_TYPE = pa.list_(pa.struct([("doc_id", pa.int64()), ("held_out", pa.bool_()), ("n_tokens", pa.int64()), ("n_known", pa.int64()),
                                 ("base_score", pa.float64()), ("score", pa.float64())]))


@dataclass(frozen=True)
class Model:
    """Size and parameters: discounts and concentrations of the root and of the other restaurants.

    The restaurants of up to `contexts` words are seated together with the root, those of all others after it.
    The seatings of the first `rounds` aren't kept; `samples` of them follow.
    """

    contexts: int = 65536
    samples: int = 3
    rounds: int = 8
    root_discount: float = 0.8
    root_concentration: float = 1.0
    discount: float = 0.75
    concentration: float = 1.0


def pack(numbers: np.ndarray, kind: str = "<u4") -> bytes:
    """Numbers as compressed bytes, those of equal weight together."""
    flat = np.ascontiguousarray(numbers, dtype=kind).ravel()
    return zlib.compress(flat.view(np.uint8).reshape(-1, flat.itemsize).T.tobytes(), 1)


def unpack(packed: bytes, kind: str = "<u4") -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(zlib.decompress(packed), np.uint8).reshape(size, -1).T).view(kind).ravel()


def pack_sorted(hashes: np.ndarray) -> bytes:
    """Sorted hashes as packed steps, which have fewer bytes than the hashes."""
    return pack(np.diff(hashes, prepend=np.uint64(0)), "<u8")


def unpack_sorted(packed: bytes) -> np.ndarray:
    return np.cumsum(unpack(packed, "<u8"), dtype=np.uint64)


def text_blocks(batches: Iterator[pa.RecordBatch], model: Model) -> Iterator[pa.RecordBatch]:
    """Documents as numbers into their block's sorted word hashes, each text closed by END."""
    task, n = TaskContext.get().partitionId(), 0
    for batch in batches:
        for part in words.slices(batch, "text", BLOCK_BYTES):
            data, offsets = words.buffers(part.column("text"))
            text_of, starts, ends = words.spans(data, offsets)
            hashed = np.maximum(words.hashes(words.LOWER[data], starts, ends), np.uint64(1))
            lengths = np.bincount(text_of, minlength=part.num_rows) + 1
            stream = np.insert(hashed, np.cumsum(lengths - 1), END)
            vocabulary, tokens = np.unique(stream, return_inverse=True)
            ids = ["" if x is None else str(x) for x in part.column("doc_id").to_pylist()]
            held_out = np.array([zlib.crc32(x.encode()) % 10 == 0 for x in ids])
            counts = np.bincount(tokens[np.repeat(~held_out, lengths)], minlength=len(vocabulary))
            common = np.argsort(-counts, kind="stable")[: 2 * model.contexts]
            frequent = [{"word": w, "n": c} for w, c in zip(vocabulary[common].view(np.int64).tolist(), counts[common].tolist()) if c]
            doc_ids = part.column("doc_id").cast(pa.int64()).fill_null(2**63 - 1).to_numpy()
            row = [task << 32 | n, pack(doc_ids, "<i8"), pack(lengths), pack(held_out, "<u1"), pack(tokens), vocabulary.tobytes(), frequent]
            kinds = [pa.int64(), *[pa.binary()] * 5, pa.list_(pa.struct([("word", pa.int64()), ("n", pa.int64())]))]
            yield pa.RecordBatch.from_arrays([pa.array([x], k) for x, k in zip(row, kinds)],
                                             names=["block", "doc_ids", "lengths", "held_out", "tokens", "words", "frequent"])
            n += 1


class Block:
    """A stored block of documents and its distinct pairs of a context and a following word."""

    def __init__(self, row: dict, contexts: np.ndarray):
        self.words = np.frombuffer(row["words"], np.uint64)
        self.tokens, self.lengths = unpack(row["tokens"]).astype(np.int64), unpack(row["lengths"]).astype(np.int64)
        self.held_out = unpack(row["held_out"], "<u1").astype(bool)
        training = np.repeat(~self.held_out, self.lengths)
        self.counts = np.bincount(self.tokens[training], minlength=len(self.words))
        # The word before a text is the END of another one.
        self.before = np.concatenate([np.searchsorted(self.words, [END]), self.tokens[:-1]])
        at = np.minimum(np.searchsorted(contexts, self.words), len(contexts) - 1)
        self.context = np.where(contexts[at] == self.words, at, -1)[self.before]
        self.paired = np.flatnonzero(self.context >= 0)
        key = self.tokens[self.paired] * len(contexts) + self.context[self.paired]
        self.pairs, self.pair_of = np.unique(key, return_inverse=True)
        self.pair_counts = np.bincount(self.pair_of[training[self.paired]], minlength=len(self.pairs))

    def edges(self, n_buckets: int) -> np.ndarray:
        """Where the share of each bucket starts in the sorted words; a bucket is a range of hashes."""
        return np.searchsorted((self.words >> np.uint64(32)) * np.uint64(n_buckets) >> np.uint64(32), np.arange(n_buckets + 1))


def seatings_by_tables(discount: float) -> np.ndarray:
    """Log of the weight of all ways to seat n customers at t tables, by n and t, up to EXACT customers."""
    out = np.full((EXACT + 1, EXACT + 1), -np.inf)
    out[0, 0] = 0
    with np.errstate(divide="ignore"):
        for n in range(EXACT):
            t = np.arange(1, n + 2)
            out[n + 1, 1 : n + 2] = np.logaddexp(out[n, : n + 1], out[n, 1 : n + 2] + np.log(np.maximum(n - discount * t, 0)))
    return out


def reseated(counts: np.ndarray, discount: float, new_table: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Tables of each dish after all of its customers have sat down anew.

    A customer takes a new table with weight `new_table`, or one with n customers with weight
    n - discount. The number of tables is drawn at once, from the distribution to which moving
    one customer after another leads.
    """
    tables = (counts > 0).astype(np.int64)
    seatings = seatings_by_tables(discount)
    order = np.argsort(counts, kind="stable")
    edges = np.searchsorted(counts[order], np.arange(2, EXACT + 2))
    for n, i, j in zip(range(2, EXACT + 1), edges, edges[1:]):
        for k in range(i, j, DRAWN_AT_ONCE // n):
            dish = order[k : min(j, k + DRAWN_AT_ONCE // n)]
            weight = seatings[n, 1 : n + 1] + np.log(new_table[dish])[:, None] * np.arange(1, n + 1)
            up_to = np.cumsum(np.exp(weight - weight.max(axis=1, keepdims=True)), axis=1)
            tables[dish] = 1 + (up_to[:, :-1] < rng.random((len(dish), 1)) * up_to[:, -1:]).sum(axis=1)
    dish = order[edges[-1] :]
    if len(dish):
        # Tables are a Poisson number of groups whose sizes add up to n; x is the log of 1 - z, where their generating function has the mean n.
        n, weight = counts[dish].astype(float), new_table[dish]
        low, high = np.full(len(dish), -700.0), np.zeros(len(dish))
        for _ in range(60):
            x = (low + high) / 2
            more = np.log(weight) + np.log(-np.expm1(np.minimum(x, -1e-300))) + (discount - 1) * x > np.log(n)
            low, high = np.where(more, x, low), np.where(more, high, x)
        mean = weight / discount * -np.expm1(discount * low)
        share = np.clip(n / (1 + (1 - discount) * -np.expm1(low) * np.exp(-low)) / mean, 1e-6, 1)
        tries = np.ceil(mean / share)
        tables[dish] = np.minimum(1 + rng.binomial(tries.astype(np.int64), np.minimum(mean / tries, 1)), counts[dish])
    return tables


def seat(table: pa.Table, model: Model, sizes: np.ndarray, n_buckets: int) -> pa.Table:
    """Sample the seating of all words of a bucket and answer the blocks that ask about them.

    `sizes` holds the customers of each context's restaurant over all buckets.
    """
    n_contexts = len(sizes)
    rows = sorted(table.to_pylist(), key=lambda r: r["block"])
    asked = [unpack_sorted(r["words"]) for r in rows]
    vocabulary, word_of = np.unique(np.concatenate(asked), return_inverse=True)
    counts = np.bincount(word_of, np.concatenate([unpack(r["counts"]) for r in rows]), len(vocabulary)).astype(np.int64)
    parts = np.split(word_of, np.cumsum([len(a) for a in asked])[:-1])
    keys = [p[unpack(r["pair_word"]).astype(np.int64)] * n_contexts + unpack(r["pair_context"]) for p, r in zip(parts, rows)]
    pairs, pair_of = np.unique(np.concatenate(keys), return_inverse=True)
    pair_counts = np.bincount(pair_of, np.concatenate([unpack(r["pair_counts"]) for r in rows]), len(pairs)).astype(np.int64)
    pair_parts = np.split(pair_of, np.cumsum([len(k) for k in keys])[:-1])
    word, context = pairs // n_contexts, pairs % n_contexts

    rng = np.random.default_rng(rows[0]["bucket"])
    sums = lambda of, values, n: np.bincount(of, values, n).astype(np.int64)
    alone = counts - sums(word, pair_counts, len(vocabulary))
    pair_tables = (pair_counts > 0).astype(np.int64)
    tables = (counts > 0).astype(np.int64)
    seatings = []
    for step in range(model.rounds + model.samples):
        customers = alone + sums(word, pair_tables, len(vocabulary))
        # Words are dealt out at random, so a bucket's share stands for the whole restaurant.
        root_base = (model.root_concentration + model.root_discount * n_buckets * tables.sum()) / (1 + n_buckets * np.count_nonzero(counts))
        tables = reseated(customers, model.root_discount, np.full(len(customers), root_base), rng)
        if step >= model.rounds:
            seatings.append((customers, tables, pair_tables))
        chance = (np.maximum(customers - model.root_discount * tables, 0) + root_base) / max(1, n_buckets * customers.sum())
        # The same goes for a context's words; one with few of them has no more tables than customers.
        weight = model.concentration + model.discount * np.minimum(n_buckets * sums(context, pair_tables, n_contexts), sizes)
        pair_tables = reseated(pair_counts, model.discount, weight[context] * chance[word], rng)
    each = lambda k, part: pack(np.stack([s[k][part] for s in seatings]))
    totals = [counts.sum(), np.count_nonzero(counts), *(s[k].sum() for k in (0, 1) for s in seatings), *sums(context, pair_counts, n_contexts),
              *np.concatenate([sums(context, s[2], n_contexts) for s in seatings])]
    out = [(r["block"], r["bucket"], pack(counts[p]), each(0, p), each(1, p), pack(pair_counts[q]), each(2, q), None) for r, p, q in zip(rows, parts, pair_parts)]
    out[0] = (*out[0][:-1], [int(x) for x in totals])
    kinds = [pa.int64(), pa.int32(), *[pa.binary()] * 5, pa.list_(pa.int64())]
    return pa.table([pa.array(c, k) for c, k in zip(zip(*out), kinds)], names=["block", "bucket", "counts", "customers", "tables", "pair_counts", "pair_tables", "totals"])


def block_scores(block: Block, replies: list[dict], totals: np.ndarray, model: Model, n_contexts: int) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Known tokens, base score and model score of each text of a block.

    The model score leaves out the tokens after rarer words that were seen in training. These
    are returned too, with the root's probability of each word of the block.
    """
    s = model.samples
    replies = sorted(replies, key=lambda r: r["bucket"])
    gather = lambda name: np.concatenate([unpack(r[name]) for r in replies])
    samples = lambda name: np.concatenate([unpack(r[name]).reshape(s, -1) for r in replies], axis=1).astype(float)
    n, v = totals[:2]
    root_customers, root_tables = totals[2 : 2 + s, None], totals[2 + s : 2 + 2 * s, None]
    of_context = totals[2 + 2 * s :].reshape(s + 1, n_contexts)
    counts = gather("counts")
    root = np.maximum(samples("customers") - model.root_discount * samples("tables"), 0) + (model.root_concentration + model.root_discount * root_tables) / (v + 1)
    root /= model.root_concentration + root_customers
    by_root = root.mean(axis=0)
    chance = by_root[block.tokens]
    if len(block.paired):
        context = block.context[block.paired]
        seated = np.maximum(gather("pair_counts") - model.discount * samples("pair_tables"), 0)[:, block.pair_of]
        parent = (model.concentration + model.discount * of_context[1:, context]) * root[:, block.tokens[block.paired]]
        chance[block.paired] = ((seated + parent) / (model.concentration + of_context[0, context])).mean(axis=0)
    base = np.log10((counts + 0.1) / (n + 0.1 * (v + 1)))[block.tokens]
    first = np.cumsum(block.lengths) - block.lengths
    rarer = (block.context < 0) & (counts > 0)[block.before]
    own = np.where(rarer, 0, np.log10(chance))
    return [np.add.reduceat(x, first) for x in ((counts > 0)[block.tokens].astype(np.int64), base, own)], np.flatnonzero(rarer), by_root


def followers(block: Block, number: int, rarer: np.ndarray, by_root: np.ndarray, texts: pa.Array, n_buckets: int) -> pa.Table:
    """The tokens of a block that follow rarer words, for the tasks that hold these words' restaurants.

    `texts` goes along in the first row.
    """
    pairs, pair_of = np.unique(block.before[rarer] * len(block.words) + block.tokens[rarer], return_inverse=True)
    context, word = pairs // len(block.words), pairs % len(block.words)
    by_pair = np.argsort(pair_of, kind="stable")
    text = np.repeat(np.arange(len(block.lengths)), block.lengths)[rarer][by_pair]
    text_of = 2 * text + ~block.held_out[text]
    pair_tokens = np.bincount(pair_of, minlength=len(pairs))
    edges = np.searchsorted(context, block.edges(n_buckets))
    token_edges = np.concatenate([[0], np.cumsum(pair_tokens)])[edges]
    out = []
    for b, (i, j, k, m) in enumerate(zip(edges, edges[1:], token_edges, token_edges[1:])):
        if i < j or b == 0:
            own, n = np.unique(context[i:j], return_counts=True)
            next_words, pair_word = np.unique(word[i:j], return_inverse=True)
            out.append((b, number, pack_sorted(block.words[own]), pack(n), pack_sorted(block.words[next_words]), pack(by_root[next_words], "<f4"),
                        pack(pair_word), pack(pair_tokens[i:j]), pack(text_of[k:m])))
    columns = [pa.array(c, t) for c, t in zip(zip(*out), [pa.int32(), pa.int64(), *[pa.binary()] * 7])]
    columns.append(pa.array([texts.to_pylist(), *[None] * (len(out) - 1)], TEXTS_TYPE))
    return pa.table(columns, names=["bucket", "block", "contexts", "context_pairs", "words", "chances", "pair_word", "pair_tokens", "text_of", "texts"])


def seat_followers(table: pa.Table, model: Model) -> pa.Table:
    """Sample the seating of rarer words' restaurants and add up what their customers' tokens give each text."""
    rows = sorted(table.to_pylist(), key=lambda r: r["block"])
    pair_word = [unpack(r["pair_word"]) for r in rows]
    asked = np.concatenate([unpack_sorted(r["contexts"]) for r in rows])
    known, context_of = np.unique(np.repeat(asked, np.concatenate([unpack(r["context_pairs"]) for r in rows])), return_inverse=True)
    # Hashes are spread evenly, so their mixture tells pairs of different contexts apart as well.
    words_after = np.concatenate([unpack_sorted(r["words"])[w] for r, w in zip(rows, pair_word)])
    mixed = known[context_of] * np.uint64(0x9E3779B97F4A7C15) + words_after
    pairs, first, pair_of = np.unique(mixed, return_index=True, return_inverse=True)
    context, chance = context_of[first], np.concatenate([unpack(r["chances"], "<f4")[w] for r, w in zip(rows, pair_word)])[first].astype(float)
    pair_tokens, text_of = [unpack(r["pair_tokens"]) for r in rows], [unpack(r["text_of"]) for r in rows]
    token_pair = np.repeat(pair_of, np.concatenate(pair_tokens))
    counts = np.bincount(token_pair, np.concatenate(text_of) & 1, len(pairs)).astype(np.int64)

    rng = np.random.default_rng(rows[0]["bucket"])
    in_context = lambda values: np.bincount(context, values, len(known))
    tables, several = (counts > 0).astype(np.int64), np.flatnonzero(counts > 1)
    mean = np.zeros(len(pairs))
    for step in range(model.rounds + model.samples):
        weight = (model.concentration + model.discount * in_context(tables))[context[several]] * chance[several]
        tables[several] = reseated(counts[several], model.discount, weight, rng)
        if step >= model.rounds:
            mean += tables / model.samples
    new_table = (model.concentration + model.discount * in_context(mean))[context] * chance
    score = np.log10((counts - model.discount * mean + new_table) / (model.concentration + in_context(counts)[context]))[token_pair]
    parts = np.split(score, np.cumsum([len(t) for t in text_of])[:-1])
    shares = [pack(np.bincount(t >> 1, part), "<f4") for t, part in zip(text_of, parts)]
    return pa.table([pa.array([r["block"] for r in rows], pa.int64()), pa.array(shares, pa.binary()), pa.array([r["texts"] for r in rows], TEXTS_TYPE)],
                    names=["block", "shares", "texts"])


def add_shares(table: pa.Table, train_tokens: int) -> pa.Table:
    """The texts of a block with all shares of their scores."""
    texts = next(t for t in table.column("texts").to_pylist() if t is not None)
    score = np.array([t["score"] for t in texts])
    for packed in table.column("shares").to_pylist():
        share = unpack(packed, "<f4")
        score[: len(share)] += share
    rows = pa.Table.from_pylist(texts, pa.schema(list(TEXTS_TYPE.value_type))).drop_columns(["score"])
    return pa.table({**{c: rows.column(c) for c in ("doc_id", "held_out", "n_tokens", "n_known")},
                     "train_tokens": pa.array(np.full(len(texts), train_tokens)), "base_score": rows.column("base_score"), "score": score})


def most_frequent(counted: DataFrame, most: int) -> DataFrame:
    """Up to `most` rows with the greatest n; rows that tie for the last places are left out together.

    The driver gets how many rows have each n, which are few, rather than the top rows of every task.
    """
    with_n = sorted(((r.n, r["count"]) for r in counted.groupBy("n").count().collect()), reverse=True)
    taken, least = 0, 2**63 - 1
    for n, rows in with_n:
        taken += rows
        if taken > most:
            break
        least = n
    return counted.filter(F.col("n") >= least)


def score(docs: DataFrame, model: Model = Model()) -> DataFrame:
    """Score every whole text by a model of the documents that aren't held out.

    A tenth of the documents, by CRC-32 of the id, is held out. Tokens are words with A-Z in
    lower case, and one end per text; a null text has just its end. Returns doc_id, held_out,
    n_tokens, n_known (tokens seen in training), train_tokens, base_score (log10 by additive
    smoothing of single words) and score (log10 probability by the model). Documents need
    doc_id and text; a row without an id counts as one with the id "". If nothing is left to
    train on, all tokens are equally unknown.
    """
    ship_with_tasks(words, sys.modules[__name__])
    spark = docs.sparkSession
    checkpoint_dir(spark)
    folder = new_work_dir(spark, "language-model")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    blocks = stored(texts.mapInArrow(lambda batches: text_blocks(batches, model), BLOCKS), "blocks")
    counted = stored(blocks.select(F.explode("frequent").alias("f")).groupBy("f.word").agg(F.sum("f.n").alias("n")), "counts")
    found = np.array([(r.word, r.n) for r in most_frequent(counted, model.contexts).collect()] or [(0, 0)], np.int64)
    contexts, sizes = found[:, 0].copy().view(np.uint64), found[:, 1]
    order = np.argsort(contexts)
    contexts, sizes = contexts[order], sizes[order]
    n_words = blocks.agg(F.sum(F.length("words") / 8)).first()[0] or 0
    n_buckets = int(n_words // WORDS_PER_BUCKET) + 1

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                block = Block(row, contexts)
                edges = block.edges(n_buckets)
                word, context = block.pairs // len(contexts), block.pairs % len(contexts)
                pair_edges = np.searchsorted(word, edges)
                out = [(b, row["block"], pack_sorted(block.words[i:j]), pack(block.counts[i:j]), pack(word[k:m] - i), pack(context[k:m]), pack(block.pair_counts[k:m]))
                       for b, (i, j, k, m) in enumerate(zip(edges, edges[1:], pair_edges, pair_edges[1:])) if i < j]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), [pa.int32(), pa.int64(), *[pa.binary()] * 5])],
                                                 names=["bucket", "block", "words", "counts", "pair_word", "pair_context", "pair_counts"])

    requests = blocks.drop("frequent").mapInArrow(ask, REQUESTS)
    replies = stored(requests.groupBy("bucket").applyInArrow(lambda table: seat(table, model, sizes, n_buckets), REPLIES), "replies")
    # As many sums as the model has contexts and samples, whatever the input.
    sums = replies.select(F.posexplode("totals").alias("at", "n")).groupBy("at").agg(F.sum("n").alias("n")).orderBy("at").collect()
    totals = np.array([r.n for r in sums] or [0] * (2 + 2 * model.samples + (model.samples + 1) * len(contexts)), float)

    # Training tokens after rarer words are those that no context of the first kind has.
    n_followers = totals[0] - totals[2 + 2 * model.samples :][: len(contexts)].sum()
    n_shares = int(n_followers // FOLLOWERS_PER_BUCKET) + 1

    def finish(left: pa.Table, right: pa.Table) -> pa.Table:
        row = left.to_pylist()[0]
        block = Block(row, contexts)
        (known, base, own), rarer, by_root = block_scores(block, right.to_pylist(), totals, model, len(contexts))
        columns = [unpack(row["doc_ids"], "<i8"), block.held_out, block.lengths, known, base, own]
        texts = pa.StructArray.from_arrays([pa.array(c, f.type) for c, f in zip(columns, TEXTS_TYPE.value_type)], fields=list(TEXTS_TYPE.value_type))
        return followers(block, row["block"], rarer, by_root, texts, n_shares)

    asked = blocks.drop("frequent").groupBy("block").cogroup(replies.drop("totals").groupBy("block")).applyInArrow(finish, FOLLOWERS)
    shares = asked.groupBy("bucket").applyInArrow(lambda table: seat_followers(table, model), SHARES)
    scored = shares.groupBy("block").applyInArrow(lambda table: add_shares(table, int(totals[0])),
                                                  "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")
    return scored.withColumn("doc_id", F.nullif("doc_id", F.lit(2**63 - 1)))
