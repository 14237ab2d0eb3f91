"""Quality rules from word statistics and from how a public tokeniser cuts a text.

A tokeniser trained on ordinary text spends few tokens on text like it. Text of symbol
noise, broken encodings or endless repeats shows in characters per token, in the share of
tokens that are broken pieces of characters, and in the entropy of the tokens. Each
language or script has its own band for these; a text outside of it is rejected. Of a script
for which the tokeniser has hardly any tokens, clean text falls to pieces just like noise, so
words of such scripts are left out of this judgement.
"""

from __future__ import annotations

import re
import sys
import unicodedata
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from autolot.llm import byte_bpe, words
from autolot.llm.byte_bpe import encoder_of
from autolot.session import ship_with_tasks

SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
WINDOW = 5
MEASURES = ("n_words", "word_chars", "word_bytes", "n_symbols", "n_dup_lines", "n_repeat_words", "n_tokens", "n_fallback",
            "judged_chars", "judged_bytes", "judged_symbols", "judged_tokens", "judged_fallback")


@dataclass(frozen=True)
class Band:
    """What a text of one language or script may measure; letters are characters that aren't SYMBOLS."""

    min_letters_per_token: float
    max_letters_per_token: float = 12.0
    max_fallback_share: float = 0.25
    min_entropy: float = 0.35


# Set well below what ordinary text of each language measures with the default vocabulary.
LANGUAGES = {"en": Band(1.85), "de": Band(1.9), "es": Band(1.75), "fr": Band(1.7)}
# For other languages, by mean bytes per character: Latin; Greek, Cyrillic, Arabic and the like; the rest.
SCRIPTS = ((1.5, Band(1.5)), (2.5, Band(0.7, max_fallback_share=0.6)), (4.1, Band(0.2, max_fallback_share=0.95)))
# Shorter texts vary too much to be judged by their tokens.
MIN_TOKENS = 60
# A script with fewer tokens than this in the vocabulary is cut into bytes.
MIN_SCRIPT_TOKENS = 30


def per_text(offsets: np.ndarray, marks: np.ndarray) -> np.ndarray:
    """How many marked bytes each text has."""
    sums = np.concatenate([[0], np.cumsum(marks, dtype=np.int64)])
    return sums[offsets[1:]] - sums[offsets[:-1]]


def word_measures(data: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
    """Word, symbol, repeated line and repeated word counts of each text."""
    n = len(offsets) - 1
    text_of, starts, ends = words.spans(data, offsets)
    characters = ((data & 0xC0) != 0x80) & ~words.IS_SPACE[data]
    out = {"n_words": np.bincount(text_of, minlength=n), "word_chars": per_text(offsets, characters),
           "word_bytes": per_text(offsets, ~words.IS_SPACE[data]), "n_symbols": per_text(offsets, SYMBOLS[data])}

    breaks = np.flatnonzero(data == 10)
    line_starts = np.unique(np.concatenate([offsets[:-1], breaks + 1]))
    line_starts = line_starts[line_starts < len(data)]
    worded = np.unique(np.searchsorted(line_starts, starts, "right") - 1)
    begins = line_starts[worded]
    line_text = np.searchsorted(offsets, begins, "right") - 1
    next_break = np.append(breaks, len(data))[np.searchsorted(breaks, begins)]
    line = words.hashes(data, begins, np.minimum(next_break, offsets[line_text + 1]))
    _, first = np.unique(words.mix(line + line_text.astype(np.uint64) * np.uint64(words.BASE)), return_index=True)
    later = np.ones(len(line), bool)
    later[first] = False
    out["n_dup_lines"] = np.bincount(line_text[later], minlength=n)

    at, run = words.runs(text_of, words.hashes(data, starts, ends), WINDOW)
    _, which, count = np.unique(words.mix(run + text_of[at].astype(np.uint64) * np.uint64(words.BASE)), return_inverse=True, return_counts=True)
    found = at[count[which] > 1]
    cover = np.zeros(len(text_of) + 1, np.int64)
    np.add.at(cover, found, 1)
    np.add.at(cover, found + WINDOW, -1)
    out["n_repeat_words"] = np.bincount(text_of[np.cumsum(cover)[:-1] > 0], minlength=n)
    return out


def script(character: str) -> str | None:
    """The script of a letter or of a sign that belongs to one; styled forms count as the plain letter."""
    if unicodedata.category(character) not in ("Lu", "Ll", "Lt", "Lo", "Mn", "Mc"):
        return None
    name = unicodedata.name(unicodedata.normalize("NFKC", character)[0], "").split(" ")[0]
    return None if name in ("", "COMBINING", "VARIATION") else name


def unfamiliar_letters(tokens: list[bytes]) -> str:
    """All letters of the scripts that hardly any token is written in."""
    known = Counter(name for t in tokens for name in {script(c) for c in t.decode("utf-8", "ignore") if c > "\x7f"})
    return "".join(c for c in map(chr, range(0x80, sys.maxunicode + 1)) if (name := script(c)) and name != "LATIN" and known[name] < MIN_SCRIPT_TOKENS)


def familiar_part(text: str | None, unfamiliar: frozenset[str]) -> str | None:
    """The text without words of unfamiliar letters; nothing if they are most of its characters."""
    if not text or text.isascii() or unfamiliar.isdisjoint(set(text)):
        return text
    found = text.split()
    if 2 * sum(c in unfamiliar for c in text) > sum(map(len, found)):
        return ""
    return " ".join(w for w in found if unfamiliar.isdisjoint(w))


def entropies(ids: list[np.ndarray]) -> np.ndarray:
    """Entropy of each text's tokens in bits, as a share of the most that so many tokens can have (1 below two tokens)."""
    sizes = np.array([len(x) for x in ids], np.int64)
    if not sizes.sum():
        return np.ones(len(ids))
    tokens = np.sort((np.repeat(np.arange(len(ids)), sizes) << 32) | np.concatenate(ids).astype(np.int64))
    first = np.flatnonzero(np.concatenate([[True], tokens[1:] != tokens[:-1]]))
    counts = np.diff(np.append(first, len(tokens)))
    spent = np.bincount(tokens[first] >> 32, counts * np.log2(counts), len(ids))
    return np.where(sizes < 2, 1.0, 1 - spent / np.maximum(sizes * np.log2(np.maximum(sizes, 2)), 1))


def measure(docs: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """Add `measures`, a struct of word and tokeniser statistics of the whole text.

    Null and empty texts have zero counts and entropy 1. Other columns stay.
    """
    ship_with_tasks(words, byte_bpe, sys.modules[__name__])
    ranks = byte_bpe.read_ranks(ranks_path or byte_bpe.vocabulary_path())
    shared = docs.sparkSession.sparkContext.broadcast({"ranks": ranks})
    letters = unfamiliar_letters(byte_bpe.Vocabulary(ranks).tokens)
    base = docs.drop("measures")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, unfamiliar = encoder_of(shared.value), frozenset(letters)
        broken = np.array([t.decode("utf-8", "replace").encode() != t for t in encoder.vocabulary.tokens])
        for batch in batches:
            for part in words.slices(batch, "text"):
                found = word_measures(*words.buffers(part.column("text")))
                texts = part.column("text").to_pylist()
                ids = [np.frombuffer(x, "<u4") for x in encoder.encode(texts)]
                found["n_tokens"] = np.array([len(x) for x in ids])
                found["n_fallback"] = np.array([np.count_nonzero(broken[x]) for x in ids])
                found |= {f"judged_{k}": found[name].copy() for k, name in
                          (("chars", "word_chars"), ("bytes", "word_bytes"), ("symbols", "n_symbols"), ("tokens", "n_tokens"), ("fallback", "n_fallback"))}
                spread = entropies(ids)
                judged_spread = spread.copy()
                for i, text in enumerate(texts):
                    rest = familiar_part(text, unfamiliar)
                    if rest is not text:
                        judged = np.frombuffer(encoder.encode([rest])[0], "<u4")
                        plain = rest.replace(" ", "")
                        found["judged_chars"][i], found["judged_bytes"][i] = len(plain), len(plain.encode())
                        found["judged_symbols"][i] = len(re.findall(r"[#*$%&|<>]", plain))
                        found["judged_tokens"][i], found["judged_fallback"][i] = len(judged), np.count_nonzero(broken[judged])
                        judged_spread[i] = entropies([judged])[0]
                columns = [pa.array(found[k].astype(np.int64)) for k in MEASURES] + [pa.array(spread), pa.array(judged_spread)]
                struct = pa.StructArray.from_arrays(columns, names=[*MEASURES, "entropy", "judged_entropy"])
                yield pa.RecordBatch.from_arrays([*part.columns, struct], names=[*part.schema.names, "measures"])

    fields = [T.StructField(k, T.LongType()) for k in MEASURES] + [T.StructField(k, T.DoubleType()) for k in ("entropy", "judged_entropy")]
    return base.mapInArrow(run, T.StructType([*base.schema.fields, T.StructField("measures", T.StructType(fields))]))


def within(band: Band) -> Column:
    """Whether the measured text lies in the band."""
    m = lambda name: F.col(f"measures.{name}")
    letters = (m("judged_chars") - m("judged_symbols")) / m("judged_tokens")
    return letters.between(band.min_letters_per_token, band.max_letters_per_token) & (m("judged_fallback") / m("judged_tokens") <= band.max_fallback_share) & (
        m("judged_entropy") >= band.min_entropy)


def judge(measured: DataFrame, min_words: int = 10, max_repeat_percent: int = 20) -> DataFrame:
    """Add base_failed (too few words, or too many in repeated five-word runs) and kept.

    A text is kept if it doesn't fail on its words and its tokens are within the band of
    its language (column lang, if there is one) or else of its script. Words of scripts that
    the vocabulary hardly has tokens for are judged by the word rules alone.
    """
    m = lambda name: F.col(f"measures.{name}")
    failed = (m("n_words") < min_words) | (100 * m("n_repeat_words") > max_repeat_percent * m("n_words"))
    width = m("judged_bytes") / m("judged_chars")
    fits = F.when(m("judged_tokens") < MIN_TOKENS, True)
    for name, band in LANGUAGES.items() if "lang" in measured.columns else ():
        fits = fits.when(F.col("lang") == name, within(band))
    for widest, band in SCRIPTS:
        fits = fits.when(width < widest, within(band))
    return measured.withColumns({"base_failed": failed, "kept": ~failed & fits.otherwise(False)})
