import hashlib

import numpy as np
import pytest
import tiktoken

from autolot.llm import byte_bpe, queries

ODD = ["", " ", "a", "  two  spaces \n\n and\tlines\r\n ", "it's we'll don't", "naïve café ÀÉÎ 東京都 🙂🙂‍🔥 привет", "\x1c\x1d word\x1e x",
       "x" * 3001, "ab" * 700 + " " * 300 + "!?" * 400, "1234567890 ½ Ⅷ ² x2", "<|endoftext|>", " no break ​ zero", "a\x85b",
       "Ünïcödé'll", "don'T 'S 's", "ſ's ªº", "\u0000null"]


@pytest.fixture(scope="module")
def ranks():
    return byte_bpe.read_ranks(byte_bpe.vocabulary_path())


@pytest.fixture(scope="module")
def public(ranks):
    return tiktoken.Encoding("own", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_same_ids_as_the_public_library(ranks, public):
    encoder = byte_bpe.Encoder(byte_bpe.Vocabulary(ranks))
    got = [np.frombuffer(x, "<u4").tolist() for x in encoder.encode(ODD)]
    assert got == [public.encode_ordinary(t) for t in ODD]


def test_cache_overflow_changes_nothing(ranks, public, monkeypatch):
    monkeypatch.setattr(byte_bpe, "CACHED_CHUNKS", 5)
    encoder = byte_bpe.Encoder(byte_bpe.Vocabulary(ranks))
    for text in ODD:
        assert np.frombuffer(encoder.encode([text])[0], "<u4").tolist() == public.encode_ordinary(text)


def test_round_trip_keeps_other_columns_and_nulls(spark):
    docs = spark.createDataFrame([(i, t, "kept") for i, t in enumerate([*ODD, None, "same", "same"])], "doc_id long, text string, token_ids string")
    rows = byte_bpe.decode(byte_bpe.encode(docs)).collect()
    assert len(rows) == len(ODD) + 3
    assert all(bytes(r.decoded) == (r.text or "").encode() for r in rows)
    assert byte_bpe.encode(docs.limit(0)).count() == 0


def test_sample_documents(spark, sf0001, public):
    texts = {r.doc_id: r.text or "" for r in queries.documents(spark, sf0001).collect()}
    for r in queries.token_ids_round_trip(spark, sf0001).collect():
        ids = public.encode_ordinary(texts[r.doc_id])
        assert (r.n_tokens, r.ids_sha256) == (len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest())
        assert r.decoded_sha256 == hashlib.sha256(texts[r.doc_id].encode()).hexdigest()
