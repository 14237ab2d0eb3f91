from collections import Counter

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from autolot.llm import byte_bpe, queries, sanitise


def test_stages_keep_the_columns_and_take_effect(spark, sf001):
    docs = queries.documents(spark, sf001)
    columns, counts = docs.columns, [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf001).cache()
        assert docs.columns == columns
        assert docs.filter("n_chars != length(text)").count() == 0
        counts.append(docs.count())
    quality, lines, copies = counts[1:4]
    assert counts[0] > quality == lines > copies
    good = spark.read.parquet(f"{sf001}/labels.parquet").filter("quality = 1").join(queries.documents(spark, sf001), "doc_id")
    kept = corpus_pipeline.quality_rules(spark, good, sf001).count()
    assert kept > 0.95 * good.count()


def test_run_returns_tokenised_documents(spark, sf0001):
    tokens = byte_bpe.read_ranks(byte_bpe.vocabulary_path())
    of = {i: t for t, i in tokens.items()}
    rows = corpus_pipeline.run(spark, sf0001).collect()
    assert rows and max(Counter(r.doc_id for r in rows).values()) <= 3
    for r in rows:
        assert b"".join(of[i] for i in np.frombuffer(r.token_ids, "<u4").tolist()).decode() == r.text


def test_stages_keep_odd_rows_and_columns_of_any_name(spark, sf0001):
    docs = queries.documents(spark, sf0001).limit(40)
    odd = [(9001, None, "en", None, 0), (9002, "", None, "x", 0), (9003, "long words in a text " * 20_000, "en", "x", 420_000)]
    docs = docs.unionAll(docs.limit(3)).unionAll(spark.createDataFrame(odd, "doc_id long, text string, lang string, source string, n_chars long").select(docs.columns))
    names = ["kept", "base_failed", "measures", "n_dropped", "_key", "_taken", "_size", "_terms", "others", "node", "component"]
    docs = docs.select("*", *(F.concat(F.lit(f"{n} of "), "doc_id").alias(n) for n in names)).cache()
    for _, stage in corpus_pipeline.STAGES:
        out = stage(spark, docs, sf0001)
        assert out.columns[: len(docs.columns)] == docs.columns
        rows = out.select("doc_id", *names).collect()
        assert rows and all(r[n] == f"{n} of {r.doc_id}" for r in rows for n in names)
        assert stage(spark, docs.limit(0), sf0001).count() == 0
    found = sanitise.personal_data(docs)
    assert found.columns == [*docs.columns, "personal"]
    assert found.filter("_terms = concat('_terms of ', doc_id) and _key = concat('_key of ', doc_id)").count() == docs.count()
