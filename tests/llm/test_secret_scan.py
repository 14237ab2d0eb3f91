"""All credentials in these tests are made up."""

import random
import re

import numpy as np
import pyarrow as pa

from autolot.llm import queries, secret_scan, words

ODD = [None, "", "password: hunter2x", 'API_KEY = "abcdefg"', "token: ab", "apikey:'x.y.z-1'", "ToKeN=é", "secret" + " " * 900 + "=" + " " * 700 + "abcdef",
       "AKIA" + "A1" * 8, "AKIA" + "A1" * 7, "0123456789abcdef01234567", "0123456789abcdef0123456g", "f" * 5000, "é" * 700 + "passwd=ünot pass secret:okokokok",
       "token=secret=abcdefgh", "AKIAAKIA" + "Z9" * 10 + " password:\nabcdefgh", "xoxb-" + "1a" * 12, "ghp_" + "aB3" * 12, "eyJab.eyJcd.ef",
       "-----BEGIN RSA PRIVATE KEY-----\nAbCd\n-----END RSA PRIVATE KEY-----"]


# The three general kinds, written out: pattern, group that counts, and its least length.
GENERAL = {"assign": (r"""([pP][aA][sS][sS][wW][oO][rR][dD]|[pP][aA][sS][sS][wW][dD]|[sS][eE][cC][rR][eE][tT]|[tT][oO][kK][eE][nN]|[aA][pP][iI]_?[kK][eE][yY])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
           "access": ("AKIA[A-Z0-9]+", 0, 20), "hex": ("[0-9a-f]+", 0, 24)}


def test_general_kinds_fold_ascii_letters_only(spark):
    texts = ["ſecret=abcdefgh", "ſecret=abcdefgh password=abcdefgh", "toKen=abcdefgh", "toKEN='abcdefgh' secret: ab", *[t or "" for t in ODD]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in secret_scan.scan(docs).collect():
        want = {(m.start(), kind, m.end()) for kind, (pattern, part, least) in GENERAL.items() for m in re.finditer(pattern, r.text) if len(m[part]) >= least}
        assert {(s.start, s.kind, s.end) for s in r.secrets if s.kind in GENERAL} == want


def expected(text):
    return [(m.start(), k, m.end()) for k, r in enumerate(secret_scan.RULES) for m in re.finditer(r.pattern, text or "") if len(m[r.part]) >= r.min_chars]


def test_spans_match_the_patterns(spark):
    docs = spark.createDataFrame([(i, t, "kept") for i, t in enumerate([*ODD, ODD[2]])], "doc_id long, text string, secrets string")
    rows = secret_scan.scan(docs).collect()
    kinds = [r.kind for r in secret_scan.RULES]
    got = {r.doc_id: [(s.start, kinds.index(s.kind), s.end) for s in r.secrets] for r in rows}
    assert got == {i: sorted(expected(t)) for i, t in enumerate([*ODD, ODD[2]])}
    assert secret_scan.scan(docs.limit(0)).count() == 0


def test_triggers_agree_with_the_regex_module_on_random_text():
    rng = random.Random(7)
    parts = ["pass", "word", "secret", "token", "api", "_", "key", ":", "=", " ", '"', "AKIA", "ABC123", "a1b2c3", "deadbeef", "\n", ",", "é", "xoxb-", "ghp_"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(60))) for _ in range(3000)]
    found = secret_scan.triggered(*words.buffers(pa.array(texts)), secret_scan.compile_rules(secret_scan.RULES))
    want = [sum(1 << k for k, r in enumerate(secret_scan.RULES) if re.search(r.trigger, t)) for t in texts]
    assert found.tolist() == want and np.count_nonzero(want) > 300


def test_sample_documents(spark, sf001):
    texts = {r.doc_id: r.text for r in queries.documents(spark, sf001).collect()}
    rows = queries.secret_spans(spark, sf001).collect()
    assert sum(r.n_assign + r.n_access + r.n_hex for r in rows) > 10
    for r in rows:
        found = sorted(expected(texts[r.doc_id]))
        assert [r.n_assign, r.n_access, r.n_hex] == [sum(k == n for _, k, _ in found) for n in range(3)]
        assert r.spans == ",".join(f"{secret_scan.RULES[k].kind}:{a}:{b}" for a, k, b in found)
