"""All personal data in these tests is made up."""

import hashlib
import re

from autolot.llm import queries, sanitise

PLAIN = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", "card": r"[0-9]([\x20-]?[0-9])+",
         "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}
ODD = [None, "", "a@b.c_d@e.f.", "x.y+z@mail-1.example.org, é@b.c a@b a@b..c", "1.2.3.4.5.6.7.8 256.1.1.1 01.002.3.255 1.2.3", "4111 1111 1111 1111", "4111-1111-1111-1112",
       "+1 (555) 010-9999 + 1 +12 +123456789012345678", "7" * 9000, "1." * 3000, "a" * 9000, "@" * 99, "🙂 a@b.cd 🙂 +49 30 1234567", "+4111111111111111", "a@b.c a@b.c", "0 0 0 0 0 0 0 0 0 0 0 0 0"]


def luhn(digits):
    total = sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits)))
    return total % 10 == 0


def expected(text):
    def ok(kind, value):
        digits = re.sub("[^0-9]", "", value)
        return {"email": True, "ip": kind != "ip" or all(int(p) <= 255 for p in value.split(".")), "card": 12 <= len(digits) <= 19 and luhn(digits),
                "phone": 9 <= len(digits) <= 15}[kind]
    return [(k, a, b) for a, _, b, k in sorted((m.start(), i, m.end(), k) for i, (k, p) in enumerate(PLAIN.items()) for m in re.finditer(p, text or "") if ok(k, m[0]))]


def test_odd_texts(spark):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate([*ODD, ODD[3]])], "doc_id long, text string, personal string").repartition(3)
    got = {r.doc_id: [tuple(s) for s in r.personal] for r in sanitise.personal_data(docs).collect()}
    assert got == {i: expected(t) for i, t in enumerate([*ODD, ODD[3]])}
    assert sanitise.personal_data(docs.limit(0)).count() == 0


def test_telling_words_and_sanitised_text(spark):
    around = ["call", "write", "ask for", "contact", "reach"]
    rows = [(i, f"Please {a} Quillfeather today {i} at quill@example.org or later.") for i, a in enumerate(around)]
    rows += [(10 + i, f"Please {around[i % 5]} the office today about number {i} or later, office hours apply.") for i in range(200)]
    rows += [(300 + i, "Brambleworth wrote from bram@example.org") for i in range(9)]  # copies of one text prove nothing
    rows += [(500, "quill@example.org"), (501, "Quillfeather alone is named here")]
    found = sanitise.personal_data(spark.createDataFrame(rows, "doc_id long, text string"))
    spans = {r.doc_id: [s.kind for s in r.personal] for r in found.collect()}
    assert all(spans[i] == ["term", "email"] for i in range(5))
    assert spans[500] == ["email"] and spans[501] == ["term"] and spans[10] == [] and spans[300] == ["email"]
    texts = {r.doc_id: r.text for r in sanitise.sanitised(found).collect()}
    assert texts[0] == "Please call [term] today 0 at [email] or later." and texts[10] == dict(rows)[10]


def test_names_of_rare_values_and_far_from_them(spark):
    fill = lambda i: " ".join(f"common{'abcdefghij'[(i * k) % 10]}word plain{'klmnopqrst'[(i + k) % 10]}text" for k in range(1, 20))
    rows = [(i, f"Thornapple opens text {i}. {fill(i)} {'now then'.split()[i]} {i} thorn@example.org") for i in range(2)]
    rows += [(10 + i, f"{fill(i)} {i} opens text now then") for i in range(3000)] + [(6, "Osierbank wrote from osier@example.org")]
    rows += [(i, f"Mallowfield {fill(7)} by mallow@example.org, copy") for i in (7, 8)]
    found = sanitise.personal_data(spark.createDataFrame(rows, "doc_id long, text string"))
    spans = {r.doc_id: [(s.kind, s.start) for s in r.personal] for r in found.filter("size(personal) > 0").collect()}
    assert {i: [k for k, _ in s] for i, s in spans.items()} == {0: ["term", "email"], 1: ["term", "email"], 6: ["email"], 7: ["email"], 8: ["email"]}
    assert spans[0][0] == ("term", 0)


def test_sample_documents(spark, sf001):
    texts = {r.doc_id: r.text for r in queries.documents(spark, sf001).collect()}
    rows = queries.personal_data_spans(spark, sf001).collect()
    assert {r.doc_id for r in rows} == set(texts) and sum(r.n_email + r.n_ip + r.n_card + r.n_phone for r in rows) > 50
    for r in rows:
        base = expected(texts[r.doc_id])
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [sum(k == kind for k, _, _ in base) for kind in PLAIN]
        joined = ",".join(f"{k}:{a}:{b}" for k, a, b in base)
        assert r.base_sha256 == hashlib.sha256(joined.encode()).hexdigest()
        assert set(joined.split(",")) <= set(r.spans.split(","))
