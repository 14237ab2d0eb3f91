import re
from collections import Counter

from autolot.llm import byte_bpe, fertility, queries

ODD = [None, "", " \n ", "one", "a a a a a a a", "x y z\nx y z\n\nx y z \n", "# $ %% é|é <b> \t\n\r\n#", "a b c d e f a b c d e g", "日本語の文章です。" * 30, "naïve " * 40]


def brute_force(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
    covered = {i + k for i in range(len(words) - 4) if runs[tuple(words[i : i + 5])] > 1 for k in range(5)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


def measured(row):
    m = row.measures
    return m.n_words, m.word_chars, m.n_symbols, m.n_dup_lines, m.n_repeat_words


def test_odd_texts_match_brute_force(spark):
    docs = spark.createDataFrame([(i, t, "mine") for i, t in enumerate([*ODD, *ODD])], "doc_id long, text string, measures string")
    rows = fertility.judge(fertility.measure(docs)).collect()
    assert {r.doc_id: measured(r) for r in rows} == {i: brute_force(t) for i, t in enumerate([*ODD, *ODD])}
    assert fertility.judge(fertility.measure(docs.limit(0))).count() == 0


def test_sample_matches_brute_force_and_keeps_good_documents(spark, sf001):
    texts = {r.doc_id: r.text for r in queries.documents(spark, sf001).collect()}
    encoder = byte_bpe.Encoder(byte_bpe.Vocabulary(byte_bpe.read_ranks(byte_bpe.vocabulary_path())))
    good = {r.doc_id: r.quality for r in spark.read.parquet(f"{sf001}/labels.parquet").collect()}
    verdicts = Counter()
    for r in queries.text_quality(spark, sf001).collect():
        want = brute_force(texts[r.doc_id])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want
        assert r.base_failed == (want[0] < 10 or 100 * want[4] > 20 * want[0])
        assert r.n_tokens == len(encoder.encode([texts[r.doc_id]])[0]) // 4
        verdicts[good.get(r.doc_id), r.base_failed, r.kept] += 1
    assert verdicts[1, False, False] == 0
    assert verdicts[0, False, False] > 3 * verdicts[0, False, True]


def test_symbol_noise_is_rejected_and_plain_text_kept(spark):
    plain = "The quick brown fox jumps over the lazy dog while seven wizards quietly mix a strange potion in the old kitchen near the river and nobody notices them. " + \
        "Later that evening a letter arrives from the city, telling everyone about the harvest, the weather and the price of bread this winter."
    noise = " ".join(f"{w}{'*#$%'[i % 4] * 3}" for i, w in enumerate(plain.split()))
    rows = spark.createDataFrame([(1, plain, "en"), (2, noise, "en"), (3, plain, None), (4, noise, None)], "doc_id long, text string, lang string")
    assert {r.doc_id: r.kept for r in fertility.judge(fertility.measure(rows)).collect()} == {1: True, 2: False, 3: True, 4: False}


def test_clean_text_in_scripts_without_tokens_is_kept(spark):
    clean = [
        "Բոլոր մարդիկ ծնվում են ազատ ու հավասար իրենց արժանապատվությամբ ու իրավունքներով։ Նրանք ունեն բանականություն ու խիղճ և միմյանց պետք է եղբայրաբար վերաբերվեն։",
        "ყველა ადამიანი იბადება თავისუფალი და თანასწორი თავისი ღირსებითა და უფლებებით. მათ მინიჭებული აქვთ გონება და სინდისი და ერთმანეთის მიმართ უნდა იქცეოდნენ ძმობის სულისკვეთებით.",
        "የሰው ልጅ ሁሉ ሲወለድ ነጻና በክብርና በመብትም እኩልነት ያለው ነው። የተፈጥሮ ማስተዋልና ሕሊና ስላለው አንዱ ሌላውን በወንድማማችነት መንፈስ መመልከት ይገባዋል።",
        "সমস্ত মানুষ স্বাধীনভাবে সমান মর্যাদা এবং অধিকার নিয়ে জন্মগ্রহণ করে। তাঁদের বিবেক এবং বুদ্ধি আছে; সুতরাং সকলেরই একে অপরের প্রতি ভ্রাতৃত্বসুলভ মনোভাব নিয়ে আচরণ করা উচিত।",
        "Все люди рождаются свободными и равными в своем достоинстве и правах. Они наделены разумом и совестью и должны поступать в отношении друг друга в духе братства, где бы они ни жили.",
    ]
    plain = "The quick brown fox jumps over the lazy dog while seven wizards quietly mix a strange potion in the old kitchen near the river and nobody notices them, " \
        "until a letter arrives from the city, telling everyone about the harvest, the weather and the price of bread this winter."
    clean.append(f"{plain} {clean[1][:80]}")
    # Made-up noise, with one Georgian word in it.
    noise = " ".join(f"{w}{'*#$%'[i % 4] * 3}" for i, w in enumerate(plain.split())) + " ადამიანი"
    rows = spark.createDataFrame(list(enumerate([*clean, noise])), "doc_id long, text string")
    judged = fertility.judge(fertility.measure(rows)).collect()
    assert all(r.measures.n_tokens >= fertility.MIN_TOKENS or r.doc_id == 4 for r in judged)
    assert {r.doc_id: r.kept for r in judged} == {i: i < len(clean) for i in range(len(clean) + 1)}
