"""Personal data in text, and the words that give it away.

Patterns find email addresses, IP addresses, card and phone numbers. The words of the texts
that hold such a value are then weighed by information theory: a value is as secret as the
bits it takes to name it, and a word discloses their mutual information. If that is nearly
all of the value's bits, wherever the word appears it points to the value, so the word
counts as personal too, also in documents without the value.

Everything is built from DataFrame functions. Texts are not shuffled, unless there are
very many documents with telling words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from autolot.llm.columns import put_back, set_aside
from autolot.session import checkpoint_dir, new_work_dir

# Forms of the patterns that don't look at the same characters again and again: a match
# begins where a run of its first characters begins, or right after the match before.
KINDS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
BYTE = "0*(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
SPANS = "array<struct<start:int,end:int,value:string,around:string>>"
TERM = r"^\p{L}{4,}$"
NOT_WORD = r"[^\p{L}\p{N}]+"
CONTEXT_CHARS = 60
BROADCAST_ROWS = 500_000


def valid(kind: str, value: Column) -> Column:
    """Whether a match of the kind's pattern counts."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return value.rlike(rf"^{BYTE}(\.{BYTE}){{3}}$")
    if kind == "card":
        return F.length(digits).between(12, 19) & F.call_function("luhn_check", digits)
    return F.length(digits).between(9, 15) if kind == "phone" else F.lit(True)


def placed(between: Column, found: Column) -> Column:
    """Matches with their place, from the text between them, and with some text on either side."""
    around = F.zip_with(F.zip_with(between, found, lambda b, m: F.struct(b.alias("b"), m.alias("m"))), F.slice(between, F.lit(2), F.greatest(F.size(between), F.lit(1))),
                        lambda x, after: F.struct(x["b"].alias("b"), x["m"].alias("m"), after.alias("after")))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("spans"))

    def step(done: Column, x: Column) -> Column:
        first = done["at"] + F.length(x["b"])
        end = first + F.length(x["m"])
        context = F.concat(F.right(x["b"], F.lit(CONTEXT_CHARS)), F.lit(" "), F.left(x["after"], F.lit(CONTEXT_CHARS)))
        return F.struct(end.alias("at"), F.array_append(done["spans"], F.struct(first.alias("start"), end.alias("end"), x["m"].alias("value"), context.alias("around"))).alias("spans"))

    return F.aggregate(F.filter(around, lambda x: x["m"].isNotNull()), start, step, lambda done: done["spans"])


def with_matches(df: DataFrame, text: str, pattern: Column | str, only_if: Column, into: str) -> DataFrame:
    """Add the placed matches of a pattern in the texts that meet a cheap condition; none elsewhere."""
    as_column = F.lit(pattern) if isinstance(pattern, str) else pattern
    df = df.withColumn("_found", F.when(only_if, F.regexp_extract_all(text, as_column, F.lit(0))))
    df = df.withColumn("_between", F.when(F.size("_found") > 0, F.split(text, as_column, -1)))
    return df.withColumn(into, F.when(F.col("_between").isNotNull(), placed(F.col("_between"), F.col("_found"))).otherwise(F.array().cast(SPANS))).drop("_found", "_between")


def with_entities(docs: DataFrame) -> DataFrame:
    """Add _entities: (start, place of the kind, end, kind, value, around) of all valid matches, in order."""
    digits = F.col("text").rlike("[0-9]")
    conditions = {"email": F.contains("text", F.lit("@")), "ip": digits, "card": digits, "phone": F.contains("text", F.lit("+"))}
    for kind, pattern in KINDS.items():
        docs = with_matches(docs, "text", pattern, conditions[kind], f"_{kind}")

    def of_kind(place: int, kind: str) -> Column:
        counted = F.filter(f"_{kind}", lambda s: valid(kind, s["value"]))
        return F.transform(counted, lambda s: F.struct(s["start"].alias("start"), F.lit(place).alias("place"), s["end"].alias("end"), F.lit(kind).alias("kind"),
                                                       s["value"].alias("value"), s["around"].alias("around")))

    lists = [of_kind(i, kind) for i, kind in enumerate(KINDS)]
    return docs.withColumn("_entities", F.array_sort(F.concat(*lists))).drop(*(f"_{k}" for k in KINDS))


def terms(text: str) -> Column:
    """The distinct words of a text in lower case, without those inside email addresses."""
    plain = F.when(F.contains(text, F.lit("@")), F.regexp_replace(text, KINDS["email"], " ")).otherwise(F.col(text))
    return F.filter(F.array_distinct(F.split(F.lower(plain), NOT_WORD)), lambda w: w.rlike(TERM))


def telling_terms(found: DataFrame, texts: DataFrame, disclosure: float, folder: str) -> DataFrame:
    """(value, term): words that disclose at least the given share of a value's information.

    Texts in which a value has the same surroundings count as copies of one text. Of the words
    in a value's texts, some are in several of them by chance; the more of those a word's
    frequency lets expect, the less the word discloses. In a single text every word is there
    by chance, so that copies of one text prove nothing. How common a word is, is counted over
    all texts.
    """
    spark = found.sparkSession

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    def small(df: DataFrame) -> DataFrame:
        return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df

    held = found.select("_key", "_copies", "_words", F.explode("_entities").alias("e"))
    held = held.groupBy("_key", F.lower("e.value").alias("value")).agg(F.min(F.xxhash64("e.around")).alias("text"), F.first("_copies").alias("copies"))
    values = held.groupBy("value").agg(F.count_distinct("text").alias("of_value")).filter("of_value > 1")
    values = small(stored(values, "values"))
    beside = found.select("_key", "_words").join(held.join(values.select("value"), "value"), "_key").select("value", "text", "copies", F.explode("_words").alias("term"))
    pairs = beside.groupBy("value", "term", "text").agg(F.sum("copies").alias("copies"))
    pairs = stored(pairs.groupBy("value", "term").agg(F.count("*").alias("together"), F.sum("copies").alias("copies")), "pairs")
    tried = small(pairs.groupBy("value").agg(F.count("*").alias("tried")))
    pairs = pairs.filter("together > 1")

    wanted = small(stored(pairs.select("term").distinct(), "wanted"))
    counted = texts.select(F.explode(terms("text")).alias("term")).groupBy("term").agg(F.count("*").alias("of_term")).join(wanted, "term")
    total = F.broadcast(texts.agg(F.sum(F.length("text")).alias("places"), F.count("text").alias("texts")))  # one row
    together = F.col("together").cast("double")
    by_chance = F.col("tried") * F.pow(F.col("of_term") / F.col("texts"), together - 1)
    points = together / (together + F.greatest(F.col("of_term") - F.col("copies"), F.lit(0))) * F.greatest(1 - by_chance, F.lit(0.0))
    secret = F.log2(F.col("places") / F.col("of_value"))
    weighed = pairs.join(values, "value").join(tried, "value").join(counted, "term").join(total)
    return weighed.filter((points > 0) & (secret + F.log2(points) >= disclosure * secret)).select("value", "term")


def personal_data(docs: DataFrame, disclosure: float = 0.97) -> DataFrame:
    """Add `personal`: (kind, start, end) of personal data in the whole text, in code points, by start.

    Kinds are those of KINDS and "term", a word that discloses a value of any text.
    Spans of one kind don't overlap; a phone may also be part of a card number. A null or
    empty text has none. Other columns stay; one named `personal` is replaced. Rows may
    repeat or lack a doc_id: equal texts get equal spans.
    """
    spark = docs.sparkSession
    checkpoint_dir(spark)
    folder = new_work_dir(spark, "personal-data")
    keyed = set_aside(docs.drop("personal"), "text").withColumn("_key", F.xxhash64("text"))
    found = with_entities(keyed.select("_key", "text")).filter(F.size("_entities") > 0).select("_key", "_entities", terms("text").alias("_words"))
    found.write.parquet(f"{folder}/entities")
    found = spark.read.schema(found.schema).parquet(f"{folder}/entities")
    copies = found.groupBy("_key").agg(F.count("*").alias("_copies"))
    found = found.dropDuplicates(["_key"])
    telling = telling_terms(found.join(copies, "_key"), docs.select("text"), disclosure, folder).select("term").distinct()
    telling.write.parquet(f"{folder}/telling")
    telling = spark.read.schema(telling.schema).parquet(f"{folder}/telling")
    telling = F.broadcast(telling) if telling.count() <= BROADCAST_ROWS else telling
    in_text = keyed.select("_key", F.explode(terms("text")).alias("term")).join(telling, "term").groupBy("_key").agg(F.array_sort(F.collect_set("term")).alias("_terms"))
    known = found.select("_key", "_entities").join(in_text, "_key", "full")
    known.write.parquet(f"{folder}/known")
    known = spark.read.schema(known.schema).parquet(f"{folder}/known")
    side = F.broadcast(known) if known.count() <= BROADCAST_ROWS // 10 else known.hint("shuffle_hash")
    joined = keyed.join(side, "_key", "left").withColumn("_entities", F.coalesce("_entities", F.array().cast(known.schema["_entities"].dataType)))
    pattern = F.concat(F.lit(r"(?iu)(?<![\p{L}\p{N}])(?:"), F.array_join("_terms", "|"), F.lit(r")(?![\p{L}\p{N}])"))
    joined = with_matches(joined, "text", pattern, F.col("_terms").isNotNull(), "_told")
    apart = F.filter("_told", lambda t: ~F.exists("_entities", lambda e: (e["start"] < t["end"]) & (t["start"] < e["end"])))
    as_terms = F.transform(apart, lambda t: F.struct(t["start"].alias("start"), F.lit(len(KINDS)).alias("place"), t["end"].alias("end"), F.lit("term").alias("kind")))
    plain = F.transform("_entities", lambda e: F.struct(e["start"].alias("start"), e["place"].alias("place"), e["end"].alias("end"), e["kind"].alias("kind")))
    spans = F.transform(F.array_sort(F.concat(plain, as_terms)), lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    none = F.array().cast("array<struct<kind:string,start:int,end:int>>")
    return joined.withColumn("personal", F.coalesce(spans, none)).select(*put_back([c for c in docs.columns if c != "personal"], "text"), "personal")


def sanitised(found: DataFrame) -> DataFrame:
    """The texts with every span of `personal` generalised to its kind in brackets; overlapping spans leave one mark each."""
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))

    def step(done: Column, s: Column) -> Column:
        kept = F.substring("text", done["at"] + 1, F.greatest(s["start"] - done["at"], F.lit(0)))
        return F.struct(F.greatest(done["at"], s["end"]).alias("at"), F.concat(done["text"], kept, F.lit("["), s["kind"], F.lit("]")).alias("text"))

    clean = F.aggregate("personal", start, step, lambda done: F.concat(done["text"], F.substring("text", done["at"] + 1, F.length("text"))))
    return found.withColumn("text", F.when(F.size("personal") > 0, clean).otherwise(F.col("text")))
