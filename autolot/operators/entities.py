"""Sellers grouped into dealers through shared phone numbers (connected components)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from autolot.operators.graph import connected_components

# A phone: a maximal run of ASCII digits and single spaces, starting and ending
# with a digit, holding at least this many digits.
MIN_PHONE_DIGITS = 9


def seller_phones(sellers: DataFrame) -> DataFrame:
    """(seller, phone) for every phone number found in each seller text."""
    runs = sellers.select("seller", F.explode(F.regexp_extract_all("seller", F.lit("[0-9]+(?: [0-9]+)*"), 0)).alias("r"))
    phones = runs.select("seller", F.regexp_replace("r", " ", "").alias("phone"))
    return phones.filter(F.length("phone") >= MIN_PHONE_DIGITS).distinct()


def connected_sellers(sellers: DataFrame) -> DataFrame:
    """Label each seller with the smallest seller text of its phone-connected group.

    Every seller is linked to the smallest seller with the same phone, so a
    phone shared by many sellers makes one link each.
    """
    phones = seller_phones(sellers).checkpoint()
    links = phones.join(phones.groupBy("phone").agg(F.min("seller").alias("first")), "phone").select("seller", "first")
    groups = connected_components(links).withColumnRenamed("node", "seller")
    return sellers.select("seller").distinct().join(groups, "seller", "left").select(
        "seller", F.coalesce("component", "seller").alias("label"))


def seller_entities(sellers: DataFrame) -> DataFrame:
    """seller, entity (smallest seller text in its group), phones (sorted) and entity_size."""
    sellers = sellers.select("seller").distinct()
    labels = connected_sellers(sellers)
    phones = seller_phones(sellers).groupBy("seller").agg(F.array_sort(F.collect_set("phone")).alias("phones"))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("entity_size"))
    return labels.join(sizes, "label").join(phones, "seller", "left").select(
        "seller", F.col("label").alias("entity"),
        F.coalesce("phones", F.array().cast("array<string>")).alias("phones"), "entity_size")
