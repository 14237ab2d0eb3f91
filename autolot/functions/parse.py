"""Parsers and derived keys for listing text, as Spark column expressions.

Everything here compiles to JVM expressions (regexp, try_cast, decimal
arithmetic), so parsing stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from autolot.schemas import GROUPING_COLLATION

LONG_MAX = 9223372036854775807
INT_MAX = 2147483647

# Digit strings longer than this are treated as "too large" without casting;
# the sentinel value below still exceeds every range checked here after scaling.
_MAX_DIGITS = 25
_DEC = "decimal(38,0)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def digits_value(digits: Column) -> Column:
    """Decimal value of an ASCII digit string; '' gives NULL; huge gives 10^25."""
    stripped = F.ltrim(digits, F.lit("0"))
    return (
        F.when(digits == "", F.lit(None).cast(_DEC))
        .when(F.length(stripped) > _MAX_DIGITS, F.lit(str(10**_MAX_DIGITS)).cast(_DEC))
        .when(stripped == "", F.lit(0).cast(_DEC))
        .otherwise(stripped.try_cast(_DEC))
    )


def _price_decimal(text: Column) -> Column:
    """Price before its range check, as decimal(38,0); NULL where no price applies."""
    t = _col(text)
    billions = digits_value(F.regexp_extract(t, r"(?iu)([0-9]+) *t[ỷy]", 1))
    millions = digits_value(F.regexp_extract(t, r"(?i)([0-9]+) *tr", 1))
    total = (
        F.coalesce(billions, F.lit(0).cast(_DEC)) * F.lit(1_000_000_000)
        + F.coalesce(millions, F.lit(0).cast(_DEC)) * F.lit(1_000_000)
    ).cast(_DEC)
    all_digits = F.regexp_replace(t, "[^0-9]", "")
    fallback = (
        F.when(all_digits == "", F.lit(0).cast(_DEC))
        .when(F.lower(t).contains("tr"), (digits_value(all_digits) * F.lit(1_000_000)).cast(_DEC))
        .otherwise(F.lit(None).cast(_DEC))
    )
    return (
        F.when(t.isNull() | t.rlike(r"^ *\z"), F.lit(None).cast(_DEC))
        .when(total != 0, total)
        .otherwise(fallback)
    )


def parse_price(text: Column | str) -> Column:
    """Vietnamese price text to whole dong (long).

    Billions are the leftmost digit run before optional spaces and 'tỷ'/'ty';
    millions the leftmost digit run before optional spaces and 'tr' (any case).
    A non-zero sum is the price. Otherwise all digits of the text count as
    millions when the text contains 'tr', no digits give 0, and digits without
    'tr' give NULL. Blank text, and results outside the long range, give NULL.
    Separators are not understood: '1,5 Tỷ' is 5 billion.
    """
    d = _price_decimal(_col(text))
    return F.when(d <= F.lit(str(LONG_MAX)).cast(_DEC), d.cast("long"))


def price_overflows(text: Column | str) -> Column:
    """True when the price rules give a value beyond the long range."""
    d = _price_decimal(_col(text))
    return F.coalesce(d > F.lit(str(LONG_MAX)).cast(_DEC), F.lit(False))


def parse_digits(text: Column | str) -> Column:
    """Keep the ASCII digits of the text as an int; none or beyond int range gives NULL."""
    v = digits_value(F.regexp_replace(_col(text), "[^0-9]", ""))
    return F.when(v <= F.lit(INT_MAX), v.cast("int"))


def digits_overflow(text: Column | str) -> Column:
    """True when the digits of the text exceed the int range."""
    v = digits_value(F.regexp_replace(_col(text), "[^0-9]", ""))
    return F.coalesce(v > F.lit(INT_MAX), F.lit(False))


def parse_post_date(text: Column | str) -> Column:
    """Day/month/year text ('5/3/2024' or '05/03/2024') to a date; anything else NULL."""
    t = _col(text)
    return F.when(
        t.rlike(r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"), F.try_to_date(t, "d/M/yyyy")
    )


def year_from_text(text: Column | str) -> Column:
    """Year text of at most nine ASCII digits as an int, else NULL."""
    t = _col(text)
    return F.when(t.rlike(r"^[0-9]{1,9}\z"), t.try_cast("int"))


def business_key(*parts: Column | str) -> Column:
    """Lower-case hex MD5 of the UTF-8 parts joined by '_', NULL parts as ''."""
    return F.md5(F.concat_ws("_", *[F.coalesce(_col(p), F.lit("")) for p in parts]))


def price_band(price: Column | str) -> Column:
    """Price band of a cleaned price as struct(bucket_label, bucket_min, bucket_max).

    First match wins: below 200M; up to 500M inclusive; up to 1 billion
    inclusive; above; and 'Unknown' for NULL.
    """
    p = _col(price)

    def band(label: str, lo, hi) -> Column:
        return F.struct(
            F.lit(label).alias("bucket_label"),
            F.lit(lo).cast("long").alias("bucket_min"),
            F.lit(hi).cast("long").alias("bucket_max"),
        )

    return (
        F.when(p.isNull(), band("Unknown", None, None))
        .when(p < 200_000_000, band("<200M", 0, 199_999_999))
        .when(p <= 500_000_000, band("200-500M", 200_000_000, 500_000_000))
        .when(p <= 1_000_000_000, band("500M-1T", 500_000_000, 1_000_000_000))
        .otherwise(band(">1T", 1_000_000_000, None))
    )


def resolve_link(href: Column | str, base_url: str) -> Column:
    """Absolute listing link: trim the href, ensure a leading '/', prefix the base URL.

    A NULL or empty href gives ''. Absolute hrefs are prefixed too.
    """
    h = F.regexp_replace(_col(href), r"(?U)^\s+|\s+$", "")
    return (
        F.when(_col(href).isNull() | (_col(href) == ""), F.lit(""))
        .when(h.startswith("/"), F.concat(F.lit(base_url), h))
        .otherwise(F.concat(F.lit(base_url), F.lit("/"), h))
    )


def type_year_label(vehicle_type: Column | str, year_text: Column | str) -> Column:
    """'type - year', then spaces and hyphens stripped from both ends."""
    joined = F.concat(
        F.coalesce(_col(vehicle_type), F.lit("")), F.lit(" - "), F.coalesce(_col(year_text), F.lit(""))
    )
    return F.regexp_replace(joined, r"^[ \-]+|[ \-]+$", "")


def group_key(text: Column | str) -> Column:
    """Text under the grouping collation: case, accents and trailing spaces ignored."""
    return F.collate(_col(text), GROUPING_COLLATION)


def half_up_mean(total: Column, n: Column, scale: int = 2, precision: int = 18) -> Column:
    """Exact mean total/n rounded half-up to `scale` decimals; NULL when n is 0.

    Computed on integers, floor((2*10^scale*total + n) / (2n)), so no
    intermediate rounding happens. `total` should be an exact (decimal) sum.
    """
    dec = "decimal(38,0)"
    f = 10**scale
    num = total.cast(dec) * F.lit(2 * f) + n.cast(dec)
    den = n.cast(dec) * F.lit(2)
    units = ((num - F.pmod(num, den)) / den).cast(dec)
    return F.when(n > 0, (units / F.lit(f)).cast(f"decimal({precision},{scale})"))


def with_parsed_measures(df: DataFrame) -> DataFrame:
    """Adds price, posted_date, views, km and their overflow flags, parsing each text once.

    The same rules as parse_price, parse_digits and parse_post_date, but laid
    out as successive projections: every regular expression is evaluated once
    per row and the range checks reuse its result, which keeps generated code
    small instead of repeating the regex under each check.
    """
    t = "price_raw"
    s1 = df.withColumns({
        "_pb": F.regexp_extract(t, r"(?iu)([0-9]+) *t[ỷy]", 1),
        "_pm": F.regexp_extract(t, r"(?i)([0-9]+) *tr", 1),
        "_pa": F.regexp_replace(t, "[^0-9]", ""),
        "_ka": F.regexp_replace("km_raw", "[^0-9]", ""),
        "_va": F.regexp_replace("views_raw", "[^0-9]", ""),
        "_blank": F.col(t).isNull() | F.col(t).rlike(r"^ *\z"),
        "_tr": F.lower(t).contains("tr"),
    })
    s2 = s1.withColumns({
        "_pbv": digits_value(F.col("_pb")), "_pmv": digits_value(F.col("_pm")),
        "_pav": digits_value(F.col("_pa")), "_kv": digits_value(F.col("_ka")), "_vv": digits_value(F.col("_va")),
    })
    zero = F.lit(0).cast(_DEC)
    total = (F.coalesce(F.col("_pbv"), zero) * F.lit(1_000_000_000)
             + F.coalesce(F.col("_pmv"), zero) * F.lit(1_000_000)).cast(_DEC)
    s3 = s2.withColumn("_tot", total)
    fallback = (F.when(F.col("_pa") == "", zero)
                .when(F.col("_tr"), (F.col("_pav") * F.lit(1_000_000)).cast(_DEC))
                .otherwise(F.lit(None).cast(_DEC)))
    s4 = s3.withColumn("_pd", F.when(F.col("_blank"), F.lit(None).cast(_DEC))
                       .when(F.col("_tot") != 0, F.col("_tot")).otherwise(fallback))
    lmax = F.lit(str(LONG_MAX)).cast(_DEC)
    s5 = s4.withColumns({
        "price": F.when(F.col("_pd") <= lmax, F.col("_pd").cast("long")),
        "price_overflow": F.coalesce(F.col("_pd") > lmax, F.lit(False)),
        "km": F.when(F.col("_kv") <= F.lit(INT_MAX), F.col("_kv").cast("int")),
        "km_overflow": F.coalesce(F.col("_kv") > F.lit(INT_MAX), F.lit(False)),
        "views": F.when(F.col("_vv") <= F.lit(INT_MAX), F.col("_vv").cast("int")),
        "views_overflow": F.coalesce(F.col("_vv") > F.lit(INT_MAX), F.lit(False)),
        "posted_date": parse_post_date("posted_raw"),
    })
    return s5.drop("_pb", "_pm", "_pa", "_ka", "_va", "_blank", "_tr", "_pbv", "_pmv", "_pav", "_kv", "_vv",
                   "_tot", "_pd")
