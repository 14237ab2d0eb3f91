"""Column names, CSV headers, limits and table schemas shared by every layer."""

from __future__ import annotations

from pyspark.sql import types as T

# The 18 raw listing columns in CSV order, each with the Vietnamese CSV header
# the crawler writes for it.
RAW_HEADERS: list[tuple[str, str]] = [
    ("type_year", "Loại xe + Năm SX"),
    ("model", "Tên xe"),
    ("price_raw", "Giá xe_raw"),
    ("location", "Nơi bán"),
    ("seller", "Liên hệ"),
    ("link", "Link xe"),
    ("posted_raw", "Ngày đăng"),
    ("views_raw", "Lượt xem"),
    ("km_raw", "Số Km đã đi:"),
    ("condition", "Tình trạng:"),
    ("origin", "Xuất xứ:"),
    ("body_style", "Kiểu dáng:"),
    ("engine", "Động cơ:"),
    ("exterior_color", "Màu ngoại thất:"),
    ("interior_color", "Màu nội thất:"),
    ("seats_raw", "Số chỗ ngồi:"),
    ("doors_raw", "Số cửa:"),
    ("year_raw", "Năm sản xuất:"),
]
RAW_COLUMNS: list[str] = [c for c, _ in RAW_HEADERS]
HEADER_TO_COLUMN: dict[str, str] = {h: c for c, h in RAW_HEADERS}

# Columns filled from a detail page's specification rows (their label is the header).
SPEC_COLUMNS: list[str] = [
    "km_raw", "condition", "origin", "body_style", "engine",
    "exterior_color", "interior_color", "seats_raw", "doors_raw", "year_raw",
]
# Columns a list-page card provides.
CARD_COLUMNS: list[str] = ["type_year", "model", "price_raw", "location", "seller", "link"]

# Values the CSV reader of the original loader treated as missing (the default
# NA tokens of pandas); conforming turns them into ''.
MISSING_TOKENS: list[str] = [
    "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
    "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
]

# Staging column widths in characters; a longer value cannot load. None: unlimited.
LENGTH_LIMITS: dict[str, int | None] = {
    "type_year": 255, "model": 512, "price_raw": 255, "location": 255,
    "seller": None, "link": 1024, "posted_raw": 50, "views_raw": 50, "km_raw": 50,
    "condition": 128, "origin": 128, "body_style": 128, "engine": 128,
    "exterior_color": 128, "interior_color": 128,
    "seats_raw": 32, "doors_raw": 32, "year_raw": 32,
}

# Text columns kept in staging (raw columns without the three parsed ones).
STAGING_TEXT: list[str] = [c for c in RAW_COLUMNS if c not in ("posted_raw", "views_raw", "km_raw")]

STAGING_COLUMNS: list[str] = (
    ["listing_id"] + STAGING_TEXT + ["price", "posted_date", "views", "km", "updated_at"]
)

_S = T.StringType()
RAW_SCHEMA = T.StructType(
    [T.StructField("batch_id", T.LongType()), T.StructField("source_seq", T.LongType())]
    + [T.StructField(c, _S) for c in RAW_COLUMNS]
    + [T.StructField("landed_at", T.TimestampNTZType())]
)

STAGING_SCHEMA = T.StructType(
    [T.StructField("listing_id", T.LongType())]
    + [T.StructField(c, _S) for c in STAGING_TEXT]
    + [
        T.StructField("price", T.LongType()),
        T.StructField("posted_date", T.DateType()),
        T.StructField("views", T.IntegerType()),
        T.StructField("km", T.IntegerType()),
        T.StructField("updated_at", T.TimestampNTZType()),
    ]
)

LIST_PAGES_SCHEMA = T.StructType([
    T.StructField("page_id", T.LongType()), T.StructField("url", _S),
    T.StructField("fetched_at", T.TimestampNTZType()), T.StructField("html", _S),
])

DETAIL_PAGES_SCHEMA = T.StructType([
    T.StructField("page_id", T.LongType()), T.StructField("url", _S),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("http_status", T.IntegerType()), T.StructField("html", _S),
])

RAW_CSV_FILES_SCHEMA = T.StructType([
    T.StructField("file_id", T.LongType()), T.StructField("crawl_day", T.DateType()),
    T.StructField("file_name", _S), T.StructField("body", _S),
])

RUN_EVENTS_SCHEMA = T.StructType([
    T.StructField("event_id", T.LongType()), T.StructField("run_id", T.LongType()),
    T.StructField("batch_id", T.LongType()), T.StructField("pipeline_name", _S),
    T.StructField("step_name", _S), T.StructField("step_order", T.IntegerType()),
    T.StructField("event_kind", _S), T.StructField("event_time", T.TimestampNTZType()),
    T.StructField("status", _S), T.StructField("records_processed", T.LongType()),
    T.StructField("error_message", _S), T.StructField("log_file_path", _S),
    T.StructField("received_at", T.TimestampNTZType()),
])

TABLE_SCHEMAS: dict[str, T.StructType] = {
    "raw_listings": RAW_SCHEMA,
    "staging_listings": STAGING_SCHEMA,
    "list_pages": LIST_PAGES_SCHEMA,
    "detail_pages": DETAIL_PAGES_SCHEMA,
    "raw_csv_files": RAW_CSV_FILES_SCHEMA,
    "run_events": RUN_EVENTS_SCHEMA,
}

# Dimension definitions: name -> (business-key parts, attribute columns).
DIMENSIONS: dict[str, tuple[list[str], list[str]]] = {
    "dim_model": (
        ["model", "year_raw"],
        ["model", "type_year", "year", "engine", "exterior_color", "interior_color", "seats", "doors"],
    ),
    "dim_location": (["location"], ["location"]),
    "dim_seller": (["seller"], ["seller"]),
    "dim_origin": (["origin"], ["origin"]),
    "dim_condition": (["condition"], ["condition"]),
    "dim_body_style": (["body_style"], ["body_style"]),
}
# Fact column holding each dimension's surrogate key.
DIM_FACT_KEY: dict[str, str] = {
    "dim_model": "model_sk", "dim_location": "location_sk", "dim_seller": "seller_sk",
    "dim_origin": "origin_sk", "dim_condition": "condition_sk", "dim_body_style": "body_style_sk",
}
# Business-key column name used on staging rows for each dimension.
DIM_BK: dict[str, str] = {d: k.replace("_sk", "_bk") for d, k in DIM_FACT_KEY.items()}

MART_NAMES: list[str] = [
    "price_by_model", "listings_by_location", "views_by_day", "price_buckets", "top_listings",
]

# Base URL put in front of card links; the public site is replaced by a placeholder host.
DEFAULT_BASE_URL = "https://otocu.example"

# Collation that groups spelling variants: case, accents and trailing spaces ignored.
GROUPING_COLLATION = "UNICODE_CI_AI_RTRIM"
