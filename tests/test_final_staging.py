"""The final staging that reports and models read many times, with listings made up for the test."""

from autolot import jobs
from autolot.operators.staging import empty_staging
from autolot.plans import loads as L
from tests.test_golden_run import new_root, raw_frame

ROWS = [
    (20240301, 1, "a", "Kia Morning", "2015", "199 Triệu", "Hà Nội", "1/3/2024", "10", "Đỏ"),
    (20240301, 2, "b", "Toyota Vios", "2020", "0480 Triệu", "TP HCM", "2/3/2024", "0040", "Bạc"),
    (20240302, 1, "a", "Kia Morning", "2015", "190 Triệu", "Huế", "1/3/2024", "11", "Xanh"),
    (20240302, 2, "x", "Mazda 3", "2019", "550 Triệu", "Hà Nội", "31/02/2024", "5", "Đỏ"),
]


def test_raw_rows_are_worked_out_once_for_all_readers(spark):
    folder = new_root()
    raw_frame(spark, ROWS).write.parquet(f"{folder}/raw_listings.parquet")
    empty_staging(spark).write.parquet(f"{folder}/staging_listings.parquet")
    staging = jobs.final_staging(spark, folder)
    assert staging.inputFiles() and not any("raw_listings" in f for f in staging.inputFiles())
    expected = L.apply_raw(empty_staging(spark), raw_frame(spark, ROWS))
    assert sorted(map(tuple, staging.collect())) == sorted(map(tuple, expected.collect()))
    assert sorted((r.link, r.price, r.views) for r in staging.collect()) == [("a", 190_000_000, 11), ("b", 480_000_000, 40)]
