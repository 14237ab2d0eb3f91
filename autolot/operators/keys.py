"""Dense, stable id assignment without a single-partition window."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def assign_dense_ids(
    df: DataFrame,
    order_cols: list[str],
    range_cols: list[Column],
    id_col: str,
    start: int = 0,
) -> DataFrame:
    """Number rows start+1, start+2, ... in `order_cols` order, with no gaps.

    A global row_number would pull every row into one task. Instead rows are
    cut into ranges (`range_cols`, non-decreasing in the order, each range a
    bounded piece), the rows of each range are counted, a running sum over
    these counts gives each range its offset, and rows are numbered within
    their range. The driver holds none of this. `order_cols` must be unique
    per row, and ranges not NULL.
    """
    rcols = [f"_r{i}" for i in range(len(range_cols))]
    ranged = df.select("*", *[c.alias(n) for c, n in zip(range_cols, rcols)])
    counts = ranged.groupBy(*rcols).agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.orderBy(*rcols).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*rcols, (F.coalesce(F.sum("_n").over(earlier), F.lit(0)) + start).alias("_off"))
    within = Window.partitionBy(*rcols).orderBy(*order_cols)
    return (
        ranged.join(offsets, rcols)
        .withColumn(id_col, (F.col("_off") + F.row_number().over(within)).cast("long"))
        .drop(*rcols, "_off")
    )
