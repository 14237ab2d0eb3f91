"""Keeps the columns of a caller's table apart from those that an operator adds while it works."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def set_aside(docs: DataFrame, *used: str) -> DataFrame:
    """The used columns as they are, and all others packed in one column named `others`."""
    rest = [F.col(f"`{c}`") for c in docs.columns if c not in used]
    return docs.select(*(c for c in docs.columns if c in used), F.struct(*rest or [F.lit(0).alias("none")]).alias("others"))


def put_back(columns: list[str], *used: str) -> list[Column]:
    """Selects the given columns again, in their order, from a table made by `set_aside`."""
    return [F.col(c) if c in used else F.col(f"others.`{c}`").alias(c) for c in columns]
