"""Dictionary lookups for joins, and joins of tables that grow with the input."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def shuffled(side: DataFrame) -> DataFrame:
    """``side`` for a join with another large table, of which neither may pass through the driver.

    Spark estimates sizes from compressed files. Where values repeat, it takes rows of over a
    gigabyte for a few megabytes and would broadcast them.
    """
    return side.hint("merge")


def least_name_per_id(names: DataFrame, id_col: str = "id", name_col: str = "name") -> DataFrame:
    """One row per non-null id with its least name (identical rows count once)."""
    return names.where(F.col(id_col).isNotNull()).groupBy(id_col).agg(F.min(name_col).alias(name_col))
