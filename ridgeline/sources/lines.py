"""Parsers for raw text lines: adjacency lists and quoted vertex names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def parse_adjacency(lines: DataFrame, column: str = "value") -> DataFrame:
    """``id n1 n2 ...`` lines to (id, neighbors).

    Tokens are maximal runs of non-space characters; every neighbour token
    counts, the last and duplicates included. A token that is not an integer
    becomes null in place; lines without tokens give no row.
    """
    tokens = F.filter(F.split(F.col(column), " "), lambda t: t != "")
    parsed = lines.select(tokens.alias("_t")).where(F.size("_t") > 0)
    return parsed.select(
        F.get("_t", 0).try_cast("bigint").alias("id"),
        F.transform(F.slice("_t", 2, F.size("_t")), lambda t: t.try_cast("bigint")).alias("neighbors"),
    )


def parse_vertex_names(lines: DataFrame, column: str = "value", max_id: int | None = None) -> DataFrame:
    """``id "NAME"`` lines to (id, name); lines with fewer than two quotes give no row."""
    parts = F.split(F.col(column), '"')
    parsed = lines.select(parts.alias("_p")).where(F.size("_p") >= 3)
    names = parsed.select(
        F.trim(F.get("_p", 0)).try_cast("bigint").alias("id"),
        F.trim(F.get("_p", 1)).alias("name"),
    )
    if max_id is not None:
        names = names.where(F.col("id") <= max_id)
    return names
