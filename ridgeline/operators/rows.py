"""Row-level building blocks: first-row-per-key dedup and consecutive numbering.

Both avoid a single-task plan. Dedup is an aggregate (``min`` of a struct), so it
combines map-side and a hot key costs one row per map task, not one task for
all its rows. Numbering range-sorts in parallel, materializes once, and turns
per-partition counts into offsets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridgeline.session import checkpoint_root


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[str] | None = None,
               last: bool = False) -> DataFrame:
    """One row per ``keys``: the least row in ascending order of ``order`` (default:
    every column left to right), nulls first; with ``last``, the greatest.

    Struct comparison is field by field with nulls first, so ``min(struct)`` is
    exactly "the first row in that order"; rows equal in every ordered column
    are interchangeable.
    """
    order = list(order) if order is not None else list(df.columns)
    rest = [c for c in df.columns if c not in order]
    packed = F.struct(*[F.col(c) for c in order + rest]).alias("_first")
    key_cols = [F.col(k) for k in keys]
    firsts = df.groupBy(*key_cols).agg((F.max if last else F.min)(packed).alias("_first"))
    return firsts.select(*[F.col(f"_first.{c}").alias(c) for c in df.columns])


def _starts(counts: DataFrame, part: str, start: int) -> DataFrame:
    """(part, _before): rows before each part, given its count ``_n``; one row per part."""
    earlier = Window.orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    return counts.select(part, (F.coalesce(F.sum("_n").over(earlier), F.lit(0)) + start).alias("_before"))


def add_row_id(df: DataFrame, name: str = "row_id", start: int = 1) -> DataFrame:
    """Consecutive ids from ``start`` in the DataFrame's partition order.

    The input is checkpointed (reliably, into the shared checkpoint folder) so
    the numbering and the rows it is attached to come from the same
    materialization. Offsets are one row per partition, joined as a small table.
    """
    checkpoint_root(df.sparkSession)
    base = df.checkpoint(eager=True)
    placed = base.select("*", F.spark_partition_id().alias("_part"),
                         F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1).alias("_within"))
    starts = _starts(placed.groupBy("_part").agg(F.count(F.lit(1)).alias("_n")), "_part", start)
    numbered = placed.join(F.broadcast(starts), "_part")
    return numbered.select(*df.columns, (F.col("_before") + F.col("_within")).cast("long").alias(name))


def add_file_row_id(table: DataFrame, name: str = "row_id", start: int = 1) -> DataFrame:
    """Consecutive ids from ``start`` for the rows of Parquet files, by file path and position.

    An id depends on the files alone, so it stays the same however often and by
    however many tasks the table is read. ``table`` is a read of files, unchanged.
    Offsets are one row per file, joined as a small table.
    """
    placed = table.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_within"))
    counts = placed.groupBy("_file").agg((F.max("_within") + 1).alias("_n"))
    numbered = placed.join(F.broadcast(_starts(counts, "_file", start)), "_file")
    return numbered.select(*table.columns, (F.col("_before") + F.col("_within")).cast("long").alias(name))


def number_rows(df: DataFrame, order: Sequence[Column | str], name: str = "position") -> DataFrame:
    """Sort by ``order`` (a total order) and number rows 1..n as an int column in front."""
    ordered = df.orderBy(*order)
    numbered = add_row_id(ordered, name=name, start=1)
    return numbered.select(F.col(name).cast("int").alias(name), *[c for c in df.columns])


def number_small(df: DataFrame, order: Sequence[Column | str], name: str = "position") -> DataFrame:
    """Number an already-limited (small) result 1..n by ``order``."""
    w = Window.orderBy(*order)
    return df.select(F.row_number().over(w).cast("int").alias(name), *df.columns)
