"""Word frequencies over free text.

Texts are tokenized with native ``split`` + ``explode`` and counted with a
``groupBy``; hot words such as "the" are combined map-side, so the shuffle
carries one partial count per word per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridgeline.operators.rows import number_rows


def _lines_normalized(text: Column) -> Column:
    # A carriage return directly before a line feed belongs to the line break.
    return F.regexp_replace(text, "\r\n", "\n")


def word_count(docs: DataFrame, column: str = "text") -> DataFrame:
    """Tokens split at single spaces (and line breaks), case and punctuation kept."""
    tokens = F.split(_lines_normalized(F.col(column)), "[ \n]")
    words = docs.select(F.explode(tokens).alias("word")).where(F.col("word") != "")
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def word_count_normalized(docs: DataFrame, column: str = "text", keep_empty: bool = False) -> DataFrame:
    """Tokens split at runs of non-word ASCII characters, then lower-cased.

    Non-ASCII letters separate words, so 'café' gives 'caf'.
    """
    tokens = F.split(F.col(column), "[^A-Za-z0-9_]+")
    words = docs.select(F.explode(tokens).alias("word"))
    if not keep_empty:
        words = words.where(F.col("word") != "")
    return words.groupBy(F.lower("word").alias("word")).agg(F.count(F.lit(1)).alias("n"))


def words_by_frequency(docs: DataFrame, column: str = "text") -> DataFrame:
    """Normalized word counts numbered from the rarest, ties by word (byte order)."""
    counts = word_count_normalized(docs, column)
    return number_rows(counts, [F.col("n").asc(), F.col("word").asc()])
