"""Word expressions shared by the native operators.

Words are the runs of characters other than ASCII white space.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
WHITE_SPACE = r"[\x20\x09-\x0D]+"
_LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def word_list(text: Column) -> Column:
    """The words of a text in order; none for a null."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), WHITE_SPACE), lambda word: word != "")


def word_count(text: Column) -> Column:
    """Number of words; 0 for a null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def folded(text: Column) -> Column:
    """The text with A-Z in lower case and everything else as it is."""
    return F.translate(text, _LETTERS, _LETTERS.lower())


def computed_once(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then(value)``, with ``value`` computed once per row.

    A lambda evaluates an outer expression again for each element; its own argument it doesn't.
    """
    return F.transform(F.array(value), then)[0]


def shingle_hashes(words: Column, length: int) -> Column:
    """Distinct 64-bit hashes of all ``length``-word shingles of a word list.

    Fewer words make one shingle of them all; no words make none.
    """
    def hashes(known: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.size(known) - length + 1))
        return F.when(F.size(known) > 0, F.array_distinct(
            F.transform(starts, lambda start: F.xxhash64(F.slice(known, start, length))))).otherwise(
            F.array().cast("array<bigint>"))

    return computed_once(words, hashes)
