"""Column expressions that clean and standardize US street addresses.

Everything here is a native Spark expression (regex, split, a literal map
lookup per word), so it stays inside the JVM and runs wherever the rows are;
nothing is shuffled and no Python runs per row.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import lru_cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridgeline.functions.dictionaries import STATE_CODES, UNIT_DESIGNATORS, street_suffixes


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text(c: str | Column) -> Column:
    """Keep ASCII letters, digits and spaces, collapse space runs, trim.

    Tabs and punctuation are deleted rather than turned into spaces; case is kept
    and null stays null: ``" 12-B  O'Neil St. "`` becomes ``"12B ONeil St"``.
    """
    kept = F.regexp_replace(_col(c), r"[^A-Za-z0-9 ]+", "")
    return F.trim(F.regexp_replace(kept, r"\s+", " "))


def alnum_only(c: str | Column) -> Column:
    """ASCII letters and digits of a value in order; '' for null (parcel-number cleaning)."""
    return F.coalesce(F.regexp_replace(_col(c), r"[^A-Za-z0-9]", ""), F.lit(""))


def _map_literal(pairs: Iterable[tuple[str, str]]) -> Column:
    args: list[Column] = []
    for key, value in pairs:
        args.extend((F.lit(key), F.lit(value)))
    return F.create_map(*args)


@lru_cache(maxsize=8)
def _cached_map(pairs: tuple[tuple[str, str], ...]) -> Column:
    # Built once per process: the map has hundreds of literal entries.
    return _map_literal(pairs)


def rewrite_words(c: str | Column, pairs: Iterable[tuple[str, str]]) -> Column:
    """Replace every space-separated word that is a key of ``pairs`` by its value.

    One lookup per word in a literal map; words not in the map are kept.
    """
    mapping = _cached_map(tuple(pairs))
    words = F.split(_col(c), " ")
    return F.array_join(F.transform(words, lambda w: F.coalesce(F.try_element_at(mapping, w), w)), " ")


def standardize_address(c: str | Column) -> Column:
    """Upper-case, clean, abbreviate street suffixes word by word, clean again.

    ``'Lake Shore Drive'`` becomes ``'LK SHR DR'``; null stays null.
    """
    return clean_text(rewrite_words(clean_text(F.upper(_col(c))), street_suffixes()))


def standardize_units(c: str | Column) -> Column:
    """Upper-case, clean, abbreviate unit designators (SUITE -> STE), clean again."""
    return clean_text(rewrite_words(clean_text(F.upper(_col(c))), UNIT_DESIGNATORS))


def standardize_state(c: str | Column) -> Column:
    """Two-letter code when the trimmed, upper-cased value is a full state name, else the value."""
    value = _col(c)
    code = F.try_element_at(_cached_map(STATE_CODES), F.upper(F.trim(value)))
    return F.coalesce(code, value)


def pad_zip(c: str | Column) -> Column:
    """ZIP as text; a value of one to four digits regains its leading zeros. Null becomes ''."""
    z = F.coalesce(_col(c).cast("string"), F.lit(""))
    return F.when(z.rlike(r"^[0-9]{1,4}$"), F.lpad(z, 5, "0")).otherwise(z)


def strip_leading_zeros(c: str | Column) -> Column:
    """House number without leading zeros; null becomes '' ('000' gives '')."""
    return F.regexp_replace(F.coalesce(_col(c).cast("string"), F.lit("")), r"^0+", "")


def drop_single_letter_suffix(number: str | Column) -> Column:
    """'12B' -> '12': digits followed by exactly one letter lose the letter; else unchanged."""
    n = _col(number)
    return F.when(n.rlike(r"^[0-9]+[A-Za-z]$"), F.regexp_replace(n, r"[A-Za-z]$", "")).otherwise(n)


def join_parts(parts: Iterable[str | Column]) -> Column:
    """Parts joined by single spaces, nulls counting as empty strings (empty parts keep their spaces)."""
    return F.concat_ws(" ", *[F.coalesce(_col(p).cast("string"), F.lit("")) for p in parts])


def address_key(parts: Iterable[str | Column]) -> Column:
    """Matching key: the parts joined by spaces, upper-cased, then cleaned."""
    return clean_text(F.upper(join_parts(parts)))


def street_type_lookup(suffixes: DataFrame, spelling_col: str = "street_type_c1",
                       standard_col: str = "std_street_type_c1") -> DataFrame:
    """The suffix table as one standard per upper-cased spelling."""
    return (
        suffixes.select(F.upper(F.col(spelling_col)).alias("_sfx_key"), F.col(standard_col).alias("_sfx_std"))
        .where(F.col("_sfx_key").isNotNull())
        .groupBy("_sfx_key")
        .agg(F.min("_sfx_std").alias("_sfx_std"))
    )


def lookup_street_type(df: DataFrame, lookup: DataFrame, column: str, out: str) -> DataFrame:
    """Add ``out``: the cleaned street type, replaced by its standard when the
    lookup (from :func:`street_type_lookup`) lists it, ignoring case.

    The lookup is a bounded dictionary joined by broadcast, so the feed side
    never shuffles for it.
    """
    cleaned = df.withColumn(out, clean_text(F.coalesce(F.col(column).cast("string"), F.lit(""))))
    joined = cleaned.join(lookup, F.upper(cleaned[out]) == F.col("_sfx_key"), "left")
    return joined.withColumn(out, F.coalesce(F.col("_sfx_std"), F.col(out))).drop("_sfx_key", "_sfx_std")
