"""Property-record linkage: address keys, first-row dedup and multi-rule matching.

A transaction feed row ``t`` matches a parcel ``p`` when their ZIPs are equal
and any of several key equalities holds (``t.full = p.full``,
``t.alt = p.raw``, ...). Written as an OR condition that join can only hash
on the ZIP and compares every feed row with every parcel of its ZIP. Here each
feed row is exploded into its distinct ``(target, key)`` pairs (target being
the parcel key it is compared with: ``full`` or ``raw``) and each parcel into
its two ``(target, key)`` pairs, so matching is one equi-join on
``(zip, target, key)``. A pair of rows that meets several rules meets up once
per shared target; keeping only the join row whose target belongs to the
pair's first holding rule leaves exactly one row per pair, with no extra
shuffle, and names the rule that linked it.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridgeline.functions.address import (
    address_key,
    drop_single_letter_suffix,
    lookup_street_type,
    pad_zip,
    strip_leading_zeros,
)
from ridgeline.operators.joins import shuffled
from ridgeline.operators.rows import keep_first

# The nine address columns of a transaction feed, in order.
FEED_ADDRESS_COLUMNS = ("street_number", "direction_one", "street", "street_type", "direction_two", "suite",
                        "city", "state", "zip")
# The six parts of a feed's street line.
FEED_STREET_PARTS = ("street_number", "direction_one", "street", "street_type", "direction_two", "suite")


@dataclass(frozen=True)
class Rule:
    """A match rule: a feed key compared with a parcel key (``full`` or ``raw``)."""

    name: str
    feed_key: str
    parcel_key: str


FIVE_RULES = (
    Rule("full_full", "full", "full"),
    Rule("alt_full", "alt", "full"),
    Rule("full_raw", "full", "raw"),
    Rule("alt_raw", "alt", "raw"),
    Rule("no_suite_raw", "no_suite", "raw"),
)
THREE_RULES = (
    Rule("full_full", "full", "full"),
    Rule("full_raw", "full", "raw"),
    Rule("no_suite_raw", "no_suite", "raw"),
)


def feed_keys(feed: DataFrame, lookup: DataFrame, strip_zeros: bool = True) -> DataFrame:
    """Add the matching keys ``k_full``, ``k_alt``, ``k_no_suite`` and ``k_zip`` to a feed.

    Nulls count as empty strings. The house number loses leading zeros when
    ``strip_zeros``; ``alt`` uses it without a single trailing letter; the
    street type is cleaned and standardized through ``lookup``
    (:func:`ridgeline.functions.address.street_type_lookup`).
    """
    typed = lookup_street_type(feed, lookup, "street_type", "_k_type")
    number = strip_leading_zeros("street_number") if strip_zeros else F.coalesce(
        F.col("street_number").cast("string"), F.lit(""))
    typed = typed.withColumn("_k_number", number)
    rest = ["direction_one", "street", "_k_type", "direction_two"]
    keyed = typed.withColumns({
        "k_full": address_key(["_k_number", *rest, "suite"]),
        "k_alt": address_key([drop_single_letter_suffix(F.col("_k_number")), *rest, "suite"]),
        "k_no_suite": address_key(["_k_number", *rest]),
        "k_zip": pad_zip("zip"),
    })
    return keyed.drop("_k_type", "_k_number")


def parcel_keys(parcels: DataFrame, lookup: DataFrame) -> DataFrame:
    """Add ``k_full``, ``k_no_suite``, ``k_raw`` and ``k_zip`` to parcels (house numbers as given)."""
    typed = lookup_street_type(parcels, lookup, "situs_mode", "_k_type")
    street = ["situs_house_number", "situs_direction", "situs_street_name", "_k_type", "situs_quadrant"]
    keyed = typed.withColumns({
        "k_full": address_key([*street, "situs_unit_number"]),
        "k_no_suite": address_key(street),
        "k_raw": F.coalesce(F.col("situs_street_address"), F.lit("")),
        "k_zip": pad_zip("zip5"),
    })
    return keyed.drop("_k_type")


def keep_linkable(keyed: DataFrame, input_columns: Sequence[str]) -> DataFrame:
    """Drop rows with an empty full key or ZIP, then keep one row per (full, zip):
    the first in ascending order of the input columns, nulls first."""
    nonempty = keyed.where((F.col("k_full") != "") & (F.col("k_zip") != ""))
    return keep_first(nonempty, ["k_full", "k_zip"], order=list(input_columns))


def _first_rule(rules: Sequence[Rule], feed: dict[str, Column], parcel: dict[str, Column]) -> tuple[Column, Column]:
    name = F.lit(None).cast("string")
    target = F.lit(None).cast("string")
    for rule in reversed(rules):
        holds = feed[rule.feed_key] == parcel[rule.parcel_key]
        name = F.when(holds, F.lit(rule.name)).otherwise(name)
        target = F.when(holds, F.lit(rule.parcel_key)).otherwise(target)
    return name, target


def match_pairs(feed: DataFrame, parcels: DataFrame, rules: Sequence[Rule],
                feed_payload: Sequence[str] = (), parcel_payload: Sequence[str] = ()) -> DataFrame:
    """Every (feed row, parcel) pair meeting at least one rule, once, with the first rule that holds.

    ``feed`` carries ``k_full``/``k_alt``/``k_no_suite``/``k_zip``; ``parcels``
    carries ``k_full``/``k_raw``/``k_zip``. Output: ``k_full``, ``k_alt``,
    ``k_no_suite``, ``k_zip``, the feed payload, ``p_full``, ``p_raw``, the
    parcel payload (prefixed ``p_``) and ``rule``.
    """
    feed_key_cols = sorted({r.feed_key for r in rules} | {"full"})
    f_cols = {k: F.col(f"k_{k}") for k in ("full", "alt", "no_suite") if k in feed_key_cols or k == "full"}
    entries = [F.struct(F.lit(r.parcel_key).alias("target"), f_cols[r.feed_key].alias("key")) for r in rules]
    f = feed.select(
        *[F.col(f"k_{k}") for k in f_cols], "k_zip", *feed_payload,
        F.explode(F.array_distinct(F.array(*entries))).alias("_e"),
    ).select("*", F.col("_e.target").alias("_target"), F.col("_e.key").alias("_key")).drop("_e")

    p = parcels.select(
        F.col("k_zip").alias("_pzip"), F.col("k_full").alias("p_full"), F.col("k_raw").alias("p_raw"),
        *[F.col(c).alias(f"p_{c}") for c in parcel_payload],
        F.explode(F.array(
            F.struct(F.lit("full").alias("target"), F.col("k_full").alias("key")),
            F.struct(F.lit("raw").alias("target"), F.col("k_raw").alias("key")),
        )).alias("_e"),
    ).select("*", F.col("_e.target").alias("_ptarget"), F.col("_e.key").alias("_pkey")).drop("_e")

    joined = f.join(shuffled(p), (f["k_zip"] == p["_pzip"]) & (f["_target"] == p["_ptarget"]) & (f["_key"] == p["_pkey"]))
    rule, target = _first_rule(rules, f_cols, {"full": F.col("p_full"), "raw": F.col("p_raw")})
    kept = joined.withColumn("rule", rule).where(F.col("_target") == target)
    return kept.drop("_target", "_key", "_pzip", "_ptarget", "_pkey")


def repeated_keys(df: DataFrame, key: str) -> DataFrame:
    """Keys on more than one row: n_rows and n_versions (distinct whole rows, nulls equal).

    Two aggregations, both combined map-side: whole rows first, then keys.
    """
    versions = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    per_key = versions.groupBy(key).agg(F.sum("_n").alias("n_rows"), F.count(F.lit(1)).alias("n_versions"))
    return per_key.where(F.col("n_rows") > 1).select(key, F.col("n_rows").cast("long"), "n_versions")


def near_pairs(feed: DataFrame, parcels: DataFrame, most_edits: int = 3, feed_payload: Sequence[str] = (),
               parcel_payload: Sequence[str] = ()) -> DataFrame:
    """(feed row, parcel) pairs in one five-digit ZIP and at one house number whose streets differ slightly.

    ``distance`` counts the characters to insert, delete or replace after the house number, at most
    ``most_edits``. Only addresses that share ZIP and house number, leading zeros aside, are compared, and
    of these only ones of similar length.
    """
    def side(keyed: DataFrame, prefix: str, payload: Sequence[str]) -> DataFrame:
        street = F.substring_index("k_full", " ", 1)
        rest = F.substr("k_full", F.length(street) + 2)
        return keyed.select(F.substring("k_zip", 1, 5).alias("_zip5"), strip_leading_zeros(street).alias("_number"),
                            rest.alias(f"{prefix}_rest"), F.col("k_full").alias(f"{prefix}_full"), F.col("k_zip").alias(f"{prefix}_zip"),
                            *[F.col(c).alias(f"{prefix}_{c}") for c in payload])

    pairs = side(feed, "f", feed_payload).join(shuffled(side(parcels, "p", parcel_payload)), ["_zip5", "_number"])
    similar = pairs.where(F.abs(F.length("f_rest") - F.length("p_rest")) <= most_edits)
    distance = F.levenshtein("f_rest", "p_rest", most_edits)
    return similar.withColumn("distance", distance).where("distance >= 0").drop("_zip5", "_number", "f_rest", "p_rest")
