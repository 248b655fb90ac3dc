"""Probabilities that two addresses are the same, learned without known matches.

Pairs of addresses are compared part by part, and only the number of pairs per pattern
of comparison results is needed to learn from them: at most 24 counts, however many
pairs there are. They are taken as a mixture of matches and other pairs, in each of which
the comparisons are independent, and fitted by expectation-maximisation.
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridgeline.functions.address import address_key, lookup_street_type, strip_leading_zeros

# The comparisons and their results.
RESULTS = {"street_match": ("same", "close", "other"), "direction_agrees": (True, False), "type_agrees": (True, False),
           "unit_agrees": (True, False)}
CLOSE_EDITS = 2
STARTS = 40  # the likeliest of this many fits counts, since one can end in a local optimum
MOST_STEPS = 20_000
FEED_PARTS = ("direction_one", "street", "street_type", "suite")
PARCEL_PARTS = ("situs_direction", "situs_street_name", "situs_mode", "situs_unit_number")


def compared_pairs(feed: DataFrame, parcels: DataFrame, suffixes: DataFrame) -> DataFrame:
    """Every pair of a feed row and a parcel in one five-digit ZIP and at one house number, leading zeros aside.

    Both sides carry ``k_full`` and ``k_zip``, and the document or parcel number. Adds the
    comparisons of ``RESULTS``; a missing part counts as empty, and two empty parts agree.
    """
    def side(table: DataFrame, number: str, parts: tuple[str, ...], prefix: str) -> DataFrame:
        direction, street, kind, unit = parts
        return lookup_street_type(table, suffixes, kind, "_kind").select(
            F.substring("k_zip", 1, 5).alias("_zip5"), strip_leading_zeros(F.substring_index("k_full", " ", 1)).alias("_number"),
            F.col(number), F.col("k_full").alias(f"{prefix}full"), F.col("k_zip").alias(f"{prefix}zip"),
            address_key([street]).alias(f"{prefix}_street"), address_key([direction]).alias(f"{prefix}_direction"),
            address_key(["_kind"]).alias(f"{prefix}_type"), F.substring_index(address_key([unit]), " ", -1).alias(f"{prefix}_unit"))

    pairs = side(feed, "document_number", FEED_PARTS, "").join(side(parcels, "apn", PARCEL_PARTS, "parcel_"), ["_zip5", "_number"])
    edits = F.levenshtein("_street", "parcel__street", CLOSE_EDITS)
    agrees = {f"{part}_agrees": F.col(f"_{part}") == F.col(f"parcel__{part}") for part in ("direction", "type", "unit")}
    return pairs.select("document_number", "full", "zip", "apn", "parcel_full", "parcel_zip",
                        F.when(edits == 0, "same").when(edits > 0, "close").otherwise("other").alias("street_match"),
                        *[agreed.alias(name) for name, agreed in agrees.items()])


class Weights(NamedTuple):
    """probability of a match per pattern; share of pairs that match; and per class, the share of each comparison result."""
    probability: dict[tuple, float]
    match_share: float
    matches: dict[str, dict]
    others: dict[str, dict]


def learn_weights(counts: Mapping[tuple, int]) -> Weights:
    """Fit the two classes to the number of pairs per pattern, in the order of ``RESULTS``; at least one pair.

    The class with more equal streets is that of the matches.
    """
    patterns = sorted(counts, key=str)
    n = np.array([counts[p] for p in patterns], float)
    results = [(name, result) for name, of_name in RESULTS.items() for result in of_name]
    holds = np.array([[p[list(RESULTS).index(name)] == result for name, result in results] for p in patterns], float)

    # Each start gives every pattern a random chance to be a match.
    chance = np.random.default_rng(0).random((STARTS, len(patterns)))
    for _ in range(MOST_STEPS):
        weight = np.stack([chance, 1 - chance], 1) * n
        size = np.maximum(weight.sum(2, keepdims=True), 1e-300)
        shares = weight @ holds / size
        each = np.log(np.maximum(size / n.sum(), 1e-300)) + np.log(np.maximum(shares, 1e-300)) @ holds.T
        total = np.logaddexp(each[:, 0], each[:, 1])
        before, chance = chance, np.exp(each[:, 0] - total)
        if np.abs(chance - before).max() < 1e-9:
            break
    best = int(np.argmax(total @ n))
    match = int(shares[best, 1, 0] > shares[best, 0, 0])
    probability = np.exp(each[best, match] - total[best])

    def by_name(of_class: np.ndarray) -> dict[str, dict]:
        found = {name: {} for name in RESULTS}
        for (name, result), share in zip(results, of_class):
            found[name][result] = round(float(share), 4)
        return found

    return Weights(dict(zip(patterns, map(float, probability))), float(size[best, match, 0] / n.sum()),
                   by_name(shares[best, match]), by_name(shares[best, 1 - match]))
