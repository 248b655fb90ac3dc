"""Learned address links, the repeat-sales index and recommendations by similar titles."""

from __future__ import annotations

import datetime as dt
import itertools
import os
from collections import Counter

import numpy as np
import pytest

from ridgeline.operators.match_weights import FEED_PARTS, PARCEL_PARTS, RESULTS, compared_pairs, learn_weights
from ridgeline.operators.price_index import index_levels, repeat_sales
from ridgeline.plans import property
from tests.conftest import data_root


def test_weights_recover_known_rates():
    matches = {"street_match": (0.85, 0.1, 0.05), "direction_agrees": (0.9, 0.1), "type_agrees": (0.95, 0.05), "unit_agrees": (0.8, 0.2)}
    others = {"street_match": (0.02, 0.03, 0.95), "direction_agrees": (0.4, 0.6), "type_agrees": (0.2, 0.8), "unit_agrees": (0.5, 0.5)}
    counts, truth = {}, {}
    for pattern in itertools.product(*RESULTS.values()):
        at = [RESULTS[name].index(result) for name, result in zip(RESULTS, pattern)]
        a, b = (share * np.prod([rates[name][i] for name, i in zip(RESULTS, at)]) for share, rates in ((0.3, matches), (0.7, others)))
        counts[pattern], truth[pattern] = round(1e7 * (a + b)), a / (a + b)
    found = learn_weights(counts)
    assert found.match_share == pytest.approx(0.3, abs=0.01)
    assert all(found.probability[p] == pytest.approx(truth[p], abs=0.01) for p in counts)
    assert found.matches["unit_agrees"][True] == pytest.approx(0.8, abs=0.01)
    assert 0 <= learn_weights({("same", True, True, True): 1}).probability["same", True, True, True] <= 1


def test_addresses_are_compared_part_by_part(spark):
    suffixes = spark.createDataFrame([("STREET", "ST"), ("ST", "ST")], "_sfx_key string, _sfx_std string")
    feed = spark.createDataFrame([("007 N MAIN", "01000-12", "d", "n.", "Main", "Street", "Apt 4")],
                                 ", ".join(f"{c} string" for c in ("k_full", "k_zip", "document_number", *FEED_PARTS)))
    parts = [("N", "MAIN", "st", "4"), (None, "Mains", None, None), ("N", "Maisns", "ST", "unit 4"), ("S", "M", "AVE", "APT"), ("N", None, "ST", "4")]
    parcels = spark.createDataFrame([("7 A", "01000", str(i), *p) for i, p in enumerate(parts)] + [("8 A", "01000", "x", *parts[0]), ("7 A", "01001", "y", *parts[0])],
                                    ", ".join(f"{c} string" for c in ("k_full", "k_zip", "apn", *PARCEL_PARTS)))
    found = {r.apn: tuple(r[name] for name in RESULTS) for r in compared_pairs(feed, parcels, suffixes).collect()}
    assert found == {"0": ("same", True, True, True), "1": ("close", False, False, False), "2": ("close", True, True, True),
                     "3": ("other", False, False, False), "4": ("other", True, True, True)}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_probable_links_are_all_pairs_at_one_house_number(spark, folder):
    data = os.path.join(data_root(), folder)
    rows = property.probable_address_links(spark, data).collect()
    parcels = {(r.full, r.zip) for r in property.parcel_address_keys(spark, data).where("full <> '' and zip <> ''").collect()}
    feeds = {(r.feed, r.full, r.zip) for r in property.feed_address_keys(spark, data).where("full <> '' and zip <> ''").collect()}

    def place(full: str, zip_code: str) -> tuple[str, str]:
        return full.split(" ")[0].lstrip("0"), zip_code[:5]

    n_parcels = Counter(itertools.starmap(place, parcels))
    assert len(rows) == sum(n_parcels[place(full, zip_code)] for _, full, zip_code in feeds)
    assert len({(r.feed, r.full, r.zip, r.parcel_full, r.parcel_zip) for r in rows}) == len(rows)
    by_pattern = {}
    for r in rows:
        assert place(r.full, r.zip) == place(r.parcel_full, r.parcel_zip) and 0 <= r.probability <= 1
        assert by_pattern.setdefault((r.street_match, r.direction_agrees, r.type_agrees, r.unit_agrees), r.probability) == r.probability
    if folder == "sf0.001":
        assert by_pattern["same", True, True, True] == max(by_pattern.values()) > 0.5


def test_index_compares_each_parcel_with_its_earlier_sale(spark):
    rows = [("a", "2024-01-05", "1", 100.0), ("a", "2024-03-09", "2", 120.0), ("b", "2024-03-01", "3", 200.0), ("b", "2024-04-01", "4", 220.0),
            ("c", "2024-05-01", "5", 50.0), ("c", "2024-05-20", "6", 99.0), ("d", "2024-06-01", "7", 10.0), ("d", "2024-07-01", "8", 20.0)]
    sales = spark.createDataFrame([("z", p, dt.date.fromisoformat(d), n, a) for p, d, n, a in rows],
                                  "zip string, parcel_full string, event_date date, document_number string, amount double")
    levels = index_levels([tuple(r) for r in repeat_sales(sales).collect()])
    assert [(m.month, n, v and round(v, 6)) for m, n, v in levels] == [(1, 1, 100.0), (3, 2, 120.0), (4, 1, 132.0), (6, 1, None), (7, 1, None)]
    assert index_levels([]) == []


def test_index_is_the_least_squares_solution():
    rng = np.random.default_rng(1)
    months = [dt.date(2020, m, 1) for m in range(1, 13)]
    pairs = [(months[i], months[j], 1, rng.normal()) for i in range(12) for j in range(i + 1, 12) for _ in range(rng.integers(1, 4))]
    design = np.array([[(m == later) - float(m == earlier) for m in months[1:]] for earlier, later, _, _ in pairs])
    want, *_ = np.linalg.lstsq(design, np.array([p[3] for p in pairs]), rcond=None)
    assert [v for _, _, v in index_levels(pairs)] == pytest.approx([100.0, *(100 * np.exp(want))])


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_index_of_the_tables(spark, folder):
    found = property.repeat_sales_price_index(spark, os.path.join(data_root(), folder)).orderBy("month").collect()
    assert all(r.month.day == 1 and r.n_pairs > 0 for r in found) and (not found or found[0].price_index == 100)
