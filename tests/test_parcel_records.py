"""Near misses, parcel histories and record outcomes against plain Python versions."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter, defaultdict

import pytest

from ridgeline.functions.address import street_type_lookup
from ridgeline.operators.linkage import feed_keys, near_pairs
from ridgeline.plans import property
from ridgeline.session import read_table
from tests.conftest import data_root


@pytest.fixture(params=["sf0.001", "odd"])
def data(request):
    return os.path.join(data_root(), request.param)


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def kept_parcels(spark, data) -> set[tuple[str, str]]:
    keys = property.parcel_address_keys(spark, data).where("full <> '' and zip <> ''")
    return {(r.full, r.zip) for r in keys.select("full", "zip").collect()}


def test_near_addresses_share_house_number_and_zip(spark):
    feed = spark.createDataFrame([("7 HAFE RD", "01000"), ("8 FENJO", "01000"), ("79 ELM AVE", "01000-1234"), ("12 MAIN ST", "01000"),
                                  ("5", "01000"), ("000 A", "01000")], "k_full string, k_zip string")
    parcels = spark.createDataFrame([("7 HAFEN RD", "01000"), ("8 FENJO RD", "01000"), ("079 ELM AVE", "01000"), ("13 MAIN ST", "01000"),
                                     ("5 ABC", "01000"), ("5 ABCD", "01000"), ("7 HAFE RD", "01001"), ("0 B", "01000")], feed.schema)
    found = {(r.f_full, r.p_full, r.distance) for r in near_pairs(feed, parcels).collect()}
    assert found == {("7 HAFE RD", "7 HAFEN RD", 1), ("8 FENJO", "8 FENJO RD", 3), ("79 ELM AVE", "079 ELM AVE", 0),
                     ("5", "5 ABC", 3), ("000 A", "0 B", 1)}


def test_near_misses_of_all_unmatched_records(spark, data):
    alone = property.enrich_feeds_with_parcels(spark, data, export=False).where("parcel_full is null").collect()
    by_zip = defaultdict(list)
    for full, zip_code in kept_parcels(spark, data):
        by_zip[zip_code[:5]].append((full, zip_code))
    want = Counter()
    for r in alone:
        number, _, street = r.full.partition(" ")
        for full, zip_code in by_zip[r.zip[:5]]:
            other_number, _, other_street = full.partition(" ")
            if number.lstrip("0") == other_number.lstrip("0") and edits(street, other_street) <= 3:
                want[r.feed, r.document_number, r.full, r.zip, full, zip_code, edits(street, other_street)] += 1
    found = property.near_miss_parcels(spark, data).drop("apn").collect()
    assert Counter(map(tuple, found)) == want
    assert want


def test_history_of_every_parcel(spark, data):
    suffixes = street_type_lookup(read_table(spark, data, "street_suffixes"))
    parcels = property.parcel_address_keys(spark, data).where("full <> '' and zip <> ''").collect()
    raw = defaultdict(set)  # the one-line addresses of the rows that may be kept for a parcel
    for p in parcels:
        raw[p.full, p.zip].add(p.raw)
    by_zip = defaultdict(list)
    for (full, zip_code), lines in raw.items():
        if len(lines) == 1:
            by_zip[zip_code].append((full, *lines))
    events = defaultdict(list)
    for feed, table in (("sale", "home_sales"), ("refi", "refinances")):
        rows = read_table(spark, data, table)
        n_columns, last = len(rows.columns), {}
        for r in feed_keys(rows, suffixes).collect():
            order = tuple((v is not None, v if v is not None else 0) for v in r[:n_columns])
            if r.document_number not in last or order > last[r.document_number][0]:
                last[r.document_number] = (order, r)
        for _, r in last.values():
            day, amount = (r.sale_date, r.sale_price) if feed == "sale" else (r.loan_date, r.loan_amount)
            if r.k_full and r.k_zip and day:
                for full, line in by_zip[r.k_zip]:
                    if {r.k_full, r.k_alt} & {full, line} or r.k_no_suite == line:
                        events[r.k_zip, full].append((day, feed == "refi", r.document_number, feed, amount))
    want = set()
    for (zip_code, full), own in events.items():
        price = None
        for i, (day, _, document, feed, amount) in enumerate(sorted(own, key=lambda e: e[:3]), 1):
            want.add((zip_code, full, i, feed, document, day, amount, price))
            price = amount if feed == "sale" and amount and amount > 0 else price
    rows = property.property_history(spark, data).drop("apn").collect()
    assert {tuple(r) for r in rows if len(raw[r.parcel_full, r.zip]) == 1} == want
    assert len(want) > 50


def test_events_of_one_day_have_an_order(spark):
    day, schema = dt.date(2024, 5, 1), "zip string, parcel_full string, feed string, document_number string, event_date date, amount int"
    rows = [("1", "a", "refi", "1", day, 70), ("1", "a", "sale", "3", day, 0), ("1", "a", "sale", "2", day, 50), ("1", "b", "sale", "4", day, None)]
    found = property.number_events(spark.createDataFrame(rows, schema)).collect()
    assert {(r.document_number, r.event_no, r.last_sale_price) for r in found} == {("2", 1, None), ("3", 2, 50), ("1", 3, 50), ("4", 1, None)}


def test_every_delivered_row_has_one_outcome(spark, data, scratch):
    rows = property.feed_record_outcomes(spark, data, out_dir=scratch)
    counts = Counter((r.feed, r.outcome) for r in rows.collect())
    unmatched = property.unmatched_feed_records(spark, data, export=False)
    assert (Counter(map(tuple, rows.where("outcome = 'unmatched'").select("feed", "document_number").collect()))
            == Counter(map(tuple, unmatched.select("feed", "document_number").collect())))
    matched = property.reconcile_feeds_to_parcels(spark, data, export=False).select("feed", "document_number", "full", "zip").distinct()
    assert (Counter(map(tuple, rows.where("outcome = 'matched'").select("feed", "document_number").collect()))
            == Counter(map(tuple, matched.select("feed", "document_number").collect())))
    for feed, table in (("sale", "home_sales"), ("refi", "refinances")):
        source = read_table(spark, data, table)
        assert sum(n for (f, _), n in counts.items() if f == feed) == source.count()
        dropped = spark.read.option("header", True).option("multiLine", True).csv(os.path.join(scratch, feed))
        assert dropped.columns == [*source.columns, "outcome"]
        assert Counter(r.outcome for r in dropped.collect()) == {o: counts[feed, o] for o in property.DROPPED if counts[feed, o]}
