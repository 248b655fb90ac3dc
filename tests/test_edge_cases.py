"""Edge cases of the address, text, log, graph, similarity and row operators,
on small rows built here (names and addresses are made up for the tests)."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ridgeline.functions.address import (
    address_key,
    alnum_only,
    clean_text,
    drop_single_letter_suffix,
    pad_zip,
    standardize_address,
    standardize_state,
    standardize_units,
    strip_leading_zeros,
    street_type_lookup,
)
from ridgeline.functions.dictionaries import street_suffixes
from ridgeline.functions.logs import parse_access_logs
from ridgeline.functions.measures import tenths_celsius_to_fahrenheit
from ridgeline.operators import aggregates, graph, text
from ridgeline.operators.linkage import FIVE_RULES, THREE_RULES, feed_keys, keep_linkable, match_pairs, parcel_keys
from ridgeline.operators.rows import keep_first, number_rows
from ridgeline.sources.lines import parse_adjacency, parse_vertex_names
from ridgeline.streaming.logs import endpoint_windows


def values(spark, expr, inputs, schema="v string"):
    df = spark.createDataFrame([(v,) for v in inputs], schema)
    return [r[0] for r in df.select(expr(F.col("v")).alias("out")).collect()]


def test_clean_text(spark):
    assert values(spark, clean_text, [" 12-B  O'Neil St. ", "a\tb", None]) == ["12B ONeil St", "ab", None]


def test_parcel_numbers(spark):
    assert values(spark, alnum_only, ["12-345.a", None, "001-0002-003"]) == ["12345a", "", "0010002003"]


def test_standardize_address(spark):
    got = values(spark, standardize_address,
                 ["Test # road", "Lake Shore Drive", "Meadow Lane", "Broadway", " 12-B  O'Neil St. ", None])
    assert got == ["TEST RD", "LK SHR DR", "MDWS LN", "BROADWAY", "12B ONEIL ST", None]


def test_suffix_list_has_every_spelling_once():
    pairs = street_suffixes()
    assert len(pairs) == 507
    assert len({k for k, _ in pairs}) == 507
    assert dict(pairs)["BYU"] == "BAYOU"


def test_standardize_units_and_states(spark):
    assert values(spark, standardize_units, ["Suite 4", "#2", None]) == ["STE 4", "2", None]
    assert values(spark, standardize_state, ["West Virginia", "IL", "il", " new york ", None]) == [
        "WV", "IL", "il", "NY", None]


def test_house_numbers_and_zip(spark):
    assert values(spark, strip_leading_zeros, ["0012B", "12AB", "000", None]) == ["12B", "12AB", "", ""]
    stripped = lambda c: drop_single_letter_suffix(strip_leading_zeros(c))
    assert values(spark, stripped, ["0012B", "12AB", "000"]) == ["12", "12AB", ""]
    assert values(spark, pad_zip, ["1004", "01004", "", None, "010041234"]) == [
        "01004", "01004", "", "", "010041234"]


def test_fahrenheit(spark):
    got = values(spark, tenths_celsius_to_fahrenheit, [-148.0, 0.0, 250.0], "v double")
    assert got == [5.36, 32.0, 77.0]


def test_feed_key_example(spark):
    feed = spark.createDataFrame(
        [("d1", "0012B", "n.", " Main ", "St.", None, "#2", "01004")],
        "document_number string, street_number string, direction_one string, street string, "
        "street_type string, direction_two string, suite string, zip string")
    suffixes = spark.createDataFrame([("ST", "ST"), ("STREET", "ST")], "street_type_c1 string, std_street_type_c1 string")
    row = feed_keys(feed, street_type_lookup(suffixes)).collect()[0]
    assert (row.k_full, row.k_alt, row.k_no_suite, row.k_zip) == ("12B N MAIN ST 2", "12 N MAIN ST 2", "12B N MAIN ST",
                                                                  "01004")


FEED_SCHEMA = ("document_number string, street_number string, direction_one string, street string, "
               "street_type string, direction_two string, suite string, zip string")
PARCEL_SCHEMA = ("apn string, situs_house_number string, situs_direction string, situs_street_name string, "
                 "situs_mode string, situs_quadrant string, situs_unit_number string, situs_street_address string, "
                 "zip5 string")


def _link(spark, feeds, parcels, rules, strip=True):
    suffixes = street_type_lookup(spark.createDataFrame(
        [("ST", "ST"), ("STREET", "ST")], "street_type_c1 string, std_street_type_c1 string"))
    f = spark.createDataFrame(feeds, FEED_SCHEMA)
    p = spark.createDataFrame(parcels, PARCEL_SCHEMA)
    kept_f = keep_linkable(feed_keys(f, suffixes, strip_zeros=strip), f.columns)
    kept_p = keep_linkable(parcel_keys(p, suffixes), p.columns)
    return match_pairs(kept_f, kept_p, rules, feed_payload=("document_number",), parcel_payload=("apn",)).collect()


def test_pair_meeting_every_rule_is_one_row(spark):
    rows = _link(spark, [("d", "12", None, "MAIN", "ST", None, None, "01004")],
                 [("p", "12", None, "MAIN", "ST", None, None, "12 MAIN ST", "01004")], THREE_RULES)
    assert [(r.document_number, r.p_apn, r.rule) for r in rows] == [("d", "p", "full_full")]


def test_feed_row_matching_two_parcels_gives_two_rows(spark):
    rows = _link(spark, [("d", "12", None, "MAIN", "ST", None, "4", "01004")],
                 [("p1", "12", None, "MAIN", "ST", None, "4", "x", "01004"),
                  ("p2", "1", None, "X", "ST", None, None, "12 MAIN ST", "01004")], THREE_RULES)
    assert sorted((r.p_apn, r.rule) for r in rows) == [("p1", "full_full"), ("p2", "no_suite_raw")]


def test_no_suite_is_never_compared_with_parcel_full(spark):
    rows = _link(spark, [("d", "12", None, "MAIN", "ST", None, "4", "01004")],
                 [("p", "12", None, "MAIN", "ST", None, None, "12 Main Street", "01004")], THREE_RULES)
    assert rows == []


def test_alternate_number_matches_and_zip_must_agree(spark):
    parcels = [("p", "12", None, "MAIN", "ST", None, None, "12 Main Street", "01004")]
    rows = _link(spark, [("d", "12B", None, "Main", "St", None, None, "01004")], parcels, FIVE_RULES)
    assert [(r.p_apn, r.rule) for r in rows] == [("p", "alt_full")]
    assert _link(spark, [("d", "12B", None, "Main", "St", None, None, "01005")], parcels, FIVE_RULES) == []
    assert _link(spark, [("d", "12", None, "Main", "St", None, None, None)], parcels, FIVE_RULES) == []


def test_keep_first_takes_least_row_nulls_first(spark):
    df = spark.createDataFrame([("k", "b", 2), ("k", None, 9), ("k", "a", 1), ("j", "z", 0)], "k string, a string, b int")
    got = sorted(tuple(r) for r in keep_first(df, ["k"]).collect())
    assert got == [("j", "z", 0), ("k", None, 9)]


def test_number_rows_is_consecutive_in_order(spark):
    df = spark.range(0, 1000, numPartitions=7).select((F.col("id") * 7919 % 1000).alias("v"))
    rows = number_rows(df.repartition(5), [F.col("v").desc()]).collect()
    assert [r.position for r in rows] == list(range(1, 1001))
    assert [r.v for r in sorted(rows, key=lambda r: r.position)] == list(range(999, -1, -1))


def test_friend_means(spark):
    people = spark.createDataFrame([(1, "a", 30, 1), (2, "b", 30, 2), (3, "c", None, None)],
                                   "id bigint, name string, age int, friends int")
    avg = {r.age: r.friends_avg for r in aggregates.avg_friends_by_age(people).collect()}
    whole = {r.age: r.friends_avg for r in aggregates.whole_avg_friends_by_age(people).collect()}
    assert avg == {30: 1.5, None: None} and whole == {30: 1, None: None}


def test_normalized_words(spark):
    docs = spark.createDataFrame([("Don't stop, don't.\r\ncafé",), (None,)], "text string")
    got = {r.word: r.n for r in text.word_count_normalized(docs).collect()}
    assert got == {"don": 2, "t": 2, "stop": 1, "caf": 1}
    raw = {r.word: r.n for r in text.word_count(docs).collect()}
    assert raw == {"Don't": 1, "stop,": 1, "don't.": 1, "café": 1}


def test_adjacency_and_degrees(spark):
    lines = spark.createDataFrame([("1 2 3 ",), ("1 3",), ("4",), ("",), ("  ",)], "value string")
    adjacency = parse_adjacency(lines)
    counts = {r.id: r.connections for r in graph.connection_counts(adjacency).collect()}
    assert counts == {1: 3, 4: 0}
    edges = spark.createDataFrame([(1, 2), (1, 2), (2, 1)], "src bigint, dst bigint")
    assert {r.id: r.degree for r in graph.degrees(edges).collect()} == {1: 3, 2: 3}


def test_vertex_names(spark):
    lines = spark.createDataFrame([('7 "RED FOX "',), ("8 no quotes",), ('x "BAD ID"',)], "value string")
    assert sorted(map(tuple, parse_vertex_names(lines).collect()), key=str) == [(7, "RED FOX"), (None, "BAD ID")]


@pytest.mark.parametrize("source,target,expected", [(1, 4, (2, 2)), (1, 5, (3, 1)), (5, 1, (None, 0)),
                                                    (3, 3, (0, 0))])
def test_degrees_of_separation(spark, source, target, expected):
    edges = spark.createDataFrame([(1, 2), (1, 3), (2, 4), (3, 4), (4, 5)], "src bigint, dst bigint")
    row = graph.degrees_of_separation(edges, source, target).collect()[0]
    assert (row.distance, row.directions) == expected


def test_hop_distances(spark):
    edges = spark.createDataFrame([(1, 2), (1, 3), (2, 4), (3, 4), (4, 5)], "src bigint, dst bigint")
    vertices = spark.createDataFrame([(i, f"v{i}") for i in range(1, 7)], "id bigint, name string")
    got = {r.id: r.distance for r in graph.hop_distances(edges, vertices, 1, max_depth=2).collect()}
    assert got == {1: 0, 2: 1, 3: 1, 4: 2, 5: None, 6: None}


def test_log_line_parsing(spark):
    lines = spark.createDataFrame([('10.0.0.1 - - [01/Jan/2024:00:00:07 -0000] "GET /a HTTP/1.1" 304 -',),
                                   ('h.example.com - - [01/Jan/2024:01:00:07 +0100] "GET /b" 200 12',),
                                   ("malformed line",)], "value string")
    rows = parse_access_logs(lines).collect()
    assert (rows[0].host, rows[0].endpoint, rows[0].status, rows[0].content_size) == ("10.0.0.1", "/a", 304, None)
    assert (rows[1].protocol, rows[1].content_size, rows[1].event_time) == ("", 12, dt.datetime(2024, 1, 1, 0, 0, 7))
    assert tuple(rows[2]) == ("", "", "", "", "", None, None, None)


def test_sliding_windows_by_log_time(spark):
    lines = spark.createDataFrame([('h.example.com - - [01/Jan/2024:00:00:25 -0000] "GET /a HTTP/1.1" 200 1',)],
                                  "value string")
    rows = endpoint_windows(parse_access_logs(lines)).orderBy("window_start").collect()
    assert [r.window_start.strftime("%H:%M:%S") for r in rows] == ["00:00:00", "00:00:10", "00:00:20"]
    assert all((r.window_end - r.window_start).seconds == 30 and r.n == 1 for r in rows)
