"""Tables that grow with the input are joined by a shuffle, however small Spark takes them to be."""

from __future__ import annotations

from ridgeline.operators import graph
from ridgeline.plans import property


def _broadcast_joins(rows) -> list[str]:
    """Joins on a ZIP that send one side to every task; the street-type dictionary may go there."""
    plan = rows._jdf.queryExecution().executedPlan().toString().splitlines()
    assert any("SortMergeJoin" in line for line in plan)
    return [line for line in plan if "BroadcastHashJoin" in line and "zip" in line]


def test_match_counts_keep_feeds_and_parcels_from_the_driver(spark, small_data):
    assert not _broadcast_joins(property.feed_match_counts(spark, small_data))


def test_near_misses_keep_feeds_and_parcels_from_the_driver(spark, small_data):
    assert not _broadcast_joins(property.near_miss_parcels(spark, small_data))


def test_enriched_rows_keep_feeds_and_parcels_from_the_driver(spark, small_data):
    assert not _broadcast_joins(property.linkage_rule_breakdown(spark, small_data))
    assert not _broadcast_joins(property.match_rate_by_zip(spark, small_data))
    assert not _broadcast_joins(property.enrich_feeds_with_parcels(spark, small_data, export=False))


def test_recorder_links_keep_both_sides_from_the_driver(spark, small_data):
    assert not _broadcast_joins(property.link_recorder_addresses(spark, small_data, export=False))


def test_unmatched_rows_keep_feeds_and_parcels_from_the_driver(spark, small_data):
    assert not _broadcast_joins(property.unmatched_feed_records(spark, small_data, export=False))


def test_ranks_travel_to_the_edges_and_neither_is_broadcast(spark):
    state = spark.createDataFrame([(1, 1.0), (2, 2.0), (3, 4.0)], "id long, term double")
    weights = spark.createDataFrame([(1, 2, 0.5), (1, 3, 0.5), (3, 2, 0.25)], "src long, dst long, weight double")
    terms = graph._with_next_term(state, weights)
    assert {r.id: r.next for r in terms.collect()} == {1: 0.0, 2: 1.5, 3: 0.5}
    assert "Broadcast" not in terms._jdf.queryExecution().executedPlan().toString()
