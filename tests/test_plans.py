"""Plan shape: native expressions only, no Cartesian products, pruned and filtered scans."""

from __future__ import annotations

import pytest

from ridgeline.plans import course, property, weblogs


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


JOBS = {
    "enrich_feeds_with_parcels": lambda s, d: property.enrich_feeds_with_parcels(s, d, export=False),
    "reconcile_feeds_to_parcels": lambda s, d: property.reconcile_feeds_to_parcels(s, d, export=False),
    "link_recorder_addresses": lambda s, d: property.link_recorder_addresses(s, d, export=False),
    "item_similarities": course.item_similarities,
    "similar_movies": course.similar_movies,
    "top_similar_per_movie": course.top_similar_per_movie,
    "word_count_normalized": course.word_count_normalized,
    "hourly_hits": weblogs.hourly_hits,
    "movie_rating_summary": course.movie_rating_summary,
}


@pytest.mark.parametrize("name", sorted(JOBS))
def test_no_python_and_no_cartesian(spark, small_data, name):
    plan = plan_text(JOBS[name](spark, small_data))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, f"{name} plans {bad}"


def test_filter_and_columns_reach_the_scan(spark, small_data):
    plan = plan_text(course.min_temperature_by_station(spark, small_data))
    pushed = plan.split("PushedFilters: [", 1)[1].split("]", 1)[0]
    assert "EqualTo(measure_type,TMIN)" in pushed and "IsNotNull(reading)" in pushed
    assert "ReadSchema: struct<station_id:string,measure_type:string,reading:float>" in plan


def test_top_k_per_movie_limits_before_the_shuffle(spark, small_data):
    plan = plan_text(course.top_similar_per_movie(spark, small_data))
    assert "WindowGroupLimit" in plan


def test_similarities_are_computed_once_for_both_titles_of_a_pair(spark, small_data):
    plan = plan_text(course.top_similar_per_movie(spark, small_data))
    assert plan.count("MapInArrow") == 1 and "Union" not in plan
