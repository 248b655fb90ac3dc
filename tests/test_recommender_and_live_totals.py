"""Saved and tuned recommenders, and a stream that runs until it is asked to stop."""

from __future__ import annotations

import os
import threading
import time
from collections import Counter

import pytest

from ridgeline.plans import course, weblogs
from ridgeline.session import read_table
from ridgeline.streaming import logs


def test_chosen_users_are_scored_by_a_saved_model(spark, small_data, scratch):
    fitted = course.fit_recommender(spark, small_data, scratch)
    known = [r.id for r in fitted.userFactors.select("id").limit(3).collect()]
    rows = course.recommend_to_users(spark, small_data, [*known, known[0], -5], scratch).collect()
    assert Counter(r.user_id for r in rows) == {u: 10 for u in known}
    by_user = {u: sorted((r for r in rows if r.user_id == u), key=lambda r: r.rank) for u in known}
    for own in by_user.values():
        assert [r.rank for r in own] == list(range(1, 11)) and len({r.movie_id for r in own}) == 10
        assert all(a.score >= b.score for a, b in zip(own, own[1:]))


def test_recently_active_users_by_default(spark, small_data):
    ratings = read_table(spark, small_data, "ratings").collect()
    latest = max(r.rated_at for r in ratings)
    active = {r.user_id for r in ratings if r.rated_at >= latest - 2_592_000} & {r.user_id for r in ratings if r.rating is not None}
    assert {r.user_id for r in course.recommend_to_active_users(spark, small_data).collect()} == active


def test_tuning_holds_out_the_latest_ratings(spark, scratch):
    data = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    rows = course.tune_recommender(spark, data, model_dir=scratch).collect()
    ratings = [r for r in read_table(spark, data, "ratings").collect() if r.rating is not None]
    latest = {}
    for r in ratings:
        latest[r.user_id] = max(latest.get(r.user_id, 0), r.rated_at)
    train = [r for r in ratings if r.rated_at < latest[r.user_id]]
    users, movies, mean = {r.user_id for r in train}, {r.movie_id for r in train}, sum(r.rating for r in train) / len(train)
    scored = [r for r in ratings if r.rated_at == latest[r.user_id] and r.user_id in users and r.movie_id in movies]
    baseline = (sum((r.rating - mean) ** 2 for r in scored) / len(scored)) ** 0.5
    assert [r.reg_param for r in rows] == [0.01, 0.1, 0.3]
    for r in rows:
        assert (r.n_train, r.n_scored, r.baseline_rmse) == (len(train), len(scored), pytest.approx(baseline))
    [best] = [r for r in rows if r.chosen]
    assert best.rmse == min(r.rmse for r in rows) and best.rmse < baseline and rows[1].rmse < rows[0].rmse
    assert course.recommend_to_users(spark, data, [ratings[0].user_id], scratch).count() == 10


def test_tuning_without_earlier_ratings(spark, scratch):
    spark.createDataFrame([(1, 1, 5, 10), (2, 1, 4, 10)], "user_id long, movie_id long, rating int, rated_at long").write.parquet(f"{scratch}/ratings.parquet")
    rows = course.tune_recommender(spark, scratch).collect()
    assert [(r.n_train, r.n_scored, r.rmse, r.baseline_rmse, r.chosen) for r in rows] == [(0, 0, None, None, False)] * 3


def test_totals_grow_until_the_stream_is_asked_to_stop(spark, small_data, scratch):
    lines = read_table(spark, small_data, "access_log").select("value")
    folder, out, marker = (f"{scratch}/{name}" for name in ("in", "out", "stop"))
    early = "pmod(hash(value), 2) = 0"
    lines.where(early).repartition(2).write.text(folder)

    def add_files_then_ask():
        while not os.path.exists(f"{out}/batch=0/_SUCCESS"):
            time.sleep(0.2)
        lines.where(f"not {early}").repartition(3).write.mode("append").text(folder)
        open(marker, "w").close()

    other = threading.Thread(target=add_files_then_ask)
    other.start()
    found = logs.live_endpoint_totals(spark, folder, out, f"{scratch}/checkpoint", logs.stop_on_request(spark, marker)).collect()
    other.join()
    want = Counter()
    errors, last = Counter(), {}
    for r in weblogs.parse_access_logs(spark, small_data).where("endpoint <> ''").collect():
        want[r.endpoint] += 1
        errors[r.endpoint] += bool(r.status and 500 <= int(r.status) <= 599)
        if r.event_time:
            last[r.endpoint] = max(last.get(r.endpoint, r.event_time), r.event_time)
    assert {r.endpoint: (r.n, r.errors, r.last_seen) for r in found} == {e: (n, errors[e], last.get(e)) for e, n in want.items()}


def test_a_batch_still_being_written_is_passed_over(spark, scratch):
    spark.range(3).write.parquet(f"{scratch}/batch=7")
    spark.range(1).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{scratch}/batch=8")
    assert logs.read_newest(spark, scratch).count() == 3
