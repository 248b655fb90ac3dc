"""Laws for jobs whose output is not fixed: ALS, the random regression split and
the approximate log aggregates."""

from __future__ import annotations

import os

import duckdb
from pyspark.sql import Window
from pyspark.sql import functions as F

from ridgeline.operators import ml
from ridgeline.plans import course, weblogs
from ridgeline.session import read_table
from tests.oracle import reference_sql


def test_als_recommendations(spark, small_data):
    recs = course.als_recommendations(spark, small_data)
    ratings = read_table(spark, small_data, "ratings")
    users = ratings.select("user_id").distinct().count()
    per_user = recs.groupBy("user_id").agg(F.count("*").alias("n"), F.countDistinct("movie_id").alias("d"))
    assert per_user.count() == users
    assert per_user.where("n != 10 OR d != 10").count() == 0
    w = Window.partitionBy("user_id").orderBy("rank")
    rising = recs.withColumn("prev", F.lag("score").over(w)).where("prev IS NOT NULL AND score > prev")
    assert rising.count() == 0
    model = ml.train_als(ratings)
    rated = ratings.where("rating IS NOT NULL")
    mean = rated.agg(F.avg("rating")).collect()[0][0]
    baseline = rated.agg(F.sqrt(F.avg((F.col("rating") - F.lit(mean)) ** 2))).collect()[0][0]
    assert ml.training_rmse(model, ratings) < baseline


def test_regression_predictions_split_and_line(spark, small_data):
    preds = course.linear_regression_predictions(spark, small_data)
    points = ml.points_from_events(read_table(spark, small_data, "events"))
    assert preds.select("id").distinct().count() == preds.count() <= points.count()
    joined = preds.join(points.select("id", "x"), "id")
    rows = joined.orderBy("x").collect()
    (x0, p0), (x1, p1) = (rows[0].x, rows[0].prediction), (rows[-1].x, rows[-1].prediction)
    slope = (p1 - p0) / (x1 - x0)
    assert all(abs(r.prediction - (p0 + slope * (r.x - x0))) < 1e-9 for r in rows)


def test_fit_matches_closed_form(spark, small_data):
    got = course.fit_linear_regression(spark, small_data).collect()[0]
    con = duckdb.connect()
    con.execute(f"CREATE VIEW events AS SELECT * FROM read_parquet('{os.path.join(small_data, 'events.parquet')}')")
    slope, intercept = con.execute(reference_sql("fit_linear_regression")).fetchall()[0]
    assert abs(got.slope - slope) < 1e-6 and abs(got.intercept - intercept) < 1e-6


def test_approx_distinct_hosts(spark, small_data):
    logs = weblogs.parse_access_logs(spark, small_data)
    approx = {r.day: r.approx_hosts for r in weblogs.approx_distinct_hosts_per_day(spark, small_data).collect()}
    exact = {r.day: r.n for r in logs.where("event_time IS NOT NULL AND host != ''")
             .groupBy(F.to_date("event_time").alias("day")).agg(F.countDistinct("host").alias("n")).collect()}
    assert approx.keys() == exact.keys()
    for day, n in exact.items():
        assert (approx[day] == n) if n < 100 else abs(approx[day] - n) <= 0.1 * n


def test_approx_quantile_ranks(spark, small_data):
    logs = weblogs.parse_access_logs(spark, small_data).where("endpoint != '' AND content_size IS NOT NULL")
    sizes = {}
    for r in logs.select("endpoint", "content_size").collect():
        sizes.setdefault(r.endpoint, []).append(r.content_size)
    for r in weblogs.approx_response_size_quantiles(spark, small_data).collect():
        values = sorted(sizes[r.endpoint])
        n = len(values)
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.95, r.p95)):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(k - q * n) for k in ranks) <= 1 + 0.01 * n
