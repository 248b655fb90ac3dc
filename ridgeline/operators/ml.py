"""Recommendation and regression with Spark MLlib."""

from __future__ import annotations

import logging

from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

log = logging.getLogger(__name__)


# --- regression -----------------------------------------------------------------

def points_from_events(events: DataFrame) -> DataFrame:
    """Labelled points derived from events: k = (event_id·37 mod 401) − 200,
    x = k / 100, label = (8k + floor(value) − 50) / 1000; rows without a value dropped."""
    k = (F.col("event_id") * 37) % 401 - 200
    rows = events.where(F.col("value").isNotNull())
    return rows.select(
        F.col("event_id").alias("id"),
        ((k * 8 + F.floor("value") - 50).cast("double") / 1000.0).alias("label"),
        (k.cast("double") / 100.0).alias("x"),
    )


def assemble_features(df: DataFrame, columns: list[str], label: str = "label") -> DataFrame:
    """(label, features) with the given numeric columns packed into a vector."""
    assembler = VectorAssembler(inputCols=columns, outputCol="features")
    return assembler.transform(df).select("*")


def fit_linear_regression(train: DataFrame, reg_param: float = 0.3, elastic_net: float = 0.8,
                          max_iter: int = 100, tol: float = 1e-6) -> LinearRegressionModel:
    """Elastic-net least squares with an intercept and standardized features."""
    lr = LinearRegression(featuresCol="features", labelCol="label", regParam=reg_param,
                          elasticNetParam=elastic_net, maxIter=max_iter, tol=tol)
    return lr.fit(train)


def train_test_split(df: DataFrame, weights: tuple[float, float] = (0.5, 0.5), seed: int = 42,
                     key: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Disjoint random halves. With ``key`` the split hashes the key, so it does not
    depend on partitioning or row order."""
    if key is None:
        first, second = df.randomSplit(list(weights), seed=seed)
        return first, second
    cut = weights[0] / float(sum(weights))
    bucket = (F.xxhash64(F.col(key), F.lit(seed)).cast("decimal(20,0)") % 1_000_000) / 1_000_000.0
    u = F.abs(bucket)
    return df.where(u < cut), df.where(u >= cut)


def predict_linear(model: LinearRegressionModel, test: DataFrame) -> DataFrame:
    """Predictions for held-out rows."""
    return model.transform(test)


# --- recommendation ---------------------------------------------------------------

def latest_held_out(ratings: DataFrame, user: str = "user_id") -> tuple[DataFrame, DataFrame]:
    """(training rows, held-out rows): held out are each user's ratings at that user's latest time."""
    rated = ratings.where(F.col("rating").isNotNull())
    latest = rated.groupBy(user).agg(F.max("rated_at").alias("_latest"))
    split = rated.join(latest, user)
    is_last = F.col("rated_at") == F.col("_latest")
    return split.where(~is_last).drop("_latest"), split.where(is_last).drop("_latest")


def held_out_errors(model: ALSModel, held_out: DataFrame, mean: float, user: str = "user_id", item: str = "movie_id") -> Row:
    """(n_scored, rmse, baseline_rmse) over the rows whose user and item the model knows; the baseline predicts ``mean``."""
    scored = model.transform(held_out.select(F.col(user).cast("int").alias("user"), F.col(item).cast("int").alias("item"), "rating"))
    known = scored.where(~F.isnan("prediction"))

    def rmse(predicted: Column) -> Column:
        return F.sqrt(F.avg(F.pow(F.col("rating") - predicted, 2)))

    return known.agg(F.count(F.lit(1)).alias("n_scored"), rmse(F.col("prediction")).alias("rmse"),
                     rmse(F.lit(mean)).alias("baseline_rmse")).first()


def train_als(ratings: DataFrame, rank: int = 10, max_iter: int = 5, reg_param: float = 0.01,
              seed: int = 42, user: str = "user_id", item: str = "movie_id") -> ALSModel:
    """Explicit-feedback ALS on every row with a non-null rating, repeats included."""
    rows = ratings.where(F.col("rating").isNotNull()).select(
        F.col(user).cast("int").alias("user"), F.col(item).cast("int").alias("item"),
        F.col("rating").cast("float").alias("rating"))
    als = ALS(rank=rank, maxIter=max_iter, regParam=reg_param, seed=seed, userCol="user", itemCol="item",
              ratingCol="rating", implicitPrefs=False, coldStartStrategy="nan")
    return als.fit(rows)


def training_rmse(model: ALSModel, ratings: DataFrame, user: str = "user_id", item: str = "movie_id") -> float:
    """Root-mean-square error of the model on its training rows."""
    rows = ratings.where(F.col("rating").isNotNull()).select(
        F.col(user).cast("int").alias("user"), F.col(item).cast("int").alias("item"),
        F.col("rating").cast("float").alias("rating"))
    scored = model.transform(rows)
    return RegressionEvaluator(metricName="rmse", labelCol="rating", predictionCol="prediction").evaluate(scored)


def recommend_items(model: ALSModel, k: int = 10, users: DataFrame | None = None) -> DataFrame:
    """(user_id, rank, movie_id, score): top k predictions per user, already rated items included."""
    recs = model.recommendForAllUsers(k) if users is None else model.recommendForUserSubset(
        users.select(F.col(users.columns[0]).cast("int").alias("user")), k)
    exploded = recs.select("user", F.posexplode("recommendations").alias("_pos", "_rec"))
    return exploded.select(
        F.col("user").cast("long").alias("user_id"),
        (F.col("_pos") + 1).cast("int").alias("rank"),
        F.col("_rec.item").cast("long").alias("movie_id"),
        F.col("_rec.rating").cast("float").alias("score"),
    )
