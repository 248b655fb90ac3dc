"""Jobs over the people, weather, orders, ratings, documents and hero tables.

Each job takes a session and the folder holding the Parquet tables, reads what
it needs and returns a DataFrame; nothing is collected.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.ml.recommendation import ALSModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.operators import aggregates as agg
from ridgeline.operators import graph, ml, similarity, text
from ridgeline.operators.joins import least_name_per_id
from ridgeline.operators.rows import number_rows, number_small
from ridgeline.session import checkpoint_root, model_folder, read_table
from ridgeline.sources.lines import parse_adjacency, parse_vertex_names

log = logging.getLogger(__name__)

RECOMMENDER, TUNED_RECOMMENDER = "recommender", "tuned-recommender"
ACTIVE_SECONDS = 30 * 24 * 3600


# --- people -------------------------------------------------------------------

def count_by_age(spark: SparkSession, data: str) -> DataFrame:
    """Number of people per age."""
    return agg.count_by_age(read_table(spark, data, "people"))


def avg_friends_by_age(spark: SparkSession, data: str) -> DataFrame:
    """Mean friends per age, rounded half up to two decimals."""
    return agg.avg_friends_by_age(read_table(spark, data, "people"))


def whole_avg_friends_by_age(spark: SparkSession, data: str) -> DataFrame:
    """Mean friends per age in whole numbers, truncated."""
    return agg.whole_avg_friends_by_age(read_table(spark, data, "people"))


def teenagers_sql(spark: SparkSession, data: str) -> DataFrame:
    """People aged 13 to 19, answered by SQL over a registered view."""
    return agg.select_by_sql(read_table(spark, data, "people"), view="people", low=13, high=19)


def people_age_plus_ten(spark: SparkSession, data: str) -> DataFrame:
    """Each name with the age ten years on."""
    return agg.age_plus(read_table(spark, data, "people"), 10)


def people_under_21(spark: SparkSession, data: str) -> DataFrame:
    """People younger than 21."""
    return agg.people_under(read_table(spark, data, "people"), 21)


# --- weather ------------------------------------------------------------------

def min_temperature_by_station(spark: SparkSession, data: str) -> DataFrame:
    """Lowest TMIN per station in °F."""
    return agg.min_temperature(read_table(spark, data, "weather_readings"))


def max_temperature_by_station(spark: SparkSession, data: str) -> DataFrame:
    """Highest TMAX per station in °F."""
    return agg.max_temperature(read_table(spark, data, "weather_readings"))


def station_temperature_extremes(spark: SparkSession, data: str) -> DataFrame:
    """Coldest minimum, hottest maximum and row count per station in one pass."""
    return agg.temperature_extremes(read_table(spark, data, "weather_readings"))


def monthly_station_climate(spark: SparkSession, data: str) -> DataFrame:
    """Monthly mean high, mean low and precipitation per station, from readings that passed quality control."""
    return agg.monthly_climate(read_table(spark, data, "weather_readings"))


# --- spending -----------------------------------------------------------------

def total_spent_by_customer(spark: SparkSession, data: str) -> DataFrame:
    """Exact spend per customer, each order rounded to the cent."""
    return agg.total_spent(agg.purchases_from_orders(read_table(spark, data, "orders")))


def customers_by_spend(spark: SparkSession, data: str) -> DataFrame:
    """Customers numbered from the lowest total spend, ties by customer id."""
    totals = total_spent_by_customer(spark, data)
    return number_rows(totals, [F.col("total_spent").asc(), F.col("cust_id").asc()])


# --- ratings ------------------------------------------------------------------

def _ratings(spark: SparkSession, data: str) -> DataFrame:
    return read_table(spark, data, "ratings")


def _titles(spark: SparkSession, data: str) -> DataFrame:
    return read_table(spark, data, "movies").select("movie_id", "title")


def count_rating_lines(spark: SparkSession, data: str) -> DataFrame:
    """Number of ratings rows."""
    return agg.count_rows(_ratings(spark, data))


def rating_histogram(spark: SparkSession, data: str) -> DataFrame:
    """Rows per rating value."""
    return agg.rating_histogram(_ratings(spark, data))


def movie_popularity(spark: SparkSession, data: str) -> DataFrame:
    """Rating rows per title."""
    return agg.item_popularity(_ratings(spark, data))


def top_rated_movies(spark: SparkSession, data: str, k: int = 10) -> DataFrame:
    """The k most-rated titles, ties by smaller id."""
    order = [F.col("n").desc(), F.col("movie_id").asc()]
    top = movie_popularity(spark, data).orderBy(*order).limit(k)
    return number_small(top, order).select("position", "movie_id", "n")


def movies_by_popularity_named(spark: SparkSession, data: str) -> DataFrame:
    """Every rated title with its name, numbered from the least rated."""
    counts = movie_popularity(spark, data)
    named = counts.join(_titles(spark, data), "movie_id", "left")
    ranked = number_rows(named, [F.col("n").asc(), F.col("movie_id").asc()])
    return ranked.select("position", "movie_id", "title", "n")


def movie_rating_summary(spark: SparkSession, data: str) -> DataFrame:
    """Per title: rating count, mean rating, distinct raters and name."""
    summary = agg.rating_summary(_ratings(spark, data))
    named = summary.join(_titles(spark, data), "movie_id", "left")
    return named.select("movie_id", "title", "n_ratings", "mean_rating", "n_users")


def item_similarities(spark: SparkSession, data: str) -> DataFrame:
    """Cosine similarity of every co-rated pair of titles."""
    return similarity.item_similarities(_ratings(spark, data))


def similarity_pair_load(spark: SparkSession, data: str) -> DataFrame:
    """Co-rating pairs each user adds to the similarity self-join, to size it before running it."""
    return similarity.pair_load(_ratings(spark, data))


def similar_movies(spark: SparkSession, data: str, movie_id: int = 2571, min_score: float = 0.97,
                   min_pairs: int = 50, k: int = 10) -> DataFrame:
    """Titles most similar to one title, scores and support strictly above the thresholds."""
    return similarity.similar_items(_ratings(spark, data), _titles(spark, data), movie_id, min_score, min_pairs, k)


def similar_movies_large(spark: SparkSession, data: str) -> DataFrame:
    """similar_movies with the large-cluster thresholds: support above 1000, top 50."""
    return similar_movies(spark, data, movie_id=2571, min_score=0.97, min_pairs=1000, k=50)


def top_similar_per_movie(spark: SparkSession, data: str, min_pairs: int = 50, k: int = 10) -> DataFrame:
    """Each title's ten most similar titles with more than 50 common raters."""
    return similarity.top_similar_per_item(item_similarities(spark, data), min_pairs, k)


def recommend_by_similar_titles(spark: SparkSession, data: str) -> DataFrame:
    """Ten titles per user that resemble those they liked, each with the liked title that speaks for it most."""
    found = similarity.recommend_similar(_ratings(spark, data), top_similar_per_movie(spark, data))
    return found.join(_titles(spark, data), "movie_id", "left").select("user_id", "rank", "movie_id", "title", "score", "because_movie_id")


def als_recommendations(spark: SparkSession, data: str, k: int = 10, model_dir: str | None = None) -> DataFrame:
    """ALS (rank 10, 5 iterations, λ 0.01, seed 42) on all ratings; top 10 titles per user.

    The fitted model is saved for later scoring and its training RMSE logged.
    """
    return _with_titles(spark, data, ml.recommend_items(fit_recommender(spark, data, model_dir), k))


def _with_titles(spark: SparkSession, data: str, recommended: DataFrame) -> DataFrame:
    named = recommended.join(_titles(spark, data), "movie_id", "left")
    return named.select("user_id", "rank", "movie_id", "title", "score")


def fit_recommender(spark: SparkSession, data: str, model_dir: str | None = None) -> ALSModel:
    """Fit the recommender on all ratings and save it, by default in the warehouse's folder for it."""
    ratings = _ratings(spark, data)
    model = ml.train_als(ratings)
    path = model_dir or model_folder(spark, RECOMMENDER)
    model.write().overwrite().save(path)
    log.info("ALS model saved to %s; training RMSE %.6f", path, ml.training_rmse(model, ratings))
    return model


def recommend_to_users(spark: SparkSession, data: str, users: Sequence[int] | None = None, model_dir: str | None = None,
                       k: int = 10) -> DataFrame:
    """The k best titles for chosen users by a saved recommender, without fitting one.

    ``users`` are any user ids; by default those who rated in the last 30 days of the ratings. Users whom the
    recommender doesn't know give no row.
    """
    model = ALSModel.load(model_dir or model_folder(spark, RECOMMENDER))
    if users is None:
        ratings = _ratings(spark, data)
        latest = ratings.agg(F.max("rated_at").alias("latest"))
        chosen = ratings.join(latest, F.col("rated_at") >= F.col("latest") - ACTIVE_SECONDS).select("user_id").distinct()
    else:
        chosen = spark.createDataFrame([(u,) for u in set(users)], "user_id long")
    return _with_titles(spark, data, ml.recommend_items(model, k, chosen))


def recommend_to_active_users(spark: SparkSession, data: str) -> DataFrame:
    """Fit and save the recommender, then load it and recommend to the recently active users."""
    fit_recommender(spark, data)
    return recommend_to_users(spark, data)


def tune_recommender(spark: SparkSession, data: str, reg_params: Sequence[float] = (0.01, 0.1, 0.3), model_dir: str | None = None) -> DataFrame:
    """Error of the recommender on each user's latest ratings, which it hasn't seen, per regularisation.

    The best setting is fitted again on all ratings and saved. Without ratings to learn from or to
    score, errors are null and nothing is chosen or saved.
    """
    checkpoint_root(spark)
    train, held_out = (part.checkpoint() for part in ml.latest_held_out(_ratings(spark, data)))
    n_train, mean = train.agg(F.count(F.lit(1)), F.avg("rating")).first()
    rows = []
    for reg_param in sorted(reg_params):
        errors = ml.held_out_errors(ml.train_als(train, reg_param=reg_param), held_out, mean) if n_train else (0, None, None)
        rows.append((float(reg_param), n_train, *errors))
    best = min((r for r in rows if r[2]), key=lambda r: r[3], default=None)
    if best:
        path = model_dir or model_folder(spark, TUNED_RECOMMENDER)
        ml.train_als(_ratings(spark, data), reg_param=best[0]).write().overwrite().save(path)
        log.info("ALS model with regularisation %s saved to %s", best[0], path)
    return spark.createDataFrame([(*r, r is best) for r in rows],
                                 "reg_param double, n_train long, n_scored long, rmse double, baseline_rmse double, chosen boolean")


# --- regression ---------------------------------------------------------------

def _points(spark: SparkSession, data: str) -> DataFrame:
    return ml.assemble_features(ml.points_from_events(read_table(spark, data, "events")), ["x"])


def fit_linear_regression(spark: SparkSession, data: str) -> DataFrame:
    """Slope and intercept of the elastic-net fit (λ 0.3, α 0.8) on all points."""
    model = ml.fit_linear_regression(_points(spark, data))
    return spark.createDataFrame([(float(model.coefficients[0]), float(model.intercept))],
                                 "slope double, intercept double")


def linear_regression_predictions(spark: SparkSession, data: str, seed: int = 42) -> DataFrame:
    """Fit on a random half of the points and predict the other half."""
    train, test = ml.train_test_split(_points(spark, data), (0.5, 0.5), seed=seed, key="id")
    model = ml.fit_linear_regression(train)
    return ml.predict_linear(model, test).select("id", "label", F.col("prediction").cast("double"))


# --- text ---------------------------------------------------------------------

def word_count_raw(spark: SparkSession, data: str) -> DataFrame:
    """Word counts split on single spaces, case and punctuation kept."""
    return text.word_count(read_table(spark, data, "documents").select("text"))


def word_count_normalized(spark: SparkSession, data: str) -> DataFrame:
    """Lower-cased word counts split on non-word characters."""
    return text.word_count_normalized(read_table(spark, data, "documents").select("text"))


def words_by_frequency(spark: SparkSession, data: str) -> DataFrame:
    """Normalized word counts numbered from the rarest."""
    return text.words_by_frequency(read_table(spark, data, "documents").select("text"))


# --- hero graph ---------------------------------------------------------------

def parse_hero_adjacency(spark: SparkSession, data: str) -> DataFrame:
    """Co-appearance lines parsed into (id, neighbors)."""
    return parse_adjacency(read_table(spark, data, "hero_links"))


def parse_hero_names(spark: SparkSession, data: str) -> DataFrame:
    """'id "NAME"' lines parsed into (id, name)."""
    return parse_vertex_names(read_table(spark, data, "hero_names"))


def hero_graph_edges(spark: SparkSession, data: str) -> DataFrame:
    """Directed edges of the co-appearance graph."""
    return graph.adjacency_to_edges(parse_hero_adjacency(spark, data))


def _hero_names(spark: SparkSession, data: str) -> DataFrame:
    return least_name_per_id(parse_hero_names(spark, data))


def hero_connection_counts(spark: SparkSession, data: str) -> DataFrame:
    """Neighbour entries per character over all its lines."""
    return graph.connection_counts(parse_hero_adjacency(spark, data))


def most_connected_hero(spark: SparkSession, data: str) -> DataFrame:
    """The character with the most connections and its name."""
    return graph.most_connected(hero_connection_counts(spark, data), _hero_names(spark, data))


def hero_graph_vertices(spark: SparkSession, data: str) -> DataFrame:
    """All named or linked characters, unnamed ones as 'Nobody'."""
    return graph.build_vertices(_hero_names(spark, data), hero_graph_edges(spark, data))


def top_hero_degrees(spark: SparkSession, data: str, k: int = 10) -> DataFrame:
    """The k named characters with the highest in-plus-out degree."""
    named = graph.degrees(hero_graph_edges(spark, data)).join(_hero_names(spark, data), "id", "inner")
    order = [F.col("degree").desc(), F.col("id").asc()]
    return number_small(named.orderBy(*order).limit(k), order).select("position", "id", "name", "degree")


def degrees_of_separation(spark: SparkSession, data: str, source: int = 1000, target: int = 14,
                          max_depth: int = 10) -> DataFrame:
    """Breadth-first distance and directions from one character to another."""
    return graph.degrees_of_separation(hero_graph_edges(spark, data), source, target, max_depth)


def hop_distances(spark: SparkSession, data: str, source: int = 1000, max_depth: int = 10) -> DataFrame:
    """Hop distance from one character to every vertex."""
    return graph.hop_distances(hero_graph_edges(spark, data), hero_graph_vertices(spark, data), source, max_depth)


def hero_pagerank(spark: SparkSession, data: str) -> DataFrame:
    """Characters by PageRank: links from well-connected characters count for more."""
    return graph.pagerank(hero_graph_edges(spark, data), hero_graph_vertices(spark, data))


def hero_triangles(spark: SparkSession, data: str) -> DataFrame:
    """How many of each character's neighbours know each other."""
    return graph.triangles(hero_graph_edges(spark, data), hero_graph_vertices(spark, data))
