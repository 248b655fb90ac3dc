"""Keyed aggregates over people, weather readings, purchases and ratings.

All of them are single ``groupBy`` plans: Spark combines partial aggregates on
the map side, so a key holding a large share of the rows ships one partial row
per map task rather than all of its rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridgeline.functions.measures import round_half_up_ratio, tenths_celsius_to_fahrenheit


# --- people -----------------------------------------------------------------

def count_by_age(people: DataFrame) -> DataFrame:
    """People per age; null ages form one group."""
    return people.groupBy("age").agg(F.count(F.lit(1)).alias("n"))


def avg_friends_by_age(people: DataFrame, digits: int = 2) -> DataFrame:
    """Mean of the non-null friend counts per age, rounded half up to ``digits``."""
    agg = people.groupBy("age").agg(F.sum("friends").alias("_s"), F.count("friends").alias("_c"))
    return agg.select("age", round_half_up_ratio(F.col("_s"), F.col("_c"), digits).alias("friends_avg"))


def whole_avg_friends_by_age(people: DataFrame) -> DataFrame:
    """Sum of friends divided by their count, truncated toward zero."""
    agg = people.groupBy("age").agg(F.sum("friends").alias("_s"), F.count("friends").alias("_c"))
    truncated = F.when(F.col("_c") > 0, F.expr("_s div _c"))
    return agg.select("age", truncated.cast("long").alias("friends_avg"))


def people_under(people: DataFrame, age: int = 21) -> DataFrame:
    """Rows with age below ``age``; null ages are excluded."""
    return people.where(F.col("age") < age)


def age_plus(people: DataFrame, years: int = 10) -> DataFrame:
    """Each name with the age ``years`` on."""
    return people.select("name", (F.col("age") + F.lit(years)).cast("int").alias(f"age_plus_{_word(years)}"))


def _word(n: int) -> str:
    return {10: "ten"}.get(n, str(n))


def select_by_sql(people: DataFrame, view: str = "people", low: int = 13, high: int = 19) -> DataFrame:
    """Register ``people`` as a temporary view and select ages low..high through SQL."""
    people.createOrReplaceTempView(view)
    return people.sparkSession.sql(
        f"SELECT id, name, age, friends FROM {view} WHERE age >= {int(low)} AND age <= {int(high)}"
    )


# --- weather ------------------------------------------------------------------

def extreme_temperature(readings: DataFrame, measure: str, use_max: bool) -> DataFrame:
    """Per station, the least (or greatest) non-null reading of one measure, in °F."""
    rows = readings.where((F.col("measure_type") == measure) & F.col("reading").isNotNull())
    fn = F.max if use_max else F.min
    agg = rows.groupBy("station_id").agg(fn("reading").alias("_r"))
    return agg.select("station_id", tenths_celsius_to_fahrenheit("_r").alias("temp_f"))


def min_temperature(readings: DataFrame) -> DataFrame:
    """Lowest TMIN per station in degrees Fahrenheit."""
    return extreme_temperature(readings, "TMIN", use_max=False)


def max_temperature(readings: DataFrame) -> DataFrame:
    """Highest TMAX per station in degrees Fahrenheit."""
    return extreme_temperature(readings, "TMAX", use_max=True)


def temperature_extremes(readings: DataFrame) -> DataFrame:
    """Coldest TMIN, hottest TMAX and all-row count per station, in one aggregation."""
    tmin = F.when(F.col("measure_type") == "TMIN", F.col("reading"))
    tmax = F.when(F.col("measure_type") == "TMAX", F.col("reading"))
    agg = readings.groupBy("station_id").agg(
        F.min(tmin).alias("_lo"), F.max(tmax).alias("_hi"), F.count(F.lit(1)).alias("n_rows")
    )
    return agg.select(
        "station_id",
        tenths_celsius_to_fahrenheit("_lo").alias("min_tmin_f"),
        tenths_celsius_to_fahrenheit("_hi").alias("max_tmax_f"),
        "n_rows",
    )


def monthly_climate(readings: DataFrame) -> DataFrame:
    """Per station and month: mean high and low in °F and total precipitation in mm.

    Readings with a quality flag or without a value don't count. A day's value is the mean of
    its distinct readings, so repeated rows add no weight.
    """
    passed = readings.where(F.col("measure_type").isin("TMAX", "TMIN", "PRCP") & F.col("reading").isNotNull()
                            & ~F.isnan("reading") & (F.coalesce("q_flag", F.lit("")) == ""))
    day = ["station_id", "obs_date", "measure_type"]
    daily = (passed.select(*day, F.col("reading").cast("double").alias("reading")).distinct()
             .groupBy(*day).agg(F.avg("reading").alias("value")))

    def of(measure: str) -> Column:
        return F.when(F.col("measure_type") == measure, F.col("value"))

    month = F.call_function("div", F.col("obs_date"), F.lit(100)).cast("int").alias("month")
    return daily.groupBy("station_id", month).agg(
        tenths_celsius_to_fahrenheit(F.avg(of("TMAX")), digits=None).alias("mean_high_f"),
        tenths_celsius_to_fahrenheit(F.avg(of("TMIN")), digits=None).alias("mean_low_f"),
        (F.sum(of("PRCP")) * 0.1).alias("precipitation_mm"))


# --- purchases ----------------------------------------------------------------

def purchases_from_orders(orders: DataFrame) -> DataFrame:
    """One purchase per order: customer and amount."""
    return orders.select(F.col("o_custkey").alias("cust_id"), F.col("o_totalprice").alias("amount_spent"))


def total_spent(purchases: DataFrame) -> DataFrame:
    """Exact spend per customer: each amount rounded half up to cents, summed as decimal.

    Decimal addition is associative, so partitioning cannot change the total.
    """
    cents = F.round(F.col("amount_spent").cast("decimal(38,10)"), 2).cast("decimal(20,2)")
    agg = purchases.groupBy("cust_id").agg(F.sum(cents).alias("_t"))
    return agg.select("cust_id", F.col("_t").cast("double").alias("total_spent"))


# --- ratings --------------------------------------------------------------------

def count_rows(df: DataFrame) -> DataFrame:
    """One row with the number of rows."""
    return df.agg(F.count(F.lit(1)).alias("n"))


def rating_histogram(ratings: DataFrame) -> DataFrame:
    """Rows per rating value; null ratings form one group."""
    return ratings.groupBy("rating").agg(F.count(F.lit(1)).alias("n"))


def item_popularity(ratings: DataFrame, item: str = "movie_id") -> DataFrame:
    """Rating rows per item, whatever the rating."""
    return ratings.groupBy(item).agg(F.count(F.lit(1)).alias("n"))


def rating_summary(ratings: DataFrame, item: str = "movie_id", user: str = "user_id") -> DataFrame:
    """Per item: non-null rating count, their mean, and distinct raters.

    Two-level aggregation: (item, user) first, which also pre-combines repeats,
    then item. This is what a distinct count costs anyway, without a second
    pass over the raw rows.
    """
    per_user = ratings.groupBy(item, user).agg(
        F.count("rating").alias("_c"), F.sum(F.col("rating").cast("long")).alias("_s")
    )
    per_item = per_user.groupBy(item).agg(
        F.sum("_c").alias("n_ratings"), F.sum("_s").alias("_s"), F.count(F.lit(1)).alias("n_users")
    )
    mean = F.when(F.col("n_ratings") > 0, F.col("_s") / F.col("n_ratings"))
    return per_item.select(item, F.col("n_ratings").cast("long").alias("n_ratings"),
                           mean.cast("double").alias("mean_rating"), "n_users")
