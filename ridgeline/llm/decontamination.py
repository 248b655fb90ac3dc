"""Find benchmark items inside documents by size-partitioned MinHash containment.

A 30-word test item is a vanishing part of a 20,000-word document, so signatures of a
fixed length for both would never meet. Here a text keeps every shingle whose hash lies
below a limit, and the limit depends on the item's size: items are partitioned by the
power of two below their number of shingles, and each partition's limit leaves an item
about ``KEPT_HASHES`` of them. A document offers its hashes below each limit, so both
sides sample the same shingles, however long the document is. The share of an item's
retained hashes that a document has estimates the containment. Pairs that may reach the
threshold are then confirmed on the full shingle sets.

Retained hashes are written to the shared folder first, so Spark knows their size: it
broadcasts them while they are few and shuffles both sides when they are not.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.llm.words import folded, shingle_hashes, word_list
from ridgeline.session import read_table, shared_folder

SHINGLE_WORDS = 5
CONTAINED_PERCENT = 80
KEPT_HASHES = 32
LEAST_KEPT_SHARE = 0.4  # 5 standard deviations below the threshold for KEPT_HASHES
_HALF_RANGE = float(2**63)


def _written(df: DataFrame, name: str) -> DataFrame:
    folder = shared_folder(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.parquet(folder)


def _shingles(text: Column) -> Column:
    return shingle_hashes(word_list(folded(text)), SHINGLE_WORDS)


def _limit(n_shingles: Column) -> Column:
    """Greatest hash that an item of this size keeps, by its partition of sizes."""
    partition = F.floor(F.log2(n_shingles))
    share = F.least(F.lit(1.0), KEPT_HASHES / F.pow(F.lit(2.0), partition))
    return ((2 * share - 1) * _HALF_RANGE).cast("long")


def find_contained_items(docs: DataFrame, items: DataFrame, percent: int = CONTAINED_PERCENT, id_col: str = "doc_id",
                         text_col: str = "text", item_id_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """(id, item id, n_shared, n_shingles) for each item of which a document holds ``percent`` or more.

    Counted are an item's distinct five-word shingles, with A-Z folded, wherever they
    stand in the whole document. An item of fewer words is found only where it is the
    whole document. Null or empty texts hold nothing and are found nowhere. Repeated
    rows on either side don't repeat a result; rows with a null id are left out. Other
    columns are ignored.
    """
    known = _written(
        items.where(F.col(item_id_col).isNotNull())
        .select(F.col(item_id_col).alias("item"), _shingles(F.col(item_text_col)).alias("item_shingles"))
        .where(F.size("item_shingles") > 0).distinct()
        .withColumn("limit", _limit(F.size("item_shingles")))
        .withColumn("entry", F.xxhash64("item", "item_shingles")), "benchmark-items")
    retained = _written(
        known.select("entry", F.filter("item_shingles", lambda h: h <= F.col("limit")).alias("kept"))
        .select("entry", F.size("kept").alias("n_kept"), F.explode("kept").alias("hash")), "benchmark-hashes")
    highest = known.agg(F.max("limit")).first()[0]
    plain = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    offered = plain.select("id", F.explode(F.filter(_shingles(F.col("text")), lambda h: h <= F.lit(highest))).alias("hash"))
    candidates = _written(
        offered.join(retained, "hash").groupBy("id", "entry")
        .agg(F.count_distinct("hash").alias("met"), F.first("n_kept").alias("n_kept"))
        .where(F.col("met") >= LEAST_KEPT_SHARE * F.col("n_kept")).select("id", "entry"), "benchmark-candidates")

    suspects = plain.join(candidates.select("id").distinct(), "id", "left_semi").select("id", _shingles(F.col("text")).alias("shingles"))
    shared = F.size(F.array_intersect("shingles", "item_shingles"))
    return (suspects.join(candidates, "id").join(known, "entry")
            .select("id", "item", shared.alias("n_shared"), F.size("item_shingles").alias("n_shingles"))
            .where(F.col("n_shared") * 100 >= F.col("n_shingles") * percent)
            .groupBy(F.col("id").alias(id_col), F.col("item").alias(item_id_col))
            .agg(F.max("n_shared").alias("n_shared"), F.max("n_shingles").alias("n_shingles")))


def contaminated_documents(spark: SparkSession, data: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item and how much of it they hold."""
    return find_contained_items(read_table(spark, data, "documents"), read_table(spark, data, "benchmark"))
