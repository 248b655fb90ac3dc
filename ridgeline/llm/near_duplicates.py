"""Near-duplicate documents by bottom-k MinHash sketches from a single hash.

A document's sketch is the k smallest hashes of its five-word shingles.
1. Documents with equal shingle sets become one class; only its first goes on.
2. Inverted lists of retained hashes bring similar sketches together. Two texts
   above the threshold share at least ``_sure_overlap`` retained hashes, so it is
   enough to list each sketch under its rarest hashes. A passage that a third of all
   documents quote is common, so no list is ever built for it unless a document
   consists of little else. Lists that overlap form a family.
3. Families are compared in blocks of bounded size, so thousands of similar texts spread
   over many tasks. A comparison estimates the similarity from the sketch of the union
   and, where that is close enough, confirms it on the full shingle sets. A block
   returns only as many links as connect its texts, never all pairs.
4. Links are joined into components.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridgeline.llm.components import connected_components
from ridgeline.llm.hashing import bounded, list_column, shingle_set, word_hashes
from ridgeline.session import checkpoint_root, read_table, shared_folder

SHINGLE_WORDS = 5
SKETCH_SIZE = 64
BLOCK_DOCUMENTS = 128  # documents in a block, on average
VALUES_AT_ONCE = 8192
MISSED_LINKS = 1e-9  # chance that the sketches hide a link at the threshold


def shingle_sets(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(id, shingles) from (id, text): the distinct shingle hashes of whole texts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches):
            sets = [shingle_set(words, shingle_words) for words in word_hashes(batch.column("text"), fold=True)]
            yield pa.record_batch([batch.column("id"), list_column(sets, pa.int64())], ["id", "shingles"])

    return docs.select("id", "text").mapInArrow(run, f"id {docs.schema['id'].dataType.simpleString()}, shingles array<bigint>")


def sketches(docs: DataFrame, sketch_size: int = SKETCH_SIZE, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(id, n_shingles, set_digest, sketch) from (id, text)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches):
            sets = [shingle_set(words, shingle_words) for words in word_hashes(batch.column("text"), fold=True)]
            yield pa.record_batch(
                [batch.column("id"), pa.array([len(s) for s in sets], pa.int64()),
                 pa.array([xxhash.xxh3_128_digest(s.tobytes()) for s in sets], pa.binary()),
                 list_column([s[:sketch_size] for s in sets], pa.int64())],
                ["id", "n_shingles", "set_digest", "sketch"])

    kind = docs.schema["id"].dataType.simpleString()
    return docs.select("id", "text").mapInArrow(
        run, f"id {kind}, n_shingles bigint, set_digest binary, sketch array<bigint>")


def _sure_overlap(sketch_size: int, percent: int) -> int:
    """Retained hashes that two texts at the threshold share, but for a chance of MISSED_LINKS.

    Each of the union's k smallest hashes lies in both sets with the probability of the
    similarity, so the number of shared ones is binomial at worst.
    """
    p, below = percent / 100, 0.0
    for shared in range(sketch_size + 1):
        below += math.comb(sketch_size, shared) * p**shared * (1 - p) ** (sketch_size - shared)
        if below > MISSED_LINKS:
            return max(1, shared)
    return sketch_size


def _inverted_lists(firsts: DataFrame, percent: int, sketch_size: int) -> DataFrame:
    """(value, id): each sketch under those of its rarest hashes that a link can't avoid."""
    retained = firsts.select("id", F.size("sketch").alias("kept"), "n_shingles", F.explode("sketch").alias("value"))
    shared_values = retained.groupBy("value").agg(F.count("*").alias("holders")).where("holders > 1")
    needed = F.least(F.lit(_sure_overlap(sketch_size, percent)), F.ceil(F.col("n_shingles") * percent / 100))
    rarest_first = Window.partitionBy("id").orderBy("holders", "value")
    # Hashes that no other sketch holds come first in the order, without having rows here.
    return (retained.join(shared_values, "value")
            .withColumn("place", F.row_number().over(rarest_first))
            .withColumn("listed", F.count("*").over(Window.partitionBy("id")))
            .where(F.col("place") + F.col("kept") - F.col("listed") <= F.col("kept") - needed + 1)
            .select("value", "id"))


def _families(lists: DataFrame) -> DataFrame:
    """(id, family) of all documents that share a list with another, directly or over others."""
    heads = lists.groupBy("value").agg(F.min("id").alias("b"), F.count("*").alias("n")).where("n > 1")
    return connected_components(lists.join(heads, "value").select(F.col("id").alias("a"), "b")).select(
        F.col("node").alias("id"), F.col("component").alias("family"))


def _shared(sets: list[np.ndarray]) -> np.ndarray:
    """How many members every two sets have in common."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, value, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    common = times > 1
    owner, value = owner[common[value]], (np.cumsum(common) - 1)[value[common[value]]]
    order = np.argsort(value, kind="stable")
    owner, value = owner[order], value[order]
    total, n_values = np.zeros((len(sets), len(sets)), np.float32), int(common.sum())
    for start in range(0, n_values, VALUES_AT_ONCE):
        part = slice(*np.searchsorted(value, [start, start + VALUES_AT_ONCE]))
        holds = np.zeros((len(sets), min(VALUES_AT_ONCE, n_values - start)), np.float32)
        holds[owner[part], value[part] - start] = 1
        total += holds @ holds.T
    return total


def _estimates(sets: list[np.ndarray], sketch_size: int) -> np.ndarray:
    """Similarity of every two sets, from the part of their union that both sketches cover."""
    kept = [s[:sketch_size] for s in sets]
    last = np.array([k[-1] if len(s) > sketch_size else np.iinfo(np.int64).max for s, k in zip(sets, kept)])
    covered = np.array([np.searchsorted(k, np.minimum(last, own), "right") for k, own in zip(kept, last)])
    shared = _shared(kept)
    return shared / np.maximum(1, covered + covered.T - shared)


def _connect(ids: list, sets: list[np.ndarray], blocks: np.ndarray, percent: int, sketch_size: int) -> list[tuple]:
    """Links that connect similar sets; of two different blocks, only pairs across them count."""
    close = np.triu(_estimates(sets, sketch_size) >= _sure_overlap(sketch_size, percent) / sketch_size, 1)
    if blocks.min() != blocks.max():
        close &= blocks[:, None] != blocks[None, :]
    some = np.flatnonzero(close.any(0) | close.any(1))
    if not len(some):
        return []
    both, sizes = _shared([sets[i] for i in some]), np.array([len(sets[i]) for i in some])
    similar = close[np.ix_(some, some)] & (both * 100 >= (sizes[:, None] + sizes[None, :] - both) * percent)
    part, links = list(range(len(some))), []

    def root(i: int) -> int:
        while part[i] != i:
            part[i] = part[part[i]]
            i = part[i]
        return i

    for i, j in np.argwhere(similar):
        if root(i) != root(j):
            part[root(i)] = root(j)
            links.append((ids[some[i]], ids[some[j]]))
    return links


def _links(families: DataFrame, docs: DataFrame, percent: int, sketch_size: int, shingle_words: int) -> DataFrame:
    """(a, b) links that connect the similar documents of each family."""
    def compare(blocks: pa.Table) -> pa.Table:
        sets = [np.asarray(x.values) for x in blocks.column("shingles")]
        links = _connect(blocks.column("id").to_pylist(), sets, blocks.column("block").to_numpy(), percent, sketch_size)
        return pa.table([pa.array([link[side] for link in links], blocks.schema.field("id").type) for side in (0, 1)], ["a", "b"])

    sizes = families.groupBy("family").agg(F.ceil(F.count("*") / BLOCK_DOCUMENTS).cast("int").alias("n_blocks"))
    placed = families.join(sizes, "family").withColumn("block", F.pmod(F.xxhash64("id"), "n_blocks").cast("int"))
    sets = shingle_sets(docs.join(families, "id", "left_semi"), shingle_words)
    paired = placed.join(sets, "id").select(
        "family", "id", "block", "shingles", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1)).alias("other"))
    kind = docs.schema["id"].dataType.simpleString()
    return (paired.groupBy("family", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
            .applyInArrow(compare, f"a {kind}, b {kind}"))


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 80,
                          sketch_size: int = SKETCH_SIZE, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(id, n_shingles, component_id, kept) for every row of ``docs``.

    Texts are linked when their shingle sets share at least ``percent`` of their union;
    component_id is the least id reachable over links, and kept marks that document.
    Words are cut at ASCII white space, with A-Z folded. A text of fewer words than a
    shingle is one shingle; a text without words, or a null, is linked with nothing.
    Rows with a null id keep a null component and are kept. Ids are expected to be
    unique; repeated rows come back as often as they were given. Other columns of
    ``docs`` are ignored.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    plain = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    folder = shared_folder(spark, "near-duplicates")
    sketches(plain, sketch_size, shingle_words).write.parquet(folder)
    sketched = spark.read.parquet(folder)

    classes = (sketched.where("n_shingles > 0 and id is not null").groupBy("set_digest")
               .agg(F.min("id").alias("first_id")))
    firsts = sketched.join(classes.select(F.col("first_id").alias("id")).distinct(), "id", "left_semi")
    families = _families(_inverted_lists(firsts, percent, sketch_size).checkpoint())
    groups = connected_components(_links(families, plain, percent, sketch_size, shingle_words))

    by_class = (classes.join(groups.withColumnRenamed("node", "first_id"), "first_id", "left")
                .select("set_digest", F.coalesce("component", "first_id").alias("class_component")))
    component = F.when(F.col("n_shingles") > 0, F.col("class_component")).otherwise(F.col("id"))
    return (sketched.join(by_class, "set_digest", "left")
            .select(F.col("id").alias(id_col), "n_shingles", component.alias("component_id"))
            .withColumn("kept", F.coalesce(F.col(id_col) == F.col("component_id"), F.lit(True))))


def near_duplicate_documents(spark: SparkSession, data: str) -> DataFrame:
    """Near-duplicate groups of ``documents`` at a similarity of 0.85."""
    return near_duplicate_groups(read_table(spark, data, "documents"), percent=85)
