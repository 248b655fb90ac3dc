"""Mix sources to target weights by Sainte-Laguë apportionment of equal-sized blocks.

Every source is cut into shards of bounded size, so a source that holds a third of all
rows is no single group. The mix is a number of blocks of ``block_words`` words. They
go to shards by highest quotients target / (2 * blocks so far + 1), which gives every
shard a whole number of blocks as close to its target as such numbers can be. Within a
shard, documents stand in an order drawn from the seed, and the blocks are taken from
its start, over again if the quota exceeds what the shard has.

Only blocks near the cut-off quotient are compared one by one; a shard's safe blocks
are counted by formula. So the work depends on the number of shards, not of blocks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridgeline.llm.words import word_count
from ridgeline.operators.rows import number_rows
from ridgeline.session import checkpoint_root, read_table

WEIGHTS = (3, 1, 2)
MIX_PERCENT = 150
MOST_REPEATS = 2
BLOCK_WORDS = 8
SHARD_WORDS = 1_000_000
SEED = 17


def source_targets(sizes: DataFrame, weights: Sequence[int] = WEIGHTS, mix_percent: int = MIX_PERCENT,
                   most_repeats: int = MOST_REPEATS) -> DataFrame:
    """(source, source_size, target) from (source, source_size).

    Sources in code point order, null last, take the ``weights`` in turn and share
    ``mix_percent`` of all words. Targets stop at ``most_repeats`` times the source's
    size; the excess is shared by weight among the others until none is above.
    """
    order = [F.col("source").isNull(), F.col("source")]
    choice = F.element_at(F.array(*map(F.lit, weights)), ((F.col("position") - 1) % len(weights) + 1).cast("int"))
    weighted = number_rows(sizes, order).select(
        "source", "source_size", choice.alias("weight"), (F.col("source_size") * most_repeats).alias("most")).checkpoint()
    total = weighted.agg(F.coalesce(F.sum("source_size"), F.lit(0))).first()[0] * mix_percent / 100
    share = 0.0
    while True:  # the share of one unit of weight grows as sources reach their limit
        full = F.col("most") <= F.col("weight") * share
        taken, open_weight = weighted.agg(F.sum(F.when(full, F.col("most"))), F.sum(F.when(~full, F.col("weight")))).first()
        if not open_weight:
            break
        grown = (total - (taken or 0)) / open_weight
        if grown <= share:
            break
        share = grown
    return weighted.select("source", "source_size", F.least(F.col("most"), F.col("weight") * F.lit(share)).cast("double").alias("target"))


def apportion(shards: DataFrame, seats: int, names: Sequence[str]) -> DataFrame:
    """Add ``quota``: whole seats by highest quotients of ``target``; ties go by ``names``.

    With a divisor d, a shard gets target / d seats, rounded. One divisor that surely
    gives too few seats in all and one that gives enough bound each shard's quota; only
    the seats between the bounds are ranked.
    """
    total, n = shards.agg(F.coalesce(F.sum("target"), F.lit(0.0)), F.count("*")).first()
    if seats <= 0 or total <= 0:
        return shards.withColumn("quota", F.lit(0).cast("long"))
    few = max(0.0, (seats - n / 2 - 1) / total)
    enough = (seats + n / 2 + 1) / total
    bounded = shards.withColumn("sure", F.floor(F.col("target") * few + 0.5)).withColumn(
        "possible", F.floor(F.col("target") * enough + 0.5))
    left = seats - bounded.agg(F.sum("sure")).first()[0]
    open_seats = (bounded.where("possible > sure")
                  .select(*names, "target", F.explode(F.sequence("sure", F.col("possible") - 1)).alias("seat"))
                  .withColumn("quotient", F.col("target") / (2 * F.col("seat") + 1)))
    won = (number_rows(open_seats, [F.desc("quotient"), *names, "seat"], "rank").where(F.col("rank") <= left)
           .groupBy(*names).agg(F.count("*").alias("more")))
    matching = [bounded[name].eqNullSafe(won[name]) for name in names]
    return bounded.join(won, matching, "left").select(
        *(bounded[c] for c in shards.columns), (F.col("sure") + F.coalesce("more", F.lit(0))).cast("long").alias("quota"))


def mix_sources(docs: DataFrame, weights: Sequence[int] = WEIGHTS, mix_percent: int = MIX_PERCENT,
                most_repeats: int = MOST_REPEATS, block_words: int = BLOCK_WORDS, shard_words: int = SHARD_WORDS,
                seed: int = SEED, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                row_col: str | None = None) -> DataFrame:
    """(id, source, size, source_size, target, taken) for every row of ``docs``, and ``row_col`` if given.

    size counts words; taken is how many of them the mix takes, repeats included, and at
    most ``most_repeats`` times the size. Documents without words, or with a null text,
    take none. A null source is a source of its own. The result depends on ids, sizes and
    the seed alone, so reruns agree; where the id is null, the text stands in for it.
    Repeated rows count as separate documents. Other columns of ``docs`` are ignored.
    """
    checkpoint_root(docs.sparkSession)
    size = word_count(F.col(text_col))
    row = F.col(row_col) if row_col else F.lit(None)
    sized = docs.select(F.col(id_col).alias("id"), F.when(F.col(id_col).isNull(), F.xxhash64(text_col)).alias("text_key"),
                        F.col(source_col).alias("source"), size.alias("size"), row.alias("row")).checkpoint()

    targets = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, mix_percent, most_repeats)
    by_source = targets.select(F.col("source").alias("of"), "source_size", "target",
                               F.ceil(F.greatest(F.lit(1), F.col("source_size")) / shard_words).alias("n_shards"))
    placed = (sized.join(by_source, sized["source"].eqNullSafe(by_source["of"]))
              .withColumn("shard", F.pmod(F.xxhash64("id", "text_key", F.lit(seed)), "n_shards"))
              .select("id", "text_key", "source", "size", "source_size", "target", "shard", "row"))
    shards = (placed.groupBy("source", "shard")
              .agg(F.sum("size").alias("shard_size"), F.first("source_size").alias("source_size"), F.first("target").alias("source_target"))
              .select("source", "shard", "shard_size",
                      F.coalesce(F.col("source_target") * F.col("shard_size") / F.nullif("source_size", F.lit(0)), F.lit(0.0)).alias("target"))
              .checkpoint())
    words = shards.agg(F.coalesce(F.sum("target"), F.lit(0.0))).first()[0]
    quotas = apportion(shards, round(words / block_words), ["source", "shard"]).select(
        F.col("source").alias("of"), F.col("shard").alias("in_shard"), "shard_size",
        F.least(F.col("quota") * block_words, F.col("shard_size") * most_repeats).alias("quota_words"))

    drawn = Window.partitionBy("source", "shard").orderBy(F.xxhash64("id", "text_key", F.lit(seed + 1)), "id", "size")
    start = F.sum("size").over(drawn.rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("size")
    rounds = F.expr("quota_words div greatest(1, shard_size)")
    part = F.least(F.col("size"), F.greatest(F.lit(0), F.expr("quota_words % greatest(1, shard_size)") - F.col("start")))
    return (placed.withColumn("start", start)
            .join(quotas, placed["source"].eqNullSafe(quotas["of"]) & (F.col("shard") == F.col("in_shard")))
            .select(F.col("id").alias(id_col), F.col("source").alias(source_col), "size", "source_size", "target",
                    (rounds * F.col("size") + part).cast("long").alias("taken"), *([F.col("row").alias(row_col)] if row_col else [])))


def repeat_documents(docs: DataFrame, mix: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """``docs`` as ``mix_sources`` takes them: one row per copy, numbered from 1 in ``copy``.

    mixed_words is how many words from the copy's start belong to the mix: all of them, save for the last
    copy of a document on which a quota ends. Documents of which nothing is taken are left out. Columns
    of ``docs`` with these two names are replaced. ``id_col`` must tell all rows apart and never be null;
    where ids don't, number the rows and pass that column here and as ``row_col`` of ``mix_sources``.
    """
    taken = mix.where("taken > 0").select(F.col(id_col).alias("_id"), F.col("size").alias("_size"), F.col("taken").alias("_taken"))
    copies = F.explode(F.sequence(F.lit(1), F.ceil(F.col("_taken") / F.col("_size")).cast("int")))
    given = [F.col(c) for c in docs.columns if c not in ("copy", "mixed_words")]
    return (docs.join(taken, docs[id_col] == F.col("_id")).select(*given, "_size", "_taken", copies.alias("copy"))
            .select(*given, "copy", F.least("_size", F.expr("_taken - (copy - 1) * _size")).alias("mixed_words")))


def mixed_documents(spark: SparkSession, data: str) -> DataFrame:
    """How many words of every document a mix of 150% of all words takes, by source weight."""
    return mix_sources(read_table(spark, data, "documents")).select("doc_id", "size", "source_size", "target", "taken")
