"""Removal of line runs that occurred before, by prefix doubling over line sequences.

The corpus is read as sequences of lines. A suffix starts at every line, and suffixes
are ranked by their first 1, 2, 4, ... lines: the rank by twice as many lines follows
from the pair of ranks at the suffix's start and at the line where its first half ends.
Suffixes of equal rank lie side by side in the suffix array, as an interval whose
longest common prefix has at least that many lines; such an interval is a repeated run.
Lengths between two powers of two follow from two overlapping ranks. Suffixes that are
alone in their rank repeat nothing and leave the search.

The first occurrence of a run stays, in order of document id and line; the lines of all
later ones go, if they don't overlap it. A run counts if it has enough words in all, so its length in lines must
not matter. As every line has a word, it is enough to look at runs of as many lines as
words are asked for: those inside a longer run overlap and cover it from end to end.
For the same reason, a run is passed over if it has enough words without its first
line and also without its last one, since these two shorter runs cover it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.llm.words import computed_once, word_count
from ridgeline.session import checkpoint_root, read_table

LEAST_WORDS = 5


def _lines(docs: DataFrame) -> DataFrame:
    """(id, at, line_no, words, n_words, key, check) of every line with a word; at counts these lines alone."""
    numbered = F.transform(F.split("text", "\n"), lambda line, i: F.struct(i.alias("line_no"), F.btrim(line, F.lit(" \t\r\v\f")).alias("line")))
    return (docs.select("id", F.posexplode(F.filter(numbered, lambda x: x["line"] != "")).alias("at", "x"))
            .select("id", "at", "x.line_no", word_count(F.col("x.line")).alias("n_words"), F.xxhash64("x.line").alias("key"),
                    F.crc32("x.line").alias("check"))
            .withColumn("words", F.array("n_words")))


def _ranked(suffixes: DataFrame, keys: list[str], n_lines: Column) -> DataFrame:
    """Suffixes that share their first ``n_lines`` lines, known by ``keys``, with another.

    They get their common rank, and later says whether the first one with it ends before they start.
    """
    intervals = (suffixes.groupBy(*keys).agg(F.count("*").alias("n_equal"), F.min(F.struct("id", "at")).alias("first"))
                 .where("n_equal > 1").orderBy(*keys).select(*keys, "first", F.monotonically_increasing_id().alias("rank"))
                 .checkpoint())
    others = [c for c in suffixes.columns if c not in ("key", "next_key", "check")]
    apart = (F.col("id") != F.col("first.id")) | (F.col("at") >= F.col("first.at") + n_lines)
    later = (F.struct("id", "at") > F.col("first")) & apart
    return suffixes.join(intervals, keys).select(*others, "rank", later.alias("later")).checkpoint()


def _longer(suffixes: DataFrame, length: int, least_words: int) -> DataFrame:
    """Runs of ``n`` lines, from ``length`` + 1 to twice as many, that start and end with a ranked run of ``length``.

    words has the number of words in each line.
    """
    first = suffixes.select("id", "at", "words", F.col("rank").alias("key"),
                            F.explode(F.sequence(F.lit(length + 1), F.lit(min(2 * length, least_words)))).alias("n"))
    last = suffixes.select("id", F.col("at").alias("last_at"), F.col("words").alias("last_words"), F.col("rank").alias("next_key"))
    joined = first.withColumn("last_at", F.col("at") + F.col("n") - length).join(last, ["id", "last_at"])
    words = F.concat("words", F.slice("last_words", 2 * length + 1 - F.col("n"), F.col("n") - length))
    return (joined.select("id", "at", "n", words.alias("words"), "key", "next_key")
            .withColumn("n_words", F.aggregate("words", F.lit(0).cast("long"), lambda total, n: total + n))
            .where(F.col("n_words") - F.greatest(F.col("words")[0], F.element_at("words", -1)) < least_words))


def later_copies(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """(id, line_no) of (id, text) for all lines in later copies of a repeated run."""
    suffixes = _ranked(_lines(docs).dropDuplicates(["id", "at"]), ["key", "check"], F.lit(1))
    single = suffixes.select("id", "at", "line_no")
    counted = F.col("later") & (F.col("n_words") >= least_words)
    length, runs = 1, suffixes.where(counted).select("id", "at", F.lit(1).alias("n"))
    while length < least_words and not suffixes.where(F.col("n_words") < least_words).isEmpty():
        found = _ranked(_longer(suffixes, length, least_words), ["n", "key", "next_key"], F.col("n"))
        runs = runs.union(found.where(counted).select("id", "at", "n"))
        length *= 2
        suffixes = found.where(F.col("n") == length)
    covered = runs.select("id", F.explode(F.sequence("at", F.col("at") + F.col("n") - 1)).alias("at")).distinct()
    return covered.join(single, ["id", "at"]).select("id", "line_no")


def remove_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least_words: int = LEAST_WORDS) -> DataFrame:
    """``docs`` with later copies of repeated line runs cut from the text, and n_lines, n_removed.

    A run is any number of consecutive lines with ``least_words`` words or more in all.
    Lines without a word are passed over in the search and stay in the text; white space
    around a line doesn't count. So a text keeps at least the first occurrence of
    every line, and a document that is a later copy throughout keeps an empty text. A null
    text stays null. All other columns are kept, save that n_lines and n_removed are
    replaced. Rows with a null id lose nothing; repeated rows of one id count once and
    are treated alike.
    """
    checkpoint_root(docs.sparkSession)
    found = later_copies(docs.where(F.col(id_col).isNotNull() & F.col(text_col).isNotNull())
                         .select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), least_words)
    removed = found.groupBy(F.col("id").alias("_copied_id")).agg(F.collect_list("line_no").alias("_copied_lines"))
    lines = F.split(F.col(text_col), "\n")

    def left(known: Column) -> Column:
        kept = F.array_except(F.sequence(F.lit(0), F.size(known) - 1), F.col("_copied_lines"))
        return F.array_join(F.transform(kept, lambda i: F.get(known, i)), "\n")

    text = F.when(F.col("_copied_lines").isNull(), F.col(text_col)).otherwise(computed_once(lines, left))
    joined = docs.join(removed, docs[id_col] == F.col("_copied_id"), "left")
    others = [F.col(c) if c != text_col else text.alias(c) for c in docs.columns if c not in ("n_lines", "n_removed")]
    return joined.select(*others, F.coalesce(F.size(lines), F.lit(0)).cast("long").alias("n_lines"),
                         F.coalesce(F.size("_copied_lines"), F.lit(0)).cast("long").alias("n_removed"))


def documents_without_repeated_lines(spark: SparkSession, data: str) -> DataFrame:
    """``documents`` without the lines that an earlier document or line already holds."""
    return remove_repeated_lines(read_table(spark, data, "documents")).select("doc_id", "n_lines", "n_removed", "text")
