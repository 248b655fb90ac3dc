"""Phrases whose words keep together, mined with SON partitioning.

A phrase has two to four words and doesn't cross punctuation or line ends; languages are counted apart.

1. Words are counted. A frequent phrase has frequent words only.
2. The corpus is dealt into shards, and each is mined completely: a phrase that is frequent in
   the corpus reaches the support, divided by the number of shards, in at least one of them. So no
   frequent phrase is missing from the union of what is frequent somewhere. Pairs of words come
   first, as longer phrases consist of frequent pairs. Shards are counted by many tasks, so they may grow with the corpus.
3. All candidates of the union are counted in the whole corpus, by their words.

Between the steps, tasks know frequent words and candidates by a bit field of fixed size.
It lets through all that it should and, in very large corpora, more. That costs time but changes no
result, since only the counts of the last step decide.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridgeline.llm.hashing import bounded, hash_distinct, joined
from ridgeline.session import checkpoint_root, read_table

ALL_LENGTHS = range(2, 5)
LEAST_COUNT = 30
SHARDS = 2  # fewer shards let through fewer phrases that are frequent in one of them only
COVERED_PERCENT = 80  # a phrase goes if this part of its occurrences lie in one longer phrase
PHRASES_PER_LANGUAGE = 2000
NO_LANGUAGE = "und"
SCORE_UNIT = 2_000_000
TEXT_BYTES = 1 << 24
FIELD_WORDS = 1 << 21  # of 64 bits: 16 MB
MINED_BITS = 40  # of a phrase's hash; phrases that share them are only let through together

_GAP, _WORD, _BREAK = 0, 1, 2
_KINDS = np.full(256, _WORD, np.uint8)
_KINDS[list(b" \t")] = _GAP
_KINDS[list(b".,;:!?\n\v\f\r")] = _BREAK
_LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)


class Words(NamedTuple):
    """The words of some texts of one language: ``distinct[number[i]]`` is the i-th. Phrases stay within one ``piece``."""
    language: str
    distinct: pa.Array
    number: np.ndarray
    piece: np.ndarray

    def hashes(self) -> np.ndarray:
        """The hash of each distinct word, which differs by language."""
        return joined(hash_distinct(self.distinct), hash_distinct(pa.array([self.language])))


def _words(language: str, texts: pa.Array) -> Words:
    column = texts.cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    kinds = _KINDS[data]
    new_text = np.zeros(len(data) + 1, bool)
    new_text[offsets - offsets[0]] = True
    in_word = kinds == _WORD
    starts = np.flatnonzero(in_word & (new_text[:-1] | ~np.append(False, in_word[:-1])))
    stops = np.flatnonzero(in_word & (new_text[1:] | ~np.append(in_word[1:], False))) + 1
    piece = np.searchsorted(np.flatnonzero(new_text[:-1] | (kinds == _BREAK)), starts, "right")
    bounds = np.append(0, np.cumsum(stops - starts))
    words = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(bounds), pa.py_buffer(_LOWER[data[in_word]]))
    coded = words.dictionary_encode()
    return Words(language, coded.dictionary, coded.indices.to_numpy(), piece)


def _by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[Words]:
    for batch in bounded(batches, bytes_at_once=TEXT_BYTES):
        for language in pc.unique(batch.column("lang")):
            yield _words(language.as_py(), batch.column("text").filter(pc.equal(batch.column("lang"), language)))


def _bit_field(hashes: DataFrame) -> Broadcast:
    """The column ``hash`` as a field with one bit per hash, shared with all tasks."""
    slot = F.shiftright("hash", 6).bitwiseAND(F.lit(FIELD_WORDS - 1))
    bits = hashes.groupBy(slot.alias("slot")).agg(F.bit_or(F.expr("shiftleft(1L, cast(hash & 63 as int))")).alias("bits")).toArrow()
    field = np.zeros(FIELD_WORDS, np.int64)
    field[bits.column("slot").to_numpy()] = bits.column("bits").to_numpy()
    return hashes.sparkSession.sparkContext.broadcast(field.view(np.uint64))


def _in_field(field: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    slots = hashes >> np.uint64(6) & np.uint64(FIELD_WORDS - 1)
    return (field[slots] >> (hashes & np.uint64(63)) & np.uint64(1)).astype(bool)


def _phrases(words: Words, frequent: np.ndarray, pairs: np.ndarray | None, lengths: range) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(length, starts, hashes) of the phrases whose words, and whose ``pairs`` of words if given, are all frequent."""
    hashes = words.hashes()
    is_frequent, each = _in_field(frequent, hashes)[words.number], hashes[words.number]
    linked = is_frequent[:-1] & is_frequent[1:] & (words.piece[:-1] == words.piece[1:])
    starts = np.flatnonzero(linked)
    so_far = joined(each[starts], each[starts + 1])
    if pairs is not None:
        known = _in_field(pairs, so_far)
        linked[starts[~known]] = False
        starts, so_far = starts[known], so_far[known]
    for length in range(2, lengths.stop):
        if length > 2:
            last = np.minimum(starts + length - 2, len(linked) - 1)
            longer = linked[last] & (last == starts + length - 2)
            starts = starts[longer]
            so_far = joined(so_far[longer], each[starts + length - 1])
        if length in lengths:
            yield length, starts, so_far


def _word_counts(docs: DataFrame) -> DataFrame:
    """(lang, phrase, n) of all single words."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words in _by_language(batches):
            n = len(words.distinct)
            yield pa.record_batch([pa.array([words.language] * n, pa.string()), words.distinct.cast(pa.string()),
                                   pa.array(np.bincount(words.number, minlength=n))], ["lang", "phrase", "n"])

    return docs.mapInArrow(run, "lang string, phrase string, n bigint").groupBy("lang", "phrase").agg(F.sum("n").alias("n"))


def _word_field(words: DataFrame) -> Broadcast:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            languages = hash_distinct(batch.column("lang"))
            yield pa.record_batch([pa.array(joined(hash_distinct(batch.column("phrase")), languages).view(np.int64))], ["hash"])

    return _bit_field(words.select("lang", "phrase").mapInArrow(run, "hash bigint"))


def _candidates(docs: DataFrame, frequent: Broadcast, pairs: Broadcast | None, lengths: range, least_count: int, shards: int) -> Broadcast:
    """The phrases of these lengths that are frequent in at least one shard."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = np.uint64(TaskContext.get().partitionId() % shards)
        for words in _by_language(batches):
            for _, _, found in _phrases(words, frequent.value, pairs and pairs.value, lengths):
                in_shard = (found & np.uint64((1 << MINED_BITS) - 1)) * np.uint64(shards) + shard
                keys, n = np.unique(in_shard.view(np.int64), return_counts=True)
                yield pa.record_batch([pa.array(keys), pa.array(n)], ["hash_and_shard", "n"])

    mined = docs.mapInArrow(run, "hash_and_shard bigint, n bigint").groupBy("hash_and_shard").agg(F.sum("n").alias("n"))
    return _bit_field(mined.where(F.col("n") * shards >= least_count).select(F.expr(f"hash_and_shard div {shards}").alias("hash")))


def _distinct_phrases(words: Words, length: int, starts: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """The phrases at ``starts``, told apart by their words, and how often each is there."""
    key = words.number[starts].astype(np.int64)
    for i in range(1, length):
        _, first, key, n = np.unique(key * len(words.distinct) + words.number[starts + i],
                                     return_index=True, return_inverse=True, return_counts=True)
    parts = [words.distinct.take(pa.array(words.number[starts[first] + i])) for i in range(length)]
    return pc.binary_join_element_wise(*parts, pa.scalar(" ", pa.large_string())).cast(pa.string()), n


def _phrase_counts(docs: DataFrame, frequent: Broadcast, pairs: Broadcast, longer: Broadcast) -> DataFrame:
    """(lang, phrase, n) of all candidates in the whole corpus."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words in _by_language(batches):
            for length, starts, hashes in _phrases(words, frequent.value, pairs.value, ALL_LENGTHS):
                starts = starts if length == 2 else starts[_in_field(longer.value, hashes)]
                if len(starts):
                    phrases, n = _distinct_phrases(words, length, starts)
                    yield pa.record_batch([pa.array([words.language] * len(n), pa.string()), phrases, pa.array(n)], ["lang", "phrase", "n"])

    return docs.mapInArrow(run, "lang string, phrase string, n bigint").groupBy("lang", "phrase").agg(F.sum("n").alias("n"))


def _joined_slice(words: Column | str, start: Column, length: Column) -> Column:
    return F.array_join(F.slice(words, start, length), " ")


def score_phrases(phrases: DataFrame, words: DataFrame) -> DataFrame:
    """(lang, phrase, a, l, r, score) from the counts n of all frequent phrases and words.

    A phrase is cut in two where that gives the least score: ``SCORE_UNIT`` times its count a by
    the sum of its parts' counts l and r, rounded down.
    """
    parts = phrases.unionByName(words)
    cuts = (phrases.select("lang", "phrase", F.col("n").alias("a"), F.split("phrase", " ").alias("words"))
            .select("*", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k"))
            .select("lang", "phrase", "a", "k", _joined_slice("words", F.lit(1), F.col("k")).alias("left"),
                    _joined_slice("words", F.col("k") + 1, F.size("words") - F.col("k")).alias("right")))
    scored = (cuts.join(parts.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l")), ["lang", "left"])
              .join(parts.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r")), ["lang", "right"])
              .withColumn("score", F.expr(f"cast({SCORE_UNIT} as decimal(7,0)) * cast(a as decimal(19,0)) div cast(l + r as decimal(20,0))")))
    best = scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    return best.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")


def covered_phrases(phrases: DataFrame, covered_percent: int = COVERED_PERCENT) -> DataFrame:
    """(lang, phrase) of the phrases that mostly occur as a part of one longer phrase."""
    words = F.split("phrase", " ")
    longer = phrases.select("lang", F.col("n").alias("longer_n"), words.alias("words")).where(F.size("words") > 2)
    inner = (longer.select("*", F.explode(F.sequence(F.lit(2), F.size("words") - 1)).alias("size"))
             .select("*", F.explode(F.sequence(F.lit(1), F.size("words") - F.col("size") + 1)).alias("start"))
             .groupBy("lang", _joined_slice("words", F.col("start"), F.col("size")).alias("phrase")).agg(F.max("longer_n").alias("longer_n")))
    return inner.join(phrases, ["lang", "phrase"]).where(100 * F.col("longer_n") >= covered_percent * F.col("n")).select("lang", "phrase")


def find_collocations(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", least_count: int = LEAST_COUNT,
                      shards: int = SHARDS) -> DataFrame:
    """(lang, phrase, a, l, r, n, score) of all phrases with ``least_count`` occurrences.

    Texts are put in lower case (A to Z only) and cut at punctuation and line ends. n counts
    all words of the language. Phrases that a longer one covers are left out. Null and empty texts hold no
    words, a null language is ``und``, repeated rows count each time, and other columns are ignored.
    """
    checkpoint_root(docs.sparkSession)
    texts = docs.select(F.coalesce(F.col(lang_col), F.lit(NO_LANGUAGE)).alias("lang"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    words = _word_counts(texts).checkpoint()
    frequent_words = words.where(F.col("n") >= least_count)
    frequent = _word_field(frequent_words)
    pairs = _candidates(texts, frequent, None, ALL_LENGTHS[:1], least_count, shards)
    longer = _candidates(texts, frequent, pairs, ALL_LENGTHS[1:], least_count, shards)
    phrases = _phrase_counts(texts, frequent, pairs, longer).where(F.col("n") >= least_count).checkpoint()
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    scored = score_phrases(phrases, frequent_words)
    return scored.join(covered_phrases(phrases), ["lang", "phrase"], "left_anti").join(totals, "lang").select(
        "lang", "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, data: str) -> DataFrame:
    """The phrases of each language in ``documents`` that keep together most."""
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = find_collocations(read_table(spark, data, "documents")).withColumn("rank", F.row_number().over(order).cast("long"))
    return ranked.where(F.col("rank") <= PHRASES_PER_LANGUAGE).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
