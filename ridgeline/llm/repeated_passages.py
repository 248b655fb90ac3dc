"""Removal of passages that occur more than once, found by level-wise doubling.

A passage of ``window`` words can only repeat if the windows of half its length inside
it repeat, so the search starts at half the length and extends only what repeats there.

Level 1 looks at half-length windows. Each full window is represented by its half
window with the smallest hash (its anchor), which equal passages choose alike; about
one word in ten starts an anchor. Anchors that occur once end the search there.
Level 2 extends the others to full length. Where an anchor repeats together with
everything that a full window around it could cover, all those windows repeat and are
settled at once. Only where surroundings differ, at the edges of copied text, are the
full windows compared one by one, with one occurrence standing in for equal ones.

Each level only reports what occurs once, which an aggregate finds without bringing the
copies of a common passage together; everything else that was looked at repeats.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.llm.hashing import bounded, hash_words, joined, merged, split_words, window_hashes, word_hashes
from ridgeline.session import read_table

WINDOW_WORDS = 35


def _slide(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` (minimum or maximum) over every ``width`` consecutive values."""
    out, size = values, 1
    while size * 2 <= width:
        out = pick(out[:-size], out[size:])
        size *= 2
    rest = width - size
    return pick(out[:-rest], out[rest:]) if rest else out


def _anchors(half_hashes: np.ndarray, per_window: int) -> np.ndarray:
    """Starts of the half windows that have the smallest hash of some full window."""
    smallest = _slide(half_hashes, per_window, np.minimum)
    edge = np.zeros(per_window - 1, half_hashes.dtype)
    highest = _slide(np.concatenate([edge, smallest, edge]), per_window, np.maximum)
    return np.flatnonzero(highest == half_hashes)


def _covered(halves: np.ndarray, starts: np.ndarray, half: int, length: int) -> np.ndarray:
    """Hashes of ``length`` words from each start, put together from the half windows that cover them."""
    out = halves[starts]
    for offset in [*range(half, length - half, half), length - half]:
        out = joined(out, halves[starts + offset])
    return out


def _anchor_rows(docs: DataFrame, window: int) -> DataFrame:
    """(anchor, around, id, at): around is the hash of all words that full windows with
    the anchor can cover, and at its first word."""
    half = window // 2
    reach = window - half

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, "_text"):
            for row, words in enumerate(word_hashes(batch.column("_text"))):
                n = len(words)
                if n < window:
                    continue
                halves = window_hashes(words, half)
                at = _anchors(halves, reach + 1)
                inner = (at >= reach) & (at + window <= n)
                around = np.empty(len(at), np.uint64)
                around[inner] = _covered(halves, at[inner] - reach, half, window + reach)
                for i in np.flatnonzero(~inner):  # cut short by an end of the text
                    start = max(0, at[i] - reach)
                    around[i] = xxhash.xxh3_64_intdigest(words[start:at[i] + window].tobytes(), seed=int(at[i] - start))
                yield pa.record_batch(
                    [pa.array(halves[at].view(np.int64)), pa.array(around.view(np.int64)),
                     pa.concat_arrays([batch.column("id").slice(row, 1)]).take(pa.array(np.zeros(len(at), np.int32))),
                     pa.array(at.astype(np.int32))], ["anchor", "around", "id", "at"])

    kind = docs.schema["id"].dataType.simpleString()
    return docs.select("id", "_text").mapInArrow(lambda batches: merged(run(batches)), f"anchor bigint, around bigint, id {kind}, at int")


def _around(anchors: np.ndarray, n_words: int, window: int) -> np.ndarray:
    """Starts of all full windows that contain one of the ``anchors``."""
    starts = np.unique((anchors[:, None] - np.arange(window - window // 2 + 1)[None, :]).ravel())
    return starts[(starts >= 0) & (starts <= n_words - window)]


def _marks(docs: DataFrame, window: int) -> DataFrame:
    """(id, lone, edges): anchors whose surroundings occur once, and those to compare window by window."""
    surroundings = _anchor_rows(docs, window).groupBy("anchor", "around").agg(
        F.count("*").alias("times"), F.min(F.struct("id", "at")).alias("first"))
    # Counting over both columns keeps them in use, so Spark aggregates the surroundings once for both sides of the join.
    kinds = surroundings.groupBy("anchor").agg(F.count(F.when(F.col("times") > 0, F.col("first"))).alias("kinds"))
    at = F.col("first.at")
    return (surroundings.join(kinds, "anchor").where("times = 1 or kinds > 1").groupBy("first.id")
            .agg(F.collect_list(F.when(F.col("times") == 1, at)).alias("lone"),
                 F.collect_list(F.when(F.col("kinds") > 1, at)).alias("edges")))


def _single_windows(marked: DataFrame, window: int) -> DataFrame:
    """(id, singles) from (id, _text, lone, edges): starts of the windows around ``edges`` that occur nowhere else."""
    half = window // 2

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, "_text"):
            for row, words in enumerate(word_hashes(batch.column("_text"))):
                starts = _around(np.asarray(batch.column("edges")[row].values), len(words), window)
                halves = window_hashes(words, half)
                yield pa.record_batch(
                    [pa.array(_covered(halves, starts, half, window).view(np.int64)),
                     pa.array(_covered(~halves, starts, half, window).view(np.int64)),
                     pa.concat_arrays([batch.column("id").slice(row, 1)]).take(pa.array(np.zeros(len(starts), np.int32))),
                     pa.array(starts.astype(np.int32))], ["content", "check", "id", "start"])

    kind = marked.schema["id"].dataType.simpleString()
    windows = marked.where(F.size("edges") > 0).select("id", "_text", "edges").mapInArrow(
        lambda batches: merged(run(batches)), f"content bigint, check bigint, id {kind}, start int")
    return (windows.groupBy("content", "check").agg(F.count("*").alias("n"), F.min(F.struct("id", "start")).alias("first"))
            .where("n = 1").groupBy("first.id").agg(F.collect_list("first.start").alias("singles")))


def _repeated(words: np.ndarray, lone: np.ndarray, edges: np.ndarray, singles: np.ndarray, window: int) -> np.ndarray:
    """Which words lie in a repeated window."""
    depth = np.zeros(len(words) + 1, np.int64)
    if len(words) >= window:
        reach = window - window // 2
        settled = np.setdiff1d(_anchors(window_hashes(words, window // 2), reach + 1), lone)
        starts = np.union1d(_around(settled, len(words), window), np.setdiff1d(_around(edges, len(words), window), singles))
        depth[starts] += 1
        depth[starts + window] -= 1
    return np.cumsum(depth[:-1]) > 0


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                             window: int = WINDOW_WORDS) -> DataFrame:
    """(id, n_words, n_removed, kept_text) for every row of ``docs``.

    A word goes if it lies in ``window`` consecutive words of its document that also
    start anywhere else, in the same document or another; every copy goes, the first
    included. What repeats is judged on the input. Words are cut at ASCII white space
    and compared as they are; kept words are joined by one space. A null text has no
    words. Ids are expected to be unique; rows with a null id are neither searched nor
    changed. Other columns of ``docs`` are ignored.
    """
    plain = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("_text"))
    named = plain.where("id is not null")
    # Both uses below read the same texts and marks. Under a name of its own, the text column
    # is planned alike in both, so Spark shuffles the texts once.
    marked = named.join(_marks(named, window), "id", "left").select("id", "_text", "lone", "edges")
    searched = marked.join(_single_windows(marked, window), "id", "left")
    nothing = F.lit(None).cast("array<int>")
    unnamed = plain.where("id is null").select("id", "_text", nothing.alias("lone"), nothing.alias("edges"), nothing.alias("singles"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, "_text"):
            words, bounds = split_words(batch.column("_text"))
            hashes, gone = hash_words(words), np.zeros(len(words), bool)
            for row in np.flatnonzero(batch.column("id").is_valid()):
                own = slice(bounds[row], bounds[row + 1])
                marks = [np.asarray(c[row].values if c[row].is_valid else [], np.int64) for c in batch.columns[2:]]
                gone[own] = _repeated(hashes[own], *marks, window)
            gone_before = np.concatenate([[0], np.cumsum(gone)])[bounds]
            kept = pa.ListArray.from_arrays((bounds - gone_before).astype(np.int32), words.filter(pa.array(~gone)))
            yield pa.record_batch([batch.column("id"), pa.array(np.diff(bounds)), pa.array(np.diff(gone_before)),
                                   pc.binary_join(kept, pa.scalar(" ", kept.type.value_type)).cast(pa.string())], ["id", "n_words", "n_removed", "kept_text"])

    kind = plain.schema["id"].dataType.simpleString()
    return (searched.select("id", "_text", "lone", "edges", "singles").union(unnamed)
            .mapInArrow(run, f"id {kind}, n_words bigint, n_removed bigint, kept_text string")
            .withColumnRenamed("id", id_col))


def documents_without_repeated_passages(spark: SparkSession, data: str) -> DataFrame:
    """``documents`` without repeated 35-word passages: counts, and a digest of what is left."""
    kept = remove_repeated_passages(read_table(spark, data, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
