"""Detection of periodic runs of words on a grammar of the texts.

A run is a stretch of words that repeats itself: words one period apart are equal, for at
least three periods. A batch of texts is treated in five steps:

1. A word of a run lies in a 16-word window that its text holds twice, so all other words
   are set aside. What is left are stretches of repetitive text.
2. Re-Pair builds a grammar on the stretches: the most frequent pair of neighbouring symbols
   becomes a new symbol, again and again. A round replaces all pairs that are more
   frequent than the pairs they overlap. In the end each stretch is one symbol.
3. For each symbol, the runs that cross the border between its two halves are computed
   once, on one of its occurrences, however often the texts hold it.
4. They are translated to every place where the symbol occurs. The smallest symbol around
   a run has it across its border, so each run turns up whole at least once.
5. Pieces of runs, cut off at the edge of a smaller symbol, merge into the maximal run.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridgeline.llm.hashing import bounded, joined, split_words, window_hashes

LEAST_WORDS = 24
LEAST_PERIODS = 3
REPEATED_WORDS = 16  # a run of 24 words and 3 periods meets itself, moved by a period, in at least this many
ANCHOR_LEVEL = 3  # anchors are windows of 2 ** 3 words
CANDIDATES_AT_ONCE = 1 << 20
RUN_TYPE = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


class Runs(NamedTuple):
    """One entry per run; start and stop count words."""
    start: np.ndarray
    stop: np.ndarray
    period: np.ndarray

    def at(self, chosen: np.ndarray) -> Runs:
        return Runs(*(column[chosen] for column in self))


class Symbols(NamedTuple):
    """Symbols of the grammar, each by one place where it occurs, and all places: ``kind[i]`` occurs at ``place[i]``."""
    start: np.ndarray
    middle: np.ndarray
    stop: np.ndarray
    kind: np.ndarray
    place: np.ndarray


def _repetitive(words: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Positions of the words in windows that their text holds more than once."""
    windows = window_hashes(words, REPEATED_WORDS)
    inside = np.flatnonzero(text[:len(windows)] == text[REPEATED_WORDS - 1:])
    keys = joined(windows[inside], text[inside].astype(np.uint64))
    order = np.argsort(keys)
    twin = keys[order[1:]] == keys[order[:-1]]
    starts = inside[np.union1d(order[1:][twin], order[:-1][twin])]
    depth = np.zeros(len(words) + 1, np.int32)
    depth[starts] += 1
    depth[starts + REPEATED_WORDS] -= 1
    return np.flatnonzero(np.cumsum(depth))


def _chosen_pairs(pairs: np.ndarray, is_pair: np.ndarray, stretch: np.ndarray) -> np.ndarray:
    """Where to join two neighbours in this round.

    A pair is joined if it occurs twice and more often than both pairs that it overlaps, ties
    broken at random but alike everywhere. In a row like a a a a every other pair is taken.
    Once no pair occurs twice, neighbours are joined two by two.
    """
    at = np.flatnonzero(is_pair)
    _, kind, times = np.unique(pairs[at], return_inverse=True, return_counts=True)
    rank = np.zeros(len(pairs), np.int64)
    if times.max() > 1:
        by_times = np.empty(len(times), np.int64)
        by_times[np.lexsort((np.random.default_rng(0).permutation(len(times)), times))] = np.arange(1, len(times) + 1)
        rank[at] = np.where(times > 1, by_times, 0)[kind]
        new_row = np.flatnonzero(np.diff(rank, prepend=-1))
    else:
        rank[at] = 1
        new_row = np.flatnonzero(np.diff(stretch[:-1], prepend=-1))
    height = rank[new_row]
    if times.max() > 1:
        top = (height > np.append(0, height[:-1])) & (height > np.append(height[1:], 0))
    else:
        top = np.ones(len(height), bool)
    sizes = np.diff(np.append(new_row, len(rank)))
    in_row = np.arange(len(rank)) - np.repeat(new_row, sizes)
    return np.flatnonzero(np.repeat(top, sizes) & (in_row % 2 == 0) & (rank > 0))


def _grammar(words: np.ndarray, stretch: np.ndarray, least_words: int) -> Symbols:
    """The symbols of at least ``least_words`` words."""
    symbols, starts, n_symbols = words.astype(np.int64), np.arange(len(words) + 1), int(words.max()) + 1
    found, n_found = [], 0
    while (is_pair := stretch[1:] == stretch[:-1]).any():
        pairs = symbols[:-1] * n_symbols + symbols[1:]
        left = _chosen_pairs(pairs, is_pair, stretch)
        _, first, kind = np.unique(pairs[left], return_index=True, return_inverse=True)
        start, middle, stop = (starts[left[first] + i] for i in range(3))
        long = stop - start >= least_words
        number = np.where(long, np.cumsum(long) - 1 + n_found, -1)[kind]
        found.append((start[long], middle[long], stop[long], number[number >= 0], starts[left][number >= 0]))
        n_found += int(np.count_nonzero(long))
        symbols[left] = n_symbols + kind
        n_symbols += len(first)
        symbols, stretch, starts = (np.delete(a, left + 1) for a in (symbols, stretch, starts))
    return Symbols(*(np.concatenate(column) for column in zip(*found))) if found else Symbols(*[np.empty(0, np.int64)] * 5)


def _levels(words: np.ndarray, longest: int) -> list[np.ndarray]:
    """Hashes of all windows of 1, 2, 4, ... words, up to ``longest``."""
    out = [words]
    while 1 << len(out) <= longest:
        half = 1 << (len(out) - 1)
        out.append(joined(out[-1][:-half], out[-1][half:]))
    return out


def _equal_words(levels: list[np.ndarray], at: np.ndarray, period: np.ndarray, room: np.ndarray, back: bool) -> np.ndarray:
    """How many words from ``at`` on (or before it) equal those one period later; at most ``room``."""
    n = np.zeros_like(at)
    for level in range(len(levels) - 1, -1, -1):
        size = 1 << level
        fits = np.flatnonzero(n + size <= room)
        here = at[fits] - n[fits] - size if back else at[fits] + n[fits]
        hashes = levels[level]
        n[fits[hashes[here] == hashes[here + period[fits]]]] += size
    return n


def _crossing_runs(levels: list[np.ndarray], symbols: Symbols, least_words: int, least_periods: int) -> tuple[np.ndarray, Runs]:
    """The runs across the middle of each symbol, as far as they lie inside it, with the symbol's number.

    Any such run equals itself, moved by a period, in a window right after the middle, right before
    it, or a period earlier. Only periods for which one of these windows agrees are looked at.
    """
    anchor_words = 1 << ANCHOR_LEVEL
    bounds = np.append(0, np.cumsum((symbols.stop - symbols.start) // least_periods))
    owners, runs = [], []
    for first in range(0, int(bounds[-1]), CANDIDATES_AT_ONCE):
        candidate = np.arange(first, min(first + CANDIDATES_AT_ONCE, int(bounds[-1])))
        owner = np.searchsorted(bounds, candidate, "right") - 1
        period = candidate - bounds[owner] + 1
        start, middle, stop = symbols.start[owner], symbols.middle[owner], symbols.stop[owner]
        for anchor in (middle, middle - anchor_words, middle - period - anchor_words + 1):
            inside = np.flatnonzero((anchor >= start) & (anchor + anchor_words + period <= stop))
            at, moved = anchor[inside], period[inside]
            hit = inside[levels[ANCHOR_LEVEL][at] == levels[ANCHOR_LEVEL][at + moved]]
            at, moved = anchor[hit], period[hit]
            begin = at - _equal_words(levels, at, moved, at - start[hit], back=True)
            end = at + _equal_words(levels, at, moved, stop[hit] - moved - at, back=False) + moved
            long = end - begin >= np.maximum(least_words, least_periods * moved)
            owners.append(owner[hit][long])
            runs.append(Runs(begin[long], end[long], moved[long]))
    if not runs:
        return np.empty(0, np.int64), Runs(*[np.empty(0, np.int64)] * 3)
    owner, all_runs = np.concatenate(owners), Runs(*map(np.concatenate, zip(*runs)))
    order = np.lexsort((all_runs.period, all_runs.stop, all_runs.start, owner))
    owner, all_runs = owner[order], all_runs.at(order)
    # Multiples of the smallest period cover the same words.
    smallest = (np.diff(owner, prepend=-1) != 0) | (np.diff(all_runs.start, prepend=-1) != 0) | (np.diff(all_runs.stop, prepend=-1) != 0)
    return owner[smallest], all_runs.at(smallest)


def _everywhere(symbols: Symbols, owner: np.ndarray, runs: Runs) -> Runs:
    """The runs of each symbol at all places where it occurs."""
    order = np.argsort(symbols.kind, kind="stable")
    places = symbols.place[order]
    first = np.searchsorted(symbols.kind[order], owner)
    times = np.searchsorted(symbols.kind[order], owner, "right") - first
    which = np.repeat(np.arange(len(owner)), times)
    nth = np.arange(len(which)) - np.repeat(np.cumsum(times) - times, times)
    shift = places[first[which] + nth] - symbols.start[owner[which]]
    return Runs(runs.start[which] + shift, runs.stop[which] + shift, runs.period[which])


def _merged(runs: Runs) -> Runs:
    """Runs that don't lie inside another with the same period, by start and period."""
    order = np.lexsort((-runs.stop, runs.start, runs.period))
    runs = runs.at(order)
    group = np.cumsum(np.diff(runs.period, prepend=0) != 0)
    reach = runs.stop + group * (int(runs.stop.max(initial=0)) + 1)
    whole = runs.at(reach > np.append(-1, np.maximum.accumulate(reach)[:-1]))
    return whole.at(np.lexsort((whole.period, whole.start)))


def periodic_runs(words: np.ndarray, bounds: np.ndarray, least_words: int = LEAST_WORDS, least_periods: int = LEAST_PERIODS) -> Runs:
    """All runs in texts given as word numbers, one text after another, in order of start and period.

    ``bounds`` holds the start of each text and the end of the last.
    """
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    hashes = joined(words.astype(np.uint64), np.uint64(1))
    at = _repetitive(hashes, text)
    if not len(at):
        return Runs(*[np.empty(0, np.int64)] * 3)
    stretch = np.cumsum((np.diff(at, prepend=-2) > 1) | (np.diff(text[at], prepend=-1) != 0))
    symbols = _grammar(words[at], stretch, least_words)
    levels = _levels(hashes[at], int(max((symbols.stop - symbols.start).max(initial=0), 1 << ANCHOR_LEVEL)))
    runs = _merged(_everywhere(symbols, *_crossing_runs(levels, symbols, least_words, least_periods)))
    return Runs(at[runs.start], at[runs.start] + runs.stop - runs.start, runs.period)


def _without_repeats(words: pa.Array, bounds: np.ndarray, runs: Runs) -> pa.Array:
    """The words of each text joined by spaces, less those that follow the first period of a run."""
    depth = np.zeros(len(words) + 1, np.int32)
    np.add.at(depth, runs.start + runs.period, 1)
    np.add.at(depth, runs.stop, -1)
    kept = np.cumsum(depth[:-1]) == 0
    offsets = np.append(0, np.cumsum(kept, dtype=np.int32)).astype(np.int32)[bounds]
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(offsets), words.filter(pa.array(kept)).cast(pa.string())), " ")


def find_periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least_words: int = LEAST_WORDS,
                       least_periods: int = LEAST_PERIODS) -> DataFrame:
    """(id, runs, collapsed_text) for every row of ``docs``.

    runs lists (start, length, period) in words, by start and period: all stretches of at
    least ``least_words`` words and ``least_periods`` periods (24 and 3 at least) that can't be
    extended, under their smallest period. collapsed_text has the text's words joined by single spaces, where
    of each run only the first period is left. A null or empty text has no runs and an
    empty collapsed text. Repeated rows are treated alike, null ids are kept, and other columns ignored.
    """
    if least_words < LEAST_WORDS or least_periods < LEAST_PERIODS:
        raise ValueError(f"runs have at least {LEAST_WORDS} words and {LEAST_PERIODS} periods")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches):
            words, bounds = split_words(batch.column("text"))
            numbers = words.dictionary_encode().indices.to_numpy()
            runs = periodic_runs(numbers, bounds, least_words, least_periods)
            text = np.searchsorted(bounds, runs.start, "right") - 1
            entries = pa.StructArray.from_arrays(
                [pa.array(runs.start - bounds[text]), pa.array(runs.stop - runs.start), pa.array(runs.period)], fields=list(RUN_TYPE))
            offsets = np.searchsorted(runs.start, bounds).astype(np.int32)
            yield pa.record_batch([batch.column("id"), pa.ListArray.from_arrays(pa.array(offsets), entries),
                                   _without_repeats(words, bounds, runs)], ["id", "runs", "collapsed_text"])

    kind = docs.schema[id_col].dataType.simpleString()
    schema = f"id {kind}, runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed_text string"
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(run, schema).withColumnRenamed("id", id_col)


def _as_lines(runs: Column) -> Column:
    return F.array_join(F.transform(runs, lambda run: F.concat_ws(",", run["start"], run["length"], run["period"])), "\n")


def run_report(docs: DataFrame) -> DataFrame:
    """Per document: number of runs, the one with most periods, and digests of all runs and of the collapsed text.

    Of equal runs the first counts, then the one with the shortest period. Its columns are null without a run.
    """
    best = F.array_max(F.transform("runs", lambda run: F.struct(
        (run["length"] / run["period"]).alias("periods"), (-run["start"]).alias("start"), (-run["period"]).alias("period"),
        run["length"].alias("length"))))
    lines = F.when(F.size("runs") > 0, F.concat(_as_lines(F.col("runs")), F.lit("\n"))).otherwise("")
    return find_periodic_runs(docs).withColumn("best", best).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("best.start")).alias("start"), F.col("best.length").alias("length"),
        (-F.col("best.period")).alias("period"), F.expr("1000 * best.length div -best.period").alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"), F.sha2("collapsed_text", 256).alias("collapsed_sha256"))
