"""Words, word hashes and word-window hashes for documents that arrive in Arrow batches.

Words are the runs of characters other than ASCII white space. All texts of a batch are
cut and hashed together, and each distinct word is hashed once.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

BYTES_AT_ONCE = 1 << 22
_ODD_A = np.uint64(0x9E3779B97F4A7C15)
_ODD_B = np.uint64(0xD6E8FEB86659FD93)


def bounded(batches: Iterator[pa.RecordBatch], text_col: str = "text", bytes_at_once: int | None = None) -> Iterator[pa.RecordBatch]:
    """The same rows in batches with about ``bytes_at_once`` (by default BYTES_AT_ONCE) of text, or one longer text."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(text_col)), 0).to_numpy()
        starts = np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // (bytes_at_once or BYTES_AT_ONCE), prepend=-1))
        for start, stop in pairwise([*starts.tolist(), batch.num_rows]):
            yield batch.slice(start, stop - start)


def split_words(column: pa.Array, fold: bool = False) -> tuple[pa.Array, np.ndarray]:
    """The words of all texts in a row, and where each text's words start and stop.

    ``fold`` puts A-Z in lower case. A null has no words.
    """
    plain = pc.fill_null(column.cast(pa.large_string()), "")
    lists = pc.ascii_split_whitespace(plain)
    found = lists.flatten()
    real = pc.greater(pc.binary_length(found), 0)
    words_before = np.concatenate([[0], np.cumsum(real.to_numpy(zero_copy_only=False))])
    words = found.filter(real)
    # Folding comes last: ascii_lower garbles a text column that is a slice of another.
    return pc.ascii_lower(words) if fold else words, words_before[lists.offsets.to_numpy()]


def hash_distinct(words: pa.Array) -> np.ndarray:
    """The 64-bit hash of each word."""
    return pd.util.hash_array(words.to_numpy(zero_copy_only=False), categorize=False)


def hash_words(words: pa.Array) -> np.ndarray:
    """As ``hash_distinct``, for words that come again and again."""
    coded = words.dictionary_encode()
    return hash_distinct(coded.dictionary)[coded.indices.to_numpy()]


def word_hashes(column: pa.Array, fold: bool = False) -> list[np.ndarray]:
    """The hashes of each text's words, in order."""
    words, bounds = split_words(column, fold)
    return np.split(hash_words(words), bounds[1:-1])


def joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hashes of pairs of hashes."""
    mixed = left * _ODD_A + right
    mixed ^= mixed >> np.uint64(29)
    mixed *= _ODD_B
    mixed ^= mixed >> np.uint64(32)
    return mixed


def window_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of ``length`` consecutive words, by the run's start.

    Runs are put together from runs of 1, 2, 4, ... words, so the cost grows with
    the logarithm of the length. Fewer words than ``length`` give an empty array.
    """
    n = len(words) - length + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    block, size, out, done, rest = words, 1, None, 0, length
    while True:
        if rest & 1:
            out = block[:n] if out is None else joined(out, block[done:done + n])
            done += size
        rest >>= 1
        if not rest:
            return out
        block = joined(block[:-size], block[size:])
        size *= 2


def shingle_set(words: np.ndarray, length: int) -> np.ndarray:
    """Sorted distinct hashes of all ``length``-word shingles, as signed integers.

    A shorter text is one shingle of all its words; a text without words has none.
    """
    if not len(words):
        return np.empty(0, np.int64)
    hashes = window_hashes(words, min(length, len(words)))
    return np.unique(hashes.view(np.int64))


def texts(column: pa.Array) -> Iterator[bytes]:
    """The UTF-8 bytes of each text; a null counts as empty."""
    for value in column.cast(pa.large_binary()):
        yield value.as_py() or b""


def list_column(arrays: list[np.ndarray], kind: pa.DataType) -> pa.Array:
    """One list per row from one numpy array per row."""
    offsets = np.zeros(len(arrays) + 1, np.int32)
    np.cumsum([len(a) for a in arrays], out=offsets[1:])
    values = np.concatenate(arrays) if arrays else np.empty(0)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values, kind))


def merged(batches: Iterator[pa.RecordBatch], rows: int = 20_000) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at least ``rows``, save for the last."""
    waiting, n = [], 0
    for batch in batches:
        waiting.append(batch)
        n += batch.num_rows
        if n >= rows:
            yield from pa.Table.from_batches(waiting).combine_chunks().to_batches()
            waiting, n = [], 0
    if waiting:
        yield from pa.Table.from_batches(waiting).combine_chunks().to_batches()
