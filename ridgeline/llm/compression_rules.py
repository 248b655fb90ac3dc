"""Quality rules that reject repetitive or incompressible text by how well it compresses.

Ordinary prose shrinks by a factor that depends little on language or subject, but
grows with length, since longer texts offer more to refer back to. ``BANDS`` holds the
accepted factors by length. Boilerplate loops and word salads from few words lie above
their band; keys, dumps and encoded data below it.

Symbols strewn between words compress well, so they raise the factor, but by less than
prose differs by subject. They show when the text is compared with its own words: with
punctuation taken out, prose keeps its factor, whatever its vocabulary and length.

The whole text is measured first, then chunks of a fixed size, which show junk that a
long text would average out.
"""

from __future__ import annotations

import string
from bisect import bisect_right
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.llm.hashing import bounded, texts, window_hashes, word_hashes
from ridgeline.session import read_table

# From this many bytes on: least and greatest accepted ratio of raw to compressed size.
BANDS = ((0, 0.0, 2.2), (100, 0.8, 2.6), (400, 1.1, 3.0), (1600, 1.3, 3.4), (6400, 1.4, 4.0), (50_000, 1.4, 5.0))
# How far punctuation and symbols may raise the ratio over that of the words alone. Prose stays below 1.02.
MOST_SYMBOL_GAIN = 1.05
SYMBOL_GAIN_BYTES = 100  # shorter texts hardly compress, so their ratios can't be compared
CHUNK_BYTES = 4096
BAD_CHUNK_SHARE = 0.25  # a text goes if more of its chunks than this lie outside their band
LEAST_WORDS = 10
MOST_REPEATED_PERCENT = 20
REPEAT_WORDS = 5
SYMBOLS = b"#*$%&|<>"
_PUNCTUATION = string.punctuation.encode()
_NOT_COUNTED = b" \t\n\v\f\r" + bytes(range(0x80, 0xC0))  # white space, and all but the first byte of a character


def _repeated_words(words: np.ndarray) -> int:
    """Words covered by runs of REPEAT_WORDS words that the text holds at least twice."""
    runs = window_hashes(words, REPEAT_WORDS)
    if not len(runs):
        return 0
    _, kind, times = np.unique(runs, return_inverse=True, return_counts=True)
    starts = np.flatnonzero(times[kind] > 1)
    depth = np.zeros(len(words) + 1, np.int64)
    depth[starts] += 1
    depth[starts + REPEAT_WORDS] -= 1
    return int(np.count_nonzero(np.cumsum(depth)))


def _repeated_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _is_like_prose(text: bytes, compressor: zstandard.ZstdCompressor) -> bool:
    _, least, most = BANDS[bisect_right(BANDS, (len(text), np.inf)) - 1]
    ratio = len(text) / len(compressor.compress(text))
    if not least <= ratio <= most or len(text) < SYMBOL_GAIN_BYTES:
        return least <= ratio <= most
    words = b" ".join(text.translate(None, _PUNCTUATION).split())
    return ratio <= MOST_SYMBOL_GAIN * len(words) / len(compressor.compress(words))


def _compresses_like_prose(text: bytes, compressor: zstandard.ZstdCompressor) -> bool:
    if not _is_like_prose(text, compressor):
        return False
    ends = [*range(CHUNK_BYTES, len(text), CHUNK_BYTES), len(text)] if len(text) >= CHUNK_BYTES else []
    chunks = [text[end - CHUNK_BYTES:end] for end in ends]  # the last one reaches back into the one before
    bad = sum(not _is_like_prose(chunk, compressor) for chunk in chunks)
    return bad <= BAD_CHUNK_SHARE * len(chunks)


class Quality(NamedTuple):
    """Measures of one text. word_chars counts characters in words, n_dup_lines the lines
    with a word that equal an earlier one; base_failed says that the text has too few words
    or repeats too many of them; kept is the verdict."""
    n_words: int
    word_chars: int
    n_symbols: int
    n_dup_lines: int
    n_repeat_words: int
    base_failed: bool
    kept: bool


def _qualities(column: pa.Array) -> Iterator[Quality]:
    compressor = zstandard.ZstdCompressor(level=3, write_content_size=False)
    for text, words in zip(texts(column), word_hashes(column)):
        repeated = _repeated_words(words)
        failed = len(words) < LEAST_WORDS or 100 * repeated > MOST_REPEATED_PERCENT * len(words)
        yield Quality(len(words), len(text.translate(None, _NOT_COUNTED)), len(text) - len(text.translate(None, SYMBOLS)),
                      _repeated_lines(text), repeated, failed, not failed and _compresses_like_prose(text, compressor))


def judge_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id and all measures of ``Quality`` for every row of ``docs``.

    A null text counts as empty, so it fails. Repeated rows are judged alike; other
    columns of ``docs`` are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches):
            found = list(_qualities(batch.column("text")))
            columns = [pa.array([q[i] for q in found], pa.int64() if i < 5 else pa.bool_()) for i in range(len(Quality._fields))]
            yield pa.record_batch([batch.column("id"), *columns], ["id", *Quality._fields])

    kind = docs.schema[id_col].dataType.simpleString()
    measures = ", ".join(f"{name} {'bigint' if i < 5 else 'boolean'}" for i, name in enumerate(Quality._fields))
    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(run, f"id {kind}, {measures}").withColumnRenamed("id", id_col))


def keep_good_documents(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text passes, with all their columns."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, text_col):
            yield batch.filter(pa.array([q.kept for q in _qualities(batch.column(text_col))], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)


def document_quality(spark: SparkSession, data: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    return judge_quality(read_table(spark, data, "documents"))
