"""Packing of documents into training sequences by power-of-two decomposition.

A document of n tokens is cut into as many full sequences as fit, and the rest into pieces
whose lengths are the binary digits of what is left: 2,048 + 2,048 + 512 + 4 + 1, say.
Each piece is a sequence of its own, so no sequence crosses documents and none needs
padding. Sequences of one length form a bucket, from which batches are drawn.

Documents are cut where they are read. There is no shuffle, and a task holds a few megabytes of text at a time.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.llm.hashing import bounded, texts
from ridgeline.session import read_table

LONGEST = 2048
END_ID = 1
RANKS_FILE = "byte_bpe_50k.tiktoken"
# How the vocabulary's texts are split before pairs are merged.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_PART_BITS, _BUCKET_BITS = 34, 58  # a sequence id holds its bucket, its task and a count, from high to low bits


@lru_cache(maxsize=1)
def load_tokenizer(folder: str) -> tiktoken.Encoding:
    """The byte-level vocabulary in ``folder``. Strings that name special tokens are ordinary text to it."""
    with open(os.path.join(folder, RANKS_FILE), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(RANKS_FILE, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def piece_lengths(n_tokens: int, longest: int = LONGEST) -> list[int]:
    """``n_tokens`` as a sum of powers of two, none above ``longest``, in falling order."""
    rest = n_tokens % longest
    return [longest] * (n_tokens // longest) + [1 << bit for bit in range(rest.bit_length() - 1, -1, -1) if rest >> bit & 1]


def pack_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", tokenizer_dir: str | None = None,
                   end_id: int = END_ID, longest: int = LONGEST) -> DataFrame:
    """One row per sequence: (id, start, length, ids, doc_tokens, sequence_id).

    ids has the sequence's token ids as little-endian unsigned 32-bit integers. A document is its text's
    tokens and then ``end_id``; start counts the ones before the sequence, doc_tokens all of them.
    ``longest`` is a power of two. sequence_id is unique, and sequences of one length have ids in a row.
    ``tokenizer_dir`` is a folder that all executors have, by default that in their TOKENIZER_DIR.

    A null or empty text is the end id alone. Repeated rows are packed each for itself, null ids are
    kept, and other columns ignored.
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError("the longest sequence must be a power of two")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load_tokenizer(tokenizer_dir or os.environ["TOKENIZER_DIR"])
        part = TaskContext.get().partitionId()
        n_written = np.zeros(longest.bit_length(), np.int64)
        for batch in bounded(batches):
            ids = [np.append(tokenizer.encode_to_numpy(text.decode(), disallowed_special=()), end_id).astype("<u4")
                   for text in texts(batch.column("text"))]
            pieces = [piece_lengths(len(document), longest) for document in ids]
            document = np.repeat(np.arange(len(ids)), [len(p) for p in pieces])
            sizes = np.array([len(i) for i in ids])
            lengths = np.array(list(chain.from_iterable(pieces)))
            ends = np.cumsum(lengths)
            values = pa.py_buffer(np.concatenate(ids))
            offsets = pa.py_buffer(np.append(0, 4 * ends).astype(np.int32))
            bucket = np.log2(lengths).astype(np.int64)
            number = np.empty(len(lengths), np.int64)
            for b in np.unique(bucket):
                here = np.flatnonzero(bucket == b)
                number[here] = n_written[b] + np.arange(len(here))
                n_written[b] += len(here)
            yield pa.record_batch([
                batch.column("id").take(pa.array(document)), pa.array(ends - lengths - (np.cumsum(sizes) - sizes)[document]),
                pa.array(lengths), pa.BinaryArray.from_buffers(pa.binary(), len(lengths), [None, offsets, values]),
                pa.array(sizes[document]), pa.array((bucket << _BUCKET_BITS) + (part << _PART_BITS) + number),
            ], ["id", "start", "length", "ids", "doc_tokens", "sequence_id"])

    kind = docs.schema[id_col].dataType.simpleString()
    schema = f"id {kind}, start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint"
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(run, schema).withColumnRenamed("id", id_col)


def write_buckets(sequences: DataFrame, folder: str) -> None:
    """Write sequences into one subfolder per length, ready for batches of equal lengths."""
    sequences.write.partitionBy("length").parquet(folder)


def packed_documents(spark: SparkSession, data: str) -> DataFrame:
    """Where each piece of each document stands, with a checksum of its ids."""
    return pack_documents(read_table(spark, data, "documents")).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", F.lit(0).cast("long").alias("offset"))
