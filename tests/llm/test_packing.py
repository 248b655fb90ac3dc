"""Packed sequences put together again, against the tokenizer's own library."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from ridgeline.llm.packing import pack_documents, packed_documents, piece_lengths, write_buckets


def test_lengths_are_powers_of_two():
    for n in [1, 2, 3, 2047, 2048, 2049, 5000, 1_000_000]:
        lengths = piece_lengths(n)
        assert sum(lengths) == n and max(lengths) <= 2048 and all(x & (x - 1) == 0 for x in lengths)
    assert piece_lengths(5000) == [2048, 2048, 512, 256, 128, 8]


def test_documents_come_back_from_their_pieces(spark, scratch):
    """Nulls, empty and long texts, repeated rows, null ids, special strings and a clashing column."""
    rows = [(1, "one two three", "x"), (1, "one two three", "x"), (2, None, "x"), (3, "", "x"), (None, "é\n\n  <b>ü</b> 漢字", "x"),
            (4, "word salad " * 9000, "x"), (5, "a" * 30_000, "x"), (6, " made-up <|endoftext|> marker", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string").repartition(3)
    folder = f"{scratch}/sequences"
    write_buckets(pack_documents(docs), folder)
    pieces = spark.read.parquet(folder).collect()
    assert len({p.sequence_id for p in pieces}) == len(pieces)
    assert all(len(p.ids) == 4 * p.length for p in pieces)
    by_id = sorted(pieces, key=lambda p: p.sequence_id)
    assert [p.length for p in by_id] == sorted(p.length for p in pieces)

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    for doc_id, text, _ in rows:
        own = sorted((p for p in pieces if p.doc_id == doc_id), key=lambda p: p.start)
        own = own[::2] if doc_id == 1 else own
        expected = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        assert np.frombuffer(b"".join(p.ids for p in own), "<u4").tolist() == expected
        assert [p.start for p in own] == [sum(p.length for p in own[:i]) for i in range(len(own))]
        assert {p.doc_tokens for p in own} == {len(expected)}
    assert pack_documents(docs.limit(0)).count() == 0
    with pytest.raises(ValueError):
        pack_documents(docs, longest=1000)


def test_checksums_of_documents(spark, small_data):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    text = {r.doc_id: r.text for r in spark.read.parquet(f"{small_data}/documents.parquet").collect()}
    ids = {i: np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 1], "<u4") for i, t in text.items()}
    found = packed_documents(spark, small_data).collect()
    assert sum(r.length for r in found) == sum(map(len, ids.values()))
    for r in found:
        assert r.ids_crc32 == zlib.crc32(ids[r.doc_id][r.start:r.start + r.length].tobytes()) and r.offset == 0
