"""Words of Arrow batches that are worked on in parts."""

import re

import numpy as np
import pyarrow as pa
import pytest

from ridgeline.llm import hashing


@pytest.mark.parametrize("fold", [False, True])
def test_parts_of_a_batch_give_the_words_of_each_text(monkeypatch, fold):
    monkeypatch.setattr(hashing, "BYTES_AT_ONCE", 40)
    texts = ["The \u00dcber  tide\x0b\x0cRan", None, "", " \n ", "x" * 90 + " Y"] + [f"Row {i} A\u00a0b \x1c c" for i in range(30)]
    parts = list(hashing.bounded([pa.record_batch([pa.array(texts)], ["text"])]))
    found = []
    for part in parts:
        words, bounds = hashing.split_words(part.column("text"), fold)
        found += [words.to_pylist()[a:b] for a, b in zip(bounds, bounds[1:])]
    lower = {c: c + 32 for c in range(65, 91)} if fold else {}
    assert len(parts) > 5
    assert found == [re.findall(r"[^\x20\x09-\x0D]+", (t or "").translate(lower)) for t in texts]
    assert np.array_equal(hashing.word_hashes(pa.array(["a b a"]))[0][[0, 2]], np.repeat(hashing.word_hashes(pa.array(["a"]))[0], 2))
