"""Mined phrases against a count of everything, on made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter

from ridgeline.llm.collocations import document_collocations, find_collocations, score_phrases


def counted_plainly(rows: list[tuple[str | None, str | None]], least: int) -> set[tuple]:
    """All phrases by counting each run of up to four words in memory."""
    counts, totals = Counter(), Counter()
    for lang, text in rows:
        folded = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", folded):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            counts.update((lang or "und", *words[i:i + n]) for n in range(1, 5) for i in range(len(words) - n + 1))
    frequent = {key: a for key, a in counts.items() if len(key) > 2 and a >= least}
    covered = {(key[0], *key[i:j]) for key, a in frequent.items() for i in range(1, len(key)) for j in range(i + 2, len(key) + 1)
               if j - i < len(key) - 1 and 100 * a >= 80 * counts[(key[0], *key[i:j])]}
    out = set()
    for (lang, *words), a in frequent.items():
        if (lang, *words) not in covered:
            score, k, left, right = min((2_000_000 * a // (counts[(lang, *words[:k])] + counts[(lang, *words[k:])]), k,
                                         counts[(lang, *words[:k])], counts[(lang, *words[k:])]) for k in range(1, len(words)))
            out.add((lang, " ".join(words), a, left, right, totals[lang], score))
    return out


def made_up_rows() -> list[tuple[str | None, str | None]]:
    rng = random.Random(3)
    phrases = ["new york", "in spite of", "as soon as possible", "É A", "tic TIC tic tic"]
    rows = [(rng.choice(["en", "de", None]), " ".join(rng.choice(phrases + list("abcdefgh")) + rng.choice(["", "", "", ", ", "\n", "\t"])
                                                       for _ in range(rng.randint(0, 60)))) for _ in range(400)]
    return rows + [("en", None), ("en", ""), ("xx", " .\x0b, "), ("yy", "word"), ("en", "new york " * 3000), rows[0], rows[0]]


def test_same_phrases_as_counting_everything(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame([(*row, 1) for row in rows], "lang string, text string, phrase int").repartition(13)
    found = {tuple(r) for r in find_collocations(docs).collect()}
    assert found == counted_plainly(rows, 30)
    assert len(found) > 50
    assert find_collocations(docs.limit(0)).count() == 0


def test_scores_beyond_64_bits(spark):
    a = 6_000_000_000_000_000
    phrases = spark.createDataFrame([("en", "x y", a)], "lang string, phrase string, n long")
    words = spark.createDataFrame([("en", "x", a + 1), ("en", "y", a)], phrases.schema)
    assert score_phrases(phrases, words).first().score == 2_000_000 * a // (2 * a + 1)


def test_ranks_of_documents(spark, small_data):
    rows = [(r.lang, r.text) for r in spark.read.parquet(f"{small_data}/documents.parquet").collect()]
    ordered = sorted(counted_plainly(rows, 30), key=lambda p: (p[0], -p[6], -p[2], p[1].encode()))
    found = document_collocations(spark, small_data).orderBy("lang", "rank").collect()
    assert [(r.lang, r.phrase, r.a, r.l, r.r, r.n, r.score) for r in found] == ordered
    assert all(r.rank == 1 + sum(o.lang == r.lang for o in found[:i]) for i, r in enumerate(found))
