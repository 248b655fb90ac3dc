"""Operators on documents, compared with plain versions on small made-up texts."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ridgeline.llm.compression_rules import judge_quality, keep_good_documents
from ridgeline.llm.decontamination import find_contained_items
from ridgeline.llm.near_duplicates import near_duplicate_groups
from ridgeline.llm.repeated_lines import remove_repeated_lines
from ridgeline.llm.repeated_passages import remove_repeated_passages
from ridgeline.llm.source_mixing import mix_sources, repeat_documents

SCHEMA = "doc_id long, text string, source string, id string, size int, n_removed int"


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def shingles(text):
    w = words("".join(c.lower() if c.isascii() else c for c in text or ""))
    return {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


@pytest.fixture(scope="module")
def texts():
    """Prose from a fixed seed with copies, near copies, shared passages and odd rows."""
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(400)] + ["Über", "naïve", "日本", "The"]
    prose = lambda n: " ".join(rng.choice(vocabulary) + ("\n" if rng.random() < 0.1 else "") for _ in range(n))
    made = [prose(n) for n in (3, 34, 35, 36, 80, 200, 400, 120, 90)]
    passage = prose(60)
    near = made[6].split(" ")
    for i in range(12):  # copies with a few changed words, linked to some of the others only
        changed = list(near)
        for _ in range(i):
            changed[rng.randrange(len(changed))] = f"x{rng.random()}"
        made.append(" ".join(changed))
    made += [made[5], made[5].upper(), passage, prose(50) + " " + passage + " " + prose(50), passage + "\n" + passage]
    made += [None, "", " \n\t ", "one", "one", "same " * 300, "a b c d e f " * 20, prose(4_000), made[2] + " more"]
    return dict(enumerate(made))


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, None if i % 7 == 0 else f"s{i % 3}", "x", 1, 2) for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(4).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.mark.parametrize("percent", [80, 85])
def test_near_duplicates_are_the_components_of_exact_similarity(docs, texts, percent):
    sets, component = {i: shingles(t) for i, t in texts.items()}, {i: i for i in texts}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) and component[a] != component[b]:
                    component[a] = component[b] = min(component[a], component[b])
                    changed = True
    found = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicate_groups(docs, percent=percent).collect()}
    assert found == {i: (len(sets[i]), component[i], component[i] == i) for i in texts}
    assert len(set(component.values())) < len(texts) - 5


def test_a_large_family_is_compared_in_several_blocks(spark, monkeypatch):
    monkeypatch.setattr("ridgeline.llm.near_duplicates.BLOCK_DOCUMENTS", 8)
    base = [f"w{i}" for i in range(300)]
    rows = [(i, " ".join(base[:i] + [f"x{i}"] + base[i + 1:])) for i in range(60)]
    groups = near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.component_id for r in groups.collect()} == {0}


def test_repeated_passages_go_with_every_copy(docs, texts):
    n = 35
    count = Counter(tuple(words(t)[i:i + n]) for t in texts.values() for i in range(len(words(t)) - n + 1))
    found = {r.doc_id: r for r in remove_repeated_passages(docs).collect()}
    for i, text in texts.items():
        w = words(text)
        gone = {j for k in range(len(w) - n + 1) if count[tuple(w[k:k + n])] > 1 for j in range(k, k + n)}
        kept = " ".join(x for j, x in enumerate(w) if j not in gone)
        assert (found[i].n_words, found[i].n_removed, found[i].kept_text) == (len(w), len(gone), kept), i


def test_lines_of_later_copies_go(spark):
    rows = [(1, "a b c d e f\nshort\n\nkeep one here now ok"), (2, "new one is here at last\n a b c d e f \nshort"),
            (3, "x y\nz w\nq r"), (4, "x y\nz w\nother"), (5, "z w\nx y"), (6, "a b c d e f"), (7, None), (8, ""), (9, "r r r r r\nr r r r r"),
            (10, "x y\n\nz w\nq r")]
    found = remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string").withColumn("n_lines", F.lit("old")))
    assert {r.doc_id: r.text for r in found.collect()} == {
        1: rows[0][1], 2: "new one is here at last", 3: rows[2][1], 4: rows[3][1], 5: rows[4][1], 6: "", 7: None, 8: "",
        9: "r r r r r", 10: ""}
    longer = remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"), least_words=4)
    assert {r.doc_id: r.text for r in longer.collect() if r.doc_id in (3, 4, 5, 10)} == {3: rows[2][1], 4: "other", 5: "z w\nx y", 10: ""}


def test_a_run_is_no_copy_of_itself(spark):
    rows = [(1, "\n".join("000000")), (2, "\n".join("1" * 12)), (3, "total\n" + "\n".join("2" * 9))]
    found = {r.doc_id: r.text for r in remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {1: rows[0][1], 2: "\n".join("1" * 5), 3: rows[2][1]}


@pytest.mark.parametrize("least_words", [1, 5, 7])
def test_repeated_runs_go_whatever_their_length(spark, least_words):
    rng = random.Random(8)
    lines = ["a", "b", "c d", "e f g", "h i j k l m"]
    rows = [(i, [rng.choice(lines) for _ in range(rng.randrange(1, 12))]) for i in range(40)] + [(50, list("uvwxyz")), (51, list("uvwxyz"))]
    first, expected = {}, {}
    for i, own in rows:
        gone = set()
        for start in range(len(own)):
            for end in range(start + 1, len(own) + 1):
                run = tuple(own[start:end])
                home, at = first.setdefault(run, (i, start))
                if (home != i or at + len(run) <= start) and len(" ".join(run).split()) >= least_words:
                    gone |= set(range(start, end))
        expected[i] = "\n".join(line for k, line in enumerate(own) if k not in gone)
    docs = spark.createDataFrame([(i, "\n".join(own)) for i, own in rows], "doc_id long, text string")
    assert {r.doc_id: r.text for r in remove_repeated_lines(docs, least_words=least_words).collect()} == expected


def test_benchmark_items_are_found_by_exact_containment(spark, docs, texts):
    long_text = next(t for t in texts.values() if len(words(t)) == 4_000)
    w = words(long_text)
    items = [(1, " ".join(w[3000:3030])), (2, " ".join(w[50:78]) + " y1 y2"), (3, " ".join(w[500:515] + ["z"] * 15)), (4, None), (5, ""),
             (6, "one"), (7, " ".join(w[100:900])), (7, " ".join(w[100:900])), (8, "nowhere to be found in any of these texts")]
    found = find_contained_items(docs, spark.createDataFrame(items, "item_id int, text string"))
    expected = {(i, k, len(shingles(t) & shingles(item))) for i, t in texts.items() for k, item in items
                if shingles(item) and 100 * len(shingles(t) & shingles(item)) >= 80 * len(shingles(item))}
    assert {(r.doc_id, r.item_id, r.n_shared) for r in found.collect()} == expected
    assert found.count() == len(expected) >= 4


def test_quality_measures_match_their_definitions(docs, texts):
    found = {r.doc_id: r for r in judge_quality(docs).collect()}
    for i, text in texts.items():
        w, text = words(text), text or ""
        runs = Counter(tuple(w[k:k + 5]) for k in range(len(w) - 4))
        repeated = {j for k in range(len(w) - 4) if runs[tuple(w[k:k + 5])] > 1 for j in range(k, k + 5)}
        lines = [x for x in text.split("\n") if words(x)]
        assert tuple(found[i])[1:7] == (len(w), sum(map(len, w)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)),
                                        len(repeated), len(w) < 10 or 100 * len(repeated) > 20 * len(w)), i
        assert not (found[i].base_failed and found[i].kept)


def test_compression_separates_prose_from_loops_and_noise(spark):
    syllables, rng = ("the", "ri", "ver", "to", "wn", "sea", "in", "ol", "der", "hill", "ing"), random.Random(4)
    prose = " ".join("".join(rng.choices(syllables, k=rng.randrange(1, 4))) for _ in range(400))
    noise = "".join(chr(33 + b % 90) if b % 11 else " " for b in hashlib.shake_256(b"x").digest(9000))
    loop = "\n".join(f"Item {i} of the list is in stock" for i in range(300))
    rows = [(1, loop), (2, prose), (3, noise), (4, prose[:300])]
    kept = {r.doc_id for r in keep_good_documents(spark.createDataFrame(rows, "doc_id int, text string")).collect()}
    assert kept == {2, 4}


def test_symbols_between_words_are_no_prose(spark):
    """The texts are made up: random words, plain and with symbols strewn in."""
    rng = random.Random(6)
    plain = lambda n: ["".join(rng.choices("etaoinshrdlu", k=rng.randrange(2, 9))) + rng.choice(["", "", "", "", ",", "."]) for _ in range(n)]
    texts = [(i, " ".join(plain(n))) for i, n in enumerate((60, 300, 3000))]
    texts += [(10 + i, " | ".join(plain(n))) for i, n in enumerate((300, 3000))]
    texts += [(20 + i, " ".join(w + rng.choice(["###", "&&&", "***"]) for w in plain(n))) for i, n in enumerate((300, 3000))]
    texts += [(30, " ".join(plain(2000)) + " " + " | ".join(plain(1500)))]
    assert {r.doc_id for r in keep_good_documents(spark.createDataFrame(texts, "doc_id int, text string")).collect()} == {0, 1, 2}


def test_junk_after_the_last_full_chunk_counts(spark):
    """The texts are made up: random words, then random characters."""
    rng = random.Random(7)
    prose = " ".join("".join(rng.choices("etaoinshrdlu", k=rng.randrange(2, 9))) for _ in range(1000))[:4096]
    noise = "".join(chr(33 + b % 90) if b % 11 else " " for b in hashlib.shake_256(b"y").digest(4090))
    rows = [(1, prose), (2, prose + noise), (3, prose + prose[:50][::-1])]
    assert {r.doc_id for r in keep_good_documents(spark.createDataFrame(rows, "doc_id int, text string")).collect()} == {1, 3}


def test_mix_meets_its_targets_and_repeats_itself(docs, texts):
    mix = mix_sources(docs, shard_words=5000)
    rows = mix.collect()
    assert sorted(map(tuple, rows), key=str) == sorted(map(tuple, mix_sources(docs.repartition(9), shard_words=5000).collect()), key=str)
    size = {i: len(words(t)) for i, t in texts.items()}
    assert {r.doc_id: r["size"] for r in rows} == size and all(0 <= r.taken <= 2 * r["size"] for r in rows)
    sources = {r.source: r for r in rows}
    for source, one in sources.items():
        own = [r for r in rows if r.source == source]
        assert one.source_size == sum(r["size"] for r in own)
        assert abs(sum(r.taken for r in own) - one.target) <= 8 * (1 + one.source_size / 5000)
    weights = dict(zip(sorted(s for s in sources if s) + [None], (3, 1, 2, 3)))
    free = {s: r.target / weights[s] for s, r in sources.items() if r.target < 2 * r.source_size - 1e-6}
    assert max(free.values()) - min(free.values()) < 1e-6
    assert sum(r.target for r in sources.values()) == pytest.approx(min(1.5, 2) * sum(size.values()))
    copies = repeat_documents(docs, mix)
    assert copies.agg(F.sum("mixed_words")).first()[0] == sum(r.taken for r in rows)


@pytest.mark.parametrize("operator", [near_duplicate_groups, remove_repeated_passages, remove_repeated_lines, judge_quality, mix_sources,
                                      keep_good_documents])
def test_an_empty_table_gives_an_empty_result(nothing, operator):
    assert operator(nothing).count() == 0
