"""Archives, page texts, conversations and the classifier: round trips and held-out accuracy."""

from __future__ import annotations

import base64
import glob
import hashlib
import os
import random
import struct
import uuid

import pytest
import zstandard
from pyspark.sql import functions as F

from ridgeline.llm import warc
from ridgeline.llm.chat_format import format_conversations, formatted_digests, parse
from ridgeline.llm.main_text import extract_main_text, main_text
from ridgeline.llm.quality_classifier import score_quality, train_quality_model


def test_archives_return_every_page_and_store_equal_payloads_once(spark, scratch):
    page = "<p>" + "Ünïcode text. " * 20
    rows = [(5, "http://a/\r\nx y", page), (3, None, page), (9, "http://b", page), (4, "c", "short"), (6, "d", "short"), (7, "e", None), (8, "f", ""),
            (10, "g", "x" * 300_000)] + [(100 + i, f"http://h/{i}", f"<p>{'text ' * 30}{i}") for i in range(300)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("digest", F.lit(1))
    folder = os.path.join(scratch, "warc")
    warc.write_archives(pages, folder)
    found = {r.page_id: r for r in warc.read_archives(spark, folder).collect()}
    assert len(found) == len(rows)
    for page_id, _, html in rows:
        body, r = (html or "").encode(), found[page_id]
        assert (r.payload_bytes, r.payload_digest) == (len(body), hashlib.sha256(body).hexdigest())
        copy = page_id in (5, 9)
        assert (r.record_type, r.refers_to, r.payload) == (("revisit", 3, None) if copy else ("response", None, body))


def test_damaged_archives_are_refused():
    record = warc._record(1, "u", b"payload", hashlib.sha256(b"payload").hexdigest(), None, "2024-01-01T00:00:00Z")
    archive = warc._archive([record] * 50)
    assert len(list(warc.read_archive(archive))) == 50
    for broken in (record.replace(b"payload", b"paylord"), record[:-1], record.replace(b"WARC-Date", b"X"), b"no header"):
        with pytest.raises(ValueError):
            warc.parse_record(broken)
    with pytest.raises(ValueError):
        list(warc.read_archive(archive[:-3]))


def test_archives_of_an_empty_table_and_of_rows_without_id(spark, scratch):
    page = "<p>" + "equal text " * 20
    rows = [(None, "u", page), (None, "u", page), (2, "v", page), (2, "v", page), (None, None, None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    warc.write_archives(pages, os.path.join(scratch, "odd"))
    found = warc.read_archives(spark, os.path.join(scratch, "odd")).collect()
    assert sorted((r.page_id or 0, r.record_type, len(r.payload)) for r in found) == [
        (0, "response", 0), *[(i, "response", len(page)) for i in (0, 0, 2, 2)]]
    assert len({r.record_id for r in found}) == 4
    warc.write_archives(pages.limit(0), os.path.join(scratch, "none"))
    assert warc.read_archives(spark, os.path.join(scratch, "none")).count() == 0


def _foreign(kind: str, block: bytes, *fields: str) -> bytes:
    head = ["WARC/1.0", f"WARC-Type: {kind}", f"WARC-Record-ID: <urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, kind)}>", "WARC-Date:2020-01-01T00:00:00Z",
            f"Content-Length: {len(block)}", *fields]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def test_archives_of_other_writers_are_read():
    body, http = b"<p>Some page</p>", "Content-Type: application/http; msgtype="
    sha1 = base64.b32encode(hashlib.sha1(body).digest()).decode()
    ok = b"HTTP/1.1 200 OK\r\nServer: caf\xe9\r\n"
    chunked = ok + b"Transfer-Encoding: chunked\r\n\r\n6\r\n<p>Som\r\na;x=1\r\ne page</p>\r\n0\r\n\r\n"
    records = [
        _foreign("warcinfo", b"software: a crawler\r\n", "Content-Type: application/warc-fields"),
        _foreign("request", b"GET / HTTP/1.1\r\nHost: a\r\n\r\n", http + "request", "WARC-Target-URI: <http://a/>"),
        _foreign("response", ok + b"\r\n" + body, http + "response", f"WARC-Payload-Digest: sha1:{sha1}"),
        _foreign("response", chunked, http + "response", f"WARC-Payload-Digest: sha1:{sha1}"),
        _foreign("response", ok + b"Content-Length: 16\r\n\r\n" + body, http + "response"),
        _foreign("revisit", ok + b"\r\n", http + "response", f"WARC-Payload-Digest: sha1:{sha1}", "WARC-Refers-To: <urn:uuid:1>"),
    ]
    dictionary = zstandard.train_dictionary(2000, [r + bytes([i, j]) for r in records for i in range(20) for j in range(9)])
    packed = zstandard.ZstdCompressor().compress(dictionary.as_bytes())
    compressor = zstandard.ZstdCompressor(dict_data=dictionary, write_content_size=False)
    for content in (packed, dictionary.as_bytes()):
        archive = struct.pack("<II", warc.DICTIONARY_MAGIC, len(content)) + content + b"".join(map(compressor.compress, records))
        found = list(warc.read_archive(archive))
        assert [r["record_type"] for r in found] == ["warcinfo", "request", "response", "response", "response", "revisit"]
        assert [r["payload"] for r in found] == [b"software: a crawler\r\n", b"", body, body, body, None]
        assert {r["payload_digest"] for r in found[2:5]} == {hashlib.sha256(body).hexdigest()}
        assert found[1]["target_uri"] == "http://a/" and found[5]["refers_to_record"] == "urn:uuid:1" and found[5]["payload_digest"] is None
    # deliberately damaged: another letter in the body, and a body shorter than its stated length
    for damaged in (records[2].replace(b"Some", b"Same"), records[3].replace(b"<p>Som", b"<p>Sam"), records[4].replace(b": 16\r\n\r\n<", b": 17\r\n\r\n<")):
        with pytest.raises(ValueError):
            warc.parse_record(damaged)


def test_main_text_leaves_out_page_furniture(spark):
    page = """<html><head><title>t</title><style>p{}</style></head><body><header>Site name</header><nav><a href="/">Home</a></nav>
        <div class="cookie-notice">We use cookies</div><main><article><h1>The title</h1><p>First &amp; foremost, <a href="x">a link</a>
        in   the text<p>Second<br>line &lt;b&gt;<ul><li>one<li>two</ul><form><p>Your name</p></form><script>var a = "</p>";</script>
        <div class="share"><a href="t">Tweet</a></div></article><section id="comments"><p>I like it</p></section></main>
        <aside>Also read</aside><footer>&copy; 2024</footer></body></html>"""  # made up for the test
    text = "The title\n\nFirst & foremost, a link in the text\n\nSecond line <b>\n\none\n\ntwo"
    assert main_text(page) == text
    assert main_text("plain a < b") == "plain a < b" and main_text("<p>Hello") == "Hello"
    assert main_text('<div><a href="1">Menu one</a> <a href="2">Menu two</a></div><p>' + "This is the text of the page and it is long. " * 3) == (
        "This is the text of the page and it is long. " * 3).strip()
    rows = spark.createDataFrame([(1, "u", page), (2, None, None), (3, "v", ""), (4, "w", "<p>" + "x " * 200_000), (1, "u", page)],
                                 "page_id int, url string, html string").withColumn("text", F.lit(0))
    assert sorted((r.page_id, r.n_chars) for r in extract_main_text(rows).collect()) == [(1, len(text)), (1, len(text)), (2, 0), (3, 0), (4, 399_999)]
    assert extract_main_text(rows.limit(0)).count() == 0


@pytest.mark.parametrize("sentence", ["Это обычное предложение о погоде в горах. ", "山里的天气今天很好，我们沿着河边走了很久。"])
def test_main_text_keeps_long_paragraphs_of_any_language(sentence):
    links = '<ul><li><a href="/1">Menu one</a><li><a href="/2">Menu two</a></ul>'
    paragraphs = [(sentence * n).strip() for n in (5, 6, 7)]
    assert main_text(links + "".join(f"<p>{p}</p>" for p in paragraphs)) == "\n\n".join(paragraphs)
    many_links = "<p>" + "".join(f'{sentence}<a href="/{i}">{sentence}</a>' for i in range(9)) + "x</p>"
    assert main_text(many_links + f"<p>{paragraphs[0]}</p>") == paragraphs[0]


@pytest.mark.parametrize("wrapper", ['class="has-sidebar"', 'class="content-with-sidebar"', 'id="ad-free"', 'class="comments-open"'])
def test_a_wrapper_named_like_furniture_keeps_its_article(wrapper):
    text = "This is the text of the page and it is long enough to be seen as such. " * 3  # made up for the test
    extra = '<div class="sidebar"><p>Also read</p></div><div class="comments"><p>' + "I like it and so do the others who were here. " * 9 + "</p></div>"
    for tag in ("article", "main"):
        assert main_text(f"<body><div {wrapper}><{tag}><p>{text}</p></{tag}></div><p>Imprint</p></body>") == text.strip()
    assert main_text(f"<main><div class='content-with-sidebar'><p>{text}</p><div class='share'>Tweet</div></div></main>") == text.strip()
    assert main_text(f"<main><p>{text}</p>{extra}</main>") == text.strip()
    assert main_text(f"<p>{text}<span class='ad'>Buy</span>{text}</p>") == (text * 2).strip()


def test_conversations_survive_the_round_trip(spark):
    """The texts are made up to look like control strings and escapes."""
    pieces = ["<s>", "</s>", "<\\s>", "<\\/s>", "\\", "\\\\", "<\\n>", "\n", "<", "s>", "/s>", "a", "é😀", "[INST]"]
    rng = random.Random(1)
    text = lambda: "".join(rng.choice(pieces) for _ in range(rng.randrange(8)))
    rows = [(c, t, rng.choice(["user", "assistant", "assistant", text()]), text()) for c in range(150) for t in range(4)]
    rows += [(900, None, None, None), (900, 1, "assistant", None), (901, 1, "assistant", "twice"), (901, 1, "assistant", "twice"), (None, 1, "user", "x")]
    turns = spark.createDataFrame(rows, "conv_id int, turn int, role string, text string").repartition(3)
    expected: dict = {}
    for c, t, role, body in sorted(rows, key=lambda r: (str(r[0]), r[1] is not None, r[1], r[2] or "", r[3] or "")):
        expected.setdefault(c, []).append((role or "", body or ""))
    formatted = format_conversations(turns).withColumn("turns", parse(F.col("formatted"))).collect()
    assert {r.conv_id: [tuple(t) for t in r.turns] for r in formatted} == expected
    for r in formatted:
        spans = [r.formatted[s.start:s.start + s.length] for s in r.loss_spans]
        assert len(spans) == sum(role == "assistant" for role, _ in expected[r.conv_id])
        assert all("<s>" not in s and "</s>" not in s for s in spans)
    for r in formatted_digests(turns).collect():
        learned = "".join(body for role, body in expected[r.conv_id] if role == "assistant")
        assert (r.n_turns, r.loss_chars, r.loss_sha256) == (len(expected[r.conv_id]), len(learned), hashlib.sha256(learned.encode()).hexdigest())
    assert format_conversations(turns.limit(0)).count() == 0


def test_classifier_tells_held_out_documents_apart(spark):
    rng = random.Random(2)
    good, bad = [f"{a}{b}ing" for a in "bcdfg" for b in "aeiou"], [f"{a}{b}zzq" for a in "bcdfg" for b in "aeiou"]
    rows = [(i, " ".join(rng.choice(good if i % 2 or rng.random() < 0.5 else bad) for _ in range(40)), i % 2) for i in range(300)]
    docs = spark.createDataFrame(rows + [(900, None, None), (901, "", 5)], "id int, text string, label int")
    model = train_quality_model(docs.where("id < 200 or id >= 900"), sample_documents=150)
    scores = {r.id: r.score for r in score_quality(docs.withColumn("score", F.lit("x")), model, id_col="id").collect()}
    assert all((scores[i] >= 0.5) == bool(i % 2) for i in range(200, 300))
    assert scores[900] == scores[901] and 0 <= scores[900] <= 1
    untrained = train_quality_model(docs.limit(0))
    assert {r.score for r in score_quality(docs, untrained, id_col="id").collect()} == {0.5}
