"""WARC archives in Zstandard, with a dictionary and one frame per record.

An archive starts with a skippable frame that holds the compression dictionary,
followed by one frame per record, so any record can be read by itself. Pages with
equal payloads are stored once; the others refer to that record.

Each task packs its pages into archives of bounded size and trains a dictionary on the
first pages of each. Spark's own file writer puts them into the folder, one file per
archive, so they land in any store that Spark reaches and a lost task leaves nothing
behind. The writer ends each file with a line separator; an empty skippable frame takes
its place, which readers pass over.

The reader also takes archives of other writers: any record type and record id, digests
in hexadecimal or Base32, and dictionaries that are compressed themselves.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.session import read_table, shared_folder

DICTIONARY_MAGIC = 0x184D2A5D  # the skippable frame that holds a dictionary
SKIPPABLE_MAGICS = range(0x184D2A50, 0x184D2A60)
FRAME_MAGIC = 0xFD2FB528
EMPTY_FRAME = "\x50\x2a\x4d\x18\x00\x00\x00\x00"  # a skippable frame without content
LEAST_SHARED_BYTES = 100  # payloads shorter than this are stored each time
ARCHIVE_BYTES = 16 << 20  # uncompressed records per archive, save that one record always fits
DICTIONARY_BYTES = 32 << 10
SAMPLE_PAGES = 200
DIGESTS = ("md5", "sha1", "sha256", "sha512")
_ID = "urn:page:"
_PAGE = re.compile(rf"<?{_ID}(-?\d+)>?")


def _with_originals(pages: DataFrame) -> DataFrame:
    """Add digest and refers_to: the least id with the same payload, if that is another."""
    payload = F.coalesce(F.col("payload"), F.lit(""))
    hashed = pages.select("id", F.sha2(payload, 256).alias("digest"), F.octet_length(payload).alias("size"))
    originals = (hashed.where(F.col("size") >= LEAST_SHARED_BYTES).groupBy("digest")
                 .agg(F.min("id").alias("original"), F.count("*").alias("n")).where("n > 1").drop("n"))
    copies = (hashed.join(originals, "digest").where("id <> original")
              .groupBy("id", "digest").agg(F.first("original").alias("refers_to")))
    return pages.withColumn("digest", F.sha2(payload, 256)).join(copies, ["id", "digest"], "left")


def _record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    address = "".join(c if c > " " and c != "\x7f" else "".join(f"%{b:02X}" for b in c.encode()) for c in url or "")
    name = uuid.uuid4().urn if page_id is None else f"{_ID}{page_id}"
    fields = [("WARC-Type", "response" if refers_to is None else "revisit"),
              ("WARC-Record-ID", f"<{name}>"), ("WARC-Target-URI", address or name),
              ("WARC-Date", date), ("WARC-Payload-Digest", f"sha256:{digest}"),
              ("Content-Type", "application/http; msgtype=response"), ("Content-Length", str(len(block)))]
    if refers_to is not None:
        fields += [("WARC-Refers-To", f"<{_ID}{refers_to}>"),
                   ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")]
    head = "".join(f"{k}: {v}\r\n" for k, v in fields)
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def _archive(records: list[bytes]) -> bytes:
    """The dictionary's frame and one frame per record. Too few or too small records go without a dictionary."""
    try:
        trained = zstandard.train_dictionary(DICTIONARY_BYTES, [r[:DICTIONARY_BYTES] for r in records[:SAMPLE_PAGES]])
    except zstandard.ZstdError:
        compressor, start = zstandard.ZstdCompressor(write_checksum=True), b""
    else:
        compressor = zstandard.ZstdCompressor(dict_data=trained, write_checksum=True)
        start = struct.pack("<II", DICTIONARY_MAGIC, len(trained.as_bytes())) + trained.as_bytes()
    return start + b"".join(map(compressor.compress, records))


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url",
                   payload_col: str = "html", date: datetime | None = None) -> None:
    """Write one record per row into archives in a new ``folder``.

    ``payload_col`` is text, stored as UTF-8; a null is an empty payload. Of records
    with equal payloads of at least 100 bytes, the one with the least id holds the
    payload and the others refer to it. Ids are integers; a row without one is stored in
    full under a random record id. Repeated rows give repeated records, and a table without
    rows an empty folder. Other columns of ``pages`` are ignored.
    """
    stamp = (date or datetime.now(UTC)).strftime("%Y-%m-%dT%H:%M:%SZ")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records, size = [], 0
        for batch in batches:
            for i in range(batch.num_rows):
                page_id, digest, url, payload, refers_to = (c[i].as_py() for c in batch.columns)
                records.append(_record(page_id, url, payload, digest, refers_to, stamp))
                size += len(records[-1])
                if size >= ARCHIVE_BYTES:
                    yield pa.record_batch([pa.array([_archive(records)], pa.binary())], ["archive"])
                    records, size = [], 0
        if records:
            yield pa.record_batch([pa.array([_archive(records)], pa.binary())], ["archive"])

    plain = pages.select(F.col(id_col).cast("long").alias("id"), F.col(url_col).alias("url"), F.col(payload_col).alias("payload"))
    ready = _with_originals(plain).select("id", "digest", "url", F.coalesce("payload", F.lit("")).cast("binary"), "refers_to")
    (ready.mapInArrow(run, "archive binary").select(F.col("archive").cast("string"))
     .write.option("lineSep", EMPTY_FRAME).option("maxRecordsPerFile", 1).text(folder))


def _frames(archive: bytes) -> Iterator[tuple[int, int, int]]:
    """(magic, start, stop) of each frame; start is where a skippable frame's content begins."""
    at = 0
    while at < len(archive):
        magic, size = struct.unpack_from("<II", archive, at) if at + 8 <= len(archive) else (0, 0)
        if magic in SKIPPABLE_MAGICS:
            start, stop = at + 8, at + 8 + size
        elif magic == FRAME_MAGIC:
            start, flags = at, archive[at + 4]
            stop = at + zstandard.frame_header_size(archive[at:at + 18])
            last = False
            while not last:  # blocks: 1 bit for the last one, 2 for the type, 21 for the size
                block = int.from_bytes(archive[stop:stop + 3], "little")
                last = bool(block & 1)
                stop += 3 + (1 if block >> 1 & 3 == 1 else block >> 3)
                if stop > len(archive):
                    break
            stop += 4 if flags & 4 else 0  # checksum
        else:
            raise ValueError(f"no Zstandard frame at byte {at}")
        if stop > len(archive):
            raise ValueError(f"the frame at byte {at} is cut short")
        yield magic, start, stop
        at = stop


def _fields(head: bytes, encoding: str = "utf-8") -> dict[str, str]:
    lines = re.sub(r"\r\n[ \t]+", " ", head.decode(encoding)).split("\r\n")[1:]
    return {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}


def _digest(stated: str) -> tuple[str, str] | None:
    """Algorithm and hexadecimal value of a digest field; None if it is empty or of another algorithm."""
    algorithm, _, value = stated.partition(":")
    algorithm = algorithm.lower().replace("-", "")
    if algorithm not in DIGESTS:
        return None
    if len(value) != 2 * hashlib.new(algorithm).digest_size:
        value = value.rstrip("=").upper()
        value = base64.b32decode(value + "=" * (-len(value) % 8)).hex()
    return algorithm, value.lower()


def _has_digest(content: bytes, digest: tuple[str, str]) -> bool:
    return hashlib.new(digest[0], content).hexdigest() == digest[1]


def _joined_chunks(body: bytes) -> bytes:
    """The body without the chunk sizes of HTTP's chunked transfer coding; ValueError if it has none."""
    parts, at = [], 0
    while True:
        line, _, _ = body[at:at + 100].partition(b"\r\n")
        size = int(line.partition(b";")[0], 16)
        if size == 0:
            return b"".join(parts)
        at += len(line) + 2
        parts.append(body[at:at + size])
        at += size + 2


def _payload(fields: dict[str, str], http: dict[str, str], body: bytes) -> bytes:
    """The record's payload, checked by its digest, or by its stated length if it has none.

    Some writers take the digest of a chunked body as it was sent and some keep the
    header of a body whose chunks they have joined, so both forms are accepted.
    """
    forms = [body]
    if "chunked" in http.get("transfer-encoding", "").lower():
        try:
            forms.insert(0, _joined_chunks(body))
        except ValueError:
            http = {}
    digest = _digest(fields.get("warc-payload-digest", ""))
    in_part = "warc-truncated" in fields or "warc-segment-number" in fields
    if digest and not in_part and not any(_has_digest(form, digest) for form in forms):
        raise ValueError("the payload doesn't match its digest")
    size = http.get("content-length", "")
    if not digest and not in_part and len(forms) == 1 and size.isdecimal() and len(body) != int(size):
        raise ValueError("the payload doesn't have its stated length")
    return forms[0]


def parse_record(record: bytes) -> dict[str, object]:
    """Fields and payload of one record; ValueError if version, headers, lengths or digests are wrong."""
    head, gap, rest = record.partition(b"\r\n\r\n")
    if not head.startswith(b"WARC/") or not gap:
        raise ValueError("no WARC header")
    fields = _fields(head)
    missing = {"warc-type", "warc-record-id", "warc-date", "content-length"} - fields.keys()
    if missing:
        raise ValueError(f"missing header fields: {sorted(missing)}")
    length = int(fields["content-length"])
    if len(rest) != length + 4 or rest[length:] != b"\r\n\r\n":
        raise ValueError(f"the block doesn't have the {length} bytes that its header states")
    block, kind = rest[:length], fields["warc-type"].lower()
    whole = _digest(fields.get("warc-block-digest", ""))
    if whole and not _has_digest(block, whole):
        raise ValueError("the block doesn't match its digest")
    is_http = fields.get("content-type", "").lower().startswith("application/http")
    http, _, body = block.partition(b"\r\n\r\n") if is_http else (b"", b"", block)
    http_fields = _fields(http, "latin-1")
    stated = _digest(fields.get("warc-payload-digest", ""))
    digest = stated[1] if stated and stated[0] == "sha256" else None
    if kind == "revisit":
        payload, size = None, http_fields.get("content-length", "")
        size = int(size) if size.isdecimal() else None
    else:
        payload = _payload(fields, http_fields, body)
        size, digest = len(payload), digest or hashlib.sha256(payload).hexdigest()
    page, original = (_PAGE.fullmatch(fields.get(name, "")) for name in ("warc-record-id", "warc-refers-to"))
    return {"page_id": page and int(page[1]), "payload_bytes": size, "payload_digest": digest, "record_type": kind,
            "refers_to": original and int(original[1]), "target_uri": fields.get("warc-target-uri", "").strip("<>") or None,
            "record_id": fields["warc-record-id"].strip("<>"),
            "refers_to_record": fields.get("warc-refers-to", "").strip("<>") or None, "payload": payload}


def _dictionary(content: bytes) -> zstandard.ZstdCompressionDict:
    """The dictionary in a skippable frame, which may hold it compressed."""
    if content[:4] == struct.pack("<I", FRAME_MAGIC):
        content = zstandard.ZstdDecompressor().decompressobj().decompress(content)
    return zstandard.ZstdCompressionDict(content)


def read_archive(archive: bytes) -> Iterator[dict[str, object]]:
    """The records of one archive, in order."""
    decompressor = zstandard.ZstdDecompressor()
    for magic, start, stop in _frames(archive):
        if magic == DICTIONARY_MAGIC and start == 8:
            decompressor = zstandard.ZstdDecompressor(dict_data=_dictionary(archive[start:stop]))
        elif magic == FRAME_MAGIC:  # not all writers state the size of a frame's content, which decompress() needs
            yield parse_record(decompressor.decompressobj().decompress(archive[start:stop]))


def read_archives(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """All records of the archives in ``folder``, checked one by one.

    Returns payload_bytes, payload_digest (SHA-256), record_type, target_uri, record_id,
    refers_to_record and payload, null for revisits. Size and digest are the full payload's,
    for revisits as stated there, else null. page_id and refers_to are the ids of pages that
    ``write_archives`` stored, else null. A damaged archive fails the read. Without
    ``payloads`` that column is left out. Each archive has to fit into a task's memory.
    """
    fields = [("page_id", pa.int64(), "bigint"), ("payload_bytes", pa.int64(), "bigint"), ("payload_digest", pa.string(), "string"),
              ("record_type", pa.string(), "string"), ("refers_to", pa.int64(), "bigint"), ("target_uri", pa.string(), "string"),
              ("record_id", pa.string(), "string"), ("refers_to_record", pa.string(), "string"),
              ("payload", pa.binary(), "binary")][:None if payloads else -1]
    schema = pa.schema([(name, kind) for name, kind, _ in fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                records = []
                for record in read_archive(content.as_py()):
                    records.append({name: record[name] for name in schema.names})
                    if len(records) == 1000:
                        yield pa.RecordBatch.from_pylist(records, schema)
                        records = []
                yield pa.RecordBatch.from_pylist(records, schema)

    return (spark.read.format("binaryFile").load(folder).select("content")
            .mapInArrow(run, ", ".join(f"{name} {kind}" for name, _, kind in fields)))


def archived_pages(spark: SparkSession, data: str) -> DataFrame:
    """Archive every page in the shared folder and return what the archives say of it."""
    folder = shared_folder(spark, "warc")
    write_archives(read_table(spark, data, "pages"), folder)
    return read_archives(spark, folder, payloads=False)
