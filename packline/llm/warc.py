"""Web archives (WARC 1.1): one gzip member for each record, read in sequence.

The reader takes a file a piece at a time: each member is decompressed as its
bytes arrive, the block is cut by the record's Content-Length, and its digest
is checked, so neither a file nor a member has to fit in memory at once.
"""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterator
from typing import IO, NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from packline.llm.frames import map_batches, materialize, read
from packline.llm.storage import create, new_folder, open_file

PIECE = 1 << 16
# Equal payloads from this size on are stored once.
REVISIT_BYTES = 1000
# A task starts a new archive after this many bytes of payload.
ARCHIVE_BYTES = 256 << 20
_VERSION = b"WARC/1.1"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


class Record(NamedTuple):
    headers: dict[str, str]  # names in lower case
    block: bytes


def digest_label(sha1: bytes) -> str:
    """A digest as WARC headers write it."""
    return "sha1:" + base64.b32encode(sha1).decode()


def record_bytes(headers: dict[str, str], block: bytes) -> bytes:
    """One record as a gzip member; adds its length and block digest."""
    headers = headers | {"WARC-Block-Digest": digest_label(hashlib.sha1(block).digest()), "Content-Length": str(len(block))}
    for name, value in headers.items():
        if "\r" in value or "\n" in value:
            raise ValueError(f"line break in {name}")
    head = "".join(f"{name}: {value}\r\n" for name, value in headers.items()).encode()
    pack = zlib.compressobj(wbits=31)
    return pack.compress(_VERSION + b"\r\n" + head + b"\r\n" + block + b"\r\n\r\n") + pack.flush()


class _Members:
    """The decompressed bytes of one gzip member after another."""

    def __init__(self, source: IO[bytes] | pa.NativeFile) -> None:
        self.source, self.raw = source, b""
        self.start()

    def start(self) -> None:
        self.member, self.ready = zlib.decompressobj(wbits=31), bytearray()

    def more(self) -> bool:
        """Decompresses some more; false at the end of the member or the file."""
        if self.member.eof:
            return False
        self.raw = self.member.unconsumed_tail or self.raw or self.source.read(PIECE)
        if not self.raw:
            return False
        self.ready += self.member.decompress(self.raw, PIECE)
        self.raw = self.member.unused_data if self.member.eof else b""
        return True

    def line(self) -> bytes:
        while (end := self.ready.find(b"\r\n")) < 0:
            if not self.more():
                raise ValueError("archive ends within a header")
        found = bytes(self.ready[:end])
        del self.ready[: end + 2]
        return found

    def take(self, count: int) -> bytes:
        while len(self.ready) < count:
            if not self.more():
                raise ValueError("record is shorter than its Content-Length")
        found = bytes(self.ready[:count])
        del self.ready[:count]
        return found


def records(source: IO[bytes] | pa.NativeFile) -> Iterator[Record]:
    """The records of an archive in turn; raises ``ValueError`` where one is damaged."""
    members = _Members(source)
    while members.more() or members.ready:
        if members.line() != _VERSION:
            raise ValueError("not a WARC 1.1 record")
        headers = {}
        while line := members.line():
            name, _, value = line.decode().partition(":")
            headers[name.strip().lower()] = value.strip()
        block = members.take(int(headers["content-length"]))
        if headers.get("warc-block-digest", label := digest_label(hashlib.sha1(block).digest())) != label:
            raise ValueError(f"digest of {headers.get('warc-record-id')} does not match its block")
        if members.take(4) != b"\r\n\r\n":
            raise ValueError("record is longer than its Content-Length")
        yield Record(headers, block)
        while members.more():
            pass
        if not members.member.eof or members.ready:
            raise ValueError("gzip member does not end with its record")
        members.start()


def http_block(payload: bytes, with_body: bool) -> bytes:
    """A page's answer as a server sends it; a revisit keeps the head only."""
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    return head + payload if with_body else head


def split_http(block: bytes) -> tuple[int, bytes]:
    """The length that the head of an answer gives, and what follows the head."""
    head, _, body = block.partition(b"\r\n\r\n")
    for line in head.split(b"\r\n")[1:]:
        name, _, value = line.partition(b":")
        if name.lower() == b"content-length":
            return int(value), body
    return len(body), body


def _first_copies(pages: DataFrame) -> DataFrame:
    """Adds ``refers_to``: the page that holds an equal payload, if another one does."""
    large = pages.filter(F.octet_length("payload") >= REVISIT_BYTES)
    shared = large.groupBy("digest").agg(F.max("page_id").alias("holder"), F.count("*").alias("n")).filter("n > 1").select("digest", "holder")
    refers = F.when((F.octet_length("payload") >= REVISIT_BYTES) & (F.col("holder") != F.col("page_id")), F.col("holder"))
    return pages.join(shared, "digest", "left").select("page_id", "url", "payload", "digest", refers.alias("refers_to"))


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Writes a record for each row of ``pages`` (``page_id``, ``url``, ``html``) and lists the archives as ``file``.

    A payload is the page's html in UTF-8; null is empty. Of equal payloads of
    at least ``REVISIT_BYTES`` bytes only the page with the largest id is a
    response, the others are revisits of it without a payload. Pages without
    an id are responses. Other columns are not read.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, address, size = None, "", 0
        for batch in batches:
            for row in batch.to_pylist():
                if out is None:
                    address, out = create(folder, ".warc.gz")
                    size = 0
                page, payload, refers = row["page_id"], row["payload"], row["refers_to"]
                headers = {
                    "WARC-Type": "response" if refers is None else "revisit",
                    "WARC-Record-ID": f"<urn:page:{'' if page is None else page}>",
                    "WARC-Date": "1970-01-01T00:00:00Z",
                    "WARC-Target-URI": " ".join((row["url"] or "").split()),
                    "WARC-Payload-Digest": digest_label(bytes.fromhex(row["digest"])),
                    "Content-Type": "application/http;msgtype=response",
                }
                if refers is not None:
                    headers |= {"WARC-Profile": _PROFILE, "WARC-Refers-To": f"<urn:page:{refers}>"}
                out.write(record_bytes(headers, http_block(payload, refers is None)))
                size += len(payload)
                if size >= ARCHIVE_BYTES:
                    out.close()
                    out = None
                    yield pa.record_batch([[address]], ["file"])
        if out is not None:
            out.close()
            yield pa.record_batch([[address]], ["file"])

    payload = F.coalesce("html", F.lit("")).cast("binary")
    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), payload.alias("payload"), F.sha1(payload).alias("digest"))
    return materialize(_first_copies(rows).mapInArrow(write, "file string"))


def read_archives(files: DataFrame) -> DataFrame:
    """The records of the archives in ``file``: ``record_id``, ``record_type``, ``url``, ``payload_digest`` (hex), ``refers_to``, ``payload_bytes`` (of the full payload) and ``payload`` (empty for revisits)."""

    def task(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for address in batch.column("file").to_pylist():
            rows, size = [], 0
            with open_file(address) as source:
                for headers, block in records(source):
                    label = headers.get("warc-payload-digest", "").removeprefix("sha1:")
                    digest = base64.b32decode(label).hex() if label else None
                    length, payload = split_http(block)
                    if headers["warc-type"] == "response" and digest != hashlib.sha1(payload).hexdigest():
                        raise ValueError(f"payload digest of {headers['warc-record-id']} does not match")
                    rows.append((headers["warc-record-id"], headers["warc-type"], headers.get("warc-target-uri"), digest, headers.get("warc-refers-to"), length, payload))
                    size += len(block)
                    if size >= 8 << 20 or len(rows) >= 10_000:
                        yield _batch(rows)
                        rows, size = [], 0
            if rows:
                yield _batch(rows)

    return map_batches(files.repartition(max(1, files.count())), task, _SCHEMA)


_SCHEMA = "record_id string, record_type string, url string, payload_digest string, refers_to string, payload_bytes long, payload binary"


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.string()] * 5 + [pa.int64(), pa.binary()]
    return pa.record_batch([pa.array(column, kind) for column, kind in zip(zip(*rows, strict=True), kinds, strict=True)], [c.split()[0] for c in _SCHEMA.split(", ")])


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Archives the whole ``pages`` table, reads the archives back and describes each page's record."""
    found = read_archives(write_archives(read(spark, folder, "pages"), new_folder(spark, "archives")))
    page = [F.regexp_extract(c, "<urn:page:(-?[0-9]*)>", 1).try_cast("long") for c in ("record_id", "refers_to")]
    return found.select(page[0].alias("page_id"), "payload_bytes", "payload_digest", "record_type", page[1].alias("refers_to"))
