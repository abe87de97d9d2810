"""Web archives in Zstandard: a dictionary in a leading skippable frame, then one frame per record."""

from __future__ import annotations

import base64
import hashlib
import re
import struct
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vectorloom.operators.frequent import join_frequent

DICTIONARY_FRAME = b"\x5D\x2A\x4D\x18"  # magic number of the skippable frame that holds the dictionary
# An empty skippable frame. Decoders pass over it, so Spark's text writer can end each archive with it.
EMPTY_FRAME = "P*M\x18\0\0\0\0"
VERSION = b"WARC/1.1"
VERSIONS = (VERSION, b"WARC/1.0")
ARCHIVE_BYTES = 8 << 20
DICTIONARY_BYTES = 32 << 10
SAMPLE_RECORDS = 500
COMPRESSED = b"\x28\xB5\x2F\xFD"  # magic number of an ordinary frame
_CHUNK = 1 << 16
RECORDS = """archive string, record_name string, record_id long, record_type string, uri string, payload binary, payload_bytes long,
             payload_digest string, refers_to long, error string"""


def base32_sha1(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def train_dictionary(pages: DataFrame, payload: Column, records: int = SAMPLE_RECORDS) -> bytes:
    """A dictionary from at most ``records`` payloads' first 16 kB; empty if they are too few."""
    samples = [bytes(r[0]) for r in pages.where(payload.isNotNull()).select(F.substr(payload, F.lit(1), F.lit(16384)))
               .limit(records).collect()]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b""


def record_bytes(record_id: int | None, uri: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """One WARC record. A revisit keeps the HTTP header of its payload, not the payload."""
    digest = base32_sha1(payload)
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    head = [f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
            f"WARC-Record-ID: <urn:page:{'' if record_id is None else record_id}>",
            f"WARC-Block-Digest: sha1:{base32_sha1(block)}", f"WARC-Payload-Digest: sha1:{digest}",
            "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    if uri is not None:
        head.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", uri))
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>",
                 "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return VERSION + b"\r\n" + "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _check(name: str, digest: str | None, data: bytes) -> None:
    """Compare a SHA-1 digest in base32 or hexadecimal; other kinds and missing ones can't be wrong."""
    kind, _, value = (digest or "").partition(":")
    if kind.lower() == "sha1" and value.upper() != base32_sha1(data) and value.lower() != hashlib.sha1(data).hexdigest():
        raise ValueError(f"{name} digest differs")


def parse_record(data: bytes) -> dict:
    """Fields of a record; raises ValueError if header, length or a digest is not as it should be.

    The payload of an HTTP message is what follows its header, that of any other record the
    whole block. ``record_id`` and ``refers_to`` are the numbers that record names end in,
    if they do.
    """
    head, found, rest = data.partition(b"\r\n\r\n")
    version, *lines = head.split(b"\r\n")
    if not found or version not in VERSIONS:
        raise ValueError("not a record of WARC 1.0 or 1.1")
    fields = {name.strip().lower(): value.strip() for name, _, value in (x.decode("utf-8", "replace").partition(":") for x in lines)}
    length = fields.get("content-length", "")
    if not length.isdigit() or len(rest) != int(length) + 4 or rest[-4:] != b"\r\n\r\n":
        raise ValueError("block length differs from Content-Length")
    block = rest[:-4]
    _check("block", fields.get("warc-block-digest"), block)
    revisit = fields.get("warc-type") == "revisit"
    payload, size = block, len(block)
    if fields.get("content-type", "").lower().startswith("application/http"):
        http, _, payload = block.partition(b"\r\n\r\n")
        stated = re.search(rb"(?i)\r\nContent-Length: *(\d+)", http)
        size = int(stated[1]) if stated else len(payload)
        if not revisit and len(payload) != size:
            raise ValueError("payload length differs")
    digest = fields.get("warc-payload-digest")
    if not revisit:
        _check("payload", digest, payload)
    number = lambda name: int(m[1]) if (m := re.search(r":(\d+|-\d+)>$", fields.get(name, ""))) else None
    return {"record_name": fields.get("warc-record-id"), "record_id": number("warc-record-id"), "record_type": fields.get("warc-type"),
            "uri": fields.get("warc-target-uri"), "payload": None if revisit else payload, "payload_bytes": size,
            "payload_digest": digest.removeprefix("sha1:") if digest else base32_sha1(payload),
            "refers_to": number("warc-refers-to"), "error": None}


def frames(archive: bytes) -> Iterator[bytes]:
    """Contents of each frame after the dictionary; skippable frames are passed over."""
    view, at, dictionary = memoryview(archive), 0, None
    while at < len(view):
        magic = bytes(view[at:at + 4])
        if magic[1:] == DICTIONARY_FRAME[1:] and magic[0] >> 4 == 5:
            size = struct.unpack_from("<I", view, at + 4)[0]
            if magic == DICTIONARY_FRAME and at == 0 and size:
                held = bytes(view[8:8 + size])
                if held.startswith(COMPRESSED):
                    held = zstandard.ZstdDecompressor().decompressobj().decompress(held)
                dictionary = zstandard.ZstdCompressionDict(held)
            at += 8 + size
            continue
        decoder = zstandard.ZstdDecompressor(dict_data=dictionary).decompressobj()
        parts = []
        while not decoder.eof and at < len(view):
            part = view[at:at + _CHUNK]
            parts.append(decoder.decompress(part))
            at += len(part) - len(decoder.unused_data)
        if not decoder.eof:
            raise zstandard.ZstdError("the last frame is cut off")
        yield b"".join(parts)


def write_archives(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url",
                   html_col: str = "html", archive_bytes: int = ARCHIVE_BYTES) -> None:
    """Write one record per page into archives of about ``archive_bytes`` under ``path``.

    Of equal payloads, that of the largest id is stored and the others refer to it. A null
    page has an empty payload. A null id takes part in no reference.
    """
    payload = F.coalesce(F.col(html_col).cast("binary"), F.lit(b""))
    dictionary = train_dictionary(pages, payload)
    rows = pages.select(F.col(id_col).cast("long").alias("id"), F.col(url_col).alias("uri"), payload.alias("payload"),
                        F.sha1(payload).alias("digest"))
    largest = rows.groupBy("digest").agg(F.max("id").alias("largest"), F.count("*").alias("n")).where("n > 1").drop("n")
    linked = join_frequent(rows, largest, "digest", "left") \
        .select("id", "uri", "payload", F.when(F.col("id") < F.col("largest"), F.col("largest")).alias("refers_to"))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start = DICTIONARY_FRAME + struct.pack("<I", len(dictionary)) + dictionary
        known = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        encoder = zstandard.ZstdCompressor(dict_data=known)
        parts, size = [start], 0
        for batch in batches:
            for row in range(batch.num_rows):
                parts.append(encoder.compress(record_bytes(*(batch[c][row].as_py()
                                                             for c in ("id", "uri", "payload", "refers_to")))))
                size += len(parts[-1])
                if size >= archive_bytes:
                    yield pa.RecordBatch.from_arrays([pa.array([b"".join(parts)], pa.binary())], ["archive"])
                    parts, size = [start], 0
        if size:
            yield pa.RecordBatch.from_arrays([pa.array([b"".join(parts)], pa.binary())], ["archive"])

    linked.mapInArrow(work, "archive binary").select(F.col("archive").cast("string").alias("value")) \
        .write.option("maxRecordsPerFile", 1).option("lineSep", EMPTY_FRAME).text(path)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of all archives under ``path``.

    A damaged record gives a row with the reason in ``error`` and nulls; what follows a
    damaged frame of the same archive can't be found and is reported once. An empty folder
    has no rows.
    """
    columns = [c.split()[0] for c in RECORDS.split(",")]
    schema = pa.schema([(c, {"payload": pa.binary(), "record_id": pa.int64(), "payload_bytes": pa.int64(),
                             "refers_to": pa.int64()}.get(c, pa.string())) for c in columns])

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch["path"].to_pylist(), batch["content"]):
                rows, size = [], 0
                for row in _records(content.as_buffer()):
                    rows.append({"archive": name} | row)
                    size += len(row.get("payload") or b"")
                    if size > ARCHIVE_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    return spark.read.format("binaryFile").load(path).select("path", "content").mapInArrow(work, RECORDS)


def _records(archive) -> Iterator[dict]:
    try:
        for data in frames(archive):
            try:
                yield parse_record(data)
            except (ValueError, TypeError) as error:
                yield {"error": str(error)}
    except zstandard.ZstdError as error:
        yield {"error": str(error)}
