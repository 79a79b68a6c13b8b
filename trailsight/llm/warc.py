"""Write web pages to Zstandard-compressed WARC archives and read such archives back.

An archive begins with its dictionary in a skippable frame, followed by one frame per record. Archives are read and
written as streams, one record in memory at a time, through any file system that pyarrow knows.
"""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import re
import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trailsight.functions.joins import broadcast_if_small
from trailsight.session import cut_lineage

DICTIONARY_MAGIC = 0x184D2A5D
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CHUNK = 1 << 20


def payload_digest(payload: bytes) -> str:
    """Base32 SHA-1, as archives name payloads."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record(page_id, url: str | None, payload: bytes, original, date: str) -> bytes:
    """A response record, or a revisit of the page ``original`` that keeps the HTTP headers only."""
    name = f"urn:page:{page_id}"
    target = re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", url or name)
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if original is not None else http + payload
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if original is not None else 'response'}", f"WARC-Record-ID: <{name}>",
            f"WARC-Date: {date}", f"WARC-Target-URI: {target}", f"WARC-Payload-Digest: sha1:{payload_digest(payload)}",
            "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    if original is not None:
        head += [f"WARC-Profile: {SAME_PAYLOAD}", f"WARC-Refers-To: <urn:page:{original}>"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _writer(folder: str, dictionary: bytes, date: str, archive_bytes: int):
    def write(batches):
        store, path = fs.FileSystem.from_uri(folder)
        compressor = zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None)
        out, name, records, size, done = None, "", 0, 0, []
        for batch in batches:
            for page, url, html, original in zip(*(c.to_pylist() for c in batch.columns)):
                if out is None:
                    # a name of its own for every attempt: only those of finished tasks are reported
                    name, records, size = f"pages-{uuid.uuid4().hex}.warc.zst", 0, 0
                    out = store.open_output_stream(f"{path}/{name}")
                    if dictionary:
                        out.write(struct.pack("<II", DICTIONARY_MAGIC, len(dictionary)) + dictionary)
                frame = compressor.compress(_record(page, url, (html or "").encode(), original, date))
                out.write(frame)
                records, size = records + 1, size + len(frame)
                if size >= archive_bytes:
                    out.close()
                    done.append((name, records))
                    out = None
        if out is not None:
            out.close()
            done.append((name, records))
        yield pa.RecordBatch.from_arrays([pa.array([f"{folder}/{n}" for n, _ in done], pa.string()),
                                          pa.array([r for _, r in done], pa.int64())], names=["path", "records"])
    return write


def train_dictionary(pages: DataFrame, html: str = "html", samples: int = 300, size: int = 64 << 10) -> bytes:
    """A compression dictionary from ``samples`` pages of ordinary length; empty when there are too few to train one."""
    rows = pages.where(F.octet_length(html).between(1, 32 << 10)).select(html).limit(samples).collect()
    try:
        return zstandard.train_dictionary(size, [r[0].encode() for r in rows], k=256, d=8).as_bytes()
    except zstandard.ZstdError:
        return b""


def write_archives(pages: DataFrame, folder: str, page_id: str = "page_id", url: str = "url", html: str = "html",
                   archive_bytes: int = 256 << 20) -> DataFrame:
    """Write one record per row and return the archives: path and number of records.

    Of pages with the same payload, the one with the largest id is written whole and the others refer to it. A null
    html is an empty payload; rows with a null id refer to the page that has an id, if any.
    """
    spark = pages.sparkSession
    # strings of equal SHA-1 are the same payload for every reader of the archive
    digest = F.sha1(F.coalesce(F.col(html), F.lit("")))
    repeated = cut_lineage(pages.groupBy(digest.alias("digest")).agg(F.max(page_id).alias("original"), F.count("*").alias("n"))
                           .where("n > 1").drop("n"))
    rows = pages.select(F.col(page_id).alias("page_id"), F.col(url).alias("url"), F.col(html).alias("html"), digest.alias("digest"))
    first = F.when(~F.col("original").eqNullSafe(F.col("page_id")), F.col("original"))
    marked = rows.join(broadcast_if_small(repeated), "digest", "left").select("page_id", "url", "html", first.alias("original"))
    store, path = fs.FileSystem.from_uri(folder)
    store.create_dir(path, recursive=True)
    date = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    return cut_lineage(marked.mapInArrow(_writer(folder, train_dictionary(pages, html), date, archive_bytes),
                                         "path string, records long"))


def read_frames(stream) -> Iterator[bytes]:
    """The content of every frame of an archive, decoded with the dictionary that its leading frame may hold."""
    data = stream.read(8)
    dictionary = None
    if len(data) == 8 and struct.unpack("<I", data[:4])[0] == DICTIONARY_MAGIC:
        content = stream.read(struct.unpack("<I", data[4:])[0])
        if content[:4] == zstandard.FRAME_HEADER:
            content = zstandard.ZstdDecompressor().decompressobj().decompress(content)
        dictionary, data = zstandard.ZstdCompressionDict(content), b""
    decompressor = zstandard.ZstdDecompressor(dict_data=dictionary)
    while data := data or stream.read(CHUNK):
        frame, parts = decompressor.decompressobj(), []
        while not frame.eof:
            if not data and not (data := stream.read(CHUNK)):
                raise ValueError("the archive ends within a record")
            parts.append(frame.decompress(data))
            data = frame.unused_data if frame.eof else b""
        yield b"".join(parts)


def parse_record(record: bytes) -> dict:
    """Headers and payload of a record. ``error`` says what is wrong with its headers, lengths or digest, if anything."""
    head, _, rest = record.partition(b"\r\n\r\n")
    version, *lines = head.decode("utf-8", "replace").split("\r\n")
    headers = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
    kind, length = headers.get("warc-type"), headers.get("content-length", "")
    block = rest[:int(length)] if length.isdigit() else b""
    http, _, payload = block.partition(b"\r\n\r\n")
    stated = re.search(rb"(?im)^content-length: *(\d+)", http)
    digest = headers.get("warc-payload-digest", "").removeprefix("sha1:")
    size = int(stated[1]) if kind == "revisit" and stated else len(payload)
    error = None
    if not version.startswith("WARC/1."):
        error = "no WARC version"
    elif not {"warc-type", "warc-record-id", "warc-date", "content-length"} <= headers.keys():
        error = "a required header is missing"
    elif not length.isdigit() or rest[int(length):] != b"\r\n\r\n":
        error = "the block is not as long as stated"
    elif kind == "response" and stated and int(stated[1]) != len(payload):
        error = "the payload is not as long as stated"
    elif kind == "response" and digest and digest != payload_digest(payload):
        error = "the payload does not match its digest"
    return {"record_id": headers.get("warc-record-id"), "record_type": kind, "target_uri": headers.get("warc-target-uri"),
            "refers_to": headers.get("warc-refers-to"), "payload_digest": digest, "payload_bytes": size,
            "payload": payload if kind == "response" else None, "error": error}


_FIELDS = {"record_id": pa.string(), "record_type": pa.string(), "target_uri": pa.string(), "refers_to": pa.string(),
           "payload_digest": pa.string(), "payload_bytes": pa.int64(), "payload": pa.binary(), "error": pa.string()}


def read_archives(spark: SparkSession, archives: DataFrame, payloads: bool = True) -> DataFrame:
    """One row per record of the archives in column ``path``; without ``payloads`` that column is left out.

    Records that fail a check are returned with an ``error``; an archive that ends within a record raises one.
    """
    fields = {k: v for k, v in _FIELDS.items() if payloads or k != "payload"}

    def read(batches):
        for batch in batches:
            for uri in batch["path"].to_pylist():
                store, path = fs.FileSystem.from_uri(uri)
                rows, size = [], 0
                with store.open_input_stream(path) as stream:
                    for record in read_frames(stream):
                        rows.append(parse_record(record))
                        size += len(record) if payloads else 0
                        if len(rows) >= 5000 or size >= 8 << 20:
                            yield pa.RecordBatch.from_pylist(rows, pa.schema(fields))
                            rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, pa.schema(fields))

    names = {pa.string(): "string", pa.int64(): "long", pa.binary(): "binary"}
    spread = archives.select("path").repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "path")
    return spread.mapInArrow(read, ", ".join(f"{k} {names[v]}" for k, v in fields.items()))


def page_number(record_id: Column) -> Column:
    """The page id in a record id that ``write_archives`` gave; null for other ids and for pages without one."""
    return F.regexp_extract(record_id, r"^<urn:page:(-?\d+)>$", 1).try_cast("long")
