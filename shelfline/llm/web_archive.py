"""Web archives (WARC 1.1) in Zstandard files: one frame per record, a shared dictionary in front.

A file starts with a skippable frame that holds the dictionary.  A payload
that occurs again is archived once; the other pages get a revisit record that
names the first one and keeps the HTTP header alone.
"""

from __future__ import annotations

import re
import struct
from hashlib import sha256

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.llm.files import new_file, open_file
from shelfline.llm.hashing import pieces
from shelfline.operators.graph import stored
from shelfline.session import scratch_location

#: Magic number of the skippable frame that holds a dictionary.
DICTIONARY_FRAME = 0x184D2A5D
DICTIONARY_BYTES, SAMPLE = 1 << 16, 500
CHUNK = 1 << 16
END = b"\r\n\r\n"
HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"


def record(page: int | None, url: str | None, payload: bytes, digest: str, first: int | None, date: str) -> bytes:
    """A response record, or a revisit record of page ``first``."""
    block = HTTP.format(len(payload)).encode() + (payload if first is None else b"")
    address = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url or "about:blank")
    head = ["WARC/1.1", f"WARC-Type: {'response' if first is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{page}>",
            f"WARC-Date: {date}", f"WARC-Target-URI: {address}", f"WARC-Payload-Digest: sha256:{digest}",
            "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    if first is not None:
        head += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", f"WARC-Refers-To: <urn:page:{first}>"]
    return "\r\n".join(head).encode() + END + block + END


def parse(data: bytes) -> tuple[dict, bytes, bytes]:
    """Headers, HTTP header and payload of one record; raises ValueError where it isn't a whole and valid one."""
    head, _, rest = data.partition(END)
    version, *lines = head.decode().split("\r\n")
    headers = {name.lower(): value for name, _, value in (line.partition(": ") for line in lines)}
    missing = {"warc-type", "warc-record-id", "warc-date", "content-length"} - headers.keys()
    if version != "WARC/1.1" or missing:
        raise ValueError(f"not a WARC record: {version!r}, without {sorted(missing)}")
    if len(rest) != int(headers["content-length"]) + len(END) or not rest.endswith(END):
        raise ValueError(f"record {headers['warc-record-id']} has {len(rest)} bytes after its header")
    http, _, payload = rest[:-len(END)].partition(END)
    length = int(re.search(rb"\r\nContent-Length: (\d+)", http)[1])
    if headers["warc-type"] == "response" and (length != len(payload) or headers["warc-payload-digest"] != f"sha256:{sha256(payload).hexdigest()}"):
        raise ValueError(f"record {headers['warc-record-id']} has another payload than its header says")
    return headers | {"payload-length": length}, http, payload


def read_records(file):
    """The decoded records of an archive, one at a time, whatever its size."""
    magic, size = struct.unpack("<II", file.read(8))
    if magic != DICTIONARY_FRAME:
        raise ValueError("the archive doesn't start with its dictionary")
    decoder = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(file.read(size)))
    rest = b""
    while rest or (rest := file.read(CHUNK)):
        frame, parts = decoder.decompressobj(), []
        while True:
            parts.append(frame.decompress(rest))
            if frame.eof:
                rest = frame.unused_data
                break
            if not (rest := file.read(CHUNK)):
                raise ValueError("the archive ends within a record")
        yield b"".join(parts)


def dictionary(pages: DataFrame) -> bytes:
    """A compression dictionary from a sample of SAMPLE pages, cut to CHUNK characters each; where they are too few, a record's fixed text."""
    filled = pages.where("length(html) > 0")
    # ids first: sorting whole pages would send every partition's best SAMPLE of them to the driver
    chosen = [r.page_id for r in filled.select("page_id").orderBy(F.xxhash64("page_id"), "page_id").limit(SAMPLE).collect()]
    rows = filled.where(F.col("page_id").isin(chosen)).select(F.substring("html", 1, CHUNK).alias("h")).limit(SAMPLE).collect()
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, [record(0, "", r.h.encode(), "", None, "") for r in rows]).as_bytes()
    except zstandard.ZstdError:
        return record(0, "", b"<!DOCTYPE html><html><head></head><body></body></html>", "", None, "")


def write_archives(pages: DataFrame, folder: str, least: int = 100, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Archive every page (page_id, url, html) below ``folder``; returns the files' names.

    Of equal payloads of at least ``least`` bytes, the page with the smallest page_id is archived and the others
    revisit it.  Rows that share this page_id are all archived.  A null html is an empty payload.
    """
    pages = pages.select(F.col("page_id").cast("bigint").alias("page_id"), "url", "html")
    digest = F.sha2(F.coalesce("html", F.lit("")), 256)
    first = stored(pages.where(F.octet_length("html") >= least).groupBy(digest.alias("digest"))
                   .agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1 and first is not null").drop("n"), "payloads")
    shared = pages.sparkSession.sparkContext.broadcast(dictionary(pages))

    def write(batches):
        encoder, file = None, None
        for batch in pieces(batches, 2):
            if encoder is None:
                name, file = new_file(folder, ".warc.zst")
                file.write(struct.pack("<II", DICTIONARY_FRAME, len(shared.value)) + shared.value)
                encoder = zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(shared.value))
            for page, url, html, digest, first in zip(*(c.to_pylist() for c in batch.columns)):
                file.write(encoder.compress(record(page, url, (html or "").encode(), digest, first, date)))
        if file:
            file.close()
            yield pa.RecordBatch.from_arrays([pa.array([name])], ["file"])

    revisited = F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first"))
    rows = pages.withColumn("digest", digest).join(first, "digest", "left").select("page_id", "url", "html", "digest", revisited.alias("first"))
    return stored(rows.mapInArrow(write, "file string"), "archives")


def read_archives(files: DataFrame, folder: str) -> DataFrame:
    """A row for each record of the archives, validated: page_id, payload_bytes, payload_digest, record_type and refers_to."""
    number = lambda value: int(value[10:-1]) if value and value != "<urn:page:None>" else None
    kinds = pa.schema([("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                       ("record_type", pa.string()), ("refers_to", pa.int64())])

    def read(batches):
        for batch in batches:
            for name in batch.column(0).to_pylist():
                rows = []
                for data in read_records(open_file(folder, name)):
                    head, _, _ = parse(data)
                    rows.append((number(head["warc-record-id"]), head["payload-length"], head["warc-payload-digest"].removeprefix("sha256:"),
                                 head["warc-type"], number(head.get("warc-refers-to"))))
                    if len(rows) == 10_000:
                        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds.types)], schema=kinds)
                        rows = []
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds.types)], schema=kinds)

    spread = max(files.count(), 1)
    return files.repartition(spread, "file").mapInArrow(
        read, "page_id bigint, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """What the archives of all pages hold, read back from the files."""
    out = scratch_location(spark, "web_archives")
    return read_archives(write_archives(spark.read.parquet(f"{folder}/pages.parquet"), out), out)
