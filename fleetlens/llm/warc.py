"""Web archives compressed with a shared dictionary.

An archive is a WARC file in which each record is a Zstandard frame of its
own. All frames use one dictionary, built from a sample of the records and
stored in a skippable frame at the start of every file, so each file can be
read alone and each record can be read without its neighbours.

Pages with equal payloads are stored once: one record is the response, the
others are revisit records that refer to it.

Files are written by Spark's text writer. It needs a separator between rows;
an empty skippable frame serves as one, and any Zstandard reader passes over it.
"""

from __future__ import annotations

import base64
import hashlib
import io
import struct
import uuid

import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens import session
from fleetlens.llm.common import bounded_sample
from fleetlens.sources.tables import read_table

DICTIONARY_MAGIC = 0x184D2A5D
#: A skippable frame without content: its magic number, then the length zero.
EMPTY_FRAME = struct.pack("<II", 0x184D2A50, 0).decode("ascii")
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
MIN_SHARED_BYTES = 1000
SALTS = 32
#: Sampled payloads are cut to this length: a dictionary holds beginnings and boilerplate.
SAMPLE_BYTES = 16_384


def record_id(page_id: int | None) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'page:{page_id}')}>"


def build_record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, revisit: bool) -> bytes:
    """One WARC record. A revisit keeps the HTTP headers, with the payload's full length, but not the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": record_id(page_id),
        "WARC-Target-URI": None if url is None else " ".join(url.split()),
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(bytes.fromhex(digest)).decode()}",
        "WARC-Page-ID": page_id,
        "WARC-Profile": REVISIT_PROFILE if revisit else None,
        "WARC-Refers-To": record_id(refers_to) if revisit else None,
        "WARC-Refers-To-Page-ID": refers_to if revisit else None,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    lines = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None)
    return f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n"


def read_headers(stream) -> dict[str, str]:
    """Header lines up to the empty line, names in lower case."""
    headers = {}
    while (line := stream.readline()) not in (b"\r\n", b""):
        name, _, value = line.decode("utf-8", "replace").partition(":")
        headers[name.strip().lower()] = value.strip()
    return headers


def read_records(archive: bytes):
    """(headers, HTTP headers, payload) of each record of an archive file."""
    magic, size = struct.unpack_from("<II", archive)
    if magic != DICTIONARY_MAGIC:
        raise ValueError("the archive does not start with a dictionary frame")
    dictionary = zstandard.ZstdCompressionDict(archive[8 : 8 + size]) if size else None
    plain = zstandard.ZstdDecompressor(dict_data=dictionary).stream_reader(io.BytesIO(archive), read_across_frames=True)
    stream = io.BufferedReader(plain, 1 << 20)
    while stream.readline():  # the version line; nothing at the end of the file
        headers = read_headers(stream)
        block = io.BytesIO(stream.read(int(headers["content-length"])))
        stream.read(4)
        yield headers, read_headers(block), block.read()


def assign_roles(pages: DataFrame) -> DataFrame:
    """pages (page_id, url, html) with payload_digest, refers_to and revisit.

    Of equal payloads of 1000 bytes or more, the largest page_id is the response.
    Rows that repeat that page are responses too; rows without an id are revisits
    unless none of their group has an id.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    keyed = pages.select(
        "page_id", "url", "html", F.sha1(payload).alias("payload_digest"),
        F.pmod(F.xxhash64("page_id", "url"), F.lit(SALTS)).cast("int").alias("salt"),
    )
    large = pages.select("page_id", F.sha1(payload).alias("payload_digest"), F.octet_length(payload).alias("size"))
    shared = large.where(f"size >= {MIN_SHARED_BYTES}").groupBy("payload_digest")
    shared = shared.agg(F.max("page_id").alias("response_id"), F.count("*").alias("n")).where("n > 1").drop("n")
    # The rows of one payload can be a large part of all rows: they are spread over the salts.
    shared = shared.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    joined = keyed.join(shared, ["payload_digest", "salt"], "left")
    revisit = F.col("response_id").isNotNull() & ~F.col("response_id").eqNullSafe(F.col("page_id"))
    return joined.select("page_id", "url", "html", "payload_digest", "response_id", revisit.alias("revisit"))


def train_dictionary(pages: DataFrame, *, sample_rows: int = 2000, dictionary_bytes: int = 65_536) -> bytes:
    """A Zstandard dictionary from at most about `sample_rows` pages; empty when they are too few or too short."""
    cut = F.substring(F.coalesce(F.col("html"), F.lit("")), 1, SAMPLE_BYTES).alias("html")
    rows = bounded_sample(pages.select("page_id", "url", "html"), "page_id", sample_rows).select("page_id", "url", cut)
    samples = [
        build_record(r["page_id"], r["url"], r["html"].encode(), "", None, False)
        for r in rows.limit(2 * sample_rows).orderBy("page_id", "url").toLocalIterator()
    ]
    try:
        return zstandard.train_dictionary(dictionary_bytes, samples).as_bytes()
    except zstandard.ZstdError:
        return b""


def write_archives(pages: DataFrame, path: str, *, level: int = 3, archive_bytes: int = 2**26) -> None:
    """Write pages (page_id, url, html) as archive files under the new folder `path`.

    A file ends with the record that brings it to archive_bytes.

    A null html is an empty payload. Other columns are ignored. Without pages no file holds a record.
    """
    dictionary = train_dictionary(pages)
    frame = struct.pack("<II", DICTIONARY_MAGIC, len(dictionary)) + dictionary

    def run(batches):
        shared = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        compressor = zstandard.ZstdCompressor(level=level, dict_data=shared, write_checksum=True)
        records, size = [], 0
        for batch in batches:
            ids, targets = batch["page_id"].astype("Int64"), batch["response_id"].astype("Int64")
            for page_id, url, html, digest, refers_to, revisit in zip(
                ids, batch["url"], batch["html"], batch["payload_digest"], targets, batch["revisit"]
            ):
                page_id, refers_to = (None if x is pd.NA else x for x in (page_id, refers_to))
                payload = (html or "").encode()
                records.append(compressor.compress(build_record(page_id, url, payload, digest, refers_to, revisit)))
                size += len(records[-1])
                if size >= archive_bytes:
                    yield pd.DataFrame({"archive": [b"".join([frame, *records])]})
                    records, size = [], 0
        if records:
            yield pd.DataFrame({"archive": [b"".join([frame, *records])]})

    archives = assign_roles(pages).mapInPandas(run, "archive binary").select(F.col("archive").cast("string").alias("value"))
    archives.write.option("lineSep", EMPTY_FRAME).option("maxRecordsPerFile", 1).text(path)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Every record under `path`: page_id, record_type, url, payload_digest, payload_bytes, refers_to, payload.

    The digest and length of a response are taken from its payload; a digest that
    differs from the record's header is an error. A revisit has its headers' values and no payload.
    """

    def run(batches):
        for batch in batches:
            for archive in batch["content"]:
                yield from _tables(read_records(archive)) if archive else ()

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).select("content")
    return files.mapInPandas(
        run,
        "page_id long, record_type string, url string, payload_digest string, payload_bytes long, refers_to long, payload binary",
    )


def _tables(records, rows_each: int = 500):
    rows = []
    for headers, http, payload in records:
        digest = base64.b32decode(headers["warc-payload-digest"].removeprefix("sha1:")).hex()
        revisit, size = headers["warc-type"] == "revisit", int(http["content-length"])
        if not revisit and (hashlib.sha1(payload).hexdigest() != digest or len(payload) != size):
            raise ValueError(f"damaged payload in record {headers['warc-record-id']}")
        page_id, refers_to = headers.get("warc-page-id"), headers.get("warc-refers-to-page-id")
        rows.append((
            page_id and int(page_id), headers["warc-type"], headers.get("warc-target-uri"), digest, size,
            refers_to and int(refers_to), None if revisit else payload,
        ))
        if len(rows) == rows_each:
            yield _frame(rows)
            rows = []
    yield _frame(rows)


def _frame(rows: list[tuple]) -> pd.DataFrame:
    names = ["page_id", "record_type", "url", "payload_digest", "payload_bytes", "refers_to", "payload"]
    return pd.DataFrame(rows, columns=names).astype({"page_id": "Int64", "payload_bytes": "int64", "refers_to": "Int64"})


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page, then read the archives back: one row for each record."""
    path = session.fresh_path(spark, "archives")
    write_archives(read_table(spark, data_dir, "pages"), path)
    return read_archives(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
