"""Web archives in WARC format, Zstandard-compressed with a shared dictionary.

An archive starts with a skippable frame that holds the dictionary; every record is a frame of its
own, so that a reader can start at any record. Payloads that repeat are stored once: later pages with
an equal payload become ``revisit`` records that refer to the page that holds it.
"""

from __future__ import annotations

import hashlib
import struct
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import stored, work_path
from tessera.sources.tables import table_path

DICTIONARY_FRAME = 0x184D2A5D
DICTIONARY_BYTES = 1 << 16
#: The dictionary is trained on so many pages at most, and so many characters of each.
SAMPLE_PAGES, SAMPLE_CHARS = 500, 1 << 14
ARCHIVE_BYTES = 1 << 24
LEAST_REVISIT_BYTES = 100
READ_BYTES = 1 << 16
END = b"\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS = ("page_id long, url string, payload binary, payload_bytes long, payload_digest string, "
           "record_type string, refers_to long")


def _record_id(page_id: int | None) -> str:
    """A URN that holds the page's number; bit 64 tells a number from null."""
    return uuid.UUID(int=0 if page_id is None else 1 << 64 | page_id & (1 << 64) - 1).urn


def _page_id(urn: str) -> int | None:
    number = uuid.UUID(urn.strip("<>")).int
    low = number & (1 << 64) - 1
    return (low - (1 << 64) if low >> 63 else low) if number >> 64 else None


def encode_record(row: dict, date: str) -> bytes:
    """One WARC record: headers, the HTTP headers of the page, and the payload unless it is a revisit."""
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {row['payload_bytes']}".encode() + END
    revisit = row["record_type"] == "revisit"
    if not revisit:
        block += row["html"].encode()
    headers = ["WARC/1.1", f"WARC-Type: {row['record_type']}", f"WARC-Record-ID: <{_record_id(row['page_id'])}>",
               f"WARC-Date: {date}", f"WARC-Payload-Digest: sha256:{row['payload_digest']}",
               "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    if row["url"] is not None:
        headers.append("WARC-Target-URI: " + row["url"].replace("\r", "%0D").replace("\n", "%0A"))
    if revisit:
        headers += [f"WARC-Refers-To: <{_record_id(row['refers_to'])}>", f"WARC-Profile: {REVISIT_PROFILE}"]
    return "\r\n".join(headers).encode() + END + block + END


def decode_record(data: bytes) -> dict:
    """The record's fields; ValueError when a header, a length or a digest is wrong."""
    head, found, rest = data.partition(END)
    version, *lines = head.decode().split("\r\n")
    headers = dict(line.split(": ", 1) for line in lines)
    if not found or not version.startswith("WARC/1."):
        raise ValueError("no WARC record")
    length = int(headers["Content-Length"])
    if len(rest) != length + len(END) or not rest.endswith(END):
        raise ValueError(f"record {headers['WARC-Record-ID']} is not {length} bytes long")
    http, _, payload = rest[:length].partition(END)
    size = int(http.decode().rpartition("Content-Length: ")[2])
    digest = headers["WARC-Payload-Digest"].removeprefix("sha256:")
    revisit = headers["WARC-Type"] == "revisit"
    if not revisit and (len(payload) != size or hashlib.sha256(payload).hexdigest() != digest):
        raise ValueError(f"payload of {headers['WARC-Record-ID']} does not match its length or digest")
    return {"page_id": _page_id(headers["WARC-Record-ID"]), "url": headers.get("WARC-Target-URI"),
            "payload": None if revisit else payload, "payload_bytes": size, "payload_digest": digest,
            "record_type": headers["WARC-Type"], "refers_to": _page_id(headers["WARC-Refers-To"]) if revisit else None}


def train_dictionary(samples: list[bytes]) -> bytes:
    """A Zstandard dictionary; with too few samples to train one, their first bytes serve as it."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[:DICTIONARY_BYTES]


def archive_records(data: bytes) -> Iterator[dict]:
    """The records of one archive, in order."""
    view, at = memoryview(data), 0
    dictionary = None
    if len(data) >= 8 and struct.unpack_from("<I", data)[0] == DICTIONARY_FRAME:
        at = 8 + struct.unpack_from("<I", data, 4)[0]
        if at > 8:
            dictionary = zstandard.ZstdCompressionDict(data[8:at])
    reader = zstandard.ZstdDecompressor(dict_data=dictionary)
    while at < len(view):
        frame, parts = reader.decompressobj(), []
        while not frame.eof:
            if at >= len(view):
                raise ValueError("the archive ends inside a record")
            parts.append(frame.decompress(view[at:at + READ_BYTES]))
            at += READ_BYTES
        at = min(at, len(view)) - len(frame.unused_data)
        yield decode_record(b"".join(parts))


def plan_records(pages: DataFrame, page_id: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """Pages with their payload's size and digest, and whether they are stored or refer to another page.

    Of pages with equal payloads of at least ``LEAST_REVISIT_BYTES`` bytes, that with the smallest id
    is stored and the others refer to it. Rows that repeat that id, and pages without any id to refer
    to, are stored as well. Null payloads are empty.
    """
    payload = F.coalesce(F.col(f"`{html}`"), F.lit(""))
    rows = pages.select(
        F.col(f"`{page_id}`").cast("long").alias("page_id"), F.col(f"`{url}`").alias("url"), payload.alias("html"),
        F.octet_length(payload).cast("long").alias("payload_bytes"), F.sha2(payload, 256).alias("payload_digest"))
    first = stored(rows.where(F.col("payload_bytes") >= LEAST_REVISIT_BYTES).groupBy("payload_digest")
                   .agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"), "warc-first")
    revisit = F.col("first").isNotNull() & ~F.col("first").eqNullSafe(F.col("page_id"))
    return rows.join(first, "payload_digest", "left").select(
        *rows.columns, F.when(revisit, "revisit").otherwise("response").alias("record_type"),
        F.when(revisit, F.col("first")).alias("refers_to"))


def write_archives(pages: DataFrame, folder: str, **columns: str) -> DataFrame:
    """Write a record for every page into ``folder`` and return what was written: ``path, records``.

    Tasks write each archive under a name of its own and then give it its final name. A repeated task
    has the same rows in the same order, so it replaces its archives by equal ones. Other columns of
    the pages are not archived.
    """
    spark = pages.sparkSession
    records = plan_records(pages, **columns)
    html = columns.get("html", "html")
    sample = pages.where(F.length(F.col(f"`{html}`")) > 0).select(F.substring(F.col(f"`{html}`"), 1, SAMPLE_CHARS))
    dictionary = train_dictionary([r[0].encode() for r in sample.limit(SAMPLE_PAGES).collect()])
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    place = "file://" + folder.removeprefix("file:") if folder.startswith("file:/") and folder[6] != "/" else folder

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(place)
        store.create_dir(root)
        shared = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        packer = zstandard.ZstdCompressor(dict_data=shared, write_checksum=True)
        task, number = TaskContext.get(), 0
        head = struct.pack("<II", DICTIONARY_FRAME, len(dictionary)) + dictionary
        frames, size = [head], len(head)

        def save() -> pa.RecordBatch:
            path = f"{root}/pages-{task.partitionId():06d}-{number:04d}.warc.zst"
            own = f"{root}/.{task.taskAttemptId()}-{number}.part"
            with store.open_output_stream(own) as out:
                out.write(b"".join(frames))
            store.move(own, path)
            return pa.RecordBatch.from_pydict({"path": [path], "records": pa.array([len(frames) - 1], pa.int64())})

        for batch in batches:
            for row in batch.to_pylist():
                frames.append(packer.compress(encode_record(row, date)))
                size += len(frames[-1])
                if size >= ARCHIVE_BYTES:
                    yield save()
                    number, frames, size = number + 1, [head], len(head)
        if len(frames) > 1:
            yield save()

    ordered = records.sortWithinPartitions("page_id", "payload_digest", "url")
    return stored(ordered.mapInArrow(write, "path string, records long"), "warc-written")


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """All records of the ``.warc.zst`` archives in ``folder``; the columns are those of ``RECORDS``.

    Revisits have the length and digest of the full payload but a null payload. A damaged archive
    stops the job with an error that names what is wrong.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("payload", pa.binary()),
                           ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("record_type", pa.string()),
                           ("refers_to", pa.int64())])
        for batch in batches:
            for data in batch.column("content"):
                rows, size = [], 0
                for record in archive_records(data.as_py()):
                    rows.append(record)
                    size += record["payload_bytes"] + 500
                    if size >= ARCHIVE_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, kinds)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, kinds)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.zst").load(folder)
    return files.select("content").mapInArrow(read, RECORDS)


def page_archive(spark: SparkSession, root: str) -> DataFrame:
    """Archive all crawled pages, then list every record as read back from the archives."""
    folder = work_path(spark, "warc")
    write_archives(spark.read.parquet(table_path(root, "pages")), folder)
    return read_archives(spark, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


PAGE_ARCHIVE_SQL = """
WITH sized AS (SELECT page_id, encode(coalesce(html, '')) AS payload FROM pages),
firsts AS (SELECT *, min(page_id) OVER (PARTITION BY payload) AS first_id FROM sized)
SELECT page_id, octet_length(payload) AS payload_bytes, sha256(payload) AS payload_digest,
       CASE WHEN octet_length(payload) >= 100 AND first_id <> page_id THEN 'revisit' ELSE 'response' END AS record_type,
       CASE WHEN octet_length(payload) >= 100 AND first_id <> page_id THEN first_id END AS refers_to
FROM firsts
"""
