"""Web pages in WARC archives, read back through a two-level capture index.

Each task writes its pages to an archive of its own, one gzip member per record. A payload that
another page already has is stored once, and the others revisit it.

Captures are sorted by their URL with the host reversed (``com,example)/path``), so that the pages
of a site lie together. Sorted lines are compressed in blocks, and a sparse directory holds the
first key of each block. A lookup searches the directory by bisection, reads one block, and then
the record's own bytes. No step reads a whole archive or index.
"""

from __future__ import annotations

import bisect
import gzip
import hashlib
import json
import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import lru_cache
from urllib.parse import urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlark.llm.storage import stored, table
from ledgerlark.session import work_folder

#: Payloads below this size are stored every time: a reference to them would save nothing.
LEAST_REVISITED = 100
#: Index lines in a compressed block.
BLOCK_LINES = 500
#: Bytes of records that are handed on together, and what a record takes besides its payload.
HELD_BYTES = 8 << 20
RECORD_BYTES = 1000

#: Stands for a missing page id, which sorts first.
NO_ID = -(1 << 63)

Place = tuple[str, int]


def url_key(url: str | None) -> str:
    """Sort key of a URL: host parts in reverse, then port, path and query, in lower case."""
    try:
        parts = urlsplit((url or "").strip().lower())
        host, port = parts.hostname or "", f":{parts.port}" if parts.port else ""
    except ValueError:
        return (url or "").strip().lower()
    path = (parts.path or "/") + (f"?{parts.query}" if parts.query else "")
    return ",".join(reversed(host.removeprefix("www.").split("."))) + port + ")" + path


def _at(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a file in shared storage, as Spark writes its address."""
    if uri.startswith("file:"):
        uri = uri.removeprefix("file:").removeprefix("//")
    return fs.FileSystem.from_uri(uri)


@lru_cache(maxsize=64)
def _reader(uri: str) -> pa.NativeFile:
    system, path = _at(uri)
    return system.open_input_file(path)


class _Writer:
    """A new file of a folder that tells where each part lies.

    Every attempt of a task writes a file of its own, and only files named by finished tasks are
    read, so a lost executor leaves no damaged data behind.
    """

    def __init__(self, folder: str, ending: str):
        self.uri = f"{folder}/{uuid.uuid4().hex}{ending}"
        system, path = _at(self.uri)
        system.create_dir(path.rpartition("/")[0])
        self.file = system.open_output_stream(path, compression=None)
        self.size = 0

    def add(self, part: bytes) -> tuple[int, int]:
        self.file.write(part)
        self.size += len(part)
        return self.size - len(part), len(part)


def page_record(page: dict, date: str) -> bytes:
    """One compressed WARC record: a response, or a revisit of page ``refers_to``."""
    payload = (page["html"] or "").encode()
    http = ("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    url, number = page["url"], page["page_id"]
    revisit = page["refers_to"] is not None
    headers = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<urn:page:{number}>",
        "WARC-Date": date,
        "WARC-Target-URI": "".join(url.split()) if url else f"urn:page:{number}",
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "Content-Type": "application/http; msgtype=response"}
    if revisit:
        headers["WARC-Profile"] = (
            "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
        headers["WARC-Refers-To"] = f"<urn:page:{page['refers_to']}>"
    block = http if revisit else http + payload
    headers["Content-Length"] = str(len(block))
    head = "".join(f"{name}: {value}\r\n" for name, value in headers.items())
    return gzip.compress(f"WARC/1.1\r\n{head}\r\n".encode() + block + b"\r\n\r\n", 5, mtime=0)


def read_record(member: bytes) -> dict:
    """Type, reference, payload and its digest and size from a compressed record.

    The payload of a revisit is null; its digest and size are those that its headers state.
    """
    head, _, rest = gzip.decompress(member).partition(b"\r\n\r\n")
    headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(headers["Content-Length"])].partition(b"\r\n\r\n")
    found = {"record_type": headers["WARC-Type"], "url": headers["WARC-Target-URI"]}
    if headers["WARC-Type"] == "revisit":
        sent = dict(line.split(": ", 1) for line in http.decode().split("\r\n")[1:])
        return found | {"refers_to": int(headers["WARC-Refers-To"].strip("<>").rpartition(":")[2]),
                        "payload": None, "payload_bytes": int(sent["Content-Length"]),
                        "payload_digest": headers["WARC-Payload-Digest"].partition(":")[2]}
    return found | {"refers_to": None, "payload": payload, "payload_bytes": len(payload),
                    "payload_digest": hashlib.sha256(payload).hexdigest()}


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write every page to an archive below ``folder``; return where each capture lies.

    Among pages with equal payloads of at least LEAST_REVISITED bytes, the one with the smallest
    ``page_id`` is stored and the others refer to it. Without any id, all are stored; rows that
    repeat the smallest id are, too. A null html is an empty payload, and a page without a URL is
    filed under the key of an empty one.
    """
    html = F.coalesce("html", F.lit(""))
    ready = pages.select("page_id", "url", "html", F.sha2(html, 256).alias("digest"),
                         (F.octet_length(html) >= LEAST_REVISITED).alias("large"))
    firsts = ready.where("large").groupBy(F.col("digest").alias("same")).agg(
        F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    later = ~F.col("page_id").eqNullSafe(F.col("first"))
    ready = ready.join(firsts, F.col("large") & (F.col("digest") == F.col("same")), "left").select(
        "page_id", "url", "html", "digest", F.when(later, F.col("first")).alias("refers_to"))
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        archive = None
        for batch in batches:
            captures = []
            for row in range(len(batch)):
                page = batch.slice(row, 1).to_pylist()[0]
                archive = archive or _Writer(folder, ".warc.gz")
                start, length = archive.add(page_record(page, date))
                number = NO_ID if page["page_id"] is None else page["page_id"]
                captures.append({"key": url_key(page["url"]), "number": number,
                                 "archive": archive.uri, "start": start, "length": length})
            if captures:
                yield pa.RecordBatch.from_pylist(captures)
        if archive:
            archive.file.close()

    return stored(pages.sparkSession, ready.mapInArrow(
        run, "key string, number long, archive string, start long, length long"), "captures")


def write_index(captures: DataFrame, folder: str) -> list[dict]:
    """Sort captures into index files; return the first place and directory of each file.

    A file holds compressed blocks of lines, and at its end the directory of their first places.
    There are as many files as partitions, so their list stays small however many the captures.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file, lines, directory = None, [], []

        def close_block() -> None:
            start, length = file.add(zlib.compress(json.dumps(lines).encode()))
            directory.append([lines[0][0], lines[0][1], start, length])
            lines.clear()

        for batch in batches:
            for line in zip(*(column.to_pylist() for column in batch.columns)):
                file = file or _Writer(folder, ".idx")
                lines.append(line)
                if len(lines) == BLOCK_LINES:
                    close_block()
        if file:
            if lines:
                close_block()
            start, length = file.add(zlib.compress(json.dumps(directory).encode()))
            file.file.close()
            yield pa.RecordBatch.from_pylist([{
                "key": directory[0][0], "number": directory[0][1], "file": file.uri,
                "start": start, "length": length}])

    ordered = captures.repartitionByRange("key", "number").sortWithinPartitions("key", "number")
    files = ordered.select("key", "number", "archive", "start", "length").mapInArrow(
        run, "key string, number long, file string, start long, length long").collect()
    return sorted((row.asDict() for row in files), key=lambda row: (row["key"], row["number"]))


@lru_cache(maxsize=16)
def _lines(file: str, start: int, length: int) -> tuple[list[Place], list[list]]:
    """The entries of a block or directory, and the places they are sorted by."""
    entries = json.loads(zlib.decompress(_reader(file).read_at(length, start)))
    return [(entry[0], entry[1]) for entry in entries], entries


def _from(places: list[Place], place: Place) -> int:
    """The entry at which a search for a place has to begin: the last that starts before it."""
    return max(bisect.bisect_left(places, place) - 1, 0)


def find_captures(index: list[dict], tops: list[Place], place: Place) -> Iterator[list]:
    """All captures of one page: bisect the files, the directory, and then the block."""
    for file in index[_from(tops, place):]:
        if (file["key"], file["number"]) > place:
            return
        firsts, blocks = _lines(file["file"], file["start"], file["length"])
        for key, number, start, length in blocks[_from(firsts, place):]:
            if (key, number) > place:
                return
            places, lines = _lines(file["file"], start, length)
            yield from lines[bisect.bisect_left(places, place):bisect.bisect_right(places, place)]


def fetch_pages(wanted: DataFrame, index: list[dict]) -> DataFrame:
    """Read the captures of pages named by ``page_id`` and ``url`` from their archives.

    Pages without a capture are missing from the result; one that was captured twice is there twice.
    """
    tops = [(file["key"], file["number"]) for file in index]
    names = ("page_id", "url", "record_type", "refers_to", "payload", "payload_bytes",
             "payload_digest")
    schema = pa.schema(list(zip(names, (pa.int64(), pa.string(), pa.string(), pa.int64(),
                                        pa.binary(), pa.int64(), pa.string()))))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            asked = sorted({(url_key(url), NO_ID if number is None else number)
                            for number, url in zip(*(c.to_pylist() for c in batch.columns))})
            found, held = [], 0
            for place in asked:
                for _, number, archive, start, length in find_captures(index, tops, place):
                    record = read_record(_reader(archive).read_at(length, start))
                    found.append({"page_id": None if number == NO_ID else number} | record)
                    held += len(record["payload"] or b"") + RECORD_BYTES
                    if held >= HELD_BYTES:
                        yield pa.RecordBatch.from_pylist(found, schema=schema)
                        found, held = [], 0
            yield pa.RecordBatch.from_pylist(found, schema=schema)

    distinct = wanted.select("page_id", "url").distinct()
    # The names are small but the pages are not: a stated number keeps Spark from joining the tasks.
    tasks = int(wanted.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return distinct.repartitionByRange(tasks, "url", "page_id").mapInArrow(
        run, "page_id long, url string, record_type string, refers_to long, payload binary, "
             "payload_bytes long, payload_digest string")


def archive_and_read(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages, index the archives, and read every page back through the index."""
    pages = table(spark, folder, "pages")
    target = work_folder(spark, "archives")
    index = write_index(write_archives(pages, target), target)
    return fetch_pages(pages, index).select("page_id", "payload_bytes", "payload_digest",
                                            "record_type", "refers_to")
