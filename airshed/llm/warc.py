"""Write web pages as WARC archives with an index, and read records back by byte range.

Each task writes archives of its own into a shared folder, one gzip member per
record, and returns an index row per record: file, offset, length, URL and
digest. The index is a table, so any selection of records is a filter on it. A
read sorts the selected rows by file and offset, and fetches neighbouring
records with one request.

Pages with equal payloads store it once: the one with the largest page_id is the
response, the others are revisit records that refer to it.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import urllib.parse
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airshed.llm.common import stored

ARCHIVE_BYTES = 1 << 30
#: Records closer than this are read with one request, as long as that stays below the second size.
GAP_BYTES, REQUEST_BYTES = 64 << 10, 8 << 20
#: Archive bytes that a task reads.
TASK_BYTES = 32 << 20
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
INDEX = "page_id long, url string, file string, offset long, length long, payload_digest string, record_type string"
RECORD = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary"


def base32_digest(payload: bytes) -> str:
    """The SHA-1 of a payload as archives write it: base32 in upper case."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def format_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One compressed record; with ``refers_to`` a revisit, which keeps the HTTP header but not the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>",
        f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha1:{base32_digest(payload)}",
        "Content-Type: application/http;msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if url is not None:
        lines.append(f"WARC-Target-URI: {urllib.parse.quote(url, safe=''':/?#[]@!$&'()*+,;=%~''')}")
    if refers_to is not None:
        lines += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {REVISIT_PROFILE}"]
    return gzip.compress("\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n", 6, mtime=0)


def parse_record(compressed: bytes) -> tuple:
    """The fields of ``RECORD``; of a revisit, length and digest are those of the full payload and the payload is null."""
    head, _, rest = gzip.decompress(compressed).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    page = lambda name: int(found[0]) if (found := re.findall(r"<urn:page:(-?\d+)>", fields.get(name, ""))) else None
    kind = fields["WARC-Type"]
    url = fields.get("WARC-Target-URI")
    if kind == "response":
        return page("WARC-Record-ID"), url, len(payload), base32_digest(payload), kind, None, payload
    size = int(re.search(rb"Content-Length: (\d+)", http)[1])
    return page("WARC-Record-ID"), url, size, fields["WARC-Payload-Digest"].removeprefix("sha1:"), kind, page("WARC-Refers-To"), None


def write_archives(pages: DataFrame, folder: str, min_revisit_bytes: int = 0) -> DataFrame:
    """Archive every row of ``pages`` (page_id, url, html) below ``folder``; returns the index, stored.

    A null html is an empty payload. Of equal payloads of at least
    ``min_revisit_bytes`` bytes, rows with the largest page_id are responses and
    the others revisit it. An archive left by a lost task is in no index row.
    """
    payload = F.coalesce("html", F.lit(""))
    digested = pages.select("page_id", "url", payload.alias("html"), F.sha1(payload.cast("binary")).alias("digest"))
    shared = digested.where(F.octet_length("html") >= min_revisit_bytes).groupBy("digest").agg(F.max("page_id").alias("original"), F.count("*").alias("copies"))
    # Stored, so that the join below deals both sides by digest and Spark can split one that very many pages share.
    originals = stored(shared.where("copies > 1").select("digest", "original"), "originals")
    revisits = F.when(F.col("page_id") < F.col("original"), F.col("original"))
    rows = digested.join(originals, "digest", "left").select("page_id", "url", "html", revisits.alias("refers_to"))
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = pyarrow.fs.FileSystem.from_uri(folder)
        system.create_dir(root)
        archive, name, offset = None, "", 0
        for batch in batches:
            index = []
            for page_id, url, html, refers_to in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if archive is None or offset >= ARCHIVE_BYTES:
                    if archive:
                        archive.close()
                    name, offset = f"pages-{TaskContext.get().partitionId():05d}-{uuid.uuid4().hex}.warc.gz", 0
                    archive = system.open_output_stream(f"{root}/{name}", compression=None)
                content = html.encode()
                record = format_record(page_id, url, content, refers_to, date)
                archive.write(record)
                index.append((page_id, url, name, offset, len(record), base32_digest(content), "response" if refers_to is None else "revisit"))
                offset += len(record)
            yield from _batch(index, INDEX)
        if archive:
            archive.close()

    return stored(rows.mapInArrow(written, INDEX), "warc-index")


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """The records that the rows of ``index`` point to, parsed (see ``RECORD``)."""
    located = index.select("file", "offset", "length")
    # Index rows are far smaller than what they point to, so the tasks are counted by the archives' bytes.
    tasks = 1 + (located.agg(F.sum("length")).first()[0] or 0) // TASK_BYTES
    ordered = located.repartitionByRange(tasks, "file", "offset").sortWithinPartitions("file", "offset")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = pyarrow.fs.FileSystem.from_uri(folder)
        opened, source = None, None
        for batch in batches:
            for name, start, end, spans in coalesce_ranges(zip(*(column.to_pylist() for column in batch.columns), strict=True)):
                if name != opened:
                    if source:
                        source.close()
                    opened, source = name, system.open_input_file(f"{root}/{name}")
                data = source.read_at(end - start, start)
                yield from _batch([parse_record(data[offset - start : offset - start + length]) for offset, length in spans], RECORD)
        if source:
            source.close()

    return ordered.mapInArrow(read, RECORD)


def coalesce_ranges(rows) -> Iterator[tuple[str, int, int, list[tuple[int, int]]]]:
    """Requests for sorted (file, offset, length) rows: file, start, end and the records inside."""
    name, start, end, spans = None, 0, 0, []
    for file, offset, length in rows:
        if file != name or offset - end > GAP_BYTES or offset + length - start > REQUEST_BYTES:
            if spans:
                yield name, start, end, spans
            name, start, end, spans = file, offset, offset, []
        spans.append((offset, length))
        end = max(end, offset + length)
    if spans:
        yield name, start, end, spans


def _batch(rows: list[tuple], schema: str) -> Iterator[pa.RecordBatch]:
    types = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    names, kinds = zip(*(field.split() for field in schema.split(", ")), strict=True)
    if rows:
        yield pa.RecordBatch.from_arrays([pa.array(c, types[k]) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], list(names))
