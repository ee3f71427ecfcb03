"""Web pages in WARC records, packaged as ZIP archives that are read record by record.

Each archive holds one WARC file, whose records are compressed one by one, and
an index of them.  Both are stored as they are, so a reader finds them through
the archive's central directory and fetches single records by their ranges,
without unpacking anything.  A payload that several pages share is written once;
the other pages' records refer to it.

Spark writes the archives as plain files to any storage it knows.  They are
ordinary ZIP files: the line end that Spark puts after them is their comment.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import json
import struct
import zipfile
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskflow.llm.common import map_frames, stored, text_bytes

WARC_MEMBER, INDEX_MEMBER = "archive/data.warc.gz", "indexes/index.jsonl"
#: An archive is closed when its compressed records reach this size.
ARCHIVE_BYTES = 8 << 20
#: Shared payloads up to this number are broadcast to the pages; more are joined with a shuffle.
BROADCAST_ROWS = 500_000
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

ReadRange = Callable[[int, int], bytes]


# ---- writing ---------------------------------------------------------------------------------


def warc_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One compressed record; a page that refers to another has no payload of its own."""
    revisit = refers_to is not None
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http if revisit else http + payload
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: {record_id(page_id)}",
            f"WARC-Date: {date}", f"WARC-Payload-Digest: sha1:{digest}"]
    if url is not None:
        head.append("WARC-Target-URI: " + url.replace("\r", "%0D").replace("\n", "%0A"))
    if revisit:
        head += [f"WARC-Refers-To: {record_id(refers_to)}", f"WARC-Profile: {SAME_PAYLOAD}"]
    head += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    record = "\r\n".join(head).encode("utf-8", "surrogatepass") + b"\r\n\r\n" + block + b"\r\n\r\n"
    return gzip.compress(record, 1, mtime=0)


def record_id(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def package(records: list[bytes], index: list[dict]) -> bytes:
    """A ZIP archive without its last byte, a line end."""
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as archive:
        archive.writestr(zipfile.ZipInfo(WARC_MEMBER), b"".join(records))
        archive.writestr(zipfile.ZipInfo(INDEX_MEMBER), "".join(json.dumps(line) + "\n" for line in index))
        archive.comment = b"\n"
    return out.getvalue()[:-1]


def with_shared_payloads(pages: DataFrame, min_bytes: int = 0) -> DataFrame:
    """``pages`` (page_id, url, html) with ``refers_to``: the largest page_id of those with an equal payload.

    It is null for that page itself, for payloads of one page only, and for
    payloads under ``min_bytes``.
    """
    html = F.coalesce(F.col("html"), F.lit(""))
    rows = pages.select(F.col("page_id").cast("long"), "url", "html", F.sha1(html.cast("binary")).alias("digest"),
                        F.octet_length(html).alias("size"))
    shared = rows.where(F.col("size") >= min_bytes).groupBy("digest", "size").agg(
        F.max("page_id").alias("last_id"), F.count(F.lit(1)).alias("copies")).where("copies > 1").drop("copies")
    shared = stored(shared, "shared-payloads")
    if shared.count() <= BROADCAST_ROWS:
        shared = F.broadcast(shared)
    other = F.col("last_id").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("last_id"))
    return rows.join(shared, ["digest", "size"], "left").select(
        "page_id", "url", "html", F.when(other, F.col("last_id")).alias("refers_to"))


def write_archives(pages: DataFrame, path: str, min_bytes: int = 0, archive_bytes: int = ARCHIVE_BYTES,
                   date: str = "1970-01-01T00:00:00Z") -> None:
    """Write every page (page_id, url, html) into ZIP-packaged WARC files in the new folder ``path``.

    Of pages with equal payloads of at least ``min_bytes``, that with the
    largest page_id is a response; the others refer to it.  Null html is an
    empty payload, a null url is left out, and a null page_id refers to others
    but is never referred to.  Rows that repeat a page_id get a record each.
    ``date`` stands in all records.  Other columns are not read.
    """
    def archives(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        records: list[bytes] = []
        index: list[dict] = []
        size = 0
        for frame in frames:
            for page_id, url, html, refers_to in zip(*(frame[c] for c in ("page_id", "url", "html", "refers_to"))):
                page_id, refers_to = (None if pd.isna(x) else int(x) for x in (page_id, refers_to))
                record = warc_record(page_id, url if isinstance(url, str) else None, text_bytes(html), refers_to, date)
                index.append({"id": page_id, "offset": size, "length": len(record)})
                records.append(record)
                size += len(record)
                if size >= archive_bytes:
                    yield pd.DataFrame({"archive": [package(records, index)]})
                    records, index, size = [], [], 0
        if records:
            yield pd.DataFrame({"archive": [package(records, index)]})

    packed = map_frames(with_shared_payloads(pages, min_bytes), archives, "archive binary")
    packed.select(F.col("archive").cast("string")).write.option("maxRecordsPerFile", 1).text(path)


# ---- reading ---------------------------------------------------------------------------------


class Member(NamedTuple):
    """A stored member of a ZIP archive: where its bytes lie."""

    start: int
    length: int


def _wide_fields(extra: bytes, fields: list[int]) -> list[int]:
    """``fields`` with those at their 32-bit limit replaced by the 64-bit values of the extra block."""
    at = 0
    while at + 4 <= len(extra):
        kind, length = struct.unpack_from("<HH", extra, at)
        if kind == 1:
            values = iter(struct.unpack_from(f"<{length // 8}Q", extra, at + 4))
            return [next(values) if field == 0xFFFFFFFF else field for field in fields]
        at += 4 + length
    return fields


def stored_members(read: ReadRange, size: int) -> dict[str, Member]:
    """Members of a ZIP archive of ``size`` bytes by name, from its central directory or, if it is large, ZIP64 directory."""
    tail_start = max(0, size - 22 - 0xFFFF)
    tail = read(tail_start, size - tail_start)
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("not a ZIP archive")
    count, length, start = struct.unpack_from("<HII", tail, end + 10)
    place = tail_start + end - 20
    if place >= 0 and (locator := read(place, 20))[:4] == b"PK\x06\x07":
        record = read(struct.unpack_from("<Q", locator, 8)[0], 56)
        count, length, start = struct.unpack_from("<QQQ", record, 32)
    directory, at, members = read(start, length), 0, {}
    for _ in range(count):
        method, = struct.unpack_from("<H", directory, at + 10)
        packed, unpacked, name_size, extra_size, comment_size = struct.unpack_from("<IIHHH", directory, at + 20)
        header, = struct.unpack_from("<I", directory, at + 42)
        name = directory[at + 46:at + 46 + name_size].decode("utf-8")
        extra = directory[at + 46 + name_size:at + 46 + name_size + extra_size]
        unpacked, packed, header = _wide_fields(extra, [unpacked, packed, header])
        if method == 0:
            members[name] = Member(header, packed)
        at += 46 + name_size + extra_size + comment_size
    for name, member in members.items():  # the local header tells where the bytes start
        name_size, extra_size = struct.unpack("<HH", read(member.start + 26, 4))
        members[name] = Member(member.start + 30 + name_size + extra_size, member.length)
    return members


def read_record(data: bytes) -> dict:
    """Fields of one compressed record, its payload (null if it refers to another) included."""
    head, _, rest = gzip.decompress(data).partition(b"\r\n\r\n")
    named = dict(line.split(": ", 1) for line in head.decode("utf-8", "surrogatepass").split("\r\n")[1:])
    http, _, payload = rest[:int(named["Content-Length"])].partition(b"\r\n\r\n")
    length = int(http.rpartition(b"Content-Length: ")[2])
    digest = named["WARC-Payload-Digest"].removeprefix("sha1:")
    revisit = named["WARC-Type"] == "revisit"
    if not revisit and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
        raise ValueError(f"payload of {named['WARC-Record-ID']} does not fit its digest")
    return {"page_id": _page_id(named["WARC-Record-ID"]), "url": named.get("WARC-Target-URI"),
            "payload_bytes": length, "payload_digest": digest, "record_type": named["WARC-Type"],
            "refers_to": _page_id(named.get("WARC-Refers-To", "")), "payload": None if revisit else payload}


def _page_id(name: str) -> int | None:
    number = name.removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def archive_records(read: ReadRange, size: int) -> Iterator[dict]:
    """Every record of an archive, each fetched by the range that the index gives."""
    members = stored_members(read, size)
    index, warc = members[INDEX_MEMBER], members[WARC_MEMBER]
    for line in read(*index).splitlines():
        entry = json.loads(line)
        yield read_record(read(warc.start + entry["offset"], entry["length"]))


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """One row per record of the archives in ``path``: page_id, url, payload_bytes, payload_digest, record_type, refers_to.

    With ``payloads`` there is also the payload, null for records that refer to
    another.  Sizes and digests (SHA-1 in base 32) are those of the full
    payload in either case.
    """
    schema = ("page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long"
              + (", payload binary" if payloads else ""))

    def records(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = [part.split()[0] for part in schema.split(", ")]
        for frame in frames:
            for content in frame["content"]:
                def read(start: int, length: int, content: bytes = content) -> bytes:
                    return content[start:start + length]

                rows = list(archive_records(read, len(content)))
                yield pd.DataFrame({name: pd.Series([row[name] for row in rows], dtype=object) for name in names})

    files = spark.read.format("binaryFile").load(path)
    return map_frames(files.select("content"), records, schema)
