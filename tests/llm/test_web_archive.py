import base64
import hashlib
import io
import zipfile

import pytest

from riskflow.llm import web_archive
from riskflow.session import new_run_dir

SCHEMA = "page_id long, url string, html string, payload string, refers_to int"


@pytest.fixture(scope="module")
def rows():
    """Made-up pages: copies, empty and null payloads, missing ids and odd URLs."""
    out = [(i, f"http://x/{i}", f"<p>page {i % 7} 🙂\r\n\r\n</p>") for i in range(40)]
    out += [(50, None, None), (51, "http://x/\r\ny: z", ""), (52, "", "alone"), (53, "u", "long " * 300_000)]
    return out + [(None, "n", "<p>page 3 🙂\r\n\r\n</p>"), (None, "n", "no id"), (60, "a", "twice"), (60, "a", "twice")]


@pytest.mark.parametrize("min_bytes", [0, 6])
def test_round_trip(spark, rows, min_bytes):
    pages = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA).repartition(3)
    path = new_run_dir(spark, "archives")
    web_archive.write_archives(pages, path, min_bytes, archive_bytes=400)
    got = web_archive.read_archives(spark, path).collect()
    last = {}
    for page_id, _, html in rows:
        if page_id is not None and len((html or "").encode()) >= min_bytes:
            last[html or ""] = max(last.get(html or "", 0), page_id)
    expected = []
    for page_id, url, html in rows:
        payload = (html or "").encode()
        refers_to = last.get(html or "")
        refers_to = None if refers_to == page_id else refers_to
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        expected.append((page_id, None if url is None else url.replace("\r\n", "%0D%0A"), len(payload), digest,
                         "response" if refers_to is None else "revisit", refers_to, payload if refers_to is None else None))
    assert sorted(map(str, (tuple(None if v is None else bytes(v) if isinstance(v, bytearray) else v for v in r)
                            for r in got))) == sorted(map(str, expected))


def test_no_pages(spark):
    path = new_run_dir(spark, "archives")
    web_archive.write_archives(spark.createDataFrame([], SCHEMA), path)
    assert web_archive.read_archives(spark, path, payloads=False).count() == 0


def test_archives_are_plain_zip_files(spark, rows):
    path = new_run_dir(spark, "archives")
    web_archive.write_archives(spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA).coalesce(1), path)
    content, = [r.content for r in spark.read.format("binaryFile").load(path).collect()]
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        assert archive.testzip() is None
        assert archive.namelist() == [web_archive.WARC_MEMBER, web_archive.INDEX_MEMBER]


def test_large_archive_directories(monkeypatch):
    """With the limits of small archives lowered, every field moves to its 64-bit place."""
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 10)
    monkeypatch.setattr(zipfile, "ZIP_FILECOUNT_LIMIT", 1)
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_STORED, allowZip64=True) as archive:
        for name in "abc":
            archive.writestr(name, name * 50)
        archive.writestr("packed", "x" * 99, compress_type=zipfile.ZIP_DEFLATED)
        archive.comment = b"some comment"
    data, ranges = out.getvalue(), []

    def read(start, length):
        ranges.append((start, length))
        return data[start:start + length]

    members = web_archive.stored_members(read, len(data))
    assert {name: data[m.start:m.start + m.length] for name, m in members.items()} == {n: n.encode() * 50 for n in "abc"}
    with pytest.raises(ValueError):
        web_archive.stored_members(lambda start, length: b"x" * length, 100)
