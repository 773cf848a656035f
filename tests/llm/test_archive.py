"""Archived pages come back byte for byte."""

import base64
import hashlib
import glob

import pytest

from tessera.llm import archive

# Made-up pages: nulls, copies, an empty and a very long page, odd addresses and a payload that looks like a record.
TEXTS = [None, "", "a", "a", "é <p>\r\n\r\nWARC/1.1\r\nWARC-Type: revisit\r\n", "a", "long " * 50_000, " x", None]


@pytest.fixture(scope="module")
def pages(spark):
    rows = [(i * 7 - 14, f"http://a.example/{i}\r\nWARC-Type: odd" if i % 2 else None, t, "x") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[2], rows[3], (None, "u", "a", "y")], "page_id long, url string, html string, digest string")


def digest(data):
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


@pytest.mark.parametrize("min_bytes", [0, 1, 2])
def test_records_tell_first_copies_from_later_ones(spark, pages, scratch, min_bytes):
    archive.write_archive(pages, f"{scratch}/a", min_bytes)
    rows = [(r.page_id, (r.html or "").encode()) for r in pages.collect()]
    first = {p: min(i for i, q in rows if q == p and i is not None) for _, p in rows}
    want = []
    for i, p in rows:
        refers = first[p] if i is not None and len(p) >= min_bytes and first[p] < i else None
        want.append((i, len(p), digest(p), "response" if refers is None else "revisit", refers))
    assert sorted(map(str, want)) == sorted(str(tuple(r)) for r in archive.list_records(spark, f"{scratch}/a").collect())
    assert spark.read.parquet(f"{scratch}/a/payloads").count() == len({p for _, p in rows})


def test_warc_files_hold_every_record(spark, pages, scratch):
    archive.write_archive(pages, f"{scratch}/a")
    archive.write_warc_files(spark, f"{scratch}/a", f"{scratch}/warc")
    stored = [open(f, "rb").read() for f in glob.glob(f"{scratch}/warc/part-*")]
    found = []
    for data in stored:
        while data:
            head, _, rest = data.partition(b"\r\n\r\n")
            fields = dict(x.split(b": ", 1) for x in head.split(b"\r\n")[1:])
            length = int(fields[b"Content-Length"])
            http, _, payload = rest[:length].partition(b"\r\n\r\n")
            assert head.startswith(b"WARC/1.1\r\n") and rest[length : length + 4] == b"\r\n\r\n"
            if fields[b"WARC-Type"] == b"response":
                assert fields[b"WARC-Payload-Digest"] == b"sha1:" + digest(payload).encode()
            found.append((fields[b"WARC-Type"], payload))
            data = rest[length + 4 :]
    assert len(found) == pages.count()
    assert {p for k, p in found if k == b"response"} == {(t or "").encode() for t in TEXTS}
    restored = sorted(bytes(r.payload) for r in archive.restore_records(spark, f"{scratch}/a").collect())
    assert restored == sorted((r.html or "").encode() for r in pages.collect())


def test_damaged_payloads_are_noticed(spark, pages, scratch):
    archive.write_archive(pages, f"{scratch}/a")
    spark.read.parquet(f"{scratch}/a/payloads").selectExpr("digest", "concat(payload, X'00') AS payload").write.parquet(f"{scratch}/b/payloads")
    spark.read.parquet(f"{scratch}/a/headers").write.parquet(f"{scratch}/b/headers")
    with pytest.raises(Exception, match="damaged payload"):
        archive.list_records(spark, f"{scratch}/b").collect()


def test_no_pages(spark, pages, scratch):
    archive.write_archive(pages.limit(0), f"{scratch}/a")
    assert archive.list_records(spark, f"{scratch}/a").count() == 0
