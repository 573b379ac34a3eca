"""Conversion of ARC files that the tests write, and reading of the WARC files it makes."""

from __future__ import annotations

import gzip
from hashlib import sha1

import pytest

from txmonitor.llm import archives

LONG = b"same payload \xff\x00\r\n\r\nWARC/1.1\r\n" * 50
V1 = "URL IP-address Archive-date Content-type Archive-length"
V2 = "URL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length"


def arc(version: int, records: list[tuple[str, str, str, bytes]], cut: int = 0) -> list[bytes]:
    """Records of an ARC file that is made up for the test; ``cut`` bytes of the last one are missing."""
    more = " 200 - - 0 x.arc" if version == 2 else ""
    body = f"{version} 0 test\n{V2 if version == 2 else V1}\n".encode()
    members = [f"filedesc://x.arc 0.0.0.0 20010203040506 text/plain{more} {len(body)}\n".encode() + body + b"\n"]
    for url, date, mime, block in records:
        members.append(f"{url} 192.0.2.7 {date} {mime}{more} {len(block)}\n".encode() + block + b"\n")
    members[-1] = members[-1][: len(members[-1]) - cut - 1] if cut else members[-1]
    return members


def http(payload: bytes) -> bytes:
    return b"HTTP/1.0 200 OK\r\nContent-Type: text/html\r\n\r\n" + payload


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    path = tmp_path_factory.mktemp("arc")
    first = arc(1, [("http://a.test/x y", "20010203040506", "text/html", http(LONG)), ("dns:a.test", "20010203040500", "text/dns", b"a.test. 1 IN A 192.0.2.7")])
    second = arc(2, [("http://b.test/", "20020203040506", "text/html", http(LONG)), ("http://c.test/", "2002020304", "text/html", http(b"short")), ("http://d.test/", "20020203040507", "text/html", http(b"short"))])
    cut = arc(1, [("http://e.test/", "20030203040506", "text/html", http(LONG))], cut=10)
    (path / "one.arc.gz").write_bytes(b"".join(map(gzip.compress, first)))
    (path / "two.arc").write_bytes(b"".join(second))
    (path / "three.arc").write_bytes(b"".join(cut))
    (path / "empty.arc").write_bytes(b"")
    return path


def test_records_become_equivalent_warc_records(spark, folder, tmp_path):
    archives.write_warc(archives.as_warc(archives.read_arc(spark, str(folder))), str(tmp_path / "warc"))
    rows = {row.target_uri: row for row in archives.read_warc(spark, str(tmp_path / "warc")).where("warc_type != 'warcinfo'").collect()}
    assert {uri: row.warc_type for uri, row in rows.items()} == {
        "http://a.test/x y": "revisit",
        "dns:a.test": "resource",
        "http://b.test/": "response",
        "http://c.test/": "response",
        "http://d.test/": "response",
        "http://e.test/": "response",
    }
    kept, again, cut = rows["http://b.test/"], rows["http://a.test/x y"], rows["http://e.test/"]
    assert bytes(kept.payload) == LONG and kept.payload_digest == again.payload_digest == sha1(LONG).hexdigest()
    assert again.refers_to == kept.record_id and again.payload_bytes == len(LONG) and bytes(again.payload) == b""
    assert again.warc_date == "2001-02-03T04:05:06Z" and rows["http://c.test/"].warc_date == "2002-02-03T04:00:00Z"
    assert bytes(cut.payload) == LONG[:-10]
    assert rows["dns:a.test"].content_type == "text/dns" and bytes(rows["dns:a.test"].payload).startswith(b"a.test.")
    assert len({row.record_id for row in rows.values()}) == len(rows)


def test_files_are_plain_warc_after_decompression(spark, folder, tmp_path):
    archives.write_warc(archives.as_warc(archives.read_arc(spark, str(folder)).where("url = 'http://c.test/'")), str(tmp_path / "warc"))
    (file,) = (tmp_path / "warc").glob("part-*")
    text = gzip.decompress(file.read_bytes())
    assert text.startswith(b"WARC/1.1\r\nWARC-Type: warcinfo\r\n") and text.endswith(http(b"short") + b"\r\n\r\n")
    assert b"WARC-Truncated" not in text


def test_no_records_and_wrong_files(spark, folder, tmp_path):
    archives.write_warc(archives.as_warc(archives.read_arc(spark, str(folder)).limit(0)), str(tmp_path / "warc"))
    assert archives.read_warc(spark, str(tmp_path / "warc")).collect() == []
    (tmp_path / "wrong.arc").write_bytes(b"no archive\n")
    with pytest.raises(Exception, match="no ARC record"):
        archives.read_arc(spark, str(tmp_path / "wrong.arc")).collect()
