"""Archive conversion: small ARC files of both versions, made up for the test, to WARC and back."""

import hashlib

import pytest

from canicule.llm import archives
from canicule.session import scratch_path

V1 = "URL IP-address Archive-date Content-type Archive-length"
V2 = "URL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length"


def arc(version: int, pages: list[tuple[int | None, bytes]]) -> bytes:
    head = f"{version} 0 made-up\n{V1 if version == 1 else V2}\n".encode()
    out = [f"filedesc://t{version}.arc 0.0.0.0 20200101000000 text/plain {len(head)}\n".encode(), head, b"\n"]
    for number, body in pages:
        block = b"HTTP/1.1 200 OK\r\nContent-Length: %d\r\nX-Number: %s\r\n\r\n" % (len(body), str(number).encode()) + body
        extra = " 200 - - 0 t2.arc" if version == 2 else ""
        out += [f"http://t/a page {number} 192.0.2.1 20200102 text/html{extra} {len(block)}\n".encode(), block, b"\n"]
    return b"".join(out)


def test_round_trip_with_revisits(spark):
    long, lines = b"x" * 200, b"a\r\n\r\nWARC/1.1\r\n\r\n" * 20
    pages = {1: [(5, long), (6, b""), (7, b"short"), (8, b"short")], 2: [(3, long), (4, lines), (9, long), (10, "é\n".encode() * 60)]}
    files = spark.createDataFrame([(f"t{v}.arc", arc(v, p)) for v, p in pages.items()], "path string, content binary")
    found = {r.item: r for r in archives.convert_archives(files, scratch_path(spark, "warc"), "X-Number").collect()}
    bodies = dict(pages[1] + pages[2])
    assert set(found) == set(bodies)
    for number, body in bodies.items():
        row = found[number]
        assert (row.payload_bytes, row.payload_digest) == (len(body), hashlib.sha256(body).hexdigest())
        assert (row.record_type, row.refers_to) == (("revisit", 3) if number in (5, 9) else ("response", None))


def test_pages_without_a_number_are_converted(spark):
    files = spark.createDataFrame([("t1.arc", arc(1, [(None, b"one"), (-4, b"two")]))], "path string, content binary")
    found = archives.convert_archives(files, scratch_path(spark, "warc"), "X-Number").collect()
    assert {(r.item, r.payload_digest) for r in found} == {(n, hashlib.sha256(b).hexdigest()) for n, b in ((None, b"one"), (-4, b"two"))}


def test_broken_archives_are_reported():
    with pytest.raises(ValueError, match="declares"):
        list(archives.read_arc(arc(1, [(1, b"x" * 50)])[:-20]))
    with pytest.raises(ValueError, match="header line"):
        list(archives.read_arc(arc(1, []) + b"no header\n"))


def test_dates_are_completed():
    assert archives.warc_date("20200102030405") == "2020-01-02T03:04:05Z"
    assert archives.warc_date("2020") == "2020-01-01T00:00:00Z"
