"""Web archives: exact round trips of pages, and records as other crawlers link them."""

import gzip
import hashlib
from base64 import b32encode

import pytest

from marketlens.llm.web_archive import captures, read_records, write_archives

VISIT = "id long, time string, url string, html string, request string, metadata string, kind int, _digest string"
PAGES = [None, "", "<p>One</p>", "<p>One</p>", "WARC/1.1\r\nWARC-Type: response\r\n\r\nWARC/1.0", "\r\n\r\n", "a\r\n\r\nb\n\r",
         "Übergrößen \U0001F600 \x00", "WARC/1." * 200_000, "x" * 3_000_000, "<p>One</p>", "WARC/1.", "\n"]


def digest(data):
    return b32encode(hashlib.sha1(data).digest()).decode()


def test_pages_come_back_exactly(spark, tmp_path):
    rows = [(i, "2024-01-01T00:00:00Z", None if i == 3 else f"http://a.example/{i}\r\nX: y", page, f"GET {i}", f"id: {i}", 1, "z")
            for i, page in enumerate(PAGES)]
    write_archives(spark.createDataFrame(rows + rows[:4], VISIT).repartition(3), f"{tmp_path}/a")
    found = {int(row.metadata[0].payload[4:]): row for row in captures(read_records(spark, f"{tmp_path}/a")).collect()}
    assert found.keys() == set(range(len(PAGES)))
    last = {page or "": i for i, page in enumerate(PAGES)}
    for i, page in enumerate(PAGES):
        data, row, first = (page or "").encode(), found[i], last[page or ""]
        assert bytes(row.request[0].payload) == f"GET {i}".encode() and len(row.request) == len(row.metadata) == 1
        assert row.payload_digest == digest(data)
        if i == first:
            assert (row.kind, bytes(row.payload), row.payload_bytes, row.refers_to) == ("response", data, len(data), None)
        else:
            assert (row.kind, row.refers_to, row.payload_bytes) == ("revisit", found[first].capture_id, None)


def test_empty_table(spark, tmp_path):
    write_archives(spark.createDataFrame([], VISIT), f"{tmp_path}/a")
    assert captures(read_records(spark, f"{tmp_path}/a")).count() == 0


def raw_record(kind, own, block, *links):
    """A made-up record with the given ids."""
    lines = [f"WARC-Type: {kind}", f"content-length: {len(block)}", *[f"WARC-Concurrent-To: {link}" for link in links]]
    lines += [f"WARC-Record-ID: {own}"] if own else []
    return "\r\n".join(["WARC/1.0", *lines, "", block, "", ""]).encode()


def test_records_link_either_way(spark, tmp_path):
    records = [raw_record("warcinfo", "i", "software: x"), raw_record("response", "a", "A", "b", "c"), raw_record("request", "b", "B"),
               raw_record("metadata", "c", "C"), raw_record("response", "d", "D"), raw_record("metadata", "e", "E", "f", "d"),
               raw_record("request", "f", "F", "d"), raw_record("request", "g", "G"), raw_record("metadata", "h", "H", "g"),
               raw_record("response", None, "lone")]
    for part in range(2):  # the second file repeats some records
        (tmp_path / f"{part}.warc.gz").write_bytes(b"".join(map(gzip.compress, records[part * 4:])))
    rows = captures(read_records(spark, str(tmp_path))).collect()
    nested = sorted((bytes(row.payload or b"").decode(), "".join(r.record_id for r in row.request),
                     "".join(r.record_id for r in row.metadata)) for row in rows)
    assert nested == [("", "g", "h"), ("A", "b", "c"), ("D", "f", "e"), ("lone", "", "")]


def test_cut_off_archive_is_an_error(spark, tmp_path):
    (tmp_path / "0.warc").write_bytes(raw_record("response", "a", "A" * 50)[:-20])
    with pytest.raises(Exception, match="ends within a record"):
        read_records(spark, str(tmp_path)).collect()
