"""Web archives: an exact round trip, shared payloads, and records damaged on purpose."""

from __future__ import annotations

import hashlib

import pytest

from openitems.llm import web_archives


def test_round_trip(spark, tmp_path):
    # Pages made up for the test.
    body = "<p>é page %d</p>\r\n\r\n" * 90
    html = {1: body, 2: body, 3: "short", 4: "short", 5: None, 6: "", 7: "x" * 1000, 8: "x" * 999,
            9: "x" * 999, 10: "y" * 3_000_000, **{i: f"{body}{i}" for i in range(20, 60)}, 70: body}
    rows = [(i, None if i == 3 else f"https://example.org/{i}\r\nX: y", h, "extra") for i, h in html.items()]
    rows += [(70, "u", body, "repeated"), (None, "u", body, "no id")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, refers_to string")
    archives = web_archives.write_archives(pages.repartition(3), str(tmp_path))
    assert archives.groupBy().sum("records").first()[0] == len(rows)
    got = web_archives.read_archives(archives).collect()
    assert len(got) == len(rows)
    assert {r.problem for r in got} == {None}
    for r in got:
        text = (body if r.page_id is None else html[r.page_id]) or ""
        assert r.payload_bytes == len(text.encode())
        assert r.payload_digest == hashlib.sha1(text.encode()).hexdigest()
        revisit = r.page_id in (1, 2, None)
        assert r.refers_to == (70 if revisit else None)
        assert r.record_type == ("revisit" if revisit else "response")
        assert r.payload == (None if revisit else text.encode())


def test_empty_table(spark, tmp_path):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert web_archives.read_archives(web_archives.write_archives(pages, str(tmp_path))).collect() == []


@pytest.mark.parametrize("change, problem", [
    ((b"WARC/1.1", b"HTML/5.0"), "not a WARC record"), ((b"Content-Length: 5", b"Content-Length: 4"), "wrong payload length"),
    ((b"hello", b"jello"), "wrong payload digest"), ((b"", b""), None)])
def test_damaged_records(change, problem):
    digest = hashlib.sha1(b"hello").hexdigest()
    record = web_archives._record(1, "u", b"hello", digest, None, "2020-01-01T00:00:00Z")
    found = web_archives._parsed(record.replace(*change) if change[0] else record)["problem"]
    assert found == problem or found.startswith(problem)
