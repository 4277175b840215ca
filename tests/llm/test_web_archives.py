"""Archives give back exactly what was written."""

from __future__ import annotations

import gzip
import hashlib
import random
import re
from pathlib import Path

from invented import prose
from wordtally.llm.web_archives import read_captures, write_archive

SCHEMA = "page_id long, url string, html string, digest string"  # with a name the operator uses itself


def test_round_trip(spark):
    rng = random.Random(9)
    shared, short = prose(rng, 40), "tiny é"
    htmls = [None, "", short, short, shared, shared, shared, "a\r\n\r\nb" * 30, "𝒳" * 5000]
    htmls += [prose(rng, 80) for _ in range(300)]
    rows = [(i, f"http://h{i % 7}.example/p?{i}\n" if i % 5 else None, html, "x") for i, html in enumerate(htmls)]
    pages = spark.createDataFrame(rows, SCHEMA).repartition(4)
    archive = write_archive(pages)
    found = {r.page_id: r for r in read_captures(archive, pages).collect()}
    assert len(found) == len(rows)
    for i, url, html, _ in rows:
        payload, row = (html or "").encode(), found[i]
        first = 4 if html == shared else i
        assert (row.url, row.payload_bytes, row.payload_digest) == (url, len(payload), hashlib.sha256(payload).hexdigest())
        assert (row.record_type, row.refers_to) == (("response", None) if first == i else ("revisit", first))
        assert bytes(row.payload) == (payload if first == i else b"")


def test_lookup_of_captures_that_are_not_there(spark):
    pages = spark.createDataFrame([(1, "http://a.example/", "x", ""), (1, "http://a.example/", "x", "")], SCHEMA)
    wanted = spark.createDataFrame([(1, "http://b.example/"), (2, "http://a.example/")], "page_id long, url string")
    archive = write_archive(pages)
    assert read_captures(archive, wanted).collect() == []
    assert len(read_captures(archive, pages).collect()) == 2  # repeated rows each have a record
    none = pages.where("false")
    assert read_captures(write_archive(none), wanted).collect() == []


def test_archives_follow_the_standard(spark, scratch):
    """Reads the files by the rules of WARC 1.1, without the operator's own reader."""
    pages = spark.createDataFrame(
        [(1, "http://a.example/x?y=1", "<p>é</p>" * 20, ""), (2, "http://a.example/a b\né", "<p>é</p>" * 20, ""),
         (3, None, None, "")], SCHEMA)
    write_archive(pages, f"{scratch}/archive")
    records = []
    for path in Path(f"{scratch}/archive").glob("*.warc.gz"):
        data = gzip.decompress(path.read_bytes())
        while data:
            head, data = data.split(b"\r\n\r\n", 1)
            version, *lines = head.decode("ascii").split("\r\n")
            fields = dict(line.split(": ", 1) for line in lines)
            size = int(fields["Content-Length"])
            assert version == "WARC/1.1" and data[size:size + 4] == b"\r\n\r\n"
            records.append((fields, data[:size]))
            data = data[size + 4:]
    assert len(records) == 3 and len({f["WARC-Record-ID"] for f, _ in records}) == 3
    for fields, block in records:
        assert re.fullmatch(r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ", fields["WARC-Date"])
        assert re.fullmatch(r"[a-z]+:[!-~]+", fields["WARC-Target-URI"]) and '"' not in fields["WARC-Target-URI"]
        status, _, body = block.partition(b"\r\n\r\n")
        assert fields["Content-Type"].startswith("application/http") and status.startswith(b"HTTP/1.1 200 OK\r\n")
        if fields["WARC-Type"] == "response":
            assert fields["WARC-Payload-Digest"] == f"sha256:{hashlib.sha256(body).hexdigest()}"
        else:
            assert body == b"" and "WARC-Profile" in fields
