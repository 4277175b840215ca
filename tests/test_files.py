"""Reading raw files: the text-file reader and the raw-bytes decoder."""

from __future__ import annotations

import gzip
import os
import re

from wordtally.sources.text import lines_from_blobs, read_numbered_lines


def python_lines(path: str, content: bytes) -> list[str]:
    """Plain Python statement of the reader duties, used as a brute-force check."""
    if path.endswith(".gz"):
        content = gzip.decompress(content)
    text = content.decode("utf-8", errors="replace")
    if text.startswith("﻿"):
        text = text[1:]
    if text == "":
        return []
    for end in ("\r\n", "\r", "\n"):
        if text.endswith(end):
            text = text[: -len(end)]
            break
    return text.replace("\r\n", "\n").replace("\r", "\n").split("\n")


def _expected(rows):
    out = []
    for path, content in rows:
        name = path.rsplit("/", 1)[-1]
        if name.startswith(("_", ".")):
            continue
        out += [(name, path, i + 1, t) for i, t in enumerate(python_lines(path, content))]
    return sorted(out)


def test_blobs_match_python_reader(spark, data_dir):
    for folder in ("sf0.001", "odd"):
        blobs = spark.read.parquet(str(data_dir / folder / "file_blobs.parquet"))
        got = sorted(tuple(r) for r in lines_from_blobs(blobs).collect())
        expected = _expected([(r["file_path"], bytes(r["content"])) for r in blobs.collect()])
        assert got == expected


# Made-up file contents for the test: odd names, line ends, a byte-order
# mark, an invalid byte, gzip, and hidden or marker files.
FILES = {
    "my_a.txt": b"alpha beta\n",
    "a b+c%.txt": b"x\ry\r\nz\n\nw",
    "all": b"\xef\xbb\xbfbom line\nbad \xff byte\n",
    "z.txt.gz": gzip.compress(b"zipped one\nzipped two\n"),
    "empty.txt": b"",
    "_h.txt": b"hidden\n",
    ".d": b"dot\n",
}


def _stage(folder: str, files: dict[str, bytes]) -> None:
    os.makedirs(folder, exist_ok=True)
    for name, content in files.items():
        with open(os.path.join(folder, name), "wb") as fh:
            fh.write(content)


def test_text_file_reader(spark, scratch):
    folder = os.path.join(scratch, "in")
    _stage(folder, FILES)
    got = sorted((r["source"], r["line_no"], r["text"]) for r in read_numbered_lines(spark, folder).collect())
    expected = sorted((name, i + 1, t) for name, content in FILES.items()
                      if not name.startswith(("_", "."))
                      for i, t in enumerate(python_lines(name, content)))
    assert got == expected


def test_text_file_reader_same_base_name_shares_section(spark, scratch):
    _stage(os.path.join(scratch, "x"), {"a.txt": b"one\n"})
    _stage(os.path.join(scratch, "y"), {"a.txt": b"two\nthree\n"})
    rows = read_numbered_lines(spark, [os.path.join(scratch, "x"), os.path.join(scratch, "y")]).collect()
    assert {r["source"] for r in rows} == {"a.txt"}
    assert sorted(r["text"] for r in rows) == ["one", "three", "two"]


def test_line_numbers_across_splits(spark, scratch):
    folder = os.path.join(scratch, "big")
    lines = [f"line {i}" for i in range(20000)]
    _stage(folder, {"big.txt": ("\n".join(lines) + "\n").encode()})
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16384")
    try:
        got = read_numbered_lines(spark, folder).select("line_no", "text").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert sorted((r["line_no"], r["text"]) for r in got) == [(i + 1, t) for i, t in enumerate(lines)]


def test_written_files_are_read_back_from_nested_folders(spark, scratch):
    from wordtally.sources.text import write_files

    rows = [(f"/deep/{i}/{name}", content) for i in range(3) for name, content in FILES.items()]
    write_files(spark.createDataFrame(rows, "file_path string, content binary"), f"{scratch}/inbox")
    found = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(f"{scratch}/inbox").collect()
    visible = [path for path, content in rows if content and not path.rsplit("/", 1)[-1].startswith(("_", "."))]
    assert len(found) == len(visible)  # Spark lists neither hidden nor empty files
    for path, content in rows:
        with open(f"{scratch}/inbox{path}", "rb") as f:
            assert f.read() == content
