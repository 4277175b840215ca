"""Jobs on a few made-up rows, with the expected rows worked out by hand."""

from __future__ import annotations

import datetime
import glob

import pytest

from wordtally.plans import batch, stored
from wordtally.plans.program import main

OLD, NEW = datetime.datetime(2026, 1, 1), datetime.datetime(2026, 1, 2)
# Made up for the test: a rewritten file, a repeated row, a hidden file and a null text.
LINES = [
    ("/x/a.txt", OLD, 1, "king and queen", OLD),
    ("/x/a.txt", NEW, 1, "king queen the tower", NEW),
    ("/x/a.txt", NEW, 1, "king queen the tower", NEW),
    ("/x/a.txt", NEW, 2, "queen, tower", NEW),
    ("/x/b.txt", OLD, 1, "the king", OLD),
    ("/x/b.txt", OLD, 2, None, OLD),
    ("/x/_c.txt", OLD, 1, "hidden king", OLD),
]
STORED = [
    (1, False, "a", "king", 2), (1, False, "a", "king", 2), (1, False, "b", "king", 1), (1, True, "all", "king", 4),
    (1, False, "a", "owl", None), (2, False, "a", "king", 5), (2, True, "all", "king", 5),
    (2, False, "a", "fox", -3),
]


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))

    def write(name, rows, schema):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")

    lines = "file_path string, file_modified_at timestamp, line_no long, text string, ingested_at timestamp"
    write("text_lines", LINES, lines)
    write("revised_lines", [("/y/b.txt", OLD, 1, "old words", OLD), ("/y/b.txt", NEW, 1, "the 12", NEW)], lines)
    write("stop_entries", [(1, "english", 1, "the"), (2, "english", 2, "and"), (3, "english", 3, "The ")],
          "entry_id long, list_name string, line_no long, entry string")
    write("delimiter_lines", [(1, "ascii", 1, ",.")], "line_id long, list_name string, line_no long, line string")
    write("stored_counts", STORED, "run_id long, is_total boolean, source string, word string, cnt long")
    blobs = "file_path string, modified_at timestamp, size_bytes long, content binary"
    write("file_blobs", [("/x/a.txt", OLD, 9, bytearray(b"replaced\n")), ("/x/b.txt", OLD, 9, bytearray(b"owl\r\n\r\nfox owl owl"))],
          blobs)
    write("large_files", [("/x/a.txt", OLD, 9, bytearray(b"fox\rthe owl\r"))], blobs)
    return folder


def _rows(df, *columns):
    return sorted(tuple(r) for r in df.select(*columns).collect())


def test_every_line_is_accounted_for(spark, root):
    got = _rows(batch.input_accounting(spark, root), "file_path", "file_modified_at", "status", "delivered", "repeated",
                "used_lines", "null_lines")
    assert got == [("/x/_c.txt", OLD, "hidden", 1, 0, 0, 0), ("/x/a.txt", OLD, "superseded", 1, 0, 0, 0),
                   ("/x/a.txt", NEW, "current", 3, 1, 2, 0), ("/x/b.txt", OLD, "current", 2, 0, 2, 1)]


def test_rewritten_file_changes_counts(spark, root):
    got = _rows(batch.rewrite_count_deltas(spark, root), "is_total", "source", "word", "delta")
    assert got == [(False, "a.txt", "queen", 1), (False, "a.txt", "tower", 2),
                   (True, "all", "queen", 1), (True, "all", "tower", 2)]


def test_stop_entries_that_never_match_show_zero(spark, root):
    assert _rows(batch.stop_list_audit(spark, root), "entry", "removed") == [("The ", 0), ("and", 0), ("the", 2)]


def test_dropped_words_break_phrases(spark, root):
    got = _rows(batch.top_phrases(spark, root), "is_total", "source", "first_word", "second_word", "cnt", "rnk")
    assert got == [(False, "a.txt", "king", "queen", 1, 1), (False, "a.txt", "queen", "tower", 1, 2),
                   (True, "all", "king", "queen", 1, 1), (True, "all", "queen", "tower", 1, 2)]


def test_words_of_every_section_are_least_distinctive(spark, root):
    got = _rows(batch.distinctive_words(spark, root), "source", "rnk", "word", "cnt", "n_sources")
    assert got == [("a.txt", 1, "queen", 2, 1), ("a.txt", 2, "tower", 2, 1), ("a.txt", 3, "king", 1, 2),
                   ("b.txt", 1, "king", 1, 2)]


def test_report_file_is_read_back_line_by_line(spark, root):
    got = _rows(batch.frequency_report_file(spark, root), "line_number", "text")
    assert got == list(enumerate([
        "a.txt\t", "1:queen,2\t", "2:tower,2\t", "3:king,1\t", "-" * 15 + "\t", "b.txt\t", "1:king,1\t",
        "-" * 15 + "\t", "all\t", "1:king,2\t", "2:queen,2\t", "3:tower,2\t"], 1))


def test_untrusted_rows_are_set_aside(spark, root):
    got = {tuple(r) for r in stored.validate_stored_counts(spark, root).collect()}
    assert got == {(1, False, "a", "king", 2, "repeated_row", 2), (1, False, "a", "owl", None, "null_count", 1),
                   (2, False, "a", "fox", -3, "non_positive_count", 1)}


def test_totals_that_disagree_with_their_files(spark, root):
    got = _rows(stored.check_total_consistency(spark, root), "run_id", "word", "total_cnt", "file_sum")
    assert got == [(1, "king", 4, 3)]


def test_one_report_file_for_each_run(spark, root, scratch):
    stored.report_from_counts(spark, root, out=f"{scratch}/reports", quarantine_out=f"{scratch}/aside").collect()
    expected = {1: ["a", "1:king,2", "-" * 15, "b", "1:king,1", "-" * 15, "all", "1:king,4"],
                2: ["a", "1:king,5", "-" * 15, "all", "1:king,5"]}
    for run, lines in expected.items():
        [path] = glob.glob(f"{scratch}/reports/run_id={run}/*.txt")
        with open(path, encoding="utf-8") as f:
            assert f.read() == "".join(f"{line}\t\n" for line in lines)
    assert spark.read.parquet(f"{scratch}/aside").count() == 3


def test_current_lines_are_folded_in_once(spark, root, scratch):
    expected = [(False, "a", "king", 7), (False, "a.txt", "king", 1), (False, "a.txt", "queen", 2),
                (False, "a.txt", "tower", 2), (False, "b", "king", 1), (False, "b.txt", "king", 1),
                (True, "all", "king", 11), (True, "all", "queen", 2), (True, "all", "tower", 2)]
    for _ in range(2):
        table = stored.upsert_counts(spark, root, store=f"{scratch}/store")
        assert _rows(table, "is_total", "source", "word", "cnt") == expected


def test_program_runs_with_input_and_output_only(spark, scratch):
    with open(f"{scratch}/in.txt", "w", encoding="utf-8") as f:
        f.write("The King, the king 1599 ox\n")

    def report(out, *switches):
        main([f"{scratch}/in.txt", f"{scratch}/{out}", *switches])
        [path] = glob.glob(f"{scratch}/{out}/*.txt")
        with open(path, encoding="utf-8") as f:
            return f.read().replace("\t\n", "\n").split("-" * 15)[0].split("\n")[1:-1]

    assert report("plain") == ["1:king,2"]
    assert report("open", "--keep-case", "--keep-numbers", "--keep-stop-words", "--keep-punctuation",
                  "--min-length", "0") == ["1:1599,1", "2:King,,1", "3:The,1", "4:king,1", "5:ox,1", "6:the,1"]
    with pytest.raises(SystemExit):
        main([f"{scratch}/in.txt"])
