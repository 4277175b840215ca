"""The whole program over text files: files in, one ordered top-k report out.

    python -m wordtally <in> <out> [stop] [punctuation] [k]

``in`` is a file, folder or glob of text files (one section per base name),
folders inside it included,
``stop`` a stop-word file (one entry per line, taken verbatim),
``punctuation`` a delimiter file (each line trimmed; every character splits),
``k`` the entries per section (default 100).  Without the two files the
built-in English stop words and the ASCII punctuation are used.  Each
cleaning step has a switch.  The report is one text file in the folder
``out``, which must not exist yet.
"""

from __future__ import annotations

import argparse
import string

from pyspark.sql import DataFrame, SparkSession

from wordtally.operators import counting
from wordtally.operators.ranking import check_k, top_k
from wordtally.operators.report import report_lines, write_report
from wordtally.operators.tokens import WordRule, words
from wordtally.sources.counts import write_counts
from wordtally.sources.lists import (
    collect_delimiters, default_stop_words, delimiter_chars, stop_words_from_file)
from wordtally.sources.text import read_text_files


def frequency_report_of_files(spark: SparkSession, inputs: str | list[str], out: str,
                              stop: str | None = None, punctuation: str | None = None, k: int = 100,
                              counts_out: str | None = None, drop_stop_words: bool = True,
                              split_punctuation: bool = True, **cleaning) -> DataFrame:
    """Count the words of text files and write the ordered top-k report to ``out``.

    ``stop`` and ``punctuation`` are files that replace the built-in lists;
    ``drop_stop_words`` and ``split_punctuation`` switch the two steps off, and
    ``cleaning`` holds the other options of ``WordRule``.  ``counts_out``, when
    given, also keeps the full, uncut count table.  Returns the report rows.
    """
    check_k(k)
    delimiters, stop_words = (), None
    if split_punctuation:
        delimiters = string.punctuation if punctuation is None else collect_delimiters(
            delimiter_chars(spark.read.text(punctuation), "value", distinct=False))
    if drop_stop_words:
        stop_words = default_stop_words(spark) if stop is None else stop_words_from_file(spark, stop)
    rule = WordRule(delimiters=tuple(delimiters), stop_words=stop_words, **cleaning)
    counts = counting.count_words(words(read_text_files(spark, inputs, recursive=True), rule, keep=["source"]))
    if counts_out is not None:
        write_counts(counts, counts_out)
        counts = spark.read.parquet(counts_out)
    report = report_lines(top_k(counts, k))
    write_report(report, out)
    return report


def run(argv: list[str] | None = None) -> DataFrame:
    """Run the command with ``argv`` (default: the process's own arguments); returns the report rows."""
    parser = argparse.ArgumentParser(prog="wordtally", description=__doc__.splitlines()[0])
    parser.add_argument("inputs", help="text file, folder (with all folders inside) or glob")
    parser.add_argument("out", help="report folder (must not exist)")
    parser.add_argument("stop", nargs="?", help="stop-word file")
    parser.add_argument("punctuation", nargs="?", help="delimiter file")
    parser.add_argument("k", nargs="?", type=int, default=100, help="entries per section")
    parser.add_argument("--counts", help="also keep the full count table here")
    parser.add_argument("--keep-case", action="store_true", help="count words as written")
    parser.add_argument("--keep-numbers", action="store_true", help="count tokens made of digits only")
    parser.add_argument("--keep-stop-words", action="store_true", help="drop no stop words")
    parser.add_argument("--keep-punctuation", action="store_true", help="split at white space only")
    parser.add_argument("--min-length", type=int, default=3, help="shortest word, in characters")
    args = parser.parse_args(argv)
    try:
        check_k(args.k)
        WordRule(min_len=args.min_length)
    except ValueError as err:
        parser.error(str(err))
    spark = SparkSession.builder.appName("wordtally").getOrCreate()
    return frequency_report_of_files(
        spark, args.inputs, args.out, args.stop, args.punctuation, args.k, counts_out=args.counts,
        drop_stop_words=not args.keep_stop_words, split_punctuation=not args.keep_punctuation,
        min_len=args.min_length, drop_numeric=not args.keep_numbers, lowercase=not args.keep_case)


def main(argv: list[str] | None = None) -> None:
    run(argv)
