"""Word-frequency analysis of large text collections on Spark.

Split text on a configurable set of characters, drop stop words, numbers and
short tokens, count words per source and over the whole collection in one
pass, and return the top words of each as a DataFrame or an ordered text
report.  Every step is a DataFrame -> DataFrame function built from Spark
expressions, so it composes with ``df.transform`` and runs unchanged from a
laptop to a cluster.
"""

from wordtally.operators.counting import count_by_source, count_corpus, count_words, merge_counts
from wordtally.operators.ranking import rank_all, report_positions, top_k
from wordtally.operators.tokens import WordRule, words
from wordtally.sources.lists import (
    collect_delimiters, delimiters_from_file, delimiters_from_table, stop_words_from_file,
    stop_words_from_table)
from wordtally.sources.text import binary_files, current_lines, lines_from_blobs, read_numbered_lines, read_text_files

__all__ = [
    "WordRule", "words", "count_words", "count_by_source", "count_corpus", "merge_counts",
    "top_k", "rank_all", "report_positions",
    "collect_delimiters", "delimiters_from_file", "delimiters_from_table",
    "stop_words_from_file", "stop_words_from_table",
    "binary_files", "current_lines", "lines_from_blobs", "read_numbered_lines",
    "read_text_files",
]
