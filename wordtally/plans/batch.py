"""Word-frequency jobs over a folder of tables.

Each job takes ``(spark, root)`` — ``root`` is a folder laid out as described
in ``wordtally.plans.catalog`` — plus keyword parameters, and returns a lazy
DataFrame.  Jobs that the program stores (count tables, reports) also write
them, to a fresh folder below ``spark.checkpoint.dir`` unless a path is given.

Defaults: stop list ``english``, delimiter list
``ascii`` (the 32 ASCII punctuation characters), ``k = 100``.
"""

from __future__ import annotations

import string

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wordtally.functions.words import base_name, is_hidden_name
from wordtally.operators import counting
from wordtally.operators.associations import associations, near_pairs
from wordtally.operators.counting import section_column
from wordtally.operators.ranking import check_k, materialize, rank_all, report_positions, top_k
from wordtally.operators.report import report_lines, write_report
from wordtally.operators.search import search
from wordtally.operators.similarity import similar_sources
from wordtally.operators.spelling import spelling_variants as find_variants
from wordtally.operators.tokens import WordRule, passes_shape_tests, phrases, split_tokens, words
from wordtally.plans.catalog import TableFolder, scratch_path
from wordtally.sources.counts import read_counts, write_counts
from wordtally.sources.lists import default_stop_words
from wordtally.sources.text import CHUNK_LINES, chunked, keep_versions, read_numbered_lines
from wordtally.sources.text import current_lines as reduce_to_current

LINE_KEYS = ["source", "file_path", "line_no"]


def current_lines(spark: SparkSession, root: str) -> DataFrame:
    """Newest version of each visible file, each line once, tagged with its section."""
    return reduce_to_current(TableFolder(spark, root).text_lines())


def tokenize_lines(spark: SparkSession, root: str, stop: str = "english",
                   delimiters: str = "ascii") -> DataFrame:
    """Kept, lower-cased words of the current lines: one row per kept token."""
    tables = TableFolder(spark, root)
    return words(reduce_to_current(tables.text_lines()), tables.rule(stop, delimiters),
                 keep=LINE_KEYS)


def _corpus_words(spark: SparkSession, root: str, rule: WordRule | None = None) -> DataFrame:
    tables = TableFolder(spark, root)
    rule = rule or tables.rule()
    return words(reduce_to_current(tables.text_lines()), rule, keep=["source"])


def counts_of_lines(spark: SparkSession, root: str) -> DataFrame:
    """Full count table of the current lines (not stored)."""
    return counting.count_words(_corpus_words(spark, root))


def count_words(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The counting job: text lines to the full, uncut count table, stored.

    Writes the table as Parquet (an existing location is an error) and
    returns it as read back with its declared types.  Any failing stage
    raises.
    """
    out = out or scratch_path(spark, "counts")
    write_counts(counts_of_lines(spark, root), out)
    return read_counts(spark, out)


def count_by_source(spark: SparkSession, root: str) -> DataFrame:
    """Occurrences of each word in each section, uncut: ``source, word, cnt``."""
    return counting.count_by_source(_corpus_words(spark, root))


def count_corpus(spark: SparkSession, root: str) -> DataFrame:
    """The full vocabulary with corpus counts: ``word, cnt``."""
    return counting.count_corpus(_corpus_words(spark, root))


def top_words(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    """Top k words of each section and of the whole corpus, ranked by count then word."""
    check_k(k)
    return top_k(counts_of_lines(spark, root), k).select(
        "is_total", "source", "word", "cnt", "rnk")


def top_words_large_k(spark: SparkSession, root: str, k: int = 5000) -> DataFrame:
    """Top words with a cut large enough that the total holds most of the vocabulary."""
    return top_words(spark, root, k)


def rank_words(spark: SparkSession, root: str) -> DataFrame:
    """Every word of every section with its rank; no cut."""
    return rank_all(counts_of_lines(spark, root)).select(
        "is_total", "source", "word", "cnt", "rnk")


def sort_counts(spark: SparkSession, root: str) -> DataFrame:
    """All counts in report order with the order carried as ``pos``."""
    return report_positions(counts_of_lines(spark, root)).select(
        "is_total", "source", "word", "cnt", "pos")


def frequency_report(spark: SparkSession, root: str, k: int = 100,
                     stop: str | None = "english", delimiters: str | None = "ascii",
                     out: str | None = None) -> DataFrame:
    """The whole program: lines and two side lists in, one ordered report out.

    Writes one text file (lines in report order, each ending TAB LF) to
    ``out``, refusing an existing location, and returns the report rows.
    """
    check_k(k)
    if stop is None or delimiters is None:
        raise ValueError("frequency_report needs a stop list and a delimiter list")
    tables = TableFolder(spark, root)
    counts = counting.count_words(words(reduce_to_current(tables.text_lines()),
                               tables.rule(stop, delimiters), keep=["source"]))
    report = report_lines(top_k(counts, k))
    write_report(report, out or scratch_path(spark, "report"))
    return report


def top_words_by_file_path(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    """Top words with one section per full file path instead of per base name."""
    check_k(k)
    tables = TableFolder(spark, root)
    lines = reduce_to_current(tables.text_lines()).withColumn("source", F.col("file_path"))
    counts = counting.count_words(words(lines, tables.rule(), keep=["source"]))
    return top_k(counts, k).select("is_total", "source", "word", "cnt", "rnk")


def top_words_of_table(df: DataFrame, rule: WordRule, group: str, text: str,
                       k: int = 100, partitions: int | None = None) -> DataFrame:
    """Top words of any table with a group column and a text column.

    Rows with equal group share a section; a null group forms ``(null)``.
    ``partitions`` deals the rows anew before the text is split, for a table
    stored in fewer row groups than there are cores.
    """
    check_k(k)
    docs = df.select(section_column(group).alias("source"), F.col(text).alias("text"))
    if partitions is not None:
        docs = docs.repartition(partitions)
    return top_k(counting.count_words(words(docs, rule, keep=["source"])), k).select(
        "is_total", "source", "word", "cnt", "rnk")


def top_words_of_documents(spark: SparkSession, root: str, k: int = 100,
                           partitions: int | None = None) -> DataFrame:
    """Top words per ``source`` of the ``documents`` table (multilingual stop list)."""
    tables = TableFolder(spark, root)
    return top_words_of_table(tables.table("documents"), tables.rule("multilingual"),
                              "source", "text", k, partitions)


def top_words_by_language(spark: SparkSession, root: str, k: int = 100,
                          partitions: int | None = None) -> DataFrame:
    """Top words per ``lang`` of the ``documents`` table, with language as the section."""
    tables = TableFolder(spark, root)
    return top_words_of_table(tables.table("documents"), tables.rule("multilingual"),
                              "lang", "text", k, partitions)


def top_words_options(spark: SparkSession, root: str, k: int = 20, lowercase: bool = False,
                      drop_numeric: bool = False, min_len: int = 1, stop: str | None = "minimal",
                      delimiters: str = "unicode") -> DataFrame:
    """Top words with each cleaning step set or switched off by the caller.

    Parameters are checked before any data is read.
    """
    check_k(k)
    rule_args = dict(min_len=min_len, drop_numeric=drop_numeric, lowercase=lowercase)
    WordRule(**rule_args)  # validates min_len up front
    tables = TableFolder(spark, root)
    rule = tables.rule(stop, delimiters, **rule_args)
    counts = counting.count_words(words(reduce_to_current(tables.text_lines()), rule, keep=["source"]))
    return top_k(counts, k).select("is_total", "source", "word", "cnt", "rnk")


def default_rule(spark: SparkSession) -> WordRule:
    """Built-in lists: Spark's English stop words and ASCII punctuation."""
    return WordRule(delimiters=tuple(string.punctuation), stop_words=default_stop_words(spark))


def top_words_defaults(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    """Top words when the caller gives no stop list or delimiter list."""
    check_k(k)
    lines = reduce_to_current(TableFolder(spark, root).text_lines())
    counts = counting.count_words(words(lines, default_rule(spark), keep=["source"]))
    return top_k(counts, k).select("is_total", "source", "word", "cnt", "rnk")


def section_sizes(spark: SparkSession, root: str) -> DataFrame:
    """Kept tokens and distinct words per section and overall."""
    return counting.section_sizes(counts_of_lines(spark, root))


def word_source_spread(spark: SparkSession, root: str) -> DataFrame:
    """For each word, the number of file sections holding it and its corpus count."""
    return counting.word_source_spread(counting.count_by_source(_corpus_words(spark, root)))


def _scored_words(spark: SparkSession, root: str) -> DataFrame:
    """Counts per section with a score: the count times ln(sections / sections that have the word)."""
    counts = materialize(counting.count_by_source(_corpus_words(spark, root)))
    sections = counts.select(F.countDistinct("source")).scalar()
    n_sources = counts.groupBy("word").agg(F.count(F.lit(1)).alias("n_sources"))
    return counts.join(n_sources, "word").select(
        "source", "word", "cnt", "n_sources",
        (F.col("cnt") * F.log(sections / F.col("n_sources"))).alias("score"))


def distinctive_words(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    """The ``k`` words that set each section apart: frequent in it, rare in the other sections.

    A word scores its count times ln(sections / sections that have the word),
    so a word of every section scores 0.  Ranked by score to six decimals, then word.
    """
    check_k(k)
    return top_k(_scored_words(spark, root), k, ["source"],
                 order=[F.round("score", 6).desc(), F.col("word").asc()])


def similar_files(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """For each section the ``k`` others most like it in their choice of words.

    Words weigh as in ``distinctive_words``, so those of every section don't count.
    """
    check_k(k)
    return similar_sources(_scored_words(spark, root), k)


def word_associations(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """For each word the ``k`` words that stand near it most often, given how frequent both are."""
    check_k(k)
    tables = TableFolder(spark, root)
    line = ["file_path", "line_no"]
    kept = words(reduce_to_current(tables.text_lines()), tables.rule(), keep=line, at="at")
    return associations(near_pairs(kept, line), k)


def top_phrases(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    """Top ``k`` two-word phrases of each section and of the whole corpus."""
    check_k(k)
    tables = TableFolder(spark, root)
    found = phrases(reduce_to_current(tables.text_lines()), tables.rule(), keep=["source"])
    pair = ["first_word", "second_word"]
    grouped = (found.groupingSets([["source", *pair], pair], "source", *pair)
               .agg(F.count(F.lit(1)).alias("cnt"), F.grouping("source").alias("_g")))
    is_total = F.col("_g") == 1
    counts = grouped.select(
        is_total.alias("is_total"),
        F.when(is_total, F.lit(counting.TOTAL_SOURCE)).otherwise(F.col("source")).alias("source"), *pair, "cnt")
    return top_k(counts, k, order=[F.col("cnt").desc(), *[F.col(w).asc() for w in pair]])


def frequency_report_file(spark: SparkSession, root: str, k: int = 100, out: str | None = None) -> DataFrame:
    """Write the report over ``text_lines`` and ``revised_lines`` and read the file back.

    Each table is reduced to its current lines on its own.  Returns the lines
    that the written file holds: ``line_number, text``.
    """
    check_k(k)
    tables = TableFolder(spark, root)
    lines = reduce_to_current(tables.text_lines()).unionByName(reduce_to_current(tables.table("revised_lines")))
    counts = counting.count_words(words(lines, tables.rule(), keep=["source"]))
    out = out or scratch_path(spark, "report")
    write_report(report_lines(top_k(counts, k)), out)
    return read_numbered_lines(spark, out, line_end="\n").select(F.col("line_no").alias("line_number"), "text")


def stop_list_audit(spark: SparkSession, root: str, stop: str = "english",
                    delimiters: str = "ascii") -> DataFrame:
    """How many tokens each stop entry removed; 0 exposes entries that never match.

    Tokens that pass the length and digit tests are semi-joined with the
    stop list (broadcast by Spark when it is small) before counting, so only
    matching tokens reach the aggregate.
    """
    tables = TableFolder(spark, root)
    rule = tables.rule(None, delimiters)
    entries = tables.stop_words(stop)
    tokens = (split_tokens(reduce_to_current(tables.text_lines()), rule, keep=[])
              .where(passes_shape_tests(rule))
              .select(F.lower("token").alias("entry")))
    hits = (tokens.join(entries.select(F.col("word").alias("entry")), "entry", "left_semi")
            .groupBy("entry").agg(F.count(F.lit(1)).alias("removed")))
    return (entries.select(F.col("word").alias("entry")).join(hits, "entry", "left")
            .select("entry", F.coalesce("removed", F.lit(0)).cast("long").alias("removed")))


def line_accounting(lines: DataFrame) -> DataFrame:
    """Account for every delivered line: used, or skipped as hidden, superseded or repeated.

    One row per (file_path, file_modified_at).
    """
    per_row = lines.groupBy("file_path", "file_modified_at", "line_no").agg(
        F.count(F.lit(1)).alias("_copies"), F.max(F.col("text").isNull().cast("int")).alias("_null"))
    per_version = per_row.groupBy("file_path", "file_modified_at").agg(
        F.sum("_copies").cast("long").alias("delivered"),
        F.count(F.lit(1)).cast("long").alias("_distinct"),
        F.sum("_null").cast("long").alias("null_lines"))
    newest = F.max("file_modified_at").over(Window.partitionBy("file_path"))
    status = (F.when(is_hidden_name(base_name("file_path")), "hidden")
              .when(F.col("file_modified_at") < F.col("_newest"), "superseded")
              .otherwise("current"))
    return (per_version.withColumn("_newest", newest).withColumn("status", status)
            .select("file_path", "file_modified_at", "status", "delivered",
                    (F.col("delivered") - F.col("_distinct")).alias("repeated"),
                    F.when(F.col("status") == "current", F.col("_distinct"))
                    .otherwise(F.lit(0)).cast("long").alias("used_lines"),
                    "null_lines"))


def input_accounting(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """``line_accounting`` of the delivered lines, written as a table (``out``, or a fresh folder)."""
    out = out or scratch_path(spark, "input_accounting")
    line_accounting(TableFolder(spark, root).text_lines()).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def rewrite_count_deltas(spark: SparkSession, root: str, stop: str = "english",
                         delimiters: str = "ascii", chunk_lines: int = CHUNK_LINES) -> DataFrame:
    """Change in word counts caused by files rewritten since their previous version.

    For each path with two or more versions, the newest version counts +1
    per word occurrence and the version just before it -1.  Rows are summed
    per (source, word) and per word over all sections; zero changes are
    dropped.  Previous counts plus delta give the newest counts.
    """
    tables = TableFolder(spark, root)
    lines = chunked(tables.text_lines().select("file_path", "file_modified_at", "line_no", "text")
                    .where(~is_hidden_name(base_name("file_path"))), chunk_lines)
    versions = lines.groupBy("file_path", "file_modified_at").agg(F.max("_chunk").alias("_last"))
    newest_first = Window.partitionBy("file_path").orderBy(F.col("file_modified_at").desc())
    pair = (versions.withColumn("_v", F.row_number().over(newest_first))
            .where(F.col("_v") <= 2)
            .withColumn("_k", F.count(F.lit(1)).over(Window.partitionBy("file_path")))
            .where(F.col("_k") == 2)
            .select("file_path", "file_modified_at", "_last",
                    F.when(F.col("_v") == 1, F.lit(1)).otherwise(F.lit(-1)).alias("_sign")))
    signed = (keep_versions(lines, pair, how="inner").distinct()
              .withColumn("source", base_name("file_path")))
    kept = words(signed, tables.rule(stop, delimiters), keep=["source", "_sign"])
    grouped = (kept.groupingSets([["source", "word"], ["word"]], "source", "word")
               .agg(F.sum("_sign").cast("long").alias("delta"), F.grouping("source").alias("_g")))
    return grouped.where(F.col("delta") != 0).select(
        (F.col("_g") == 1).alias("is_total"),
        F.when(F.col("_g") == 1, F.lit("all")).otherwise(F.col("source")).alias("source"),
        "word", "delta")


def spelling_variants(spark: SparkSession, root: str) -> DataFrame:
    """Words that are probably misspelt, each with the frequent word it was probably meant to be."""
    counts = count_words(spark, root)  # stored, as the vocabulary is read several times
    return find_variants(counts.where("is_total"))


def search_files(spark: SparkSession, root: str, k: int = 10, counts: str | None = None) -> DataFrame:
    """The ``k`` files that fit each file's name best, the name taken as a search request.

    ``counts`` is a stored count table to search in, so that later requests need
    no text to be counted; by default the current lines are counted and stored.
    """
    check_k(k)
    tables = TableFolder(spark, root)
    table = count_words(spark, root) if counts is None else read_counts(spark, counts)
    # Every visible file has current lines, so its name needs no look at them.
    names = (tables.text_lines().where(~is_hidden_name(base_name("file_path")))
             .select(base_name("file_path").alias("source")).distinct())
    requests = words(names.select(F.col("source").alias("request"), F.col("source").alias("text")), tables.rule(),
                     keep=["request"])
    return search(table.where("not is_total"), requests, k)
