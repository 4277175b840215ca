"""Each batch job against its reference SQL in DuckDB, on small and odd tables."""

from __future__ import annotations

import pytest

from tests.conftest import duck, rows_of
from wordtally.plans import batch, lists, reference_sql, stored

JOBS = {
    "current_lines": batch.current_lines,
    "tokenize_lines": batch.tokenize_lines,
    "count_words": batch.count_words,
    "count_by_source": batch.count_by_source,
    "count_corpus": batch.count_corpus,
    "top_words": batch.top_words,
    "top_words_large_k": batch.top_words_large_k,
    "rank_words": batch.rank_words,
    "sort_counts": batch.sort_counts,
    "frequency_report": batch.frequency_report,
    "section_sizes": batch.section_sizes,
    "word_source_spread": batch.word_source_spread,
    "top_phrases": batch.top_phrases,
    "spelling_variants": batch.spelling_variants,
    "stop_list_audit": batch.stop_list_audit,
    "input_accounting": batch.input_accounting,
    "rewrite_count_deltas": batch.rewrite_count_deltas,
    "scan_stop_words": lists.scan_stop_words,
    "scan_delimiters": lists.scan_delimiters,
    "merge_counts": stored.merge_counts,
    "validate_stored_counts": stored.validate_stored_counts,
    "check_total_consistency": stored.check_total_consistency,
    "report_from_counts": stored.report_from_counts,
    "upsert_counts": stored.upsert_counts,
    "top_words_cumulative": stored.top_words_cumulative,
    "top_words_by_file_path": batch.top_words_by_file_path,
    "top_words_of_documents": batch.top_words_of_documents,
    "top_words_by_language": batch.top_words_by_language,
    "top_words_options": batch.top_words_options,
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_reference_sql(spark, data_dir, folder, name):
    root = str(data_dir / folder)
    got = JOBS[name](spark, root)
    expected = duck(root).execute(getattr(reference_sql, name.upper() + "_SQL")).fetchall()
    assert rows_of(got.collect()) == rows_of(expected)


def test_columns_are_typed_as_declared(spark, data_dir):
    root = str(data_dir / "sf0.001")
    assert batch.top_words(spark, root).dtypes == [
        ("is_total", "boolean"), ("source", "string"), ("word", "string"), ("cnt", "bigint"),
        ("rnk", "bigint")]
    assert batch.frequency_report(spark, root).dtypes == [
        ("is_total", "boolean"), ("source", "string"), ("pos", "bigint"), ("line", "string")]


def test_current_lines_with_files_in_chunks(spark, data_dir):
    from wordtally.sources.text import current_lines

    root = str(data_dir / "odd")
    lines = spark.read.parquet(f"{root}/text_lines.parquet")
    split = current_lines(lines, chunk_lines=50)
    plain = current_lines(lines)
    assert rows_of(split.collect()) == rows_of(plain.collect())
    expected = duck(root).execute(reference_sql.CURRENT_LINES_SQL).fetchall()
    assert rows_of(split.collect()) == rows_of(expected)


def test_rewrite_deltas_with_files_in_chunks(spark, data_dir):
    root = str(data_dir / "odd")
    got = batch.rewrite_count_deltas(spark, root, chunk_lines=20)
    expected = duck(root).execute(reference_sql.REWRITE_COUNT_DELTAS_SQL).fetchall()
    assert rows_of(got.collect()) == rows_of(expected)


def test_distinctive_words_match_reference_sql(spark, data_dir):
    root = str(data_dir / "odd")
    got = {tuple(r[c] for c in ("source", "word", "cnt", "n_sources", "rnk")): r["score"]
           for r in batch.distinctive_words(spark, root).collect()}
    expected = {(source, word, cnt, n, rnk): score for source, word, cnt, n, score, rnk
                in duck(root).execute(reference_sql.DISTINCTIVE_WORDS_SQL).fetchall()}
    assert got.keys() == expected.keys()
    assert all(abs(got[row] - expected[row]) < 1e-9 for row in expected)
