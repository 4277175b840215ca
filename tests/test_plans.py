"""Shape of the physical plans that matter for large inputs."""

from __future__ import annotations

import re

from wordtally.plans import batch


def _plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_plan(spark, data_dir):
    plan = _plan(batch.top_words(spark, str(data_dir / "sf0.001")))
    # The per-section cut happens before the shuffle into the window.
    assert "WindowGroupLimit" in plan
    # No Python in the hot path; the stop list is a broadcast anti join.
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    assert "BroadcastHashJoin" in plan and "LeftAnti" in plan
    # One pass for both groupings, combined map-side.
    assert "Expand" in plan
    assert len(re.findall(r"partial_count", plan)) >= 1
    # Repeated lines are removed by a hash aggregate, not a sort aggregate.
    assert "SortAggregate" not in plan


def test_documents_scan_reads_only_needed_columns(spark, data_dir):
    df = batch.top_words_of_documents(spark, str(data_dir / "sf0.001"))
    plan = _plan(df)
    scans = re.findall(r"ReadSchema: struct<([^>]*)>", df._jdf.queryExecution().toString()) or []
    doc_scans = [s for s in scans if "text" in s]
    assert doc_scans and all(set(s.split(",")) <= {"text:string", "source:string"}
                             for s in doc_scans)
    assert "ArrowEvalPython" not in plan


def test_large_k_is_salted(spark, data_dir):
    plan = _plan(batch.top_words_large_k(spark, str(data_dir / "sf0.001")))
    assert "xxhash64" in plan


def test_current_lines_shuffle_the_text_once(spark, data_dir):
    from wordtally.sources.text import current_lines

    lines = spark.read.parquet(str(data_dir / "odd" / "text_lines.parquet"))
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        df = current_lines(lines, chunk_lines=50)
        df.write.format("noop").mode("overwrite").save()
        plan = df._jdf.queryExecution().sparkPlan().toString()
        physical = df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert "Broadcast" not in plan
    initial = physical.split("== Initial Plan ==")[-1]
    # One exchange for the versions' aggregate, one for their keys, one for the text.
    assert initial.count("Exchange hashpartitioning(file_path") == 3 and initial.count("Exchange") == 3


def test_report_program_scans_the_text_once(spark, scratch):
    from wordtally.sources.text import read_text_files

    with open(f"{scratch}/a.txt", "w") as f:
        f.write("one\n")
    assert _plan(read_text_files(spark, scratch)).count("FileScan text") == 1


def test_accounting_scans_the_lines_once(spark, data_dir):
    lines = spark.read.parquet(str(data_dir / "odd" / "text_lines.parquet"))
    plan = _plan(batch.line_accounting(lines)).split("== Initial Plan ==")[-1]
    assert plan.count("FileScan parquet") == 1
