"""Jobs over stored count tables: validate, merge, check, rank, fold in new counts.

``stored_counts`` holds the count tables of many earlier runs, tagged with
``run_id``.  Exact repeated rows count once; rows with a null or
non-positive count are set aside and take no part.  Stored totals are used as
given, never rebuilt from file rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wordtally.operators import counting
from wordtally.operators.ranking import check_k, top_k
from wordtally.operators.report import report_lines, write_report
from wordtally.plans.batch import counts_of_lines
from wordtally.plans.catalog import TableFolder, scratch_path
from wordtally.sources.counts import quarantine, split_stored, total_mismatches, valid_counts
from wordtally.sources.store import VersionedTable


def _stored(spark: SparkSession, root: str) -> DataFrame:
    return TableFolder(spark, root).table("stored_counts")


def validate_stored_counts(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Stored rows that cannot be trusted, with the reason; written as a quarantine table.

    The trusted rows (deduplicated, positive counts) are what ``merge_counts``
    and ``report_from_counts`` read; ``wordtally.sources.counts.split_stored``
    gives both from one aggregation.
    """
    bad = quarantine(_stored(spark, root))
    out = out or scratch_path(spark, "quarantine")
    bad.write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def merge_counts(spark: SparkSession, root: str) -> DataFrame:
    """All runs' trusted rows added up into one count table."""
    return counting.merge_counts(valid_counts(_stored(spark, root)))


def check_total_consistency(spark: SparkSession, root: str) -> DataFrame:
    """Words whose stored total disagrees with the sum of their file rows, per run."""
    return total_mismatches(valid_counts(_stored(spark, root)))


def report_from_counts(spark: SparkSession, root: str, k: int = 100,
                       out: str | None = None, quarantine_out: str | None = None) -> DataFrame:
    """The ranking job on its own: one top-k report per run, without rereading text.

    Rows are ranked within (run, section) and laid out as in the text report;
    untrusted rows are written aside with their ``run_id``.  One report file
    per run is written below ``out`` (``run_id=<id>/``).
    """
    check_k(k)
    valid, bad = split_stored(_stored(spark, root))
    bad.write.mode("errorifexists").parquet(quarantine_out or scratch_path(spark, "quarantine"))
    ranked = top_k(valid, k, sections=["run_id", "is_total", "source"])
    report = report_lines(ranked, groups=["run_id"])
    write_report(report, out or scratch_path(spark, "reports"), groups=["run_id"])
    return report


def cumulative_counts(spark: SparkSession, root: str) -> DataFrame:
    """Stored runs merged plus the counts of the current lines as one more run."""
    stored = valid_counts(_stored(spark, root)).select(*counting.COUNT_COLUMNS)
    return counting.merge_counts(stored, counts_of_lines(spark, root))


def upsert_counts(spark: SparkSession, root: str, store: str | None = None,
                  batch_id: str = "current-lines", counts: DataFrame | None = None) -> DataFrame:
    """Fold the counts of a batch of lines into the cumulative count table.

    ``counts`` is the batch's count table and ``batch_id`` its name, new for
    each batch; by default all current lines are one batch.

    The cumulative table lives in a ``VersionedTable`` at ``store``: it is
    seeded with the merged stored runs, then replaced by a new version that
    adds the new counts.  Readers see the old or the new version, never a
    mix, and the batch id is recorded so a rerun after a stop adds nothing
    twice.
    """
    table = VersionedTable(spark, store or scratch_path(spark, "cumulative"))
    if table.version() == 0:
        table.commit(counting.merge_counts(valid_counts(_stored(spark, root))), "stored-runs")
    if not table.applied(batch_id):
        before = table.read()
        added = counts_of_lines(spark, root) if counts is None else counts
        table.commit(counting.merge_counts(before, added), batch_id)
    return table.read()


def top_words_cumulative(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    """Top k words of the cumulative count table after the current lines are folded in."""
    check_k(k)
    return top_k(cumulative_counts(spark, root), k).select(
        "is_total", "source", "word", "cnt", "rnk")


__all__ = [
    "validate_stored_counts", "merge_counts", "check_total_consistency", "report_from_counts",
    "upsert_counts", "top_words_cumulative", "cumulative_counts",
]
