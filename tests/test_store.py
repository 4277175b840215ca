"""Versioned tables: replacement, replays and stopped commits."""

from __future__ import annotations

import pytest

from wordtally.plans.stored import upsert_counts
from wordtally.sources.store import VersionedTable


def test_versioned_table_replaces_and_skips_replays(spark, scratch):
    table = VersionedTable(spark, f"{scratch}/t")
    assert table.read() is None and table.version() == 0
    table.commit(spark.createDataFrame([(1,)], "x int"), "a")
    table.commit(spark.createDataFrame([(2,), (3,)], "x int"), "b")
    table.commit(spark.createDataFrame([(9,)], "x int"), "b")
    assert table.version() == 2
    assert sorted(r["x"] for r in table.read().collect()) == [2, 3]
    assert sorted(r["x"] for r in table.read(1).collect()) == [1]
    assert table.applied_batches() == {"a", "b"}


def test_commit_goes_on_after_a_stop_before_its_record(spark, scratch, monkeypatch):
    table = VersionedTable(spark, f"{scratch}/t")
    table.commit(spark.createDataFrame([(1,)], "x int"), "a")

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:
        patch.setattr(spark, "createDataFrame", stop)  # writes the data, then stops before the record
        with pytest.raises(KeyboardInterrupt):
            table.commit(spark.range(5), "b")
    assert [r["x"] for r in table.read().collect()] == [1]
    table.commit(spark.range(2), "b")
    assert table.version() == 2 and table.read().count() == 2


def test_second_batch_of_counts_is_added_once(spark, data_dir, scratch):
    root, store = str(data_dir / "odd"), f"{scratch}/counts"
    before = {tuple(r)[:3]: r["cnt"] for r in upsert_counts(spark, root, store).collect()}
    batch = spark.createDataFrame([(True, "all", "zyzzyva", 3)], "is_total boolean, source string, word string, cnt long")
    for _ in range(2):
        after = {tuple(r)[:3]: r["cnt"] for r in upsert_counts(spark, root, store, "second", batch).collect()}
    assert after == before | {(True, "all", "zyzzyva"): 3}
