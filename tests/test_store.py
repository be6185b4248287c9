"""Tests for atomic multi-table publishing and the shared checkpoint directory."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.builders import closes, collect_sorted_rows
from troygram.runtime import CHECKPOINT_SETTING, materialize, run_concurrently
from troygram.sources.store import BY_YEAR, Store, Table

PLAIN = Table("plain")
YEARS = Table("years", BY_YEAR)
DAY = ["price_date", "symbol"]


@pytest.fixture
def two_years(spark):
    return closes(spark, {"AU": [1, 2]}, first="2023-12-31")


@pytest.fixture
def store(spark, root, two_years):
    writer = Store(spark, root)
    writer.replace(PLAIN, two_years)
    writer.replace(YEARS, two_years)
    writer.publish(as_of="2024-01-01")
    return Store(spark, root)


def prices(store, table):
    return [price for (price,) in collect_sorted_rows(store.read(table), "close_usd")]


def test_opening_missing_store_does_not_create_directory(spark, root):
    with pytest.raises(LookupError, match="has no table plain"):
        Store(spark, root).read(PLAIN)
    assert not Path(root).exists()


def test_publish_is_atomic_and_readers_keep_their_snapshot(spark, root, store):
    reader = Store(spark, root)
    store.replace(PLAIN, store.read(PLAIN).where("close_usd = 1"))
    store.append(YEARS, closes(spark, {"AG": [3]}))
    assert (
        prices(Store(spark, root), PLAIN) == prices(Store(spark, root), YEARS) == [1, 2]
    )

    store.publish()
    latest = Store(spark, root)
    assert (prices(latest, PLAIN), prices(latest, YEARS)) == ([1], [1, 2, 3])
    assert latest.notes == {"as_of": "2024-01-01"}
    assert prices(reader, PLAIN) == [1, 2]


def test_concurrent_publish_fails_for_second_writer(spark, root, store):
    Store(spark, root).publish()
    with pytest.raises(FileExistsError):
        store.publish()


@pytest.mark.parametrize("table", [PLAIN, YEARS])
def test_upsert_overwrites_and_append_new_skips_existing_keys(spark, store, table):
    store.upsert(table, closes(spark, {"AU": [20, 30]}), DAY)
    assert prices(store, table) == [1, 20, 30]
    store.append_new(table, closes(spark, {"AU": [0, 0, 40]}), DAY)
    assert prices(store, table) == [1, 20, 30, 40]


def test_merge_writes_only_affected_rows(spark, store):
    store.append(YEARS, closes(spark, {"AG": [3, 4]}))
    dirs_before = set(store.folders(YEARS))
    store.merge(
        YEARS, closes(spark, {"AU": [9]}), DAY, lambda df: df.where("close_usd > 5")
    )
    assert prices(store, YEARS) == [1, 3, 4, 9]
    assert spark.read.parquet(*set(store.folders(YEARS)) - dirs_before).count() == 1


@pytest.mark.parametrize("table", [PLAIN, YEARS])
def test_latest_patch_takes_precedence_and_compaction_preserves_rows(
    spark, root, store, table
):
    store.upsert(table, closes(spark, {"AU": [20, 30]}), DAY)
    changes = closes(spark, {"AU": [0, 0, 31]}, first="2023-12-31")
    store.upsert(table, changes, DAY, deleted=F.expr("close_usd = 0"))
    store.append(table, closes(spark, {"AU": [22]}))
    store.publish()
    reopened = Store(spark, root)
    assert prices(reopened, table) == [22, 31]
    assert reopened.compact(table) and not reopened.compact(table)
    assert prices(reopened, table) == [22, 31]
    assert spark.read.parquet(*reopened.folders(table)).count() == 2


def test_store_opens_latest_version(spark, root):
    for version in range(1, 19):
        Store(spark, root).publish(last=version)
        assert Store(spark, root).notes == {"last": version}


def test_replace_partitions_rewrites_only_affected_partitions(spark, store):
    unaffected_dirs = store.folders(YEARS, [2023])
    affected_dirs = store.folders(YEARS, [2024])
    store.replace_partitions(YEARS, closes(spark, {"AU": [9]}))
    assert prices(store, YEARS) == [1, 9]
    assert store.folders(YEARS, [2023]) == unaffected_dirs
    assert store.unlisted_folders(YEARS) == affected_dirs
    assert store.unlisted_folders(PLAIN) == []


def test_added_column_is_null_in_existing_rows(spark, store):
    store.append(PLAIN, closes(spark, {"AG": [3]}).selectExpr("'checked' AS note", "*"))
    assert collect_sorted_rows(store.read(PLAIN), "note") == [
        (None,),
        (None,),
        ("checked",),
    ]


def test_append_rejects_mismatched_partitioning(store, two_years):
    with pytest.raises(ValueError, match="holds"):
        store.append(Table(PLAIN.name, BY_YEAR), two_years)


def test_materialize_writes_to_shared_checkpoint_directory(spark, two_years):
    materialized_df = materialize(two_years, "test")
    assert collect_sorted_rows(materialized_df) == collect_sorted_rows(two_years)
    assert all(
        spark.conf.get(CHECKPOINT_SETTING) in path
        for path in materialized_df.inputFiles()
    )


def test_run_concurrently_preserves_result_order_and_propagates_errors(spark):
    assert run_concurrently(spark, spark.range(3).count, spark.range(1).count) == [3, 1]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(3).count, lambda: 1 / 0)
