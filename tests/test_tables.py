"""Tests for table storage: write modes, failed writes, upserts, run staging and file cleanup."""

from datetime import timedelta
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import lit

from feedloom.files import Folder
from feedloom.operators.folds import KeepLatest, SumByKey
from feedloom.session import run_concurrently, new_scratch_path, get_shared_dir
from feedloom.sinks.staging import StagedRuns
from feedloom.sinks.table import Table
from feedloom.sinks.warehouse import Warehouse
from feedloom.sources.feeds import CRM_OBJECTS
from tests.comparing import get_physical_plan, collect_sorted
from tests.made_up import april


def list_data_folders(table):
    return sorted(Path(table.folder.path).glob("data-*"))


def test_write_modes(spark, warehouse):
    table = warehouse.table("staging/numbers")
    assert table.write(spark.range(2), "fail") == 2
    assert table.write(spark.range(1), "append") == 1
    assert collect_sorted(table.read()) == [(0,), (0,), (1,)]
    with pytest.raises(FileExistsError):
        table.write(spark.range(1), "fail")
    with pytest.raises(ValueError, match="mode"):
        table.write(spark.range(1), "overwrite")
    table.write(spark.range(7, 8), "replace")
    assert collect_sorted(Table(spark, table.folder.path).read()) == [(7,)]


def test_empty_batch_writes_nothing(spark, warehouse):
    table = warehouse.table("staging/numbers")
    assert table.write(spark.range(0)) == 0
    assert not table.exists() and not list_data_folders(table)
    assert "<empty>" in get_physical_plan(table.read("id bigint"))
    with pytest.raises(FileNotFoundError):
        table.read()


def test_truncate_preserves_schema(spark, warehouse):
    table = warehouse.table("staging/numbers")
    table.write(spark.range(3))
    table.truncate()
    assert (table.read().dtypes, table.read().count()) == ([("id", "bigint")], 0)
    assert not list_data_folders(table)


def test_append_allows_new_columns_but_rejects_type_changes(spark, warehouse):
    table = warehouse.table("staging/numbers")
    table.write(spark.range(1))
    table.write(spark.sql("SELECT 'new' AS note, 1L AS id"))
    assert collect_sorted(table.read()) == [(0, None), (1, "new")]
    with pytest.raises(ValueError, match="id:bigint"):
        table.write(spark.sql("SELECT 'x' AS note, '2' AS id"))


def test_failed_write_leaves_table_unchanged(spark, warehouse):
    table = warehouse.table("curated/numbers")
    table.write(spark.range(1))
    failing_df = spark.range(9, numPartitions=3).where(
        "assert_true(id < 8, 'lost') IS NULL"
    )
    with pytest.raises(Exception, match="lost"):
        table.write(failing_df, "replace")
    assert collect_sorted(table.read()) == [(0,)]


def test_concurrent_write_conflict_fails_slower_writer(spark, warehouse, monkeypatch):
    slow_writer = warehouse.table("curated/numbers")
    original_store = slow_writer._store

    def store_with_concurrent_write(df):
        Table(spark, slow_writer.folder.path).write(spark.range(5, 6))
        return original_store(df)

    monkeypatch.setattr(slow_writer, "_store", store_with_concurrent_write)
    with pytest.raises(FileExistsError):
        slow_writer.write(spark.range(1))
    assert collect_sorted(slow_writer.read()) == [(5,)]


def test_unused_files_from_previous_runs_are_listed_but_not_deleted(spark, warehouse):
    warehouse.table("staging/numbers").write(spark.range(3))
    reopened_warehouse = Warehouse(spark, warehouse.path)
    table = reopened_warehouse.table("staging/numbers")
    (old_data_dir,) = list_data_folders(table)
    assert reopened_warehouse.unused() == []
    table.truncate()
    table.write(spark.range(1))
    assert old_data_dir.exists()
    assert [path for path in reopened_warehouse.unused() if "/data-" in path] == [
        str(old_data_dir)
    ]
    with pytest.raises(PermissionError):
        Folder(spark, table.folder.path).discard(old_data_dir.name)


def test_small_upsert_avoids_table_rewrite_and_shuffle(spark, warehouse):
    merge_strategy = KeepLatest(["id"])
    keyed_table = warehouse.keyed("curated/numbers", merge_strategy)

    def with_version(df, version):
        return merge_strategy.stamp(df.withColumn("at", lit(version)), "at")

    keyed_table.upsert(with_version(spark.range(1000), 1))
    (base_part,) = keyed_table.table.current().parts
    keyed_table.upsert(
        with_version(spark.range(999, 1001), 2).union(with_version(spark.range(1), 0))
    )
    assert [part.rows for part in keyed_table.table.current().parts] == [1000, 3]
    assert keyed_table.table.current().parts[0] == base_part
    assert "SortMergeJoin" not in get_physical_plan(keyed_table.read())
    expected = [(i, 1 if i < 999 else 2) for i in range(1001)]
    assert collect_sorted(keyed_table.read(), "id", "at") == expected

    keyed_table.upsert(with_version(spark.range(999), 0))
    assert len(keyed_table.table.current().parts) == 1
    assert collect_sorted(keyed_table.table.read(), "id", "at") == expected


def test_small_upserts_are_compacted_without_rewriting_base_part(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr("feedloom.sinks.keyed.MAX_APPENDS", 2)
    totals = warehouse.keyed("curated/totals", SumByKey(["id"]))
    for num_keys in (100, 1, 1, 2):
        totals.upsert(
            spark.range(num_keys).withColumn("count", lit(1)), label=f"{num_keys} keys"
        )
    assert [part.rows for part in totals.current().parts] == [100, 2]
    assert totals.current().label == "2 keys"
    assert collect_sorted(totals.read())[:3] == [(0, 4), (1, 2), (2, 1)]


def test_fully_retracted_totals_are_removed(spark, warehouse):
    merge_strategy = SumByKey(["key"])
    totals = warehouse.keyed("curated/totals", merge_strategy)
    df = spark.createDataFrame([("a", 2), (None, 3)], "key string, amount bigint")
    totals.upsert(df)
    totals.upsert(merge_strategy.negate(df.where("key IS NULL")))
    assert collect_sorted(totals.read()) == [("a", 2)]


def test_run_staging_is_replaced_on_retry_and_expires_after_a_day(spark, warehouse):
    runs = StagedRuns(warehouse.partitioned("staging/pages"))
    schema = "staging_name string, staged_at timestamp_ntz, page int"
    runs.stage(
        spark.createDataFrame([("a", april(1), 1), ("b", april(1, 0, 1), 2)], schema)
    )
    runs.stage(spark.createDataFrame([("a", april(1), 3)], schema))
    assert collect_sorted(runs.table.read(), "staging_name", "page") == [
        ("a", 3),
        ("b", 2),
    ]
    (expiring_path,) = [
        part.path for part in runs.table.current().parts if part.path.endswith("=a")
    ]

    runs.expire(april(1) + timedelta(days=1))
    assert runs.read("a", schema).count() == runs.read("never", schema).count() == 0
    assert collect_sorted(runs.read("b", schema), "page") == [(2,)]
    assert not runs.table.folder.exists(expiring_path)


def test_scratch_path_uses_configured_checkpoint_dir(spark):
    assert new_scratch_path(spark, "x").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_cluster_without_checkpoint_dir_raises():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_failed_job_does_not_cancel_concurrent_jobs(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(3).count())
        )
    assert results == [3]
