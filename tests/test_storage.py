import shutil
from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace

import pytest

from starsmith.sources.schemas import BIGINT, INT, schema
from starsmith.storage.files import Folder
from starsmith.storage.scratch import (
    iterate_until,
    materialize,
    materialize_with_cleanup,
    get_checkpoint_dir,
    short_lived_scratch,
)
from starsmith.storage.table import Partitioning, IdempotencyKey, Table
from starsmith.warehouse import GOLD, Warehouse
from tests.support import (
    NO_BROADCAST_CONF,
    to_multiset,
    with_task_failure,
    count_scanned_files,
    list_current_files,
    create_df,
    session_settings,
)

BY_TENS = Partitioning("tens", INT, "id div 10")


@pytest.fixture(params=[None, BY_TENS], ids=["plain", "partitioned"])
def table(request, warehouse):
    return make_numbers_table(warehouse, request.param)


def make_numbers_table(warehouse, partitioning):
    return replace(
        warehouse.table(GOLD, "numbers", schema(id=BIGINT)), partitioning=partitioning
    )


def local_path(url):
    return Path(url.removeprefix("file:"))


def assert_table_has_ids(table, ids):
    """Assert that both `Table.read` and a SQL catalog read return exactly these IDs."""
    assert (
        to_multiset(table.read())
        == to_multiset(table.spark.table(table.full_name))
        == to_multiset(zip(ids))
    )


def test_new_table_is_empty_with_declared_schema(spark, table):
    table.register()
    assert (
        spark.table(table.full_name).dtypes == [("id", "bigint")] and not table.exists()
    )
    assert_table_has_ids(table, [])


def test_replace_overwrites_all_rows(spark, table):
    for ids in (range(3), range(3, 6), range(5, 25), range(0), range(2)):
        table.replace(spark.range(ids.start, ids.stop))
        assert_table_has_ids(table, ids)


def test_reader_keeps_snapshot_after_replace(spark, table):
    table.replace(spark.range(3))
    snapshot_df = table.read()
    table.replace(spark.range(20))
    assert snapshot_df.count() == 3


def test_failed_write_preserves_existing_rows(spark, table):
    table.replace(spark.range(3))
    with pytest.raises(Exception, match="planted failure"):
        table.replace(with_task_failure(spark.range(20)))
    assert_table_has_ids(table, range(3))


def test_replace_rejects_schema_mismatch(spark, table):
    with pytest.raises(Exception, match="id"):
        table.replace(create_df(spark, "id string", [("x",)]))
    with pytest.raises(Exception, match="id"):
        table.replace(spark.range(3).toDF("other"))


def test_append_applies_once_per_idempotency_key(spark, table):
    for sequence in (0, 0, 1, 0, 1):
        table.append(
            spark.range(sequence, sequence + 1), IdempotencyKey("feed", sequence)
        )
    table.append(spark.range(1), IdempotencyKey("other feed"))
    assert_table_has_ids(table, [0, 1, 0])


def test_retry_completes_interrupted_catalog_update(spark, table, monkeypatch):
    table.replace(spark.range(1))
    with monkeypatch.context() as patcher, pytest.raises(AttributeError):
        patcher.delattr("starsmith.storage.catalog.show")
        table.update(spark.range(2), receipt=IdempotencyKey("feed"))
    assert table.confirm(IdempotencyKey("feed"))
    assert_table_has_ids(table, [0, 1])


def test_failed_append_commits_nothing_and_can_be_retried(spark, table):
    table.replace(spark.range(1))
    with pytest.raises(Exception, match="planted failure"):
        table.append(with_task_failure(spark.range(20)), IdempotencyKey("feed"))
    assert_table_has_ids(table, [0])
    table.append(spark.range(1, 2), IdempotencyKey("feed"))
    assert_table_has_ids(table, [0, 1])


def test_replace_clears_idempotency_keys(spark, table):
    table.update(spark.range(2), receipt=IdempotencyKey("delivery"))
    table.append(spark.range(2), IdempotencyKey("feed"))
    assert table.includes(IdempotencyKey("delivery")) and table.includes(
        IdempotencyKey("feed")
    )
    table.replace(spark.range(1))
    assert not table.includes(IdempotencyKey("delivery")) and not table.includes(
        IdempotencyKey("feed")
    )


def test_append_does_not_update_snapshot_pointer_or_catalog(spark, table, monkeypatch):
    table.append(spark.range(1), IdempotencyKey("feed", 0))
    monkeypatch.delattr("starsmith.storage.catalog.show")
    monkeypatch.delattr(Folder, "replace_text")
    table.append(spark.range(11, 12), IdempotencyKey("feed", 1))
    assert_table_has_ids(table, [0, 11])


def test_update_rewrites_only_affected_partitions(spark, warehouse):
    table = make_numbers_table(warehouse, BY_TENS)
    table.replace(create_df(spark, "id bigint", zip([-11, 1, 11, 21, None])))
    old_files = list_current_files(table)
    affected_partitions = table.partitions_of(
        create_df(spark, "id bigint", zip([-11, 12, 21, None]))
    )
    table.update(create_df(spark, "id bigint", [(12,)]), affected_partitions)
    assert_table_has_ids(table, [1, 12])
    assert [
        local_path(file).parent.name for file in old_files & list_current_files(table)
    ] == ["tens=0"]


def test_interleaved_appends_updates_and_failed_updates_stay_consistent(
    spark, warehouse, monkeypatch
):
    table = make_numbers_table(warehouse, BY_TENS)
    table.append(create_df(spark, "id bigint", zip([1, 11, 21])))
    with monkeypatch.context() as patcher, pytest.raises(AttributeError):
        patcher.delattr(Folder, "replace_text")
        table.update(create_df(spark, "id bigint", zip([9, 19, 29])), {"0", "1", "2"})
    table.append(create_df(spark, "id bigint", zip([2, 12])))
    assert_table_has_ids(table, [1, 2, 11, 12, 21])
    table.update(create_df(spark, "id bigint", zip([13])), {"1"})
    table.append(create_df(spark, "id bigint", zip([4, 14, 34])))
    assert_table_has_ids(table, [1, 2, 4, 13, 14, 21, 34])
    table.update(spark.range(0), {"0", "3"})
    assert_table_has_ids(table, [13, 14, 21])


def test_sql_prunes_partitions_after_update(spark, warehouse):
    table = make_numbers_table(warehouse, BY_TENS)
    table.replace(spark.range(50))
    table.update(spark.range(10, 25), {"1", "2"})
    for tens, expected_count in [(0, 10), (2, 5)]:
        partition_df = spark.table(f"{table.full_name}_by_tens").where(f"tens = {tens}")
        assert (count_scanned_files(partition_df), partition_df.count()) == (
            1,
            expected_count,
        )
    assert count_scanned_files(table.read({"1"})) == 1


def test_file_count_matches_partition_count_not_task_count(spark, warehouse):
    table = make_numbers_table(warehouse, BY_TENS)
    with session_settings(spark, NO_BROADCAST_CONF):
        table.replace(spark.range(2000, numPartitions=16).selectExpr("id % 50 AS id"))
    assert len(list_current_files(table)) == 5


def test_update_does_not_overwrite_concurrent_commit(spark, table, monkeypatch):
    table.replace(spark.range(3))
    concurrent_write = table.write(spark.range(5))
    original_write = Table.write

    def write_after_concurrent_commit(self, df):
        self.replace(concurrent_write)
        return original_write(self, df)

    monkeypatch.setattr(Table, "write", write_after_concurrent_commit)
    with pytest.raises(FileExistsError):
        table.update(table.read())
    assert_table_has_ids(table, range(5))


def test_table_without_declared_schema_allows_schema_changes(spark, warehouse):
    warehouse.publish(GOLD, "report", spark.range(2))
    republished_df = warehouse.publish(
        GOLD, "report", create_df(spark, "a string", [("x",)])
    )
    assert republished_df.collect() == [("x",)]


def test_register_does_not_overwrite_managed_table(spark, table):
    spark.sql(f"CREATE DATABASE {table.listing.database}")
    spark.range(7).write.saveAsTable(table.full_name)
    with pytest.raises(Exception, match="(?i)view"):
        table.register()
    assert spark.table(table.full_name).count() == 7


def test_copied_warehouse_can_be_attached(spark, warehouse, table, tmp_path):
    table.replace(spark.range(25))
    shutil.copytree(tmp_path / "warehouse", tmp_path / "it's a copy")
    Warehouse.at(
        spark, str(tmp_path / "it's a copy"), f"copy_{warehouse.prefix}"
    ).attach()
    assert spark.table(f"copy_{table.full_name}").count() == 25


def test_replace_retains_old_data_files(spark, table):
    table.replace(spark.range(25))
    old_files = table.read().inputFiles()
    table.replace(spark.range(15))
    assert old_files and all(local_path(file).exists() for file in old_files)


def test_replace_text_overwrites_and_move_rejects_existing_target(spark, tmp_path):
    for name, text in [("a", "first"), ("a", "deuxième"), ("b", "other")]:
        Folder(spark, str(tmp_path / name)).replace_text("state", text)
    with pytest.raises(FileExistsError):
        Folder(spark, str(tmp_path / "b")).move_to(str(tmp_path / "a"))
    assert Folder(spark, str(tmp_path / "a")).read_text("state") == "deuxième"


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(5)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_scratch_cleanup_removes_only_files_created_in_scope(spark):
    existing_df = materialize(spark.range(5))
    with short_lived_scratch(spark):
        files = [local_path(file) for file in materialize(spark.range(5)).inputFiles()]
        assert files and all(file.exists() for file in files)
    assert not any(file.exists() for file in files)
    assert existing_df.count() == materialize(spark.range(5)).count() == 5


def test_materialize_with_cleanup_keeps_result_and_deletes_intermediates(spark):
    files = []

    def build_result():
        intermediate_df = materialize(spark.range(5))
        files.extend(map(local_path, intermediate_df.inputFiles()))
        return intermediate_df.where("id > 1")

    assert materialize_with_cleanup(spark, build_result).count() == 3
    assert files and not any(file.exists() for file in files)


def test_iterate_until_retains_only_initial_and_latest_checkpoints(spark):
    checkpoint_files, retained_counts = [], []

    def is_done(df):
        checkpoint_files.append(local_path(df.inputFiles()[0]))
        retained_counts.append(sum(file.exists() for file in checkpoint_files))
        return df.first().id == 4

    result_df = iterate_until(
        spark.range(1), lambda df: df.selectExpr("id + 1 AS id"), is_done
    )
    assert (result_df.collect(), retained_counts) == ([(4,)], [1, 2, 2, 2, 2])


def test_cluster_requires_shared_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=spark_context))
