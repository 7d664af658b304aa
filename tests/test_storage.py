"""Tests that stored tables commit atomically, preserve unaffected files, and delete only files they own."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from tests.support.compare import assert_same_rows
from tests.support.rows import day
from tests.support.work import measured
from tillhouse.session import default_settings, create_local_df
from tillhouse.storage import files
from tillhouse.storage.catalog import Catalog
from tillhouse.storage.dated import (
    DatePartitionedTable,
    PartitionGranularity,
    find_overlapping_periods,
)
from tillhouse.storage.keyed import HashPartitionedTable
from tillhouse.storage.scratch import create_run_folder, get_shared_root, staged
from tillhouse.storage.table import StoredTable


@pytest.fixture
def dated(spark):
    def create_df(*rows):
        return create_local_df(
            spark,
            [(row_id, dt_str and day(dt_str)) for row_id, dt_str in rows],
            "id long, dt date",
        )

    return create_df


def ids(df):
    return sorted(row.id for row in df.collect())


def test_self_overwrite_does_not_affect_existing_readers(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    table.overwrite(spark.range(3))
    snapshot_df = table.read()
    table.overwrite(snapshot_df.where("id > 0"))
    assert ids(table.read()) == [1, 2]
    assert ids(snapshot_df) == ids(table.read(version=1)) == [0, 1, 2]


def test_failed_write_leaves_rows_and_state_unchanged(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    table.overwrite(spark.range(3), position=1)
    with pytest.raises(PySparkException, match="disk full"):
        table.overwrite(
            spark.range(8).selectExpr("if(id = 7, raise_error('disk full'), id) AS id"),
            position=2,
        )
    reopened = StoredTable(spark, str(tmp_path))
    assert (ids(reopened.read()), reopened.state) == ([0, 1, 2], {"position": 1})


def test_reader_sees_commits_from_another_table_instance(spark, tmp_path):
    reader = StoredTable(spark, str(tmp_path))
    writer = StoredTable(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        reader.read()
    writer.append(spark.range(1))
    writer.append(spark.range(1))
    assert (reader.version, ids(reader.read())) == (2, [0, 0])


def test_commit_file_cannot_be_overwritten(spark, tmp_path):
    path = f"{tmp_path}/1.json"
    files.create_json(spark, path, "first")
    with pytest.raises(FileExistsError):
        files.create_json(spark, path, "second")
    assert files.read_json(spark, path) == "first"


def test_replace_partitions_preserves_files_in_other_partitions(spark, tmp_path, dated):
    table = StoredTable(spark, str(tmp_path), partition_by="dt")
    table.overwrite(dated((1, "2025-08-01"), (2, "2025-08-02"), (3, None)))
    unaffected_file = (
        table.read_partitions(["2025-08-01"]).selectExpr("input_file_name()").first()[0]
    )

    table.replace_partitions(dated((4, "2025-08-02")), ["2025-08-02", None])

    assert ids(table.read()) == [1, 4]
    assert unaffected_file in table.read().inputFiles()
    assert table.partitions_changed_since(1) == {"2025-08-02", None}
    assert len(table.unreferenced_folders()) == 2


def test_partition_granularity_can_change_from_month_to_day(spark, tmp_path, dated):
    monthly_table = DatePartitionedTable(
        spark, str(tmp_path), "dt", PartitionGranularity.MONTH
    )
    monthly_table.overwrite(
        dated((1, "2025-08-31"), (2, "2025-09-01"), (3, "2025-09-02"), (4, None))
    )
    table = DatePartitionedTable(spark, str(tmp_path), "dt", PartitionGranularity.DAY)
    table.append(dated((5, "2025-09-02"), (6, "2025-10-01")))

    assert table.partitions() == {
        "2025-08",
        "2025-09",
        None,
        "2025-09-02",
        "2025-10-01",
    }
    assert table.read().columns == ["id", "dt"]
    assert ids(table.read_periods(["2025-09-02", None])) == [3, 4, 5]
    assert ids(table.read_periods(["2025-09"])) == [2, 3, 5]
    assert ids(table.read_since(day("2025-09-02"))) == [3, 5, 6]


def test_periods_overlap_only_if_they_share_a_day():
    assert find_overlapping_periods(
        ["2025-09", "2025-09-01", "2025-09-02", None], ["2025-09-02"]
    ) == {"2025-09", "2025-09-02"}


@pytest.mark.parametrize("partition_by", [None, "dt"])
def test_compaction_preserves_rows_and_reduces_folder_count(
    spark, tmp_path, dated, partition_by, monkeypatch
):
    monkeypatch.setattr("tillhouse.storage.table.FOLDERS_PER_MERGE", 3)
    table = StoredTable(spark, str(tmp_path), partition_by)
    for i in range(10):
        table.append(dated((i, "2025-08-01" if i else None)), position=i)
        table.compact()
    reopened = StoredTable(spark, str(tmp_path), partition_by)
    assert (ids(reopened.read()), reopened.state) == (list(range(10)), {"position": 9})
    assert len({Path(file).parent for file in reopened.read().inputFiles()}) == 2


@pytest.mark.parametrize("partition_by", [None, "dt"])
def test_rows_are_written_in_table_sort_order(spark, tmp_path, dated, partition_by):
    table = StoredTable(spark, str(tmp_path), partition_by, sort_by=["id"])
    table.overwrite(dated(*((i * 7 % 20, "2025-08-01") for i in range(20))).coalesce(1))
    assert [row.id for row in table.read().collect()] == list(range(20))


def test_compaction_fully_rewrites_only_the_fragmented_partition(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("tillhouse.storage.table.FOLDERS_PER_MERGE", 2)
    table = HashPartitionedTable(spark, str(tmp_path), "id")
    table.append(spark.range(100))
    files_before = set(table.read().inputFiles())
    for _ in range(2):
        table.append(spark.range(7, 8))
        table.compact(lambda df: df.distinct())
    files_after = set(table.read().inputFiles())
    assert ids(table.read()) == list(range(100))
    assert (
        len(files_before - files_after)
        == len(files_after - files_before)
        == 1
        < len(files_after)
    )


def test_key_lookup_avoids_full_scan(spark, tmp_path):
    table = HashPartitionedTable(spark, f"{tmp_path}/table", "id")
    table.append(spark.range(400_000, numPartitions=1))
    with measured(spark, tmp_path / "log") as metrics:
        assert ids(table.lookup(spark.range(7, 9))) == [7, 8]
    assert metrics.rows_read < 100_000


@pytest.mark.parametrize("count", [0, 2])
def test_published_view_matches_table_rows_and_schema(spark, tmp_path, count):
    table = StoredTable(spark, f"{tmp_path}/o'neill & co", partition_by="is_even")
    table.overwrite(spark.range(count).selectExpr("id % 2 = 0 AS is_even", "id"))
    view = spark.table(
        Catalog.private_to(create_run_folder(spark, "views")).publish(
            "gold", "numbers", table.select_sql()
        )
    )
    assert view.dtypes == table.read().dtypes
    assert_same_rows(view, table.read())


def test_run_folder_rejects_deletes_outside_its_path(spark, tmp_path):
    run_folder = files.OwnedFolder(spark, str(tmp_path), "run")
    for outside_path in (
        str(tmp_path),
        run_folder / "..",
        f"{run_folder.path}_sibling",
    ):
        with pytest.raises(PermissionError):
            run_folder.remove(outside_path)
    run_folder.remove(run_folder.path)
    assert not any(tmp_path.iterdir())


def test_staged_data_is_written_to_checkpoint_dir_and_removed_on_exit(spark):
    with staged(spark.range(1)) as staged_df:
        file = Path.from_uri(staged_df.inputFiles()[0])
        assert file.exists() and file.is_relative_to(
            spark.conf.get("spark.checkpoint.dir")
        )
    assert not file.exists()


def test_get_shared_root_raises_on_cluster_without_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_root(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_default_settings_preserve_explicit_config_and_are_unset_on_exit(spark):
    configured_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.files.maxRecordsPerFile"
    with default_settings(spark, {configured_key: "1", unset_key: "5"}):
        assert (spark.conf.get(configured_key), spark.conf.get(unset_key)) == ("8", "5")
    assert (spark.conf.get(configured_key), spark.conf.get(unset_key, None)) == (
        "8",
        None,
    )
