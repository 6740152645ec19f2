from functools import partial
from types import SimpleNamespace

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from starkiln.operators.joins import stage_distinct_keys
from starkiln.session import run_concurrently
from starkiln.sources.compaction import compact
from starkiln.sources.extracts import create_local_dataframe
from starkiln.sources.files import Location
from starkiln.sources.keyed_table import KeyedTable
from starkiln.sources.layouts import Layout
from starkiln.sources.ledger import CommitLog, Version
from starkiln.sources.scratch import scratch_path, scratch_scope, stage
from starkiln.sources.warehouse import Warehouse
from tests.support import to_multiset, count_rows_written_since


def ids(df):
    return sorted(row.id for row in df.collect())


def assert_table_ids(table, expected_ids):
    assert (
        ids(table.read())
        == ids(table.warehouse.by_name(table.layer, table.name))
        == list(expected_ids)
    )


@pytest.fixture
def by_tens(warehouse):
    return warehouse.table("silver", "numbers", Layout("tens", F.expr("id DIV 10")))


def test_replace_overwrites_rows_and_preserves_reader_snapshot(spark, warehouse):
    table = warehouse.table("silver", "numbers")
    table.replace(spark.range(3))
    snapshot_df = table.read()
    table.replace(snapshot_df.selectExpr("id + 10 AS id", "'new' AS added"))
    assert_table_ids(table, [10, 11, 12])
    assert warehouse.by_name("silver", "numbers").columns == ["id", "added"]
    assert ids(snapshot_df) == [0, 1, 2]


def test_failed_write_leaves_table_unchanged(spark, warehouse):
    table = warehouse.table("silver", "numbers")
    table.replace(spark.range(3), load="first")
    with pytest.raises(SparkRuntimeException, match="broken feed"):
        table.replace(
            spark.range(80).selectExpr(
                "if(id < 79, id, raise_error('broken feed')) AS id"
            ),
            load="second",
        )
    assert_table_ids(table, [0, 1, 2])
    assert table.version().notes == {"load": "first"}


def test_rewrite_preserves_files_in_other_partitions(spark, by_tens):
    by_tens.replace(spark.range(30))
    original_files = by_tens.read({"0"}).inputFiles()
    assert by_tens.partitions_of(spark.range(15, 25)) == {"1", "2"}
    by_tens.rewrite({"1", "2"}, spark.range(15, 17))
    assert_table_ids(by_tens, [*range(10), 15, 16])
    assert by_tens.read({"0"}).inputFiles() == original_files
    assert by_tens.changed_partitions(by_tens.version(1), by_tens.version()) == {
        "1",
        "2",
    }


def test_first_rewrite_applies_layout_to_unpartitioned_table(spark, warehouse, by_tens):
    warehouse.table("silver", "numbers").replace(spark.range(30))
    by_tens.rewrite({"1"}, by_tens.read({"1"}).filter("id != 10"))
    assert_table_ids(by_tens, [*range(10), *range(11, 30)])
    assert ids(by_tens.read({"2"})) == list(range(20, 30))


def test_replace_with_empty_dataframe_preserves_schema(spark, warehouse, by_tens):
    by_tens.replace(spark.range(5))
    by_tens.replace(spark.range(0))
    assert_table_ids(by_tens, [])
    assert (
        by_tens.read().dtypes
        == warehouse.by_name("silver", "numbers").dtypes
        == [("id", "bigint")]
    )


@pytest.mark.parametrize(("partitioned", "folders"), [(True, 2), (False, 1)])
def test_compaction_preserves_rows_and_commit_metadata(
    spark, warehouse, by_tens, partitioned, folders
):
    table = by_tens if partitioned else warehouse.table("silver", "numbers")
    for start in (0, 4, 8):
        table.append(spark.range(start, start + 4), last=start)
    compact(table, max_folders=1)
    assert_table_ids(table, range(12))
    assert (len(table.version().folders), table.version().notes) == (
        folders,
        {"last": 8},
    )
    assert len(table.unused_folders()) == 4 - folders


def test_compaction_limits_folder_count_without_rewriting_large_folder(
    spark, warehouse
):
    table = warehouse.table("silver", "numbers")
    table.replace(spark.range(50_000))
    (large_folder,) = table.version().folders
    for row_id in range(50_000, 50_008):
        table.append(spark.range(row_id, row_id + 1, numPartitions=1))
        compact(table, max_folders=3)
        assert (
            len(table.version().folders) <= 3
            and table.version().folders[0] == large_folder
        )
    assert_table_ids(table, range(50_008))
    (backing_table,) = spark.sql(
        f"SHOW TABLES IN {warehouse.name}_silver LIKE 'numbers_files_*'"
    ).collect()
    assert (
        spark.sql(
            f"SHOW PARTITIONS {warehouse.name}_silver.{backing_table.tableName}"
        ).count()
        <= 3
    )


def test_commit_log_reads_latest_entry_regardless_of_length(spark, tmp_path):
    writer = CommitLog(Location(spark, str(tmp_path)))
    for version_number in range(1, 20):
        writer.append({"table": Version(version_number)})
        assert CommitLog(writer.folder).read()["table"].number == version_number


def test_commit_log_supports_concurrent_commits_to_different_tables(spark, tmp_path):
    def commit(table_name):
        CommitLog(Location(spark, str(tmp_path))).append({table_name: Version(1)})

    run_concurrently(spark, *[partial(commit, table_name) for table_name in "abcdefgh"])
    assert set(CommitLog(Location(spark, str(tmp_path))).read()) == set("abcdefgh")


def test_keyed_table_upsert_writes_only_changed_keys(spark, warehouse, either_route):
    def create_df(*pairs):
        return create_local_dataframe(spark, pairs, "name string, value int")

    def upsert(keys, *pairs):
        previous_version = table.version()
        table.upsert(
            create_df(*[(key, 0) for key in keys]), lambda _: create_df(*pairs)
        )
        return count_rows_written_since(table, previous_version)

    table = KeyedTable(warehouse, "silver", "pairs", "upper(name)")
    unchanged_rows = [(str(number), number) for number in range(5000)]
    table.replace(
        create_df(*unchanged_rows, ("a", 1), ("A", 1), ("b", 2), (None, 3), ("d", 4))
    )
    assert upsert("abz", ("A", 1), ("a", 1), ("b", 2)) == 0
    assert upsert(["a", "b", None, "d"], ("b", 2), ("b", 2), (None, 5), ("d", 4)) == 4
    assert upsert("be", ("b", 6), ("e", 7)) == 2
    for max_folders in (9, 2, 1):
        compact(table, max_folders)
        warehouse.attach()
        expected = to_multiset(
            [*unchanged_rows, ("b", 6), (None, 5), ("d", 4), ("e", 7)]
        )
        assert (
            to_multiset(table.read())
            == to_multiset(warehouse.by_name("silver", "pairs"))
            == expected
        )
    assert count_rows_written_since(table, Version()) == 5004
    matched_df = table.rows_of(
        stage_distinct_keys(create_df(("B", 0), (None, 0), ("a", 0)), table.key)
    )
    assert to_multiset(matched_df) == to_multiset([("b", 6), (None, 5)])
    assert "In(_digest" in matched_df._jdf.queryExecution().executedPlan().toString()


def test_reopened_warehouse_discovers_tables_without_metastore(spark, warehouse):
    warehouse.table("gold", "numbers").replace(spark.range(2))
    reopened = Warehouse(spark, warehouse.root, f"{warehouse.name}_again")
    reopened.attach()
    assert ids(spark.sql(f"SELECT * FROM {reopened.name}_gold.numbers")) == [0, 1]


def test_root_path_supports_spaces_and_quotes(spark, warehouse, tmp_path):
    table = Warehouse(spark, f"{tmp_path}/team's data", warehouse.name).table(
        "gold", "numbers"
    )
    table.replace(spark.range(2))
    assert_table_ids(table, [0, 1])


def test_missing_table_and_invalid_warehouse_name_raise_descriptive_errors(
    spark, warehouse
):
    with pytest.raises(
        FileNotFoundError, match="silver table numbers has not been loaded"
    ):
        warehouse.table("silver", "numbers").read()
    with pytest.raises(ValueError, match="plain identifier"):
        Warehouse(spark, warehouse.root, "two words")


def test_scratch_scope_deletes_only_files_staged_in_scope(spark):
    outer_df = stage(spark.range(1))
    with scratch_scope():
        scoped_dfs = run_concurrently(
            spark, lambda: stage(spark.range(1)), lambda: stage(outer_df)
        )
        files = [file for df in scoped_dfs for file in df.inputFiles()]
    assert files and not any(Location(spark, file).exists() for file in files)
    assert ids(outer_df) == [0]


def test_scratch_scope_drops_only_its_scratch_warehouses(spark, warehouse):
    with scratch_scope():
        scratch = Warehouse.scratch(spark)
        for target_warehouse in (warehouse, scratch):
            target_warehouse.table("gold", "numbers").replace(spark.range(2))
    assert not Location(
        spark, scratch.root
    ).exists() and not spark.catalog.databaseExists(f"{scratch.name}_gold")
    assert_table_ids(warehouse.table("gold", "numbers"), [0, 1])


@pytest.mark.parametrize("shared", ["hdfs://cluster.invalid/shared", None])
def test_scratch_path_on_cluster_uses_checkpoint_dir_or_raises(shared):
    # Stub the cluster session, since only its configuration is read.
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    cluster_session = SimpleNamespace(
        conf={"spark.checkpoint.dir": shared}, sparkContext=spark_context
    )
    if shared:
        assert scratch_path(cluster_session, "stage").startswith(f"{shared}/")
    else:
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            scratch_path(cluster_session, "stage")
