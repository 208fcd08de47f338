"""Tests for published tables: atomic commits, interrupted writes, concurrent writers and restarts."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dimledger import FAR_FUTURE, ConflictError, Table, call_load, load
from dimledger.plans.load import stage_load
from dimledger.sources.catalog import (
    UnknownTableError,
    register_parquet_table,
    create_database,
    read_table,
)
from dimledger.sources.folders import Folder, new_work_folder, scratch_folder
from dimledger.sources.tables import WriteOffset
from tests.helpers import (
    FIRST_BATCH,
    SECOND_BATCH,
    STAGING,
    STORES,
    to_multiset,
    october_date,
    staging,
    stored,
)


@pytest.fixture
def table(spark, database):
    return stored(spark, f"{database}.stores", FIRST_BATCH, STAGING)


def test_sql_readers_see_latest_release(spark, table):
    snapshot_df = table.read()
    table.append(staging(spark, SECOND_BATCH))
    assert to_multiset(spark.sql(f"SELECT * FROM {table.name}")) == to_multiset(
        FIRST_BATCH + SECOND_BATCH
    )
    table.rewrite(lambda df: df.filter("location = 'York'"))
    assert to_multiset(spark.table(table.name)) == to_multiset(SECOND_BATCH[-1:])
    assert to_multiset(snapshot_df) == to_multiset(FIRST_BATCH)


def test_publish_registers_only_new_partitions_in_catalog(spark, table, monkeypatch):
    statements, original_sql = [], spark.sql
    monkeypatch.setattr(
        spark,
        "sql",
        lambda statement: statements.append(statement) or original_sql(statement),
    )
    for _ in range(3):
        table.append(staging(spark, SECOND_BATCH))
    assert [
        statement.count("PARTITION (")
        for statement in statements
        if statement.startswith("ALTER TABLE")
    ] == [1, 1, 1]
    assert to_multiset(spark.table(table.name)) == to_multiset(
        FIRST_BATCH + SECOND_BATCH * 3
    )


def test_failed_write_leaves_table_unchanged(spark, table):
    with pytest.raises(Exception, match="disk on fire"):
        table.rewrite(lambda df: df.withColumn("value", F.raise_error("disk on fire")))
    assert (
        to_multiset(table)
        == to_multiset(spark.table(table.name))
        == to_multiset(FIRST_BATCH)
    )


def test_write_with_offset_is_idempotent(spark, table):
    for position in (0, 0, 1, 0):
        table.append(staging(spark, SECOND_BATCH), mark=WriteOffset("feed", position))
    table.rewrite(lambda df: df.limit(0), mark=WriteOffset("feed", 1))
    assert to_multiset(table) == to_multiset(FIRST_BATCH + SECOND_BATCH * 2)


def test_create_or_replace_allows_schema_change(spark, table):
    assert to_multiset(
        Table.create(spark, table.name, StructType.fromDDL(STAGING))
    ) == to_multiset(FIRST_BATCH)
    Table.create_or_replace(spark, table.name, StructType.fromDDL("id bigint")).append(
        spark.range(2)
    )
    assert to_multiset(spark.table(table.name)) == to_multiset([(0,), (1,)])


def test_writes_to_clone_do_not_modify_source(spark, database, tmp_path):
    staging(spark, FIRST_BATCH).write.parquet(str(tmp_path / "origin"))
    register_parquet_table(spark, f"{database}.origin", str(tmp_path / "origin"))
    clone = Table.clone(spark, f"{database}.copy", f"{database}.origin")
    clone.append(staging(spark, SECOND_BATCH))
    assert to_multiset(spark.table(clone.name)) == to_multiset(
        FIRST_BATCH + SECOND_BATCH
    )
    clone.rewrite(lambda df: df.limit(0))
    assert spark.table(clone.name).isEmpty()
    assert to_multiset(spark.table(f"{database}.origin")) == to_multiset(FIRST_BATCH)
    with pytest.raises(ValueError, match="no published table"):
        Table.create(spark, f"{database}.origin", StructType.fromDDL(STAGING))


def test_clone_of_published_table_is_isolated_from_source_writes(
    spark, database, table
):
    Table.clone(spark, f"{database}.copy", table.name)
    table.append(staging(spark, SECOND_BATCH))
    assert to_multiset(
        Table.clone(spark, f"{database}.copy", table.name)
    ) == to_multiset(FIRST_BATCH)


def test_copy_of_managed_table_is_isolated_from_source_writes(spark, database):
    staging(spark, FIRST_BATCH).write.saveAsTable(f"{database}.origin")
    copy = Table.copy(spark, f"{database}.copy", f"{database}.origin")
    staging(spark, SECOND_BATCH).write.insertInto(f"{database}.origin")
    assert (
        to_multiset(spark.table(copy.name))
        == to_multiset(Table.copy(spark, copy.name, f"{database}.origin"))
        == to_multiset(FIRST_BATCH)
    )


def test_accepts_catalog_qualified_table_names(spark, database, table):
    history = stored(spark, f"spark_catalog.{database}.history")
    table_names = f"spark_catalog.{table.name}", f"SPARK_CATALOG.{database}.history"
    reports = [
        call_load(spark, *table_names, ["store_id"], run_date=f"2022-10-{day}")
        for day in (26, 27, 25)
    ]
    assert [(report.return_code, report.rows_inserted) for report in reports] == [
        (0, 5),
        (0, 0),
        (-1, 0),
    ]
    assert spark.table(history.name).count() == 5


@pytest.mark.parametrize(
    ("step", "commits"), [("_register", False), ("_commit", False), ("_expose", True)]
)
def test_call_load_reports_failure_only_if_nothing_was_committed(
    spark, database, table, monkeypatch, step, commits
):
    history = stored(spark, f"{database}.history")
    original_step = getattr(Table, step)

    def fail_after_first_release(self, release, *args):
        if release.number > 1:
            raise OSError("the catalog is down")
        return original_step(self, release, *args)

    with monkeypatch.context() as patch:
        patch.setattr(Table, step, fail_after_first_release)
        report = call_load(spark, table.name, history.name, ["store_id"])
    assert "the catalog is down" in report.message
    assert (report.accepted, history.read().count()) == (commits, 5 * commits)
    assert spark.table(Table.open(spark, history.name).name).count() == 5 * commits


def test_interrupted_load_folder_is_listed_as_unpublished(spark, database):
    history = stored(spark, f"{database}.history")
    load(staging(spark, FIRST_BATCH), history, STORES, october_date(26))
    staged_load = stage_load(
        staging(spark, SECOND_BATCH), history, STORES, october_date(27)
    )
    assert history.unpublished_folders() == [staged_load.written.root.uri]


def test_open_recovers_table_without_catalog_entries(spark, database, tmp_path):
    database_path = str(tmp_path / "it's 100% odd")
    create_database(spark, f"{database}_first", database_path)
    stored(spark, f"{database}_first.stores", FIRST_BATCH, STAGING)
    create_database(spark, f"{database}_again", database_path)
    assert to_multiset(
        spark.table(Table.open(spark, f"{database}_again.stores").name)
    ) == to_multiset(FIRST_BATCH)


@pytest.mark.parametrize(
    "name", ["{}.nothing", " {}.stores", "{}.`stores`", "{}.../stores", "a.b.c.d", ""]
)
def test_rejects_unknown_or_invalid_table_names(spark, database, table, name):
    for resolve_table in (read_table, Table.open):
        with pytest.raises(UnknownTableError):
            resolve_table(spark, name.format(database))


def test_retired_folders_are_listed_but_not_removed(table):
    (original_folder,) = table.latest().folders
    table.rewrite(lambda df: df)
    (retired_folder,) = table.retired_folders()
    assert retired_folder.endswith(original_folder)
    assert Path(retired_folder.removeprefix("file:")).exists()
    assert table.retired_folders(keep_releases=2) == []


def test_exactly_one_concurrent_writer_commits_each_release(table):
    def try_publish(release) -> bool:
        try:
            table.publish(release)
        except ConflictError:
            return False
        return True

    with ThreadPoolExecutor(8) as pool:
        for _ in range(5):
            conflicting_releases = [
                table.latest().next(report={"writer": writer_id})
                for writer_id in range(8)
            ]
            committed = list(pool.map(try_publish, conflicting_releases))
            assert sum(committed) == 1
            assert table.latest().report == {"writer": committed.index(True)}


def test_concurrent_loads_do_not_lose_updates(spark, database):
    table = stored(spark, f"{database}.stores")
    with ThreadPoolExecutor(4) as pool:
        reports = list(
            pool.map(
                lambda row: load(staging(spark, [row]), table, STORES, october_date(1)),
                FIRST_BATCH[:4],
            )
        )
    assert [report.rows_inserted for report in reports] == [1] * 4
    assert to_multiset(spark.table(table.name)) == to_multiset(
        (*row, october_date(1), FAR_FUTURE, "Y") for row in FIRST_BATCH[:4]
    )


def test_load_validated_against_stale_release_cannot_publish(spark, database):
    table = stored(spark, f"{database}.stores")
    stale_load = stage_load(
        staging(spark, FIRST_BATCH), table, STORES, october_date(26)
    )
    assert spark.table(table.name).isEmpty()
    load(staging(spark, SECOND_BATCH), table, STORES, october_date(27))
    with pytest.raises(ConflictError):
        stale_load.publish()
    assert not stale_load.written.root.exists()
    assert (
        "start_after_run_date"
        in load(staging(spark, FIRST_BATCH), table, STORES, october_date(26)).message
    )


def test_scratch_folder_is_created_under_checkpoint_dir_and_removed_on_exit(spark):
    with scratch_folder(spark, "trial") as scratch:
        scratch.write_text("note", "x")
        assert scratch.uri.startswith(
            Folder.at(spark, spark.conf.get("spark.checkpoint.dir")).uri
        )
    assert not scratch.exists()


def test_work_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_work_folder(cluster_session, "trial")
