"""Test loads into tables created with plain SQL DDL."""

import pytest

from dimledger import FAR_FUTURE, ConflictError, Table, call_load, load
from dimledger.plans.load import stage_load
from dimledger.sources.folders import Folder
from dimledger.sources.plain_tables import open_target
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
from tests.test_load import EXPECTED_AFTER_FULL_REFRESH, EXPECTED_AFTER_INITIAL_LOAD

BUSINESS_COLUMNS_DDL = "store_id varchar(5), location varchar(100), value integer"
AUDIT_COLUMNS_DDL = "start_date date, end_date date, active_flag char(1)"


def test_call_load_supports_tables_created_with_ddl(spark, database):
    source = f"{database}.STAGING".upper()
    target = f"{database}.STORES".upper()
    spark.sql(f"CREATE TABLE {source} ({BUSINESS_COLUMNS_DDL}) USING parquet")
    spark.sql(
        f"CREATE TABLE {target} ({BUSINESS_COLUMNS_DDL}, {AUDIT_COLUMNS_DDL}) USING parquet"
    )
    staging(spark, FIRST_BATCH).write.insertInto(source)

    load_args = (
        ["store_id"],
        "start_date",
        "end_date",
        "active_flag",
        "DELTA",
        "2022-10-26",
        "9999-12-31",
    )
    assert [
        call_load(spark, source, target, *load_args).rows_inserted for _ in range(2)
    ] == [5, 0]
    assert to_multiset(spark.table(target)) == to_multiset(
        (*row, october_date(26), FAR_FUTURE, "Y") for row in FIRST_BATCH
    )


@pytest.fixture
def name(spark, database, tmp_path):
    location = tmp_path / "100% odd" / "stores"
    columns_ddl = f"{BUSINESS_COLUMNS_DDL}, {AUDIT_COLUMNS_DDL}".replace(
        "integer", "bigint"
    )
    spark.sql(
        f"CREATE TABLE {database}.stores ({columns_ddl}) USING parquet LOCATION '{location}'"
    )
    return f"{database}.stores"


def test_old_files_are_retained_and_stale_load_raises_conflict(spark, name, tmp_path):
    load(
        staging(spark, FIRST_BATCH), open_target(spark, name), STORES, october_date(26)
    )
    stale_load = stage_load(
        staging(spark, []), open_target(spark, name), STORES, october_date(27), "full"
    )
    assert (
        load(
            staging(spark, SECOND_BATCH),
            open_target(spark, name),
            STORES,
            october_date(28),
        ).rows_inserted
        == 3
    )
    with pytest.raises(ConflictError):
        stale_load.publish()
    assert spark.table(name).count() == 8
    assert len(list((tmp_path / "100% odd").glob("stores-*"))) == 2


def test_varchar_length_is_enforced_in_table_and_clone(spark, database, name):
    for target in (
        open_target(spark, name),
        Table.clone(spark, f"{database}.copy", name),
    ):
        with pytest.raises(Exception, match="store_id exceeds 5 characters"):
            load(
                staging(spark, [("TOOLONG", "York", 1)]),
                target,
                STORES,
                october_date(26),
            )
        assert spark.table(target.name).isEmpty()


PARTITIONED_ORC_CLAUSE = "USING orc PARTITIONED BY (active_flag)"


def create(spark, database, layout: str) -> str:
    spark.sql(
        f"CREATE TABLE {database}.stores ({BUSINESS_COLUMNS_DDL}, {AUDIT_COLUMNS_DDL}) {layout}"
    )
    return f"spark_catalog.{database}.stores"


def read_versions(spark, table_name: str):
    return to_multiset(
        spark.table(table_name).select("store_id", "location", "value", *STORES.audit)
    )


@pytest.mark.parametrize(
    "layout",
    [
        "USING orc",
        "USING parquet CLUSTERED BY (store_id) INTO 2 BUCKETS",
        "USING parquet PARTITIONED BY (end_date, location) LOCATION '{}/100% odd'",
        f"{PARTITIONED_ORC_CLAUSE} CLUSTERED BY (store_id) SORTED BY (start_date) INTO 3 BUCKETS",
    ],
)
def test_accepted_and_rejected_loads_preserve_table_layout(
    spark, database, tmp_path, layout
):
    def get_table_ddl() -> str:
        return (
            spark.sql(f"SHOW CREATE TABLE {table_name}")
            .first()[0]
            .partition("LOCATION")[0]
        )

    table_name = create(spark, database, layout.format(tmp_path))
    original_ddl = get_table_ddl()
    runs = [(FIRST_BATCH, 26), (SECOND_BATCH, 27), (FIRST_BATCH, 25)]
    reports = [
        load(
            staging(spark, rows),
            open_target(spark, table_name),
            STORES,
            october_date(day),
            "full",
        )
        for rows, day in runs
    ]
    assert [report.return_code for report in reports] == [0, 0, -1]
    assert read_versions(spark.newSession(), table_name) == to_multiset(
        EXPECTED_AFTER_FULL_REFRESH
    )
    assert (
        spark.table(table_name)
        .filter("store_id = 'B0001' and active_flag = 'Y'")
        .count()
        == 1
    )
    assert get_table_ddl() == original_ddl


@pytest.mark.parametrize("layout", ["USING parquet", PARTITIONED_ORC_CLAUSE])
def test_load_does_not_overwrite_concurrent_insert(spark, database, layout):
    table_name = create(spark, database, layout)
    staged_load = stage_load(
        staging(spark, FIRST_BATCH),
        open_target(spark, table_name),
        STORES,
        october_date(26),
    )
    spark.sql(f"INSERT INTO {table_name} VALUES ('Z0001', 'Hull', 1, NULL, NULL, 'Y')")
    with pytest.raises(ConflictError):
        staged_load.publish()
    assert read_versions(spark, table_name) == to_multiset(
        [("Z0001", "Hull", 1, None, None, "Y")]
    )


@pytest.mark.parametrize("fault", [OSError, KeyboardInterrupt])
def test_interrupted_directory_swap_is_rolled_back(spark, database, monkeypatch, fault):
    table_name = create(spark, database, PARTITIONED_ORC_CLAUSE)
    original_move_to = Folder.move_to
    load(
        staging(spark, FIRST_BATCH),
        open_target(spark, table_name),
        STORES,
        october_date(26),
    )
    staged_load = stage_load(
        staging(spark, []),
        open_target(spark, table_name),
        STORES,
        october_date(27),
        "full",
    )

    def failing_move_to(folder, target):
        if folder.uri == staged_load.written.root.uri:
            raise fault
        original_move_to(folder, target)

    with monkeypatch.context() as patch, pytest.raises(fault):
        patch.setattr(Folder, "move_to", failing_move_to)
        staged_load.publish()
    if fault is KeyboardInterrupt:
        open_target(spark, table_name)
    assert read_versions(spark, table_name) == to_multiset(EXPECTED_AFTER_INITIAL_LOAD)
    assert (
        load(
            staging(spark, []),
            open_target(spark, table_name),
            STORES,
            october_date(27),
            "full",
        ).rows_updated
        == 5
    )
    assert to_multiset(spark.sql(f"SHOW PARTITIONS {table_name}")) == to_multiset(
        [("active_flag=N",)]
    )


def test_unsupported_layouts_are_rejected_by_target_layout_rule(
    spark, database, tmp_path
):
    source = stored(spark, f"{database}.staging", FIRST_BATCH, STAGING)
    partitioned_table = create(spark, database, PARTITIONED_ORC_CLAUSE)
    spark.sql(
        f"ALTER TABLE {partitioned_table} ADD PARTITION (active_flag = 'Y') LOCATION '{tmp_path}/elsewhere'"
    )
    spark.sql(
        f"CREATE TABLE {database}.text ({BUSINESS_COLUMNS_DDL}, {AUDIT_COLUMNS_DDL}) USING csv"
    )
    for target in (partitioned_table, f"{database}.text"):
        spark.sql(f"INSERT INTO {target} VALUES ('Z0001', 'Hull', 1, NULL, NULL, 'Y')")
        assert call_load(spark, source.name, target, ["store_id"]).message.startswith(
            "target_layout"
        )
        assert spark.table(target).count() == 1


def test_char_columns_are_padded_so_reruns_are_idempotent(spark, database):
    columns_ddl = (
        f"store_id char(8), location char(20), value bigint, {AUDIT_COLUMNS_DDL}"
    )
    spark.sql(f"CREATE TABLE {database}.plain ({columns_ddl}) USING parquet")
    for target in (
        open_target(spark, f"{database}.plain"),
        stored(spark, f"{database}.published", schema=columns_ddl),
    ):
        reports = [
            load(staging(spark, SECOND_BATCH), target, STORES, october_date(day))
            for day in (26, 27)
        ]
        assert [report.rows_inserted for report in reports] == [5, 0]
