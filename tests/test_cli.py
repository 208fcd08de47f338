"""End-to-end CLI tests, from input files to a history table. The malformed input is synthetic."""

import json
from itertools import count

import pytest

from dimledger import FAR_FUTURE, Table
from dimledger.cli import main
from tests.helpers import FIRST_BATCH, to_multiset, october_date, staging

COLUMNS_DDL = "store_id varchar(5), location varchar(100), value bigint"


@pytest.fixture
def run(database, tmp_path, capsys):
    """Return a CLI runner that reuses the test's tables under a new database name per call to simulate a restart."""
    session_ids = count()

    def run_command(*args: str) -> tuple[int, list[dict]]:
        db_name = f"{database}_{next(session_ids)}"
        exit_code = main(
            [
                "--database",
                db_name,
                str(tmp_path / "tables"),
                *(arg.format(db=db_name) for arg in args),
            ]
        )
        return exit_code, [
            json.loads(line) for line in capsys.readouterr().out.splitlines()
        ]

    return run_command


@pytest.fixture
def files(tmp_path):
    (tmp_path / "files").mkdir()
    lines = [
        "Store_ID,Location,Value",
        *(",".join(map(str, row)) for row in FIRST_BATCH),
        "TOOLONG,York,1",
    ]
    (tmp_path / "files" / "stores.csv").write_text("\n".join(lines))
    return tmp_path / "files"


def test_stage_create_load_and_log(spark, database, run, files):
    stage_result = run("stage", str(files), "{db}.staging", "--columns", COLUMNS_DDL)
    assert stage_result == (0, [{"rows_staged": 5, "lines_rejected": 1}])
    assert (
        run("stage", str(files), "{db}.staging", "--columns", COLUMNS_DDL)
        == stage_result
    )
    assert run("create", "{db}.stores", "--columns", COLUMNS_DDL) == (0, [])

    load_args = ("load", "{db}.staging", "{db}.stores", "--keys", "store_id")
    exit_code, (report,) = run(*load_args, "--run-date", "2022-10-26")
    assert (exit_code, report["rows_inserted"]) == (0, 5)
    expected = [(*row, october_date(26), FAR_FUTURE, "Y") for row in FIRST_BATCH]
    assert to_multiset(
        spark.table(Table.open(spark, f"{database}.stores").name)
    ) == to_multiset(expected)

    exit_code, (rejection_report,) = run(*load_args, "--open-end", "null")
    assert (exit_code, rejection_report["return_code"]) == (1, -1)
    assert [entry["message"] for entry in run("log", "{db}.stores")[1]] == [
        report["message"]
    ]


def test_missing_directory_or_corrupt_file_does_not_truncate_staging_table(
    spark, database, run, files
):
    run("stage", str(files), "{db}.staging", "--columns", COLUMNS_DDL)
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        run("stage", str(files / "typo"), "{db}.staging", "--columns", COLUMNS_DDL)
    (files / "cut_off.csv.gz").write_bytes(b"not gzip")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        run("stage", str(files), "{db}.staging", "--columns", COLUMNS_DDL)
    assert to_multiset(Table.open(spark, f"{database}.staging")) == to_multiset(
        FIRST_BATCH
    )


def test_parquet_path_is_allowed_as_source_but_not_target(spark, run, tmp_path):
    staging(spark, FIRST_BATCH).write.parquet(str(tmp_path / "export"))
    run("create", "{db}.stores", "--columns", COLUMNS_DDL, "--flag", "")
    load_args = (
        "--parquet",
        "{db}.export",
        str(tmp_path / "export"),
        "load",
        "--keys",
        "store_id",
        "--",
    )
    assert run(*load_args, "{db}.export", "{db}.stores")[1][0]["rows_inserted"] == 5
    with pytest.raises(SystemExit):
        run(*load_args, "{db}.stores", "{db}.export")
