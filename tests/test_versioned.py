"""Tests for versioned tables and the summary loads built on them."""

import pytest
from py4j.protocol import Py4JJavaError
from pyspark import TaskContext
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from meterworks.schemas import SUMMARY_LOAD_COLUMNS
from meterworks.sources.versioned import VersionedTable
from tests.helpers import assert_rows_equal, collect_rows

COLUMNS = {"month": "int", "name": "string", "value": "int"}
INITIAL_ROWS = [(1, "a", 1), (1, None, 2), (2, "a", 3)]


@pytest.fixture
def rows(spark):
    return lambda values: spark.sql(
        f"SELECT * FROM VALUES {values} AS rows(month, name, value)"
    )


@pytest.fixture
def table(spark, rows, tmp_path):
    table = VersionedTable(spark, str(tmp_path), COLUMNS, F.col("month"))
    table.append(rows("(1, 'a', 1), (1, NULL, 2), (2, 'a', 3)"))
    return table


def test_missing_table_reads_as_empty(spark, tmp_path):
    df = VersionedTable(spark, f"{tmp_path}/absent", COLUMNS).read()
    assert df.dtypes == list(COLUMNS.items()) and df.isEmpty()


def test_upsert_overwrites_by_key_and_rewrites_only_affected_partitions(table, rows):
    unaffected_files = table.read(["2"]).inputFiles()
    for _ in range(2):
        table.upsert(rows("(1, NULL, NULL), (3, 'b', 4)"), ["month", "name"])
        assert_rows_equal(
            table.read(), [(1, "a", 1), (1, None, None), (2, "a", 3), (3, "b", 4)]
        )
    assert table.read(["2"]).inputFiles() == unaffected_files


def test_upsert_with_duplicate_keys_fails_and_leaves_table_unchanged(table, rows):
    with pytest.raises((PySparkException, Py4JJavaError), match="More than one update"):
        table.upsert(rows("(1, 'a', 7), (1, 'a', 8)"), ["month", "name"])
    assert_rows_equal(table.read(), INITIAL_ROWS)


def test_unpublished_upsert_leaves_table_unchanged(table, rows):
    staged_version = table.stage_upsert(rows("(1, 'a', 7)"), ["month", "name"])
    assert_rows_equal(table.read(), INITIAL_ROWS)
    assert (1, "a", 7) in collect_rows(table.read(version=staged_version))
    assert len(table.unused_folders()) == 1


def test_reads_have_snapshot_isolation(table, rows):
    snapshot = table.read()
    table.overwrite(rows("(5, 'z', 0)"))
    assert_rows_equal(snapshot, INITIAL_ROWS)
    assert_rows_equal(table.read(), [(5, "z", 0)])


def test_publish_rejects_stale_version(table, rows):
    stale_version = table.stage(rows("(1, 'b', 7)"))
    table.append(rows("(1, 'c', 8)"))
    with pytest.raises(FileExistsError):
        table.publish(stale_version)


def test_current_returns_latest_version(spark, table, tmp_path):
    commit = (tmp_path / "commits" / "0000000001.json").read_text()
    for version in range(2, 20):
        (tmp_path / "commits" / f"{version:010d}.json").write_text(
            commit.replace('"number": 1', f'"number": {version}')
        )
        assert VersionedTable(spark, str(tmp_path), COLUMNS).current().number == version
    assert table.current().number == 19


def test_task_retries_do_not_write_duplicates(spark, tmp_path):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("This failure is made up for the test.")

    table = VersionedTable(spark, str(tmp_path), {"id": "bigint"}, F.col("id") % 2)
    table.append(
        spark.range(100, numPartitions=2).mapInArrow(fail_first_attempt, "id bigint")
    )
    assert_rows_equal(table.read(), [(i,) for i in range(100)])
