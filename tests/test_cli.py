"""End-to-end tests that run the CLI commands in the order a user would."""

import pyarrow as pa
import pytest

from meterworks import cli
from tests import awkward_tables
from tests.helpers import create_dataframe, message, to_parquet_bytes, payload, trip


@pytest.fixture
def command(spark, tmp_path, monkeypatch):
    """Run a command line, expanding ``@`` to the test's temporary directory, and return its exit status."""
    monkeypatch.setattr(cli, "build_session", lambda name: spark)
    return lambda command_line: cli.main(
        command_line.replace("@", f"{tmp_path}/").split()
    )


@pytest.fixture
def rows_from(spark, tmp_path, command):
    """Run a command, assert that it succeeds and return the row count of its result."""

    def run_and_count_rows(command_line):
        result_dir = f"result-{len(list(tmp_path.glob('result-*')))}"
        assert command(f"--save-to @{result_dir} {command_line}") == 0
        return spark.read.parquet(f"{tmp_path}/{result_dir}").count()

    return run_and_count_rows


def test_trip_ingestion_and_summary_commands(spark, tmp_path, rows_from):
    csv_line = b"1,2019-01-10 10:00:00,2019-01-10 10:10:00,1" + b"," * 14
    for file_format, content in {
        "csv": csv_line,
        "parquet": to_parquet_bytes(pa.table({"VendorID": [1, 2]})),
    }.items():
        partition_dir = tmp_path / file_format / "year=2019/month=01"
        partition_dir.mkdir(parents=True)
        (partition_dir / "trips").write_bytes(content)
    create_dataframe(
        spark, "summary_loads", awkward_tables.summary_loads()
    ).write.parquet(f"{tmp_path}/loads")

    assert rows_from("inventory --source @parquet --year 2019") == 12
    assert rows_from("audit-files --source @parquet") == 18
    assert (
        rows_from(
            "land-trip-files --source @parquet --destination @raw --rejects @unreadable"
        )
        == 2
    )
    assert rows_from("refile-trips --source @raw --destination @refiled") == 1
    assert rows_from("register-warehouse --source @raw") == 1
    assert rows_from("load-summary-database --source @raw --year 2019") == 1
    assert rows_from("load-database-gated --source @raw --year 2019") == 2
    ranges = "--ranges 2019-01-01/2019-01-02,2019-01-01/2020-01-01"
    assert (
        rows_from(
            f"document-job --source @raw --year 2019 --destination @documents --clashes @ids {ranges}"
        )
        == 2
    )
    assert rows_from("load-summary --source @raw --target @summary --year 2019") == 1
    assert (
        rows_from("live-summary --source @raw --target @live --checkpoint @checkpoint")
        == 1
    )
    assert (
        rows_from(
            "apply-summary-loads --source @loads --target @summary --rejects @rejects"
        )
        == 4
    )

    assert (
        rows_from(
            "land-trip-csv --source @csv --destination @from-csv --rejects @malformed"
        )
        == 1
    )
    assert rows_from("gate-delivery --source @from-csv") == 1


def test_sensor_ingestion_and_maintenance_commands(spark, tmp_path, rows_from):
    messages = [
        message(1, payload()),
        message(2, None),
        message(3, payload(device_id="d2", status="ok")),
    ]
    create_dataframe(spark, "sensor_messages", messages).coalesce(1).write.parquet(
        f"{tmp_path}/inbox"
    )
    (tmp_path / "logger.csv").write_text("d3,2025-02-25 12:00:00,2,,,,")

    assert (
        rows_from("sensor-job --source @inbox --output @out --checkpoint @checkpoint")
        == 7
    )
    assert rows_from("inspect-outputs --output @out") == 7
    assert rows_from("recover-late-readings --source @inbox --output @out") == 0
    assert rows_from("replay-quarantine --output @out") == 1
    assert (
        rows_from(
            "land-sensor-csv --source @logger.csv --destination @logged --rejects @malformed"
        )
        == 1
    )
    assert (
        rows_from(
            "merge-sensor-history --source @logger.csv --output @out --rejects @rejects"
        )
        == 2
    )
    assert rows_from("compact-curated --output @out --destination @compacted") == 2
    assert (
        rows_from(
            "sensor-rollup --name sessions --source @inbox --target @sessions --checkpoint @for-sessions"
        )
        == 1
    )
    assert (
        rows_from(
            "sensor-alerts --source @inbox --target @alerts --checkpoint @for-alerts"
        )
        == 0
    )


def test_runs_query_by_name(command, awkward_dir, capsys):
    assert command(f"query --name trip_quality_report --data-dir {awkward_dir}") == 0
    assert "violations_total" in capsys.readouterr().out
    with pytest.raises(SystemExit, match="Choose from"):
        command(f"query --name unknown --data-dir {awkward_dir}")
