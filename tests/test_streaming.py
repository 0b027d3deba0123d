"""Tests for streaming job shutdown, restart, batch replay and output maintenance."""

import json
from dataclasses import replace

import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException, StreamingQueryException

from meterworks.operators import rollups
from meterworks.operators.metrics_log import compute_log_totals, parse_log
from meterworks.operators.rules import CLOCK_AHEAD, SENSOR_RULES
from meterworks.operators.sensor_audits import active_devices, bad_share_windows
from meterworks.operators.sensors import curated, parse_messages, get_curated_readings
from meterworks.plans import curated_upkeep
from meterworks.queries import sensor_reports
from meterworks.queries.sensor_reports_sql import CURATED_DATES
from meterworks.schemas import MESSAGE_COLUMNS
from meterworks.sources.sensor_outputs import (
    SensorOutputs,
    append_readings,
    read_readings,
)
from meterworks.sources.versioned import VersionedTable
from meterworks.streaming import live_tables, sensor_job
from meterworks.streaming.dedup import NO_WATERMARK_CURATION, CurationPolicy
from meterworks.streaming.intake import (
    BatchLimitExceeded,
    FileMessageSource,
    from_kafka_records,
    resolve_source,
)
from meterworks.streaming.runner import (
    Run,
    await_queries,
    stopping,
    start_file_sink,
    start_foreach_batch,
)
from tests import awkward_tables
from tests.helpers import (
    create_arrow_table,
    assert_rows_equal,
    at,
    list_data_files,
    create_dataframe,
    message,
    make_line_rows,
    payload,
    collect_rows,
    run_sql,
)


@pytest.fixture
def deliver(tmp_path):
    """Return a function that writes messages to a new Parquet file in the input directory."""
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()

    def write_messages(*rows):
        pq.write_table(
            create_arrow_table(list(rows), MESSAGE_COLUMNS), input_dir / "_unfinished"
        )
        (input_dir / "_unfinished").rename(input_dir / f"{rows[0]['msg_id']}.parquet")

    return write_messages


@pytest.fixture
def source(tmp_path, deliver):
    return FileMessageSource(f"{tmp_path}/inbox")


@pytest.fixture
def events(spark, source):
    return parse_messages(source.stream(spark))


@pytest.fixture
def outputs(spark, tmp_path):
    return SensorOutputs(spark, f"{tmp_path}/outputs")


@pytest.fixture
def run(tmp_path):
    return Run(f"{tmp_path}/checkpoint", state_partitions=2)


@pytest.fixture
def forget_last_batch(tmp_path):
    """Return a function that simulates a crash between a batch's write and its checkpoint commit."""

    def delete_latest_commits():
        for commits_dir in (tmp_path / "checkpoint").rglob("commits"):
            latest_commit = max(
                commits_dir.glob("[0-9]*"), key=lambda path: int(path.name)
            )
            latest_commit.unlink()
            (commits_dir / f".{latest_commit.name}.crc").unlink(missing_ok=True)

    return delete_latest_commits


def test_sensor_job_is_idempotent_across_restarts_and_replays(
    spark, deliver, source, outputs, run, forget_last_batch
):
    def run_job():
        await_queries(sensor_job.start_sensor_job(spark, source, outputs.root, run))

    deliver(
        message(2, payload()),
        message(1, payload()),
        message(3, payload(device_id="d2", status="bad")),
    )
    run_job()
    deliver(
        message(4, payload(), "2025-02-26 12:01"),
        message(5, payload(device_id="d2"), "2025-02-26 12:01"),
        message(6, payload("2025-02-26T11:50:00Z"), "2025-02-26 12:01"),
        message(7, payload("2025-02-26T11:50:00.001Z"), "2025-02-26 12:01"),
        message(
            8, payload("2025-02-26T09:00:00Z", temperature_c=999), "2025-02-26 12:01"
        ),
    )
    run_job()
    forget_last_batch()
    for _ in range(2):
        run_job()
        assert_rows_equal(outputs.curated().select("msg_id"), [(1,), (7,)])
        assert_rows_equal(
            outputs.quarantine().select("msg_id", "reason"),
            [(3, "invalid_status"), (8, "invalid_temp")],
        )
        assert_rows_equal(
            compute_log_totals(parse_log(outputs.metrics_lines())), [(8, 0, 0, 1, 0, 1)]
        )
    assert outputs.curated().filter("msg_id = 1").first().raw_payload == payload()


@pytest.mark.parametrize(
    ("rules", "kept", "reasons"),
    [(SENSOR_RULES, 1, []), ((*SENSOR_RULES, CLOCK_AHEAD), 2, [("clock_ahead",)])],
)
def test_future_timestamp_advances_watermark_unless_quarantined(
    deliver, source, outputs, run, rules, kept, reasons
):
    curation = CurationPolicy(validate_first=True, rules=rules)
    for delivery in (
        message(1, payload("2035-01-01T00:00:00Z")),
        message(2, payload(device_id="d2")),
    ):
        deliver(delivery)
        await_queries(
            sensor_job.start_sensor_job(
                outputs.spark, source, outputs.root, run, curation=curation
            )
        )
    assert_rows_equal(outputs.curated().select("msg_id"), [(kept,)])
    assert_rows_equal(outputs.quarantine().select("reason"), reasons)


def test_batch_metrics_are_deduplicated_across_date_partitions(
    deliver, events, outputs, run, tmp_path
):
    deliver(message(1, b"made-up corrupt text"))
    await_queries(sensor_job.start_metrics_log(events, outputs.metrics_path, run))
    [log_file] = list_data_files(tmp_path / "outputs")
    assert json.loads(log_file.read_text()).keys() >= {
        "epoch_id",
        "rows",
        "bad_json",
        "ts",
    }

    duplicate_dir = tmp_path / "outputs/metrics/date=2099-01-01" / log_file.parent.name
    duplicate_dir.mkdir(parents=True)
    (duplicate_dir / log_file.name).write_text(log_file.read_text())
    assert_rows_equal(
        compute_log_totals(parse_log(outputs.metrics_lines())), [(1, 1, 0, 0, 0, 0)]
    )


def test_new_checkpoint_does_not_overwrite_existing_batches(
    deliver, events, outputs, run
):
    deliver(message(1, payload()))
    for name in ("old", "new"):
        await_queries(
            sensor_job.start_curated(events, outputs.curated_path, run.for_output(name))
        )
    assert outputs.curated().count() == 2


@pytest.fixture
def in_two_runs(spark, deliver, forget_last_batch):
    """Run a job on the edge-case messages with a restart and a batch replay, and return its input as a DataFrame."""

    def run_with_restart(start_query):
        rows = sorted(
            awkward_tables.messages(), key=lambda row: (row["ingest_ts"], row["msg_id"])
        )
        for batch in (rows[:-250], rows[-250:]):
            deliver(*batch)
            await_queries(start_query())
        forget_last_batch()
        await_queries(start_query())
        return create_dataframe(spark, "sensor_messages", rows)

    return run_with_restart


@pytest.mark.parametrize(
    "rollup",
    [
        rollups.LineWindows(),
        rollups.DeviceState(),
        rollups.DeviceSessions(),
        rollups.FailureWarnings(),
    ],
    ids=lambda rollup: type(rollup).__name__,
)
def test_restarted_rollup_matches_batch_result(
    spark, in_two_runs, events, outputs, run, rollup
):
    messages = in_two_runs(
        lambda: live_tables.start_rollup(
            events, rollup, outputs.root, run, NO_WATERMARK_CURATION
        )
    )
    assert_rows_equal(
        live_tables.read_rollup(spark, rollup, outputs.root),
        rollup.of(get_curated_readings(messages)),
    )


@pytest.mark.parametrize(
    ("start", "table", "in_one_pass"),
    [
        (live_tables.start_quality_alerts, live_tables.alert_table, bad_share_windows),
        (live_tables.start_active_devices, live_tables.activity_table, active_devices),
    ],
)
def test_window_aggregates_do_not_double_count_after_restart(
    spark, in_two_runs, events, outputs, run, start, table, in_one_pass
):
    messages = in_two_runs(lambda: start(events, outputs.root, run, lateness=None))
    assert_rows_equal(
        table(spark, outputs.root).read(), in_one_pass(parse_messages(messages))
    )


def test_one_failing_query_stops_the_others(deliver, events, outputs, run):
    deliver(message(1, payload()))
    long_running_query = start_file_sink(
        events, outputs.root, replace(run.for_output("endless"), keep_running=True)
    )
    with pytest.raises(StreamingQueryException, match="ZeroDivisionError"):
        await_queries(
            long_running_query,
            start_foreach_batch(events, lambda batch: 1 / 0, run.for_output("failing")),
        )
    assert not long_running_query.isActive


def test_kafka_source_reads_from_latest_offsets_with_rate_limit(spark):
    assert resolve_source("kafka://one:9092,two:9092/readings").reader_options(
        5_000
    ) == {
        "kafka.bootstrap.servers": "one:9092,two:9092",
        "subscribe": "readings",
        "startingOffsets": "latest",
        "maxOffsetsPerTrigger": "5000",
    }
    records = spark.sql(
        "SELECT 2 AS partition, 7L AS offset, X'7B7D' AS value, timestamp_seconds(0) AS timestamp"
    )
    assert_rows_equal(
        from_kafka_records(records), [(2 * 2**48 + 7, b"{}", at("1970-01-01"))]
    )


def test_no_micro_batch_exceeds_the_intake_limit(spark, deliver, source, outputs, run):
    for first_id in range(0, 6, 2):
        deliver(message(first_id, payload()), message(first_id + 1, payload()))
    await_queries(
        sensor_job.start_sensor_job(spark, source, outputs.root, run, intake_limit=5)
    )
    assert_rows_equal(parse_log(outputs.metrics_lines()).select("n_rows"), [(2,), (4,)])

    query = sensor_job.start_sensor_job(
        spark, source, outputs.root, replace(run, keep_running=True), intake_limit=5
    )
    deliver(*(message(msg_id, payload(device_id="d2")) for msg_id in range(10, 16)))
    with stopping(query), pytest.raises(
        StreamingQueryException, match="6 messages, but the intake limit is 5"
    ):
        query.awaitTermination(120)
    with pytest.raises(BatchLimitExceeded, match="10.parquet has 6 messages"):
        sensor_job.start_sensor_job(spark, source, outputs.root, run, intake_limit=5)
    assert outputs.curated().count() == 1

    await_queries(
        sensor_job.start_sensor_job(spark, source, outputs.root, run, intake_limit=6)
    )
    assert_rows_equal(outputs.curated().select("msg_id"), [(0,), (10,)])


def test_watermark_has_millisecond_precision_and_state_stores_only_keys(
    spark, deliver, events, outputs, run
):
    deliver(message(1, payload("2025-02-26T12:00:00.001500Z")))
    await_queries(sensor_job.start_curated(events, outputs.curated_path, run))
    deliver(
        message(2, payload("2025-02-26T11:50:00.001000Z")),
        message(3, payload("2025-02-26T11:50:00.001001Z")),
    )
    await_queries(sensor_job.start_curated(events, outputs.curated_path, run))
    assert_rows_equal(outputs.curated().select("msg_id"), [(1,), (3,)])
    state = spark.read.load(run.checkpoint, "statestore")
    assert {dtype for _, dtype in state.select("value.*").dtypes} == {"timestamp"}


def test_long_site_names_get_distinct_partitions(deliver, events, run, tmp_path):
    deliver(
        *(
            message(i, payload(device_id=f"d{i}", site="x" * 300 + str(i)))
            for i in (1, 2)
        )
    )
    await_queries(sensor_job.start_curated_by_line(events, f"{tmp_path}/by-line", run))
    assert len(list((tmp_path / "by-line").glob("site_folder=*"))) == 2


def test_backfilled_key_is_deduplicated_when_streamed_later(
    spark, deliver, events, outputs, run, tmp_path
):
    csv_rows = make_line_rows(
        {"logger.csv": ["d1,2025-02-26 12:00:00,1,,,,", "d2,2025-02-26 12:00:00,2,,,,"]}
    )
    curated_upkeep.merge_history(
        outputs,
        create_dataframe(spark, "sensor_csv_lines", csv_rows),
        f"{tmp_path}/rejects",
    )
    deliver(message(1, payload()))
    await_queries(sensor_job.start_curated(events, outputs.curated_path, run))
    curated_upkeep.compact(spark, outputs.curated_path, f"{tmp_path}/compacted")
    for readings in (outputs.curated(), spark.read.parquet(f"{tmp_path}/compacted")):
        assert_rows_equal(
            readings.select("device_id", "origin"), [("d1", "stream"), ("d2", "csv")]
        )


def test_late_readings_are_recovered_once(spark, deliver, source, events, outputs, run):
    late_ts = "2025-02-25T08:00:00Z"
    invalid_then_valid = [
        message(3, payload(late_ts, "d2", status="bad")),
        message(4, payload(late_ts, "d2")),
    ]
    for delivery in (
        [message(1, payload())],
        [message(2, payload(late_ts)), *invalid_then_valid],
    ):
        deliver(*delivery)
        await_queries(sensor_job.start_curated(events, outputs.curated_path, run))
    for expected in ([(2,)], []):
        assert_rows_equal(
            curated_upkeep.recover_late_arrivals(
                outputs, spark.read.parquet(source.path)
            ).select("msg_id"),
            expected,
        )
        assert_rows_equal(outputs.curated().select("msg_id"), [(1,), (2,)])


def test_missing_outputs_are_empty_and_corrupt_outputs_raise(outputs, tmp_path):
    assert [n_rows for _, n_rows in collect_rows(outputs.row_counts())] == [0] * 7
    assert outputs.last_quarantined("invalid_temp").isEmpty()

    partition_dir = tmp_path / "outputs/curated/event_date=2025-02-26/batch=1"
    partition_dir.mkdir(parents=True)
    (partition_dir / "part-0.parquet").write_text("made-up damage")
    with pytest.raises((PySparkException, Py4JJavaError)):
        outputs.row_counts().collect()


def test_quarantine_recovery_and_history_merge_are_idempotent(
    spark, deliver, source, outputs, run, tmp_path
):
    deliver(
        message(1, payload(status=" warn")),
        message(2, payload(status="ok")),
        message(3, payload(device_id="d2")),
    )
    await_queries(sensor_job.start_sensor_job(spark, source, outputs.root, run))
    # The invalid lines are synthetic test data.
    csv_lines = [
        "d2,2025-02-26 12:00:00,1,,,,",
        "d3,2025-02-25 12:00:00,2,,,,",
        "d4,2025-02-25 12:00:00,999,,,,",
        "cut",
    ]
    history = create_dataframe(
        spark, "sensor_csv_lines", make_line_rows({"logger.csv": csv_lines})
    )
    for n_recovered in (1, 0):
        assert (
            curated_upkeep.recover_quarantined_readings(outputs).count() == n_recovered
        )
        curated_upkeep.merge_history(outputs, history, f"{tmp_path}/rejects")
        readings = outputs.curated().select("device_id", "status", "origin")
        assert_rows_equal(
            readings,
            [("d1", "WARN", "replay"), ("d2", "OK", "stream"), ("d3", None, "csv")],
        )
    rejects = VersionedTable(spark, f"{tmp_path}/rejects", {"faults": "string"})
    assert_rows_equal(rejects.read(), [("invalid_temp",), ("malformed",)])


@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir", "empty_dir"])
def test_compaction_writes_one_file_per_small_partition(request, spark, data):
    data_dir = request.getfixturevalue(data)
    report = sensor_reports.compact_curated(spark, data_dir).toArrow()
    assert_rows_equal(
        report.drop(["files_before", "files_after"]), run_sql(data_dir, CURATED_DATES)
    )
    assert set(report["files_after"].to_pylist()) <= {1}


def test_compaction_splits_large_partition_and_preserves_data(spark, tmp_path):
    events = parse_messages(
        create_dataframe(spark, "sensor_messages", awkward_tables.messages())
    )
    append_readings(curated(events), f"{tmp_path}/source", "only")
    for _ in range(2):
        report = curated_upkeep.compact(
            spark, f"{tmp_path}/source", f"{tmp_path}/compacted", file_bytes=2_000
        )
        before, after = (
            read_readings(spark, f"{tmp_path}/{name}").drop("batch")
            for name in ("source", "compacted")
        )
        assert_rows_equal(after, before)
    assert not report.filter("files_after > 1").isEmpty()
