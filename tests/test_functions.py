"""Column expressions, against answers worked out by hand. The broken text is made up for the tests."""

from decimal import Decimal

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from meterworks.functions import geo, labels, money, text, times, variants
from meterworks.operators.trips import normalize_times, with_typed_times
from tests.helpers import at, collect_rows


@pytest.fixture
def check(spark):
    """Assert that a single-column expression maps each key of a dict to its value."""

    def assert_expression(expression, cases):
        input_df = spark.createDataFrame(pa.table({"value": list(cases)}))
        assert [
            actual
            for (actual,) in collect_rows(
                input_df.select(expression(F.col("value"))), ordered=True
            )
        ] == [*cases.values()]

    return assert_expression


def test_timestamp_parsing_is_strict(check):
    cases = {
        "2019-03-10 02:30:00": at("2019-03-10 02:30"),
        "2019-01-10T10:05:06.000001Z": at("2019-01-10 10:05:06.000001"),
        "2019-01-01T00:30:00+05:30": at("2018-12-31 19:00"),
        "01/10/2019 12:05:06 AM": at("2019-01-10 00:05:06"),
        "01/10/2019 12:05:06 PM": at("2019-01-10 12:05:06"),
    }
    malformed = [
        "2019",
        "2019-01-10",
        "2019-02-29 00:00:00",
        "2019-01-10 24:00:00",
        "2019-01-10 10:00:00.1234567",
    ]
    malformed += [
        " 2019-01-10 10:00:00",
        "2019-01-10 10:00:00 UTC",
        "13/10/2019 01:00:00 AM",
        "now",
        "",
        None,
    ]
    check(times.parse_time_text, cases | dict.fromkeys(malformed))


def test_naive_timestamps_are_parsed_in_given_time_zone(check):
    cases = {
        "2019-07-01 12:00:00": at("2019-07-01 16:00"),
        "01/01/2019 12:00:00 PM": at("2019-01-01 17:00"),
        "2019-07-01T12:00:00Z": at("2019-07-01 12:00"),
        "1 Jul 2019, 12:00": at("2019-07-01 16:00"),
    }
    check(
        lambda value: times.parse_time_text(
            value, "America/New_York", ["d MMM yyyy, HH:mm"]
        ),
        cases,
    )


def test_pre_epoch_timestamps_are_floored(check):
    check(
        times.millisecond_time,
        {
            -1: at("1969-12-31 23:59:59.999"),
            1999: at("1970-01-01 00:00:00.001"),
            2**62: None,
        },
    )
    check(
        lambda micros: times.format_utc_month(F.timestamp_micros(micros)),
        {-1: "1969-12", 0: "1970-01"},
    )


def test_utc_formatting_ignores_dst_gap_in_session_time_zone(check):
    cases = {"2019-03-10 02:30:00": "2019-03-10T02:30:00.000Z", None: None}
    check(lambda value: times.format_utc(times.parse_iso_time(value)), cases)


def test_time_range_lists_overlapping_months():
    assert times.TimeRange.between("2018-12-31", "2019-02-01").months() == [
        "2018-12",
        "2019-01",
    ]


@pytest.mark.parametrize(
    "time",
    [
        "1552185000900000",
        "'2019-03-10 02:30:00.9'",
        "TIMESTAMP'2019-03-10 02:30:00.9Z'",
        "TIMESTAMP_NTZ'2019-03-10 02:30:00.9'",
    ],
)
def test_trip_times_accept_integer_string_and_timestamp_types(spark, time):
    trips_df = spark.sql(
        f"SELECT {time} AS tpep_pickup_datetime, {time} AS tpep_dropoff_datetime"
    )
    assert collect_rows(with_typed_times(trips_df)) == [(at("2019-03-10 02:30"),) * 2]
    assert collect_rows(normalize_times(trips_df, trips_df.columns)) == [
        (at("2019-03-10 02:30:00.9"),) * 2
    ]


def test_half_cents_round_away_from_zero(check):
    check(
        money.cents,
        {
            1.005: 101,
            -1.005: -101,
            0.125: 13,
            19.99: 1999,
            0.004: 0,
            1e15: 10**17,
            None: None,
        },
    )
    check(
        money.amount_text,
        {7.0: "7", 7.5: "7.5", 100.0: "100", 1.005: "1.01", -0.001: "0", None: None},
    )


def test_exact_mean_rounds_ties_and_near_ties_correctly(check):
    cases = {
        1: Decimal("0.0013"),
        -1: Decimal("-0.0013"),
        2: Decimal("0.0025"),
        None: None,
    }
    check(lambda total: money.exact_mean(total, F.lit(8)), cases)
    check(
        lambda total: money.exact_mean(total, F.lit(200 * 10**9 + 1)),
        {10**9: Decimal("0.0000")},
    )


def test_partition_path_parsing_uses_first_match(check):
    cases = {
        "a/year=2019/month=01/year=2020/month=02/f": "01",
        "a/year=2019/f": None,
        "year=2019/month=1/f": None,
    }
    check(lambda path: labels.parse_partition_path(path)["month"], cases)


def test_csv_lines_split_outside_quotes(check):
    cases = {
        'a,"b,c",,""': ["a", "b,c", None, None],
        ' a ,"b': [" a ", '"b'],
        ",": [None, None],
    }
    check(lambda line: F.transform(text.split_csv_line(line), text.csv_text), cases)


def test_json_must_be_exactly_one_value(check):
    malformed = [
        '{"a": 1} x',
        '{"a": 1}{"a": 2}',
        '{"a": 1},{"a": 2}',
        '{"a": 1}]',
        "{'a': 1}",
        '{"a": NaN}',
        "",
        None,
    ]
    cases = {' {"a": 1} ': 1.0} | dict.fromkeys(malformed)
    check(lambda value: text.parse_json_record(value, "a double")["a"], cases)
    check(
        lambda value: variants.number_at(
            text.parse_json_record(value, "a variant")["a"]
        ),
        cases,
    )


def test_type_at_distinguishes_missing_from_null(check):
    cases = {
        '{"a": {"b": {"$date": "2019-01-10T10:05:06.780Z"}}}': "date",
        '{"a": {"b": {"$date": "2019-02-30T10:05:06.780Z"}}}': "object",
        '{"a": {"b": "2019-01-10T10:05:06.780Z"}}': "string",
        '{"a": {"b": 1.5}}': "number",
        '{"a": {"b": false}}': "boolean",
        '{"a": {"b": []}}': "array",
        '{"a": {"b": null}}': "null",
        '{"a": null}': "missing",
        '{"A": {"b": 1}}': "missing",
    }
    check(lambda value: variants.type_at(F.parse_json(value), "a.b"), cases)


def test_set_paths_preserves_other_fields(check):
    cases = {
        '{"a": {"b": 1, "c": null}, "d": [null, {"e": "f"}]}': '{"a":{"b":"new","c":null},"d":[null,{"e":"f"}]}',
        '{"a": 5}': '{"a":{"b":"new"}}',
        "{}": '{"a":{"b":"new"}}',
    }
    updates = {"a.b": F.lit("new").cast("variant"), "d.e": F.lit(None).cast("variant")}
    check(
        lambda value: F.to_json(variants.set_paths(F.parse_json(value), updates)), cases
    )


def test_haversine_distance_across_antimeridian(check):
    one_degree_metres = pytest.approx(111_318.845, abs=0.001)
    check(
        lambda lon: geo.haversine_metres(F.lit(179.5), F.lit(0), lon, F.lit(0)),
        {-179.5: one_degree_metres, 179.5: 0},
    )
