"""The parsers on randomly damaged text, against plain Python. All the damage is made up for the test."""

import json
import random
import re
from datetime import UTC, datetime, timedelta

from meterworks.operators.metrics_log import parse_log
from meterworks.operators.sensors import parse_messages
from meterworks.sources.csv_files import parse_sensor_lines
from tests.helpers import (
    assert_rows_equal,
    create_dataframe,
    message,
    make_line_rows,
    payload,
)

ISO_TIME = re.compile(
    r"\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:[0-5]\d)?", re.ASCII
)
NUMBER = re.compile(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", re.ASCII)
MUTATION_FRAGMENTS = [
    *'0123456789"{}[],:.+- eTZ\\/\t\n\x00é٣',
    "",
    "null",
    "true",
    "NaN",
    '""',
    "\\u0041",
]


def generate_corrupted_texts(*seed_texts):
    rng = random.Random(7)
    for _ in range(20_000):
        text = rng.choice(seed_texts)
        for _ in range(rng.randint(1, 2)):
            position = rng.randrange(len(text) + 1)
            text = (
                text[:position]
                + rng.choice(MUTATION_FRAGMENTS)
                + text[position + rng.choice([0, 1, 1, 4]) :]
            )
        yield text


def iso_time(text):
    if not isinstance(text, str) or not ISO_TIME.fullmatch(text):
        raise ValueError(text)
    timestamp = datetime.fromisoformat(text)
    if abs(timestamp.utcoffset() or timedelta()) > timedelta(hours=18):
        raise ValueError(text)
    return (
        timestamp.astimezone(UTC).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )


def parse_json_object(text):
    def reject_constant(constant):
        raise ValueError(constant)

    parsed = json.loads(text, parse_constant=reject_constant)
    if not isinstance(parsed, dict):
        raise ValueError(text)
    return parsed


def test_corrupted_messages_match_reference_parser(spark):
    def parse_expected(text):
        try:
            fields = parse_json_object(text)
            event_ts = None if fields.get("ts") is None else iso_time(fields["ts"])
        except ValueError:
            return True, None, None, None
        if type(fields.get("temperature_c")) not in (int, float, type(None)):
            return True, None, None, None
        return False, fields.get("device_id"), event_ts, fields.get("temperature_c")

    texts = list(
        generate_corrupted_texts(
            '{"device_id":"device","ts":"2024-02-29T12:00:00.25+05:30","temperature_c":-6.5}',
            '{"x":[{}],"ts":"2025-03-09 02:59:59","temperature_c":1e2}',
        )
    )
    rows = [message(msg_id, text.encode()) for msg_id, text in enumerate(texts)]
    events_df = parse_messages(create_dataframe(spark, "sensor_messages", rows))
    actual_df = events_df.select(
        "msg_id", "is_corrupt", "device_id", "event_ts", "temperature_c"
    )
    assert_rows_equal(
        actual_df,
        [(msg_id, *parse_expected(text)) for msg_id, text in enumerate(texts)],
    )


def test_corrupted_csv_lines_match_reference_parser(spark):
    def split_fields(line):
        fields, is_quoted = [""], False
        for character in line:
            is_quoted ^= character == '"'
            if character == "," and not is_quoted:
                fields.append("")
            else:
                fields[-1] += character
        return [
            (text[1:-1] if len(text) > 1 and text[0] == text[-1] == '"' else text)
            or None
            for text in fields
        ]

    def parse_number(text):
        if not NUMBER.fullmatch(text):
            raise ValueError(text)
        return float(text)

    lines = list(
        generate_corrupted_texts(
            'd1,2025-02-28 23:59:59.5-03:30,6.5,"0.3",OK,"a, b",L1',
            '"d1",2025-02-23T00:00:00Z,,,,,"L1"',
        )
    )
    parsers = (str, iso_time, parse_number, parse_number, str, str, str)
    expected = []
    for line_id, line in enumerate(lines):
        try:
            expected.append(
                (
                    line_id,
                    *(
                        text and parse(text)
                        for parse, text in zip(parsers, split_fields(line), strict=True)
                    ),
                )
            )
        except ValueError:
            continue
    parsed_df = parse_sensor_lines(
        create_dataframe(spark, "sensor_csv_lines", make_line_rows({"a.csv": lines}))
    )
    assert_rows_equal(
        parsed_df.filter("NOT is_malformed").drop(
            "file_path", "line_text", "is_malformed"
        ),
        expected,
    )


def test_corrupted_log_lines_match_reference_parser(spark):
    def to_long_or_none(value):
        return (
            int(value)
            if type(value) in (int, float) and abs(value) < 2**63 and value % 1 == 0
            else None
        )

    lines = list(
        generate_corrupted_texts(
            '{"epoch_id":12,"rows":340}', '{"rows":1.0,"x":[1],"epoch_id":2.0}'
        )
    )
    expected = []
    for line_id, line in enumerate(lines):
        try:
            fields = parse_json_object(line)
        except ValueError:
            continue
        epoch_id = to_long_or_none(fields.get("epoch_id"))
        if epoch_id is not None and epoch_id >= 0:
            expected.append((line_id, epoch_id, to_long_or_none(fields.get("rows"))))
    log_df = parse_log(
        create_dataframe(spark, "metrics_log_lines", make_line_rows({"a.json": lines}))
    )
    assert_rows_equal(
        log_df.filter("epoch_id IS NOT NULL").select("line_id", "epoch_id", "n_rows"),
        expected,
    )


def test_rejects_json_wrapper_injection(spark):
    suffixes = [
        "",
        ",null]} junk",
        ',null],"x":[1',
        ",{}]}",
        ",1] junk",
        ',{"end_mark":""}]}',
        '],"items":[{}',
    ]
    rows = [
        message(msg_id, payload() + suffix.encode())
        for msg_id, suffix in enumerate(suffixes)
    ]
    assert_rows_equal(
        parse_messages(create_dataframe(spark, "sensor_messages", rows))
        .filter("NOT is_corrupt")
        .select("msg_id"),
        [(0,)],
    )

    lines = [
        '{"epoch_id":0,"x":1,"x":2,"rows":4,"rows":5}' + suffix for suffix in suffixes
    ]
    log_df = parse_log(
        create_dataframe(spark, "metrics_log_lines", make_line_rows({"a.json": lines}))
    )
    assert_rows_equal(
        log_df.filter("epoch_id IS NOT NULL").select("line_id", "n_rows"), [(0, 5)]
    )
