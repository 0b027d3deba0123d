"""Line-by-line CSV parsing against a declared schema. Malformed lines are flagged, not dropped or coerced."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterworks.functions.labels import parse_partition_path
from meterworks.functions.text import split_csv_line, csv_text, parse_number
from meterworks.functions.times import parse_iso_time, parse_time_text
from meterworks.operators.frames import prevent_filter_pushdown, alias_columns
from meterworks.schemas import LINE_COLUMNS, SENSOR_COLUMNS, TYPED_TRIP_COLUMNS


def parse_csv_lines(
    lines_df: DataFrame,
    columns: Mapping[str, str],
    parse_time: Callable[[Column], Column],
) -> DataFrame:
    """Parse lines into typed ``columns`` and an ``is_malformed`` flag, skipping headers and blank lines anywhere.

    A line is malformed if it has the wrong number of fields, or a non-empty field that cannot be
    parsed as its column's type.
    """

    def parse_column(name: str, data_type: str) -> Column:
        text = F.col(name)
        if data_type == "string":
            return text
        return (
            parse_time(text)
            if data_type == "timestamp"
            else parse_number(text, data_type)
        ).alias(name)

    line = F.col("line_text")
    header_or_blank_pattern = rf"(?i)^(?:{next(iter(columns))}| *+\z)"
    non_null_count = " + ".join(f"int({name} IS NOT NULL)" for name in columns)

    split_df = lines_df.filter(~line.rlike(header_or_blank_pattern)).withColumn(
        "fields", split_csv_line(line)
    )
    raw_fields_df = split_df.select(
        "*",
        *(csv_text(F.get("fields", i)).alias(name) for i, name in enumerate(columns)),
    )
    parsed_df = raw_fields_df.select(
        *LINE_COLUMNS,
        *alias_columns(n_fields="size(fields)", n_texts=non_null_count),
        *(parse_column(name, data_type) for name, data_type in columns.items()),
    )
    is_malformed = f"n_fields != {len(columns)} OR n_texts != {non_null_count}"
    return prevent_filter_pushdown(parsed_df).select(
        *LINE_COLUMNS, *columns, *alias_columns(is_malformed=is_malformed)
    )


def parse_sensor_lines(lines_df: DataFrame) -> DataFrame:
    """Parse lines from sensor logger CSV files."""
    return parse_csv_lines(lines_df, SENSOR_COLUMNS, parse_iso_time)


def parse_trip_lines(lines_df: DataFrame) -> DataFrame:
    """Parse lines from monthly trip CSV files and derive partition columns from the file path."""
    return parse_csv_lines(lines_df, TYPED_TRIP_COLUMNS, parse_time_text).withColumns(
        parse_partition_path(F.col("file_path"))
    )
