"""Typed accessors for semi-structured documents.

Documents are Spark variants, which, unlike structs, distinguish missing fields from explicit nulls.
Paths are dot-separated keys, and an empty path refers to the root value. Dates are encoded as
``{"$date": "<ISO time>"}``. Typed accessors return null on a type mismatch, so the
string ``"7"`` is not read as a number.
"""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from meterworks.functions.geo import is_valid_coordinate
from meterworks.functions.times import parse_iso_time, format_utc

DATE_KEY = "$date"


def _try_get(document: Column | str, path: str, kind: str) -> Column:
    return F.try_variant_get(document, f"$.{path}" if path else "$", kind)


def _is_number(sql_type: Column) -> Column:
    return sql_type.isin("BIGINT", "DOUBLE") | sql_type.startswith("DECIMAL")


def value_at(document: Column | str, path: str) -> Column:
    """Extract the variant at a path. The result is SQL null only if the path is missing."""
    if path:
        return _try_get(document, path, "variant")
    return F.col(document) if isinstance(document, str) else document


def is_missing(document: Column | str, path: str) -> Column:
    """Check whether a path's key is absent or its parent is not an object. An explicit null is not missing."""
    return value_at(document, path).isNull()


def object_at(document: Column | str, path: str = "") -> Column:
    """Extract the object at a path as a map from keys to variants."""
    return _try_get(document, path, "map<string,variant>")


def date_at(document: Column | str, path: str = "") -> Column:
    """Extract the date at a path as a timestamp with millisecond precision."""
    text = _try_get(document, f"{path}.{DATE_KEY}".lstrip("."), "string")
    timestamp = F.when(F.size(object_at(document, path)) == 1, parse_iso_time(text))
    return F.timestamp_millis(F.unix_millis(timestamp))


def string_at(document: Column | str, path: str = "") -> Column:
    """Extract the string at a path."""
    return F.when(
        F.schema_of_variant(value_at(document, path)) == "STRING",
        _try_get(document, path, "string"),
    )


def number_at(document: Column | str, path: str = "", kind: str = "double") -> Column:
    """Extract the number at a path, cast to the SQL type ``kind``."""
    return F.when(
        _is_number(F.schema_of_variant(value_at(document, path))),
        _try_get(document, path, kind),
    )


def integer_at(document: Column | str, path: str = "") -> Column:
    """Extract the number at a path if it has no fractional part, such as ``7`` or ``7.0``."""
    is_integer = F.schema_of_variant(value_at(document, path)) == "BIGINT"
    return F.when(
        is_integer | (number_at(document, path) % 1 == 0),
        _try_get(document, path, "bigint"),
    )


def coerce_integer_at(document: Column | str, path: str) -> Column:
    """Extract the integer at a path, whether it is stored as a number or as a string of digits."""
    return F.regexp_extract(_try_get(document, path, "string"), r"^\d+\z", 0).try_cast(
        "int"
    )


def point_at(document: Column | str, path: str) -> Column:
    """Extract the GeoJSON point at a path as a struct of ``lon`` and ``lat``, or null if it is invalid."""
    lon = number_at(document, f"{path}.coordinates[0]")
    lat = number_at(document, f"{path}.coordinates[1]")
    is_2d_point = (
        _try_get(document, f"{path}.type", "string") == "Point"
    ) & is_missing(document, f"{path}.coordinates[2]")
    return F.when(
        is_2d_point & is_valid_coordinate(lon, lat),
        F.struct(lon.alias("lon"), lat.alias("lat")),
    )


def type_at(document: Column | str, path: str = "") -> Column:
    """Return the type of the value at a path: date, string, number, boolean, array, object, null or missing."""
    value = value_at(document, path)
    sql_type = F.substring_index(F.schema_of_variant(value), "<", 1)
    type_names = F.expr(
        "map('STRING', 'string', 'BOOLEAN', 'boolean', 'ARRAY', 'array', 'VOID', 'null')"
    )
    object_type = F.when(date_at(document, path).isNull(), "object").otherwise("date")
    return (
        F.when(value.isNull(), "missing")
        .when(object_at(document, path).isNotNull(), object_type)
        .otherwise(F.coalesce(type_names[sql_type], F.lit("number")))
    )


def date_object(time: Column) -> Column:
    """Convert a timestamp to a ``$date`` struct for JSON serialization, preserving nulls."""
    return F.when(time.isNotNull(), F.struct(format_utc(time).alias(DATE_KEY)))


def to_variant_date(time: Column) -> Column:
    """Convert a timestamp to a variant ``$date`` object."""
    return F.to_variant_object(F.struct(format_utc(time).alias(DATE_KEY)))


def to_variant_point(lon: Column, lat: Column) -> Column:
    """Convert coordinates to a variant GeoJSON point."""
    return F.to_variant_object(
        F.struct(F.lit("Point").alias("type"), F.array(lon, lat).alias("coordinates"))
    )


def set_paths(document: Column | str, updates: Mapping[str, Column]) -> Column:
    """Return the document with variants set at the given paths, or null if all updates are SQL null.

    Null updates are skipped. Parent objects are created as needed; all other fields are unchanged.
    """
    map_args = []
    for key in dict.fromkeys(path.partition(".")[0] for path in updates):
        nested_updates = {
            path.removeprefix(f"{key}."): value
            for path, value in updates.items()
            if path.startswith(f"{key}.")
        }
        map_args += [
            F.lit(key),
            (
                set_paths(value_at(document, key), nested_updates)
                if nested_updates
                else updates[key]
            ),
        ]
    existing_fields = F.coalesce(
        object_at(document), F.expr("cast(map() AS map<string,variant>)")
    )
    merged = F.map_zip_with(
        existing_fields,
        F.create_map(*map_args),
        lambda _, old, new: F.coalesce(new, old),
    )
    updated_document = F.to_variant_object(
        F.map_filter(merged, lambda _, value: value.isNotNull())
    )
    return F.when(F.coalesce(*updates.values()).isNotNull(), updated_document)
