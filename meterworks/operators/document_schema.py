"""Schema inference for document collections."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterworks.functions import variants
from meterworks.operators.documents import DOC
from meterworks.operators.frames import alias_columns, union_by_name
from meterworks.session import materialize

_FIELD_COLUMNS = ["doc_id", "field_path", "field_type"]


def _explode_objects(objects: DataFrame) -> DataFrame:
    """Explode objects into one row per field, keeping ``value`` only for nested objects."""
    members = objects.select(
        "doc_id", "field_path", "is_dotted", F.explode(variants.object_at("value"))
    )
    path_columns = alias_columns(
        field_path="concat_ws('.', field_path, key)",
        is_dotted="is_dotted OR contains(key, '.')",
    )
    typed = members.select(
        "doc_id", "value", *path_columns, variants.type_at("value").alias("field_type")
    )
    return typed.withColumn("value", F.expr("if(field_type = 'object', value, NULL)"))


def profile_schema(documents: DataFrame) -> DataFrame:
    """Count documents per field path and type, at any nesting depth.

    Nested objects are traversed breadth-first. Dates and arrays are treated as leaf values.
    """
    objects = documents.select(
        "doc_id",
        *alias_columns(field_path="string(NULL)", is_dotted="false", value=DOC),
    )
    levels = []
    n_objects, n_dotted = 1, 0
    while n_objects:
        levels.append(materialize(_explode_objects(objects)))
        objects = levels[-1].filter("value IS NOT NULL")
        n_objects, n_dotted = (
            levels[-1]
            .selectExpr("count(value)", f"count_if(is_dotted) + {n_dotted}")
            .first()
        )
    doc_fields = union_by_name(*levels).filter("NOT is_dotted").select(_FIELD_COLUMNS)
    if n_dotted:
        # Deduplicate, since a key containing a dot can collide with another path in the same document.
        dotted_fields = (
            union_by_name(*levels).filter("is_dotted").select(_FIELD_COLUMNS).distinct()
        )
        doc_fields = doc_fields.union(
            dotted_fields.join(doc_fields, _FIELD_COLUMNS, "left_anti")
        )
    return doc_fields.groupBy("field_path", "field_type").agg(
        F.count("*").alias("n_docs")
    )
