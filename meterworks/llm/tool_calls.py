"""Build chat records in which every tool call is validated and followed by its result.

Input turns have a ``conv_id``, a ``turn`` number, a ``role`` and a ``text``. Two roles have JSON payloads:

* ``tool_call``: ``{"id": ..., "name": ..., "arguments": {...}}``, or a list of calls made in one turn. The
  arguments may also be a JSON string. An argument ``{"$ref": id}`` references the result of that call.
* ``tool_result``: ``{"id": ..., "content": ...}``.

Turns are parsed independently. All relationships between turns are resolved with joins.
"""

import json
import math
from collections.abc import Iterator, Mapping
from contextlib import suppress
from graphlib import CycleError, TopologicalSorter
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from meterworks.llm.hot_keys import join_skewed_groups, broadcast_largest_groups
from meterworks.operators.frames import alias_columns, union_by_name
from meterworks.session import materialize

CALL, RESULT = "tool_call", "tool_result"
_MESSAGES_SCHEMA = "array<struct<message string, call_id string, needs array<string>, problems array<string>>>"
# Number of leading hash bits used to partition messages with the same turn number and role.
_SLICE_BITS = 10
_JSON_TYPES = {
    "object": (dict,),
    "array": (list,),
    "string": (str,),
    "integer": (int,),
    "number": (int, float),
    "boolean": (bool,),
    "null": (type(None),),
}

# Maps each tool name to the JSON Schema of its arguments.
Tools = Mapping[str, Mapping[str, Any]]


def canonical_json(value: Any) -> str:
    """Serialize to JSON with sorted keys, no whitespace and minimal escaping."""
    return json.dumps(
        value,
        sort_keys=True,
        separators=(",", ":"),
        ensure_ascii=False,
        allow_nan=False,
    )


def _try_parse_json(text: str | None) -> Any:
    """Parse JSON, normalizing numbers like 2.0 to 2. Return None if it is invalid or has no canonical form."""

    def parse_number(literal: str) -> float | int:
        value = float(literal)
        return int(value) if value.is_integer() and abs(value) <= 2**53 else value

    try:
        value = json.loads(text or "", parse_float=parse_number)
        canonical_json(value).encode()
    except (ValueError, RecursionError):
        return None
    return value


def _get_call_ref(value: Any) -> str | None:
    is_ref = (
        isinstance(value, dict)
        and len(value) == 1
        and isinstance(value.get("$ref"), str)
    )
    return value["$ref"] if is_ref else None


def _find_call_dependencies(arguments: Any) -> set[str]:
    dependencies, stack = set(), [arguments]
    while stack:
        value = stack.pop()
        if (call_id := _get_call_ref(value)) is not None:
            dependencies.add(call_id)
        elif isinstance(value, (dict, list)):
            stack.extend(value.values() if isinstance(value, dict) else value)
    return dependencies


def schema_violations(
    value: Any, schema: Mapping[str, Any] | bool, path: str = "$"
) -> Iterator[str]:
    """Yield the path and reason of each schema violation. A reference to a call result satisfies any schema.

    The supported keywords are type, enum, minimum, maximum, required, properties,
    additionalProperties and items.
    """
    if schema is False:
        yield f"{path} is not allowed"
    if isinstance(schema, bool) or _get_call_ref(value) is not None:
        return
    allowed_types = (
        [schema["type"]]
        if isinstance(schema.get("type"), str)
        else schema.get("type", _JSON_TYPES)
    )
    minimum = schema.get("minimum", -math.inf)
    maximum = schema.get("maximum", math.inf)
    if not any(type(value) in _JSON_TYPES[json_type] for json_type in allowed_types):
        yield f"{path} is not of type {' or '.join(allowed_types)}"
    elif "enum" in schema and canonical_json(value) not in map(
        canonical_json, schema["enum"]
    ):
        yield f"{path} is not among the allowed values"
    elif type(value) in (int, float) and not minimum <= value <= maximum:
        yield f"{path} is out of range"
    elif isinstance(value, dict):
        yield from (
            f"{path}.{name} is missing"
            for name in schema.get("required", ())
            if name not in value
        )
        for name, member in value.items():
            subschema = schema.get("properties", {}).get(
                name, schema.get("additionalProperties", True)
            )
            yield from schema_violations(member, subschema, f"{path}.{name}")
    elif isinstance(value, list):
        for index, item in enumerate(value):
            yield from schema_violations(
                item, schema.get("items", True), f"{path}[{index}]"
            )


def _has_string_fields(value: Any, *names: str) -> bool:
    return isinstance(value, dict) and all(
        isinstance(value.get(name), str) for name in names
    )


def _build_call_message(call: dict, tools: Tools) -> dict:
    arguments = call.get("arguments", {})
    if isinstance(arguments, str) and isinstance(
        parsed := _try_parse_json(arguments), dict
    ):
        arguments = parsed
    violations = schema_violations(arguments, tools.get(call["name"], True))
    return {
        "message": canonical_json(
            {
                "role": CALL,
                "id": call["id"],
                "name": call["name"],
                "arguments": arguments,
            }
        ),
        "call_id": call["id"],
        "needs": sorted(_find_call_dependencies(arguments)),
        "problems": (
            [f"bad_arguments: {error}" for error in violations]
            if call["name"] in tools
            else ["unknown_tool"]
        ),
    }


def _sort_by_dependencies(calls: list[dict]) -> list[dict]:
    """Topologically sort a turn's calls, breaking ties by input order. Calls blocked by a cycle are flagged and go last."""
    index_by_id = {
        call["call_id"]: index for index, call in reversed(list(enumerate(calls)))
    }
    graph = {
        index: [index_by_id[dep] for dep in call["needs"] if dep in index_by_id]
        for index, call in enumerate(calls)
    }
    sorter, order = TopologicalSorter(graph), []
    with suppress(CycleError):
        sorter.prepare()
    while ready := sorted(sorter.get_ready()):
        order += ready
        sorter.done(*ready)
    blocked = sorted(graph.keys() - order)
    for index in blocked:
        calls[index]["problems"].append("dependency_cycle")
    return [calls[index] for index in order + blocked]


def _parse_turn(role: str | None, text: str | None, tools: Tools) -> list[dict]:
    content = _try_parse_json(text) if role in (CALL, RESULT) else None
    calls = content if isinstance(content, list) and content else [content]
    if role == CALL and all(_has_string_fields(call, "id", "name") for call in calls):
        return _sort_by_dependencies(
            [_build_call_message(call, tools) for call in calls]
        )
    if role == RESULT and _has_string_fields(content, "id"):
        message = canonical_json(
            {"role": RESULT, "id": content["id"], "content": content.get("content")}
        )
        return [{"message": message, "call_id": content["id"], "problems": []}]
    problems = [f"malformed_{role}"] if role in (CALL, RESULT) else []
    return [
        {
            "message": canonical_json({"role": role, "content": text}),
            "problems": problems,
        }
    ]


def _explode_messages(turns: DataFrame, tools: Tools) -> DataFrame:
    """Explode turns into one row per message, with its original position as the sort key ``place``."""
    arrow_type = to_arrow_type(DataType.fromDDL(_MESSAGES_SCHEMA))

    @F.arrow_udf(_MESSAGES_SCHEMA)
    def parse(roles: pa.Array, texts: pa.Array) -> pa.Array:
        pairs = zip(roles.to_pylist(), texts.to_pylist())
        return pa.array(
            [_parse_turn(role, text, tools) for role, text in pairs], arrow_type
        )

    parsed = F.posexplode(
        parse(F.make_valid_utf8("role"), F.make_valid_utf8("text"))
    ).alias("step", "parsed")
    exploded = turns.select(
        "conv_id", "turn", "role", F.xxhash64("role", "text").alias("tie"), parsed
    )
    return exploded.select(
        "conv_id",
        "role",
        "parsed.*",
        *alias_columns(place="struct(turn, role, tie, step)"),
    )


def _link_calls_and_results(messages: DataFrame) -> DataFrame:
    """Match tool calls to results, record linking errors, and position each first result right after its call."""
    messages = materialize(
        messages.distinct().withColumn("link", F.struct("conv_id", "call_id"))
    )
    with_id = messages.where("call_id IS NOT NULL")
    deps = with_id.select(
        "conv_id", "place", "call_id", F.explode("needs").alias("need")
    )
    deps = deps.withColumn("link", F.struct("conv_id", F.col("need").alias("call_id")))
    first_positions = alias_columns(
        called=f"min(if(role = '{CALL}', place, NULL))",
        answered=f"min(if(role = '{RESULT}', place, NULL))",
    )
    # Aggregate to one row per call ID, so a heavily reused ID cannot cause join fan-out.
    call_stats = materialize(
        union_by_name(with_id, deps)
        .groupBy("link")
        .agg(*first_positions, *alias_columns(mentions="count(*)"))
    )
    with_id, deps = (
        join_skewed_groups(df, call_stats, ["link"], "mentions", by_hash=True)
        for df in (with_id, deps)
    )
    problem = f"""
        CASE WHEN role = '{CALL}'
             THEN CASE WHEN place != called THEN 'repeated_call_id' WHEN answered IS NULL THEN 'unanswered_call' END
             WHEN called IS NULL THEN 'orphan_result'
             WHEN place != answered THEN 'repeated_result' END"""
    is_first_result = f"role = '{RESULT}' AND called IS NOT NULL AND place = answered"
    linked_cols = alias_columns(
        place=f"if({is_first_result}, called, place)",
        is_answer=is_first_result,
        problems=f"concat(problems, array_compact(array({problem})))",
    )
    linked = with_id.select("conv_id", "role", "call_id", "message", *linked_cols)
    unmet_deps = deps.where("called IS NULL OR called >= place").select(
        "conv_id",
        "place",
        "call_id",
        *alias_columns(problems="array('unmet_dependency: ' || need)"),
    )
    return union_by_name(
        linked, unmet_deps, messages.where("call_id IS NULL").drop("link", "needs")
    )


def _rank_messages(messages: DataFrame) -> DataFrame:
    """Add the dense ``rank`` of ``place`` within each ``span``, without shuffling a whole span to one task.

    Each span is split into slices that preserve the sort order. Ranks within a slice are offset by the
    position count of all preceding slices. Rows are deduplicated first, so duplicates cannot skew a slice.
    """
    slice_key = f"struct(place.turn, place.role, shiftright(place.tie, {64 - _SLICE_BITS}) AS tie)"
    sliced = messages.distinct().withColumn("slice", F.expr(slice_key))
    sizes = sliced.groupBy("span", "slice").agg(
        *alias_columns(n_places="count(DISTINCT place)")
    )
    rank_offset = F.sum("n_places").over(
        Window.partitionBy("span").orderBy("slice")
    ) - F.col("n_places")
    with_offsets = sliced.join(
        sizes.select("span", "slice", *alias_columns(earlier=rank_offset)),
        ["span", "slice"],
    )
    local_rank = F.dense_rank().over(
        Window.partitionBy("span", "slice").orderBy("place")
    )
    return with_offsets.withColumn("rank", F.col("earlier") + local_rank)


def _build_chat_records(ranked: DataFrame, max_turns: int) -> DataFrame:
    """Aggregate messages into one record per ``max_turns`` ranks of a span."""
    problem_structs = (
        "transform(problems, problem -> struct(place.turn AS turn, call_id, problem))"
    )
    agg_exprs = alias_columns(
        first_turn="min(place.turn)",
        entries="sort_array(collect_set(if(message IS NULL, NULL, struct(place, is_answer, message, role, call_id))))",
        problems=f"sort_array(array_distinct(flatten(collect_set({problem_structs}))))",
    )
    grouped = ranked.withColumn("part", F.expr(f"(rank - 1) div {max_turns}")).groupBy(
        "span", "part"
    )
    output_cols = alias_columns(
        n_messages="size(entries)",
        n_calls=f"size(filter(entries, entry -> entry.role = '{CALL}' AND entry.call_id IS NOT NULL))",
        valid="size(problems) = 0",
        problems="problems",
        chat=F.concat(
            F.lit('{"messages":['), F.array_join("entries.message", ","), F.lit("]}")
        ),
    )
    return grouped.agg(*agg_exprs).select(
        "span.conv_id", "first_turn", "part", *output_cols
    )


def format_chats(turns: DataFrame, tools: Tools, max_turns: int = 512) -> DataFrame:
    """Format conversations as canonical JSON in ``chat``, with each call after its dependencies and before its result.

    Each record covers one span of ``max_turns`` turn numbers, starting at ``first_turn``, so a very long
    conversation is split across records and tasks. A span with more than ``max_turns`` messages, excluding
    results, continues in the next ``part``. Skewed spans and hot call IDs are also distributed across tasks,
    without affecting the output. Invalid messages are kept: ``problems`` lists errors by turn and call, and
    a record with no errors is ``valid``.

    Call IDs are scoped to a conversation and resolve to the first call and first result that use them. Rows
    are deduplicated, and distinct rows with the same turn number are ordered by role and hash. Rows with a
    null ``conv_id`` form one conversation, null turns form a separate span, and a null role or text is
    serialized as null. Empty input gives empty output, and no other columns are read.
    """

    def build_span_key(turn_col: str) -> Column:
        return F.expr(f"struct(conv_id, {turn_col} div {max_turns} AS number)").alias(
            "span"
        )

    is_tool_turn = F.coalesce(F.col("role").isin(CALL, RESULT), F.lit(False))
    messages = union_by_name(
        _link_calls_and_results(_explode_messages(turns.where(is_tool_turn), tools)),
        _explode_messages(turns.where(~is_tool_turn), tools).drop("needs"),
    ).select("*", build_span_key("place.turn"))
    span_sizes = materialize(
        turns.groupBy(build_span_key("turn")).count().where(f"count > {max_turns}")
    )
    skewed_spans = broadcast_largest_groups(span_sizes, ["span"], "count")
    rank = F.dense_rank().over(Window.partitionBy("span").orderBy("place"))
    return union_by_name(
        _build_chat_records(
            messages.join(skewed_spans, "span", "left_anti").withColumn("rank", rank),
            max_turns,
        ),
        _build_chat_records(
            _rank_messages(messages.join(skewed_spans, "span", "left_semi")), max_turns
        ),
    )
