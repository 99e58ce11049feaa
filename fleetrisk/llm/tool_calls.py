"""Chat formatting: tool calls joined with their results, ordered, validated and written as canonical JSON."""

from __future__ import annotations

import json
import re
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_TYPES = {"string": str, "boolean": bool, "object": dict, "array": list, "integer": int, "number": (int, float), "null": type(None)}
_NO_CONVERSATION = ""
_LONE_SURROGATE = re.compile("[\ud800-\udfff]")


def _of_type(value, kind: str) -> bool:
    if kind == "integer" and isinstance(value, float):
        return value.is_integer()
    return kind not in _TYPES or (isinstance(value, _TYPES[kind]) and (kind == "boolean" or not isinstance(value, bool)))


def _number(value) -> bool:
    return isinstance(value, (int, float)) and not isinstance(value, bool)


def schema_error(value, schema, place: str = "$") -> str | None:
    """The first way in which ``value`` breaks a JSON schema, or None.

    Understands true and false as schemas, type (one or a list), enum, const,
    properties, required, additionalProperties, items, minimum and maximum. Other
    keywords, and those with a value that makes no sense, ask for nothing.
    """
    if schema is False:
        return f"{place}: not allowed"
    if not isinstance(schema, dict):
        return None
    kinds = schema.get("type", [])
    kinds = [kinds] if isinstance(kinds, str) else [k for k in kinds if isinstance(k, str)] if isinstance(kinds, list) else []
    if kinds and not any(_of_type(value, kind) for kind in kinds):
        return f"{place}: not of type {' or '.join(kinds)}"
    allowed = schema.get("enum", [schema["const"]] if "const" in schema else None)
    if isinstance(allowed, list) and canonical_json(value) not in map(canonical_json, allowed):
        return f"{place}: not one of the allowed values"
    least, most = schema.get("minimum"), schema.get("maximum")
    if _number(value) and ((_number(least) and value < least) or (_number(most) and value > most)):
        return f"{place}: out of range"
    if isinstance(value, dict):
        properties, required, others = schema.get("properties"), schema.get("required"), schema.get("additionalProperties", True)
        properties = properties if isinstance(properties, dict) else {}
        for name in required if isinstance(required, list) else []:
            if isinstance(name, str) and name not in value:
                return f"{place}.{name}: missing"
        for name in sorted(value):
            if name not in properties and others is False:
                return f"{place}.{name}: unknown"
            if error := schema_error(value[name], properties.get(name, others), f"{place}.{name}"):
                return error
    if isinstance(value, list):
        return next((e for k, x in enumerate(value) if (e := schema_error(x, schema.get("items"), f"{place}[{k}]"))), None)
    return None


def _readable(text: str) -> str:
    """Halves of characters, which no text can hold, as JSON escapes."""
    return _LONE_SURROGATE.sub(lambda m: f"\\u{ord(m[0]):04x}", text)


def canonical_json(value) -> str:
    """One spelling for equal values: sorted keys, no spaces, characters as they are. Infinity and NaN raise ValueError."""
    return _readable(json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False, allow_nan=False))


def ordered_calls(turns: dict[str, int | None], waits: dict[str, set[str]]) -> dict[str, tuple[int | None, int | None]]:
    """``after_turn, step`` for the calls of one conversation, or two times None for calls without a place.

    A call comes after the latest turn among its own and those of all calls that it
    waits for, directly or not. Calls after the same turn are numbered along their
    longest chain; those that wait for each other, and those behind them, get no number.
    """
    waiting = defaultdict(list)
    for call, others in waits.items():
        for other in others & turns.keys():
            waiting[other].append(call)
    after: dict[str, int | None] = {}
    for latest in sorted(turns, key=lambda call: (turns[call] is not None, turns[call] or 0), reverse=True):
        reached = [latest]
        while reached:
            if (call := reached.pop()) not in after:
                after[call] = turns[latest]
                reached += waiting[call]
    open_waits = {call: sum(other in turns and after[other] == after[call] for other in waits.get(call, ())) for call in turns}
    step = {call: 0 for call in turns}
    ready = [call for call in turns if not open_waits[call]]
    placed = {}
    while ready:
        call = ready.pop()
        placed[call] = after[call], step[call]
        for behind in waiting[call]:
            if after[behind] == after[call]:
                step[behind] = max(step[behind], step[call] + 1)
                open_waits[behind] -= 1
                if not open_waits[behind]:
                    ready.append(behind)
    return {call: placed.get(call, (None, None)) for call in turns}


def _ordered(table: pa.Table) -> pa.Table:
    turns, waits = {}, {}
    for row in table.to_pylist():
        turns[row["call_id"]] = row["turn"]
        waits[row["call_id"]] = set(row["others"])
    places = ordered_calls(turns, waits)
    columns = [table.column("conv_id"), pa.array(places, pa.string()), *(pa.array([p[k] for p in places.values()], t) for k, t in enumerate((pa.int64(), pa.int32())))]
    return pa.table(columns, ["conv_id", "call_id", "after_turn", "step"])


def call_order(calls: DataFrame) -> DataFrame:
    """``conv_id, call_id, after_turn, step``: a place for every call behind all calls it waits for.

    A call stands at its own turn unless it waits for one of the same or a later
    turn; then it follows that one, however long the chain. Calls that wait for
    each other have a null place. Calls waited for that don't exist are ignored.

    Where all calls wait for earlier turns, their turns are their order. Only the
    other conversations are brought together, each in one task, with ids and turns alone.
    """
    single = calls.groupBy("conv_id", "call_id").agg(F.min("turn").alias("turn"), F.array_distinct(F.flatten(F.collect_list("waits_for"))).alias("others"))
    waits = single.select("conv_id", F.col("turn").alias("own"), F.explode("others").alias("call_id"))
    late = waits.join(single.select("conv_id", "call_id", "turn"), ["conv_id", "call_id"]).where((F.col("own").isNull() | (F.col("turn") >= F.col("own"))) & (F.col("conv_id").cast("string") != _NO_CONVERSATION))
    late = late.select("conv_id").distinct()
    in_order = single.join(late, "conv_id", "left_anti").select("conv_id", "call_id", F.col("turn").cast("long").alias("after_turn"), F.lit(0).alias("step"))
    others = single.join(late, "conv_id", "left_semi").select("conv_id", "call_id", F.col("turn").cast("long").alias("turn"), "others")
    return in_order.union(others.groupBy("conv_id").applyInArrow(_ordered, f"conv_id {calls.schema['conv_id'].dataType.simpleString()}, call_id string, after_turn long, step int"))


def _checked(arguments, schema: str | None) -> str | None:
    """What is wrong with the arguments by the tool's schema, or with that schema."""
    if schema is None:
        return "unknown tool"
    try:
        error = schema_error(arguments, json.loads(schema))
    except (ValueError, RecursionError):
        return "the tool's schema can't be read"
    return error and _readable(error)


def _written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def one(row: dict) -> tuple[str | None, str]:
        call = {"id": row["call_id"], "type": "function", "function": {"name": row["name"], "arguments": row["arguments"]}}
        try:
            arguments = json.loads(row["arguments"] or "")
            canonical_json(arguments)
        except ValueError:
            error = "arguments are not JSON"
        except RecursionError:
            error = "arguments are nested too deeply"
        else:
            call["function"]["arguments"] = arguments
            error = _checked(arguments, row["schema"])
        messages = [{"role": "assistant", "tool_calls": [call]}]
        if row["answered"]:
            messages.append({"role": "tool", "tool_call_id": row["call_id"], "content": row["content"]})
        return error, canonical_json(messages)

    for batch in batches:
        rows = [one(r) for r in batch.to_pylist()]
        kept = [c for c in ("conv_id", "call_id", "after_turn", "step", "answered")]
        columns = [*(batch.column(c) for c in kept), pa.array([e for e, _ in rows], pa.string()), pa.array([m for _, m in rows], pa.string())]
        yield pa.RecordBatch.from_arrays(columns, [*kept, "error", "messages"])


def link_tool_calls(calls: DataFrame, results: DataFrame, tools: DataFrame) -> DataFrame:
    """One row for every tool call, with its result and its place in the conversation.

    ``calls`` holds ``conv_id, turn, call_id, name, arguments, waits_for`` (the
    ids of calls that must come first), ``results`` holds ``conv_id, call_id,
    content``, and ``tools`` holds ``name, schema``. Returns ``conv_id, call_id,
    after_turn, step, answered, error, messages``: sorting a conversation by
    after_turn and step puts every call behind those it waits for. ``messages`` is
    the call and its result as canonical JSON; ``error`` says what is wrong with
    the arguments, if anything.

    Repeated rows of a call, a result or a tool count once; of different rows with
    the same id, the smallest counts. Results without a call, and calls without
    call_id, are left out. Calls without conv_id get the results without one, and
    stay at their own turns, as nothing says which of them belong together.
    """
    conversation = F.coalesce(F.col("conv_id").cast("string"), F.lit(_NO_CONVERSATION)).alias("conv_id")
    calls = calls.where("call_id is not null").select(conversation, "turn", "call_id", "name", "arguments", "waits_for")
    results = results.select(conversation, "call_id", "content")
    single = calls.groupBy("conv_id", "call_id").agg(F.min(F.struct("turn", "name", "arguments")).alias("c")).select("conv_id", "call_id", "c.name", "c.arguments")
    answers = results.groupBy("conv_id", "call_id").agg(F.min(F.struct("content")).alias("r")).select("conv_id", "call_id", "r.content", F.lit(True).alias("answered"))
    schemas = tools.groupBy("name").agg(F.min("schema").alias("schema"))
    joined = single.join(answers, ["conv_id", "call_id"], "left").join(schemas, "name", "left").join(call_order(calls), ["conv_id", "call_id"])
    joined = joined.withColumn("answered", F.coalesce("answered", F.lit(False)))
    joined = joined.withColumn("conv_id", F.nullif("conv_id", F.lit(_NO_CONVERSATION)).cast("long"))
    return joined.mapInArrow(_written, "conv_id long, call_id string, after_turn long, step int, answered boolean, error string, messages string")
