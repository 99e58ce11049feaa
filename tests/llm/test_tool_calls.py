"""All chat turns and tool calls below are made up for these tests."""

import json
import random

from fleetrisk.llm import tool_calls as T

SCHEMA = '{"type":"object","properties":{"city":{"type":"string"},"days":{"type":"integer","minimum":1}},"required":["city"],"additionalProperties":false}'
CALLS = "conv_id long, turn long, call_id string, name string, arguments string, waits_for array<string>, content string"
RESULTS = "conv_id long, call_id string, content string, turn long"


def test_links_order_and_validation(spark):
    calls = [
        (1, 3, "a", "weather", '{"days": 2, "city": "Köln"}', ["b"], "x"),
        (1, 5, "b", "weather", '{"city": 7}', [], "x"),
        (1, 1, "c", "weather", '{"days": 0, "city": "x"}', ["gone"], "x"),
        (1, 4, "d", "weather", "{}", ["a", "c"], "x"),
        (1, 6, "e", "nothing", "{}", None, "x"),
        (2, 1, "a", "weather", "not json", [], "x"),
        (2, 1, "a", "weather", "not json", [], "x"),
        (3, 1, "p", "weather", '{"city":"x","more":1}', ["q"], "x"),
        (3, 2, "q", None, None, ["p"], "x"),
        (None, 2, "q", None, None, [], "x"),
        (4, 2, None, None, None, [], "x"),
    ]
    results = [(1, "a", "rain", 9), (1, "a", "rain", 9), (1, "b", None, 9), (2, "z", "lost", 9), (None, "a", "lost", 9)]
    tools = spark.createDataFrame([("weather", SCHEMA), ("weather", SCHEMA), (None, "{}")], "name string, schema string")
    found = {(r.conv_id, r.call_id): r for r in T.link_tool_calls(spark.createDataFrame(calls, CALLS), spark.createDataFrame(results, RESULTS), tools).collect()}
    assert len(found) == 9 and found[None, "q"].after_turn == 2 and not found[None, "q"].answered
    order = sorted((r.after_turn, r.step, r.call_id) for r in found.values() if r.conv_id == 1)
    assert [c for _, _, c in order] == ["c", "b", "a", "d", "e"]
    errors = {k[1]: r.error for k, r in found.items() if k[0] == 1}
    assert errors == {"a": None, "b": "$.city: not of type string", "c": "$.days: out of range", "d": "$.city: missing", "e": "unknown tool"}
    assert found[2, "a"].error == "arguments are not JSON" and not found[2, "a"].answered
    assert found[3, "p"].error == "$.more: unknown"
    assert found[3, "p"].after_turn is None or found[3, "q"].after_turn is None
    assert found[1, "a"].messages == (
        '[{"role":"assistant","tool_calls":[{"function":{"arguments":{"city":"Köln","days":2},"name":"weather"},"id":"a","type":"function"}]},{"content":"rain","role":"tool","tool_call_id":"a"}]'
    )
    assert json.loads(found[1, "b"].messages)[1]["content"] is None


def test_long_chains_keep_their_order(spark):
    schema = "conv_id long, call_id string, turn long, waits_for array<string>"
    chain = [(1, f"c{k}", 1, [f"c{k + 1}"] if k < 99 else []) for k in range(100)]
    late = [(2, "c1", 1, ["last"]), *((2, f"c{k}", k, [f"c{k - 1}"]) for k in range(2, 41)), (2, "last", 90, None)]
    cycle = [(3, "a", 1, ["b"]), (3, "b", 2, ["a"]), (3, "behind", 1, ["a"]), (3, "later", 7, ["a"]), (3, "self", 8, ["self"]), (3, "free", 3, [])]
    unknown = [(4, "a", None, ["b"]), (4, "b", None, []), (4, "c", None, ["d"]), (4, "d", 5, [])]
    found = {(r.conv_id, r.call_id): (r.after_turn, r.step) for r in T.call_order(spark.createDataFrame(chain + late + cycle + unknown, schema)).collect()}
    assert len(found) == len(chain + late + cycle + unknown)
    assert [found[1, f"c{k}"] for k in range(100)] == [(1, 99 - k) for k in range(100)]
    assert [found[2, c] for c in ("last", *(f"c{k}" for k in range(1, 41)))] == [(90, k) for k in range(41)]
    assert [found[3, c] for c in ("a", "b", "behind", "self")] == [(None, None)] * 4
    assert (found[3, "later"], found[3, "free"]) == ((7, 0), (3, 0))
    assert [found[4, c] for c in "abcd"] == [(None, 1), (None, 0), (5, 1), (5, 0)]


def test_empty_tables(spark):
    found = T.link_tool_calls(spark.createDataFrame([], CALLS), spark.createDataFrame([], RESULTS), spark.createDataFrame([], "name string, schema string"))
    assert found.count() == 0


def test_canonical_json_is_one_spelling():
    assert T.canonical_json(json.loads('{"b": [1, {"z": null, "a": "é"}], "a": 1.5}')) == '{"a":1.5,"b":[1,{"a":"é","z":null}]}'


def test_common_schemas_and_odd_arguments(spark):
    deep, half = "[" * 200_000 + "]" * 200_000, '{"a": "\\ud83d"}'
    cases = {
        "list": ('{"type":"object","properties":{"a":{"type":["string","null"]}}}', '{"a": null}', None),
        "wrong": ('{"properties":{"a":{"type":["string","null"]}}}', '{"a": 1}', "$.a: not of type string or null"),
        "true": ("true", '{"a": 1}', None),
        "false": ('{"properties":{"a":false}}', '{"a": 1}', "$.a: not allowed"),
        "others": ('{"additionalProperties":{"type":"integer"}}', '{"a": "x"}', "$.a: not of type integer"),
        "half": ("{}", half, None),
        "named": ('{"additionalProperties":false}', '{"\\ud83d": 1}', "$.\\ud83d: unknown"),
        "deep": ("{}", deep, "arguments are nested too deeply"),
        "endless": ("{}", '{"a": 1e999}', "arguments are not JSON"),
        "senseless": ('{"type":7,"enum":3,"required":1,"properties":[],"minimum":"x","items":4}', "[1]", None),
        "unreadable": ("{", "{}", "the tool's schema can't be read"),
    }
    calls = [(1, k, name, name, c[1], [], "x") for k, (name, c) in enumerate(cases.items())]
    tools = spark.createDataFrame([(name, c[0]) for name, c in cases.items()], "name string, schema string")
    found = {r.call_id: r for r in T.link_tool_calls(spark.createDataFrame(calls, CALLS), spark.createDataFrame([], RESULTS), tools).collect()}
    assert {name: r.error for name, r in found.items()} == {name: c[2] for name, c in cases.items()}
    assert json.loads(found["half"].messages)[0]["tool_calls"][0]["function"]["arguments"] == json.loads(half)
    assert json.loads(found["deep"].messages)[0]["tool_calls"][0]["function"]["arguments"] == deep


def test_places_match_a_search_for_longest_chains(spark):
    pick = random.Random(4)
    rows = [(conv, f"c{k}", pick.choice([None, *range(6)]), [f"c{pick.randrange(9)}" for _ in range(pick.choice([0, 0, 1, 2]))]) for conv in range(60) for k in range(7)]
    found = {(r.conv_id, r.call_id): (r.after_turn, r.step) for r in T.call_order(spark.createDataFrame(rows, "conv_id long, call_id string, turn long, waits_for array<string>")).collect()}
    for conv in range(60):
        calls = {c: (turn, set(waits)) for n, c, turn, waits in rows if n == conv}

        def behind(call, seen, calls=calls):
            """All calls that ``call`` waits for, itself included."""
            seen.add(call)
            for other in calls[call][1] & calls.keys() - seen:
                behind(other, seen)
            return seen

        def chain(call, path, calls=calls, behind=behind):
            """The longest chain of waits after the same turn, or None behind a circle."""
            if call in path:
                return None
            before = [chain(o, [*path, call]) for o in calls[call][1] & calls.keys() if last(o) == last(call)]
            return None if None in before else max((b + 1 for b in before), default=0)

        def last(call, calls=calls, behind=behind):
            return max((calls[c][0] for c in behind(call, set()) if calls[c][0] is not None), default=None)

        for call in calls:
            step = chain(call, [])
            assert found[conv, call] == ((None, None) if step is None else (last(call), step)), (conv, call, calls)
