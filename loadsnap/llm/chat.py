"""Put logged chats with tool calls into order and write them as canonical JSON.

A log holds events in any order: messages, tool calls and their results. Results are linked to calls by
the call's identifier, events are ordered so that each follows the one it answers, and the arguments of
calls are checked against the tool's parameters. All steps are joins and expressions; a conversation is
never gathered in one place, however long it is.
"""

from __future__ import annotations

from collections.abc import Mapping
from math import ceil, log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadsnap.session import saved


#: Kinds of JSON values by the type that Spark sees in them.
TYPES = {
    "string": "^STRING$",
    "integer": "^BIGINT$",
    "number": "^(BIGINT|DOUBLE|DECIMAL.*)$",
    "boolean": "^BOOLEAN$",
    "array": "^ARRAY",
    "object": "^OBJECT",
}

#: What a value must be: a type's name, a set of allowed strings, a list with the kind of an array's items, or the
#: fields of an object.
Kind = str | frozenset[str] | list["Kind"] | Mapping[str, tuple["Kind", bool]]
#: Tools by name, each with its parameters: name -> (kind, whether it is required).
Tools = Mapping[str, Mapping[str, tuple[Kind, bool]]]


def canonical(json: Column) -> Column:
    """The same JSON with sorted keys and no white space; NULL if it is not valid."""
    return F.to_json(F.try_parse_json(json))


def value_errors(value: Column, path: Column, kind: Kind) -> Column:
    """What is wrong with a variant, as an array of short texts that name the place by its ``path``."""
    wrong = lambda expected: F.array(F.concat(path, F.lit(f" is not {expected}")))
    right = F.array().cast("array<string>")
    if isinstance(kind, Mapping):
        fields = F.try_variant_get(value, "$", "map<string,variant>")
        return F.when(fields.isNull(), wrong("object")).otherwise(field_errors(fields, F.concat(path, F.lit(".")), kind))
    if isinstance(kind, list):
        items = F.try_variant_get(value, "$", "array<variant>")
        place = lambda i: F.concat(path, F.lit("["), i.cast("string"), F.lit("]"))
        errors = F.flatten(F.transform(items, lambda item, i: value_errors(item, place(i), kind[0])))
        return F.when(items.isNull(), wrong("array")).otherwise(errors)
    found = F.coalesce(F.schema_of_variant(value), F.lit("VOID"))
    if isinstance(kind, str):
        return F.when(found.rlike(TYPES[kind]), right).otherwise(wrong(kind))
    allowed = found.rlike(TYPES["string"]) & F.try_variant_get(value, "$", "string").isin(*kind)
    return F.when(allowed, right).otherwise(wrong(f"one of {', '.join(sorted(kind))}"))


def field_errors(fields: Column, prefix: Column, expected: Mapping[str, tuple[Kind, bool]]) -> Column:
    """The errors of an object's fields in the order of ``expected``, then the fields that are not expected."""
    found = []
    for field, (kind, required) in expected.items():
        value, path = F.element_at(fields, F.lit(field)), F.concat(prefix, F.lit(field))
        missing = F.array(F.concat(F.lit("missing "), path)) if required else F.array().cast("array<string>")
        found.append(F.when(value.isNull(), missing).otherwise(value_errors(value, path, kind)))
    extra = F.array_sort(F.array_except(F.map_keys(fields), F.array(*[F.lit(f) for f in expected]).cast("array<string>")))
    return F.concat(*found, F.transform(extra, lambda f: F.concat(F.lit("unknown "), prefix, f)))


def argument_errors(name: Column, arguments: Column, tools: Tools) -> Column:
    """What is wrong with the arguments of a call, as an array of short texts."""
    fields = F.try_variant_get(F.try_parse_json(arguments), "$", "map<string,variant>")
    by_tool = F.when(name.isNull(), F.array(F.lit("no tool")))
    for tool, parameters in tools.items():
        by_tool = by_tool.when((name == tool) & fields.isNotNull(), field_errors(fields, F.lit(""), parameters))
    return by_tool.when(fields.isNull(), F.array(F.lit("not a JSON object"))).otherwise(F.array(F.lit("unknown tool")))


def depths(nodes: DataFrame) -> DataFrame:
    """``node`` and ``depth``, the number of steps up to a node without parent (node, parent).

    In each round a node's pointer skips to where its target points, so a chain of n nodes takes log2(n)
    rounds. Nodes on or below a cycle never arrive; their depth is NULL. A parent that is no node itself
    counts as none.
    """
    nodes = nodes.groupBy("node").agg(F.min("parent").alias("parent"))
    known = nodes.select(F.col("node").alias("parent"))
    state = saved(
        nodes.where("parent is not null").join(known, "parent").select("node", F.col("parent").alias("to"), F.lit(1).alias("depth")).union(
            nodes.join(known, "parent", "left_anti").select("node", F.lit(None).cast(nodes.schema["node"].dataType), F.lit(0))
        ),
        "depths",
    )
    for _ in range(ceil(log2(max(2, state.count()))) + 1):
        if state.where("to is not null").isEmpty():
            break
        ahead = state.select(F.col("node").alias("to"), F.col("to").alias("next"), F.col("depth").alias("more"))
        state = saved(
            state.where("to is not null")
            .join(ahead, "to")
            .select("node", F.col("next").alias("to"), (F.col("depth") + F.col("more")).alias("depth"))
            .union(state.where("to is null").select("node", "to", "depth")),
            "depths",
        )
    return state.select("node", F.when(F.col("to").isNull(), F.col("depth")).alias("depth"))


def link_tool_calls(events: DataFrame, tools: Tools) -> DataFrame:
    """One row per event: conv_id, event_id, ``position``, kind, ``linked``, ``errors`` and ``line``.

    ``events`` has conv_id, event_id, parent_id, kind (message, call or result), role, content, call_id, name
    and arguments. A result follows its call, any other event its parent. Sorting a conversation by
    ``position``, then event_id, puts every event after those that it depends on; position is NULL where they
    form a cycle. ``linked`` tells whether a call has a result and a result its call (messages: NULL), ``errors``
    what is wrong with a call's arguments, and ``line`` is the event as canonical JSON. Of calls that share an
    identifier in a conversation, results go to the one with the smallest event_id. Repeated events are kept and
    share a position; a NULL identifier links nothing. Other columns are ignored.
    """
    node = lambda event: F.struct(F.col("conv_id").alias("conv"), F.col(event).alias("event"))
    link = ["conv_id", "call_id"]
    named = events.where("call_id is not null")
    calls = named.where("kind = 'call'").groupBy(*link).agg(F.min("event_id").alias("call_event"))
    results = named.where("kind = 'result'").select(*link).distinct().withColumn("has_result", F.lit(True))
    pairs = calls.join(results.hint("shuffle_hash"), link, "full")
    linked = events.join(pairs.hint("shuffle_hash"), link, "left").select(
        *[events[c] for c in ("conv_id", "event_id", "kind", "role", "content", "call_id", "name", "arguments")],
        F.when(F.col("kind") == "result", F.coalesce("call_event", "parent_id")).otherwise(F.col("parent_id")).alias("after"),
        F.when(F.col("kind") == "call", F.coalesce("has_result", F.lit(False)))
        .when(F.col("kind") == "result", F.col("call_event").isNotNull())
        .alias("linked"),
    )
    linked = saved(linked, "linked-events")
    parent = F.when(F.col("after").isNotNull(), node("after"))
    order = depths(linked.select(node("event_id").alias("node"), parent.alias("parent")))
    is_call = F.col("kind") == "call"
    call = F.struct(F.col("call_id").alias("id"), "name", F.coalesce(canonical(F.col("arguments")), "arguments").alias("arguments"))
    line = F.struct(
        "role",
        "content",
        F.when(is_call, F.array(call)).alias("tool_calls"),
        F.when(F.col("kind") == "result", F.col("call_id")).alias("tool_call_id"),
    )
    return linked.join(order, node("event_id") == F.col("node"), "left").select(
        "conv_id",
        "event_id",
        F.col("depth").alias("position"),
        "kind",
        "linked",
        F.when(is_call, argument_errors(F.col("name"), F.col("arguments"), tools)).alias("errors"),
        canonical(F.to_json(line)).alias("line"),
    )
