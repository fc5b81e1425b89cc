"""Chat formatting for tool use: calls linked with their results, ordered, validated and written as canonical JSON.

An assistant message holds calls as JSON, ``{"tool_calls": [{"id", "name", "arguments"}]}``; a message
of the role ``tool`` holds a result, ``{"tool_call_id", "content"}``. Calls and results are joined by
conversation and identifier. An argument ``"$result:ID"`` uses the result of another call, and a call's
``level`` is one above the highest level it uses, so ordering a conversation by ``level``, ``turn`` and
``place`` puts every call behind the calls it needs. Arguments are checked against the tools' parameters.

Only DataFrame functions are used, and no conversation is gathered in one task. Every case has a result:

* messages of other roles, null texts and texts that are not such JSON hold no call and no result;
* a call without a result has a null ``result``; of several results for one call the earliest counts;
* calls that repeat an identifier each get the result; results without a call are listed without a name;
* calls that need each other in a circle, or a call that does not exist, have a null ``level``;
* repeated messages count once; an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leaguehouse.session import stored

_REFERENCE = r'"\$result:([^"]+)"'
_CALLS = "tool_calls array<struct<id string, name string, arguments variant>>"


def calls(messages: DataFrame) -> DataFrame:
    """One row per call: ``conv_id``, ``turn``, ``place``, ``call_id``, ``name``, ``arguments`` (JSON with sorted keys)."""
    parsed = messages.where("role = 'assistant'").select("conv_id", "turn", F.from_json("text", _CALLS).alias("m"))
    rows = parsed.select("conv_id", "turn", F.posexplode("m.tool_calls").alias("place", "c")).where("c.id is not null")
    return rows.select("conv_id", "turn", "place", F.col("c.id").alias("call_id"), F.col("c.name").alias("name"),
                       F.to_json("c.arguments").alias("arguments")).distinct()


def results(messages: DataFrame) -> DataFrame:
    """One row per answered identifier: the earliest result and its turn."""
    parsed = messages.where("role = 'tool'").select("conv_id", "turn", F.from_json("text", "tool_call_id string, content string").alias("m"))
    return (parsed.where("m.tool_call_id is not null").groupBy("conv_id", F.col("m.tool_call_id").alias("call_id"))
            .agg(F.min(F.struct("turn", "m.content")).alias("r"))
            .select("conv_id", "call_id", F.col("r.turn").alias("result_turn"), F.col("r.content").alias("result")))


def _skipped(pointers: DataFrame, longest: int) -> DataFrame:
    """``pointers`` from calls to a ``target`` that lies ``steps`` needs ahead, followed through other pointers to their end.

    Each round doubles how far a pointer reaches, up to ``longest``; those in a circle, or leading into one, keep pointing there.
    """
    reach = 1
    while reach < longest:
        ahead = pointers.select("conv_id", F.col("call_id").alias("target"), F.col("target").alias("next"), F.col("steps").alias("more"))
        joined = stored(pointers.select("conv_id", "call_id", "target", "steps").join(ahead, ["conv_id", "target"], "left"), "call-pointers")
        pointers = joined.select("conv_id", "call_id", F.coalesce("next", "target").alias("target"),
                                 (F.col("steps") + F.coalesce("more", F.lit(0))).alias("steps"))
        if joined.where("next is not null").isEmpty():
            break
        reach *= 2
    return pointers


def levels(linked: DataFrame) -> DataFrame:
    """The level of every call (``conv_id``, ``call_id``) whose needs can be met.

    Chains of calls that need one other call each are skipped in rounds that grow with the logarithm of their length.
    Calls with several needs are then ordered among themselves, one round for each that stands behind another.
    """
    call = ["conv_id", "call_id"]
    needs = stored(linked.select(*call, F.explode(F.array_distinct(
        F.regexp_extract_all("arguments", F.lit(_REFERENCE), F.lit(1)))).alias("needed")).distinct(), "call-needs")
    counted = needs.groupBy(*call).agg(F.count("*").alias("n"), F.min("needed").alias("target"))
    longest = counted.groupBy("conv_id").count().agg(F.max("count")).first()[0] or 0
    pointers = _skipped(counted.where("n = 1").select(*call, "target", F.lit(1).cast("bigint").alias("steps")), longest + 1)
    ends = pointers.select("conv_id", F.col("call_id").alias("needed"), "target", "steps")
    waiting = (needs.join(counted.where("n > 1"), call, "left_semi").join(ends, ["conv_id", "needed"], "left")
               .select(*call, F.coalesce("target", "needed").alias("needed"), (F.coalesce("steps", F.lit(0)) + 1).alias("steps"),
                       F.lit(None).cast("bigint").alias("level")))
    latest = linked.select(*call).distinct().join(needs, call, "left_anti").withColumn("level", F.lit(0).cast("bigint"))
    placed = latest
    while True:
        met = latest.select("conv_id", F.col("call_id").alias("needed"), F.col("level").alias("found"))
        waiting = stored(waiting.join(met, ["conv_id", "needed"], "left").select(
            *call, "needed", "steps", F.coalesce("level", F.col("found") + F.col("steps")).alias("level")), "call-needs")
        latest = stored(waiting.groupBy(*call).agg(F.max("level").alias("level"), F.count_if(F.col("level").isNull()).alias("open"))
                        .where("open = 0").drop("open"), "call-levels")
        if latest.isEmpty():
            break
        placed, waiting = placed.unionByName(latest), waiting.join(latest, call, "left_anti")
    ends = placed.select("conv_id", F.col("call_id").alias("target"), "level")
    return placed.unionByName(pointers.join(ends, ["conv_id", "target"]).select(*call, (F.col("level") + F.col("steps")).alias("level")))


def _problems(arguments: Column, parameters: Column) -> Column:
    """What is wrong with a call's arguments, given its tool's parameters as an array of structs."""
    given = F.from_json(arguments, "map<string,variant>")
    kind_of = lambda v: F.lower(F.regexp_extract(F.schema_of_variant(v), r"^\w+", 0))
    numbers = F.array(*map(F.lit, ("bigint", "decimal", "double", "float")))
    fits = lambda p, kind: F.when(p["kind"] == "number", F.array_contains(numbers, kind)).when(
        p["kind"] == "integer", kind == "bigint").otherwise(kind == p["kind"])
    missing = F.transform(F.filter(parameters, lambda p: p["required"] & ~F.map_contains_key(given, p["parameter"])),
                          lambda p: F.concat(F.lit("missing "), p["parameter"]))
    wrong = F.transform(F.filter(parameters, lambda p: F.map_contains_key(given, p["parameter"]) & ~fits(p, kind_of(given[p["parameter"]]))),
                        lambda p: F.concat(F.lit("wrong type of "), p["parameter"]))
    unknown = F.transform(F.array_except(F.map_keys(given), F.transform(parameters, lambda p: p["parameter"])),
                          lambda k: F.concat(F.lit("unknown "), k))
    return (F.when(parameters.isNull(), F.array(F.lit("unknown tool"))).when(given.isNull(), F.array(F.lit("arguments are no object")))
            .otherwise(F.array_sort(F.concat(missing, wrong, unknown))))


def link_tool_calls(messages: DataFrame, tools: DataFrame) -> DataFrame:
    """One row per call or unasked result, with its ``level``, ``problems`` and canonical ``json``.

    ``tools`` has a row per parameter: ``name``, ``parameter``, ``kind`` (string, integer, number, boolean, array or
    object) and ``required``.
    """
    linked = stored(calls(messages).join(results(messages), ["conv_id", "call_id"], "full"), "linked-calls")
    asked = linked.where("place is not null")
    schemas = tools.groupBy("name").agg(F.collect_set(F.struct("parameter", "kind", "required")).alias("parameters"))
    found = (linked.join(levels(asked), ["conv_id", "call_id"], "left").join(schemas, "name", "left"))
    problems = F.when(F.col("place").isNull(), F.array(F.lit("result without a call"))).otherwise(_problems(F.col("arguments"), F.col("parameters")))
    # Keys in alphabetical order at every depth; absent values are left out.
    line = F.to_json(F.struct(F.parse_json("arguments").alias("arguments"), F.col("call_id").alias("id"), "name", "result"))
    return found.select("conv_id", "turn", "place", "call_id", "name", "level", "result_turn", "result", "arguments",
                        problems.alias("problems"), line.alias("json"))
