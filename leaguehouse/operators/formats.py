"""Changes in the format of the API's responses from run to run."""

from __future__ import annotations

import json

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leaguehouse.session import ship_by_value
from leaguehouse.sources import feed as feed_src

ship_by_value(__name__)

_KINDS = {dict: "object", list: "array", str: "string", bool: "boolean", int: "number", float: "number", type(None): None}


def paths_of(body: str) -> list[dict]:
    """Each key and list element of a JSON object as its path and kind; null values have no kind."""
    found, waiting = {}, [("", json.loads(body, parse_int=float))]
    while waiting:
        path, value = waiting.pop()
        if isinstance(value, dict):
            inside = [(f"{path}.{key}" if path else key, v) for key, v in value.items()]
        else:
            inside = [(path + "[]", v) for v in value]
        for at, v in inside:
            found[at, _KINDS[type(v)]] = None
        waiting += [pair for pair in inside if isinstance(pair[1], dict | list)]
    return [{"path": path, "kind": kind} for path, kind in found]


def _paths(bodies: pa.Array) -> pa.Array:
    """Paths of each body. One body is held as text at a time, and bodies of one format share their paths."""
    formats, found = {}, []
    for body in bodies:
        text = body.as_py()
        paths = text and paths_of(text)
        found.append(paths and formats.setdefault(tuple((p["path"], p["kind"]) for p in paths), paths))
    return pa.array(found, pa.list_(pa.struct([("path", pa.string()), ("kind", pa.string())])))


def api_format_changes(feed: DataFrame) -> DataFrame:
    """Paths that appeared, vanished or changed type in a resource's responses since its previous run.

    Each body is reduced to its distinct paths where it is read; only those are grouped by run.
    """
    bodies = feed_src.parse(feed_src.distinct_responses(feed.where("http_status = 200")).withColumn("text", F.col("body")))
    paths = F.arrow_udf(_paths, "array<struct<path:string,kind:string>>")
    seen = bodies.where("body_kind = 'object'").select("resource", "run_started_at", paths(F.when(F.col("body_kind") == "object", F.col("text"))).alias("paths"))
    turn = F.dense_rank().over(Window.partitionBy("resource").orderBy("run_started_at"))
    # One row per resource and run.
    runs = seen.select("resource", "run_started_at").distinct().withColumn("turn", turn)
    types = (seen.select("resource", "run_started_at", F.explode("paths").alias("p")).groupBy("resource", "run_started_at", "p.path")
             .agg(F.array_join(F.array_sort(F.collect_set("p.kind")), ",").alias("types")).join(runs, ["resource", "run_started_at"]))
    new = types.select("resource", "turn", "path", F.col("types").alias("new_types"))
    old = types.select("resource", (F.col("turn") + 1).alias("turn"), "path", F.col("types").alias("old_types"))
    change = (F.when(F.col("old_types").isNull(), "appeared").when(F.col("new_types").isNull(), "vanished")
              .when((F.col("old_types") != "") & (F.col("new_types") != "") & (F.col("old_types") != F.col("new_types")), "type_changed"))
    return (new.join(old, ["resource", "turn", "path"], "full").join(runs.where("turn > 1"), ["resource", "turn"])
            .withColumn("change", change).where("change is not null")
            .select("resource", "run_started_at", "path", "change", "old_types", "new_types"))
