"""Landed API responses: reading, de-duplicating and parsing.

The feed is a table with one row per HTTP response (see
``schemas.FEED_RESPONSES``). A response may be delivered more than once; copies
share ``response_id`` and are identical. Bodies are parsed exactly once, with a
declared schema whose leaves are ``variant`` so that absent keys, explicit
nulls and non-array lists stay distinguishable (see ``functions.json``).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leaguehouse.functions.json import elements, value
from leaguehouse.schemas import FEED_RESPONSES

# List key of each resource; the single-team resource has none.
LIST_KEYS = {
    "teams": "teams",
    "matches": "matches",
    "standings": "standings",
    "scorers": "scorers",
    "competitions": "competitions",
}

# Top-level keys the loader reads; everything else in a body is ignored. Lists
# are parsed straight into arrays of variants (one small variant per element);
# the competition and season objects stay variants so that absent and null
# leaves remain distinguishable.
BODY_SCHEMA = (
    "array<struct<competition:variant,season:variant,teams:array<variant>,matches:array<variant>,"
    "standings:array<variant>,scorers:array<variant>,competitions:array<variant>,end_mark:bigint>>"
)
STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def read_feed(spark: SparkSession, path: str) -> DataFrame:
    """Landed responses stored as Parquet at ``path``."""
    return spark.read.schema(FEED_RESPONSES).parquet(path)


def endpoint_resource(endpoint: Column) -> Column:
    """The API resource an endpoint path names (see ``sources.rest.RESOURCE_PATHS``)."""
    path = F.regexp_extract(endpoint, r"^([^?]*)", 1)
    return (
        F.when(path == "competitions", F.lit("competitions"))
        .when(path.rlike(r"^competitions/[^/]+$"), F.lit("competition"))
        .when(path.rlike(r"^teams/[^/]+$"), F.lit("team"))
        .otherwise(F.regexp_extract(path, r"^competitions/[^/]+/([a-z]+)$", 1))
    )


def read_landed_files(spark: SparkSession, folder: str, run_started_at: str) -> DataFrame:
    """Saved API responses, one file per response named by its quoted endpoint, as feed rows.

    Each file is read whole (``wholetext``) into one row; the endpoint,
    resource, competition code and season come from the file name, the
    request order from the file's position in name order, the fetch time from
    its modification time. All of it is column expressions: nothing is read on
    the driver. The request numbering ranks one run's file names only, so it
    is bounded by the number of API requests a run makes, not by data volume.
    """
    files = spark.read.text(folder, wholetext=True).select(
        F.col("value").alias("body"), F.col("_metadata.file_name").alias("_name"),
        F.col("_metadata.file_modification_time").alias("fetched_at"))
    # The file name is reported in URI form: decode once for the name on disk,
    # and once more for the endpoint the name quotes.
    endpoint = F.url_decode(F.url_decode(F.col("_name")))
    run = F.to_timestamp(F.lit(run_started_at))
    # Only the file names are ranked: the bodies are joined to their numbers.
    names = spark.read.format("binaryFile").load(folder).select(F.col("_metadata.file_name").alias("_name")).distinct()
    numbers = names.select("_name", F.row_number().over(Window.orderBy("_name")).alias("_seq"))
    return files.join(numbers, "_name").select(
        F.xxhash64(F.lit(run_started_at), F.col("_name")).alias("response_id"),
        run.alias("run_started_at"),
        F.col("_seq").alias("request_seq"),
        endpoint_resource(endpoint).alias("resource"),
        F.nullif(F.regexp_extract(endpoint, r"^competitions/([^/?]+)", 1), F.lit("")).alias("competition_code"),
        F.nullif(F.regexp_extract(endpoint, r"[?&]season=(\d+)", 1), F.lit("")).cast("int").alias("season"),
        endpoint.alias("endpoint"),
        "fetched_at",
        F.lit(200).alias("http_status"),
        "body",
    )


def distinct_responses(feed: DataFrame) -> DataFrame:
    """One row per response_id.

    Repeated deliveries are identical copies, so a whole-row ``distinct`` is
    the same as de-duplicating on the id, and it runs as a hash aggregate with
    map-side combining instead of sorting the bodies.
    """
    return feed.distinct()


def first_per_endpoint(responses: DataFrame) -> DataFrame:
    """Within each run keep, for every endpoint, the response with the lowest request_seq.

    Repeated deliveries share run, endpoint and request_seq, so this also drops
    copies: applied to the raw feed it needs no separate de-duplication, and
    Spark keeps only the first row per endpoint within each task before the
    shuffle.
    """
    w = Window.partitionBy("run_started_at", "endpoint").orderBy("request_seq", "response_id")
    return responses.withColumn("_n", F.row_number().over(w)).where("_n = 1").drop("_n")


def list_key(resource: Column) -> Column:
    expr = F.lit(None).cast("string")
    for res, key in LIST_KEYS.items():
        expr = F.when(resource == res, F.lit(key)).otherwise(expr)
    return expr


def parse(responses: DataFrame) -> DataFrame:
    """Parse every body once.

    Adds ``body_kind`` ('object', 'array', 'invalid' or 'other'), ``doc`` (the
    parsed top-level struct), ``list_key``, ``items`` (the resource's list as
    ``array<variant>``, NULL when it is not an array) and ``list_state``
    ('array', 'absent', 'null' or 'other'), and drops the raw body.

    A body is parsed as the first element of a list whose second and last one holds
    the body's hash. Text behind the object, a second object, a closing bracket or
    an empty body keeps the mark from its place, where a parser that reads one value
    would stop early and not notice. An object that repeats a key is invalid, since
    either value might be meant.

    The declared parse cannot tell an absent list from a null one, nor a
    broken body from a non-object. Only those rare rows - no usable list, or a
    body the declared parse rejects - are parsed a second time, generically,
    to tell them apart.
    """
    mark = F.xxhash64("body")
    marked = F.concat(F.lit("["), F.col("body"), F.lit(',{"end_mark":'), mark.cast("string"), F.lit("}]"))

    def first_if_marked(parsed: Column, mark_of: Callable[[Column], Column]) -> Column:
        """The first element of a parsed list if the only other one holds the mark. The list is parsed once, for a function to look at."""
        return F.get(F.transform(F.array(parsed), lambda p: F.when((F.size(p) == 2) & (mark_of(F.get(p, F.lit(1))) == mark), F.get(p, F.lit(0)))), F.lit(0))

    def once(rows: DataFrame, column: Column, name: str) -> DataFrame:
        """Adds a column through a one-row generator: filters on parsed values (verdicts, ids) cannot be pushed
        beneath it, so the optimizer never copies the parse into a condition, nor into each column that uses it."""
        return rows.select("*", F.inline(F.array(F.struct(column.alias(name)))))

    listed = F.coalesce(*[F.when(F.col("resource") == res, F.col(f"doc.{key}")) for res, key in LIST_KEYS.items()])
    clean = F.col("doc").isNotNull() & (listed.isNotNull() | list_key(F.col("resource")).isNull())
    parsed = once(responses, first_if_marked(F.from_json(marked, BODY_SCHEMA, STRICT), lambda last: last["end_mark"]), "doc")
    parsed = once(parsed, F.when(~clean, first_if_marked(elements(F.try_parse_json(marked)), lambda last: value(last, "end_mark", "bigint"))), "generic")
    generic = F.col("generic")
    kind = (
        F.when(clean, F.lit("object"))
        .when(generic.isNull(), F.lit("invalid"))
        .when(elements(generic).isNotNull(), F.lit("array"))
        .when(F.try_variant_get(generic, "$", "map<string,variant>").isNotNull(), F.lit("object"))
        .otherwise(F.lit("other"))
    )
    typed = F.lit(None).cast("array<variant>")
    fallback = F.lit(None).cast("array<variant>")
    raw = F.lit(None).cast("variant")
    for res, key in LIST_KEYS.items():
        is_res = F.col("resource") == res
        typed = F.when(is_res, F.col(f"doc.{key}")).otherwise(typed)
        fallback = F.when(is_res, elements(generic, f"$.{key}")).otherwise(fallback)
        raw = F.when(is_res, F.variant_get(generic, f"$.{key}", "variant")).otherwise(raw)
    items = F.when(clean, typed).otherwise(fallback)
    state = (
        F.when(F.col("items").isNotNull(), F.lit("array"))
        .when(F.col("body_kind") != "object", F.lit(None))
        .when(raw.isNull(), F.lit("absent"))
        .when(F.is_variant_null(raw), F.lit("null"))
        .otherwise(F.lit("other"))
    )
    return (
        parsed.withColumn("body_kind", kind)
        .withColumn("list_key", list_key(F.col("resource")))
        .withColumn("items", F.when(F.col("body_kind") == "object", items))
        .withColumn("list_state", F.when(F.col("list_key").isNotNull(), state))
        .drop("body", "generic")
    )


def verdict() -> Column:
    """Pass/fail verdict of a parsed response, the first rule that applies."""
    n = F.size(F.col("items"))
    return (
        F.when(F.col("http_status") != 200, F.lit("http_error"))
        .when(F.col("body_kind") != "object", F.lit("not_object"))
        .when(F.col("list_key").isNull(), F.lit("ok"))
        .when(F.col("list_state") == "absent", F.lit("missing_key"))
        .when(F.col("items").isNull() | (n == 0), F.lit("empty_list"))
        .otherwise(F.lit("ok"))
    )


def record_count() -> Column:
    """Number of elements under the list key, when it holds an array."""
    return F.when(F.col("items").isNotNull(), F.size(F.col("items")))


def checked(responses: DataFrame) -> DataFrame:
    """Parsed responses with their ``verdict`` and ``record_count``."""
    p = parse(responses)
    v = verdict()
    return p.withColumn("verdict", v).withColumn(
        "record_count",
        F.when((v == "ok") & F.col("list_key").isNotNull(), record_count()).cast("int"),
    )


def body_competition_id() -> Column:
    return value(F.col("doc.competition"), "$.id", "bigint")


def landed_payload_scan(feed: DataFrame) -> DataFrame:
    """Typed payload rows, one per distinct response."""
    p = parse(distinct_responses(feed))
    return p.select(
        "response_id", "resource", "competition_code", "season", "endpoint", "request_seq",
        "run_started_at", "http_status", "body_kind",
        F.when(F.col("body_kind") == "object", body_competition_id()).alias("competition_id"),
        "list_key",
        record_count().cast("int").alias("record_count"),
    )


def payload_dedup(feed: DataFrame) -> DataFrame:
    """Collapse repeated deliveries: one row per response with its delivery count.

    Copies are identical, so grouping on the id and the carried columns is
    grouping on the id; it runs as a hash aggregate and never reads bodies.
    """
    cols = ["response_id", "resource", "endpoint", "run_started_at", "request_seq", "fetched_at"]
    return feed.groupBy(*cols).agg(F.count(F.lit(1)).alias("deliveries"))


def payload_checks(feed: DataFrame) -> DataFrame:
    """A pass/fail verdict for each distinct response, before anything is flattened."""
    return checked(distinct_responses(feed)).select(
        "response_id", "resource", "competition_code", "verdict", "record_count"
    )


def latest_payload_per_endpoint(feed: DataFrame) -> DataFrame:
    """For every endpoint, the newest passing response and how many passed."""
    ok = checked(distinct_responses(feed)).where(F.col("verdict") == "ok")
    newest = F.max_by(F.struct("response_id", "resource", "fetched_at"), F.struct("fetched_at", "response_id"))
    return ok.groupBy("endpoint").agg(
        newest.alias("n"), F.count(F.lit(1)).alias("responses_ok")
    ).select("endpoint", "n.response_id", "n.resource", "n.fetched_at", "responses_ok")


# Reference SQL (DuckDB) over the landed feed, used by the tests.
_RESPONSES_SQL = """
with r as (select distinct * from feed_responses),
k as (
  select *,
         case resource when 'teams' then 'teams' when 'matches' then 'matches' when 'standings' then 'standings'
                       when 'scorers' then 'scorers' when 'competitions' then 'competitions' end as list_key,
         json_valid(body) as valid
  from r
),
j as (
  select *,
         case when not valid then 'invalid' when json_type(body::json) = 'OBJECT' then 'object'
              when json_type(body::json) = 'ARRAY' then 'array' else 'other' end as body_kind,
         case when valid and json_type(body::json) = 'OBJECT' and list_key is not null
              then json_extract(body::json, '$.' || list_key) end as list_value
  from k
)
select *,
       case when list_value is not null and json_type(list_value) = 'ARRAY'
            then cast(json_array_length(list_value) as integer) end as n
from j
"""

PAYLOAD_CHECKS_SQL = """
with x as (""" + _RESPONSES_SQL + """)
select response_id, resource, competition_code,
       case when http_status <> 200 then 'http_error'
            when body_kind <> 'object' then 'not_object'
            when list_key is null then 'ok'
            when list_value is null then 'missing_key'
            when n is null or n = 0 then 'empty_list'
            else 'ok' end as verdict,
       case when http_status = 200 and body_kind = 'object' and list_key is not null and n > 0 then n end
         as record_count
from x
"""

LANDED_PAYLOAD_SCAN_SQL = """
with x as (""" + _RESPONSES_SQL + """)
select response_id, resource, competition_code, season, endpoint, request_seq, run_started_at, http_status,
       body_kind,
       case when body_kind = 'object' then try_cast(json_extract(body::json, '$.competition.id') as bigint) end
         as competition_id,
       list_key, n as record_count
from x
"""

PAYLOAD_DEDUP_SQL = """
select response_id, any_value(resource) as resource, any_value(endpoint) as endpoint,
       any_value(run_started_at) as run_started_at, any_value(request_seq) as request_seq,
       any_value(fetched_at) as fetched_at, count(*) as deliveries
from feed_responses group by response_id
"""

LATEST_PAYLOAD_PER_ENDPOINT_SQL = """
with c as (""" + PAYLOAD_CHECKS_SQL + """),
ok as (select r.* from (select distinct * from feed_responses) r join c using (response_id) where c.verdict = 'ok')
select endpoint, arg_max(response_id, (fetched_at, response_id)) as response_id,
       arg_max(resource, (fetched_at, response_id)) as resource, max(fetched_at) as fetched_at,
       count(*) as responses_ok
from ok group by endpoint
"""
