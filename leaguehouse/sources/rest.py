"""The football API as a Spark data source.

``spark.read.format("football_api")`` turns a list of API requests into payload
rows shaped like the landed feed (``schemas.FEED_RESPONSES``). Each request is
one input partition, so requests run in parallel across executors and a
failed request is retried with its task. Transport errors become rows with
``http_status`` 0 and the error text as body, so one bad request never fails
the scan; the payload checks then reject it.

Options:

* ``base_url`` - API root, e.g. ``https://api.example.org/v4``; a ``file://``
  root reads responses saved as files named by the quoted endpoint (offline runs).
* ``requests`` - JSON list of objects with ``resource`` and, as the resource
  needs, ``code``, ``season``, ``team_id`` or an explicit ``endpoint``.
* ``token`` - sent as the ``X-Auth-Token`` header; never stored in rows.
* ``timeout`` - seconds per request (default 30).
* ``run_started_at`` - ISO timestamp stamped on every row (default: now, UTC).
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from leaguehouse.schemas import FEED_RESPONSES
from leaguehouse.session import ship_by_value

ship_by_value(__name__)

# Path of each API resource; {code}, {team_id} are filled from the request.
RESOURCE_PATHS = {
    "competitions": "competitions",
    "competition": "competitions/{code}",
    "matches": "competitions/{code}/matches",
    "standings": "competitions/{code}/standings",
    "teams": "competitions/{code}/teams",
    "team": "teams/{team_id}",
    "scorers": "competitions/{code}/scorers",
}


def endpoint_of(request: dict) -> str:
    """The API path (and query) of one request."""
    if request.get("endpoint"):
        return request["endpoint"]
    path = RESOURCE_PATHS[request["resource"]].format(code=request.get("code", "PL"),
                                                     team_id=request.get("team_id"))
    if request["resource"] == "matches" and request.get("season"):
        path += f"?season={int(request['season'])}"
    return path


class _Request(InputPartition):
    def __init__(self, seq: int, request: dict):
        super().__init__(seq)
        self.seq = seq
        self.request = request


def _fetch(base_url: str, endpoint: str, token: str | None, timeout: float) -> tuple[int, str]:
    if base_url.startswith("file://"):
        root = urllib.parse.urlparse(base_url).path.rstrip("/")
        name = urllib.parse.quote(endpoint, safe="")
        try:
            with open(f"{root}/{name}", encoding="utf-8") as fh:
                return 200, fh.read()
        except FileNotFoundError:
            return 404, json.dumps({"message": "not found", "errorCode": 404})
    req = urllib.request.Request(f"{base_url.rstrip('/')}/{endpoint}")
    if token:
        req.add_header("X-Auth-Token", token)
    try:
        with urllib.request.urlopen(req, timeout=timeout) as resp:
            return resp.status, resp.read().decode("utf-8", errors="replace")
    except urllib.error.HTTPError as err:
        return err.code, err.read().decode("utf-8", errors="replace")
    except (urllib.error.URLError, TimeoutError, OSError) as err:
        return 0, json.dumps({"message": str(err)})


def _response_id(run_started_at: dt.datetime, seq: int, endpoint: str) -> int:
    digest = hashlib.sha256(f"{run_started_at.isoformat()}|{seq}|{endpoint}".encode()).digest()
    return int.from_bytes(digest[:8], "big") >> 1


def fetcher(base_url: str, token: str | None = None, timeout: float = 30) -> Callable[[DataFrame], DataFrame]:
    """A function that sends a table of requests (``schemas.FEED_REQUESTS``) and returns their answers as feed rows.

    Spark tasks send the requests, each its own share one after the other.
    """

    def answers(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for r in batch.itertuples():
                status, body = _fetch(base_url, r.endpoint, token, timeout)
                rows.append((_response_id(r.run_started_at, r.request_seq, r.endpoint), r.run_started_at, r.request_seq, r.resource, r.competition_code,
                             None if pd.isna(r.season) else int(r.season), r.endpoint, pd.Timestamp.now("UTC").tz_localize(None), status, body))
            yield pd.DataFrame(rows, columns=FEED_RESPONSES.fieldNames())

    return lambda requests: requests.mapInPandas(answers, FEED_RESPONSES)


class FootballApiReader(DataSourceReader):
    def __init__(self, options: dict):
        self.base_url = options.get("base_url", "")
        self.requests = json.loads(options.get("requests", "[]"))
        self.token = options.get("token")
        self.timeout = float(options.get("timeout", 30))
        started = options.get("run_started_at")
        self.run_started_at = (dt.datetime.fromisoformat(started) if started
                               else dt.datetime.now(dt.timezone.utc).replace(microsecond=0))
        if self.run_started_at.tzinfo is None:
            self.run_started_at = self.run_started_at.replace(tzinfo=dt.timezone.utc)

    def partitions(self):
        return [_Request(i + 1, r) for i, r in enumerate(self.requests)]

    def read(self, partition: _Request):
        r = partition.request
        endpoint = endpoint_of(r)
        status, body = _fetch(self.base_url, endpoint, self.token, self.timeout)
        season = r.get("season")
        yield (_response_id(self.run_started_at, partition.seq, endpoint), self.run_started_at, partition.seq, r["resource"], r.get("code"),
               int(season) if season else None, endpoint, dt.datetime.now(dt.timezone.utc), status, body)


class FootballApiSource(DataSource):
    """Reads API responses as payload rows, one input partition per request."""

    @classmethod
    def name(cls) -> str:
        return "football_api"

    def schema(self):
        return FEED_RESPONSES

    def reader(self, schema):
        return FootballApiReader(self.options)


def register(spark) -> None:
    spark.dataSource.register(FootballApiSource)
