"""Fetching observation documents from a weather provider, distributed.

Requests are rows ``(station_id, req_date)``; each task calls the fetch
function for its requests and returns ``(station_id, req_date, body,
error)``.  A failed request yields an error row and the run continues.
Concurrency is the number of partitions of the request table, so a
caller caps load on the provider with ``repartition(n)``.

The fetch function is injected: :class:`HttpFetcher` calls a URL template
over HTTP; tests and replays pass any callable ``(station_id, yyyyMMdd) ->
str | None``.
"""

from __future__ import annotations

import datetime as _dt
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.dates import date_spine

FETCHED_SCHEMA = "station_id string, req_date string, body string, error string"


class HttpFetcher:
    """GET ``url_template.format(station_id=..., date=...)``; the body is
    the response text."""

    def __init__(self, url_template: str, timeout: float = 30.0):
        self.url_template, self.timeout = url_template, timeout

    def __call__(self, station_id: str, date_text: str) -> str | None:
        url = self.url_template.format(station_id=station_id, date=date_text)
        with urllib.request.urlopen(url, timeout=self.timeout) as resp:
            return resp.read().decode("utf-8")


def validate_request_date(text: str | None) -> str:
    """A request date as ``yyyyMMdd``; today (UTC) when absent."""
    if text is None:
        return _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%d")
    _dt.datetime.strptime(text, "%Y%m%d")
    return text


def _fetch_partition(fetch: Callable[[str, str], str | None]):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for station_id, req_date in zip(batch["station_id"], batch["req_date"]):
                try:
                    body = fetch(station_id, validate_request_date(req_date))
                    out.append((station_id, req_date, body, None))
                except Exception as exc:  # a failed request must not stop the run
                    out.append((station_id, req_date, None, f"{type(exc).__name__}: {exc}"))
            yield pd.DataFrame(out, columns=["station_id", "req_date", "body", "error"])

    return run


def fetch_observations(requests: DataFrame, fetch: Callable[[str, str], str | None]) -> DataFrame:
    """One output row per request with the fetched body or the error."""
    return requests.select("station_id", "req_date").mapInPandas(_fetch_partition(fetch), FETCHED_SCHEMA)


def range_requests(stations: DataFrame, start: _dt.date, end: _dt.date) -> DataFrame:
    """Every (station, day) of an inclusive range; empty when reversed."""
    days = stations.select("station_id", F.explode(date_spine(F.lit(start), F.lit(end))).alias("_day"))
    return days.select("station_id", F.date_format("_day", "yyyyMMdd").alias("req_date"))
