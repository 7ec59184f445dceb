"""Concurrent HTTP requests from executors, with timeouts, retries and a log of every attempt."""

from __future__ import annotations

import json
import time
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from datetime import datetime, timezone
from http.client import HTTPException
from urllib.error import HTTPError
from urllib.request import Request, urlopen

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# HTTP status codes for which a retry may succeed.
TRANSIENT_STATUSES = frozenset({408, 429, 500, 502, 503, 504})

HttpResponse = tuple[int | None, str | None]
Transport = Callable[[str, Mapping[str, str], float], HttpResponse]

_ATTEMPTS = "array<struct<fetched_at: string, http_status: int, response_body: string>>"


def http_get(url: str, headers: Mapping[str, str], timeout: float) -> HttpResponse:
    """Send a GET request and return its status and body; both are None if there is no response."""
    request = Request(url)
    if request.type not in ("http", "https"):
        raise ValueError(f"not an HTTP address: {url}")
    for name, value in headers.items():
        # Headers may contain credentials, which must not be forwarded to another host on redirect.
        request.add_unredirected_header(name, value)
    try:
        try:
            response = urlopen(request, timeout=timeout)
        except HTTPError as http_error:
            response = http_error
        with response:
            return response.status, response.read().decode(errors="replace")
    except (OSError, HTTPException):
        return None, None


@dataclass(frozen=True)
class HttpClient:
    """A JSON API client with retries, limited to ``tasks * threads`` concurrent requests."""

    headers: Mapping[str, str] = field(default_factory=dict, repr=False)
    timeout_seconds: float = 10.0
    attempts: int = 4
    backoff_seconds: float = 0.5
    """Delay before the first retry; doubles with each subsequent retry."""
    tasks: int = 8
    threads: int = 4
    transport: Transport = http_get

    def call(self, url: str) -> list[dict]:
        """Request ``url``, retrying transient failures up to the limit; return every attempt."""
        attempt_log = []
        for attempt in range(self.attempts):
            if attempt:
                time.sleep(self.backoff_seconds * 2 ** (attempt - 1))
            status, body = self.transport(url, self.headers, self.timeout_seconds)
            now = datetime.now(timezone.utc).replace(tzinfo=None).isoformat()
            attempt_log.append(
                {"fetched_at": now, "http_status": status, "response_body": body}
            )
            if not _is_retryable(status, body):
                break
        return attempt_log


def fetch_all(requests: DataFrame, client: HttpClient) -> DataFrame:
    """Fetch each row's ``url`` and return one row per attempt, in order, with its response.

    The requests are resent every time the result is evaluated, so write it to a table before using
    it. Timestamps are in UTC.
    """

    @F.pandas_udf(_ATTEMPTS)
    def fetch_batch(urls: pd.Series) -> pd.Series:
        with ThreadPoolExecutor(client.threads) as pool:
            return pd.Series(list(pool.map(client.call, urls)))

    attempts = fetch_batch.asNondeterministic()(F.col("url"))
    return (
        requests.repartition(client.tasks, "url")
        .sortWithinPartitions("url")
        .select(*requests.columns, F.inline(attempts))
        .withColumn("fetched_at", F.col("fetched_at").cast("timestamp_ntz"))
    )


def _is_retryable(status: int | None, body: str | None) -> bool:
    """Return True for no response, a transient status, or a 200 with truncated or invalid JSON."""
    if status != 200:
        return status is None or status in TRANSIENT_STATUSES
    try:
        json.loads(body or "")
    except ValueError:
        return True
    return False
