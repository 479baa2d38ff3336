"""Fetch current weather for a table of locations, with capped concurrency.

A transport is any picklable callable ``transport(query) -> (status, body,
error)``: ``status`` is the HTTP status or None when no response came,
``body`` the response text or None, ``error`` a message for failed calls or
None.  ``HttpTransport`` talks to the weather service; tests inject a pure
function instead.

The locations are split into partitions and each task calls the transport
for its rows with a small thread pool, so at most ``max_concurrency``
requests are in flight across the cluster.  Results
should be landed (written) once; recomputing the frame repeats the calls.
"""

from __future__ import annotations

import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame

from stratus.functions.text import ACCESS_KEY_PATTERN

FETCH_SCHEMA = "location_id bigint, query string, status int, elapsed_ms bigint, payload string, error string"


def scrub_text(text: str | None) -> str | None:
    """Python twin of ``scrub_access_key`` for messages built inside a task."""
    import re

    return None if text is None else re.sub(ACCESS_KEY_PATTERN, r"\1***", text)


class HttpTransport:
    """GET ``{base_url}?access_key=...&query=...``; never raises, never returns the key.

    Calls that get no response or a 5xx status are retried up to ``retries``
    times, waiting ``backoff_s`` seconds, doubled after each try.
    """

    def __init__(self, base_url: str, access_key: str, timeout_s: float = 10.0,
                 retries: int = 0, backoff_s: float = 1.0, opener: Callable | None = None):
        self.base_url = base_url
        self.access_key = access_key
        self.timeout_s = timeout_s
        self.retries = retries
        self.backoff_s = backoff_s
        self.opener = opener or urllib.request.urlopen

    def once(self, url: str) -> tuple[int | None, str | None, str | None]:
        try:
            with self.opener(url, timeout=self.timeout_s) as resp:
                return resp.status, resp.read().decode("utf-8", errors="replace"), None
        except urllib.error.HTTPError as e:
            body = e.read().decode("utf-8", errors="replace") if e.fp else None
            return e.code, body, scrub_text(f"{e} for url {url}")
        except Exception as e:
            return None, None, scrub_text(f"{type(e).__name__}: {e} for url {url}")

    def __call__(self, query: str) -> tuple[int | None, str | None, str | None]:
        url = self.base_url + "?" + urllib.parse.urlencode({"access_key": self.access_key, "query": query})
        wait = self.backoff_s
        for attempt in range(self.retries + 1):
            status, body, error = self.once(url)
            if status is not None and status < 500:
                break
            if attempt < self.retries:
                time.sleep(wait)
                wait *= 2
        return status, body, error


def _call_all(transport: Callable, threads: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def call(location_id, query):
        started = time.monotonic()
        status, body, error = transport(query)
        return location_id, query, status, int((time.monotonic() - started) * 1000), body, error

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from concurrent.futures import ThreadPoolExecutor

        with ThreadPoolExecutor(max_workers=threads) as pool:
            for pdf in batches:
                rows = list(pool.map(call, pdf["location_id"], pdf["query"]))
                out = pd.DataFrame(rows, columns=["location_id", "query", "status", "elapsed_ms", "payload", "error"])
                out["status"] = out["status"].astype("Int32")
                yield out

    return run


def fetch_payloads(locations: DataFrame, transport: Callable, max_concurrency: int = 8,
                   threads_per_task: int = 1) -> DataFrame:
    """One row per location: location_id, query, status, elapsed_ms, payload, error.

    At most ``max_concurrency`` requests are in flight: the locations are
    split into ``max_concurrency // threads_per_task`` tasks, each running
    ``threads_per_task`` requests at a time.
    """
    threads = max(1, min(threads_per_task, max_concurrency))
    tasks = max(1, max_concurrency // threads)
    return (
        locations.select("location_id", "query")
        .repartition(tasks)
        .mapInPandas(_call_all(transport, threads), FETCH_SCHEMA)
    )
