"""Fetch a DataFrame of URLs from the live web or from a recorded crawl."""

import time
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import partial
from typing import Protocol

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from ragloom.functions.guarded import attempt
from ragloom.sources.scratch import materialize
from ragloom.validation import require_at_least

OK = 200
TOO_MANY_REQUESTS = 429

# A client takes a URL and a timeout in seconds. It returns the status and the body, or raises.
HttpClient = Callable[[str, float], tuple[int, bytes | None]]

_RESPONSE_SCHEMA = pa.schema(
    {
        "url": pa.string(),
        "attempts": pa.int32(),
        "status": pa.int32(),
        "body": pa.binary(),
        "error": pa.string(),
    }
)
# Responses are yielded to Spark after this many requests per thread, which bounds task memory.
_REQUESTS_PER_THREAD = 8


@dataclass(frozen=True)
class RetryPolicy:
    """Retry connection errors and HTTP 429 responses with exponential backoff."""

    retries: int = 3
    backoff_factor: float = 3.0

    def __post_init__(self) -> None:
        require_at_least(0, retries=self.retries)

    @property
    def max_attempts(self) -> int:
        """The initial attempt plus all retries."""
        return self.retries + 1

    def pause(self, failed_attempts: int) -> float:
        """Return the backoff delay in seconds before the next attempt."""
        return self.backoff_factor * 2 ** (failed_attempts - 1)


class Transport(Protocol):
    """Interface for fetching URLs."""

    def fetch(self, urls: DataFrame) -> DataFrame:
        """Return ``url, attempts, status, body, error`` for the last attempt at each URL. URLs must be distinct."""


def http_client(connections: int) -> HttpClient:
    """Create an HTTP client that pools up to ``connections`` connections per host."""
    import requests

    session = requests.Session()
    for scheme in ("http://", "https://"):
        session.mount(scheme, requests.adapters.HTTPAdapter(pool_maxsize=connections))

    def get(url: str, timeout: float) -> tuple[int, bytes]:
        response = session.get(url, timeout=timeout)
        return response.status_code, response.content

    return get


@dataclass(frozen=True)
class HttpTransport:
    """Fetch over HTTP with at most ``tasks * threads`` concurrent requests. ``tasks`` defaults to the core count."""

    policy: RetryPolicy = RetryPolicy()
    timeout: float = 30.0
    threads: int = 32
    tasks: int | None = None
    open_client: Callable[[int], HttpClient] = http_client

    def fetch(self, urls: DataFrame) -> DataFrame:
        """Request every URL. Hash partitioning on the full URL prevents skew from a single large site."""
        num_partitions = self.tasks or urls.sparkSession.sparkContext.defaultParallelism
        return urls.repartition(num_partitions, "url").mapInArrow(
            self._fetch_task, from_arrow_schema(_RESPONSE_SCHEMA)
        )

    def _fetch_task(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        fetch_one = partial(self._fetch_one, self.open_client(self.threads))
        slice_size = self.threads * _REQUESTS_PER_THREAD
        with ThreadPoolExecutor(self.threads) as pool:
            for batch in batches:
                for offset in range(0, batch.num_rows, slice_size):
                    responses = pool.map(
                        fetch_one, batch["url"].slice(offset, slice_size).to_pylist()
                    )
                    yield pa.RecordBatch.from_pylist(list(responses), _RESPONSE_SCHEMA)

    def _fetch_one(self, client: HttpClient, url: str) -> dict:
        for attempts in range(1, self.policy.max_attempts + 1):
            if attempts > 1:
                time.sleep(self.policy.pause(attempts - 1))
            response, error = attempt(client, url, self.timeout)
            status, body = response or (None, None)
            if status not in (None, TOO_MANY_REQUESTS):
                break
        return {
            "url": url,
            "attempts": attempts,
            "status": status,
            "body": body,
            "error": error,
        }


@dataclass(frozen=True)
class RecordedTransport:
    """Replay a crawl archive with one ``url, attempt, status, body`` row per attempt, using a join and no backoff.

    A missing row or a null status is treated as a connection error.
    """

    responses: DataFrame
    policy: RetryPolicy = RetryPolicy()

    def fetch(self, urls: DataFrame) -> DataFrame:
        """Return, for each URL, the first recorded attempt that would not be retried."""
        # Materializing gives Spark size statistics, so it can broadcast a small URL set and not shuffle the archive.
        urls = materialize(urls)
        max_attempts = self.policy.max_attempts
        is_terminal = (F.col("status") != TOO_MANY_REQUESTS) | (
            F.col("attempt") == max_attempts
        )
        last_attempts = (
            self.responses.where(
                F.col("attempt").between(1, max_attempts) & is_terminal
            )
            .join(urls, "url", "left_semi")
            .groupBy("url")
            .agg(
                F.min_by(F.struct("attempt", "status", "body"), "attempt").alias("last")
            )
        )
        return urls.join(last_attempts, "url", "left").select(
            "url",
            F.coalesce("last.attempt", F.lit(max_attempts)).alias("attempts"),
            "last.status",
            "last.body",
            F.when(F.isnull("last.status"), "connection error").alias("error"),
        )


def fetch_pages(urls: DataFrame, transport: Transport) -> DataFrame:
    """Fetch each distinct ``url``. ``outcome`` is ok, retries_spent or http_error; ``body`` is null unless it is ok.

    Every action on the result repeats the requests, so materialize it before reusing it.
    """
    status = F.col("status")
    outcome = (
        F.when(status == OK, "ok")
        .when(status.isNull() | (status == TOO_MANY_REQUESTS), "retries_spent")
        .otherwise("http_error")
    )
    responses = transport.fetch(urls.select("url").distinct())
    return responses.withColumns(
        {"outcome": outcome, "body": F.when(status == OK, F.col("body"))}
    )
