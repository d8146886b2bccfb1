"""Per-row model inference. Jobs accept any :class:`Model`, live or recorded.

A model never drops a row or fails a job. It adds a ``reply`` struct with ``status``, ``elapsed_ms``, ``body``
and ``error_text``, and the job decides how to handle errors and slow responses.
"""

import http.client
import ssl
import time
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import suppress
from dataclasses import dataclass, field
from itertools import chain, islice
from queue import Empty, SimpleQueue
from threading import Thread
from typing import Protocol
from urllib.parse import urlsplit

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, min_by, pandas_udf, struct, when

from trunkwatch.functions.strict_json import JsonColumn
from trunkwatch.session import register_pickle_by_value

register_pickle_by_value(__name__)

HTTP_OK = 200
RESPONSE_JSON = JsonColumn("reply.body")
OUTCOMES = ("timeouts", "no_response", "http_errors", "bad_bodies", "ok")

_REPLY_FIELDS = {
    "status": "int",
    "elapsed_ms": "bigint",
    "body": "string",
    "error_text": "string",
}
_REPLIES_PER_BATCH = 1024

SendFn = Callable[[str, float], tuple[int, str]]
Reply = tuple[int | None, int, str | None, str | None]


@dataclass(frozen=True)
class RequestLimits:
    """The per-request timeout and the maximum number of concurrent requests per task."""

    timeout_ms: int
    max_in_flight: int

    def __post_init__(self) -> None:
        if self.timeout_ms < 1 or self.max_in_flight < 1:
            raise ValueError(
                "the timeout and the number of requests in flight must be positive"
            )

    def answered(self) -> Column:
        """Return whether ``reply`` is an HTTP response received within the timeout; false if it is null."""
        return col("reply.status").isNotNull() & (
            col("reply.elapsed_ms") <= self.timeout_ms
        )

    def parse_good_answers(self, df: DataFrame) -> DataFrame:
        """Parse ``RESPONSE_JSON``, which is valid only for replies within the timeout with status 200 and a JSON body."""
        return RESPONSE_JSON.parse(
            df, only_if=self.answered() & (col("reply.status") == HTTP_OK)
        )

    def outcome(self) -> Column:
        """Classify a row from :meth:`parse_good_answers` as the first matching entry in ``OUTCOMES``."""
        is_timeout = col("reply.elapsed_ms") > self.timeout_ms
        status = col("reply.status")
        conditions = (
            is_timeout,
            status.isNull(),
            status != HTTP_OK,
            ~RESPONSE_JSON.is_valid(),
            lit(True),
        )
        return coalesce(
            *(
                when(condition, name)
                for condition, name in zip(conditions, OUTCOMES, strict=True)
            )
        )


MESSAGE_LIMITS = RequestLimits(timeout_ms=8_000, max_in_flight=200)
FOLDER_LIMITS = RequestLimits(timeout_ms=5_000, max_in_flight=100)
RELAY_LIMITS = RequestLimits(timeout_ms=600_000, max_in_flight=16)
ANALYST_LIMITS = RequestLimits(timeout_ms=30_000, max_in_flight=16)


class Model(Protocol):
    """Interface for models that handle one request per row."""

    def ask(
        self, df: DataFrame, id_col: str, request: Column, limits: RequestLimits
    ) -> DataFrame:
        """Add a ``reply`` to each row's ``request``. ``df`` is a static table or a single micro-batch."""


def with_reply_struct(reply_log: DataFrame) -> DataFrame:
    """Add a ``reply`` struct built from the reply log's columns, using null for any that are missing."""
    reply_cols = (
        (col(name) if name in reply_log.columns else lit(None))
        .cast(data_type)
        .alias(name)
        for name, data_type in _REPLY_FIELDS.items()
    )
    return reply_log.withColumn("reply", struct(*reply_cols))


@dataclass(frozen=True)
class RecordedModel:
    """Serves replies from a log of earlier requests, so a job can be replayed without calling the model.

    The log's ``key`` column holds the ID of the input row. Each row gets its first logged reply, or null
    if there is none. The log is filtered to the input's ID range and only matching replies are aggregated,
    which keeps small batches cheap.
    """

    log: DataFrame
    key: str

    def ask(
        self, df: DataFrame, id_col: str, request: Column, limits: RequestLimits
    ) -> DataFrame:
        min_id, max_id = df.agg(F.min(id_col), F.max(id_col)).first()
        first_replies = (
            with_reply_struct(self.log.where(col(self.key).between(min_id, max_id)))
            .select(col(self.key).alias(id_col), "reply_id", "reply")
            .join(df.select(id_col), id_col, "semi")
            .groupBy(id_col)
            .agg(min_by("reply", "reply_id").alias("reply"))
        )
        return df.join(first_replies, id_col, "left")


def _send_request(send: SendFn, request: str, timeout_seconds: float) -> Reply:
    start_time = time.monotonic()
    status = body = error_text = None
    try:
        status, body = send(request, timeout_seconds)
    except Exception as error:
        error_text = str(error) or type(error).__name__
    return status, int((time.monotonic() - start_time) * 1000), body, error_text


def _send_concurrently(
    send: SendFn, requests: Iterable[str], limits: RequestLimits
) -> Iterator[Reply]:
    """Yield replies in request order, starting a new request as soon as another completes or times out.

    Threads cannot be interrupted, so one that misses its deadline is abandoned and its response ignored.
    """
    timeout_seconds = limits.timeout_ms / 1000
    result_queue = SimpleQueue()
    timeout_reply = (
        None,
        limits.timeout_ms + 1,
        None,
        f"no answer within {limits.timeout_ms} ms",
    )

    def worker(index: int, request: str) -> None:
        result_queue.put((index, _send_request(send, request, timeout_seconds)))

    pending = enumerate(requests)
    deadlines = {}
    replies = {}
    next_index = 0
    while True:
        for index, request in islice(pending, limits.max_in_flight - len(deadlines)):
            deadlines[index] = time.monotonic() + timeout_seconds
            Thread(target=worker, args=(index, request), daemon=True).start()
        if not deadlines:
            return
        oldest_index = next(iter(deadlines))
        try:
            index, reply = result_queue.get(
                timeout=max(deadlines[oldest_index] - time.monotonic(), 0)
            )
        except Empty:
            index, reply = oldest_index, timeout_reply
        if deadlines.pop(index, None) is not None:
            replies[index] = reply
        while next_index in replies:
            yield replies.pop(next_index)
            next_index += 1


@dataclass(frozen=True)
class LiveModel:
    """Calls ``send(request, timeout_seconds) -> (status, body)`` from multiple threads in each task."""

    send: SendFn

    def ask(
        self, df: DataFrame, id_col: str, request: Column, limits: RequestLimits
    ) -> DataFrame:
        send = self.send

        def send_batches(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
            # Pipeline requests across Arrow batches, so a straggler in one batch does not delay the next.
            replies = _send_concurrently(send, chain.from_iterable(batches), limits)
            while reply_batch := list(islice(replies, _REPLIES_PER_BATCH)):
                yield pd.DataFrame(reply_batch, columns=list(_REPLY_FIELDS)).astype(
                    {"status": "Int32"}
                )

        reply_schema = ",".join(
            f"{name} {data_type}" for name, data_type in _REPLY_FIELDS.items()
        )
        # The optimizer may duplicate a deterministic UDF, which would send the requests more than once.
        return df.withColumn(
            "reply",
            pandas_udf(send_batches, reply_schema).asNondeterministic()(request),
        )


@dataclass(frozen=True)
class HttpPost:
    """A ``send`` function for :class:`LiveModel` that POSTs each request as JSON using a per-task connection pool.

    Redirects are not followed, so ``headers`` are never sent to another host.
    """

    url: str
    headers: Mapping[str, str] = field(default_factory=dict, repr=False)
    _idle: list[http.client.HTTPConnection] = field(
        default_factory=list, init=False, repr=False, compare=False
    )

    def __call__(self, body: str, timeout_seconds: float) -> tuple[int, str]:
        # Fall back to a new connection if the pool is empty or the server has closed the idle one.
        with suppress(IndexError, ConnectionError, ssl.SSLEOFError):
            return self._post(self._idle.pop(), body)
        parsed_url = urlsplit(self.url)
        connection_cls = (
            http.client.HTTPSConnection
            if parsed_url.scheme == "https"
            else http.client.HTTPConnection
        )
        return self._post(
            connection_cls(parsed_url.netloc, timeout=timeout_seconds), body
        )

    def _post(
        self, connection: http.client.HTTPConnection, body: str
    ) -> tuple[int, str]:
        target = urlsplit(self.url)._replace(scheme="", netloc="", fragment="").geturl()
        try:
            connection.request(
                "POST",
                target,
                body.encode(),
                {"Content-Type": "application/json", **self.headers},
            )
            response = connection.getresponse()
            result = response.status, response.read().decode(errors="replace")
        except Exception:
            connection.close()
            raise
        self._idle.append(connection)
        return result
