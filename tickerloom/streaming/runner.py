"""Start, monitor and gracefully stop streaming queries."""

from __future__ import annotations

import logging
import math
import threading
import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tickerloom.sinks.store import Store
from tickerloom.sinks.table import IdempotencyKey, Table

log = logging.getLogger(__name__)

# Takes a micro-batch and an idempotency key that is stable across retries of that batch.
BatchHandler = Callable[[DataFrame, IdempotencyKey], object]

MONITOR_INTERVAL_SECONDS = 1
POLL_INTERVAL_SECONDS = 0.05


@dataclass(frozen=True)
class StreamSchedule:
    """Trigger and stop settings for a streaming query.

    Without an `interval`, the query processes all available data and stops. Otherwise it triggers every `interval`
    seconds until `duration` seconds have passed or `stop` is set. `files_per_batch` limits the micro-batch size for
    file sources.
    """

    interval: float | None = None
    duration: float | None = None
    files_per_batch: int | None = None
    stop: threading.Event = field(
        default_factory=threading.Event, compare=False, repr=False
    )


AVAILABLE_NOW = StreamSchedule()


def start(
    stream_df: DataFrame,
    handler: BatchHandler,
    store: Store,
    name: str,
    schedule: StreamSchedule,
) -> StreamingQuery:
    """Start a query that passes each micro-batch to `handler`, resuming from the store's checkpoint for `name`."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        handler(batch_df, IdempotencyKey(query_id, batch_id))

    trigger = {"availableNow": True}
    if schedule.interval is not None:
        trigger = {
            "processingTime": f"{math.ceil(schedule.interval * 1000)} milliseconds"
        }
    writer = stream_df.writeStream.option(
        "checkpointLocation", store.path(f"checkpoints/{name}")
    )
    return writer.trigger(**trigger).foreachBatch(process_batch).start()


def with_deduplication(
    inbox_table: Table, handler: BatchHandler | None = None
) -> BatchHandler:
    """Return a handler that inserts rows with new keys into `inbox_table` and passes only those to `handler`.

    Rows with the same key must be exact duplicates. The inbox is written first. If the job fails after that, the
    retried batch gets the same rows back through its idempotency key, so a handler that writes with that key has
    exactly-once semantics.
    """

    def deduplicate_batch(batch_df: DataFrame, idempotency_key: IdempotencyKey) -> None:
        new_df = inbox_table.insert_new(batch_df.distinct(), idempotency_key)
        if handler:
            handler(new_df, idempotency_key)

    return deduplicate_batch


def _log_progress(name: str, query: StreamingQuery, last_logged_id: int) -> int:
    last_progress = query.lastProgress
    if last_progress is None or last_progress.batchId <= last_logged_id:
        return last_logged_id
    for progress in query.recentProgress:
        if progress.batchId > last_logged_id and progress.numInputRows:
            metrics = {
                key: value
                for row in progress.observedMetrics.values()
                for key, value in row.asDict().items()
            }
            level = logging.WARNING if metrics.get("undecodable") else logging.INFO
            log.log(
                level,
                "%s: batch %d had %d rows %s",
                name,
                progress.batchId,
                progress.numInputRows,
                metrics or "",
            )
            last_logged_id = progress.batchId
    return last_logged_id


def _wait_for_current_batch(query: StreamingQuery) -> None:
    """Block until the query finishes its current micro-batch, or its first if none has started."""

    def get_progress_timestamp() -> str | None:
        progress = query.lastProgress
        return progress and progress.timestamp

    initial_timestamp = get_progress_timestamp()
    while (
        query.isActive
        and get_progress_timestamp() == initial_timestamp
        and not query.status["message"].startswith("Waiting")
    ):
        time.sleep(POLL_INTERVAL_SECONDS)


def supervise(queries: dict[str, StreamingQuery], schedule: StreamSchedule) -> None:
    """Log progress until the queries terminate or `schedule` stops them. If one fails, stop all and raise its error."""
    deadline = time.monotonic() + (
        math.inf if schedule.duration is None else schedule.duration
    )
    last_logged_ids = dict.fromkeys(queries, -1)

    def get_errors() -> Sequence[Exception]:
        return [error for query in queries.values() if (error := query.exception())]

    try:
        while (
            active_queries := [query for query in queries.values() if query.isActive]
        ) and not get_errors():
            if schedule.stop.is_set() or time.monotonic() >= deadline:
                for query in active_queries:
                    _wait_for_current_batch(query)
                    query.stop()
            active_queries[0].awaitTermination(MONITOR_INTERVAL_SECONDS)
            last_logged_ids = {
                name: _log_progress(name, query, last_logged_ids[name])
                for name, query in queries.items()
            }
    finally:
        for name, query in queries.items():
            query.stop()
            _log_progress(name, query, last_logged_ids[name])
    if errors := get_errors():
        raise errors[0]


def run_stream(
    stream_df: DataFrame,
    handler: BatchHandler,
    store: Store,
    name: str,
    schedule: StreamSchedule,
) -> None:
    """Run a single streaming query according to `schedule`, blocking until it stops."""
    supervise({name: start(stream_df, handler, store, name, schedule)}, schedule)
