"""Exactly-once writes of streaming micro-batches to a ``TableStore``.

Spark replays any batch whose completion was not checkpointed. To make writes idempotent, each batch
ID is committed in the same release as its output, and batches already committed are skipped.

These streams do not use watermarks, because records must be processed however late they arrive.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tidyroster.sources.store import TableStore

# ``TableStore.publish`` with the batch ID already bound. Call it once per batch.
Publish = Callable[..., None]


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for reuse within a batch. Spark recomputes partitions on executor loss."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def _stream_progress_key(name: str) -> str:
    return f"stream/{name}"


def has_published(store: TableStore, name: str) -> bool:
    """Return whether the named stream has committed any batch to the store."""
    return store.note(_stream_progress_key(name)) is not None


def start_stream(
    stream_df: DataFrame,
    store: TableStore,
    name: str,
    process_batch: Callable[[DataFrame, Publish], None],
    *,
    output_mode: str = "append",
    interval: str | None = None,
) -> StreamingQuery:
    """Start or resume the named stream, calling ``process_batch`` on each new micro-batch.

    With a trigger ``interval`` such as ``"1 minute"``, the query runs until stopped. Otherwise it
    processes all available data and terminates, which suits scheduled jobs.
    """
    progress_key = _stream_progress_key(name)

    def process_batch_once(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id > store.note(progress_key, -1):
            process_batch(
                batch_df, partial(store.publish, notes={progress_key: batch_id})
            )
        elif output_mode != "append":
            # An aggregation must run to save its state, even if its output is already committed.
            batch_df.write.format("noop").mode("append").save()

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream_df.writeStream.foreachBatch(process_batch_once)
        .outputMode(output_mode)
        .option("checkpointLocation", store.folder.path(f"_checkpoints/{name}"))
        .trigger(**trigger)
        .start()
    )
