"""Keep the prediction ledger current from a stream of pick updates.

Each micro-batch folds its updates per race and merges them into the stored
ledger cell by cell, writing a new complete version. Every stored cell keeps
the update id that set it, so the merge applies updates in update-id order
even when a batch arrives out of order, and replaying a batch changes
nothing. Redelivered update ids are dropped by checkpointed streaming state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridcast.plans.base import RaceData
from gridcast.plans.ledger import read_ledger, settle, upsert
from gridcast.schemas import LEDGER_COLUMNS
from gridcast.session import scratch_path
from gridcast.streaming.request_stream import stream_predictions
from gridcast.streaming.sources import dedupe_stream, read_stream


def apply_batch(spark: SparkSession, store: str, batch: DataFrame, batch_id: int) -> None:
    """Merge one micro-batch into the ledger as a new version. A replayed batch
    is merged again, which changes nothing."""
    upsert(spark, store, batch)


def start_ledger_stream(
    spark: SparkSession,
    base: str,
    store: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Start the streaming query that keeps the ledger under ``store``."""
    updates = dedupe_stream(read_stream(spark, base, "pick_updates", max_files_per_trigger), "pick_updates")
    writer = (
        updates.writeStream.foreachBatch(lambda df, bid: apply_batch(spark, store, df, bid))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def shared_ledger(spark: SparkSession, base: str, out: str | None = None, as_of: str | None = None) -> DataFrame:
    """Keep one ledger through whole race weekends: streamed pick updates, forecasts
    for requests read as a stream, and settlement between and after them.

    All three change the same stored ledger, each from its newest version, so they
    may also run at once. Running it again into ``out`` goes on where the streams
    stopped; error records of bad requests stay with the responses.
    """
    out = out or scratch_path(spark, "shared-ledger")
    store, data = f"{out}/ledger", RaceData(spark, base)
    start_ledger_stream(spark, base, store, f"{out}/updates").awaitTermination()
    settle(spark, store, data)
    stream_predictions(spark, base, f"{out}/requests", as_of, ledger=store)
    return settle(spark, store, data)


def stream_ledger_upsert(
    spark: SparkSession,
    base: str,
    store: str | None = None,
    checkpoint: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Process every pick update available now through the streaming query
    and return the ledger it keeps (the newest complete version)."""
    root = scratch_path(spark, "ledger-stream")
    store = store or f"{root}/ledger"
    checkpoint = checkpoint or f"{root}/checkpoint"
    q = start_ledger_stream(spark, base, store, checkpoint, max_files_per_trigger)
    q.awaitTermination()
    return read_ledger(spark, store).select(*LEDGER_COLUMNS)
