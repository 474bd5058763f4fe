"""Answer prediction requests as they arrive.

Each micro-batch decodes its requests, answers the valid ones for races with
model scores with that race's picks, records error records for the rest, and
upserts the picks of uploading requests into the ledger. Responses, with
the reason of each error, are written to a folder per batch id after the
ledger; redelivered request ids are dropped by checkpointed streaming state.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast import RACE
from gridcast.functions.requests import decode_requests
from gridcast.functions.scalars import iso_utc
from gridcast.plans.base import RaceData
from gridcast.plans.ledger import upsert
from gridcast.plans.predict import PREDICTION_COLUMNS, predictions, race_events
from gridcast.plans.scoring import calibrated_probs
from gridcast.schemas import struct
from gridcast.session import materialize, scratch_path
from gridcast.sources.tables import complete_attempts, empty_frame, list_dirs, new_attempt
from gridcast.streaming.sources import dedupe_stream, read_stream

RESPONSE_SCHEMA = struct(
    "request_id bigint, status string, series_id int, year int, round int, "
    "predicted_winner_gbt string, predicted_winner_mlp string"
)
RESPONSE_COLUMNS = [f.name for f in RESPONSE_SCHEMA.fields]


def answer(requests: DataFrame, picks: DataFrame) -> DataFrame:
    """Decoded requests joined to the picks of their race."""
    decoded = decode_requests(requests)
    ok = F.col("valid") & F.col("_has_picks")
    answered = decoded.join(picks.withColumn("_has_picks", F.lit(True)), RACE, "left").withColumn(
        "_has_picks", F.coalesce("_has_picks", F.lit(False))
    )
    return answered.withColumns(
        {
            "status": F.when(ok, "ok").otherwise("error"),
            "predicted_winner_gbt": F.when(ok, F.col("predicted_winner_gbt")),
            "predicted_winner_mlp": F.when(ok, F.col("predicted_winner_mlp")),
            "win_prob_gbt": F.when(ok, F.col("win_prob_gbt")),
            "win_prob_mlp": F.when(ok, F.col("win_prob_mlp")),
        }
    )


def handle_batch(spark: SparkSession, out: str, ledger: str, picks: DataFrame, batch: DataFrame, batch_id: int) -> None:
    """Record the picks, then the responses. After a stop in between, the
    replayed batch does both again: the ledger stays the same, and of several
    response attempts one is read."""
    answered = answer(batch, picks).cache()
    try:
        answered.count()
        uploads = answered.where((F.col("status") == "ok") & F.col("upload"))
        if not uploads.isEmpty():
            order = F.struct("received_at", "request_id")
            updates = uploads.select(*PREDICTION_COLUMNS, order.alias("_order"))
            upsert(spark, ledger, updates, "_order", forecast=True)
        answered.select(*RESPONSE_COLUMNS, "error").write.parquet(new_attempt(f"{out}/responses/batch_id={batch_id}"))
    finally:
        answered.unpersist()


def stream_predictions(
    spark: SparkSession,
    base: str,
    out: str | None = None,
    as_of: dt.datetime | str | None = None,
    temperature: float = 2.0,
    max_files_per_trigger: int | None = None,
    ledger: str | None = None,
) -> DataFrame:
    """Answer every request available now through the streaming query and
    return one response per distinct request id. The picks go to the ledger
    under ``ledger``, by default one below ``out``."""
    data = RaceData(spark, base)
    out = out or scratch_path(spark, "request-stream")
    picks = materialize(
        predictions(calibrated_probs(data, temperature), race_events(data), iso_utc(as_of))
    ).select(*PREDICTION_COLUMNS)
    reqs = dedupe_stream(read_stream(spark, base, "requests", max_files_per_trigger), "requests")
    q = (
        reqs.writeStream.foreachBatch(lambda df, bid: handle_batch(spark, out, ledger or f"{out}/ledger", picks, df, bid))
        .option("checkpointLocation", f"{out}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return read_responses(spark, out)


def read_responses(spark: SparkSession, out: str) -> DataFrame:
    """One committed attempt per micro-batch, read together."""
    root = f"{out}/responses"
    paths = []
    for name in sorted(list_dirs(spark, root)):
        done = complete_attempts(spark, f"{root}/{name}")
        if done:
            paths.append(done[0])
    if not paths:
        return empty_frame(spark, RESPONSE_SCHEMA)
    return spark.read.schema(RESPONSE_SCHEMA).parquet(*paths).select(*RESPONSE_COLUMNS)
