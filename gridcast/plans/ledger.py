"""Ledger jobs: build the prediction ledger from pick updates, settle it
against results and report the running quality of the picks.

The ledger is a shared table: several jobs may change it at once, and readers
take its newest version.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from gridcast import RACE
from gridcast.operators import ledger as lg
from gridcast.operators import sessions
from gridcast.plans.base import RaceData
from gridcast.schemas import LEDGER, LEDGER_COLUMNS
from gridcast.session import scratch_path
from gridcast.sources.exports import export_text, latest_export, publish_exports, read_export
from gridcast.sources.tables import SharedTable, VersionedTable

log = logging.getLogger(__name__)


STORED_LEDGER = T.StructType([*LEDGER.fields, *[T.StructField(p, T.DecimalType(21, 1)) for p in lg.PLACES.values()]])


def stored_ledger(spark: SparkSession, store: str) -> SharedTable:
    """The ledger under ``store``, with the number of the update that set each cell."""
    return SharedTable(spark, store, STORED_LEDGER)


def read_ledger(spark: SparkSession, store: str) -> DataFrame:
    """The newest version of the ledger; an empty ledger when none exists."""
    return stored_ledger(spark, store).read().select(*LEDGER_COLUMNS)


def upsert(
    spark: SparkSession, store: str, updates: DataFrame, order: str = "update_id", forecast: bool = False
) -> DataFrame:
    """Apply pick updates, or new forecasts, to the stored ledger and store the result."""
    merged = stored_ledger(spark, store).change(lambda ledger: lg.merge_ordered(ledger, updates, order, forecast))
    return merged.select(*LEDGER_COLUMNS)


def settle(spark: SparkSession, store: str, data: RaceData) -> DataFrame:
    """Settle the stored ledger against the race results and store it."""
    winners = sessions.race_winners(data.race_rows)
    settled = stored_ledger(spark, store).change(lambda ledger: lg.ledger_settle(ledger, winners, data.race_rows))
    return settled.select(*LEDGER_COLUMNS)


# ------------------------------------------------------------------- jobs


def ledger_upsert(spark: SparkSession, base: str, store: str | None = None) -> DataFrame:
    """Fold all pick updates into the ledger and store it as a new version."""
    store = store or scratch_path(spark, "ledger")
    return upsert(spark, store, RaceData(spark, base).landed.pick_updates)


def scan_ledger(spark: SparkSession, base: str, store: str | None = None) -> DataFrame:
    """The newest complete ledger version under ``store`` (an absent ledger
    reads as an empty one); without a store, one is first built from the
    pick updates."""
    if store is None:
        store = scratch_path(spark, "ledger")
        upsert(spark, store, RaceData(spark, base).landed.pick_updates)
    return read_ledger(spark, store)


def ledger_settle(spark: SparkSession, base: str, store: str | None = None) -> DataFrame:
    """Build the ledger from the pick updates, settle it and store the result."""
    data = RaceData(spark, base)
    store = store or scratch_path(spark, "ledger")
    upsert(spark, store, data.landed.pick_updates)
    return settle(spark, store, data)


def pick_finish(spark: SparkSession, base: str) -> DataFrame:
    """Where each model's pick finished, per ledger row."""
    data = RaceData(spark, base)
    ledger = lg.ledger_upsert(None, data.landed.pick_updates)
    return lg.pick_finish(ledger, data.race_rows)


def settled_ledger(data: RaceData) -> DataFrame:
    """The pick updates folded into a ledger and settled, as one plan."""
    ledger = lg.ledger_upsert(None, data.landed.pick_updates)
    return lg.ledger_settle(ledger, sessions.race_winners(data.race_rows), data.race_rows)


def scorecard_of(data: RaceData) -> DataFrame:
    return lg.scorecard(settled_ledger(data))


def running_accuracy(spark: SparkSession, base: str) -> DataFrame:
    """Running winner accuracy of each model over settled races."""
    return scorecard_of(RaceData(spark, base)).select(*RACE, "gbt_accuracy_cumul", "mlp_accuracy_cumul")


def running_brier(spark: SparkSession, base: str) -> DataFrame:
    """Brier score of each model's pick and its running mean."""
    return scorecard_of(RaceData(spark, base)).select(
        *RACE, "gbt_brier", "gbt_brier_cumul", "mlp_brier", "mlp_brier_cumul"
    )


def running_position_mae(spark: SparkSession, base: str) -> DataFrame:
    """Running mean distance of each model's pick from first place."""
    return scorecard_of(RaceData(spark, base)).select(*RACE, "gbt_pos_mae_cumul", "mlp_pos_mae_cumul")


def stored_scorecard(spark: SparkSession, base: str, out: str) -> tuple[DataFrame, DataFrame]:
    """Settle the ledger under ``out`` (a new version) and store its scorecard."""
    data = RaceData(spark, base)
    upsert(spark, f"{out}/ledger", data.landed.pick_updates)
    settled = settle(spark, f"{out}/ledger", data)
    card, table = lg.scorecard(settled), VersionedTable(spark, f"{out}/scorecard")
    return settled, table.read(card.schema, table.write(card))


def scorecard(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Settle the ledger, store the scorecard and publish the text exports of
    both; return the scorecard. It is stored first, so a failed export is
    logged and costs no metrics."""
    out = out or scratch_path(spark, "scorecard")
    settled, card = stored_scorecard(spark, base, out)
    try:
        publish_exports(spark, f"{out}/exports", ledger=settled, scorecard=card)
    except Exception:
        log.exception("the exports under %s could not be replaced", out)
    return card


def report_export(
    spark: SparkSession, base: str, out: str | None = None, importance: DataFrame | None = None
) -> DataFrame:
    """Publish ledger, scorecard and feature importance (the given table, or the
    newest one that a training run stored under ``out``) as text tables (replacing earlier exports) and return the scorecard's as read
    back. An empty ledger replaces nothing."""
    out = out or scratch_path(spark, "report")
    trained = VersionedTable(spark, f"{out}/feature_importance")
    if importance is None and trained.latest_version():
        importance = spark.read.parquet(trained.path(trained.latest_version()))
    settled, card = stored_scorecard(spark, base, out)
    publish_exports(spark, f"{out}/exports", ledger=settled, scorecard=card, feature_importance=importance)
    if latest_export(spark, f"{out}/exports/scorecard") is None:
        return export_text(card)
    return read_export(spark, f"{out}/exports", "scorecard")
