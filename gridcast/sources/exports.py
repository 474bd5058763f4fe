"""Text exports for dashboards: every column as text, null as ''."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridcast.sources.tables import is_complete, list_dirs

log = logging.getLogger(__name__)

EXPORTS = ("ledger", "scorecard", "feature_importance")


def export_text(df: DataFrame) -> DataFrame:
    """Every column as text: null becomes '', any other value its text form
    (integers without a decimal part, doubles in a form that reads back)."""
    return df.select(
        *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in df.columns]
    )


_TEXT = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def _write(df: DataFrame, root: str) -> None:
    """Write the export as the next version under ``root``; the newest
    complete version replaces the earlier ones for every reader."""
    versions = [int(n.split("=", 1)[1]) for n in list_dirs(df.sparkSession, root) if n.startswith("version=")]
    path = f"{root}/version={(max(versions) + 1) if versions else 1:08d}"
    export_text(df).write.mode("errorifexists").options(**_TEXT).csv(path)


def latest_export(spark: SparkSession, root: str) -> str | None:
    """Folder of the newest complete version of an export, if any."""
    done = sorted(
        n for n in list_dirs(spark, root) if n.startswith("version=") and is_complete(spark, f"{root}/{n}")
    )
    return f"{root}/{done[-1]}" if done else None


def publish_exports(
    spark: SparkSession,
    root: str,
    *,
    ledger: DataFrame,
    scorecard: DataFrame | None = None,
    feature_importance: DataFrame | None = None,
) -> bool:
    """Fully replace the dashboard exports under ``root``: each is written as
    a new complete version that supersedes the earlier ones.

    An empty ledger leaves every earlier export untouched and returns False.
    """
    if ledger.isEmpty():
        log.warning("ledger is empty; earlier exports are left as they are")
        return False
    _write(ledger, f"{root}/ledger")
    if scorecard is not None:
        _write(scorecard, f"{root}/scorecard")
    if feature_importance is not None:
        _write(feature_importance, f"{root}/feature_importance")
    return True


def read_export(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The newest export read back as text columns ('' stays '', never null)."""
    path = latest_export(spark, f"{root}/{name}")
    header = spark.read.options(**_TEXT).csv(path).columns
    schema = T.StructType([T.StructField(c, T.StringType()) for c in header])
    df = spark.read.schema(schema).options(**_TEXT).csv(path)
    return df.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in header])

