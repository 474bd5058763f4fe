"""Integer codes for categorical columns (circuits, teams)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F



def fit_vocabulary(rows: DataFrame, columns: list[str]) -> DataFrame:
    """Distinct non-null values of each column, sorted by code point and
    numbered from 0: one row per (column, value, code).

    Only the distinct values are ranked, so the single window per column runs
    over a table whose size is the vocabulary, not the data.
    """
    long = rows.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")) for c in columns])
        ).alias("kv")
    ).select("kv.column", "kv.value")
    distinct = long.where(F.col("value").isNotNull()).distinct()
    w = Window.partitionBy("column").orderBy("value")
    return distinct.withColumn("code", (F.row_number().over(w) - 1).cast("int"))


def encode_labels(df: DataFrame, vocabulary: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Add integer codes: ``mapping`` maps a vocabulary column to the output
    column name. Unseen or null values get -1. Adaptive execution broadcasts
    the vocabulary when its measured size is under the broadcast threshold."""
    vocab = vocabulary
    out = df
    for column, target in mapping.items():
        codes = vocab.where(F.col("column") == column).select(
            F.col("value").alias(f"_v_{target}"), F.col("code").alias(f"_c_{target}")
        )
        out = (
            out.join(codes, F.col(column) == F.col(f"_v_{target}"), "left")
            .withColumn(target, F.coalesce(F.col(f"_c_{target}"), F.lit(-1)))
            .drop(f"_v_{target}", f"_c_{target}")
        )
    return out
