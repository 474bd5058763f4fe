"""Sample weights, oversampling and seeded stratified splits.

Splits are exact and deterministic without ever ranking a whole class in one
task: rows are spread over hash buckets, counted per (class, bucket), and a
row's rank in its class is the count of earlier buckets plus its rank inside
its own bucket. Only the (class, bucket) count table, whose size is fixed by
the number of buckets, is broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RECENT_YEARS = (2025, 2026)


def year_weight(recent_years: Sequence[int] = RECENT_YEARS, weight: int = 2) -> Column:
    """Integer weight of a row's season: ``weight`` for recent seasons, else 1."""
    return F.when(F.col("year").isin(list(recent_years)), F.lit(weight)).otherwise(F.lit(1))


def recency_weights(
    df: DataFrame, recent_years: Sequence[int] = RECENT_YEARS, weight: int = 2
) -> DataFrame:
    """``weight`` = season weight / its mean over all rows, so weights average 1.

    The mean is one global aggregate; only that scalar reaches the driver.
    """
    raw = year_weight(recent_years, weight)
    mean = df.agg(F.avg(raw)).first()[0] or 1.0
    return df.withColumn("weight", raw / F.lit(float(mean)))


def recency_oversample(
    df: DataFrame, recent_years: Sequence[int] = RECENT_YEARS, weight: int = 2
) -> DataFrame:
    """Each row repeated by its season weight; ``copy`` numbers the copies 1..w."""
    return df.withColumn("copy", F.explode(F.sequence(F.lit(1), year_weight(recent_years, weight))))


def stratified_rank(
    df: DataFrame, keys: Sequence[str], label: str, seed: int = 42, bits: int = 12
) -> DataFrame:
    """Adds ``_rank`` (0-based, seeded order within the row's class) and
    ``_class_n`` (class size). Independent of row order and partitioning, and of the
    number of buckets, which are the leading ``bits`` of the rows' hashes."""
    h = F.xxhash64(F.lit(seed), *[F.col(k) for k in keys])
    d = df.withColumns({"_h": h, "_b": F.shiftrightunsigned(h, 64 - bits)})
    counts = d.groupBy(label, "_b").agg(F.count(F.lit(1)).alias("_cnt"))
    w_before = Window.partitionBy(label).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumns(
        {
            "_offset": F.coalesce(F.sum("_cnt").over(w_before), F.lit(0)),
            "_class_n": F.sum("_cnt").over(Window.partitionBy(label)),
        }
    ).drop("_cnt")
    w_in = Window.partitionBy(label, "_b").orderBy("_h", *keys)
    return (
        d.join(F.broadcast(offsets), [label, "_b"])
        .withColumn("_rank", F.col("_offset") + F.row_number().over(w_in) - 1)
        .drop("_h", "_b", "_offset")
    )


def stratified_split(
    df: DataFrame, keys: Sequence[str], label: str = "is_winner", test_fraction: float = 0.2, seed: int = 42
) -> DataFrame:
    """``split`` = 'test' for round(test_fraction x n) rows of each class, else 'train'."""
    r = stratified_rank(df, keys, label, seed)
    n_test = F.round(F.col("_class_n") * F.lit(test_fraction))
    return r.withColumn(
        "split", F.when(F.col("_rank") < n_test, "test").otherwise("train")
    ).drop("_rank", "_class_n")


def stratified_folds(
    df: DataFrame, keys: Sequence[str], label: str = "is_winner", k: int = 5, seed: int = 42
) -> DataFrame:
    """``fold`` 0..k-1, dealt in seeded order within each class, so fold
    sizes of a class differ by at most one row."""
    r = stratified_rank(df, keys, label, seed)
    return r.withColumn("fold", (F.col("_rank") % F.lit(k)).cast("int")).drop("_rank", "_class_n")


def race_split(df: DataFrame, fraction: float = 0.2, seed: int = 42, name: str = "holdout") -> DataFrame:
    """Flag whole races (about ``fraction`` of them) by a seeded hash of the
    race key, so every entrant of a race falls on the same side."""
    h = F.xxhash64(F.lit(seed), F.col("series_id"), F.col("year"), F.col("round"))
    return df.withColumn(name, F.pmod(h, F.lit(10_000)) < F.lit(int(fraction * 10_000)))
