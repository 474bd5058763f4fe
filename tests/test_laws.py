"""Laws of the feature builders: no race ever sees its own or a later outcome."""

from pyspark.sql import functions as F

from gridcast.plans.base import RaceData
from gridcast.plans.features import build_live_features, build_training_features, vocabulary_of
from gridcast.plans.results import build_results, build_snapshot
from gridcast.schemas import FEATURES

KEY = ["series_id", "year", "round", "driver_abbr"]


def _scramble_from(results, year, rnd):
    """Reverse finishing order and move points at and after (year, rnd)."""
    later = (F.col("year") > year) | ((F.col("year") == year) & (F.col("round") >= rnd))
    return results.withColumns(
        {
            "race_position": F.when(later, F.lit(30.0) - F.coalesce("race_position", F.lit(29.0))).otherwise(
                F.col("race_position")
            ),
            "points": F.when(later, F.lit(3.0) * F.col("points") + 1).otherwise(F.col("points")),
            "is_winner": F.when(later, 1 - F.col("is_winner")).otherwise(F.col("is_winner")),
        }
    )


def test_training_features_ignore_current_and_later_outcomes(spark, sf001):
    results = build_results(RaceData(spark, sf001)).cache()
    cut = (2022, 3)
    vocab = vocabulary_of(results)
    before = build_training_features(results, vocab)
    after = build_training_features(_scramble_from(results, *cut), vocab)
    upto = (F.col("year") < cut[0]) | ((F.col("year") == cut[0]) & (F.col("round") <= cut[1]))
    a = before.where(upto).select(*KEY, *FEATURES)
    b = after.where(upto).select(*KEY, *FEATURES)
    assert a.count() > 0
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    later = before.where(~upto).select(*KEY, *FEATURES).exceptAll(after.where(~upto).select(*KEY, *FEATURES))
    assert later.count() > 0


def test_live_features_ignore_outcomes_at_and_after_the_race(spark, sf001):
    data = RaceData(spark, sf001)
    results = build_results(data).cache()
    snapshot = build_snapshot(data).where((F.col("year") == 2023) & (F.col("round") == 4)).cache()
    vocab = vocabulary_of(results)
    a = build_live_features(snapshot, results, vocab)
    b = build_live_features(snapshot, _scramble_from(results, 2023, 4), vocab)
    assert a.count() > 0
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_series_never_affect_each_other(spark, sf001):
    results = build_results(RaceData(spark, sf001)).cache()
    other = _scramble_from(results, 2018, 1).withColumn("series_id", F.col("series_id") + 100)
    vocab = vocabulary_of(results)
    alone = build_training_features(results, vocab).select(*KEY, *FEATURES)
    together = build_training_features(results.unionByName(other), vocab).where(
        F.col("series_id") < 100
    ).select(*KEY, *FEATURES)
    assert alone.exceptAll(together).count() == 0 and together.exceptAll(alone).count() == 0
