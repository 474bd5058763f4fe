"""gridcast: forecasting ranked contests (such as motor races) with Spark.

The library condenses landed session tables (classifications, practice laps,
weather samples, track geometry) into one row per race and entrant, builds
point-in-time features, trains and calibrates win classifiers with Spark ML,
turns their scores into per-race win probabilities and keeps a versioned
prediction ledger with running accuracy, Brier score and positional error.

Every operator is a DataFrame transformation; many races and many series are
handled in one job.
"""

RACE = ["series_id", "year", "round"]

__all__ = ["RACE"]
