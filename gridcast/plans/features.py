"""Model inputs: the 29-feature matrix for training (finished races) and for
scoring (qualifying snapshots of chosen or upcoming races)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast import RACE
from gridcast.operators import encoding
from gridcast.operators import history as h
from gridcast.plans.base import RaceData
from gridcast.plans.results import build_results, build_snapshot
from gridcast.schemas import FEATURES
from gridcast.session import materialize, scratch_path
from gridcast.sources.tables import VersionedTable

KEY = RACE + ["driver_abbr"]
VOCAB_COLUMNS = {"circuit": "circuit_encoded", "team": "constructor_encoded"}
HISTORY_FEATURES = [
    "driver_champ_pos",
    "driver_champ_points",
    "constructor_champ_pos",
    "constructor_champ_points",
    "driver_avg_finish_l3",
    "driver_win_rate_l5",
    "driver_wet_win_rate",
    "driver_best_finish_circuit",
    "driver_avg_finish_circuit",
    "driver_current_season_win_rate",
    "driver_races_since_last_win",
]


def starts_of(results: DataFrame) -> DataFrame:
    """History starts from a results table."""
    return results.select(
        *KEY, "team", "circuit", "points",
        F.col("race_position").alias("position"),
        F.col("is_wet_qualifying").alias("is_wet"),
    )


def vocabulary_of(results: DataFrame) -> DataFrame:
    """Circuit and team codes fitted on the rows of a results table."""
    return encoding.fit_vocabulary(results, list(VOCAB_COLUMNS))


def to_matrix(df: DataFrame, label: bool) -> DataFrame:
    """Project the 29 features in order as doubles, nulls as 0."""
    cols = [F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in FEATURES]
    extra = [F.col("is_winner").cast("int")] if label else []
    return df.select(*KEY, *cols, *extra)


def build_training_features(results: DataFrame, vocabulary: DataFrame | None = None) -> DataFrame:
    """Training matrix: every results row, history from earlier races only
    (wet form as the share of wet wins), standings through the current team,
    race_number = round, and circuit and team codes."""
    vocabulary = vocabulary if vocabulary is not None else vocabulary_of(results)
    s = results.withColumns({"position": F.col("race_position"), "is_wet": F.col("is_wet_qualifying")})
    s = h.rolling_avg_finish(s)
    s = h.rolling_win_rate(s)
    s = h.season_win_rate(s)
    s = h.starts_since_win(s)
    s = h.wet_win_share(s).withColumnRenamed("wet_win_share", "driver_wet_win_rate")
    s = h.circuit_history(s)
    s = h.driver_standings(s)
    s = h.team_standings(s)
    s = encoding.encode_labels(s, vocabulary, VOCAB_COLUMNS)
    s = s.withColumn("race_number", F.col("round"))
    return to_matrix(s, label=True)


def build_live_features(
    snapshot: DataFrame,
    results: DataFrame | None,
    vocabulary: DataFrame | None = None,
) -> DataFrame:
    """Scoring matrix for qualifying-snapshot rows.

    History comes only from results rows strictly before each target race;
    wet form is the win rate over wet starts, constructor standings go
    through the driver's first team of the season. Without results every
    history feature is 0; codes use the training vocabulary (unseen -1).
    """
    targets = snapshot
    if results is not None:
        history = starts_of(results)
        asof = h.history_as_of(history, snapshot.select(*KEY, "circuit"))
        drivers = h.driver_standings(history, targets=snapshot.select(*KEY)).select(
            *KEY, "driver_champ_points", "driver_champ_pos"
        )
        teams = h.first_team_standings(history, snapshot.select(*KEY)).drop("first_team")
        targets = (
            targets.join(asof, KEY, "left").join(drivers, KEY, "left").join(teams, KEY, "left")
        )
        vocabulary = vocabulary if vocabulary is not None else vocabulary_of(results)
    else:
        targets = targets.withColumns({c: F.lit(0.0) for c in HISTORY_FEATURES})
    if vocabulary is not None:
        targets = encoding.encode_labels(targets, vocabulary, VOCAB_COLUMNS)
    else:
        targets = targets.withColumns({c: F.lit(-1) for c in VOCAB_COLUMNS.values()})
    targets = targets.withColumn("race_number", F.col("round"))
    return to_matrix(targets, label=False)


# ------------------------------------------------------------------- jobs


def fit_vocabulary(spark: SparkSession, base: str) -> DataFrame:
    """Codes of circuits and teams from the R rows of completed races."""
    data = RaceData(spark, base)
    rows = data.completed_race_rows.join(data.completed.select(*RACE, "circuit"), RACE, "left")
    return encoding.fit_vocabulary(rows, list(VOCAB_COLUMNS))


def encode_labels(spark: SparkSession, base: str) -> DataFrame:
    """Circuit and team codes of every qualifying entry (unseen: -1)."""
    data = RaceData(spark, base)
    vocab = fit_vocabulary(spark, base)
    q = data.quali_rows.join(
        data.landed.schedule.select(*RACE, "circuit"), RACE, "inner"
    )
    return encoding.encode_labels(q, vocab, VOCAB_COLUMNS).select(
        *KEY, F.col("circuit_encoded").cast("int"), F.col("constructor_encoded").cast("int")
    )


def training_features(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Build and store the vocabulary and the training matrix; return the matrix."""
    out = out or scratch_path(spark, "training-features")
    results = materialize(build_results(RaceData(spark, base)))
    vocab, codes = vocabulary_of(results), VersionedTable(spark, f"{out}/vocabulary")
    vocab = codes.read(vocab.schema, codes.write(vocab))
    matrix, table = build_training_features(results, vocab), VersionedTable(spark, f"{out}/features")
    return table.read(matrix.schema, table.write(matrix, partition_by=["year"])).select(*KEY, *FEATURES, "is_winner")


def live_features(spark: SparkSession, base: str, with_history: bool = True) -> DataFrame:
    """Scoring matrix of every qualifying snapshot row, from history strictly
    before each race (or all zeros without history)."""
    data = RaceData(spark, base)
    results = materialize(build_results(data)) if with_history else None
    return build_live_features(materialize(build_snapshot(data)), results)
