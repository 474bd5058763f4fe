"""Model jobs: sampling, standardising, fitting, calibrating, scoring,
importance and the stored models."""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast import RACE
from gridcast.functions.scalars import iso_utc_seconds
from gridcast.operators import calibration, encoding, models, sampling, sessions
from gridcast.operators import probability as prob
from gridcast.operators.boosting import Trees, TreeSettings, fit_trees
from gridcast.operators.network import Network, NetworkSettings
from gridcast.operators.network import fit_network as train_network
from gridcast.plans.base import RaceData
from gridcast.plans.features import VOCAB_COLUMNS, build_live_features, build_training_features, vocabulary_of
from gridcast.plans.results import build_results, build_snapshot
from gridcast.schemas import FEATURES
from gridcast.session import materialize, scratch_path
from gridcast.sources import bundle as bundles
from gridcast.sources.bundle import MODELS, Part
from gridcast.sources.tables import VersionedTable

log = logging.getLogger(__name__)

KEY = RACE + ["driver_abbr"]
LAST_TRAINING_YEAR = 2024


class Training:
    """The stored inputs of one training run: results, vocabulary and the feature
    matrix with each row's circuit and team, split into training (up to
    ``last_year``) and test (later seasons) rows."""

    def __init__(self, spark: SparkSession, base: str, last_year: int = LAST_TRAINING_YEAR):
        self.spark = spark
        self.base = base
        self.data = RaceData(spark, base)
        # Results and later forecasts both need the pace, the only use of the lap table.
        self.data.pace = materialize(self.data.pace)
        self.results = materialize(build_results(self.data))
        self.vocabulary = materialize(vocabulary_of(self.results))
        matrix = build_training_features(self.results, self.vocabulary)
        names = self.results.select(*KEY, *VOCAB_COLUMNS)
        self.matrix = materialize(sampling.recency_weights(matrix).join(names, KEY, "left"))
        self.last_year = last_year

    @property
    def train(self) -> DataFrame:
        return self.matrix.where(F.col("year") <= self.last_year)

    @property
    def test(self) -> DataFrame:
        return self.matrix.where(F.col("year") > self.last_year)

    @property
    def trainable(self) -> bool:
        """Whether the training seasons hold both winners and non-winners."""
        return self.train.select("is_winner").distinct().count() == 2


def fit_gbt(rows: DataFrame, settings: TreeSettings = TreeSettings()) -> Trees:
    return fit_trees(rows, FEATURES, KEY, settings=settings)


def fit_mlp(rows: DataFrame, settings: NetworkSettings = NetworkSettings()) -> tuple[Network, dict]:
    """Standardise with the rows' own statistics, hold out 20% (stratified) for
    early stopping, let recent seasons count twice in the rest, and fit."""
    stats = models.fit_standardizer(rows, FEATURES)
    split = sampling.stratified_split(models.standardize(rows, stats), KEY)
    weighted = split.withColumns({"_held_out": F.col("split") == "test", "_times": sampling.year_weight()})
    return train_network(weighted, FEATURES, KEY, "_held_out", weight="_times", settings=settings), stats


FITS = {"gbt": lambda rows, settings=TreeSettings(): (fit_gbt(rows, settings), {}), "mlp": fit_mlp}


def score_part(part: Part, rows: DataFrame) -> DataFrame:
    """``p_win`` of every row, without the features. Circuits and teams are coded
    as when the model was trained; later ones count as unknown."""
    keep = [c for c in rows.columns if c not in FEATURES]
    coded = encoding.encode_labels(rows.drop(*VOCAB_COLUMNS.values()), part.vocabulary, VOCAB_COLUMNS)
    if part.scaler:
        coded = models.standardize(coded, part.scaler)
    return models.score(part.model, coded).select(*keep, "p_win")


def _labelled(scored: DataFrame, model: str) -> DataFrame:
    return scored.select(
        F.lit(model).alias("model"), F.col("p_win").alias("score"), F.col("is_winner").alias("label")
    )


def fit_part(t: Training, name: str, rows: DataFrame | None = None, settings=None, held_out: float = 0.2, seed: int = 42) -> Part | None:
    """A model of the training races (or of ``rows``). Its temperature comes from a
    first fit without a share of whole races, scored on that share; the model
    that is kept then learns from all of them. Without both winners and
    non-winners there is nothing to learn, and the model is None."""
    rows = t.train if rows is None else rows
    if rows.select("is_winner").distinct().count() < 2:
        return None
    chosen = {} if settings is None else {"settings": settings}
    split = materialize(sampling.race_split(rows, held_out, seed, "_held_out_race"))
    known, unseen = split.where(~F.col("_held_out_race")), split.where("_held_out_race")

    def temperature() -> float:
        if known.select("is_winner").distinct().count() < 2:
            return 1.0
        model, scaler = FITS[name](known, **chosen)
        # Stored first: the search for the temperature reads the scores many times.
        scored = materialize(_labelled(score_part(Part(model, t.vocabulary, scaler), unseen), name))
        fitted = calibration.fit_temperature(scored).first()
        return fitted["temperature"] if fitted else 1.0

    # Neither fit needs the other, so they run side by side.
    with ThreadPoolExecutor(1) as aside:
        found = aside.submit(temperature)
        model, scaler = FITS[name](split, **chosen)
        return Part(model, t.vocabulary, scaler, found.result())


def fit_parts(t: Training) -> dict[str, Part | None]:
    """Both models, fitted side by side."""
    with ThreadPoolExecutor(len(MODELS)) as threads:
        return dict(zip(MODELS, threads.map(lambda name: fit_part(t, name), MODELS)))


def score_parts(parts: dict[str, Part | None], rows: DataFrame) -> DataFrame:
    """Win probabilities per row and model, calibrated and normalised within each
    race; null for a missing model."""
    if "entry_order" not in rows.columns:
        rows = rows.withColumn("entry_order", F.lit(0))
    keep = [c for c in rows.columns if c not in FEATURES]
    scored = None
    for name, part in parts.items():
        one = rows.withColumn("p_win", F.lit(None).cast("double")) if part is None else score_part(part, rows)
        one = one.select(*keep, F.lit(name).alias("model"), F.col("p_win").alias("score"))
        one = prob.apply_temperature(one, part.temperature if part else 1.0)
        scored = one if scored is None else scored.unionByName(one)
    return prob.normalize_probs(scored)


def live_rows(t: Training, from_year: int | None = None) -> DataFrame:
    """Scoring rows of every race with an accepted qualifying, run or not, with
    circuit, team and qualifying order."""
    snapshot = build_snapshot(t.data)
    if from_year:
        snapshot = snapshot.where(F.col("year") >= from_year)
    snapshot = materialize(snapshot)
    order = t.data.quali_rows.select(*KEY, "entry_order")
    live = build_live_features(snapshot, t.results, t.vocabulary)
    return live.join(snapshot.select(*KEY, *VOCAB_COLUMNS), KEY, "left").join(order, KEY, "left")


def importance_table(parts: dict[str, Part | None], test: DataFrame) -> DataFrame:
    """Per feature: the trees' share of gain and the drop in the network's AUC when
    the feature's values are shuffled among the test rows. Only given models have
    a column; it is null for a model that is None."""
    spark = test.sparkSession
    table = spark.createDataFrame([(f,) for f in FEATURES], "feature string")
    for name, part in parts.items():
        column = f"importance_{name}"
        if part is None:
            table = table.withColumn(column, F.lit(None).cast("double"))
            continue
        if name == "gbt":
            found = spark.createDataFrame(list(part.model.importance().items()), f"feature string, {column} double")
        else:
            z = materialize(models.standardize(test, part.scaler))
            found = models.permutation_importance(part.model, z, KEY).withColumnRenamed("importance", column)
        table = table.join(found, "feature", "left")
    trained = [part.trained_at for part in parts.values() if part]
    stamp = F.lit(iso_utc_seconds(max(trained)) if trained else None).cast("string")
    return table.withColumn("trained_at", stamp).orderBy(F.desc(f"importance_{next(iter(parts))}"), "feature")


# ------------------------------------------------------------------- jobs


def recency_weights(spark: SparkSession, base: str) -> DataFrame:
    """Season weights of every training row, normalised to mean one."""
    matrix = build_training_features(build_results(RaceData(spark, base)))
    return sampling.recency_weights(matrix).select(*KEY, "weight")


def recency_oversample(spark: SparkSession, base: str) -> DataFrame:
    """Training rows repeated by their season weight."""
    matrix = build_training_features(build_results(RaceData(spark, base)))
    return sampling.recency_oversample(matrix).select(*KEY, F.col("copy").cast("int"), "is_winner")


def stratified_split(spark: SparkSession, base: str, seed: int = 42) -> DataFrame:
    """Seeded 80/20 split of the training rows within each winner class."""
    matrix = build_training_features(build_results(RaceData(spark, base)))
    return sampling.stratified_split(matrix, KEY, seed=seed).select(*KEY, "is_winner", "split")


def stratified_folds(spark: SparkSession, base: str, k: int = 5, seed: int = 42) -> DataFrame:
    """Seeded folds 0..k-1 of the training rows within each winner class."""
    matrix = build_training_features(build_results(RaceData(spark, base)))
    return sampling.stratified_folds(matrix, KEY, k=k, seed=seed).select(*KEY, "is_winner", "fold")


def standardize(spark: SparkSession, base: str, last_year: int = LAST_TRAINING_YEAR) -> DataFrame:
    """Z-scores of every feature of every row, with training-row statistics."""
    matrix = materialize(build_training_features(build_results(RaceData(spark, base))))
    stats = models.fit_standardizer(matrix.where(F.col("year") <= last_year), FEATURES)
    return models.standardize(matrix, stats).unpivot(KEY, FEATURES, "feature", "z")


def fit_boosted_trees(spark: SparkSession, base: str, settings: TreeSettings = TreeSettings()) -> DataFrame:
    """Fit the tree model on every training row (seasons up to 2024) and
    score the later rows."""
    t = Training(spark, base)
    if not t.trainable:
        return _no_model(t.test)
    return models.score(fit_gbt(t.train, settings), t.test).select(*KEY, "p_win")


def fit_network(spark: SparkSession, base: str, settings: NetworkSettings = NetworkSettings()) -> DataFrame:
    """Fit the network on seasons up to 2024 and score the later rows."""
    t = Training(spark, base)
    if not t.trainable:
        return _no_model(t.test)
    model, stats = fit_mlp(t.train, settings)
    return score_part(Part(model, t.vocabulary, stats), t.test).select(*KEY, "p_win")


def _no_model(rows: DataFrame) -> DataFrame:
    """Without training rows of both classes no model exists: null scores."""
    return rows.select(*KEY, F.lit(None).cast("double").alias("p_win"))


def backtest_table(t: Training, probs: DataFrame) -> DataFrame:
    """Per test race: each model's pick against the winner."""
    winners = sessions.race_winners(t.data.race_rows)
    picks = prob.picks_wide(prob.top_pick(probs))
    races = t.results.where(F.col("year") > t.last_year).select(*RACE).distinct()
    return (
        races.join(picks, RACE, "left")
        .join(winners.select(*RACE, F.col("winner").alias("actual_winner")), RACE, "left")
        .select(
            *RACE,
            "predicted_winner_gbt",
            "predicted_winner_mlp",
            "actual_winner",
            prob.hit("predicted_winner_gbt").alias("gbt_correct"),
            prob.hit("predicted_winner_mlp").alias("mlp_correct"),
        )
    )


def unseen_probabilities(t: Training, parts: dict[str, Part | None]) -> DataFrame:
    """Win probabilities of the entrants of all test races."""
    order = t.data.completed_race_rows.select(*KEY, "entry_order")
    return score_parts(parts, t.test.join(order, KEY, "left"))


def train_models(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Train and calibrate both classifiers on seasons up to 2024, save them
    as one bundle version with the feature-importance table, and backtest
    them on the completed races of later seasons. Running it again into the
    same ``out`` adds new versions."""
    out = out or scratch_path(spark, "training")
    t = Training(spark, base)
    parts = fit_parts(t)
    log.info("saved model bundle version %d", bundles.save_bundle(spark, f"{out}/bundle", parts))
    VersionedTable(spark, f"{out}/feature_importance").write(importance_table(parts, t.test))
    bt = backtest_table(t, unseen_probabilities(t, parts))
    stored = VersionedTable(spark, f"{out}/backtest")
    return stored.read(bt.schema, stored.write(bt))


def retrain_one_model(spark: SparkSession, base: str, model: str = "gbt", out: str | None = None) -> DataFrame:
    """Train, calibrate and save one model alone and test it on later seasons.

    The new bundle version in ``out`` carries the other model over as it was
    stored, with its own codes of circuits and teams, so its forecasts stay the
    same. The feature-importance table gets this model's column only.
    """
    out = out or scratch_path(spark, "retraining")
    t = Training(spark, base)
    parts = {model: fit_part(t, model)}
    bundles.save_bundle(spark, f"{out}/bundle", parts)
    VersionedTable(spark, f"{out}/feature_importance").write(importance_table(parts, t.test))
    picks = prob.top_pick(unseen_probabilities(t, parts))
    winners = sessions.race_winners(t.data.race_rows).select(*RACE, F.col("winner").alias("actual_winner"))
    races = t.data.completed.where(F.col("year") > t.last_year).select(*RACE)
    tested = races.join(picks.select(*RACE, F.col("pick").alias("predicted_winner"), "win_prob"), RACE, "left").join(winners, RACE, "left")
    return tested.select(*RACE, "predicted_winner", "win_prob", "actual_winner", prob.hit("predicted_winner").alias("correct"))


def score_models(spark: SparkSession, base: str, bundle: str | None = None) -> DataFrame:
    """Calibrated, normalised win probability of every qualifying-snapshot row
    from both models: those saved under ``bundle``, or else models trained on
    seasons up to 2024."""
    t = Training(spark, base)
    parts = bundles.load_bundle(spark, bundle) if bundle else fit_parts(t)
    return score_parts(parts, live_rows(t)).select(*KEY, "model", "win_prob")


def feature_importance(spark: SparkSession, base: str, bundle: str | None = None) -> DataFrame:
    """Importance of each feature for both models: those saved under
    ``bundle``, or else models fitted on every training row."""
    t = Training(spark, base)
    return importance_table(bundles.load_bundle(spark, bundle) if bundle else fit_parts(t), t.test)


def model_bundle(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Save both models as a new bundle version, load it back, and report per
    model how far the loaded copy's scores of the test rows are from those of
    the fitted one."""
    root = root or scratch_path(spark, "bundle")
    t = Training(spark, base)
    fitted = fit_parts(t)
    version = bundles.save_bundle(spark, root, fitted)
    return compare_bundles(fitted, bundles.load_bundle(spark, root, version), t.test).withColumn("version", F.lit(version))


def compare_bundles(fitted: dict[str, Part | None], loaded: dict[str, Part | None], rows: DataFrame) -> DataFrame:
    """Per model: its temperature, the rows scored and the largest difference of a
    calibrated score. (Sums over a race would differ in their last digits with the
    order of its rows.)"""
    before = score_parts(fitted, rows).select(*KEY, "model", F.col("calibrated").alias("p0"))
    after = score_parts(loaded, rows).select(*KEY, "model", F.col("calibrated").alias("p1"))
    same = before.join(after, KEY + ["model"], "full").groupBy("model").agg(
        F.count(F.lit(1)).alias("rows"),
        F.max(F.abs(F.col("p0") - F.col("p1"))).alias("max_abs_diff"),
    )
    temperatures = [(name, part.temperature if part else 1.0) for name, part in loaded.items()]
    return rows.sparkSession.createDataFrame(temperatures, "model string, temperature double").join(same, "model", "left")
