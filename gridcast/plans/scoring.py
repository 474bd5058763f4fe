"""Jobs on model scores: calibration, normalisation, picks, rankings,
backtests and score quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast import RACE
from gridcast.operators import calibration
from gridcast.operators import probability as prob
from gridcast.operators import sessions
from gridcast.plans.base import RaceData

SCORE_KEY = RACE + ["model", "driver_abbr"]


def calibrated_probs(data: RaceData, temperature: float | DataFrame = 2.0) -> DataFrame:
    """Scores temperature-scaled and normalised within each race and model."""
    return prob.normalize_probs(prob.apply_temperature(data.landed.model_scores, temperature))


def apply_temperature(spark: SparkSession, base: str, temperature: float = 2.0) -> DataFrame:
    """Every raw score temperature-scaled (T = 2 for both models by default)."""
    scores = RaceData(spark, base).landed.model_scores
    return prob.apply_temperature(scores, temperature).select(*SCORE_KEY, "calibrated")


def normalize_probs(spark: SparkSession, base: str, temperature: float = 2.0) -> DataFrame:
    """Calibrated scores divided by their race and model total."""
    return calibrated_probs(RaceData(spark, base), temperature).select(*SCORE_KEY, "win_prob")


def top_pick(spark: SparkSession, base: str, temperature: float = 2.0) -> DataFrame:
    """Each model's most probable driver per race."""
    return prob.top_pick(calibrated_probs(RaceData(spark, base), temperature))


def ranked_table(spark: SparkSession, base: str, temperature: float = 2.0) -> DataFrame:
    """All drivers of each race ranked by tree-model probability, the
    network's when the tree model has none."""
    wide = prob.wide_probs(calibrated_probs(RaceData(spark, base), temperature))
    return prob.rank_drivers(wide, ["entry_order", "driver_abbr"]).select(
        "rank", *RACE, F.col("driver_abbr").alias("driver"), "gbt_prob", "mlp_prob"
    )


def backtest(spark: SparkSession, base: str) -> DataFrame:
    """Per completed race with scores: each model's raw-score pick and the winner."""
    data = RaceData(spark, base)
    winners = sessions.race_winners(data.race_rows)
    return prob.backtest(data.landed.model_scores, data.completed, winners)


def labelled_scores(data: RaceData) -> DataFrame:
    """Non-null scores of drivers with an R row in a completed race, labelled
    with the winner flag."""
    starts = sessions.race_winner(data.completed_race_rows).select(
        *RACE, "driver_abbr", F.col("is_winner").alias("label")
    )
    return data.landed.model_scores.where(F.col("score").isNotNull()).join(
        starts, RACE + ["driver_abbr"], "inner"
    )


def roc_auc(spark: SparkSession, base: str) -> DataFrame:
    """ROC AUC of each model's raw scores for the winner label."""
    return prob.roc_auc(labelled_scores(RaceData(spark, base)))


def fit_temperature(spark: SparkSession, base: str) -> DataFrame:
    """Each model's calibration temperature on its labelled scores."""
    return calibration.fit_temperature(labelled_scores(RaceData(spark, base)))


def calibration_report(spark: SparkSession, base: str) -> DataFrame:
    """Predicted next to observed win rate per model and tenth of the score
    range, before and after scaling by the model's own fitted temperature."""
    scored = labelled_scores(RaceData(spark, base))
    fitted = calibration.fit_temperature(scored).select("model", "temperature")
    score = F.greatest(F.lit(1e-7), F.least(F.lit(1 - 1e-7), F.col("score")))
    rows = scored.select("model", "label", score.alias("q")).join(fitted, "model")
    scaled = 1 / (1 + F.exp(-F.log(F.col("q") / (1 - F.col("q"))) / F.col("temperature")))
    # Compare with k/10 rather than multiply: 10 * 0.7 and the like round to the wrong side.
    bin_number = sum(((F.col("q") >= k / 10).cast("int") for k in range(2, 10)), (F.col("q") >= 0.1).cast("int"))
    return rows.groupBy("model", bin_number.alias("bin")).agg(
        F.count(F.lit(1)).alias("entries"),
        F.sum("label").cast("bigint").alias("wins"),
        F.avg("q").alias("raw_rate"),
        F.avg(scaled).alias("calibrated_rate"),
        F.avg("label").alias("observed_rate"),
    )


def holdout_evaluation(
    spark: SparkSession, base: str, from_year: int = 2025, temperature: float = 2.0
) -> DataFrame:
    """Accuracy, Brier score and positional error of each model's pick on
    recent completed races, next to always picking the pole-sitter."""
    data = RaceData(spark, base)
    winners = sessions.race_winners(data.race_rows).where(F.col("winner").isNotNull())
    races = (
        data.completed.where(F.col("year") >= from_year).select(*RACE).join(winners, RACE, "inner")
    )
    picks = prob.top_pick(calibrated_probs(data, temperature)).select(*RACE, "model", "pick", "win_prob")
    pole = (
        data.quali_rows.where(F.col("position") == 1)
        .groupBy(*RACE)
        .agg(F.min(F.struct("entry_order", "driver_abbr"))["driver_abbr"].alias("pick"))
        .select(*RACE, F.lit("pole").alias("model"), "pick", F.lit(None).cast("double").alias("win_prob"))
    )
    models = races.select(*RACE).withColumn(
        "model", F.explode(F.array(*[F.lit(m) for m in ("gbt", "mlp", "pole")]))
    )
    finishes = data.race_rows.select(*RACE, F.col("driver_abbr").alias("pick"), F.col("position").alias("finish"))
    rows = (
        models.join(picks.unionByName(pole), RACE + ["model"], "left")
        .join(races, RACE, "left")
        .join(finishes, RACE + ["pick"], "left")
        .withColumn("hit", F.coalesce((F.col("pick") == F.col("winner")).cast("double"), F.lit(0.0)))
    )
    return rows.groupBy("model").agg(
        F.count(F.lit(1)).cast("bigint").alias("races"),
        F.avg("hit").alias("accuracy"),
        F.avg(F.when(F.col("pick").isNotNull(), F.pow(F.col("win_prob") - F.col("hit"), 2))).alias("brier"),
        F.avg(F.when(F.col("pick").isNotNull(), F.abs(F.col("finish") - 1))).alias("pos_mae"),
    )
