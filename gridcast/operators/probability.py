"""From raw model scores to calibrated, normalised win probabilities, picks,
rankings and score quality (backtest, ROC AUC).

Scores are long-form: ``series_id, year, round, model, driver_abbr,
entry_order, score``. Per-race work is a window or an aggregate keyed by
race and model, whose size is bounded by the field of entrants.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridcast import RACE
from gridcast.functions.scalars import apply_temperature as temperature_scale
from gridcast.session import materialize

MODELS = ["gbt", "mlp"]
def w_race_model() -> Window:
    return Window.partitionBy(*RACE, "model")


def apply_temperature(scores: DataFrame, temperature: float | DataFrame = 2.0) -> DataFrame:
    """``calibrated`` = sigmoid(logit(clipped score) / T).

    ``temperature`` is one number for every model, or a table of
    ``model, temperature`` (a model missing from it uses 1.0).
    """
    if isinstance(temperature, DataFrame):
        temps = F.broadcast(temperature.select("model", F.col("temperature").alias("_T")))
        out = scores.join(temps, "model", "left")
        t = F.coalesce(F.col("_T"), F.lit(1.0))
        return out.withColumn("calibrated", temperature_scale("score", t)).drop("_T")
    return scores.withColumn("calibrated", temperature_scale("score", float(temperature)))


def normalize_probs(calibrated: DataFrame, column: str = "calibrated") -> DataFrame:
    """``win_prob`` = p / sum of non-null p in the race and model, when that
    sum is positive; otherwise p unchanged. Not a softmax."""
    total = F.sum(column).over(w_race_model())
    return calibrated.withColumn(
        "win_prob", F.when(total > 0, F.col(column) / total).otherwise(F.col(column))
    )


def top_pick(probs: DataFrame, column: str = "win_prob") -> DataFrame:
    """The most probable driver per race and model; ties go to the smaller
    entry_order, then driver_abbr. Races whose values are all null have no row.

    An aggregate of the minimum (-p, entry_order, driver) struct, so it is
    combined map-side instead of sorting every race.
    """
    best = F.min(F.struct((-F.col(column)).alias("neg"), "entry_order", "driver_abbr"))
    return (
        probs.where(F.col(column).isNotNull())
        .groupBy(*RACE, "model")
        .agg(best.alias("_b"))
        .select(
            *RACE,
            "model",
            F.col("_b.driver_abbr").alias("pick"),
            (-F.col("_b.neg")).alias(column),
        )
    )


def wide_probs(probs: DataFrame) -> DataFrame:
    """One row per race and driver with ``gbt_prob`` and ``mlp_prob``."""
    return probs.groupBy(*RACE, "driver_abbr").agg(
        F.max(F.when(F.col("model") == "gbt", F.col("win_prob"))).alias("gbt_prob"),
        F.max(F.when(F.col("model") == "mlp", F.col("win_prob"))).alias("mlp_prob"),
        F.min("entry_order").alias("entry_order"),
    )


def rank_drivers(wide: DataFrame, order: list[str]) -> DataFrame:
    """``rank`` 1..n per race: by gbt_prob when the race has any, else by
    mlp_prob; nulls last, then the ``order`` columns."""
    w_race = Window.partitionBy(*RACE)
    key = F.when(F.count("gbt_prob").over(w_race) > 0, F.col("gbt_prob")).otherwise(
        F.col("mlp_prob")
    )
    w = Window.partitionBy(*RACE).orderBy(F.desc_nulls_last("_key"), *order)
    return (
        wide.withColumn("_key", key)
        .withColumn("rank", F.row_number().over(w).cast("int"))
        .drop("_key")
    )


def picks_wide(picks: DataFrame, column: str = "win_prob") -> DataFrame:
    """Per race: each model's pick and value side by side."""
    return picks.groupBy(*RACE).agg(
        F.max(F.when(F.col("model") == "gbt", F.col("pick"))).alias("predicted_winner_gbt"),
        F.max(F.when(F.col("model") == "gbt", F.col(column))).alias(f"{column}_gbt"),
        F.max(F.when(F.col("model") == "mlp", F.col("pick"))).alias("predicted_winner_mlp"),
        F.max(F.when(F.col("model") == "mlp", F.col(column))).alias(f"{column}_mlp"),
    )


def hit(pick: str, winner: str = "actual_winner"):
    """1 when the pick equals the winner, 0 otherwise (a missing pick is a
    miss); null when there is no winner."""
    return F.when(
        F.col(winner).isNotNull(),
        F.coalesce((F.col(pick) == F.col(winner)).cast("int"), F.lit(0)),
    )


def backtest(scores: DataFrame, races: DataFrame, winners: DataFrame) -> DataFrame:
    """Per race with scores: each model's pick from raw scores against
    the winner. A race whose scores are all null has no pick."""
    picks = picks_wide(top_pick(scores, "score"), "score")
    return (
        scores.select(*RACE)
        .distinct()
        .join(races.select(*RACE), RACE, "left_semi")
        .join(picks, RACE, "left")
        .join(winners.select(*RACE, F.col("winner").alias("actual_winner")), RACE, "left")
        .select(
            *RACE,
            "predicted_winner_gbt",
            "predicted_winner_mlp",
            "actual_winner",
            hit("predicted_winner_gbt").alias("gbt_correct"),
            hit("predicted_winner_mlp").alias("mlp_correct"),
        )
    )


def roc_auc(labelled: DataFrame, score: str = "score", label: str = "label", group: str = "model") -> DataFrame:
    """Area under the ROC curve per group, ties counting one half.

    Scores are probabilities. Rows are first reduced to one row per distinct
    (group, score) with the counts of positives and negatives:
    AUC = sum over scores of pos * (negatives below + neg / 2) / (P * N).
    Negatives below are counted in two steps, by narrow ranges of the score's
    log-odds and inside each range, so no task orders all scores.
    """
    p = F.col(score)
    log_odds = F.floor(F.log(F.try_divide(p, 1 - p)) * 64).cast("long")
    span = F.when(p <= 0, -1_000_000).when(p >= 1, 1_000_000).otherwise(log_odds)
    counts = labelled.groupBy(group, score).agg(
        F.sum(F.col(label).cast("long")).alias("_pos"),
        F.sum((1 - F.col(label)).cast("long")).alias("_neg"),
    ).withColumn("_span", F.coalesce(span, F.lit(-2_000_000)))
    # Stored, as both steps read them: the scores may come from a costly model.
    counts = materialize(counts)
    earlier = Window.partitionBy(group).orderBy("_span").rowsBetween(Window.unboundedPreceding, -1)
    spans = counts.groupBy(group, "_span").agg(F.sum("_neg").alias("_n"))
    spans = spans.select(
        F.col(group).alias("_group"), F.col("_span").alias("_at"), F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before")
    )
    inside = Window.partitionBy(group, "_span").orderBy(score).rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.join(spans, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_span") == F.col("_at"))).withColumn(
        "_neg_below", F.col("_before") + F.coalesce(F.sum("_neg").over(inside), F.lit(0))
    )
    agg = counts.groupBy(group).agg(
        F.sum("_pos").cast("bigint").alias("positives"),
        F.sum("_neg").cast("bigint").alias("negatives"),
        F.sum(F.col("_pos") * (F.col("_neg_below") + F.col("_neg") / 2.0)).alias("_area"),
    )
    return agg.select(
        group,
        "positives",
        "negatives",
        F.when(
            (F.col("positives") > 0) & (F.col("negatives") > 0),
            F.col("_area") / (F.col("positives") * F.col("negatives")),
        ).alias("auc"),
    )
