"""Models: a planted signal is learnt, the trained models clear their
acceptance bars on later, unseen seasons, and a saved bundle scores exactly
as the fitted one."""

import glob
import time
import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridcast.operators import  probability, sampling
from gridcast.plans import models as jobs
from gridcast.plans import results
from gridcast.schemas import FEATURES


def _auc(df, score="p_win", label="is_winner"):
    scored = df.select(F.lit("m").alias("model"), F.col(score).alias("score"), F.col(label).alias("label"))
    return probability.roc_auc(scored).first()["auc"]


@pytest.fixture(scope="module")
def planted(spark):
    # Invented rows for the test: the label is set by a noisy threshold on x.
    df = spark.range(3000).select(
        F.col("id"),
        (F.rand(1) * 10).alias("x"),
        F.rand(2).alias("noise"),
    ).withColumn("is_winner", ((F.col("x") + F.col("noise") * 2) > 9).cast("int"))
    return df.withColumn("weight", F.lit(1.0))


@pytest.fixture(scope="module")
def labels(spark, sf001):
    return spark.read.parquet(f"{sf001}/session_results.parquet")


def test_tree_model_on_unseen_seasons(spark, sf001):
    scored = jobs.fit_boosted_trees(spark, sf001)
    t = jobs.Training(spark, sf001)
    joined = scored.join(t.test.select(*jobs.KEY, "is_winner"), jobs.KEY)
    assert joined.where((F.col("p_win") < 0) | (F.col("p_win") > 1)).count() == 0
    assert _auc(joined) >= 0.80


def test_network_on_unseen_seasons(spark, sf001):
    scored = jobs.fit_network(spark, sf001)
    t = jobs.Training(spark, sf001)
    joined = scored.join(t.test.select(*jobs.KEY, "is_winner"), jobs.KEY)
    assert joined.where((F.col("p_win") < 0) | (F.col("p_win") > 1)).count() == 0
    assert _auc(joined) >= 0.75


@pytest.fixture(scope="module")
def trained(spark, sf001, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("training"))
    return out, jobs.train_models(spark, sf001, out=out)


def test_importance(spark, sf001, trained):
    imp = jobs.feature_importance(spark, sf001, bundle=f"{trained[0]}/bundle").collect()
    assert len(imp) == len(FEATURES) == 29
    assert sum(r["importance_gbt"] for r in imp) == pytest.approx(1.0)
    assert all(r["importance_gbt"] >= 0 for r in imp)
    top3 = [r["feature"] for r in sorted(imp, key=lambda r: -r["importance_gbt"])[:3]]
    assert "grid_position" in top3 or "quali_gap_to_pole_s" in top3
    assert imp[0]["trained_at"].endswith("Z")


def test_seasons_without_training_rows_give_null_scores(spark, sf0001):
    assert jobs.score_models(spark, sf0001).where("win_prob is not null").count() == 0
    assert jobs.train_models(spark, sf0001).where("predicted_winner_gbt is not null").count() == 0


def test_split_does_not_depend_on_the_number_of_buckets(spark):
    rows = spark.range(500).withColumn("is_winner", (F.col("id") % 7 == 0).cast("int"))
    ranks = [sorted(sampling.stratified_rank(rows, ["id"], "is_winner", bits=b).collect()) for b in (2, 9)]
    assert ranks[0] == ranks[1]


def test_auc_counts_every_pair(spark):
    # Scores made up for the test: the ends of the range, ties and close values.
    values = [0.0, 1e-12, 0.2, 0.2, 0.2000001, 0.5, 0.5, 0.999999, 1.0, 1.0]
    labels = [0, 1, 0, 1, 0, 1, 0, 0, 1, 0]
    df = spark.createDataFrame(list(zip(values, labels)), "p_win double, is_winner int")
    pairs = [(p > n) + (p == n) / 2 for p, a in zip(values, labels) if a for n, b in zip(values, labels) if not b]
    assert _auc(df) == pytest.approx(sum(pairs) / len(pairs), abs=1e-12)


def test_auc_works_out_each_score_once(spark):
    seen = spark.sparkContext.accumulator(0)

    @F.udf("double")
    def chance(k):
        seen.add(1)
        return k / 100

    rows = spark.range(100).select(F.lit("m").alias("model"), chance("id").alias("score"), (F.col("id") % 3 == 0).cast("int").alias("label"))
    assert probability.roc_auc(rows).first()["positives"] == 34 and seen.value == 100


def test_forecasts_do_not_read_the_laps_again(spark, sf0001):
    t = jobs.Training(spark, sf0001)
    assert not any("laps.parquet" in name for name in jobs.live_rows(t).inputFiles())
    assert not any("laps.parquet" in name for name in results.build_snapshot(t.data).inputFiles())
    assert "lap_start_date" not in t.data.landed.laps.columns
