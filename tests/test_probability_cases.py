"""Calibration, normalisation, picks, weights and the scorecard on small,
hand-worked inputs."""

import math

import pytest
from pyspark.sql import functions as F

from gridcast.operators import  probability, sampling

SCORES = "series_id int, year int, round int, model string, driver_abbr string, entry_order int, score double"


def test_calibrate_then_normalise(spark):
    df = spark.createDataFrame(
        [(1, 2024, 1, "gbt", d, i, s) for i, (d, s) in enumerate([("AAA", 0.9), ("BBB", 0.5), ("CCC", 0.1)])]
        + [(1, 2024, 1, "gbt", "DDD", 3, None)],
        SCORES,
    )
    cal = probability.apply_temperature(df, 2.0)
    out = {r["driver_abbr"]: (r["calibrated"], r["win_prob"]) for r in probability.normalize_probs(cal).collect()}
    assert out["AAA"] == pytest.approx((0.75, 0.5))
    assert out["BBB"] == pytest.approx((0.5, 1 / 3))
    assert out["CCC"] == pytest.approx((0.25, 1 / 6))
    assert out["DDD"] == (None, None)


def test_top_pick_ties_and_empty_races(spark):
    df = spark.createDataFrame(
        [(1, 2024, 1, "gbt", "BBB", 1, 0.4), (1, 2024, 1, "gbt", "AAA", 2, 0.4), (1, 2024, 1, "gbt", "CCC", 0, 0.2),
         (1, 2024, 2, "gbt", "AAA", 0, None)],
        SCORES,
    )
    picks = probability.top_pick(df, "score").collect()
    assert [(r["round"], r["pick"]) for r in picks] == [(1, "BBB")]


def test_recency_weights_and_oversampling(spark):
    df = spark.createDataFrame([(y,) for y in (2023, 2024, 2025, 2026)], "year int")
    w = [r["weight"] for r in sampling.recency_weights(df).orderBy("year").collect()]
    assert w == pytest.approx([2 / 3, 2 / 3, 4 / 3, 4 / 3])
    assert sampling.recency_oversample(df).count() == 6


def test_stratified_split_is_exact_and_order_free(spark):
    rows = [(i, 1 if i % 23 == 0 else 0) for i in range(2000)]
    df = spark.createDataFrame(rows, "id int, is_winner int")
    a = sampling.stratified_split(df, ["id"])
    b = sampling.stratified_split(df.repartition(7).orderBy(F.rand(3)), ["id"])
    ka = {r["id"]: r["split"] for r in a.collect()}
    kb = {r["id"]: r["split"] for r in b.collect()}
    assert ka == kb
    for label in (0, 1):
        n = sum(1 for i, lab in rows if lab == label)
        tests = sum(1 for i, lab in rows if lab == label and ka[i] == "test")
        assert abs(tests - round(0.2 * n)) <= 1
    folds = sampling.stratified_folds(df, ["id"]).groupBy("is_winner", "fold").count().collect()
    for label in (0, 1):
        sizes = [r["count"] for r in folds if r["is_winner"] == label]
        assert len(sizes) == 5 and max(sizes) - min(sizes) <= 1


LEDGER_ROWS = "series_id int, year int, round int, event_name string, win_prob_gbt double, predicted_winner_gbt string"


def test_absent_ledger_reads_empty_and_missing_columns_null(spark, tmp_path):
    from gridcast.plans.ledger import read_ledger
    from gridcast.schemas import LEDGER_COLUMNS
    from gridcast.sources.tables import VersionedTable

    store = str(tmp_path / "ledger")
    empty = read_ledger(spark, store)
    assert empty.columns == LEDGER_COLUMNS and empty.count() == 0
    partial = spark.createDataFrame([(1, 2024, 1, "GP")], "series_id int, year int, round int, event_name string")
    VersionedTable(spark, store).write(partial)
    row = read_ledger(spark, store).first()
    assert row["event_name"] == "GP" and row["actual_winner"] is None and row["gbt_correct"] is None


def test_calibration_bins_hold_every_labelled_score(spark, sf001):
    from gridcast.plans import scoring
    from gridcast.plans.base import RaceData

    report = scoring.calibration_report(spark, sf001).collect()
    labelled = scoring.labelled_scores(RaceData(spark, sf001)).select("model", "score", "label").collect()
    for row in report:
        low, high = row["bin"] / 10, (row["bin"] + 1) / 10 if row["bin"] < 9 else 2
        own = [r for r in labelled if r["model"] == row["model"] and low <= r["score"] < high]
        assert (row["entries"], row["wins"]) == (len(own), sum(r["label"] for r in own))
        assert abs(row["observed_rate"] - row["wins"] / row["entries"]) < 1e-12
    assert sum(r["entries"] for r in report) == len(labelled)
