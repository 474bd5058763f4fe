"""Writers that run again, and streams that stop between their writes."""

import pytest
from pyspark.sql import functions as F

from gridcast.operators.probability import backtest
from gridcast.plans import ledger as ledger_jobs
from gridcast.plans.base import RaceData
from gridcast.plans.ledger import read_ledger, stored_ledger, upsert
from gridcast.sources import catalog, landed
from gridcast.sources.exports import read_export
from gridcast.sources.landed import read_landed
from gridcast.streaming import ledger_stream, request_stream

RACE = "series_id int, year int, round int"


def rows(df):
    return sorted(map(str, df.collect()))


def test_new_checkpoint_and_settled_cells(spark, sf0001, tmp_path):
    store = str(tmp_path / "ledger")
    updates = read_landed(spark, sf0001, "pick_updates")
    ledger_stream.apply_batch(spark, store, updates.where("update_id % 2 = 0"), 0)
    settled = stored_ledger(spark, store).change(lambda ledger: ledger.withColumn("actual_winner", F.lit("AAA")))
    ledger_stream.apply_batch(spark, store, updates.where("update_id % 2 = 1"), 0)  # another checkpoint starts at 0
    final = read_ledger(spark, store)
    assert final.count() == updates.select("series_id", "year", "round").distinct().count()
    assert final.where("actual_winner = 'AAA'").count() == settled.count()


def test_requests_survive_a_stop_between_ledger_and_responses(spark, sf0001, tmp_path, monkeypatch):
    out = str(tmp_path / "requests")
    whole = rows(request_stream.stream_predictions(spark, sf0001))

    def stop(root):
        raise OSError("stopped here")

    with monkeypatch.context() as m:
        m.setattr(request_stream, "new_attempt", stop)
        with pytest.raises(Exception):
            request_stream.stream_predictions(spark, sf0001, out=out)
    assert rows(request_stream.stream_predictions(spark, sf0001, out=out)) == whole
    assert stored_ledger(spark, f"{out}/ledger").newest()


def test_backtest_keeps_races_without_any_score(spark):
    scores = spark.createDataFrame([(1, 2025, 1, "gbt", "AAA", 0, None)], f"{RACE}, model string, driver_abbr string, entry_order int, score double")
    races = spark.createDataFrame([(1, 2025, 1)], RACE)
    winners = spark.createDataFrame([(1, 2025, 1, "AAA")], f"{RACE}, winner string")
    found = backtest(scores, races, winners).collect()
    assert [(r["predicted_winner_gbt"], r["gbt_correct"]) for r in found] == [(None, 0)]


def test_old_updates_change_nothing_whoever_wrote_last(spark, sf0001, tmp_path):
    data, store = RaceData(spark, sf0001), str(tmp_path / "ledger")
    updates = data.landed.pick_updates
    middle = updates.agg(F.expr("percentile_disc(0.5) within group (order by update_id)")).first()[0]
    early, late = updates.where(F.col("update_id") <= middle), updates.where(F.col("update_id") > middle)
    upsert(spark, store, early)
    ledger_jobs.settle(spark, store, data)
    ledger_stream.apply_batch(spark, store, late, 0)
    ledger_jobs.settle(spark, store, data)
    assert rows(read_ledger(spark, store)) == rows(ledger_jobs.settled_ledger(data))
    ledger_stream.apply_batch(spark, store, early, 0)
    upsert(spark, store, early)
    assert rows(read_ledger(spark, store)) == rows(ledger_jobs.settled_ledger(data))


def test_a_forecast_yields_only_to_later_updates(spark, sf0001, tmp_path):
    # Picks made up for the test.
    store = str(tmp_path / "ledger")
    first = RaceData(spark, sf0001).landed.pick_updates.limit(1)

    def pick(number, name):
        return first.withColumns({"update_id": F.lit(number), "predicted_winner_gbt": F.lit(name)})

    def now():
        return read_ledger(spark, store).first()["predicted_winner_gbt"]

    for number, name, forecast, expected in [
        (5, "AAA", False, "AAA"), (0, "BBB", True, "BBB"), (5, "AAA", False, "BBB"), (0, "CCC", True, "CCC"), (6, "DDD", False, "DDD"),
    ]:
        upsert(spark, store, pick(number, name), forecast=forecast)
        assert now() == expected


def test_reports_replace_earlier_ones(spark, sf0001, tmp_path):
    out = str(tmp_path / "report")
    importance = spark.createDataFrame([("grid_position", 1.0)], "feature string, importance_gbt double")
    first = rows(ledger_jobs.report_export(spark, sf0001, out, importance))
    assert rows(ledger_jobs.report_export(spark, sf0001, out)) == first
    assert read_export(spark, f"{out}/exports", "feature_importance").count() == 1
    tables = catalog.declare_tables(spark, f"{out}/exports").collect()
    ledger_jobs.report_export(spark, sf0001, out, importance.union(importance))
    again = catalog.declare_tables(spark, f"{out}/exports").collect()
    assert [r["row_count"] for r in tables][1] == 1 and [r["row_count"] for r in again][1] == 2


def test_a_failed_export_costs_no_metrics(spark, sf0001, monkeypatch):
    def stop(*args, **kwargs):
        raise OSError("no space")

    monkeypatch.setattr(ledger_jobs, "publish_exports", stop)
    assert ledger_jobs.scorecard(spark, sf0001).count() > 0


def test_large_tables_get_more_partitions(spark, sf0001, monkeypatch):
    usual = rows(read_landed(spark, sf0001, "laps"))
    monkeypatch.setattr(landed, "BYTES_A_PARTITION", 1000)
    laps = read_landed(spark, sf0001, "laps")
    assert laps.rdd.getNumPartitions() > spark.sparkContext.defaultParallelism and rows(laps) == usual
