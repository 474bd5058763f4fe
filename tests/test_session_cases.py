"""Hand-worked cases of practice pace, imputation, weather, sprint points,
circuit names and label codes."""

import pytest
from pyspark.sql import functions as F

from gridcast.functions.scalars import duration_seconds
from gridcast.operators import circuits, encoding, practice, sessions, weather
from gridcast.plans.base import RaceData

LAP_SCHEMA = (
    "series_id int, year int, round int, session string, driver_abbr string, lap_number int, "
    "lap_time string, pit_in_time string, pit_out_time string, is_accurate boolean, compound string"
)


def t(seconds: float) -> str:
    m, s = divmod(seconds, 60)
    return f"0 days 00:{int(m):02d}:{s:09.6f}"


def lap(session, abbr, n, secs, compound="SOFT", pit=False):
    return (1, 2024, 5, session, abbr, n, t(secs), t(600) if pit else None, None, True, compound)


def pace_of(spark, rows):
    laps = spark.createDataFrame(rows, LAP_SCHEMA)
    cut = practice.lap_outlier_cut(practice.clean_laps(laps))
    return {r["driver_abbr"]: (r["fp2_long_run_pace_gap_s"], r["fp3_gap_to_best_s"])
            for r in practice.practice_pace(cut).collect()}


def test_duration_text(spark):
    df = spark.createDataFrame([("0 days 00:01:21.345000",), ("NaT",), ("",), (None,), ("1 days 00:00:00.5",)], "d string")
    got = [r[0] for r in df.select(duration_seconds("d")).collect()]
    assert got == [81.345, None, None, None, 86400.5]


def test_common_durations_are_matched_once(spark):
    # Made up for the test: the largest and finest durations on both sides of the short form.
    texts = ["99999 days 99:59:59.999999", "100000 days 00:00:00.000001", "0 days 00:00:01.0000005", "0 days 00:60:00"]
    got = [r[0] for r in spark.createDataFrame([(text,) for text in texts], "d string").select(duration_seconds("d")).collect()]
    assert got == [8640273599.999999, 8640000000.000001, 1.000001, None]
    common = str(duration_seconds("d")).split(" WHEN ")[1]
    assert "rlike" in common.lower() and "regexp_extract" not in common.lower()


def test_long_run_pace(spark):
    rows = [lap("FP2", "AAA", i, s) for i, s in enumerate([80, 82, 95])]
    rows += [lap("FP2", "BBB", i, s) for i, s in enumerate([81, 83, 84])]
    rows.append(lap("FP2", "BBB", 9, 70, pit=True))
    got = pace_of(spark, rows)
    assert got["AAA"][0] == pytest.approx(0.0)
    assert got["BBB"][0] == pytest.approx(2.0)
    assert got["AAA"][1] is None


def test_relaxed_filter_is_per_session(spark):
    wet = [lap("FP3", "AAA", 1, 90, "WET"), lap("FP3", "BBB", 1, 91.5, "WET")]
    got = pace_of(spark, wet)
    assert got["AAA"][1] == pytest.approx(0.0) and got["BBB"][1] == pytest.approx(1.5)
    mixed = [lap("FP3", "AAA", 1, 90, "SOFT"), lap("FP3", "BBB", 1, 91.5, "WET")]
    got = pace_of(spark, mixed)
    assert got == {"AAA": (None, 0.0)}


def test_pit_laps_leave_before_the_laps_are_shuffled(spark, sf0001):
    plan = RaceData(spark, sf0001).kept_laps._jdf.queryExecution().executedPlan().toString()
    assert "RLIKE(pit_in_time" in plan.split("Exchange hashpartitioning")[-1]


def test_fp1_fallback_only_without_fp2_and_fp3(spark):
    only_fp1 = [lap("FP1", "AAA", 1, 80), lap("FP1", "BBB", 1, 80.5)]
    got = pace_of(spark, only_fp1)
    assert got["AAA"] == pytest.approx((0.0, 0.0))
    assert got["BBB"] == pytest.approx((0.5, 0.5))
    with_fp3 = only_fp1 + [lap("FP3", "AAA", 2, 79)]
    got = pace_of(spark, with_fp3)
    assert got == {"AAA": (None, 0.0)}


def test_grid_and_gap_imputation(spark):
    q = spark.createDataFrame(
        [
            (1, 2024, 1, 0, "AAA", 1.0, t(80), None, None),
            (1, 2024, 1, 1, "BBB", 2.0, t(80.5), None, None),
            (1, 2024, 1, 2, "CCC", None, None, None, None),
            (1, 2024, 1, 3, "DDD", None, "NaT", None, None),
        ],
        "series_id int, year int, round int, entry_order int, driver_abbr string, position double, "
        "q1 string, q2 string, q3 string",
    )
    out = sessions.impute_grid(sessions.impute_gap(sessions.pole_gap(q)))
    got = {r["driver_abbr"]: (r["grid_position"], r["quali_gap_to_pole_s"]) for r in out.collect()}
    want = {"AAA": (1, 0.0), "BBB": (2, 0.5), "CCC": (3, 5.5), "DDD": (4, 5.5)}
    for k, v in want.items():
        assert got[k] == pytest.approx(v)


def test_weather_share_and_flag(spark):
    rows = [(1, 2024, 1, "Q", i == 0, 30.0, 50.0, 1.0) for i in range(4)]
    rows += [(1, 2024, 2, "Q", i == 0, 30.0, 50.0, 1.0) for i in range(30000)]
    w = spark.createDataFrame(
        rows, "series_id int, year int, round int, session string, rainfall boolean, track_temp double, "
        "humidity double, wind_speed double",
    )
    races = spark.createDataFrame([(1, 2024, 1), (1, 2024, 2), (1, 2024, 3)], "series_id int, year int, round int")
    got = {r["round"]: r for r in weather.weather_summary(w, races).collect()}
    assert (got[1]["rain_probability"], got[1]["is_wet_qualifying"]) == (0.25, 1)
    assert (got[2]["rain_probability"], got[2]["is_wet_qualifying"]) == (0.0, 1)
    assert (got[3]["rain_probability"], got[3]["is_wet_qualifying"], got[3]["track_temp_c"]) == (0.0, 0, None)


def test_sprint_points(spark):
    schema = "series_id int, year int, round int, driver_abbr string, points double, position double"
    r = spark.createDataFrame([(1, 2024, 4, "AAA", 25.0, 1.0), (1, 2024, 4, "BBB", float("nan"), 2.0)], schema)
    s = spark.createDataFrame([(1, 2024, 4, "AAA", 7.0, 2.0)], schema)
    r = r.withColumn("points", F.nanvl("points", F.lit(None).cast("double")))
    got = {x["driver_abbr"]: (x["points"], x["sprint_race_position"]) for x in sessions.join_sprint(r, s).collect()}
    assert got == {"AAA": (32.0, 2.0), "BBB": (0.0, 0.0)}


def test_circuit_names(spark):
    dim = spark.createDataFrame(
        [("Port-Azul", 5.0, 16, 3, 2, 0.45)],
        "circuit string, track_length_km double, corner_count int, overtake_difficulty int, drs_zones int, "
        "avg_safety_car_prob double",
    )
    sched = spark.createDataFrame(
        [(1, 2024, 1, "PORT_azul"), (1, 2024, 2, "Pórt-Azul"), (1, 2024, 3, "Port-Azul "), (1, 2024, 4, None)],
        "series_id int, year int, round int, circuit string",
    )
    got = {r["round"]: (r["matched"], r["corner_count"], r["overtake_difficulty"], r["drs_zones"], r["avg_safety_car_prob"])
           for r in circuits.circuit_lookup(sched, dim).collect()}
    assert got[1] == (True, 16, 3, 2, 0.45)
    assert got[2] == got[3] == got[4] == (False, 0, 3, 2, 0.40)


def test_label_codes(spark):
    fit = spark.createDataFrame([("Red",), ("Blue",)], "team string")
    vocab = encoding.fit_vocabulary(fit, ["team"])
    apply = spark.createDataFrame([(0, "Blue"), (1, "Red"), (2, "Green"), (3, None)], "i int, team string")
    got = [r["code"] for r in encoding.encode_labels(apply, vocab, {"team": "code"}).orderBy("i").collect()]
    assert got == [0, 1, -1, -1]
