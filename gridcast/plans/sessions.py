"""Session jobs: classifications, practice pace, weather and circuit data of
each race, read from the landed tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast import RACE
from gridcast.functions.scalars import duration_seconds as seconds
from gridcast.operators import circuits as circ
from gridcast.operators import practice, sessions
from gridcast.plans.base import RaceData
from gridcast.sources.landed import read_landed

KEY = RACE + ["driver_abbr"]


def scan_sessions(
    spark: SparkSession, base: str, seasons: Sequence[int] = (2024, 2025)
) -> DataFrame:
    """Classifications (R, Q, S) of the chosen seasons, typed, with the
    qualifying times in seconds. The season filter reaches the Parquet scan."""
    df = read_landed(spark, base, "session_results").where(
        F.col("year").isin(list(seasons)) & F.col("session").isin("R", "Q", "S")
    )
    return df.select(
        *RACE, "session", "entry_order", "driver_number", "driver_abbr", "full_name",
        "team", "grid_position", "position", "points", "status",
        seconds("q1").alias("q1_s"), seconds("q2").alias("q2_s"), seconds("q3").alias("q3_s"),
    )


def completed_events(spark: SparkSession, base: str) -> DataFrame:
    """Races that can be modelled: non-test events with R and Q classifications."""
    return RaceData(spark, base).completed


def race_winner(spark: SparkSession, base: str) -> DataFrame:
    """Every R row's winner label and its race's winner."""
    r = RaceData(spark, base).race_rows
    return sessions.race_winner(r).select(*KEY, "is_winner", "winner")


def join_qualifying(spark: SparkSession, base: str) -> DataFrame:
    """Each R row with its qualifying position and times, matched by car number."""
    d = RaceData(spark, base)
    return sessions.join_qualifying(d.race_rows, d.quali_rows).select(
        *RACE, "driver_number", "driver_abbr", "grid_position", "quali_position",
        "q1_s", "q2_s", "q3_s",
    )


def join_sprint(spark: SparkSession, base: str) -> DataFrame:
    """Race plus sprint points and the sprint position of every R row."""
    d = RaceData(spark, base)
    return sessions.join_sprint(d.race_rows, d.sprint_rows).select(
        *KEY, "points", "sprint_race_position"
    )


def pole_gap(spark: SparkSession, base: str) -> DataFrame:
    """Each qualifier's best time and its gap to the race's fastest."""
    q = RaceData(spark, base).quali_rows
    return sessions.pole_gap(q).select(
        *KEY, "position", "best_quali_time", "quali_gap_to_pole_s"
    )


def qualifying_guard(spark: SparkSession, base: str) -> DataFrame:
    """Races with Q rows: classified drivers and whether the race is accepted."""
    return sessions.qualifying_guard(RaceData(spark, base).quali_rows)


def impute_grid(spark: SparkSession, base: str) -> DataFrame:
    """Live grid of accepted qualifying sessions."""
    q = sessions.guarded_quali(RaceData(spark, base).quali_rows)
    return sessions.impute_grid(q).select(*KEY, "grid_position")


def impute_gap(spark: SparkSession, base: str) -> DataFrame:
    """Live pole gap of accepted qualifying sessions (missing: worst + 5 s)."""
    q = sessions.guarded_quali(RaceData(spark, base).quali_rows)
    return sessions.impute_gap(sessions.pole_gap(q)).select(*KEY, "quali_gap_to_pole_s")


def duration_seconds(spark: SparkSession, base: str) -> DataFrame:
    """Lap, pit-in and pit-out times of every lap in seconds."""
    laps = RaceData(spark, base).landed.laps
    return practice.lap_durations(laps).select(
        *practice.LAP_KEY, "lap_time_s",
        F.col("pit_in_s"), F.col("pit_out_s"),
    )


def clean_laps(spark: SparkSession, base: str) -> DataFrame:
    """Representative practice laps, relaxed only for sessions without any."""
    return practice.clean_laps(RaceData(spark, base).landed.laps)


def lap_outlier_cut(spark: SparkSession, base: str) -> DataFrame:
    """Timed clean laps within 110% of their session's fastest."""
    return RaceData(spark, base).kept_laps


def long_run_pace(spark: SparkSession, base: str) -> DataFrame:
    """FP2 median lap per driver and its gap to the best median."""
    return practice.long_run_pace(RaceData(spark, base).kept_laps)


def best_lap_pace(spark: SparkSession, base: str) -> DataFrame:
    """FP1 and FP3 best lap per driver and its gap to the session's best."""
    return practice.best_lap_pace(RaceData(spark, base).kept_laps)


def practice_pace(spark: SparkSession, base: str) -> DataFrame:
    """FP2 long-run and FP3 best-lap gaps, with the FP1 fallback."""
    return RaceData(spark, base).pace


def weather_summary(spark: SparkSession, base: str) -> DataFrame:
    """Qualifying weather of every completed race."""
    return RaceData(spark, base).weather_completed


def circuit_geometry(spark: SparkSession, base: str) -> DataFrame:
    """Measured corner count and length of every race with track markers."""
    return circ.circuit_geometry(RaceData(spark, base).landed.circuit_markers)


def circuit_lookup(spark: SparkSession, base: str) -> DataFrame:
    """Static circuit attributes of every race, or the defaults."""
    lt = RaceData(spark, base).landed
    return circ.circuit_lookup(lt.schedule, lt.circuits)


def circuit_features(spark: SparkSession, base: str) -> DataFrame:
    """The five circuit columns of every race, measured values first."""
    return RaceData(spark, base).circuit_features

