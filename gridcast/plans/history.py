"""History jobs: each driver's form and championship position going into
every start, computed from the landed classifications."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast import RACE
from gridcast.operators import history as h
from gridcast.operators import sessions, strength
from gridcast.plans.base import RaceData

KEY = RACE + ["driver_abbr"]


def rolling_avg_finish(spark: SparkSession, base: str, n: int = 3) -> DataFrame:
    """Mean finish over each driver's previous ``n`` starts."""
    s = RaceData(spark, base).starts()
    return h.rolling_avg_finish(s, n).select(*KEY, "driver_avg_finish_l3")


def rolling_win_rate(spark: SparkSession, base: str, n: int = 5) -> DataFrame:
    """Share of wins in each driver's previous ``n`` starts."""
    s = RaceData(spark, base).starts()
    return h.rolling_win_rate(s, n).select(*KEY, "driver_win_rate_l5")


def wet_win_share(spark: SparkSession, base: str, n: int = 10) -> DataFrame:
    """Share of the previous ``n`` starts that were both wet and won."""
    s = RaceData(spark, base).starts(wet=True)
    return h.wet_win_share(s, n).select(*KEY, "wet_win_share")


def wet_win_rate(spark: SparkSession, base: str, n: int = 10) -> DataFrame:
    """Win rate over each driver's previous ``n`` wet starts."""
    s = RaceData(spark, base).starts(wet=True)
    return h.wet_win_rate(s, n).select(*KEY, "driver_wet_win_rate")


def season_win_rate(spark: SparkSession, base: str) -> DataFrame:
    """Win rate over each driver's earlier starts of the same season."""
    s = RaceData(spark, base).starts()
    return h.season_win_rate(s).select(*KEY, "driver_current_season_win_rate")


def starts_since_win(spark: SparkSession, base: str) -> DataFrame:
    """Starts since each driver's last win (50 when never won)."""
    s = RaceData(spark, base).starts()
    return h.starts_since_win(s).select(*KEY, "driver_races_since_last_win")


def circuit_history(spark: SparkSession, base: str, seasons_back: int = 3) -> DataFrame:
    """Best and mean finish at the race's circuit over recent seasons."""
    s = RaceData(spark, base).starts(circuit=True)
    return h.circuit_history(s, seasons_back).select(
        *KEY, "driver_best_finish_circuit", "driver_avg_finish_circuit"
    )


def driver_standings(spark: SparkSession, base: str) -> DataFrame:
    """Drivers' championship points and position going into each start."""
    s = RaceData(spark, base).starts(points=True)
    return h.driver_standings(s).select(*KEY, "driver_champ_points", "driver_champ_pos")


def team_standings(spark: SparkSession, base: str) -> DataFrame:
    """Constructors' points and position going into each start, via its team."""
    s = RaceData(spark, base).starts(points=True)
    return h.team_standings(s).select(
        *KEY, "team", "constructor_champ_points", "constructor_champ_pos"
    )


def first_team_standings(spark: SparkSession, base: str) -> DataFrame:
    """Live-path team standings through each qualifier's first team of the season."""
    data = RaceData(spark, base)
    targets = data.quali_rows.select(*KEY)
    return h.first_team_standings(data.starts(points=True), targets)


def last_n_starts(spark: SparkSession, base: str, n: int = 3) -> DataFrame:
    """Each driver's latest ``n`` starts, most recent first."""
    s = RaceData(spark, base).starts()
    return h.last_n_starts(s, n).select(*KEY, F.col("position").alias("finish"), "recency")


def driver_form(spark: SparkSession, base: str) -> DataFrame:
    """Form and championship position of every driver going into every race:
    winner label, mean finish of the last 3, win rate of the last 5, starts
    since the last win, and championship points and position."""
    s = RaceData(spark, base).starts(points=True)
    s = sessions.race_winner(s)
    s = h.rolling_avg_finish(s)
    s = h.rolling_win_rate(s)
    s = h.starts_since_win(s)
    s = h.driver_standings(s)
    return s.select(
        *KEY,
        "is_winner",
        "driver_avg_finish_l3",
        "driver_win_rate_l5",
        "driver_races_since_last_win",
        "driver_champ_points",
        "driver_champ_pos",
    )


def driver_team_strength(spark: SparkSession, base: str) -> DataFrame:
    """How strong each driver is and how strong each team's car, from who
    finished ahead of whom in every completed race."""
    return strength.driver_team_strength(RaceData(spark, base).completed_race_rows)
