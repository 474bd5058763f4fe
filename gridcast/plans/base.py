"""Shared derived tables of one landed folder, built once per job as lazy plans."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast import RACE
from gridcast.operators import circuits as circ
from gridcast.operators import practice, sessions, weather
from gridcast.sources.landed import Landed


class RaceData:
    """Landed tables of one folder and the derived tables most jobs share."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base
        self.landed = Landed(spark, base)

    # classifications -----------------------------------------------------
    @cached_property
    def race_rows(self) -> DataFrame:
        return self.landed.session("R")

    @cached_property
    def quali_rows(self) -> DataFrame:
        return self.landed.session("Q")

    @cached_property
    def sprint_rows(self) -> DataFrame:
        return self.landed.session("S")

    @cached_property
    def completed(self) -> DataFrame:
        """Races that can be modelled (non-test, with R and Q classifications)."""
        return sessions.completed_events(self.landed.schedule, self.landed.session_results)

    @cached_property
    def completed_race_rows(self) -> DataFrame:
        """R rows of completed races: the starts of every history feature."""
        return self.race_rows.join(self.completed.select(*RACE), RACE, "left_semi")

    # conditions -----------------------------------------------------------
    @cached_property
    def weather_completed(self) -> DataFrame:
        return weather.weather_summary(self.landed.weather, self.completed)

    @cached_property
    def kept_laps(self) -> DataFrame:
        return practice.lap_outlier_cut(practice.clean_laps(self.landed.laps))

    @cached_property
    def pace(self) -> DataFrame:
        return practice.practice_pace(self.kept_laps)

    @cached_property
    def circuit_features(self) -> DataFrame:
        return circ.circuit_features(
            self.landed.schedule, self.landed.circuits, self.landed.circuit_markers
        )

    # history ----------------------------------------------------------------
    def starts(self, *, points: bool = False, circuit: bool = False, wet: bool = False) -> DataFrame:
        """One row per start with ``position`` and the requested extras:
        championship points (race plus sprint), the schedule circuit and the
        wet-qualifying flag."""
        df = self.completed_race_rows.select(
            *RACE, "driver_abbr", "team", "entry_order", "position", "points"
        )
        if points:
            df = sessions.join_sprint(df, self.sprint_rows).drop("race_points", "sprint_race_position")
        else:
            df = df.drop("points")
        if circuit:
            df = df.join(self.completed.select(*RACE, "circuit"), RACE, "left")
        if wet:
            df = df.join(
                self.weather_completed.select(*RACE, F.col("is_wet_qualifying").alias("is_wet")),
                RACE,
                "left",
            )
        return df
