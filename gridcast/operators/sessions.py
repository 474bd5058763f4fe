"""Race weekend classifications: which races count, winners, qualifying,
sprint points and the live grid.

All windows here are partitioned by race, whose size is bounded by the field
of entrants, so they never gather an unbounded group into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridcast import RACE
from gridcast.functions.scalars import best_quali_time, duration_seconds

def w_race() -> Window:
    return Window.partitionBy(*RACE)


def completed_events(schedule: DataFrame, results: DataFrame) -> DataFrame:
    """Non-test events whose race (R) and qualifying (Q) classifications exist."""
    def has(code: str) -> DataFrame:
        return results.where(F.col("session") == code).select(*RACE)

    return (
        schedule.where(F.col("event_format") != "testing")
        .join(has("R"), RACE, "left_semi")
        .join(has("Q"), RACE, "left_semi")
        .select(*RACE, "event_name", "circuit", "country")
    )


def race_winner(race_rows: DataFrame) -> DataFrame:
    """Winner label of every R row and the winner of its race.

    The winner is the driver in position 1; several give the smallest
    entry_order, then driver_abbr; none gives null.
    """
    first = F.when(F.col("position") == 1, F.struct("entry_order", "driver_abbr"))
    return race_rows.withColumns(
        {
            "is_winner": F.when(F.col("position") == 1, 1).otherwise(0),
            "winner": F.min(first).over(w_race())["driver_abbr"],
        }
    )


def race_winners(race_rows: DataFrame) -> DataFrame:
    """One row per race with R rows: the race and its winner (nullable)."""
    first = F.when(F.col("position") == 1, F.struct("entry_order", "driver_abbr"))
    return race_rows.groupBy(*RACE).agg(F.min(first)["driver_abbr"].alias("winner"))


def qualifying_times(quali_rows: DataFrame) -> DataFrame:
    """Q rows with their three segment times in seconds."""
    return quali_rows.withColumns(
        {
            "q1_s": duration_seconds("q1"),
            "q2_s": duration_seconds("q2"),
            "q3_s": duration_seconds("q3"),
        }
    )


def join_qualifying(race_rows: DataFrame, quali_rows: DataFrame) -> DataFrame:
    """Each R row with the Q classification of the same car number.

    A car number that occurs twice in one qualifying keeps its first
    published row, so the join never multiplies race rows.
    """
    q = qualifying_times(quali_rows)
    first_q = Window.partitionBy(*RACE, "driver_number").orderBy("entry_order", "driver_abbr")
    q = (
        q.withColumn("_n", F.row_number().over(first_q))
        .where("_n = 1")
        .select(
            *RACE,
            "driver_number",
            F.col("position").alias("quali_position"),
            "q1_s",
            "q2_s",
            "q3_s",
        )
    )
    return race_rows.join(q, RACE + ["driver_number"], "left")


def join_sprint(race_rows: DataFrame, sprint_rows: DataFrame) -> DataFrame:
    """Race points plus sprint points, and the sprint position (0 when absent)."""
    s = sprint_rows.select(
        *RACE,
        "driver_abbr",
        F.col("points").alias("_s_points"),
        F.col("position").alias("_s_position"),
    )
    return (
        race_rows.withColumnRenamed("points", "race_points")
        .join(s, RACE + ["driver_abbr"], "left")
        .withColumns(
            {
                "points": F.coalesce("race_points", F.lit(0.0))
                + F.coalesce("_s_points", F.lit(0.0)),
                "sprint_race_position": F.coalesce("_s_position", F.lit(0.0)),
            }
        )
        .drop("_s_points", "_s_position")
    )


def pole_gap(quali_rows: DataFrame) -> DataFrame:
    """Best of Q1-Q3 per qualifier and its gap to the race's fastest time."""
    q = qualifying_times(quali_rows).withColumn(
        "best_quali_time", best_quali_time("q1_s", "q2_s", "q3_s")
    )
    return q.withColumn(
        "quali_gap_to_pole_s",
        F.col("best_quali_time") - F.min("best_quali_time").over(w_race()),
    )


def qualifying_guard(quali_rows: DataFrame) -> DataFrame:
    """Per race with Q rows: how many drivers are classified, and accepted."""
    classified = F.count_distinct(
        F.when(F.col("position").isNotNull(), F.col("driver_abbr"))
    ).cast("int")
    return (
        quali_rows.groupBy(*RACE)
        .agg(classified.alias("classified"))
        .withColumn("accepted", F.col("classified") > 0)
    )


def guarded_quali(quali_rows: DataFrame) -> DataFrame:
    """Q rows of races whose qualifying classified at least one driver.

    The check reads the landed positions, before any imputation.
    """
    ok = qualifying_guard(quali_rows).where("accepted").select(*RACE)
    return quali_rows.join(ok, RACE, "left_semi")


def impute_grid(quali_rows: DataFrame) -> DataFrame:
    """Live grid: Q position, unclassified drivers placed behind the last one
    in entry order (m+1, m+2, ... with m the largest position, 0 if none)."""
    unplaced = Window.partitionBy(*RACE, F.col("position").isNull()).orderBy(
        "entry_order", "driver_abbr"
    )
    base = F.coalesce(F.max("position").over(w_race()), F.lit(0.0))
    return quali_rows.withColumn(
        "grid_position",
        F.coalesce(F.col("position"), base + F.row_number().over(unplaced)),
    )


def impute_gap(gaps: DataFrame, penalty_s: float = 5.0) -> DataFrame:
    """Live pole gap: a missing gap becomes the race's worst gap + 5 s."""
    worst = F.coalesce(F.max("quali_gap_to_pole_s").over(w_race()), F.lit(0.0))
    return gaps.withColumn(
        "quali_gap_to_pole_s",
        F.coalesce(F.col("quali_gap_to_pole_s"), worst + F.lit(float(penalty_s))),
    )
