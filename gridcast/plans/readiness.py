"""What is landed for each race of the calendar, and what that allows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast import RACE
from gridcast.functions.scalars import best_quali_time
from gridcast.operators import circuits, sessions
from gridcast.plans.base import RaceData


def race_readiness(spark: SparkSession, base: str) -> DataFrame:
    """Every scheduled race: whether it can be trained on or forecast, how many
    entrants lack a qualifying time or practice pace, and which data is missing.

    ``missing`` names, in order: ``circuit`` (not among the known circuits),
    ``geometry`` (no measured length), ``practice`` (no pace), ``qualifying``
    and ``result`` (no classification), ``sprint`` (none although the weekend has
    one), ``weather`` (no sample in qualifying) and ``winner`` (a classification
    without a first place).
    """
    data = RaceData(spark, base)
    pace = data.pace.select(*RACE, "driver_abbr", F.lit(True).alias("paced"))
    quali = sessions.qualifying_times(data.quali_rows).join(pace, [*RACE, "driver_abbr"], "left")

    def drivers(condition: Column) -> Column:
        return F.count_distinct(F.when(condition, F.col("driver_abbr")))

    entrants = quali.groupBy(*RACE).agg(
        drivers(F.lit(True)).alias("entrants"),
        drivers(best_quali_time("q1_s", "q2_s", "q3_s").isNull()).alias("without_time"),
        drivers(F.col("paced").isNull()).alias("without_pace"),
        drivers(F.col("position").isNotNull()).alias("classified"),
    )

    def seen(rows: DataFrame, name: str) -> DataFrame:
        return rows.select(*RACE).distinct().withColumn(name, F.lit(True))

    lookup = circuits.circuit_lookup(data.landed.schedule, data.landed.circuits).select(*RACE, "matched")
    races = data.landed.schedule.where("round > 0 AND event_format <> 'testing'").select(*RACE, "event_format")
    for facts in (
        entrants,
        sessions.race_winners(data.race_rows).withColumn("raced", F.lit(True)),
        seen(data.sprint_rows, "sprinted"),
        seen(data.landed.weather.where("session = 'Q'"), "sampled"),
        seen(pace, "practised"),
        circuits.circuit_geometry(data.landed.circuit_markers).select(*RACE, "track_length_km"),
        lookup,
    ):
        races = races.join(facts, RACE, "left")
    missing = {
        "circuit": ~F.col("matched"),
        "geometry": F.col("track_length_km").isNull(),
        "practice": F.col("practised").isNull(),
        "qualifying": F.col("entrants").isNull(),
        "result": F.col("raced").isNull(),
        "sprint": F.col("event_format").startswith("sprint") & F.col("sprinted").isNull(),
        "weather": F.col("sampled").isNull(),
        "winner": F.col("raced").isNotNull() & F.col("winner").isNull(),
    }
    counts = [F.coalesce(name, F.lit(0)).cast("long").alias(name) for name in ("entrants", "without_time", "without_pace")]
    return races.select(
        *RACE,
        (F.col("raced").isNotNull() & F.col("entrants").isNotNull()).alias("can_train"),
        F.coalesce(F.col("classified") > 0, F.lit(False)).alias("can_forecast"),
        *counts,
        F.array_compact(F.array(*[F.when(condition, F.lit(name)) for name, condition in missing.items()])).alias("missing"),
    )
