"""Qualifying weather per race."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast import RACE
from gridcast.functions.scalars import round_half_even


def weather_summary(weather: DataFrame, races: DataFrame, session: str = "Q") -> DataFrame:
    """Rain share (4 places, half to even), wet flag and mean conditions of
    each race's ``session`` samples.

    The wet flag comes from the unrounded share, so one rainy sample in
    30,000 gives 0.0 and wet. A race without samples gives 0, 0 and nulls.
    """
    rain = F.col("rainfall").cast("double")
    agg = (
        weather.where(F.col("session") == session)
        .groupBy(*RACE)
        .agg(
            F.avg(rain).alias("_rain"),
            F.max(rain).alias("_any_rain"),
            F.avg("track_temp").alias("track_temp_c"),
            F.avg("humidity").alias("humidity_pct"),
            F.avg("wind_speed").alias("wind_speed_ms"),
        )
    )
    return (
        races.select(*RACE)
        .join(agg, RACE, "left")
        .select(
            *RACE,
            F.coalesce(round_half_even("_rain", 4), F.lit(0.0)).alias("rain_probability"),
            F.when(F.col("_any_rain") > 0, 1).otherwise(0).alias("is_wet_qualifying"),
            "track_temp_c",
            "humidity_pct",
            "wind_speed_ms",
        )
    )
