"""Circuit attributes: measured geometry, the static dimension and defaults."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast import RACE
from gridcast.functions.scalars import normalize_name, round_half_even

CIRCUIT_COLUMNS = [
    "track_length_km",
    "corner_count",
    "overtake_difficulty",
    "drs_zones",
    "avg_safety_car_prob",
]

# Attributes of a circuit missing from the dimension.
DEFAULTS = {
    "track_length_km": None,
    "corner_count": 0,
    "overtake_difficulty": 3,
    "drs_zones": 2,
    "avg_safety_car_prob": 0.40,
}

UNKNOWN = "Unknown"

def circuit_geometry(markers: DataFrame) -> DataFrame:
    """Corner count and length (largest marshal-sector distance / 1000, to
    3 places) of each race with markers; marshal lights are ignored."""
    return markers.groupBy(*RACE).agg(
        F.count_if(F.col("kind") == "corner").cast("int").alias("corner_count"),
        round_half_even(
            F.max(F.when(F.col("kind") == "marshal_sector", F.col("distance_m"))) / 1000.0, 3
        ).alias("track_length_km"),
    )


def circuit_lookup(schedule: DataFrame, circuits: DataFrame) -> DataFrame:
    """Static attributes per race: exact name, then normalised name, else defaults.

    Normalising lower-cases and turns '-' and '_' into spaces; it does not
    trim or fold accents. Dimension names are unique in both forms, so each
    race matches at most one row per join. No broadcast is forced: adaptive
    execution broadcasts the dimension once its measured size is under the
    broadcast threshold, and shuffles it otherwise.
    """
    dim = circuits
    attrs = F.struct(*[F.col(c) for c in CIRCUIT_COLUMNS])
    exact = dim.select(F.col("circuit").alias("_key"), attrs.alias("_exact"))
    norm = dim.select(normalize_name("circuit").alias("_nkey"), attrs.alias("_norm"))
    races = (
        schedule.where(F.col("round") > 0)
        .select(*RACE, F.coalesce("circuit", F.lit(UNKNOWN)).alias("circuit"))
        .withColumns({"_key": F.col("circuit"), "_nkey": normalize_name("circuit")})
    )
    joined = races.join(exact, "_key", "left").join(norm, "_nkey", "left")
    chosen = F.coalesce("_exact", "_norm")
    out = [*RACE, "circuit", chosen.isNotNull().alias("matched")]
    for c in CIRCUIT_COLUMNS:
        default = F.lit(DEFAULTS[c])
        default = default.cast("double" if c in ("track_length_km", "avg_safety_car_prob") else "int")
        out.append(F.when(chosen.isNotNull(), chosen[c]).otherwise(default).alias(c))
    return joined.select(*out)


def circuit_features(
    schedule: DataFrame, circuits: DataFrame, markers: DataFrame
) -> DataFrame:
    """The five circuit columns of each race: measured length and corner count
    override the static ones; difficulty, DRS zones and safety-car odds stay
    static. Location and country default to 'Unknown'."""
    geo = circuit_geometry(markers).select(
        *RACE,
        F.col("corner_count").alias("_m_corners"),
        F.col("track_length_km").alias("_m_length"),
        F.lit(True).alias("_measured"),
    )
    places = schedule.select(
        *RACE,
        F.coalesce("circuit", F.lit(UNKNOWN)).alias("location"),
        F.coalesce("country", F.lit(UNKNOWN)).alias("country"),
    )
    look = circuit_lookup(schedule, circuits)
    return (
        look.join(places, RACE, "left")
        .join(geo, RACE, "left")
        .select(
            *RACE,
            "location",
            "country",
            F.coalesce("_m_length", "track_length_km").alias("track_length_km"),
            F.when(F.col("_measured"), F.col("_m_corners"))
            .otherwise(F.col("corner_count"))
            .alias("corner_count"),
            "overtake_difficulty",
            "drs_zones",
            "avg_safety_car_prob",
        )
    )


def circuit_backfill(
    df: DataFrame, schedule: DataFrame, circuits: DataFrame
) -> DataFrame:
    """Add only those circuit columns ``df`` lacks, from the static lookup.

    Columns already present are left untouched, nulls included; when none
    is missing the lookup is not joined at all.
    """
    missing = [c for c in CIRCUIT_COLUMNS if c not in df.columns]
    if not missing:
        return df
    look = circuit_lookup(schedule, circuits).select(*RACE, *missing)
    return df.join(look, RACE, "left")
