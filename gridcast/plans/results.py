"""The results table (one row per race and driver) and the pre-race
qualifying snapshot, built from the landed session tables in one lazy plan."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridcast import RACE
from gridcast.functions.scalars import best_quali_time
from gridcast.operators import circuits as circ
from gridcast.operators import sessions, weather
from gridcast.plans.base import RaceData
from gridcast.schemas import RESULTS, SNAPSHOT
from gridcast.session import scratch_path
from gridcast.sources.tables import CSV_OPTIONS, VersionedTable, read_csv

log = logging.getLogger(__name__)

RESULTS_COLUMNS = [f.name for f in RESULTS.fields]
SNAPSHOT_COLUMNS = [f.name for f in SNAPSHOT.fields]
CONTEXT_WEATHER = ["rain_probability", "is_wet_qualifying", "track_temp_c", "humidity_pct", "wind_speed_ms"]
PACE = ["fp2_long_run_pace_gap_s", "fp3_gap_to_best_s"]


def build_results(data: RaceData) -> DataFrame:
    """Condense the sessions of every completed race into the results table.

    Race rows get sprint points and position, the qualifying times of the
    same car number, qualifying weather, practice pace, circuit attributes,
    the gap to the race's best qualifying time and the winner label.
    """
    r = data.completed_race_rows
    r = sessions.join_sprint(r, data.sprint_rows)
    r = sessions.join_qualifying(r, data.quali_rows)
    r = r.withColumn("best_quali_time", best_quali_time("q1_s", "q2_s", "q3_s"))
    r = r.withColumn(
        "quali_gap_to_pole_s",
        F.col("best_quali_time") - F.min("best_quali_time").over(Window.partitionBy(*RACE)),
    )
    r = sessions.race_winner(r)
    events = data.completed.select(*RACE, "event_name", "circuit")
    circuit = data.circuit_features.select(*RACE, *circ.CIRCUIT_COLUMNS)
    return (
        r.join(events, RACE, "left")
        .join(data.weather_completed, RACE, "left")
        .join(data.pace, RACE + ["driver_abbr"], "left")
        .join(circuit, RACE, "left")
        .withColumn("race_position", F.col("position"))
        .select(*RESULTS_COLUMNS)
    )


def build_snapshot(data: RaceData) -> DataFrame:
    """Pre-race rows of every non-test race whose qualifying classified
    someone, finished or not: imputed grid and gap, weather, pace, sprint
    position and circuit attributes."""
    lt = data.landed
    events = lt.schedule.where(F.col("event_format") != "testing").select(
        *RACE, "event_name", "circuit"
    )
    q = sessions.guarded_quali(data.quali_rows).join(events.select(*RACE), RACE, "left_semi")
    q = sessions.impute_grid(sessions.impute_gap(sessions.pole_gap(q)))
    races = q.select(*RACE).distinct()
    conditions = weather.weather_summary(lt.weather, races)
    sprint = data.sprint_rows.select(*RACE, "driver_abbr", F.col("position").alias("_sprint"))
    circuit = data.circuit_features.select(*RACE, *circ.CIRCUIT_COLUMNS)
    return (
        q.join(events, RACE, "left")
        .join(conditions, RACE, "left")
        .join(data.pace, RACE + ["driver_abbr"], "left")
        .join(sprint, RACE + ["driver_abbr"], "left")
        .join(circuit, RACE, "left")
        .withColumn("sprint_race_position", F.coalesce("_sprint", F.lit(0.0)))
        .select(*SNAPSHOT_COLUMNS)
    )


def ingest_counts(results: DataFrame) -> DataFrame:
    """Per race: drivers, rain share and number of winners."""
    return results.groupBy(*RACE).agg(
        F.count(F.lit(1)).alias("drivers"),
        F.max("rain_probability").alias("rain_probability"),
        F.sum("is_winner").cast("bigint").alias("winners"),
    )


def read_results(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(RESULTS).parquet(path).select(*RESULTS_COLUMNS)


# ------------------------------------------------------------------- jobs


def results_table(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Build the results table, store it partitioned by year with a headed
    CSV copy and per-race ingest counts, and return the stored table."""
    out = out or scratch_path(spark, "results")
    table = VersionedTable(spark, f"{out}/results")
    stored = read_results(spark, table.path(table.write(build_results(RaceData(spark, base)), partition_by=["year"])))
    VersionedTable(spark, f"{out}/results_csv").write(stored, kind="csv", options=CSV_OPTIONS)
    counts = ingest_counts(stored)
    VersionedTable(spark, f"{out}/ingest_summary").write(counts)
    totals = counts.agg(F.count(F.lit(1)), F.sum("drivers"), F.sum("winners")).first()
    log.info("results table: %s races, %s rows, %s winners", *totals)
    return stored


def materialize_results(
    spark: SparkSession, base: str, store: str | None = None, refresh: bool = False
) -> DataFrame:
    """Reuse the stored results table at ``store``; rebuild and store it
    (partitioned by year) when it is absent or ``refresh`` is asked. Each
    rebuild is a new version; readers take the newest complete one."""
    store = store or scratch_path(spark, "results-store")
    table = VersionedTable(spark, store)
    version = table.latest_version()
    if version is not None and not refresh:
        return read_results(spark, table.path(version))
    rebuilt = build_results(RaceData(spark, base))
    return read_results(spark, table.path(table.write(rebuilt, partition_by=["year"])))


def ingest_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per completed race: drivers, rain share and winners."""
    data = RaceData(spark, base)
    counts = ingest_counts(build_results(data)).drop("rain_probability")
    return (
        data.completed.select(*RACE)
        .join(counts, RACE, "left")
        .join(data.weather_completed.select(*RACE, "rain_probability"), RACE, "left")
        .select(
            *RACE,
            F.coalesce("drivers", F.lit(0)).cast("bigint").alias("drivers"),
            "rain_probability",
            F.coalesce("winners", F.lit(0)).cast("bigint").alias("winners"),
        )
    )


def scan_results_csv(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """Write the results table as headed CSV and read it back with the
    declared schema. Each run writes a new version under ``path``."""
    table = VersionedTable(spark, path or scratch_path(spark, "results-csv"))
    version = table.write(build_results(RaceData(spark, base)), kind="csv", options=CSV_OPTIONS)
    return read_csv(spark, table.path(version), RESULTS)


def circuit_backfill(spark: SparkSession, base: str) -> DataFrame:
    """Backfill a results table that lacks length and DRS zones (and holds
    null corner counts): only the missing columns are added, from the static
    circuit lookup."""
    data = RaceData(spark, base)
    partial = build_results(data).drop("track_length_km", "drs_zones").withColumn(
        "corner_count", F.lit(None).cast("int")
    )
    lt = data.landed
    filled = circ.circuit_backfill(partial, lt.schedule, lt.circuits)
    return filled.select(*RACE, "driver_abbr", "track_length_km", "corner_count", "drs_zones")


def qualifying_snapshot(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Pre-race rows of every race with an accepted qualifying; stores the
    snapshot and a table of the races the qualifying guard rejected."""
    data = RaceData(spark, base)
    out = out or scratch_path(spark, "qualifying-snapshot")
    rejected = sessions.qualifying_guard(data.quali_rows).where(~F.col("accepted"))
    refused, table = VersionedTable(spark, f"{out}/rejected"), VersionedTable(spark, f"{out}/snapshot")
    n = refused.read(rejected.schema, refused.write(rejected)).count()
    version = table.write(build_snapshot(data), partition_by=["year"])
    if n:
        log.warning("qualifying guard rejected %d race(s)", n)
    return spark.read.schema(SNAPSHOT).parquet(table.path(version)).select(*SNAPSHOT_COLUMNS)
