"""Practice pace from lap timing: clean laps, cut outliers, then median and
best-lap gaps per driver.

All steps are keyed by race (and session), which matches the partitioning
the landed laps table is read with, so the whole chain runs after a single
exchange. A race's laps are bounded by its field and session length; the
test driver that runs in every session holds many laps overall but few per
race, so no group grows with the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridcast import RACE
from gridcast.functions.scalars import duration_seconds

PRACTICE = ["FP1", "FP2", "FP3"]
# Dry compounds that count as representative running in FP2 and FP3.
DRY_COMPOUNDS = ["SOFT", "MEDIUM", "HARD"]
def w_session() -> Window:
    return Window.partitionBy(*RACE, "session")
LAP_KEY = RACE + ["session", "driver_abbr", "lap_number"]


def lap_durations(laps: DataFrame) -> DataFrame:
    """Lap, pit-in and pit-out times in seconds (invalid text gives null)."""
    return laps.withColumns(
        {
            "lap_time_s": duration_seconds("lap_time"),
            "pit_in_s": duration_seconds("pit_in_time"),
            "pit_out_s": duration_seconds("pit_out_time"),
        }
    )


def clean_laps(laps: DataFrame) -> DataFrame:
    """Representative practice laps, decided per session.

    Strict: no pit-in, no pit-out, accurate timing (null counts as accurate)
    and, in FP2 and FP3, a dry compound. A session with no strict lap at all
    keeps every lap without a pit event instead. Untimed laps stay here.
    """
    no_pit = duration_seconds("pit_in_time").isNull() & duration_seconds("pit_out_time").isNull()
    # Laps with a pit event are never kept and never strict, so they leave first.
    d = lap_durations(laps.where(F.col("session").isin(PRACTICE) & (F.col("round") > 0) & no_pit))
    tyre_ok = (F.col("session") == "FP1") | F.coalesce(
        F.col("compound").isin(DRY_COMPOUNDS), F.lit(False)
    )
    strict = F.coalesce(F.col("is_accurate"), F.lit(True)) & tyre_ok
    return (
        d.withColumn("_strict", strict)
        .withColumn("_any_strict", F.max(F.col("_strict").cast("int")).over(w_session()) == 1)
        .where(F.col("_strict") | ~F.col("_any_strict"))
        .select(*LAP_KEY, "lap_time_s")
    )


def lap_outlier_cut(kept: DataFrame, ratio: float = 1.10) -> DataFrame:
    """Drop untimed laps, then keep laps within ``ratio`` x the session's best."""
    timed = kept.where(F.col("lap_time_s").isNotNull())
    return (
        timed.withColumn("_fastest", F.min("lap_time_s").over(w_session()))
        .where(F.col("lap_time_s") <= F.col("_fastest") * F.lit(ratio))
        .drop("_fastest")
    )


def long_run_pace(cut: DataFrame) -> DataFrame:
    """FP2 long-run pace: exact median lap per driver, as a gap to the best median."""
    med = (
        cut.where(F.col("session") == "FP2")
        .groupBy(*RACE, "driver_abbr")
        .agg(F.median("lap_time_s").alias("median_s"))
    )
    return med.withColumn(
        "fp2_long_run_pace_gap_s",
        F.col("median_s") - F.min("median_s").over(Window.partitionBy(*RACE)),
    )


def best_lap_pace(cut: DataFrame, sessions: tuple[str, ...] = ("FP1", "FP3")) -> DataFrame:
    """Best kept lap per driver and session, as a gap to the session's best."""
    best = (
        cut.where(F.col("session").isin(list(sessions)))
        .groupBy(*RACE, "session", "driver_abbr")
        .agg(F.min("lap_time_s").alias("best_s"))
    )
    return best.withColumn("gap_s", F.col("best_s") - F.min("best_s").over(w_session()))


def practice_pace(cut: DataFrame) -> DataFrame:
    """FP2 long-run gap and FP3 best-lap gap per race and driver.

    One aggregate gives every driver's median and best lap per session and
    one pivot lines the sessions up per driver. A driver present in only one
    of FP2 and FP3 has null for the other; only a race with neither takes
    the FP1 best-lap gap for both columns.
    """
    per = (
        cut.groupBy(*RACE, "session", "driver_abbr")
        .agg(F.median("lap_time_s").alias("_med"), F.min("lap_time_s").alias("_best"))
        .withColumns(
            {
                "_med_gap": F.col("_med") - F.min("_med").over(w_session()),
                "_best_gap": F.col("_best") - F.min("_best").over(w_session()),
            }
        )
    )
    session = F.col("session")
    wide = per.groupBy(*RACE, "driver_abbr").agg(
        F.max(F.when(session == "FP2", F.col("_med_gap"))).alias("_fp2"),
        F.max(F.when(session == "FP3", F.col("_best_gap"))).alias("_fp3"),
        F.max(F.when(session == "FP1", F.col("_best_gap"))).alias("_fp1"),
        F.max(session.isin("FP2", "FP3").cast("int")).alias("_main"),
    )
    race_main = F.max("_main").over(Window.partitionBy(*RACE)) == 1
    return (
        wide.withColumn("_race_main", race_main)
        .where((F.col("_main") == 1) | ~F.col("_race_main"))
        .select(
            *RACE,
            "driver_abbr",
            F.when(F.col("_race_main"), F.col("_fp2")).otherwise(F.col("_fp1")).alias("fp2_long_run_pace_gap_s"),
            F.when(F.col("_race_main"), F.col("_fp3")).otherwise(F.col("_fp1")).alias("fp3_gap_to_best_s"),
        )
    )
