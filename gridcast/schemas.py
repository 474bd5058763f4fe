"""Declared schemas of the tables the library writes and reads back."""

from __future__ import annotations

from pyspark.sql import types as T


_SIMPLE = {
    "int": T.IntegerType(),
    "bigint": T.LongType(),
    "string": T.StringType(),
    "double": T.DoubleType(),
    "boolean": T.BooleanType(),
    "timestamp": T.TimestampType(),
}


def struct(ddl: str) -> T.StructType:
    """A StructType from flat 'name type, ...' text; all fields nullable."""
    fields = []
    for part in ddl.split(","):
        name, typ = part.split()
        fields.append(T.StructField(name, _SIMPLE[typ], True))
    return T.StructType(fields)


RESULTS_DDL = (
    "series_id int, year int, round int, event_name string, circuit string, "
    "driver_number string, driver_abbr string, full_name string, team string, "
    "grid_position double, race_position double, points double, status string, "
    "best_quali_time double, rain_probability double, is_wet_qualifying int, "
    "track_temp_c double, humidity_pct double, wind_speed_ms double, "
    "fp2_long_run_pace_gap_s double, fp3_gap_to_best_s double, sprint_race_position double, "
    "track_length_km double, corner_count int, overtake_difficulty int, drs_zones int, "
    "avg_safety_car_prob double, quali_gap_to_pole_s double, is_winner int"
)

SNAPSHOT_DDL = (
    "series_id int, year int, round int, event_name string, circuit string, "
    "driver_number string, driver_abbr string, full_name string, team string, "
    "grid_position double, quali_gap_to_pole_s double, rain_probability double, "
    "is_wet_qualifying int, track_temp_c double, humidity_pct double, wind_speed_ms double, "
    "fp2_long_run_pace_gap_s double, fp3_gap_to_best_s double, sprint_race_position double, "
    "track_length_km double, corner_count int, overtake_difficulty int, drs_zones int, "
    "avg_safety_car_prob double"
)

LEDGER_DDL = (
    "series_id int, year int, round int, event_name string, circuit string, "
    "predicted_winner_gbt string, win_prob_gbt double, predicted_winner_mlp string, "
    "win_prob_mlp double, actual_winner string, gbt_correct int, mlp_correct int, "
    "gbt_predicted_finish_pos int, mlp_predicted_finish_pos int, prediction_timestamp string"
)

# The 29 model inputs, in vector order.
FEATURES = [
    "grid_position",
    "quali_gap_to_pole_s",
    "fp2_long_run_pace_gap_s",
    "fp3_gap_to_best_s",
    "sprint_race_position",
    "rain_probability",
    "is_wet_qualifying",
    "track_temp_c",
    "humidity_pct",
    "wind_speed_ms",
    "driver_champ_pos",
    "driver_champ_points",
    "constructor_champ_pos",
    "constructor_champ_points",
    "driver_avg_finish_l3",
    "driver_win_rate_l5",
    "driver_wet_win_rate",
    "driver_best_finish_circuit",
    "driver_avg_finish_circuit",
    "driver_current_season_win_rate",
    "driver_races_since_last_win",
    "track_length_km",
    "corner_count",
    "overtake_difficulty",
    "drs_zones",
    "avg_safety_car_prob",
    "race_number",
    "circuit_encoded",
    "constructor_encoded",
]

RESULTS = struct(RESULTS_DDL)
SNAPSHOT = struct(SNAPSHOT_DDL)
LEDGER = struct(LEDGER_DDL)
LEDGER_COLUMNS = [f.name for f in LEDGER.fields]
FEATURES_SCHEMA = struct(
    "series_id int, year int, round int, driver_abbr string, "
    + ", ".join(f"{c} double" for c in FEATURES)
    + ", is_winner int"
)
