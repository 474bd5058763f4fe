"""Landed raw tables, read with declared schemas.

Every table is read with an explicit ``StructType`` (no inference), NaN in
double columns becomes null at ingest, and exact redeliveries are dropped.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridcast import RACE
from gridcast.functions.scalars import nan_to_null
from gridcast.sources.tables import stored_bytes

_I, _L, _S, _D, _B, _TS = (
    T.IntegerType(),
    T.LongType(),
    T.StringType(),
    T.DoubleType(),
    T.BooleanType(),
    T.TimestampType(),
)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


_RACE_FIELDS = (("series_id", _I), ("year", _I), ("round", _I))

SCHEMAS: dict[str, T.StructType] = {
    "circuits": _schema(
        ("circuit", _S),
        ("track_length_km", _D),
        ("corner_count", _I),
        ("overtake_difficulty", _I),
        ("drs_zones", _I),
        ("avg_safety_car_prob", _D),
    ),
    "schedule": _schema(
        *_RACE_FIELDS,
        ("event_name", _S),
        ("circuit", _S),
        ("country", _S),
        ("event_format", _S),
        ("event_date", _TS),
    ),
    "session_results": _schema(
        *_RACE_FIELDS,
        ("session", _S),
        ("entry_order", _I),
        ("driver_number", _S),
        ("driver_abbr", _S),
        ("full_name", _S),
        ("team", _S),
        ("grid_position", _D),
        ("position", _D),
        ("points", _D),
        ("status", _S),
        ("q1", _S),
        ("q2", _S),
        ("q3", _S),
    ),
    "laps": _schema(
        *_RACE_FIELDS,
        ("session", _S),
        ("driver_abbr", _S),
        ("driver_number", _S),
        ("team", _S),
        ("lap_number", _I),
        ("stint", _I),
        ("lap_time", _S),
        ("pit_in_time", _S),
        ("pit_out_time", _S),
        ("is_accurate", _B),
        ("compound", _S),
        ("tyre_life", _D),
        ("lap_start_date", _TS),
    ),
    "weather": _schema(
        *_RACE_FIELDS,
        ("session", _S),
        ("sample_time", _TS),
        ("air_temp", _D),
        ("track_temp", _D),
        ("humidity", _D),
        ("pressure", _D),
        ("rainfall", _B),
        ("wind_direction", _I),
        ("wind_speed", _D),
    ),
    "circuit_markers": _schema(
        *_RACE_FIELDS,
        ("kind", _S),
        ("number", _I),
        ("letter", _S),
        ("distance_m", _D),
        ("angle", _D),
    ),
    "requests": _schema(("request_id", _L), ("received_at", _TS), ("payload", _S)),
    "pick_updates": _schema(
        ("update_id", _L),
        ("received_at", _TS),
        *_RACE_FIELDS,
        ("event_name", _S),
        ("circuit", _S),
        ("predicted_winner_gbt", _S),
        ("win_prob_gbt", _D),
        ("predicted_winner_mlp", _S),
        ("win_prob_mlp", _D),
        ("prediction_timestamp", _S),
    ),
    "model_scores": _schema(
        *_RACE_FIELDS,
        ("model", _S),
        ("driver_abbr", _S),
        ("entry_order", _I),
        ("score", _D),
        ("scored_at", _TS),
    ),
    "proba_snapshots": _schema(*_RACE_FIELDS, ("snapshot", _S)),
}

# Natural keys: rows that agree on these columns are redelivered copies.
KEYS: dict[str, list[str] | None] = {
    "circuits": None,
    "schedule": RACE,
    "session_results": RACE + ["session", "driver_abbr"],
    "laps": RACE + ["session", "driver_abbr", "lap_number"],
    "weather": RACE + ["session", "sample_time"],
    "circuit_markers": RACE + ["kind", "number"],
    "requests": ["request_id"],
    "pick_updates": ["update_id"],
    "model_scores": RACE + ["model", "driver_abbr"],
    "proba_snapshots": RACE,
}

#: Columns of the lap table that pace is worked out from.
LAP_COLUMNS = [*KEYS["laps"], "lap_time", "pit_in_time", "pit_out_time", "is_accurate", "compound"]

# Fact tables whose every later step is keyed by race: after de-duplication
# they are hash-partitioned by race once, and the per-session windows and
# per-driver aggregates that follow reuse that partitioning without another
# shuffle. A race's rows are bounded by its field and session lengths.
PER_RACE = {"laps", "weather", "session_results", "circuit_markers", "model_scores"}

#: Stored bytes of a table for each partition. Tables that need more partitions than
#: there are cores get that many, so that a task's memory doesn't grow with them.
BYTES_A_PARTITION = 4 << 20


def read_landed(
    spark: SparkSession,
    base: str,
    name: str,
    *,
    dedupe: bool = True,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Read landed table ``name`` under ``base`` with its declared schema.

    NaN becomes null in every double column, and redelivered copies are
    dropped by the table's natural key unless ``dedupe`` is false. ``columns``,
    which have to include that key, limits what is read and compared.
    """
    schema = SCHEMAS[name]
    path = f"{base.rstrip('/')}/{name}.parquet"
    df = spark.read.schema(schema).parquet(path)
    if columns:
        df = df.select(*columns)
    doubles = [f.name for f in df.schema.fields if isinstance(f.dataType, T.DoubleType)]
    if doubles:
        df = df.withColumns({c: nan_to_null(c) for c in doubles})
    if dedupe:
        # Rows that agree on the key are copies, so exact de-duplication
        # leaves one row per key. Copies belong to one race, so one shuffle
        # by race serves the DISTINCT and all work per race after it.
        if name in PER_RACE:
            needed = stored_bytes(spark, path) // BYTES_A_PARTITION
            many = needed > spark.sparkContext.defaultParallelism
            df = df.repartition(needed, *RACE) if many else df.repartition(*RACE)
        df = df.distinct()
    return df


class Landed:
    """Lazy handles on the landed tables of one folder.

    Nothing is read until an action runs; each property is a logical plan
    that Catalyst prunes to the columns and rows a query uses.
    """

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base

    def table(self, name: str, dedupe: bool = True, columns: Sequence[str] | None = None) -> DataFrame:
        return read_landed(self.spark, self.base, name, dedupe=dedupe, columns=columns)

    @cached_property
    def circuits(self) -> DataFrame:
        return self.table("circuits")

    @cached_property
    def schedule(self) -> DataFrame:
        return self.table("schedule")

    @cached_property
    def session_results(self) -> DataFrame:
        return self.table("session_results")

    @cached_property
    def laps(self) -> DataFrame:
        return self.table("laps", columns=LAP_COLUMNS)

    @cached_property
    def weather(self) -> DataFrame:
        return self.table("weather")

    @cached_property
    def circuit_markers(self) -> DataFrame:
        return self.table("circuit_markers")

    @cached_property
    def requests(self) -> DataFrame:
        return self.table("requests")

    @cached_property
    def pick_updates(self) -> DataFrame:
        return self.table("pick_updates")

    @cached_property
    def model_scores(self) -> DataFrame:
        return self.table("model_scores")

    @cached_property
    def proba_snapshots(self) -> DataFrame:
        return self.table("proba_snapshots")

    def session(self, code: str) -> DataFrame:
        """Distinct classification rows of one session code ('R', 'Q' or 'S')."""
        return self.session_results.where(F.col("session") == code)
