"""Column functions: durations, names, probabilities, rounding and labels."""

from gridcast.functions.scalars import (
    apply_temperature,
    best_quali_time,
    coerce_numeric,
    duration_seconds,
    iso_utc,
    nan_to_null,
    normalize_name,
    race_label,
    round_half_even,
)

__all__ = [
    "apply_temperature",
    "best_quali_time",
    "coerce_numeric",
    "duration_seconds",
    "iso_utc",
    "nan_to_null",
    "normalize_name",
    "race_label",
    "round_half_even",
]
