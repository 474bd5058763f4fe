"""Scalar column functions. All are built-in Spark expressions, so they stay
inside whole-stage code generation; none is a Python UDF."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Landed durations look like '0 days 00:01:21.345000'. Anything else
# ('NaT', '', garbage) is missing.
DURATION_PATTERN = r"\A([0-9]+) days ([0-9]{2}):([0-5][0-9]):([0-5][0-9](?:\.[0-9]+)?)\z"
#: Durations whose microseconds a double holds exactly: nearly all of them.
SHORT_DURATION = r"\A[0-9]{1,5} days [0-9]{2}:[0-5][0-9]:[0-5][0-9](?:\.[0-9]{1,6})?\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def duration_seconds(c) -> Column:
    """Text duration 'D days HH:MM:SS.ffffff' as fractional seconds, else null.

    The sum is taken in whole microseconds, or in decimal where they don't fit, so
    that '0 days 00:01:21.345000' gives exactly the double nearest 81.345.
    """
    c = _col(c)
    clock = F.substring_index(c, " ", -1)

    def whole(text: Column) -> Column:
        return text.try_cast("bigint")

    minutes = (whole(F.substring_index(c, " ", 1)) * 24 + whole(F.substring(clock, 1, 2))) * 60 + whole(F.substring(clock, 4, 2))
    micros = minutes * 60_000_000 + F.floor(F.substring(clock, 7, 9).try_cast("double") * 1e6 + 0.5)
    dec = "decimal(20,6)"

    def part(i: int) -> Column:
        return F.regexp_extract(c, DURATION_PATTERN, i)

    secs = (
        part(1).try_cast(dec) * F.lit(86400).cast(dec)
        + part(2).cast(dec) * F.lit(3600).cast(dec)
        + part(3).cast(dec) * F.lit(60).cast(dec)
        + part(4).cast(dec)
    )
    return F.when(c.rlike(SHORT_DURATION), micros / F.lit(1e6)).when(c.rlike(DURATION_PATTERN), secs.cast("double"))


def nan_to_null(c) -> Column:
    """NaN becomes null; other values pass through."""
    c = _col(c)
    return F.nanvl(c, F.lit(None).cast("double"))


def coerce_numeric(c, default: float | None = None) -> Column:
    """Parse a value as double; unparsable text and NaN become null (or default)."""
    v = nan_to_null(_col(c).try_cast("double"))
    return v if default is None else F.coalesce(v, F.lit(float(default)))


def best_quali_time(q1, q2, q3) -> Column:
    """Smallest of the three qualifying times, ignoring missing ones."""
    return F.least(_col(q1), _col(q2), _col(q3))


def normalize_name(c) -> Column:
    """Lower-case and turn '-' and '_' into spaces; no trimming, no accent folding."""
    return F.translate(F.lower(_col(c)), "-_", "  ")


def apply_temperature(p, temperature) -> Column:
    """Temperature scaling of a probability: sigmoid(logit(clip(p)) / T).

    p is clipped to [1e-7, 1 - 1e-7] first; a null p stays null.
    """
    p = _col(p)
    t = temperature if isinstance(temperature, Column) else F.lit(float(temperature))
    q = F.least(F.greatest(p, F.lit(1e-7)), F.lit(1.0 - 1e-7))
    z = F.log(q / (F.lit(1.0) - q))
    return F.when(p.isNotNull(), F.lit(1.0) / (F.lit(1.0) + F.exp(-z / t)))


def round_half_even(c, places: int) -> Column:
    """Scale, round half to even, and scale back (the way NumPy rounds)."""
    k = float(10**places)
    return F.rint(_col(c) * F.lit(k)) / F.lit(k)


def race_label(event_name, year, rnd) -> Column:
    """The event name, or '<year> R<round>' when it is missing."""
    return F.coalesce(
        _col(event_name),
        F.format_string("%d R%d", _col(year), _col(rnd)),
    )


def iso_utc(as_of: _dt.datetime | str | None = None) -> str:
    """An instant as 'YYYY-MM-DDTHH:MM:SS.ffffff+00:00' (UTC); now by default."""
    if as_of is None:
        as_of = _dt.datetime.now(_dt.timezone.utc)
    if isinstance(as_of, str):
        as_of = _dt.datetime.fromisoformat(as_of.replace("Z", "+00:00"))
    if as_of.tzinfo is None:
        as_of = as_of.replace(tzinfo=_dt.timezone.utc)
    as_of = as_of.astimezone(_dt.timezone.utc)
    return as_of.strftime("%Y-%m-%dT%H:%M:%S.%f+00:00")


def iso_utc_seconds(as_of: _dt.datetime | str | None = None) -> str:
    """An instant as 'YYYY-MM-DDTHH:MM:SSZ' (UTC, to the second)."""
    full = iso_utc(as_of)
    return full[:19] + "Z"
