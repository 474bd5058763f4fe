"""Building blocks of the DuckDB statements that state what the queries
return. They run over the raw landed tables, registered as views under their
own names, and so repeat the ingest rules in SQL: redelivered copies count
once, NaN means null, and text durations are read as seconds."""

from __future__ import annotations


def seconds(col: str) -> str:
    """DuckDB expression: text duration 'D days HH:MM:SS.ffffff' as seconds."""
    pat = r"^(\d+) days (\d{1,2}):(\d{2}):(\d{2}(\.\d+)?)$"

    def part(i: int) -> str:
        return f"CAST(regexp_extract({col}, '{pat}', {i}) AS DECIMAL(20,6))"

    return (
        f"(CASE WHEN regexp_full_match(coalesce({col}, ''), '{pat}') THEN CAST("
        f"{part(1)} * 86400 + {part(2)} * 3600 + {part(3)} * 60 + {part(4)} AS DOUBLE) END)"
    )


def nn(col: str) -> str:
    """NaN as null."""
    return f"(CASE WHEN isnan({col}) OR lower(CAST({col} AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE {col} END)"


SR = f"""sr AS (
  SELECT DISTINCT ON (series_id, year, round, session, driver_abbr)
    series_id, year, round, session, entry_order, driver_number, driver_abbr, full_name, team,
    {nn('grid_position')} AS grid_position, {nn('position')} AS position, {nn('points')} AS points,
    status, q1, q2, q3
  FROM session_results)"""

SCHED = """sched AS (SELECT DISTINCT ON (series_id, year, round) * FROM schedule)"""

COMPLETED = """completed AS (
  SELECT s.series_id, s.year, s.round, s.event_name, s.circuit, s.country FROM sched s
  WHERE s.event_format <> 'testing'
    AND EXISTS (SELECT 1 FROM sr WHERE sr.series_id = s.series_id AND sr.year = s.year
                AND sr.round = s.round AND sr.session = 'R')
    AND EXISTS (SELECT 1 FROM sr WHERE sr.series_id = s.series_id AND sr.year = s.year
                AND sr.round = s.round AND sr.session = 'Q'))"""

WX = f"""wx AS (
  SELECT DISTINCT ON (series_id, year, round, session, sample_time)
    series_id, year, round, session, rainfall, {nn('track_temp')} AS track_temp,
    {nn('humidity')} AS humidity, {nn('wind_speed')} AS wind_speed
  FROM weather)"""

WET = """wet AS (
  SELECT series_id, year, round, max(CASE WHEN rainfall THEN 1 ELSE 0 END) AS is_wet
  FROM wx WHERE session = 'Q' GROUP BY ALL)"""

STARTS = """starts AS (
  SELECT r.series_id, r.year, r.round, r.driver_abbr, r.team, r.entry_order, r.position,
         c.circuit, CASE WHEN r.position = 1 THEN 1.0 ELSE 0.0 END AS win,
         coalesce(w.is_wet, 0) AS is_wet,
         coalesce(r.points, 0) + coalesce(s.points, 0) AS pts
  FROM sr r JOIN completed c USING (series_id, year, round)
  LEFT JOIN wet w USING (series_id, year, round)
  LEFT JOIN sr s ON s.session = 'S' AND s.series_id = r.series_id AND s.year = r.year
                 AND s.round = r.round AND s.driver_abbr = r.driver_abbr
  WHERE r.session = 'R')"""

# Every (start, earlier start of the same driver) pair, k = 1 for the latest.
PREV = """prev AS (
  SELECT a.series_id, a.year, a.round, a.driver_abbr, a.circuit AS acircuit,
         b.position AS bpos, b.win AS bwin, b.is_wet AS bwet, b.year AS byear, b.circuit AS bcircuit,
         row_number() OVER (PARTITION BY a.series_id, a.year, a.round, a.driver_abbr
                            ORDER BY b.year DESC, b.round DESC) AS k,
         CASE WHEN b.is_wet = 1 THEN row_number() OVER (
              PARTITION BY a.series_id, a.year, a.round, a.driver_abbr, b.is_wet
              ORDER BY b.year DESC, b.round DESC) END AS kw
  FROM starts a JOIN starts b ON a.series_id = b.series_id AND a.driver_abbr = b.driver_abbr
   AND (b.year < a.year OR (b.year = a.year AND b.round < a.round)))"""

BASE = ",\n".join([SR, SCHED, COMPLETED, WX, WET, STARTS])


def with_base(*ctes: str) -> str:
    return "WITH " + ",\n".join([BASE, *ctes]) + "\n"
