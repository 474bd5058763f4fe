"""DuckDB statements of the results table, the qualifying snapshot and the
tables derived from them."""

from __future__ import annotations

from gridcast.plans.sessions_sql import (
    _CIRCUIT_FEATURES,
    _CLEAN,
    _CUT,
    _LAPS,
    _LOOKUP,
    _MARKERS,
    _PACE,
    _QUALI,
    _WEATHER,
)
from gridcast.plans.sql_common import BASE

_RACE = "series_id, year, round"

_ALL = "WITH " + ",\n".join([BASE, _QUALI, _WEATHER, _LAPS, _CLEAN, _CUT, _PACE, _LOOKUP, _MARKERS, _CIRCUIT_FEATURES])

_RESULTS = """res AS (
  SELECT r.series_id, r.year, r.round, c.event_name, c.circuit, r.driver_number, r.driver_abbr, r.full_name,
    r.team, r.grid_position, r.position AS race_position,
    coalesce(r.points, 0) + coalesce(s.points, 0) AS points, r.status,
    least(qn.q1_s, qn.q2_s, qn.q3_s) AS best_quali_time,
    coalesce(round_even(wq.rain * 10000, 0) / 10000, 0.0) AS rain_probability,
    CAST(coalesce(wq.any_rain, 0) AS INTEGER) AS is_wet_qualifying,
    wq.track_temp_c, wq.humidity_pct, wq.wind_speed_ms,
    pace.fp2_long_run_pace_gap_s, pace.fp3_gap_to_best_s,
    coalesce(s.position, 0.0) AS sprint_race_position,
    cf.track_length_km, cf.corner_count, cf.overtake_difficulty, cf.drs_zones, cf.avg_safety_car_prob,
    CAST(CASE WHEN r.position = 1 THEN 1 ELSE 0 END AS INTEGER) AS is_winner
  FROM sr r JOIN completed c USING (series_id, year, round)
  LEFT JOIN sr s ON s.session = 'S' AND s.series_id = r.series_id AND s.year = r.year
                 AND s.round = r.round AND s.driver_abbr = r.driver_abbr
  LEFT JOIN (SELECT *, row_number() OVER (PARTITION BY series_id, year, round, driver_number
                                          ORDER BY entry_order, driver_abbr) AS n FROM q) qn
    ON qn.series_id = r.series_id AND qn.year = r.year AND qn.round = r.round
   AND qn.driver_number = r.driver_number AND qn.n = 1
  LEFT JOIN wq ON wq.series_id = r.series_id AND wq.year = r.year AND wq.round = r.round
  LEFT JOIN pace ON pace.series_id = r.series_id AND pace.year = r.year AND pace.round = r.round
                AND pace.driver_abbr = r.driver_abbr
  LEFT JOIN cf ON cf.series_id = r.series_id AND cf.year = r.year AND cf.round = r.round
  WHERE r.session = 'R'),
results AS (
  SELECT series_id, year, round, event_name, circuit, driver_number, driver_abbr, full_name, team,
    grid_position, race_position, points, status, best_quali_time, rain_probability, is_wet_qualifying,
    track_temp_c, humidity_pct, wind_speed_ms, fp2_long_run_pace_gap_s, fp3_gap_to_best_s,
    sprint_race_position, track_length_km, corner_count, overtake_difficulty, drs_zones,
    avg_safety_car_prob,
    best_quali_time - min(best_quali_time) OVER (PARTITION BY series_id, year, round) AS quali_gap_to_pole_s,
    is_winner
  FROM res)"""

RESULTS_TABLE = _ALL + ",\n" + _RESULTS + "\nSELECT * FROM results"

INGEST_SUMMARY = _ALL + ",\n" + _RESULTS + f"""
SELECT c.series_id, c.year, c.round,
  CAST((SELECT count(*) FROM results x WHERE x.series_id = c.series_id AND x.year = c.year AND x.round = c.round) AS BIGINT) AS drivers,
  coalesce(round_even(wq.rain * 10000, 0) / 10000, 0.0) AS rain_probability,
  CAST((SELECT count(*) FROM results x WHERE x.series_id = c.series_id AND x.year = c.year AND x.round = c.round
        AND x.is_winner = 1) AS BIGINT) AS winners
FROM completed c LEFT JOIN wq USING ({_RACE})"""

CIRCUIT_BACKFILL = _ALL + ",\n" + _RESULTS + """
SELECT r.series_id, r.year, r.round, r.driver_abbr, lk.track_length_km, CAST(NULL AS INTEGER) AS corner_count,
       lk.drs_zones
FROM results r LEFT JOIN lk USING (series_id, year, round)"""

QUALIFYING_SNAPSHOT = _ALL + f""",
guard AS (
  SELECT {_RACE} FROM sr WHERE session = 'Q' GROUP BY ALL
  HAVING count(DISTINCT CASE WHEN position IS NOT NULL THEN driver_abbr END) > 0),
qs AS (
  SELECT q.*, least(q.q1_s, q.q2_s, q.q3_s) AS best
  FROM q JOIN guard USING ({_RACE})
  WHERE EXISTS (SELECT 1 FROM sched s WHERE s.series_id = q.series_id AND s.year = q.year
                AND s.round = q.round AND s.event_format <> 'testing')),
qg AS (
  SELECT *, best - min(best) OVER (PARTITION BY {_RACE}) AS gap FROM qs),
qi AS (
  SELECT *,
    coalesce(position, coalesce(max(position) OVER (PARTITION BY {_RACE}), 0)
      + row_number() OVER (PARTITION BY {_RACE}, position IS NULL ORDER BY entry_order, driver_abbr)) AS grid,
    coalesce(gap, coalesce(max(gap) OVER (PARTITION BY {_RACE}), 0) + 5.0) AS gap_imputed
  FROM qg)
SELECT qi.series_id, qi.year, qi.round, s.event_name, s.circuit, qi.driver_number, qi.driver_abbr,
  qi.full_name, qi.team, qi.grid AS grid_position, qi.gap_imputed AS quali_gap_to_pole_s,
  coalesce(round_even(wq.rain * 10000, 0) / 10000, 0.0) AS rain_probability,
  CAST(coalesce(wq.any_rain, 0) AS INTEGER) AS is_wet_qualifying,
  wq.track_temp_c, wq.humidity_pct, wq.wind_speed_ms,
  pace.fp2_long_run_pace_gap_s, pace.fp3_gap_to_best_s,
  coalesce(sp.position, 0.0) AS sprint_race_position,
  cf.track_length_km, cf.corner_count, cf.overtake_difficulty, cf.drs_zones, cf.avg_safety_car_prob
FROM qi JOIN sched s USING ({_RACE})
LEFT JOIN wq USING ({_RACE})
LEFT JOIN pace ON pace.series_id = qi.series_id AND pace.year = qi.year AND pace.round = qi.round
              AND pace.driver_abbr = qi.driver_abbr
LEFT JOIN sr sp ON sp.session = 'S' AND sp.series_id = qi.series_id AND sp.year = qi.year
               AND sp.round = qi.round AND sp.driver_abbr = qi.driver_abbr
LEFT JOIN cf ON cf.series_id = qi.series_id AND cf.year = qi.year AND cf.round = qi.round"""

_VOCAB = """vocab AS (
  SELECT col AS "column", value, CAST(row_number() OVER (PARTITION BY col ORDER BY value) - 1 AS INTEGER) AS code
  FROM (SELECT DISTINCT 'circuit' AS col, c.circuit AS value FROM sr r JOIN completed c USING (series_id, year, round)
        WHERE r.session = 'R' AND c.circuit IS NOT NULL
        UNION
        SELECT DISTINCT 'team', r.team FROM sr r JOIN completed c USING (series_id, year, round)
        WHERE r.session = 'R' AND r.team IS NOT NULL))"""

FIT_VOCABULARY = "WITH " + BASE + ",\n" + _VOCAB + '\nSELECT "column", value, code FROM vocab'

ENCODE_LABELS = "WITH " + BASE + ",\n" + _VOCAB + """
SELECT q.series_id, q.year, q.round, q.driver_abbr,
  CAST(coalesce(vc.code, -1) AS INTEGER) AS circuit_encoded,
  CAST(coalesce(vt.code, -1) AS INTEGER) AS constructor_encoded
FROM sr q JOIN sched s USING (series_id, year, round)
LEFT JOIN vocab vc ON vc."column" = 'circuit' AND vc.value = s.circuit
LEFT JOIN vocab vt ON vt."column" = 'team' AND vt.value = q.team
WHERE q.session = 'Q'"""

RECENCY_WEIGHTS = _ALL + ",\n" + _RESULTS + """,
w AS (SELECT *, CASE WHEN year IN (2025, 2026) THEN 2 ELSE 1 END AS raw FROM results)
SELECT series_id, year, round, driver_abbr, raw / avg(raw) OVER () AS weight FROM w"""

RECENCY_OVERSAMPLE = _ALL + ",\n" + _RESULTS + """,
w AS (SELECT *, CASE WHEN year IN (2025, 2026) THEN 2 ELSE 1 END AS raw FROM results)
SELECT series_id, year, round, driver_abbr, CAST(c.copy AS INTEGER) AS copy, is_winner
FROM w, (VALUES (1), (2)) c(copy) WHERE c.copy <= w.raw"""

SQL = {
    "recency_weights": RECENCY_WEIGHTS,
    "recency_oversample": RECENCY_OVERSAMPLE,
    "results_table": RESULTS_TABLE,
    "scan_results_csv": RESULTS_TABLE,
    "materialize_results": RESULTS_TABLE,
    "ingest_summary": INGEST_SUMMARY,
    "circuit_backfill": CIRCUIT_BACKFILL,
    "qualifying_snapshot": QUALIFYING_SNAPSHOT,
    "fit_vocabulary": FIT_VOCABULARY,
    "encode_labels": ENCODE_LABELS,
}
