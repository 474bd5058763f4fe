"""DuckDB statements of the session jobs (classifications, practice pace,
weather and circuits)."""

from __future__ import annotations

from gridcast.plans.sql_common import SCHED, SR, nn, seconds, with_base

_RACE = "series_id, year, round"

COMPLETED_EVENTS = with_base() + f"SELECT {_RACE}, event_name, circuit, country FROM completed"

RACE_WINNER = with_base() + f""",
firsts AS (
  SELECT {_RACE}, driver_abbr AS winner, row_number() OVER (
    PARTITION BY {_RACE} ORDER BY entry_order, driver_abbr) AS n
  FROM sr WHERE session = 'R' AND position = 1)
SELECT r.series_id, r.year, r.round, r.driver_abbr,
       CAST(CASE WHEN r.position = 1 THEN 1 ELSE 0 END AS INTEGER) AS is_winner, f.winner
FROM sr r LEFT JOIN firsts f ON f.series_id = r.series_id AND f.year = r.year AND f.round = r.round AND f.n = 1
WHERE r.session = 'R'"""

_QUALI = f"""q AS (
  SELECT *, {seconds('q1')} AS q1_s, {seconds('q2')} AS q2_s, {seconds('q3')} AS q3_s
  FROM sr WHERE session = 'Q')"""

JOIN_QUALIFYING = with_base(_QUALI) + f""",
qn AS (SELECT *, row_number() OVER (PARTITION BY {_RACE}, driver_number ORDER BY entry_order, driver_abbr) AS n FROM q)
SELECT r.series_id, r.year, r.round, r.driver_number, r.driver_abbr, r.grid_position,
       qn.position AS quali_position, qn.q1_s, qn.q2_s, qn.q3_s
FROM sr r LEFT JOIN qn ON qn.series_id = r.series_id AND qn.year = r.year AND qn.round = r.round
                       AND qn.driver_number = r.driver_number AND qn.n = 1
WHERE r.session = 'R'"""

JOIN_SPRINT = with_base() + """
SELECT r.series_id, r.year, r.round, r.driver_abbr,
       coalesce(r.points, 0) + coalesce(s.points, 0) AS points,
       coalesce(s.position, 0.0) AS sprint_race_position
FROM sr r LEFT JOIN sr s ON s.session = 'S' AND s.series_id = r.series_id AND s.year = r.year
                         AND s.round = r.round AND s.driver_abbr = r.driver_abbr
WHERE r.session = 'R'"""

_POLE = """pg AS (
  SELECT *, least(q1_s, q2_s, q3_s) AS best_quali_time FROM q)"""

POLE_GAP = with_base(_QUALI, _POLE) + f"""
SELECT {_RACE}, driver_abbr, position, best_quali_time,
       best_quali_time - min(best_quali_time) OVER (PARTITION BY {_RACE}) AS quali_gap_to_pole_s
FROM pg"""

_GUARD = f"""guard AS (
  SELECT {_RACE}, CAST(count(DISTINCT CASE WHEN position IS NOT NULL THEN driver_abbr END) AS INTEGER) AS classified
  FROM sr WHERE session = 'Q' GROUP BY ALL)"""

QUALIFYING_GUARD = with_base(_GUARD) + f"SELECT {_RACE}, classified, classified > 0 AS accepted FROM guard"

IMPUTE_GRID = with_base(_GUARD) + f""",
g AS (SELECT q.* FROM sr q JOIN guard USING ({_RACE}) WHERE q.session = 'Q' AND guard.classified > 0)
SELECT {_RACE}, driver_abbr,
  coalesce(position, coalesce(max(position) OVER (PARTITION BY {_RACE}), 0)
    + row_number() OVER (PARTITION BY {_RACE}, position IS NULL ORDER BY entry_order, driver_abbr)) AS grid_position
FROM g"""

IMPUTE_GAP = with_base(_GUARD, _QUALI, _POLE) + f""",
gaps AS (
  SELECT pg.*, best_quali_time - min(best_quali_time) OVER (PARTITION BY {_RACE}) AS gap
  FROM pg JOIN guard USING ({_RACE}) WHERE guard.classified > 0)
SELECT {_RACE}, driver_abbr,
  coalesce(gap, coalesce(max(gap) OVER (PARTITION BY {_RACE}), 0) + 5.0) AS quali_gap_to_pole_s
FROM gaps"""

SCAN_SESSIONS = "WITH " + SR + f"""
SELECT {_RACE}, session, entry_order, driver_number, driver_abbr, full_name, team, grid_position, position,
       points, status, {seconds('q1')} AS q1_s, {seconds('q2')} AS q2_s, {seconds('q3')} AS q3_s
FROM sr WHERE year IN (2024, 2025) AND session IN ('R', 'Q', 'S')"""

_LAPS = f"""lp AS (
  SELECT DISTINCT ON ({_RACE}, session, driver_abbr, lap_number)
    {_RACE}, session, driver_abbr, lap_number, is_accurate, compound,
    {seconds('lap_time')} AS lap_time_s, {seconds('pit_in_time')} AS pit_in_s, {seconds('pit_out_time')} AS pit_out_s
  FROM laps)"""

DURATION_SECONDS = "WITH " + _LAPS + f"""
SELECT {_RACE}, session, driver_abbr, lap_number, lap_time_s, pit_in_s, pit_out_s FROM lp"""

_CLEAN = f"""flagged AS (
  SELECT *, (pit_in_s IS NULL AND pit_out_s IS NULL) AS no_pit,
    (pit_in_s IS NULL AND pit_out_s IS NULL AND coalesce(is_accurate, true)
     AND (session = 'FP1' OR coalesce(compound IN ('SOFT', 'MEDIUM', 'HARD'), false))) AS strict
  FROM lp WHERE session IN ('FP1', 'FP2', 'FP3') AND round > 0),
clean AS (
  SELECT f.* FROM flagged f
  WHERE f.strict OR (f.no_pit AND NOT EXISTS (
    SELECT 1 FROM flagged g WHERE g.series_id = f.series_id AND g.year = f.year AND g.round = f.round
      AND g.session = f.session AND g.strict)))"""

_CUT = f"""cut AS (
  SELECT c.* FROM clean c
  WHERE c.lap_time_s IS NOT NULL AND c.lap_time_s <= 1.10 * (
    SELECT min(d.lap_time_s) FROM clean d WHERE d.series_id = c.series_id AND d.year = c.year
      AND d.round = c.round AND d.session = c.session))"""

_LAP_OUT = f"SELECT {_RACE}, session, driver_abbr, lap_number, lap_time_s"

CLEAN_LAPS = "WITH " + ",\n".join([_LAPS, _CLEAN]) + "\n" + _LAP_OUT + " FROM clean"

LAP_OUTLIER_CUT = "WITH " + ",\n".join([_LAPS, _CLEAN, _CUT]) + "\n" + _LAP_OUT + " FROM cut"

_PACE = f"""med AS (
  SELECT {_RACE}, driver_abbr, median(lap_time_s) AS median_s FROM cut WHERE session = 'FP2' GROUP BY ALL),
lrp AS (
  SELECT *, median_s - min(median_s) OVER (PARTITION BY {_RACE}) AS fp2_long_run_pace_gap_s FROM med),
best AS (
  SELECT {_RACE}, session, driver_abbr, min(lap_time_s) AS best_s FROM cut
  WHERE session IN ('FP1', 'FP3') GROUP BY ALL),
blp AS (
  SELECT *, best_s - min(best_s) OVER (PARTITION BY {_RACE}, session) AS gap_s FROM best),
main AS (
  SELECT coalesce(a.series_id, b.series_id) AS series_id, coalesce(a.year, b.year) AS year,
         coalesce(a.round, b.round) AS round, coalesce(a.driver_abbr, b.driver_abbr) AS driver_abbr,
         a.fp2_long_run_pace_gap_s, b.gap_s AS fp3_gap_to_best_s
  FROM lrp a FULL JOIN (SELECT * FROM blp WHERE session = 'FP3') b
    ON a.series_id = b.series_id AND a.year = b.year AND a.round = b.round AND a.driver_abbr = b.driver_abbr),
pace AS (
  SELECT * FROM main
  UNION ALL
  SELECT {_RACE}, driver_abbr, gap_s, gap_s FROM blp f
  WHERE f.session = 'FP1' AND NOT EXISTS (
    SELECT 1 FROM main m WHERE m.series_id = f.series_id AND m.year = f.year AND m.round = f.round))"""

_PACE_CTES = "WITH " + ",\n".join([_LAPS, _CLEAN, _CUT, _PACE]) + "\n"

LONG_RUN_PACE = _PACE_CTES + f"SELECT {_RACE}, driver_abbr, median_s, fp2_long_run_pace_gap_s FROM lrp"

BEST_LAP_PACE = _PACE_CTES + f"SELECT {_RACE}, session, driver_abbr, best_s, gap_s FROM blp"

PRACTICE_PACE = _PACE_CTES + f"SELECT {_RACE}, driver_abbr, fp2_long_run_pace_gap_s, fp3_gap_to_best_s FROM pace"

_WEATHER = f"""wq AS (
  SELECT {_RACE},
    avg(CASE WHEN rainfall THEN 1.0 WHEN NOT rainfall THEN 0.0 END) AS rain,
    max(CASE WHEN rainfall THEN 1 ELSE 0 END) AS any_rain,
    avg(track_temp) AS track_temp_c, avg(humidity) AS humidity_pct, avg(wind_speed) AS wind_speed_ms
  FROM wx WHERE session = 'Q' GROUP BY ALL)"""


def weather_of(races: str) -> str:
    return f"""
SELECT r.series_id, r.year, r.round,
  coalesce(round_even(wq.rain * 10000, 0) / 10000, 0.0) AS rain_probability,
  CAST(coalesce(wq.any_rain, 0) AS INTEGER) AS is_wet_qualifying,
  wq.track_temp_c, wq.humidity_pct, wq.wind_speed_ms
FROM {races} r LEFT JOIN wq USING ({_RACE})"""


WEATHER_SUMMARY = with_base(_WEATHER) + weather_of("completed")

_MARKERS = f"""mk AS (
  SELECT DISTINCT ON ({_RACE}, kind, number) {_RACE}, kind, {nn('distance_m')} AS distance_m
  FROM circuit_markers),
geo AS (
  SELECT {_RACE}, CAST(count(*) FILTER (WHERE kind = 'corner') AS INTEGER) AS corner_count,
    round_even(max(distance_m) FILTER (WHERE kind = 'marshal_sector') / 1000.0 * 1000, 0) / 1000 AS track_length_km
  FROM mk GROUP BY ALL)"""

CIRCUIT_GEOMETRY = "WITH " + _MARKERS + f"\nSELECT {_RACE}, corner_count, track_length_km FROM geo"

_LOOKUP = f"""dim AS (
  SELECT circuit AS name, translate(lower(circuit), '-_', '  ') AS nname,
         {nn('track_length_km')} AS track_length_km, corner_count, overtake_difficulty, drs_zones,
         {nn('avg_safety_car_prob')} AS avg_safety_car_prob
  FROM circuits),
lk AS (
  SELECT s.series_id, s.year, s.round, coalesce(s.circuit, 'Unknown') AS circuit,
         coalesce(e.name, n.name) IS NOT NULL AS matched,
         CASE WHEN e.name IS NOT NULL THEN e.track_length_km WHEN n.name IS NOT NULL THEN n.track_length_km END AS track_length_km,
         CAST(CASE WHEN e.name IS NOT NULL THEN e.corner_count WHEN n.name IS NOT NULL THEN n.corner_count ELSE 0 END AS INTEGER) AS corner_count,
         CAST(CASE WHEN e.name IS NOT NULL THEN e.overtake_difficulty WHEN n.name IS NOT NULL THEN n.overtake_difficulty ELSE 3 END AS INTEGER) AS overtake_difficulty,
         CAST(CASE WHEN e.name IS NOT NULL THEN e.drs_zones WHEN n.name IS NOT NULL THEN n.drs_zones ELSE 2 END AS INTEGER) AS drs_zones,
         CASE WHEN e.name IS NOT NULL THEN e.avg_safety_car_prob WHEN n.name IS NOT NULL THEN n.avg_safety_car_prob ELSE 0.40 END AS avg_safety_car_prob
  FROM sched s
  LEFT JOIN dim e ON e.name = coalesce(s.circuit, 'Unknown')
  LEFT JOIN dim n ON n.nname = translate(lower(coalesce(s.circuit, 'Unknown')), '-_', '  ')
  WHERE s.round > 0)"""

CIRCUIT_LOOKUP = "WITH " + ",\n".join([SCHED, _LOOKUP]) + f"""
SELECT {_RACE}, circuit, matched, track_length_km, corner_count, overtake_difficulty, drs_zones,
       avg_safety_car_prob FROM lk"""

_CIRCUIT_FEATURES = """cf AS (
  SELECT lk.series_id, lk.year, lk.round,
    coalesce(s.circuit, 'Unknown') AS location, coalesce(s.country, 'Unknown') AS country,
    coalesce(geo.track_length_km, lk.track_length_km) AS track_length_km,
    CASE WHEN geo.series_id IS NOT NULL THEN geo.corner_count ELSE lk.corner_count END AS corner_count,
    lk.overtake_difficulty, lk.drs_zones, lk.avg_safety_car_prob
  FROM lk JOIN sched s USING (series_id, year, round)
  LEFT JOIN geo USING (series_id, year, round))"""

CIRCUIT_FEATURES = "WITH " + ",\n".join([SCHED, _LOOKUP, _MARKERS, _CIRCUIT_FEATURES]) + "\nSELECT * FROM cf"

RACE_READINESS = with_base(_QUALI, _LAPS, _CLEAN, _CUT, _PACE, _LOOKUP, _MARKERS) + f""",
facts AS (
  SELECT s.series_id, s.year, s.round,
    (SELECT count(DISTINCT driver_abbr) FROM q WHERE ({_RACE}) = (s.series_id, s.year, s.round)) AS entrants,
    (SELECT count(DISTINCT driver_abbr) FROM q WHERE ({_RACE}) = (s.series_id, s.year, s.round)
      AND coalesce(q1_s, q2_s, q3_s) IS NULL) AS without_time,
    (SELECT count(DISTINCT driver_abbr) FROM q WHERE ({_RACE}) = (s.series_id, s.year, s.round)
      AND ({_RACE}, driver_abbr) NOT IN (SELECT ({_RACE}, driver_abbr) FROM pace)) AS without_pace,
    (SELECT count(position) FROM q WHERE ({_RACE}) = (s.series_id, s.year, s.round)) > 0 AS can_forecast,
    (s.series_id, s.year, s.round) IN (SELECT ({_RACE}) FROM completed) AS can_train,
    (s.series_id, s.year, s.round) IN (SELECT ({_RACE}) FROM sr WHERE session = 'R') AS raced,
    (s.series_id, s.year, s.round) IN (SELECT ({_RACE}) FROM sr WHERE session = 'R' AND position = 1) AS won,
    (s.series_id, s.year, s.round) IN (SELECT ({_RACE}) FROM sr WHERE session = 'S') AS sprinted,
    (s.series_id, s.year, s.round) IN (SELECT ({_RACE}) FROM wx WHERE session = 'Q') AS sampled,
    (s.series_id, s.year, s.round) IN (SELECT ({_RACE}) FROM pace) AS practised,
    (s.series_id, s.year, s.round) IN (SELECT ({_RACE}) FROM geo WHERE track_length_km IS NOT NULL) AS measured,
    (s.series_id, s.year, s.round) IN (SELECT ({_RACE}) FROM lk WHERE matched) AS known,
    s.event_format LIKE 'sprint%' AS sprint
  FROM sched s WHERE s.round > 0 AND s.event_format <> 'testing')
SELECT {_RACE}, can_train, can_forecast, entrants, without_time, without_pace,
  list_filter([
    CASE WHEN NOT known THEN 'circuit' END, CASE WHEN NOT measured THEN 'geometry' END,
    CASE WHEN NOT practised THEN 'practice' END, CASE WHEN entrants = 0 THEN 'qualifying' END,
    CASE WHEN NOT raced THEN 'result' END, CASE WHEN sprint AND NOT sprinted THEN 'sprint' END,
    CASE WHEN NOT sampled THEN 'weather' END, CASE WHEN raced AND NOT won THEN 'winner' END], lambda x: x IS NOT NULL) AS missing
FROM facts"""

SQL = {
    "race_readiness": RACE_READINESS,
    "completed_events": COMPLETED_EVENTS,
    "race_winner": RACE_WINNER,
    "join_qualifying": JOIN_QUALIFYING,
    "join_sprint": JOIN_SPRINT,
    "pole_gap": POLE_GAP,
    "qualifying_guard": QUALIFYING_GUARD,
    "impute_grid": IMPUTE_GRID,
    "impute_gap": IMPUTE_GAP,
    "scan_sessions": SCAN_SESSIONS,
    "duration_seconds": DURATION_SECONDS,
    "clean_laps": CLEAN_LAPS,
    "lap_outlier_cut": LAP_OUTLIER_CUT,
    "long_run_pace": LONG_RUN_PACE,
    "best_lap_pace": BEST_LAP_PACE,
    "practice_pace": PRACTICE_PACE,
    "weather_summary": WEATHER_SUMMARY,
    "circuit_geometry": CIRCUIT_GEOMETRY,
    "circuit_lookup": CIRCUIT_LOOKUP,
    "circuit_features": CIRCUIT_FEATURES,
}
