"""DuckDB statements of the history jobs, written as inequality joins of each
start with the driver's earlier starts (not as windows), so that they check
the window formulation independently."""

from __future__ import annotations

from gridcast.plans.sql_common import PREV, with_base

_K = "series_id, year, round, driver_abbr"

_AGG = f"""agg AS (
  SELECT {_K},
    avg(bpos) FILTER (WHERE k <= 3) AS l3,
    avg(bwin) FILTER (WHERE k <= 5) AS w5,
    avg(bwin * bwet) FILTER (WHERE k <= 10) AS wet_share,
    avg(bwin) FILTER (WHERE kw <= 10) AS wet_rate,
    avg(bwin) FILTER (WHERE byear = year) AS season_rate,
    min(k) FILTER (WHERE bwin = 1) AS k_win,
    min(bpos) FILTER (WHERE bcircuit = acircuit AND byear >= year - 3) AS circ_best,
    avg(bpos) FILTER (WHERE bcircuit = acircuit AND byear >= year - 3) AS circ_avg
  FROM prev GROUP BY ALL)"""

_HIST = with_base(PREV, _AGG)

ROLLING_AVG_FINISH = _HIST + f"""
SELECT {_K}, agg.l3 AS driver_avg_finish_l3
FROM starts LEFT JOIN agg USING ({_K})"""

ROLLING_WIN_RATE = _HIST + f"""
SELECT {_K}, agg.w5 AS driver_win_rate_l5
FROM starts LEFT JOIN agg USING ({_K})"""

WET_WIN_SHARE = _HIST + f"""
SELECT {_K}, agg.wet_share AS wet_win_share
FROM starts LEFT JOIN agg USING ({_K})"""

WET_WIN_RATE = _HIST + f"""
SELECT {_K}, coalesce(agg.wet_rate, 0.0) AS driver_wet_win_rate
FROM starts LEFT JOIN agg USING ({_K})"""

SEASON_WIN_RATE = _HIST + f"""
SELECT {_K}, coalesce(agg.season_rate, 0.0) AS driver_current_season_win_rate
FROM starts LEFT JOIN agg USING ({_K})"""

STARTS_SINCE_WIN = _HIST + f"""
SELECT {_K}, CAST(coalesce(agg.k_win - 1, 50) AS INTEGER) AS driver_races_since_last_win
FROM starts LEFT JOIN agg USING ({_K})"""

CIRCUIT_HISTORY = _HIST + f"""
SELECT {_K}, agg.circ_best AS driver_best_finish_circuit, agg.circ_avg AS driver_avg_finish_circuit
FROM starts LEFT JOIN agg USING ({_K})"""

_STANDINGS = """races AS (SELECT DISTINCT series_id, year, round FROM starts),
first_round AS (SELECT series_id, year, min(round) AS fr FROM starts GROUP BY ALL),
dgrid AS (
  SELECT q.series_id, q.year, q.round, p.driver_abbr, sum(p.pts) AS champ_points
  FROM races q JOIN starts p ON p.series_id = q.series_id AND p.year = q.year AND p.round < q.round
  GROUP BY ALL),
dranked AS (
  SELECT *, row_number() OVER (PARTITION BY series_id, year, round
                               ORDER BY champ_points DESC, driver_abbr) AS champ_pos
  FROM dgrid),
tgrid AS (
  SELECT q.series_id, q.year, q.round, p.team, sum(p.pts) AS champ_points
  FROM races q JOIN starts p ON p.series_id = q.series_id AND p.year = q.year AND p.round < q.round
  GROUP BY ALL),
tranked AS (
  SELECT *, row_number() OVER (PARTITION BY series_id, year, round
                               ORDER BY champ_points DESC, team) AS champ_pos
  FROM tgrid)"""

DRIVER_STANDINGS = with_base(_STANDINGS) + f"""
SELECT s.series_id, s.year, s.round, s.driver_abbr,
  CASE WHEN s.round <= f.fr THEN 0.0 ELSE coalesce(d.champ_points, 0.0) END AS driver_champ_points,
  CAST(CASE WHEN s.round <= f.fr THEN 10 ELSE coalesce(d.champ_pos, 20) END AS INTEGER) AS driver_champ_pos
FROM starts s JOIN first_round f USING (series_id, year)
LEFT JOIN dranked d USING ({_K})"""

TEAM_STANDINGS = with_base(_STANDINGS) + """
SELECT s.series_id, s.year, s.round, s.driver_abbr, s.team,
  CASE WHEN s.round <= f.fr THEN 0.0 ELSE coalesce(t.champ_points, 0.0) END AS constructor_champ_points,
  CAST(CASE WHEN s.round <= f.fr THEN 5 ELSE coalesce(t.champ_pos, 11) END AS INTEGER) AS constructor_champ_pos
FROM starts s JOIN first_round f USING (series_id, year)
LEFT JOIN tranked t ON t.series_id = s.series_id AND t.year = s.year AND t.round = s.round AND t.team = s.team"""

FIRST_TEAM_STANDINGS = with_base() + """,
ft AS (
  SELECT q.series_id, q.year, q.round, q.driver_abbr, arg_min(p.team, p.round) AS first_team
  FROM (SELECT * FROM sr WHERE session = 'Q') q
  LEFT JOIN starts p ON p.series_id = q.series_id AND p.year = q.year
                     AND p.driver_abbr = q.driver_abbr AND p.round < q.round
  GROUP BY ALL),
tq AS (SELECT DISTINCT series_id, year, round FROM ft),
tg AS (
  SELECT q.series_id, q.year, q.round, p.team, sum(p.pts) AS pts
  FROM tq q JOIN starts p ON p.series_id = q.series_id AND p.year = q.year AND p.round < q.round
  GROUP BY ALL),
tr AS (SELECT *, row_number() OVER (PARTITION BY series_id, year, round ORDER BY pts DESC, team) AS pos FROM tg)
SELECT ft.series_id, ft.year, ft.round, ft.driver_abbr, ft.first_team,
       tr.pts AS constructor_champ_points, CAST(tr.pos AS INTEGER) AS constructor_champ_pos
FROM ft LEFT JOIN tr ON tr.series_id = ft.series_id AND tr.year = ft.year AND tr.round = ft.round
                     AND tr.team = ft.first_team"""

DRIVER_FORM = with_base(PREV, _AGG, _STANDINGS) + f"""
SELECT s.series_id, s.year, s.round, s.driver_abbr,
  CAST(s.win AS INTEGER) AS is_winner,
  agg.l3 AS driver_avg_finish_l3,
  agg.w5 AS driver_win_rate_l5,
  CAST(coalesce(agg.k_win - 1, 50) AS INTEGER) AS driver_races_since_last_win,
  CASE WHEN s.round <= f.fr THEN 0.0 ELSE coalesce(d.champ_points, 0.0) END AS driver_champ_points,
  CAST(CASE WHEN s.round <= f.fr THEN 10 ELSE coalesce(d.champ_pos, 20) END AS INTEGER) AS driver_champ_pos
FROM starts s JOIN first_round f USING (series_id, year)
LEFT JOIN agg USING ({_K})
LEFT JOIN dranked d USING ({_K})"""

LAST_N_STARTS = with_base() + f"""
SELECT {_K}, position AS finish, CAST(recency AS INTEGER) AS recency FROM (
  SELECT *, row_number() OVER (PARTITION BY series_id, driver_abbr ORDER BY year DESC, round DESC) AS recency
  FROM starts) WHERE recency <= 3"""

SQL = {
    "rolling_avg_finish": ROLLING_AVG_FINISH,
    "rolling_win_rate": ROLLING_WIN_RATE,
    "wet_win_share": WET_WIN_SHARE,
    "wet_win_rate": WET_WIN_RATE,
    "season_win_rate": SEASON_WIN_RATE,
    "starts_since_win": STARTS_SINCE_WIN,
    "circuit_history": CIRCUIT_HISTORY,
    "driver_standings": DRIVER_STANDINGS,
    "team_standings": TEAM_STANDINGS,
    "first_team_standings": FIRST_TEAM_STANDINGS,
    "driver_form": DRIVER_FORM,
    "last_n_starts": LAST_N_STARTS,
}
