"""DuckDB statements of the ledger jobs."""

from __future__ import annotations

from gridcast.plans.sql_common import SR, nn

_RACE = "series_id, year, round"
_CELLS = [
    "event_name", "circuit", "predicted_winner_gbt", "win_prob_gbt",
    "predicted_winner_mlp", "win_prob_mlp", "prediction_timestamp",
]
_DOUBLES = {"win_prob_gbt", "win_prob_mlp"}


def _cell(c: str) -> str:
    v = nn(c) if c in _DOUBLES else c
    return f"arg_max({v}, update_id) FILTER (WHERE {v} IS NOT NULL) AS {c}"


_LEDGER = f"""pu AS (SELECT DISTINCT ON (update_id) * FROM pick_updates),
led AS (
  SELECT {_RACE}, {", ".join(_cell(c) for c in _CELLS)}
  FROM pu GROUP BY ALL),
ledger AS (
  SELECT {_RACE}, event_name, circuit, predicted_winner_gbt, win_prob_gbt, predicted_winner_mlp, win_prob_mlp,
    CAST(NULL AS VARCHAR) AS actual_winner, CAST(NULL AS INTEGER) AS gbt_correct, CAST(NULL AS INTEGER) AS mlp_correct,
    CAST(NULL AS INTEGER) AS gbt_predicted_finish_pos, CAST(NULL AS INTEGER) AS mlp_predicted_finish_pos,
    prediction_timestamp
  FROM led)"""

_SETTLED = f"""wn AS (
  SELECT {_RACE}, driver_abbr AS winner FROM (
    SELECT *, row_number() OVER (PARTITION BY {_RACE} ORDER BY entry_order, driver_abbr) AS n
    FROM sr WHERE session = 'R' AND position = 1) WHERE n = 1),
settled AS (
  SELECT l.series_id, l.year, l.round, l.event_name, l.circuit, l.predicted_winner_gbt, l.win_prob_gbt,
    l.predicted_winner_mlp, l.win_prob_mlp, wn.winner AS actual_winner,
    CASE WHEN wn.winner IS NOT NULL THEN CAST(coalesce(l.predicted_winner_gbt = wn.winner, false) AS INTEGER) END AS gbt_correct,
    CASE WHEN wn.winner IS NOT NULL THEN CAST(coalesce(l.predicted_winner_mlp = wn.winner, false) AS INTEGER) END AS mlp_correct,
    CASE WHEN wn.winner IS NOT NULL THEN CAST(fg.position AS INTEGER) END AS gbt_predicted_finish_pos,
    CASE WHEN wn.winner IS NOT NULL THEN CAST(fm.position AS INTEGER) END AS mlp_predicted_finish_pos,
    l.prediction_timestamp
  FROM ledger l
  LEFT JOIN wn USING ({_RACE})
  LEFT JOIN sr fg ON fg.session = 'R' AND fg.series_id = l.series_id AND fg.year = l.year AND fg.round = l.round
                  AND fg.driver_abbr = l.predicted_winner_gbt
  LEFT JOIN sr fm ON fm.session = 'R' AND fm.series_id = l.series_id AND fm.year = l.year AND fm.round = l.round
                  AND fm.driver_abbr = l.predicted_winner_mlp)"""


def _metrics(m: str) -> str:
    w = "OVER (PARTITION BY series_id ORDER BY year, round ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"
    settled = "actual_winner IS NOT NULL"
    brier = f"CASE WHEN {settled} AND win_prob_{m} IS NOT NULL THEN pow(win_prob_{m} - {m}_correct, 2) END"
    return (
        f"CASE WHEN {settled} THEN round_even(avg(CASE WHEN {settled} THEN {m}_correct END) {w} * 10000, 0) / 10000 END AS {m}_accuracy_cumul,\n"
        f"  {brier} AS {m}_brier,\n"
        f"  CASE WHEN {settled} THEN round_even(avg({brier}) {w} * 10000, 0) / 10000 END AS {m}_brier_cumul,\n"
        f"  CASE WHEN {m}_predicted_finish_pos IS NOT NULL THEN round_even(avg(abs({m}_predicted_finish_pos - 1)) {w} * 100, 0) / 100 END AS {m}_pos_mae_cumul"
    )


_CARD = f"""card AS (
  SELECT *, coalesce(event_name, CAST(year AS VARCHAR) || ' R' || CAST(round AS VARCHAR)) AS race_label,
  {_metrics('gbt')},
  {_metrics('mlp')}
  FROM settled)"""

_ALL = "WITH " + ",\n".join([SR, _LEDGER, _SETTLED, _CARD]) + "\n"

LEDGER_UPSERT = "WITH " + _LEDGER + "\nSELECT * FROM ledger"

LEDGER_SETTLE = _ALL + "SELECT * FROM settled"

PICK_FINISH = "WITH " + ",\n".join([SR, _LEDGER]) + f"""
SELECT l.series_id, l.year, l.round, m.model, m.pick, f.position AS finish
FROM ledger l, LATERAL (VALUES ('gbt', l.predicted_winner_gbt), ('mlp', l.predicted_winner_mlp)) m(model, pick)
LEFT JOIN sr f ON f.session = 'R' AND f.series_id = l.series_id AND f.year = l.year AND f.round = l.round
               AND f.driver_abbr = m.pick"""

RUNNING_ACCURACY = _ALL + f"SELECT {_RACE}, gbt_accuracy_cumul, mlp_accuracy_cumul FROM card"

RUNNING_BRIER = _ALL + f"SELECT {_RACE}, gbt_brier, gbt_brier_cumul, mlp_brier, mlp_brier_cumul FROM card"

RUNNING_POSITION_MAE = _ALL + f"SELECT {_RACE}, gbt_pos_mae_cumul, mlp_pos_mae_cumul FROM card"

SCORECARD = _ALL + """SELECT series_id, year, round, event_name, circuit, predicted_winner_gbt, win_prob_gbt,
  predicted_winner_mlp, win_prob_mlp, actual_winner, gbt_correct, mlp_correct, gbt_predicted_finish_pos,
  mlp_predicted_finish_pos, prediction_timestamp, race_label,
  gbt_accuracy_cumul, gbt_brier, gbt_brier_cumul, gbt_pos_mae_cumul,
  mlp_accuracy_cumul, mlp_brier, mlp_brier_cumul, mlp_pos_mae_cumul
FROM card"""

SQL = {
    "ledger_upsert": LEDGER_UPSERT,
    "scan_ledger": LEDGER_UPSERT,
    "stream_ledger_upsert": LEDGER_UPSERT,
    "ledger_settle": LEDGER_SETTLE,
    "pick_finish": PICK_FINISH,
    "running_accuracy": RUNNING_ACCURACY,
    "running_brier": RUNNING_BRIER,
    "running_position_mae": RUNNING_POSITION_MAE,
    "scorecard": SCORECARD,
}
