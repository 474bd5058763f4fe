"""DuckDB statements of the jobs on model scores."""

from __future__ import annotations

from gridcast.plans.sql_common import BASE, nn

_RACE = "series_id, year, round"

# Distinct scores, temperature-scaled with T = 2 and normalised per race and model.
_PROBS = f"""sc AS (
  SELECT DISTINCT ON ({_RACE}, model, driver_abbr) {_RACE}, model, driver_abbr, entry_order,
         {nn('score')} AS score
  FROM model_scores),
cal AS (
  SELECT *, CASE WHEN score IS NOT NULL THEN 1.0 / (1.0 + exp(-ln(
           least(greatest(score, 1e-7), 1 - 1e-7) / (1 - least(greatest(score, 1e-7), 1 - 1e-7))) / 2.0)) END
         AS calibrated
  FROM sc),
pr AS (
  SELECT *, CASE WHEN sum(calibrated) OVER (PARTITION BY {_RACE}, model) > 0
                 THEN calibrated / sum(calibrated) OVER (PARTITION BY {_RACE}, model)
                 ELSE calibrated END AS win_prob
  FROM cal),
tp AS (
  SELECT {_RACE}, model, driver_abbr AS pick, win_prob FROM (
    SELECT *, row_number() OVER (PARTITION BY {_RACE}, model ORDER BY win_prob DESC, entry_order, driver_abbr) AS n
    FROM pr WHERE win_prob IS NOT NULL) WHERE n = 1)"""

APPLY_TEMPERATURE = "WITH " + _PROBS + f"\nSELECT {_RACE}, model, driver_abbr, calibrated FROM cal"

NORMALIZE_PROBS = "WITH " + _PROBS + f"\nSELECT {_RACE}, model, driver_abbr, win_prob FROM pr"

TOP_PICK = "WITH " + _PROBS + f"\nSELECT {_RACE}, model, pick, win_prob FROM tp"

RANKED_TABLE = "WITH " + _PROBS + f""",
wide AS (
  SELECT {_RACE}, driver_abbr, max(win_prob) FILTER (WHERE model = 'gbt') AS gbt_prob,
         max(win_prob) FILTER (WHERE model = 'mlp') AS mlp_prob, min(entry_order) AS entry_order
  FROM pr GROUP BY ALL),
keyed AS (
  SELECT *, CASE WHEN count(gbt_prob) OVER (PARTITION BY {_RACE}) > 0 THEN gbt_prob ELSE mlp_prob END AS k FROM wide)
SELECT CAST(row_number() OVER (PARTITION BY {_RACE} ORDER BY k DESC NULLS LAST, entry_order, driver_abbr) AS INTEGER)
         AS rank, {_RACE}, driver_abbr AS driver, gbt_prob, mlp_prob
FROM keyed"""

_WINNERS = f"""wn AS (
  SELECT {_RACE}, driver_abbr AS winner FROM (
    SELECT *, row_number() OVER (PARTITION BY {_RACE} ORDER BY entry_order, driver_abbr) AS n
    FROM sr WHERE session = 'R' AND position = 1) WHERE n = 1),
rraces AS (SELECT DISTINCT {_RACE} FROM sr WHERE session = 'R'),
winners AS (SELECT r.*, wn.winner FROM rraces r LEFT JOIN wn USING ({_RACE}))"""

BACKTEST = "WITH " + ",\n".join([BASE, _PROBS, _WINNERS]) + f""",
raw AS (
  SELECT {_RACE}, model, driver_abbr AS pick FROM (
    SELECT *, row_number() OVER (PARTITION BY {_RACE}, model ORDER BY score DESC, entry_order, driver_abbr) AS n
    FROM sc WHERE score IS NOT NULL) WHERE n = 1),
scored AS (SELECT DISTINCT {_RACE} FROM sc)
SELECT s.series_id, s.year, s.round,
  g.pick AS predicted_winner_gbt, m.pick AS predicted_winner_mlp, w.winner AS actual_winner,
  CASE WHEN w.winner IS NOT NULL THEN CAST(coalesce(g.pick = w.winner, false) AS INTEGER) END AS gbt_correct,
  CASE WHEN w.winner IS NOT NULL THEN CAST(coalesce(m.pick = w.winner, false) AS INTEGER) END AS mlp_correct
FROM scored s JOIN completed c USING ({_RACE})
LEFT JOIN raw g ON g.series_id = s.series_id AND g.year = s.year AND g.round = s.round AND g.model = 'gbt'
LEFT JOIN raw m ON m.series_id = s.series_id AND m.year = s.year AND m.round = s.round AND m.model = 'mlp'
LEFT JOIN winners w ON w.series_id = s.series_id AND w.year = s.year AND w.round = s.round"""

# Pairs of positive and negative rows: the share where the positive scores
# higher, ties counting one half.
ROC_AUC = "WITH " + ",\n".join([BASE, _PROBS]) + f""",
lab AS (
  SELECT sc.model, sc.score, CASE WHEN r.position = 1 THEN 1 ELSE 0 END AS label
  FROM sc JOIN sr r ON r.session = 'R' AND r.series_id = sc.series_id AND r.year = sc.year
                    AND r.round = sc.round AND r.driver_abbr = sc.driver_abbr
  JOIN completed c ON c.series_id = sc.series_id AND c.year = sc.year AND c.round = sc.round
  WHERE sc.score IS NOT NULL),
cnt AS (SELECT model, CAST(sum(label) AS BIGINT) AS positives, CAST(sum(1 - label) AS BIGINT) AS negatives FROM lab GROUP BY model),
pairs AS (
  SELECT p.model, sum(CASE WHEN p.score > n.score THEN 1.0 WHEN p.score = n.score THEN 0.5 ELSE 0.0 END) AS wins
  FROM lab p JOIN lab n ON p.model = n.model AND p.label = 1 AND n.label = 0 GROUP BY p.model)
SELECT cnt.model, positives, negatives,
  CASE WHEN positives > 0 AND negatives > 0 THEN coalesce(wins, 0) / (positives * negatives) END AS auc
FROM cnt LEFT JOIN pairs USING (model)"""

HOLDOUT_EVALUATION = "WITH " + ",\n".join([BASE, _PROBS, _WINNERS]) + f""",
hr AS (
  SELECT c.series_id, c.year, c.round, w.winner FROM completed c JOIN winners w USING ({_RACE})
  WHERE c.year >= 2025 AND w.winner IS NOT NULL),
pole AS (
  SELECT {_RACE}, 'pole' AS model, driver_abbr AS pick, CAST(NULL AS DOUBLE) AS win_prob FROM (
    SELECT *, row_number() OVER (PARTITION BY {_RACE} ORDER BY entry_order, driver_abbr) AS n
    FROM sr WHERE session = 'Q' AND position = 1) WHERE n = 1),
allp AS (SELECT * FROM tp UNION ALL SELECT * FROM pole),
grid AS (SELECT hr.*, m.model FROM hr, (VALUES ('gbt'), ('mlp'), ('pole')) m(model)),
rows AS (
  SELECT g.model, p.pick, p.win_prob, CASE WHEN p.pick = g.winner THEN 1.0 ELSE 0.0 END AS hit, f.position AS finish
  FROM grid g
  LEFT JOIN allp p ON p.series_id = g.series_id AND p.year = g.year AND p.round = g.round AND p.model = g.model
  LEFT JOIN sr f ON f.session = 'R' AND f.series_id = g.series_id AND f.year = g.year AND f.round = g.round
                 AND f.driver_abbr = p.pick)
SELECT model, CAST(count(*) AS BIGINT) AS races, avg(hit) AS accuracy,
  avg(CASE WHEN pick IS NOT NULL THEN (win_prob - hit) * (win_prob - hit) END) AS brier,
  avg(CASE WHEN pick IS NOT NULL THEN abs(finish - 1) END) AS pos_mae
FROM rows GROUP BY model"""

SNAPSHOT_REPLAY = "WITH " + _PROBS + f""",
snap AS (
  SELECT DISTINCT ON ({_RACE}) {_RACE}, snapshot,
         json_extract_string(snapshot, '$.drivers[*]') AS drivers
  FROM proba_snapshots),
frozen AS (
  SELECT {_RACE}, snapshot, unnest(drivers) AS driver, generate_subscripts(drivers, 1) AS position FROM snap),
wide AS (
  SELECT {_RACE}, driver_abbr, max(win_prob) FILTER (WHERE model = 'gbt') AS gbt_prob,
         max(win_prob) FILTER (WHERE model = 'mlp') AS mlp_prob, min(entry_order) AS entry_order
  FROM pr GROUP BY ALL)
SELECT {_RACE}, driver, CAST(position AS INTEGER) AS position,
  TRY_CAST(json_extract(snapshot, '$.mlp_probs."' || driver || '"') AS DOUBLE) AS mlp_prob,
  TRY_CAST(json_extract(snapshot, '$.gbt_probs."' || driver || '"') AS DOUBLE) AS gbt_prob,
  'snapshot' AS source
FROM frozen
UNION ALL
SELECT w.series_id, w.year, w.round, w.driver_abbr, CAST(w.entry_order + 1 AS INTEGER), w.mlp_prob, w.gbt_prob, 'rescored'
FROM wide w WHERE NOT EXISTS (
  SELECT 1 FROM snap s WHERE s.series_id = w.series_id AND s.year = w.year AND s.round = w.round)"""

SQL = {
    "apply_temperature": APPLY_TEMPERATURE,
    "normalize_probs": NORMALIZE_PROBS,
    "top_pick": TOP_PICK,
    "ranked_table": RANKED_TABLE,
    "backtest": BACKTEST,
    "roc_auc": ROC_AUC,
    "holdout_evaluation": HOLDOUT_EVALUATION,
}
