"""The jobs under test, by query name (the library's own table of jobs)."""

from gridcast.plans import features, history, ledger, models, readiness, results, scoring, sessions
from gridcast.streaming import ledger_stream

JOBS = {
    "rolling_avg_finish": history.rolling_avg_finish,
    "rolling_win_rate": history.rolling_win_rate,
    "wet_win_share": history.wet_win_share,
    "wet_win_rate": history.wet_win_rate,
    "season_win_rate": history.season_win_rate,
    "starts_since_win": history.starts_since_win,
    "circuit_history": history.circuit_history,
    "driver_standings": history.driver_standings,
    "team_standings": history.team_standings,
    "first_team_standings": history.first_team_standings,
    "driver_form": history.driver_form,
    "last_n_starts": history.last_n_starts,
    "completed_events": sessions.completed_events,
    "race_winner": sessions.race_winner,
    "join_qualifying": sessions.join_qualifying,
    "join_sprint": sessions.join_sprint,
    "pole_gap": sessions.pole_gap,
    "qualifying_guard": sessions.qualifying_guard,
    "impute_grid": sessions.impute_grid,
    "impute_gap": sessions.impute_gap,
    "scan_sessions": sessions.scan_sessions,
    "duration_seconds": sessions.duration_seconds,
    "clean_laps": sessions.clean_laps,
    "lap_outlier_cut": sessions.lap_outlier_cut,
    "long_run_pace": sessions.long_run_pace,
    "best_lap_pace": sessions.best_lap_pace,
    "practice_pace": sessions.practice_pace,
    "weather_summary": sessions.weather_summary,
    "circuit_geometry": sessions.circuit_geometry,
    "circuit_lookup": sessions.circuit_lookup,
    "race_readiness": readiness.race_readiness,
    "circuit_features": sessions.circuit_features,
    "results_table": results.results_table,
    "scan_results_csv": results.scan_results_csv,
    "materialize_results": results.materialize_results,
    "ingest_summary": results.ingest_summary,
    "circuit_backfill": results.circuit_backfill,
    "qualifying_snapshot": results.qualifying_snapshot,
    "fit_vocabulary": features.fit_vocabulary,
    "encode_labels": features.encode_labels,
    "training_features": features.training_features,
    "live_features": features.live_features,
    "apply_temperature": scoring.apply_temperature,
    "normalize_probs": scoring.normalize_probs,
    "top_pick": scoring.top_pick,
    "ranked_table": scoring.ranked_table,
    "backtest": scoring.backtest,
    "roc_auc": scoring.roc_auc,
    "holdout_evaluation": scoring.holdout_evaluation,
    "fit_temperature": scoring.fit_temperature,
    "ledger_upsert": ledger.ledger_upsert,
    "scan_ledger": ledger.scan_ledger,
    "stream_ledger_upsert": ledger_stream.stream_ledger_upsert,
    "ledger_settle": ledger.ledger_settle,
    "pick_finish": ledger.pick_finish,
    "running_accuracy": ledger.running_accuracy,
    "running_brier": ledger.running_brier,
    "running_position_mae": ledger.running_position_mae,
    "scorecard": ledger.scorecard,
    "report_export": ledger.report_export,
    "recency_weights": models.recency_weights,
    "recency_oversample": models.recency_oversample,
    "stratified_split": models.stratified_split,
    "stratified_folds": models.stratified_folds,
    "standardize": models.standardize,
}
