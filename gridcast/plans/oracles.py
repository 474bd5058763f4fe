"""All DuckDB statements of the queries, by query name."""

from __future__ import annotations

from gridcast.plans import history_sql, ledger_sql, results_sql, scoring_sql, sessions_sql


def statements() -> dict[str, str]:
    out: dict[str, str] = {}
    for module in (history_sql, sessions_sql, results_sql, scoring_sql, ledger_sql):
        out.update(module.SQL)
    return out
