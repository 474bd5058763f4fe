"""Driver and car strength from finishing orders.

In every race each driver finishes ahead of others or behind them. The chance of
finishing ahead grows with the strength of the driver times that of the team's
car; because drivers change teams and teams change drivers, the two can be told
apart.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

STRENGTH_SCHEMA = (
    "series_id int, year int, driver_abbr string, team string, "
    "driver_strength double, team_strength double, races bigint"
)


def ahead_pairs(race: np.ndarray, position: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers (ahead, behind) of every two classified finishers of a race."""
    def pairs() -> Iterator[tuple[np.ndarray, np.ndarray]]:
        order = np.argsort(race, kind="stable")
        for rows in np.split(order, np.flatnonzero(np.diff(race[order])) + 1):
            ahead, behind = np.nonzero(position[rows][:, None] < position[rows])  # false for missing positions
            yield rows[ahead], rows[behind]

    ahead, behind = zip(*pairs())
    return np.concatenate(ahead), np.concatenate(behind)


def fit_strengths(members: np.ndarray, ahead: np.ndarray, behind: np.ndarray, count: int) -> np.ndarray:
    """Logarithms of ``count`` strengths; row k has the strengths ``members[k]``.

    Newton steps on a strictly convex loss: the negative log-likelihood of all
    pairs plus half the squares of the logarithms. A step is halved until the
    loss falls.
    """
    which = np.hstack([members[ahead], members[behind]])
    sign = np.repeat([1.0, -1.0], members.shape[1])
    cells = (which[:, :, None] * count + which[:, None, :]).ravel()

    def loss(logs: np.ndarray) -> float:
        return np.logaddexp(0, -(logs[which] @ sign)).sum() + logs @ logs / 2

    logs = np.zeros(count)
    while True:
        behind_chance = 1 / (1 + np.exp(logs[which] @ sign))
        slope = logs - np.bincount(which.ravel(), np.outer(behind_chance, sign).ravel(), count)
        weight = behind_chance * (1 - behind_chance)
        curve = np.bincount(cells, (weight[:, None, None] * np.outer(sign, sign)).ravel(), count * count)
        step = np.linalg.solve(curve.reshape(count, count) + np.eye(count), slope)
        if np.abs(step).max(initial=0) < 1e-9:
            return logs - step
        size = 1.0
        while size > 1e-6 and loss(logs - size * step) > loss(logs):
            size /= 2
        logs = logs - size * step


def driver_team_strength(race_rows: DataFrame) -> DataFrame:
    """Strength of each driver over all years and of each team in each year.

    One row per season, driver and team, with the number of races. Series are
    fitted on their own, each in one task: its rows are bounded by its calendar
    and starting grids. Strengths average about 1; without any pair they are 1.
    """

    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["year", "round", "driver_abbr", "team"], ignore_index=True)
        driver, drivers = pd.factorize(rows["driver_abbr"])
        team = rows.groupby(["year", "team"], dropna=False).ngroup().to_numpy()
        members = np.column_stack([driver, team + len(drivers)])
        race = rows.groupby(["year", "round"]).ngroup().to_numpy()
        ahead, behind = ahead_pairs(race, rows["position"].to_numpy(float))
        strengths = np.exp(fit_strengths(members, ahead, behind, members.max() + 1))
        rows["driver_strength"], rows["team_strength"] = strengths[members].T
        keys = ["series_id", "year", "driver_abbr", "team", "driver_strength", "team_strength"]
        return rows.groupby(keys, dropna=False).size().reset_index(name="races")

    columns = ["series_id", "year", "round", "driver_abbr", "team", "position"]
    return race_rows.select(columns).groupBy("series_id").applyInPandas(fit, STRENGTH_SCHEMA)
