import numpy as np

from gridcast.operators.strength import driver_team_strength
from gridcast.plans import history

SCHEMA = "series_id int, year int, round int, driver_abbr string, team string, position double"


def slopes(rows, found):
    """Slope of the loss by each logarithm, pair by pair; zero at its only minimum."""
    driver = {r["driver_abbr"]: np.log(r["driver_strength"]) for r in found}
    team = {(r["year"], r["team"]): np.log(r["team_strength"]) for r in found}
    slope = driver | team
    for a in rows:
        for b in rows:
            if a[1:3] == b[1:3] and a[5] is not None and b[5] is not None and a[5] < b[5]:
                lead = driver[a[3]] + team[a[1], a[4]] - driver[b[3]] - team[b[1], b[4]]
                miss = 1 / (1 + np.exp(lead))
                for sign, row in ((-1, a), (1, b)):
                    slope[row[3]] += sign * miss
                    slope[row[1], row[4]] += sign * miss
    return slope


def test_strengths_are_at_the_minimum(spark):
    # Made-up results: ties, missing positions, a change of team and a driver without any pair.
    rows = [(1, 2020 + y, r, d, t if y == 0 else t[::-1], p) for y in (0, 1) for r in (1, 2) for d, t, p in
            [("AAA", "xy", 1.0 + r), ("BBB", "yx", 2.0), ("CCC", "xy", 2.0 * r), ("DDD", "zz", None)]]
    rows.append((2, 2020, 1, "AAA", "solo", 1.0))
    found = driver_team_strength(spark.createDataFrame(rows[::-1], SCHEMA)).collect()
    first = [r for r in found if r["series_id"] == 1]
    assert max(abs(v) for v in slopes([r for r in rows if r[0] == 1], first).values()) < 1e-6
    assert all(r["races"] == 2 for r in first) and len(first) == 8
    alone = [r for r in found if r["series_id"] == 2 or r["driver_abbr"] == "DDD"]
    assert all(r["driver_strength"] == r["team_strength"] == 1 for r in alone)
    assert driver_team_strength(spark.createDataFrame([], SCHEMA)).count() == 0


def test_every_season_of_every_driver(spark, sf001):
    found = history.driver_team_strength(spark, sf001).toPandas()
    assert not found.duplicated(["series_id", "year", "driver_abbr", "team"]).any()
    assert (found[["driver_strength", "team_strength"]] > 0).all().all()
    assert found.groupby(["series_id", "driver_abbr"])["driver_strength"].nunique().max() == 1
