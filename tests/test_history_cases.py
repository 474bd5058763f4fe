"""Hand-worked history and standings cases: four drivers over five races.

Cells are (finish, points). AAA and BBB drive for Red, CCC for Blue; in the
last race BBB moves to Blue and DDD makes a first start for Green.
"""

import pytest
from pyspark.sql import functions as F

from gridcast.operators import history as h

#        year round circuit wet   AAA        BBB        CCC          DDD
RACES = [
    (2020, 1, "Alpha", 0, (1, 25), (2, 18), (3, 15), None),
    (2023, 1, "Alpha", 1, (2, 18), (1, 25), (3, 15), None),
    (2024, 1, "Beta", 1, (1, 25), (2, 18), (3, 15), None),
    (2024, 2, "Alpha", 0, (2, 18), (1, 25), (None, 0), None),
    (2024, 3, "Alpha", 0, (2, 18), (3, 15), (1, 25), (4, 12)),
]


def _rows():
    out = []
    for year, rnd, circuit, wet, aaa, bbb, ccc, ddd in RACES:
        last = (year, rnd) == (2024, 3)
        for abbr, team, cell in (
            ("AAA", "Red", aaa),
            ("BBB", "Blue" if last else "Red", bbb),
            ("CCC", "Blue", ccc),
            ("DDD", "Green", ddd),
        ):
            if cell is None:
                continue
            pos, pts = cell
            out.append((1, year, rnd, abbr, team, None if pos is None else float(pos), float(pts), circuit, wet))
    return out


SCHEMA = (
    "series_id int, year int, round int, driver_abbr string, team string, position double, "
    "points double, circuit string, is_wet int"
)


@pytest.fixture(scope="module")
def starts(spark):
    return spark.createDataFrame(_rows(), SCHEMA)


def _last_race(df, *cols):
    rows = df.where((F.col("year") == 2024) & (F.col("round") == 3)).collect()
    return {r["driver_abbr"]: tuple(r[c] for c in cols) for r in rows}


def test_rolling_means_and_rates(starts):
    s = h.rolling_avg_finish(starts)
    s = h.rolling_win_rate(s)
    s = h.season_win_rate(s)
    s = h.starts_since_win(s)
    got = _last_race(
        s, "driver_avg_finish_l3", "driver_win_rate_l5", "driver_current_season_win_rate",
        "driver_races_since_last_win",
    )
    assert got["AAA"] == pytest.approx((5 / 3, 0.5, 0.5, 1))
    assert got["BBB"] == pytest.approx((4 / 3, 0.5, 0.5, 0))
    # CCC's missing finish keeps a place in the frame but is not averaged.
    assert got["CCC"] == pytest.approx((3.0, 0.0, 0.0, 50))
    assert got["DDD"][0] is None and got["DDD"][1] is None
    assert got["DDD"][2:] == (0.0, 50)


def test_wet_form_both_rules(starts):
    share = _last_race(h.wet_win_share(starts), "wet_win_share")
    rate = _last_race(h.wet_win_rate(starts), "driver_wet_win_rate")
    assert share["AAA"][0] == pytest.approx(0.25)
    assert share["BBB"][0] == pytest.approx(0.25)
    assert rate["AAA"][0] == pytest.approx(0.5)
    assert rate["BBB"][0] == pytest.approx(0.5)
    assert rate["DDD"][0] == 0.0


def test_circuit_history_skips_old_seasons(starts):
    got = _last_race(h.circuit_history(starts), "driver_best_finish_circuit", "driver_avg_finish_circuit")
    assert got["AAA"] == (2.0, 2.0)
    assert got["BBB"] == (1.0, 1.0)
    assert got["CCC"] == (3.0, 3.0)
    assert got["DDD"] == (None, None)


def test_driver_standings_tie_by_name(starts):
    got = _last_race(h.driver_standings(starts), "driver_champ_points", "driver_champ_pos")
    assert got == {"AAA": (43.0, 1), "BBB": (43.0, 2), "CCC": (15.0, 3), "DDD": (0.0, 20)}
    first = h.driver_standings(starts).where((F.col("year") == 2024) & (F.col("round") == 1)).collect()
    assert {(r["driver_champ_points"], r["driver_champ_pos"]) for r in first} == {(0.0, 10)}


def test_absent_driver_keeps_rank(starts):
    without = starts.where(~((F.col("driver_abbr") == "AAA") & (F.col("round") == 3) & (F.col("year") == 2024)))
    got = _last_race(h.driver_standings(without), "driver_champ_pos")
    assert got["BBB"] == (2,)


def test_team_standings_current_and_first_team(starts):
    got = _last_race(h.team_standings(starts), "constructor_champ_points", "constructor_champ_pos")
    assert got == {"AAA": (86.0, 1), "BBB": (15.0, 2), "CCC": (15.0, 2), "DDD": (0.0, 11)}
    targets = starts.where((F.col("year") == 2024) & (F.col("round") == 3)).select(
        "series_id", "year", "round", "driver_abbr"
    )
    history = starts.where(~((F.col("year") == 2024) & (F.col("round") == 3)))
    first = {r["driver_abbr"]: r for r in h.first_team_standings(history, targets).collect()}
    assert first["BBB"]["first_team"] == "Red"
    assert first["BBB"]["constructor_champ_points"] == 86.0
    assert first["BBB"]["constructor_champ_pos"] == 1
    assert first["DDD"]["first_team"] is None and first["DDD"]["constructor_champ_pos"] is None


def test_uncapped_drought(spark):
    rows = [(1, 2000 + i // 20, i % 20 + 1, "AAA", "Red", 1.0 if i == 0 else 5.0, 0.0, "X", 0) for i in range(62)]
    df = h.starts_since_win(spark.createDataFrame(rows, SCHEMA))
    last = df.orderBy(F.desc("year"), F.desc("round")).first()
    assert last["driver_races_since_last_win"] == 60


def test_as_of_history_matches_training_path(starts):
    """History as of each race, with the race itself as a target, equals the
    training-path values of the same race."""
    targets = starts.select("series_id", "year", "round", "driver_abbr", "circuit")
    asof = {
        (r["year"], r["round"], r["driver_abbr"]): r
        for r in h.history_as_of(starts, targets).collect()
    }
    s = h.circuit_history(h.starts_since_win(h.season_win_rate(h.wet_win_rate(h.rolling_win_rate(h.rolling_avg_finish(starts))))))
    cols = [
        "driver_avg_finish_l3", "driver_win_rate_l5", "driver_wet_win_rate", "driver_current_season_win_rate",
        "driver_races_since_last_win", "driver_best_finish_circuit", "driver_avg_finish_circuit",
    ]
    for r in s.collect():
        a = asof[(r["year"], r["round"], r["driver_abbr"])]
        for c in cols:
            assert a[c] == pytest.approx(r[c]), (c, r["year"], r["round"], r["driver_abbr"])
