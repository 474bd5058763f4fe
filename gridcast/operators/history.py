"""Point-in-time driver history: form, win rates, circuit record, standings.

A *start* is one race entry of a driver: columns ``series_id, year, round,
driver_abbr`` plus ``position`` (finish, nullable) and, where needed,
``points``, ``team``, ``circuit`` and ``is_wet``. A driver is
``(series_id, driver_abbr)`` and starts are ordered by ``(year, round)``
across seasons. Every feature uses strictly earlier starts only.

Everything is a window partitioned by driver (or by driver and season), so
Catalyst sorts each driver's career once and evaluates the frames in a single
pass; the inequality self-joins of a row-by-row implementation never appear.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridcast import RACE

DRIVER = ["series_id", "driver_abbr"]
def w_drv() -> Window:
    """Each driver's starts in (year, round) order, across seasons."""
    return Window.partitionBy(*DRIVER).orderBy("year", "round")


def past() -> Window:
    """All of the driver's strictly earlier starts."""
    return w_drv().rowsBetween(Window.unboundedPreceding, -1)

NEVER_WON = 50


def win_flag() -> Column:
    """1.0 for a win (position 1), else 0.0; a missing finish is not a win."""
    return F.when(F.col("position") == 1, 1.0).otherwise(0.0)


def rolling_avg_finish(starts: DataFrame, n: int = 3) -> DataFrame:
    """Mean of the non-null finishes among the previous ``n`` starts."""
    return starts.withColumn(
        "driver_avg_finish_l3", F.avg("position").over(w_drv().rowsBetween(-n, -1))
    )


def rolling_win_rate(starts: DataFrame, n: int = 5) -> DataFrame:
    """Share of wins in the previous ``n`` starts; null at the first start."""
    return starts.withColumn(
        "driver_win_rate_l5", F.avg(win_flag()).over(w_drv().rowsBetween(-n, -1))
    )


def wet_win_share(starts: DataFrame, n: int = 10) -> DataFrame:
    """Training-path wet form: share of the previous ``n`` starts (any
    weather) that were wet and won."""
    wet_win = win_flag() * F.coalesce(F.col("is_wet"), F.lit(0))
    return starts.withColumn(
        "wet_win_share", F.avg(wet_win).over(w_drv().rowsBetween(-n, -1))
    )


def wet_win_rate(starts: DataFrame, n: int = 10) -> DataFrame:
    """Win rate over the previous ``n`` wet starts; 0 when there is none.

    Wet starts form their own frame (a sub-partition of the driver, so no
    extra shuffle); the rate after each wet start is carried forward to later
    starts with ``last(..., ignorenulls)``.
    """
    wet = F.coalesce(F.col("is_wet"), F.lit(0)) == 1
    w_wet = (
        Window.partitionBy(*DRIVER, wet)
        .orderBy("year", "round")
        .rowsBetween(-(n - 1), 0)
    )
    after = F.when(wet, F.avg(win_flag()).over(w_wet))
    return (
        starts.withColumn("_wet_after", after)
        .withColumn(
            "driver_wet_win_rate",
            F.coalesce(F.last("_wet_after", ignorenulls=True).over(past()), F.lit(0.0)),
        )
        .drop("_wet_after")
    )


def season_win_rate(starts: DataFrame) -> DataFrame:
    """Win rate over earlier starts of the same season; 0 at the first."""
    w = (
        Window.partitionBy(*DRIVER, "year")
        .orderBy("round")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return starts.withColumn(
        "driver_current_season_win_rate",
        F.coalesce(F.avg(win_flag()).over(w), F.lit(0.0)),
    )


def starts_since_win(starts: DataFrame, never: int = NEVER_WON) -> DataFrame:
    """Starts strictly between the latest earlier win and this start.

    0 straight after a win; ``never`` (50) when no earlier start is a win.
    Not capped: 60 winless starts after a win give 60.
    """
    n = F.row_number().over(w_drv())
    return (
        starts.withColumn("_n", n)
        .withColumn(
            "_last_win",
            F.max(F.when(F.col("position") == 1, F.col("_n"))).over(past()),
        )
        .withColumn(
            "driver_races_since_last_win",
            F.coalesce(
                F.col("_n") - 1 - F.col("_last_win"), F.lit(never)
            ).cast("int"),
        )
        .drop("_n", "_last_win")
    )


def circuit_history(
    starts: DataFrame, seasons_back: int = 3, tie_break: str | None = None
) -> DataFrame:
    """Best and mean finish at this circuit over earlier starts with
    ``year >= this year - seasons_back``, earlier rounds of this year included.

    Two frames of one driver-and-circuit partition: whole earlier seasons by a
    range on year, and the earlier rounds of this season by rows.
    """
    key = [*DRIVER, "circuit"]
    w_years = Window.partitionBy(*key).orderBy("year").rangeBetween(-seasons_back, -1)
    order = ["round"] + ([tie_break] if tie_break else [])
    w_season = (
        Window.partitionBy(*key, "year")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    pos = F.col("position")
    cnt = F.count(pos).over(w_years) + F.count(pos).over(w_season)
    total = F.coalesce(F.sum(pos).over(w_years), F.lit(0.0)) + F.coalesce(
        F.sum(pos).over(w_season), F.lit(0.0)
    )
    best = F.least(F.min(pos).over(w_years), F.min(pos).over(w_season))
    known = F.col("circuit").isNotNull()
    return starts.withColumns(
        {
            "driver_best_finish_circuit": F.when(known, best),
            "driver_avg_finish_circuit": F.when(known & (cnt > 0), total / cnt),
        }
    )


def last_n_starts(starts: DataFrame, n: int = 3) -> DataFrame:
    """Each driver's ``n`` latest starts; ``recency`` 1 is the latest."""
    w = Window.partitionBy(*DRIVER).orderBy(F.desc("year"), F.desc("round"))
    return (
        starts.withColumn("recency", F.row_number().over(w))
        .where(F.col("recency") <= n)
    )


# ----------------------------------------------------------------- standings


def standings_before(
    contributions: DataFrame, query_races: DataFrame, entity: str
) -> DataFrame:
    """Championship table of each query race as it stood before the race.

    ``contributions``: one row per (race, entity) with ``points``.
    ``query_races``: the races (series_id, year, round) to rank before.

    Every entity with a contribution in an earlier round of the season is
    ranked, including those absent from the query race: points descending,
    then the entity name ascending, 1..n without shared ranks.

    The query races are merged into each entity's season as rows that
    contribute nothing and sort before a contribution of the same round, so a
    running sum over the entity's season gives its points strictly before.
    """
    season = ["series_id", "year"]
    first = contributions.groupBy(*season, entity).agg(F.min("round").alias("_first"))
    grid = (
        query_races.select(*RACE)
        .join(first, season)
        .where(F.col("_first") < F.col("round"))
        .select(*RACE, entity, F.lit(None).cast("double").alias("points"), F.lit(0).alias("_kind"))
    )
    contrib = contributions.select(*RACE, entity, "points", F.lit(1).alias("_kind"))
    w_run = (
        Window.partitionBy(*season, entity)
        .orderBy("round", "_kind")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    w_rank = Window.partitionBy(*RACE).orderBy(F.desc("champ_points"), F.asc(entity))
    return (
        grid.unionByName(contrib)
        .withColumn("champ_points", F.coalesce(F.sum("points").over(w_run), F.lit(0.0)))
        .where(F.col("_kind") == 0)
        .withColumn("champ_pos", F.row_number().over(w_rank))
        .select(*RACE, entity, "champ_points", "champ_pos")
    )


def _season_opened(contributions: DataFrame) -> DataFrame:
    """First round with a contribution, per series and season."""
    return contributions.groupBy("series_id", "year").agg(
        F.min("round").alias("_season_first")
    )


def driver_standings(
    starts: DataFrame,
    first_round_pos: int = 10,
    new_driver_pos: int = 20,
    targets: DataFrame | None = None,
) -> DataFrame:
    """Drivers' points and position going into each start.

    At the first round of a season every driver gets ``first_round_pos`` and
    0 points; a driver with no earlier start that season ``new_driver_pos``.
    With ``targets`` (entrants of races to come, or chosen races) the
    standings are those before each target race, from ``starts`` only.
    """
    targets = starts if targets is None else targets
    contrib = starts.select(*RACE, "driver_abbr", "points")
    table = standings_before(contrib, targets.select(*RACE).distinct(), "driver_abbr")
    opened = _season_opened(contrib)
    is_first = F.col("_season_first").isNull() | (F.col("round") <= F.col("_season_first"))
    return (
        targets.join(table, RACE + ["driver_abbr"], "left")
        .join(opened, ["series_id", "year"], "left")
        .withColumns(
            {
                "driver_champ_points": F.when(is_first, 0.0).otherwise(
                    F.coalesce("champ_points", F.lit(0.0))
                ),
                "driver_champ_pos": F.when(is_first, first_round_pos)
                .otherwise(F.coalesce("champ_pos", F.lit(new_driver_pos)))
                .cast("int"),
            }
        )
        .drop("champ_points", "champ_pos", "_season_first")
    )


def team_standings(
    starts: DataFrame, first_round_pos: int = 5, new_team_pos: int = 11
) -> DataFrame:
    """Constructors' points and position going into each start, through the
    team of that start. Points stay with the team that scored them, and the
    result keeps one row per start (never one per teammate)."""
    contrib = starts.groupBy(*RACE, "team").agg(F.sum("points").alias("points"))
    table = standings_before(contrib, starts.select(*RACE).distinct(), "team")
    opened = _season_opened(contrib)
    is_first = F.col("_season_first").isNull() | (F.col("round") <= F.col("_season_first"))
    return (
        starts.join(table, RACE + ["team"], "left")
        .join(opened, ["series_id", "year"], "left")
        .withColumns(
            {
                "constructor_champ_points": F.when(is_first, 0.0).otherwise(
                    F.coalesce("champ_points", F.lit(0.0))
                ),
                "constructor_champ_pos": F.when(is_first, first_round_pos)
                .otherwise(F.coalesce("champ_pos", F.lit(new_team_pos)))
                .cast("int"),
            }
        )
        .drop("champ_points", "champ_pos", "_season_first")
    )


def first_team_standings(starts: DataFrame, targets: DataFrame) -> DataFrame:
    """Live-path team standings, through the driver's *first* team of the season.

    ``targets``: (series_id, year, round, driver_abbr) entrants to enrich.
    first_team is the team of the driver's earliest start of the same season
    before the target round; a driver without one gets nulls.
    """
    season_drv = ["series_id", "year", "driver_abbr"]
    t = targets.select(*RACE, "driver_abbr", F.lit(None).cast("string").alias("team"), F.lit(0).alias("_kind"))
    s = starts.select(*RACE, "driver_abbr", "team", F.lit(1).alias("_kind"))
    w = (
        Window.partitionBy(*season_drv)
        .orderBy("round", "_kind")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    with_first = (
        t.unionByName(s)
        .withColumn("first_team", F.first("team", ignorenulls=True).over(w))
        .where(F.col("_kind") == 0)
        .select(*RACE, "driver_abbr", "first_team")
    )
    contrib = starts.groupBy(*RACE, "team").agg(F.sum("points").alias("points"))
    table = standings_before(contrib, targets.select(*RACE).distinct(), "team")
    table = table.withColumnRenamed("team", "first_team")
    return with_first.join(table, RACE + ["first_team"], "left").select(
        *RACE,
        "driver_abbr",
        "first_team",
        F.col("champ_points").alias("constructor_champ_points"),
        F.col("champ_pos").cast("int").alias("constructor_champ_pos"),
    )


# ------------------------------------------------------------- as-of history


def history_as_of(
    history: DataFrame,
    targets: DataFrame,
    *,
    last_finishes: int = 3,
    last_wins: int = 5,
    last_wet: int = 10,
    seasons_back: int = 3,
    never: int = NEVER_WON,
) -> DataFrame:
    """Driver history of each target entrant as it stood strictly before the
    target race, for many target races at once.

    ``history``: starts with ``position``, ``points``, ``circuit``, ``is_wet``.
    ``targets``: ``series_id, year, round, driver_abbr, circuit``.

    The state after each history start (rolling means, last win, season
    tally, wet form) is computed on history alone; targets are then merged
    into each driver's sequence, sorting before a history row of the same
    race, and take the last state before them. Targets therefore never take
    frame places from each other, and a finished target race never sees its
    own result.
    """
    win = win_flag()
    wet = F.coalesce(F.col("is_wet"), F.lit(0)) == 1
    w_wet = Window.partitionBy(*DRIVER, wet).orderBy("year", "round").rowsBetween(-(last_wet - 1), 0)
    w_season = (
        Window.partitionBy(*DRIVER, "year").orderBy("round").rowsBetween(Window.unboundedPreceding, 0)
    )
    upto = w_drv().rowsBetween(Window.unboundedPreceding, 0)
    h = history.withColumns(
        {
            "_a": F.avg("position").over(w_drv().rowsBetween(-(last_finishes - 1), 0)),
            "_w": F.avg(win).over(w_drv().rowsBetween(-(last_wins - 1), 0)),
            "_n": F.row_number().over(w_drv()),
            "_sw": F.sum(win).over(w_season),
            "_sn": F.count(F.lit(1)).over(w_season),
            "_wet_after": F.when(wet, F.avg(win).over(w_wet)),
        }
    ).withColumn("_lw", F.max(F.when(F.col("position") == 1, F.col("_n"))).over(upto))
    state = F.struct(
        F.col("_a").alias("a"), F.col("_w").alias("w"), F.col("_n").alias("n"),
        F.col("_lw").alias("lw"), F.col("year").alias("y"), F.col("_sw").alias("sw"),
        F.col("_sn").alias("sn"),
    )
    h_rows = h.select(*RACE, "driver_abbr", "circuit", "position", state.alias("_state"), "_wet_after", F.lit(1).alias("_kind"))
    t_rows = targets.select(
        *RACE, "driver_abbr", "circuit",
        F.lit(None).cast("double").alias("position"),
        F.lit(None).cast(h_rows.schema["_state"].dataType).alias("_state"),
        F.lit(None).cast("double").alias("_wet_after"),
        F.lit(0).alias("_kind"),
    )
    before = Window.partitionBy(*DRIVER).orderBy("year", "round", "_kind").rowsBetween(
        Window.unboundedPreceding, -1
    )
    merged = t_rows.unionByName(h_rows).withColumns(
        {
            "_prev": F.last("_state", ignorenulls=True).over(before),
            "_prev_wet": F.last("_wet_after", ignorenulls=True).over(before),
        }
    )
    merged = circuit_history(merged, seasons_back, tie_break="_kind")
    p = F.col("_prev")
    return merged.where(F.col("_kind") == 0).select(
        *RACE,
        "driver_abbr",
        p["a"].alias("driver_avg_finish_l3"),
        p["w"].alias("driver_win_rate_l5"),
        F.coalesce(F.col("_prev_wet"), F.lit(0.0)).alias("driver_wet_win_rate"),
        F.when(p["y"] == F.col("year"), p["sw"] / p["sn"]).otherwise(0.0).alias(
            "driver_current_season_win_rate"
        ),
        F.coalesce(p["n"] - p["lw"], F.lit(never)).cast("int").alias("driver_races_since_last_win"),
        "driver_best_finish_circuit",
        "driver_avg_finish_circuit",
    )
