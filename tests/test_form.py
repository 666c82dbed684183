"""Sessions, stretches of form, fair rankings and updated statistics on made-up games."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from builders import ROSTER, export, game
from matchboard.operators import form
from matchboard.operators.clean import normalize_log
from matchboard.operators.games import player_games
from matchboard.plans.updates import changed_rows, update_statistics
from matchboard.session import new_work_folder


def games(results: str, player="p1"):
    """One game a day: W for a win, L for a loss."""
    days = [dt.date(2025, 1, 1) + dt.timedelta(days=i) for i in range(len(results))]
    return [game("Win" if r == "W" else "Lose", date=str(day), **{player: ("Tank", "Kai")}) for r, day in zip(results, days)]


def played(spark, rows):
    return player_games(normalize_log(export(spark, rows), ROSTER))


def test_places_within_a_day(spark):
    hero = {"p1": ("Tank", "Kai")}
    rows = [
        dict(game("Lose", date="2025-01-03 20:14", **hero), match_id=None),
        dict(game("Win", **hero), match_id="9"),
        dict(game("Lose", **hero), match_id="5"),
        dict(game("Win", date="2025-01-04", **hero), match_id="1"),
        dict(game("Win", date=None, **hero), match_id="2"),
    ]
    got = {tuple(r) for r in form.play_sessions(played(spark, rows)).collect()}
    assert got == {("Ana", 1, 2, 1, 0.5), ("Ana", 2, 1, 1, 1.0), ("Ana", 3, 1, 0, 0.0)}


def best_and_worst(results: str):
    """First game, last game and surplus times all games of both stretches, by trying every one."""
    n, w = len(results), results.count("W")
    spans = [(i, j, n * results[i:j].count("W") - (j - i) * w) for i in range(n) for j in range(i + 1, n + 1)]
    choose = lambda sign: min(spans, key=lambda s: (-sign * s[2], s[1], s[1] - s[0]))
    return {kind: (i + 1, j, surplus) for kind, (i, j, surplus) in (("best", choose(1)), ("worst", choose(-1)))}


@pytest.mark.parametrize("results", ["WL", "LLWWLWWWLLLLWLWLWWLL", "WLWLWLWL", "LWWLLWWL", "L" * 30 + "W" + "L" * 5])
def test_stretches_equal_all_stretches(spark, results):
    rows = games(results) + games("WWWW", "p2")
    got = form.form_stretches(played(spark, rows)).collect()
    assert {r.player for r in got} == {"Ana"}
    assert {r.kind: (r.first_game, r.last_game, round(r.surplus * len(results))) for r in got} == best_and_worst(results)
    for r in got:
        assert (r.games, r.wins) == (r.last_game - r.first_game + 1, results[r.first_game - 1 : r.last_game].count("W"))
        assert (r.ended - r.started).days == r.games - 1


def test_stretches_never_gather_a_player_in_one_task(spark):
    results = "LLWWLWWWLLLLWLWLWWLL" * 20
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "4k")
    try:
        found = form.form_stretches(played(spark, games(results)))
        got = {r.kind: (r.first_game, r.last_game, round(r.surplus * len(results))) for r in found.collect()}
        plan = found._jdf.queryExecution().explainString(spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("simple"))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert got == best_and_worst(results)
    joins = [line for line in plan.splitlines() if "SortMergeJoin [player" in line]
    assert all("_block" in line for line in joins), joins


def test_fair_ranking(spark):
    rows = [game("Win" if i % 10 < wins else "Lose", p1=("Tank", hero)) for hero, wins, n in (("Kai", 9, 100), ("Lo", 2, 100), ("Vex", 9, 1)) for i in range(n)]
    rows += games("WWW", "p2")
    got = {(r.player, r.hero): r for r in form.fair_hero_ranking(played(spark, rows)).collect()}
    kai, lo, vex, ben = (got[k] for k in (("Ana", "Kai"), ("Ana", "Lo"), ("Ana", "Vex"), ("Ben", "Kai")))
    assert (kai.position, vex.position, lo.position) == (1, 2, 3)
    average = 111 / 201
    assert vex.winrate == 1 and average < vex.score < kai.score < kai.winrate and lo.winrate < lo.score < average
    assert (ben.score, ben.position) == (1.0, 1)


def test_repeated_rows_count_in_an_update(spark):
    log = normalize_log(export(spark, games("W")), ROSTER)
    root = new_work_folder(spark, "statistics")
    update_statistics(log, root)
    moved = update_statistics(log.unionAll(log).unionAll(log), root).where("dimension = 'total' and period = 'all'").collect()
    assert [tuple(r[8:]) for r in moved] == [(1, 0, 3, 0)]
    assert update_statistics(log.where(F.lit(False)), root).where("dimension = 'total' and period = 'all'").first().new_wins == 0


def test_only_counted_cells_make_a_changed_row(spark):
    log = normalize_log(export(spark, [game(p1=("Tank", "Kai")), game("Lose", p1=("Tank", None))]), ROSTER)
    assert changed_rows(log, log.withColumn("match_id", F.col("match_id") + 5)).collect() == []
    moved = changed_rows(log, log.withColumn("outcome", F.lit("Win"))).orderBy("sign").collect()
    assert [(r.sign, r.outcome, r.year, r.lineup[0].hero) for r in moved] == [(-1, "Lose", 2025, None), (1, "Win", 2025, None)]
