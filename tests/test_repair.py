"""Spellings, the repaired log and hero combinations on made-up rows."""

from __future__ import annotations

from collections import Counter
from itertools import combinations as subsets

from builders import ROSTER, export, game
from matchboard.operators.clean import normalize_log
from matchboard.operators.combinations import hero_combinations

KAI = ("Tank", "Kai")


def matches(spark, rows):
    return normalize_log(export(spark, rows), ROSTER)


def test_combinations_equal_all_subsets(spark):
    teams = [("Kai", "Lo", "Vex")] * 4 + [("Lo", "Kai", None)] * 3 + [("Vex", "Kai", "Kai")] * 2 + [("Lo", "Vex", " Lo ")] + [("lo", None, "Vex")]
    rows = [game("Win" if i % 3 else "Lose", **{f"p{j}": ("Tank", hero) for j, hero in enumerate(team, 1)}) for i, team in enumerate(teams)]
    rows += [game("Draw", p1=KAI, p2=("Tank", "Lo")), game(p1=(None, "Kai"), p2=("Tank", "Lo"))]
    games, wins = Counter(), Counter()
    for i, team in enumerate([*teams, None, ("Lo",)]):
        heroes = sorted({hero.strip() for hero in team or () if hero})
        for part in (part for size in range(1, 4) for part in subsets(heroes, size)):
            games[part] += 1
            wins[part] += i == len(teams) + 1 or i % 3 > 0
    rate = lambda part: wins[part] / games[part]
    expected = {(s, len(s), games[s], wins[s], rate(s), max(map(rate, subsets(s, len(s) - 1)))) for s in games if len(s) > 1 and games[s] >= 3}
    found = hero_combinations(matches(spark, rows), min_games=3)
    assert len(expected) == 4 and {(tuple(r[0]), *r[1:]) for r in found.collect()} == expected
    assert hero_combinations(matches(spark, rows[:1]).limit(0)).collect() == []
