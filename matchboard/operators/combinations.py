"""Hero combinations that a team plays often, found level by level.

A combination can only be frequent if all combinations with one hero less are. Matches
are first counted by their set of heroes. Every round builds, within each of these sets, the
larger combinations whose parts are all frequent, counts them and keeps the frequent ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchboard.functions.text import key
from matchboard.operators.games import ABSENT, WIN, decided
from matchboard.plans.ordered import materialize


def lineup_counts(matches: DataFrame) -> DataFrame:
    """Decided matches and wins by the distinct heroes of the players who took part, in code-point order."""
    played = F.filter("lineup", lambda p: p["role"].isNotNull() & (p["role"] != ABSENT) & key(p["hero"]).isNotNull())
    heroes = F.array_sort(F.array_distinct(F.transform(played, lambda p: key(p["hero"]))))
    rows = decided(matches).select(heroes.alias("team"), (F.col("outcome") == WIN).cast("long").alias("won"))
    return rows.where(F.size("team") > 0).groupBy("team").agg(F.count("*").alias("games"), F.sum("won").alias("wins"))


def _parts(heroes: Column) -> Column:
    """The sets left when one hero is taken out."""
    return F.transform(heroes, lambda hero: F.array_remove(heroes, hero))


def _larger(team: Column, held: Column) -> Column:
    """Sets of one hero more than those in ``held`` that ``team`` contains and whose parts are all in ``held``."""
    grown = F.flatten(F.transform(held, lambda s: F.transform(F.filter(team, lambda h: h > F.element_at(s, -1)), lambda h: F.array_append(s, h))))
    return F.filter(grown, lambda s: F.forall(_parts(s), lambda part: F.array_contains(held, part)))


def hero_combinations(matches: DataFrame, min_games: int = 5) -> DataFrame:
    """Games, wins and win rate of every set of two or more heroes played together in ``min_games`` matches.

    ``best_part`` is the highest win rate among the sets left when one hero is taken out. A hero
    played by two players counts once; which player has which hero doesn't matter.
    """
    teams = materialize(lineup_counts(matches), "teams")
    sets = teams.select("*", F.explode(F.transform("team", lambda hero: F.array(hero))).alias("heroes"))
    smaller, found = None, None
    while True:
        counts = sets.groupBy("heroes").agg(F.sum("games").alias("games"), F.sum("wins").alias("wins")).where(F.col("games") >= min_games)
        frequent = materialize(counts.withColumn("winrate", F.col("wins") / F.col("games")), "combinations")
        if smaller is not None:
            parts = frequent.select("heroes", F.explode(_parts(F.col("heroes"))).alias("part"))
            rates = smaller.select(F.col("heroes").alias("part"), F.col("winrate").alias("rate"))
            best = parts.join(rates, "part").groupBy("heroes").agg(F.max("rate").alias("best_part"))
            level = frequent.join(best, "heroes").select("heroes", F.size("heroes").alias("size"), "games", "wins", "winrate", "best_part")
            found = level if found is None else found.unionByName(level)
        if smaller is not None and frequent.isEmpty():
            return found
        held = sets.join(frequent.select("heroes"), "heroes").groupBy("team", "games", "wins").agg(F.collect_list("heroes").alias("held"))
        sets = materialize(held.select("team", "games", "wins", F.explode(_larger(F.col("team"), F.col("held"))).alias("heroes")), "candidates")
        smaller = frequent
