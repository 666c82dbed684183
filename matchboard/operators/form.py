"""How results change within an evening, the best and worst stretch of form, and fair hero rankings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchboard.operators.games import WIN
from matchboard.operators.rates import keyed, rate_table
from matchboard.operators.trends import play_order
from matchboard.plans.ordered import BLOCK, in_blocks, materialize, running


def play_sessions(games: DataFrame) -> DataFrame:
    """Each player's win rate by place within a day: their first game of the day, their second, and so on.

    The games of a day are in match id order, then sheet row order. A day with very many
    games is numbered in blocks, like every order-based statistic.
    """
    dated = games.where(F.col("played_at").isNotNull()).select(
        "player", F.to_date("played_at").alias("day"), "match_id", "sheet_row", (F.col("outcome") == WIN).cast("long").alias("won")
    )
    placed = running(dated, ["player", "day"], [F.col("match_id").asc_nulls_last(), F.col("sheet_row").asc()], "place")
    counted = placed.groupBy("player", "place").agg(F.count("*").alias("games"), F.sum("won").alias("wins"))
    return counted.withColumn("winrate", F.col("wins") / F.col("games"))


def form_stretches(games: DataFrame) -> DataFrame:
    """Each player's run of games furthest above (``best``) and below (``worst``) their own average.

    With W wins in N games, let a player's level rise by N - W at a win and fall by W at a loss. A
    stretch's surplus of wins is then its rise of the level, divided by N; both are whole numbers, so
    surpluses are compared exactly. The best stretch that ends at a game starts at the lowest level
    before it. Every block of games finds its own best stretch, its lowest level and its first highest one;
    a stretch over several blocks joins the lowest level of earlier blocks to the highest of its last block.
    Of equal stretches the one that ends first counts, then the shortest. Players
    with only wins or only losses have none.
    """
    won = (F.col("outcome") == WIN).cast("bigint")
    dated = games.where(F.col("played_at").isNotNull()).select("player", "sheet_row", "match_id", "played_at", won.alias("won"))
    placed = in_blocks(dated, ["player"], play_order())
    totals = placed.groupBy("player").agg(F.count("*").alias("all_games"), F.sum("won").alias("all_wins"))
    # Written first, the totals have a known size: a row for each player is broadcast, and no player's games meet in one task.
    mixed = materialize(totals.where("all_wins > 0 and all_wins < all_games"), "player-totals")
    played = running(placed, ["player"], play_order(), "game_num", {"wins": F.col("won")}, keep_block=True).join(mixed, "player")

    whole = lambda c: c.cast("decimal(19,0)")
    level = lambda wins, count: whole(F.col("all_games")) * whole(wins) - whole(F.col("all_wins")) * whole(count)
    wins_before, games_before = F.col("wins") - F.col("won"), F.col("game_num") - 1
    # The latest of equal starts gives the shortest stretch, so it sorts first among lowest and last among highest.
    start = lambda sign: F.struct(
        level(wins_before, games_before).alias("level"), (F.col("game_num") * sign).alias("order"), "game_num", "played_at", wins_before.alias("wins")
    )
    # The first of equal ends sorts first among highest (sign 1) and among lowest (sign -1).
    end = lambda sign: F.struct((F.col("level") * -sign).alias("order"), "game_num", "played_at", "wins", "level")
    levels = played.select("player", "match_id", "sheet_row", BLOCK, "all_games", "game_num", "played_at", "wins", level(F.col("wins"), F.col("game_num")).alias("level"), start(-1).alias("low"), start(1).alias("high"))

    def stretch(kind: str, first: Column, last: Column, sign: int) -> Column:
        gain = last["level"] - first["level"]
        found = F.struct(
            F.lit(kind).alias("kind"), (gain * -sign).alias("rank"), last["game_num"].alias("last_game"), (-first["game_num"]).alias("shortest"),
            first["game_num"].alias("first_game"), first["played_at"].alias("started"), last["played_at"].alias("ended"),
            (last["wins"] - first["wins"]).alias("wins"), (gain.cast("double") / F.col("all_games")).alias("surplus"),
        )
        return F.when(first.isNotNull(), found)

    # The games were numbered in this order, so they need not be sorted again.
    in_block = Window.partitionBy("player", BLOCK).orderBy(*play_order()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = Window.partitionBy("player").orderBy(BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    ends = levels.withColumns({"low": F.min("low").over(in_block), "high": F.max("high").over(in_block)})
    blocks = ends.groupBy("player", BLOCK).agg(
        F.max("all_games").alias("all_games"),
        F.min(stretch("best", F.col("low"), end(1), 1)).alias("best"), F.min(stretch("worst", F.col("high"), end(-1), -1)).alias("worst"),
        F.min("low").alias("low"), F.max("high").alias("high"), F.min(end(1)).alias("top"), F.min(end(-1)).alias("bottom"),
    )
    handed = blocks.withColumn("low_before", F.min("low").over(earlier)).withColumn("high_before", F.max("high").over(earlier))
    across = stretch("best", F.col("low_before"), F.col("top"), 1), stretch("worst", F.col("high_before"), F.col("bottom"), -1)
    found = handed.select("player", F.explode(F.array_compact(F.array("best", "worst", *across))).alias("stretch"))
    best = found.groupBy("player", "stretch.kind").agg(F.min("stretch").alias("stretch"))
    length = F.col("stretch.last_game") - F.col("stretch.first_game") + 1
    return best.select("player", "kind", "stretch.first_game", "stretch.last_game", "stretch.started", "stretch.ended", length.alias("games"), "stretch.wins", "stretch.surplus")


def fair_hero_ranking(games: DataFrame) -> DataFrame:
    """Every hero of a player ranked by a win rate drawn towards the player's average the fewer games there are.

    How far depends on how much the player's heroes differ beyond chance: the variance between
    heroes is estimated from the grouped counts (a method-of-moments estimate with weights n), and a
    hero with n games keeps the share n * between / (n * between + chance) of its distance from the average.
    """
    heroes = rate_table(keyed(games, "hero"), ["player", "hero"])
    player = Window.partitionBy("player")  # over counts: one row for each hero
    n, average = F.col("games"), F.col("average")
    known = heroes.withColumn("average", F.sum("wins").over(player) / F.sum("games").over(player))
    spread = known.select(
        "*", F.count("*").over(player).alias("heroes"), F.sum("games").over(player).alias("all_games"), (average * (1 - average)).alias("chance"),
        F.sum(n * F.pow(F.col("winrate") - average, 2)).over(player).alias("apart"), F.sum(n.cast("double") * n).over(player).alias("squares"),
    )
    beyond = (F.col("apart") - (F.col("heroes") - 1) * F.col("chance")) / (F.col("all_games") - F.col("squares") / F.col("all_games"))
    between = spread.withColumn("between", F.when(F.col("heroes") > 1, F.greatest(beyond, F.lit(0.0))).otherwise(0.0))
    kept = n * F.col("between") / (n * F.col("between") + F.col("chance"))
    score = F.when(F.col("between") > 0, average + (F.col("winrate") - average) * kept).otherwise(average)
    scored = between.withColumn("score", F.round(score, 9))
    position = F.rank().over(player.orderBy(F.col("score").desc())).cast("bigint").alias("position")
    return scored.select("player", "hero", "games", "wins", "winrate", "score", position)
