"""Golden cases for scanning and cleaning the export."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from builders import ROSTER, export, game
from matchboard.functions.dates import parse_played_at
from matchboard.functions.numbers import integral
from matchboard.functions.text import WHITESPACE, percent_label, season_label, strip
from matchboard.operators.clean import normalize_log
from matchboard.operators.games import decided, in_period, player_games


def one_column(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_null_spellings_are_exact(spark):
    raw = export(spark, [{"map_name": "N/A"}, {"map_name": " N/A"}, {"map_name": "nan"}, {"map_name": ""}])
    assert [r.map_name for r in raw.orderBy("sheet_row").collect()] == [None, " N/A", None, None]


def test_integral_ids(spark):
    values = ["12", " 12 ", "12.0", "12.5", "+7.", "x", "#REF!", None, "99999999999999999999999"]
    assert one_column(spark, values, integral) == [12, 12, 12, None, 7, None, None, None, None]


def test_play_dates(spark):
    values = ["2025-01-03", "3.1.2025", "03.01.2025", "2025-01-03 20:14", "1/3/2025", "2025-13-45", " 2025-01-03\t"]
    got = one_column(spark, values, parse_played_at)
    day = dt.datetime(2025, 1, 3)
    assert got == [day, day, day, dt.datetime(2025, 1, 3, 20, 14), None, None, day]


# Text made of letters, digits and every whitespace character Python strips.
ALPHABET = st.sampled_from(list("aZé.'-7 ") + list(WHITESPACE))


@settings(max_examples=30, deadline=None)
@given(st.lists(st.text(alphabet=ALPHABET, max_size=8), min_size=1, max_size=20))
def test_strip_matches_python(spark, values):
    assert one_column(spark, values, strip) == [v.strip() for v in values]


def test_percent_label_rounds_half_to_even(spark):
    df = spark.createDataFrame([(5, 8), (3, 8), (1, 8), (2, 3)], "w long, g long")
    got = [r[0] for r in df.select(percent_label("w", "g")).collect()]
    assert got == ["62%", "38%", "12%", "67%"]


def test_season_label(spark):
    assert one_column(spark, ["Season 12", "S3", "Preseason", "season 4b5"], season_label) == [
        "Season 12",
        "Season 3",
        "Preseason",
        "Season 4",
    ]


def test_lineup_keeps_cells_as_typed(spark):
    raw = export(spark, [game(p1=(" Striker", "not present"), p2=("not present", "not present"))])
    row = normalize_log(raw, ROSTER).first()
    assert [tuple(e) for e in row.lineup] == [
        ("Ana", " Striker", "not present"),
        ("Ben", "not present", "not present"),
        ("Cy", None, None),
    ]


def test_presence_rules_for_statistics(spark):
    rows = [
        game(p1=("Striker", " Vex "), p2=("not present", "Vex"), p3=(None, "Vex")),
        game(p1=("Support", "not present"), p2=("Support", "  "), p3=("Flex", "\tMend")),
        game(outcome="Win ", p1=("Striker", "Vex")),
        game(outcome="Draw", p1=("Striker", "Vex")),
    ]
    games = player_games(normalize_log(export(spark, rows), ROSTER))
    got = sorted((r.sheet_row, r.player, r.role, r.hero) for r in games.collect())
    assert got == [(1, "Ana", "Striker", "Vex"), (2, "Ana", "Support", "not present"), (2, "Cy", "Flex", "Mend")]


def test_decided_is_exact(spark):
    rows = [game(outcome=o) for o in ["Win", "Lose", "Win ", "win", "Loss", "Draw", None]]
    assert decided(normalize_log(export(spark, rows), ROSTER)).count() == 2


def test_period_filter(spark):
    rows = [
        {"season": "Season 2", "year": "2025", "month": "March"},
        {"season": "Season 3", "year": "2025", "month": "Mar"},
        {"season": None, "year": "2024", "month": "March"},
        {"season": "Season 2", "year": None, "month": None},
    ]
    matches = normalize_log(export(spark, rows), ROSTER)

    def rows_of(df):
        return sorted(r.sheet_row for r in df.collect())

    assert rows_of(in_period(matches, season="Season 2", year=2024)) == [1, 4]
    assert rows_of(in_period(matches, season="", year=2025, month="March")) == [1]
    assert rows_of(in_period(matches, month="March")) == [1, 3]
    assert rows_of(in_period(matches)) == [1, 2, 3, 4]
