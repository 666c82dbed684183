"""Sheets with other column orders and more players than usual. All rows are made up for the test."""

import pytest
from pyspark.sql import functions as F

from builders import ROSTER, export, game
from matchboard.operators.clean import normalize_log
from matchboard.operators.quality import write_quarantine
from matchboard.plans.sheets import import_sheet
from matchboard.session import new_work_folder
from matchboard.sources.match_log import RosterEntry, log_schema, read_match_log


def test_csv_columns_are_found_by_header(spark):
    path = new_work_folder(spark, "sheet")
    rows = [("Dock", "12", "1", "Win"), ("N/A", "13", "2", "Lose")]
    spark.createDataFrame(rows, ["Map", "match_id", "sheet_row", "win_lose"]).write.option("header", True).csv(path)
    log = read_match_log(spark, path, "csv", headers={"Map": "map_name"}).orderBy("sheet_row").collect()
    assert [(r.sheet_row, r.match_id, r.map_name, r.win_lose, r.season) for r in log] == [(1, "12", "Dock", "Win", None), (2, "13", None, "Lose", None)]


def test_roster_may_name_more_columns_than_declared(spark):
    path = new_work_folder(spark, "wide")
    spark.createDataFrame([(1, "Win", "Support", "Vex")], "sheet_row long, win_lose string, p7_role string, p7_hero string").write.parquet(path)
    roster = [RosterEntry("Ana", 1, "p7_role", "p7_hero")]
    match = normalize_log(read_match_log(spark, path, schema=log_schema(roster)), roster).first()
    assert [tuple(p) for p in match.lineup] == [("Ana", "Support", "Vex")]


def sheet(spark, text: str) -> str:
    path = new_work_folder(spark, "sheet")
    spark.createDataFrame([(text,)], "value string").coalesce(1).write.option("lineSep", "\n").text(path)
    return path


def test_sheet_is_imported_by_header(spark):
    # A made-up sheet: padded headers, a column nobody knows, quotes, commas and a line break in cells.
    text = 'Ben Hero, Map ,Weather,Date,Win Lose,Ana Role,Ana Hero\n" Vex ","Dock, ""old""",dry,1/3/2025,Win,Tank,"K\nai"\n,N/A,,2025-02-01,Lose,,\n'
    rows = import_sheet(spark, sheet(spark, text), ["Ana", "Ben", "Cy"], date_formats=["M/d/yyyy"]).orderBy("sheet_row").collect()
    assert [(r.sheet_row, str(r.played_at), r.map_name, r.outcome, r.match_id, r.side) for r in rows] == [
        (1, "2025-01-03 00:00:00", 'Dock, "old"', "Win", None, None),
        (2, "2025-02-01 00:00:00", None, "Lose", None, None),
    ]
    assert [tuple(p) for p in rows[0].lineup] == [("Ana", "Tank", "K\nai"), ("Ben", None, " Vex "), ("Cy", None, None)]


def test_clean_rows_of_a_season_are_in_one_file(spark):
    rows = [dict(game(p1=("Tank", "Kai")), season=f"Season {i % 2}") for i in range(40)]
    clean, _ = write_quarantine(export(spark, rows).repartition(4), ROSTER, new_work_folder(spark, "quarantine"))
    files = spark.read.parquet(clean).groupBy("season").agg(F.count_distinct("_metadata.file_path").alias("files"), F.count("*").alias("rows"))
    assert {tuple(r) for r in files.collect()} == {("Season 0", 1, 20), ("Season 1", 1, 20)}
