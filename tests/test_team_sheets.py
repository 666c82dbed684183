"""Many teams' sheets in one scan, and the comparison of their heroes, on made-up sheets."""

from __future__ import annotations

from matchboard.operators.games import player_games
from matchboard.plans.team_sheets import load_team_sheets
from matchboard.session import new_work_folder


def sheet(spark, root: str, team: int, columns: list[str], rows: list[tuple]) -> None:
    table = spark.createDataFrame(rows, ", ".join(f"`{c}` string" for c in columns))
    table.write.options(header=True, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False).csv(f"{root}/team={team}")


def test_every_sheet_by_its_own_header(spark):
    root = new_work_folder(spark, "teams")
    sheet(spark, root, 1, ["Win Lose", "Ana Hero", "Ana Role", " Map "], [("Win", "Kai", "Tank", "Dock"), ("Lose", "N/A", "Tank", "Pier")])
    sheet(spark, root, 2, ["Date", "Ana Role", "Other", "Map", "Ben Hero", "Win Lose", "Ben Role", "Ana Hero"], [("2025-01-03", "Healer", "x", None, "Kai", "Win", "Tank", "Vex")])
    sheet(spark, root, 3, ["Ana Hero", "Ana Role", "Map"], [("Kai", "Tank", "Dock")])
    sheet(spark, root, 5, ["Win Lose", "Ana Hero", "Ana Role"], [("Win", "Kai", "Tank")])  # not asked for
    matches, problems = load_team_sheets(spark, root, {1: ["Ana"], 2: ["Ana", "Ben"], 3: ["Ana"], 4: ["Ana"]})
    assert "strategy=broadcast" in matches._jdf.queryExecution().optimizedPlan().toString()  # no shuffle by team
    assert set(problems) == {3, 4} and problems[3] == "lacks win_lose"
    found = {(r.team, r.map_name, r.outcome, str(r.played_at)[:10], tuple(tuple(p) for p in r.lineup)) for r in matches.collect()}
    assert found == {
        (1, "Dock", "Win", "None", (("Ana", "Tank", "Kai"),)),
        (1, "Pier", "Lose", "None", (("Ana", "Tank", None),)),
        (2, None, "Win", "2025-01-03", (("Ana", "Healer", "Vex"), ("Ben", "Tank", "Kai"))),
    }
