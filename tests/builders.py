"""Small hand-made exports for golden tests. All names and results are made up."""

from __future__ import annotations

from matchboard.schema import MATCH_LOG_SCHEMA
from matchboard.sources.match_log import RosterEntry, clean_null_spellings

ROSTER = [
    RosterEntry("Ana", 1, "p1_role", "p1_hero"),
    RosterEntry("Ben", 2, "p2_role", "p2_hero"),
    RosterEntry("Cy", 3, "p3_role", "p3_hero"),
]


def export(spark, rows: list[dict]):
    """A raw export from partial rows: unspecified cells are null; the sheet
    row defaults to the position in the list."""
    names = MATCH_LOG_SCHEMA.fieldNames()
    full = []
    for i, row in enumerate(rows, start=1):
        cells = {n: None for n in names}
        cells["sheet_row"] = i
        cells.update(row)
        full.append(tuple(cells[n] for n in names))
    return clean_null_spellings(spark.createDataFrame(full, MATCH_LOG_SCHEMA))


def game(outcome="Win", map_name="Dock", mode="Zone", side="Attack", date="2025-01-03", **players):
    """One export row; ``players`` maps a slot number's prefix (p1, p2, ...)
    to (role, hero)."""
    row = {
        "match_id": None,
        "date": date,
        "season": "Season 1",
        "year": "2025",
        "month": "January",
        "map_name": map_name,
        "gamemode": mode,
        "attack_def": side,
        "win_lose": outcome,
    }
    for prefix, (role, hero) in players.items():
        row[f"{prefix}_role"] = role
        row[f"{prefix}_hero"] = hero
    return row
