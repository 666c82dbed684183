"""Readers and writers of the match log, its configuration and its snapshots."""

from matchboard.sources.match_log import (
    RosterEntry,
    read_asset_files,
    read_match_log,
    read_roster,
    roster_entries,
    sheet_roster,
)

__all__ = [
    "RosterEntry",
    "read_asset_files",
    "read_match_log",
    "read_roster",
    "roster_entries",
    "sheet_roster",
]
