"""Structured Streaming jobs over export rows appended as files."""

from matchboard.streaming.ingest import ingest_snapshot, stream_source
from matchboard.streaming.live import live_overall_summary, live_recent_matches, live_winrate_by_map, read_live

__all__ = [
    "ingest_snapshot",
    "live_overall_summary",
    "live_recent_matches",
    "live_winrate_by_map",
    "read_live",
    "stream_source",
]
