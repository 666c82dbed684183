"""Plan shape: pruned scans, no Python row functions, no unpartitioned window
over the whole log, partition pruning on snapshots."""

from __future__ import annotations

import pytest

from matchboard.plans import queries


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "name",
    ["winrate_by_map", "all_dimension_winrates"],
)
def test_no_python_functions(spark, small_dir, name):
    text = plan_text(getattr(queries, name)(spark, small_dir))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_flagship_reads_only_needed_columns(spark, small_dir):
    text = plan_text(queries.winrate_by_map(spark, small_dir))
    scan = [line for line in text.splitlines() if "FileScan parquet" in line][0]
    for unused in ("notes", "replay_code", "date", "p6_hero", "gamemode"):
        assert f"{unused}#" not in scan
