"""History view and snapshot versions: golden cases and failure behaviour."""

from __future__ import annotations

import pytest
from matchboard.operators.clean import normalize_log
from matchboard.operators.quality import snapshot_diff


def test_snapshot_diff_shuffles_no_lineups(spark):
    schema = "lineup array<struct<player:string,role:string,hero:string>>, played_at timestamp_ntz, sheet_row long"
    rows = [[("Ana", None, "Kai")], [("Ana", "Kai", None)], [None], None]
    old = spark.createDataFrame([(cells, None, i) for i, cells in enumerate(rows)], schema)
    new = spark.createDataFrame([(cells, None, i) for i, cells in enumerate([rows[1], rows[1], [(None, None, None)], rows[2]])], schema)
    diff = snapshot_diff(old, new, ["sheet_row", "lineup"])
    assert sorted(r.sheet_row for r in diff.collect()) == [0, 2, 3]
    sides = diff._jdf.queryExecution().optimizedPlan().toString()
    assert sides.count("md5(") == 2
