"""Late entries, further date spellings and the newest version, on hand-made rows."""

from __future__ import annotations

from datetime import datetime

from builders import ROSTER, export, game
from matchboard.operators.clean import normalize_log
from matchboard.operators.quality import late_entries
from matchboard.sources.versions import latest_complete, new_version


def test_one_mistyped_future_date_marks_no_row_late(spark):
    dates = ["2025-01-10", "2052-01-11", "2025-01-12", "2025-01-13", "2025-01-02", "2025-01-14"]
    rows = [game(date=d) | {"match_id": str(i)} for i, d in enumerate(dates, start=1)]
    late = late_entries(normalize_log(export(spark, rows), ROSTER)).collect()
    assert [(r.match_id, r.latest_before, r.days_late) for r in late] == [(5, datetime(2025, 1, 13), 11)]


def test_further_date_formats_are_read_after_the_usual_spellings(spark):
    raw = export(spark, [game(date=d) for d in ["2025-01-03", "3.1.2025", " 1/3/2025", "13/1/2025", "soon", None]])
    day = datetime(2025, 1, 3)
    read = lambda **more: [r.played_at for r in normalize_log(raw, ROSTER, **more).orderBy("sheet_row").collect()]
    assert read() == [day, day, None, None, None, None]
    assert read(date_formats=["M/d/yyyy"]) == [day, day, day, None, None, None]


def test_newest_complete_version_is_found(spark, tmp_path):
    root = str(tmp_path)
    assert latest_complete(spark, f"{root}/none") is None
    for name in ("1", "2"):
        spark.range(1).write.parquet(new_version(root, name))
    (tmp_path / "v=3").mkdir()
    assert latest_complete(spark, root).endswith("v=2")
    assert latest_complete(spark, root, before="2").endswith("v=1")
