"""DuckDB SQL that states, independently of the Spark code, what some queries return.

Each ``sql/<query>.sql`` file holds the final part of one query and reads the
views ``match_log``, ``roster`` and ``asset_files`` through ``sql/prelude.sql``,
the shared cleaning steps (null spellings, stripping, typed ids and dates, the
roster's player rows) as common table expressions. A body starts with
``SELECT``, or with ``, name AS (...)`` to add expressions of its own. Tests run
both engines over the same tables and compare the results.
"""

from __future__ import annotations

from importlib import resources

SQL_PACKAGE = "matchboard.plans.sql"


def _text(name: str) -> str:
    return resources.files(SQL_PACKAGE).joinpath(name).read_text(encoding="utf-8")


def reference_sql() -> dict[str, str]:
    """Query name -> one complete DuckDB statement."""
    prelude = _text("prelude.sql").rstrip()
    out = {}
    for entry in sorted(resources.files(SQL_PACKAGE).iterdir(), key=lambda e: e.name):
        name = entry.name
        if not name.endswith(".sql") or name == "prelude.sql":
            continue
        body = entry.read_text(encoding="utf-8").strip().rstrip(";")
        out[name[: -len(".sql")]] = f"{prelude}\n{body}"
    return out
