"""DuckDB statements that state what a query returns, for cross-checking.

Each `sql/<query>.sql` holds the final SELECT of one query, optionally led by
extra common table expressions (starting with a comma). The star model's
definitions in `sql/star_model.sql` are put in front, so every statement runs
on its own over views named after the raw exports.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
PRELUDE = "star_model"


def _strip_comments(text: str) -> str:
    return "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--"))


def reference_sql_names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem != PRELUDE)


def reference_sql(name: str) -> str:
    prelude = _strip_comments((SQL_DIR / f"{PRELUDE}.sql").read_text()).strip()
    body = _strip_comments((SQL_DIR / f"{name}.sql").read_text()).strip()
    return f"WITH {prelude}\n{body}"
