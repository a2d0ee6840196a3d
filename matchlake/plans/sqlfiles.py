"""DuckDB statements that restate what a job returns, for tests of the jobs.

Each ``<job>.sql`` beside the job's module is one statement over the landed
tables registered as views under their own names. ``{{match_base}}`` and
``{{catalog_base}}`` after WITH stand for the shared definitions in
``match_base.sql`` and ``catalog_base.sql``.
"""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).parent


def available() -> list[str]:
    return sorted(p.stem for p in HERE.glob("*.sql") if p.stem not in ("match_base", "catalog_base"))


def statement(name: str) -> str:
    text = (HERE / f"{name}.sql").read_text()
    for part in ("match_base", "catalog_base"):
        marker = "{{" + part + "}}"
        if marker in text:
            base = (HERE / f"{part}.sql").read_text()
            base = "\n".join(line for line in base.splitlines() if not line.startswith("--"))
            text = text.replace(marker, base)
    return text
