"""DuckDB statements that state what some jobs return.

They are an independent second implementation used by the test-suite: the
landed tables are registered as DuckDB views under their own names and each
statement's result is compared with its Spark job's result.

Three shared pieces are spliced into the statements:

* ``{feeds}`` is the list of CTEs that conform and stack the three feeds
  (box office as its three parts) into ``keyed``, with ``priority``,
  ``received_at`` and ``norm_title``;
* ``{newest IN OUT}`` keeps of each film and feed the newest value of every field;
* ``{resolve IN OUT}`` resolves the merge input CTE ``IN`` into a catalogue
  CTE ``OUT`` (one row per film, with ``norm_title``, worldwide gross and ROI).
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
_PIECE = re.compile(r"\{(newest|resolve) (\w+) (\w+)\}")


def _fragment(name: str) -> str:
    return (SQL_DIR / f"_{name}.sql").read_text().strip()


def reference_sql(name: str) -> str:
    """The DuckDB statement of job ``name`` with its shared pieces spliced in."""
    text = (SQL_DIR / f"{name}.sql").read_text()
    text = text.replace("{feeds}", _fragment("feeds"))
    return _PIECE.sub(lambda m: _fragment(m.group(1)).replace("@IN@", m.group(2)).replace("@OUT@", m.group(3)), text)


def available() -> list[str]:
    """Names of the jobs that have a reference statement."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if not p.stem.startswith("_"))
