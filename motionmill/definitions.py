"""Reference SQL definitions of the reports, run with DuckDB against a study's tables.

Each report that can be expressed in SQL has a ``sql/<report>.sql`` file next to its code. These
favour clarity over scalability, and the tests validate the Spark jobs against them. A ``${name}``
placeholder expands to the common table expressions in ``sql/_name.sql``.
"""

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent


def load_sql_definitions(folder: Path = _PACKAGE_DIR) -> dict[str, str]:
    """Load the fully expanded SQL of every report under ``folder``, keyed by report name."""
    return {
        path.stem: _expand_includes(path)
        for path in sorted(folder.glob("*/sql/[!_]*.sql"))
    }


def _expand_includes(path: Path) -> str:
    def resolve_include(match: re.Match) -> str:
        return _expand_includes(next(_PACKAGE_DIR.glob(f"*/sql/_{match[1]}.sql")))

    return re.sub(
        r"\$\{(\w+)\}", resolve_include, path.read_text(encoding="utf-8").rstrip()
    )
