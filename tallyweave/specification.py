"""Reference SQL, in DuckDB's dialect, that specifies the expected query results.

The statements favor clarity over speed and share no code with the Spark jobs, so tests can compare
the two implementations. They expect each input table to be registered as a view of the same name.
"""

import sys
from collections.abc import Callable, Sequence
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent
_USES_DIRECTIVE = "-- uses:"


def load_specification(query: Callable) -> str | None:
    """Load ``sql/<query name>.sql`` from next to the query's module, or return None if missing."""
    path = (
        Path(sys.modules[query.__module__].__file__).with_name("sql")
        / f"{query.__name__}.sql"
    )
    if not path.exists():
        return None
    statement = path.read_text(encoding="utf-8")
    first_line = statement.partition("\n")[0]
    if not first_line.startswith(_USES_DIRECTIVE):
        return statement
    return prepend_ctes(statement, first_line.removeprefix(_USES_DIRECTIVE).split())


def prepend_ctes(statement: str, domains: Sequence[str]) -> str:
    """Prepend the shared CTEs of the given domains, as listed in a ``-- uses:`` directive."""
    ctes = [
        (_PACKAGE_DIR / "plans" / domain / "sql" / "terms.sql")
        .read_text(encoding="utf-8")
        .strip()
        for domain in domains
    ]
    return "WITH\n{}\nSELECT * FROM (\n{})".format(",\n".join(ctes), statement)
