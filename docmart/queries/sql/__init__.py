"""Independent DuckDB SQL reference implementations of many queries over the input tables.

Each file is named after its query. A ``-- with: name, ...`` header prepends the named
definitions from the ``shared`` directory as common table expressions (CTEs).
"""

import re
from importlib.resources import files

_INCLUDE_PATTERN = re.compile(r"-- with: (.+)\n(?:WITH (?:RECURSIVE )?)?")


def load_statements() -> dict[str, str]:
    """Load all SQL statements with their includes expanded, keyed by query name."""
    sql_files = (
        entry for entry in files(__name__).iterdir() if entry.name.endswith(".sql")
    )
    return {
        entry.name.removesuffix(".sql"): expand_includes(entry.read_text("utf-8"))
        for entry in sql_files
    }


def expand_includes(statement: str) -> str:
    """Prepend the shared CTEs listed in the statement's ``-- with:`` header, if any."""
    header = _INCLUDE_PATTERN.match(statement)
    if header is None:
        return statement
    shared_dir = files(__name__) / "shared"
    ctes = ",\n".join(
        f"{name} AS (\n{(shared_dir / f'{name}.sql').read_text('utf-8')})"
        for name in header[1].split(", ")
    )
    separator = ",\n" if "WITH" in header[0] else "\n"
    return f"WITH RECURSIVE {ctes}{separator}{statement[header.end():]}"
