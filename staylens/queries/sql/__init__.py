"""DuckDB SQL reference implementations for cross-checking the exact queries, one file per query.

These statements are written for clarity, not for scale, and share no code with the Spark versions.
They expect the input tables as views. `$name` expands to the SQL of another file here or in
`parts`. `(20000 * n // d + 1) // 2 / 1e4` rounds n/d half-up to four decimals using integer math.
"""

from importlib.resources import files
from string import Template

_SQL_DIR = files(__name__)


def names() -> list[str]:
    """Return the sorted names of the queries that have a SQL file."""
    file_names = (entry.name for entry in _SQL_DIR.iterdir())
    return sorted(
        name.removesuffix(".sql") for name in file_names if name.endswith(".sql")
    )


def statement(name: str) -> str:
    """Return the SQL for a query or shared fragment, with placeholders expanded recursively."""
    file = _SQL_DIR / f"{name}.sql"
    template = Template(
        (file if file.is_file() else _SQL_DIR / "parts" / file.name).read_text("utf-8")
    )
    return template.substitute(
        {part: statement(part) for part in template.get_identifiers()}
    )
