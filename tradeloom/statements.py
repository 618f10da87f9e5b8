"""Load the DuckDB statements in each package's `sql/` directory, which define query results independently of Spark."""

import re
from importlib import resources


def load_statement(name: str) -> str:
    """Load the statement `<package>/<name>`, recursively expanding each `{{<package>/<name>}}` into a subquery."""
    package, _, stem = name.partition("/")
    sql = (resources.files(f"tradeloom.{package}") / "sql" / f"{stem}.sql").read_text(
        encoding="utf-8"
    )
    return re.sub(
        r"\{\{(.+?)\}\}", lambda match: f"(\n{load_statement(match[1])})", sql
    )
