"""String column expressions and quoting helpers for generated SQL."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_non_empty(column: str) -> Column:
    """Return whether the string is neither null nor empty. The result is never null."""
    return F.expr(f"{quoted(column)} IS NOT NULL AND {quoted(column)} <> ''")


def name_key(name: Column | str) -> Column:
    """Normalize a name by lowercasing it and removing whitespace and punctuation. Non-ASCII characters are unchanged."""
    # `lower` is much faster than `translate`, but would also change non-ASCII letters.
    lowercased = F.when(
        F.octet_length(name) == F.length(name), F.lower(name)
    ).otherwise(F.translate(name, string.ascii_uppercase, string.ascii_lowercase))
    return F.regexp_replace(lowercased, r"[\p{ASCII}&&[^a-z0-9]]+", "")


def quoted(name: str) -> str:
    """Quote a column or table name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def sql_literal(text: str) -> str:
    """Escape and quote text as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
