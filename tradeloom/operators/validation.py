"""Validation and type conversion for raw extracts whose columns are all strings."""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradeloom.functions.text import sql_literal, quoted
from tradeloom.schemas import RawColumnSpec


def _validation_rules(specs: Sequence[RawColumnSpec]) -> Iterator[tuple[str, str, str]]:
    """Yield (column name, rule name, SQL predicate matching violations) for each validation rule."""
    for spec in specs:
        column_sql = quoted(spec.name)
        if spec.required:
            yield spec.name, "missing", f"nvl({column_sql}, '') = ''"
        if spec.parser:
            yield spec.name, "malformed", f"{column_sql} <> '' AND {spec.parser(column_sql)} IS NULL"
        if spec.limit:
            yield spec.name, "too_long", f"length({column_sql}) > {spec.limit}"


def is_invalid(specs: Sequence[RawColumnSpec]) -> Column:
    # `greatest` skips nulls. A chain of ORs would compile to a method too large for the JVM to optimise.
    return F.expr(
        f"greatest(false, {', '.join(predicate for _, _, predicate in _validation_rules(specs))})"
    )


def filter_valid_rows(raw_df: DataFrame, specs: Sequence[RawColumnSpec]) -> DataFrame:
    """Return the rows with no missing required values, malformed values or strings over the length limit."""
    return raw_df.filter(~is_invalid(specs))


class RejectionRule(NamedTuple):
    """A job-specific rule for rejecting valid rows: a SQL `condition`, a `reason` and a SQL `detail` expression."""

    condition: str
    reason: str
    detail: str


def missing_key_rule(key: str) -> RejectionRule:
    """Return a rule that rejects rows with a null or empty key, since they cannot be merged."""
    return RejectionRule(
        f"nvl({quoted(key)}, '') = ''", "no_key", sql_literal(f"{key}: missing")
    )


def rows_to_quarantine(
    raw_df: DataFrame,
    specs: Sequence[RawColumnSpec],
    rejection_rule: RejectionRule | None = None,
) -> DataFrame:
    """Return the rows that are invalid or match `rejection_rule`, unchanged except for added `reason` and `detail`.

    Invalid rows get the reason 'invalid' and a detail such as 'amount: malformed; currency: too_long'.
    """
    violations = (
        f"if({predicate}, {sql_literal(f'{column}: {rule}')}, NULL)"
        for column, rule, predicate in _validation_rules(specs)
    )
    is_rejected = (
        is_invalid(specs) | F.expr(rejection_rule.condition)
        if rejection_rule
        else is_invalid(specs)
    )
    rejected = raw_df.filter(is_rejected).selectExpr(
        "*",
        "'invalid' AS reason",
        f"concat_ws('; ', {', '.join(violations)}) AS detail",
    )
    if not rejection_rule:
        return rejected
    overrides = {
        "reason": sql_literal(rejection_rule.reason),
        "detail": rejection_rule.detail,
    }
    return rejected.withColumns(
        {
            name: F.expr(f"if(detail = '', {overrides[name]}, {name})")
            for name in overrides
        }
    )


def parse_cells(raw_df: DataFrame, specs: Sequence[RawColumnSpec]) -> DataFrame:
    """Parse date and numeric columns into typed values. Missing and malformed values become null."""
    return raw_df.withColumns(
        {
            spec.name: F.expr(spec.parser(quoted(spec.name)))
            for spec in specs
            if spec.parser
        }
    )


def cell_violations(raw_df: DataFrame, specs: Sequence[RawColumnSpec]) -> DataFrame:
    """Count violations per `column_name` and `rule`, with the smallest invalid value as an `example`."""
    violations = (
        f"if({predicate}, named_struct('column_name', {sql_literal(column)}, 'rule', '{rule}', "
        f"'cell', {'string(NULL)' if rule == 'missing' else quoted(column)}), NULL)"
        for column, rule, predicate in _validation_rules(specs)
    )
    return (
        raw_df.filter(is_invalid(specs))
        .selectExpr(f"inline(array({', '.join(violations)}))")
        .filter("rule IS NOT NULL")
        .groupBy("column_name", "rule")
        .agg(F.count("*").alias("n_rows"), F.min("cell").alias("example"))
    )
