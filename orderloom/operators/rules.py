"""Named row-level validation rules, evaluated in a single scan.

A rule is a predicate, given as a SQL string or a Column, that is true for invalid rows. A rule
that evaluates to null passes, so missing values need their own rule.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_remove,
    concat_ws,
    count,
    count_distinct,
    count_if,
    expr,
    split,
    when,
)

from orderloom.errors import QualityError

Rules = Mapping[str, Column | str]

SEPARATOR = ";"


def any_column_matches(columns: Iterable[str], condition: str) -> str:
    """Build a rule that fails if any column matches a SQL condition, such as ``IS NULL``."""
    return " OR ".join(f"{column} {condition}" for column in columns)


def failed_rules(rules: Rules) -> Column:
    """Return the names of the rules a row fails, in order, joined by ``;``; empty if all pass."""
    name_exprs = [
        (
            expr(f"if({rule}, '{name}', NULL)")
            if isinstance(rule, str)
            else when(rule, name)
        )
        for name, rule in rules.items()
    ]
    return concat_ws(SEPARATOR, *name_exprs)


def split_rule_names(failures: Column | str) -> Column:
    """Split the output of ``failed_rules`` into an array of rule names."""
    return array_remove(split(failures, SEPARATOR), "")


def require_valid(df: DataFrame, failures: Column, key: str, dataset_name: str) -> int:
    """Return the row count, or raise ``QualityError`` on any rule failure or duplicate key.

    ``failures`` comes from ``failed_rules``. The error reports only counts, never row values.
    """
    count_exprs = [
        count("*"),
        count_if(failures != ""),
        count(key) - count_distinct(key),
    ]
    return require_valid_counts(*df.agg(*count_exprs).first(), key, dataset_name)


def require_valid_counts(
    total_count: int,
    invalid_count: int,
    duplicate_count: int,
    key: str,
    dataset_name: str,
) -> int:
    """Apply the ``require_valid`` check to counts already computed by another operation."""
    if invalid_count or duplicate_count:
        raise QualityError(
            f"{dataset_name}: of {total_count} rows, {invalid_count} break a rule, {duplicate_count} repeat their {key}",
            linhas=total_count,
            invalidas=invalid_count,
            repetidas=duplicate_count,
        )
    return total_count
