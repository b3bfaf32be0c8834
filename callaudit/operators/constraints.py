"""Report violations of unique, not-null and foreign key constraints, which Parquet does not enforce."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Constraint:
    """Constraints on one column. `parent` declares a foreign key to the same-named column of that table."""

    table: str
    column: str
    unique: bool = False
    required: bool = False
    parent: str | None = None


CONSTRAINTS = (
    Constraint("accounts", "account_name", required=True),
    Constraint("evaluation_tags", "tag_id", unique=True),
    Constraint("scenarios", "scenario_id", required=True),
    Constraint("scenarios", "account_id", required=True, parent="accounts"),
    Constraint("prompts", "prompt_id", unique=True),
    Constraint("prompts", "account_id", parent="accounts"),
    Constraint("scripts", "script_id", unique=True),
    Constraint("scripts", "account_id", parent="accounts"),
    Constraint("redacted_calls", "script_id", unique=True),
    Constraint("verdicts", "scenario_id", required=True),
    Constraint("verdicts", "account_id", parent="accounts"),
    Constraint("verdicts", "prompt_id", parent="prompts"),
    Constraint("verdicts", "tag_id", parent="evaluation_tags"),
    Constraint("verdicts", "script_id", parent="redacted_calls"),
)


def check_constraints(
    read_table: Callable[[str], DataFrame],
    constraints: Sequence[Constraint] = CONSTRAINTS,
) -> DataFrame:
    """Return one row per violated rule and value. Each check reads one column and aggregates before joining."""
    reports = []
    for constraint in constraints:
        column = F.col(constraint.column)
        counts = (
            read_table(constraint.table)
            .groupBy(column)
            .agg(F.count("*").alias("n_rows"))
        )
        violations = {}
        if constraint.unique:
            violations["duplicate"] = counts.filter(
                column.isNotNull() & (F.col("n_rows") > 1)
            )
        if constraint.required:
            violations["null"] = counts.filter(column.isNull())
        if constraint.parent:
            parent_keys = read_table(constraint.parent).select(column).distinct()
            violations["orphan"] = counts.filter(column.isNotNull()).join(
                parent_keys, constraint.column, "left_anti"
            )
        for rule, invalid_values in violations.items():
            reports.append(
                invalid_values.select(
                    F.lit(constraint.table).alias("table_name"),
                    F.lit(constraint.column).alias("column_name"),
                    F.lit(rule).alias("rule"),
                    column.cast("string").alias("value"),
                    "n_rows",
                )
            )
    return reduce(DataFrame.union, reports)
