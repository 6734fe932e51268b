"""Row validation with named rules. A rule is a SQL predicate; a null result counts as a failure."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def get_failed_rules(rules: Mapping[str, str]) -> Column:
    """Return an array of the names of the rules a row fails, in rule order."""
    cases = (
        f"CASE WHEN ({rule}) IS NOT TRUE THEN '{name}' END"
        for name, rule in rules.items()
    )
    return F.expr(f"array_compact(array({', '.join(cases)}))")


def get_first_failed_rule(rules: Mapping[str, str], otherwise: str) -> Column:
    """Return the first failed rule's name, or `otherwise`, so that each row has one outcome."""
    cases = " ".join(
        f"WHEN ({rule}) IS NOT TRUE THEN '{name}'" for name, rule in rules.items()
    )
    return F.expr(f"CASE {cases} ELSE '{otherwise}' END")


def count_violations(
    df: DataFrame, rules: Mapping[str, str], unique_keys: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Compute ``rows_checked``, ``violations`` and ``passed`` for each rule in a single pass.

    `unique_keys` maps rule names to columns that must be unique together. Each duplicate row after
    the first counts as a violation.
    """
    counts = {name: f"count_if(({rule}) IS NOT TRUE)" for name, rule in rules.items()}
    counts |= {
        name: f"count(*) - count(DISTINCT {', '.join(key)})"
        for name, key in unique_keys.items()
    }
    return (
        df.selectExpr(
            "count(*) AS rows_checked",
            *(f"{sql} AS {name}" for name, sql in counts.items()),
        )
        .unpivot("rows_checked", list(counts), "rule_name", "violations")
        .selectExpr(
            "rule_name", "rows_checked", "violations", "violations = 0 AS passed"
        )
    )
