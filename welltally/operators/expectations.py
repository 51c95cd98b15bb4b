"""Declarative data quality rules, with helpers to count, drop and label failing rows."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """A named SQL condition. A row passes only if it evaluates to true, so null is a failure."""

    name: str
    condition: str
    on_failure: Literal["warn", "drop"] = "warn"


def enforce_rules(rows: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Filter out rows that fail any rule with ``on_failure="drop"``."""
    for rule in rules:
        if rule.on_failure == "drop":
            rows = rows.filter(rule.condition)
    return rows


def failed_rule_names(rules: Sequence[Rule]) -> Column:
    """Return a column of comma-separated failed rule names, empty if the row passes all rules."""
    failed_names = (
        F.when(F.expr(rule.condition), None).otherwise(rule.name) for rule in rules
    )
    return F.concat_ws(",", *failed_names)


def count_rule_results(
    rows: DataFrame, rules: Sequence[Rule], by: Sequence[str] = ()
) -> DataFrame:
    """Count passed and failed rows per rule and group in a single aggregation."""
    return rows.groupBy(*by).agg(_rule_counts(rules)).select(*by, F.inline("tally"))


class RuleObserver:
    """Collects rule counts while :attr:`rows` is being written, avoiding a second scan."""

    def __init__(self, rows: DataFrame, rules: Sequence[Rule]) -> None:
        self._observation = Observation()
        self.rows = (
            rows.observe(self._observation, _rule_counts(rules)) if rules else rows
        )

    def counts(self) -> DataFrame:
        """Return the same counts as :func:`count_rule_results`, once the write has finished."""
        result_structs = [
            _rule_result_struct(rule_name, on_failure, F.lit(passed), F.lit(failed))
            for rule_name, on_failure, passed, failed in self._observation.get["tally"]
        ]
        return self.rows.sparkSession.range(0, 1, numPartitions=1).select(
            F.inline(F.array(*result_structs))
        )


def _rule_counts(rules: Sequence[Rule]) -> Column:
    result_structs = (
        _rule_result_struct(
            rule.name,
            rule.on_failure,
            F.expr(f"count_if({rule.condition})"),
            F.expr(f"count(*) - count_if({rule.condition})"),
        )
        for rule in rules
    )
    return F.array(*result_structs).alias("tally")


def _rule_result_struct(
    rule_name: str, on_failure: str, passed: Column, failed: Column
) -> Column:
    result = F.struct(F.lit(rule_name), F.lit(on_failure), passed, failed)
    return result.cast(
        "struct<rule_name string, on_failure string, passed bigint, failed bigint>"
    )
