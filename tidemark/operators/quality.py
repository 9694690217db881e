"""Expectations: named SQL predicates with a severity of warn, drop or fail.

A row passes a rule only when the predicate is TRUE; NULL is a violation.
Counting is one aggregate over the input with one ``count_if`` per rule, so a
whole rule set costs a single pass with map-side partial aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DROP, WARN, FAIL = "drop", "warn", "fail"


@dataclass(frozen=True)
class Rule:
    name: str
    predicate: str
    severity: str

    def holds(self) -> Column:
        """TRUE only where the predicate is TRUE (NULL counts as broken)."""
        return F.coalesce(F.expr(self.predicate), F.lit(False))


class ExpectationFailed(RuntimeError):
    """A fail-severity rule was broken; the write it guards did not happen."""


def expect_or_drop(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Keep rows that satisfy every rule; stacked rules must all hold.

    A filter already drops NULL, so the bare predicates are used here: that
    keeps them simple enough to be pushed into the Parquet scan.
    """
    for rule in rules:
        df = df.filter(F.expr(rule.predicate))
    return df


def failed_rules(rules: Sequence[Rule]) -> Column:
    """Array of the names of the rules a row breaks, in the given order."""
    names = [F.when(~r.holds(), F.lit(r.name)) for r in rules]
    return F.filter(F.array(*names), lambda x: x.isNotNull())


def rejected(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Rows breaking at least one rule, with ``failed_rules``: the quarantine."""
    return df.withColumn("failed_rules", failed_rules(rules)).filter(F.size("failed_rules") > 0)


def rule_counts(df: DataFrame, dataset: str, rules: Sequence[Rule]) -> DataFrame:
    """One row per rule: dataset, rule, severity, passed, failed, over all input rows."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    aggs += [F.count_if(~r.holds()).alias(f"_f{i}") for i, r in enumerate(rules)]
    totals = df.agg(*aggs)
    entries = [
        F.struct(
            F.lit(dataset).alias("dataset"),
            F.lit(r.name).alias("rule"),
            F.lit(r.severity).alias("severity"),
            (F.col("_rows") - F.col(f"_f{i}")).alias("passed"),
            F.col(f"_f{i}").alias("failed"),
        )
        for i, r in enumerate(rules)
    ]
    return totals.select(F.inline(F.array(*entries)))


def failures(rules: Sequence[Rule]) -> list[Column]:
    """For each rule the number of rows that break it, as an aggregate named ``broken_`` and the rule's name."""
    return [F.count_if(~r.holds()).alias(f"broken_{r.name}") for r in rules]


def stop_if_broken(dataset: str, rules: Sequence[Rule], found: dict[str, int]) -> None:
    """Raise ``ExpectationFailed`` if ``failures`` found rows that break a rule of severity ``fail``."""
    broken = [f"{r.name} ({n} rows)" for r in rules if r.severity == FAIL and (n := found[f"broken_{r.name}"])]
    if broken:
        raise ExpectationFailed(f"{dataset}: {', '.join(broken)}")
