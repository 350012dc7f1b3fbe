"""Named row expectations: keep rows passing every rule, count the failures.

A rule is a name and a boolean SQL predicate.  A rule that evaluates to NULL
fails.  A row counts against every rule it fails, so per-rule failure counts
can add up to more than the number of rows dropped.
"""

from __future__ import annotations

import itertools
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Expectation:
    """A named predicate a row must satisfy."""

    name: str
    predicate: str

    def passes(self) -> Column:
        """True when the row satisfies the rule; NULL counts as a failure."""
        return F.coalesce(F.expr(self.predicate), F.lit(False))

    def fails(self) -> Column:
        return ~self.passes()


_names = itertools.count()

# The two rules of the cleaning step.
VALID_EVENT_TYPE = Expectation("valid_event_type", "event_type IS NOT NULL")
VALID_EVENT_TIME = Expectation("valid_event_time", "event_time IS NOT NULL")
CLEANING_RULES = (VALID_EVENT_TYPE, VALID_EVENT_TIME)

ALL_RULES = "all_rules"


def passes_all(rules) -> Column:
    cond = F.lit(True)
    for rule in rules:
        cond = cond & rule.passes()
    return cond


def fails_any(rules) -> Column:
    return ~passes_all(rules)


def failure_metrics(rules) -> list[Column]:
    """Aggregate columns counting, per rule, the rows failing it, plus totals."""
    cols = [F.count_if(rule.fails()).alias(rule.name) for rule in rules]
    cols.append(F.count_if(fails_any(rules)).alias(ALL_RULES))
    cols.append(F.count(F.lit(1)).alias("checked"))
    return cols


def expected(df: DataFrame, rules, observation: Observation | str | None = None) -> DataFrame:
    """``df`` with its failures counted.

    With ``observation`` the failure counts are collected while the rows flow
    (no extra pass): an ``Observation`` on batch input, or a name whose metrics
    appear in a streaming query's progress; ``"auto"`` picks one.  The
    observation also sits between the parse and what follows, so the optimizer
    does not copy the parse into a filter: each payload is parsed once.
    """
    if observation == "auto":
        observation = f"cleaning_rules_{next(_names)}" if df.isStreaming else Observation()
    if observation is not None:
        df = df.observe(observation, *failure_metrics(rules))
    return df


def expect_or_drop(df: DataFrame, rules, observation: Observation | str | None = None) -> DataFrame:
    """Rows of ``df`` passing every rule; failures are counted as in ``expected``."""
    return expected(df, rules, observation).where(passes_all(rules))


def failure_counts(df: DataFrame, rules) -> DataFrame:
    """One row per rule plus ``all_rules``: rows failing it and rows checked."""
    totals = df.agg(*failure_metrics(rules))
    names = [r.name for r in rules] + [ALL_RULES]
    stacked = ", ".join(f"'{n}', `{n}`" for n in names)
    return totals.select(
        F.expr(f"stack({len(names)}, {stacked}) as (rule_name, failed)"), "checked"
    ).select(
        F.col("rule_name").cast("string"),
        F.col("failed").cast("long"),
        F.col("checked").cast("long"),
    )


def failed_rule_names(rules) -> Column:
    """Array of the names of the rules the row fails."""
    return F.filter(
        F.array(*[F.when(rule.fails(), F.lit(rule.name)) for rule in rules]),
        lambda x: x.isNotNull(),
    )
