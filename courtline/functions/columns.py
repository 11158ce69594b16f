"""Guarded arithmetic and rule-list expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ratio(numerator: str | Column, denominator: str | Column) -> Column:
    """numerator / denominator as a double when the denominator is positive, else NULL."""
    n, d = col(numerator), col(denominator)
    return F.when(d > 0, n.cast("double") / d.cast("double"))


def nonzero_ratio(numerator: str | Column, denominator: str | Column) -> Column:
    """numerator / denominator as a double, NULL when the denominator is 0 (or NULL)."""
    return F.try_divide(col(numerator).cast("double"), col(denominator).cast("double"))


def flag(condition: Column) -> Column:
    """1 when the condition holds, else 0; a NULL condition gives 0."""
    return F.when(condition, F.lit(1)).otherwise(F.lit(0))


def rule_list(*rules: tuple[str, Column]) -> Column:
    """Sorted, distinct names of the rules whose condition is true; NULL conditions do not fire."""
    named = [F.when(cond, F.lit(name)) for name, cond in rules]
    return F.array_sort(F.array_distinct(F.array_compact(F.array(*named))))


def rule_list_sql(*rules: tuple[str, str]) -> Column:
    """As ``rule_list``, from (rule name, SQL condition) pairs, built as one expression."""
    named = ", ".join(f"CASE WHEN {cond} THEN '{name}' END" for name, cond in rules)
    return F.expr(f"array_sort(array_distinct(array_compact(array({named}))))")


def epoch_micros(ts: str | Column) -> Column:
    return F.unix_micros(col(ts))


MINUTE_US = 60_000_000
DAY_US = 86_400 * 1_000_000


def minute_at_or_after(ts: str | Column) -> Column:
    """The first whole UTC minute at or after ``ts``, in epoch microseconds."""
    return F.ceil(epoch_micros(ts) / MINUTE_US) * MINUTE_US


def utc_day(ts: str | Column) -> Column:
    """Calendar date of ``ts`` in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(epoch_micros(ts) / DAY_US).cast("int"))
