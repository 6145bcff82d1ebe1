"""Validity checks: evaluate parsed fields once, then label the first failing check."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def first_failure(checks: list[tuple[Column, str]]) -> Column:
    """The label of the first check whose condition is false (or null), else null."""
    expr = None
    for ok, label in reversed(checks):
        cond = F.coalesce(ok, F.lit(False))
        expr = F.when(~cond, F.lit(label)) if expr is None else F.when(~cond, F.lit(label)).otherwise(expr)
    return expr


def evaluate_once(df: DataFrame, **exprs: Column) -> DataFrame:
    """Add ``exprs`` as columns computed exactly once per row.

    Filters on the results (for example ``reason IS NULL``) would otherwise be
    pushed below the projection with the expressions inlined, so an expensive
    parse such as ``from_json`` would run again inside the filter, once per
    reference. A one-element ``inline`` is a generator, which filters on its
    output cannot cross.
    """
    packed = F.struct(*[e.alias(name) for name, e in exprs.items()])
    return df.select("*", F.inline(F.array(packed)))
