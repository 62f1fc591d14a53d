"""Aggregation to a grain.

Every model of the marketing pipeline ends in the same shape: group by a set of
dimensions, sum the additive metrics and keep the latest load date. NULL
dimension values group together (Spark's grouping treats NULLs as equal), and a
sum over only NULLs stays NULL. Whole-number sums are ``bigint``; money and
fractional counts are summed as decimals and widened to ``decimal(28,7)`` so a
long history cannot overflow the 14-digit input type.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHOLE = "bigint"
MONEY = "decimal(28,7)"


def sum_as(c: Column, dtype: str) -> Column:
    """``sum`` cast to a fixed result type (NULL when every input is NULL)."""
    return F.sum(c).cast(dtype)


def aggregate_to_grain(df: DataFrame, dims: Iterable[str], metrics: Mapping[str, str],
                       latest: Iterable[str] = ("insert_date",)) -> DataFrame:
    """Group ``df`` by ``dims``; sum each metric to its type; take the max of ``latest``.

    ``metrics`` maps a column name to ``bigint`` or ``decimal(28,7)``. Grouping is
    a hash aggregate with a map-side partial step, so a hot key (one campaign with
    a large share of the rows) is combined before the shuffle.
    """
    dims = list(dims)
    aggs = [F.expr(f"max(`{c}`) AS `{c}`") for c in latest]
    aggs += [F.expr(f"CAST(sum(`{m}`) AS {t}) AS `{m}`") for m, t in metrics.items()]
    return df.groupBy(*dims).agg(*aggs)

