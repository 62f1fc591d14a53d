"""Joins against small, derived tables.

Broadcasting a table is only safe when its size is known to be small. These
helpers count the small side first (it is materialised, so the count is cheap)
and broadcast it only under a row bound; above the bound the join is left to
Spark's shuffle join (with AQE re-planning it at run time).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows under which a derived lookup table is broadcast to every task.
BROADCAST_MAX_ROWS = 1_000_000


def bounded(small: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``small`` marked for broadcast if it has at most ``max_rows`` rows, else as is."""
    return F.broadcast(small) if small.count() <= max_rows else small


def left_lookup(big: DataFrame, small: DataFrame, keys: dict[str, str], how: str = "left",
                max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Attach the columns of ``small`` to ``big`` by null-safe equality.

    ``keys`` maps a column of ``big`` to the matching column of ``small``; the
    small side's key columns are dropped from the result. NULL keys pair with
    NULL keys, which is what grouping by a nullable column produced.
    """
    renamed = small.select(*[F.col(c).alias(f"__k_{c}") if c in keys.values() else F.col(c)
                             for c in small.columns])
    side = bounded(renamed, max_rows)
    cond = reduce(lambda a, b: a & b,
                  [big[b].eqNullSafe(side[f"__k_{s}"]) for b, s in keys.items()])
    out = big.join(side, cond, how)
    return out.drop(*[f"__k_{s}" for s in keys.values()])
