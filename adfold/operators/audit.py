"""Comparing two versions of a table (a development build against production).

For each dimension separately, both versions are profiled — metric sums per
dimension value, rounded to two decimals — and the profiles are paired by a
full outer join on (dimension, value), so values found on one side only are
kept. Differences are judged on the rounded sums with a missing side counted as
zero.

All dimensions are profiled in **one scan** per side: the dimension columns are
cast to text and unpivoted into (name, value) pairs before a single aggregate,
rather than one grouped query per dimension. The aggregate combines map-side,
so a value held by a third of the rows costs no more than any other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Columns never used as audit dimensions: calendar and load-date columns.
DATE_COLUMNS = ("date", "report_date", "insert_date", "_dw_insert_date")


def _round2(c: Column, dtype: str | None) -> Column:
    r = F.round(c, 2)
    return r.cast(dtype) if dtype else r.cast("double")


def _exact(c: Column, dtype: T.DataType) -> Column:
    """Floating-point metrics are summed as decimals: a float sum depends on the order
    rows arrive in, which would let a sum ending in 5 at the third place round
    either way from one run to the next."""
    if isinstance(dtype, (T.FloatType, T.DoubleType)):
        return c.cast("decimal(38,10)")
    return c


def dimension_profile(df: DataFrame, dims: Sequence[str], metrics: Sequence[str],
                      where: Column | None = None, value_type: str | None = "decimal(38,2)"
                      ) -> DataFrame:
    """Per dimension and value, each metric's sum rounded half up to 2 decimals.

    A NULL dimension value is reported as the text ``NULL`` (and merges with a
    real ``'NULL'``). ``value_type`` fixes the type of the rounded sums
    (``None`` keeps Spark's type, e.g. ``double`` for double metrics).
    """
    if where is not None:
        df = df.where(where)
    pairs = F.array(*[F.struct(F.lit(d).alias("dim_column_name"),
                               F.coalesce(F.col(d).cast("string"), F.lit("NULL")).alias("dim_column_value"))
                      for d in dims])
    types = {f.name: f.dataType for f in df.schema.fields}
    long = df.select(F.inline(pairs), *[_exact(F.col(m), types[m]).alias(m) for m in metrics])
    return long.groupBy("dim_column_name", "dim_column_value").agg(
        *[_round2(F.sum(m), value_type).alias(f"sum_{m}") for m in metrics])


def audit_wide(dev: DataFrame, prod: DataFrame, dims: Sequence[str], metrics: Sequence[str],
               where: Column | None = None, value_type: str | None = "decimal(38,2)") -> DataFrame:
    """One row per dimension and paired value, with four columns per metric:
    ``<m>_has_difference``, ``<m>_dev_value``, ``<m>_prod_value``, ``<m>_diff`` (prod - dev)."""
    d = dimension_profile(dev, dims, metrics, where, value_type).alias("d")
    p = dimension_profile(prod, dims, metrics, where, value_type).alias("p")
    joined = d.join(p, (F.col("d.dim_column_name") == F.col("p.dim_column_name"))
                    & (F.col("d.dim_column_value") == F.col("p.dim_column_value")), "full_outer")
    cols = [F.coalesce(F.col("d.dim_column_name"), F.col("p.dim_column_name")).alias("dim_column_name"),
            F.col("d.dim_column_value").alias("dev_segment_value"),
            F.col("p.dim_column_value").alias("prod_segment_value")]
    zero = F.lit(0)
    for m in metrics:
        dv, pv = F.col(f"d.sum_{m}"), F.col(f"p.sum_{m}")
        cols += [(F.coalesce(dv, zero) != F.coalesce(pv, zero)).alias(f"{m}_has_difference"),
                 dv.alias(f"{m}_dev_value"), pv.alias(f"{m}_prod_value"),
                 _diff(pv, dv, value_type).alias(f"{m}_diff")]
    return joined.select(*cols)


def _diff(pv: Column, dv: Column, value_type: str | None) -> Column:
    d = pv - dv
    return d.cast(value_type) if value_type else d


def metrics_to_rows(wide: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """Turn each metric's group of audit columns into its own row (no extra scan)."""
    keys = ["dim_column_name", "dev_segment_value", "prod_segment_value"]
    rows = F.array(*[F.struct(F.lit(m).alias("metric_name"),
                              F.col(f"{m}_has_difference").alias("has_difference"),
                              F.col(f"{m}_dev_value").alias("dev_value"),
                              F.col(f"{m}_prod_value").alias("prod_value"),
                              F.col(f"{m}_diff").alias("prod_vs_dev_diff")) for m in metrics])
    long = wide.select(*keys, F.inline(rows))
    prod = F.col("prod_value")
    pct = (F.when(prod > 0, F.col("prod_vs_dev_diff").cast("double") / prod.cast("double"))
           .otherwise(F.lit(0.0)))
    return long.select("*", pct.alias("prod_vs_dev_pct_diff"))


def audit_long(dev: DataFrame, prod: DataFrame, dims: Sequence[str], metrics: Sequence[str],
               where: Column | None = None, value_type: str | None = "decimal(38,2)") -> DataFrame:
    """One row per dimension, paired value and metric, with ``prod_vs_dev_pct_diff``:
    diff / prod when prod > 0, else 0 (a fraction, not a percentage)."""
    return metrics_to_rows(audit_wide(dev, prod, dims, metrics, where, value_type), metrics)


def infer_roles(df: DataFrame, exclude: Sequence[str] = ()) -> tuple[list[str], list[str]]:
    """(dimensions, metrics) of a table from its schema, each sorted by name.

    Numeric columns are metrics, everything else a dimension; calendar and load
    date columns and the caller's exclusions are neither.
    """
    skip = set(exclude)
    dims, metrics = [], []
    for f in df.schema.fields:
        if f.name in skip:
            continue
        if isinstance(f.dataType, T.NumericType):
            metrics.append(f.name)
        elif f.name not in DATE_COLUMNS:
            dims.append(f.name)
    return sorted(dims), sorted(metrics)


def audit_auto(dev: DataFrame, prod: DataFrame, exclude: Sequence[str] = (),
               value_type: str | None = "double") -> DataFrame:
    """:func:`audit_long` with roles inferred from the production table's schema."""
    dims, metrics = infer_roles(prod, exclude)
    if not dims:
        raise ValueError("no dimension columns to audit")
    return audit_long(dev, prod, dims, metrics, value_type=value_type)
