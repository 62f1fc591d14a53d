"""Feed conformance: one operator driven by a per-feed spec.

A raw feed arrives as delivered report lines. Conforming it keeps one tenant's
rows (and, for most feeds, closed days only), casts every column to its declared
type, renames it, and stamps constants such as the physical source name. Casts are
strict whatever the session's ANSI setting: a value that does not fit (an
integer overflow, a money value beyond ``decimal(14,7)``, NaN) fails the job
instead of silently turning NULL. Under ANSI mode ``CAST`` does this itself;
otherwise an explicit check is added.
Filters are written on raw columns so they reach the parquet scan.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adfold.config import Tenant
from adfold.functions.dates import closed_days

INT = "int"
MONEY = "decimal(14,7)"


@dataclass(frozen=True)
class Col:
    """One output column: ``alias`` from raw column ``src`` cast to ``kind``.

    ``kind`` is ``text`` (raw text, no trimming), ``date``, ``load`` (calendar date
    of a load timestamp), ``int``, ``money`` or ``const`` (``src`` is the value).
    """

    alias: str
    src: str | None = None
    kind: str = "text"

    def sql(self, strict: bool = True) -> str:
        """The column as a SQL expression (the projection is sent to Spark in one call).

        ``strict`` adds an explicit check that fails on values that do not fit,
        for sessions where ANSI mode (which makes ``CAST`` fail by itself) is off.
        """
        src = self.src if self.src is not None else self.alias
        if self.kind == "const":
            value = src.replace("'", "\\'")
            return f"CAST('{value}' AS string) AS `{self.alias}`"
        target = {"int": INT, "money": MONEY, "date": "date", "load": "date"}.get(self.kind, "string")
        if strict and self.kind in ("int", "money"):
            # strict whatever the session's ANSI setting: a value that does not fit fails the job
            msg = f"value does not fit {target} in column {src}: "
            return (f"CASE WHEN `{src}` IS NOT NULL AND try_cast(`{src}` AS {target}) IS NULL "
                    f"THEN raise_error(concat('{msg}', CAST(`{src}` AS string))) "
                    f"ELSE try_cast(`{src}` AS {target}) END AS `{self.alias}`")
        return f"CAST(`{src}` AS {target}) AS `{self.alias}`"


@dataclass(frozen=True)
class FeedSpec:
    """How one logical feed is conformed."""

    name: str
    table: str
    columns: tuple[Col, ...]
    date_col: str = "report_date"
    closed: bool = True
    filters: Callable[[Tenant], Column] | None = field(default=None)
    # raw text columns used only by ``filters``
    filter_cols: tuple[str, ...] = ()

    def raw_schema(self) -> T.StructType:
        """Schema of the raw feed as delivered: text, whole numbers as ``bigint``,
        money as ``double``, the load time as a timestamp, plus ``client``."""
        kinds = {"text": T.StringType(), "date": T.DateType(), "load": T.TimestampNTZType(),
                 "int": T.LongType(), "money": T.DoubleType()}
        fields = {"client": T.StringType()}
        for c in self.columns:
            if c.kind != "const":
                fields[c.src if c.src is not None else c.alias] = kinds[c.kind]
        for c in self.filter_cols:
            fields.setdefault(c, T.StringType())
        return T.StructType([T.StructField(n, t, True) for n, t in fields.items()])

    @property
    def source_name(self) -> str:
        for c in self.columns:
            if c.alias == "_dw_connection":
                return c.src
        return self.table


def in_feed(spec: FeedSpec, tenant: Tenant) -> Column:
    """Whether a raw row belongs to the tenant's feed: its client, closed days and the feed's filters."""
    cond = F.col("client") == F.lit(tenant.client)
    if spec.closed:
        cond = cond & closed_days(F.col(spec.date_col), tenant.as_of)
    if spec.filters is not None:
        cond = cond & spec.filters(tenant)
    return cond


def conform_feed(raw: DataFrame, spec: FeedSpec, tenant: Tenant) -> DataFrame:
    """Keep the tenant's rows of ``raw`` that pass ``spec``'s filters; cast and rename.

    Every kept input row gives one output row: repeated deliveries stay repeated,
    because downstream sums are defined over the rows as delivered.
    """
    ansi = raw.sparkSession.conf.get("spark.sql.ansi.enabled", "true").lower() == "true"
    return raw.where(in_feed(spec, tenant)).selectExpr(*[c.sql(strict=not ansi) for c in spec.columns])
