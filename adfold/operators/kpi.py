"""Cross-channel KPI rollup at campaign, ad-group or ad level.

Three inputs are stacked by column name — delivery (impressions, clicks,
spend), platform-reported KPIs and analytics ("source of truth") KPIs — and
summed by the shared campaign keys, the keys of the chosen level and the
client's segment columns. KPI and segment names are configuration; they are
turned into column names by trimming, lower-casing and replacing spaces with
underscores, so ``" Funnel Stage "`` becomes ``funnel_stage``.

Platform KPI ``k`` contributes ``platform__k__volume`` and ``platform__k__revenue``;
analytics KPI ``k`` of source ``s`` contributes ``sot__s__k__volume`` and
``sot__s__k__revenue``. A column an input lacks is NULL there, and a sum over only
NULLs stays NULL. One aggregate with a map-side partial step does all the work.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Keys every input carries, in output order.
SHARED_KEYS = ("date", "source", "platform_source", "account_id", "account_name", "platform", "platform_id",
               "channel", "channel_id", "surface", "surface_id", "campaign_id", "campaign_name")
LEVEL_KEYS = {
    "campaign": (),
    "ad_group": ("ad_group_id", "ad_group_name"),
    "ad": ("ad_group_id", "ad_group_name", "ad_id", "ad_name"),
}
DELIVERY = ("impressions", "clicks", "spend")


def slug(name: str) -> str:
    """Column name of a configured KPI or segment name."""
    return name.strip().lower().replace(" ", "_")


def kpi_columns(platform_kpis: Sequence[str], sot_kpis: Sequence[tuple[str, str]]) -> list[str]:
    cols = []
    for k in platform_kpis:
        cols += [f"platform__{slug(k)}__volume", f"platform__{slug(k)}__revenue"]
    for source, k in sot_kpis:
        cols += [f"sot__{source}__{slug(k)}__volume", f"sot__{source}__{slug(k)}__revenue"]
    return cols


def stack(*inputs: DataFrame) -> DataFrame:
    """Union by column name; columns missing from an input are NULL."""
    out = inputs[0]
    for df in inputs[1:]:
        out = out.unionByName(df, allowMissingColumns=True)
    return out


def kpi_rollup(delivery: DataFrame, platform: DataFrame, analytics: DataFrame, level: str = "campaign",
               segments: Sequence[str] = (), platform_kpis: Sequence[str] = (),
               sot_kpis: Sequence[tuple[str, str]] = ()) -> DataFrame:
    """Sum delivery and KPI columns by campaign keys, ``level`` keys and segments."""
    if level not in LEVEL_KEYS:
        raise ValueError(f"level must be one of {sorted(LEVEL_KEYS)}, not {level!r}")
    stacked = stack(delivery, platform, analytics)
    metrics = list(DELIVERY) + kpi_columns(platform_kpis, sot_kpis)
    have = set(stacked.columns)
    keys = [F.col(k) for k in SHARED_KEYS + LEVEL_KEYS[level]]
    keys += [F.col(slug(s)) if slug(s) in have else F.lit(None).cast("string").alias(slug(s)) for s in segments]
    sums = [F.sum(F.col(m) if m in have else F.lit(None).cast("double")).alias(m) for m in metrics]
    return stacked.groupBy(*keys).agg(*sums)
