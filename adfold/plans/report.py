"""The cross-channel daily report.

Pipeline, for one tenant::

    conformed feeds -> labelled platform rows -> stack (by column name)
      -> pacing group (from the unfilled labels) -> fill unknown labels
      -> ONE aggregate on the 19 dimensions + pacing group
      -> cost gates, from outcome totals per engine / connection (over all history)
      -> publish

The platform models, their stack and the regroup after filling are all sums and
maxima over the same rows, so they collapse into a single aggregate with one
shuffle. The gate totals are sums too: a first scan of the few columns they need adds
them up from the labelled rows, so the report itself is written only once. They are
joined to it with a size-checked broadcast instead of a window, which would put each
engine's rows — possibly a third of all rows — in one task.

Gates use totals over all dates, so date filters are applied only to the
finished report (:func:`report_for_period`).
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adfold.functions.dates import wall_clock
from adfold.config import DEFAULT_TENANT, Tenant
from adfold.functions.rules import pacing_group
from adfold.operators.aggregate import MONEY, WHOLE, aggregate_to_grain, sum_as
from adfold.operators.joins import left_lookup
from adfold.plans.feeds import FEEDS, conformed
from adfold.plans.platforms import PLATFORMS, present_feeds
from adfold.sources.snapshots import materialize, publish
from adfold.sources.tables import FEED_TABLES, read_table

# The canonical daily fact: 19 dimensions, the load date and 24 additive metrics.
FACT_DIMS = ("date", "device", "tactic", "product_category", "engine", "channel", "campaign_branded",
             "connection", "_dw_connection", "utm_content", "campaign", "product", "ad_group",
             "utm_campaign", "utm_medium", "utm_source", "ad_creative", "state", "ad")
FACT_METRICS = {
    "link_clicks": WHOLE, "engagement": WHOLE, "comments": WHOLE, "sessions": WHOLE,
    "new_user_sessions": WHOLE, "bounces": WHOLE, "pageviews": WHOLE, "video_views": WHOLE,
    "unique_purchases": WHOLE, "conversions_ga": WHOLE, "conversions_ntb": WHOLE, "conv_ntb": WHOLE,
    "spend": MONEY, "revenue_platform": MONEY, "revenue_ga": MONEY, "revenue_ntb": MONEY,
    "rev_ntb": MONEY, "product_revenue": MONEY, "item_quantity": MONEY,
    "eligible_impressions": MONEY, "impressions_for_calc_use_only": MONEY, "impressions": MONEY,
    "clicks": MONEY, "conversions_platform": MONEY,
}
FACT_COLUMNS = FACT_DIMS + ("insert_date",) + tuple(FACT_METRICS)

# Dimensions whose NULL is reported as 'Unknown', and those whose '' is too.
FILL_NULL = tuple(d for d in FACT_DIMS if d not in ("date", "connection", "_dw_connection"))
FILL_BLANK = ("tactic", "product_category", "utm_content", "campaign", "product", "ad")
GATED = ("spend1000", "spend_ga", "spend_conv", "spend_rev", "clicks_ga", "clicks_conv")
ENRICHED_COLUMNS = FACT_DIMS + ("tactic_pacing", "insert_date") + tuple(FACT_METRICS) + GATED
REPORT_COLUMNS = tuple(c for c in ENRICHED_COLUMNS if c != "_dw_connection")

ROLLUP_PLATFORMS = (*PLATFORMS, "google_ads", "walmart", "sprout", "target", "attentive")

REPORT_PERIOD = (dt.date(2024, 1, 1), dt.date(2024, 6, 30))


# ------------------------------------------------------------------ stacking
def to_fact_shape(rows: DataFrame) -> DataFrame:
    """Project labelled rows onto the fact's columns; a column a platform lacks is NULL.

    Whole numbers stay integral until summed; decimals carry their scale. Built
    as SQL expressions so the whole projection is one call into the JVM.
    """
    have = set(rows.columns)
    exprs = []
    for d in FACT_DIMS:
        t = "date" if d == "date" else "string"
        exprs.append(f"CAST({d if d in have else 'NULL'} AS {t}) AS {d}")
    exprs.append("CAST(insert_date AS date) AS insert_date")
    for m, t in FACT_METRICS.items():
        # sums widen by ten digits; up to 18 digits Spark adds decimals as whole numbers
        src_t = "bigint" if t == WHOLE else MONEY if m == "eligible_impressions" else "decimal(18,7)"
        exprs.append(f"CAST({m if m in have else 'NULL'} AS {src_t}) AS {m}")
    return rows.selectExpr(*exprs)


def stacked_rows(spark: SparkSession, root: str, tenant: Tenant = DEFAULT_TENANT,
                 platforms: tuple[str, ...] | None = None,
                 sources: dict[str, DataFrame] | None = None, landed: bool = False) -> DataFrame:
    """Labelled rows of every platform with a feed present, stacked by column name (no shuffle).

    ``landed`` includes the feeds that share a table with others.

    ``sources`` optionally replaces the raw tables under ``root`` (table name ->
    DataFrame), e.g. a version of the feeds loaded before a cut-off.
    """
    registry = all_platforms_registry()
    parts = []
    for name in platforms or tuple(registry):
        p = registry[name]
        if sources is not None:
            feeds = {f: conformed(sources[FEEDS[f].table], f, tenant) for f in p.feeds
                     if FEEDS[f].table in sources}
        else:
            feeds = present_feeds(spark, root, p, tenant, landed)
        if feeds:
            parts.append(to_fact_shape(p.label(feeds, tenant)))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def all_platforms_registry() -> dict:
    """Every platform model, warehouse feeds first, then the other connectors."""
    from adfold.plans.partners import PARTNER_PLATFORMS
    return {**PLATFORMS, **PARTNER_PLATFORMS}


def canonical_fact(stacked: DataFrame) -> DataFrame:
    """One row per distinct 19-dimension combination, metrics summed, latest load date."""
    return aggregate_to_grain(stacked, FACT_DIMS, FACT_METRICS).select(*FACT_COLUMNS)


# ---------------------------------------------------------------- enriching
def fill_unknown(df: DataFrame) -> DataFrame:
    """NULL -> 'Unknown' in the filled dimensions; '' -> 'Unknown' in six of them."""
    out = []
    for c in df.columns:
        if c in FILL_BLANK:
            out.append(f"coalesce(nullif(`{c}`, ''), 'Unknown') AS `{c}`")
        elif c in FILL_NULL:
            out.append(f"coalesce(`{c}`, 'Unknown') AS `{c}`")
        else:
            out.append(f"`{c}`")
    return df.selectExpr(*out)


def with_pacing(df: DataFrame) -> DataFrame:
    return df.withColumn("tactic_pacing", pacing_group(F.col("tactic"), F.col("connection"),
                                                       F.col("engine"), F.col("channel")))


def regrouped_fact(stacked: DataFrame) -> DataFrame:
    """Pacing group, filled labels, then one aggregate on the 19 dimensions + pacing group."""
    filled = fill_unknown(with_pacing(stacked))
    return aggregate_to_grain(filled, FACT_DIMS + ("tactic_pacing",), FACT_METRICS)


def coverage(fact: DataFrame) -> DataFrame:
    """All-history outcome totals per engine (sessions) and per connection (conversions,
    revenue), with whether each opens its cost gate (a NULL total does not)."""
    pairs = fact.groupBy("engine", "connection").agg(
        *(sum_as(F.col(c), MONEY).alias(c) for c in ("sessions", "conversions_platform", "revenue_platform")))
    # the rows are read once; few are left to be added up for each engine and connection
    scopes = pairs.selectExpr("""inline(array(
        named_struct('scope', 'engine', 'value', engine, 'total', sessions, 'revenue_total', CAST(NULL AS decimal(28,7))),
        named_struct('scope', 'connection', 'value', connection, 'total', conversions_platform, 'revenue_total', revenue_platform)))""")
    both = scopes.groupBy("scope", "value").agg(
        *(sum_as(F.col(c), MONEY).alias(c) for c in ("total", "revenue_total")))
    return both.withColumn("gate_open", F.coalesce(F.col("total") > 0, F.lit(False)))


def apply_gates(fact: DataFrame, cover: DataFrame) -> DataFrame:
    """Expose cost only where the matching outcome is measured anywhere in history."""
    eng = cover.where(F.col("scope") == "engine").select(
        "value", (F.col("total") > 0).alias("_ga_open"))
    conn = cover.where(F.col("scope") == "connection").select(
        "value", (F.col("total") > 0).alias("_conv_open"), (F.col("revenue_total") > 0).alias("_rev_open"))
    out = left_lookup(fact, eng, {"engine": "value"})
    out = left_lookup(out, conn, {"connection": "value"})
    ga, conv, rev = F.col("_ga_open"), F.col("_conv_open"), F.col("_rev_open")
    spend, clicks = F.col("spend"), F.col("clicks")
    return out.select(
        *[c for c in FACT_DIMS], "tactic_pacing", "insert_date", *FACT_METRICS,
        (spend * F.lit(Decimal("1000"))).cast(MONEY).alias("spend1000"),
        F.when(ga, spend).alias("spend_ga"), F.when(conv, spend).alias("spend_conv"),
        F.when(rev, spend).alias("spend_rev"), F.when(ga, clicks).alias("clicks_ga"),
        F.when(conv, clicks).alias("clicks_conv"))


def enrich(stacked: DataFrame) -> DataFrame:
    """Compute the gate totals, regroup and apply the gates.

    The totals are sums, so they are the same over the rows before they are regrouped.
    """
    cover = materialize(coverage(fill_unknown(stacked)), "coverage_totals")
    return apply_gates(regrouped_fact(stacked), cover)


# --------------------------------------------------------------- jobs
def all_platforms(spark: SparkSession, root: str) -> DataFrame:
    return canonical_fact(stacked_rows(spark, root))


def platform_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Stack of the ten platform-feed models, as far as their feeds have tables of their own."""
    return canonical_fact(stacked_rows(spark, root, platforms=ROLLUP_PLATFORMS))


def all_feeds_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Stack of the ten platform-feed models, those included whose feeds share a table."""
    return canonical_fact(stacked_rows(spark, root, platforms=ROLLUP_PLATFORMS, landed=True))


def enrich_fact(spark: SparkSession, root: str, tenant: Tenant = DEFAULT_TENANT) -> DataFrame:
    return enrich(stacked_rows(spark, root, tenant))


def build_report(spark: SparkSession, root: str, tenant: Tenant = DEFAULT_TENANT,
                 sources: dict[str, DataFrame] | None = None) -> DataFrame:
    """The 50-column report (not yet published); ``_dw_connection`` is dropped without
    regrouping, so two rows may share every remaining dimension."""
    return enrich(stacked_rows(spark, root, tenant, sources=sources)).select(*REPORT_COLUMNS)


def cross_channel_report(spark: SparkSession, root: str, tenant: Tenant = DEFAULT_TENANT,
                         out_root: str | None = None) -> DataFrame:
    """Build and publish the report as table ``cross_channel_report``; return the published rows.

    The published table is replaced whole: readers see the previous complete run
    until this one has committed every file.
    """
    return publish(build_report(spark, root, tenant), "cross_channel_report", out_root)


def report_lines(spark: SparkSession, root: str, tenant: Tenant = DEFAULT_TENANT) -> DataFrame:
    """The rows that ``all_feeds_report`` adds up, labelled as it labels them.

    Totals at a coarser grain than the report's are the same over these rows, and
    need neither its 20-key aggregate nor its cost gates.
    """
    return fill_unknown(stacked_rows(spark, root, tenant, landed=True))


def all_feeds_report(spark: SparkSession, root: str, tenant: Tenant = DEFAULT_TENANT,
                     out_root: str | None = None) -> DataFrame:
    """The report over all platforms, those included whose feeds share a table; published as ``all_feeds_report``."""
    rows = enrich(stacked_rows(spark, root, tenant, landed=True)).select(*REPORT_COLUMNS)
    return publish(rows, "all_feeds_report", out_root)


def report_for_period(spark: SparkSession, root: str, start: dt.date = REPORT_PERIOD[0],
                      end: dt.date = REPORT_PERIOD[1]) -> DataFrame:
    """Report rows dated within [start, end]; gates still decided over all history."""
    rep = build_report(spark, root)
    return rep.where(F.col("date").between(F.lit(start), F.lit(end))).select(
        "date", "tactic_pacing", "spend", "spend_ga", "spend_conv", "spend_rev", "clicks", "clicks_ga",
        "clicks_conv", "impressions", "sessions", "engine", "connection", "campaign")


def pacing_daily_totals(spark: SparkSession, root: str) -> DataFrame:
    """Daily delivery, cost and outcomes per pacing group and channel, for budget pacing."""
    rep = build_report(spark, root)
    return rep.groupBy("date", "tactic_pacing", "channel").agg(
        sum_as(F.col("spend"), MONEY).alias("spend"),
        sum_as(F.col("impressions"), MONEY).alias("impressions"),
        sum_as(F.col("clicks"), MONEY).alias("clicks"),
        sum_as(F.col("sessions"), WHOLE).alias("sessions"),
        sum_as(F.col("conversions_platform"), MONEY).alias("conversions_platform"),
        sum_as(F.col("revenue_platform"), MONEY).alias("revenue_platform"),
        sum_as(F.col("spend_ga"), MONEY).alias("spend_ga"),
        sum_as(F.col("spend_conv"), MONEY).alias("spend_conv"))


def pacing_groups(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct (tactic, connection, engine, channel) of the fact with its pacing group."""
    keys = stacked_rows(spark, root).select("tactic", "connection", "engine", "channel").distinct()
    return with_pacing(keys)


def coverage_totals(spark: SparkSession, root: str) -> DataFrame:
    fact = materialize(regrouped_fact(stacked_rows(spark, root)), "regrouped_fact")
    return coverage(fact)


# ---------------------------------------------------------------- freshness
def freshness(tables: dict[str, DataFrame], tenant: Tenant, as_of: dt.datetime,
              warn_after: dt.timedelta = dt.timedelta(days=1)) -> DataFrame:
    """Newest tenant load time per source and its status.

    One global aggregate per source, so a source without tenant rows still gives
    a row (with status ``error``). Load times after ``as_of`` count as fresh.
    """
    limit = wall_clock(as_of - warn_after)
    parts = []
    for name, df in tables.items():
        parts.append(df.where(F.col("client") == tenant.client)
                     .agg(F.max("insert_date").alias("max_loaded_at"))
                     .select(F.lit(name).alias("source"), "max_loaded_at"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    m = F.col("max_loaded_at")
    return out.select("source", "max_loaded_at",
                      F.when(m.isNull(), "error").when(m < limit, "warn").otherwise("pass").alias("status"))


def source_freshness(spark: SparkSession, root: str, tenant: Tenant = DEFAULT_TENANT) -> DataFrame:
    as_of = dt.datetime.combine(tenant.as_of, dt.time())
    return freshness({t: read_table(spark, root, t).select("client", "insert_date") for t in FEED_TABLES},
                     tenant, as_of)


# The freshness result as SQL (DuckDB)
SOURCE_FRESHNESS_SQL = """
WITH m AS (
  SELECT 'market_campaigns' AS source, (SELECT max(insert_date) FROM market_campaigns WHERE client = 'fernleaf') AS max_loaded_at
  UNION ALL SELECT 'search_ads', (SELECT max(insert_date) FROM search_ads WHERE client = 'fernleaf')
  UNION ALL SELECT 'social_ads', (SELECT max(insert_date) FROM social_ads WHERE client = 'fernleaf')
  UNION ALL SELECT 'web_sessions', (SELECT max(insert_date) FROM web_sessions WHERE client = 'fernleaf'))
SELECT source, max_loaded_at,
       CASE WHEN max_loaded_at IS NULL THEN 'error'
            WHEN max_loaded_at < TIMESTAMP '2025-01-01 00:00:00' - INTERVAL 1 DAY THEN 'warn'
            ELSE 'pass' END AS status
FROM m
"""


# ------------------------------------------------------------ monthly view
def monthly_rollup(rep: DataFrame) -> DataFrame:
    """The report rolled up to calendar months per engine, channel and pacing group.

    Cost gates keep their all-history decision: gated columns are summed as they
    appear in the daily report.
    """
    return rep.groupBy(F.trunc("date", "month").alias("month"), "engine", "channel", "tactic_pacing").agg(
        *[F.expr(f"CAST(sum(`{m}`) AS {t}) AS `{m}`") for m, t in (
            ("spend", MONEY), ("impressions", MONEY), ("clicks", MONEY), ("sessions", WHOLE),
            ("conversions_platform", MONEY), ("revenue_platform", MONEY), ("spend_ga", MONEY),
            ("spend_conv", MONEY), ("spend_rev", MONEY))])


def report_by_month(spark: SparkSession, root: str) -> DataFrame:
    return monthly_rollup(build_report(spark, root))
