"""What web campaigns earn beside the ad spend behind them, linked by campaign name.

Ad platforms and web analytics write one campaign's name differently, so names are
compared as sets of words. Only names that share one of their rarest words are
compared at all: two sets that overlap by half must share one of those.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adfold.operators.aggregate import MONEY, WHOLE, sum_as
from adfold.plans.report import report_lines
from adfold.sources.snapshots import materialize

# sets of words that stand for a missing name, in order
NAMELESS = ("", "unknown", "not set")
AMOUNTS = {"spend": MONEY, "clicks": MONEY, "sessions": WHOLE, "revenue": MONEY}
FROM_WEB = {"sessions": "sessions", "revenue": "revenue_ga"}  # the others come from the ad platforms


def name_words(name: str) -> str:
    """The distinct words of column ``name``, lower-cased and sorted, as SQL."""
    return f"array_sort(array_distinct(transform(regexp_extract_all({name}, r'[\\p{{L}}\\p{{Nd}}]+', 0), w -> lower(w))))"


def campaign_totals(report: DataFrame) -> DataFrame:
    """Amounts per side (web or ads) and set of words in the campaign's name; a missing name is NULL."""
    web = F.col("connection") == "Google Analytics Ad"
    ads = ~F.col("connection").startswith("Google Analytics") & (F.col("channel") != "Marketplaces")
    # names repeat on every row, so rows are added up before words are looked for
    raw = report.where(web | ads).groupBy(web.alias("web"), "campaign").agg(
        *(sum_as(F.when(web == F.lit(c in FROM_WEB), F.col(FROM_WEB.get(c, c))), t).alias(c) for c, t in AMOUNTS.items()))
    words = F.array_join(F.expr(name_words("campaign")), " ")
    named = raw.withColumn("name", F.when(~words.isin(*NAMELESS), words))
    return named.groupBy("web", "name").agg(*(F.coalesce(sum_as(F.col(c), t), F.lit(0).cast(t)).alias(c) for c, t in AMOUNTS.items()))


def linked_names(totals: DataFrame) -> DataFrame:
    """(name, campaign): the web campaign most like each ad campaign, if at least half of their words agree."""
    names = totals.where("name IS NOT NULL").select("web", "name", F.split("name", " ").alias("words"))
    each = names.select("web", "name", "words", F.explode("words").alias("word"))
    common = each.groupBy("word").agg(F.count("*").alias("uses"))
    ranked = each.join(common, "word").groupBy("web", "name").agg(
        F.array_sort(F.collect_list(F.struct("uses", "word"))).alias("ranked"))
    # sets that agree by half share a word among the rarest floor(n / 2) + 1 of each
    rare = ranked.select("web", F.split("name", " ").alias("words"), "name", F.explode(F.expr("slice(ranked, 1, size(ranked) div 2 + 1).word")).alias("word"))
    ads = rare.where("NOT web").select("word", "name", "words")
    web = rare.where("web").select("word", F.col("name").alias("campaign"), F.col("words").alias("web_words"))
    both = F.size(F.array_intersect("words", "web_words"))
    likeness = both / (F.size("words") + F.size("web_words") - both)
    alike = ads.join(web, "word").withColumn("likeness", likeness).where("likeness >= 0.5")
    return alike.groupBy("name").agg(F.min(F.struct(-F.col("likeness"), F.col("campaign"))).getField("campaign").alias("campaign"))


def campaign_return(report: DataFrame) -> DataFrame:
    """Visits and revenue of each web campaign, and the spend and clicks of the ad campaigns that belong to it.

    Ad campaigns without a counterpart, and rows without a campaign name, share the
    row whose campaign is NULL, so nothing is lost. Of equally similar web campaigns
    the first by name counts.
    """
    totals = materialize(campaign_totals(report), "campaign_totals")
    ads = totals.where("NOT web").join(linked_names(totals), "name", "left")
    sides = ads.select("campaign", F.col("name").isNotNull().cast("int").alias("named"), *AMOUNTS).unionByName(
        totals.where("web").select(F.col("name").alias("campaign"), F.lit(0).alias("named"), *AMOUNTS))
    return sides.groupBy("campaign").agg(
        sum_as(F.col("named"), WHOLE).alias("ad_campaigns"), *(sum_as(F.col(c), t).alias(c) for c, t in AMOUNTS.items())).withColumn(
        "return_on_spend", F.col("revenue").cast("double") / F.nullif(F.col("spend").cast("double"), F.lit(0.0)))


def campaign_return_job(spark: SparkSession, root: str) -> DataFrame:
    """Campaigns over the whole report of all feeds."""
    return campaign_return(report_lines(spark, root))
