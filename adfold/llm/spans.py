"""Spans of a text that match patterns, as built-in column expressions.

A span is (start, end, value), start and end counted in code points from 0, end
exclusive. The matches of a pattern and the text between them come from two
built-in functions; running lengths over both give the positions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SPANS = "array<struct<start:int,end:int,value:string>>"
_FOUND = "array<struct<start:int,rank:int,end:int,kind:string>>"


def with_spans(rows: DataFrame, patterns: dict[str, tuple[str, str | None]], text: str = "text") -> DataFrame:
    """Add a column of spans for each pattern, leftmost first and never overlapping.

    ``patterns`` maps the new column to a regular expression and, if every match has
    a character of some kind, a cheaper expression that tells which texts to search.
    """
    found = rows
    for name, (pattern, needs) in patterns.items():
        matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
        found = found.withColumn(name, matches if needs is None else F.when(F.col(text).rlike(needs), matches))
    for name, (pattern, _) in patterns.items():
        found = found.withColumn(name, F.when(F.size(name) > 0, _positions(F.col(name), F.split(text, pattern, -1))).otherwise(
            F.array().cast(_SPANS)))
    return found


def _running_total(sizes: Column) -> Column:
    """Each number plus all before it. Sums reach twice as far back in every pass, so long arrays take few passes."""
    passes = F.sequence(F.lit(0), F.ceil(F.log2(F.size(sizes))).cast("int"))
    return F.aggregate(passes, sizes, lambda total, n: F.transform(
        total, lambda x, i: x + F.coalesce(F.get(total, i - F.call_function("shiftleft", F.lit(1), n)), F.lit(0))))


def _positions(matches: Column, between: Column) -> Column:
    sizes = F.zip_with(matches, F.slice(between, 1, F.size(matches)), lambda value, gap: F.char_length(gap) + F.char_length(value))
    return F.zip_with(matches, _running_total(sizes), lambda value, end: F.struct(
        (end - F.char_length(value)).alias("start"), end.alias("end"), value.alias("value")))


def named(kinds: dict[str, Column]) -> Column:
    """All spans of several kinds in one array, ordered by start and then by the order of ``kinds``."""
    def name(kind: str, rank: int) -> Callable[[Column], Column]:
        return lambda s: F.struct(s["start"].alias("start"), F.lit(rank).alias("rank"), s["end"].alias("end"), F.lit(kind).alias("kind"))

    return F.array_sort(F.concat(F.array().cast(_FOUND), *(F.transform(c, name(k, i)) for i, (k, c) in enumerate(kinds.items()))))


def written(found: Column) -> Column:
    """The spans of ``named`` as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def apart_from(spans: Column, others: Column) -> Column:
    """The spans that overlap none of the others."""
    return F.filter(spans, lambda s: ~F.exists(others, lambda o: (o["start"] < s["end"]) & (s["start"] < o["end"])))


def masked(text: Column, found: Column, mask: str) -> Column:
    """The text with every span replaced by ``mask``; overlapping spans are replaced together."""
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))

    def add(done: Column, span: Column) -> Column:
        before = F.when(span["start"] >= done["at"], F.concat(
            F.substring(text, done["at"] + 1, span["start"] - done["at"]), F.lit(mask))).otherwise("")
        return F.struct(F.greatest(done["at"], span["end"]).alias("at"), F.concat(done["text"], before).alias("text"))

    rest = F.aggregate(found, start, add, lambda done: F.concat(done["text"], F.substring(text, done["at"] + 1, F.char_length(text))))
    return F.when(F.size(found) > 0, rest).otherwise(text)
