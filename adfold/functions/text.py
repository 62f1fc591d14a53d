"""Text helpers used by the labelling rules.

Keyword tests in the rules are case-insensitive substrings of the lower-cased
text unless a rule says otherwise; NULL text matches no test.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def contains_any(text: Column, words: Iterable[str]) -> Column:
    """True when ``text`` contains any of ``words`` (case as given)."""
    cond = None
    for w in words:
        c = text.contains(w)
        cond = c if cond is None else (cond | c)
    return cond


def capitalize_first(s: Column) -> Column:
    """First character upper case, the rest lower case; NULL stays NULL.

    Unlike ``initcap`` this does not capitalise later words.
    """
    return F.concat(F.upper(F.substring(s, 1, 1)), F.lower(F.substring(s, 2, 2_147_483_647)))


def name_token(s: Column, n: int, sep: str = "_") -> Column:
    """The ``n``-th (1-based) ``sep``-separated token, ``''`` when there is none."""
    return F.split_part(s, F.lit(sep), F.lit(n))


def first_match(rules: Iterable[tuple[Column, Column | str | None]],
                default: Column | str | None = None) -> Column:
    """Ordered rules, first match wins; ``default`` is a label, a column or NULL."""
    expr = None
    for cond, label in rules:
        val = label if isinstance(label, Column) else F.lit(label)
        expr = F.when(cond, val) if expr is None else expr.when(cond, val)
    if default is None:
        return expr
    return expr.otherwise(default if isinstance(default, Column) else F.lit(default))


def keyword_rules(text: Column, rules: Iterable[tuple[str | tuple[str, ...], str]],
                  default: str | None = "Unknown") -> Column:
    """Label by the first rule whose keyword(s) occur in ``text`` (already lower-cased)."""
    pairs = []
    for words, label in rules:
        words = (words,) if isinstance(words, str) else words
        pairs.append((contains_any(text, words), label))
    return first_match(pairs, default)


def recode(c: Column, mapping: Iterable[tuple[str | tuple[str, ...], str]],
           default: Column | str | None) -> Column:
    """Exact, case-sensitive value map."""
    pairs = []
    for values, label in mapping:
        values = (values,) if isinstance(values, str) else values
        pairs.append((c.isin(*values), label))
    return first_match(pairs, default)
