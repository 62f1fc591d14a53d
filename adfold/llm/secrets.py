"""Find secrets: known forms, and strings that pass a battery of randomness tests.

Assigned passwords, access-key ids and long hexadecimal strings are found by form.
Other long strings are taken as keys if they look drawn at random from the
alphabet of an encoding that their characters suggest. Tests look for signs of
order: chi-squared tests of equal frequencies of characters and of kinds of
characters, runs tests about the middle of the alphabet and over kinds, and the
correlation of neighbouring characters. Names and words differ most in the kinds:
they have many vowels, and their digits and capitals stay together. Strings of similar
length and equal encoding are judged together: those for which order is
established at a false-discovery rate of 10 % are ordinary, the others secrets.
Everything is a built-in column expression; only counts of p-values by encoding
and length, a bounded number, reach the driver.
"""

from __future__ import annotations

from itertools import groupby

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adfold.llm.spans import apart_from, masked, named, with_spans, written
from adfold.llm.tables import read
from adfold.sources.snapshots import materialize

BASE = {
    "assign": (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", "[:=]"),
    "access": ("AKIA[A-Z0-9]{16,}+", "AKIA"),
    "hex": ("(?<![0-9a-f])[0-9a-f]{24,}+", None),
}
LONG = (r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}+", r"[0-9][A-Za-z0-9+/_-]{0,40}[A-Za-z]|[A-Za-z][A-Za-z0-9+/_-]{0,40}[0-9]")
# Encodings: what a string written in them looks like, and their alphabet; hyphens that aren't in it only part groups
ENCODINGS = {
    "hexadecimal": ("^(?=.*[0-9])(?=.*[A-F])[0-9A-F]+(?:-[0-9A-F]+)*$", "0123456789ABCDEF"),
    "small_hexadecimal": ("^(?=.*[0-9])(?=.*[a-f])[0-9a-f]+(?:-[0-9a-f]+)*$", "0123456789abcdef"),
    "base32": ("^(?=.*[2-7])(?=.*[A-Z])[A-Z2-7]+$", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"),
    "small_base32": ("^(?=.*[2-7])(?=.*[a-z])[a-z2-7]+$", "abcdefghijklmnopqrstuvwxyz234567"),
    "base36": ("^(?=.*[0-9])(?=.*[A-Z])[A-Z0-9]+$", "ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789"),
    "small_base36": ("^(?=.*[0-9])(?=.*[a-z])[a-z0-9]+$", "abcdefghijklmnopqrstuvwxyz0123456789"),
    "base62": ("^(?=.*[0-9])(?=.*[a-z])(?=.*[A-Z])[A-Za-z0-9]+$",
               "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"),
    "base64": ("^(?=.*[0-9])(?=.*[a-z])(?=.*[A-Z])[A-Za-z0-9+/]+$",
               "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"),
    "base64url": ("^(?=.*[0-9])(?=.*[a-z])(?=.*[A-Z])[A-Za-z0-9_-]+$",
                  "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789-_"),
}
# Kinds of characters that names and words mix otherwise than chance does: digits, vowels and consonants, small and capital, and signs
KINDS = ("0123456789", "aeiou", "bcdfghjklmnpqrstvwxyz", "AEIOU", "BCDFGHJKLMNPQRSTVWXYZ", "+/_-")
FALSE_DISCOVERIES = 0.1
_TESTED = "array<struct<start:int,end:int,encoding:string,size:int,level:int>>"


def _tail(z: Column) -> Column:
    """The chance that a standard normal variable exceeds z (a logistic approximation, right to 0.0002)."""
    return 1 / (1 + F.exp(F.greatest(F.lit(-500.0), F.least(F.lit(500.0), 1.5976 * z + 0.07056 * z * z * z))))


def _uneven(value: Column, shares: dict[str, float]) -> Column:
    """Chi-squared test of how often characters of each group occur, as a standard normal variable."""
    n, freedom = F.char_length(value).cast("double"), len(shares) - 1
    groups = F.array(*(F.struct(F.lit(f"[{signs}]").alias("signs"), F.lit(share).alias("share")) for signs, share in shares.items()))
    squares = F.aggregate(groups, F.lit(0.0), lambda total, g: total + F.pow(
        n - F.char_length(F.regexp_replace(value, g["signs"], F.lit(""))), F.lit(2)) / g["share"])
    spread = 2 / (9 * freedom)
    return (F.pow((squares / n - n) / freedom, F.lit(1 / 3)) - (1 - spread)) / spread**0.5


def _lasting(value: Column, alphabet: str) -> Column:
    """Runs test of whether digits, small and capital letters keep to themselves, as a standard normal variable."""
    n = F.char_length(value).cast("double")
    shares = [sum(kind(c) for c in alphabet) / len(alphabet) for kind in (str.isdigit, str.islower, str.isupper, lambda c: not c.isalnum())]
    same, thrice = (sum(share**power for share in shares) for power in (2, 3))
    runs = F.regexp_count(value, F.lit("[0-9]+|[a-z]+|[A-Z]+|[^0-9a-zA-Z]+"))
    variance = (n - 1) * same * (1 - same) + 2 * (n - 2) * (thrice - same**2)
    return ((n - 1) * (1 - same) - (runs - 1)) / F.sqrt(variance)


def _p_value(value: Column, alphabet: str) -> Column:
    """The combined p-value of the tests, against characters drawn independently and evenly."""
    k, n = len(alphabet), F.char_length(value).cast("double")
    squares = F.aggregate(F.array(*map(F.lit, alphabet)), F.lit(0.0), lambda total, sign: total + F.pow(
        n - F.char_length(F.replace(value, sign, F.lit(""))), F.lit(2)))
    spread = 2 / (9 * (k - 1))
    uneven = (F.pow((squares * k / n - n) / (k - 1), F.lit(1 / 3)) - (1 - spread)) / spread**0.5
    kinds = {"".join(sorted(c for c in kind if c in alphabet)): sum(c in alphabet for c in kind) / k for kind in KINDS if set(kind) & set(alphabet)}
    places = F.transform(F.filter(F.split(value, ""), lambda c: c != ""), lambda c: F.instr(F.lit(alphabet), c) - (k + 1) / 2)
    pairs = F.zip_with(places, F.slice(places, 2, F.size(places)), lambda a, b: F.struct(a.alias("a"), b.alias("b")))
    start = F.struct(F.lit(0.0).alias("changes"), F.lit(0.0).alias("products"))
    sums = F.aggregate(F.filter(pairs, lambda p: p["b"].isNotNull()), start, lambda s, p: F.struct(
        (s["changes"] + F.when(p["a"] * p["b"] < 0, 1.0).otherwise(0.0)).alias("changes"),
        (s["products"] + p["a"] * p["b"]).alias("products")))
    runs = (sums["changes"] - (n - 1) / 2) / F.sqrt((n - 1) / 4)
    serial = sums["products"] / ((k * k - 1) / 12) / F.sqrt(n - 1)
    return F.least(F.lit(1.0), 5 * F.least(_tail(uneven), _tail(_uneven(value, kinds)), _tail(_lasting(value, alphabet)), 2 * _tail(F.abs(runs)), 2 * _tail(F.abs(serial))))


def _tested(span: Column) -> Column:
    """Encoding, length class and p-value (in steps of a tenth of a power of ten) of a string."""
    encoding, p = F.lit(None).cast("string"), F.lit(None).cast("double")
    for name, (form, alphabet) in reversed(ENCODINGS.items()):
        matches = span["value"].rlike(form)
        signs = span["value"] if "-" in alphabet else F.replace(span["value"], F.lit("-"), F.lit(""))
        encoding, p = F.when(matches, F.lit(name)).otherwise(encoding), F.when(matches, _p_value(signs, alphabet)).otherwise(p)
    return F.struct(span["start"].alias("start"), span["end"].alias("end"), encoding.alias("encoding"),
                    F.floor(2 * F.log2(F.char_length(span["value"]))).cast("int").alias("size"),
                    F.least(F.lit(3000), F.floor(-10 * F.log10(F.greatest(p, F.lit(1e-300))))).cast("int").alias("level"))


def _with_candidates(docs: DataFrame) -> DataFrame:
    """Add the spans of each known form, all of them as base, and the tested strings to ``docs``, whose texts aren't null."""
    rows = with_spans(docs, BASE | {"long": LONG})
    rows = rows.withColumn("assign", F.filter("assign", lambda s: F.char_length(
        F.regexp_extract(s["value"], BASE["assign"][0], 1)) >= 6))
    rows = rows.withColumn("access", F.filter("access", lambda s: s["end"] - s["start"] >= 20))
    rows = rows.withColumn("base", named({k: F.col(k) for k in BASE}))
    encoded = F.filter(F.transform(apart_from(F.col("long"), F.col("base")), _tested), lambda s: s["encoding"].isNotNull())
    return rows.withColumn("tested", F.when(F.size("long") > 0, encoded).otherwise(F.array().cast(_TESTED)))


def ordered_levels(tested: DataFrame) -> dict[tuple[str, int], int]:
    """For each encoding and length class the level from which order is established (Benjamini and Hochberg's rule)."""
    counts = tested.select(F.inline("tested")).groupBy("encoding", "size", "level").count().collect()
    limits = {}
    for group, rows in groupby(sorted(counts), lambda r: (r.encoding, r["size"])):
        rows = sorted(rows, key=lambda r: -r.level)
        total, found = sum(r["count"] for r in rows), 0
        for r in rows:
            found += r["count"]
            if 10 ** (-r.level / 10) <= FALSE_DISCOVERIES * found / total:
                limits[group] = r.level
    return limits


def _secret(tested: Column, limits: dict[tuple[str, int], int]) -> Column:
    """The tested strings without those for which order is established."""
    def ordinary(s: Column) -> Column:
        limit = F.lit(None).cast("int")
        for (encoding, size), level in limits.items():
            limit = F.when((s["encoding"] == encoding) & (s["size"] == size), level).otherwise(limit)
        return F.coalesce(s["level"] >= limit, F.lit(False))

    return F.filter(tested, lambda s: ~ordinary(s))


def _all_found(limits: dict[tuple[str, int], int]) -> Column:
    return named({k: F.col(k) for k in BASE} | {"random": _secret(F.col("tested"), limits)})


def _candidates(docs: DataFrame) -> DataFrame:
    rows = _with_candidates(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")))
    return materialize(rows.select("doc_id", *BASE, "base", "tested"), "secrets")


def find_secrets(docs: DataFrame) -> DataFrame:
    """Secrets in each row of ``docs`` (doc_id, text).

    Returns doc_id, n_assign, n_access, n_hex, base_sha256 (of these spans, written
    as kind:start:end) and spans (with the strings found by the randomness tests).
    Null texts count as empty. Repeated rows get equal results; an empty table gives
    an empty result; other columns are ignored.
    """
    rows = _candidates(docs)
    return rows.select("doc_id", *(F.size(k).cast("long").alias(f"n_{k}") for k in BASE),
                       F.sha2(written(F.col("base")), 256).alias("base_sha256"),
                       written(_all_found(ordered_levels(rows))).alias("spans"))


def mask_secrets(docs: DataFrame, mask: str = "[SECRET]") -> DataFrame:
    """``docs`` with every secret in the texts replaced by ``mask``; all rows and columns stay."""
    limits = ordered_levels(_candidates(docs))
    texts = _with_candidates(docs.select(F.struct("*").alias("row"), F.coalesce("text", F.lit("")).alias("text")))
    rows = texts.select("row", "text", _all_found(limits).alias("found"))
    text = F.when(F.col("row.text").isNotNull(), masked(F.col("text"), F.col("found"), mask))
    changed = rows.select("row", text.alias("text"))
    length = F.char_length("text")
    return changed.select(*(
        F.col("text") if c == "text" else F.coalesce(length.cast(kind), F.lit(0).cast(kind)).alias(c) if c == "n_chars"
        else F.col("row")[c].alias(c) for c, kind in docs.dtypes))


def find_secrets_job(spark: SparkSession, root: str) -> DataFrame:
    """Find the secrets in all documents."""
    return find_secrets(read(spark, root, "documents"))
