"""Find personal data: patterns propose spans, checksums confirm them, nearby words adjust their score.

E-mail addresses, IP addresses, payment cards and international phone numbers
are reported whenever they pass their checks, and so are bank accounts of their
country's length. National phone numbers and identity numbers have no checksum; they
need a score of one half, which a telling word just before them gives.
Everything is a built-in column expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adfold.llm.spans import apart_from, masked, named, with_spans, written
from adfold.llm.tables import read

_LOCAL = "[A-Za-z0-9._%+-]"
# Possessive quantifiers and starts tied to the beginning of a run keep the search linear in the text's length
BASE = {
    "email": (rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "@"),
    "ip": (r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", r"[0-9]\.[0-9]"),
    "card": (r"[0-9](?:[\x20-]?[0-9]){11,}+", "[0-9]"),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", r"\+[0-9]"),
}
# The length of a bank account number by country
IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC",
    32: "LC", 33: "RU"}


def _iban_form(length: int, countries: str) -> str:
    groups, rest = divmod(length - 4, 4)
    return f"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?:\\x20?[A-Z0-9]{{4}}){{{groups}}}" + (f"\\x20?[A-Z0-9]{{{rest}}}" if rest else "")


MORE = {
    "iban": (rf"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?:{'|'.join(_iban_form(*x) for x in IBAN_LENGTHS.items())})(?![A-Za-z0-9])",
             "[A-Z]{2}[0-9]{2}"),
    "local_phone": (r"(?<![0-9.-])\(?[0-9]{3}\)?[\x20.-][0-9]{3}[.-][0-9]{4}(?![0-9.-])", "[0-9]{3}[.-][0-9]{4}"),
    "identity": (r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", "[0-9]-[0-9]{2}-[0-9]"),
}
OCTETS = r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})(?:\.|$)){4}$"
#: The score of a match by its form alone, and the words before it that raise the score by a half
SCORES = {
    "local_phone": (0.2, "phone|tel|call|fax|mobile|cell|contact|téléphone|teléfono"),
    "identity": (0.2, "ssn|social security|tax|identity|passport|national id"),
}
NEGATIVE = "version|invoice|order|serial|model|isbn|part no"  # words that lower it by a half
NEEDED, NEARBY = 0.5, 40


def _digits(span: Column) -> Column:
    return F.regexp_replace(span["value"], "[^0-9]", "")


def _valid_iban(span: Column) -> Column:
    """The check digits are right: as a number, letters being 10 to 35 and the first four moved last, it is 1 modulo 97."""
    plain = F.replace(span["value"], F.lit(" "), F.lit(""))
    turned = F.concat(F.substring(plain, 5, 40), F.substring(plain, 1, 4))

    def add(rest: Column, sign: Column) -> Column:
        value = F.ascii(sign)
        return F.when(value < 65, rest * 10 + value - 48).otherwise(rest * 100 + value - 55) % 97

    return F.aggregate(F.split(turned, ""), F.lit(0), lambda rest, sign: F.when(sign == "", rest).otherwise(add(rest, sign))) == 1


CHECKS = {
    "ip": lambda s: s["value"].rlike(OCTETS),
    "card": lambda s: F.char_length(_digits(s)).between(12, 19) & F.call_function("luhn_check", _digits(s)),
    "phone": lambda s: F.char_length(_digits(s)).between(9, 15),
    "iban": _valid_iban,
}


def _likely(spans: Column, kind: str) -> Column:
    """The spans that reach the needed score."""
    form, telling = SCORES[kind]

    def likely(span: Column) -> Column:
        start = F.greatest(span["start"] - NEARBY, F.lit(0))
        before = F.lower(F.substring(F.col("text"), start + 1, span["start"] - start))
        raised, lowered = (F.when(before.rlike(words), 0.5).otherwise(0) for words in (telling, NEGATIVE))
        return form + raised - lowered >= NEEDED

    return F.filter(spans, likely)


def _found(docs: DataFrame) -> DataFrame:
    """Add columns base and found, arrays of named spans, to ``docs``, whose texts aren't null."""
    rows = with_spans(docs, BASE | MORE)
    for kind, check in CHECKS.items():
        rows = rows.withColumn(kind, F.filter(kind, check))
    rows = rows.withColumn("base", named({k: F.col(k) for k in BASE}))
    for kind in MORE:
        apart = apart_from(F.col(kind), F.col("base"))
        rows = rows.withColumn(kind, F.when(F.size(kind) > 0, _likely(apart, kind) if kind in SCORES else apart).otherwise(F.col(kind)))
    return rows.withColumn("found", named({k: F.col(k) for k in BASE | MORE}))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Personal data in each row of ``docs`` (doc_id, text).

    Returns doc_id, n_email, n_ip, n_card, n_phone, base_sha256 (of these spans,
    written as kind:start:end) and spans (with the kinds that need a score). Null
    texts count as empty. Repeated rows get equal results; an empty table gives an
    empty result; other columns are ignored.
    """
    rows = _found(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")))
    return rows.select("doc_id", *(F.size(k).cast("long").alias(f"n_{k}") for k in BASE),
                       F.sha2(written(F.col("base")), 256).alias("base_sha256"), written(F.col("found")).alias("spans"))


def mask_personal_data(texts: DataFrame, mask: str = "[PRIVATE]") -> DataFrame:
    """``texts`` (text) with all personal data replaced by ``mask``."""
    return _found(texts.select(F.coalesce("text", F.lit("")).alias("text"))).select(
        masked(F.col("text"), F.col("found"), mask).alias("text"))


def find_personal_data_job(spark: SparkSession, root: str) -> DataFrame:
    """Find the personal data in all documents."""
    return find_personal_data(read(spark, root, "documents"))
