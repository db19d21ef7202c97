"""Format-preserving pseudonyms for personal numbers, dates and mail addresses.

A value that passes its format's checks is replaced by another one of the same format. A keyed Feistel
network permutes the digits, so equal values get equal pseudonyms in every document, and different ones
stay different. Everything is a SQL expression; no row leaves the JVM.
"""

from __future__ import annotations

import secrets
from collections.abc import Callable
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ROUNDS = 6
#: The column that holds the secret key while texts are worked on.
SECRET = "_pseudonym_key"
#: Card numbers, phone numbers, network addresses, social security numbers, dates and mail addresses.
CARD = r"(?<![\w.-])(?:\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{4,5})(?![\w-])"
PHONE = r"(?<![\w.])\+\d{1,3}[ .-]?(?:\(\d{1,4}\)|\d{1,4})(?:[ .-]?\d{2,4}){2,4}(?!\w)|(?<![\w.])\(\d{3}\) ?\d{3}-\d{4}(?!\w)|(?<![\w.-])\d{3}-\d{3}-\d{4}(?![\w-])"
ADDRESS = r"(?<![\w.])\d{1,3}(?:\.\d{1,3}){3}(?![\w]|\.\d)"
SOCIAL = r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])"
DATE = r"(?<![\w.-])(?:\d{4}-\d{2}-\d{2}|\d{2}[./]\d{2}[./]\d{4})(?![\w-])"
#: Possessive loops keep no way back, so an address or word of any length costs no stack and one pass; it starts where
#: its characters do, or right after the value before it.
MAIL = (r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@(?=[A-Za-z0-9-])"
        r"(?:[A-Za-z0-9-]*+(?:\.(?![A-Za-z]{2})[A-Za-z0-9-]++)*+\.[A-Za-z]{2,}+)++")
PERSONAL = "|".join((MAIL, DATE, SOCIAL, PHONE, ADDRESS, CARD))


def _round(half: Column, i: int, key: Column, tag: str, size: Column) -> Column:
    return F.pmod(F.conv(F.substring(F.sha2(F.concat_ws("|", key, F.lit(f"{tag}|{i}"), size, half), 256), 1, 14), 16, 10).cast("long"), size)


def _step(i: int, low: Column, high: Column, key: Column, tag: str) -> Callable[[Column], Column]:
    """One round of the network, as a function of the state alone: a second argument would get an element's index."""
    if i % 2 == 0:
        return lambda s: F.struct(F.pmod(s["a"] + _round(s["b"], i, key, tag, low), low).alias("a"), s["b"].alias("b"))
    return lambda s: F.struct(s["a"].alias("a"), F.pmod(s["b"] + _round(s["a"], i, key, tag, high), high).alias("b"))


def permute(value: Column, low: Column, high: Column, key: Column, tag: str) -> Column:
    """A keyed permutation of the numbers from 0 to low * high - 1.

    The number is split into a part below `low` and one below `high`; rounds add a keyed digest of one
    part to the other, each within its own range, which can be undone step by step.
    """
    state = F.struct(F.pmod(value, low).alias("a"), F.floor(value / low).cast("long").alias("b"))
    for i in range(ROUNDS):
        # a one-element transform binds the state to a name, so that it is worked out once a round
        state = F.transform(F.array(state), _step(i, low, high, key, tag))[0]
    return F.transform(F.array(state), lambda s: s["b"] * low + s["a"])[0]


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, r"\D", "")


def _permuted_digits(digits: Column, key: Column, tag: str) -> Column:
    """As many digits as before, up to 18, permuted among all numbers of that length."""
    n = F.length(digits)
    low = F.rpad(F.lit("1"), F.floor(n / 2).cast("int") + 1, "0").cast("long")
    high = F.rpad(F.lit("1"), n - F.floor(n / 2).cast("int") + 1, "0").cast("long")
    return F.lpad(permute(digits.cast("long"), low, high, key, tag).cast("string"), n, "0")


def luhn_sum(digits: Column) -> Column:
    """Sum of a card number's digits, every second one from the right doubled."""
    each = F.transform(F.split(F.reverse(digits), ""), lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(
        F.floor(d.cast("int") * 2 / 10).cast("int") + F.pmod(d.cast("int") * 2, F.lit(10))))
    return F.aggregate(each, F.lit(0), lambda a, d: a + F.coalesce(d, F.lit(0)))


def _refill(shape: Column, digits: Column) -> Column:
    """The shape with its digits replaced in order by the given ones."""
    places = F.split(shape, "")
    filled = F.aggregate(places, F.struct(F.lit("").alias("out"), F.lit(1).alias("next")),
                         lambda s, c: F.when(c.rlike("[0-9]"), F.struct(F.concat(s["out"], F.substr(digits, s["next"], F.lit(1))).alias("out"), (s["next"] + 1).alias("next")))
                         .otherwise(F.struct(F.concat(s["out"], c).alias("out"), s["next"].alias("next"))))
    return filled["out"]


def _card(value: Column, key: Column) -> Column:
    digits = _digits(value)
    body = F.concat(F.substring(digits, 1, 1), _permuted_digits(F.substr(digits, F.lit(2), F.length(digits) - 2), key, "card"))
    last = F.pmod(10 - F.pmod(luhn_sum(F.concat(body, F.lit("0"))), F.lit(10)), F.lit(10)).cast("string")
    return F.when(F.pmod(luhn_sum(digits), F.lit(10)) == 0, _refill(value, F.concat(body, last)))


def _phone(value: Column, key: Column) -> Column:
    """The country code and all but the last seven digits stay."""
    digits = _digits(value)
    keep = F.length(digits) - 7
    return F.when(F.length(digits).between(8, 15), _refill(value, F.concat(F.substr(digits, F.lit(1), keep), _permuted_digits(F.substr(digits, keep + 1, F.lit(7)), key, "phone"))))


def _address(value: Column, key: Column) -> Column:
    parts = F.transform(F.split(value, r"\."), lambda x: x.cast("int"))
    number = F.aggregate(parts, F.lit(0).cast("long"), lambda a, x: a * 256 + x)
    new = permute(number, F.lit(65536).cast("long"), F.lit(65536).cast("long"), key, "address")
    return F.when(F.forall(parts, lambda x: x < 256), F.transform(F.array(new), lambda n: F.concat_ws(
        ".", *(F.pmod(F.shiftright(n, k), F.lit(256)).cast("string") for k in (24, 16, 8, 0))))[0])


def _social(value: Column, key: Column) -> Column:
    """Another number that can be issued: the first group is not 000, 666 or above 899, and no group is all zeros."""
    area, group, serial = (F.substring(value, at, n).cast("long") for at, n in ((1, 3), (5, 2), (8, 4)))
    low, high = 898 * 99, 9999
    number = (serial - 1) * low + (area - 1 - (area > 666).cast("long")) * 99 + group - 1
    new = permute(number, F.lit(low).cast("long"), F.lit(high).cast("long"), key, "social")

    def written(n: Column) -> Column:
        first = F.floor(F.pmod(n, F.lit(low)) / 99)
        return F.format_string("%03d-%02d-%04d", first + 1 + (first >= 665).cast("long"), F.pmod(F.pmod(n, F.lit(low)), F.lit(99)) + 1, F.floor(n / low) + 1)

    return F.when(area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0), F.transform(F.array(new), written)[0])


def _date(value: Column, key: Column) -> Column:
    """A day of the same 400 years, which repeat exactly, for each form a date is written in."""
    low, high = 189, 773  # together the 146,097 days of 400 years
    span = low * high
    out = F.lit(None).cast("string")
    for form in ("dd.MM.yyyy", "MM/dd/yyyy", "dd/MM/yyyy", "yyyy-MM-dd"):
        day = F.unix_date(F.to_date(F.try_to_timestamp(value, F.lit(form))))
        first = F.floor(day / span) * span
        moved = first + permute((day - first).cast("long"), F.lit(low).cast("long"), F.lit(high).cast("long"), key, "date")
        out = F.when(day.isNotNull(), F.date_format(F.date_from_unix_date(moved.cast("int")), form)).otherwise(out)
    return out


def _mail(value: Column, key: Column) -> Column:
    """A keyed digest for the name, and a reserved domain."""
    return F.concat(F.lit("user"), F.substring(F.sha2(F.concat_ws("|", key, F.lit("mail"), F.lower(value)), 256), 1, 16), F.lit("@example.invalid"))


def pseudonym(value: Column, key: Column) -> Column:
    """The pseudonym of a found value, or the value itself where it fails its format's checks."""
    whole = lambda pattern: value.rlike(f"^(?:{pattern})$")
    new = (F.when(F.contains(value, F.lit("@")), _mail(value, key)).when(whole(DATE), _date(value, key))
           .when(whole(SOCIAL), _social(value, key))
           .when(whole(PHONE), _phone(value, key)).when(whole(ADDRESS), _address(value, key)).when(whole(CARD), _card(value, key)))
    return F.coalesce(new, value)


def pseudonymise(documents: DataFrame, key: str, text: str = "text") -> DataFrame:
    """The documents with every personal value in the text replaced; all other columns stay as they are.

    key is the secret of the permutation; the same key links values across tables. A null text stays null. The key
    reaches the expressions through a one-row subquery, so plans and event logs do not show it.
    """
    secret = documents.sparkSession.sql("SELECT * FROM VALUES (:secret) AS keys(secret)", args={"secret": key}).scalar()
    found = F.regexp_extract_all(F.col(text), F.lit(PERSONAL), F.lit(0))
    rest = F.split(F.col(text), PERSONAL, -1)
    joined = F.array_join(F.flatten(F.zip_with(rest, found, lambda r, v: F.array(r, F.coalesce(pseudonym(v, F.col(SECRET)), F.lit(""))))), "")
    return documents.withColumn(SECRET, secret).withColumn(text, F.when(F.col(text).rlike(r"[0-9@]"), joined).otherwise(F.col(text))).drop(SECRET)


@cache
def _application_key(application: str) -> str:
    """A random secret for one application. It is kept in this process alone, so neither settings nor event logs show it."""
    return secrets.token_hex(32)


def secret_key(spark: SparkSession) -> str:
    """The setting spark.cardwatch.pseudonymKey, which links values across applications.

    Without it, a cluster's application gets a random secret of its own: its pseudonyms agree with each other and nobody
    can undo them. Local sessions use a key that is no secret.
    """
    key = spark.conf.get("spark.cardwatch.pseudonymKey", None)
    if not key and not spark.sparkContext.master.startswith("local"):
        return _application_key(spark.sparkContext.applicationId)
    return key or "cardwatch"


def pseudonymised_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents with the personal numbers, dates and mail addresses in them replaced."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return pseudonymise(documents.select("doc_id", "text"), secret_key(spark))
