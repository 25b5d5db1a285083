"""Personal data in documents: where it is, and documents with it masked.

Regular expressions propose spans. A checksum or a range confirms those that
have one: Luhn for payment cards, mod 97 for bank accounts, 255 for the parts
of an address. Kinds whose form alone proves little (a local phone number, a
national id, a birth date) get a low score that a telling word nearby raises.

Null text counts as empty. Repeated rows are judged each for themselves.
Everything is native Spark expressions on one row, so nothing is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from careops.llm.spans import apart_from, as_spans, masked, with_matches

# Kinds that are reported whenever they are well formed, in rank order. The
# lookbehinds only skip starts that cannot succeed, so that long runs of one
# character stay linear.
EMAIL = (r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++"
         r"(?:\.[A-Za-z0-9-]++)++")
IP = r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"
CARD = r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){11,}+"
PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
# Kinds that need a checksum or context.
IBAN_START = r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?=(?: ?[A-Z0-9]){11})"
NATIONAL_ID = r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])"
LOCAL_PHONE = r"(?<![0-9+-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9-])"
BIRTH_DATE = r"(?<![0-9/.-])(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{1,2}[/.][0-9]{1,2}[/.][0-9]{4})(?![0-9/-])"

#: Length of a bank account number, without spaces: the countries that use it.
IBAN_COUNTRIES = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV", 22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR",
    27: "BI CF CG CM DJ FR GA GF GP GQ GR IT KM MC MF MG MQ MR NC PF PM RE SM TD TF WF YT BL",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA", 30: "JO KW MU YE",
    31: "MT SC", 32: "LC", 33: "RU"}
IBAN = "^(?:" + "|".join(
    f"(?:{codes.replace(' ', '|')})[0-9]{{2}}(?: ?[A-Z0-9]){{{length - 4}}}"
    for length, codes in IBAN_COUNTRIES.items()) + ")(?![A-Za-z0-9])"
_IBAN_CHARS = 2 * max(IBAN_COUNTRIES)  # with a space before each character, and the character after

BASE_KINDS = ("email", "ip", "card", "phone")
#: kind: pattern, score of the bare form, words nearby that raise it.
CONTEXT_KINDS = {
    "national_id": (NATIONAL_ID, 0.4, r"(?i)\b(ssn|social security|tax id|national id)\b"),
    "local_phone": (LOCAL_PHONE, 0.3, r"(?i)\b(phone|call|tel|mobile|fax|cell|whatsapp)\b"),
    "birth_date": (BIRTH_DATE, 0.1, r"(?i)\b(born|birth|dob|birthday)\b"),
}
CONTEXT_CHARS = 40
CONTEXT_BONUS = 0.5
MIN_SCORE = 0.5


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """Whether a string of digits has a valid Luhn check digit."""
    places = F.split(F.reverse(digits), "")
    doubled = F.transform(places, lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(
        d.cast("int") * 2 - F.when(d.cast("int") > 4, 9).otherwise(0)))
    return F.aggregate(doubled, F.lit(0), lambda a, x: a + x) % 10 == 0


def passes_mod97(account: Column) -> Column:
    """Whether a bank account number (upper case, no spaces) leaves 1 modulo 97."""
    turned = F.concat(F.substring(account, 5, 64), F.substring(account, 1, 4))
    # A letter stands for the two digits 10 (A) to 35 (Z).
    return F.aggregate(F.split(turned, ""), F.lit(0), lambda rest, c: F.when(
        c.between("0", "9"), rest * 10 + c.cast("int")
    ).otherwise(rest * 100 + F.ascii(c) - 55) % 97) == 1


def _accounts(text: Column, starts: Column) -> Column:
    """Account numbers that begin at `starts`, each as long as its country's are.

    Spaces and capitals may follow a number, so only its length tells where it ends.
    """
    whole = F.transform(starts, lambda m: F.struct(m["start"].alias("start"), F.regexp_extract(
        F.substring(text, m["start"] + 1, F.lit(_IBAN_CHARS)), IBAN, 0).alias("value")))
    return F.transform(F.filter(whole, lambda m: m["value"] != ""), lambda m: F.struct(
        m["start"].alias("start"), (m["start"] + F.length(m["value"])).alias("end"), m["value"].alias("value")))


def _confirmed(kind: str, matches: Column) -> Column:
    if kind == "ip":
        return F.filter(matches, lambda m: ~F.exists(
            F.split(m["value"], r"\."),
            lambda p: (F.length(F.ltrim(p, F.lit("0"))) > 3) | (F.right(p, F.lit(3)).cast("int") > 255)))
    if kind == "card":
        return F.filter(matches, lambda m: F.when(
            F.length(_digits(m["value"])).between(12, 19), passes_luhn(_digits(m["value"]))
        ).otherwise(False))
    if kind == "phone":
        return F.filter(matches, lambda m: F.length(_digits(m["value"])).between(9, 15))
    if kind == "iban":
        return F.filter(matches, lambda m: passes_mod97(F.regexp_replace(m["value"], " ", "")))
    return matches


def with_personal_data(docs: DataFrame, text: str, out: str) -> DataFrame:
    """Add column `out`: all personal-data spans of `text`, sorted by start.

    Names that begin with `out` and an underscore are used in between.
    """
    base = dict(zip(BASE_KINDS, (EMAIL, IP, CARD, PHONE)))
    first, more = [], []
    for rank, (kind, pattern) in enumerate([*base.items(), ("iban", IBAN_START)]):
        name = f"{out}_{kind}"
        docs = with_matches(docs, name, text, pattern)
        found = _accounts(F.col(text), F.col(name)) if kind == "iban" else F.col(name)
        spans = as_spans(_confirmed(kind, found), rank, kind)
        (first if kind in base else more).append(spans)
    for rank, (kind, (pattern, score, words)) in enumerate(CONTEXT_KINDS.items(), len(base) + 1):
        name = f"{out}_{kind}"
        docs = with_matches(docs, name, text, pattern)
        near = lambda m: F.substring(
            F.col(text), F.greatest(m["start"] - CONTEXT_CHARS, F.lit(0)) + 1,
            m["end"] - m["start"] + 2 * CONTEXT_CHARS)
        scored = F.transform(F.col(name), lambda m: F.struct(
            m["start"].alias("start"), F.lit(rank).alias("rank"), m["end"].alias("end"),
            F.lit(kind).alias("kind"),
            (F.lit(score) + F.when(near(m).rlike(words), CONTEXT_BONUS).otherwise(0.0)).alias("score")))
        more.append(F.filter(scored, lambda s: s["score"] >= MIN_SCORE))
    docs = docs.withColumn(f"{out}_base", F.concat(*first)).withColumn(f"{out}_more", F.concat(*more))
    docs = docs.withColumn(out, F.array_sort(F.concat(
        F.col(f"{out}_base"), apart_from(F.col(f"{out}_more"), F.col(f"{out}_base")))))
    return docs.drop(*(c for c in docs.columns if c.startswith(f"{out}_")))


def find_personal_data(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document its key and `spans` (start, rank, end, kind, score) of personal data."""
    rows = docs.select(F.col(key).alias("key"), F.coalesce(text, F.lit("")).alias("text"))
    return with_personal_data(rows, "text", "spans").select(F.col("key").alias(key), "spans")


def mask_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """All columns of `docs`, with personal data in `text` replaced by <KIND>.

    Null text stays null. An `n_chars` column is brought up to date.
    """
    rows = docs.select(F.struct("*").alias("row"), F.coalesce(text, F.lit("")).alias("text"))
    rows = with_personal_data(rows, "text", "spans").withColumn(
        "masked", F.when(F.col("row")[text].isNotNull(), masked(F.col("text"), F.col("spans"))))
    fresh = {text: F.col("masked")}
    if "n_chars" in docs.columns:
        kind = docs.schema["n_chars"].dataType
        fresh["n_chars"] = F.when(F.size("spans") > 0, F.length("masked").cast(kind)).otherwise(
            F.col("row")["n_chars"])
    return rows.select(*(fresh.get(c, F.col("row")[c]).alias(c) for c in docs.columns))
