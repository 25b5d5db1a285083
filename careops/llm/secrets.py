"""Secrets in documents: credentials in a known form and random-looking tokens.

Assignments to names such as `password`, access key ids and long lower-case
hex strings are reported by their form. Other long tokens are put to a battery
of randomness tests. The encoding (hex with or without dashes, base 32, 36, 62
or 64) is inferred from the kinds of characters used. Under that encoding a generated key draws each character
uniformly and independently, so three tests look for structure instead: the
chi-squared test of character classes, the runs test of the upper and lower
half of the alphabet, and the serial correlation of neighbours.

Tokens proven structured are words, identifiers or paths. The
Benjamini-Hochberg procedure, run over all tokens of similar length, sets the
p-value below which a token counts as structured, so that at most a stated
share of the tokens cleared this way are truly random. All others are reported.

Null text counts as empty. Everything is native Spark expressions; only tokens
with their p-values are counted across documents.
"""

from __future__ import annotations

import math
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from careops.sources.durable import durable
from careops.llm.spans import SPAN, apart_from, as_spans, with_matches

ASSIGN = (r"""(?:[pP][aA][sS][sS][wW][oO][rR][dD]|[pP][aA][sS][sS][wW][dD]|[sS][eE][cC][rR][eE][tT]"""
          r"""|[tT][oO][kK][eE][nN]|[aA][pP][iI]_?[kK][eE][yY])["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=-]+""")
ASSIGNED_VALUE = r"""^[^:=]*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)$"""
ACCESS = r"AKIA[A-Z0-9]{12,}+"
HEX = r"(?<![0-9a-f])[0-9a-f]{32,}+"
BASE_KINDS = ("assign", "access", "hex")

MIN_TOKEN = 16
TOKEN = rf"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{{{MIN_TOKEN},}}+={{0,2}}+"
#: Highest share of truly random tokens among those cleared as structured.
FALSE_DISCOVERY_RATE = 0.01

_LETTERS = ("[etaoinsrhl]", "[bcdfgjkmpquvwxyz]")
# Per encoding, the first that fits holds: which tokens have it, the alphabet in order, and character
# classes for the chi-squared test. Frequent letters of natural text stand apart.
ENCODINGS = {
    "hex": ("^(?:[0-9a-f]+|[0-9A-F]+)$", "0123456789abcdef", ("[0-3]", "[4-7]", "[89ab]", "[cdef]")),
    "dashed_hex": ("^(?:[0-9a-f-]+|[0-9A-F-]+)$", "0123456789abcdef", ("[0-3]", "[4-7]", "[89ab]", "[cdef]")),
    "base32": ("^[A-Z2-7]+=*$", "abcdefghijklmnopqrstuvwxyz234567", (*_LETTERS, "[2-7]")),
    "base36": ("^(?:[a-z0-9]+|[A-Z0-9]+)$", "abcdefghijklmnopqrstuvwxyz0123456789", (*_LETTERS, "[0-9]")),
    "base62": ("^[A-Za-z0-9]+=*$", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789",
               ("[A-Z]", *_LETTERS, "[0-9]")),
    "base64": ("", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/",
               ("[A-Z]", *_LETTERS, "[0-9]", "[+/]")),
}


def _normal_tail(z: Column) -> Column:
    """Upper tail of the standard normal distribution, to about 1e-4."""
    z = F.least(F.greatest(z, F.lit(-8.0)), F.lit(8.0))
    return 1 / (1 + F.exp(1.5976 * z + 0.070566 * z * z * z))


def _chi_squared_p(token: Column, alphabet: str, classes: tuple[str, ...]) -> Column:
    n, total = F.length(token), F.lit(0.0)
    for chars in classes:
        share = len(re.findall(chars, alphabet)) / len(alphabet)
        seen = n - F.length(F.regexp_replace(token, chars, ""))
        total = total + (seen - n * share) ** 2 / (n * share)
    free = len(classes) - 1
    spread = 2 / (9 * free)
    return _normal_tail((F.pow(total / free, F.lit(1 / 3)) - (1 - spread)) / math.sqrt(spread))


def _runs_p(token: Column, alphabet: str) -> Column:
    lower = f"[{alphabet[:len(alphabet) // 2]}]"
    n = F.length(token)
    low = n - F.length(F.regexp_replace(token, lower, ""))
    high = n - low
    runs = F.size(F.regexp_extract_all(token, F.lit(f"{lower}++|[^{lower[1:-1]}]++"), F.lit(0)))
    mean = 2.0 * low * high / n + 1
    variance = (mean - 1) * (mean - 2) / (n - 1)
    return F.when((low == 0) | (high == 0) | (variance <= 0), 0.0).otherwise(
        2 * _normal_tail(F.abs(runs - mean) / F.sqrt(variance)))


def _serial_p(token: Column, alphabet: str) -> Column:
    n = F.length(token)
    codes = F.transform(
        F.split(token, ""), lambda c: F.position(c, F.lit(alphabet)).cast("double"))
    zero = F.struct(*(F.lit(0.0).alias(c) for c in ("sum", "squares", "pairs", "last")))
    sums = F.aggregate(codes, zero, lambda a, x: F.struct(
        (a["sum"] + x).alias("sum"), (a["squares"] + x * x).alias("squares"),
        (a["pairs"] + a["last"] * x).alias("pairs"), x.alias("last")))
    return F.transform(F.array(sums), lambda s: F.when(
        s["squares"] * n - s["sum"] * s["sum"] <= 0, 0.0
    ).otherwise(2 * _normal_tail(F.abs(
        (s["pairs"] * n - s["sum"] * s["sum"]) / (s["squares"] * n - s["sum"] * s["sum"])
    ) * F.sqrt(n))))[0]


def randomness_p(value: Column) -> Column:
    """How well a token agrees with uniform random characters: 0 (structured) to 1.

    The smallest p-value of the three tests, corrected for there being three.
    """
    bare = F.translate(F.regexp_replace(value, "=+$", ""), "-_", "+/")
    found = F
    for name, (form, alphabet, classes) in ENCODINGS.items():
        token = bare if name in ("base62", "base64") else F.lower(F.translate(bare, "+", ""))
        p = F.least(F.lit(1.0), 3 * F.least(
            _chi_squared_p(token, alphabet, classes), _runs_p(token, alphabet), _serial_p(token, alphabet)))
        found = found.when(value.rlike(form), p) if form else found.otherwise(p)
    # Dashes alone leave nothing to test.
    return F.when(value.rlike("[A-Za-z0-9]{2}"), found).otherwise(0.0)


def _length_class(length: Column) -> Column:
    """Half octaves, since short tokens are much harder to prove structured."""
    return F.least(F.floor(2 * F.log2(length / MIN_TOKEN)), F.lit(13)).cast("int")


def structure_thresholds(tokens: DataFrame, rate: float = FALSE_DISCOVERY_RATE) -> DataFrame:
    """Per length class the largest p-value that still proves structure.

    `tokens` has `length_class` and `p`. P-values are counted in steps of a
    hundredth of a power of ten, so at most some 1,600 rows a class are ranked.
    """
    step = F.floor(100 * F.log10(F.greatest("p", F.lit(1e-16)))).cast("int")
    bins = tokens.groupBy("length_class", step.alias("step")).agg(F.count("*").alias("n"))
    upto = Window.partitionBy("length_class").orderBy("step")
    all_of = Window.partitionBy("length_class")
    ranked = bins.select(
        "length_class", F.pow(F.lit(10.0), (F.col("step") + 1) / 100).alias("p"),
        F.sum("n").over(upto).alias("below"), F.sum("n").over(all_of).alias("n"))
    return ranked.where(F.col("p") <= rate * F.col("below") / F.col("n")).groupBy(
        "length_class").agg(F.max("p").alias("threshold"))


def find_secrets(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document its key and `spans` (start, rank, end, kind, score) of secrets, by start.

    Kinds are `assign`, `access`, `hex` and, from the randomness tests, `random`;
    the score of the last is its p-value. Rows that repeat a key are each reported.
    """
    rows = docs.select(F.col(key).alias("key"), F.coalesce(text, F.lit("")).alias("text"))
    for kind, pattern in zip((*BASE_KINDS, "token"), (ASSIGN, ACCESS, HEX, TOKEN)):
        rows = with_matches(rows, kind, "text", pattern)
    assigned = F.filter("assign", lambda m: F.length(
        F.regexp_extract(m["value"], ASSIGNED_VALUE, 1)) >= 8)
    base = F.concat(*(as_spans(assigned if kind == "assign" else F.col(kind), rank, kind)
                      for rank, kind in enumerate(BASE_KINDS)))
    rows = rows.withColumn("base", base)
    tokens = F.transform("token", lambda m: F.struct(
        m["start"].alias("start"), F.lit(len(BASE_KINDS)).alias("rank"), m["end"].alias("end"),
        F.lit("random").alias("kind"), randomness_p(m["value"]).alias("score")))
    found = durable(rows.select(
        "key", "base", F.when(F.size("token") > 0, apart_from(tokens, F.col("base"))).otherwise(
            F.array().cast(SPAN)).alias("tokens")))
    length_class = lambda t: _length_class(t["end"] - t["start"])
    thresholds = structure_thresholds(found.select(F.explode("tokens").alias("t")).select(
        length_class(F.col("t")).alias("length_class"), F.col("t.score").alias("p")))
    # One row with an entry for each of at most fourteen length classes.
    cut = thresholds.agg(F.map_from_entries(F.collect_list(
        F.struct("length_class", "threshold"))).alias("cut"))
    return found.crossJoin(F.broadcast(cut)).select(F.col("key").alias(key), F.array_sort(F.concat(
        "base", F.filter("tokens", lambda t: t["score"] > F.coalesce(
            F.try_element_at("cut", length_class(t)), F.lit(0.0))))).alias("spans"))
