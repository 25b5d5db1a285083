"""Allow and block decisions for page addresses, by host and path rules.

A rule names a host and the start of a path, such as `example.com/en/`. It
fits that host and all its subdomains where the path starts as the rule's
does; the longest fitting rule decides. Each address expands into its host
suffixes combined with the starts of its path, as long as those of some rule, and they meet the rules in an
equi-join on four bytes of a digest. The full digest then confirms the match.

Addresses that are null or have no `://` have an empty host and path and fit
no rule. Everything is native Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Rules up to this number are sent to every executor (some 100 bytes each).
MAX_BROADCAST_RULES = 100_000


def split_address(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of an address, without query and fragment."""
    parts = r"^.*?://([^/?#]*)([^?#]*)"
    url = F.coalesce(url, F.lit(""))
    dotall = "(?s)"
    return (F.translate(F.regexp_extract(url, dotall + parts, 1), UPPER, LOWER),
            F.regexp_extract(url, dotall + parts, 2))


def _digest(expression: Column) -> Column:
    return F.sha2(expression, 256)


def judge_addresses(pages: DataFrame, rules: DataFrame, key: str = "page_id", url: str = "url",
                    default: str = "allow") -> DataFrame:
    """Per page: key, host, path, the rule that decides (else null) and the verdict.

    `rules` has `rule` (host and path start, such as `net/es/`) and `verdict`.
    Where no rule fits, the verdict is `default`. A rule given twice with
    different verdicts blocks if any of them says so. `key` must be unique.
    """
    rules = rules.where(F.col("rule").isNotNull()).groupBy("rule").agg(
        F.max("verdict").alias("verdict")).select(
        "rule", "verdict", _digest(F.col("rule")).alias("digest"),
        F.substring(_digest(F.col("rule")), 1, 8).alias("prefix"))
    # The distinct lengths of the rules' hosts (in labels) and paths: two short arrays, not the rules.
    lengths = rules.agg(
        F.collect_set(F.size(F.split(F.substring_index("rule", "/", 1), r"\."))).alias("hosts"),
        F.array_sort(F.collect_set(F.length("rule") - F.instr("rule", "/") + 1)).alias("lengths"))
    host, path = split_address(F.col(url))
    rows = pages.select(F.col(key).alias("key"), host.alias("host"), path.alias("path"))
    suffixes = F.expr("""transform(filter(hosts, n -> n <= length(host) - length(replace(host, '.')) + 1),
                                   n -> substring_index(host, '.', -n))""")
    starts = F.transform(F.filter("lengths", lambda n: n <= F.length("path")),
                         lambda n: F.substring(F.col("path"), F.lit(1), n))
    expressions = F.flatten(F.transform(suffixes, lambda h: F.transform(
        starts, lambda p: F.concat(h, p))))
    tried = rows.where("host <> ''").crossJoin(F.broadcast(lengths)).select(
        "key", F.explode(F.array_distinct(expressions)).alias("expression")).select(
        "key", _digest(F.col("expression")).alias("full")).select(
        "key", "full", F.substring("full", 1, 8).alias("prefix"))
    if rules.limit(MAX_BROADCAST_RULES + 1).count() <= MAX_BROADCAST_RULES:
        rules = F.broadcast(rules)
    fits = tried.join(rules, "prefix").where(F.col("full") == F.col("digest"))
    best = fits.groupBy("key").agg(F.max(F.struct(
        F.length("rule").alias("length"), "rule", "verdict")).alias("best"))
    return rows.join(best, "key", "left").select(
        F.col("key").alias(key), "host", "path", F.col("best.rule").alias("rule"),
        F.coalesce("best.verdict", F.lit(default)).alias("verdict"))
