"""Allow and block rules for page addresses.

Two kinds of rule judge a URL.  Site rules name a host, with its subdomains, and a
path prefix; the longest that fits wins.  Where none fits, pattern rules decide:
regular expressions indexed by the rarest word that every match must hold.  The
words of a URL fetch the few patterns that can match it, and only those run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Patterns that block a URL, over the lower-cased address, with the words each match must hold.
BLOCK_PATTERNS = [
    (r"[/.]cheap-(pills|meds)\b", ["cheap"]),
    (r"\b(buy|order)-(viagra|cialis|pills)\b", ["buy|order"]),
    (r"[/.]casino(-\w+)*\b", ["casino"]),
    (r"\bfree-(bets|spins|slots)\b", ["free"]),
    (r"\bonline-(poker|betting)\b", ["online"]),
    (r"[/.]adult(-\w+)*\b", ["adult"]),
    (r"\b(porn|xxx)\b", ["porn|xxx"]),
    (r"\bspam-farm\b", ["spam", "farm"]),
    (r"[/.]ads-track(er|ing)?\b", ["ads"]),
    (r"\blink-exchange\b", ["link", "exchange"]),
    (r"\bpayday-loans?\b", ["payday"]),
    (r"\bfree-download-crack\b", ["free", "download", "crack"]),
]


def host_of(url: str) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    host = F.regexp_extract(_after_scheme(url), r"^[^/?#]*", 0)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: str) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1)


def _after_scheme(url: str) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.col(url).substr(at + 3, F.length(url))).otherwise(F.lit(""))


def site_rule(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> Column:
    """A struct of ``rule`` and ``verdict`` of the longest fitting (verdict, host, path prefix), else null."""
    fitting = None
    for verdict, site, prefix in sorted(rules, key=lambda r: (-len(r[1] + r[2]), r)):
        fits = ((host == site) | host.endswith("." + site)) & path.startswith(prefix)
        value = F.struct(F.lit(site + prefix).alias("rule"), F.lit(verdict).alias("verdict"))
        fitting = F.when(fits, value) if fitting is None else fitting.when(fits, value)
    return fitting if fitting is not None else F.lit(None).cast("struct<rule:string,verdict:string>")


def _words(text: Column) -> Column:
    return F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit("[a-z0-9]+"), F.lit(0)))


def pattern_index(spark: SparkSession, urls: DataFrame, patterns: list[tuple[str, list[str]]]) -> DataFrame:
    """``word`` and ``pattern``: each pattern under its rarest word among the URLs.

    A word given as ``a|b`` stands for alternatives; the pattern is entered
    under each of them.  The index has one row for each pattern and alternative.
    """
    rows = [(p, i, w) for p, needed in patterns for i, group in enumerate(needed) for w in group.split("|")]
    structs = [F.struct(F.lit(p).alias("pattern"), F.lit(i).alias("part"), F.lit(w).alias("word")) for p, i, w in rows]
    needed = spark.range(1).select(F.inline(F.array(*structs)))
    seen = (
        urls.select(F.explode(_words(F.col("url"))).alias("word"))
        .join(F.broadcast(needed.select("word").distinct()), "word")
        .groupBy("word")
        .count()
    )
    parts = (
        needed.join(seen, "word", "left")
        .groupBy("pattern", "part")
        .agg(F.sum(F.coalesce("count", F.lit(0))).alias("times"), F.collect_set("word").alias("words"))
    )
    return parts.groupBy("pattern").agg(F.min_by("words", F.struct("times", "part")).alias("words")).select(
        F.explode("words").alias("word"), "pattern"
    )


def blocked_urls(urls: DataFrame, patterns: list[tuple[str, list[str]]]) -> DataFrame:
    """The distinct values of column ``url`` that a pattern matches, and the first such ``pattern``."""
    index = pattern_index(urls.sparkSession, urls, patterns)
    candidates = urls.select("url", F.explode(_words(F.col("url"))).alias("word")).join(F.broadcast(index), "word")
    matched = candidates.where(F.expr("lower(url) RLIKE pattern"))
    return matched.groupBy("url").agg(F.min("pattern").alias("pattern"))


def judge_urls(
    pages: DataFrame,
    site_rules: list[tuple[str, str, str]],
    patterns: list[tuple[str, list[str]]] = BLOCK_PATTERNS,
    id_column: str = "page_id",
    url: str = "url",
) -> DataFrame:
    """``id_column``, ``host``, ``path``, ``rule``, ``pattern`` and ``verdict`` for every page.

    ``rule`` is the site rule that fits, or null; ``pattern`` the pattern that
    blocks the URL where no site rule fits, or null.  URLs that neither judges
    are allowed, null and empty ones too.
    """
    rows = pages.select(F.col(id_column), F.col(url).cast("string").alias("url"))
    parts = rows.select(id_column, "url", host_of("url").alias("host"), path_of("url").alias("path"))
    judged = parts.withColumn("site", site_rule(F.col("host"), F.col("path"), site_rules))
    # Site rules go first, so only the URLs that none fits are matched against patterns.
    blocked = blocked_urls(judged.where(F.col("site").isNull() & F.col("url").isNotNull()).select("url"), patterns)
    return judged.join(blocked.withColumnRenamed("url", "_url_"), F.col("url") == F.col("_url_"), "left").select(
        id_column,
        "host",
        "path",
        F.col("site.rule").alias("rule"),
        F.when(F.col("site").isNull(), F.col("pattern")).alias("pattern"),
        F.coalesce(F.col("site.verdict"), F.when(F.col("pattern").isNotNull(), "block").otherwise("allow")).alias("verdict"),
    )
