"""Allow and block rules for URLs, matched by hashed expressions.

A rule names a host and the beginning of a path and fits that host and all
its subdomains. Each URL is expanded into every expression a rule could be
written as (its host suffixes times the beginnings of its path, in the
lengths that rules use), the expressions meet the rules in an equi-join on a
short hash prefix, and the full digest confirms the match. The longest
matching rule decides.

Everything is built from DataFrame functions, so it stays in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runledger.llm.storage import pages

#: (host, path, verdict)
DEFAULT_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?``, ``#`` or the end.

    Only A-Z are lower-cased. Empty for a null URL or one without ``://``.
    """
    rest = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(rest, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"),
                      F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def judge_urls(urls: DataFrame, rules: DataFrame, id_column: str = "page_id",
               url_column: str = "url", default: str = "allow", prefix_bytes: int = 4) -> DataFrame:
    """One row per row of ``urls``: id, host, path, rule and verdict.

    ``rules`` has ``host``, ``path`` and ``verdict``. The longest rule (host
    and path together) wins, then the longer host, then ``block``. A URL that
    no rule fits gets a null rule and the ``default`` verdict; so do null
    URLs and those without a host. Repeated URLs are matched once.

    The lengths of the rules' paths are the only thing read to the driver:
    distinct whole numbers, at most as many as the longest URL has characters.
    """
    lengths = sorted(r[0] for r in rules.select(F.length("path")).distinct().collect())
    split = urls.select(F.col(id_column), host_of(F.col(url_column)).alias("host"),
                        path_of(F.col(url_column)).alias("path"))
    wanted = F.array(*[F.lit(n) for n in lengths]) if lengths else F.array().cast("array<int>")
    labels = F.split("host", r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)),
                           lambda k: F.array_join(F.slice(labels, k, F.size(labels)), "."))
    starts = F.transform(F.filter(wanted, lambda n: n <= F.length("path")),
                         lambda n: F.substring("path", F.lit(1), n))
    expressions = F.flatten(F.transform(suffixes, lambda h: F.transform(
        starts, lambda p: F.struct(F.length(h).alias("host_length"), F.concat(h, p).alias("rule"),
                                   F.sha2(F.concat(h, F.lit("\n"), p), 256).alias("digest")))))
    short = F.substring("digest", 1, 2 * prefix_bytes)
    expanded = (split.select("host", "path").where(F.length("host") > 0).distinct()
                .select("host", "path", F.explode(expressions).alias("e"))
                .select("host", "path", "e.*").withColumn("short", short))
    known = (rules.select(F.sha2(F.concat("host", F.lit("\n"), "path"), 256).alias("known"), "verdict")
             .groupBy("known").agg(F.max("verdict").alias("verdict"))
             .withColumn("short", F.substring("known", 1, 2 * prefix_bytes)))
    best = F.max(F.struct(F.length("rule"), "host_length", "verdict", "rule")).alias("best")
    matched = (expanded.join(known, "short").where(F.col("digest") == F.col("known"))
               .groupBy("host", "path").agg(best)
               .select("host", "path", "best.rule", "best.verdict"))
    return (split.join(matched, ["host", "path"], "left")
            .select(id_column, "host", "path", "rule",
                    F.coalesce("verdict", F.lit(default)).alias("verdict")))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict on every page's URL under the default rules."""
    values = ", ".join(str(rule) for rule in DEFAULT_RULES)
    rules = spark.sql(f"SELECT * FROM VALUES {values} AS rules(host, path, verdict)")
    return judge_urls(pages(spark, folder), rules)
