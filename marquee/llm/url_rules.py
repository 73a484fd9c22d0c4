"""Allow and block rules for URLs, applied with equi-joins.

A rule names a host and the beginning of a path. It covers that host, all its
subdomains, and every path with that beginning. Each distinct URL is expanded
into all host suffixes and path beginnings that a rule could name; these meet
the rules on a short hash prefix, and the full digest then confirms the match.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_PREFIX = 8


def _after_scheme(url: Column) -> Column:
    """Text after the first ``://``; empty if there is none."""
    at = F.instr(url, "://")
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")


def url_host(url: Column) -> Column:
    """Text between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z lower-cased; empty if there is none."""
    host = F.regexp_extract(_after_scheme(url), r"^[^/?#]*", 0)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """Text after the host up to ``?`` or ``#``; empty if there is no ``://``."""
    return F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1)


def judge_urls(pages: DataFrame, rules: DataFrame, *, url: str = "url", default: str = "allow") -> DataFrame:
    """All rows and columns of ``pages`` with ``host``, ``path``, ``rule`` and ``verdict``.

    ``rules`` has the columns ``host``, ``path`` and ``action``; rules with a
    null in one of them are ignored. The longest matching rule decides; among
    equally long ones the longer host, then the greater action name (so
    ``block`` beats ``allow``). URLs without a rule get a null ``rule`` and the
    ``default`` verdict, null URLs too. Columns of ``pages`` named like the
    added ones are replaced. The work is done once per distinct URL.
    """
    rules = rules.where("host is not null and path is not null and action is not null").select(
        F.lower("host").alias("rule_host"), F.col("path").alias("rule_path"), "action")
    # as many numbers as there are different path lengths, whatever the number of rules
    lengths = sorted(r[0] for r in rules.select(F.length("rule_path")).distinct().collect())
    # a longer host suffix than the longest rule host is never needed
    most_labels = rules.agg(F.max(F.size(F.split("rule_host", r"\.")))).first()[0] or 1
    rules = rules.select(
        F.concat("rule_host", "rule_path").alias("rule"),
        F.length("rule_host").alias("host_length"),
        "action",
        F.sha2(F.concat_ws("\n", "rule_host", "rule_path"), 256).alias("rule_digest"),
    ).withColumn("short", F.substring("rule_digest", 1, _PREFIX))

    distinct = pages.select(F.col(url).alias("_url")).where("_url is not null").distinct()
    labels = F.split(url_host(F.col("_url")), r"\.")
    suffixes = F.transform(F.sequence(F.greatest(F.lit(1), F.size(labels) - most_labels + 1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    path = url_path(F.col("_url"))
    starts = F.array_compact(F.array(*[F.when(F.length(path) >= n, F.substring(path, 1, n)) for n in lengths] or [F.lit(None).cast("string")]))
    expressions = F.flatten(F.transform(suffixes, lambda s: F.transform(starts, lambda p: F.sha2(F.concat_ws("\n", s, p), 256))))
    found = (
        distinct.select("_url", F.explode(expressions).alias("digest"))
        .withColumn("short", F.substring("digest", 1, _PREFIX))
        .join(rules, "short")
        .where(F.col("digest") == F.col("rule_digest"))
        .groupBy("_url")
        .agg(F.max(F.struct(F.length("rule").alias("n"), "host_length", "action", "rule")).alias("_best"))
    )
    kept = [c for c in pages.columns if c.lower() not in ("host", "path", "rule", "verdict")]
    return pages.join(found, F.col(url) == F.col("_url"), "left").select(
        *[pages[c] for c in kept],
        url_host(pages[url]).alias("host"),
        url_path(pages[url]).alias("path"),
        F.col("_best.rule").alias("rule"),
        F.coalesce(F.col("_best.action"), F.lit(default)).alias("verdict"),
    )
