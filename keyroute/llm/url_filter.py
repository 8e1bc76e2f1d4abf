"""Allow and block rules for page URLs, matched by a sorted sweep over reversed hosts.

Written back to front, ``www.example.net`` becomes ``net.example.www.``, so a
rule's host and all its subdomains form one interval of the sorted hosts.
Such intervals are nested or apart, never crossing. Walking hosts and interval
ends in order, the rules that may apply are always those on a stack: an
interval's start pushes its rules and its end pops them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from keyroute.llm.tables import shuffle_partitions, without

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_URL_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z lower-cased; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, _URL_PARTS, 1), F.lit("")), _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty without a ``://``."""
    return F.coalesce(F.regexp_extract(url, _URL_PARTS, 2), F.lit(""))


def reversed_host(host: Column) -> Column:
    """The host's labels back to front, each closed by a dot, so that a domain is a prefix of its subdomains."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.", -1)), "."), F.lit("."))


def _sweep_events(rules: DataFrame) -> DataFrame:
    """(key, stack): from ``key`` on, up to the next event, the rules in ``stack`` may apply."""
    rules = rules.where("host is not null and path is not null and verdict is not null").select(
        reversed_host(F.col("host")).alias("key"),
        F.struct(
            (F.length("host") + F.length("path")).alias("length"),
            F.length("host").alias("host_length"),
            F.col("verdict"),
            F.col("path"),
            F.concat("host", "path").alias("rule"),
        ).alias("entry"),
    )
    by_host = rules.groupBy("key").agg(F.collect_set("entry").alias("own"))
    # An interval's enclosing intervals start at the shorter prefixes of its key.
    labels = F.split(F.expr("left(key, length(key) - 1)"), r"\.", -1)
    enclosing = F.transform(
        F.sequence(F.lit(1), F.size(labels)),
        lambda n: F.concat(F.array_join(F.slice(labels, F.lit(1), n), "."), F.lit(".")),
    )
    above = by_host.select("key", F.explode(enclosing).alias("outer"))
    outer = by_host.select(F.col("key").alias("outer"), "own")
    stacks = above.join(outer, "outer").groupBy("key").agg(
        F.flatten(F.collect_list("own")).alias("pushed"),
        F.flatten(F.collect_list(F.when(F.col("outer") != F.col("key"), F.col("own")))).alias("popped"),
    )
    # The first key after every key that begins with "net." is "net/".
    end = F.concat(F.expr("left(key, length(key) - 1)"), F.lit("/"))
    return stacks.select(
        F.explode(
            F.array(
                F.struct(F.col("key"), F.col("pushed").alias("stack")),
                F.struct(end.alias("key"), F.col("popped").alias("stack")),
            )
        ).alias("event")
    ).select("event.*")


def filter_urls(pages: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow") -> DataFrame:
    """Judge every page's URL by the longest rule that fits it.

    ``rules`` has (host, path, verdict). A rule fits its host and all
    subdomains if the URL's path starts with the rule's path. The result has
    the pages' columns and ``host``, ``path``, ``rule`` (host and path of the
    deciding rule, null if none fits) and ``verdict`` (the rule's, else
    ``default``); input columns with these names are replaced.

    Null URLs and URLs without ``://`` have an empty host and path, which no
    rule fits. Rules with a null column are ignored. Of rules that are equally
    long, the one with the longer host decides, and of contrary rules for the
    same host and path, ``block``. Repeated pages are judged alike and all kept.

    Pages are dealt evenly over the partitions whatever their hosts, and each
    partition sweeps a copy of the rules' events: the rules should be few
    against the pages.
    """
    parts = shuffle_partitions(pages.sparkSession)
    kept = without(pages, "host", "path", "rule", "verdict").columns
    urls = pages.select(
        (F.monotonically_increasing_id() % parts).alias("part"),
        reversed_host(url_host(F.col(url))).alias("key"),
        F.lit(1).alias("kind"),
        F.lit(None).cast("array<struct<length:int,host_length:int,verdict:string,path:string,rule:string>>").alias("stack"),
        F.struct(
            url_host(F.col(url)).alias("host"),
            url_path(F.col(url)).alias("path"),
            F.struct(*[F.col(f"`{c}`") for c in kept]).alias("page"),
        ).alias("url"),
    )
    events = _sweep_events(rules).select(
        F.explode(F.expr(f"sequence(0L, {parts - 1}L)")).alias("part"), "key", F.lit(0).alias("kind"), "stack"
    )
    order = Window.partitionBy("part").orderBy("key", "kind").rowsBetween(Window.unboundedPreceding, 0)
    swept = urls.unionByName(events, allowMissingColumns=True).select(
        "url", "kind", F.last("stack", ignorenulls=True).over(order).alias("stack")
    ).where("kind = 1")
    best = F.array_max(F.filter("stack", lambda r: F.startswith(F.col("url.path"), r["path"])))
    return swept.select("url", best.alias("best")).select(
        "url.page.*",
        "url.host",
        "url.path",
        F.col("best.rule").alias("rule"),
        F.coalesce("best.verdict", F.lit(default)).alias("verdict"),
    )
