"""Allow or block web pages by host and path rules, and other pages by whom their host links to.

A rule decides the pages that it fits. Pages without a rule follow their host,
which is judged over the link graph of hosts. Trust starts at hosts with
allowed pages and follows links, as a personalised PageRank. Distrust starts at
hosts with blocked pages and runs against links, to the hosts that send readers
there. A host whose distrust outweighs its trust by a threshold is blocked.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airshed.llm.storage import stored

_URL = r"^[\s\S]*?://([^/?#]*)([^?#]*)"
_LINK = r"""(?i)<a(?=\s)[^<>]*?\shref\s*+=\s*+["']?+\s*+(?:https?:)?+//([^/?#"'\s<>]++)"""
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def _lowered(text: Column) -> Column:
    return F.translate(text, _UPPER, _UPPER.lower())


def url_host(url: Column) -> Column:
    """What stands after the first ``://`` up to a slash, question mark or hash, A-Z lower-cased; else empty."""
    return F.coalesce(_lowered(F.regexp_extract(url, _URL, 1)), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to a question mark or hash; else empty."""
    return F.coalesce(F.regexp_extract(url, _URL, 2), F.lit(""))


def host_links(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """How often the pages of one host link to another: source, target, n.

    A page's links within its own host count as one. Links are the absolute
    addresses of anchors; pages without a host are left out.
    """
    ends = F.array_append(F.transform(F.regexp_extract_all(F.coalesce(html_col, F.lit("")), F.lit(_LINK), F.lit(1)), _lowered), F.col("source"))
    pages = pages.select(url_host(F.col(url_col)).alias("source"), html_col).where("source <> ''")
    return pages.select("source", F.explode(F.array_distinct(ends)).alias("target")).groupBy("source", "target").agg(F.count("*").alias("n"))


def match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """The longest rule that fits each distinct (host, path): host, path, rule, verdict.

    A rule (host, path, verdict) fits its host and all subdomains where the
    path starts with its own. Of equal rules with different verdicts the one
    that blocks counts. Urls that no rule fits are left out.
    """
    labels = rules.agg(F.max(F.size(F.split("host", "[.]")))).first()[0] or 0
    ends = F.transform(F.sequence(F.lit(1), F.least(F.size(F.split("host", "[.]")), F.lit(max(labels, 1)))), lambda i: F.call_function("substring_index", F.col("host"), F.lit("."), -i))
    rules = rules.select(F.col("host").alias("end"), F.col("path").alias("start"), F.concat("host", "path").alias("rule"), "verdict")
    fits = urls.select("host", "path").distinct().select("host", "path", F.explode(ends).alias("end")).join(rules, "end").where(F.col("path").startswith(F.col("start")))
    best = F.max(F.struct(F.char_length("rule"), "rule", "verdict")).alias("best")
    return fits.groupBy("host", "path").agg(best).select("host", "path", "best.rule", "best.verdict")


def host_scores(seeds: DataFrame, links: DataFrame, damping: float = 0.5, error: float = 0.001) -> DataFrame:
    """Spread trust along links and distrust against them: host, trust, distrust.

    ``seeds`` holds host, trust and distrust. A host's trust is what arrives by
    walks from the seeds, its distrust the seeds' distrust that walks from it
    reach; a walk takes one more link with chance ``damping``. Walks are
    followed until less than ``error`` of them is left.
    """
    out = links.groupBy("source").agg(F.sum("n").alias("all"))
    share = links.join(out, "source").select("source", "target", (F.col("n") / F.col("all")).alias("share"))
    ahead = share.select(F.lit("trust").alias("kind"), F.col("source").alias("host"), F.col("target").alias("next"), "share")
    back = share.select(F.lit("distrust").alias("kind"), F.col("target").alias("host"), F.col("source").alias("next"), "share")
    steps = stored(ahead.union(back))
    mass = seeds.select("host", F.expr("stack(2, 'trust', trust, 'distrust', distrust) as (kind, mass)")).where("mass > 0")
    mass = total = stored(mass.withColumn("mass", F.col("mass") * (1 - damping)))
    for _ in range(math.ceil(math.log(error) / math.log(damping))):
        moved = mass.join(steps, ["kind", "host"]).groupBy("kind", F.col("next").alias("host")).agg((F.sum(F.col("mass") * F.col("share")) * damping).alias("mass"))
        mass = stored(moved.select("host", "kind", "mass"))
        total = total.union(mass)
    kinds = [F.coalesce(F.sum(F.when(F.col("kind") == k, F.col("mass"))), F.lit(0.0)).alias(k) for k in ("trust", "distrust")]
    return total.groupBy("host").agg(*kinds)


def judge_pages(pages: DataFrame, rules: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html", threshold: float = 0.4) -> DataFrame:
    """Per page its host, path, rule and verdict (``allow`` or ``block``).

    ``rules`` holds host, path and verdict. A host's seeds are the shares of its
    pages that rules allow and block. ``threshold`` 0.4 blocks a host without
    links once rules block 40 % of its pages and allow none, and a host without
    blocked pages once nearly all its links lead to blocked hosts. A null url, and one
    without ``://``, has an empty host and path, fits no rule and is allowed. A
    null html has no links. Repeated rows are judged alike and all returned;
    other columns of ``pages`` are ignored.
    """
    urls = stored(pages.select(F.col(id_col), url_host(F.col(url_col)).alias("host"), url_path(F.col(url_col)).alias("path")))
    ruled = stored(urls.join(match_rules(urls, rules), ["host", "path"], "left"))
    seeds = ruled.where("host <> ''").groupBy("host").agg(
        F.avg(F.when(F.col("verdict") == "allow", 1.0).otherwise(0.0)).alias("trust"),
        F.avg(F.when(F.col("verdict") == "block", 1.0).otherwise(0.0)).alias("distrust"),
    )
    scores = host_scores(seeds, stored(host_links(pages, url_col, html_col)))
    # stored, so that the join can split a host that very many pages share
    blocked = stored(scores.where(F.col("distrust") - F.col("trust") >= threshold).select("host", F.lit("block").alias("by_links")))
    return ruled.join(blocked, "host", "left").select(id_col, "host", "path", "rule", F.coalesce("verdict", "by_links", F.lit("allow")).alias("verdict"))
