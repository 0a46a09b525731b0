"""Verdicts on urls: given rules, and path templates that carry them over to other urls.

Every host has a tree of path templates.  It grows from the root, one path segment at a
time: segments that many urls of a branch share stay as they are, the others (ids, dates,
titles) become one wildcard.  Sibling branches are merged while the shares of blocked urls
among them don't differ by more than chance explains.  The urls that rules decide are the
labels.  A template is rejected when blocked urls dominate it, where few labels count little:
its share is smoothed towards its host's, and that towards the share of all hosts.

All steps are joins and aggregates over distinct paths, so no host is handled by one task.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sentiflow.llm.stored import stored

ALLOW, BLOCK = "allow", "block"
DEPTH = 8            # levels of a tree; what follows in a longer path is one segment
KEEP_ROWS = 3        # urls that a segment needs to stay as it is,
KEEP_SHARE = 0.02    # and its share among those of its branch (so a branch has 50 at most)
CHANCE = 1.36        # Hoeffding bound for two shares to differ, at a confidence of 95 %
WEIGHT = 2.0         # labels that the smoothing is worth
REJECT = 0.8         # smoothed share of blocked urls from which a template is rejected


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z as a-z) and path of a url; both empty without `://`."""
    rest = F.coalesce(F.get(F.split(url, "://", 2), F.lit(1)), F.lit(""))
    host = F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), string.ascii_uppercase, string.ascii_lowercase)
    return host, F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: Sequence[str]) -> Column:
    """The longest of the rules `host/path` that fits: the host or a subdomain, and the start of the path."""
    fits = []
    for rule in sorted(rules, key=len, reverse=True):
        domain, slash, start = rule.partition("/")
        fits.append(F.when(((host == domain) | host.endswith("." + domain)) & path.startswith(slash + start), rule))
    return F.coalesce(*fits, F.lit(None).cast("string"))


def _branches(paths: DataFrame) -> DataFrame:
    """The segments that stay, under the name of the branch that they are merged into."""
    counts = [F.sum(c).alias(c) for c in ("urls", "labelled", "blocked")]
    children = paths.where("segment is not null").groupBy("host", "template", "segment").agg(*counts)
    totals = children.groupBy("host", "template").agg(F.sum("urls").alias("total"))
    kept = (children.where(F.col("urls") >= KEEP_ROWS).join(totals, ["host", "template"])
            .where(F.col("urls") >= KEEP_SHARE * F.col("total")))
    # Neighbours in the order of their shares belong together unless these differ; branches
    # without labels can't be told apart and form one of their own.
    share = F.try_divide("blocked", "labelled")
    siblings = Window.partitionBy("host", "template").orderBy(F.asc_nulls_first("share"), "segment")
    bound = CHANCE * (1 / F.sqrt("labelled") + 1 / F.sqrt(F.lag("labelled").over(siblings)))
    before = F.lag("share").over(siblings)
    apart = F.col("share").isNotNull() & (before.isNull() | (F.col("share") - before > bound))
    merged = Window.partitionBy("host", "template", "branch")
    return (kept.withColumn("share", share).withColumn("apart", apart.cast("int"))
            .withColumn("branch", F.sum("apart").over(siblings))
            .select("host", "template", "segment",
                    F.array_join(F.array_sort(F.collect_set("segment").over(merged)), "|").alias("name")))


def path_templates(urls: DataFrame) -> DataFrame:
    """The template of every distinct path, and the smoothed share of blocked urls in it.

    Takes host, path and blocked (true, false, or null without a label); returns host, path,
    template and purity.
    """
    segments = F.split(F.regexp_replace("path", "/+$", ""), "/", DEPTH + 1)
    paths = stored(urls.groupBy("host", "path").agg(
        F.count(F.lit(1)).alias("urls"), F.count("blocked").alias("labelled"), F.count_if("blocked").alias("blocked"))
        .withColumn("segments", segments).withColumn("template", F.lit("")), "paths")
    depth = paths.agg(F.max(F.size("segments"))).first()[0] or 0
    for level in range(1, depth):
        paths = paths.withColumn("segment", F.get("segments", F.lit(level)))
        longer = F.concat("template", F.lit("/"), F.coalesce("name", F.lit("*")))
        paths = stored(paths.join(_branches(paths), ["host", "template", "segment"], "left")
                       .withColumn("template", F.when(F.col("segment").isNull(), F.col("template")).otherwise(longer))
                       .drop("segment", "name"), "paths")

    def smoothed(prior: Column | str) -> Column:
        prior = F.col(prior) if isinstance(prior, str) else prior
        return (F.col("blocked") + WEIGHT * prior) / (F.col("labelled") + WEIGHT)

    sums = [F.sum(c).alias(c) for c in ("labelled", "blocked")]
    everywhere = paths.agg(F.coalesce(F.try_divide(F.sum("blocked"), F.sum("labelled")), F.lit(0.0))).first()[0]
    hosts = paths.groupBy("host").agg(*sums).select("host", smoothed(F.lit(everywhere)).alias("usual"))
    templates = (paths.groupBy("host", "template").agg(*sums).join(hosts, "host")
                 .select("host", "template", smoothed("usual").alias("purity")))
    return paths.join(templates, ["host", "template"]).select("host", "path", "template", "purity")


def judged_urls(pages: DataFrame, allow: Sequence[str], block: Sequence[str]) -> DataFrame:
    """page_id, host, path, rule, verdict, template and purity of every row of `pages`.

    The longest rule that fits a url decides; without one, the url is blocked if its
    template is rejected.  Null urls and urls without `://` have an empty host and path and
    are judged like others.  Repeated rows each get their own row; only page_id and url are read.
    """
    host, path = url_parts(pages.url)
    urls = pages.select(pages.page_id, host.alias("host"), path.alias("path"))
    urls = urls.withColumn("rule", matching_rule(urls.host, urls.path, [*allow, *block]))
    blocked = F.when(F.col("rule").isNotNull(), F.col("rule").isin(*block) if block else F.lit(False))
    urls = urls.withColumn("blocked", blocked)
    templates = path_templates(urls)
    rejected = F.coalesce("blocked", F.col("purity") >= REJECT)
    return urls.join(templates, ["host", "path"], "left").select(
        "page_id", "host", "path", "rule", F.when(rejected, BLOCK).otherwise(ALLOW).alias("verdict"),
        "template", "purity")
