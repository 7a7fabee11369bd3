"""Verdicts on urls: given rules first, then a tree of path templates learned from the ruled urls.

The tree starts with one node per host and goes as deep as the paths do. Level by level, a path segment
keeps a branch of its own if its ruled urls are blocked clearly more or less often than those of the
whole node; ruled branches without a clear difference (ids, slugs) become the wildcard ``*``. Branches
without any ruled url stay with the template above, so no sibling that the rules tell apart decides
for them. A template's blocked share is smoothed towards that of the template above it, up to the
share of all labelled urls, and templates above one half are rejected.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattscope.llm.tables import stored

#: Standard errors by which a branch must differ from its node to stay apart.
CLEAR = 3.0
#: Labelled urls that the template above counts for.
PRIOR = 5.0


@dataclass(frozen=True)
class Rule:
    """Allow or block a host with all its subdomains, for paths with the given beginning."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path


RULES = (
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
)


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def longest_rule(host: Column, path: Column, rules: tuple[Rule, ...]) -> Column:
    """The longest rule that fits, as a struct of name and verdict; NULL if none does."""
    out = F.lit(None).cast("struct<rule:string,verdict:string>")
    for r in sorted(rules, key=lambda r: len(r.name)):
        fits = ((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path)
        out = F.when(fits, F.struct(F.lit(r.name).alias("rule"), F.lit(r.verdict).alias("verdict"))).otherwise(out)
    return out


def _smoothed(blocked: Column, labelled: Column, above: Column) -> Column:
    return (blocked + PRIOR * above) / (labelled + PRIOR)


def _clear(blocked: Column, labelled: Column, above: Column) -> Column:
    """Whether these labelled urls show another blocked share than the template above."""
    share = _smoothed(blocked, labelled, above)
    return F.abs(share - above) > CLEAR * F.sqrt(share * (1 - share) / (labelled + PRIOR))


def template_shares(urls: DataFrame) -> DataFrame:
    """Blocked share of every url's template: key, template, share.

    ``urls`` has key, host, path and label (1 blocked, 0 allowed, NULL unknown). Without any label
    the share is one half.
    """
    labelled, blocked, above, share = (F.col(c) for c in ("labelled", "blocked", "above", "share"))
    counts = [F.count("label").alias("labelled"), F.coalesce(F.sum("label"), F.lit(0)).alias("blocked")]
    every = urls.agg(*counts).first()
    overall = F.lit((every["blocked"] + 1) / (every["labelled"] + 2))
    parts = F.split(F.regexp_replace("path", "^/", ""), "/")
    rows = urls.select("key", "label", F.col("host").alias("template"), parts.alias("parts"))
    nodes = rows.groupBy("template").agg(*counts).withColumn("share", _smoothed(blocked, labelled, overall))
    # A node is done when not even all its blocked or all its allowed urls would make a clear branch.
    divisible = (blocked > 0) & (blocked < labelled) & (_clear(blocked, blocked, share) | _clear(F.lit(0), labelled - blocked, share))
    placed, templates, level = [], [], 0
    while True:
        nodes = stored(nodes, "url-templates")
        templates.append(nodes.select("template", "share"))
        divided = nodes.filter(divisible).select("template", share.alias("above"))
        if divided.isEmpty():
            placed.append(rows.select("key", "template"))
            break
        rows = rows.withColumn("segment", F.get("parts", F.lit(level)))
        branches = rows.filter("segment is not null").groupBy("template", "segment").agg(*counts).filter(labelled > 0).join(divided, "template")
        name = F.when(_clear(blocked, labelled, above), F.col("segment")).otherwise("*")
        branches = stored(branches.withColumn("next", F.concat_ws("/", "template", name)), "url-branches")
        rows = stored(rows.join(branches.select("template", "segment", "next"), ["template", "segment"], "left"), "url-places")
        placed.append(rows.filter("next is null").select("key", "template"))
        rows = rows.filter("next is not null").select("key", "label", F.col("next").alias("template"), "parts")
        nodes = branches.groupBy(F.col("next").alias("template")).agg(
            F.sum("labelled").alias("labelled"), F.sum("blocked").alias("blocked"), F.first("above").alias("above")
        ).select("template", "labelled", "blocked", _smoothed(blocked, labelled, above).alias("share"))
        level += 1
    return reduce(DataFrame.union, placed).join(reduce(DataFrame.union, templates), "template")


def judge_urls(pages: DataFrame, rules: tuple[Rule, ...] = RULES, page_id: str = "page_id", url: str = "url") -> DataFrame:
    """Allow or block every url: page_id, host, path, rule, verdict, template, blocked_share.

    The longest fitting rule decides; other urls are judged by their template. NULL urls and those
    without ``://`` have an empty host and path, and so a template of their own. Repeated rows and
    ids are judged one by one.
    """
    rows = pages.select(F.col(page_id).alias("page_id"), url_host(F.col(url)).alias("host"), url_path(F.col(url)).alias("path"))
    rows = rows.withColumn("found", longest_rule(F.col("host"), F.col("path"), rules))
    distinct = rows.groupBy("host", "path").agg(F.first("found").alias("found"))
    distinct = stored(distinct.withColumn("key", F.struct("host", "path")), "url-distinct")
    label = F.when(F.col("found.verdict") == "block", 1).when(F.col("found.verdict") == "allow", 0)
    judged = template_shares(distinct.select("key", "host", "path", label.alias("label"))).select("key.host", "key.path", "template", "share")
    learned = F.when(F.col("share") > 0.5, "block").otherwise("allow")
    return rows.join(judged, ["host", "path"]).select(
        "page_id", "host", "path", F.col("found.rule").alias("rule"), F.coalesce("found.verdict", learned).alias("verdict"),
        "template", F.col("share").alias("blocked_share"),
    )
