"""Judge page addresses by host rules and, where none fits, by the link graph.

Pages that a rule allows or blocks make their hosts trusted or blocked seeds,
weighted by the number of such pages. Trust follows links from host to host as
personalised PageRank; distrust follows them backwards, since linking to a bad
host speaks against the one that links. A host on which distrust outweighs
trust is blocked.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedhouse.session import checkpoint_root

ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
LINK = r"""(?i)<a\s[^>]*?href\s*=\s*["']?([^"'\s>]+)"""


@dataclass(frozen=True)
class Rule:
    """Applies to a host, its subdomains and the paths that begin with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith("." + self.host)) & path.startswith(self.path)


RULES = [
    Rule("block", "net"),
    Rule("allow", "example.net", "/en/"),
    Rule("block", "example.com", "/de/"),
    Rule("allow", "org", "/fr/"),
]


def host_of(url: Column) -> Column:
    """Between the first :// and the next /, ? or #, with A-Z lower-cased."""
    host = F.regexp_extract(url, ADDRESS, 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def host_links(pages: DataFrame) -> DataFrame:
    """Links between hosts with their number. ``pages`` has ``host`` and
    ``html``; an address without a host is one on the page's own host."""
    target = F.regexp_replace(F.col("link"), "^//", "http://")
    return (
        pages.select("host", F.explode(F.regexp_extract_all("html", F.lit(LINK), F.lit(1))).alias("link"))
        .select("host", F.when(F.contains(target, F.lit("://")), host_of(target)).otherwise(F.col("host")).alias("to"))
        .where((F.col("host") != "") & (F.col("to") != ""))
        .groupBy("host", "to")
        .agg(F.count(F.lit(1)).alias("links"))
    )


def propagate(seeds: DataFrame, links: DataFrame, damping: float, tolerance: float, max_rounds: int = 10_000) -> tuple[DataFrame, float]:
    """Personalised PageRank from ``seeds`` (walk, host, weight) along ``links``
    (walk, host, to, links), for several walks at once, and the weight that is left.

    Weight at a host without links stays there. Rounds go on until every host within
    reach is reached and the weight still on its way can't turn the order of any two
    walks at a host, or is below ``tolerance`` of all weight. Each round is written
    out, so a lost executor doesn't bring back earlier ones.
    """
    total = links.groupBy("walk", "host").agg(F.sum("links").alias("total"))
    shares = links.join(total, ["walk", "host"]).select("walk", "host", "to", (F.col("links") / F.col("total")).alias("share")).checkpoint()
    moving, standing = seeds, seeds.withColumn("weight", (1 - damping) * F.col("weight")).checkpoint()
    start, reached = seeds.agg(F.sum("weight")).first()[0] or 0.0, standing.count()
    left = start * damping
    for _ in range(max_rounds):
        moving = (
            moving.join(shares, ["walk", "host"], "left")
            .groupBy("walk", F.coalesce("to", "host").alias("host"))
            .agg(F.sum(damping * F.col("weight") * F.coalesce("share", F.lit(1.0))).alias("weight"))
            .checkpoint()
        )
        arrived = moving.withColumn("weight", (1 - damping) * F.col("weight"))
        standing = standing.unionByName(arrived).groupBy("walk", "host").agg(F.sum("weight").alias("weight")).checkpoint()
        left *= damping
        before, reached = reached, standing.count()
        if before == reached:
            apart = standing.groupBy("host").agg((F.max("weight") - F.min("weight")).alias("apart"), F.count(F.lit(1)).alias("walks"))
            closest = apart.where(F.col("walks") > 1).agg(F.min("apart")).first()[0]
            if closest is None or left < closest or left <= tolerance * start:
                return standing, left
    raise RuntimeError(f"the link graph did not settle in {max_rounds} rounds")


def judge_pages(
    pages: DataFrame,
    page_id: str = "page_id",
    url: str = "url",
    html: str = "html",
    rules: list[Rule] | None = None,
    damping: float = 0.5,
    tolerance: float = 1e-9,
) -> DataFrame:
    """One row per row of ``pages``: ``page_id``, ``host``, ``path``, ``rule``
    (the longest that fits, or null), ``verdict`` (allow or block), and the
    host's ``trust`` and ``distrust``. Where these are the same but for ``tolerance``
    of all pages that rules judge, the host is allowed.

    An address that is null or has no :// has an empty host and path, and is
    allowed, as is a host that neither trust nor distrust reaches. Null html
    has no links. Repeated rows count as pages of their own; other columns are
    left out.
    """
    checkpoint_root(pages.sparkSession)
    address = F.col("url")
    by_length = sorted(RULES if rules is None else rules, key=lambda r: (-len(r.name), r.name))
    read = pages.select(F.col(f"`{page_id}`").alias("page_id"), F.col(f"`{url}`").alias("url"), F.col(f"`{html}`").alias("html"))
    read = read.select("page_id", "html", host_of(address).alias("host"), F.coalesce(F.regexp_extract(address, ADDRESS, 2), F.lit("")).alias("path"))
    fits = [F.when(r.fits(F.col("host"), F.col("path")), F.struct(F.lit(r.name).alias("rule"), F.lit(r.verdict).alias("by_rule"))) for r in by_length]
    judged = read.withColumn("fit", F.coalesce(*fits, F.lit(None).cast("struct<rule:string,by_rule:string>"))).select(
        "page_id", "host", "path", "html", "fit.rule", "fit.by_rule"
    )
    links = host_links(judged).checkpoint()
    seeds = judged.where(F.col("by_rule").isNotNull()).groupBy("host", "by_rule").agg(F.count(F.lit(1)).cast("double").alias("weight")).checkpoint()

    back = links.select(F.lit("block").alias("walk"), F.col("to").alias("host"), F.col("host").alias("to"), "links")
    both = links.select(F.lit("allow").alias("walk"), "host", "to", "links").unionByName(back)
    standing, left = propagate(seeds.withColumnRenamed("by_rule", "walk"), both, damping, tolerance)
    weight = {name: F.sum(F.when(F.col("walk") == walk, F.col("weight"))).alias(name) for name, walk in (("trust", "allow"), ("distrust", "block"))}
    hosts = standing.groupBy("host").agg(*weight.values())
    trust, distrust = (F.coalesce(c, F.lit(0.0)) for c in ("trust", "distrust"))
    return judged.drop("html").join(hosts, "host", "left").select(
        "page_id",
        "host",
        "path",
        "rule",
        F.coalesce("by_rule", F.when((distrust > trust) & ((trust == 0) | (distrust - trust > left)), "block").otherwise("allow")).alias("verdict"),
        trust.alias("trust"),
        distrust.alias("distrust"),
    )
