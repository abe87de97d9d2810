"""Judge pages by rules on their addresses, and hosts without a rule by the links around them.

Trust flows from hosts that the rules allow along links to the hosts they point to. Distrust
flows from blocked hosts against the links, to the hosts that point to them. Both are
personalised PageRanks over the same host graph.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vectorloom.operators.frequent import join_frequent
from vectorloom.llm.words import UPPER
from vectorloom.session import checkpoint

Rule = tuple[str, str, str]  # (verdict, host, path)
LINK = r"""(?i)href\s*=\s*["']?(?:https?:)?//([^/?#"'\s>]+)"""
DAMPING = 0.85
# Ranks are settled when a step adds less than this to all of them together; a page with a rule weighs 1.
TOLERANCE = 1e-6
_STORE_EVERY = 4


def url_parts(url: Column) -> tuple[Column, Column]:
    """(host, path): A-Z of the host lower-cased; both empty for null or without ``://``."""
    mark = F.instr(url, "://")
    rest = F.when(mark > 0, F.substr(url, mark + 3)).otherwise("")
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), UPPER, UPPER.lower())
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: str, path: str, rules: Sequence[Rule]) -> Column:
    """The longest rule (verdict, rule) that holds the host or a domain above it and starts the path."""
    fits = [F.when(((F.col(host) == h) | F.endswith(F.col(host), F.lit(f".{h}"))) & F.startswith(F.col(path), F.lit(p)),
                   F.struct(F.lit(len(h + p)).alias("length"), F.lit(h + p).alias("rule"), F.lit(v).alias("verdict")))
            for v, h, p in rules]
    return F.array_max(F.array(*fits))


def host_links(pages: DataFrame, host: Column, html_col: str) -> DataFrame:
    """Distinct links between different hosts with the share of its host's links that each has."""
    links = pages.select(host.alias("source"), F.explode(F.regexp_extract_all(html_col, F.lit(LINK), F.lit(1))).alias("to")) \
        .withColumn("target", F.translate("to", UPPER, UPPER.lower())) \
        .where("source <> target and source <> ''")
    return links.groupBy("source", "target").agg(F.count("*").alias("n"))


def spread(edges: DataFrame, seeds: DataFrame, damping: float = DAMPING, tolerance: float = TOLERANCE) -> DataFrame:
    """Personalised PageRank for each ``kind``: edges (kind, a, b, share), seeds (kind, host, weight).

    Goes on until a step adds less than ``tolerance`` to all ranks together and no new host is reached.
    """
    first = F.col("weight") * (1 - damping)
    ranks = checkpoint(seeds.select("kind", "host", first.alias("rank"), first.alias("added")), "host-seeds")
    # Each host also has a way to itself that carries its rank, so a step reads the ranks once.
    hosts = edges.select("kind", "a").union(edges.select("kind", "b")).union(seeds.select("kind", "host")).distinct()
    ways = checkpoint(edges.unionByName(hosts.withColumn("b", F.col("a")), allowMissingColumns=True), "host-ways")
    reached, settled = ranks.count(), False
    while not settled:
        for _ in range(_STORE_EVERY):
            new = F.coalesce(F.col("added") * F.col("share") * damping, F.lit(0.0))
            ranks = join_frequent(ways, ranks.withColumnRenamed("host", "a"), ["kind", "a"]) \
                .select("kind", F.col("b").alias("host"), F.when(F.col("share").isNull(), F.col("rank")).otherwise(new).alias("rank"),
                        new.alias("added")) \
                .groupBy("kind", "host").agg(F.sum("rank").alias("rank"), F.sum("added").alias("added"))
        ranks = checkpoint(ranks, "host-ranks")
        before = reached
        reached, added = ranks.agg(F.count("*"), F.coalesce(F.sum("added"), F.lit(0.0))).first()
        settled = added == 0 or added < tolerance and reached == before
    return ranks.drop("added")


def judge_pages(pages: DataFrame, rules: Sequence[Rule], id_col: str = "page_id", url_col: str = "url",
                html_col: str = "html", tolerance: float = TOLERANCE) -> DataFrame:
    """``id``, ``host``, ``path``, ``rule`` and ``verdict`` (allow or block) of every page.

    The longest fitting rule decides. Without one, a page is blocked when its host's distrust
    is above its trust, and allowed otherwise; so hosts that no chain of links ties to a
    blocked one are allowed. Each page with a rule gives its host the same weight, however
    many there are, so pages elsewhere do not change a verdict. A host with as many pages that no
    rule covers as blocked ones is no source of distrust: a rule on one path says little about
    the rest. ``rules`` is a short list; each is
    (allow or block, host, path). Null urls have an empty host and path; repeated rows are
    judged each on its own; other columns are ignored.
    """
    host, path = url_parts(F.col(url_col))
    judged = pages.select(F.col(id_col).alias("id"), host.alias("host"), path.alias("path")) \
        .withColumn("match", matching_rule("host", "path", rules))
    count = lambda condition: F.count_if(condition).cast("double")
    by_host = judged.where("host <> ''").groupBy("host").agg(
        count(F.col("match.verdict") == "allow").alias("allow"),
        (count(F.col("match.verdict") == "block") - count(F.col("match").isNull())).alias("block"))
    weights = checkpoint(by_host.unpivot("host", ["allow", "block"], "kind", "weight").where("weight > 0"), "judged-hosts")

    links = checkpoint(host_links(pages, host, html_col), "host-links")
    if links.isEmpty():
        ranks = weights.withColumnRenamed("weight", "rank")
    else:
        ranks = spread(_shares(links), weights, tolerance=tolerance)
    by_host = ranks.groupBy("host").agg(
        F.coalesce(F.sum(F.when(F.col("kind") == "allow", F.col("rank"))), F.lit(0.0)).alias("trust"),
        F.coalesce(F.sum(F.when(F.col("kind") == "block", F.col("rank"))), F.lit(0.0)).alias("distrust"))
    blocked = by_host.where("distrust > trust").select("host", F.lit(True).alias("blocked"))
    verdict = F.coalesce("match.verdict", F.when(F.col("blocked"), "block"), F.lit("allow"))
    return join_frequent(judged, blocked, "host", "left") \
        .select("id", "host", "path", F.col("match.rule").alias("rule"), verdict.alias("verdict"))


def _shares(links: DataFrame) -> DataFrame:
    """Trust follows links, distrust runs against them; what leaves a host sums to one."""
    both = links.select(F.lit("allow").alias("kind"), F.col("source").alias("a"), F.col("target").alias("b"), "n") \
        .unionByName(links.select(F.lit("block").alias("kind"), F.col("target").alias("a"), F.col("source").alias("b"), "n"))
    totals = both.groupBy("kind", "a").agg(F.sum("n").alias("all"))
    return checkpoint(join_frequent(both, totals, ["kind", "a"]).select("kind", "a", "b", (F.col("n") / F.col("all")).alias("share")),
                      "host-shares")
