"""URL filter: host rules first, then trust and distrust spread over the link graph.

Pages that no rule decides follow their host. Personalised PageRank starts from the pages that
rules allow and, apart, from those that no rule decides, and follows links; distrust starts
from blocked pages and follows links backwards, since who links to bad hosts is suspect. A
host whose distrust exceeds what reaches it otherwise is blocked.

Edges join hosts that link to each other, and hosts to their parent domain, both ways.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from estatefold.llm.workspace import Workspace

DAMPING = 0.85
UNDELIVERED = 0.001
"""The walks end when all hosts together have less than this to come; a page gives its own host 0.15."""
STEPS = 4
"""Steps of the walks between two writes of the scores."""

_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LINKED_HOST = r"""(?i)href\s*=\s*["']?(?:[a-z][a-z0-9+.-]*:)?//([^/?#"'\s>]+)"""


@dataclass(frozen=True)
class Rule:
    """Decides the urls of a host and its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def text(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(self.path)


RULES = (
    Rule("block", "net", "/"),
    Rule("allow", "example.net", "/en/"),
    Rule("block", "example.com", "/de/"),
    Rule("allow", "org", "/fr/"),
)


def _lower(text: Column) -> Column:
    return F.translate(text, _CAPITALS, _CAPITALS.lower())


def _located(pages: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """page_id, host, path, and the text and verdict of the longest rule that fits."""
    part = lambda group: F.coalesce(F.regexp_extract(F.col("url").cast("string"), r"(?s)^.*?://([^/?#]*)([^?#]*)", group), F.lit(""))
    located = pages.select("page_id", _lower(part(1)).alias("host"), part(2).alias("path"))
    rule = F.lit(None).cast("string")
    verdict = F.lit(None).cast("string")
    for r in sorted(rules, key=lambda r: len(r.text)):
        fits = r.fits(F.col("host"), F.col("path"))
        rule = F.when(fits, r.text).otherwise(rule)
        verdict = F.when(fits, r.verdict).otherwise(verdict)
    return located.withColumns({"rule": rule, "ruled": verdict})


def host_edges(pages: DataFrame) -> DataFrame:
    """Links between hosts: source, target and links, without those within a host."""
    host = _lower(F.regexp_extract(F.col("url").cast("string"), r"(?s)^.*?://([^/?#]*)", 1))
    linked = F.regexp_extract_all(F.col("html").cast("string"), F.lit(_LINKED_HOST), F.lit(1))
    links = pages.select(host.alias("source"), F.explode(linked).alias("target")).select("source", _lower(F.col("target")).alias("target"))
    links = links.where("source <> '' and source <> target").groupBy("source", "target").agg(F.count(F.lit(1)).alias("links"))
    hosts = links.select("target").union(pages.select(host)).toDF("host").where("host <> ''").distinct()
    labels = F.split("host", r"\.")
    domain = lambda skip: F.array_join(F.slice(labels, skip + 1, F.size(labels)), ".")
    ups = F.transform(F.sequence(F.lit(0), F.size(labels) - 3), lambda i: F.struct(domain(i).alias("source"), domain(i + 1).alias("target")))
    up = hosts.where(F.size(labels) > 2).select(F.explode(ups).alias("edge")).select("edge.*").distinct()
    family = up.union(up.select("target", "source")).withColumn("links", F.lit(1).cast("long"))
    return links.union(family).groupBy("source", "target").agg(F.sum("links").alias("links"))


def host_scores(located: DataFrame, edges: DataFrame, work: Workspace) -> DataFrame:
    """host, trust, neutral and distrust after the walks over the edges."""
    seeds = located.where("host <> ''").groupBy("host").agg(
        F.count_if(F.col("ruled") == "allow").cast("double").alias("trust"),
        F.count_if(F.col("ruled").isNull()).cast("double").alias("neutral"),
        F.count_if(F.col("ruled") == "block").cast("double").alias("distrust"),
    )
    seeds = work.write(seeds, "seeds")
    edges = work.write(edges, "edges")
    sent = edges.groupBy("source").agg(F.sum("links").alias("all"))
    got = edges.groupBy("target").agg(F.sum("links").alias("all"))
    share = (F.col("links") / F.col("all")).alias("share")
    forward = edges.join(sent, "source").select(F.col("source").alias("host"), F.col("target").alias("to"), share, F.lit(True).alias("forward"))
    backward = edges.join(got, "target").select(F.col("target").alias("host"), F.col("source").alias("to"), share, F.lit(False).alias("forward"))
    steps = work.write(forward.union(backward), "steps")
    start = seeds.select("host", *[(F.col(c) * (1 - DAMPING)).alias(c) for c in ("trust", "neutral", "distrust")])
    moved = [
        (F.when(F.col("forward") == along, F.col(c)).otherwise(0.0) * F.col("share") * DAMPING).alias(c)
        for c, along in (("trust", True), ("neutral", True), ("distrust", False))
    ]
    total = lambda df: df.agg(F.sum(F.col("trust") + F.col("neutral") + F.col("distrust"))).first()[0] or 0.0
    scores, delivered, left = start, total(start), float("inf")
    while left > UNDELIVERED:
        before = scores
        for _ in range(STEPS):
            scores = start.union(scores.join(steps, "host").select("to", *moved)).groupBy("host").agg(
                *[F.sum(c).alias(c) for c in ("trust", "neutral", "distrust")]
            )
        scores = work.write(scores, "scores")
        work.drop(before)
        now = total(scores)
        left = (now - delivered) * DAMPING**STEPS / (1 - DAMPING**STEPS)  # each step delivers at most 0.85 of the one before
        delivered = now
    return scores


def judge_urls(pages: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Allow or block the url of each page, one row per input row.

    ``pages`` needs page_id, url and html; other columns are ignored. Returns page_id, host,
    path, rule (the longest that fits, else NULL) and verdict. A url that is NULL or lacks
    "://" has an empty host and path and is allowed, as is a host that no score reaches. An
    empty table gives no rows.
    """
    work = Workspace(pages.sparkSession, "url-filter")
    located = work.write(_located(pages, rules), "located")
    scores = host_scores(located, host_edges(pages), work)
    bad = scores.where("distrust > trust + neutral").select("host", F.lit("block").alias("judged"))
    return located.join(bad, "host", "left").select(
        "page_id", "host", "path", "rule", F.coalesce("ruled", "judged", F.lit("allow")).alias("verdict")
    )
