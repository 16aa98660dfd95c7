"""URL filtering by rules and, where no rule fits, by trust that spreads over links between hosts.

Hosts whose pages the rules allow are trusted seeds, hosts whose pages they block are
blocked seeds. Trust follows links (personalised PageRank from the trusted seeds); distrust goes
against them, to those who link to blocked hosts. A host is blocked if more distrust than trust reaches it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.common import stored, table

#: (verdict, host and path); a rule fits the host with all its subdomains, for paths that start with the rule's.
RULES = (("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"), ("block", "net/es/"), ("block", "net/fr/"))

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"
#: Links that name a host; relative links stay on their page's own host.
LINK = r"""(?i)\shref\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s>]+)"""


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path; both empty for null or a text without ``://``."""
    url = F.coalesce(url, F.lit(""))
    return F.translate(F.regexp_extract(url, URL, 1), UPPER, LOWER), F.regexp_extract(url, URL, 2)


def fitting_rule(host: Column, path: Column, rules: tuple[tuple[str, str], ...]) -> Column:
    """The longest rule that fits, as struct (rule, verdict), or null. Rules are settings: a short list."""
    found = []
    for verdict, rule in sorted(rules, key=lambda r: -len(r[1])):
        name, slash, rest = rule.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(slash + rest)
        found.append(F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))))
    return F.coalesce(*found, F.lit(None).cast("struct<rule:string,verdict:string>"))


def host_edges(pages: DataFrame) -> DataFrame:
    """Links between hosts with their number of pages: src, dst, weight.

    Besides the links in ``html``, a host and its parent domain count as linked both ways, once, if the domain has pages
    of its own: one owner runs both. Domains without pages may be public suffixes such as ``co.uk``, whose hosts are strangers.
    """
    links = pages.select(F.col("host").alias("src"), F.explode(F.array_distinct(F.regexp_extract_all("html", F.lit(LINK), F.lit(1)))).alias("dst"))
    links = links.withColumn("dst", F.translate("dst", UPPER, LOWER)).groupBy("src", "dst").agg(F.count("*").cast("double").alias("weight"))
    hosts = pages.select("host").distinct()
    own = hosts.select(F.col("host").alias("src"), F.regexp_extract("host", r"^[^.]+\.([^.]+\..+)$", 1).alias("dst"), F.lit(1.0).alias("weight"))
    own = own.join(hosts.select(F.col("host").alias("dst")), "dst", "left_semi").select("src", "dst", "weight")
    edges = links.unionByName(own).unionByName(own.select(F.col("dst").alias("src"), F.col("src").alias("dst"), "weight"))
    return edges.where("src != '' AND dst != '' AND src != dst").groupBy("src", "dst").agg(F.sum("weight").alias("weight"))


def host_trust(edges: DataFrame, seeds: DataFrame, damping: float = 0.85, tolerance: float = 1e-4) -> DataFrame:
    """Trust and distrust of each host that any reaches: host, trust, distrust.

    ``seeds``: host, kind (``trust`` or ``distrust``), weight. Distrust spreads over the links reversed. Both spread
    in one table, a row for each kind and host, until four more rounds change no score by over ``tolerance`` times itself. So
    hosts far from every seed, whose scores are small, are reached and settled too.
    """
    backward = edges.select(F.lit("distrust").alias("kind"), F.col("dst").alias("host"), F.col("src").alias("to"), "weight")
    both = edges.select(F.lit("trust").alias("kind"), F.col("src").alias("host"), F.col("dst").alias("to"), "weight").unionByName(backward)
    total = both.groupBy("kind", "host").agg(F.sum("weight").alias("total"))
    steps = stored(both.join(total, ["kind", "host"]).select("kind", "host", "to", (damping * F.col("weight") / F.col("total")).alias("part")), "host-links")
    mass = seeds.groupBy("kind").agg(F.sum("weight").alias("mass"))
    start = stored(seeds.join(mass, "kind").select("kind", "host", (F.col("weight") / F.col("mass")).alias("score")), "host-seeds")
    source, score, settled = start.withColumn("score", (1 - damping) * F.col("score")), start, False
    # Scores below 1e-300 are left alone: they are too small to be told apart.
    unsettled = F.abs(F.col("score") - F.coalesce("before", F.lit(0.0))) > tolerance * F.col("score") + 1e-300
    while not settled:
        before = score.withColumnRenamed("score", "before")
        for _ in range(4):
            moved = score.join(steps, ["kind", "host"]).select("kind", F.col("to").alias("host"), (F.col("score") * F.col("part")).alias("score"))
            score = moved.unionByName(source).groupBy("kind", "host").agg(F.sum("score").alias("score"))
        score = stored(score, "host-scores")
        settled = score.join(before, ["kind", "host"], "left").where(unsettled).isEmpty()
    of = lambda kind: F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("score"))), F.lit(0.0)).alias(kind)
    return score.groupBy("host").agg(of("trust"), of("distrust"))


def judged_urls(pages: DataFrame, rules: tuple[tuple[str, str], ...] = RULES, threshold: float = 1.0) -> DataFrame:
    """A verdict for each row of ``pages`` (page_id, url, html): page_id, host, path, rule, verdict, trust, distrust.

    The longest fitting rule decides. Without one, a page is blocked if its host's distrust is over
    ``threshold`` times its trust; hosts that neither reaches, and pages without a host, are allowed.
    Null html has no links. Repeated rows are judged alike; no rows give no rows.
    """
    host, path = url_parts(F.col("url"))
    parts = pages.select("page_id", host.alias("host"), path.alias("path"), "html").withColumn("found", fitting_rule(F.col("host"), F.col("path"), rules))
    kind = F.when(F.col("found.verdict") == "allow", "trust").otherwise("distrust")
    seeds = parts.where("found IS NOT NULL AND host != ''").groupBy("host", kind.alias("kind")).agg(F.count("*").cast("double").alias("weight"))
    scores = host_trust(host_edges(parts), seeds)
    by_host = F.when(F.col("distrust") > threshold * F.col("trust"), "block").otherwise("allow")
    return parts.join(scores, "host", "left").select(
        "page_id", "host", "path", F.col("found.rule").alias("rule"), F.coalesce("found.verdict", by_host).alias("verdict"), "trust", "distrust"
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's url judged by the standing rules and by its host's trust."""
    return judged_urls(table(spark, folder, "pages"))
