"""Page filter by address: rules for sites and folders, and path templates learned from what is known.

A site's pages follow a few templates, such as ``/news/#``. The templates of each host form a tree:
1. A path segment that many of the host's pages share keeps its text. Any other becomes a wildcard,
   ``#`` for a number and ``*`` for the rest.
2. Branches under one parent are merged, from the top down, when the blocked shares of their pages
   of known verdict can't be told apart. Branches without such a page merge only with each other.
3. A template is rejected when nearly all of its known pages are blocked, after smoothing.

Pages that no rule decides get the verdict of their template. All of it is built-in Spark expressions.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mailsift.llm.rows import written
from mailsift.session import join_counted

DEPTH = 4  # path segments that a template looks at
LEAST_SHARE = 0.02  # share of a host's pages that a segment needs to keep its text
LEAST_PAGES = 5  # and their least number
CONFIDENCE = 0.05  # chance of keeping two equal branches apart
LEAST_PURITY = 0.9  # smoothed share of blocked pages that rejects a template


@dataclass(frozen=True)
class SiteRule:
    """``verdict`` on the pages of ``host`` and its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str

    def __str__(self) -> str:
        return self.host + self.path


# The page filter's rules. Of several that fit a page, the longest decides.
SITE_RULES = (
    SiteRule("block", "net", "/"),
    SiteRule("allow", "example.net", "/en/"),
    SiteRule("block", "example.com", "/de/"),
    SiteRule("allow", "org", "/fr/"),
)


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the path, in lower case; empty without either."""
    host = F.regexp_extract(url, "://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """The path, with its first slash and without query and fragment; empty without a host's ``://``."""
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def deciding_rule(rules: tuple[SiteRule, ...]) -> Column:
    """The longest rule that fits ``host`` and ``path``, as a struct of ``rule`` and ``verdict``; else null."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: len(str(r))):
        fits = F.endswith(F.concat(F.lit("."), "host"), F.lit("." + rule.host)) & F.startswith("path", F.lit(rule.path))
        found = F.when(fits, F.struct(F.lit(str(rule)).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def with_templates(pages: DataFrame) -> DataFrame:
    """Add ``template``, the path's generalised segments, to stored ``pages`` (``host``, ``path`` and others)."""
    every = F.filter(F.split("path", "/"), lambda segment: segment != "")
    placed = F.transform(F.slice(every, 1, DEPTH), lambda segment, i: F.concat(i.cast("string"), F.lit("/"), segment))
    sizes = written(pages.groupBy("host").agg(F.count(F.lit(1)).alias("_pages")), "url-hosts")
    counts = pages.select("host", F.explode(placed).alias("_segment")).groupBy("host", "_segment").agg(F.count(F.lit(1)).alias("_n"))
    counts = written(counts.where(F.col("_n") >= LEAST_PAGES), "url-segments")
    common = join_counted(counts, sizes.withColumn("_rows", F.col("_pages")), ["host"], "_rows")
    # A host keeps at most DEPTH / LEAST_SHARE texts.
    texts = common.where(F.col("_n") >= LEAST_SHARE * F.col("_pages")).groupBy("host").agg(F.collect_set("_segment").alias("_texts"))
    hosts = written(sizes.join(texts, "host", "left"), "url-host-texts")

    def generalised(segment: Column) -> Column:
        text = F.substring_index(segment, "/", -1)
        wildcard = F.when(text.rlike("^[0-9]+$"), F.lit("#")).otherwise(F.lit("*"))
        return F.when(F.array_contains("_texts", segment), text).otherwise(wildcard)

    template = F.transform(placed, generalised)
    return join_counted(pages, hosts, ["host"], "_pages").withColumn("template", template).drop("_texts")


def judge_templates(pages: DataFrame) -> DataFrame:
    """One row per ``host`` and ``template`` of ``pages``, which also have ``known``: block, allow or null.

    ``branch`` is the merged template as text, ``purity`` the smoothed blocked share of its known pages,
    ``rejected`` says whether that suffices, and ``n_pages`` counts the template's own pages.
    """
    count = F.count(F.lit(1))
    nodes = pages.groupBy("host", "template").agg(
        count.alias("n_pages"), F.count_if(F.col("known") == "block").alias("_bad"), F.count("known").alias("_known")
    )
    nodes = nodes.withColumn("_path", F.lit("")).withColumn("branch", F.lit(""))
    # Two shares differ by more than this, over the roots of their sizes, only if the branches do.
    bound = math.sqrt(math.log(2 / CONFIDENCE) / 2)
    for level in range(DEPTH):
        nodes = nodes.withColumn("_segment", F.get("template", F.lit(level)))
        branch = Window.partitionBy("host", "_path", "_segment")
        nodes = nodes.withColumn("_size", F.sum("_known").over(branch)).withColumn("_share", F.sum("_bad").over(branch) / F.nullif("_size", F.lit(0)))
        # Paths that end here, and branches without a known page, stay apart from the others.
        kind = F.when(F.col("_segment").isNull(), 0).when(F.col("_size") == 0, 1).otherwise(2)
        nodes = nodes.withColumn("_kind", kind)
        siblings = Window.partitionBy("host", "_path", "_kind").orderBy("_share", "_segment")
        apart = F.col("_share") - F.lag("_share").over(siblings)
        reach = bound * (1 / F.sqrt("_size") + 1 / F.sqrt(F.lag("_size").over(siblings)))
        nodes = nodes.withColumn("_border", F.when(apart > reach, 1).otherwise(0))
        nodes = nodes.withColumn("_path", F.concat_ws("/", "_path", "_kind", F.sum("_border").over(siblings)))
        merged = Window.partitionBy("host", "_path")
        name = F.when(F.min("_segment").over(merged) == F.max("_segment").over(merged), F.col("_segment")).otherwise(F.lit("*"))
        nodes = nodes.withColumn("branch", F.when(F.col("_segment").isNull(), F.col("branch")).otherwise(F.concat("branch", F.lit("/"), name)))
    merged = Window.partitionBy("host", "_path")
    purity = (F.sum("_bad").over(merged) + 1) / (F.sum("_known").over(merged) + 2)
    return nodes.select("host", "template", "branch", purity.alias("purity"), (purity >= LEAST_PURITY).alias("rejected"), "n_pages")


def judge_urls(pages: DataFrame, rules: tuple[SiteRule, ...] = SITE_RULES) -> DataFrame:
    """Judge every row of ``pages`` (``page_id``, ``url``, and ``known`` if verdicts on some pages are known).

    Returns ``page_id``, ``host``, ``path``, ``rule`` (the one that decided, or null), ``verdict``
    (block or allow) and ``branch``, the page's template. Templates learn from ``known``, and where that
    is null from the rules. An address that is null or has no ``://`` has no host and no path. Such
    pages form a host of their own. Repeated rows are judged once each, other columns are ignored,
    and an empty table gives an empty result.
    """
    given = F.col("known") if "known" in pages.columns else F.lit(None).cast("string")
    parts = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"), given.alias("given"))
    ruled = parts.withColumn("decided", deciding_rule(rules))
    ruled = ruled.select("page_id", "host", "path", "decided", F.coalesce("given", "decided.verdict").alias("known"))
    placed = written(with_templates(written(ruled, "url-parts")), "url-templates")
    templates = written(judge_templates(placed), "judged-templates")
    judged = join_counted(placed, templates.select("host", "template", "branch", "rejected", "n_pages"), ["host", "template"], "n_pages")
    learned = F.when(F.col("rejected"), F.lit("block")).otherwise(F.lit("allow"))
    return judged.select(
        "page_id", "host", "path", F.col("decided.rule").alias("rule"), F.coalesce("decided.verdict", learned).alias("verdict"), "branch"
    )


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which pages the address filter lets through."""
    return judge_urls(spark.read.parquet(f"{tables_dir}/pages.parquet").select("page_id", "url"))
