"""Judge web addresses by curated host rules and by rules mined from labelled pages.

Frequent combinations of address parts that predict bad pages are mined with FP-growth. Rules
that lack support or confidence, or that say no more than a shorter rule, are dropped; the others
are indexed by their rarest part, so an address meets only rules it shares that part with.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"
_BAD = "label=bad"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class HostRule:
    """``host`` with all its subdomains, for paths that begin with ``path``."""

    host: str
    path: str
    verdict: str

    @property
    def name(self) -> str:
        return self.host + self.path


def host_of(url: Column) -> Column:
    """From the first ``://`` up to ``/``, ``?``, ``#`` or the end, ASCII lower case."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, _UPPER, _LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """From the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def curated_rule(host: Column, path: Column, rules: list[HostRule]) -> Column:
    """Name and verdict of the longest rule that fits, null if none does."""
    fitting = [F.when(((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path),
                      F.struct(F.lit(r.name).alias("rule"), F.lit(r.verdict).alias("verdict")))
               for r in sorted(rules, key=lambda r: -len(r.name))]
    return F.coalesce(*fitting, F.lit(None).cast("struct<rule:string,verdict:string>"))


def url_parts(url: Column) -> Column:
    """The distinct parts of an address that rules can be about: scheme, host and its parent
    domains, folders and ending of the path, names of query parameters, a fragment."""
    host, path = host_of(url), path_of(url)
    labels = F.split(host, r"\.")
    domains = F.transform(labels, lambda _, i: F.concat(
        F.lit("host="), F.array_join(F.slice(labels, i + 1, F.size(labels) - i), ".")))
    folders = F.transform(F.filter(F.split(path, "/"), lambda p: (p != "") & ~p.rlike(r"\d")),
                          lambda p: F.concat(F.lit("path="), p))
    query = F.regexp_extract(url, r"(?s)\?([^#]*)", 1)
    names = F.transform(F.filter(F.split(query, "&"), lambda q: q != ""),
                        lambda q: F.concat(F.lit("query="), F.substring_index(q, "=", 1)))
    one = [F.concat(F.lit("scheme="), F.substring_index(url, "://", 1)),
           F.when(path.rlike(r"\.\w{1,5}$"), F.concat(
               F.lit("ending="), F.regexp_extract(path, r"\.(\w{1,5})$", 1))),
           F.when(path.endswith("/"), F.lit("ending=/")), F.when(url.contains("#"), F.lit("fragment"))]
    parts = F.concat(F.array(*one), domains, folders, names)
    return F.coalesce(F.array_distinct(F.filter(parts, lambda p: p.isNotNull())),
                      F.array().cast("array<string>"))


def mine_block_rules(labelled: DataFrame, least_support: float = 0.002,
                     least_confidence: float = 0.5, least_lift: float = 1.5) -> DataFrame:
    """``(parts, confidence, support)`` of rules that predict bad pages.

    ``labelled`` has ``url`` and ``bad`` (boolean). A rule is kept if no rule of fewer of its
    parts is as confident. No labelled rows, or none bad, give no rules.
    """
    baskets = labelled.where(F.col("url").contains("://") & F.col("bad").isNotNull()).select(
        F.when(F.col("bad"), F.concat(url_parts(F.col("url")), F.array(F.lit(_BAD))))
        .otherwise(url_parts(F.col("url"))).alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=least_support,
                     minConfidence=least_confidence).fit(baskets)
    rules = (model.associationRules
             .where((F.col("consequent") == F.array(F.lit(_BAD))) & (F.col("lift") >= least_lift))
             .select(F.array_sort("antecedent").alias("parts"), "confidence", "support"))
    shorter = rules.select(F.col("parts").alias("fewer"), F.col("confidence").alias("as_sure"),
                           F.explode("parts").alias("part"))
    longer = rules.select("parts", "confidence", F.explode("parts").alias("part"))
    implied = longer.join(shorter, "part").where(
        (F.size("fewer") < F.size("parts")) & (F.col("as_sure") >= F.col("confidence"))
        & (F.size(F.array_except("fewer", "parts")) == 0)).select("parts").distinct()
    return rules.join(implied, "parts", "left_anti")


def matching_rules(urls: DataFrame, rules: DataFrame, key: str = "page_id") -> DataFrame:
    """``(key, parts, confidence)``: the surest mined rule that each address fits, if any."""
    parts = urls.select(key, url_parts(F.col("url")).alias("has"))
    rarity = parts.select(F.explode("has").alias("part")).groupBy("part").agg(
        F.count(F.lit(1)).alias("n"))
    index = (rules.select("parts", "confidence", F.explode("parts").alias("part"))
             .join(rarity, "part").groupBy("parts", "confidence")
             .agg(F.min_by("part", F.struct("n", "part")).alias("part")))
    met = parts.withColumn("part", F.explode("has")).join(index, "part").where(
        F.size(F.array_except("parts", "has")) == 0)
    return met.groupBy(key).agg(F.max(F.struct("confidence", "parts")).alias("best")).select(
        key, "best.parts", "best.confidence")


def judge_urls(pages: DataFrame, curated: list[HostRule], mined: DataFrame,
               key: str = "page_id", url: str = "url") -> DataFrame:
    """``(key, host, path, rule, verdict, mined_rule, confidence)`` for every page.

    The longest fitting curated rule decides; without one, an address that fits a mined rule is
    blocked and any other allowed. An address that is null or has no ``://`` has an empty host
    and path, fits no rule and is allowed. Rows with equal keys must have equal addresses to be
    judged apart; if they differ, a mined rule for one holds for all.
    """
    rows = pages.select(F.col(key), F.col(url).cast("string").alias("url"))
    host, path = host_of(F.col("url")), path_of(F.col("url"))
    rows = rows.withColumns({"host": host, "path": path}).withColumn(
        "curated", curated_rule(F.col("host"), F.col("path"), curated))
    open_rows = rows.where(F.col("curated").isNull() & F.col("url").contains("://"))
    met = matching_rules(open_rows, mined, key)
    out = rows.join(met, key, "left")
    free = F.col("curated").isNull()
    return out.select(
        key, "host", "path", F.col("curated.rule").alias("rule"),
        F.coalesce(F.col("curated.verdict"), F.when(F.col("parts").isNotNull(), BLOCK)
                   .otherwise(ALLOW)).alias("verdict"),
        F.when(free, F.array_join("parts", " ")).alias("mined_rule"),
        F.when(free, F.col("confidence")).alias("confidence"))
