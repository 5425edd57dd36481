"""Judging urls by hand-written rules and by the record of their host.

Some pages have been judged already. A host's share of bad pages is estimated
from its own judged pages and, as far as these are few, from those of its
registered domain, then of its suffix, then of all hosts (beta-binomial
shrinkage, with prior strengths learned from how much the groups differ).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmetrics.llm.common import table

#: (verdict, host and path): the rule holds for the host and its subdomains.
RULES = (
    ("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"),
    ("allow", "com/fr/"), ("block", "com/de/"),
)
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LEVELS = ("suffix", "domain", "host")


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/ ? #``; empty without ``://``."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest rule that fits, as struct(rule, verdict), or NULL. ``rules`` is a short list."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, rule in sorted(rules, key=lambda r: (len(r[1]), r[1])):  # the longest is asked first
        name, slash, rest = rule.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(slash + rest)
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def prior_strength(groups: DataFrame) -> float:
    """How many pages a group's prior counts for, by the method of moments.

    ``groups`` has n and bad per group. Groups that differ no more than chance
    allows get a very strong prior, wholly different groups a weak one.
    """
    p, n = F.col("bad") / F.col("n"), F.col("n")
    r = groups.where("n > 0").agg(
        F.count("*").alias("k"), F.sum("n").alias("n"), F.sum("bad").alias("bad"),
        F.sum(n.cast("double") * n).alias("nn"), F.sum(n * p).alias("np"), F.sum(n * p * p).alias("npp"),
    ).first()
    if not r.k or r.k < 2 or r.bad in (0, r.n):
        return 1e6
    mean = r.bad / r.n
    spread, chance = r.npp - r.np * mean, mean * (1 - mean)
    room = r.n - r.nn / r.n - (r.k - 1)
    rho = (spread / chance - (r.k - 1)) / room if room > 0 else 1.0
    return 1 / min(max(rho, 1e-6), 0.5) - 1


def host_reputation(outcomes: DataFrame, hosts: DataFrame) -> DataFrame:
    """Posterior of the share of bad pages for each row of ``hosts`` (column host).

    ``outcomes`` has host and bad (0 or 1; NULL rows are ignored). Returns
    host, judged (its judged pages), bad_rate (posterior mean) and bad_rate_sd.
    """
    counts = outcomes.where("bad IS NOT NULL").groupBy("host").agg(F.count("*").alias("n"), F.sum("bad").alias("bad"))
    names = F.split("host", r"\.")
    level = (
        hosts.select("host").distinct().join(counts, "host", "left").na.fill(0, ["n", "bad"])
        .withColumn("domain", F.array_join(F.slice(names, F.greatest(F.size(names) - 1, F.lit(1)), 2), "."))
        .withColumn("suffix", F.element_at(names, -1))
    )
    total = level.agg(F.sum("n").alias("n"), F.sum("bad").alias("bad")).first()
    out = level.withColumn("mean", F.lit((total.bad or 0) / total.n if total.n else 0.0))
    for name in LEVELS:
        groups = level.groupBy(name).agg(F.sum("n").alias("n_in"), F.sum("bad").alias("bad_in"))
        strength = prior_strength(groups.select(F.col("n_in").alias("n"), F.col("bad_in").alias("bad")))
        out = out.join(groups, name).withColumn("weight", F.col("n_in") + F.lit(strength))
        out = out.withColumn("mean", (F.col("bad_in") + strength * F.col("mean")) / F.col("weight")).drop("n_in", "bad_in")
    m = F.col("mean")
    return out.select("host", F.col("n").alias("judged"), m.alias("bad_rate"), F.sqrt(m * (1 - m) / (F.col("weight") + 1)).alias("bad_rate_sd"))


def judge_urls(pages: DataFrame, outcomes: DataFrame, rules: Sequence[tuple[str, str]] = RULES,
               max_bad_rate: float = 0.5, deviations: float = 2.0) -> DataFrame:
    """Verdict for every row of ``pages`` (page_id, url).

    ``outcomes`` (page_id, bad) has pages judged before. A rule that fits
    decides. Otherwise a url is blocked when even the lower bound of its host's
    share of bad pages (the mean less ``deviations`` standard deviations) is
    over ``max_bad_rate``. A NULL url, or one without ``://``, has an empty
    host and path and is judged like any other host. Rows keep their number;
    repeated rows get equal verdicts.
    """
    urls = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    judged = urls.select("page_id", "host").join(outcomes.select("page_id", "bad"), "page_id")
    doubt = host_reputation(judged, urls)
    found = matching_rule(F.col("host"), F.col("path"), rules)
    own = F.when(F.col("bad_rate") - deviations * F.col("bad_rate_sd") > max_bad_rate, "block").otherwise("allow")
    return (
        urls.join(doubt, "host").withColumn("found", found)
        .select("page_id", "host", "path", F.col("found.rule").alias("rule"),
                F.coalesce("found.verdict", own).alias("verdict"), "judged", "bad_rate", "bad_rate_sd")
    )


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Verdicts for all pages, learned from the labels of the documents they show.

    The number that ends a page's path is its document's doc_id. A page is bad
    when its document is labelled toxic or of low quality.
    """
    pages = table(spark, folder, "pages")
    number = F.regexp_extract(url_path(F.col("url")), r"^/[a-z]+/(\d{1,18})(?:\D|$)", 1)
    shown = pages.where(number != "").select("page_id", number.cast("long").alias("doc_id"))
    labels = table(spark, folder, "labels").groupBy("doc_id").agg(
        F.max(((F.col("toxic") == 1) | (F.col("quality") == 0)).cast("int")).alias("bad"))
    outcomes = shown.join(labels, "doc_id").groupBy("page_id").agg(F.max("bad").alias("bad"))
    return judge_urls(pages, outcomes)
