"""Allow or block URLs by host and path rules, and by boosted trees where no rule fits.

The trees see only the URL's text: lengths, depth, shares of digits and hyphens,
entropy of the host, number of parameters, and how often labelled URLs under the
same host suffix are blocked.  Everything runs on DataFrame functions and MLlib.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelspark.llm.selection import hashed_sample
from panelspark.session import checkpoint_root, materialize

#: Rule: verdict.  A rule is a host, which covers its subdomains, and the start of a path.
RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block",
         "com/fr/": "allow", "com/de/": "block"}
#: Labelled URLs that the trees are fitted on, at most; suffix statistics use all of them.
SAMPLE_ROWS = 20_000
#: A suffix counts as if it had this many more URLs, blocked at the overall rate.
PRIOR_URLS = 20
FEATURES = ["url_length", "host_length", "path_length", "depth", "digits", "hyphens", "labels",
            "parameters", "entropy", "top_blocked", "domain_blocked"]
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path; both empty for NULL or a URL without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    part = lambda n: F.coalesce(F.regexp_extract(url, pattern, n), F.lit(""))
    return F.translate(part(1), _UPPER, _LOWER), part(2)


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits, as a struct of rule and verdict, or NULL."""
    fits = []
    for rule in sorted(rules, key=lambda rule: (-len(rule), rule)):
        site, slash, start = rule.partition("/")
        covers = (host == site) | host.endswith(f".{site}")
        fits.append(F.when(covers & path.startswith(slash + start),
                           F.struct(F.lit(rule).alias("rule"), F.lit(rules[rule]).alias("verdict"))))
    return F.coalesce(*fits) if fits else F.lit(None).cast("struct<rule: string, verdict: string>")


def _count(text: Column, chars: str) -> Column:
    return F.length(text) - F.length(F.translate(text, chars, ""))


def lexical_features(urls: DataFrame) -> DataFrame:
    """Add the trees' features, but for the suffix statistics, to rows with ``url``."""
    url = F.coalesce("url", F.lit(""))
    host, path = host_and_path(F.col("url"))
    size = F.greatest(F.length("_host"), F.lit(1))
    share = lambda char: (F.length("_host") - F.length(F.replace("_host", char))) / size
    entropy = F.aggregate(F.array_distinct(F.split("_host", "")), F.lit(0.0), lambda total, char: total - F.when(
        char == "", 0.0).otherwise(share(char) * F.log2(F.greatest(share(char), F.lit(1e-9)))))
    labels = F.split("_host", r"\.")
    return (urls.withColumn("_host", host).withColumn("_path", path)
            .withColumns({
                "url_length": F.length(url), "host_length": F.length("_host"), "path_length": F.length("_path"),
                "depth": _count(F.col("_path"), "/"), "digits": _count(url, "0123456789") / F.greatest(F.length(url), F.lit(1)),
                "hyphens": _count(F.col("_host"), "-"), "labels": F.size(labels), "parameters": _count(url, "=&"),
                "entropy": entropy, "_top": F.substring_index("_host", ".", -1),
                "_domain": F.substring_index("_host", ".", -2)}))


def blocked_rates(counts: DataFrame, suffix: str, name: str, overall: float) -> DataFrame:
    """Share of blocked URLs under each host suffix, drawn towards the overall share."""
    return counts.groupBy(suffix).agg(
        ((F.sum("blocked") + PRIOR_URLS * overall) / (F.sum("urls") + PRIOR_URLS)).alias(name))


class UrlModel:
    """Boosted trees fitted on a sample of labelled URLs (``url``, ``blocked``), with
    suffix statistics of all of them."""

    def __init__(self, labelled: DataFrame, sample_rows: int = SAMPLE_ROWS, trees: int = 10, depth: int = 3):
        checkpoint_root(labelled.sparkSession)
        labelled = (labelled.where("url is not null and blocked is not null")
                    .select("url", F.col("blocked").cast("double").alias("label")))
        # Written out, so that joins go by the real size: there may be as many suffixes as URLs.
        counts = materialize(lexical_features(labelled).groupBy("_top", "_domain").agg(
            F.sum("label").alias("blocked"), F.count("*").alias("urls")), "url-suffixes")
        self.overall = counts.agg(F.coalesce(F.sum("blocked") / F.sum("urls"), F.lit(0.0))).first()[0]
        self.rates = {(suffix, name): materialize(blocked_rates(counts, suffix, name, self.overall), "url-rates")
                      for suffix, name in (("_top", "top_blocked"), ("_domain", "domain_blocked"))}
        # Half of the sample for each label, so that a rare one is never missed; weights restore the shares.
        urls, marked = counts.agg(F.coalesce(F.sum("urls"), F.lit(0)), F.coalesce(F.sum("blocked"), F.lit(0.0))).first()
        kept = [hashed_sample(labelled.where(F.col("label") == label), "url", sample_rows // 2, int(total))
                for label, total in ((0.0, urls - marked), (1.0, marked))]
        sample = lexical_features(kept[0].union(kept[1])).drop("url").checkpoint()
        of_label = F.when(F.col("label") == 1, self.overall).otherwise(1 - self.overall)
        blocked, rows = sample.agg(F.coalesce(F.sum("label"), F.lit(0.0)), F.count("*")).first()
        kinds = (0 < blocked) + (blocked < rows)
        of_sample = F.when(F.col("label") == 1, F.lit(blocked / max(rows, 1))).otherwise(1 - blocked / max(rows, 1))
        sample = sample.withColumn("weight", of_label / of_sample)
        self.model = None
        if kinds == 2:
            train = self._assembled(sample).select("features", "label", "weight").repartition(1 + rows // 5000)
            self.model = GBTClassifier(maxIter=trees, maxDepth=depth, weightCol="weight", seed=1).fit(train)

    def _assembled(self, rows: DataFrame) -> DataFrame:
        for (suffix, name), rates in self.rates.items():
            rows = rows.join(rates, suffix, "left").fillna(self.overall, [name])
        return VectorAssembler(inputCols=FEATURES, outputCol="features").transform(rows)

    def score(self, urls: DataFrame) -> DataFrame:
        """``urls`` with ``block_score``, the probability that a URL is to be blocked.
        Where the sample has labels of one kind only, that is the share under the URL's domain."""
        rows = self._assembled(lexical_features(urls))
        if self.model is None:
            return rows.select(*urls.columns, F.col("domain_blocked").alias("block_score"))
        scored = self.model.transform(rows)
        return scored.select(*urls.columns, vector_to_array("probability")[1].alias("block_score"))


def filter_urls(pages: DataFrame, labelled: DataFrame, rules: dict[str, str] = RULES) -> DataFrame:
    """Per page: ``host``, ``path``, the longest fitting ``rule`` or NULL, ``verdict`` and ``block_score``.

    The verdict is the rule's, else ``block`` where the trees give 0.5 or more.
    ``pages`` needs ``page_id`` and ``url``; other columns are ignored, repeated rows
    are judged each, and a NULL URL has an empty host and path.
    """
    host, path = host_and_path(F.col("url"))
    scored = UrlModel(labelled).score(pages.select("page_id", "url"))
    return (scored.withColumn("host", host).withColumn("path", path)
            .withColumn("_fit", matching_rule(F.col("host"), F.col("path"), rules))
            .select("page_id", "host", "path", F.col("_fit.rule").alias("rule"),
                    F.coalesce("_fit.verdict", F.when(F.col("block_score") >= 0.5, "block").otherwise("allow"))
                    .alias("verdict"), "block_score"))
