"""URL filter: rules decide first, gradient-boosted trees on lexical features the rest.

The trees learn from labelled URLs: length, path depth, share of digits, character entropy,
query parameters, and how often URLs of the same host suffix were blocked.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabmeter.session import shared_dir


@dataclass(frozen=True)
class Rule:
    """Allow or block a host with all its subdomains, below a path prefix."""

    verdict: str
    host: str
    path: str


RULES = (Rule("allow", "org", "/"), Rule("block", "example.org", "/es/"), Rule("block", "example.org", "/en/1"),
         Rule("allow", "com", "/fr/"), Rule("block", "com", "/de/"))
TRAINING_URLS = 20_000
"""The trees are fitted on at most so many labelled URLs, chosen by hash."""
ROUNDS = 12
FEATURES = ["length", "host_length", "depth", "digits", "entropy", "parameters", "dots", "hyphens", "suffix_blocked"]


def url_host(url: Column) -> Column:
    """Host after the first ``://``, with A-Z in lower case; empty if there is none."""
    return F.coalesce(F.translate(F.regexp_extract(url, "://([^/?#]*)", 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
                                  "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: tuple[Rule, ...]) -> Column:
    """Struct of ``rule`` and ``verdict`` of the longest fitting rule, or null."""
    ranked = sorted(rules, key=lambda r: -len(r.host + r.path))
    return F.coalesce(*(
        F.when(((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path),
               F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict")))
        for r in ranked), F.lit(None).cast("struct<rule:string,verdict:string>"))


def with_features(urls: DataFrame, url: str) -> DataFrame:
    """Add the lexical features (all but the suffix statistics) and the host's suffix."""
    text, host, path = F.coalesce(url, F.lit("")), url_host(F.col(url)), url_path(F.col(url))
    size = F.greatest(F.length(text), F.lit(1))
    count = lambda where, what: F.length(where) - F.length(F.replace(where, F.lit(what), F.lit("")))
    # Codes of the characters in order: runs of equal ones give their shares.
    letters = F.array_sort(F.split(text, ""))
    share = lambda c: (F.length(text) - F.length(F.replace(text, c, F.lit("")))) / size
    return urls.withColumns({
        "length": F.length(text), "host_length": F.length(host), "depth": count(path, "/"),
        "digits": F.length(F.regexp_replace(text, "[^0-9]", "")) / size,
        "entropy": F.aggregate(F.filter(F.array_distinct(letters), lambda c: c != ""), F.lit(0.0),
                               lambda total, c: total - share(c) * F.log2(F.greatest(share(c), F.lit(1e-9)))),
        "parameters": F.length(F.regexp_replace(F.regexp_extract(text, r"\?([^#]*)", 1), "[^=]", "")),
        "dots": count(host, "."), "hyphens": count(host, "-"),
        "suffix": F.regexp_extract(host, r"([^.]*)$", 1)})


def judge_urls(urls: DataFrame, labelled: DataFrame, url: str = "url") -> DataFrame:
    """Add ``predicted`` (allow or block) to the URLs, learnt from ``url`` and ``verdict`` rows.

    Null URLs are judged by their empty features.  If the labelled rows have one verdict
    only, that is the answer, and ``allow`` if there are none.
    """
    shared_dir(urls.sparkSession)
    known = labelled.filter("verdict in ('allow', 'block')").select(
        F.col(url), (F.col("verdict") == "block").cast("double").alias("label"))
    known = with_features(known, url).persist()
    overall = known.agg(F.avg("label")).first()[0]
    if overall in (None, 0.0, 1.0):
        known.unpersist()
        return urls.withColumn("predicted", F.lit("block" if overall else "allow"))
    blocked = known.groupBy("suffix").agg(((F.sum("label") + overall) / (F.count("*") + 1)).alias("suffix_blocked"))
    prepared = lambda rows: rows.join(blocked, "suffix", "left").fillna({"suffix_blocked": overall})
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="url_features")
    sample = prepared(known.orderBy(F.xxhash64(url)).limit(TRAINING_URLS)).persist()
    trees: GBTClassificationModel = GBTClassifier(
        featuresCol="url_features", labelCol="label", maxIter=ROUNDS, maxDepth=4, seed=1, predictionCol="block_url").setProbabilityCol(
        "block_chance").setRawPredictionCol("block_raw").fit(assembler.transform(sample))
    sample.unpersist()
    known.unpersist()
    rows = urls.select(F.struct(*(F.col(f"`{c}`") for c in urls.columns)).alias("row"), F.col(url).alias("url_text"))
    scored = trees.transform(assembler.transform(prepared(with_features(rows, "url_text"))))
    return scored.select("row.*", F.when(vector_to_array("block_chance")[1] >= 0.5, "block").otherwise("allow").alias(
        "predicted"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page: by the longest fitting rule, else by trees learnt from ruled URLs."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url").select(
        "*", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    ruled = pages.withColumn("found", matching_rule(F.col("host"), F.col("path"), RULES))
    labelled = ruled.filter("found is not null").select("url", "found.verdict")
    return judge_urls(ruled, labelled).select(
        "page_id", "host", "path", F.col("found.rule").alias("rule"),
        F.coalesce("found.verdict", "predicted").alias("verdict"), "predicted")
