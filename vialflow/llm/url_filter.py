"""Allow or block verdicts for URLs.

Rules decide the URLs that they fit. All others are judged by gradient-boosted
trees on lexical features: lengths, path depth, shares of digits, character
entropy, number of parameters, and how often other labelled URLs with the same host
suffix or first path segment were blocked.

Defined results for odd input: a NULL URL or one without ``://`` has an empty
host and path and is judged by the trees; repeated rows get the same verdict;
if the labelled URLs don't have both verdicts, there is nothing to learn and the
one verdict they have (without any: allow) holds for all; an empty table gives
an empty result.
"""

from __future__ import annotations

import string
from typing import NamedTuple

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vialflow.llm.components import stored
from vialflow.llm.words import small_enough_to_broadcast


class Rule(NamedTuple):
    """A verdict for a host, its subdomains and the paths that start alike."""
    host: str
    path: str
    verdict: str


RULES = (
    Rule("org", "/", "allow"),
    Rule("example.org", "/es/", "block"),
    Rule("example.org", "/en/1", "block"),
    Rule("com", "/fr/", "allow"),
    Rule("com", "/de/", "block"),
)
# Labelled URLs that the trees are fitted on, picked by a hash of the URL.
TRAINING_URLS = 50_000
FEATURES = ("length", "host_length", "path_length", "depth", "host_parts", "digit_share",
            "host_digit_share", "hyphens", "entropy", "parameters", "suffix_blocked", "parent_blocked",
            "segment_blocked", "suffix_segment_blocked")
# Block rates lean towards the overall rate as if so many URLs more had that rate.
PRIOR_URLS = 5


def url_parts(url: Column) -> tuple[Column, Column, Column]:
    """Host (A to Z lower-cased), path, and the query with the fragment."""
    url = F.coalesce(url, F.lit(""))
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.char_length(url))).otherwise("")
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), string.ascii_uppercase, string.ascii_lowercase)
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1), F.regexp_extract(rest, r"^[^?#]*(?s:(.*))", 1)


def longest_rule(rules: tuple[Rule, ...]) -> Column:
    """``rule`` and ``verdict`` of the longest rule that fits ``host`` and
    ``path``; NULL if none does."""
    fits = []
    for rule in rules:
        own = (F.col("host") == rule.host) | F.col("host").endswith("." + rule.host)
        text = rule.host + rule.path
        fits.append(F.when(own & F.col("path").startswith(rule.path), F.struct(
            F.lit(len(text)).alias("length"), F.lit(text).alias("rule"), F.lit(rule.verdict).alias("verdict"))))
    return F.array_max(F.array(*fits).cast("array<struct<length:int,rule:string,verdict:string>>"))


def entropy(text: Column) -> Column:
    """Shannon entropy of a text's characters in bits."""
    characters = F.split(text, "")
    size = F.greatest(F.size(characters), F.lit(1))
    return F.aggregate(F.array_distinct(characters), F.lit(0.0), lambda total, c: total - (
        F.size(F.filter(characters, lambda x: x == c)) / size
        * F.log2(F.size(F.filter(characters, lambda x: x == c)) / size)))


def rate_keys() -> dict[str, Column]:
    """What URLs have in common, by the feature that holds its block rate."""
    suffix, segment = F.substring_index("host", ".", -1), F.regexp_extract("path", r"^/([^/]*)/", 1)
    return {"suffix_blocked": suffix, "parent_blocked": F.substring_index("host", ".", -3),
            "segment_blocked": segment, "suffix_segment_blocked": F.concat_ws("/", suffix, segment)}


def with_features(urls: DataFrame, labelled: DataFrame, own_label: str | None = None) -> DataFrame:
    """``urls`` with a ``features`` vector. Block rates come from ``labelled``. For rows
    that are among these themselves, ``own_label`` names the column to leave out of
    the rates; otherwise the trees would learn to read a row's label from its rate."""
    def digits(text: Column) -> Column:
        return F.char_length(text) - F.char_length(F.translate(text, string.digits, ""))

    overall = F.coalesce(F.lit(labelled.agg(F.avg("blocked")).first()[0]), F.lit(0.0))
    url, host, path = F.coalesce("url", F.lit("")), F.col("host"), F.col("path")
    size = F.greatest(F.char_length(url), F.lit(1))
    out = urls.select(
        "*", F.char_length(url).alias("length"), F.char_length(host).alias("host_length"),
        F.char_length(path).alias("path_length"), F.regexp_count(path, F.lit("/")).alias("depth"),
        F.regexp_count(host, F.lit(r"\.")).alias("host_parts"), (digits(url) / size).alias("digit_share"),
        (digits(host) / F.greatest(F.char_length(host), F.lit(1))).alias("host_digit_share"),
        F.regexp_count(host, F.lit("-")).alias("hyphens"), entropy(url).alias("entropy"),
        F.regexp_count("query", F.lit(r"[?&][^?&#]")).alias("parameters"),
        *[key.alias(f"_{name}") for name, key in rate_keys().items()])
    own, own_count = (F.col(own_label), 1) if own_label else (F.lit(0.0), 0)
    for name, key in rate_keys().items():
        sums = (labelled.groupBy(key.alias(f"_{name}"))
                .agg(F.sum("blocked").alias("_sum"), F.count("*").alias("_count")))
        rate = (F.col("_sum") - own + PRIOR_URLS * overall) / (F.col("_count") - own_count + PRIOR_URLS)
        out = (out.join(small_enough_to_broadcast(sums), f"_{name}", "left")
               .withColumn(name, F.coalesce(rate, overall)).drop("_sum", "_count"))
    return VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(out)


def judge_urls(pages: DataFrame, rules: tuple[Rule, ...] = RULES, labelled: DataFrame | None = None,
               training_urls: int = TRAINING_URLS) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``block_score``
    (the trees' probability) of every row of ``pages`` (``page_id``, ``url``).

    The trees learn from ``labelled`` (``url``, ``blocked`` 0 or 1); by default
    these are the pages that a rule decides.
    """
    def parted(df: DataFrame) -> DataFrame:
        host, path, query = url_parts(F.col("url"))
        return df.withColumns({"host": host, "path": path, "query": query})

    judged = (parted(pages.select("page_id", F.col("url").cast("string")))
              .withColumn("match", longest_rule(rules)))
    if labelled is None:
        labelled = judged.where("match is not null").select(
            "url", (F.col("match.verdict") == "block").cast("double").alias("blocked"))
    labelled = parted(labelled.select("url", F.col("blocked").cast("double")))
    # Stored, since the fit passes over its input many times.
    sample = stored(pages.sparkSession, labelled.orderBy(F.xxhash64("url"), "blocked").limit(training_urls), "url-sample")
    seen = [row[0] for row in sample.select("blocked").distinct().collect()]
    result = ["page_id", "host", "path", F.col("match.rule").alias("rule")]
    if len(seen) < 2:
        score = F.lit(seen[0] if seen else 0.0)
    else:
        trees = GBTClassifier(featuresCol="features", labelCol="blocked", maxIter=20, maxDepth=4, seed=1)
        known = stored(pages.sparkSession, with_features(sample, labelled, "blocked").select("features", "blocked"), "url-features")
        model = trees.fit(known)
        judged = model.transform(with_features(judged, labelled))
        score = vector_to_array("probability")[1]
    own = F.when(score >= 0.5, "block").otherwise("allow")
    return judged.select(*result, F.coalesce("match.verdict", own).alias("verdict"), score.alias("block_score"))
