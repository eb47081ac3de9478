"""Allow or block URLs: host and path rules first, a learned verdict for the rest.

The learned part is a logistic regression on hashed character trigrams of host and
path, trained on a small table of labelled URLs. Everything runs as DataFrame
expressions and Spark ML stages inside the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

ALLOW, BLOCK = "allow", "block"
GRAM = 3
GRAM_BUCKETS = 1 << 12


class UrlRule(NamedTuple):
    """A verdict for a host with its subdomains and for the paths that start with ``path``."""

    verdict: str
    host: str
    path: str


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, in lower case; "" without ``://``."""
    host = F.regexp_extract(_after_scheme(url), r"^[^/?#]*", 0)
    return F.translate(host, ascii_uppercase, ascii_lowercase)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``."""
    return F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1)


def _after_scheme(url: Column) -> Column:
    at = F.locate("://", url)
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")


def matching_rule(host: Column, path: Column, rules: Sequence[UrlRule], result: str) -> Column:
    """The text or verdict of the longest rule that fits, null if none does. For short rule lists."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((host == rule.host) | host.endswith(f".{rule.host}")) & path.startswith(rule.path)
        found = F.when(fits, rule.host + rule.path if result == "rule" else rule.verdict).otherwise(found)
    return found


def _grams(text: Column, mark: str) -> Column:
    starts = F.sequence(F.lit(1), F.greatest(F.length(text) - GRAM + 1, F.lit(1)))
    return F.transform(starts, lambda i: F.concat(F.lit(mark), F.substring(text, i, F.lit(GRAM))))


def _with_features(urls: DataFrame, host: Column, path: Column) -> DataFrame:
    grams = F.concat(_grams(F.concat(F.lit("."), host), "h"), _grams(path, "p"))
    return HashingTF(numFeatures=GRAM_BUCKETS, inputCol="__grams", outputCol="__features").transform(
        urls.withColumn("__grams", grams)
    )


def train_url_model(labelled: DataFrame) -> LogisticRegressionModel | str:
    """Fit the regression to a small table (url, verdict); with one verdict only, or none, that verdict or ``allow``."""
    rows = labelled.where(F.col("verdict").isin(ALLOW, BLOCK)).select(
        "url", (F.col("verdict") == BLOCK).cast("double").alias("label")
    )
    kinds = [r["label"] for r in rows.select("label").distinct().collect()]
    if len(kinds) < 2:
        return BLOCK if kinds == [1.0] else ALLOW
    featured = _with_features(rows, url_host(F.col("url")), url_path(F.col("url"))).select("label", "__features")
    return LogisticRegression(featuresCol="__features", maxIter=25, regParam=0.01).fit(featured)


def labelled_by_rules(urls: DataFrame, rules: Sequence[UrlRule], max_urls: int = 1_000) -> DataFrame:
    """A small labelled table from the URLs that a rule decides: at most ``max_urls`` of each rule, by hash order."""
    host, path = url_host(F.col("url")), url_path(F.col("url"))
    named = urls.select(
        "url",
        matching_rule(host, path, rules, "rule").alias("rule"),
        matching_rule(host, path, rules, "verdict").alias("verdict"),
    ).where(F.col("rule").isNotNull())
    order = Window.partitionBy("rule").orderBy(F.xxhash64("url"), "url")
    return named.withColumn("n", F.row_number().over(order)).where(F.col("n") <= max_urls).select("url", "verdict")


def filter_urls(
    pages: DataFrame, rules: Sequence[UrlRule], model: LogisticRegressionModel | str, url_col: str = "url"
) -> DataFrame:
    """``pages`` with ``host``, ``path``, the ``rule`` that fits and the ``verdict``.

    Where no rule fits, ``rule`` is null and the model decides; a null URL or one
    without ``://`` has an empty host and path and is judged like any other. Columns
    of ``pages`` that bear a result's name are replaced.
    """
    made = ("host", "path", "rule", "verdict")
    kept = [F.col(f"`{c}`") for c in pages.columns if c.lower() not in made]
    url = F.coalesce(F.col(f"`{url_col}`"), F.lit(""))
    parsed = pages.select(F.struct(*kept).alias("__row"), url_host(url).alias("host"), url_path(url).alias("path"))
    host, path = F.col("host"), F.col("path")
    if isinstance(model, str):
        learned, judged = F.lit(model), parsed
    else:
        model = model.copy().setPredictionCol("__block").setProbabilityCol("").setRawPredictionCol("")
        judged = model.transform(_with_features(parsed, host, path))
        learned = F.when(F.col("__block") == 1.0, BLOCK).otherwise(ALLOW)
    return judged.select(
        "__row.*",
        "host",
        "path",
        matching_rule(host, path, rules, "rule").alias("rule"),
        F.coalesce(matching_rule(host, path, rules, "verdict"), learned).alias("verdict"),
    )
