"""Allow or block URLs: explicit rules first, then a logistic regression on character n-grams."""

from __future__ import annotations

import string
from collections.abc import Iterable

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"


def host_of(url: Column) -> Column:
    """From the first ``://`` to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; empty without ``://`` or for null."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://`` or for null."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def _ngrams(chars: Column, size: int) -> Column:
    """The n-grams of an array of characters; the last ones are shorter."""
    return F.transform(chars, lambda _, i: F.array_join(F.slice(chars, i + 1, F.lit(size)), ""))


def with_ngrams(urls: DataFrame, url_col: str, sizes: tuple[int, ...] = (3, 4, 5)) -> DataFrame:
    """``urls`` with ``ngrams``: distinct n-grams of the host, and of the path with its digits folded, told apart by a prefix."""
    host = F.concat(F.lit("^"), host_of(F.col(url_col)), F.lit("$"))
    path = F.concat(F.regexp_replace(path_of(F.col(url_col)), "[0-9]+", "0"), F.lit("$"))
    chars = urls.withColumn("ngrams", F.struct(F.split(host, "").alias("host"), F.split(path, "").alias("path")))
    from_host = [_ngrams(F.col("ngrams.host"), size) for size in sizes]
    from_path = [F.transform(_ngrams(F.col("ngrams.path"), size), lambda gram: F.concat(F.lit("path "), gram)) for size in sizes]
    return chars.withColumn("ngrams", F.array_distinct(F.concat(*from_host, *from_path)))


def fit_url_model(labelled: DataFrame, url_col: str = "url", label_col: str = "label", regularisation: float = 0.002, buckets: int = 1 << 16) -> PipelineModel:
    """Train on a small table of URLs labelled 1 (block) or 0 (allow).  Rows without a URL or label are ignored."""
    rows = labelled.where(F.col(url_col).isNotNull() & F.col(label_col).isNotNull()).select(url_col, F.col(label_col).cast("double").alias("label"))
    hashing = HashingTF(inputCol="ngrams", outputCol="features", numFeatures=buckets, binary=True)
    return Pipeline(stages=[hashing, LogisticRegression(regParam=regularisation, standardization=False)]).fit(with_ngrams(rows, url_col))


def judge_urls(
    urls: DataFrame,
    model: PipelineModel,
    rules: Iterable[tuple[str, str]] = (),
    id_col: str = "page_id",
    url_col: str = "url",
    threshold: float = 0.5,
) -> DataFrame:
    """``id_col``, ``host``, ``path``, ``rule``, ``verdict`` and ``score`` for every row.

    ``rules`` are pairs (verdict, host/path).  A rule holds for its host and all
    subdomains when the URL's path starts with the rule's path; the longest rule that
    holds decides.  Without one, ``rule`` is null and the model blocks from
    ``threshold`` on ``score``, its probability that the URL is to be blocked.  URLs
    that are null or have no ``://`` have an empty host and path and are judged by
    the model.
    """
    found = [(F.lit(None).cast("string"), F.lit(None).cast("string"))]
    host, path = F.col("host"), F.col("path")
    for verdict, rule in sorted(rules, key=lambda r: (len(r[1]), r[1])):
        rule_host, slash, rule_path = rule.partition("/")
        holds = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(slash + rule_path)
        found.append((F.when(holds, rule).otherwise(found[-1][0]), F.when(holds, verdict).otherwise(found[-1][1])))
    narrow = urls.select(F.col(id_col).alias("id"), F.col(url_col).cast("string").alias("url"))
    scored = model.transform(with_ngrams(narrow, "url")).select(
        F.col("id").alias(id_col), host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"), vector_to_array("probability")[1].alias("score")
    )
    by_model = F.when(F.col("score") >= threshold, BLOCK).otherwise(ALLOW)
    return scored.select(id_col, "host", "path", found[-1][0].alias("rule"), F.coalesce(found[-1][1], by_model).alias("verdict"), "score")
