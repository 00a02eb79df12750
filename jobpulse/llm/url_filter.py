"""Allow or block web pages by their address.

Listed rules decide first. Other addresses are judged by a logistic regression
on hashed character n-grams of host and path, trained from a small table of
labelled addresses. Everything is built from DataFrame functions and Spark's own
machine-learning library.
"""

from __future__ import annotations

import string
from collections.abc import Iterable

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobpulse.llm.common import free_name
from jobpulse.llm.url_labels import labelled_addresses
from jobpulse.sources.tables import read_table

GRAM_LENGTHS = (3, 4, 5)
FEATURES = 1 << 14
#: Hosts, with their subdomains, and starts of paths; the longest one that fits decides.
RULES = (("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow"))
ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def host_of(url: Column) -> Column:
    """What follows the first `://`, up to the path; ASCII letters in lower case; empty if there is none."""
    return F.translate(F.coalesce(F.regexp_extract(url, ADDRESS, 1), F.lit("")), string.ascii_uppercase, string.ascii_lowercase)


def path_of(url: Column) -> Column:
    """From the end of the host up to the query or fragment."""
    return F.coalesce(F.regexp_extract(url, ADDRESS, 2), F.lit(""))


def rule_for(host: Column, path: Column, rules: Iterable[tuple[str, str]]) -> Column:
    """The longest rule that fits, as a struct of its text and verdict; else null.

    A rule (`example.org/en/`, `block`) fits its host and all hosts below it,
    where the path starts with the rule's. The list becomes one expression.
    """
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule, verdict in sorted(rules, key=lambda r: len(r[0])):
        name, slash, rest = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + rest)
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def _grams(host: Column, path: Column) -> Column:
    """All character n-grams of host and path; an address without any has one empty gram."""
    def of_length(whole: Column, mark: str, n: int) -> Column:
        return F.transform(F.sequence(F.lit(1), F.greatest(F.length(whole) - n + 1, F.lit(1))),
                           lambda i: F.concat(F.lit(mark), whole.substr(i, F.lit(n))))

    def cut(part: Column, mark: str) -> Column:
        whole = F.concat(F.lit(mark), part, F.lit(" "))
        return F.flatten(F.array(*[of_length(whole, mark, n) for n in GRAM_LENGTHS]))
    return F.concat(cut(host, "."), cut(path, "/"))


def trained(labelled: DataFrame, url_col: str = "url", label_col: str = "blocked") -> PipelineModel:
    """A model from addresses labelled 0 (allow) or 1 (block); rows without a label are left out."""
    url = F.col(url_col)
    rows = labelled.where(F.col(label_col).isNotNull()).select(
        _grams(host_of(url), path_of(url)).alias("grams"), F.col(label_col).cast("double").alias("label"))
    hashed = HashingTF(inputCol="grams", outputCol="features", numFeatures=FEATURES, binary=True)
    fitted = LogisticRegression(regParam=0.01, maxIter=100).fit(hashed.transform(rows))
    return PipelineModel([hashed, fitted])


def judged(pages: DataFrame, model: PipelineModel, rules: Iterable[tuple[str, str]] = (), url_col: str = "url") -> DataFrame:
    """`pages` with host, path, rule, verdict and score in a struct column `address`.

    `score` is the model's probability that the page is to be blocked; it
    decides where no rule fits. Null addresses, and those without `://`, have an
    empty host and path and are judged like any other.
    """
    own, into = free_name(pages, "own"), free_name(pages, "address")
    url = F.col(f"{own}.{url_col}")
    scored = model.transform(pages.select(F.struct(*pages.columns).alias(own)).select(
        own, host_of(url).alias("host"), path_of(url).alias("path")).withColumn("grams", _grams(F.col("host"), F.col("path"))))
    rule, score = rule_for(F.col("host"), F.col("path"), rules), vector_to_array("probability")[1]
    return scored.select(f"{own}.*", F.struct(
        "host", "path", rule["rule"].alias("rule"),
        F.coalesce(rule["verdict"], F.when(score > 0.5, "block").otherwise("allow")).alias("verdict"), score.alias("score")).alias(into))


def page_verdicts(spark: SparkSession, base_dir: str, rules: Iterable[tuple[str, str]] = RULES) -> DataFrame:
    """Host, path, fitting rule, verdict and score for the address of every row of `pages`.

    The model is trained on the addresses of `url_labels`.
    """
    pages = read_table(spark, base_dir, "pages").select("page_id", "url")
    return judged(pages, trained(labelled_addresses(spark)), rules).select("page_id", "address.*")
