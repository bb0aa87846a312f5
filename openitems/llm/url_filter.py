"""URL filter: host and path rules, and a learned verdict where no rule fits.

Everything here is DataFrame expressions. A url that a rule fits is a labelled url; gradient-boosted
trees learn from those, by lexical features alone, what a blocked url looks like, and judge the rest.
The trained trees become one SQL expression, so scoring stays inside generated code.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from openitems.llm import tables


@dataclass(frozen=True)
class Rule:
    """Fits a host and its subdomains where the url's path starts with ``path``."""

    host: str
    path: str
    verdict: str

    @property
    def name(self) -> str:
        return self.host + self.path


RULES = (Rule("org", "/", "allow"), Rule("example.org", "/es/", "block"),
         Rule("example.org", "/en/1", "block"), Rule("com", "/fr/", "allow"),
         Rule("com", "/de/", "block"))
#: Host endings whose share of blocked urls is worth learning need this many labelled urls.
SUFFIX_SEEN = 20


def host_of(url: Column) -> Column:
    """What stands after the first ``://`` up to ``/``, ``?``, ``#`` or the end; A-Z lower-cased."""
    found = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    lowered = F.translate(found, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.coalesce(lowered, F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def with_rule(urls: DataFrame, rules: tuple[Rule, ...] = RULES, url: str = "url") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` of the longest rule that fits, else nulls."""
    out = tables.without(urls, "host", "path", "rule", "verdict")
    out = out.withColumn("host", host_of(F.col(url))).withColumn("path", path_of(F.col(url)))
    name = verdict = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r.name)):  # the longest is asked first
        fits = ((F.col("host") == rule.host) | F.col("host").endswith("." + rule.host)) & \
            F.col("path").startswith(rule.path)
        name, verdict = (F.when(fits, value).otherwise(other)
                         for value, other in ((rule.name, name), (rule.verdict, verdict)))
    return out.withColumn("rule", name).withColumn("verdict", verdict)


def _entropy(text: Column) -> Column:
    """Bits for each character of a text, from the counts of its distinct characters."""
    size = F.length(text)
    counts = F.transform(F.array_distinct(F.split(text, "")),
                         lambda c: size - F.length(F.replace(text, c, F.lit(""))))
    bits = F.aggregate(counts, F.lit(0.0), lambda total, n: total - F.when(
        n > 0, n / size * F.log2(n / size)).otherwise(0.0))
    return F.when(size > 0, bits).otherwise(0.0)


def lexical_features(url: str = "url") -> dict[str, Column]:
    """Numbers that describe a url's spelling; a null url counts as empty."""
    text = F.coalesce(F.col(url), F.lit(""))
    count = lambda within, pattern: F.regexp_count(within, F.lit(pattern)).cast("double")
    size = F.greatest(F.length(text), F.lit(1))
    return {
        "length": F.length(text).cast("double"),
        "host_length": F.length("host").cast("double"),
        "depth": count(F.col("path"), "/[^/]"),
        "labels": count(F.col("host"), "[^.]+"),
        "hyphens": count(F.col("host"), "-"),
        "digit_ratio": count(text, "[0-9]") / size,
        "entropy": _entropy(text),
        "host_entropy": _entropy(F.col("host")),
        "parameters": count(text, "[?&][^=&#]+="),
        "secure": text.startswith("https").cast("double"),
    }


def _suffix() -> Column:
    return F.substring_index("host", ".", -1)


def _tree_expression(node, features: list[str]) -> str:
    """A trained tree as nested SQL conditions."""
    if node.numDescendants() == 0:
        return f"{node.prediction()!r}D"
    split = node.split()
    return (f"if(`{features[split.featureIndex()]}` <= {split.threshold()!r}D, "
            f"{_tree_expression(node.leftChild(), features)}, "
            f"{_tree_expression(node.rightChild(), features)})")


def judged_urls(urls: DataFrame, rules: tuple[Rule, ...] = RULES, url: str = "url",
                most: int = 20_000, trees: int = 10, depth: int = 4) -> DataFrame:
    """Judge every url: by the longest rule that fits, else by trees trained on urls that rules judge.

    The trees learn from at most ``most`` urls, those with the smallest hashes. Adds ``host``, ``path``,
    ``rule``, ``verdict`` (``allow`` or ``block``) and ``block_score`` (above 0.5: block); columns of
    these names are replaced. A null url has an empty host and path. Where the labelled urls are all of
    one kind, or none, the score is their share of blocked urls, or 0.
    """
    ruled = with_rule(tables.without(urls, "block_score"), rules, url)
    lexical = {f"__{name}": column for name, column in lexical_features(url).items()}
    labelled = ruled.filter(F.col("verdict").isNotNull()).orderBy(F.xxhash64(url), url).limit(most)
    sample = tables.stored(labelled.select(
        (F.col("verdict") == "block").cast("double").alias("label"), "host",
        *[column.alias(name) for name, column in lexical.items()]))
    blocked, seen = sample.agg(F.avg("label"), F.count("*")).first()
    # The share of blocked urls by host ending; endings with few urls count as the average.
    endings = (sample.groupBy(_suffix().alias("suffix")).agg(F.avg("label").alias("share"),
                                                              F.count("*").alias("n"))
               .filter(F.col("n") >= SUFFIX_SEEN).orderBy(F.desc("n"), "suffix").limit(100).collect())
    share = F.lit(blocked or 0.0)
    for row in endings:
        share = F.when(_suffix() == row.suffix, row.share).otherwise(share)
    score = F.lit(blocked or 0.0)
    if seen and 0 < blocked < 1:
        names = [*lexical, "__suffix_share"]
        vectors = sample.withColumn("__suffix_share", share).select(
            "label", array_to_vector(F.array(*names)).alias("features"))
        model = GBTClassifier(maxIter=trees, maxDepth=depth, maxBins=32, seed=1).fit(vectors)
        margin = " + ".join(f"{weight!r}D * {_tree_expression(tree._call_java('rootNode'), names)}"
                            for weight, tree in zip(model.treeWeights, model.trees))
        score = 1 / (1 + F.exp(-2 * F.expr(margin)))
    described = ruled.select("*", *[column.alias(name) for name, column in lexical.items()],
                             share.alias("__suffix_share"))
    return described.withColumn("block_score", score).select(
        *[F.col(f"`{c}`") for c in ruled.columns if c != "verdict"],
        F.coalesce("verdict", F.when(F.col("block_score") > 0.5, "block").otherwise("allow"))
        .alias("verdict"), "block_score")


def page_verdicts(spark: SparkSession, location: str) -> DataFrame:
    """Which pages may be used, by their url."""
    return judged_urls(spark.read.parquet(f"{location}/pages.parquet").select("page_id", "url")).select(
        "page_id", "host", "path", "rule", "verdict", "block_score")
