"""URL filtering with explicit host and path rules, falling back to gradient-boosted trees on lexical features.

Parsing, features, rules and the fitted trees are all column expressions, so no row passes through Python.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    arrays_overlap,
    avg,
    coalesce,
    col,
    concat,
    count,
    exp,
    greatest,
    lit,
    log2,
    pmod,
    regexp_count,
    regexp_extract,
    replace,
    split,
    struct,
    transform,
    translate,
    try_divide,
    when,
    xxhash64,
)

from borrowdesk.llm.columns import pack_columns, unpack_columns
from borrowdesk.llm.trees import tree_to_column
from borrowdesk.operators.skew import broadcast_or_salted_join
from borrowdesk.sources.scratch import scratch_table

ALLOW, BLOCK = "allow", "block"

# Hostname keywords that indicate adult, gambling, pharmacy, advertising, spam and piracy sites.
ABUSIVE_HOST_WORDS = (
    "ads",
    "adserver",
    "adult",
    "bet",
    "bets",
    "betting",
    "casino",
    "escort",
    "jackpot",
    "pills",
    "poker",
    "porn",
    "slots",
    "spam",
    "viagra",
    "warez",
    "xxx",
)

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Matches a host's top-level domain, or a two-label suffix such as co.uk. DNS labels are at most 63 characters.
_SUFFIX = r"(?:^|\.)((?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|[a-z][a-z0-9-]{0,62})\.?(?::[0-9]*)?\z"
# Pseudo-count that smooths each suffix's block rate towards the global rate.
_SUFFIX_PRIOR_URLS = 20


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for a lower-case ``host`` and its subdomains, matching paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"a verdict is {ALLOW!r} or {BLOCK!r}")

    @property
    def name(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class UrlModel:
    """A fitted URL classifier: the block log-odds as an expression over the features, plus per-suffix statistics."""

    log_odds: Column
    suffixes: DataFrame
    block_rate: float


def label_by_host_words(
    df: DataFrame, keywords: Sequence[str] = ABUSIVE_HOST_WORDS, url_col: str = "url"
) -> DataFrame:
    """Return ``url`` and a weak training label, ``blocked``, that is true when a host token is in ``keywords``.

    The keywords are not model features. The model learns lexical patterns, so it generalises to sites the list misses.
    """
    host_tokens = split(_extract_host(coalesce(url_col, lit(""))), "[^a-z]+")
    return df.select(
        col(url_col).alias("url"),
        arrays_overlap(host_tokens, lit(list(keywords))).alias("blocked"),
    )


def fit_url_model(
    labelled_df: DataFrame,
    trees: int = 12,
    max_depth: int = 3,
    sample_rows: int = 50_000,
) -> UrlModel:
    """Fit a classifier on ``url`` and boolean ``blocked``, after dropping duplicates and rows with nulls.

    Suffix statistics use all remaining rows. The trees are fitted on a hash-based sample of at most ``sample_rows``.
    If only one class is present, the model always predicts it; with no training rows, it allows every URL.
    """
    examples = scratch_table(
        labelled_df.select("url", col("blocked").cast("double")).dropna().distinct()
    )
    example_count, block_rate = examples.agg(
        count("*"), coalesce(avg("blocked"), lit(0.0))
    ).first()
    smoothed_rate = (F.sum("blocked") + _SUFFIX_PRIOR_URLS * block_rate) / (
        count("*") + _SUFFIX_PRIOR_URLS
    )
    aggregations = [
        smoothed_rate.alias("suffix_block_rate"),
        count("*").alias("suffix_urls"),
    ]
    suffix_stats = scratch_table(
        _parse_urls(examples).groupBy("suffix").agg(*aggregations)
    )
    if block_rate in (0, 1):
        return UrlModel(
            lit(float("inf") if block_rate else float("-inf")), suffix_stats, block_rate
        )

    # Pre-filter by hash so that each task does not send a full sample's worth of rows to the final top-k task.
    hash_bucket = pmod(xxhash64("url"), example_count)
    sample_df = (
        examples.filter(hash_bucket < 2 * sample_rows)
        .orderBy(hash_bucket, "url", "blocked")
        .limit(sample_rows)
    )
    train_df = _with_features(sample_df, suffix_stats, block_rate)
    feature_names = list(_url_features(block_rate))
    vectors = (
        VectorAssembler(inputCols=feature_names, outputCol="features")
        .transform(train_df)
        .select("features", "blocked")
    )
    estimator = GBTClassifier(
        labelCol="blocked",
        maxIter=trees,
        maxDepth=max_depth,
        stepSize=0.3,
        minInstancesPerNode=3,
    )
    model = estimator.setSeed(0).fit(scratch_table(vectors))
    features = [col(name) for name in feature_names]
    margin = sum(
        weight * tree_to_column(tree, features)
        for tree, weight in zip(model.trees, model.treeWeights)
    )
    return UrlModel(2 * margin, suffix_stats, block_rate)


def classify_urls(
    df: DataFrame,
    model: UrlModel,
    rules: Sequence[UrlRule] = (),
    threshold: float = 0.5,
    url_col: str = "url",
) -> DataFrame:
    """Add or replace ``host``, ``path``, the matching ``rule``, ``verdict`` and ``block_probability``.

    The host follows the first ``://``, with A-Z lower-cased, and the path ends at ``?`` or ``#``. Both are empty if
    the URL is null or has no ``://``. The rule with the longest name takes precedence, and block rules win ties. If no
    rule matches, a URL is blocked when its probability exceeds ``threshold``. All rows are preserved, including
    duplicates.
    """
    features_df = _with_features(
        pack_columns(df, url=col(url_col)), model.suffixes, model.block_rate
    )
    scored_df = features_df.withColumns(
        {
            "fit": _best_matching_rule(rules),
            "block_probability": 1 / (1 + exp(-model.log_odds)),
        }
    )
    model_verdict = when(col("block_probability") > threshold, BLOCK).otherwise(ALLOW)
    result_df = scored_df.withColumns(
        {"rule": col("fit.name"), "verdict": coalesce("fit.verdict", model_verdict)}
    )
    return unpack_columns(
        result_df, "host", "path", "rule", "verdict", "block_probability"
    )


def _best_matching_rule(rules: Sequence[UrlRule]) -> Column:
    dotted_host = concat(lit("."), "host")
    matches = [
        when(
            dotted_host.endswith(f".{rule.host}") & col("path").startswith(rule.path),
            struct(lit(rule.name).alias("name"), lit(rule.verdict).alias("verdict")),
        )
        for rule in sorted(
            rules, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK, rule.name)
        )
    ]
    return coalesce(*matches, lit(None).cast("struct<name: string, verdict: string>"))


def _extract_host(url: Column) -> Column:
    return translate(regexp_extract(url, "://([^/?#]*)", 1), _UPPER, _UPPER.lower())


def _parse_urls(df: DataFrame) -> DataFrame:
    url = coalesce("url", lit(""))
    components = {
        "url": url,
        "host": _extract_host(url),
        "path": regexp_extract(url, "://[^/?#]*([^?#]*)", 1),
        "query": regexp_extract(url, r"^[^?#]*+\?([^#]*)", 1),
    }
    return df.withColumns(components).withColumn(
        "suffix", regexp_extract("host", _SUFFIX, 1)
    )


def _with_features(
    df: DataFrame, suffix_stats: DataFrame, block_rate: float
) -> DataFrame:
    joined_df = broadcast_or_salted_join(
        _parse_urls(df), suffix_stats, ["suffix"], ["url"]
    )
    return joined_df.withColumns(
        {
            name: value.cast("double")
            for name, value in _url_features(block_rate).items()
        }
    )


def _url_features(block_rate: float) -> dict[str, Column]:
    def count_matches(column: str, pattern: str) -> Column:
        return regexp_count(column, lit(pattern))

    def digit_ratio(column: str) -> Column:
        return count_matches(column, "[0-9]") / greatest(F.length(column), lit(1))

    return {
        "url_length": F.length("url"),
        "host_length": F.length("host"),
        "host_depth": count_matches("host", "[^.]+"),
        "path_depth": count_matches("path", "[^/]+"),
        "host_hyphens": count_matches("host", "-"),
        "digit_ratio": digit_ratio("url"),
        "host_digit_ratio": digit_ratio("host"),
        "entropy": _entropy("url"),
        "host_entropy": _entropy("host"),
        "parameters": count_matches("query", "[^&]+"),
        "suffix_block_rate": coalesce("suffix_block_rate", lit(block_rate)),
        "suffix_urls": coalesce("suffix_urls", lit(0)),
    }


def _entropy(column: str) -> Column:
    """Return the string's Shannon entropy in bits per character, or 0 for an empty string."""
    length = F.length(column)
    characters = array_distinct(split(column, ""))
    frequencies = transform(
        characters,
        lambda char: try_divide(length - F.length(replace(column, char)), length),
    )
    return coalesce(
        aggregate(frequencies, lit(0.0), lambda acc, p: acc - p * log2(p)), lit(0.0)
    )
