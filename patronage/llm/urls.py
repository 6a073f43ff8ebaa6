"""URL filtering with explicit allow and block rules, falling back to logistic regression when no rule matches.

The model uses hashed character n-grams of the host and path, so it generalizes from the training hosts to others with
similar names. Host and path features are normalized separately so that a long path cannot dominate the host's signal.
Features and scores use built-in expressions, so classification is a single projection with no shuffle.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    exp,
    flatten,
    lit,
    lower,
    pmod,
    regexp_extract,
    regexp_replace,
    split,
    sqrt,
    transform,
    translate,
    when,
    xxhash64,
)

from patronage.functions.literals import json_literal
from patronage.llm.columns import let, coalesce_empty, make_struct, with_struct_fields

HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
NGRAM_SIZES = (3, 4, 5)


@dataclass(frozen=True)
class UrlRule:
    """An ``allow`` or ``block`` rule that matches a lowercase host, including its subdomains, and a path prefix."""

    verdict: str
    host: str
    path: str = "/"


@dataclass(frozen=True)
class UrlModel:
    """Logistic regression weights per host and path hash bucket, plus an intercept. Positive margins favor blocking."""

    host_weights: tuple[float, ...]
    path_weights: tuple[float, ...]
    intercept: float

    def block_probability(self, host: Column, path: Column) -> Column:
        """Return the predicted probability that the URL should be blocked."""
        margin = (
            _sum_ngram_weights(host, self.host_weights)
            + _sum_ngram_weights(path, self.path_weights)
            + self.intercept
        )
        return 1 / (1 + exp(-margin))


def _sum_ngram_weights(text: Column, weights: Sequence[float]) -> Column:
    weight_array = json_literal(weights, "array<double>")

    def score_buckets(buckets: Column) -> Column:
        return aggregate(
            buckets, lit(0.0), lambda acc, bucket: acc + weight_array[bucket]
        ) / sqrt(F.size(buckets))

    return let(ngram_buckets(text, len(weights)), score_buckets)


def split_url(url: Column | str) -> Column:
    """Extract the ASCII-lowercased ``host`` and the ``path`` after the first ``://``. Both are empty if it is missing."""
    host, path = (
        regexp_extract(coalesce_empty(url), HOST_AND_PATH, group) for group in (1, 2)
    )
    return make_struct(
        host=translate(host, string.ascii_uppercase, string.ascii_lowercase), path=path
    )


def ngram_buckets(text: Column, num_buckets: int) -> Column:
    """Return the distinct hash buckets of the character n-grams of a host or path. The result is never empty.

    All separators are normalized to one token and all numbers to another. A word therefore has the same n-grams in any
    position, and the model cannot overfit to page numbers in the training data.
    """

    def hash_ngrams(chars: Column) -> Column:
        def hash_ngrams_at(_: Column, i: Column) -> Column:
            return array(
                *(
                    pmod(F.hash(F.slice(chars, i + 1, size)), lit(num_buckets))
                    for size in NGRAM_SIZES
                )
            )

        return array_distinct(flatten(transform(chars, hash_ngrams_at)))

    normalized = regexp_replace(
        concat(lit("."), lower(text), lit(".")), "[0-9]+", ".0."
    )
    return let(split(regexp_replace(normalized, r"\p{Punct}+", "."), ""), hash_ngrams)


def fit_url_model(
    train_df: DataFrame,
    max_examples: int = 20_000,
    num_buckets: int = 1 << 14,
    penalty: float = 1e-4,
    steps: int = 400,
) -> UrlModel:
    """Fit an L2-regularized logistic regression on ``url`` with the boolean label ``blocked``.

    Uses up to ``max_examples`` rows, selected by lowest URL hash. Rows with a null in either column are dropped, and
    duplicates are kept. Empty input gives an all-zero model, which blocks nothing at the default threshold.
    """
    valid_df = train_df.select("url", "blocked").dropna()
    sample_df = valid_df.orderBy(xxhash64("url"), "blocked").limit(max_examples)
    features = (
        ngram_buckets(split_url("url")[part], num_buckets).alias(part)
        for part in ("host", "path")
    )
    examples = sample_df.select(*features, "blocked").collect()
    if not examples:
        return UrlModel((0.0,) * num_buckets, (0.0,) * num_buckets, 0.0)

    # Build a sparse feature matrix. Each row has three unit-norm blocks: host buckets, path buckets and the intercept.
    blocks = [
        block
        for host, path, _ in examples
        for block in (host, np.add(path, num_buckets), [2 * num_buckets])
    ]
    lengths = np.array([len(block) for block in blocks])
    rows = np.repeat(np.arange(len(blocks)) // 3, lengths)
    columns = np.concatenate(blocks)
    values = np.repeat(lengths**-0.5, lengths)
    labels = np.array([example.blocked for example in examples], dtype=float)

    # Nesterov accelerated gradient descent. The normalization bounds the curvature of the loss by 0.75 + penalty.
    weights = lookahead = np.zeros(2 * num_buckets + 1)
    for step in range(steps):
        errors = (
            1 / (1 + np.exp(-np.bincount(rows, lookahead[columns] * values))) - labels
        )
        gradient = np.bincount(columns, errors[rows] * values) / len(
            examples
        ) + penalty * np.append(lookahead[:-1], 0)
        new_weights = lookahead - gradient / (0.75 + penalty)
        weights, lookahead = new_weights, new_weights + step / (step + 3) * (
            new_weights - weights
        )
    *bucket_weights, intercept = weights.round(4).tolist()
    return UrlModel(
        tuple(bucket_weights[:num_buckets]),
        tuple(bucket_weights[num_buckets:]),
        intercept,
    )


def _longest_matching_rule(
    host: Column, path: Column, rules: Sequence[UrlRule]
) -> Column:
    rule_matches = [
        when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            make_struct(rule=lit(rule.host + rule.path), verdict=lit(rule.verdict)),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    ]
    return coalesce(
        *rule_matches, lit(None).cast("struct<rule: string, verdict: string>")
    )


def classify_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[UrlRule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Classify each ``url`` as ``allow`` or ``block``.

    Adds these columns, replacing any with the same name:
        host, path: See :func:`split_url`.
        rule: The longest matching rule, with ties broken by list order, or null if none matches.
        block_probability: The model's prediction, whether or not a rule matches.
        verdict: The matching rule's verdict, if any; otherwise ``block`` above ``threshold``, else ``allow``.

    A null, empty or scheme-less URL has an empty host and path, which the model scores as usual. Each row is classified
    independently from its full URL, so duplicate rows get the same result. Empty input gives an empty result.
    """

    def evaluate_url(parts: Column) -> Column:
        return let(
            _longest_matching_rule(parts.host, parts.path, rules),
            lambda rule_match: make_struct(
                host=parts.host,
                path=parts.path,
                rule=rule_match.rule,
                verdict=rule_match.verdict,
                block_probability=model.block_probability(parts.host, parts.path),
            ),
        )

    prediction = when(col("block_probability") > threshold, "block").otherwise("allow")
    return with_struct_fields(pages, let(split_url("url"), evaluate_url)).withColumn(
        "verdict", coalesce("verdict", prediction)
    )
