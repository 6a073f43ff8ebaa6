"""Personal data (PII) detection: loose patterns generate candidate spans, and boosted trees classify them.

Strict patterns miss a mistyped card number or a phone number without its country code; loose ones also match order
numbers and version strings. The trees distinguish these by a span's format and surrounding words. Spans that pass
strict validation are always reported. Candidate generation, scoring and filtering run as a single projection of
built-in functions.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    coalesce,
    col,
    concat,
    exists,
    exp,
    explode,
    get,
    greatest,
    length,
    lit,
    regexp_count,
    regexp_replace,
    reverse,
    size,
    sort_array,
    split,
    transform,
    translate,
    when,
    xxhash64,
)

from patronage.llm import boosting
from patronage.llm.columns import (
    let,
    coalesce_empty,
    make_struct,
    prefix_scan,
    array_sum,
    with_struct_fields,
)
from patronage.llm.spans import find_regex_matches

# The kinds with strict validation, and all kinds. The order breaks ties between spans with the same start.
STRICT_KINDS = ("email", "ip", "card", "phone")
KINDS = (*STRICT_KINDS, "national_id", "iban")

# Possessive quantifiers and leading lookarounds do not change the matches, but keep matching linear on very long runs.
STRICT_PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
LOOSE_PATTERNS = {
    "email": r"(?i)(?<![\w.+-])[\w.+-]++ ?[\[(]at[\])] ?[\w-]++(?:(?: ?[\[(]dot[\])] ?|\.)[\w-]++)++",
    "ip": r"(?<![\w:])(?:[0-9a-fA-F]{1,4}+::?){2,7}[0-9a-fA-F]{1,4}+(?![\w:])",
    "card": r"[0-9](?<![0-9]{2})(?:[0-9]{12,18}+|[0-9]{3}(?:[ .-][0-9]{4}){3})(?![0-9])",
    "phone": r"(?=[+(0-9])(?<![\w+])(?:\+[0-9]{1,3}[ .-]?)?\(?[0-9]{2,4}\)?[ ./-]?[0-9]{3,4}[ .-]?[0-9]{4}(?![0-9])",
    "national_id": r"[0-9](?<![\w-][0-9])[0-9]{2}-[0-9]{2}-[0-9]{4}(?![\w-])",
    "iban": r"[A-Z](?<!\w[A-Z])[A-Z][0-9]{2}(?: ?[A-Z0-9]{4}){3,7}+(?: ?[0-9]{1,3})?(?!\w)",
}
# Prefilters: every match of a kind contains one of these characters, and most texts contain none.
_EMAIL_PREFILTER = r"[@\[(]"
_NUMBER_PREFILTER = r"[0-9:]"

# Context words that make a nearby span more or less likely to be personal data.
PERSONAL_CONTEXT = (
    r"(?i)\b(?:account|address|call|card|cell|client|contact|fax|iban|ip|login|mail|mobile|pay\w*|phone|reach|social"
    r"|ssn|tel|text|visa|write)\b"
)
IMPERSONAL_CONTEXT = (
    r"(?i)\b(?:barcode|batch|build|catalog\w*|invoice|isbn|item|model|order|part|population|release|serial|sku"
    r"|ticket|timestamp|total|tracking|version)\b"
)
UNIT_SUFFIX_PATTERN = (
    r"(?i)^ ?(?:bytes|dollars|euros|items|kg|km|ms|people|rows|seconds|units)\b"
)
CONTEXT_CHARS = 24


@dataclass(frozen=True)
class SpanModel:
    """A span classifier: boosted trees, linear calibration of their margin, and per-kind redaction thresholds."""

    trees: Sequence[boosting.Tree]
    slope: float
    offset: float
    thresholds: Mapping[str, float]

    def selects(self, kind: Column, features: Column) -> Column:
        """Return whether a span with the given kind and features is classified as personal data."""
        probability = 1 / (
            1
            + exp(
                -self.slope * boosting.margin_column(self.trees, features) - self.offset
            )
        )
        return (
            probability
            >= lit([self.thresholds[name] for name in KINDS])[_kind_index(kind)]
        )


def _kind_index(kind: Column) -> Column:
    return (array_position(lit(list(KINDS)), kind) - 1).cast("int")


def _passes_luhn(digits: Column) -> Column:
    def luhn_value(digit: Column, i: Column) -> Column:
        return (
            when(i % 2 == 1, translate(digit, "0123456789", "0246813579"))
            .otherwise(digit)
            .try_cast("int")
        )

    return coalesce(
        array_sum(transform(split(reverse(digits), ""), luhn_value)) % 10 == 0,
        lit(False),
    )


def _passes_validation(kind: Column, value: Column) -> Column:
    digits = regexp_replace(value, "[^0-9]", "")
    return (
        when(
            kind == "ip",
            value.rlike(
                r"^(?:(?:0*+(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])?)(?:\.|$)){4}$"
            ),
        )
        .when(kind == "card", length(digits).between(14, 19) & _passes_luhn(digits))
        .when(kind == "phone", length(digits).between(10, 15))
        .otherwise(True)
    )


def _extract_features(span: Column) -> Column:
    def count_matches(pattern: str) -> Column:
        return regexp_count(span.value, lit(pattern))

    format_features = (
        *(span.kind == kind for kind in KINDS),
        _passes_validation(span.kind, span.value),
        length(span.value),
        *map(
            count_matches,
            ("[0-9]", "[0-9]+", "[A-Za-z]", " ", "-", r"\.", ":", r"\(", r"\+"),
        ),
        size(array_distinct(split(span.value, ""))),
    )
    context_features = (
        span.before.rlike(PERSONAL_CONTEXT),
        span.before.rlike(IMPERSONAL_CONTEXT),
        span.before.rlike(r"(?:\w|[0-9][.,:/-])\z"),
        span.after.rlike(r"^(?:\w|[.,:/-][0-9])"),
        span.after.rlike(UNIT_SUFFIX_PATTERN),
    )
    return array(
        *(feature.cast("int") for feature in (*format_features, *context_features))
    )


def find_candidate_spans(text: Column) -> Column:
    """Return candidate spans with ``kind``, ``start``, ``end``, ``features`` and ``certain`` (a valid strict match)."""

    def match_pattern(kind: str, pattern: str, is_strict: bool) -> Column:
        matches = find_regex_matches(text, pattern, CONTEXT_CHARS)
        if is_strict:
            matches = F.filter(
                matches, lambda span: _passes_validation(lit(kind), span.value)
            )
        return transform(
            matches,
            lambda span: span.withField("kind", lit(kind)).withField(
                "certain", lit(is_strict)
            ),
        )

    def match_kinds(prefilter: str, kinds: Sequence[str]) -> Column:
        strict = [
            match_pattern(kind, STRICT_PATTERNS[kind], True)
            for kind in kinds
            if kind in STRICT_KINDS
        ]
        loose = [match_pattern(kind, LOOSE_PATTERNS[kind], False) for kind in kinds]
        return when(text.rlike(prefilter), concat(*strict, *loose)).otherwise(array())

    def build_candidate(span: Column) -> Column:
        return make_struct(
            kind=span.kind,
            start=span.start,
            end=span.end,
            features=_extract_features(span),
            certain=span.certain,
        )

    return transform(
        concat(
            match_kinds(_EMAIL_PREFILTER, KINDS[:1]),
            match_kinds(_NUMBER_PREFILTER, KINDS[1:]),
        ),
        build_candidate,
    )


def fit_span_model(
    labelled_df: DataFrame,
    max_candidates: int = 50_000,
    n_trees: int = 20,
    depth: int = 3,
    miss_cost: float = 2.0,
) -> SpanModel:
    """Train a span classifier on rows of ``text`` and ``spans``, the ``start`` and ``end`` of all its personal data.

    A candidate is positive if it exactly matches a labelled span. The sample is limited to the ``max_candidates`` with
    the lowest text hash. Candidates from two thirds of the texts train the trees; the rest are held out for
    calibration and per-kind threshold selection, where a false negative costs ``miss_cost`` false positives. Null
    texts are ignored and null spans are treated as empty. Without any positive candidates the model selects nothing.
    """
    candidate = col("candidate")
    is_positive = exists(
        "spans",
        lambda span: (span.start == candidate.start) & (span.end == candidate.end),
    )
    candidates_df = labelled_df.select(
        "text", "spans", explode(find_candidate_spans(col("text"))).alias("candidate")
    )
    examples_df = candidates_df.select(
        xxhash64("text").alias("draw"),
        candidate.features.alias("features"),
        coalesce(is_positive, lit(False)),
    )
    sample = examples_df.orderBy("draw", "features").limit(max_candidates).collect()
    if not any(label for _, _, label in sample):
        return SpanModel((), 0.0, 0.0, dict.fromkeys(KINDS, 1.0))

    text_hashes, features, labels = (np.array(column) for column in zip(*sample))
    holdout_mask = text_hashes % 3 == 0
    trees = boosting.fit_trees(
        features[~holdout_mask], labels[~holdout_mask], n_trees, depth, rate=0.5
    )
    features, labels = features[holdout_mask], labels[holdout_mask]
    margins = boosting.predict_margins(trees, features)
    slope, offset = boosting.fit_calibration(margins, labels)
    probabilities = boosting.sigmoid(slope * margins + offset)
    kind_masks = zip(KINDS, features.T == 1)
    thresholds = {
        kind: boosting.select_min_cost_threshold(
            probabilities[mask], labels[mask], miss_cost
        )
        for kind, mask in kind_masks
    }
    return SpanModel(trees, slope, offset, thresholds)


def _drop_nested_spans(selected: Column) -> Column:
    """Drop spans contained in another span unless they are ``certain``, and sort the rest by start and kind."""

    def drop_nested(spans: Column) -> Column:
        def filter_by_max_end(max_ends: Column) -> Column:
            return F.filter(
                spans,
                lambda span, i: span.certain
                | (i == 0)
                | (span.end > get(max_ends, i - 1)),
            )

        return let(prefix_scan(spans.end, greatest), filter_by_max_end)

    keyed_spans = transform(
        selected,
        lambda span: make_struct(
            start=span.start, back=-span.end, doubtful=~span.certain, span=span
        ),
    )
    remaining_spans = transform(
        let(sort_array(keyed_spans).span, drop_nested),
        lambda span: make_struct(
            start=span.start,
            number=_kind_index(span.kind),
            end=span.end,
            kind=span.kind,
        ),
    )
    return transform(
        sort_array(remaining_spans),
        lambda span: make_struct(kind=span.kind, start=span.start, end=span.end),
    )


def find_personal_data(docs_df: DataFrame, model: SpanModel) -> DataFrame:
    """Add the (kind, start, end) spans of personal data in ``text``, in code points, sorted by start and then kind.

    ``base_spans`` holds the spans that pass strict validation; ``spans`` also includes those selected by the model.
    Existing columns with these names are replaced; other columns pass through and may be null. Each row is scanned
    independently and in full, without a shuffle, so duplicate rows get identical spans. Null and empty texts have no
    spans, and empty input produces empty output.
    """
    candidates = find_candidate_spans(coalesce_empty("text"))
    selected = F.filter(
        candidates, lambda span: span.certain | model.selects(span.kind, span.features)
    )

    def build_result(spans: Column) -> Column:
        strict_spans = F.filter(spans, lambda span: span.certain)
        return make_struct(
            base_spans=_drop_nested_spans(strict_spans), spans=_drop_nested_spans(spans)
        )

    return with_struct_fields(docs_df, let(selected, build_result))
