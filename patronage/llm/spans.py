"""Text spans as arrays of structs with a ``kind``, a ``start`` and an exclusive ``end``, measured in code points."""

import operator
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    coalesce,
    concat,
    concat_ws,
    get,
    greatest,
    left,
    length,
    lit,
    regexp_extract_all,
    right,
    sha2,
    size,
    split,
    transform,
    upper,
    when,
)

from patronage.llm.columns import let, make_struct, prefix_scan


def find_regex_matches(text: Column, pattern: str, context_chars: int) -> Column:
    """Return the leftmost non-overlapping matches as structs of ``start``, ``end``, ``value``, ``before`` and ``after``.

    Spark does not report match offsets, so they are computed from the cumulative lengths of the matches and the gaps
    between them. The ``before`` and ``after`` context stops at ``context_chars`` characters or at the adjacent match.
    """

    def add_offsets(matches: Column, gaps: Column) -> Column:
        ends = prefix_scan(
            transform(matches, lambda value, i: length(gaps[i]) + length(value)),
            operator.add,
        )
        return transform(
            ends,
            lambda end, i: make_struct(
                start=end - length(matches[i]),
                end=end,
                value=matches[i],
                before=right(gaps[i], lit(context_chars)),
                after=left(gaps[i + 1], lit(context_chars)),
            ),
        )

    matches = regexp_extract_all(text, lit(pattern), 0)
    return let(
        matches,
        lambda m: let(
            when(size(m) > 0, split(text, pattern)), lambda gaps: add_offsets(m, gaps)
        ),
    )


def redact(text: Column, spans: Column) -> Column:
    """Replace each span in the text with ``[KIND]``. Spans must be sorted by start; overlapping spans share one tag."""

    def mask(characters: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return array_join(F.slice(characters, start + 1, end - start), "")

        def build_segment(span: Column, i: Column) -> Column:
            previous_end = coalesce(get(max_ends, i - 1), lit(0))
            tag = concat(lit("["), upper(span.kind), lit("]"))
            return when(
                span.start >= previous_end,
                concat(slice_text(previous_end, span.start), tag),
            )

        suffix = slice_text(array_max(max_ends), size(characters))
        return concat(array_join(transform(spans, build_segment), ""), suffix)

    redacted = let(
        split(text, ""),
        lambda chars: let(
            prefix_scan(spans.end, greatest), lambda ends: mask(chars, ends)
        ),
    )
    return when(size(spans) > 0, redacted).otherwise(text)


def format_spans(spans: Column) -> Column:
    """Format spans as a comma-separated list of ``kind:start:end``."""
    return array_join(
        transform(spans, lambda span: concat_ws(":", span.kind, span.start, span.end)),
        ",",
    )


def span_report(documents: DataFrame, base_kinds: Sequence[str]) -> DataFrame:
    """Return each document's ``base_spans`` counts and SHA-256 hash, formatted ``spans`` and redacted text."""

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter("base_spans", lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return documents.select(
        "doc_id",
        *map(count_spans, base_kinds),
        sha2(format_spans(documents["base_spans"]), 256).alias("base_sha256"),
        format_spans(documents["spans"]).alias("spans"),
        redact(documents["text"], documents["spans"]).alias("redacted_text"),
    )
