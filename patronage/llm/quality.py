"""Line-level quality filtering: drop non-prose lines, then reject documents that lost too much text.

Filtering lines first preserves a good article with a navigation menu above it, which a document-level rule would
either keep with the menu or discard. Everything runs as a single projection of built-in functions, with no shuffle.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    col,
    concat,
    concat_ws,
    exists,
    get,
    greatest,
    least,
    length,
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
    right,
    rtrim,
    size,
    sort_array,
    split,
    transform,
    when,
)

from patronage.llm.columns import (
    WORD_PATTERN,
    let,
    coalesce_empty,
    make_struct,
    array_sum,
    with_struct_fields,
    word_count,
    split_words,
)

SYMBOL = r"[#*$%&|<>]"
PUNCTUATION_RUN = r"[#*$%&<>!?=~_]{2,}"
SENTENCE_END = r"[.!?…](?:\s|$)|[。！？؟।]"
TERMINAL_PUNCTUATION = r"""[.!?…:;。！？؟।]["'”’»)\]]*+\s*+$"""
LINE_SUFFIX_CHARS = 8
MENU_SEPARATOR = r"\s[|»›>•·/]\s"

# Lowercase phrases that identify a short line as site boilerplate rather than content.
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "cookie policy",
    "enable javascript",
    "lorem ipsum",
    "privacy policy",
    "skip to content",
    "subscribe to our newsletter",
    "terms of service",
    "terms of use",
    "use cookies",
    "uses cookies",
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the line-level and document-level quality filters.

    Attributes:
        menu_entry_words: A line is navigation if the entries between its separators average at most this many words.
        max_run_share: Maximum number of punctuation runs, such as ``!!`` or ``###``, per word in a line.
        max_sentence_words: Maximum words per sentence terminator in a line without terminal punctuation.
        boilerplate_words: Lines with more words than this count as content, even if they contain a boilerplate phrase.
        boilerplate_phrases: Lowercase phrases that identify boilerplate.
        max_lost_share: Maximum fraction of a document's characters that cleaning may remove.
        min_words: Minimum number of words in a document.
        repeat_window: N-gram size, in words, used to detect repetition.
        max_repeat_percent: Maximum percentage of a document's words covered by repeated n-grams.
    """

    menu_entry_words: int = 3
    max_run_share: float = 0.25
    max_sentence_words: int = 60
    boilerplate_words: int = 25
    boilerplate_phrases: tuple[str, ...] = BOILERPLATE_PHRASES
    max_lost_share: float = 0.4
    min_words: int = 20
    repeat_window: int = 8
    max_repeat_percent: int = 30


def line_rejection_reason(line: Column, rules: QualityRules) -> Column:
    """Return the first failed rule (``navigation``, ``boilerplate`` or ``punctuation``) or null. Blank lines pass."""

    def count_matches(pattern: str) -> Column:
        return regexp_count(line, lit(pattern)).cast("long")

    def has_boilerplate(lower_line: Column) -> Column:
        return exists(
            lit(list(rules.boilerplate_phrases)),
            lambda phrase: lower_line.contains(phrase),
        )

    def classify_line(n_words: Column) -> Column:
        is_menu = let(
            count_matches(MENU_SEPARATOR),
            lambda n: (n > 0) & (n_words - n <= rules.menu_entry_words * (n + 1)),
        )
        is_terminated = right(rtrim(line), lit(LINE_SUFFIX_CHARS)).rlike(
            TERMINAL_PUNCTUATION
        )
        is_fragment = ~is_terminated & (
            count_matches(SENTENCE_END) * rules.max_sentence_words < n_words
        )
        return (
            when(is_menu, "navigation")
            .when(
                (n_words <= rules.boilerplate_words)
                & let(lower(line), has_boilerplate),
                "boilerplate",
            )
            .when(
                is_fragment
                | (count_matches(PUNCTUATION_RUN) > rules.max_run_share * n_words),
                "punctuation",
            )
        )

    return let(word_count(line), classify_line)


def count_repeated_words(tokens: Column, ngram_size: int) -> Column:
    """Count the ``tokens`` covered by n-grams that occur more than once, including their first occurrences."""

    def find_repeated_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return (get(sorted_ngrams, i - 1).window == ngram.window) | (
                get(sorted_ngrams, i + 1).window == ngram.window
            )

        return sort_array(F.filter(sorted_ngrams, is_duplicate).start)

    def count_covered(starts: Column) -> Column:
        return array_sum(
            transform(
                starts,
                lambda start, i: least(lit(ngram_size), get(starts, i + 1) - start),
            )
        )

    def count_from_ngrams(ngrams: Column) -> Column:
        sorted_ngrams = sort_array(
            transform(ngrams, lambda ngram, i: make_struct(window=ngram, start=i))
        )
        all_distinct = size(array_distinct(ngrams)) == size(ngrams)
        return when(all_distinct, 0).otherwise(
            let(let(sorted_ngrams, find_repeated_starts), count_covered)
        )

    # Each match consumes one word and uses a lookahead to capture the n-gram that starts with it.
    joined_tokens = concat(concat_ws(" ", tokens), lit(" "))
    return let(
        regexp_extract_all(
            joined_tokens, lit(rf"\G(?=({'[^ ]++ ' * ngram_size}))[^ ]++ "), 1
        ),
        count_from_ngrams,
    )


def clean_lines(docs_df: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Remove low-quality lines from each ``text`` and flag whether the document passes the quality filters.

    Added columns, which replace existing columns with the same names:
        n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words: Counts on the original text.
        n_navigation_lines, n_boilerplate_lines, n_punctuation_lines: Number of lines removed by each rule.
        clean_text, lost_share: The remaining text, and the fraction of characters removed, excluding newlines.
        base_failed: Whether the text is too short or too repetitive, regardless of the line rules.
        kept: Whether the document passes the base checks and stays within ``max_lost_share``.

    Each row is evaluated independently on its full text, so duplicate rows get identical results and other columns may
    be null. A null text is treated as empty: its counts are 0 and it is not kept. Empty input produces empty output.
    """
    text = coalesce_empty("text")

    def compute_metrics(tokens: Column, lines: Column) -> Column:
        def count_removed(reason: str) -> Column:
            return size(F.filter(lines, lambda line: line.fault == reason)).cast("long")

        lines_with_words = F.filter(lines.text, lambda line: line.rlike(WORD_PATTERN))
        removed_text = array_join(
            F.filter(lines, lambda line: line.fault.isNotNull()).text, ""
        )
        return make_struct(
            n_words=size(tokens).cast("long"),
            word_chars=length(concat_ws("", tokens)).cast("long"),
            n_symbols=regexp_count(text, lit(SYMBOL)).cast("long"),
            n_dup_lines=let(
                lines_with_words, lambda arr: size(arr) - size(array_distinct(arr))
            ).cast("long"),
            n_repeat_words=count_repeated_words(tokens, rules.repeat_window),
            n_navigation_lines=count_removed("navigation"),
            n_boilerplate_lines=count_removed("boilerplate"),
            n_punctuation_lines=count_removed("punctuation"),
            clean_text=array_join(
                F.filter(lines, lambda line: line.fault.isNull()).text, "\n"
            ),
            lost_share=length(removed_text)
            / greatest(length(text) - size(lines) + 1, lit(1)),
        )

    classified_lines = transform(
        split(text, "\n"),
        lambda line: make_struct(text=line, fault=line_rejection_reason(line, rules)),
    )
    metrics_df = with_struct_fields(
        docs_df,
        let(
            split_words(text),
            lambda tokens: let(
                classified_lines, lambda lines: compute_metrics(tokens, lines)
            ),
        ),
    )
    too_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * col(
        "n_words"
    )
    return metrics_df.withColumn(
        "base_failed", (col("n_words") < rules.min_words) | too_repetitive
    ).withColumn(
        "kept", ~col("base_failed") & (col("lost_share") <= rules.max_lost_share)
    )
