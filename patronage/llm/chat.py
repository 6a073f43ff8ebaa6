"""Format conversations with any chat template and compute the loss mask without relying on template internals.

The template is treated as a black-box function from turns to text. It is called on successively longer prefixes of the
conversation, and the text each call appends is that turn's span. If a call changes the previous output, the template
rewrites history, for example by dropping the reasoning from earlier answers. Spans are then located in the final text.
"""

from bisect import bisect_left
from collections.abc import Callable, Collection, Iterator, Sequence
from itertools import accumulate, batched, chain, groupby, pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    call_function,
    col,
    lit,
    struct,
    transform,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from patronage.llm.chat_markup import Turn, render
from patronage.llm.columns import coalesce_empty
from patronage.llm.salting import KeySalter
from patronage.operators.ordering import with_position

Template = Callable[[Sequence[Turn]], str]
RenderedSequence = tuple[str, bool, list[tuple[str, int, int, int, int]]]

# Conversations with more turns than this are rendered across multiple tasks.
TURNS_PER_TASK = 10_000

# Placeholder texts that differ in their first and last characters. Diffing their renderings locates a turn's text.
_PROBES = ("A", "B")
_SEQUENCES_PER_BATCH = 256
_SEQUENCE_COLUMNS = """
    part long, whole boolean, formatted string, rewrites_history boolean,
    turns array<struct<role: string, start: int, end: int, text_start: int, text_end: int>>
"""


def _common_prefix_length(left: str, right: str) -> int:
    if right.startswith(left):
        return len(left)
    return bisect_left(
        range(len(left)), True, key=lambda i: not right.startswith(left[: i + 1])
    )


def _find_text_span(
    template: Template, turns: Sequence[Turn], index: int, output: str
) -> tuple[int, int] | None:
    """Return the text span of turn ``index`` in ``output`` (the rendered ``turns``), or None if the text is omitted."""
    left, right = (
        template([*turns[:index], (turns[index][0], probe), *turns[index + 1 :]])
        for probe in _PROBES
    )
    if left == right:
        return None
    start = min(_common_prefix_length(left, right), len(output))
    return start, max(
        start, len(output) - _common_prefix_length(left[::-1], right[::-1])
    )


def locate_turns(template: Template, turns: Sequence[Turn]) -> RenderedSequence:
    """Return the rendered text, whether the template rewrote history, and each turn's role, span and text span.

    If history is rewritten, delimiters cannot be attributed to a turn, so each turn's span equals its text span.
    """
    output, spans = "", []
    for i, (role, _) in enumerate(turns):
        previous = output
        output = template(turns[: i + 1])
        text_start, text_end = _find_text_span(template, turns[: i + 1], i, output) or (
            len(output),
            len(output),
        )
        if not output.startswith(previous):
            break
        spans.append((role, len(previous), len(output), text_start, text_end))
    else:
        return output, False, spans

    output, spans, end = template(turns), [], 0
    for i, (role, _) in enumerate(turns):
        start, end = _find_text_span(template, turns, i, output) or (end, end)
        spans.append((role, start, end, start, end))
    return output, True, spans


def _is_concatenation_consistent(
    template: Template, turns: Sequence[Turn], chunks: Sequence[RenderedSequence]
) -> bool:
    """Check that concatenated chunks match the rendered prefix at each boundary, and the next turn preserves it."""
    prefix, boundary = "", 0
    for text, rewrites_history, spans in chunks:
        prefix = prefix + text
        boundary = boundary + len(spans)
        if (
            rewrites_history
            or template(turns[:boundary]) != prefix
            or not template(turns[: boundary + 1]).startswith(prefix)
        ):
            return False
    return True


def _render_and_split(
    template: Template, turns: Sequence[Turn], max_turns: int
) -> Iterator[RenderedSequence]:
    """Render the full conversation and split it every ``max_turns`` turns, skipping boundaries that a turn crosses."""
    output, rewrites_history, spans = locate_turns(template, turns)
    prefix_max = list(accumulate((max(span[1:]) for span in spans), max))
    suffix_min = list(accumulate((min(span[1:]) for span in reversed(spans)), min))[
        ::-1
    ]
    boundaries = [(0, 0)]
    for i in range(max_turns, len(turns), max_turns):
        end, start = prefix_max[i - 1], suffix_min[i]
        if end <= start:
            # Keep the delimiters that would end the conversation here with the turn before the boundary.
            prefix = template(turns[:i])
            _, text_end = _find_text_span(template, turns[:i], i - 1, prefix) or (
                0,
                len(prefix),
            )
            boundaries.append(
                (i, end + _common_prefix_length(prefix[text_end:], output[end:start]))
            )
    for (start_turn, start), (end_turn, end) in pairwise(
        [*boundaries, (len(turns), len(output))]
    ):
        chunk_spans = [
            (role, *(offset - start for offset in offsets))
            for role, *offsets in spans[start_turn:end_turn]
        ]
        yield output[start:end], rewrites_history, chunk_spans


def _render_sequences(
    template: Template, turns: Iterator[Turn], max_turns: int, concatenates: bool
) -> Iterator[RenderedSequence]:
    """Render a conversation as sequences that together reproduce the text and spans of its full rendering."""
    if concatenates:
        return (locate_turns(template, batch) for batch in batched(turns, max_turns))
    all_turns = tuple(turns)
    chunks = [locate_turns(template, batch) for batch in batched(all_turns, max_turns)]
    if len(chunks) == 1 or _is_concatenation_consistent(template, all_turns, chunks):
        return iter(chunks)
    return _render_and_split(template, all_turns, max_turns)


def _assign_part_ids(turns: DataFrame, max_turns: int, concatenates: bool) -> DataFrame:
    """Assign ``part`` to turns of oversized conversations. It is null for the rest, which are split within one task."""
    unsplit = turns.withColumn("part", lit(None).cast("long"))
    if not concatenates:
        return unsplit
    salter = KeySalter(turns.groupBy("conv_id").count(), max(TURNS_PER_TASK, max_turns))
    if not salter.hot_keys:
        return unsplit
    regular, skewed = salter.split(turns, "conv_id")
    numbered = with_position(
        skewed, [asc_nulls_last("turn")], ["conv_id"], then_by=["role", "text"]
    )
    part = call_function("div", col("position") - 1, lit(max_turns)).alias("part")
    return regular.unionByName(
        numbered.select(*turns.columns, part), allowMissingColumns=True
    )


def format_conversations(
    turns: DataFrame,
    template: Template = render,
    loss_roles: Collection[str] = ("assistant",),
    max_turns: int = 128,
    concatenates: bool = False,
) -> DataFrame:
    """Render rows of ``conv_id``, ``turn``, ``role`` and ``text`` as training sequences.

    Each conversation is split into sequences of ``max_turns`` turns that together reproduce its full text and loss
    mask. A boundary is skipped if the template moves a turn across it. Turn numbers are only used for ordering, so
    they may have gaps or be timestamps.

    Rendering every prefix is quadratic, so a single task renders the sequences separately and validates each boundary.
    If validation fails, it falls back to rendering every prefix of the full conversation. Set ``concatenates`` if the
    template only concatenates its turns; this is implied for the default template. Validation is then skipped, and
    oversized conversations are rendered across multiple tasks.

    Returns:
        conv_id, part: The conversation id and the zero-based sequence index.
        whole: Whether this is the conversation's only sequence.
        formatted, rewrites_history, turns: As returned by :func:`locate_turns`, with offsets in code points.
        loss_spans: The start and end of each text whose role is in ``loss_roles``.

    Null roles and texts are treated as empty. Null turns sort last, ties are broken by role and text, and duplicate
    rows are kept as separate turns. Rows with a null id form one conversation. Other columns are ignored. Empty input
    produces empty output.
    """
    schema = StructType(
        [turns.schema["conv_id"], *StructType.fromDDL(_SEQUENCE_COLUMNS)]
    )
    arrow_schema = to_arrow_schema(schema)
    concatenates = concatenates or template is render

    def iter_sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for (conv_id, assigned_part), group in groupby(
            rows, key=lambda row: (row["conv_id"], row["part"])
        ):
            parts = _render_sequences(
                template,
                ((row["role"], row["text"]) for row in group),
                max_turns,
                concatenates,
            )
            for part, (sequence, next_sequence) in enumerate(
                pairwise(chain(parts, [None])), assigned_part or 0
            ):
                is_whole = assigned_part is None and part == 0 and next_sequence is None
                yield dict(
                    zip(arrow_schema.names, (conv_id, part, is_whole, *sequence))
                )

    def format_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batched(iter_sequences(batches), _SEQUENCES_PER_BATCH):
            yield pa.RecordBatch.from_pylist(list(rows), arrow_schema)

    cleaned = turns.select(
        "conv_id",
        "turn",
        coalesce_empty("role").alias("role"),
        coalesce_empty("text").alias("text"),
    )
    formatted = (
        _assign_part_ids(cleaned, max_turns, concatenates)
        .repartition("conv_id", "part")
        .sortWithinPartitions("conv_id", "part", asc_nulls_last("turn"), "role", "text")
        .mapInArrow(format_partition, schema)
    )
    loss_turns = F.filter("turns", lambda turn: turn.role.isin(*loss_roles))
    spans = transform(
        loss_turns,
        lambda turn: struct(turn.text_start.alias("start"), turn.text_end.alias("end")),
    )
    return formatted.withColumn("loss_spans", spans)
