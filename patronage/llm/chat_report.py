"""Checksums of formatted conversations, used to verify the loss mask and that no turn was dropped or injected."""

import hashlib
from collections.abc import Iterable, Iterator
from itertools import batched, chain, groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from patronage.llm.chat_markup import parse, unescape

_CHAT_COLUMNS = """
    n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long,
    rewrites_history boolean
"""
_ROWS_PER_BATCH = 4096


def _summarize_conversation(sequences: Iterable[dict]) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    rewrites_history = False
    for sequence in sequences:
        formatted = sequence["formatted"]
        formatted_chars += len(formatted)
        rewrites_history |= sequence["rewrites_history"]
        for role, text in parse(formatted):
            n_turns += 1
            turns_hash.update(f"{role}\n{text}\n".encode())
        for span in sequence["loss_spans"]:
            text = unescape(formatted[span["start"] : span["end"]])
            loss_chars += len(text)
            loss_hash.update(text.encode())
    return {
        "n_turns": n_turns,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_chars": loss_chars,
        "loss_sha256": loss_hash.hexdigest(),
        "formatted_chars": formatted_chars,
        "rewrites_history": rewrites_history,
    }


def _with_single_sequence_reports(sequences: DataFrame) -> DataFrame:
    """Compute ``report`` for single-sequence conversations and clear their text and loss spans."""
    schema = StructType(list(sequences.schema)).add(
        "report", StructType.fromDDL(_CHAT_COLUMNS)
    )
    arrow_schema = to_arrow_schema(schema)

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                (
                    row
                    | {
                        "formatted": "",
                        "loss_spans": [],
                        "report": _summarize_conversation([row]),
                    }
                    if row["whole"]
                    else row
                )
                for row in batch.to_pylist()
            ]
            yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    return sequences.mapInArrow(summarize_partition, schema)


def chat_report(sequences: DataFrame) -> DataFrame:
    """Parse sequences in the default markup and compute checksums of each conversation's turns and loss mask.

    Single-sequence conversations are summarized map-side to avoid shuffling their text again. Hashing is
    order-dependent, so the sequences of a longer conversation are streamed through one task in order.
    """
    schema = StructType(
        [sequences.schema["conv_id"], *StructType.fromDDL(_CHAT_COLUMNS)]
    )
    arrow_schema = to_arrow_schema(schema)

    def iter_reports(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for conv_id, group in groupby(rows, key=lambda row: row["conv_id"]):
            first = next(group)
            yield {
                "conv_id": conv_id,
                **(first["report"] or _summarize_conversation(chain([first], group))),
            }

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for reports in batched(iter_reports(batches), _ROWS_PER_BATCH):
            yield pa.RecordBatch.from_pylist(list(reports), arrow_schema)

    partitioned = _with_single_sequence_reports(sequences.drop("turns")).repartition(
        "conv_id"
    )
    return partitioned.sortWithinPartitions("conv_id", "part").mapInArrow(
        summarize_partition, schema
    )
