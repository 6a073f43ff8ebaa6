"""Line-level deduplication: remove blocks of lines that also appear in an earlier document.

For each shared run of lines, a document is paired with the first document containing that run, so the number of pairs
scales with the number of lines, however many documents share a run. Each pair is aligned by patience diff on line
hashes. A diff misses moved or repeated blocks, so the shared runs are deleted along with the aligned blocks. The
shorter document is shuffled to the longer one (the host), so a long document in many pairs is not transferred and read
once per pair. Frequent runs and documents in many pairs are salted. Full texts are only included in the final shuffle,
where the blocks are deleted.
"""

from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    explode,
    flatten,
    get,
    greatest,
    least,
    length,
    lit,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, IntegerType, StructType

from patronage.llm.columns import (
    document_key,
    let,
    make_struct,
    prefix_scan,
    join_document_results,
)
from patronage.llm.line_runs import RUN_COLUMNS, LineRuns
from patronage.llm.patience import IndexedSequence, common_blocks
from patronage.llm.salting import KeySalter
from patronage.sources.storage import materialize

# Salting thresholds: a run in more documents, or a document in more pairs, is split across multiple tasks.
HOLDERS_PER_TASK = 100_000
PARTNERS_PER_TASK = 5_000


@dataclass(frozen=True)
class OverlapSettings:
    """Thresholds for detecting overlap between documents.

    Attributes:
        passage_chars: A document's first non-blank line is a heading if it is shorter than this and more text follows.
            A shared heading alone does not count as overlap, regardless of how many documents have it.
        block_chars: Minimum length of a shared block to delete, unless the block is the whole document.
    """

    passage_chars: int = 200
    block_chars: int = 40


@dataclass
class _Outline:
    """A document's line hashes and line lengths, unpacked lazily when it is compared with another document."""

    key: dict
    hashes: pa.ListScalar
    chars: pa.ListScalar

    @cached_property
    def lines(self) -> IndexedSequence:
        return IndexedSequence(self.hashes.values.to_numpy().tolist())

    @cached_property
    def offsets(self) -> list[int]:
        return [0, *np.cumsum(self.chars.values.to_numpy()).tolist()]

    def heading(self, passage_chars: int) -> tuple[int, int] | None:
        """Return the heading's hash and length, or None if there is no heading."""
        end = bisect_right(self.offsets, 0)
        is_heading = self.offsets[end] < min(passage_chars, self.offsets[-1])
        return (self.lines[end - 1], self.offsets[end]) if is_heading else None

    def copied_from(self, earlier: "_Outline", settings: OverlapSettings) -> list[int]:
        """Return the line numbers of aligned blocks that meet the minimum length and are not just a shared heading."""
        heading = self.heading(settings.passage_chars)
        shared_heading_end = (
            heading[1]
            if heading and heading == earlier.heading(settings.passage_chars)
            else 0
        )
        min_chars = min(settings.block_chars, self.offsets[-1])
        duplicate_lines = []
        for block in common_blocks(self.lines, earlier.lines):
            start = self.offsets[block[0]]
            end = self.offsets[block[-1] + 1]
            if end - start >= min_chars and end > shared_heading_end:
                duplicate_lines += block
        return duplicate_lines


def _hash_lines(docs: DataFrame) -> DataFrame:
    """Compute the hash and length of each trimmed line in each document."""
    lines = transform(split("text", "\n"), lambda line: btrim(line, lit(" \t\r")))
    trimmed = docs.dropna(subset=["doc_id", "text"]).select(
        document_key().alias("key"), lines.alias("lines")
    )
    return trimmed.select(
        "key",
        transform("lines", lambda line: xxhash64(line)).alias("hashes"),
        transform("lines", lambda line: length(line)).alias("chars"),
    ).distinct()


def _covered_line_numbers(spans: Column) -> Column:
    """Expand sorted spans into line numbers. Skip ranges already covered, since blank lines cause heavy overlap."""

    def expand(span: Column, covered_end: Column) -> Column:
        return sequence(
            least(greatest(span.start, covered_end), span.end - 1), span.end - 1
        )

    max_ends = prefix_scan(spans.end, greatest)
    return let(
        max_ends,
        lambda ends: flatten(
            transform(spans, lambda span, i: expand(span, get(ends, i - 1)))
        ),
    )


def _find_overlapping_pairs(
    outlines: DataFrame, settings: OverlapSettings
) -> DataFrame:
    """Pair each document ``key`` with the ``earlier`` ids where its runs first occur, and list the shared ``lines``."""

    def extract_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from LineRuns(
                batch, settings.block_chars, settings.passage_chars
            ).batches()

    runs = outlines.mapInArrow(
        extract_runs,
        StructType([outlines.schema["key"], *StructType.fromDDL(RUN_COLUMNS)]),
    )
    doc_id = col("key.doc_id")
    run_stats = runs.groupBy("run").agg(
        count_if("is_block").alias("blocks"),
        F.min(doc_id).alias("first"),
        F.min(when(~col("is_heading"), doc_id)).alias("first_in_body"),
        F.max(when(col("is_block"), doc_id)).alias("last"),
    )
    shared_runs = materialize(run_stats.where(col("first") < col("last")).drop("last"))
    salter = KeySalter(shared_runs.select("run", "blocks"), HOLDERS_PER_TASK)
    return (
        salter.deal(runs.where("is_block"), "run", by="key")
        .join(salter.copy(shared_runs, "run"), ["run", "salt"])
        .withColumn(
            "earlier",
            when(col("is_heading"), col("first_in_body")).otherwise(col("first")),
        )
        .where(col("earlier") < doc_id)
        .groupBy("key", "earlier")
        .agg(collect_list(struct("start", "end")).alias("spans"))
        .select(
            "key",
            "earlier",
            let(sort_array("spans"), _covered_line_numbers).alias("lines"),
        )
    )


def _colocate_pairs(outlines: DataFrame, pairs: DataFrame) -> DataFrame:
    """Partition and sort outlines so that each host is followed by its paired documents, flagged ``is_guest``."""
    salter = KeySalter(pairs.groupBy("earlier").count(), PARTNERS_PER_TASK)
    replicated = salter.copy(outlines, "key.doc_id")
    length_key = make_struct(lines=size("hashes"), key=col("key"))
    originals = replicated.select(
        col("key.doc_id").alias("earlier"), "salt", length_key.alias("original")
    )
    host_assignments = (
        salter.deal(
            pairs.join(outlines.select("key", length_key.alias("later")), "key"),
            "earlier",
            by="key",
        )
        .join(originals, ["earlier", "salt"])
        .select(
            greatest("later", "original").key.alias("host"),
            least("later", "original").key.alias("key"),
        )
    )
    shorter_docs = salter.deal(host_assignments, "key.doc_id", by="host").join(
        replicated, ["key", "salt"]
    )
    return (
        salter.deal(shorter_docs, "host.doc_id", by="key")
        .unionByName(replicated.withColumn("host", col("key")))
        .repartition("host", "salt")
        .withColumn("is_guest", col("key") != col("host"))
        .sortWithinPartitions("host", "salt", "is_guest")
    )


def _find_duplicate_lines(outlines: DataFrame, settings: OverlapSettings) -> DataFrame:
    """Return the duplicate line numbers (``deleted``) and their source document ids (``origins``) for each ``key``."""
    schema = outlines.select("key", col("key.doc_id").alias("earlier")).schema.add(
        "lines", ArrayType(IntegerType())
    )
    arrow_schema = to_arrow_schema(schema)

    def align_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        host = None
        for batch in batches:
            matches = []
            batch_outlines = map(
                _Outline, batch["key"].to_pylist(), batch["hashes"], batch["chars"]
            )
            for outline, is_guest in zip(batch_outlines, batch["is_guest"].to_pylist()):
                if not is_guest:
                    host = outline
                    continue
                earlier, later = sorted(
                    (host, outline), key=lambda doc: doc.key["doc_id"]
                )
                if lines := later.copied_from(earlier, settings):
                    matches.append(
                        {
                            "key": later.key,
                            "earlier": earlier.key["doc_id"],
                            "lines": lines,
                        }
                    )
            yield pa.RecordBatch.from_pylist(matches, arrow_schema)

    pairs = materialize(_find_overlapping_pairs(outlines, settings))
    return (
        _colocate_pairs(outlines, pairs.drop("lines"))
        .mapInArrow(align_partition, schema)
        .unionByName(pairs)
        .select("key", "earlier", explode("lines").alias("line"))
        .groupBy("key")
        .agg(
            collect_set("line").alias("deleted"),
            sort_array(collect_set("earlier")).alias("origins"),
        )
    )


def remove_duplicate_lines(
    docs: DataFrame, settings: OverlapSettings = OverlapSettings()
) -> DataFrame:
    """Remove from each ``text`` the blocks of lines that appear in any document with a lower ``doc_id``.

    Adds ``n_lines`` (the original line count), ``n_deleted_lines`` and ``copied_from`` (the ids where the blocks first
    occur), replacing any columns with these names. All comparisons use the original texts and ignore leading and
    trailing whitespace on each line. Moved and repeated blocks are also removed.

    A full duplicate is left with an empty text. Null or empty texts and rows with a null id are unchanged. Rows with
    the same id are not aligned with each other, as neither is earlier, and duplicate rows get identical results. Texts
    are aligned in full regardless of length. Empty input produces empty output.
    """

    def build_output_columns(result: Column) -> dict[str, Column]:
        def drop_deleted_lines(lines: Column) -> Column:
            remaining = array_except(sequence(lit(0), size(lines) - 1), result.deleted)
            return array_join(transform(remaining, lambda i: lines[i]), "\n")

        return {
            "text": when(result.isNull(), col("text")).otherwise(
                let(split("text", "\n"), drop_deleted_lines)
            ),
            "n_lines": when(col("text") != "", size(split("text", "\n")))
            .otherwise(0)
            .cast("long"),
            "n_deleted_lines": coalesce(array_size(result.deleted), lit(0)).cast(
                "long"
            ),
            "copied_from": coalesce(result.origins, array()),
        }

    return join_document_results(
        docs,
        _find_duplicate_lines(materialize(_hash_lines(docs)), settings),
        build_output_columns,
    )
