"""Exact Jaccard similarity join on word shingles, and near-duplicate clustering over the resulting edges.

1. Prefix filtering: shingles are ordered globally, common ones last, and the first two fifths of each document's
   shingles are indexed. Similar sets share enough prefix shingles that each can skip its most frequent ones, such as
   phrases found in unrelated texts. Each remaining shared shingle assigns the document to the block of the first
   document containing it. Similar documents therefore always share a block, and most documents are in none.
2. Blocks are split into tiles of bounded size, and each tile is self-joined using a signature tree.
3. Blocks with multiple tiles get a second pass for pairs that never shared a tile. Pairs that are already connected
   are skipped, so the cost of a large cluster of exact or near duplicates is linear in its size.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    arrays_zip,
    call_function,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    greatest,
    inline,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    sha2,
    unhex,
    when,
    xxhash64,
)

from patronage.llm.arrays import (
    build_normalization_table,
    hash_shingles,
    hash_words,
    split_batches_by_size,
)
from patronage.llm.columns import WORD_PATTERN, coalesce_empty
from patronage.llm.components import connected_components
from patronage.llm.signature_tree import UnionFind, find_similar_pairs
from patronage.llm.staging import Stage, staging
from patronage.sources.storage import materialize

_NORMALIZATION_TABLE = build_normalization_table(string.whitespace)

# Extend the minimal prefix by 1/N of the required overlap, so that the most frequent shingles can be skipped.
_SPARE_RATE = 5
# A shingle is common if it appears in at least this many documents of one batch.
_MIN_COMMON_BATCH_FREQUENCY = 3
# One in N block members is replicated to a second tile, which connects large duplicate clusters across tiles.
_REPRESENTATIVE_RATE = 8
# Second-pass tiles are pairs of buckets, so fewer, larger buckets mean less replication of each text.
_SECOND_PASS_SCALE = 8
_EDGES_PER_BATCH = 10_000


@dataclass(frozen=True)
class JaccardSettings:
    """Similarity criteria and memory limits. The memory limits do not affect results.

    Attributes:
        shingle_words: Number of words per shingle. A shorter text forms a single shingle.
        min_percent: Minimum Jaccard similarity, in percent, for two documents to match.
        common_shingles: Maximum number of common shingles to broadcast so that they can be ordered last.
        tile_shingles, tile_documents: Approximate capacity of a tile.
    """

    shingle_words: int = 5
    min_percent: int = 75
    common_shingles: int = 250_000
    tile_shingles: int = 100_000
    tile_documents: int = 100


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit shingle hashes of each text."""
    words = hash_words(texts, _NORMALIZATION_TABLE)
    # Zero padding keeps shingles from spanning texts and completes the single shingle of a short text.
    padded = np.insert(words.hashes, np.repeat(words.bounds[1:], width - 1), 0)
    shingles = hash_shingles(padded, width).view(np.int64)
    sets = []
    for text_idx, (start, count) in enumerate(
        zip(words.bounds.tolist(), np.diff(words.bounds).tolist())
    ):
        start += text_idx * (width - 1)
        hashes = np.sort(
            shingles[start : start + max(count - width + 1, min(count, 1))]
        )
        sets.append(np.concatenate((hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]])))
    return sets


def _count_shingles(docs: DataFrame, settings: JaccardSettings) -> DataFrame:
    """Count shingles per document (null ``shingle``) and, within each batch, documents per common ``shingle``."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "shingle", "count"]
        for batch in split_batches_by_size(batches):
            sets = shingle_sets(batch["text"], settings.shingle_words)
            sizes = np.array([len(hashes) for hashes in sets])
            yield pa.record_batch(
                [batch["doc_id"], pa.nulls(len(sets), pa.int64()), sizes], names=names
            )
            shingles = np.concatenate(sets)
            order = np.argsort(shingles)
            starts = np.flatnonzero(
                np.diff(shingles[order], prepend=shingles[order[:1]] + 1)
            )
            doc_freqs = np.diff(starts, append=len(order))
            is_common = doc_freqs >= _MIN_COMMON_BATCH_FREQUENCY
            positions = order[starts[is_common]]
            doc_ids = batch["doc_id"].take(
                np.searchsorted(np.cumsum(sizes), positions, "right")
            )
            yield pa.record_batch(
                [doc_ids, shingles[positions], doc_freqs[is_common]], names=names
            )

    return docs.mapInArrow(count_partition, "doc_id long, shingle long, count long")


def _prefix_shingles(
    docs: DataFrame, shingle_counts: DataFrame, settings: JaccardSettings
) -> DataFrame:
    """Return each document's prefix: ``rare`` shingles as hashes, common ones as ``holders`` and ``block``."""
    common = (
        shingle_counts.dropna()
        .groupBy("shingle")
        .agg(F.sum("count").alias("holders"), F.min("doc_id").alias("block"))
        .orderBy(desc("holders"), "shingle")
        .limit(settings.common_shingles)
    )
    common_bc = docs.sparkSession.sparkContext.broadcast(
        common.toArrow().sort_by("shingle")
    )

    def extract_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Append a sentinel that sorts after every shingle and has a document frequency of zero.
        common_hashes, doc_freqs, blocks = map(
            np.append, common_bc.value.columns, (np.iinfo(np.int64).max, 0, 0)
        )

        def get_prefix(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            max_missing = len(hashes) * (100 - settings.min_percent) // 100
            prefix_length = (
                max_missing
                + 1
                + len(hashes) * settings.min_percent // (100 * _SPARE_RATE)
            )
            idx = np.searchsorted(common_hashes, hashes)
            rare = hashes[common_hashes[idx] != hashes][:prefix_length]
            idx = idx[common_hashes[idx] == hashes]
            idx = idx[
                np.argsort(doc_freqs[idx], kind="stable")[: prefix_length - len(rare)]
            ]
            return rare, doc_freqs[idx], blocks[idx]

        for batch in split_batches_by_size(batches):
            prefix_columns = zip(
                *map(get_prefix, shingle_sets(batch["text"], settings.shingle_words))
            )
            columns = [
                batch["doc_id"],
                *(pa.array(column, pa.list_(pa.int64())) for column in prefix_columns),
            ]
            yield pa.record_batch(columns, names=["doc_id", "rare", "holders", "block"])

    return docs.mapInArrow(
        extract_prefixes,
        "doc_id long, rare array<long>, holders array<long>, block array<long>",
    )


def _filter_shared_postings(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Filter sorted postings to shared shingles, adding their frequency (``holders``) and first id (``block``)."""

    def filter_shared(shingles: np.ndarray, ids: np.ndarray) -> pa.RecordBatch:
        starts = np.flatnonzero(np.diff(shingles, prepend=shingles[:1] + 1))
        counts = np.diff(starts, append=len(shingles))
        columns = np.array(
            [ids, np.repeat(counts, counts), np.repeat(ids[starts], counts)]
        )
        return pa.record_batch(
            list(columns.compress(columns[1] > 1, axis=1)),
            names=["doc_id", "holders", "block"],
        )

    shingles = ids = np.empty(0, np.int64)
    for batch in batches:
        shingles, ids = np.append(shingles, batch["shingle"]), np.append(
            ids, batch["doc_id"]
        )
        # The last shingle's postings may continue in the next batch.
        split_idx = np.searchsorted(shingles, shingles[-1])
        yield filter_shared(shingles[:split_idx], ids[:split_idx])
        shingles, ids = shingles[split_idx:], ids[split_idx:]
    yield filter_shared(shingles, ids)


def _assign_candidate_blocks(
    prefixes: DataFrame, sizes: DataFrame, settings: JaccardSettings
) -> DataFrame:
    """Assign each ``doc_id`` to every ``block`` where it may have a match, with its ``load`` measured in tiles."""
    # Common shingles already carry their block, which avoids shuffling on these hot keys.
    by_common = prefixes.select("doc_id", inline(arrays_zip("holders", "block")))
    postings = prefixes.select(explode("rare").alias("shingle"), "doc_id").repartition(
        "shingle"
    )
    by_rare = postings.sortWithinPartitions("shingle", "doc_id").mapInArrow(
        _filter_shared_postings, by_common.schema
    )
    shared = by_common.union(by_rare).groupBy("doc_id", "holders", "block").count()

    # A document shares more than this many prefix shingles with even its smallest possible match.
    skippable = call_function(
        "div",
        F.min("n_shingles") * settings.min_percent**2,
        lit(100 * 100 * _SPARE_RATE),
    )
    load = greatest(
        F.max("n_shingles") / settings.tile_shingles, lit(1 / settings.tile_documents)
    )
    frequency_window = Window.partitionBy("doc_id").orderBy(
        desc("holders"), desc("block")
    )
    return (
        shared.join(
            sizes.groupBy("doc_id").agg(skippable.alias("spare"), load.alias("load")),
            "doc_id",
        )
        .withColumn("passed", F.sum("count").over(frequency_window))
        .filter(col("passed") > col("spare"))
        .select("block", "doc_id", "load")
        .distinct()
    )


def _merge_blocks(members: DataFrame) -> DataFrame:
    """Merge each block into its first document's lowest block. Near duplicates share many blocks but need only one."""
    min_blocks = materialize(
        members.groupBy(col("doc_id").alias("holder")).agg(
            F.min("block").alias("lowest")
        )
    )
    joined = members.join(min_blocks, col("block") == col("holder"), "left")
    return joined.select(
        least("block", "lowest").alias("block"), "doc_id", "load"
    ).distinct()


def _build_blocks(
    docs: DataFrame, settings: JaccardSettings, stage: Stage
) -> tuple[DataFrame, DataFrame]:
    """Return ``n_shingles`` per document, and the block members with their ``load`` and the block's ``tiles`` count."""
    docs = docs.select(col("doc_id").cast("long"), coalesce_empty("text").alias("text"))
    shingle_counts = stage(_count_shingles(docs, settings), "shingle-census")
    sizes = shingle_counts.filter(col("shingle").isNull()).select(
        "doc_id", col("count").alias("n_shingles")
    )
    valid_docs = docs.filter(col("doc_id").isNotNull())
    prefixes = stage(
        _prefix_shingles(valid_docs, shingle_counts, settings), "first-shingles"
    )
    members = stage(
        _merge_blocks(
            stage(_assign_candidate_blocks(prefixes, sizes, settings), "memberships")
        ),
        "block-members",
    )
    blocks = members.groupBy("block").agg(
        ceil(F.sum("load")).alias("tiles"), F.count("*").alias("documents")
    )
    candidates = members.join(
        materialize(blocks.filter(col("documents") > 1).drop("documents")), "block"
    )
    return sizes, stage(
        valid_docs.join(candidates.hint("shuffle_hash"), "doc_id"), "block-texts"
    )


def _hash_bucket(num_buckets: Column | int, seed: int) -> Column:
    return pmod(xxhash64("doc_id", "block", lit(seed)), num_buckets)


def _assign_first_pass_tiles(members: DataFrame) -> DataFrame:
    """Hash-partition each block into tiles, replicating a sample of its members to a second tile."""
    primary = _hash_bucket(col("tiles"), 0)
    secondary = when(
        _hash_bucket(_REPRESENTATIVE_RATE, 1) == 0, _hash_bucket(col("tiles"), 2)
    ).otherwise(primary)
    bucketed = members.withColumn(
        "pile", explode(array_distinct(array(primary, secondary)))
    )
    return bucketed.select(
        array("block", "pile").alias("tile"), col("doc_id").alias("label"), "text"
    )


def _assign_second_pass_tiles(members: DataFrame) -> DataFrame:
    """Assign tiles that cover every pair in a block, except pairs where both have the block's dominant ``label``."""
    label_loads = members.groupBy("block", "label").agg(F.sum("load").alias("load"))
    layouts = label_loads.groupBy("block").agg(
        max_by("label", "load").alias("main"),
        ceil(F.max("load") / _SECOND_PASS_SCALE).alias("main_piles"),
        ceil((F.sum("load") - F.max("load")) / _SECOND_PASS_SCALE).alias("other_piles"),
    )
    is_main = col("label") == col("main")
    main_buckets = col("main_piles")
    other_buckets = col("other_piles")
    bucket = when(is_main, _hash_bucket(main_buckets, 3)).otherwise(
        main_buckets + _hash_bucket(other_buckets, 3)
    )
    paired_buckets = sequence(
        when(is_main, main_buckets).otherwise(0), main_buckets + other_buckets - 1
    )
    tile = array("block", least("pile", "partner"), greatest("pile", "partner"))
    return (
        members.join(materialize(layouts.filter(other_buckets > 0)), "block")
        .withColumn("pile", bucket)
        .withColumn("partner", explode(array_except(paired_buckets, array("pile"))))
        .select(tile.alias("tile"), "label", "text")
    )


def _join_tiles(
    tiles: DataFrame, settings: JaccardSettings, groups_only: bool
) -> DataFrame:
    """Self-join each tile, returning edges from the ``high`` to the ``low`` label with their ``similarity``.

    With ``groups_only``, return one edge per label instead, to the lowest label of its component within the tile.
    """

    def iter_members(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[list[int], int, np.ndarray]]:
        for batch in split_batches_by_size(batches):
            sets = shingle_sets(batch["text"], settings.shingle_words)
            yield from (
                row
                for row in zip(
                    batch["tile"].to_pylist(), batch["label"].to_pylist(), sets
                )
                if len(row[2])
            )

    def iter_edges(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[int, int, float | None]]:
        for _, rows in groupby(iter_members(batches), key=lambda row: row[0]):
            distinct = {
                (label, hashes.tobytes()): (label, hashes) for _, label, hashes in rows
            }
            labels, sets = zip(*distinct.values())
            groups = UnionFind()
            for left, right, overlap in find_similar_pairs(
                sets, settings.min_percent, labels, groups
            ):
                low, high = sorted((labels[left], labels[right]))
                if groups_only:
                    groups.unite(low, high)
                else:
                    yield high, low, overlap / (
                        len(sets[left]) + len(sets[right]) - overlap
                    )
            yield from (
                (label, groups.find(label), None)
                for label in set(labels)
                if groups.find(label) != label
            )

    def join_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema(
            [("high", pa.int64()), ("low", pa.int64()), ("similarity", pa.float64())]
        )
        for edges in batched(iter_edges(batches), _EDGES_PER_BATCH):
            yield pa.record_batch(
                [list(column) for column in zip(*edges)], schema=schema
            )

    partitioned = tiles.repartition("tile").sortWithinPartitions("tile")
    return partitioned.mapInArrow(
        join_partition, "high long, low long, similarity double"
    )


def _relabel_components(df: DataFrame, components: DataFrame) -> DataFrame:
    label_mapping = components.select(col("high").alias("label"), "low")
    return (
        df.join(label_mapping, "label", "left")
        .withColumn("label", coalesce("low", "label"))
        .drop("low")
    )


def near_duplicate_groups(
    docs: DataFrame, settings: JaccardSettings = JaccardSettings()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` for each row with an integer ``doc_id`` and a ``text``.

    ``component_id`` is the lowest id in the document's connected component, which may be its own. ASCII letters are
    lowercased, words are split on ASCII whitespace, and shingles are compared by 64-bit hash. Texts are compared in
    full, and no matching pair is missed.

    A null text or one without words has no shingles and matches nothing. A row with a null id also matches nothing,
    and its component is null. Rows with duplicate ids are all kept, along with their matches, and share a component.
    Other columns are ignored. Empty input produces empty output.
    """
    with staging(docs.sparkSession, "near-duplicates") as stage:
        sizes, members = _build_blocks(docs, settings, stage)
        pass1 = connected_components(
            _join_tiles(_assign_first_pass_tiles(members), settings, groups_only=True)
        )
        multi_tile = _relabel_components(
            members.filter(col("tiles") > 1).withColumn("label", col("doc_id")), pass1
        )
        pass2 = connected_components(
            _join_tiles(
                _assign_second_pass_tiles(multi_tile), settings, groups_only=True
            )
        )
        labelled = _relabel_components(
            _relabel_components(sizes.withColumn("label", col("doc_id")), pass1), pass2
        )
        return materialize(
            labelled.select("doc_id", "n_shingles", col("label").alias("component_id"))
        )


@dataclass(frozen=True)
class JaccardJoinResult:
    """All matching pairs in a corpus. Exact duplicates are represented by their lowest id, not expanded into pairs.

    Attributes:
        pairs: The ``doc_id``, the lower ``other_id`` and the ``similarity`` of each matching pair of representatives.
        membership: Maps ``doc_id`` to ``representative_id`` for documents with a non-null id and at least one word.
    """

    pairs: DataFrame
    membership: DataFrame

    def link_counts(self) -> DataFrame:
        """Return ``n_links`` per ``doc_id``, counting its exact duplicates and every copy of the texts it matches."""
        sizes = materialize(
            self.membership.groupBy(col("representative_id").alias("other_id")).count()
        )
        reversed_pairs = self.pairs.select("other_id", "doc_id")
        self_pairs = sizes.select("other_id", "other_id")
        edges = (
            self.pairs.select("doc_id", "other_id")
            .union(reversed_pairs)
            .union(self_pairs)
            .join(sizes, "other_id")
        )
        degrees = edges.groupBy(col("doc_id").alias("representative_id")).agg(
            (F.sum("count") - 1).alias("n_links")
        )
        return self.membership.join(materialize(degrees), "representative_id").select(
            "doc_id", "n_links"
        )


def jaccard_join(
    docs: DataFrame, settings: JaccardSettings = JaccardSettings()
) -> JaccardJoinResult:
    """Find all similar pairs of distinct texts. Edge cases are handled as in :func:`near_duplicate_groups`.

    Output is quadratic in the size of a near-duplicate group. If only groups are needed, that function is far cheaper.
    """
    valid_docs = docs.filter(
        col("doc_id").isNotNull() & col("text").rlike(WORD_PATTERN)
    )
    hashed = valid_docs.select(
        "doc_id", "text", unhex(sha2("text", 256)).alias("digest")
    )
    with staging(docs.sparkSession, "jaccard-join") as stage:
        digests = stage(hashed.drop("text"), "digests")
        min_ids = stage(
            digests.groupBy("digest").agg(F.min("doc_id").alias("doc_id")),
            "representatives",
        )
        membership = digests.join(
            min_ids.withColumnRenamed("doc_id", "representative_id"), "digest"
        ).drop("digest")
        _, members = _build_blocks(
            stage(hashed.join(min_ids, min_ids.columns, "left_semi"), "texts"),
            settings,
            stage,
        )
        single_tile = _assign_first_pass_tiles(members.filter(col("tiles") == 1))
        multi_tile = _assign_second_pass_tiles(
            members.filter(col("tiles") > 1).withColumn("label", col("doc_id"))
        )
        edges = _join_tiles(single_tile.union(multi_tile), settings, groups_only=False)
        pairs = (
            edges.groupBy("high", "low")
            .max("similarity")
            .toDF("doc_id", "other_id", "similarity")
        )
        return JaccardJoinResult(materialize(pairs), materialize(membership))


def drop_near_duplicates(
    docs: DataFrame, settings: JaccardSettings = JaccardSettings()
) -> DataFrame:
    """Keep the rows of ``docs`` whose id is null or the lowest in its near-duplicate group, leaving them unchanged."""
    duplicates = near_duplicate_groups(docs, settings).filter(
        col("doc_id") != col("component_id")
    )
    return docs.join(
        duplicates.select("doc_id").hint("shuffle_hash"), "doc_id", "left_anti"
    )
