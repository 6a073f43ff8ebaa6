"""Merge-on-read upserts on plain Parquet, for jobs that update a table incrementally.

Each version has its own folder, containing either a full snapshot or only the rows for changed keys. A folder is
committed by its completion marker and is immutable afterwards. Readers therefore see only committed versions, and
writes are idempotent per version.

Rows are hash-partitioned on the first key column, and the partition count grows with the table. Key lookups read
only the relevant partitions, and only partitions with many accumulated changes are compacted. The cost of a batch
therefore scales roughly with the size of its changes rather than the size of the table.

A table written as a full snapshot starts with a single partition, since a few full scans are cheaper than one
shuffle. It is repartitioned once it has doubled in size or is due for compaction anyway.
"""

import json
import math
import posixpath
from collections.abc import Iterable, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from patronage.operators.lookup import filter_by_keys, sparse_lookup
from patronage.sources.storage import (
    list_child_names,
    is_complete,
    mark_complete,
    materialize_with_count,
    read_text,
    get_overwrite_writer,
    write_text,
)

# Target rows per partition. The table can be repartitioned once the rows written per partition exceed twice this.
PART_ROWS = 2_000_000

# Folders sort by name, which puts the compactions of a version after its changes.
_CHANGES = "changes"
_COMPACTED = "compacted"
_FULL = "full"
_LAYOUT_FILE = "_layout.json"


@dataclass
class _Layout:
    """Partition manifest for a table version.

    Attributes:
        layers: The folders containing each partition's rows, oldest first.
        rows: The number of rows in the last full snapshot plus those upserted since.
        first_rows: The number of rows in the last full snapshot.
    """

    layers: list[list[str]]
    rows: int = 0
    first_rows: int = 0


class KeyedTable:
    """A single-writer table in which an upsert replaces all existing rows for each incoming key.

    Args:
        keys: The key columns. Null is a valid key, and a key may have multiple rows.
        compact_after: Compact a partition when reading it would require merging more than this many folders.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        keys: Sequence[str],
        compact_after: int = 8,
    ):
        self._spark = spark
        self._path = path
        self._schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._keys = list(keys)
        self._compact_after = compact_after

    def version(self) -> int | None:
        """Return the latest committed version, or None if the table has never been written."""
        latest_folder = self._newest_folder()
        return int(latest_folder.partition("-")[0]) if latest_folder else None

    def has(self, version: int) -> bool:
        """Return whether ``version`` has been committed."""
        return self.is_upsert(version) or is_complete(
            self._spark, self._inside(_version_folder_name(version, _FULL))
        )

    def is_upsert(self, version: int) -> bool:
        """Return whether ``version`` was committed by an upsert."""
        return is_complete(
            self._spark, self._inside(_version_folder_name(version, _CHANGES))
        )

    def read(self, version: int | None = None) -> DataFrame:
        """Read the table as of ``version`` (the latest by default). Later writes do not affect the result."""
        layout = self._layout(version)
        return self._merge(layout, range(len(layout.layers)))

    def matching(
        self, keys_df: DataFrame, version: int | None = None, exact: bool = True
    ) -> DataFrame:
        """Return the rows at ``version`` that match ``keys_df`` on the first key column.

        If ``exact`` is false, the result may also include all rows for some other keys, which avoids shuffling the
        matching rows.
        """
        layout = self._layout(version)
        distinct_keys, key_count = materialize_with_count(
            keys_df.select(self._keys[0]).distinct()
        )
        partitions = [0]
        if len(layout.layers) > 1:
            partitions = [
                partition
                for (partition,) in distinct_keys.select(self._part(layout))
                .distinct()
                .collect()
            ]
        return filter_by_keys(
            self._merge(layout, partitions), distinct_keys, key_count, exact
        )

    def upserted(self, version: int) -> DataFrame:
        """Return the rows upserted in ``version``, including deletes."""
        return self._load(
            [self._inside(_version_folder_name(version, _CHANGES))]
        ).select(self._schema.names)

    def replace(self, rows: DataFrame, version: int) -> None:
        """Overwrite the table with ``rows``. Hash partitioning is deferred until enough changes accumulate."""
        if self._is_new(version):
            self._write(rows, version, _FULL, _Layout([[]]))

    def upsert(
        self, rows: DataFrame, version: int, delete: Column | bool = False
    ) -> None:
        """Replace the existing rows for each key in ``rows``. Rows matching ``delete`` are written as tombstones."""
        if not self._is_new(version):
            return
        layout = self._layout()
        self._write(rows, version, _CHANGES, layout, delete)
        partitions_to_compact = [
            partition
            for partition, folders in enumerate(layout.layers)
            if len(folders) > self._compact_after
        ]
        is_oversized = layout.rows > 2 * PART_ROWS * len(layout.layers)
        if is_oversized and (
            partitions_to_compact or layout.rows > 2 * layout.first_rows
        ):
            self.compact()
        elif partitions_to_compact:
            merged_df = self._merge(layout, partitions_to_compact)
            for partition in partitions_to_compact:
                layout.layers[partition] = []
            self._write(merged_df, version, _COMPACTED, layout)

    def compact(self) -> None:
        """Rewrite the latest version as a repartitioned full snapshot, so that it can be read without a join."""
        version = self.version()
        if version is not None and not is_complete(
            self._spark, self._inside(_version_folder_name(version, _FULL))
        ):
            df = self.read()
            num_partitions = max(math.ceil(df.count() / PART_ROWS), 1)
            self._write(
                df, version, _FULL, _Layout([[] for _ in range(num_partitions)])
            )

    def superseded_folders(self) -> list[str]:
        """List folders the latest version no longer references. Expire them once no reader or replay needs them."""
        latest_folder = self._newest_folder() or ""
        referenced = {name for folders in self._layout().layers for name in folders}
        return [
            self._inside(name)
            for name in self._folders()
            if name < latest_folder and name not in referenced
        ]

    def _is_new(self, version: int) -> bool:
        if self.has(version):
            return False
        if version < (self.version() or 0):
            raise ValueError(
                f"version {version} is older than the table at {self._path}"
            )
        return True

    def _inside(self, *names: str) -> str:
        return posixpath.join(self._path, *names)

    def _folders(self) -> list[str]:
        return [
            name
            for name in list_child_names(self._spark, self._path)
            if name.endswith((_CHANGES, _COMPACTED, _FULL))
        ]

    def _newest_folder(self, version: int | None = None) -> str | None:
        names = (
            name
            for name in reversed(self._folders())
            if version is None or name <= _version_folder_name(version, _FULL)
        )
        return next(
            (name for name in names if is_complete(self._spark, self._inside(name))),
            None,
        )

    def _layout(self, version: int | None = None) -> _Layout:
        latest_folder = self._newest_folder(version)
        return (
            _Layout(
                **json.loads(
                    read_text(self._spark, self._inside(latest_folder, _LAYOUT_FILE))
                )
            )
            if latest_folder
            else _Layout([[]])
        )

    def _part(self, layout: _Layout) -> Column:
        key_field = self._schema[self._keys[0]]
        return pmod(
            xxhash64(col(key_field.name).cast(key_field.dataType)), len(layout.layers)
        )

    def _merge(self, layout: _Layout, partitions: Iterable[int]) -> DataFrame:
        partition_paths = [
            [
                self._inside(name, f"_part={partition}")
                for name in layout.layers[partition]
            ]
            for partition in partitions
        ]
        # Rows in a partition's latest folder cannot have been superseded.
        df = self._load([path for paths in partition_paths for path in paths[-1:]])
        if change_paths := [path for paths in partition_paths for path in paths[1:]]:
            latest_versions = (
                self._load(change_paths)
                .groupBy(*self._keys)
                .agg(F.max("_version").alias("_newest"))
            )
            older_df = sparse_lookup(
                self._load([path for paths in partition_paths for path in paths[:-1]]),
                latest_versions,
                self._keys,
            )
            df = (
                older_df.filter(col("_version") == coalesce("_newest", "_version"))
                .drop("_newest")
                .unionByName(df)
            )
        return df.filter(~col("_deleted")).select(self._schema.names)

    def _load(self, folders: Sequence[str]) -> DataFrame:
        storage_schema = (
            StructType(list(self._schema))
            .add("_version", "long")
            .add("_deleted", "boolean")
        )
        if not folders:
            return self._spark.range(0).select(
                [
                    lit(None).cast(field.dataType).alias(field.name)
                    for field in storage_schema
                ]
            )
        return self._spark.read.schema(storage_schema).parquet(*folders)

    def _write(
        self,
        rows: DataFrame,
        version: int,
        kind: str,
        layout: _Layout,
        delete: Column | bool = False,
    ) -> None:
        """Write a version folder, add it to ``layout``, and commit the folder with the updated layout file."""
        name = _version_folder_name(version, kind)
        observation = Observation()
        output_df = rows.select(
            *(col(field.name).cast(field.dataType) for field in self._schema),
            lit(version).cast("long").alias("_version"),
            coalesce(lit(delete), lit(False)).alias("_deleted"),
            (self._part(layout) if len(layout.layers) > 1 else lit(0)).alias("_part"),
        )
        if len(layout.layers) > 1:
            output_df = output_df.hint("rebalance", "_part")
        writer = get_overwrite_writer(
            output_df.observe(observation, count("*").alias("rows")), self._inside(name)
        )
        writer.option("partitionOverwriteMode", "static").partitionBy("_part").parquet(
            self._inside(name)
        )

        for child in list_child_names(self._spark, self._inside(name)):
            if child.startswith("_part="):
                layout.layers[int(child.removeprefix("_part="))].append(name)
        if kind != _COMPACTED:
            layout.rows += observation.get["rows"]
        if kind == _FULL:
            layout.first_rows = layout.rows
        write_text(
            self._spark, self._inside(name, _LAYOUT_FILE), json.dumps(asdict(layout))
        )
        mark_complete(self._spark, self._inside(name))


def _version_folder_name(version: int, kind: str) -> str:
    return f"{version:012d}-{kind}"
