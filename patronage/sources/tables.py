"""Read order tables from Parquet, the catalog or JDBC, and publish catalog tables for reporting tools."""

import json
import posixpath
import uuid
from collections.abc import Mapping
from contextlib import ExitStack

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import DataType, DecimalType, StringType, TimestampType

from patronage.functions.fields import FIELD_PARSERS
from patronage.sources.schemas import REQUIRED_COLUMNS, require_columns
from patronage.sources.storage import qualified_path, get_overwrite_writer


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the Parquet table ``name`` in ``data_dir``. It may be a single file or a folder."""
    return posixpath.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table ``name`` from a folder of Parquet tables."""
    return spark.read.parquet(table_path(data_dir, name))


def read_source(spark: SparkSession, source: str) -> DataFrame:
    """Read ``source`` as a Parquet path if it contains a slash, otherwise as a catalog table."""
    return spark.read.parquet(source) if "/" in source else spark.table(source)


def read_database(
    spark: SparkSession,
    url: str,
    table: str,
    partition_column: str = "order_id",
    num_partitions: int = 16,
    **options: str,
) -> DataFrame:
    """Read a table over JDBC, with one connection per equal-width range of the numeric ``partition_column``.

    Rows where that column is null are included. ``options``, such as ``user``, are passed to Spark's JDBC source.
    """

    def create_reader() -> DataFrameReader:
        return (
            spark.read.format("jdbc")
            .options(url=url, fetchsize=10_000)
            .options(**options)
        )

    bounds_query = f"SELECT MIN({partition_column}) AS lowest, MAX({partition_column}) AS highest FROM {table}"
    lower_bound, upper_bound = (
        int(bound or 0) for bound in create_reader().load(query=bounds_query).first()
    )
    return create_reader().load(
        dbtable=table,
        partitionColumn=partition_column,
        lowerBound=lower_bound,
        upperBound=upper_bound,
        numPartitions=num_partitions,
    )


def map_order_columns(
    df: DataFrame, column_mapping: Mapping[str, str] | None = None
) -> DataFrame:
    """Map source columns to the required order columns, preserving all other columns.

    Args:
        df: Any table of orders.
        column_mapping: Maps required column names to source column names, where they differ.

    IDs keep their type, which only has to be orderable. Non-decimal amounts are rounded to the nearest cent, or
    become null if they are non-finite or overflow.
    """
    unknown_columns = sorted(set(column_mapping or ()) - set(REQUIRED_COLUMNS))
    if unknown_columns:
        raise ValueError(
            f"only required columns can be bound, not: {', '.join(unknown_columns)}"
        )
    source_names = {
        name: (column_mapping or {}).get(name, name) for name in REQUIRED_COLUMNS
    }
    require_columns(df, source_names.values())
    return df.withColumns(
        {
            name: _cast_column(name, source_name, df.schema[source_name].dataType)
            for name, source_name in source_names.items()
        }
    )


def _cast_column(target_name: str, source_name: str, data_type: DataType) -> Column:
    column = col(source_name)
    if target_name in ("order_date", "order_value") and isinstance(
        data_type, StringType
    ):
        return FIELD_PARSERS[target_name](source_name)
    if target_name == "order_date" and isinstance(data_type, TimestampType):
        return column.cast("timestamp_ntz")
    if target_name == "order_value" and not isinstance(data_type, DecimalType):
        return column.try_cast("decimal(18,2)")
    return column


def save_parquet(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet folder at ``path`` with ``df`` and read it back."""
    get_overwrite_writer(df, path).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def overwrite_partitions(df: DataFrame, path: str, *partition_columns: str) -> None:
    """Overwrite only the partitions present in ``df`` in the Parquet table at ``path``."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
        *partition_columns
    ).parquet(path)


class TableRelease:
    """A set of catalog tables that are published together.

    Tables are staged in a new folder, and their catalog locations are updated only after all writes complete. A failed
    run therefore leaves the previous release in place, and reports still reading it are unaffected.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = posixpath.join(folder, f"release-{uuid.uuid4().hex}")
        self._tables: dict[str, DataFrame] = {}

    def add(self, name: str, df: DataFrame) -> DataFrame:
        """Stage the table ``name`` and read it back for use by downstream tables."""
        self._tables[name] = save_parquet(df, posixpath.join(self._folder, name))
        return self._tables[name]

    def publish(self) -> None:
        """Point each catalog table at its staged files, rolling back all changes on failure or interruption."""
        catalog = self._spark.catalog
        previous_locations = {
            name: self._location(name)
            for name in self._tables
            if catalog.tableExists(name)
        }
        for name in previous_locations:
            if self._spark.table(name).dtypes != self._tables[name].dtypes:
                raise ValueError(
                    f"table {name} exists with other columns; drop it or publish under another name"
                )
        with ExitStack() as rollback:
            for name, df in self._tables.items():
                location = qualified_path(
                    self._spark, posixpath.join(self._folder, name)
                )
                if name in previous_locations:
                    rollback.callback(self._point, name, previous_locations[name])
                    self._point(name, location)
                else:
                    rollback.callback(
                        self._spark.sql,
                        "DROP TABLE IF EXISTS IDENTIFIER({name})",
                        name=name,
                    )
                    catalog.createTable(name, location, "parquet", df.schema)
            rollback.pop_all()

    def _location(self, name: str) -> str:
        (description,) = self._spark.sql(
            "DESCRIBE EXTENDED IDENTIFIER({name}) AS JSON", name=name
        ).first()
        return json.loads(description)["location"]

    def _point(self, name: str, location: str) -> None:
        self._spark.sql(
            "ALTER TABLE IDENTIFIER({name}) SET LOCATION {location}",
            name=name,
            location=location,
        )
        self._spark.catalog.refreshTable(name)
