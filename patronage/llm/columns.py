"""Column expressions shared by the text operators. All are evaluated in the JVM."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    explode,
    floor,
    get,
    lit,
    log2,
    regexp_extract_all,
    sequence,
    size,
    transform,
)

# A word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def coalesce_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def split_words(text: Column | str) -> Column:
    """Split the text into words, returning an empty array for null."""
    return regexp_extract_all(coalesce_empty(text), lit(WORD_PATTERN), 0)


def word_count(text: Column | str) -> Column:
    """Count the words in the text, returning 0 for null."""
    return size(split_words(text)).cast("long")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Spark would recompute it per use inside an array function."""
    return transform(array(value), lambda bound_value: body(bound_value))[0]


def make_struct(**fields: Column) -> Column:
    """Build a struct from the named fields."""
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def array_sum(values: Column) -> Column:
    """Sum an array of integers."""
    return aggregate(values, lit(0).cast("long"), lambda acc, x: acc + x)


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute running sums or maxima of non-negative values. Stride doubling avoids the quadratic cost of appending."""

    def scan_step(acc: Column, step: Column) -> Column:
        stride = F.pow(lit(2), step).cast("int")
        return transform(
            acc, lambda x, i: combine(x, coalesce(get(acc, i - stride), lit(0)))
        )

    return let(
        values,
        lambda arr: aggregate(
            sequence(lit(0), floor(log2(size(arr) + 1))), arr, scan_step
        ),
    )


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a column name that does not collide with any column in ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while base_name in existing_names:
        base_name += "_"
    return base_name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of ``struct`` as columns, replacing existing columns with the same names.

    The struct is emitted by a generator so that it is evaluated once, however many filters and columns reference it.
    """
    struct_col = unique_column_name(df, "fields")
    exploded = df.select("*", explode(array(struct)).alias(struct_col))
    field_names = exploded.schema[struct_col].dataType.fieldNames()
    return exploded.withColumns(
        {name: col(struct_col)[name] for name in field_names}
    ).drop(struct_col)


def document_key() -> Column:
    """Build a join key that distinguishes documents even with null or duplicate ids. It sorts by id, nulls first."""
    return make_struct(doc_id=col("doc_id"), checksum=F.hash("text"))


def join_document_results(
    docs: DataFrame,
    results: DataFrame,
    build_columns: Callable[[Column], dict[str, Column]],
) -> DataFrame:
    """Left join ``results`` on the document key and add ``build_columns(result)``. The result is null if unmatched."""
    key_col = unique_column_name(docs, "key")
    result_col = unique_column_name(docs, "result")
    # Put the key in its own column so that the text is only shuffled if it is read downstream.
    keyed = docs.withColumn(key_col, document_key())
    joined = keyed.join(
        results.select(F.struct("*").alias(result_col)),
        col(key_col) == col(result_col).key,
        "left",
    )
    return joined.withColumns(build_columns(col(result_col))).drop(key_col, result_col)
