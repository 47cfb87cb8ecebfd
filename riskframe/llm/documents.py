"""Shared helpers for operators that process a documents table."""

import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    xxhash64,
)

from riskframe.llm.ragged import text_slices


def text_or_empty(name: str = "text") -> Column:
    """Return a text column with nulls replaced by empty strings and invalid UTF-8 bytes by U+FFFD."""
    return make_valid_utf8(coalesce(col(name), lit("")))


def temp_column_name() -> str:
    """Generate a temporary column name that does not collide with any input column."""
    return f"_{uuid.uuid4().hex}"


def make_text_udf(
    batch_fn: Callable[[Iterator[pa.Array]], Iterator[pa.Array]], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that passes all of a task's texts to ``batch_fn`` in size-bounded slices.

    ``batch_fn`` yields one array of ``return_type`` per slice and may keep state between slices.
    """

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return batch_fn(texts[rows] for texts in batches for rows in text_slices(texts))

    # The UDF must be marked nondeterministic, or Catalyst inlines it into downstream filters and runs it twice.
    return arrow_udf(process_batches, return_type).asNondeterministic()


def struct_array(**fields) -> pa.StructArray:
    """Build an Arrow struct array for a UDF that returns multiple fields."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def with_struct_fields(documents: DataFrame, struct: Column) -> DataFrame:
    """Add or replace one column for each field of ``struct``."""
    temp_col = temp_column_name()
    df = documents.withColumn(temp_col, struct)
    return df.withColumns(
        {field: col(temp_col)[field] for field in df.schema[temp_col].dataType.names}
    ).drop(temp_col)


def row_key(*content_cols: Column) -> Column:
    """Build a join key from ``doc_id`` and a hash of ``content_cols``, since ids may be null or duplicated."""
    return F.struct(
        col("doc_id").alias("doc_id"), xxhash64(*content_cols).alias("content")
    )


def bind(value: Column, fn: Callable[[Column], Column]) -> Column:
    """Return ``fn(value)``, evaluating ``value`` once however often ``fn`` references it, even inside a lambda."""
    return aggregate(array(), value, lambda acc, _: acc, fn)
