"""Helpers for column references, column names and literals."""

import json
from collections.abc import Iterable, Iterator, Sequence
from itertools import chain, count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, from_json, inline, lit, struct
from pyspark.sql.types import ArrayType, DataType, StructType

from riskframe.schemas import REPORT_ROOT


def quoted_column(name: str) -> Column:
    """Reference the top-level column ``name``, even if the name contains dots, spaces or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def deduplicate_column_names(
    names: Iterable[str], reserved_names: Iterable[str] = ()
) -> Iterator[str]:
    """Yield ``names``, adding suffixes to avoid collisions with each other and with ``reserved_names``.

    The comparison is case-insensitive because Spark cannot resolve or write two columns whose names differ
    only in case. The second occurrence gets the suffix '_2', the third '_3', and so on.
    """
    used_names = {name.lower() for name in reserved_names}
    for base_name in names:
        candidates = chain(
            [base_name], (f"{base_name}_{suffix}" for suffix in count(2))
        )
        name = next(name for name in candidates if name.lower() not in used_names)
        used_names.add(name.lower())
        yield name


def typed_literal(value: list | dict, data_type: DataType | str) -> Column:
    """Build a single typed literal from a list or dict. Also works for empty or large collections."""
    return from_json(lit(json.dumps(value)), data_type)


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame embedded in the query plan, so reading it does not start a Python worker."""
    row_type = StructType.fromDDL(schema)
    records = typed_literal(
        [dict(zip(row_type.names, row, strict=True)) for row in rows],
        ArrayType(row_type),
    )
    return spark.range(0, 1, numPartitions=1).select(inline(records))


def with_columns_evaluated_once(df: DataFrame, **exprs: Column) -> DataFrame:
    """Add or replace columns, ensuring that their expensive expressions are evaluated only once.

    Catalyst pushes a filter below a projection by inlining the projected expressions, once per reference.
    It cannot do this with the output of a generator, even one that yields a single row.
    """
    struct_col = struct(*(expr.alias(name) for name, expr in exprs.items()))
    return df.select(
        *(quoted_column(name) for name in df.columns if name not in exprs),
        inline(array(struct_col)),
    )


def report_field(*path: str) -> Column:
    """Reference a bureau report section or one of its fields. A field of a history resolves to an array."""
    return col(".".join(("data", REPORT_ROOT, *path)))


def extract_history_field(history: str, field: str) -> Column:
    """Extract one field from every record in a history, in array order. A null history is treated as empty."""
    return coalesce(report_field(history, field), array())


def nulls_last_sort_key(*keys: Column) -> Column:
    """Build a struct that sorts by ``keys`` ascending with nulls last, for use with ``min`` and ``min_by``."""
    parts = [part for key in keys for part in (key.isNull(), key)]
    return struct(*(part.alias(f"key_{index}") for index, part in enumerate(parts)))
