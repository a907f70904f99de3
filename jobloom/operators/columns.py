"""Helpers for aligning DataFrames with different schemas."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from jobloom.functions.text import column
from jobloom.functions.values import nested_literal


def require_columns(df: DataFrame, names: Iterable[str], table_name: str) -> None:
    """Raise a ``ValueError`` that mentions ``table_name`` if any required column is missing."""
    missing = sorted(set(names) - set(df.columns))
    if missing:
        raise ValueError(f"{table_name} lacks the column(s) {', '.join(missing)}")


def ensure_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Add any missing columns in ``names`` as null string columns."""
    existing = set(df.columns)
    missing = {
        name: F.lit(None).cast("string") for name in names if name not in existing
    }
    return df.withColumns(missing) if missing else df


def conform_to_schema(df: DataFrame, schema: str) -> DataFrame:
    """Cast columns to the types in a DDL schema, adding missing columns as nulls and keeping extra columns."""
    existing_types = {field.name: field.dataType for field in df.schema}
    casts = {
        field.name: (
            column(field.name) if field.name in existing_types else F.lit(None)
        ).try_cast(field.dataType)
        for field in StructType.fromDDL(schema)
        if existing_types.get(field.name) != field.dataType
    }
    return df.withColumns(casts) if casts else df


def move_columns_first(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Move the given columns to the front, preserving the order of the rest."""
    return df.select(
        *names, *(column(name) for name in df.columns if name not in names)
    )


def drop_duplicate_columns(df: DataFrame) -> DataFrame:
    """Drop columns with duplicate names, keeping the first occurrence."""
    names = df.columns
    if len(set(names)) == len(names):
        return df
    indexed_df = df.toDF(*(f"_{index}" for index in range(len(names))))
    return indexed_df.select(
        [F.col(f"_{names.index(name)}").alias(name) for name in dict.fromkeys(names)]
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by name, filling missing columns with nulls and casting conflicting types to string."""
    dfs = [drop_duplicate_columns(df) for df in dfs]
    if not dfs:
        raise FileNotFoundError("No table could be loaded")
    column_types: dict[str, set[str]] = {}
    for df in dfs:
        for name, data_type in df.dtypes:
            column_types.setdefault(name, set()).add(data_type)

    def align_types(df: DataFrame) -> DataFrame:
        casts = {
            name: column(name).cast("string")
            for name in df.columns
            if len(column_types[name]) > 1
        }
        return df.withColumns(casts) if casts else df

    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        map(align_types, dfs),
    )


def stack_columns(
    columns: Mapping[str, Column], label_col: str, value_col: str
) -> Column:
    """Build a generator for ``select`` that unpivots ``columns`` into one (label, value) row per entry."""
    stack_args = [
        arg
        for label, expression in columns.items()
        for arg in (F.lit(label), expression)
    ]
    return F.stack(F.lit(len(columns)), *stack_args).alias(label_col, value_col)


def evaluate_once(df: DataFrame, name: str, expression: Column) -> DataFrame:
    """Add an expensive column so that downstream filters reuse its value instead of recomputing it.

    Catalyst inlines a regular projection's expression into every filter that references it, but does not
    push those filters below a generator.
    """
    return df.withColumn(name, F.explode(F.array(expression)))


def literal_rows(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from literals embedded in the query plan, so no Python worker is needed."""
    names = StructType.fromDDL(schema).names
    records = nested_literal(
        [dict(zip(names, row)) for row in rows], f"array<struct<{schema}>>"
    )
    return spark.range(0, 1, 1, 1).select(F.inline(records))
