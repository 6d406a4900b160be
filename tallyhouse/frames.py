"""Helpers for creating, casting and unioning DataFrames."""

import json
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognises as empty, so it can prune joins and unions with it."""
    return (
        spark.range(0)
        .select(F.lit(None).cast(schema.toNullable()).alias("row"))
        .select("row.*")
        .limit(0)
    )


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame as a query plan literal. Unlike ``createDataFrame``, this starts no Python workers."""
    row_type = StructType.fromDDL(schema)
    rows_json = json.dumps(
        [dict(zip(row_type.names, row, strict=True)) for row in rows], default=str
    )
    return spark.range(0, 1, numPartitions=1).select(
        F.inline(F.from_json(F.lit(rows_json), ArrayType(row_type)))
    )


def conform_to_schema(df: DataFrame, schema: str) -> DataFrame:
    """Select only the schema's columns, in schema order, and cast them to the declared types."""
    return df.select(
        *[
            F.col(field.name).cast(field.dataType)
            for field in StructType.fromDDL(schema)
        ]
    )


def cast_columns_by_type(df: DataFrame, old_type: str, new_type: str) -> DataFrame:
    """Cast every column of ``old_type`` to ``new_type``."""
    return df.withColumns(
        {
            name: df[f"`{name}`"].cast(new_type)
            for name, dtype in df.dtypes
            if dtype == old_type
        }
    )


def convert_ntz_to_utc(df: DataFrame) -> DataFrame:
    """Cast ``timestamp_ntz`` columns, which hold UTC in the source systems, to ``timestamp``."""
    return cast_columns_by_type(df, "timestamp_ntz", "timestamp")


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def partition_values(df: DataFrame, partition_col: Column | str) -> set[str | None]:
    """Collect the distinct values of a low-cardinality partition column as the strings used in directory names.

    Strings can also represent dates outside Python's supported range, which a misconfigured clock can produce.
    """
    values_df = (
        df.select(partition_col).toDF("value").select(F.col("value").cast("string"))
    )
    return {value for (value,) in values_df.distinct().collect()}
