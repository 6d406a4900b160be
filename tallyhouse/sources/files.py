"""Readers for CSV and JSON file drops.

Each takes a file or a directory, reads the files with its extension (case-insensitive), and adds ``source_file``.
With ``numbered``, it also adds ``position``, a sort key for the original record order within each file.
"""

import csv
import re
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    FractionalType,
    IntegralType,
    LongType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

from tallyhouse.frames import create_literal_df, union_by_name
from tallyhouse.functions import evaluate_once
from tallyhouse.functions.jsontext import parse_json
from tallyhouse.functions.times import TIME_PATTERN
from tallyhouse.schemas import COUNTRY_LOOKUP_SCHEMA
from tallyhouse.sources.folders import Folder
from tallyhouse.sources.scratch import materialize, new_scratch_path

CSV_GLOB = "*.[cC][sS][vV]"
JSON_GLOB = "*.[jJ][sS][oO][nN]"

# Spark's readers skip names that start with "_" or ".", so such files are read from copies with this prefix.
COPY_PREFIX = "copy-of-hidden-file-"

# Candidate types for CSV type inference, narrowest first, with the regex that their values must match.
TYPE_PATTERNS = {
    "bigint": r"^[+-]?\d+\z",
    "double": r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*\z",
    "boolean": r"(?i)^(true|false)\z",
    "date": r"^\d{4}-\d\d-\d\d\z",
    "timestamp": TIME_PATTERN,
}


def read_csv(
    spark: SparkSession,
    path: str,
    schema: str,
    as_text: bool = False,
    numbered: bool = False,
) -> DataFrame:
    """Read CSV files with an explicit schema. A header that doesn't match its columns in order is an error.

    Values that can't be parsed as their type become null. With ``as_text``, all values stay raw strings.
    """
    read_schema, columns = StructType(), []
    for field in StructType.fromDDL(schema):
        # Spark's own parser would accept "12d" and "NaN" as numbers.
        is_fractional = isinstance(field.dataType, FractionalType)
        value = F.col(f"`{field.name}`")
        read_schema.add(
            field.name, StringType() if as_text or is_fractional else field.dataType
        )
        if is_fractional and not as_text:
            value = F.when(
                _matches_type(value, "double"), value.try_cast(field.dataType)
            )
        columns.append(value.alias(field.name))
    if numbered:
        columns.append(
            F.array(
                "_metadata.file_block_start", F.monotonically_increasing_id()
            ).alias("position")
        )
    records = _csv_reader(spark).csv(
        _resolve_input_paths(spark, path), read_schema, enforceSchema=False
    )
    return records.select(_source_file(), *columns)


def read_json(
    spark: SparkSession, path: str, schema: StructType | str, numbered: bool = False
) -> DataFrame:
    """Read JSON files that each contain one object or one array of objects, possibly spanning multiple lines.

    Values that don't match their type become null. A malformed file yields one row with only ``source_file``
    set, so that it can be traced and is never partially loaded.
    """
    record_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = F.coalesce(
        F.array_compact(parse_json("value", ArrayType(record_type))),
        F.array(F.lit(None).cast(record_type)),
    )
    exploded = _read_json_documents(spark, path).select(
        _source_file(), F.posexplode(records).alias("place", "record")
    )
    position = F.array(F.col("place").cast("bigint")).alias("position")
    return exploded.select("source_file", "record.*", *([position] if numbered else []))


def infer_csv(spark: SparkSession, path: str, infer_types: bool = True) -> DataFrame:
    """Read CSV files with unknown schemas and union them by column name, inferring each column's narrowest type.

    Only the distinct headers are collected. Files are read by position and matched to their header by a join.
    """
    input_paths = _resolve_input_paths(spark, path)
    headers = materialize(_read_csv_headers(spark, input_paths))
    header_columns = {
        header: _parse_column_names(header)
        for (header,) in sorted(headers.select("header").distinct().collect())
    }
    if not header_columns:
        return create_literal_df(spark, [], "source_file string")
    names = list(
        {
            name.lower(): name
            for columns in header_columns.values()
            for name in columns
        }.values()
    )
    header_indices = [
        (header, _column_indices(names, columns))
        for header, columns in header_columns.items()
    ]
    index_lookup = create_literal_df(
        spark, header_indices, "header string, at array<int>"
    )

    positional_schema = ", ".join(
        f"field_{i} string" for i in range(max(map(len, header_columns.values())))
    )
    fields = _csv_reader(spark).csv(input_paths, positional_schema)
    fields = fields.select(
        _source_file(), "_metadata.file_path", F.array(*fields.columns).alias("fields")
    )
    records = fields.join(headers.join(index_lookup, "header"), "file_path")
    values = [F.get("fields", F.col("at")[i]) for i in range(len(names))]
    types = (
        records.agg(*map(_infer_narrowest_type, values)).first()
        if infer_types
        else ["string"] * len(names)
    )
    return records.select(
        "source_file",
        *[v.cast(dtype).alias(name) for v, dtype, name in zip(values, types, names)],
    )


def infer_json(spark: SparkSession, path: str) -> DataFrame:
    """Call ``read_json`` with a schema inferred from all well-formed files. Conflicting types become strings.

    The schema is inferred in a single aggregation. Spark's own inference for multi-line JSON puts all small
    files in one task, and takes time quadratic in the file count.
    """
    documents = _read_json_documents(spark, path).select(
        evaluate_once(F.try_parse_json("value")).alias("document")
    )
    record_array = F.coalesce(
        F.try_variant_get("document", "$", "array<variant>"), F.array("document")
    )
    records = documents.select(F.explode(record_array).alias("record"))
    objects = records.filter(F.schema_of_variant("record").startswith("OBJECT"))
    variant_schema = objects.agg(F.schema_of_variant_agg("record")).first()[0]
    ddl = re.sub(
        r"(`[^`]*`)|OBJECT<", lambda match: match[1] or "STRUCT<", variant_schema
    )
    schema = _normalize_inferred_type(DataType.fromDDL(ddl))
    return read_json(
        spark, path, schema if isinstance(schema, StructType) else StructType()
    )


def read_country_lookup(spark: SparkSession, path: str) -> DataFrame:
    """Read the country lookup from CSV or Parquet, using its declared schema."""
    if path.lower().endswith(".csv"):
        return read_csv(spark, path, COUNTRY_LOOKUP_SCHEMA).drop("source_file")
    return spark.read.schema(COUNTRY_LOOKUP_SCHEMA).parquet(path)


def count_by_suffix(spark: SparkSession, path: str) -> dict[str, int]:
    """Count non-empty files by lowercased extension."""
    files = spark.read.format("binaryFile").load(_resolve_input_paths(spark, path))
    return dict(
        files.groupBy(F.lower(F.regexp_extract("path", r"\.[^./]*\z", 0)))
        .count()
        .collect()
    )


def union_with_type_widening(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union by column name. Where types conflict, widen numeric types and cast anything else to string."""
    types_by_column = defaultdict(set)
    for df in dfs:
        for field in df.schema:
            types_by_column[field.name.lower()].add(field.dataType)
    common_types = {
        name: _common_type(dtypes) for name, dtypes in types_by_column.items()
    }
    return union_by_name(
        df.withColumns(
            {
                name: df[f"`{name}`"].cast(common_types[name.lower()])
                for name in df.columns
            }
        )
        for df in dfs
    )


def _common_type(types: set[DataType]) -> DataType:
    if len(types) == 1:
        return next(iter(types))
    if all(isinstance(dtype, IntegralType) for dtype in types):
        return LongType()
    return (
        DoubleType()
        if all(isinstance(dtype, NumericType) for dtype in types)
        else StringType()
    )


def _normalize_inferred_type(dtype: DataType) -> DataType:
    """Normalize an inferred JSON type: fractional types become double and unresolved types become string."""
    if isinstance(dtype, StructType) and dtype.fields:
        return StructType(
            [
                StructField(field.name, _normalize_inferred_type(field.dataType))
                for field in dtype
            ]
        )
    if isinstance(dtype, ArrayType):
        return ArrayType(_normalize_inferred_type(dtype.elementType))
    if isinstance(dtype, IntegralType | BooleanType):
        return dtype
    return DoubleType() if isinstance(dtype, NumericType) else StringType()


def _matches_type(value: Column, dtype: str) -> Column:
    """Check whether a string parses as ``dtype``, a key of ``TYPE_PATTERNS``. Null input yields null."""
    parsed = value.try_cast(dtype)
    is_valid = parsed.isNotNull() & (
        F.abs(parsed) < float("inf") if dtype == "double" else F.lit(True)
    )
    return F.when(value.isNotNull(), value.rlike(TYPE_PATTERNS[dtype]) & is_valid)


def _infer_narrowest_type(value: Column) -> Column:
    return F.coalesce(
        *[
            F.when(F.bool_and(_matches_type(value, dtype)), dtype)
            for dtype in TYPE_PATTERNS
        ],
        F.lit("string"),
    )


def _read_csv_headers(spark: SparkSession, input_paths: list[str]) -> DataFrame:
    """Return each CSV file's ``file_path`` and header line."""
    lines = spark.read.text(input_paths, pathGlobFilter=CSV_GLOB)
    lines = lines.filter(
        (F.col("_metadata.file_block_start") == 0) & (F.trim("value") != "")
    )
    numbered = lines.select(
        "value",
        "_metadata.file_path",
        F.monotonically_increasing_id().alias("position"),
    )
    return numbered.groupBy("file_path").agg(
        F.min_by("value", "position").alias("header")
    )


def _parse_column_names(header: str) -> list[str]:
    """Parse a header into column names, suffixing blank or duplicate names with their index."""
    names = next(csv.reader([header]))
    lowercased = [name.lower() for name in names]
    return [
        name if name and lowercased.count(name.lower()) == 1 else f"{name}_c{i}"
        for i, name in enumerate(names)
    ]


def _column_indices(
    names: Sequence[str], file_columns: Sequence[str]
) -> list[int | None]:
    index_by_name = {name.lower(): i for i, name in enumerate(file_columns)}
    return [index_by_name.get(name.lower()) for name in names]


def _resolve_input_paths(spark: SparkSession, path: str) -> list[str]:
    """Return the paths to read, copying hidden files to a scratch directory under names that Spark won't skip."""
    source, visible_paths = Folder(spark, path), [path]
    if not source.is_file():
        hidden_files = [
            name
            for glob in (CSV_GLOB, JSON_GLOB)
            for name in source.find(f"{{[_.]{glob},{glob[1:]}}}")
        ]
    else:
        parent, _, name = source.full_path().rpartition("/")
        hidden_files = [name] if name.startswith(("_", ".")) else []
        source, visible_paths = Folder(spark, parent), (
            [] if hidden_files else visible_paths
        )
    if not hidden_files:
        return visible_paths
    scratch_dir = Folder(spark, new_scratch_path(spark, "hidden-files"))
    scratch_dir.create_temporary()
    for name in hidden_files:
        source.copy_file(name, scratch_dir, COPY_PREFIX + name)
    return [*visible_paths, scratch_dir.full_path()]


def _read_json_documents(spark: SparkSession, path: str) -> DataFrame:
    documents = spark.read.text(
        _resolve_input_paths(spark, path), wholetext=True, pathGlobFilter=JSON_GLOB
    )
    return documents.filter(F.col("value").rlike(r"\S"))


def _csv_reader(spark: SparkSession) -> DataFrameReader:
    return spark.read.options(header=True, escape='"', pathGlobFilter=CSV_GLOB)


def _source_file() -> Column:
    # Spark percent-encodes the file name but leaves plus signs unescaped.
    name = F.url_decode(
        F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B"))
    )
    return F.regexp_replace(name, f"^{COPY_PREFIX}(?=[_.])", "").alias("source_file")
