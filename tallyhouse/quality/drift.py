"""Finding the message fields that ingestion loses, because the declared schema lacks them or expects another type."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    NumericType,
    StringType,
    StructType,
)

from tallyhouse.functions import evaluate_once
from tallyhouse.functions.jsontext import is_json

MALFORMED = "malformed"
# How the name of a variant's type begins for each JSON type. All others are numbers.
VARIANT_TYPES = {
    "STRING": "string",
    "BOOLEAN": "boolean",
    "ARRAY": "array",
    "OBJECT": "object",
    "VOID": "null",
}


def detect_schema_drift(messages: DataFrame, declared: str) -> DataFrame:
    """Per top-level field and JSON type: its ``verdict``, the messages that have it, and when it was seen.

    The verdict is ``ok``, ``wrong_type`` or ``undeclared``. Messages that are not one JSON object count as
    ``malformed`` under a null field. A field that a message repeats counts by its last value.
    """
    text = F.col("msg_value").cast("string")
    fields = F.try_variant_get(
        F.try_parse_json(F.when(is_json(text), text)), "$", "map<string, variant>"
    )
    parsed = messages.select("arrived_at", evaluate_once(fields).alias("fields"))
    each_field = parsed.filter(
        F.col("fields").isNull() | (F.size("fields") > 0)
    ).select("arrived_at", F.explode_outer("fields").alias("field_name", "value"))
    name = F.col("field_name")
    found = F.col("json_type")
    json_type = F.when(name.isNull(), MALFORMED).otherwise(
        _observed_json_type(F.col("value"))
    )
    counted = each_field.groupBy(name, json_type.alias("json_type")).agg(
        F.count("*").alias("messages"),
        F.min("arrived_at").alias("first_seen"),
        F.max("arrived_at").alias("last_seen"),
    )

    expected = F.coalesce(
        *[
            F.when(name == f.name, _expected_json_type(f.dataType))
            for f in StructType.fromDDL(declared)
        ]
    )
    verdict = (
        F.when(name.isNull(), MALFORMED)
        .when(expected.isNull(), "undeclared")
        .when(found.isin(expected, "null"), "ok")
        .otherwise("wrong_type")
    )
    return counted.select(
        name, found, verdict.alias("verdict"), "messages", "first_seen", "last_seen"
    )


def _observed_json_type(value: Column) -> Column:
    described = F.coalesce(F.schema_of_variant(value), F.lit("VOID"))
    known = [
        F.when(described.startswith(start), kind)
        for start, kind in VARIANT_TYPES.items()
    ]
    return F.coalesce(*known, F.lit("number"))


def _expected_json_type(declared: DataType) -> str:
    kinds = {
        StringType: "string",
        NumericType: "number",
        BooleanType: "boolean",
        ArrayType: "array",
    }
    return next(
        (name for kind, name in kinds.items() if isinstance(declared, kind)), "object"
    )
