"""Strict JSON parsing: a malformed document returns null, while a type mismatch nulls only the affected field."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from tallyhouse.functions import ColumnOrName, column

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_END_SENTINEL = "end of document"

# Cheap pre-check that lets most documents skip the rewrite below. Matches the colon after a key, not in a timestamp.
_MAY_HAVE_FRACTION = r':(?<=["\s]:)\s*+(?:-0|-?\d++[.eE])'

# Captures everything before the next unquoted fraction, exponent or negative zero, followed by that number.
_NEXT_FRACTION = (
    r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"\d-]++|(?!-0)-?\d++(?![.eE]))*+)'
    r"(-?\d++(?:\.\d++)?(?:[eE][+-]?\d++)?)"
)


def is_json(text: ColumnOrName) -> Column:
    """Check whether the text is exactly one well-formed UTF-8 JSON value.

    Spark's parsers ignore trailing content after the first value. To detect it, wrap the text in an array
    with a sentinel and check that the sentinel is parsed as the second element.
    """
    wrapped = F.concat(F.lit("["), column(text), F.lit(f',"{_END_SENTINEL}"]'))
    return F.is_valid_utf8(text) & F.get(
        F.from_json(wrapped, "array<string>", _STRICT_JSON_OPTIONS), 1
    ).eqNullSafe(_END_SENTINEL)


def parse_json(
    text: ColumnOrName, schema: DataType | str, fractions_as_text: bool = False
) -> Column:
    """Parse a JSON document with the given schema, returning null if it is malformed.

    With ``fractions_as_text``, numbers parsed into string fields keep their original formatting (``12.50``
    does not become ``12.5``). This option is intended for schemas without floating-point fields.
    """
    json_col = column(text)
    if fractions_as_text:
        quoted = F.regexp_replace(json_col, _NEXT_FRACTION, '$1"$2"')
        json_col = F.when(json_col.rlike(_MAY_HAVE_FRACTION), quoted).otherwise(
            json_col
        )
    return F.when(is_json(text), F.from_json(json_col, schema, _STRICT_JSON_OPTIONS))
