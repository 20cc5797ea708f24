"""Strict JSON object parsing using Spark's built-in JSON parser."""

import secrets
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import concat, expr, from_json, lit, regexp_replace

STRICT_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damaged",
}

# Randomize the wrapper and sentinel field names so producers cannot forge them.
_LIST, _GUARD = (f"x{secrets.token_hex(8)}" for _ in range(2))

_NUMBER_PATTERN = r"-?+(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?+[0-9]++)?+"
_ESCAPED_NAME_PATTERN = r"\w*+(?:\\u\w++)++"


def quote_numbers(json_col: Column, field_names: Sequence[str]) -> Column:
    """Quote the numeric values of the given fields so they are parsed without precision loss.

    Valid JSON stays valid, and invalid JSON stays invalid.
    """
    name_pattern = "|".join([*field_names, _ESCAPED_NAME_PATTERN])
    return regexp_replace(
        json_col,
        rf'("(?:{name_pattern})"\s*+:\s*+)({_NUMBER_PATTERN})(?=\s*+[,}}])',
        '$1"$2"',
    )


def with_json_object(
    df: DataFrame,
    output_col: str,
    json_col: Column,
    field_types: Mapping[str, str] | None = None,
) -> DataFrame:
    """Parse ``json_col`` into ``output_col``, yielding null unless it is exactly one JSON object.

    The result is a struct if ``field_types`` is given, otherwise a string map of all fields.
    ``from_json`` ignores trailing content after the first value. To detect it, the input is wrapped
    in an array, followed by a sentinel, and accepted only if the second element is that sentinel.
    """
    if field_types is None:
        element_type = "map<string, string>"
    else:
        field_defs = (
            f"{field}: {data_type}"
            for field, data_type in {**field_types, _GUARD: "string"}.items()
        )
        element_type = f"struct<{', '.join(field_defs)}>"
    wrapped_json = concat(
        lit(f'{{"{_LIST}":['), json_col, lit(f',{{"{_GUARD}":""}}]}}')
    )
    parsed = from_json(
        wrapped_json, f"{_LIST} array<{element_type}>, damaged string", STRICT_OPTIONS
    )
    array_col = f"{output_col}.{_LIST}"
    is_valid = (
        f"{output_col}.damaged IS NULL AND get({array_col}, 1)['{_GUARD}'] IS NOT NULL"
    )
    return df.withColumn(output_col, parsed).withColumn(
        output_col, expr(f"if({is_valid}, {array_col}[0], NULL)")
    )
