"""Expressions for parsing CSV records with an unknown number of fields."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

# Matches one field and its trailing comma: quoted (with "" as an escaped quote) or unquoted.
FIELD_PATTERN = r'("(?:[^"]++|"")*+"|[^,]*+),'

# Matches zero or more complete fields followed by a field with an unclosed quote.
_UNCLOSED_QUOTE_PATTERN = (
    r'\A(?:(?:"(?:[^"]++|"")*+"|(?!"))[^,]*+,)*+"(?:[^"]++|"")*+\z'
)


def parse_csv_fields(record: str) -> Column:
    """Split a CSV record into an array of unquoted strings, preserving whitespace."""
    return expr(f"""
        if(
            contains({record}, '"'),
            transform(
                regexp_extract_all({record} || ',', '{FIELD_PATTERN}'),
                field -> if(
                    field LIKE '"%"',
                    replace(substr(field, 2, length(field) - 2), '""', '"'),
                    field
                )
            ),
            split({record}, ',')
        )
    """)


def ends_inside_quotes(line: str) -> Column:
    """Return whether a record's first line ends inside a quoted field, making it multiline."""
    return expr(
        f"""contains({line}, '"') AND ({line}) RLIKE r'{_UNCLOSED_QUOTE_PATTERN}'"""
    )
