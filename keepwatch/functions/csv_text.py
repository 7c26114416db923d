"""Strict CSV line parsing and type casting.

Spark's CSV reader applies a schema by position and silently repairs malformed quoting. Column order varies
between export files and malformed lines must be reported, so these expressions are used instead.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Field values treated as null, whether quoted or not.
NULL_TOKENS = ("", "NA", "N/A", "n/a", "NaN", "nan", "None", "NULL", "null")

INTEGER_PATTERN = r"\A *[+-]?[0-9]+ *\z"
NUMBER_PATTERN = r"\A *[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *\z"

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_FIELD_PATTERN = r'"(?:[^"]++|"")*+"|[^",]*+'
_VALID_LINE_PATTERN = rf"\A(?:{_FIELD_PATTERN})(?:,(?:{_FIELD_PATTERN}))*+\z"
_NULL_TOKENS_SQL = ", ".join(f"'{token}'" for token in NULL_TOKENS)


def split_fields(line_col: str) -> Column:
    """Split the CSV line in ``line_col`` into unquoted fields. Return null if its quoting is malformed."""
    return F.expr(
        f"""CASE WHEN NOT contains({line_col}, '"') THEN split({line_col}, ',')
                 WHEN {line_col} RLIKE r'{_VALID_LINE_PATTERN}' THEN transform(
                     regexp_extract_all(concat({line_col}, ','), r'({_FIELD_PATTERN}),', 1),
                     raw -> IF(startswith(raw, '"'), replace(substr(raw, 2, length(raw) - 2), '""', '"'), raw))
            END"""
    )


def cast_field_sql(field: str, data_type: str) -> str:
    """Build SQL to cast ``field`` to string, int, bigint or double. Null tokens and invalid numbers become null."""
    if data_type == "string":
        return f"IF({field} IN ({_NULL_TOKENS_SQL}), NULL, {field})"
    pattern = NUMBER_PATTERN if data_type == "double" else INTEGER_PATTERN
    return f"IF({field} RLIKE r'{pattern}', try_cast({field} AS {data_type}), NULL)"
