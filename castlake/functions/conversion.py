"""Strict casts from strings to column types. Invalid values become null.

Spark's built-in casts are too lenient for loading: they parse ``2021`` as a date and ``1e2`` as a
decimal, and they ignore declared lengths.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, DecimalType, IntegralType, StringType

_PLAIN_DECIMAL = r"\A *[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+) *\z"
_TYPE_PATTERNS = (
    (IntegralType, r"\A *[+-]?[0-9]+ *\z"),
    (DecimalType, _PLAIN_DECIMAL),
    (DateType, r"\A *(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} *\z"),
)


def is_plain_decimal(text: Column) -> Column:
    """Check for ASCII digits with an optional sign, decimal point and surrounding spaces."""
    return text.rlike(_PLAIN_DECIMAL)


def parse_text(text: Column, data_type: DataType) -> Column:
    """Parse text as ``data_type``. Decimals round half away from zero; overflow gives null."""
    if isinstance(data_type, StringType):
        return text
    value = text.try_cast(data_type)
    for type_class, pattern in _TYPE_PATTERNS:
        if isinstance(data_type, type_class):
            return F.when(text.rlike(pattern), value)
    return value


def exceeds_max_length(text: Column, max_length: int) -> Column:
    """Check whether the text exceeds ``max_length`` code points, ignoring trailing spaces."""
    return F.length(F.rtrim(text)) > max_length


def cast_to_varchar(text: Column, max_length: int) -> Column:
    """Apply VARCHAR semantics: truncate excess trailing spaces; return null if still too long."""
    return F.when(
        ~exceeds_max_length(text, max_length), F.substring(text, 1, max_length)
    )
