r"""The row format of plain-text dumps: tab-separated fields, backslash escapes, ``\N`` for null."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, BinaryType, StringType, StructType

NULL_FIELD = r"\N"
SEPARATOR = "\t"

_ESCAPES = (("\\", r"\\"), ("\t", r"\t"), ("\n", r"\n"), ("\r", r"\r"))

# Encoded fields never contain a raw tab, so it is a safe placeholder for the two escapes that would
# otherwise be unescaped twice. The result is equivalent to a single left-to-right scan.
_UNESCAPE_STEPS = (
    (r"\\", "\tb"),
    (r"\t", "\tt"),
    (r"\n", "\n"),
    (r"\r", "\r"),
    ("\tb", "\\"),
    ("\tt", "\t"),
)


def encode_line(schema: StructType) -> Column:
    """Serialize a row with the given schema as a dump line."""
    fields = []
    for field in schema:
        if not isinstance(field.dataType, AtomicType) or isinstance(
            field.dataType, BinaryType
        ):
            raise TypeError(
                f"{field.simpleString()} has no lossless form in a text dump"
            )
        text = F.col(field.name).cast("string")
        if isinstance(field.dataType, StringType):
            text = _apply_replacements(text, _ESCAPES)
        fields.append(F.coalesce(text, F.lit(NULL_FIELD)))
    return F.concat_ws(SEPARATOR, *fields)


def decode_line(line: Column) -> Column:
    """Split a dump line into unescaped strings, converting the null marker to null."""
    fields = F.split(line, SEPARATOR)
    return F.when(line.contains("\\"), F.transform(fields, _decode_field)).otherwise(
        fields
    )


def _decode_field(field: Column) -> Column:
    return F.when(field != NULL_FIELD, _apply_replacements(field, _UNESCAPE_STEPS))


def _apply_replacements(
    text: Column, replacements: Iterable[tuple[str, str]]
) -> Column:
    for old, new in replacements:
        text = F.replace(text, F.lit(old), F.lit(new))
    return text
