"""Output handling for CLI commands."""

from pyspark.sql import DataFrame

_PREVIEW_ROWS = 50
_PREVIEW_TRUNCATE_CHARS = 60


def write_or_show(df: DataFrame, output: str | None = None) -> None:
    """Write ``df`` as Parquet to the new folder ``output`` if given; otherwise show a preview."""
    if output:
        df.write.parquet(output)
    else:
        df.show(_PREVIEW_ROWS, truncate=_PREVIEW_TRUNCATE_CHARS)
