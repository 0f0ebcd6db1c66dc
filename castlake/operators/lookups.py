"""Key lookups on a large table that is bucketed and sorted by its key."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from castlake.sources.buckets import KeyedTable

# Up to this many keys are pushed down as an IN filter that skips Parquet pages. Larger key sets
# use a semi join, which gives the same result.
MAX_LISTED_KEYS = 500

# A sample of this size almost always covers the whole table or exceeds the key limit, which avoids
# a full scan.
_PROBED_ROWS = 8 * MAX_LISTED_KEYS


class KeyFilter:
    """Filter on the values of the integer column ``key`` in the materialized table ``keys_df``."""

    def __init__(self, keys_df: DataFrame, key: str):
        self.key = key
        non_null_keys = keys_df.select(key).dropna()
        self._keys = non_null_keys.distinct()
        sample = non_null_keys.take(_PROBED_ROWS)
        if len(sample) == _PROBED_ROWS and len(set(sample)) <= MAX_LISTED_KEYS:
            sample = self._keys.take(MAX_LISTED_KEYS + 1)
        key_values = sorted({value for (value,) in sample})
        self._listed = key_values if len(key_values) <= MAX_LISTED_KEYS else None

    def narrow(self, table: KeyedTable) -> KeyedTable:
        """Pre-filter the table without a shuffle. The result may include non-matching rows."""
        return (
            table
            if self._listed is None
            else table.where(F.col(self.key).isin(self._listed))
        )

    def select_from(self, table: KeyedTable) -> DataFrame:
        """Return exactly the rows that match one of the keys."""
        if self._listed is None:
            return table.join(self._keys, "left_semi").select(*table.rows().columns)
        return self.narrow(table).rows()
