"""Parquet files optimised for point lookups.

Rows are sorted by key and written in small pages. Parquet stores min/max statistics for each page,
so with predicate pushdown Spark reads about one page per requested key.
"""

from collections.abc import Iterable, Sequence
from itertools import batched

from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql.types import IntegralType, StringType, StructField

from kerbline.functions.sql import Sql

PAGE_ROWS = 128
# A lookup also reads its row group's dictionaries and page indexes, so keep those small too.
_PARQUET_OPTIONS = {
    "parquet.page.row.count.limit": PAGE_ROWS,
    "parquet.page.size.row.check.min": 16,
    "parquet.dictionary.page.size": 16 * 2**10,
    "parquet.block.size": 8 * 2**20,
}
# A filter with more keys than this would exceed the JVM's method size limit.
MOST_SOUGHT_KEYS = 1_500
# For longer IN lists, Parquet prunes pages using only the list's minimum and maximum.
_MAX_IN_LIST_SIZE = 10


def sorted_writer(df: DataFrame, order: Sequence[str]) -> DataFrameWriter:
    """Return a writer that uses small Parquet pages, with each partition sorted by `order`."""
    return df.sortWithinPartitions(*order).write.options(**_PARQUET_OPTIONS)


def supports_key_pushdown(key: StructField) -> bool:
    """Return whether the key's type converts to a string losslessly."""
    return isinstance(key.dataType, IntegralType | StringType)


def encode_key_hex(key: StructField) -> Sql:
    """Return SQL that hex-encodes the key's string form, so even invalid UTF-8 round-trips."""
    return f"hex(string(CAST({key.name} AS {key.dataType.simpleString()})))"


def key_pushdown_predicate(key: StructField, hex_values: Iterable[str | None]) -> Sql:
    """Build a predicate on the hex-encoded keys that allows page skipping. None matches null."""
    hex_values = set(hex_values)
    values = [_key_literal(key, hex_value) for hex_value in sorted(hex_values - {None})]
    predicates = [
        f"{key.name} IN ({', '.join(batch)})"
        for batch in batched(values, _MAX_IN_LIST_SIZE)
    ]
    predicates.append(f"{key.name} IS NULL" if None in hex_values else "false")
    # Combine pairwise into a balanced tree, since the depth of a flat OR chain grows linearly.
    while len(predicates) > 1:
        predicates = [f"({' OR '.join(pair)})" for pair in batched(predicates, 2)]
    return predicates[0]


def _key_literal(key: StructField, hex_value: str) -> Sql:
    if isinstance(key.dataType, IntegralType):
        return f"{int(bytes.fromhex(hex_value))}L"
    return f"CAST(X'{hex_value}' AS STRING)"
