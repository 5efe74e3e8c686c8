"""Flatten nested records into flat tables."""

import re
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from kerbline.functions.sql import identifier

_ASCII_TRANSLITERATION = str.maketrans({"æ": "ae", "ø": "o", "å": "a"})


def leaf_paths(schema: StructType) -> Iterator[tuple[str, ...]]:
    """Yield the path of every non-struct field in schema order. Arrays are treated as leaves."""
    for field in schema:
        if isinstance(field.dataType, StructType):
            yield from (
                (field.name, *subpath) for subpath in leaf_paths(field.dataType)
            )
        else:
            yield (field.name,)


def flatten(df: DataFrame) -> DataFrame:
    """Flatten structs of any depth into one column per leaf field, named by its dotted path."""
    paths = list(leaf_paths(df.schema))
    leaves = df.select([".".join(map(identifier, path)) for path in paths])
    return leaves.toDF(*(".".join(path) for path in paths))


def normalize_column_names(df: DataFrame) -> DataFrame:
    """Convert column names from file headers to ASCII snake_case, for use in SQL."""
    lowercase_names = (
        name.lower().translate(_ASCII_TRANSLITERATION) for name in df.columns
    )
    return df.toDF(
        *("_".join(re.findall("[a-z0-9]+", name)) for name in lowercase_names)
    )
