"""Lookups in an object's attribute, relation and location arrays.

First-match lookups use parallel field arrays (`egenskaper.id`, `egenskaper.verdi`) instead of
lambdas, so they support code generation and Parquet reads only the referenced fields.
"""

from kerbline.functions.sql import Sql

# Attribute ids at or above this limit are internal to the registry and never become columns.
ATTRIBUTE_ID_LIMIT = 100_000


def lookup_first(keys: Sql, key: Sql | int, values: Sql) -> Sql:
    """Return the value at the first position of `key` in `keys`, even if that value is null."""
    return f"get({values}, int(array_position({keys}, {key})) - 1)"


def attribute_value(attribute_id: Sql | int, field: Sql = "verdi") -> Sql:
    """Return a field of the object's first attribute with the given id."""
    return lookup_first("egenskaper.id", attribute_id, f"egenskaper.{field}")


def related_ids_of_type(relations: Sql, type_id: Sql | int) -> Sql:
    """Return the object ids of the first relation with the given type."""
    return lookup_first(f"{relations}.type.id", type_id, f"{relations}.vegobjekter")


def all_related_ids(relations: Sql) -> Sql:
    """Return the distinct, non-null object ids across all relations. The result is never null."""
    return distinct_values(f"flatten(array_compact({relations}.vegobjekter))")


def distinct_values(values: Sql) -> Sql:
    """Return the distinct, non-null values of an array, or an empty array if it is null."""
    return f"coalesce(array_except({values}, array(NULL)), array())"


def pluck(elements: Sql, field: Sql) -> Sql:
    """Extract a field from each non-null element, preserving order."""
    return f"array_compact({elements}).{field}"


def value_set(elements: Sql, field: Sql) -> Sql:
    """Return a field's distinct values in ascending order, with at most one null, sorted last."""
    return f"array_sort(array_distinct({pluck(elements, field)}))"


def any_has(elements: Sql, field: Sql) -> Sql:
    """Check whether the field is non-null in any element. A null array gives false."""
    return f"(array_max({elements}.{field}) IS NOT NULL)"
