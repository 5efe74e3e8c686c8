"""Attribute values in long format, so that all object types share one schema."""

from pyspark.sql import DataFrame

from kerbline.functions.dates import parse_date
from kerbline.functions.lists import lookup_first
from kerbline.functions.sql import Sql, matches
from kerbline.operators.skew import skew_safe_join
from kerbline.operators.versions import get_current_rows

INTEGER_PATTERN = r"-?[0-9]+"
DECIMAL_PATTERN = r"-?[0-9]+(?:\.[0-9]+)?"
IS_NUMERIC_DATATYPE = "datatype IN ('Heltall', 'Flyttall')"

# True if the `value` column is valid for the catalogue's `datatype`.
MATCHES_DATATYPE = f"""CASE datatype
    WHEN 'Heltall' THEN {matches("value", INTEGER_PATTERN)}
    WHEN 'Flyttall' THEN {matches("value", DECIMAL_PATTERN)}
    WHEN 'Dato' THEN {parse_date("value")} IS NOT NULL
    WHEN 'Boolsk' THEN value IN ('true', 'false')
    ELSE true END"""


def get_catalogue_attribute_values(
    objects: DataFrame,
    attribute_defs: DataFrame,
    /,
    where: Sql = "true",
    **value_arrays: Sql,
) -> DataFrame:
    """Return one row per current object matching `where` and attribute defined for its type.

    The output has `object_id`, the columns of `attribute_defs`, `present`, and one column per entry
    in `value_arrays`. Each array must be index-aligned with `egenskaper`, and its column holds the
    element for the first attribute with a matching id. The default is a single `value` column.
    """
    value_arrays = value_arrays or {"value": "egenskaper.verdi"}
    array_columns = {f"_{name}": expr for name, expr in value_arrays.items()}
    current_objects = get_current_rows(
        objects, where, _ids="egenskaper.id", **array_columns
    )
    return skew_safe_join(current_objects, attribute_defs, ["type_id"]).selectExpr(
        "object_id",
        *attribute_defs.columns,
        "coalesce(array_contains(_ids, attribute_id), false) AS present",
        *(
            f"{lookup_first('_ids', 'attribute_id', f'_{name}')} AS {name}"
            for name in value_arrays
        ),
    )
