"""Strict JSON parsing: malformed input yields null instead of a partial result."""

import secrets

from pyspark.sql.types import ArrayType, DataType, DoubleType, StringType, StructType

from kerbline.functions.sql import Sql, identifier, let, literal

_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false',"
    " 'columnNameOfCorruptRecord', 'damaged')"
)
# Randomized to prevent accidental or deliberate collisions with the input.
_MARKER = secrets.token_hex(8)
_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_FLOAT_PATTERN = r"-?(?:0|[1-9]\d*+)(?:\.\d++(?:[eE][+-]?\d++)?+|[eE][+-]?\d++)"
# Captures everything up to the next float value (group 1) and the float itself (group 2).
_NEXT_FLOAT_PATTERN = rf'\G((?:{_STRING_PATTERN}|[^"\d-]++|-?\d++(?![.eE]))*+)({_FLOAT_PATTERN})(?=\s*+(?:[,\]}}]|\z))'
# Finds the next string value that starts like another JSON type, splitting after its opening quote.
_NEXT_AMBIGUOUS_STRING_PATTERN = rf'\G((?:[^"]++|{_STRING_PATTERN}(?=\s*+:)|(?!"[{{\[\\\dtf-]){_STRING_PATTERN})*+")((?:[^"\\]++|\\.)*+")'


def parse_json(text: Sql, schema: str) -> Sql:
    """Parse a JSON string, returning null unless it is well-formed and matches the schema.

    `from_json` alone returns partial results on error and ignores anything after the first value.
    To detect both, the text is embedded in a wrapper object, followed by a random sentinel key.
    The sentinel is the wrapper's second and last key only if the text is exactly one value, so a
    single pass both parses and validates.
    """
    wrapped = f"""concat('{{"wrapper":{{"value":', {text}, ',"{_MARKER}":null}}}}')"""
    wrapper_schema = literal(f"wrapper map<string, {schema}>, damaged string")
    return let(
        "_json",
        f"from_json({wrapped}, {wrapper_schema}, {_STRICT_JSON_OPTIONS})",
        f"IF(_json.damaged IS NULL AND map_keys(_json.wrapper) = array('value', '{_MARKER}'),"
        " _json.wrapper['value'], NULL)",
    )


def parse_json_object(text: Sql, schema: str) -> Sql:
    """Parse a struct like `parse_json`, but on a type mismatch set only that field to null.

    Only the few rows that fail the strict parse are parsed again.
    """
    is_object = f"{parse_json(text, 'struct< >')} IS NOT NULL"
    fallback = f"IF({is_object}, from_json({text}, {literal(schema)}, {_STRICT_JSON_OPTIONS}), NULL)"
    return f"coalesce({parse_json(text, schema)}, {fallback})"


def is_json_container(text: Sql) -> Sql:
    """Check whether the string is a single well-formed JSON object or array."""
    start_pattern = literal(r"\A\s*[\[{]")
    return (
        f"({text} RLIKE {start_pattern} AND {parse_json(text, 'string')} IS NOT NULL)"
    )


def to_json_scalar(value: Sql) -> Sql:
    """Serialize a string or number to JSON. A null becomes JSON `null`.

    The value is wrapped in an array because `to_json` does not accept scalars.
    """
    return f"btrim(to_json(array({value})), '[]')"


def mark_floats(text: Sql) -> Sql:
    """Replace each float in a JSON string with a marked string so that parsing won't reformat it.

    Otherwise 12345678.90 read into a string field would become 1.23456789E7, even when nested in
    an array or object.
    """
    return f"""regexp_replace({text}, {literal(_NEXT_FLOAT_PATTERN)}, {literal(f'$1"#{_MARKER}$2"')})"""


def mark_json_types(text: Sql) -> Sql:
    """Apply `mark_floats` and mark strings that could be mistaken for other types once unquoted."""
    marked = f"regexp_replace({text}, {literal(_NEXT_AMBIGUOUS_STRING_PATTERN)}, {literal(f'$1~{_MARKER}$2')})"
    return mark_floats(marked)


def json_type_of(value: Sql) -> Sql:
    """Return the JSON type of a value read as a string after `mark_json_types`.

    Numbers with a fractional part or an exponent are reported as 'float'.
    """
    first_char = f"left({value}, 1)"
    return f"""CASE WHEN {value} IS NULL THEN 'null'
        WHEN startswith({value}, '#{_MARKER}') THEN 'float'
        WHEN {first_char} = '-' OR {first_char} BETWEEN '0' AND '9' THEN 'integer'
        ELSE decode({first_char}, '{{', 'object', '[', 'list', 't', 'boolean', 'f', 'boolean', 'string')
        END"""


def strip_markers(value: Sql) -> Sql:
    """Remove the markers from a value read as a string, restoring original strings and numbers."""
    strings_restored = f"replace({value}, '~{_MARKER}')"
    restored = f"""regexp_replace({strings_restored}, '"?#{_MARKER}([^"]*)"?', {literal("$1")})"""
    return f"IF(contains({value}, '{_MARKER}'), {restored}, {value})"


def parse_json_exactly(text: Sql, schema: str) -> Sql:
    """Parse like `parse_json_object`, keeping numbers read as strings verbatim at any depth."""
    data_type = DataType.fromDDL(schema)
    parsed = parse_json_object("_marked", _ddl_with_doubles_as_strings(data_type))
    marked = let("_marked", mark_floats(text), parsed)
    return let("_exact", marked, _restore_value("_exact", data_type))


def _ddl_with_doubles_as_strings(data_type: DataType) -> str:
    if isinstance(data_type, ArrayType):
        return f"array<{_ddl_with_doubles_as_strings(data_type.elementType)}>"
    if isinstance(data_type, StructType):
        fields = (
            f"{identifier(f.name)} {_ddl_with_doubles_as_strings(f.dataType)}"
            for f in data_type
        )
        return f"struct< {', '.join(fields)} >"
    return "string" if isinstance(data_type, DoubleType) else data_type.simpleString()


def _restore_value(value: Sql, data_type: DataType) -> Sql:
    if (
        isinstance(data_type, ArrayType)
        and (item := _restore_value("_item", data_type.elementType)) != "_item"
    ):
        return f"transform({value}, _item -> {item})"
    if isinstance(data_type, StructType):
        fields = (
            f"{literal(f.name)}, {_restore_value(f'{value}.{identifier(f.name)}', f.dataType)}"
            for f in data_type
        )
        return f"IF({value} IS NULL, NULL, named_struct({', '.join(fields)}))"
    if isinstance(data_type, DoubleType):
        return f"try_cast(replace({value}, '#{_MARKER}') AS double)"
    return strip_markers(value) if isinstance(data_type, StringType) else value
