"""Discover the fields of JSON objects without a schema."""

from pyspark.sql import DataFrame

from kerbline.functions.json_text import json_type_of, strip_markers
from kerbline.functions.sql import Sql
from kerbline.operators.frames import summarise, with_column_evaluated_once
from kerbline.operators.skew import skew_safe_join
from kerbline.scratch import union_staged_tables, stage

# Number of nesting levels expanded in each pass.
_LEVELS_PER_PASS = 4
_HAS_UNEXPANDED_FIELDS = "exists(shape, f -> f.rest IS NOT NULL)"


def _parse_json_members(json_text: Sql) -> Sql:
    """Parse a JSON object into a map of strings. Unlike a variant, this accepts duplicate keys."""
    return f"from_json({json_text}, 'map<string, string>')"


def _parse_field(path: Sql, value: Sql) -> Sql:
    """Build a struct of a JSON value's path, a non-null flag and, for an object, its members."""
    members = f"IF(startswith({value}, '{{'), {_parse_json_members(value)}, NULL)"
    return f"named_struct('path', {path}, 'filled', {value} IS NOT NULL, 'members', {members})"


def _expand_fields(fields: Sql) -> Sql:
    """Expand nested objects by `_LEVELS_PER_PASS` levels, keeping deeper ones as JSON strings."""
    member = _parse_field("concat_ws('.', f.path, m.key)", "m.value")
    members = f"transform(map_entries(f.members), m -> {member})"
    for _ in range(_LEVELS_PER_PASS):
        fields = f"flatten(transform({fields}, f -> IF(f.members IS NULL, array(f), {members})))"
    return f"transform({fields}, f -> struct(f.path, f.filled, to_json(f.members) AS rest))"


def _count_shapes(elements: DataFrame) -> DataFrame:
    """Return the element count `n` for each `type_id` and `shape` (the list of field paths)."""
    root = _parse_field("string(NULL)", "element")
    pending = elements.selectExpr("type_id", "1L AS n", f"array({root}) AS fields")
    reparsed_field = (
        f"struct(f.path, f.filled, {_parse_json_members('f.rest')} AS members)"
    )
    passes = []
    while not passes or passes[-1].measures["unfinished"]:
        with_shape = with_column_evaluated_once(
            pending, "shape", _expand_fields("fields")
        )
        shape_counts = summarise(with_shape, ["type_id", "shape"], n="sum(n)")
        passes.append(
            stage(shape_counts, unfinished=f"count_if({_HAS_UNEXPANDED_FIELDS})")
        )
        unexpanded = passes[-1].rows.filter(_HAS_UNEXPANDED_FIELDS)
        pending = unexpanded.selectExpr(
            "type_id", "n", f"transform(shape, f -> {reparsed_field}) AS fields"
        )
    # An element that is not a JSON object keeps its initial null path.
    is_object = "forall(shape, f -> f.path IS NOT NULL)"
    return union_staged_tables(passes).filter(
        f"NOT {_HAS_UNEXPANDED_FIELDS} AND {is_object}"
    )


def count_field_paths(elements: DataFrame) -> DataFrame:
    """Count how often each dotted path in `element` is present and non-null, per `type_id`.

    See `extract_field_values` for how paths are formed. Elements are pre-aggregated by shape, so
    only a few shapes are shuffled rather than every element. Objects may nest to any depth.
    """
    shapes = _count_shapes(elements)
    paths = shapes.selectExpr(
        "type_id",
        "n",
        "filter(shape, f -> f.filled).path AS filled",
        "explode(array_distinct(shape.path)) AS path",
    )
    counts = summarise(
        paths,
        ["type_id", "path"],
        n_present="sum(n)",
        n_filled="sum(IF(array_contains(filled, path), n, 0))",
    )
    return skew_safe_join(
        counts, summarise(shapes, ["type_id"], n_objects="sum(n)"), ["type_id"]
    )


def extract_field_values(elements: DataFrame) -> DataFrame:
    """Replace `element` with a `fields` array that preserves each value's original text.

    `element` must be a JSON value read as a string after `mark_json_types`. Each field has a
    `path`, `value` and `kind`, and a `nested` flag that is set if it belongs to an inner object.
    Objects are expanded to any depth. Arrays, scalars and nulls are leaves, returned as strings.
    Duplicate paths keep their first occurrence. Elements that are not objects are dropped.
    """
    member = f"""struct(concat_ws('.', f.path, m.key) AS path, m.value,
        {json_type_of("m.value")} AS kind, f.path IS NOT NULL AS nested)"""
    members = f"transform(map_entries({_parse_json_members('f.value')}), m -> {member})"
    fields = "fields"
    for _ in range(_LEVELS_PER_PASS):
        fields = f"flatten(transform({fields}, f -> IF(f.kind = 'object', {members}, array(f))))"
    root = "array(struct(string(NULL) path, element value, 'object' kind, false nested)) AS fields"
    first_per_path = (
        "filter(fields, (f, i) -> array_position(fields.path, f.path) = i + 1)"
    )
    deduplicated = f"IF(size(array_distinct(fields.path)) = size(fields), fields, {first_per_path})"
    unmarked = f"transform({deduplicated}, f -> struct(f.path, {strip_markers('f.value')} value, f.kind, f.nested))"
    is_unfinished = "array_contains(fields.kind, 'object')"
    # Stage the fields in their final form, so readers don't recompute it and can prune the values.
    output_exprs = (
        f"IF({is_unfinished}, fields, {unmarked}) AS fields",
        f"{is_unfinished} AS _unfinished",
    )
    objects = elements.filter("startswith(element, '{')")
    pending = objects.selectExpr("* EXCEPT (element)", root)
    passes = []
    while not passes or passes[-1].measures["unfinished"]:
        expanded = pending.selectExpr("* EXCEPT (fields)", f"{fields} AS fields")
        output = expanded.selectExpr("* EXCEPT (fields)", *output_exprs)
        passes.append(stage(output, unfinished="count_if(_unfinished)"))
        pending = passes[-1].rows.filter("_unfinished").drop("_unfinished")
    return union_staged_tables(passes).filter("NOT _unfinished").drop("_unfinished")
