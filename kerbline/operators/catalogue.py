"""Data catalogue lookups: each type's attributes and relations, and the version in effect."""

from pyspark.sql import DataFrame

from kerbline.functions.json_text import parse_json
from kerbline.functions.lists import ATTRIBUTE_ID_LIMIT
from kerbline.functions.sql import Sql, literal, literals
from kerbline.operators.frames import union
from kerbline.operators.ordered import last_non_null_before, scan
from kerbline.service import HTTP_OK

DEFAULT_CATALOGUE_VERSION = "2.41"

# An attribute is a measured geometry if its name contains this word (case-sensitive).
GEOMETRY_MARKER = "Geometri"

# The feature table column prefix and the source catalogue array for each label kind.
COLUMN_PREFIX = {"attribute": "ET_", "parent": "Forelder_", "child": "Barn_"}
_ITEM_LISTS_BY_KIND = {
    "attribute": f"filter(egenskapstyper, _a -> _a.id < {ATTRIBUTE_ID_LIMIT})",
    "parent": "relasjonstyper.foreldre.innhold.type",
    "child": "relasjonstyper.barn.innhold.type",
}

MAX_INLINED_LOOKUPS = 1000


def catalogue_items(kind: str) -> Sql:
    """Return a catalogue row's attributes, parent types or child types, in order and never null."""
    return f"coalesce({_ITEM_LISTS_BY_KIND[kind]}, array())"


def format_label(item: Sql) -> Sql:
    """Format a catalogue attribute or type as `<id>.<name>`."""
    return f"concat({item}.id, '.', {item}.navn)"


def build_labels(catalogue: DataFrame) -> DataFrame:
    """Return type_id, kind, pos, ref_id, label and column_name for every catalogue item."""
    label_arrays = ", ".join(
        f"transform({catalogue_items(kind)}, (_item, _pos) -> named_struct("
        f"'kind', '{kind}', 'pos', _pos, 'ref_id', _item.id, 'label', {format_label('_item')},"
        f" 'column_name', concat('{prefix}', {format_label('_item')})))"
        for kind, prefix in COLUMN_PREFIX.items()
    )
    return catalogue.selectExpr("type_id", f"inline(concat({label_arrays}))")


def attributes(catalogue: DataFrame) -> DataFrame:
    """Return one row per type and attribute that maps to a column, with its validation rules."""
    return catalogue.selectExpr(
        "type_id", f"explode({catalogue_items('attribute')}) AS item"
    ).selectExpr(
        "type_id",
        "item.id AS attribute_id",
        f"{format_label('item')} AS label",
        f"contains(item.navn, '{GEOMETRY_MARKER}') AS is_geometry",
        "item.datatype",
        "item.obligatorisk AS required",
        "item.tillatte_verdier AS allowed",
    )


def with_catalogue_version(
    df: DataFrame,
    lookups: DataFrame,
    time_column: str,
    max_inlined_lookups: int = MAX_INLINED_LOOKUPS,
) -> DataFrame:
    """Add `datakatalogversjon`, the version from the latest lookup at or before `time_column`.

    Falls back to the default version if there is no such lookup or it failed. A small lookup log is
    inlined as an expression to avoid shuffling `df`; a larger one uses an as-of join.
    """
    default_version = literal(DEFAULT_CATALOGUE_VERSION)
    parsed_version = f"{parse_json('body', 'struct<versjon: string>')}.versjon"
    lookup_versions = lookups.selectExpr(
        "unix_micros(fetched_at) AS _time",
        "lookup_id AS _serial",
        f"coalesce(IF(status = {HTTP_OK}, {parsed_version}, NULL), {default_version}) AS _answer",
    )
    timeline = sorted(lookup_versions.take(max_inlined_lookups + 1))
    if len(timeline) <= max_inlined_lookups:
        change_times = []
        versions = [DEFAULT_CATALOGUE_VERSION]
        for fetched_at, _, version in timeline:
            if version != versions[-1]:
                change_times.append(fetched_at)
                versions.append(version)
        version_index = f"size(filter(array({literals(change_times)}), _t -> _t <= unix_micros({time_column})))"
        return df.selectExpr(
            "*", f"array({literals(versions)})[{version_index}] AS datakatalogversjon"
        )

    probe_rows = df.selectExpr(
        "*",
        f"unix_micros({time_column}) AS _time",
        "true AS _asks",
        "xxhash64(*) AS _serial",
    )
    merged = scan(
        union([probe_rows, lookup_versions]),
        [],
        ["_time", "_asks", "_serial"],
        split=True,
        _last=last_non_null_before("_answer"),
    )
    return merged.filter("_asks").selectExpr(
        *df.columns, f"coalesce(_last, {default_version}) AS datakatalogversjon"
    )
