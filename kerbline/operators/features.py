"""Feature tables: one row per object, one column per attribute, related type and road property.

The pivot is a plain projection. The catalogue defines the columns, and each value is looked up in
the object's own arrays, so no explode or shuffle is needed.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql.types import StructType

from kerbline.functions.lists import (
    any_has,
    attribute_value,
    lookup_first,
    pluck,
    related_ids_of_type,
    value_set,
)
from kerbline.functions.sql import Sql, identifier, let, literals
from kerbline.operators.catalogue import (
    COLUMN_PREFIX,
    GEOMETRY_MARKER,
    format_label,
    build_labels,
    catalogue_items,
)
from kerbline.operators.flatten import leaf_paths
from kerbline.schemas import OBJECT, QUALITY_FIELDS, struct_type


@dataclass(frozen=True)
class ColumnGroups:
    """Column groups to add after the base columns. `quality` adds nine per geometry attribute."""

    attributes: bool = True
    quality: bool = True
    relations: bool = True
    road_reference: bool = True
    geometry: bool = True


ALL_GROUPS = ColumnGroups()


class FeatureColumn(NamedTuple):
    """An output column's header, the dotted path of its source field, and its SQL expression."""

    header: str
    source: str
    value: Sql


def _path(source: str) -> Sql:
    return ".".join(map(identifier, source.split(".")))


def _source_column(header: str, source: str) -> FeatureColumn:
    return FeatureColumn(header, source, _path(source))


def _location_column(
    header: str, build_expr: Callable, array_name: str, field: str
) -> FeatureColumn:
    source = f"lokasjon.{array_name}"
    return FeatureColumn(header, source, build_expr(_path(source), field))


# The fixed headers of a feature table, in the order that its users expect.
BASE_COLUMNS = (
    _source_column("objektId", "id"),
    _source_column("VT_ID", "metadata.type.id"),
    _source_column("VT_Navn", "metadata.type.navn"),
    _source_column("Versjon", "metadata.versjon"),
    _source_column("Startdato", "metadata.startdato"),
    _source_column("Sluttdato", "metadata.sluttdato"),
    _source_column("Sist_modifisert", "metadata.sist_modifisert"),
)
_ROAD_REFERENCES_FIELD = "vegsystemreferanser"
ROAD_REFERENCE_COLUMNS = (
    _source_column("Kommuner", "lokasjon.kommuner"),
    _source_column("Fylker", "lokasjon.fylker"),
    _location_column("Vegforvaltere", pluck, "vegforvaltere", "vegforvalter"),
    _location_column("Kontraktsområder", pluck, "kontraktsområder", "navn"),
    _location_column("Adresser", pluck, "adresser", "navn"),
    _location_column("Adressekoder", pluck, "adresser", "adressekode"),
    _location_column("Riksvegruter", pluck, "riksvegruter", "riksvegrute"),
    _location_column(
        "Vegkategorier", value_set, _ROAD_REFERENCES_FIELD, "vegsystem.vegkategori"
    ),
    _location_column("Vegfaser", value_set, _ROAD_REFERENCES_FIELD, "vegsystem.fase"),
    _location_column("Vegnumre", value_set, _ROAD_REFERENCES_FIELD, "vegsystem.nummer"),
    _location_column("Vegsystemreferanser", pluck, _ROAD_REFERENCES_FIELD, "kortform"),
    _location_column(
        "Vegsystemreferanseretning",
        value_set,
        _ROAD_REFERENCES_FIELD,
        "metrertLokasjon.retning",
    ),
    _location_column(
        "Sideposisjoner",
        value_set,
        _ROAD_REFERENCES_FIELD,
        "metrertLokasjon.sideposisjon",
    ),
    _location_column("Strekning", any_has, _ROAD_REFERENCES_FIELD, "strekning"),
    _location_column("Kryssystem", any_has, _ROAD_REFERENCES_FIELD, "kryssystem"),
    _location_column("Sideanlegg", any_has, _ROAD_REFERENCES_FIELD, "sideanlegg"),
    _location_column("Stedfestinger", pluck, "stedfestinger", "kortform"),
    _location_column("Stedfestingstyper", value_set, "stedfestinger", "type"),
    _source_column("Stedfestingslengde", "lokasjon.lengde"),
    _source_column("Lokasjonsgeometri", "lokasjon.geometri.wkt"),
)
GEOMETRY_COLUMNS = (
    _source_column("Geometri", "geometri.wkt"),
    _source_column("Geometrilengde", "geometri.lengde"),
    _source_column("Geometriareal", "geometri.areal"),
    _source_column("Geometri_SRID", "geometri.srid"),
    _source_column("Har_egengeometri", "geometri.egengeometri"),
)

# Maps the header suffix of each geometry quality column to its source field in the attribute.
QUALITY_COLUMNS: dict[str, Sql] = {
    **{
        f".{name[0].upper()}{name[1:]}": f"kvalitet.`{name}`" for name in QUALITY_FIELDS
    },
    ".Datafangstdato": "datafangstdato",
    ".Høydereferanse": "`høydereferanse`",
}
RELATION_LISTS = {"parent": "relasjoner.foreldre", "child": "relasjoner.barn"}
LIST_CELL_COLUMNS = ("attributes", "relations")


def collect_type_labels(catalogue: DataFrame, type_id: int) -> list[Row]:
    """Collect one type's labels in column order. They come from a single catalogue row."""
    labels = build_labels(catalogue.filter(f"type_id = {int(type_id)}")).collect()
    return sorted(
        labels, key=lambda label: (list(COLUMN_PREFIX).index(label.kind), label.pos)
    )


def _pivot_columns(label: Row, groups: ColumnGroups) -> Iterator[FeatureColumn]:
    if label.kind in RELATION_LISTS:
        if groups.relations:
            source = RELATION_LISTS[label.kind]
            yield FeatureColumn(
                label.column_name, source, related_ids_of_type(source, label.ref_id)
            )
    elif groups.attributes:
        include_quality = groups.quality and GEOMETRY_MARKER in label.label
        for suffix, field in (
            {"": "verdi"} | (QUALITY_COLUMNS if include_quality else {})
        ).items():
            value = attribute_value(label.ref_id, field)
            yield FeatureColumn(label.column_name + suffix, "egenskaper", value)


def _trailing_columns(groups: ColumnGroups) -> list[FeatureColumn]:
    return [
        *(ROAD_REFERENCE_COLUMNS if groups.road_reference else ()),
        *(GEOMETRY_COLUMNS if groups.geometry else ()),
    ]


def _conform_sections_to_schema(objects: DataFrame) -> DataFrame:
    """Cast existing top-level columns to their declared types, filling missing fields with null."""
    declared_fields = {
        field.name: field for field in StructType.fromDDL(struct_type(OBJECT))
    }
    schema = StructType(
        [declared_fields.get(field.name, field) for field in objects.schema]
    )
    return objects if schema == objects.schema else objects.to(schema)


def build_feature_table(
    objects: DataFrame,
    catalogue_labels: Sequence[Row] = (),
    groups: ColumnGroups = ALL_GROUPS,
    passthrough_cols: Sequence[str] = (),
) -> DataFrame:
    """Build the wide table for objects of one type, with the input's `passthrough_cols` first.

    A column is omitted if its source field is missing from the input schema, which can happen when
    the schema is inferred.
    """
    pivoted = [
        column for label in catalogue_labels for column in _pivot_columns(label, groups)
    ]
    available_paths = {".".join(path) for path in leaf_paths(objects.schema)}
    requested_columns = [*BASE_COLUMNS, *pivoted, *_trailing_columns(groups)]
    columns = [
        column for column in requested_columns if column.source in available_paths
    ]
    projected = _conform_sections_to_schema(objects).selectExpr(
        *passthrough_cols, *(c.value for c in columns)
    )
    return projected.toDF(*passthrough_cols, *(column.header for column in columns))


def build_type_layouts(
    catalogue: DataFrame, groups: ColumnGroups = ALL_GROUPS
) -> DataFrame:
    """Return each type_id's feature table `header` and the `layout` that `feature_cells` reads.

    Describing the columns as data lets a single query plan process all object types in one pass.
    """
    enabled_by_kind = {
        "attribute": groups.attributes,
        **dict.fromkeys(RELATION_LISTS, groups.relations),
    }
    items = {
        kind: f"filter({catalogue_items(kind)}, _item -> {enabled})"
        for kind, enabled in enabled_by_kind.items()
    }
    include_quality = (
        f"({groups.quality} AND contains(_item.navn, '{GEOMETRY_MARKER}'))"
    )
    suffixes = (
        f"IF({include_quality}, array('', {literals(QUALITY_COLUMNS)}), array(''))"
    )

    def column_name_expr(kind: str) -> Sql:
        return f"concat('{COLUMN_PREFIX[kind]}', {format_label('_item')})"

    attribute_names = f"transform({suffixes}, _suffix -> concat({column_name_expr('attribute')}, _suffix))"
    header = [
        f"array({literals(column.header for column in BASE_COLUMNS)})",
        f"flatten(transform({items['attribute']}, _item -> {attribute_names}))",
        *(
            f"transform({items[kind]}, _item -> {column_name_expr(kind)})"
            for kind in RELATION_LISTS
        ),
        f"array({literals(column.header for column in _trailing_columns(groups))})",
    ]
    layout = [
        f"transform({items['attribute']}, _item -> named_struct('id', _item.id, 'measured',"
        f" {include_quality})) AS attribute",
        *(f"{items[kind]}.id AS {kind}" for kind in RELATION_LISTS),
    ]
    return catalogue.selectExpr(
        "type_id",
        f"concat({', '.join(header)}) AS header",
        f"struct({', '.join(layout)}) AS layout",
    )


def feature_cells(groups: ColumnGroups = ALL_GROUPS) -> dict[str, Sql]:
    """Return SQL expressions for an object's cell values, with the same columns for every type.

    Rows must have a `layout` column. The number of attribute and relation cells varies by type, so
    they are stored in two array columns.
    """
    quality_fields = ", ".join(f"_found.{field}" for field in QUALITY_COLUMNS.values())
    attribute_cells = let(
        "_found",
        lookup_first("_ids", "_item.id", "egenskaper"),
        f"IF(_item.measured, array(_found.verdi, {quality_fields}), array(_found.verdi))",
    )
    all_attribute_cells = (
        f"flatten(transform(layout.attribute, _item -> {attribute_cells}))"
    )
    relation_cells = (
        f"transform(layout.{kind}, _type -> {related_ids_of_type(source, '_type')})"
        for kind, source in RELATION_LISTS.items()
    )
    return {
        **{
            column.header: column.value
            for column in (*BASE_COLUMNS, *_trailing_columns(groups))
        },
        "attributes": let("_ids", "egenskaper.id", all_attribute_cells),
        "relations": f"concat({', '.join(relation_cells)})",
    }


def cell_columns(groups: ColumnGroups) -> list[str]:
    """Return the column names of `feature_cells` in header order."""
    leading, trailing = (
        [c.header for c in columns]
        for columns in (BASE_COLUMNS, _trailing_columns(groups))
    )
    return [*leading, *LIST_CELL_COLUMNS, *trailing]
